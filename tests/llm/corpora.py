"""Small test corpora. All text is synthetic, including junk text and credentials."""

import random

from chainmood.execution import create_small_df

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zu ña".split()

# Edge cases for text splitting, decoding and indexing.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "\t\x0b\x0c\r",
        "a",
        "A  b",
        " leading",
        "trailing  ",
        "1 2 3",
        "!!!",
    ),
    *(
        "no\u00a0break em\u2003space \x1c\x85",
        "nul\x00 nul",
        "😀 astral 𝔘 text 😀",
        "İSTANBUL ẞ Éé",
    ),
    *(
        "漢字かな交じり文",
        "<s> </s> <unk> <0x41>",
        "x\r\nx\r\nx\nx\n \n \n",
        "#*$%&|<> " * 30,
    ),
    *("same " * 300, "ping pong " * 100, "z" * 5000, "=" * 300 + " " * 70 + "-" * 41),
]


def prose(seed, n_words, syllables=SYLLABLES):
    """Generate a list of synthetic words from a seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    ]


def text_of(*parts):
    return " ".join(word for part in parts for word in part)


def documents(spark, rows, extra_ddl="", partitions=2):
    """Create a DataFrame with `doc_id`, `text` and any columns in `extra_ddl`."""
    return create_small_df(
        spark, list(rows), f"doc_id long, text string{extra_ddl}"
    ).coalesce(partitions)


def edge_case_rows():
    """Return edge-case texts, a very long text, duplicate rows, a duplicate id and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, text_of(prose("long", 40_000))], start=-3))
    duplicate = (100, text_of(prose("twice", 80)))
    return [
        *rows,
        duplicate,
        duplicate,
        (100, "another text"),
        (None, duplicate[1]),
        (None, None),
    ]
