"""Tests that decontamination detects edited benchmark items without flagging merely similar text."""

import random

import pytest

from chainmood.execution import create_small_df
from chainmood.llm.decontamination import find_leaks, mark_contaminated
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows, prose, text_of
from tests.support import assert_same_rows

TEMPLATE = "which of the following is true".split()
BENCHMARK_ITEMS = [
    TEMPLATE + prose(f"item {n}", size)
    for n, size in enumerate([30, 30, 200, *[25] * 9])
]


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [
        *enumerate(map(text_of, BENCHMARK_ITEMS)),
        (50, text_of(BENCHMARK_ITEMS[0])),
    ]
    rows += [(51, None), (52, ""), (53, "ba")]
    return create_small_df(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1200, 2**20])
def test_edited_copy_scores_match_reference_local_alignment(
    spark, benchmark, block_bytes
):
    first_item, second_item, long_item = BENCHMARK_ITEMS[:3]
    copies = [
        (0, first_item),
        (0, [word if n % 5 else "other" for n, word in enumerate(first_item)]),
        (
            1,
            [
                *second_item[:12],
                "well",
                "you",
                "see",
                *second_item[12:20],
                *second_item[23:],
            ],
        ),
        (1, [*second_item[20:], *second_item[:20]]),
        (2, long_item[90:103]),
    ]
    contaminated = [
        prose(n, 700 * n) + words + prose(-n, 40 * n)
        for n, (_, words) in enumerate(copies)
    ]
    clean = [
        TEMPLATE + prose("new", 30),
        ["x", *long_item[90:102], "x"],
        first_item[::-1],
        prose(9, 3000),
    ]
    docs = documents(spark, enumerate(map(text_of, contaminated + clean)))
    leaks_df = find_leaks(docs, benchmark, block_bytes=block_bytes)
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "score"),
        [
            (
                n,
                item_id,
                plain.local_alignment_score(BENCHMARK_ITEMS[item_id], contaminated[n]),
            )
            for n, (item_id, _) in enumerate(copies)
        ],
    )


def test_corpus_counts_are_computed_once_across_benchmark_blocks(spark):
    rng = random.Random(1)
    words = [f"w{n:02}" for n in range(100)]
    items = [text_of(rng.choices(words, k=25)) for _ in range(30)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, enumerate(items))
    benchmark = docs.withColumnRenamed("doc_id", "item_id")
    leaks_df = find_leaks(
        docs.mapInArrow(count_rows, docs.schema), benchmark, block_bytes=1000
    )
    assert_same_rows(leaks_df.select("doc_id", "item_id"), [(n, n) for n in range(30)])
    assert rows_read.value == (1 + 3) * len(items)


def test_flags_every_document_containing_high_frequency_item(spark, benchmark):
    uppercase_item = ", ".join(BENCHMARK_ITEMS[0]).upper()
    contaminated_rows = [
        (n, f"{text_of(prose(n, 5))}\n“{uppercase_item}”") for n in range(200, 260)
    ]
    contaminated_rows += [
        contaminated_rows[0],
        (None, contaminated_rows[1][1]),
        (100, contaminated_rows[2][1]),
    ]
    marked_df = mark_contaminated(
        documents(spark, edge_case_rows() + contaminated_rows), benchmark
    )
    assert_same_rows(
        marked_df.drop("text"),
        [(doc_id, False, 0, *[None] * 5) for doc_id, _ in edge_case_rows()]
        + [(doc_id, True, 1, 0, 72, 1.0, 5, 41) for doc_id, _ in contaminated_rows],
    )
