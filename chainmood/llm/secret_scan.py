"""Detect and redact credentials using only Spark SQL functions, without a shuffle.

Known formats are matched by regex. Other long tokens are flagged when their sliding-window Shannon
entropy reaches the threshold for their character class, unless they match the allow-list.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmood.llm.columns import let, with_struct_fields

# Known formats: a credential assignment, a cloud access key id, and a long hex string.
BASE_KINDS = ("assign", "access", "hex")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
MIN_TOKEN_LENGTH = 20

# Entropy sums use fixed-point integers so incremental updates don't accumulate rounding error.
FIXED_POINT_SCALE = 2**32

# Long strings are processed in blocks of this size to avoid building one large character array.
BLOCK_CHARACTERS = 256


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of `alphabet` if any `window` reaches `min_bits` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.4),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
)

# High-entropy tokens that aren't secrets. A pattern must match the whole token.
ALLOW_LIST = (
    r"[/_+-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[/_+-]++|$))++",  # words, numbers and paths
    r"[a-z]*+(?:[A-Z][a-z]{2,}+)++",  # camel-case names
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"(?i).*(?:example|placeholder|changeme|xxxxxx|abcdefgh|01234567).*",  # placeholders, alphabets
)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an array's running sums or maxima in log n passes, avoiding n array copies."""

    def scan_step(acc: Column, power: Column) -> Column:
        def combine_with_previous(value: Column, idx: Column) -> Column:
            prev_idx = idx - F.pow(2, power).cast("int")
            return F.when(prev_idx >= 0, combine(value, acc[prev_idx])).otherwise(value)

        return F.transform(acc, combine_with_previous)

    def scan(values: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(powers, values, scan_step)

    return let(numbers, scan)


def _find_matches(text: Column, pattern: str, offset: Column | int = 0) -> Column:
    """Return the leftmost non-overlapping matches as `value` with code point `start` and `end`."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values,
            _prefix_scan(strides, lambda x, y: x + y),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value) + offset).alias("start"),
                (end + offset).alias("end"),
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _find_token_matches(tokens: Column, pattern: str) -> Column:
    return F.flatten(
        F.transform(
            tokens, lambda token: _find_matches(token.value, pattern, token.start)
        )
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    char_class = f"[{re.escape(''.join(sorted(set(alphabet))))}]"
    return f"{char_class}{{{min_length},}}"


def _split_overlapping_blocks(text: Column, overlap: int = 0) -> Column:
    """Split text into blocks, each extended by up to `overlap` following characters."""
    lookahead = f"(?=(.{{{overlap + 1},{overlap + BLOCK_CHARACTERS}}}))"
    return F.regexp_extract_all(
        text, F.lit(f"(?s){lookahead}.{{1,{BLOCK_CHARACTERS}}}"), 1
    )


def peak_entropy(token: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a token's sliding windows.

    Entropy is `log2(window) - sum(c * log2(c)) / window` over the character counts `c`. Each step
    updates the sum and the counts of the incoming and outgoing characters. The token must contain
    only characters from `alphabet`. Returns null if it is shorter than the window.
    """
    terms = [
        round(FIXED_POINT_SCALE * c * math.log2(c or 1)) for c in range(window + 2)
    ]
    term_deltas = F.array(
        [F.lit(after - before).cast("long") for before, after in zip(terms, terms[1:])]
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def find_min_total(symbols: Column) -> Column:
        def slide_window(state: Column, idx: Column) -> Column:
            incoming = symbols[idx]
            outgoing = F.get(symbols, idx - window)
            decrement = F.when(
                idx >= window, term_deltas[state.counts[outgoing] - 1]
            ).otherwise(0)
            increment = term_deltas[
                state.counts[incoming] - incoming.eqNullSafe(outgoing).cast("int")
            ]
            counts = F.transform(
                state.counts,
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - symbol.eqNullSafe(outgoing).cast("int"),
            )
            total = state.total - decrement + increment
            return build_state(
                counts, total, F.when(idx >= window - 1, F.least(state.least, total))
            )

        zero_counts = F.array_repeat(F.lit(0), len(alphabet))
        initial_state = build_state(
            zero_counts, F.lit(0).cast("long"), F.lit(None).cast("long")
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        ).least

    symbols = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return math.log2(window) - let(symbols, find_min_total) / float(
        FIXED_POINT_SCALE * window
    )


def _find_high_entropy_runs(
    tokens: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)

    def has_high_entropy_window(block: Column) -> Column:
        return (
            peak_entropy(block, char_class.alphabet, char_class.window)
            >= char_class.min_bits
        )

    def is_secret(run: Column) -> Column:
        # The overlap puts every window within a block, so stop at the first high-entropy block.
        blocks = F.array_distinct(
            _split_overlapping_blocks(run.value, overlap=char_class.window - 1)
        )
        return ~run.value.rlike(f"^(?:{allow_pattern})$") & F.exists(
            blocks, has_high_entropy_window
        )

    return F.filter(
        _find_token_matches(
            tokens, _build_run_pattern(char_class.alphabet, char_class.window)
        ),
        is_secret,
    )


def find_secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return all secrets found in a text as structs of `kind`, `start` and exclusive `end`.

    Offsets are zero-based and in code points. Spans are sorted by start, then by kind in the order
    of `BASE_KINDS` and `classes`; spans of different kinds may overlap. The allow-list suppresses
    only entropy findings. A null text has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    assignments = F.filter(
        _find_matches(
            F.when(text.contains("=") | text.contains(":"), text).otherwise(""),
            ASSIGNMENT_PATTERN,
        ),
        lambda match: F.length(F.regexp_extract(match.value, ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_LENGTH,
    )

    def tag_matches(rank: int, kind: str, matches: Column) -> Column:
        labels = F.lit(rank).alias("rank"), F.lit(kind).alias("kind")
        return F.transform(
            matches,
            lambda match: F.struct(
                match.start.alias("start"), *labels, match.end.alias("end")
            ),
        )

    def find_all_spans(tokens: Column) -> Column:
        pattern_matches = [
            _find_token_matches(tokens, pattern)
            for pattern in (ACCESS_KEY_PATTERN, HEX_STRING_PATTERN)
        ]
        matches_by_kind = dict(zip(BASE_KINDS, [assignments, *pattern_matches]))
        matches_by_kind |= {
            char_class.kind: _find_high_entropy_runs(tokens, char_class, allow_list)
            for char_class in classes
        }
        return F.concat(
            *[
                tag_matches(rank, *entry)
                for rank, entry in enumerate(matches_by_kind.items())
            ]
        )

    # Every kind except assignments occurs within a long token, so extract those tokens only once.
    alphabet = (
        string.ascii_letters
        + string.digits
        + "".join(char_class.alphabet for char_class in classes)
    )
    min_length = min([MIN_TOKEN_LENGTH, *(char_class.window for char_class in classes)])
    spans = F.sort_array(
        let(
            _find_matches(text, _build_run_pattern(alphabet, min_length)),
            find_all_spans,
        )
    )
    return F.transform(
        spans,
        lambda span: F.struct(
            [span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each run of overlapping or adjacent spans with `marker`. Spans must be sorted by start."""

    def replace_spans(blocks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                (offset / BLOCK_CHARACTERS).cast("int") for offset in (start, end)
            )
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return block_text.substr(start % BLOCK_CHARACTERS + 1, end - start)

        def build_segment(span: Column, idx: Column) -> Column:
            prev_end = F.nvl(F.get(max_ends, idx - 1), F.lit(0))
            is_run_start = (idx == 0) | (span.start > prev_end)
            return F.when(
                is_run_start, F.concat(slice_text(prev_end, span.start), F.lit(marker))
            )

        trailing_text = slice_text(
            F.array_max(max_ends), F.size(blocks) * BLOCK_CHARACTERS
        )
        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""), trailing_text
        )

    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    redacted = let(
        _split_overlapping_blocks(text),
        lambda blocks: let(
            running_max_ends, lambda max_ends: replace_spans(blocks, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def scan_secrets(docs: DataFrame, **settings) -> DataFrame:
    """Add a `secrets` column of spans; see `find_secret_spans` for their format and the settings."""
    return with_struct_fields(
        docs, F.struct(find_secret_spans(F.col("text"), **settings).alias("secrets"))
    )


def redact_secrets(docs: DataFrame, marker: str = "[SECRET]", **settings) -> DataFrame:
    """Run `scan_secrets` and redact `text`. Null texts and texts without secrets are unchanged."""
    scanned_df = scan_secrets(docs, **settings)
    return scanned_df.withColumn(
        "text", redact_spans(F.col("text"), F.col("secrets"), marker)
    )
