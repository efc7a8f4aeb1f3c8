"""DuckDB queries for the corpus job outputs that can be expressed in SQL. Assumes unique ids."""

_WORDS_CTE = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)"""


def _build_ngrams_cte(size: int) -> str:
    """Build a CTE where `run` is the `size`-gram starting at each word, or null if incomplete."""
    return f"""{_WORDS_CTE},
runs AS (
    SELECT *, IF(count(*) OVER ahead = {size}, string_agg(word, ' ') OVER ahead, NULL) AS run
    FROM placed
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING))"""


QUALITY_COUNTS = rf"""{_build_ngrams_cte(8)},
judged AS (SELECT *, count(run) OVER (PARTITION BY doc_id, run) > 1 AS twice FROM runs),
covered AS (
    SELECT doc_id, word,
        bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS repeated
    FROM judged),
by_word AS (
    SELECT doc_id, sum(length(word)) AS chars, count_if(repeated) AS repeats
    FROM covered GROUP BY doc_id),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM split)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeats, 0)::BIGINT AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN by_word USING (doc_id) LEFT JOIN by_line USING (doc_id)
"""

REPEATED_PASSAGE_REMOVAL = f"""{_build_ngrams_cte(50)},
judged AS (
    SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS known FROM runs),
covered AS (
    SELECT doc_id, word, place,
        bool_or(known) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
