"""Test approximate quantiles against rank error bounds and samples against statistical bounds."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from chainmood.operators.phase_reports import CHAIN_FEATURES
from chainmood.operators.sampling import sample_quotes, split_random
from chainmood.plans import features_sql, indicators_sql, ingestion_sql, inputs_sql
from chainmood.plans.inputs import load_identified_quotes
from chainmood.plans.inputs_sql import (
    INDICATOR_AGGREGATES,
    PHASE,
    TYPED_LINES,
    WITH_STUDY,
)
from chainmood.schema import INDICATORS, QUOTE_COLUMNS, QUOTE_SCHEMA
from chainmood.sources.vendor_files import read_quotes
from tests.markets import quote
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    is_within_rank_error,
    run_sql,
    write_tables,
)

MARKETS = ["sample", "odd"]


@pytest.mark.parametrize("market", MARKETS)
def test_sentiment_from_files_matches_sql_given_approx_threshold(runs, market):
    actual = runs("daily_sentiment_from_files", market).table
    (threshold,) = set(actual["size_threshold"].to_pylist())
    quotes_sql = inputs_sql.sized(inputs_sql.clean_quotes_sql(TYPED_LINES))
    sizes = runs.sql(f"SELECT c_size_num FROM {quotes_sql}", market)[
        "c_size_num"
    ].drop_null()
    expected_sql = f"""
        SELECT quote_date, {INDICATOR_AGGREGATES}, {PHASE}, {threshold}
        FROM {inputs_sql.flag_large_trades_sql(quotes_sql, threshold)} GROUP BY quote_date"""
    assert is_within_rank_error(sizes, threshold, 0.95)
    assert_same_rows(actual, runs.sql(expected_sql, market))


def test_no_large_trades_without_parseable_call_size(runs):
    daily = runs("daily_sentiment_from_files", "flat").table.select(
        ["ltf_ratio", "size_threshold"]
    )
    assert_same_rows(daily, [(0.0, None)] * 4)


@pytest.mark.parametrize("market", MARKETS)
def test_monthly_size_thresholds(runs, market):
    groups = runs.sql(
        f"""{WITH_STUDY} SELECT year, month, side, list(size) AS sizes
        FROM (SELECT year, month, unnest(['call', 'put']) AS side,
                  unnest([c_size_num, p_size_num]) AS size FROM sized)
        WHERE size IS NOT NULL GROUP BY ALL""",
        market,
    ).to_pandas()
    actual = runs("size_thresholds_approx", market).rows
    matched = groups.merge(actual)
    assert len(matched) == len(actual) == len(groups)
    for group in matched.itertuples():
        assert (group.value_count, group.max_size) == (
            len(group.sizes),
            group.sizes.max(),
        )
        assert is_within_rank_error(group.sizes, group.size_threshold, 0.95)


@pytest.mark.parametrize("market", MARKETS)
def test_feature_quartiles(runs, market):
    groups = runs.sql(
        f"""{WITH_STUDY} SELECT {PHASE} AS market_phase, feature, list(x) AS xs
        FROM {inputs_sql.unpivot_sql("clean", CHAIN_FEATURES, "feature")}
        WHERE x IS NOT NULL GROUP BY ALL""",
        market,
    ).to_pandas()
    actual = runs("feature_quartiles_approx", market).rows
    matched = groups.merge(actual)
    assert len(matched) == len(actual) == len(groups)
    for group in matched.itertuples():
        assert group.value_count == len(group.xs)
        assert (group.min_value, group.max_value) == (group.xs.min(), group.xs.max())
        for estimate, level in ((group.q1, 0.25), (group.q2, 0.5), (group.q3, 0.75)):
            assert is_within_rank_error(group.xs, estimate, level)


@pytest.mark.parametrize("market", MARKETS)
def test_approx_stress_labels(runs, market):
    run = runs("high_stress_labels_approx", market)
    exact = runs.sql(features_sql.HIGH_STRESS_LABELS, market)
    daily = run.rows
    (threshold,) = daily.stress_threshold.unique()
    assert_same_rows(run.table.select([0, 1, 2]), exact.select([0, 1, 2]))
    assert is_within_rank_error(
        daily.iv_proxy.repeat(daily.quote_count), threshold, 0.75
    )
    assert (daily.high_stress == (daily.iv_proxy >= threshold)).all()


@pytest.mark.parametrize("market", MARKETS)
def test_sample_is_proportional_subset_of_clean_quotes(runs, market):
    sample = runs("quote_sample_export", market).table
    clean = runs.sql(ingestion_sql.CLEAN_QUOTES, market)
    sample_counts, clean_counts = (
        Counter(tuple(row.values()) for row in t.to_pylist()) for t in (sample, clean)
    )
    assert sample_counts <= clean_counts
    sampled_by_year = Counter(sample["year"].to_pylist())
    for year, count in Counter(clean["year"].to_pylist()).items():
        assert abs(sampled_by_year[year] - 0.03 * count) <= 2 + 5 * math.sqrt(
            0.03 * count
        )


def test_sample_round_trips_through_single_csv_file(spark, runs):
    run = runs("quote_sample_export")
    assert len(list(run.output.glob("*.csv"))) == 1
    columns = [name for name in QUOTE_COLUMNS if not name.endswith("_size")]
    assert_same_rows(
        read_quotes(spark, str(run.output), columns), run.table.select(columns)
    )


@pytest.mark.parametrize("market", MARKETS)
def test_sampling_error_matches_exported_sample(runs, tmp_path, market):
    sample_rows = runs("quote_sample_export", market).table.to_pylist()
    sample_dir = write_tables(tmp_path, option_quotes=sample_rows)
    query = indicators_sql.DAILY_SENTIMENT
    daily = runs.sql(query, market).to_pandas()
    sampled_daily = run_sql(sample_dir, query).to_pandas()
    joined = daily.merge(sampled_daily, "left", "quote_date", suffixes=("", "_sampled"))
    expected = []
    for name in INDICATORS:
        exact = joined[name]
        estimate = joined[f"{name}_sampled"]
        error = estimate - exact
        metrics = (error.mean(), error.abs().mean(), exact.corr(estimate))
        expected.append(
            (name, int(exact.count()), int(exact.count() - error.count()), *metrics)
        )
    assert_same_rows(runs("sample_sentiment_error", market).table, expected)


@pytest.mark.parametrize("market", MARKETS)
def test_holdout_split_assigns_every_model_quote_once(runs, market):
    run = runs("random_holdout_split", market)
    quotes = run.table.drop_columns("split_name")
    expected_sql = (
        f"{WITH_STUDY} SELECT {', '.join(quotes.column_names)} FROM model_quotes"
    )
    assert_same_rows(quotes, runs.sql(expected_sql, market))
    for _, year_rows in run.rows.groupby([day.year for day in run.rows.quote_date]):
        holdout_count = (year_rows.split_name == "test").sum()
        assert abs(holdout_count - 0.2 * len(year_rows)) <= 2 + 2 * math.sqrt(
            len(year_rows)
        )


def test_sampling_treats_duplicates_independently_and_ignores_partitioning(
    spark, configure, tmp_path
):
    duplicates = make_arrow_table(
        [quote(strike=float(n // 500)) for n in range(4000)], QUOTE_SCHEMA
    )
    pq.write_table(duplicates, tmp_path / "option_quotes.parquet", row_group_size=300)

    def collect_counts():
        quotes_df = load_identified_quotes(spark, str(tmp_path))
        sample_counts_df = sample_quotes(quotes_df, 0.5).groupBy("strike").count()
        split_counts_df = (
            split_random(quotes_df).groupBy("strike", "split_name").count()
        )
        return sorted(sample_counts_df.collect()), sorted(split_counts_df.collect())

    sample_counts, split_counts = collect_counts()
    assert all(200 < row["count"] < 300 for row in sample_counts)
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    assert collect_counts() == (sample_counts, split_counts)


def test_sample_and_split_support_rows_without_quote_id(spark):
    df = spark.range(4000)
    assert 300 < sample_quotes(df, 0.1).count() < 500
    assert 700 < split_random(df).where("split_name = 'test'").count() < 900
