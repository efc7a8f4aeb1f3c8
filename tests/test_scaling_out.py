"""Scalability tests: scan pruning, broadcast size limits, skew handling and checkpointing."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from chainmood.execution import (
    run_concurrently,
    materialize,
    get_checkpoint_dir,
    create_small_df,
)
from chainmood.operators.cleaning import filter_by_phase
from chainmood.operators.joins import lookup_join, repeat_rows, size_in_bytes
from chainmood.operators.sentiment import (
    SENTIMENT_INPUTS,
    daily_sentiment,
    compute_daily_sentiment,
)
from chainmood.plans.inputs import load_quotes
from tests.markets import quote
from tests.support import (
    assert_same_rows,
    physical_plan,
    find_slow_operators,
    write_tables,
)


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan.split("== Initial Plan ==")[0]))


def test_sentiment_uses_one_pruned_scan_and_one_shuffle_of_partial_sums(
    spark, folders, configure
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    quotes_df = filter_by_phase(load_quotes(spark, folders["odd"]), "Correction")
    plan = physical_plan(compute_daily_sentiment(quotes_df, 100))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == set(SENTIMENT_INPUTS)
    assert "GreaterThanOrEqual(c_bid,0.0)" in pushed_filters
    assert "GreaterThanOrEqual(quote_date,2022-01-01)" in pushed_filters
    assert "partial_sum" in plan
    assert count_shuffles(plan) == 1


@pytest.mark.parametrize(
    "job",
    [
        "enriched_quotes_export",
        "stress_model_inputs",
        "random_holdout_split",
        "quote_sizes",
    ],
)
def test_quotes_join_daily_values_without_shuffle(runs, job):
    assert count_shuffles(runs(job, "odd").plan) == 0


def test_detects_cross_join_before_checkpoint(runs):
    def cross_join_quote_dates(spark, data_dir):
        dates_df = load_quotes(spark, data_dir).select("quote_date")
        return materialize(dates_df.crossJoin(dates_df.toDF("other_date")))

    run = runs.run(cross_join_quote_dates, "flat")
    assert not find_slow_operators([run.plan])
    assert find_slow_operators(run.all_plans)


def test_size_in_bytes_includes_string_lengths(spark):
    names_df = create_small_df(
        spark, [(1, "x" * 1000), (2, None)], "id long, name string"
    )
    assert size_in_bytes(names_df) == 1000 + 2 * 24
    assert size_in_bytes(names_df.select(F.struct("*").alias("both"))) == 1000 + 2 * (
        24 + 16
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_large_lookup_uses_shuffle_join_with_skew_handling(spark, configure, how):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "50",
        }
    )
    facts = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 1, id) AS key"
    )
    lookup = materialize(
        spark.range(0, 60_000, 2).select(F.col("id").alias("key")).distinct()
    )
    shuffle_join_df = lookup_join(facts, lookup, ["key"], how, max_broadcast_bytes=1000)
    assert_same_rows(shuffle_join_df, lookup_join(facts, lookup, ["key"], how))
    assert "skew=true" in physical_plan(shuffle_join_df)
    assert "Broadcast" not in physical_plan(shuffle_join_df)


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts = [("heavy", 160_001), ("light", 3), ("none", 0)]
    repeated_df = repeat_rows(
        create_small_df(spark, counts, "day string, quote_count long")
    )
    assert_same_rows(repeated_df.groupBy("day").count(), counts[:2])
    assert (
        repeated_df.filter("day = 'heavy'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_daily_sentiment_truncates_lineage_with_reliable_checkpoint(spark, tmp_path):
    data_dir = write_tables(tmp_path, option_quotes=[quote()])
    daily_df = daily_sentiment(load_quotes(spark, data_dir))
    (tmp_path / "option_quotes.parquet").unlink()
    lineage = daily_df.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert "Shuffled" not in lineage
    assert daily_df.count() == 1


def cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = cluster_session("hdfs:///scratch/")
    assert get_checkpoint_dir(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session(None))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
