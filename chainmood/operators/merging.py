"""Upsert the vendor's new and corrected quotes, keeping the latest record per quote key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmood.operators.cleaning import clean_quotes, drop_incomplete
from chainmood.operators.joins import lookup_join
from chainmood.schema import CONTRACT_KEY, DELIVERY_ORDER, QUOTE_KEY


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order` values.

    Partial aggregation shuffles at most one row per key from each task, even for skewed keys.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    latest_record = F.max_by(F.struct(*non_key_cols), F.struct(*order)).alias("_best")
    return (
        rows.groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "_best.*")
        .select(*rows.columns)
    )


def filter_valid_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Keep the deliveries that have a complete contract key and pass cleaning."""
    return clean_quotes(drop_incomplete(deliveries_df, CONTRACT_KEY)).drop(
        "year", "month"
    )


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each date, expiry and strike."""
    return newest(filter_valid_deliveries(deliveries_df), QUOTE_KEY, DELIVERY_ORDER)


def exclude_changed_keys(
    rows: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join `rows` against the materialised changes. Rows with a null key are kept."""
    return lookup_join(rows, changes_df.select(*keys), keys, "left_anti")


def upsert_by_key(
    rows: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert materialised changes, replacing all rows with a matching key and inserting new keys."""
    return exclude_changed_keys(rows, changes_df, keys).unionByName(changes_df)


def apply_deliveries(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert materialised, deduplicated deliveries into quotes that may include earlier ones.

    Historical rows have no `delivery_id` and are always replaced on a key match. A stored delivery
    is replaced only by a newer one, so the result is independent of arrival order and batching.
    Only delivered rows are rebalanced by date, to avoid small files; historical rows are not.
    """
    history_df = exclude_changed_keys(
        stored.filter("delivery_id IS NULL"), winners, QUOTE_KEY
    )
    deliveries_df = stored.filter("delivery_id IS NOT NULL").unionByName(winners)
    latest_df = newest(deliveries_df, QUOTE_KEY, DELIVERY_ORDER)
    return history_df.unionByName(latest_df.hint("rebalance", "quote_date"))
