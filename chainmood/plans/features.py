"""Jobs that prepare features, labels and splits for the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmood.models.evaluation import rank_features
from chainmood.operators import features, labels
from chainmood.operators.drift import feature_drift
from chainmood.operators.ordering import sort_by_date
from chainmood.operators.sampling import split_random
from chainmood.operators.sentiment import daily_sentiment, enrich_quotes
from chainmood.plans.inputs import (
    load_features,
    load_identified_quotes,
    load_quotes,
    resolve_output_folder,
)
from chainmood.schema import QUOTE_KEY
from chainmood.sources.exports import write_csv
from chainmood.sources.stores import DailySummary


def daily_chain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily averages of call Greeks, strike distance, tenor, spreads and call volume."""
    return features.daily_chain_profile(load_quotes(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract underlying prices from the quotes, with returns relative to the previous price."""
    return features.with_daily_returns(
        features.daily_prices(load_quotes(spark, data_dir))
    )


def daily_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily indicators, option chain averages and prices for downstream jobs.

    Jobs at daily grain can use the output directory as `data_dir` to avoid scanning the quotes.
    """
    store = DailySummary(spark, resolve_output_folder(spark, output, "daily_summary"))
    store.replace(features.build_daily_tables(load_quotes(spark, data_dir)))
    return store.read().days


def daily_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the daily feature table: sentiment, returns, option chain averages and the label."""
    features_df = load_features(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "daily_features")
    write_csv(sort_by_date(features_df, "underlying_last"), output_dir)
    return features_df


def high_stress_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label days as high-stress when their volatility proxy is in the top quartile of quotes."""
    return labels.stress_labels(load_quotes(spark, data_dir))


def high_stress_labels_approx(
    spark: SparkSession, data_dir: str, level: float = labels.LABEL_QUANTILE
) -> DataFrame:
    """Label high-stress days at quantile `level`, for callers that accept an approximation.

    The threshold is still exact: ranking the weighted daily rows is cheaper than building a
    quantile sketch over the quotes.
    """
    return labels.stress_labels(load_quotes(spark, data_dir), level)


def train_only_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the size and stress thresholds on the training years only, and flag changed labels."""
    return labels.fit_train_only_thresholds(load_quotes(spark, data_dir))


def _split_stress_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes_df = load_quotes(spark, data_dir)
    labelled_daily_df = labels.label_high_stress(daily_sentiment(quotes_df))
    return labels.with_split_name(
        features.build_stress_examples(quotes_df, labelled_daily_df)
    )


def stress_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quote-level random forest inputs: split, label and eight ordered features."""
    feature_array = F.array(*features.QUOTE_FEATURES).alias("features")
    examples_df = _split_stress_examples(spark, data_dir)
    return examples_df.select("quote_date", "split_name", "high_stress", feature_array)


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the quote-level features using their univariate AUC for the high-stress label."""
    examples_df = _split_stress_examples(spark, data_dir)
    return rank_features(examples_df, features.QUOTE_FEATURES, "high_stress")


def feature_drift_report(
    spark: SparkSession, data_dir: str, years: labels.YearSplit = labels.STUDY_YEARS
) -> DataFrame:
    """Measure drift in each random forest feature between the training and test years.

    Daily means are rounded to nine decimals so floating-point noise isn't reported as drift.
    """
    quotes_df = load_quotes(spark, data_dir)
    daily_tables = features.build_daily_tables(quotes_df)
    examples_df = features.build_stress_examples(
        quotes_df, labels.label_high_stress(daily_tables.days)
    )
    rounded_columns = {name: F.round(name, 9) for name in features.CHAIN_AVERAGES}
    daily_df = features.build_complete_daily_rows(daily_tables).withColumns(
        rounded_columns
    )

    def compute_drift(
        model_name: str, df: DataFrame, feature_names: tuple[str, ...]
    ) -> DataFrame:
        return feature_drift(df, feature_names, years).select(
            F.lit(model_name).alias("model_name"), "*"
        )

    quote_drift_df = compute_drift(
        "stress_forest", examples_df, features.QUOTE_FEATURES
    )
    return quote_drift_df.union(
        compute_drift("volatility_forest", daily_df, features.DAILY_FEATURES)
    )


def random_holdout_split(
    spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 42
) -> DataFrame:
    """Split the regression's input quotes into reproducible training and holdout sets."""
    quotes_df = load_identified_quotes(spark, data_dir)
    daily_df = labels.filter_model_days(daily_sentiment(quotes_df))
    enriched_df = enrich_quotes(
        quotes_df.select(*QUOTE_KEY, "row_id"), daily_df, "inner"
    )
    return split_random(enriched_df.drop("market_phase"), test, seed)
