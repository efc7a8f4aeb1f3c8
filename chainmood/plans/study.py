"""End-to-end study pipelines, from vendor files or an export to predictions and metrics."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chainmood.execution import run_concurrently, materialize, create_small_df
from chainmood.models import regimes
from chainmood.models.classifiers import ForestSettings
from chainmood.models.experiments import (
    STRESS_FOREST,
    VOLATILITY_FOREST,
    Experiment,
    study_experiments,
)
from chainmood.operators import features, labels
from chainmood.operators.cleaning import clean_quotes
from chainmood.operators.labels import STUDY_YEARS, YearSplit, filter_model_days
from chainmood.operators.sampling import sample_quotes
from chainmood.plans.inputs import (
    load_identified_quotes,
    resolve_output_folder,
    log_clean_count,
)
from chainmood.schema import INDICATORS, SIZE_COLUMNS
from chainmood.sources import exports
from chainmood.sources.tables import working_copy
from chainmood.sources.vendor_files import read_quotes

log = logging.getLogger(__name__)


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearSplit = STUDY_YEARS,
    regime_counts: Sequence[int] = regimes.SWEEP_K_VALUES,
    quote_forest: ForestSettings = STRESS_FOREST,
    daily_forest: ForestSettings = VOLATILITY_FOREST,
) -> DataFrame:
    """Run the full study on vendor files and return a summary of the five written exports.

    Each export overwrites its folder, so an interrupted run is safe to retry.
    """
    folder = resolve_output_folder(spark, output, "full_study_run")
    raw_df = read_quotes(spark, data_dir, features.STUDY_INPUTS)
    return _run_study(raw_df, folder, regime_counts, years, quote_forest, daily_forest)


def sample_rehearsal_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.03,
    years: YearSplit = STUDY_YEARS,
    regime_counts: Sequence[int] = regimes.SWEEP_K_VALUES,
    quote_forest: ForestSettings = STRESS_FOREST,
    daily_forest: ForestSettings = VOLATILITY_FOREST,
) -> DataFrame:
    """Export a sample of the quotes and run the full study on it as a low-cost smoke test."""
    folder = resolve_output_folder(spark, output, "sample_rehearsal_run")
    sample_df = sample_quotes(load_identified_quotes(spark, data_dir), fraction)
    reloaded_df = exports.read_export(
        spark, *exports.write_csv(sample_df, f"{folder}/sample")
    )
    raw_df = reloaded_df.select(*features.STUDY_INPUTS)
    return _run_study(raw_df, folder, regime_counts, years, quote_forest, daily_forest)


def study_from_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearSplit = STUDY_YEARS,
    regime_counts: Sequence[int] = regimes.SWEEP_K_VALUES,
    quote_forest: ForestSettings = STRESS_FOREST,
    daily_forest: ForestSettings = VOLATILITY_FOREST,
) -> DataFrame:
    """Resume the study from exported enriched quotes, reusing the stored indicators.

    Exports each classifier's predictions and returns one row of metrics per classifier and per
    regime count. `quality` is the test AUC or the silhouette score, respectively.
    """
    folder = resolve_output_folder(spark, output, "study_from_export")
    input_cols = [name for name in features.STUDY_INPUTS if name not in SIZE_COLUMNS]
    enriched_df = exports.read_enriched(
        spark, data_dir, [*input_cols, *INDICATORS, "market_phase"]
    )
    with working_copy(enriched_df) as quotes:
        tables = features.build_daily_tables_from_enriched(quotes)
        daily_df = materialize(features.build_complete_daily_rows(tables))
        thresholds = {
            "high_stress": labels.stress_threshold(tables.days),
            "high_vol": labels.high_vol_threshold(daily_df),
        }
        days = labels.with_stress_label(tables.days, thresholds["high_stress"])
        daily_df = labels.with_high_vol_label(daily_df, thresholds["high_vol"])
        experiments = study_experiments(
            quotes, days, daily_df, years, quote_forest, daily_forest
        )

        def run_classifier(name: str) -> list[tuple]:
            experiment = experiments[name]()
            path = f"{folder}/{name}_predictions"
            exports.write_predictions(experiment.predictions(), path, experiment.label)
            *counts, auc = experiment.figures()
            return [(name, *counts[:3], thresholds[experiment.label], None, auc)]

        def run_regime_sweep() -> list[tuple]:
            quote_count = days.agg(F.sum("quote_count")).first()[0]
            return [
                (
                    f"regimes_{row.k}",
                    quote_count,
                    None,
                    None,
                    None,
                    row.centers,
                    row.silhouette,
                )
                for row in _build_sweep_report(
                    days, regimes.fit_regime_range(days, regime_counts)
                )
            ]

        results = run_concurrently(
            spark,
            [
                *(partial(run_classifier, name) for name in experiments),
                run_regime_sweep,
            ],
        )
    return create_small_df(
        spark,
        [row for metric_rows in results for row in metric_rows],
        "model_name string, train_count bigint, test_count bigint, test_positives bigint,"
        " label_threshold double, centers array<array<double>>, quality double",
    )


def _run_study(
    raw_df: DataFrame,
    folder: str,
    regime_counts: Sequence[int],
    years: YearSplit,
    quote_forest: ForestSettings,
    daily_forest: ForestSettings,
) -> DataFrame:
    """Parse the files and build the daily tables once, then run the five exports concurrently."""
    spark = raw_df.sparkSession
    with working_copy(clean_quotes(raw_df)) as quotes:
        log_clean_count(quotes)
        tables = features.build_daily_tables(quotes)
        inputs = (
            quotes,
            labels.label_high_stress(tables.days),
            features.daily_features(tables),
        )
        experiments = study_experiments(*inputs, years, quote_forest, daily_forest)
        export_clusters = partial(
            _export_regimes, filter_model_days(tables.days), regime_counts
        )
        export_tasks = {
            "daily_sentiment": partial(_export_sentiment, tables.days),
            "regime_clusters_export": export_clusters,
            **{
                f"{name}_predictions": partial(_export_test, run)
                for name, run in experiments.items()
            },
        }
        summaries = run_concurrently(
            spark,
            [
                partial(export, f"{folder}/{name}")
                for name, export in export_tasks.items()
            ],
        )
    return create_small_df(
        spark,
        [(name, *summary) for name, summary in zip(export_tasks, summaries)],
        "export_name string, row_count bigint, day_count bigint, first_date date, last_date date,"
        " positive_count bigint, quality double",
    )


def _export_sentiment(days: DataFrame, path: str) -> tuple:
    return (
        *_summarize_export(
            days.sparkSession, exports.write_daily_sentiment(days, path)
        ),
        None,
    )


def _build_sweep_report(
    days: DataFrame, models: dict[int, regimes.RegimeModel]
) -> list[Row]:
    rows = sorted(regimes.compare_regime_models(days, models).collect())
    for row in rows:
        log.info(
            "%d regimes: silhouette %s, cost %.2f", row.k, row.silhouette, row.wcss
        )
    return rows


def _export_regimes(days: DataFrame, regime_counts: Sequence[int], path: str) -> tuple:
    models = regimes.fit_regime_range(
        days, list({*regime_counts, regimes.REGIME_COUNT})
    )
    silhouette_by_k = {
        row.k: row.silhouette for row in _build_sweep_report(days, models)
    }
    clustered_df = regimes.clustered_quotes(days, models[regimes.REGIME_COUNT])
    written = exports.write_clusters(clustered_df, path)
    return *_summarize_export(days.sparkSession, written), silhouette_by_k.get(
        regimes.REGIME_COUNT
    )


def _export_test(run: Callable[[], Experiment], path: str) -> tuple:
    experiment = run()
    written = exports.write_predictions(
        experiment.predictions(), path, experiment.label
    )
    test_auc = experiment.test_auc()
    log.info("Test AUC %s for %s", test_auc, path)
    return (
        *_summarize_export(experiment.scored.sparkSession, written, experiment.label),
        test_auc,
    )


def _summarize_export(
    spark: SparkSession, written: exports.ExportMetadata, label: str | None = None
) -> tuple:
    """Read an export back and return its row count, day count, date range and positive count."""
    positive_count = F.count_if(F.col(label) == 1) if label else F.lit(None)
    return (
        exports.read_export(spark, *written, line_ends=False)
        .agg(
            F.count("*"),
            F.count_distinct("quote_date"),
            F.min("quote_date"),
            F.max("quote_date"),
            positive_count,
        )
        .first()
    )
