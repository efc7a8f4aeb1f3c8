"""End-to-end daily volatility model, which can be saved after fitting and loaded in a later run."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from chainmood.execution import materialize
from chainmood.models.classifiers import Classifier, ForestSettings
from chainmood.models.experiments import VOLATILITY_FOREST, fit_volatility_forest
from chainmood.operators.features import (
    DailyTables,
    build_complete_daily_rows,
    build_daily_tables_at_threshold,
)
from chainmood.operators.labels import (
    STUDY_YEARS,
    YearSplit,
    high_vol_threshold,
    split_by_year,
    with_high_vol_label,
)
from chainmood.operators.large_trades import size_threshold
from chainmood.operators.merging import exclude_changed_keys
from chainmood.sources.files import read_json, write_json
from chainmood.sources.stores import DailySummary


@dataclass(frozen=True)
class VolatilityModel:
    """A random forest with its trade size and label thresholds and historical daily tables."""

    classifier: Classifier
    size_threshold: int | None
    label_threshold: float | None
    history: DailyTables

    @classmethod
    def fit(
        cls,
        quotes: DataFrame,
        years: YearSplit = STUDY_YEARS,
        settings: ForestSettings = VOLATILITY_FOREST,
    ) -> "VolatilityModel":
        """Compute the thresholds from all clean quotes and fit the forest on the training years."""
        size_cutoff = size_threshold(quotes)
        history = build_daily_tables_at_threshold(quotes, size_cutoff)
        features = materialize(build_complete_daily_rows(history))
        label_cutoff = high_vol_threshold(features)
        train, _ = split_by_year(with_high_vol_label(features, label_cutoff), years)
        return cls(
            fit_volatility_forest(train, settings=settings),
            size_cutoff,
            label_cutoff,
            history,
        )

    def score_new_days(self, quotes: DataFrame) -> DataFrame:
        """Compute features, labels and scores from clean quotes for dates not in the history.

        Daily returns also use the historical prices, so the first new day has a return too.
        """
        new_quotes = exclude_changed_keys(quotes, self.history.days, ["quote_date"])
        new_tables = build_daily_tables_at_threshold(new_quotes, self.size_threshold)
        features = build_complete_daily_rows(
            DailyTables(new_tables.days, self.history.prices.union(new_tables.prices))
        )
        labelled = with_high_vol_label(features, self.label_threshold)
        return self.classifier.score(labelled).drop("raw_score")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Overwrite the model in `model_dir`. No model can be loaded until the save completes."""
        write_json(spark, f"{model_dir}/settings.json", None)
        DailySummary(spark, f"{model_dir}/history").replace(self.history)
        if self.classifier.model is not None:
            self.classifier.model.write().overwrite().save(f"{model_dir}/forest")
        settings = {
            "features": self.classifier.features,
            "size_threshold": self.size_threshold,
            "label_threshold": self.label_threshold,
            "fitted": self.classifier.model is not None,
        }
        write_json(spark, f"{model_dir}/settings.json", settings)

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        return read_json(spark, f"{model_dir}/settings.json") is not None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "VolatilityModel":
        settings = read_json(spark, f"{model_dir}/settings.json")
        if settings is None:
            raise FileNotFoundError(f"No volatility model is saved in {model_dir}")
        path = f"{model_dir}/forest"
        model = (
            RandomForestClassificationModel.load(path) if settings["fitted"] else None
        )
        return cls(
            Classifier(settings["features"], model),
            settings["size_threshold"],
            settings["label_threshold"],
            DailySummary(spark, f"{model_dir}/history").read(),
        )
