"""End-to-end stress model, which can be saved after fitting and loaded in a later run."""

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from chainmood.models.classifiers import Classifier
from chainmood.models.scaling import Scaling
from chainmood.operators.sentiment import compute_daily_sentiment
from chainmood.sources.files import read_json, write_json


@dataclass(frozen=True)
class StressModel:
    """A logistic classifier and the size threshold used to compute its large-trade share feature."""

    classifier: Classifier
    size_threshold: int | None

    def score_days(self, quotes: DataFrame) -> DataFrame:
        """Derive each day's predictors from clean quotes just as in training, and score them."""
        days = compute_daily_sentiment(quotes, self.size_threshold)
        predictors = days.select("quote_date", "quote_count", *self.classifier.features)
        return self.classifier.score(predictors).drop("raw_score")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Overwrite the model in `model_dir`. No model can be loaded until the save completes."""
        write_json(spark, f"{model_dir}/settings.json", None)
        if self.classifier.model is not None:
            self.classifier.model.write().overwrite().save(f"{model_dir}/logistic")
        settings = {
            "size_threshold": self.size_threshold,
            "scaling": asdict(self.classifier.scaling),
            "fitted": self.classifier.model is not None,
        }
        write_json(spark, f"{model_dir}/settings.json", settings)

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        return read_json(spark, f"{model_dir}/settings.json") is not None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "StressModel":
        settings = read_json(spark, f"{model_dir}/settings.json")
        if settings is None:
            raise FileNotFoundError(f"No stress model is saved in {model_dir}")
        scaling = Scaling(**settings["scaling"])
        model = (
            LogisticRegressionModel.load(f"{model_dir}/logistic")
            if settings["fitted"]
            else None
        )
        return cls(
            Classifier(scaling.columns, model, scaling), settings["size_threshold"]
        )
