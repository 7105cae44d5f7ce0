"""Next-hour models for a station's mean stock and its probability of running nearly empty.

Both use the state at the end of the previous hour and the station's seasonal statistics for that hour of day.
They are linear models on a few features, so fitting only needs sums over the examples. Stations unseen in
training get zero-valued seasonal features.
"""

import json
import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import ClassVar

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docklake.functions import utc
from docklake.functions.measures import SHORTAGE_MARGIN
from docklake.session import materialize
from docklake.sinks.parquet import replace_table
from docklake.storage import Storage

log = logging.getLogger(__name__)

# Train/test split: rows before this timestamp are used for training, the rest for testing.
DEFAULT_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)

# Pseudo-count that shrinks the seasonal features towards zero, to avoid overfitting small samples.
PRIOR_EXAMPLES = 2.0
RIDGE_PENALTY = 1e-4

_SEASONAL_KEY = ["station_id", "hour"]


def _next_hour_features(observations: DataFrame) -> DataFrame:
    """Build next-hour features for each observed station-hour, with the next observed hour in ``next``."""
    hourly = observations.groupBy(
        "station_id", utc.floor_to("ts_utc", utc.HOUR).alias("start")
    ).agg(
        F.avg("bikes").alias("mean"),
        (F.min("bikes") <= SHORTAGE_MARGIN).alias("short"),
        F.max(F.struct("ts_utc", "bikes", "capacity")).alias("last"),
    )
    # Each window partition has one row per hour, regardless of how often the station reports.
    station_window = Window.partitionBy("station_id").orderBy("start")
    next_hour_start = utc.plus_seconds("start", utc.HOUR)
    return hourly.select(
        "station_id",
        next_hour_start.alias("hour_start"),
        utc.hour_of_day(next_hour_start).alias("hour"),
        F.col("mean").alias("previous_bikes"),
        F.col("short").alias("was_short"),
        F.col("last.bikes").cast("double").alias("last_bikes"),
        F.col("last.capacity").cast("double").alias("capacity"),
        (utc.seconds_between("last.ts_utc", next_hour_start) / utc.HOUR).alias(
            "staleness"
        ),
        F.lead(F.struct("start", "mean", "short")).over(station_window).alias("next"),
    )


def _with_labels(features: DataFrame) -> DataFrame:
    return features.withColumns(
        {"actual_bikes": F.col("next.mean"), "is_short": F.col("next.short")}
    ).drop("next")


def hourly_examples(observations: DataFrame) -> DataFrame:
    """Return a labelled example for each observed station-hour whose preceding hour also has readings."""
    return _with_labels(
        _next_hour_features(observations).filter(
            F.col("next.start") == F.col("hour_start")
        )
    )


def next_hour_examples(observations: DataFrame) -> DataFrame:
    """Return an example with null labels for the hour after each station's latest reading."""
    return _with_labels(
        _next_hour_features(observations).filter(F.col("next").isNull())
    )


def _seasonal_terms() -> dict[str, Column]:
    """Return each example's contribution to the seasonal statistics for its station and hour of day."""
    return {
        "examples": F.lit(1.0),
        "change_sum": F.col("actual_bikes") - F.col("last_bikes"),
        "level_sum": F.col("actual_bikes"),
        "short_sum": F.col("is_short").cast("double"),
    }


def _with_seasonal_features(
    examples: DataFrame, seasonal_stats: DataFrame, *, leave_own_out: bool
) -> DataFrame:
    """Add the seasonal mean change (``drift``), mean reversion (``pull``) and shortage rate (``short_share``).

    Training must set ``leave_own_out`` to exclude each example's own contribution and avoid target leakage.
    """
    totals = {
        name: F.coalesce(name, F.lit(0.0)) - (term if leave_own_out else 0.0)
        for name, term in _seasonal_terms().items()
    }
    smoothed_count = totals["examples"] + PRIOR_EXAMPLES
    return examples.join(seasonal_stats, _SEASONAL_KEY, "left").withColumns(
        {
            "drift": totals["change_sum"] / smoothed_count,
            "pull": (totals["level_sum"] - totals["examples"] * F.col("last_bikes"))
            / smoothed_count,
            "short_share": totals["short_sum"] / smoothed_count,
            "trend": F.col("last_bikes") - F.col("previous_bikes"),
        }
    )


@dataclass(frozen=True)
class NextHourModel(ABC):
    """A model persisted in a directory, with its weights as JSON and its seasonal statistics as a table."""

    spark: SparkSession
    path: str

    name: ClassVar[str]

    def train(self, examples: DataFrame) -> None:
        """Fit the model and save it. Without examples all its weights are 0."""
        sums = (F.sum(term).alias(name) for name, term in _seasonal_terms().items())
        seasonal_stats = replace_table(
            examples.groupBy(_SEASONAL_KEY).agg(*sums), f"{self.path}/habits"
        )
        features = self._features()
        intercept, weights = 0.0, [0.0] * len(features)
        if not seasonal_stats.isEmpty():
            # Materialize because the estimator rescans its input, and its row validation duplicates the expressions.
            training = materialize(
                _with_seasonal_features(
                    examples, seasonal_stats, leave_own_out=True
                ).select(
                    self._label().alias("label"),
                    *(value.alias(name) for name, value in features.items()),
                )
            )
            model = self._estimator().fit(
                training.withColumn("features", array_to_vector(F.array(*features)))
            )
            intercept = model.intercept
            weights = model.coefficients.toArray().tolist()
        self._save("weights", {"intercept": intercept, **dict(zip(features, weights))})

    def predict(self, examples: DataFrame) -> DataFrame:
        """Apply the saved model to the output of ``hourly_examples`` or ``next_hour_examples``."""
        weights = json.loads(Storage(self.spark).read_text(f"{self.path}/weights.json"))
        seasonal_stats = self.spark.read.parquet(f"{self.path}/habits")
        score = sum(
            (value * weights[name] for name, value in self._features().items()),
            F.lit(weights["intercept"]),
        )
        featurized = _with_seasonal_features(
            examples, seasonal_stats, leave_own_out=False
        )
        return featurized.select("station_id", "hour_start", *self._output(score))

    def backtest(
        self, observations: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
    ) -> DataFrame:
        """Train on the hours that end by ``cutoff`` and predict those that start at or after it.

        Test metrics are logged and saved for both the model and a no-change baseline.
        """
        examples = materialize(hourly_examples(observations))
        self.train(examples.filter(utc.plus_seconds("hour_start", utc.HOUR) <= cutoff))
        predictions = materialize(
            self.predict(examples.filter(F.col("hour_start") >= cutoff))
        )
        metrics = self.quality(predictions)
        self._save("quality", metrics)
        log.info("Test quality of %s: %s", self.path, metrics)
        return predictions

    def _save(self, name: str, content: dict) -> None:
        Storage(self.spark).write_text(
            f"{self.path}/{name}.json", json.dumps(content, indent=2)
        )

    @abstractmethod
    def quality(self, predictions: DataFrame) -> dict[str, float | None]:
        """Return evaluation metrics for the model and the no-change baseline."""

    @abstractmethod
    def _features(self) -> dict[str, Column]: ...

    @abstractmethod
    def _label(self) -> Column: ...

    @abstractmethod
    def _estimator(self) -> Estimator: ...

    @abstractmethod
    def _output(self, score: Column) -> list[Column | str]: ...


class StockForecast(NextHourModel):
    """Forecasts the hour's mean stock, as a change from the last reading."""

    name = "stock_forecast"

    def quality(self, predictions: DataFrame) -> dict[str, float | None]:
        """Return the RMSE of the model and the no-change baseline."""
        forecast_cols = {
            "model_rmse": "predicted_bikes",
            "no_change_rmse": "previous_bikes",
        }
        errors = {
            name: F.col(forecast) - F.col("actual_bikes")
            for name, forecast in forecast_cols.items()
        }
        metrics = [
            F.sqrt(F.avg(error**2)).alias(name) for name, error in errors.items()
        ]
        return predictions.agg(*metrics).first().asDict()

    def _features(self) -> dict[str, Column]:
        base_features = {name: F.col(name) for name in ("trend", "drift", "pull")}
        return base_features | {"unseen_drift": F.col("drift") * F.col("staleness")}

    def _label(self) -> Column:
        return F.col("actual_bikes") - F.col("last_bikes")

    def _estimator(self) -> Estimator:
        return LinearRegression(solver="normal", regParam=RIDGE_PENALTY)

    def _output(self, score: Column) -> list[Column | str]:
        capped = F.least(
            F.col("last_bikes") + score, F.greatest("capacity", "last_bikes")
        )
        return [
            "previous_bikes",
            "actual_bikes",
            F.round(F.greatest(capped, F.lit(0.0)), 4).alias("predicted_bikes"),
        ]


class ShortageRisk(NextHourModel):
    """Predicts the probability that any reading in the hour shows at most one bike."""

    name = "shortage_risk"

    def quality(self, predictions: DataFrame) -> dict[str, float | None]:
        """Return the ROC AUC of the model and the no-change baseline. Values are None unless both classes occur."""
        score_cols = {"model_auc": "probability", "no_change_auc": "was_short"}
        if predictions.select("is_short").distinct().count() < 2:
            return dict.fromkeys(score_cols)
        scores = predictions.select(
            [F.col(name).cast("double") for name in ("is_short", *score_cols.values())]
        )
        return {
            name: BinaryClassificationEvaluator(
                rawPredictionCol=score_col, labelCol="is_short"
            ).evaluate(scores)
            for name, score_col in score_cols.items()
        }

    def _features(self) -> dict[str, Column]:
        # Use a log scale: going from two bikes to three matters far more than going from twenty to twenty-one.
        def log_scale(bikes: Column) -> Column:
            return F.log1p(F.greatest(bikes, F.lit(0.0)))

        last_bikes = F.col("last_bikes")
        return {
            "last": log_scale(last_bikes),
            "after_trend": log_scale(last_bikes + F.col("trend")),
            "after_drift": log_scale(last_bikes + F.col("drift")),
            "after_pull": log_scale(last_bikes + F.col("pull")),
            "size": log_scale(F.col("capacity")),
            "short_share": F.col("short_share"),
            "was_short": F.col("was_short").cast("double"),
        }

    def _label(self) -> Column:
        return F.col("is_short").cast("double")

    def _estimator(self) -> Estimator:
        return LogisticRegression(family="binomial", regParam=RIDGE_PENALTY, maxIter=25)

    def _output(self, score: Column) -> list[Column | str]:
        return [
            "was_short",
            "is_short",
            F.round(1 / (1 + F.exp(-score)), 6).alias("probability"),
        ]
