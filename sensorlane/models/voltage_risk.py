"""Predict the probability that a healthy sensor reports low voltage within a day.

History before the cutoff is split into 24-hour periods aligned to the cutoff. Each day that ends with a healthy
reading is an example, labelled with whether the sensor reports low voltage the next day. The last day has no label
yet and is used for scoring.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlane.functions.time import DAY_MS, MICROS_PER_MS
from sensorlane.functions.values import LOW_VOLTAGE, is_low_voltage
from sensorlane.operators.series import TIME_ORDER, get_valid_measurements
from sensorlane.sources.workspace import materialize

# A larger voltage change between two hours indicates a battery replacement or a transient dip, not discharge.
_MAX_SMOOTH_STEP = 0.2
# The projected margin is clamped to this many volts from the threshold, as larger values add no information.
_DECISIVE_MARGIN = 0.15


def sensor_days(submissions: DataFrame, cutoff: datetime) -> DataFrame:
    """Build and materialize one example per sensor and day that ends with a healthy reading.

    Includes ``day`` (-1 is the last day before the cutoff), ``features`` and ``label`` (null if unknown).
    """
    days_from_cutoff = (F.unix_micros("sent_at") - F.unix_micros(F.lit(cutoff))) / (
        DAY_MS * MICROS_PER_MS
    )
    hourly = (
        get_valid_measurements(
            submissions.filter(F.col("sent_at") < F.lit(cutoff)), "voltage"
        )
        .withColumn("at", days_from_cutoff)
        .groupBy(
            "sensor_id",
            F.floor("at").alias("day"),
            F.floor(F.col("at") * 24).alias("hour"),
        )
        .agg(
            F.avg("at").alias("at"),
            F.avg("voltage").alias("mean"),
            F.min("voltage").alias("lowest"),
            F.max(F.struct(*TIME_ORDER, "voltage")).alias("last"),
        )
    )
    # Even hot sensors now have one row per hour, so the window functions need no skew handling.
    by_hour = Window.partitionBy("sensor_id").orderBy("hour")
    is_smooth = F.abs("step") <= _MAX_SMOOTH_STEP
    daily = (
        hourly.withColumns(
            {
                "step": F.col("mean") - F.lag("mean").over(by_hour),
                "elapsed": F.col("at") - F.lag("at").over(by_hour),
            }
        )
        .groupBy("sensor_id", "day")
        .agg(
            F.max("at").alias("last_at"),
            F.max("last")["voltage"].alias("last_voltage"),
            F.min("lowest").alias("lowest"),
            F.sum(F.when(is_smooth, F.col("step"))).alias("change"),
            F.sum(F.when(is_smooth, F.col("elapsed"))).alias("elapsed"),
            F.expr("avg(mean - lowest + greatest(-step, 0))").alias("unrest"),
        )
    )
    by_day = Window.partitionBy("sensor_id").orderBy("day")
    lookback = by_day.rangeBetween(-1, 0)
    volts_per_day = F.least(
        F.try_divide(F.sum("change").over(lookback), F.sum("elapsed").over(lookback)),
        F.lit(0.0),
    )
    margin = F.col("last_voltage") - LOW_VOLTAGE
    projected_margin = margin + volts_per_day * (F.col("day") + 2 - F.col("last_at"))
    features = F.array(
        F.greatest(
            F.least(projected_margin, F.lit(_DECISIVE_MARGIN)), F.lit(-_DECISIVE_MARGIN)
        ),
        F.least(margin, F.lit(1.0)),
        F.least("unrest", F.lit(_MAX_SMOOTH_STEP)),
    )
    label = F.max(is_low_voltage("lowest").cast("double")).over(
        by_day.rangeBetween(1, 1)
    )
    examples = daily.select(
        "sensor_id",
        "day",
        "last_voltage",
        features.alias("features"),
        label.alias("label"),
    )
    return materialize(examples.filter(~is_low_voltage("last_voltage")), "sensor-days")


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the labelled examples and save it to ``model_path``, which must not exist."""
    # One half-weight example per class acts as a weak prior, keeping the fit defined if a class is absent or both are.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "array(0D, 0D, 0D)", "double(id)", "0.5D"
    )
    training_set = (
        examples.filter("label is not null")
        .selectExpr("features", "label", "1D as weight")
        .union(prior)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=25, tol=1e-4
    )
    estimator.fit(
        training_set.withColumn("features", array_to_vector("features"))
    ).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Use the saved model to predict the ``risk`` for each sensor that was healthy at the end of the last day."""
    last_day = examples.filter("day = -1").select(
        "sensor_id", "last_voltage", array_to_vector("features").alias("features")
    )
    predictions = LogisticRegressionModel.load(model_path).transform(last_day)
    return predictions.select(
        "sensor_id", "last_voltage", vector_to_array("probability")[1].alias("risk")
    )
