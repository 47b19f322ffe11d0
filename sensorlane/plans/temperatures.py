"""Temperature history jobs: long-term rollups, resampling, sensor fault detection and site comparisons."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane.functions.time import utc_date
from sensorlane.models import DEFAULT_CUTOFF, forecast
from sensorlane.operators import clipping, sites, temperature
from sensorlane.sources.divided import PartitionedFolder
from sensorlane.sources.tables import read_table
from sensorlane.sources.workspace import new_workspace

ROLLUP = (
    "sensor_id string, grain string, period_start timestamp, n_readings bigint, average double, lowest double, "
    "highest double, first_temperature double, last_temperature double"
)


def _tier_folder(spark: SparkSession, path: str, grain: str) -> PartitionedFolder:
    return PartitionedFolder(spark, f"{path}/{grain}", ROLLUP, "day")


def _write_tier(df: DataFrame, path: str, grain: str) -> DataFrame:
    """Write ``df`` partitioned by day (e.g. 20250305), rebalanced to avoid small files, and return the written rows."""
    date = utc_date("period_start")
    day = F.year(date) * 10_000 + F.month(date) * 100 + F.day(date)
    tier = _tier_folder(df.sparkSession, path, grain)
    return tier.read(
        tier.rewrite(
            df.withColumns({"grain": F.lit(grain), "day": day}).hint("rebalance", "day")
        )
    )


def write_rollups(submissions: DataFrame, path: str) -> None:
    """Write hourly and daily rollups to ``<path>/hour`` and ``<path>/day``, each partitioned by day.

    Only the days present in ``submissions`` are overwritten, each in full, so pass complete days. A day's new version
    is committed with an atomic rename. The previous version is no longer read but is not deleted.
    """
    hourly = _write_tier(temperature.rollup_hourly(submissions), path, "hour")
    _write_tier(temperature.rollup_daily(hourly), path, "day")


def read_rollups(
    spark: SparkSession, path: str, days: Collection[int] | None = None
) -> DataFrame:
    """Read both tiers written to ``path`` by ``write_rollups``, optionally limited to ``days`` (e.g. 20250305)."""
    return (
        _tier_folder(spark, path, "hour")
        .read(days)
        .union(_tier_folder(spark, path, "day").read(days))
    )


def temperature_rollups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Downsample the history into stored hourly and daily rollups, and return both.

    Rollups are retained longer than raw readings. A rerun on the same ``store_dir`` overwrites only the days it covers.
    """
    path = store_dir or new_workspace(spark, "temperature-rollups")
    write_rollups(read_table(spark, data_dir, "sensor_submissions"), path)
    return read_rollups(spark, path)


def time_weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted daily means, which are not biased by bursts or gaps in reporting.

    Each temperature is carried forward until the next reading, for at most three hours. ``covered_ms`` is how much of
    the day the mean covers.
    """
    return temperature.time_weighted_means(
        read_table(spark, data_dir, "sensor_submissions")
    )


def resample_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperature to an hourly grid, interpolating across gaps of up to six hours.

    The common grid makes sensors comparable. Longer gaps are not filled, and values are never extrapolated.
    """
    return temperature.resample(read_table(spark, data_dir, "sensor_submissions"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors by finding runs of five or more consecutive identical temperatures.

    Reporting gaps and invalid temperatures do not break a run.
    """
    return temperature.find_stuck_runs(
        read_table(spark, data_dir, "sensor_submissions")
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than five degrees from their centered five-reading rolling median.

    A sensor's first two and last two readings have incomplete windows and are never flagged.
    """
    return temperature.find_spikes(read_table(spark, data_dir, "sensor_submissions"))


def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's normal range by iterative sigma clipping at three standard deviations.

    Each iteration narrows the range and exposes milder outliers. Stops on convergence or after ten iterations.
    """
    return clipping.clipped_baselines(read_table(spark, data_dir, "sensor_submissions"))


def temperature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily 5th to 95th percentile band, which is robust to spikes and error codes.

    Sensors are attributed to their current site. The count is exact; percentiles are approximate.
    """
    submissions = read_table(spark, data_dir, "sensor_submissions")
    return sites.daily_band(submissions, read_table(spark, data_dir, "allowed_changes"))


def _read_site_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    submissions = read_table(spark, data_dir, "sensor_submissions")
    return sites.site_cells(submissions, read_table(spark, data_dir, "allowed_changes"))


def site_peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily deviation from its site median, to detect misplaced or drifting sensors.

    Compares hourly means, using only hours in which at least three of the site's sensors reported.
    """
    return sites.daily_peer_deviation(_read_site_cells(spark, data_dir))


def sensor_offset_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's constant offset relative to its site, even when sensors report at different hours.

    Subtract ``offset_degrees`` from a sensor's readings to calibrate them. A sensor without peers gets 0.
    """
    return sites.calibrate_offsets(_read_site_cells(spark, data_dir))


def temperature_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each sensor's hourly mean temperature for the 24 hours from ``cutoff``, training on earlier data.

    A sensor needs at least 24 readings before the cutoff to get a forecast.
    """
    return forecast.forecast_next_day(
        read_table(spark, data_dir, "sensor_submissions"), cutoff
    )
