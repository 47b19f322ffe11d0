"""Tests for model accuracy on the held-out day and robustness to injected faults."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlane.models import DEFAULT_CUTOFF
from sensorlane.plans.batteries import low_voltage_risk_model
from sensorlane.plans.temperatures import temperature_forecast
from sensorlane.sources.tables import read_table
from tests.support import at, collect_sorted_rows, run_sql, write_tables


def load_measurement_history(data_dir: str, measurement: str) -> pd.DataFrame:
    query = f"SELECT DISTINCT * FROM sensor_submissions WHERE sensor_id IS NOT NULL AND isfinite({measurement})"
    return run_sql(data_dir, f"{query} ORDER BY sent_at, submission_id").to_pandas()


def test_risk_model_meets_auc_and_brier_thresholds_on_held_out_day(
    spark, medium_tables
):
    rows = load_measurement_history(medium_tables, "voltage")
    day_offset = (rows["sent_at"] - DEFAULT_CUTOFF).dt.days
    last_voltage = rows[day_offset == -1].groupby("sensor_id")["voltage"].last()
    scored = (
        low_voltage_risk_model(spark, medium_tables)
        .toArrow()
        .to_pandas()
        .set_index("sensor_id")
    )
    assert scored["last_voltage"].to_dict() == last_voltage[last_voltage >= 3].to_dict()

    labels = rows[day_offset == 0].groupby("sensor_id")["voltage"].min() < 3
    risk, labels = scored["risk"].align(labels, join="inner")
    roc_auc = (risk.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert roc_auc >= 0.9
    assert ((risk - labels) ** 2).mean() < 0.6 * labels.var(ddof=0)


def test_forecast_beats_mean_baseline_on_held_out_day(spark, medium_tables):
    rows = load_measurement_history(medium_tables, "temperature")
    train = rows[rows["sent_at"] < DEFAULT_CUTOFF].groupby("sensor_id")["temperature"]
    forecasts = temperature_forecast(spark, medium_tables).toArrow().to_pandas()
    assert forecasts.groupby("sensor_id").size().to_dict() == dict.fromkeys(
        train.size()[lambda n: n >= 24].index, 24
    )

    actuals = rows.groupby(
        ["sensor_id", rows["sent_at"].dt.floor("h").rename("hour_start")]
    )["temperature"].mean()
    joined = forecasts.merge(actuals.reset_index())
    baseline_mae = (
        (joined["sensor_id"].map(train.mean()) - joined["temperature"]).abs().mean()
    )
    assert (
        joined["forecast"] - joined["temperature"]
    ).abs().mean() <= 0.6 * baseline_mae


@pytest.mark.parametrize("job", [low_voltage_risk_model, temperature_forecast])
def test_no_leakage_from_rows_at_or_after_cutoff(spark, odd_tables, tmp_path, job):
    train = read_table(spark, odd_tables, "sensor_submissions").where(
        F.col("sent_at") < F.lit(DEFAULT_CUTOFF)
    )
    actual = collect_sorted_rows(job(spark, odd_tables))
    expected = collect_sorted_rows(
        job(
            spark, write_tables(tmp_path, sensor_submissions=collect_sorted_rows(train))
        )
    )
    assert actual and [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-9
    )


def test_risk_is_defined_without_labelled_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, sensor_submissions=[(1, at(-90_000), "new", 20.0, 3.3)]
    )
    assert collect_sorted_rows(low_voltage_risk_model(spark, data_dir)) == [
        ("new", 3.3, pytest.approx(0.5))
    ]


@pytest.mark.parametrize("errors", [[1.7e308, 1.7e308], [3.4e38]])
def test_forecast_is_robust_to_extreme_outliers(spark, tmp_path, errors):
    timestamps = [DEFAULT_CUTOFF - timedelta(hours=hours) for hours in range(1, 49)]
    readings = [
        *((ts, 20.0) for ts in timestamps),
        *((timestamps[5], error) for error in errors),
    ]
    submissions = [
        (i, ts, "a", temperature, 3.5) for i, (ts, temperature) in enumerate(readings)
    ]
    forecasts = temperature_forecast(
        spark, write_tables(tmp_path, sensor_submissions=submissions)
    ).collect()
    assert [row.forecast for row in forecasts] == pytest.approx([20] * 24, abs=0.2)
