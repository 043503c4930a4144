"""Tests for the packed-series operator, using slices of a dense NumPy array as the reference."""

from datetime import date

import numpy as np
import pytest

from aislecast.features import recent
from aislecast.features.channels import MEAN_SALES, SALES
from aislecast.functions import windows
from aislecast.operators.series import select_features, series_at
from aislecast.plans import window_features
from aislecast.timeline import DEFAULT_CYCLE, add_days
from tests.support import physical_plan

START, DAYS = date(2017, 1, 1), 200
# Chosen to cover different weekdays: consecutive origins are not a whole number of weeks apart.
ORIGINS = [90, 101, 167]


def histories() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(7)
    noise = rng.uniform(0.01, 9, DAYS)
    day = np.arange(DAYS)
    return {
        "dense": noise,
        "sparse": noise * (rng.random(DAYS) < 0.1),
        "constant": np.full(DAYS, 0.7),
        "nearly_flat": 9 + noise * 1e-4,
        "stopped": noise * (day < 60),
        "late": noise * (day > 150),
        "one_sale_on_a_window_edge": 1.0 * (day == 90 - 30),
        "only_after_the_axis": 1.0 * (day == DAYS - 1),
    }


def make_panel(spark, series):
    rows = [
        (name, add_days(START, day), float(value))
        for name in series
        for day, value in enumerate(series[name])
    ]
    nonzero_rows = [row for row in rows if row[-1]]
    return spark.createDataFrame(
        nonzero_rows + nonzero_rows[::3],
        "name string, salesdate date, log_sales double",
    )


def evaluate_features(panel_df, channels, features):
    df = series_at(
        panel_df,
        ["name"],
        channels,
        [add_days(START, origin) for origin in ORIGINS],
        back=80,
        ahead=16,
    )
    rows = select_features(df, ["name", "anchor"], features).collect()
    return {(row.name, (row.anchor - START).days): row for row in rows}


@pytest.mark.parametrize(("days", "shift"), [(3, 0), (30, 0), (64, -9)])
def test_window_statistics_match_numpy(spark, days, shift):
    channel, series = SALES.shift(shift), histories()
    features = {
        "mean": channel.mean(days),
        "median": windows.median(channel.last(days), days),
        "std": channel.deviation(days),
        "decay": channel.decayed_total(days),
        "weekday": channel.shift(2).weekday_mean(5),
        "sums": windows.central_moment_sums(channel.last(days), days),
    }
    actual = evaluate_features(
        make_panel(spark, series),
        [SALES, SALES.compounded, *recent.SHAPE_CHANNELS],
        features,
    )
    assert len(actual) == len(series) * len(ORIGINS)
    for (name, origin), row in actual.items():
        end = origin + shift
        window = series[name][end - days : end]
        is_constant = window.min() == window.max()
        expected = [
            window.mean(),
            np.median(window),
            0 if is_constant else window.std(ddof=1),
            window[::-1] @ 0.9 ** np.arange(days),
            series[name][end + 2 - 35 : end : 7].mean(),
        ]
        # No absolute tolerance: an empty window must give exactly 0.
        assert row[2:7] == pytest.approx(expected, rel=1e-10, abs=0), name
        expected_sums = [
            ((window - window.mean()) ** power).sum() for power in (2, 3, 4)
        ]
        assert row.sums == (
            None if is_constant else pytest.approx(expected_sums, rel=1e-7)
        ), name


def test_group_mean_averages_rows_per_day(spark):
    rows = [("group", add_days(START, 89), value) for value in (1.0, 2.0, 0.0)] + [
        ("group", add_days(START, 87), 5.0)
    ]
    panel_df = spark.createDataFrame(
        rows, "name string, salesdate date, log_sales double"
    )
    assert evaluate_features(panel_df, [MEAN_SALES], {"last": MEAN_SALES.last(3)})[
        "group", 90
    ].last == [5, 0, 1]


def test_window_features_use_two_shuffles_and_push_down_date_filter(spark, small_dir):
    plan = physical_plan(window_features.shifted_mean_features(spark, small_dir))
    assert plan.count("Exchange") == 2
    assert "GreaterThanOrEqual(salesdate" in plan
    assert "onpromotion" not in plan and "running_by_weekday" not in plan


def test_anchors_are_wednesdays_and_shorter_horizons_have_more_anchors():
    assert {anchor.weekday() for anchor in DEFAULT_CYCLE.seasonal_anchors()} == {2}
    assert [len(DEFAULT_CYCLE.staged_anchors(horizon)) for horizon in range(16)] == [
        10
    ] * 6 + [9] * 7 + [8] * 3
