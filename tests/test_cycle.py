"""Tests that shifting the input dates and forecast origin by N weeks only shifts the results by N weeks."""

from datetime import date
from math import log1p

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from aislecast.features.weekly import WeeklyCycle
from aislecast.plans import feature_tables, window_features
from aislecast.sources.schemas import SCHEMAS
from aislecast.sources.tables import Tables
from aislecast.timeline import DEFAULT_CYCLE, FORECAST_START, ForecastCycle, add_days
from tests.support import write_tables

# A 30-week shift moves the origin into the next year, which starts after the original holdout period.
DAYS = 210


def moved(table: pa.Table) -> pa.Table:
    def shift_dates(column: pa.ChunkedArray) -> pa.ChunkedArray:
        return pc.add(column.cast(pa.int32()), pa.scalar(DAYS, pa.int32())).cast(
            pa.date32()
        )

    return pa.table(
        [
            shift_dates(column) if column.type == pa.date32() else column
            for column in table
        ],
        table.column_names,
    )


def test_anchors_shift_with_origin():
    shifted_cycle = ForecastCycle(add_days(FORECAST_START, 7))
    assert shifted_cycle.seasonal_anchors() == [
        add_days(anchor, 7) for anchor in DEFAULT_CYCLE.seasonal_anchors()
    ]
    assert shifted_cycle.staged_anchors(13) == [
        add_days(anchor, 7) for anchor in DEFAULT_CYCLE.staged_anchors(13)
    ]
    assert (
        shifted_cycle.holdout_start,
        shifted_cycle.holdout_end,
        shifted_cycle.end,
    ) == (date(2017, 8, 2), date(2017, 8, 17), date(2017, 9, 7))


def test_weekly_anchors_cross_53_week_year_boundary(spark, small_dir):
    calendar_df = Tables(spark, small_dir).read("fiscal_weeks")
    cycle = WeeklyCycle.of(calendar_df, ForecastCycle(add_days(FORECAST_START, 7 * 22)))
    assert (cycle.holdout, cycle.forecast) == (201752, 201802)
    seasonal_weeks = [
        100 * year + week for year in (2015, 2016, 2017) for week in range(1, 5)
    ]
    assert sorted(row.wknum for row in cycle.anchors().collect()) == [
        *seasonal_weeks,
        *range(201744, 201753),
        201802,
    ]
    with pytest.raises(ValueError, match="no fiscal week starts on"):
        WeeklyCycle.of(calendar_df, ForecastCycle(add_days(FORECAST_START, 1)))


def test_summer_features_cover_four_summers_up_to_origin(spark, tmp_path):
    units_by_date = {
        "2014-07-01": 9,
        "2015-07-01": 1,
        "2018-06-01": 2,
        "2018-06-02": 4,
        "2018-07-01": 5,
    }
    sales = [
        (row_id, day, 1, 1, units, False)
        for row_id, (day, units) in enumerate(units_by_date.items())
    ]
    data_dir = write_tables(
        tmp_path, daily_sales=sales, future_days=[(9, "2018-08-15", 1, 1, False)]
    )
    rows = (
        window_features.summer_month_features(spark, data_dir, origin=date(2018, 8, 15))
        .orderBy("salesdate")
        .collect()
    )
    assert [(row.year_no, row.avg_june, row.avg_july) for row in rows] == [
        (2015, None, 1),
        *[(2018, 3, 5)] * 4,
    ]
    with pytest.raises(ValueError, match="origin in August"):
        window_features.summer_month_features(spark, data_dir, origin=date(2018, 3, 14))


def test_rejects_stages_persisted_for_different_origin(spark, awkward_run, awkward_dir):
    output_dir = str(awkward_run("assemble_training_frame").output_dir)
    with pytest.raises(ValueError, match="origin 2017-08-16"):
        feature_tables.assemble_training_frame(
            spark, awkward_dir, output_dir, origin=date(2017, 8, 23)
        )
