"""Tests for the feed-to-forecast pipeline, which applies corrections exactly once, even after an interrupted run."""

from math import log1p

import pytest
from pyspark.sql import DataFrameWriter

from aislecast.plans import delivery
from tests.support import physical_plan, write_tables

# Item 1 sells 3 units a day. Item 2 was last sold in June, and counts as discontinued.
SALES = [(day, f"2017-08-{day:02d}", 1, 1, 3, False) for day in range(9, 16)] + [
    (1, "2017-06-07", 1, 2, 8, False)
]
FUTURE = [(101, "2017-08-16", 1, 1, False), (102, "2017-08-16", 1, 2, False)]
# Synthetic feed lines; line 3 is intentionally malformed.
FEED_LINES = [
    (1, "a.csv", "id,date,store_nbr,item_nbr,unit_sales,onpromotion"),
    (2, "a.csv", "9,2017-08-09,1,1,300,False"),
    (3, "a.csv", "20,2017-08-32,1,1,5,False"),
    (4, "b.csv", "9,2017-08-09,1,1,30,False"),
    (5, "b.csv", "10,2017-08-10,1,1,3,False"),
    (6, "b.csv", "21,2017-08-15,1,2,8,False"),
]


def test_shared_forecast_inputs_are_computed_once(spark, tmp_path, monkeypatch):
    def record_plan(writer, df, original_init=DataFrameWriter.__init__):
        plans.append(physical_plan(df))
        original_init(writer, df)

    plans, session = [], spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    delivery.feed_to_forecast(
        session,
        write_tables(
            tmp_path, daily_sales=SALES, future_days=FUTURE, sales_feed=FEED_LINES
        ),
    )

    june_scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and "part=201706" in line
    ]
    # One scan for the last sale date of each store-item pair and one for the trading days.
    assert (
        sum(
            "unit_sales" not in scan and "onpromotion" not in scan
            for scan in june_scans
        )
        == 2
    )
    assert sum("promo_start" in plan for plan in plans) == 1


# Duplicates and rows with a null store, item or units. The last row is the only record for its date.
EDGE_CASE_SALES = [
    *SALES,
    *SALES,
    (2, "2017-06-07", None, 3, 8, False),
    (2, "2015-01-05", 1, 4, None, None),
    (3, "2017-08-08", 1, None, 8, None),
]
# Synthetic late-arriving feed lines: a new trading day and a new store-item pair whose only sale is years old.
LATE_FEED_LINES = [
    *FEED_LINES,
    (7, "c.csv", "22,2017-08-07,1,1,4,"),
    (8, "c.csv", "23,2014-03-03,2,1,4,True"),
]
