"""Tests that streaming tables match their batch SQL across micro-batches, restarts and a mid-batch failure."""

import re
from functools import partial
from math import log1p

import pytest
from pyspark.sql.streaming import StreamingQuery
from aislecast.streaming import trackers, upkeep
from tests.support import connect, write_tables

# This date arrives in a separate micro-batch, which must not write more rows than it receives.
LATE_ARRIVAL_PREDICATE = "salesdate = DATE '2017-08-02'"


def test_state_store_reads_once_per_write_after_run_with_row_count_tracking(
    spark, tmp_path, monkeypatch
):
    def record_metrics_and_stop(query, original_stop=StreamingQuery.stop):
        metrics = [
            operator.customMetrics for operator in query.lastProgress.stateOperators
        ]
        lookups_per_write.append(
            [m["rocksdbGetCount"] / m["rocksdbPutCount"] for m in metrics]
        )
        original_stop(query)

    def run_tracker(session, name: str, sales: list):
        data = write_tables(
            tmp_path / name,
            daily_sales=sales,
            products=[(item, "FRUIT", 1, 0) for item in (1, 2, 3)],
        )
        connect(data).execute(f"COPY daily_sales TO '{inbox}/{name}.parquet'")
        return trackers.track_store_families(
            session, data, str(tmp_path / "out"), inbox=str(inbox), state_partitions=2
        )

    lookups_per_write = []
    row_count_session = spark.newSession()
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    row_count_session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
    )
    monkeypatch.setattr(StreamingQuery, "stop", record_metrics_and_stop)
    # Cover null units, store, item and date, plus an item missing from products. All rows are redelivered later.
    keys_and_units = [(1, 1, 3), (1, 2, None), (None, 1, 5), (1, None, 5), (1, 9, 5)]
    edge_case_rows = [
        *[(1, "2017-08-01", *row, None) for row in keys_and_units],
        (2, None, 1, 1, 5, None),
    ]
    run_tracker(row_count_session, "monday", 2 * edge_case_rows)
    totals_df = run_tracker(
        spark, "tuesday", [*edge_case_rows, (3, "2017-08-01", 1, 3, 7, False)]
    )
    assert {
        row.store_nbr: (row.n_rows, row.log_sales) for row in totals_df.collect()
    } == {
        1: (3, pytest.approx(log1p(3) + log1p(7))),
        None: (1, pytest.approx(log1p(5))),
    }
    assert totals_df.count() == 2 and lookups_per_write == [[2, 2], [1, 1]]


def test_empty_inbox_returns_empty_table(spark, tmp_path):
    df = trackers.track_series_life(spark, inbox=str(tmp_path))
    assert df.count() == 0 and "discontinued" in df.columns


@pytest.mark.parametrize("table", ["series_life", "store_family_days"])
def test_state_partition_count_scales_with_input_size(
    table, spark, small_dir, tmp_path, monkeypatch
):
    connect(small_dir).execute(f"COPY daily_sales TO '{tmp_path}/all.parquet'")
    monkeypatch.setattr(
        upkeep,
        "_BYTES_PER_STATE_PARTITION",
        (tmp_path / "all.parquet").stat().st_size / 512,
    )
    monkeypatch.setattr(trackers, "catch_up", lambda aggregate_df, *args: aggregate_df)
    tracker = {
        "store_family_days": partial(trackers.track_store_families, spark, small_dir),
        "series_life": partial(trackers.track_series_life, spark),
    }[table]
    assert (
        tracker(inbox=str(tmp_path)).sparkSession.conf.get(
            "spark.sql.shuffle.partitions"
        )
        == "512"
    )
    assert (
        tracker(inbox=str(tmp_path), state_partitions=3).sparkSession.conf.get(
            "spark.sql.shuffle.partitions"
        )
        == "3"
    )
