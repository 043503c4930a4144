"""Tests that jobs with persisted tables can be interrupted and rerun without data loss or duplicates."""

import numpy as np
import pytest
from aislecast.plans import feature_tables
from tests.support import assert_same_rows, connect, read_report

# Synthetic feed lines; line 3 is intentionally malformed.
FEED_LINES = [
    (1, "a.csv", "id,date,store_nbr,item_nbr,unit_sales,onpromotion"),
    (2, "a.csv", "10,2017-01-02,1,1,4.5,True"),
    (3, "a.csv", "11;2017-01-03;1;1;2;False"),
    (4, "b.csv", "12,2017-01-02,1,1,6,"),
    (5, "b.csv", "13,2017-01-09,1,1,1,False"),
]
SALES = [
    (1, "2017-01-01", 1, 1, -2, False),
    (2, "2017-01-02", 1, 1, 3, True),
    (2, "2017-01-02", 1, 1, 3, True),
]


def simulate_uncommitted_write(df, path):
    """Write Parquet without a _SUCCESS marker, as if the job stopped after its tasks finished but before commit."""
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(path))


def test_training_frame_rerun_reuses_persisted_feature_blocks(
    spark, awkward_run, awkward_dir
):
    run = awkward_run("assemble_training_frame")
    rerun_df = feature_tables.assemble_training_frame(
        spark, awkward_dir, str(run.output_dir)
    )
    assert_same_rows(rerun_df.toArrow(), run.table)
    assert {path.name for path in run.output_dir.glob("tables/*/v*")} == {"v000001"}
    assert (
        read_report(run.output_dir, "rows_per_anchor")
        == run.rows.anchor.astype(str).value_counts().to_dict()
    )
