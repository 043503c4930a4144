"""Tests for the tables, files and reports that jobs write in addition to their result."""

import duckdb
import pytest

from tests.support import connect, read_export


def read_stored_table(output_dir, name):
    return duckdb.sql(
        f"FROM read_parquet('{output_dir}/tables/{name}/v000001/**/*.parquet')"
    ).df()


def test_feature_tables_split_by_anchor(awkward_run):
    anchors_by_split = (
        read_stored_table(awkward_run("store_features").output_dir, "store_features")
        .groupby("split")
        .anchor
    )
    assert anchors_by_split.nunique().to_dict() == {
        "train": 21,
        "validation": 1,
        "test": 1,
    }
    assert anchors_by_split.max().dt.strftime("%m-%d").to_dict() == {
        "train": "07-26",
        "validation": "07-26",
        "test": "08-16",
    }


def test_page_lookup_export_preserves_edge_case_keys(awkward_run):
    run = awkward_run("page_series_prepare")
    export_pdf = read_export(run.output_dir, "page_ids").astype({"page_id": int})
    assert export_pdf.sort_values("page_id").page_key.tolist() == sorted(
        run.rows.page_key
    )
