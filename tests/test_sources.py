"""Tests for reading inputs, writing outputs and the CLI that wraps both."""

from datetime import date
from decimal import Decimal
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from aislecast import cli
from aislecast.plans import warehouse
from aislecast.sources import files
from aislecast.sources.tables import Tables
from aislecast.sources.workspace import Workspace
from tests.support import read_export, write_tables


def test_table_can_be_overwritten_from_itself_with_snapshot_isolation(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    assert workspace.load("numbers") is None
    original_df = workspace.store("numbers", spark.range(3))
    workspace.store("numbers", original_df.union(original_df))
    assert (original_df.count(), workspace.load("numbers").count()) == (3, 6)
    assert (
        workspace.stage(
            "numbers", lambda: pytest.fail("a finished stage was rebuilt")
        ).count()
        == 6
    )


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = spark.createDataFrame([], "frame string, id int")
    stored_df = Workspace(spark, tmp_path).store(
        "empty", empty_df, partition_by=["frame"]
    )
    assert (stored_df.dtypes, stored_df.count()) == (empty_df.dtypes, 0)


def test_csv_round_trip_is_exact(spark, tmp_path):
    rows = [
        (
            2**62,
            ' a,"b" \\',
            Decimal("-999999999999999.999"),
            0.1 + 0.2,
            date(1900, 1, 1),
            True,
        ),
        (1, "CAFÉ 茶", None, 1e-300, None, None),
    ]
    schema = "id bigint, name string, units decimal(18,3), ratio double, day date, flag boolean"
    df = spark.createDataFrame(rows, schema)
    assert sorted(
        Workspace(spark, tmp_path).export_and_read("rows", df, gzip=True).collect()
    ) == sorted(rows)


def test_reads_csv_input_tables(spark, tmp_path):
    lines = [
        "date,store,transactions",
        "2017-01-01,1,5",
        "2017-01-01,1,5",
        "2017-01-01,2,",
    ]
    (tmp_path / "store_traffic.csv").write_text("\n".join(lines))
    day = date(2017, 1, 1)
    assert sorted(Tables(spark, str(tmp_path)).read("store_traffic").collect()) == [
        (day, 1, 5),
        (day, 2, None),
    ]
    assert (
        Tables(spark, str(tmp_path), only_stores=[1]).raw("store_traffic").count() == 2
    )


def test_workspace_rejects_path_traversal_in_run_label(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot name a folder"):
        Workspace(spark, tmp_path).within("../elsewhere")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=context
    )
    assert files.get_shared_dir(configured_session) == "hdfs:///scratch"


def test_cli_stores_result_of_read_only_job(spark, small_dir, tmp_path):
    cli.main(["assortment_changes", "--data", small_dir, "--output", str(tmp_path)])
    assert Workspace(spark, tmp_path).load("assortment_changes").count() > 0


def test_exports_query_over_input_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", store_traffic=[("2017-01-01", store, 5) for store in (1, 1, 2)]
    )
    warehouse.export_query(
        spark,
        data_dir,
        str(tmp_path),
        query="SELECT sum(txn_count) AS total FROM store_traffic",
    )
    assert read_export(tmp_path, "query").total.tolist() == ["10"]


def test_jdbc_load_creates_table_and_fails_if_it_exists(spark, tmp_path):
    # An embedded Derby database in the test JVM stands in for the warehouse.
    spark.sparkContext.setSystemProperty("derby.system.home", str(tmp_path))
    data_dir = write_tables(
        tmp_path / "in",
        store_traffic=[("2017-01-01", store, None) for store in (1, 1, 2)],
    )
    load_table = partial(
        warehouse.load_into_database, spark, data_dir, table="store_traffic"
    )
    url = "jdbc:derby:memory:warehouse;create=true"
    assert sorted(load_table(url=url).collect()) == [
        (date(2017, 1, 1), 1, None),
        (date(2017, 1, 1), 2, None),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        load_table(url=url)
