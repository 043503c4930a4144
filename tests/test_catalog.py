"""Tests for the analyst catalog: replacement on rerun, view freshness and recovery without a metastore."""

import pytest

from aislecast.plans import warehouse
from aislecast.sources.catalog import Namespace
from aislecast.sources.workspace import Workspace
from tests.support import read_export, read_report, write_tables

SALES = [
    (1, "2017-08-02", 1, 1, 4, True),
    (1, "2017-08-02", 1, 1, 4, True),
    (2, "2017-08-09", 1, 1, -1, True),
]
FUTURE = [(7, "2017-08-16", 1, 1, False), (8, "2017-08-17", 1, 1, False)]
FORECAST = [(7, "base", 2), (8, "base", None)]


def test_catalog_objects_are_replaced_restored_and_reflect_updates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", daily_sales=SALES, future_days=FUTURE, forecast_files=FORECAST
    )
    output_dir = tmp_path / "out"
    first_df, rerun_df = (
        warehouse.analyst_catalog(spark, data_dir, str(output_dir), namespace="review")
        for _ in range(2)
    )
    assert (
        first_df.collect()
        == rerun_df.collect()
        == [(1, 1, "p", 2, 2, 3, 2, 2, None, None, 1, 2)]
    )
    assert read_report(output_dir, "catalog_rows") == {
        "actual_and_forecast": 4,
        "continued_promotions": 0,
        "future_days": 2,
        "sales": 2,
        "wednesday_promoted_pairs": 1,
    }
    table_types = sorted(
        table.tableType
        for table in spark.catalog.listTables("review")
        if not table.isTemporary
    )
    assert table_types == ["EXTERNAL"] * 4 + ["VIEW"]

    # Simulate a new application without a metastore, which starts with an empty catalog.
    spark.sql("DROP DATABASE review CASCADE")
    promoted_query = "SELECT item_nbr FROM review.wednesday_promoted_pairs"
    warehouse.query_catalog(
        spark, str(output_dir), namespace="review", query=promoted_query
    )
    assert read_export(output_dir, "query").item_nbr.tolist() == ["1"]

    updated_sales_df = spark.sql(
        "SELECT * EXCEPT (onpromotion), row_id = 1 AS onpromotion FROM review.sales"
    )
    Namespace(Workspace(spark, output_dir), "review").replace_table(
        "sales", updated_sales_df
    )
    assert (
        spark.sql(promoted_query).isEmpty()
        and spark.newSession().sql(promoted_query).isEmpty()
    )


def test_replace_table_does_not_overwrite_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE owned")
    spark.range(3).write.saveAsTable("owned.sales")
    with pytest.raises(ValueError, match="not an external table"):
        Namespace(Workspace(spark, tmp_path), "owned").replace_table(
            "sales", spark.range(1)
        )
    assert spark.table("owned.sales").count() == 3


@pytest.mark.parametrize("name", ["", "a.b", "a`; DROP TABLE b", "../up"])
def test_namespace_rejects_invalid_identifier(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot name"):
        Namespace(Workspace(spark, tmp_path), name)
