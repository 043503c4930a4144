"""Tests for the correctness and I/O cost of KeyedTable upserts and reads."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from aislecast.sources.partitioned import KeyedTable
from aislecast.sources.workspace import Workspace
from tests.support import physical_plan

KEYS = ["item_nbr", "salesdate"]
SCHEMA = "item_nbr long, salesdate date, units long"


def get_parquet_bytes(directory) -> int:
    return sum(path.stat().st_size for path in directory.rglob("*.parquet"))


def test_upsert_writes_only_changed_rows_and_reads_prune_partitions(spark, tmp_path):
    df = spark.range(240_000).select(
        F.col("id").alias("item_nbr"),
        F.make_date(F.lit(2016), F.col("id") % 12 + 1, F.lit(5)).alias("salesdate"),
        F.xxhash64("id").alias("units"),
    )
    table = KeyedTable.open_or_create(Workspace(spark, tmp_path), "stock", KEYS, df)
    base_bytes = get_parquet_bytes(tmp_path)
    table = table.append(
        df.filter("item_nbr < 120").withColumn("units", F.lit(7).cast("long"))
    )
    assert (
        len(table.manifest["changes"][0]["rows"]) == 12
        and get_parquet_bytes(tmp_path) - base_bytes < base_bytes / 500
    )
    assert table.read().selectExpr("count(*)", "count_if(units = 7)").first() == (
        240_000,
        120,
    )
    assert "Exchange hashpartitioning" not in physical_plan(table.read())

    date_range_df = table.between(date(2016, 3, 6), date(2016, 4, 5))
    assert {path.split("/")[-2] for path in date_range_df.inputFiles()} == {
        "part=201603",
        "part=201604",
        "v000002",
    }
    assert date_range_df.selectExpr("count(*)", "count_if(units = 7)").first() == (
        20_000,
        10,
    )
    assert table.append(df.limit(0)) == table


def test_open_missing_table_raises_with_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="holds no table 'stock'"):
        KeyedTable.open(Workspace(spark, tmp_path), "stock")


def test_since_separates_unchanged_rows_before_and_after_compaction(spark, tmp_path):
    january_rows = [(item, date(2017, 1, 1), 0) for item in range(9)]
    february_rows = [(item, date(2017, 2, 1), 0) for item in range(2)]
    changes = [(0, date(2017, month, 1), 5) for month in (1, 2, 3)]
    duplicated_df = spark.createDataFrame(2 * (january_rows + february_rows), SCHEMA)
    initial_table = KeyedTable.open_or_create(
        Workspace(spark, tmp_path), "stock", KEYS, duplicated_df
    )
    table = initial_table.append(spark.createDataFrame(changes, SCHEMA))
    assert [sorted(df.collect()) for df in table.since(initial_table)] == [
        sorted(january_rows[1:] + february_rows[1:]),
        changes,
    ]
    assert [sorted(df.collect()) for df in table.compact().since(initial_table)] == [
        january_rows[1:],
        changes + february_rows[1:],
    ]


def test_new_table_reads_partition_row_counts_from_parquet_footers(
    spark, tmp_path, monkeypatch
):
    input_df = spark.createDataFrame(
        2 * [(item, date(2017, 1 + item // 3, 1), None) for item in range(5)], SCHEMA
    )
    plans = []
    original_collect = type(input_df).collect
    monkeypatch.setattr(
        type(input_df),
        "collect",
        lambda df: plans.append(physical_plan(df)) or original_collect(df),
    )
    base_partitions = KeyedTable.open_or_create(
        Workspace(spark, tmp_path), "stock", KEYS, input_df
    ).manifest["base"]
    assert {
        partition: entry["rows"] for partition, entry in base_partitions.items()
    } == {"201701": 3, "201702": 2}
    assert len(plans) == 1 and "PushedAggregation: [COUNT(*)]" in plans[0]
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"
