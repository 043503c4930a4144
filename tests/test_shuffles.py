"""Tests that jobs shuffle the sales history once and that partition size stays bounded as the history grows."""

import re

import pytest
from aislecast.operators import hierarchy
from aislecast.plans import feature_tables, reports, sequence_inputs
from aislecast.sources import files
from aislecast.sources.tables import Tables
from aislecast.sources.workspace import Workspace
from tests.support import physical_plan, write_tables


class PlanCaptured(Exception):
    """Raised to abort a job at its first write. Holds the physical plan of the DataFrame to be written."""


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    pairs = [(store, item) for store in (1, 2) for item in (7, 8, 9)]
    sales = [
        (10 * i + day, f"2017-08-0{day}", *pair, day, False)
        for i, pair in enumerate(pairs)
        for day in (1, 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("shuffles") / "two stores",
        daily_sales=sales * 2,
        future_days=[
            (100 + i, "2017-08-16", *pair, True) for i, pair in enumerate(pairs)
        ],
        products=[(item, "FRUIT", 1, 0) for item in (7, 8)],
        stores=[(1, "Quito", "Pichincha", "A", 1)],
        store_traffic=[("2017-08-01", 1, 50), ("2017-08-02", 1, 60)],
    )


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def plan_of(monkeypatch, data):
    """Return a function that gets the physical plan of a job's first write, or of its result if it writes nothing."""

    def capture_plan(workspace, name, df, *args, **kwargs):
        raise PlanCaptured(physical_plan(df))

    def get_plan(job, session) -> str:
        try:
            return physical_plan(job(session, data))
        except PlanCaptured as exc:
            return exc.args[0]

    monkeypatch.setattr(Workspace, "store", capture_plan)
    monkeypatch.setattr(Workspace, "export", capture_plan)
    return get_plan


def find_history_shuffles(plan: str) -> list[str]:
    """Return the shuffle origin of each Exchange between the first sales scan and the plan root."""
    nodes = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    scan_index = next(
        i
        for i, (_, line) in enumerate(nodes)
        if re.search(r"FileScan.*unit_sales#", line)
    )
    depth, origins = nodes[scan_index][0], []
    for indent, line in reversed(nodes[:scan_index]):
        if indent < depth:
            depth = indent
            origins += re.findall(r"Exchange .*, ([A-Z_]+), ", line)
    return origins


SINGLE_REPARTITION_BY_NUM = ["REPARTITION_BY_NUM"]


def test_partition_count_scales_with_sales_input_size(spark, data, monkeypatch):
    tables = Tables(spark, data)
    monkeypatch.setattr(
        files,
        "_BYTES_PER_PARTITION",
        files.get_input_bytes(tables.raw("daily_sales")) / 1024,
    )
    assert tables.read("daily_sales").rdd.getNumPartitions() == 1024


def test_item_features_shuffle_history_once(plan_of, unbroadcast):
    assert (
        find_history_shuffles(plan_of(feature_tables.item_features, unbroadcast))
        == SINGLE_REPARTITION_BY_NUM
    )


@pytest.mark.parametrize(
    "job", [feature_tables.assemble_training_frame, feature_tables.store_item_features]
)
def test_training_frame_and_store_item_features_each_shuffle_history_once(
    plan_of, unbroadcast, job
):
    assert find_history_shuffles(plan_of(job, unbroadcast)) == SINGLE_REPARTITION_BY_NUM


def test_item_group_daily_means_are_not_shuffled(plan_of, unbroadcast):
    assert (
        find_history_shuffles(plan_of(sequence_inputs.group_mean_series, unbroadcast))
        == SINGLE_REPARTITION_BY_NUM
    )


def test_traffic_exposure_sizes_partitions_by_day_count_and_avoids_post_join_shuffle(
    unbroadcast, data, monkeypatch
):
    monkeypatch.setattr(hierarchy, "_EXPOSED_DAYS_PER_PARTITION", 1)
    members_df = unbroadcast.range(300).selectExpr("1L AS store_nbr", "id AS item_nbr")
    df = hierarchy.compute_traffic_exposure(
        members_df, Tables(unbroadcast, data).read("store_traffic"), ["item"]
    )
    after_join, _, before_join = physical_plan(df).partition("BroadcastHashJoin")
    assert "Exchange" not in after_join and ", 600), REPARTITION_BY_NUM" in before_join


def test_weekly_rows_and_dense_arrays_are_not_shuffled(plan_of, unbroadcast):
    assert (
        find_history_shuffles(plan_of(sequence_inputs.dense_series_arrays, unbroadcast))
        == SINGLE_REPARTITION_BY_NUM
    )


def test_monthly_crosstab_reuses_deduplication_partitioning(plan_of, spark):
    assert (
        find_history_shuffles(plan_of(reports.sales_month_crosstab, spark))
        == SINGLE_REPARTITION_BY_NUM
    )


def test_lag_channels_use_explicit_partition_count(plan_of, unbroadcast):
    assert (
        find_history_shuffles(plan_of(sequence_inputs.lag_channels, unbroadcast))
        == SINGLE_REPARTITION_BY_NUM
    )


def test_item_rollups_reuse_deduplication_partitioning(plan_of, spark):
    assert (
        find_history_shuffles(plan_of(reports.hierarchy_sales_rollups, spark))
        == SINGLE_REPARTITION_BY_NUM
    )
