"""Tests for the ranking, encoding, scoring and override operators on small handwritten datasets."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aislecast.operators import overrides, scoring
from aislecast.operators.ranking import with_position
from aislecast.plans.pages import answer_page_requests, explode_forecast_by_date
from aislecast.sources.workspace import Workspace
from tests.support import read_export


@pytest.fixture
def uncoalesced(spark):
    """A session with AQE partition coalescing disabled, so small shuffles span multiple partitions like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_positions_are_consecutive_across_partitions_in_skewed_group(uncoalesced):
    rows = [
        ("hot" if i % 10 else f"rare {i % 3}", i * 7919 % 1000) for i in range(1000)
    ]
    ranked_df = with_position(
        uncoalesced.createDataFrame(rows, "kind string, value int"),
        [F.desc("value")],
        ["kind"],
    )
    assert len(ranked_df.inputFiles()) > 4
    expected = [
        (
            key,
            value,
            sum(
                other_key == key and other_value > value
                for other_key, other_value in rows
            ),
        )
        for key, value in rows
    ]
    assert sorted(ranked_df.collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("outcomes", "expected"),
    [
        ([3, 1, 0, 0], (4, 0.3125, 0.3125, 1)),
        ([0, 0, 1, 3], (4, -0.3125, 0.3125, -1)),
        (["0.1", "0.1", "0.1"], (3, 0, 0, None)),
        ([0, 0], (2, None, None, None)),
        ([], (0, None, None, None)),
    ],
)
def test_gini_of_perfect_reversed_and_degenerate_rankings(spark, outcomes, expected):
    df = spark.createDataFrame(
        list(enumerate(map(Decimal, outcomes))), "id int, outcome decimal(18,3)"
    )
    assert scoring.compute_normalized_gini(
        df, -F.col("id"), "outcome", ["id"]
    ).collect() == [expected]


def test_control_totals_detect_duplicate_keys_in_rule(spark):
    forecast_df = spark.createDataFrame([(1, 2.0), (2, 4.0)], "row_id int, base double")
    rules = {"careless": spark.createDataFrame([(1,), (1,)], "row_id int")}
    with pytest.raises(ValueError, match="2 forecast rows into 3"):
        overrides.compute_control_totals(
            overrides.with_first_matching_rule(forecast_df, rules),
            overrides.build_rule_steps(rules, "base"),
            2,
        )


def test_page_export_rounds_visits_and_sorts_by_request_id(uncoalesced, tmp_path):
    forecast_df = uncoalesced.createDataFrame(
        [("a_b", [0.5, 1.5, 2.5, 9.0])], "page_key string, visits array<double>"
    )
    keys = [
        "a_b_2017-08-16",
        "a_b_2017-08-17",
        "a_b_2017-08-18",
        "a_b_2017-09-30",
        "no date",
    ]
    requests_df = uncoalesced.createDataFrame(
        zip("edcba", keys, strict=True), "request_id string, request_key string"
    )
    answer_page_requests(
        explode_forecast_by_date(forecast_df),
        requests_df,
        Workspace(uncoalesced, tmp_path),
    )
    export_pdf = read_export(tmp_path, "page_answers")
    assert (list(export_pdf.request_id), list(export_pdf.visits)) == (
        list("abcde"),
        ["", "", "2", "2", "0"],
    )
