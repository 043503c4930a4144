"""Tests that randomized and approximate jobs stay within error bounds and are independent of input order."""

from pathlib import Path

import numpy as np
import pytest

from aislecast.jobs import sql_statements
from aislecast.plans import reports
from tests.support import assert_same_rows, connect, write_tables


@pytest.fixture(scope="module")
def reordered_dir(awkward_dir, tmp_path_factory) -> str:
    """Write the edge-case tables in reverse order, with every sales row duplicated."""
    data_dir = tmp_path_factory.mktemp("reordered")
    conn = connect(awkward_dir)
    for path in Path(awkward_dir).glob("*.parquet"):
        num_copies = 2 if path.stem == "daily_sales" else 1
        query = f"SELECT {path.stem}.* FROM {path.stem}, range({num_copies}) ORDER BY 1 DESC"
        conn.execute(f"COPY ({query}) TO '{data_dir / path.name}'")
    return str(data_dir)


@pytest.mark.parametrize("name", ["impute_promo_flags", "approx_assortment_counts"])
def test_result_is_independent_of_row_order_and_duplicates(
    name, start_job, awkward_run, reordered_dir
):
    reordered_future = start_job(name, reordered_dir)
    assert_same_rows(awkward_run(name).table, reordered_future.result().table)


def test_unknown_flags_are_imputed_at_one_fifth_of_observed_promo_rate(
    awkward_run, awkward_dir
):
    promo_codes = np.stack(
        connect(awkward_dir)
        .sql(sql_statements()["dense_series_arrays"])
        .order("1, 2")
        .df()
        .promo
    )
    imputed_pdf = awkward_run("impute_promo_flags").rows.sort_values(
        ["store_nbr", "item_nbr"]
    )
    flags = np.stack(imputed_pdf.promo)
    is_unknown = promo_codes == 2
    assert (flags[~is_unknown] == promo_codes[~is_unknown]).all() and set(
        flags.ravel()
    ) == {0, 1}
    assert (imputed_pdf.unknown_days == is_unknown.sum(axis=1)).all()
    probability = (
        is_unknown
        * 0.2
        * (promo_codes == 1).sum(axis=0)
        / np.maximum((~is_unknown).sum(axis=0), 1)
    )
    assert not flags[is_unknown & (probability == 0)].any()
    for axis in (0, 1, None):
        expected = probability.sum(axis=axis)
        assert (
            abs((flags * is_unknown).sum(axis=axis) - expected)
            <= 6 * np.sqrt(expected) + 3
        ).all()


def test_approx_assortment_counts_are_within_tolerance_at_high_cardinality(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        products=[(item, "LARGE" if item else "SMALL", 1, 0) for item in range(41)],
    )
    sales_query = """
        SELECT n AS row_id, DATE '2017-03-01' + (n % 31)::INTEGER AS salesdate, n // 41 AS store_nbr,
               n % 41 AS item_nbr, 0::DECIMAL(18, 3) AS unit_sales, false AS onpromotion
        FROM range(41 * 2500) AS numbers(n)"""
    connect(data_dir).execute(
        f"COPY ({sales_query}) TO '{data_dir}/daily_sales.parquet'"
    )
    large_family, small_family = (
        reports.approx_assortment_counts(spark, data_dir)
        .orderBy("item_family")
        .collect()
    )
    assert (
        small_family.approx_items,
        small_family.approx_pairs,
        large_family.approx_items,
    ) == (1, 2500, 40)
    assert large_family.approx_pairs == pytest.approx(100_000, rel=0.05)
