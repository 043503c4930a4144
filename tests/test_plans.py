"""Tests for query plan properties that job performance depends on."""

from aislecast.operators.promotions import clear_wednesday_flags
from aislecast.sources.tables import Tables
from tests.support import physical_plan


def find_sales_scans(df) -> list[str]:
    return [
        line
        for line in physical_plan(df).splitlines()
        if "FileScan" in line and "daily_sales" in line
    ]


def test_clear_wednesday_flags_scans_full_history_once(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    scans = find_sales_scans(clear_wednesday_flags(Tables(session, small_dir).panel()))
    assert ["GreaterThan(salesdate,2017-01-01)" in scan for scan in scans] == [
        False,
        True,
    ]
