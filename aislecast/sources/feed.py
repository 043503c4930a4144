"""Validation and incremental loading of raw sales CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.sources.schemas import PAIR_DAY_KEYS, SCHEMAS, UNITS
from aislecast.sources.workspace import Workspace

_ID_PATTERN = "[0-9]{1,18}"
# CSV fields in order, as (name, validation regex, data type).
_FIELDS = [
    ("row_id", _ID_PATTERN, "bigint"),
    ("salesdate", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"),
    ("store_nbr", _ID_PATTERN, "bigint"),
    ("item_nbr", _ID_PATTERN, "bigint"),
    ("unit_sales", r"-?[0-9]{1,15}(?:\.[0-9]{1,3})?", UNITS),
    ("onpromotion", "(?i:true|false)?", "boolean"),
]
_RECORD_PATTERN = (
    r"\A"
    + ",".join(f'(?:{pattern}|"{pattern}")' for _, pattern, _ in _FIELDS)
    + r"\r?\z"
)
_HEADER_PATTERN = r'\A(?:id|"id")(?:,|\r?\z)'
_EARLIEST_YEAR = 1900

_LOADS_TABLE = "sales_loads"
_LOAD_SCHEMA = f"line_id bigint, file_name string, rejected_line string, {SCHEMAS['daily_sales']}, status string"


def parse_lines(feed: DataFrame) -> DataFrame:
    """Assign each line a ``status`` ('ok', 'header' or 'bad') and parse valid lines into typed columns.

    Spark's CSV reader is too lenient here: it would round extra decimal places and accept signs,
    exponents and non-ASCII digits. The raw text of malformed lines is kept in ``rejected_line``.
    """
    line = F.col("raw_line")
    split_lines = feed.withColumn(
        "fields",
        F.when(line.rlike(_RECORD_PATTERN), F.split(F.translate(line, '"\r', ""), ",")),
    )
    typed_cols = {
        name: F.col("fields")[i].try_cast(data_type)
        for i, (name, _, data_type) in enumerate(_FIELDS)
    }
    is_valid_date = F.year(typed_cols["salesdate"]) >= _EARLIEST_YEAR
    classified_lines = split_lines.withColumn(
        "status",
        F.when(is_valid_date, "ok")
        .when(line.rlike(_HEADER_PATTERN), "header")
        .otherwise("bad"),
    )
    status = F.col("status")
    return classified_lines.select(
        "line_id",
        "file_name",
        F.when(status == "bad", line).alias("rejected_line"),
        *[F.when(status == "ok", col).alias(name) for name, col in typed_cols.items()],
        "status",
    )


def get_latest_sales(lines: DataFrame) -> DataFrame:
    """Return the latest valid sales record by ``line_id`` for each store, item and day."""
    latest_values = [
        F.max_by(name, "line_id").alias(name)
        for name in ("row_id", "unit_sales", "onpromotion")
    ]
    return (
        lines.filter(F.col("status") == "ok")
        .groupBy(*PAIR_DAY_KEYS)
        .agg(*latest_values)
    )


def load_new_lines(feed: DataFrame, workspace: Workspace) -> int:
    """Append the lines that have not been loaded yet, and return the total number of loads.

    A load is a single write, partitioned by status: ``status=ok`` appends to the sales table and
    ``status=bad`` to the quarantine. Both partitions become visible atomically.
    """
    if workspace.versions(_LOADS_TABLE):
        # Line IDs increase in arrival order, so this lower bound lets the scan skip loads no longer in the feed.
        recent_lines = read_loaded_lines(workspace).filter(
            F.col("line_id") >= F.lit(feed.agg(F.min("line_id")).first()[0])
        )
        feed = feed.join(recent_lines, "line_id", "left_anti")
    workspace.store(_LOADS_TABLE, parse_lines(feed), partition_by=["status"])
    return len(workspace.versions(_LOADS_TABLE))


def read_loaded_lines(workspace: Workspace, skip: int = 0) -> DataFrame:
    """Read all completed loads except the first ``skip`` in one scan. ``status`` comes from the partition path."""
    return workspace.spark.read.load(
        workspace.versions(_LOADS_TABLE)[skip:],
        "parquet",
        _LOAD_SCHEMA,
        ignoreInvalidPartitionPaths=True,
    )


def read_loaded_sales(workspace: Workspace) -> DataFrame:
    """Read the valid sales records from all loads, with the ``daily_sales`` schema."""
    return (
        read_loaded_lines(workspace)
        .filter(F.col("status") == "ok")
        .select(*[name for name, _, _ in _FIELDS])
    )


def read_quarantined_lines(workspace: Workspace, skip: int = 0) -> DataFrame:
    """Read the malformed lines with their source file name and line ID."""
    return (
        read_loaded_lines(workspace, skip)
        .filter(F.col("status") == "bad")
        .select("file_name", "line_id", "rejected_line")
    )
