"""Jobs for SQL analysts: catalog tables and views, ad-hoc query exports and JDBC loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislecast.functions.scalar import WEDNESDAY
from aislecast.operators import lifecycle, promotions
from aislecast.operators.overrides import select_forecast_file
from aislecast.operators.panel import actual_and_forecast
from aislecast.sources.catalog import Namespace
from aislecast.sources.tables import Tables, build_sales_panel
from aislecast.sources.workspace import Workspace
from aislecast.timeline import FORECAST_START, ForecastCycle

_ALWAYS_PROMOTED_SQL = """
    SELECT store_nbr, item_nbr, count(*) AS wednesday_rows
    FROM `{namespace}`.sales
    WHERE salesdate > DATE '{year_start}' AND weekday(salesdate) = {wednesday}
    GROUP BY store_nbr, item_nbr
    HAVING count_if(onpromotion) = count(*)
"""

_PAIR_REVIEW_SQL = """
    WITH days AS (
        SELECT *, kind = 'forecast' AND promo = 0 AND (
            salesdate BETWEEN promo_start AND promo_end OR (wednesday_rows > 0 AND weekday(salesdate) = {wednesday})
        ) AS is_gap
        FROM `{namespace}`.actual_and_forecast
        LEFT JOIN `{namespace}`.wednesday_promoted_pairs USING (store_nbr, item_nbr)
        LEFT JOIN `{namespace}`.continued_promotions USING (store_nbr, item_nbr)
    )
    SELECT
        store_nbr, item_nbr, life,
        count_if(kind = 'actual') AS actual_rows, count_if(kind = 'forecast') AS forecast_rows,
        coalesce(sum(units), 0) AS total_units, coalesce(sum(fcst), 0) AS total_fcst,
        wednesday_rows, promo_start, promo_end,
        count_if(is_gap) AS gap_rows, coalesce(sum(fcst) FILTER (WHERE is_gap), 0) AS gap_fcst
    FROM days
    GROUP BY store_nbr, item_nbr, life, wednesday_rows, promo_start, promo_end
"""


def analyst_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    namespace: str = "retail",
    origin: date = FORECAST_START,
    loads: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Publish the analyst tables and view to the catalog, and return each pair's totals and suspect forecasts.

    Creates the tables ``sales``, ``future_days``, ``actual_and_forecast`` and ``continued_promotions`` and the view
    ``wednesday_promoted_pairs`` in ``namespace``. Rerunning the job replaces them. A *gap* is a forecast for a day on
    which an ongoing promotion pauses, which suggests that the pair will not sell. ``loads`` selects a stored sales
    history and ``run`` a stored forecast to publish instead of the source data.
    """
    tables = Tables(spark, data_dir, run=run).with_loads(loads)
    workspace = Workspace(spark, output_dir)
    catalog = Namespace(workspace, namespace)
    cycle = ForecastCycle(origin)
    sql_params = {
        "namespace": namespace,
        "year_start": cycle.year_start,
        "wednesday": WEDNESDAY,
    }
    sales = catalog.replace_table("sales", tables.read("daily_sales"))
    future = catalog.replace_table("future_days", tables.read("future_days"))
    forecast = select_forecast_file(tables.read("forecast_files"))
    lifecycle_codes = lifecycle.assign_lifecycle_codes(
        build_sales_panel(sales, future), cycle
    )
    catalog.replace_table(
        "actual_and_forecast",
        actual_and_forecast(sales, future, forecast, lifecycle_codes),
    )
    catalog.replace_table(
        "continued_promotions", promotions.continued_promotions(future, cycle)
    )
    catalog.replace_view(
        "wednesday_promoted_pairs", _ALWAYS_PROMOTED_SQL.format(**sql_params)
    )
    workspace.report("catalog_rows", catalog.row_counts())
    return spark.sql(_PAIR_REVIEW_SQL.format(**sql_params))


def query_catalog(
    spark: SparkSession,
    output_dir: str,
    *,
    query: str,
    namespace: str = "retail",
    name: str = "query",
) -> DataFrame:
    """Run Spark SQL over the objects ``analyst_catalog`` published to ``output_dir``, then store and export the result.

    No metastore is required: the tables and views are re-registered from that directory.
    """
    workspace = Workspace(spark, output_dir)
    Namespace(workspace, namespace).attach()
    result = workspace.store(name, spark.sql(query))
    workspace.export(name, result)
    return result


def export_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    query: str,
    name: str = "query",
) -> DataFrame:
    """Run Spark SQL over deduplicated temp views of the input tables, then store and export the result."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    for table in tables.names():
        tables.read(table).createOrReplaceTempView(table)
    result = workspace.store(name, spark.sql(query))
    workspace.export(name, result)
    return result


def load_into_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str,
    url: str,
    connections: int = 8,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Write a deduplicated input table to a new database table over JDBC.

    An existing table is never modified. Each connection commits independently, so a task retried after
    its commit could insert duplicates; the job checks the loaded row count and fails on a mismatch.
    """
    df = Tables(spark, data_dir).read(table)
    df.repartition(connections).write.option("batchsize", batch_rows).jdbc(
        url, table, mode="errorifexists"
    )
    expected_count = df.count()
    loaded_count = spark.read.jdbc(
        url, f"(SELECT count(*) AS n FROM {table}) counted"
    ).first()[0]
    if loaded_count != expected_count:
        raise RuntimeError(
            f"the database holds {loaded_count} rows of {table}, not {expected_count}"
        )
    Workspace(spark, output_dir).report(f"loaded_{table}", {"rows": loaded_count})
    return spark.read.jdbc(url, table)
