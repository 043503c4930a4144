"""Readers for the input tables in a data directory."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.functions.scalar import log_units
from aislecast.sources import files
from aislecast.sources.partitioned import KeyedTable
from aislecast.sources.schemas import (
    BASE_FORECAST_FILE,
    PAIR_KEYS,
    DEDUP_KEYS,
    SCHEMAS,
    STORED_SALES_TABLE,
)
from aislecast.sources.workspace import Workspace
from aislecast.timeline import DEFAULT_CYCLE, ForecastCycle


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<name>.parquet``, falling back to ``<name>.csv`` if there is no Parquet table.

    ``only_stores`` filters every table that has a store column to those stores. ``run`` is the directory of a
    saved run (see ``plans.runs``), whose forecast overrides the source base or holdout forecast.
    ``cycle`` is the forecast cycle that the tables are read for. ``sales`` is an ingested sales history (see
    ``plans.ingest``) that overrides the source ``daily_sales``.
    """

    spark: SparkSession
    folder: str
    only_stores: Sequence[int] | None = None
    run: str | None = None
    cycle: ForecastCycle = DEFAULT_CYCLE
    sales: KeyedTable | None = None

    def with_loads(self, folder: str | None) -> "Tables":
        """Return a reader that uses the current snapshot of the sales history ingested into ``folder``, if given."""
        return (
            replace(
                self,
                sales=KeyedTable.open(
                    Workspace(self.spark, folder), STORED_SALES_TABLE
                ),
            )
            if folder
            else self
        )

    def names(self) -> list[str]:
        """List the known tables present in the data directory."""
        file_names = set(files.list_names(self.spark, self.folder))
        return [
            name for name in SCHEMAS if {f"{name}.parquet", f"{name}.csv"} & file_names
        ]

    def raw(self, name: str) -> DataFrame:
        """Read a table without deduplication. This saves a shuffle for min, max and existence checks."""
        base_path = f"{self.folder}/{name}"
        if self.sales and name == "daily_sales":
            df = self.sales.read()
        elif self.run and name in ("forecast_files", "holdout_forecast"):
            df = self._from_run(name)
        elif files.exists(self.spark, f"{base_path}.csv") and not files.exists(
            self.spark, f"{base_path}.parquet"
        ):
            df = files.read_csv(self.spark, f"{base_path}.csv", SCHEMAS[name])
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}.parquet")
        return self._in_chosen_stores(df)

    def read(self, name: str) -> DataFrame:
        """Read a table, deduplicating it if it may contain duplicates."""
        if name == "daily_sales":
            return self.distinct_sales()
        return (
            self.raw(name).dropDuplicates(DEDUP_KEYS[name])
            if name in DEDUP_KEYS
            else self.raw(name)
        )

    def distinct_sales(
        self, partition_keys: Sequence[str] = (), growth: float = 1
    ) -> DataFrame:
        """Return deduplicated sales, repartitioned by ``partition_keys`` if given.

        Source rows always need a shuffle for deduplication, and are partitioned by store-item pair by default.
        See ``files.repartition_by_keys`` for ``growth``.
        """
        df = self.raw("daily_sales")
        if self.sales:
            return (
                files.repartition_by_keys(df, partition_keys, growth)
                if partition_keys
                else df
            )
        return files.repartition_by_keys(
            df, partition_keys or PAIR_KEYS, growth
        ).dropDuplicates(DEDUP_KEYS["daily_sales"])

    def sales_between(self, start: date, end: date = date.max) -> DataFrame:
        """Return deduplicated sales in an inclusive date range. An ingested history is partition-pruned by month."""
        if self.sales:
            return self._in_chosen_stores(self.sales.between(start, end))
        return self.read("daily_sales").filter(F.col("salesdate").between(start, end))

    def raw_sales_since(self, start: date) -> DataFrame:
        """Return sales on or after ``start``, for operations that tolerate duplicates."""
        return (
            self.sales_between(start)
            if self.sales
            else self.raw("daily_sales").filter(F.col("salesdate") >= start)
        )

    def history(self, partition_keys: Sequence[str] = ()) -> DataFrame:
        """Return the historical rows of the panel, partitioned as in ``distinct_sales``."""
        return build_sales_panel(self.distinct_sales(partition_keys))

    def raw_history(self) -> DataFrame:
        return build_sales_panel(self.raw("daily_sales"))

    def panel(self) -> DataFrame:
        """Return the union of sales history and future days; see ``build_sales_panel``.

        Future days are co-partitioned with the source history, so a join on the pair keys reshuffles neither.
        """
        future_df = self.read("future_days")
        if not self.sales:
            future_df = future_df.repartition(
                files.estimate_num_partitions(self.raw("daily_sales")), *PAIR_KEYS
            )
        return build_sales_panel(self.read("daily_sales"), future_df)

    def raw_panel(self) -> DataFrame:
        return build_sales_panel(self.raw("daily_sales"), self.read("future_days"))

    def lists(self) -> tuple[DataFrame, DataFrame]:
        """Return the product and store dimension tables."""
        return self.read("products"), self.read("stores")

    def _in_chosen_stores(self, df: DataFrame) -> DataFrame:
        if self.only_stores is None or "store_nbr" not in df.columns:
            return df
        return df.filter(F.col("store_nbr").isin(list(self.only_stores)))

    def _from_run(self, name: str) -> DataFrame:
        if (df := Workspace(self.spark, self.run).load(name, SCHEMAS[name])) is None:
            raise ValueError(f"no run in the layout of {name} is stored in {self.run}")
        return (
            df.withColumn("file_name", F.lit(BASE_FORECAST_FILE))
            if "file_name" in df.columns
            else df
        )


def build_sales_panel(
    sales_df: DataFrame, future_df: DataFrame | None = None
) -> DataFrame:
    """Union sales history (``frame`` 'train') with future days ('test'). Only historical rows have ``log_sales``.

    The panel is sparse: a day without a point-of-sale record has no row and represents zero sales.
    """
    panel_df = sales_df.withColumns({"frame": F.lit("train"), "log_sales": log_units()})
    if future_df is None:
        return panel_df
    return panel_df.unionByName(
        future_df.withColumn("frame", F.lit("test")), allowMissingColumns=True
    )
