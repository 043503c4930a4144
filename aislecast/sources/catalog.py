"""Registration of tables and views in the Spark catalog for SQL access."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from aislecast.sources.workspace import Workspace


@dataclass(frozen=True)
class Namespace:
    """A catalog database backed by versioned tables in a workspace.

    The tables are external, so replacing one writes a new version without deleting data or affecting running
    queries. The workspace also persists each definition. If the catalog lasts only as long as the application,
    as it does without a metastore, ``attach`` re-registers the tables and views.
    """

    out: Workspace
    name: str

    def __post_init__(self):
        _validate_identifier(self.name)

    def qualified(self, name: str) -> str:
        return f"`{self.name}`.`{_validate_identifier(name)}`"

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table from ``df``, which may read from the table being replaced."""
        spark = self.out.spark
        staging_table = self.qualified(f"draft_{uuid.uuid4().hex}")
        version_dir = self._home.next_version("tables", _validate_identifier(name))
        self._create_database()
        self._refuse_managed(name)
        df.write.saveAsTable(staging_table, format="parquet", path=version_dir)
        self._home.report(name, {"folder": self._home.relative(version_dir)})
        spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.qualified(name)}")
        return spark.table(self.qualified(name))

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a permanent view over the namespace's tables. It is evaluated on every read."""
        self._create_database()
        self._create_view(name, query)
        self._home.report(name, {"query": query})

    def attach(self) -> None:
        """Register the latest stored tables and views in this application's catalog without copying data."""
        spark = self.out.spark
        definitions = self._definitions()
        if not definitions:
            raise ValueError(f"{self.out.root} holds no namespace {self.name!r}")
        self._create_database()
        for name, definition in sorted(
            definitions.items(), key=lambda entry: "query" in entry[1]
        ):
            if "query" in definition:
                self._create_view(name, definition["query"])
            else:
                self._refuse_managed(name)
                spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
                spark.catalog.createTable(
                    self.qualified(name),
                    f"{self._home.root}/{definition['folder']}",
                    "parquet",
                )

    def row_counts(self) -> dict[str, int]:
        count_queries = [
            f"SELECT '{name}', count(*) FROM {self.qualified(name)}"
            for name in self._definitions()
        ]
        return dict(
            sorted(self.out.spark.sql(" UNION ALL ".join(count_queries)).collect())
        )

    @property
    def _home(self) -> Workspace:
        return self.out.within("namespaces").within(self.name)

    def _definitions(self) -> dict[str, dict]:
        return {
            name: definition
            for name in self._home.report_names()
            if (definition := self._home.last_report(name))
        }

    def _create_database(self) -> None:
        self.out.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}`")

    def _create_view(self, name: str, query: str) -> None:
        self.out.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _refuse_managed(self, name: str) -> None:
        catalog = self.out.spark.catalog
        table = self.qualified(name)
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} is not an external table, so replacing it could destroy data"
            )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} cannot name a catalog object: use a-z, digits and '_'"
        )
    return name
