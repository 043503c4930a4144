"""Merge-on-read tables whose upsert cost is proportional to the number of changed rows.

A table consists of a *base*, partitioned by month if it has dates, and a short *change log*. An upsert appends only
the changed rows, and a read merges their latest versions with the base. A partition is rewritten only once its
changes reach a set fraction of its size, so the amortized write cost tracks the changed rows however scattered they are.

Each write commits by publishing a manifest that lists the table's directories. Readers use a single manifest, so
updates are atomic. Directories that are not referenced by any manifest in use can be expired.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislecast.sources.files import count_rows_by_partition, estimate_num_partitions
from aislecast.sources.workspace import Workspace

# Each log entry adds a scan to every read, so an upsert that exceeds this limit triggers compaction.
_MAX_LOG_ENTRIES = 8


@dataclass(frozen=True)
class KeyedTable:
    """A snapshot of a table with one row per key. Writes return a new snapshot and leave this one readable.

    The ``manifest`` records the ``folder`` and number of ``rows`` of each ``base`` partition. For each entry in
    ``changes`` it records the folder and the uncompacted row count per partition. Keys are never null.
    """

    out: Workspace
    name: str
    manifest: dict

    @staticmethod
    def open(out: Workspace, name: str) -> "KeyedTable":
        if (manifest := out.last_report(f"{name}_manifest")) is None:
            raise ValueError(f"{out.root} holds no table {name!r}")
        return KeyedTable(out, name, manifest)

    @staticmethod
    def open_or_create(
        out: Workspace, name: str, keys: Sequence[str], initial: DataFrame | StructType
    ) -> "KeyedTable":
        """Open the latest snapshot, or create the table from ``initial`` if it does not exist.

        ``initial`` is either a DataFrame, which is deduplicated by key, or the schema of an empty table.
        """
        if manifest := out.last_report(f"{name}_manifest"):
            return KeyedTable(out, name, manifest)
        schema = initial if isinstance(initial, StructType) else initial.schema
        empty_table = KeyedTable(
            out, name, {"version": 0, "keys": list(keys), "schema": schema.jsonValue()}
        )
        return empty_table._publish(
            {} if initial is schema else empty_table._write_base(initial), []
        )

    @property
    def keys(self) -> list[str]:
        return self.manifest["keys"]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.manifest["schema"])

    def read(self) -> DataFrame:
        return self._resolve(self._parts())

    def since(self, previous: "KeyedTable") -> tuple[DataFrame, DataFrame]:
        """Split the table into rows unchanged from the ``previous`` snapshot's base and rows that may have changed."""
        base = self.manifest["base"]
        shared = {
            part for part in base if base[part] == previous.manifest["base"].get(part)
        }
        return self._surviving(shared), self._with_changes(
            self._surviving(base.keys() - shared), self._parts()
        )

    def between(self, start: date, end: date) -> DataFrame:
        """Return the rows in an inclusive date range. Other months are pruned before their files are listed."""
        months = range(100 * start.year + start.month, 100 * end.year + end.month + 1)
        df = self._resolve({part for part in self._parts() if int(part) in months})
        return df.filter(F.col("salesdate").between(start, end))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in ``keys_df``, reading only the relevant partitions."""
        partitions = {
            str(part) for (part,) in keys_df.select(self._part()).distinct().collect()
        }
        return self._resolve(partitions).join(
            keys_df.select(*self.keys), self.keys, "left_semi"
        )

    def append(self, updates_df: DataFrame) -> "KeyedTable":
        """Upsert ``updates_df``, which must have one row per key. The operation is idempotent."""
        versioned_df = updates_df.select(
            *self.schema.names, F.lit(self.manifest["version"] + 1).alias("_version")
        )
        entry = self._write_changes(versioned_df)
        if not entry["rows"]:
            return self
        table = self._publish(self.manifest["base"], [*self.manifest["changes"], entry])
        return (
            table.compact()
            if len(table.manifest["changes"]) > _MAX_LOG_ENTRIES
            else table
        )

    def compact(self, ratio: float = 0.25) -> "KeyedTable":
        """Rewrite partitions whose pending changes reach ``ratio`` of their row count, then compact the remaining log.

        Only the smallest log entries are merged, to avoid repeatedly rewriting large ones.
        """
        base, changes = self.manifest["base"], self.manifest["changes"]
        pending = sum((Counter(entry["rows"]) for entry in changes), Counter())
        to_rewrite = {
            part
            for part, n in pending.items()
            if part not in base or n >= ratio * base[part]["rows"]
        }
        if to_rewrite:
            base = base | self._write_base(self._resolve(to_rewrite))
        entries = sorted(
            _filter_log_entries(changes, pending.keys() - to_rewrite),
            key=lambda entry: -sum(entry["rows"].values()),
        )
        large = entries[: _MAX_LOG_ENTRIES // 2]
        small = entries[_MAX_LOG_ENTRIES // 2 :]
        return self._publish(
            base,
            (
                [*large, self._write_changes(self._latest(small))]
                if len(small) > 1
                else entries
            ),
        )

    def _part(self) -> Column:
        return (
            F.year("salesdate") * 100 + F.month("salesdate")
            if "salesdate" in self.keys
            else F.lit(0)
        )

    def _parts(self) -> set[str]:
        return set(self.manifest["base"]).union(
            *(entry["rows"] for entry in self.manifest["changes"])
        )

    def _resolve(self, partitions: set[str]) -> DataFrame:
        return self._with_changes(self._surviving(partitions), partitions)

    def _surviving(self, partitions: set[str]) -> DataFrame:
        """Return the base rows that are not superseded by the change log.

        Only partitions with changes are anti-joined. Spark broadcasts the changed keys if they are small enough.
        """
        base = self.manifest["base"]
        changes = _filter_log_entries(self.manifest["changes"], partitions)
        changed = {part for entry in changes for part in entry["rows"]}

        def scan_base(selected: set[str]) -> DataFrame:
            return self._scan(
                [base[part]["folder"] for part in sorted(selected & base.keys())],
                self.schema,
            )

        if not changed:
            return scan_base(partitions)
        unchanged_df = scan_base(changed).join(
            self._logged(changes).select(*self.keys), self.keys, "left_anti"
        )
        return scan_base(partitions - changed).unionByName(unchanged_df)

    def _with_changes(self, base_df: DataFrame, partitions: set[str]) -> DataFrame:
        changes = _filter_log_entries(self.manifest["changes"], partitions)
        return (
            base_df.unionByName(self._latest(changes).drop("_version"))
            if changes
            else base_df
        )

    def _logged(self, entries: Sequence[dict]) -> DataFrame:
        def read_pending_rows(entry: dict) -> DataFrame:
            df = self._scan([entry["folder"]], self.schema.add("_version", "integer"))
            return df.filter(self._part().isin([int(part) for part in entry["rows"]]))

        return reduce(DataFrame.union, map(read_pending_rows, entries))

    def _latest(self, entries: Sequence[dict]) -> DataFrame:
        changes_df = self._logged(entries)
        if len(entries) == 1:
            return changes_df
        latest_values = [
            F.max_by(name, "_version").alias(name)
            for name in changes_df.columns
            if name not in self.keys
        ]
        return changes_df.groupBy(*self.keys).agg(*latest_values)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self.out.root}/{folder}" for folder in folders]
        df = self.out.spark.read.load(
            paths, format="parquet", schema=schema, recursiveFileLookup=True
        )
        return df if paths else df.limit(0)

    def _write_base(self, df: DataFrame) -> dict[str, dict]:
        """Write deduplicated base partitions and return their manifest entries.

        A single range shuffle on the keys, date first, serves deduplication and limits each task to a month or two.
        """
        range_keys = sorted(self.keys, key=lambda name: name != "salesdate")
        deduplicated_df = df.repartitionByRange(
            estimate_num_partitions(df), *range_keys
        ).dropDuplicates(self.keys)
        self.out.store(
            self.name, deduplicated_df.withColumn("part", self._part()), ["part"]
        )
        folder = self._last_folder()
        counts = count_rows_by_partition(
            self.out.spark, f"{self.out.root}/{folder}", "part"
        )
        return {
            part: {"folder": f"{folder}/part={part}", "rows": count}
            for part, count in counts.items()
        }

    def _write_changes(self, df: DataFrame) -> dict:
        counts = self._count(
            self.out.store(self.name, df.sortWithinPartitions(*reversed(self.keys)), ())
        )
        return {"folder": self._last_folder(), "rows": counts}

    def _count(self, df: DataFrame) -> dict[str, int]:
        counts = df.select(self._part().alias("part")).groupBy("part").count()
        return {str(part): count for part, count in sorted(counts.collect())}

    def _last_folder(self) -> str:
        return self.out.relative(self.out.latest(self.name))

    def _publish(self, base: dict[str, dict], changes: list[dict]) -> "KeyedTable":
        manifest = self.manifest | {
            "version": self.manifest["version"] + 1,
            "base": base,
            "changes": changes,
        }
        self.out.report(f"{self.name}_manifest", manifest)
        return replace(self, manifest=manifest)


def _filter_log_entries(
    entries: Sequence[dict], partitions: Collection[str]
) -> list[dict]:
    """Restrict log entries to the given partitions, dropping entries that become empty."""
    pruned = [
        entry
        | {"rows": {part: n for part, n in entry["rows"].items() if part in partitions}}
        for entry in entries
    ]
    return [entry for entry in pruned if entry["rows"]]
