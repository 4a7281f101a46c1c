"""Transactional Parquet tables maintained by incremental and streaming jobs.

A job writes only changed rows, each time to a new directory, then atomically replaces a small
manifest that records every table's directories and the load progress. Data and progress are
therefore committed together: a failed job leaves the previous state readable, and a restart
neither loses nor duplicates rows. A store supports only one writer at a time.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tillsight.functions.nulls import all_not_null
from tillsight.schemas import cast_to, build_schema
from tillsight.sources.files import (
    join_path,
    exists,
    read_json,
    get_size_in_bytes,
    generate_unique_name,
    write_json,
)
from tillsight.sources.small_tables import create_literal_df

# Number of append or change set directories that triggers compaction of the newer ones.
COMPACTION_THRESHOLD = 16


@dataclass(frozen=True)
class Table:
    """A stored table definition. ``key`` is required for upserts and need not be unique."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()


@dataclass
class _TableManifest:
    """A table's data directories. A later change set supersedes all earlier rows for its keys."""

    base: list[str] = field(default_factory=list)
    change_sets: list[str] = field(default_factory=list)
    appends: int = 0


def _select_key_struct(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Select the key columns as a single struct for null-safe comparison."""
    return df.select(F.struct(*key_cols).alias("_key"))


def _join_on_key(
    df: DataFrame, key_cols: Sequence[str], keys_df: DataFrame, how: str
) -> DataFrame:
    return df.join(keys_df, F.struct(*key_cols) == F.col("_key"), how)


def build_key_range_filter(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Build a range predicate covering every key in ``df`` that can be pushed down to Parquet."""
    bounds = df.agg(
        *(F.array(F.min(name), F.max(name)).alias(name) for name in key_cols)
    ).first()
    return reduce(
        and_,
        (
            F.col(name).isNull() | F.col(name).between(*bounds[name])
            for name in key_cols
        ),
    )


class Store:
    """A snapshot of the tables in a directory, taken when the store is opened."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._manifest_path = join_path(folder, "manifest.json")
        try:
            manifest = read_json(spark, self._manifest_path)
        except FileNotFoundError:
            manifest = {"progress": {}, "tables": {}}
        self.progress: dict = manifest["progress"]
        self._tables = {
            name: _TableManifest(**entry) for name, entry in manifest["tables"].items()
        }

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(join_path(self.folder, p) for p in parts)
        )

    def _scan_changes(self, table: Table, part: str) -> DataFrame:
        return self._scan(build_schema(*table.schema, _removed=BooleanType()), [part])

    def _newest_changes(self, table: Table, parts: Sequence[str]) -> DataFrame:
        """Return each key's rows from the latest change set in ``parts`` that contains it."""
        versions = (
            self._scan_changes(table, part).withColumn("_version", F.lit(version))
            for version, part in enumerate(parts)
        )
        version_window = Window.partitionBy(*table.key).orderBy(F.desc("_version"))
        rank = F.rank().over(version_window) if len(parts) > 1 else F.lit(1)
        ranked = reduce(DataFrame.unionByName, versions).withColumn("_rank", rank)
        return ranked.filter("_rank = 1").drop("_rank", "_version")

    def read(self, table: Table, key_filter: Column | str = "true") -> DataFrame:
        """Read the current rows matching ``key_filter``; empty if ``table`` was never written."""
        manifest = self._tables.get(table.name, _TableManifest())
        base = self._scan(table.schema, manifest.base).filter(key_filter)
        if not manifest.change_sets:
            return base
        changes = self._newest_changes(table, manifest.change_sets).filter(key_filter)
        unchanged = _join_on_key(
            base, table.key, _select_key_struct(changes, table.key), "anti"
        )
        return unchanged.unionByName(
            changes.filter("NOT _removed").select(table.schema.names)
        )

    def _read_around(
        self, table: Table, df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Read the current rows within the key range of ``df``.

        Files are sorted by key, and order IDs and dates increase over time, so Parquet min/max
        statistics let the scan skip most files and pages.
        """
        if table.name not in self._tables:
            return self.read(table)
        return self.read(table, build_key_range_filter(df, key_cols))

    def lookup(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the current rows of ``table`` whose key appears in ``df``."""
        candidates = self._read_around(table, df, table.key)
        return _join_on_key(
            candidates, table.key, _select_key_struct(df, table.key).distinct(), "semi"
        )

    def folders_in_use(self) -> list[str]:
        """List the directories in the manifest. Any other ``rows-*`` directory is superseded."""
        tables = self._tables.values()
        return [
            join_path(self.folder, part)
            for t in tables
            for part in (*t.base, *t.change_sets)
        ]


class Transaction(Store):
    """A writable store that reads its own writes. Other readers see them only after commit.

    Each write returns the written rows, read back from their files to avoid recomputation.
    """

    def _write(self, table: Table, df: DataFrame) -> str:
        part = join_path(table.name, generate_unique_name("rows"))
        sorted_df = df.sortWithinPartitions(*table.key) if table.key else df
        sorted_df.write.parquet(join_path(self.folder, part))
        return part

    def _compact(self, table: Table) -> None:
        """Compact layers, starting at the oldest that is no larger than all newer ones combined.

        This keeps the cost proportional to the changes: the full table is rewritten only once
        the change sets are at least as large as the base.
        """
        manifest = self._tables[table.name]
        layers = [manifest.base, *([part] for part in manifest.change_sets)]
        sizes = [
            sum(get_size_in_bytes(self.spark, join_path(self.folder, p)) for p in layer)
            for layer in layers
        ]
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        start_index = next(candidates, len(sizes) - 2)
        if start_index == 0:
            self.replace(table, self.read(table))
        else:
            merged = self._newest_changes(
                table, manifest.change_sets[start_index - 1 :]
            )
            manifest.change_sets[start_index - 1 :] = [self._write(table, merged)]

    def _add_part(self, table: Table, part: str) -> DataFrame:
        manifest = self._tables.setdefault(table.name, _TableManifest())
        manifest.base.append(part)
        manifest.appends += 1
        # Tiered compaction: merge each full tier into one part to limit write amplification.
        count = manifest.appends
        while count % COMPACTION_THRESHOLD == 0:
            tier_df = self._scan(table.schema, manifest.base[-COMPACTION_THRESHOLD:])
            manifest.base[-COMPACTION_THRESHOLD:] = [self._write(table, tier_df)]
            count //= COMPACTION_THRESHOLD
        return self._scan(table.schema, [part])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df``."""
        self._tables[table.name] = _TableManifest(
            [self._write(table, cast_to(df, table.schema))]
        )
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table that has no key."""
        return self._add_part(table, self._write(table, cast_to(df, table.schema)))

    def append_unseen(self, table: Table, df: DataFrame) -> DataFrame:
        """Append distinct rows that are not already in ``table``, skipping rows with any null."""
        columns = table.schema.names
        incoming = df.select(columns).filter(all_not_null(*columns))
        existing = self._read_around(table, incoming, columns)
        return self.append(table, incoming.distinct().join(existing, columns, "anti"))

    def append_routed(
        self, tables: list[Table], df: DataFrame, route_col: Column
    ) -> list[DataFrame]:
        """Append each row to the table named by ``route_col``, in a single pass over ``df``."""
        routed_dir = join_path("routed", generate_unique_name("rows"))
        writer = df.withColumn("table", route_col).write.partitionBy("table")
        writer.parquet(join_path(self.folder, routed_dir))

        def register_partition(table: Table) -> DataFrame:
            part = join_path(routed_dir, f"table={table.name}")
            has_rows = exists(self.spark, join_path(self.folder, part))
            return (
                self._add_part(table, part)
                if has_rows
                else self._scan(table.schema, [])
            )

        return [register_partition(table) for table in tables]

    def upsert(
        self, table: Table, df: DataFrame, stale: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df`` into ``table``, replacing existing rows with the same key.

        Existing rows for keys in ``stale`` are deleted even if ``df`` has no replacement.
        """
        if table.name not in self._tables:
            return self.replace(table, df)
        if len(self._tables[table.name].change_sets) >= COMPACTION_THRESHOLD:
            self._compact(table)
        changes = cast_to(df, table.schema).withColumn("_removed", F.lit(False))
        if stale is not None:
            tombstones = stale.select(*table.key, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        part = self._write(table, changes)
        self._tables[table.name].change_sets.append(part)
        return self._scan_changes(table, part).filter("NOT _removed").drop("_removed")

    def merge(
        self,
        table: Table,
        df: DataFrame,
        aggregations: Mapping[str, Callable[[str], Column]],
        fresh: DataFrame | None = None,
    ) -> DataFrame:
        """Merge ``df`` with the existing rows by key, applying the per-column ``aggregations``.

        Rows in ``fresh`` must have new, unique keys, so they are written without a shuffle.
        """
        combined = self.lookup(table, df).unionByName(cast_to(df, table.schema))
        merged = combined.groupBy(*table.key).agg(
            *(aggregate(name).alias(name) for name, aggregate in aggregations.items())
        )
        if fresh is not None:
            merged = cast_to(merged, table.schema).unionByName(
                cast_to(fresh, table.schema)
            )
        return self.upsert(table, merged)

    def commit(self) -> None:
        """Commit pending writes and ``progress``, making them visible to stores opened later."""
        tables = {name: asdict(manifest) for name, manifest in self._tables.items()}
        write_json(
            self.spark,
            {"progress": self.progress, "tables": tables},
            self._manifest_path,
        )


@contextmanager
def transaction(spark: SparkSession, folder: str) -> Iterator[Transaction]:
    """Open the store in ``folder`` for writing, and commit if the block exits without an error."""
    store = Transaction(spark, folder)
    yield store
    store.commit()
