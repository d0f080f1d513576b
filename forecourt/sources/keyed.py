"""Keyed upserts and deletes on plain Parquet, with cost proportional to the changes rather than the table size."""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frames import union_all
from forecourt.operators.joins import lookup_join
from forecourt.sources.folders import Folder
from forecourt.sources.warehouse import Table, TableError

DELETED_COLUMN = "is_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as versioned change sets. Reads return the latest row for each key.

    Each version is written to its own folder and never modifies an earlier one, so a partial write is invisible to
    readers and safe to retry. Every ``compact_every`` versions the rows are compacted into a snapshot, which bounds
    the cost of a read. Folders older than the latest snapshot are no longer read and may be expired.

    ``partition_by`` names the key column used to partition each version.
    """

    folder: Folder
    key: Sequence[str]
    compact_every: int = 20
    partition_by: str | None = None

    def next_version(self) -> int:
        return next(self._newest_first("changes"), -1) + 1

    def upsert(self, df: DataFrame, version: int) -> int:
        """Upsert rows by key, treating rows whose ``DELETED_COLUMN`` is true as deletes."""
        changes_df = (
            df
            if DELETED_COLUMN in df.columns
            else df.withColumn(DELETED_COLUMN, F.lit(False))
        )
        row_count = self._part("changes", version).replace(self._gathered(changes_df))
        snapshot = self._part("snapshots", version)
        if version > 0 and version % self.compact_every == 0 and not snapshot.exists():
            snapshot.replace(
                self._gathered(self.read().withColumn(DELETED_COLUMN, F.lit(False)))
            )
        return row_count

    def read(
        self,
        before: float = math.inf,
        partitions: Collection[object] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        with_version: bool = False,
    ) -> DataFrame:
        """Read the current state, or the state ``before`` a version, optionally limited to some ``partitions``.

        ``key_filter`` filters each version by key before the merge.
        """
        snapshot_version = next(self._newest_first("snapshots", before), -1)
        change_versions = takewhile(
            lambda version: version > snapshot_version,
            self._newest_first("changes", before),
        )
        tables = {
            version: self._part("changes", version) for version in change_versions
        }
        if snapshot_version >= 0:
            tables[snapshot_version] = self._part("snapshots", snapshot_version)
        if not tables:
            raise TableError(f"no complete table at {self.folder.path}")
        read_table = (
            Table.read
            if partitions is None
            else partial(Table.read_partitions, values=partitions)
        )
        version_dfs = [
            read_table(table).withColumn("version", F.lit(version))
            for version, table in tables.items()
        ]
        merged_df = self._merged(
            version_dfs
            if key_filter is None
            else [key_filter(df) for df in version_dfs]
        )
        return merged_df.filter(~F.col(DELETED_COLUMN)).drop(
            DELETED_COLUMN, *([] if with_version else ["version"])
        )

    def parts(self) -> list[Table]:
        """Return all stored change sets and snapshots, including superseded ones."""
        return [
            self._part(kind, version)
            for kind in ("changes", "snapshots")
            for version in self._newest_first(kind)
        ]

    def _merged(self, dfs_newest_first: list[DataFrame]) -> DataFrame:
        df = union_all(dfs_newest_first)
        if len(dfs_newest_first) == 1:
            return df
        return (
            df.groupBy(*self.key)
            .agg(F.max_by(F.struct("*"), "version").alias("newest"))
            .select("newest.*")
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions are written as one file and large ones as several."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _part(self, kind: str, version: int) -> Table:
        folder = (self.folder / kind).part("version", version)
        return Table(folder, partition_by=self.partition_by)

    def _newest_first(self, kind: str, before: float = math.inf) -> Iterator[int]:
        versions = sorted(
            map(int, (self.folder / kind).part_values("version")), reverse=True
        )
        return (
            version
            for version in versions
            if version < before and self._part(kind, version).exists()
        )


class GroupedTable(KeyedTable):
    """A keyed table with multiple rows per key. Upserting a key replaces all of its rows.

    Reads shuffle only the keys of the latest version, not its full rows.
    """

    def _merged(self, dfs_newest_first: list[DataFrame]) -> DataFrame:
        latest_df, *older_dfs = dfs_newest_first
        if not older_dfs:
            return latest_df
        key_versions = (
            union_all(dfs_newest_first[:-1])
            .groupBy(*self.key)
            .agg(F.max("version").alias("replaced_in"))
        )
        joined_df = lookup_join(union_all(older_dfs), key_versions, self.key)
        is_current = F.coalesce("replaced_in", "version") <= F.col("version")
        return latest_df.unionByName(
            joined_df.filter(is_current).drop("replaced_in"), allowMissingColumns=True
        )


class AppendOnlyTable(KeyedTable):
    """A table whose versions only append rows, so it needs no key and reads need no shuffle."""

    def added(self, version: int) -> DataFrame:
        """Return the rows appended in one version, reading only the partitions it wrote."""
        table = self._part("changes", version)
        df = (
            table.read_partitions(table.files().part_values(self.partition_by))
            if self.partition_by
            else table.read()
        )
        return df.drop(DELETED_COLUMN)

    def _merged(self, dfs_newest_first: list[DataFrame]) -> DataFrame:
        return union_all(dfs_newest_first)
