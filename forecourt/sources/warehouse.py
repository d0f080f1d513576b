"""Parquet tables under one root folder, with a subfolder per layer."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.operators.frames import column, empty_like
from forecourt.session import create_temp_folder, tune_session
from forecourt.sources.folders import Folder

COMPRESSION = "zstd"

_BATCH = "batch"

# The sales mart is partitioned by month, so that merges and backfills rewrite only the affected months.
_MART_LAYOUTS = {
    schemas.SALES_MART: {
        "schema": schemas.SALES_MART_SCHEMA,
        "partition_by": "Period",
        "small_partitions": True,
    },
    schemas.AFTER_SALES_MART: {"schema": schemas.AFTER_SALES_MART_SCHEMA},
}


class TableError(RuntimeError):
    """Raised when a table is missing or the data doesn't match its schema."""


def is_full_refresh(load_type: str) -> bool:
    """Return whether the load type is ``FULL`` (case-insensitive), which overwrites a table. All others append."""
    return load_type.upper() == "FULL"


def observe_aggregate(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Callable]:
    """Return the observed DataFrame and a getter for ``aggregate`` to call after the write, avoiding a second pass."""
    observation = Observation()
    return (
        df.observe(observation, aggregate.alias("value")),
        lambda: observation.get["value"],
    )


def apply_schema(df: DataFrame, schema: str | None) -> DataFrame:
    return df if schema is None else df.to(StructType.fromDDL(schema))


@dataclass(frozen=True)
class Table:
    """A Parquet table that alternates between two subfolders (slots). Every write returns its row count.

    An overwrite writes to the inactive slot, then commits a metadata file with the new version and its schema.
    Readers see the previous data until the commit, so a failed overwrite doesn't affect them.

    ``small_partitions`` writes one file per partition; otherwise every task writes its own.
    """

    folder: Folder
    schema: str | None = None
    partition_by: str | None = None
    small_partitions: bool = False

    def version(self) -> int:
        """Return the current version: the number of full overwrites, including the initial write."""
        return max(map(int, (self.folder / "versions").names()), default=0)

    def exists(self) -> bool:
        return self.version() > 0

    def files(self) -> Folder:
        """Return the folder of the active slot."""
        return self._current()[0]

    def read(self, batch_column: str | None = None) -> DataFrame:
        """Read all rows, optionally adding their batch ID as ``batch_column`` (null if not written by a batch)."""
        slot, schema = self._current()
        batch_id = F.regexp_extract(
            "_metadata.file_path", rf"/{_BATCH}=([0-9]+)/[^/]*$", 1
        ).try_cast("int")
        return self._read(
            schema,
            slot,
            [slot],
            *([batch_id.alias(batch_column)] if batch_column else []),
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        slot, schema = self._current()
        return self._read(schema, slot, [slot.part(_BATCH, batch_id)])

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        slot, schema = self._current()
        existing_values = set(map(str, values)).intersection(
            slot.part_values(self.partition_by)
        )
        return self._read(
            schema,
            slot,
            [slot.part(self.partition_by, value) for value in existing_values],
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table, including its schema unless one is declared. ``df`` may read from this table."""
        df = apply_schema(df, self.schema)
        version = self.version() + 1
        row_count = self._write(df, self._slot(version), "overwrite")
        (self.folder / "versions").write_note(str(version), df.schema.jsonValue())
        return row_count

    def empty_spare_slot(self) -> None:
        """Clear the inactive slot, which otherwise retains the previous version until the next overwrite."""
        self._write(
            empty_like(self.read()), self._slot(self.version() + 1), "overwrite"
        )

    def check_append(self, df: DataFrame) -> None:
        if self.exists():
            expected = self._current()[1].simpleString()
            actual = apply_schema(df, self.schema).schema.simpleString()
            if expected != actual:
                raise TableError(
                    f"cannot append {actual} to {self.folder.path}, which holds {expected}"
                )

    def append(self, df: DataFrame) -> int:
        """Append all rows without deduplication. Raise :class:`TableError` on a schema mismatch."""
        if not self.exists():
            return self.replace(df)
        self.check_append(df)
        return self._write(df, self.files(), "append")

    def append_batch(self, df: DataFrame, batch_id: int) -> int:
        """Append a batch in its own subfolder. Rewriting a batch overwrites it, so retries are idempotent."""
        self.check_append(df)
        self.create_for(df)
        return self._write(df, self.files().part(_BATCH, batch_id), "overwrite")

    def create_for(self, df: DataFrame) -> None:
        """Create an empty table with the schema of ``df`` if the table doesn't exist."""
        if not self.exists():
            self.replace(empty_like(df))

    def replace_partitions(
        self, df: DataFrame, covers: Callable[[str], bool] = lambda value: False
    ) -> int:
        """Overwrite the partitions present in ``df``, and truncate any others that match the ``covers`` predicate.

        Files in all remaining partitions are left untouched.
        """
        if not self.exists():
            return self.replace(df)
        slot = self.files()
        observed_df, get_written_partitions = observe_aggregate(
            df, F.collect_set(self.partition_by)
        )
        row_count = self._write(observed_df, slot, "overwrite", dynamic=True)
        for value in slot.part_values(self.partition_by):
            if covers(value) and not (row_count and value in get_written_partitions()):
                empty_df = empty_like(apply_schema(df, self.schema)).drop(
                    self.partition_by
                )
                empty_df.write.parquet(
                    slot.part(self.partition_by, value).path, mode="overwrite"
                )
        return row_count

    def _slot(self, version: int) -> Folder:
        return self.folder / ("odd" if version % 2 else "even")

    def _current(self) -> tuple[Folder, StructType]:
        if not (version := self.version()):
            raise TableError(f"no table at {self.folder.path}")
        return self._slot(version), StructType.fromJson(
            (self.folder / "versions").read_note(str(version))
        )

    def _read(
        self,
        schema: StructType,
        slot: Folder,
        folders: list[Folder],
        *extra_columns: Column,
    ) -> DataFrame:
        options = (
            {"basePath": slot.path}
            if self.partition_by
            else {"recursiveFileLookup": True}
        )
        df = (
            self.folder.spark.read.schema(schema)
            .options(**options)
            .parquet(*(folder.path for folder in folders))
        )
        return (
            df.select(*map(column, schema.names), *extra_columns)
            if self.partition_by or extra_columns
            else df
        )

    def _write(
        self, df: DataFrame, folder: Folder, mode: str, dynamic: bool = False
    ) -> int:
        df = apply_schema(df, self.schema)
        if self.small_partitions:
            df = df.repartition(
                folder.spark.sparkContext.defaultParallelism, self.partition_by
            )
        df, get_row_count = observe_aggregate(df, F.count("*"))
        writer = df.write.option(
            "partitionOverwriteMode", "dynamic" if dynamic else "static"
        )
        writer.parquet(
            folder.path,
            mode=mode,
            partitionBy=self.partition_by,
            compression=COMPRESSION,
        )
        return get_row_count()


class Warehouse:
    """The ``raw``, ``mapping``, ``clean`` and ``marts`` layers, plus ``quarantine`` and job state in ``progress``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = tune_session(spark)
        self.root = Folder(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared checkpoint folder, deleted when the application ends."""
        return cls(spark, create_temp_folder(spark, "warehouse").path)

    def raw(self, name: str) -> Table:
        return Table(self.root / "raw" / name)

    def read_raw(self, name: str) -> DataFrame:
        return self.raw(name).read()

    @property
    def mapping(self) -> Table:
        return Table(
            self.root / "mapping" / schemas.MAPPING_TABLE, schemas.MAPPING_SCHEMA
        )

    def clean(self, name: str, max_lengths: Mapping[str, int] | None = None) -> Table:
        """Return a clean-layer table. ``max_lengths`` is ignored because Parquet strings need no length limit."""
        return Table(self.root / "clean" / name)

    def mart(self, name: str) -> Table:
        return Table(self.root / "marts" / name, **_MART_LAYOUTS.get(name, {}))

    @property
    def sales_mart(self) -> Table:
        return self.mart(schemas.SALES_MART)

    @property
    def after_sales_mart(self) -> Table:
        return self.mart(schemas.AFTER_SALES_MART)

    def quarantine(self, stage: str, name: str) -> Table:
        return Table(self.root / "quarantine" / stage / name)

    def progress(self, job: str) -> Folder:
        return self.root / "progress" / job
