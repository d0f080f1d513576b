"""Streams that incrementally update both marts to match a batch rebuild over all rows received so far."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.text import match_key
from forecourt.operators.frames import filter_not_null, union_all
from forecourt.operators.joins import fan_out_join, lookup_join
from forecourt.operators.spellings import aggregate_across_spellings, hash_spellings
from forecourt.operators.transform import clean
from forecourt.plans.mart_updates import merge_sales_batch
from forecourt.plans.marts import (
    after_sales_rows,
    customer_contacts,
    monthly_visits,
    with_vehicle_counts,
)
from forecourt.schemas import AFTER_SALES_MART, AFTER_SALES_MART_SCHEMA, SALES_MART
from forecourt.session import run_concurrently, staged
from forecourt.sources.keyed import DELETED_COLUMN, AppendOnlyTable, GroupedTable
from forecourt.sources.warehouse import Table, TableError, Warehouse
from forecourt.streaming.runner import Stream

TransformStep = Callable[[DataFrame], DataFrame]

NUM_BUCKETS = 8
# Maximum number of keys to broadcast for filtering a bucket's rows before any shuffle.
SMALL_KEY_SET_THRESHOLD = 50_000

_LINE_KEY_COLUMNS = ["bucket", "unit", "CustomerID", "Period", "is_visit"]


def keep_sales_mart(warehouse: Warehouse, raw_sales: DataFrame) -> Stream:
    """Merge each batch of invoices into the sales mart, recomputing past months for late-arriving invoices."""
    return Stream(
        clean(raw_sales, "Sales"),
        lambda batch_df, batch_id: merge_sales_batch(
            warehouse, f"stream-{batch_id}", batch_df
        ),
        warehouse.progress("streams") / SALES_MART,
    )


def keep_after_sales_mart(
    warehouse: Warehouse,
    customers: DataFrame,
    addresses: DataFrame,
    raw_services: DataFrame,
    buckets: int = NUM_BUCKETS,
) -> Stream:
    """Recompute the after-sales mart rows affected by each batch of service tickets.

    ``customers`` and ``addresses`` are clean-layer tables. Both are fixed when the stream first starts, as is the
    number of ``buckets``, which should scale with the size of the mart.
    """
    mart = StreamingAfterSalesMart(warehouse)
    mart.start(customers, addresses, buckets)
    return Stream(clean(raw_services, "AfterSales"), mart.add, mart.progress)


class StreamingAfterSalesMart:
    """The streaming after-sales mart and the state needed to recompute it incrementally.

    A vehicle's rows depend only on its own visits and their customers' contacts. A row without a vehicle depends only
    on the customers with that name and address: their visits without a VIN, and whether they are still awaiting a
    first service. Each state table is bucketed by its lookup key, so a batch reads only the affected buckets.

    Rows are recomputed in groups keyed by ``unit``: a hash of the VIN, or of the name and address if there is no VIN.
    The hash is stable across spelling variants, so the mart can be upserted without being read. Hash collisions are
    harmless, as the colliding rows are just recomputed together.
    """

    def __init__(self, warehouse: Warehouse):
        self.progress = warehouse.progress("streams") / AFTER_SALES_MART
        self._rows = GroupedTable(
            warehouse.mart(f"{AFTER_SALES_MART}_live").folder, ["has_vehicle", "unit"]
        )
        self._contacts = Table(self.progress / "contacts", partition_by="bucket")
        self._visits = AppendOnlyTable(
            self.progress / "visits", [], partition_by="bucket"
        )
        self._vehicleless = AppendOnlyTable(
            self.progress / "vehicleless", [], partition_by="bucket"
        )

    def read(self) -> DataFrame:
        return self._rows.read().drop(*self._rows.key)

    def start(self, customers: DataFrame, addresses: DataFrame, buckets: int) -> None:
        """Write version 0, in which no customer has had a service yet, unless already initialized."""
        if self.progress.has("buckets"):
            if "unit" not in self._vehicleless.read(partitions=[]).columns:
                raise TableError(
                    f"{self.progress.path} has an older layout; start this stream in a new warehouse"
                )
            return
        contacts = _assign_buckets(
            customer_contacts(customers, addresses), buckets, "CustomerID"
        )
        self._contacts.replace(contacts.hint("rebalance", "bucket"))
        placeholders = _as_placeholder_lines(self._contacts.read()).withColumn(
            "unit", _contact_hash()
        )
        lines = _assign_buckets(placeholders, buckets, "unit").select(
            *_LINE_KEY_COLUMNS, F.lit(True).alias("holds")
        )
        self._vehicleless.upsert(lines, 0)
        self._rows.upsert(_build_rows_without_vin(placeholders), 0)
        self.progress.write_note("buckets", buckets)

    def add(self, services: DataFrame, batch_id: int) -> None:
        """Apply a batch as version ``batch_id + 1``. Later versions are never read, so retries are idempotent."""
        version = batch_id + 1
        buckets = self.progress.read_note("buckets")
        hashed_df = hash_spellings(
            monthly_visits(services), "Vin", "unit", "CustomerID", "Period", "typed"
        )
        self._visits.upsert(
            _assign_buckets(
                hashed_df.withColumn("unit", _truncate_hash("unit")), buckets, "unit"
            ),
            version,
        )
        new_visits = self._visits.added(version)
        with ExitStack() as stack:

            def stage(df: DataFrame) -> DataFrame:
                return stack.enter_context(staged(df))

            tasks = {
                "vehicles": partial(
                    self._restate_vehicles, new_visits, version, buckets, stage
                ),
                "vehicleless": partial(
                    self._restate_vehicleless, new_visits, version, buckets, stage
                ),
            }
            self._rows.upsert(
                union_all(run_concurrently(services.sparkSession, tasks).values()),
                version,
            )

    def _restate_vehicles(
        self, new_visits: DataFrame, version: int, buckets: int, stage: TransformStep
    ) -> DataFrame:
        """Recompute the mart rows for the batch's vehicles from their full visit history."""

        def aggregate_affected_vehicles(
            df: DataFrame, **aggregates: Column
        ) -> DataFrame:
            # Spelling variants of a VIN share a unit hash, so collated comparisons are only needed within a unit.
            by_unit = Window.partitionBy("unit")
            by_vehicle = Window.partitionBy("unit", match_key("Vin"))
            affected = df.withColumn("version", F.max("version").over(by_unit)).filter(
                F.col("version") == version
            )
            return affected.drop("version").withColumns(
                {name: agg.over(by_vehicle) for name, agg in aggregates.items()}
            )

        new_visits = filter_not_null(new_visits, "Vin")
        visits = self._visits.read(
            version + 1,
            _collect_affected_buckets(new_visits),
            _build_key_prefilter(new_visits, "unit"),
            with_version=True,
        ).drop("bucket")
        visits = stage(
            with_vehicle_counts(
                filter_not_null(visits, "Vin"),
                "unit",
                "version",
                across=aggregate_affected_vehicles,
            ).drop("typed")
        )
        lines = filter_not_null(
            fan_out_join(
                self._contacts_near(visits, buckets), visits, key="CustomerID"
            ),
            "vehicle",
        )
        return _add_unit_key(after_sales_rows(lines, also_by=["unit"]), F.col("unit"))

    def _restate_vehicleless(
        self, new_visits: DataFrame, version: int, buckets: int, stage: TransformStep
    ) -> DataFrame:
        """Retract placeholders for the batch's customers, add their visits without a VIN, and return the mart changes.

        The changelog records when a placeholder or visit becomes active, and when a placeholder is retracted.
        """
        new_visits = filter_not_null(new_visits, "CustomerID")
        no_vin_visits = new_visits.filter(F.isnull("Vin")).select(
            "CustomerID", "Period", F.lit(True).alias("is_visit")
        )
        events = (
            _as_placeholder_lines(new_visits.select("CustomerID"))
            .unionByName(no_vin_visits)
            .distinct()
        )
        contact_hashes = self._contacts_near(new_visits, buckets).select(
            "CustomerID", _contact_hash().alias("unit")
        )
        events = stage(
            _assign_buckets(
                lookup_join(contact_hashes, events, ["CustomerID"], "inner"),
                buckets,
                "unit",
            )
        )

        history = self._vehicleless.read(
            version,
            _collect_affected_buckets(events),
            _build_key_prefilter(events, "unit"),
        )
        changelog = union_all(
            [
                history.withColumn("held", F.col("holds")),
                events.withColumn("holds", F.col("is_visit")),
            ]
        )
        was_active = F.coalesce(F.bool_and("held"), F.lit(False)).alias("held")
        lines = stage(
            changelog.groupBy(*_LINE_KEY_COLUMNS)
            .agg(was_active, F.bool_and("holds").alias("holds"))
            .filter("held OR holds")
        )
        changed_lines = lines.filter(F.col("held") != F.col("holds"))
        self._vehicleless.upsert(changed_lines.drop("held"), version)

        affected_units = changed_lines.select("unit").distinct()
        active_lines = stage(
            lookup_join(lines.filter("holds"), affected_units, ["unit"], "left_semi")
        )
        contacts = self._contacts_near(active_lines, buckets).withColumn(
            "unit", _contact_hash()
        )
        mart_df = _build_rows_without_vin(
            lookup_join(contacts, active_lines, ["CustomerID", "unit"], "inner")
        )
        return union_all(
            [
                mart_df,
                affected_units.withColumns(
                    {"has_vehicle": F.lit(False), DELETED_COLUMN: F.lit(True)}
                ),
            ]
        )

    def _contacts_near(self, customers: DataFrame, buckets: int) -> DataFrame:
        """Read the contacts for these customers. The result may include other customers in the same buckets."""
        contacts = self._contacts.read_partitions(
            _collect_affected_buckets(_assign_buckets(customers, buckets, "CustomerID"))
        )
        return _build_key_prefilter(customers, "CustomerID")(contacts).drop("bucket")


def _assign_buckets(df: DataFrame, buckets: int, *key_columns: str) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(*key_columns), F.lit(buckets)))


def _collect_affected_buckets(df: DataFrame) -> list[int]:
    return [row.bucket for row in df.select("bucket").distinct().collect()]


def _build_key_prefilter(keys_df: DataFrame, join_key: str) -> TransformStep:
    """Return a broadcast semi-join filter on the materialized ``keys_df``, or a no-op if it is too large."""
    if keys_df.count() > SMALL_KEY_SET_THRESHOLD:
        return lambda df: df
    return lambda df: lookup_join(
        df, F.broadcast(keys_df.select(join_key)), [join_key], "left_semi"
    )


def _truncate_hash(long_hash: Column | str) -> Column:
    return F.shiftright(long_hash, 32).cast("int")


def _contact_hash() -> Column:
    return _truncate_hash(F.xxhash64("name_key", "address_key"))


def _add_unit_key(df: DataFrame, unit_hash: Column) -> DataFrame:
    keys = F.isnotnull("vehicle").alias("has_vehicle"), unit_hash.alias("unit")
    return df.select(
        *keys,
        *StructType.fromDDL(AFTER_SALES_MART_SCHEMA).names,
        F.lit(False).alias(DELETED_COLUMN),
    )


def _as_placeholder_lines(contacts: DataFrame) -> DataFrame:
    return contacts.withColumns(
        {"Period": F.lit(None).cast("string"), "is_visit": F.lit(False)}
    )


def _build_rows_without_vin(lines: DataFrame) -> DataFrame:
    null_string = F.lit(None).cast("string")
    vehicle_defaults = {
        "Vin": null_string,
        "vehicle": null_string,
        "CountService": F.lit(0),
        "is_alone": F.lit(False),
    }
    return _add_unit_key(
        after_sales_rows(lines.withColumns(vehicle_defaults)), _contact_hash()
    )
