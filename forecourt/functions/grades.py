"""Sales classes and service priorities used in the marts."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """A grade for values from ``low`` to ``high`` inclusive. If ``high`` is None, there is no upper bound."""

    grade: str
    low: int | Decimal
    high: int | Decimal | None = None

    def holds(self, value: Column) -> Column:
        return (
            value >= self.low
            if self.high is None
            else value.between(self.low, self.high)
        )


# Classes by monthly sales total, which has cent precision. Totals below or between the bands have no class.
SALES_CLASSES = (
    Band("LOW", 100_000_000, 250_000_000),
    Band("MEDIUM", 250_000_001, 400_000_000),
    Band("HIGH", Decimal("400000000.01")),
)

# Priorities by service count per vehicle.
SERVICE_PRIORITIES = (Band("LOW", 0, 4), Band("MED", 5, 10), Band("HIGH", 11))


def sales_class(total: Column, bands: Sequence[Band] = SALES_CLASSES) -> Column:
    return _assign_grade(total, bands)


def service_priority(
    service_count: Column, bands: Sequence[Band] = SERVICE_PRIORITIES
) -> Column:
    return _assign_grade(service_count, bands)


def _assign_grade(value: Column, bands: Sequence[Band]) -> Column:
    return F.coalesce(*(F.when(band.holds(value), band.grade) for band in bands))
