"""Source-to-destination column mapping, including each column's target type and transformation rule."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from forecourt.functions.dates import parse_date
from forecourt.functions.prices import price_digits
from forecourt.functions.stored_types import StoredType, stored_type
from forecourt.functions.text import cleanse

ValueRule = Callable[[Column], Column]

DATE_RULE = "standardize_date"
PRICE_RULE = "standardize_price"
CLEANSE = "cleanse"
NO_RULE = "none"
BUILT_IN_RULES: dict[str, ValueRule] = {DATE_RULE: parse_date, PRICE_RULE: price_digits}

LOADS_NULL = "loads_null"
MISSING_SOURCE = "missing_source"
UNKNOWN_RULE = "unknown_rule"

RULE_SCHEMA = (
    "source_object string, destination_object string, source_column string, destination_column string, "
    "max_length int, destination_type string, custom_function string"
)

# The mapping is configuration used to build query plans, so it is collected to the driver. Exceeding this is an error.
MAX_RULES = 100_000


class MappingError(ValueError):
    """Raised when the mapping cannot be read or applied."""


@dataclass(frozen=True)
class ColumnRule:
    """One row of the mapping table."""

    source_object: str
    destination_object: str
    source_column: str
    destination_column: str
    max_length: int | None
    destination_type: str | None
    custom_function: str | None = None

    @property
    def stored_type(self) -> StoredType:
        return stored_type(self.destination_type, self.max_length)

    @property
    def function_name(self) -> str:
        return (self.custom_function or "").strip()

    def __str__(self) -> str:
        return f"{self.source_object}.{self.source_column} -> {self.destination_object}.{self.destination_column}"


class ColumnMapping:
    """A set of column rules and the named value rules they can reference.

    Column rules are sorted by destination, source and destination column. Exact duplicates are dropped.
    """

    def __init__(
        self,
        rules: Iterable[ColumnRule],
        value_rules: dict[str, ValueRule] | None = None,
    ):
        rules_by_key: dict[tuple[str, str, str], ColumnRule] = {}
        for rule in rules:
            if not (
                rule.source_object
                and rule.destination_object
                and rule.destination_column
            ):
                raise MappingError(f"incomplete mapping row: {rule}")
            key = (
                rule.destination_object,
                rule.source_object,
                rule.destination_column.lower(),
            )
            if rules_by_key.setdefault(key, rule) != rule:
                raise MappingError(
                    f"two different mapping rows fill one column: {rule}"
                )
        self.rules = [rules_by_key[key] for key in sorted(rules_by_key)]
        self.value_rules = BUILT_IN_RULES | (value_rules or {})

    @classmethod
    def from_frame(cls, df: DataFrame) -> "ColumnMapping":
        """Build a mapping from a DataFrame whose seven columns follow the field order of :class:`ColumnRule`."""
        rows = df.limit(MAX_RULES + 1).collect()
        if len(rows) > MAX_RULES:
            raise MappingError(f"the mapping has more than {MAX_RULES} rows")
        return cls(ColumnRule(*row) for row in rows)

    def with_rules(self, value_rules: dict[str, ValueRule]) -> "ColumnMapping":
        """Return a copy of this mapping with additional value rules, which may override the built-in ones."""
        if reserved := value_rules.keys() & {"", CLEANSE, NO_RULE}:
            raise MappingError(f"reserved rule names: {sorted(reserved)}")
        return ColumnMapping(self.rules, self.value_rules | value_rules)

    @property
    def destinations(self) -> list[str]:
        return list(dict.fromkeys(rule.destination_object for rule in self.rules))

    @property
    def sources(self) -> list[str]:
        return sorted({rule.source_object for rule in self.rules})

    @property
    def pairs(self) -> list[tuple[str, str]]:
        """The distinct (source, destination) pairs."""
        return list(
            dict.fromkeys(
                (rule.source_object, rule.destination_object) for rule in self.rules
            )
        )

    def only(
        self, source: str | None = None, destination: str | None = None
    ) -> "ColumnMapping":
        """Return this mapping filtered by source, destination, or both."""
        rules = [
            rule
            for rule in self.rules
            if source in (None, rule.source_object)
            and destination in (None, rule.destination_object)
        ]
        if not rules:
            raise MappingError(
                f"nothing is mapped from {source or 'any source'} to {destination or 'any table'}"
            )
        return ColumnMapping(rules, self.value_rules)

    def applied_rule(self, rule: ColumnRule) -> str:
        """Return the value rule's name if it is registered, else ``CLEANSE`` for varchar columns, else ``NO_RULE``."""
        if rule.function_name in self.value_rules:
            return rule.function_name
        return (
            CLEANSE if (rule.destination_type or "").lower() == "varchar" else NO_RULE
        )

    def value_rule(self, rule: ColumnRule) -> ValueRule | None:
        rule_name = self.applied_rule(rule)
        return cleanse if rule_name == CLEANSE else self.value_rules.get(rule_name)

    def finding(self, rule: ColumnRule, source_columns: Collection[str]) -> str | None:
        """Validate a rule against the source columns and return any issue. Only ``missing_source`` fails a load."""
        if rule.source_column not in source_columns:
            return LOADS_NULL if self.applied_rule(rule) == NO_RULE else MISSING_SOURCE
        if rule.function_name and rule.function_name not in self.value_rules:
            return UNKNOWN_RULE
        return None


def _build_pair_rules(
    source: str, destination: str, *column_specs: tuple
) -> list[ColumnRule]:
    return [ColumnRule(source, destination, *spec) for spec in column_specs]


# The four clean tables that the marts and reports rely on.
STANDARD_MAPPING = ColumnMapping(
    _build_pair_rules(
        "customers_raw",
        "Customers",
        ("id", "ID", None, "bigint"),
        ("name", "Name", 255, "varchar"),
        ("dob", "Dob", None, "date", DATE_RULE),
        ("created_at", "CreatedAt", None, "datetime"),
    )
    + _build_pair_rules(
        "customer_addresses",
        "CustomerAddresses",
        ("id", "ID", None, "bigint"),
        ("customer_id", "CustomerID", None, "bigint"),
        ("address", "Address", 255, "varchar"),
        ("city", "City", 50, "varchar"),
        ("province", "Province", 50, "varchar"),
        ("created_at", "CreatedAt", None, "datetime"),
    )
    + _build_pair_rules(
        "sales_raw",
        "Sales",
        ("vin", "Vin", 255, "varchar"),
        ("customer_id", "CustomerID", None, "bigint"),
        ("model", "Model", 50, "varchar"),
        ("invoice_date", "InvoiceDate", None, "date", DATE_RULE),
        ("price", "Price", None, "decimal", PRICE_RULE),
        ("created_at", "CreatedAt", None, "datetime"),
    )
    + _build_pair_rules(
        "after_sales_raw",
        "AfterSales",
        ("service_ticket", "ServiceTicket", 50, "varchar"),
        ("vin", "Vin", 255, "varchar"),
        ("customer_id", "CustomerID", None, "bigint"),
        ("model", "Model", 50, "varchar"),
        ("service_date", "ServiceDate", None, "date", DATE_RULE),
        ("service_type", "ServiceType", 50, "varchar"),
        ("created_at", "CreatedAt", None, "datetime"),
    )
)
