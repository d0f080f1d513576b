"""Sales reports. Model and location matching is case- and accent-insensitive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import age_in_years, month_index, year_month
from forecourt.functions.prices import TOTAL_TYPE, sum_amount
from forecourt.functions.text import match_key
from forecourt.operators.as_of import as_of_join
from forecourt.operators.frames import filter_not_null, latest
from forecourt.operators.joins import lookup_join
from forecourt.operators.spellings import (
    aggregate_across_spellings,
    canonicalize_spellings,
    materialize_variants,
)
from forecourt.reports.customers import build_address_history
from forecourt.session import materialize

_GRAINS = (["month", "model"], ["month"], ["year", "model"], ["year"], ["model"], [])
_MAX_PLAUSIBLE_AGE = 109


def build_rollup(sales: DataFrame) -> DataFrame:
    """Roll up units and revenue by month, year and model. ``grain`` distinguishes subtotals from null groups."""
    monthly_sales = sales.groupBy(
        year_month("InvoiceDate").alias("month"), F.col("Model").alias("model")
    ).agg(
        F.count("*").alias("units"),
        F.count("Price").alias("priced_units"),
        F.sum("Price").alias("total"),
    )
    dimensions = ("month", "year", "model")
    grain = F.concat_ws(
        "_",
        *(F.when(F.grouping(dimension) == 0, dimension) for dimension in dimensions)
    )
    return (
        aggregate_across_spellings(monthly_sales, "model", model=F.min("model"))
        .withColumn("year", F.substring("month", 1, 4))
        .groupingSets(_GRAINS, *dimensions)
        .agg(
            F.when(grain == "", "all").otherwise(grain).alias("grain"),
            F.sum("units").alias("units"),
            F.sum("priced_units").alias("priced_units"),
            sum_amount("total").alias("total"),
        )
        .select(
            "grain",
            F.coalesce("month", "year").alias("period"),
            "model",
            "units",
            "priced_units",
            "total",
        )
    )


def _select_mart_columns(sales_mart: DataFrame) -> DataFrame:
    df = sales_mart.select("Period", "Model", F.col("Total").cast(TOTAL_TYPE), "Class")
    return df.toDF("period", "model", "total", "sales_class")


def _ratio(numerator: str, denominator: str) -> Column:
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )


def rank_top_models(sales_mart: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each month's top models by revenue, with their share of the monthly total. Ties share a rank."""
    model_totals = filter_not_null(_select_mart_columns(sales_mart), "period", "total")
    monthly_totals = model_totals.groupBy("period").agg(
        F.sum("total").alias("month_total")
    )
    # Rank null models last instead of filtering them out first, so that both branches share one scan.
    revenue_window = Window.partitionBy("period").orderBy(
        F.isnull("model"), F.desc("total")
    )
    return (
        model_totals.withColumn("sales_rank", F.rank().over(revenue_window))
        .filter((F.col("sales_rank") <= top_n) & F.isnotnull("model"))
        .join(monthly_totals, "period")
        .select(
            "period",
            "model",
            "total",
            "sales_rank",
            _ratio("total", "month_total").alias("share"),
        )
    )


def compute_model_growth(sales_mart: DataFrame) -> DataFrame:
    """Add month-over-month, year-over-year and year-to-date figures to each model's monthly sales."""
    model_window = Window.partitionBy("key").orderBy("month_no")
    ytd_window = Window.partitionBy("key", F.substring("period", 1, 4)).orderBy(
        "month_no"
    )

    def lag_by_months(column_name: str, months: int) -> Column:
        return F.max(column_name).over(model_window.rangeBetween(-months, -months))

    return (
        filter_not_null(_select_mart_columns(sales_mart), "period", "model")
        .withColumns({"key": match_key("model"), "month_no": month_index("period")})
        .withColumns(
            {
                "previous_total": lag_by_months("total", 1),
                "previous_class": lag_by_months("sales_class", 1),
                "year_ago_total": lag_by_months("total", 12),
            }
        )
        .withColumns(
            {
                "growth_ratio": _ratio("total", "previous_total"),
                "ytd_total": F.sum("total").over(ytd_window),
            }
        )
        .drop("key", "month_no")
    )


def aggregate_by_region(sales: DataFrame, addresses: DataFrame) -> DataFrame:
    """Aggregate yearly sales by the buyer's region at the time of sale, falling back to their earliest address."""
    min_date = F.expr("DATE '0000-01-01'")
    daily_sales = (
        sales.groupBy(F.col("CustomerID").alias("customer_id"), "InvoiceDate")
        .agg(F.count("*").alias("units"), F.sum("Price").alias("total"))
        .withColumn("day", F.coalesce("InvoiceDate", min_date))
    )
    valid_from = F.when(F.col("version_no") == 1, min_date).otherwise(
        F.col("valid_from").cast("date")
    )
    history = build_address_history(addresses).select(
        "customer_id", valid_from.alias("day"), "version_no", "province", "city"
    )
    history = canonicalize_spellings(
        materialize(history), city_key="city", province_key="province"
    )
    return (
        as_of_join(daily_sales, history, "customer_id", "day")
        .groupBy("city_key", "province_key", F.year("InvoiceDate").alias("sale_year"))
        .agg(
            F.min("province").alias("province"),
            F.min("city").alias("city"),
            F.sum("units").alias("units"),
            F.count_distinct("customer_id").alias("buyers"),
            sum_amount("total").alias("total"),
        )
        .select("sale_year", "province", "city", "units", "buyers", "total")
    )


def aggregate_by_buyer_age(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales by model and 10-year buyer age band (null for unknown ages and placeholder birth dates)."""
    birth_dates = latest(
        filter_not_null(customers, "ID", "Dob"), ["ID"], by=["CreatedAt", "Dob"]
    )
    age = age_in_years(F.col("Dob"), F.col("InvoiceDate"))
    age_band = F.when(age.between(0, _MAX_PLAUSIBLE_AGE), (age / 10).cast("int") * 10)
    return (
        lookup_join(
            sales,
            birth_dates.select(F.col("ID").alias("CustomerID"), "Dob"),
            ["CustomerID"],
        )
        .groupBy("Model", age_band.alias("age_from"))
        .agg(F.count("*").alias("units"), F.sum("Price").alias("total"))
        .groupBy("age_from", match_key("Model"))
        .agg(
            F.min("Model").alias("model"),
            F.sum("units").alias("units"),
            sum_amount("total").alias("total"),
        )
        .select("model", "age_from", "units", "total")
    )


def compute_purchase_flows(sales: DataFrame) -> DataFrame:
    """Count model-to-model transitions between customers' consecutive purchases, with the mean gap in days.

    To limit skew from fleet customers, one window orders purchases within each day and another orders the days.
    """
    valid_df = (
        filter_not_null(sales, "CustomerID", "InvoiceDate", "Model")
        .select("CustomerID", "InvoiceDate", "Model")
        .distinct()
    )
    purchases = canonicalize_spellings(valid_df, "Model").distinct()
    day_window = Window.partitionBy("CustomerID", "InvoiceDate").orderBy("Model")
    same_day_transitions = purchases.select(
        "CustomerID", "Model", F.lead("Model").over(day_window), F.lit(0)
    )
    customer_window = Window.partitionBy("CustomerID").orderBy("InvoiceDate")
    days_to_next = F.datediff(
        F.lead("InvoiceDate").over(customer_window), "InvoiceDate"
    )
    cross_day_transitions = (
        purchases.groupBy("CustomerID", "InvoiceDate")
        .agg(F.min("Model").alias("first"), F.max("Model").alias("last"))
        .select(
            "CustomerID", "last", F.lead("first").over(customer_window), days_to_next
        )
    )
    transitions = same_day_transitions.union(cross_day_transitions).toDF(
        "CustomerID", "from_model", "to_model", "days"
    )
    return (
        filter_not_null(transitions, "to_model")
        .groupBy("from_model", "to_model")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("CustomerID").alias("customers"),
            F.avg("days").alias("mean_days"),
        )
    )


def estimate_price_quantiles(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p10, p50 and p90 prices per model and year, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    variants = materialize_variants(sales, "Model")
    return (
        canonicalize_spellings(
            filter_not_null(sales, "Model", "InvoiceDate", "Price"),
            variants=variants,
            model_name="Model",
        )
        .groupBy("model_name", F.year("InvoiceDate").alias("sale_year"))
        .agg(
            F.min("Model").alias("model"),
            F.count("*").alias("priced_units"),
            F.percentile_approx("Price", list(quantiles.values()), accuracy).alias(
                "prices"
            ),
        )
        .withColumns(
            {name: F.get("prices", index) for index, name in enumerate(quantiles)}
        )
        .select("model", "sale_year", "priced_units", *quantiles)
    )
