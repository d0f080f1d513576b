"""Impute prices that were lost or corrupted during cleansing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.vins import standardize_vin
from forecourt.models.roles import TRAINING, row_role
from forecourt.operators.frames import filter_not_null
from forecourt.operators.joins import lookup_join
from forecourt.operators.spellings import canonicalize_spellings
from forecourt.session import materialize

MIN_PLAUSIBLE_PRICE = 1_000_000

# Effects on the log price, in fitting order: the grouping columns, and a pseudocount that shrinks the effect to zero.
_EFFECTS = (
    (["model_name"], 0),
    (["sale_year"], 2),
    (["vehicle_age"], 2),
    (["model_name"], 0),
)


def estimate_prices(sales: DataFrame) -> DataFrame:
    """Return an ``estimate`` for each sale without a plausible price, and for the held-out test set.

    The log price is a sum of effects of the vehicle model, the year and the time since the first sale. They are fitted
    by median polish, which is robust to outliers such as training prices with an extra zero or a misparsed separator.
    """
    df = materialize(_build_features(sales))
    is_training = F.col("row_role") == TRAINING
    median_residual = F.percentile_approx(
        F.log("Price") - F.col("log_estimate"), 0.5, 1000
    )
    [overall_median] = (
        df.filter(is_training)
        .withColumn("log_estimate", F.lit(0))
        .agg(median_residual)
        .first()
    )
    df = df.withColumn("log_estimate", F.lit(overall_median).cast("double"))
    for keys, pseudocount in _EFFECTS:
        effect = median_residual * F.count("*") / (F.count("*") + pseudocount)
        effects = materialize(
            df.filter(is_training).groupBy(*keys).agg(effect.alias("effect"))
        )
        updated_estimate = F.col("log_estimate") + F.coalesce("effect", F.lit(0))
        df = (
            lookup_join(df, effects, keys)
            .withColumn("log_estimate", updated_estimate)
            .drop("effect")
        )
    return df.filter(~is_training).select(
        "Vin",
        "Model",
        "InvoiceDate",
        "Price",
        "row_role",
        F.exp("log_estimate").alias("estimate"),
    )


def _build_features(sales: DataFrame) -> DataFrame:
    """Build price features. ``vehicle_age`` is years since the first sale, rounded up, or null without a valid VIN."""
    vehicle = standardize_vin(F.col("Vin")).alias("vehicle")
    sales = materialize(sales.select("Vin", "Model", "InvoiceDate", "Price", vehicle))
    first_sales = filter_not_null(
        sales.groupBy("vehicle").agg(F.min("InvoiceDate").alias("first_sale")),
        "vehicle",
    )
    canonical_sales = canonicalize_spellings(
        filter_not_null(sales, "Model", "InvoiceDate"), model_name="Model"
    )
    return lookup_join(canonical_sales, first_sales, ["vehicle"]).select(
        "Vin",
        "Model",
        "InvoiceDate",
        "Price",
        "model_name",
        F.year("InvoiceDate").alias("sale_year"),
        F.ceil(F.datediff("InvoiceDate", "first_sale") / 365).alias("vehicle_age"),
        row_role(
            F.isnull("Price") | (F.col("Price") < MIN_PLAUSIBLE_PRICE), "InvoiceDate"
        ).alias("row_role"),
    )
