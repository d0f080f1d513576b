"""Predict service types and return probabilities from each vehicle's service history."""

import math
from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.models.roles import TRAINING, row_role
from forecourt.operators.frames import filter_not_null, union_all
from forecourt.operators.joins import lookup_join
from forecourt.operators.spellings import (
    aggregate_across_spellings,
    canonicalize_spellings,
)
from forecourt.session import materialize

# The tree's label is a hash bucket of the type, so it needs no label index, whatever the cardinality.
_TYPE_HASH_BUCKETS = 97
# Each task sorts its vehicle-day rows. They compress so well that shuffle size is a poor estimate of sort memory.
DAYS_PER_TASK = 250_000


def predict_service_types(services: DataFrame, sales: DataFrame) -> DataFrame:
    """Return a ``predicted_type`` for each service without a type, and for the held-out test set.

    A decision tree groups services by visit number, days since the previous visit and vehicle age. All training
    rows are then counted by leaf and type, and each leaf predicts its most frequent type.
    """
    tickets = filter_not_null(services, "Vin", "ServiceDate").select(
        "ServiceTicket", "Vin", "ServiceDate", "ServiceType"
    )
    role = row_role(F.isnull("ServiceType"), "ServiceDate")
    features_df = lookup_join(
        tickets, _build_visit_features(services, sales), ["Vin", "ServiceDate"]
    )
    df = materialize(features_df.withColumn("row_role", role))
    training_df = df.filter(F.col("row_role") == TRAINING)
    scoring_df = df.filter(F.col("row_role") != TRAINING)

    if training_df.isEmpty():
        return scoring_df.select(
            *tickets.columns,
            "row_role",
            F.lit(None).cast("string").alias("predicted_type"),
        )
    features = _assemble_features(
        [F.coalesce(name, F.lit(-1)) for name in ("visit_no", "gap_days", "age_days")]
    )
    labelled = lookup_join(
        training_df, _most_common_spellings(training_df), ["ServiceType"]
    )
    examples = labelled.select(
        features,
        "type",
        F.pmod(F.xxhash64("type"), F.lit(_TYPE_HASH_BUCKETS)).alias("label"),
    )
    tree = DecisionTreeClassifier(
        maxDepth=7, minInstancesPerNode=20, seed=0, leafCol="leaf"
    ).fit(examples)
    counts = tree.transform(examples).groupBy("leaf", "type").count()
    leaf_types = counts.groupBy("leaf").agg(
        F.max_by("type", F.struct("count", "type")).alias("predicted_type")
    )
    predictions = lookup_join(
        tree.transform(scoring_df.select("*", features)),
        materialize(leaf_types),
        ["leaf"],
    )
    return predictions.select(*tickets.columns, "row_role", "predicted_type")


def predict_return_probability(
    services: DataFrame, sales: DataFrame, as_of: date
) -> DataFrame:
    """Return each vehicle's ``probability`` of a service in the year from ``as_of``, and the outcome, ``came_back``.

    A logistic regression is trained on vehicle snapshots from a year earlier, so no data dated on or after ``as_of``
    leaks into a score.
    """
    snapshots = materialize(_build_vehicle_snapshots(services, sales, as_of))
    training_df, scoring_df = (
        snapshots.filter(F.col("years_back") == years_back) for years_back in (1, 0)
    )
    num_vehicles, num_returned = training_df.agg(
        F.count("*"), F.count_if("came_back")
    ).first()
    if num_returned in (0, num_vehicles):
        probability = F.lit((num_returned + 1) / (num_vehicles + 2))
    else:
        features = _return_features()
        examples = training_df.select(
            _assemble_features(features),
            F.col("came_back").cast("double").alias("label"),
        )
        regression = LogisticRegression(maxIter=30, regParam=1e-3, tol=1e-3).fit(
            examples
        )
        terms = (
            feature * weight
            for feature, weight in zip(
                features, regression.coefficients.toArray().tolist()
            )
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(regression.intercept))))
    return scoring_df.select(
        "vin",
        F.col("visits").cast("int"),
        "came_back",
        probability.alias("probability"),
    )


def _most_common_spellings(services: DataFrame) -> DataFrame:
    """Map each ``ServiceType`` to its most frequent spelling, ``type``."""
    spellings = services.groupBy("ServiceType").count()
    most_frequent = F.max_by("ServiceType", F.struct("count", "ServiceType"))
    return materialize(
        aggregate_across_spellings(spellings, "ServiceType", type=most_frequent).drop(
            "count"
        )
    )


def _return_features() -> list[Column]:
    years_since_visit = F.least(F.col("days_away") / 365, F.lit(3))
    return [
        years_since_visit,
        F.sqrt(years_since_visit),
        F.log("visits"),
        F.log("visits") * years_since_visit,
        F.log1p("recent_visits"),
        F.coalesce(F.log1p("days_owned"), F.lit(0)),
        F.isnull("days_owned").cast("int"),
    ]


def _assemble_features(values: list[Column]) -> Column:
    return array_to_vector(F.array(*(value.cast("double") for value in values))).alias(
        "features"
    )


def _aggregate_vehicle_days(services: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per VIN spelling and ``day``, with its ``vehicle`` key and ``serviced`` and ``sold`` flags.

    The rows are counted, then repartitioned by vehicle so that each task gets at most about ``DAYS_PER_TASK`` rows.
    """
    events = union_all(
        df.select(
            "Vin",
            F.col(date_col).alias("day"),
            F.lit(df is services).alias("is_service"),
        )
        for df, date_col in ((services, "ServiceDate"), (sales, "InvoiceDate"))
    )
    daily = (
        filter_not_null(events, "Vin", "day")
        .groupBy("Vin", "day")
        .agg(
            F.bool_or("is_service").alias("serviced"),
            (~F.bool_and("is_service")).alias("sold"),
        )
    )
    daily = materialize(daily)
    num_partitions = max(
        math.ceil(daily.count() / DAYS_PER_TASK),
        daily.sparkSession.sparkContext.defaultParallelism,
    )
    return canonicalize_spellings(daily, vehicle="Vin").repartition(
        num_partitions, "vehicle"
    )


def _build_visit_features(services: DataFrame, sales: DataFrame) -> DataFrame:
    window = Window.partitionBy("vehicle").orderBy(F.unix_date("day"))
    return (
        _aggregate_vehicle_days(services, sales)
        .withColumn(
            "age_days",
            F.datediff("day", F.min(F.when(F.col("sold"), F.col("day"))).over(window)),
        )
        .filter("serviced")
        .select(
            "Vin",
            F.col("day").alias("ServiceDate"),
            F.dense_rank().over(window).alias("visit_no"),
            F.datediff(
                "day",
                F.max("day").over(window.rangeBetween(Window.unboundedPreceding, -1)),
            ).alias("gap_days"),
            "age_days",
        )
    )


def _build_vehicle_snapshots(
    services: DataFrame, sales: DataFrame, as_of: date
) -> DataFrame:
    """Snapshot each serviced vehicle's features 0 and 1 ``years_back`` from ``as_of``, with the next year's outcome."""
    cutoff = F.add_months(F.lit(as_of), -12 * F.col("years_back"))
    day, serviced = F.col("day"), F.col("serviced")
    is_past_visit = serviced & (day < cutoff)
    return (
        _aggregate_vehicle_days(services, sales)
        .groupBy("vehicle", "day")
        .agg(
            F.min(F.when(serviced, F.col("Vin"))).alias("vin"),
            F.bool_or(serviced).alias("serviced"),
            F.bool_or("sold").alias("sold"),
        )
        .withColumn("years_back", F.explode(F.lit([0, 1])))
        .groupBy("vehicle", "years_back")
        .agg(
            F.min(F.when(is_past_visit, F.col("vin"))).alias("vin"),
            F.count_if(is_past_visit).alias("visits"),
            F.count_if(is_past_visit & (day >= F.add_months(cutoff, -12))).alias(
                "recent_visits"
            ),
            F.min(F.when(is_past_visit, F.datediff(cutoff, day))).alias("days_away"),
            F.min(
                F.when(F.col("sold") & (day < cutoff), F.datediff(cutoff, day))
            ).alias("days_owned"),
            F.bool_or(
                serviced & (day >= cutoff) & (day < F.add_months(cutoff, 12))
            ).alias("came_back"),
        )
        .filter(F.col("visits") > 0)
    )
