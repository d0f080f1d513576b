"""Group customer ids into connected components based on exact matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.vins import normalize_vin
from forecourt.operators.components import link_by_shared_keys, with_component
from forecourt.operators.frames import filter_not_null, union_all
from forecourt.operators.joins import fan_out_join, lookup_join
from forecourt.operators.spellings import canonicalize_spellings
from forecourt.session import materialize, materialize_all


def cluster_identities(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Cluster customer ids that match on two of name, birth date and address, directly or transitively."""
    profiles = filter_not_null(customers, "ID").select(
        F.col("ID").alias("customer_id"), "Name", "Dob"
    )
    locations = filter_not_null(addresses, "Address", "City").select(
        F.col("CustomerID").alias("customer_id"), "Address", "City"
    )
    profiles, locations = materialize_all(
        canonicalize_spellings(profiles, "Name").distinct(),
        canonicalize_spellings(locations, "Address", "City").distinct(),
    )
    attributes = union_all(
        filter_not_null(profiles, col_name).select("customer_id", col_name)
        for col_name in ("Name", "Dob")
    )
    name_dob_edges = link_by_shared_keys(
        filter_not_null(profiles, "Name", "Dob"), "customer_id", ["Name", "Dob"]
    )
    edges = union_all(
        [name_dob_edges, _link_by_attribute_and_address(attributes, locations)]
    )
    members = with_component(
        profiles.select("customer_id").distinct(), "customer_id", edges
    )
    cluster_sizes = members.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return lookup_join(members, cluster_sizes, ["component"]).withColumnRenamed(
        "component", "cluster_id"
    )


def _link_by_attribute_and_address(
    attributes: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Link customer ids that share both an attribute (name or birth date) and an address.

    Each id's attributes are paired with all of its addresses to form match keys. Only values shared with another id
    can produce an edge, so the rest are filtered out first. This leaves few keys even for a catch-all id used for
    walk-in customers, and the fan-out join that generates the keys is split according to their count.
    """

    def filter_shared_values(df: DataFrame) -> DataFrame:
        value_cols = df.drop("customer_id").columns
        value_flags = df.groupBy(*value_cols).agg(
            (F.min("customer_id") < F.max("customer_id")).alias("is_shared")
        )
        return lookup_join(
            df, value_flags.filter("is_shared"), value_cols, "left_semi"
        ).distinct()

    match_keys = filter_not_null(
        fan_out_join(
            *materialize_all(
                filter_shared_values(attributes), filter_shared_values(addresses)
            ),
            key="customer_id"
        ),
        "Address",
    )
    return link_by_shared_keys(
        match_keys, "customer_id", match_keys.drop("customer_id").columns
    )


def group_by_shared_vehicles(sales: DataFrame, services: DataFrame) -> DataFrame:
    """Group customers connected by sales or services of the same vehicles. Placeholder VINs are ignored."""
    transactions = union_all(
        df.select(F.col("CustomerID").alias("customer_id"), "Vin")
        for df in (sales, services)
    )
    customer_vins = materialize(
        filter_not_null(
            transactions.withColumn("Vin", normalize_vin(F.col("Vin"))),
            "customer_id",
            "Vin",
        ).distinct()
    )
    # Assign each vehicle to its lowest customer id so that it is counted only once.
    min_customer_per_vin = customer_vins.groupBy("Vin").agg(
        F.min("customer_id").alias("customer_id")
    )
    vehicle_counts = (
        union_all([customer_vins.drop("Vin"), min_customer_per_vin])
        .groupBy("customer_id")
        .agg(F.count("Vin").alias("vehicles"))
    )
    members = with_component(
        vehicle_counts,
        "customer_id",
        link_by_shared_keys(customer_vins, "customer_id", ["Vin"]),
    )
    group_sizes = members.groupBy("component").agg(
        F.count("*").alias("group_customers"), F.sum("vehicles").alias("group_vehicles")
    )
    return lookup_join(
        members.drop("vehicles"), group_sizes, ["component"]
    ).withColumnRenamed("component", "group_id")
