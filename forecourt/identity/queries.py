"""Identity resolution jobs that run on a :class:`~forecourt.dataset.Dataset`."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.dataset import Dataset
from forecourt.identity import fuzzy, groups, master
from forecourt.sources.warehouse import Warehouse


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that belong to the same person by matching on name, birth date and address."""
    dataset = Dataset(spark, data_dir)
    return groups.cluster_identities(dataset.customers, dataset.addresses)


def vehicle_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers connected by shared vehicles, such as households, fleets and resale chains."""
    dataset = Dataset(spark, data_dir)
    return groups.group_by_shared_vehicles(dataset.sales, dataset.services)


def match_customers_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored pairs of customer ids that are likely duplicates."""
    dataset = Dataset(spark, data_dir)
    return fuzzy.find_probable_duplicates(dataset.customers, dataset.addresses)


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer master in a scratch warehouse and return one golden record per person."""
    warehouse = Warehouse.scratch(spark)
    master.build_master(warehouse, Dataset(spark, data_dir).clean_tables())
    return master.master_table(warehouse).read()
