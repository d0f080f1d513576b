"""Mapping-driven ETL and reporting for a vehicle dealer network, on Apache Spark."""
