"""Entry points that train and apply the models on a :class:`~forecourt.dataset.Dataset`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.dataset import Dataset
from forecourt.models import forecast, prices, segments, services
from forecourt.reports.customers import summarize_customer_activity


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the prices lost or corrupted during cleansing, and those of held-out sales."""
    return prices.estimate_prices(Dataset(spark, data_dir).sales)


def predict_service_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the service type of held-out tickets and of untyped tickets, which the service count excludes."""
    data = Dataset(spark, data_dir)
    return services.predict_service_types(data.services, data.sales)


def predict_service_return(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the probability that each vehicle returns for service within a year."""
    data = Dataset(spark, data_dir)
    return services.predict_return_probability(data.services, data.sales, as_of)


def forecast_model_sales(
    spark: SparkSession, data_dir: str, first_period: str = "2025-07"
) -> DataFrame:
    """Forecast six months of unit sales per vehicle model, alongside the actuals."""
    return forecast.forecast_units(
        Dataset(spark, data_dir).sales, first_period, months=6
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments by purchases, spending and services."""
    data = Dataset(spark, data_dir)
    return segments.segment_customers(
        summarize_customer_activity(data.customers, data.sales, data.services),
        segments=5,
    )
