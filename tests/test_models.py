"""Evaluate the models against held-out data and simple baselines."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.dataset import Dataset
from forecourt.functions.text import fold_case_and_accents
from forecourt.models import queries
from forecourt.models.forecast import forecast_units
from forecourt.models.prices import estimate_prices
from forecourt.models.services import (
    _aggregate_vehicle_days,
    predict_return_probability,
    predict_service_types,
)
from forecourt.operators.frames import literal_frame
from tests.support import assert_rows, data_dir, select


@pytest.fixture
def small(spark):
    return Dataset(spark, data_dir("sf0.001"))


def sorted_values(df, column):
    return sorted(row[column] for row in df.collect())


def test_price_estimates_beat_per_model_median_baseline(spark):
    data_path = data_dir("sf0.01")
    [(baseline_error,)] = select(
        data_path,
        """-- uses: clean_sales
        WITH priced AS (
            SELECT lower(strip_accents(Model)) AS model, Price::DOUBLE AS price, day(InvoiceDate) % 5 = 0 AS held_out
            FROM clean_sales WHERE Price >= 1e6 AND Model IS NOT NULL
        )
        SELECT median(abs(usual - price) / price)
        FROM priced
        JOIN (SELECT model, median(price) AS usual FROM priced WHERE NOT held_out GROUP BY model) USING (model)
        WHERE held_out""",
    )
    test_pdf = (
        queries.estimate_missing_prices(spark, data_path)
        .where("row_role = 'test'")
        .toPandas()
    )
    assert (
        test_pdf.estimate / test_pdf.Price.astype(float) - 1
    ).abs().median() <= 0.5 * baseline_error


def test_service_type_predictions_beat_majority_class_baseline(spark):
    test_df = queries.predict_service_type(spark, data_dir("sf0.001")).where(
        "row_role = 'test'"
    )
    labels_pdf = (
        test_df.select(
            fold_case_and_accents(F.col("ServiceType")),
            fold_case_and_accents(F.col("predicted_type")),
        )
        .toDF("true", "guess")
        .toPandas()
    )
    assert (labels_pdf.true == labels_pdf.guess).mean() >= labels_pdf.true.value_counts(
        normalize=True
    ).max() + 0.1


def test_rarest_of_many_service_types_can_be_predicted(spark):
    services = [
        (f"{type_id}-{visit}", date(2025, 1, 1), f"Type {type_id}")
        for type_id in range(120)
        for visit in range(31)
    ]
    services += [(f"0-{visit}", date(2025, 3, 1), "Rare") for visit in range(30)] + [
        ("1-0", date(2025, 3, 1), None)
    ]
    services_df = literal_frame(
        spark, services, "Vin string, ServiceDate date, ServiceType string"
    )
    empty_sales_df = literal_frame(spark, [], "Vin string, InvoiceDate date")
    predictions_df = predict_service_types(
        services_df.withColumn("ServiceTicket", F.lit("T")), empty_sales_df
    )
    assert sorted_values(predictions_df, "predicted_type") == ["Rare"]


def test_forecast_uses_eleven_year_old_sale(spark):
    def forecast_by_model(*extra_sales):
        sales = [(model, date(2025, 5, 1)) for model in "AB"] + [*extra_sales]
        forecast_df = forecast_units(
            literal_frame(spark, sales, "Model string, InvoiceDate date"),
            "2025-07",
            months=1,
        )
        return {row.model: row.forecast_units for row in forecast_df.collect()}

    assert forecast_by_model()["A"] == forecast_by_model()["B"]
    with_old_sale = forecast_by_model(("A", date(2014, 5, 1)))
    assert with_old_sale["A"] > with_old_sale["B"]


def test_vehicle_day_partition_size_stays_bounded(spark, monkeypatch):
    monkeypatch.setattr("forecourt.models.services.DAYS_PER_TASK", 500)
    day = F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") % 4).cast("int"))
    services_df = spark.range(20_000).select(
        F.expr("string(id DIV 4)").alias("Vin"), day.alias("ServiceDate")
    )
    vehicle_days_df = _aggregate_vehicle_days(
        services_df, services_df.toDF("Vin", "InvoiceDate")
    )
    partition_sizes = [
        row["count"]
        for row in vehicle_days_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 750


def test_return_probabilities_meet_auc_threshold_and_beat_base_rate(spark):
    scores_pdf = queries.predict_service_return(spark, data_dir("sf0.01")).toPandas()
    returned = scores_pdf.came_back.to_numpy()
    auc = (
        scores_pdf.probability.rank()[returned].mean() - (returned.sum() + 1) / 2
    ) / (~returned).sum()
    assert auc >= 0.85
    assert ((scores_pdf.probability - returned) ** 2).mean() < 0.7 * returned.var()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_beat_seasonal_naive_baseline(spark, scale):
    forecast_pdf = queries.forecast_model_sales(spark, data_dir(scale)).toPandas()
    naive_error = (
        (forecast_pdf.last_year_units - forecast_pdf.actual_units) ** 2
    ).sum()
    assert (
        (forecast_pdf.forecast_units - forecast_pdf.actual_units) ** 2
    ).sum() <= 0.75 * naive_error


def test_segments_are_compact_and_ordered_by_activity(spark):
    pdf = queries.customer_segments(spark, data_dir("sf0.01")).toPandas()
    features = np.log1p(
        np.column_stack([pdf.purchases, pdf.spent.astype(float) / 1e6, pdf.services])
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == pdf.segment
    ).mean() >= 0.95
    assert ((features - centroids[pdf.segment]) ** 2).sum() <= 0.22 * (
        features**2
    ).sum()
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


def test_held_out_labels_do_not_leak_into_training(small):
    def mask_labels(df, label_col, date_col, replacement):
        held_out = (F.dayofmonth(date_col) % 5 == 0) & F.isnotnull(label_col)
        return df.withColumn(
            label_col, F.when(held_out, replacement).otherwise(F.col(label_col))
        )

    estimates = [
        estimate_prices(df)
        for df in (small.sales, mask_labels(small.sales, "Price", "InvoiceDate", 10**9))
    ]
    assert sorted_values(estimates[0], "estimate") == pytest.approx(
        sorted_values(estimates[1], "estimate")
    )
    variants = (
        small.services,
        mask_labels(small.services, "ServiceType", "ServiceDate", "A Made-Up Type"),
    )
    predicted_types = [
        sorted_values(predict_service_types(df, small.sales), "predicted_type")
        for df in variants
    ]
    assert predicted_types[0] == predicted_types[1]


def test_future_data_does_not_leak_into_scores_or_forecasts(small):
    cutoff = date(2025, 1, 1)
    past_sales_df = small.sales.where(F.col("InvoiceDate") < cutoff)
    past_services_df = small.services.where(F.col("ServiceDate") < cutoff)
    scores = sorted_values(
        predict_return_probability(small.services, small.sales, cutoff), "probability"
    )
    assert sorted_values(
        predict_return_probability(past_services_df, past_sales_df, cutoff),
        "probability",
    ) == pytest.approx(scores)
    units = sorted_values(forecast_units(small.sales, "2025-01"), "forecast_units")
    assert sorted_values(
        forecast_units(past_sales_df, "2025-01"), "forecast_units"
    ) == pytest.approx(units)


@pytest.mark.parametrize(
    ("query", "valid", "facts"),
    [
        (
            queries.estimate_missing_prices,
            "estimate BETWEEN 1 AND 1e30",
            """SELECT Vin, Model, InvoiceDate, Price, if(Price >= 1e6, 'test', 'missing') AS role FROM clean_sales
            WHERE Model IS NOT NULL AND InvoiceDate IS NOT NULL AND (role = 'missing' OR day(InvoiceDate) % 5 = 0)""",
        ),
        (
            queries.predict_service_type,
            "predicted_type IS NOT NULL",
            """SELECT ServiceTicket, Vin, ServiceDate, ServiceType, if(ServiceType IS NULL, 'missing', 'test') AS role
            FROM clean_services
            WHERE Vin IS NOT NULL AND ServiceDate IS NOT NULL AND (role = 'missing' OR day(ServiceDate) % 5 = 0)""",
        ),
        (
            queries.predict_service_return,
            "probability BETWEEN 0 AND 1",
            """SELECT min(Vin) FILTER (year(ServiceDate) < 2025) AS shown,
                count(DISTINCT ServiceDate) FILTER (year(ServiceDate) < 2025), bool_or(year(ServiceDate) = 2025)
            FROM clean_services GROUP BY lower(strip_accents(Vin)) HAVING shown IS NOT NULL""",
        ),
        (
            queries.forecast_model_sales,
            "forecast_units BETWEEN 0 AND 1e6",
            """SELECT min(Model), strftime(m, '%Y-%m'), count(*) FILTER (date_diff('month', InvoiceDate, m) = 0),
                count(*) FILTER (date_diff('month', InvoiceDate, m) = 12)
            FROM clean_sales, range(DATE '2025-07-01', DATE '2026-01-01', INTERVAL 1 MONTH) months (m)
            WHERE Model IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY lower(strip_accents(Model)), m
            HAVING bool_or(InvoiceDate BETWEEN '2024-07-01' AND '2025-06-30')""",
        ),
        (
            queries.customer_segments,
            "segment BETWEEN 0 AND 4",
            "SELECT customer_id, purchases, spent, services FROM customer_summary",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_edge_case_rows_match_reference_and_get_valid_predictions(
    spark, awkward_dir, query, valid, facts
):
    result_df = query(spark, awkward_dir)
    expected = select(awkward_dir, f"-- uses: customer_summary\n{facts}")
    assert_rows(
        result_df.select(*result_df.columns[:-1], F.expr(valid)),
        [(*row, True) for row in expected],
    )
