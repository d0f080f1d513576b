"""Forecast monthly unit sales for each vehicle model."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import match_key
from forecourt.operators.frames import filter_not_null
from forecourt.session import materialize

# Forecasts use all earlier months, with weights that decay exponentially at this half-life.
HALF_LIFE_MONTHS = 24


def forecast_units(sales: DataFrame, first_period: str, months: int = 6) -> DataFrame:
    """Return forecast, actual and prior-year units per model for ``months`` months from ``first_period`` (``YYYY-MM``).

    Most models sell too little to estimate their own seasonality. So the total market is forecast from its trend and
    seasonality, then allocated by each model's recent market share. Both steps use only earlier sales. The result
    covers the models sold in the twelve months before ``first_period``.
    """
    start = F.to_date(F.lit(f"{first_period}-01"))
    month, units = F.col("month"), F.col("count")
    monthly_sales = materialize(
        filter_not_null(sales, "Model", "InvoiceDate")
        .groupBy(
            "Model",
            F.months_between(F.trunc("InvoiceDate", "month"), start)
            .cast("int")
            .alias("month"),
        )
        .count()
    )
    in_history = month < 0
    market_totals = dict(
        monthly_sales.filter(in_history).groupBy("month").sum("count").collect()
    )
    decay = 0.5 ** (1 / HALF_LIFE_MONTHS)
    weighted_market_total = (
        sum(total * decay**-offset for offset, total in market_totals.items()) or 1.0
    )
    market_share = (
        F.sum(F.when(in_history, units * F.pow(decay, -month))) / weighted_market_total
    )

    def sum_units_in_month(offset: int) -> Column:
        return F.sum(F.when(month == offset, units).otherwise(0))

    forecasts = (
        F.struct(
            F.date_format(F.add_months(start, offset), "yyyy-MM").alias("period"),
            sum_units_in_month(offset).alias("actual_units"),
            sum_units_in_month(offset - 12).alias("last_year_units"),
            (market_share * market_forecast).alias("forecast_units"),
        )
        for offset, market_forecast in enumerate(
            _forecast_market(market_totals, months)
        )
    )
    return (
        monthly_sales.groupBy(match_key("Model"))
        .agg(
            F.min("Model").alias("model"),
            F.bool_or(month.between(-12, -1)).alias("on_sale"),
            F.array(*forecasts).alias("outlook"),
        )
        .filter("on_sale")
        .select("model", F.inline("outlook"))
    )


def _forecast_market(units_by_month: dict[int, int], months: int) -> list[float]:
    """Extrapolate monthly totals, indexed up to -1, by ridge regression of their log on a trend and two harmonics."""
    if not units_by_month:
        return [0.0] * months
    past_months = np.arange(min(units_by_month), 0)
    units = np.array([units_by_month.get(month, 0) for month in past_months]) + 0.5

    def build_design_matrix(offsets: np.ndarray) -> np.ndarray:
        fourier_terms = [
            func(2 * np.pi * harmonic * offsets / 12)
            for harmonic in (1, 2)
            for func in (np.sin, np.cos)
        ]
        return np.column_stack([np.ones(len(offsets)), offsets / 12, *fourier_terms])

    # The variance of log(count) is about 1 / count. Separating trend from seasonality takes at least two years of data.
    weighted_xt = (
        build_design_matrix(past_months).T
        * units
        * 0.5 ** (-past_months / HALF_LIFE_MONTHS)
    )
    reg_param = 10.0 if len(units_by_month) >= 24 else units.sum()
    penalty = reg_param * np.diag([0, 1, 1, 1, 1, 1])
    coefficients = np.linalg.solve(
        weighted_xt @ build_design_matrix(past_months) + penalty,
        weighted_xt @ np.log(units),
    )
    return np.maximum(
        np.exp(build_design_matrix(np.arange(months)) @ coefficients) - 0.5, 0
    ).tolist()
