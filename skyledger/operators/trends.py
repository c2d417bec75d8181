"""Per-group least-squares models, fitted from aggregates to avoid collecting the raw readings."""

import math
from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.comparisons import compute_monthly_means
from skyledger.operators.star import Star
from skyledger.schemas import SERIES_KEY
from skyledger.scratch import materialize
from skyledger.variables import MEAN_TEMPERATURE

TREND_ORIGIN = date(2020, 1, 1)
DAYS_PER_YEAR = 365.25

_REGRESSION_TERMS = ("t", "sin", "cos")
_REGION_KEY = ("country", "variable_id")
_EFFECTS_SCHEMA = "country STRING, variable_id BIGINT, month INT, effect DOUBLE"


def fit_seasonal_trends(star: Star, min_readings: int) -> DataFrame:
    """Fit ``level + trend * t + c * sin(2*pi*t) + d * cos(2*pi*t)`` to each location's mean temperatures.

    ``t`` is in years since ``TREND_ORIGIN``. The covariances are computed in a single pass, and the normal
    equations of the centred terms are then solved row by row with Cramer's rule.
    """
    columns = (*_REGRESSION_TERMS, "value")
    t = F.datediff("date", F.lit(TREND_ORIGIN)) / DAYS_PER_YEAR
    moments = (
        star.readings(codes=[MEAN_TEMPERATURE])
        .withColumns({"t": t, "sin": F.sin(math.tau * t), "cos": F.cos(math.tau * t)})
        .groupBy("location_id")
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(name).alias(f"mean_{name}") for name in columns),
            *(
                F.covar_pop(a, b).alias(_covariance_name(a, b))
                for a, b in combinations_with_replacement(columns, 2)
            ),
        )
        .where(F.col("readings") >= min_readings)
    )
    coefficients = {
        f"weight_{term}": _solve_coefficient(term) for term in _REGRESSION_TERMS
    }
    intercept = F.col("mean_value") - sum(
        F.col(f"weight_{term}") * F.col(f"mean_{term}") for term in _REGRESSION_TERMS
    )
    explained_variance = sum(
        F.col(f"weight_{term}") * _covariance(term, "value")
        for term in _REGRESSION_TERMS
    )
    return moments.withColumns(coefficients).select(
        "location_id",
        "readings",
        intercept.alias("level"),
        F.col("weight_t").alias("trend_per_year"),
        F.hypot("weight_sin", "weight_cos").alias("amplitude"),
        F.sqrt(
            F.greatest(_covariance("value", "value") - explained_variance, F.lit(0.0))
        ).alias("rmse"),
    )


def compute_adjusted_means(star: Star, iterations: int) -> DataFrame:
    """Compute each series' mean, adjusted for the effects of the months it covers.

    Within each country and variable, series levels and month effects are estimated by alternating least
    squares: each is the mean of the readings minus the other. Both steps are linear, so one iteration is
    ``effects = offset + overlap @ effects`` with a month-by-month matrix. Spark sums that matrix over the
    locations in a single pass, so the cost of an iteration is independent of the number of locations.
    """
    series_summaries = materialize(
        compute_monthly_means(star)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("days").alias("readings"),
            (F.sum(F.col("mean_value") * F.col("days")) / F.sum("days")).alias(
                "plain_mean"
            ),
            F.collect_list(
                F.struct(F.unix_date("month").alias("month"), "days", "mean_value")
            ).alias("months"),
        )
        .transform(star.with_location, "country")
    )
    series_months = series_summaries.select("*", F.inline("months"))
    # Summed over all ``other`` months of a series, these weights equal its day count in ``month``.
    weight = F.col("days") * F.col("other.days") / F.col("readings")
    overlaps = (
        series_months.withColumn("other", F.explode("months"))
        .groupBy(*_REGION_KEY, "month", F.col("other.month").alias("other_month"))
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * (F.col("mean_value") - F.col("plain_mean"))).alias("excess"),
        )
    )

    def estimate_month_effects(overlaps_pdf: pd.DataFrame) -> pd.DataFrame:
        """Estimate the month effects used for the final iteration's levels, for one country and variable."""
        totals = overlaps_pdf.groupby("month")[["weight", "excess"]].sum()
        days = totals["weight"].to_numpy()
        overlap = (
            overlaps_pdf.pivot(index="month", columns="other_month", values="weight")
            .fillna(0.0)
            .to_numpy()
        )
        effects = np.zeros(len(totals))
        for _ in range(iterations - 1):
            effects = (totals["excess"].to_numpy() + overlap @ effects) / days
        region_key = {name: overlaps_pdf[name].iloc[0] for name in _REGION_KEY}
        return pd.DataFrame({**region_key, "month": totals.index, "effect": effects})

    effects = overlaps.groupBy(*_REGION_KEY).applyInPandas(
        estimate_month_effects, _EFFECTS_SCHEMA
    )
    return (
        series_months.drop("months")
        .join(effects, [*_REGION_KEY, "month"])
        .groupBy(*SERIES_KEY, "country", "readings", "plain_mean")
        .agg(
            (
                F.col("plain_mean")
                - F.sum(F.col("days") * F.col("effect")) / F.col("readings")
            ).alias("adjusted_mean")
        )
        .transform(star.with_variable)
    )


def _covariance_name(left: str, right: str) -> str:
    return "_".join(["covariance", *sorted([left, right])])


def _covariance(left: str, right: str) -> Column:
    return F.col(_covariance_name(left, right))


def _solve_coefficient(term: str) -> Column:
    numerator_columns = [
        "value" if column == term else column for column in _REGRESSION_TERMS
    ]
    return F.try_divide(
        _determinant(numerator_columns), _determinant(_REGRESSION_TERMS)
    )


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 matrix of covariances between the regression terms and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(term, column) for column in columns] for term in _REGRESSION_TERMS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
