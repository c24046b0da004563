"""Forecast the object count of each video's next window with an AR(2) model."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from framelake.functions.timing import WINDOW_SECONDS
from framelake.operators.activity import window_counts
from framelake.scratch import materialize

# Column names for the window counts at lags 0, 1 and 2.
_LAGS = ("now", "last", "previous")
_COEFFICIENTS = ("intercept", "weight_last", "weight_previous")


def _determinant(matrix: Sequence[Sequence[int]]) -> int:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _solve_linear_system(matrix: list[list[int]], rhs: list[int]) -> list[float | None]:
    """Solve a symmetric system by Cramer's rule. Integers keep the singularity check exact."""
    determinant = _determinant(matrix)
    if not determinant:
        return [None] * 3
    return [
        _determinant([*matrix[:i], rhs, *matrix[i + 1 :]]) / determinant
        for i in range(3)
    ]


def _lagged_counts(counts: DataFrame) -> DataFrame:
    """Return the counts at lags 0, 1 and 2 for each window where at least one is non-zero."""
    exploded = counts.withColumn("lag", explode(lit(list(range(len(_LAGS))))))
    aggs = (
        f"sum(IF(lag = {lag}, object_count, 0)) AS {name}"
        for lag, name in enumerate(_LAGS)
    )
    return exploded.groupBy("source_id", expr("window + lag AS window")).agg(
        *map(expr, aggs)
    )


def _fit_least_squares(lagged: DataFrame) -> list[float | None]:
    """Fit ordinary least squares via the normal equations, using a single aggregation.

    All-zero samples have no row. They only affect the sample count, which is derived from each
    video's length.
    """
    is_sample = expr("window BETWEEN first_window + 2 AND last_window")

    def sum_product(*cols: str) -> Column:
        product = math.prod(col(name).cast("decimal(18)") for name in cols)
        return F.sum(when(is_sample, product))

    n_samples = expr("sum(IF(window = last_window, last_window - first_window - 1, 0))")
    equations = [
        (n_samples, sum_product("last"), sum_product("previous"), sum_product("now")),
        *(
            (
                sum_product(lag),
                sum_product(lag, "last"),
                sum_product(lag, "previous"),
                sum_product(lag, "now"),
            )
            for lag in ("last", "previous")
        ),
    ]
    sums = lagged.agg(*(array(*equation) for equation in equations)).first()
    augmented = [[int(value or 0) for value in equation] for equation in sums]
    return _solve_linear_system(
        [row[:3] for row in augmented], [row[3] for row in augmented]
    )


def forecast_activity(detections: DataFrame) -> DataFrame:
    """Fit one autoregressive model across all videos and forecast each video's next window.

    Coefficients and forecasts are null if the fit has no unique solution.
    """
    counts = materialize(window_counts(detections))
    window_bounds = counts.groupBy("source_id").agg(
        F.min("window").alias("first_window"), F.max("window").alias("last_window")
    )
    videos = materialize(window_bounds.filter("last_window > first_window"))
    lagged = _lagged_counts(counts).join(videos, "source_id")
    coefficients = {
        name: lit(value).cast("double")
        for name, value in zip(_COEFFICIENTS, _fit_least_squares(lagged))
    }
    next_windows = lagged.filter("window = last_window + 1").withColumns(coefficients)
    return next_windows.selectExpr(
        "source_id",
        f"window * {WINDOW_SECONDS} AS next_window_start_sec",
        "intercept + weight_last * last + weight_previous * previous AS forecast",
        *coefficients,
    )
