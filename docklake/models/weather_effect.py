"""Per-station least-squares regression of fill level on temperature, precipitation and wind speed."""

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.functions.measures import is_finite, percent, is_valid_stock, ratio

# Maps each coefficient name to its input column.
PREDICTORS = {"temp": "temp_c", "precip": "precip_mm", "wind": "wind_mps"}

# Predictors are treated as collinear if their correlation matrix's determinant is within this rounding tolerance.
SINGULAR = 1e-12


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _correlation(x: str, y: str) -> Column:
    return F.lit(1.0) if x == y else F.col("r_{}_{}".format(*sorted((x, y))))


def fit_weather_effect(snapshots: DataFrame, min_rows: int = 30) -> DataFrame:
    """Return each station's intercept, coefficients (percentage points of fill per unit) and R-squared.

    All are null if there is no unique solution. The fit uses only summary statistics that support partial
    aggregation, so a station's rows are never shuffled to one task. The three normal equations are then
    solved with Cramer's rule.
    """
    is_valid = reduce(
        and_,
        map(is_finite, PREDICTORS.values()),
        F.col("station_id").isNotNull() & is_valid_stock(),
    )
    observations = snapshots.filter(is_valid).select(
        "station_id",
        percent("bikes", "capacity").alias("fill"),
        *(F.col(column).alias(name) for name, column in PREDICTORS.items()),
    )
    variables = sorted(["fill", *PREDICTORS])
    # Detect constant columns by comparing min and max, since rounding error can leave a nonzero variance.
    stddev = {
        name: F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
        for name in variables
    }
    moments = observations.groupBy("station_id").agg(
        F.count("*").alias("row_count"),
        *(F.avg(name).alias(f"mean_{name}") for name in variables),
        *(stddev[name].alias(f"spread_{name}") for name in variables),
        *(
            F.coalesce(
                ratio(F.covar_pop(a, b), stddev[a] * stddev[b]), F.lit(0.0)
            ).alias(f"r_{a}_{b}")
            for a, b in combinations(variables, 2)
        ),
    )

    def compute_determinant(replaced_predictor: str | None = None) -> Column:
        columns = [
            "fill" if name == replaced_predictor else name for name in PREDICTORS
        ]
        return _determinant(
            [[_correlation(row, column) for column in columns] for row in PREDICTORS]
        )

    is_full_rank = reduce(
        and_,
        (F.col(f"spread_{name}") > 0 for name in PREDICTORS),
        compute_determinant() > SINGULAR,
    )
    standardized = moments.filter(F.col("row_count") >= min_rows).withColumns(
        {
            name: F.when(
                is_full_rank, ratio(compute_determinant(name), compute_determinant())
            )
            for name in PREDICTORS
        }
    )
    coefficients = {
        name: ratio(F.col(name) * F.col("spread_fill"), f"spread_{name}")
        for name in PREDICTORS
    }
    intercept = F.col("mean_fill") - sum(
        coefficients[name] * F.col(f"mean_{name}") for name in PREDICTORS
    )
    r_squared = sum(F.col(name) * _correlation(name, "fill") for name in PREDICTORS)
    return standardized.select(
        "station_id",
        "row_count",
        intercept.alias("intercept"),
        *(
            coefficient.alias(f"{name}_coef")
            for name, coefficient in coefficients.items()
        ),
        F.when(F.col("spread_fill") > 0, r_squared).alias("r_squared"),
    )
