"""Least-squares models fitted from aggregated moments.

The data never leaves the executors: Spark computes means, variances and
covariances in one distributed aggregation (numerically stable, combined per
task), and only that small moment matrix -- its size fixed by the number of
features, not by the data -- is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FUEL_FEATURES = (("miles", "actual_distance_miles"), ("duration_hours", "actual_duration_hours"),
                 ("idle_hours", "idle_time_hours"))

REGRESSION_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("r_squared", T.DoubleType()),
])


def ols_moments(df: DataFrame, target: str, features: Sequence[str]) -> dict:
    """Count, means and population (co)variances of the target and features, in one pass."""
    cols = [target, *features]
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [F.avg(F.col(c).cast("double")).alias(f"mean_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            exprs.append(F.covar_pop(F.col(a).cast("double"), F.col(cols[j]).cast("double")).alias(f"c_{i}_{j}"))
    return df.agg(*exprs).first().asDict()


def solve_ols(m: dict, k: int) -> tuple[list[float], float]:
    """Intercept and slopes, and R squared, from the moments of ``ols_moments`` with k features."""
    cov = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            cov[i, j] = cov[j, i] = m[f"c_{i}_{j}"]
    sxx, sxy, syy = cov[1:, 1:], cov[1:, 0], cov[0, 0]
    slopes = np.linalg.solve(sxx, sxy)
    means = np.array([m[f"mean_{i}"] for i in range(k + 1)])
    intercept = means[0] - slopes @ means[1:]
    explained = slopes @ sxy
    r_squared = float(explained / syy) if syy > 0 else float("nan")
    return [float(intercept), *map(float, slopes)], r_squared


def _fuel_rows(trips: DataFrame) -> DataFrame:
    """Trips with fuel and all three fuel features known."""
    return trips.where(F.col("fuel_gallons_used").isNotNull()
                       & F.col("actual_distance_miles").isNotNull()
                       & F.col("actual_duration_hours").isNotNull()
                       & F.col("idle_time_hours").isNotNull())


def trip_fuel_regression(trips: DataFrame) -> DataFrame:
    """Fuel per trip as a linear function of miles, working hours and idle hours (OLS).

    Uses trips with all four values known. Returns one row per term
    (intercept, miles, duration_hours, idle_hours) with the fitted coefficient,
    the trips used and the fit's R squared.
    """
    used = _fuel_rows(trips)
    features = [c for _, c in FUEL_FEATURES]
    m = ols_moments(used, "fuel_gallons_used", features)
    coefficients, r2 = solve_ols(m, len(features))
    terms = ["intercept", *[name for name, _ in FUEL_FEATURES]]
    spark = SparkSession.getActiveSession() or trips.sparkSession
    return spark.createDataFrame([(t, c, int(m["n"]), r2) for t, c in zip(terms, coefficients)],
                                 REGRESSION_SCHEMA)


OUTLIER_Z = 3.0


def trip_fuel_outliers(trips: DataFrame, z: float = OUTLIER_Z) -> DataFrame:
    """Trips whose fuel differs from the fitted expectation by ``z`` or more residual deviations.

    The linear model of ``trip_fuel_regression`` is fitted over the trips with
    fuel, miles, working and idle hours known. Each such trip gets its expected
    gallons, its residual (actual minus expected) and the residual over the
    fit's residual standard deviation; every trip with an absolute
    standardised residual of at least ``z`` is listed, in either direction: a
    meter stuck at zero and a tank that loses fuel both stand out. Sorted by
    the absolute standardised residual, largest first, then trip id.

    Only the moments and four coefficients reach the driver; the residuals are
    a column expression evaluated where the trips are.
    """
    used = _fuel_rows(trips)
    features = [c for _, c in FUEL_FEATURES]
    m = ols_moments(used, "fuel_gallons_used", features)
    cols = ["trip_id", "driver_id", "truck_id", "dispatch_date", "fuel_gallons_used"]
    if not m["n"] or m["n"] <= len(features):
        return used.where(F.lit(False)).select(
            *cols, *[F.lit(None).cast("double").alias(c) for c in ("expected_gallons", "residual_gallons", "z_score")])
    (intercept, *slopes), _ = solve_ols(m, len(features))
    # Population variance of the residuals: var(y) minus the variance the fit explains.
    explained = sum(b * m[f"c_0_{i + 1}"] for i, b in enumerate(slopes))
    sigma = float(np.sqrt(max(m["c_0_0"] - explained, 0.0)))
    expected = F.lit(intercept)
    for b, c in zip(slopes, features):
        expected = expected + F.lit(b) * F.col(c).cast("double")
    residual = F.col("fuel_gallons_used").cast("double") - F.col("expected_gallons")
    scored = (used.select(*cols, *features)
              .withColumn("expected_gallons", expected)
              .withColumn("residual_gallons", residual)
              .withColumn("z_score", F.try_divide(F.col("residual_gallons"), F.lit(sigma))))
    return (scored.where(F.abs(F.col("z_score")) >= F.lit(float(z)))
            .select(*cols, "expected_gallons", "residual_gallons", "z_score")
            .orderBy(F.abs(F.col("z_score")).desc(), "trip_id"))
