"""Approximate reports built on mergeable sketches.

Each sketch is built partially on every map task and merged after the shuffle,
so these reports never count exactly per value and never gather a group in one
task: HyperLogLog++ for distinct counts, a quantile summary for percentiles and
a frequent-items sketch for the heaviest values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import month_start

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
TOP_CITIES = 10
TOP_CITIES_TRACKED = 10_000
# A city is listed when its estimate reaches 1.5 % of the messages with a city:
# the 1 % a listed city must truly hold plus the 0.5 % the estimates may be off
# by, so an overestimate never lists a minor city, while every city holding 5 %
# or more still clears the bar.
LISTING_SHARE = 0.015


def approx_distinct_trucks_drivers_monthly(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per dated dispatch month: exact trips and estimated distinct trucks and drivers.

    With the default relative standard deviation of 1 % the estimates stay
    well within 5 % of the exact counts; a month with no known truck or driver
    estimates exactly 0.
    """
    return (trips.where(F.col("dispatch_date").isNotNull())
            .groupBy(month_start("dispatch_date").alias("dispatch_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct("truck_id", rsd).alias("trucks_est"),
                 F.approx_count_distinct("driver_id", rsd).alias("drivers_est"))
            .orderBy("dispatch_month"))


def approx_duration_quantiles_monthly(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per dated dispatch month: trips with known working hours and their estimated p50, p90 and p99.

    Each estimate is one of the month's values whose rank is within
    1/``accuracy`` of the requested quantile.
    """
    q = F.percentile_approx(F.col("actual_duration_hours"), [0.5, 0.9, 0.99], accuracy)
    return (trips.where(F.col("dispatch_date").isNotNull() & F.col("actual_duration_hours").isNotNull())
            .groupBy(month_start("dispatch_date").alias("dispatch_month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("dispatch_month", "n",
                    *[F.col("__q")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
            .orderBy("dispatch_month"))


def approx_top_event_cities(delivery_events: DataFrame, top: int = TOP_CITIES,
                            tracked: int = TOP_CITIES_TRACKED,
                            min_share: float = LISTING_SHARE) -> DataFrame:
    """The heaviest event cities by message count, estimated with a frequent-items sketch.

    Cities compare exactly as stored; null cities are not counted. At most
    ``top`` cities are returned, and only those whose estimate reaches
    ``min_share`` of all messages with a city, so a long tail never fills the
    list with minor cities. The sketch keeps its estimates well within 0.5 %
    of the messages, the error the default ``min_share`` allows for.
    """
    sketch = (delivery_events.where(F.col("location_city").isNotNull())
              .agg(F.expr(f"approx_top_k(location_city, {int(top)}, {int(tracked)})").alias("__top"),
                   F.count(F.lit(1)).alias("__n")))
    items = sketch.select(F.explode("__top").alias("__item"), "__n")
    return (items.select(F.col("__item.item").alias("location_city"),
                         F.col("__item.count").cast("bigint").alias("messages_est"), "__n")
            .where(F.col("messages_est") >= F.lit(min_share) * F.col("__n"))
            .drop("__n")
            .orderBy(F.col("messages_est").desc(), "location_city"))
