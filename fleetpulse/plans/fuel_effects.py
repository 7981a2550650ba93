"""How much of the fuel consumption is the driver's doing and how much the truck's.

Every trip's burn is explained as a common level, a part of its driver and a part of its
truck, by least squares. The unknowns are as many as drivers and trucks, so they are
found step by step with the conjugate gradient method: each step passes values along
the driver-truck pairs, which are joins and sums that Spark spreads over the cluster.
Only sums over all drivers reach the driver program.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.graph import bipartite_components
from fleetpulse.session import checkpoint_root

PRECISION = 1e-8
"""The search ends when what is left unexplained has shrunk to this share."""


def _burn_by_pair(trips: DataFrame) -> DataFrame:
    """Per driver and truck with fuel and miles known: trips, summed burn and their pool's mean burn."""
    burn = 100 * F.col("fuel_gallons_used").cast("double") / F.col("actual_distance_miles").cast("double")
    pairs = (trips.dropna(subset=["driver_id", "truck_id"]).where("actual_distance_miles > 0 and fuel_gallons_used > 0")
             .groupBy("driver_id", "truck_id").agg(F.count("*").alias("trips"), F.sum(burn).alias("burn")).checkpoint())
    pools, _ = bipartite_components(pairs, "driver_id", "truck_id")
    pooled = pairs.join(pools.withColumnRenamed("label", "pool"), "driver_id").checkpoint()
    level = pooled.groupBy("pool").agg((F.sum("burn") / F.sum("trips")).alias("level"))
    return pooled.join(level, "pool").checkpoint()


def _passed_on(pairs: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """Each driver's trips times the mean ``value`` of all who drive the same trucks."""
    trucks = (pairs.join(values, "driver_id").groupBy("truck_id")
              .agg((F.sum(F.col("trips") * F.col(value)) / F.sum("trips")).alias("mean")))
    return pairs.join(trucks, "truck_id").groupBy("driver_id").agg(F.sum(F.col("trips") * F.col("mean")).alias("passed"))


def _driver_parts(pairs: DataFrame) -> DataFrame:
    """``driver_id`` and ``part``: what remains of the drivers' burn when the trucks' parts fit best."""
    rest = F.sum(F.col("burn") - F.col("trips") * F.col("level"))
    trucks = pairs.groupBy("truck_id").agg((rest / F.sum("trips")).alias("mean"))
    start = (pairs.join(trucks, "truck_id").groupBy("driver_id")
             .agg(F.sum("trips").cast("double").alias("trips"), (rest - F.sum(F.col("trips") * F.col("mean"))).alias("left")))
    state = start.select("driver_id", "trips", F.lit(0.0).alias("part"), "left", (F.col("left") / F.col("trips")).alias("step"))
    first = None
    while True:
        passed = _passed_on(pairs, state.select("driver_id", "step"), "step")
        state = (state.join(passed, "driver_id")
                 .withColumn("effect", F.col("trips") * F.col("step") - F.col("passed")).drop("passed").checkpoint())
        size, gain, overlap, change = state.agg(
            F.sum(F.col("left") ** 2 / F.col("trips")), F.sum(F.col("step") * F.col("effect")),
            F.sum(F.col("left") * F.col("effect") / F.col("trips")), F.sum(F.col("effect") ** 2 / F.col("trips"))).first()
        first = first if first is not None else size
        if not size or size <= PRECISION ** 2 * first or gain <= 0:
            return state.select("driver_id", "part")
        length = size / gain
        turn = max(size - 2 * length * overlap + length ** 2 * change, 0.0) / size
        left = F.col("left") - length * F.col("effect")
        state = state.select("driver_id", "trips", (F.col("part") + length * F.col("step")).alias("part"), left.alias("left"),
                             (left / F.col("trips") + turn * F.col("step")).alias("step"))


def driver_truck_fuel_effects(trips: DataFrame) -> DataFrame:
    """Gallons per 100 miles of every driver and truck, as measured and adjusted for the other side.

    Drivers and trucks linked by any chain of trips form a pool and are compared
    within it: ``adjusted_burn`` is what to expect of a driver in the pool's average
    truck, or of a truck with its average driver. Trips without driver, truck, miles or
    fuel are left out.
    """
    checkpoint_root(trips.sparkSession)
    pairs = _burn_by_pair(trips)
    parts = pairs.join(_driver_parts(pairs), "driver_id")
    mean = parts.groupBy("pool").agg((F.sum(F.col("trips") * F.col("part")) / F.sum("trips")).alias("mean"))
    parts = parts.join(mean, "pool").withColumn("part", F.col("part") - F.col("mean")).checkpoint()
    side = lambda kind, node, adjusted: (
        parts.groupBy(F.lit(kind).alias("node_type"), F.col(node).alias("node_id"))
        .agg(F.sum("trips").alias("trips"), (F.sum("burn") / F.sum("trips")).alias("mean_burn"), adjusted.alias("adjusted_burn")))
    drivers = side("driver", "driver_id", F.first(F.col("level") + F.col("part")))
    # A truck's part is what its drivers' parts leave of its mean burn.
    trucks = side("truck", "truck_id", F.sum(F.col("burn") - F.col("trips") * F.col("part")) / F.sum("trips"))
    return drivers.unionByName(trucks).orderBy("node_type", "node_id")
