"""Equipment pools: drivers and trucks linked by the trips they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.graph import bipartite_components


def driver_truck_pools(trips: DataFrame) -> DataFrame:
    """Group drivers and trucks into pools connected through shared trips.

    A trip with both a driver and a truck links them; a pool is a connected set
    of drivers and trucks. One row per linked node: ``node_type`` ('driver' or
    'truck'), ``node_id``, ``pool_id`` (the smallest driver id in the pool) and
    the pool's numbers of drivers and trucks. Drivers and trucks are separate
    id spaces. The result depends only on the set of linked pairs.
    """
    links = trips.where(F.col("driver_id").isNotNull() & F.col("truck_id").isNotNull())
    drivers, trucks = bipartite_components(links, "driver_id", "truck_id")
    nodes = (drivers.select(F.lit("driver").alias("node_type"), F.col("driver_id").alias("node_id"),
                            F.col("label").alias("pool_id"))
             .unionByName(trucks.select(F.lit("truck").alias("node_type"),
                                        F.col("truck_id").alias("node_id"),
                                        F.col("label").alias("pool_id"))))
    sizes = (nodes.groupBy("pool_id")
             .agg(F.count_if(F.col("node_type") == "driver").alias("pool_drivers"),
                  F.count_if(F.col("node_type") == "truck").alias("pool_trucks")))
    return (nodes.join(sizes, "pool_id")
            .select("node_type", "node_id", "pool_id", "pool_drivers", "pool_trucks")
            .orderBy("node_type", "node_id"))
