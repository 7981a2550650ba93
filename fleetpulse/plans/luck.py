"""Whether a driver's place among the latest is more than bad luck.

If lateness struck at random, each month's on-time flags could have fallen on its
deliveries in any order. Dealing them anew many times shows how often a driver with so
many deliveries would have been among the worst. Drivers with equally many deliveries
in a month have equal chances, so what tasks deal with are numbers of drivers, not rows.

Dealing takes time for each driver. In a month of many drivers it is less work to
calculate the same chances exactly, which takes time only for each number of flags.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.ranking import bottom_k_per_period
from fleetpulse.plans.facts import driver_month_on_time
from fleetpulse.session import checkpoint_root

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEALS, DEALS_PER_TASK = 20_000, 1_000
"""With so many deals the chance of a driver over all months is off by less than 0.02."""
FLAGS_AT_ONCE = 5_000_000
TASKS = 200
"""The rows that describe months are small, so without a fixed number Spark would give them all to one task."""


NEGLIGIBLE = 1e-16


class _Month:
    """Exact chances of being listed in a month, for drivers with each number of known flags.

    Flags that are true independently, each with the month's rate, are dealt at random once their
    total is fixed. So the chance is a sum over independent drivers, limited to the month's total
    by a Fourier sum over ``angles``.
    """

    def __init__(self, sizes: np.ndarray, drivers: np.ndarray, on_time: int, k: int):
        self.sizes, self.drivers, self.k = sizes, drivers, k
        flags = int(sizes @ drivers)
        self.rate = on_time / max(flags, 1)
        spread = flags * self.rate * (1 - self.rate)
        # Totals further from the expected one than this have no weight.
        points = min(flags, int(12 * spread ** 0.5) + 40) + 1 | 1
        # An angle and its negative add the same real part.
        angles = 2 * np.pi * np.arange(points // 2 + 1) / points
        with np.errstate(divide="ignore"):
            weight = flags / 2 * np.log(np.maximum(1 - 4 * self.rate * (1 - self.rate) * np.sin(angles / 2) ** 2, 0)) if flags else angles
        self.angles = angles[weight > -60]
        self.times = np.where(self.angles > 0, 2, 1)
        # Results that matter: a driver class, its true flags, their chance and the rate they give.
        logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, sizes.max() + 1)))])
        of, good, chance = [], [], []
        for i, n in enumerate(sizes):
            j = np.arange(n + 1)
            if 0 < self.rate < 1:
                p = np.exp(logs[n] - logs[j] - logs[n - j] + j * np.log(self.rate) + (n - j) * np.log1p(-self.rate))
            else:
                p = (j == n * self.rate).astype(float)
            kept = p > NEGLIGIBLE / drivers[i]
            of.append(np.full(kept.sum(), i))
            good.append(j[kept])
            chance.append(p[kept])
        self.of, self.good, self.chance = map(np.concatenate, (of, good, chance))
        # Without a known flag a driver is lower than all others.
        self.rates = np.where(sizes[self.of] > 0, self.good / np.maximum(sizes[self.of], 1), -1.0)
        order = np.argsort(self.rates, kind="stable")
        lower = np.concatenate([[0.0], np.cumsum((self.chance * drivers[self.of])[order])])
        # With so many lower drivers expected, fewer than k have no chance.
        first = np.searchsorted(self.rates[order], self.rates[order])
        self.asked = order[lower[first] < 60 + 4 * k]

    @property
    def steps(self) -> int:
        return len(self.asked) * len(self.sizes) * len(self.angles) * self.k

    def chances(self) -> np.ndarray:
        out = np.zeros(len(self.sizes))
        for start in range(0, len(self.asked), 500):
            asked = self.asked[start:start + 500]
            np.add.at(out, self.of[asked], self._listed(asked))
        total = np.prod([self._turned(i) ** n for i, n in enumerate(self.drivers)], axis=0).real @ self.times
        return np.clip(out / total, 0, 1)

    def _turned(self, i: int) -> np.ndarray:
        """Per angle, the factor of one driver of class ``i`` over all its results."""
        mean = self.sizes[i] * self.rate
        return (1 - self.rate + self.rate * np.exp(1j * self.angles)) ** self.sizes[i] * np.exp(-1j * self.angles * mean)

    def _listed(self, asked: np.ndarray) -> np.ndarray:
        """Chance of each result together with fewer than k lower drivers and the month's total."""
        # Terms by number of lower drivers, result and angle.
        terms = np.zeros((self.k, len(asked), len(self.angles)), complex)
        mean = self.sizes[self.of[asked]] * self.rate
        terms[0] = self.chance[asked, None] * np.exp(1j * self.angles * (self.good[asked] - mean)[:, None])
        for i, n in enumerate(self.drivers):
            own = self.of == i
            parts = self.chance[own, None] * np.exp(1j * self.angles * (self.good[own] - self.sizes[i] * self.rate)[:, None])
            sums = np.concatenate([np.zeros((1, len(self.angles))), np.cumsum(parts, axis=0)])
            at = np.searchsorted(self.rates[own], self.rates[asked])
            lower = sums[at]
            # Where all results are lower, no rest may be left by rounding.
            rest = np.where((at == own.sum())[:, None], 0, self._turned(i) - lower)
            others = (n - (self.of[asked] == i))[:, None]
            most = min(self.k - 1, int(n))
            higher = [rest ** np.maximum(others - most, 0)]
            for m in range(most - 1, -1, -1):
                higher.insert(0, higher[0] * np.where(others > m, rest, 1))
            factors, power = [], 1
            for m in range(most + 1):
                ways = np.array([comb(int(n) - 1, m), comb(int(n), m)], float)[(others == n).astype(int)]
                factors.append(ways * power * higher[m])
                power = power * lower
            terms = np.stack([sum(terms[m - f] * factors[f] for f in range(min(m + 1, len(factors)))) for m in range(self.k)])
        return terms.sum(axis=0).real @ self.times


def _dealt(sizes: np.ndarray, drivers: np.ndarray, on_time: int, k: int, draw: np.random.Generator) -> np.ndarray:
    """Share of deals in which a driver with each number of flags is listed."""
    flags = np.repeat(sizes, drivers)
    listed, left = np.zeros(len(sizes)), DEALS_PER_TASK
    while left:
        deals = min(left, max(1, FLAGS_AT_ONCE // len(flags)))
        left -= deals
        good = draw.multivariate_hypergeometric(flags, on_time, size=deals, method="marginals")
        # Without a known flag a driver is lower than all others.
        rates = np.where(flags > 0, good / np.maximum(flags, 1), -1.0)
        limit = np.partition(rates, min(k, len(flags)) - 1, axis=1)[:, min(k, len(flags)) - 1]
        hits = (rates <= limit[:, None]).sum(axis=0)
        listed += np.add.reduceat(hits, np.cumsum(drivers) - drivers)
    return listed / drivers / DEALS_PER_TASK


def _listed_by_luck(k: int):
    """Per month and number of flags, the chance that a driver is listed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array([c["flagged"] for c in row["classes"]], np.int64)
                drivers = np.array([c["drivers"] for c in row["classes"]], np.int64)
                month = _Month(sizes, drivers, row["on_time"], k)
                if month.steps > DEALS * drivers.sum():
                    chances = _dealt(sizes, drivers, row["on_time"], k, np.random.default_rng([row["deal"], row["month_number"]]))
                elif row["deal"] == 1:
                    chances = month.chances()
                else:
                    continue
                yield pa.record_batch([pa.array([row["month_number"]] * len(sizes), pa.int32()), pa.array(sizes), pa.array(chances)],
                                      ["month_number", "flagged", "chance"])
    return run


def _driver_months(trips: DataFrame, delivery_events: DataFrame) -> DataFrame:
    number = F.coalesce(F.year("dispatch_month") * 12 + F.month("dispatch_month"), F.lit(0)).alias("month_number")
    return driver_month_on_time(trips, delivery_events).select(
        "driver_id", number, F.coalesce("flagged", F.lit(0)).alias("flagged"), F.coalesce("on_time", F.lit(0)).alias("on_time"), "value")


def _chances(months: DataFrame, k: int) -> DataFrame:
    """Chances by month and number of flags; where a month is dealt, one row for each task that deals."""
    classes = months.groupBy("month_number", "flagged").agg(F.count("*").alias("drivers"), F.sum("on_time").alias("on_time"))
    tasks = (classes.groupBy("month_number").agg(F.collect_list(F.struct("flagged", "drivers")).alias("classes"), F.sum("on_time").alias("on_time"))
             .withColumn("deal", F.explode(F.sequence(F.lit(1), F.lit(DEALS // DEALS_PER_TASK)))).repartition(TASKS, "month_number", "deal"))
    return tasks.mapInArrow(_listed_by_luck(k), "month_number int, flagged long, chance double")


def on_time_bottom5_chance(trips: DataFrame, delivery_events: DataFrame, k: int = 5) -> DataFrame:
    """Drivers listed among a month's ``k`` lowest on-time rates, and the chance of that by luck alone.

    ``luck_chance`` is the probability of being listed in at least as many months if
    each month's on-time flags were dealt at random. A low one points to the driver.
    """
    checkpoint_root(trips.sparkSession)
    months = _driver_months(trips, delivery_events).checkpoint()
    chances = _chances(months, k).groupBy("month_number", "flagged").agg(F.avg("chance").alias("chance"))
    listed = bottom_k_per_period(months, "month_number", "value", k).groupBy("driver_id").agg(F.count("*").alias("in_bottom_5"))
    own = (months.join(chances, ["month_number", "flagged"]).groupBy("driver_id")
           .agg(F.collect_list("chance").alias("chances")).join(listed, "driver_id"))
    # Probabilities of being listed 0, 1, 2, ... times, month by month.
    none = F.array(F.lit(0.0))
    times = F.aggregate("chances", F.array(F.lit(1.0)), lambda p, chance: F.zip_with(
        F.concat(p, none), F.concat(none, p), lambda same, one_less: same * (1 - chance) + one_less * chance))
    as_often = F.aggregate(F.slice(times, F.col("in_bottom_5").cast("int") + 1, F.size("chances") + 1), F.lit(0.0), lambda a, b: a + b)
    return own.select("driver_id", "in_bottom_5", F.least(as_often, F.lit(1.0)).alias("luck_chance")).orderBy("driver_id")
