"""Stand-in billing generation from a connector catalog, with planned spikes.

One row per day index and catalog connector.  Each catalog row expands into
its days with ``explode(sequence(...))`` (no join), so the work is spread
over the catalog's partitions.  Noise is drawn from a hash of (seed,
connector, day, draw number), not from a sequential random stream, so the
same seed and catalog give the same rows however the data is partitioned:

``factor = w * (1 + 0.0012 d) * max(0.72, Normal(1, 0.075)) * spike`` with
``w = 0.82`` on Saturday and Sunday, ``rows_synced = trunc(base_rows *
factor)``, ``connector cost = base_cost * factor``, ``warehouse cost =
0.000014 * rows_synced + Uniform(5, 12)``, total = the unrounded sum, and each
of the three rounded to cents on its own.  Normal draws use Box-Muller on two
hashed uniforms.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.rounding import r2

START = date(2026, 2, 1)
DAYS = 181
SEED = 42
WEEKEND_FACTOR = 0.82
DAILY_GROWTH = 0.0012
NOISE_SIGMA = 0.075
NOISE_FLOOR = 0.72
WAREHOUSE_PER_ROW = 0.000014
WAREHOUSE_BASE_LOW = 5.0
WAREHOUSE_BASE_HIGH = 12.0

# Default spike plan: (rank of the connector by name, day index, factor).
DEFAULT_SPIKES = ((1, 143, 2.8), (2, 151, 2.3), (3, 160, 3.1), (4, 167, 2.5))

_TWO_53 = float(2**53)


def _uniform(seed: int, draw: int) -> Column:
    """A uniform value in (0, 1) from a hash of seed, connector, day and draw."""
    h = F.xxhash64(F.lit(seed), F.col("connector"), F.col("day_index"), F.lit(draw))
    return (F.pmod(h, F.lit(2**53)).cast("double") + 0.5) / _TWO_53


def _normal(seed: int, mean: float, sigma: float) -> Column:
    u1, u2 = _uniform(seed, 1), _uniform(seed, 2)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(mean) + F.lit(sigma) * z


def default_spike_plan(catalog: DataFrame) -> DataFrame:
    """The default plan: four spikes on the first four catalog connectors by name."""
    first = catalog.select("connector").orderBy("connector").limit(len(DEFAULT_SPIKES))
    ranked = first.select("connector", F.row_number().over(Window.orderBy("connector")).alias("_rank"))
    spikes = F.array(*[
        F.struct(F.lit(r).alias("_r"), F.lit(d).alias("day_index"), F.lit(f).alias("factor"))
        for r, d, f in DEFAULT_SPIKES
    ])
    return (
        ranked.select("connector", "_rank", F.inline(spikes))
        .where(F.col("_rank") == F.col("_r"))
        .select("connector", "day_index", "factor")
    )


def synthetic_billing(
    catalog: DataFrame,
    seed: int = SEED,
    start: date = START,
    days: int = DAYS,
    spikes: DataFrame | None = None,
) -> DataFrame:
    """Generated billing rows, one per day index and catalog connector.

    ``catalog`` needs ``connector, owner, base_cost_usd, base_rows``;
    ``spikes`` (``connector, day_index, factor``) multiplies the generation
    factor on planned connector-days, leaving the noise draws and the
    warehouse base charge unchanged.
    """
    grid = catalog.select(
        "connector",
        "owner",
        F.col("base_cost_usd").cast("double").alias("_base_cost"),
        F.col("base_rows").cast("double").alias("_base_rows"),
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day_index"),
    ) if days > 0 else catalog.select(
        "connector", "owner", F.lit(0.0).alias("_base_cost"), F.lit(0.0).alias("_base_rows"),
        F.lit(0).alias("day_index"),
    ).where(F.lit(False))
    if spikes is not None:
        plan = spikes.groupBy("connector", "day_index").agg(F.first("factor").alias("_spike"))
        grid = grid.join(plan, ["connector", "day_index"], "left")
    else:
        grid = grid.withColumn("_spike", F.lit(None).cast("double"))
    day = F.date_add(F.lit(start), F.col("day_index"))
    weekend = F.when(F.weekday(day) >= 5, F.lit(WEEKEND_FACTOR)).otherwise(F.lit(1.0))
    trend = F.lit(1.0) + F.lit(DAILY_GROWTH) * F.col("day_index")
    noise = F.greatest(F.lit(NOISE_FLOOR), _normal(seed, 1.0, NOISE_SIGMA))
    factor = weekend * trend * noise * F.coalesce(F.col("_spike"), F.lit(1.0))
    staged = grid.select(
        day.alias("usage_date"),
        "connector",
        "owner",
        (F.col("_base_rows") * factor).cast("long").alias("rows_synced"),
        (F.col("_base_cost") * factor).alias("_connector"),
        (F.lit(WAREHOUSE_BASE_LOW) + F.lit(WAREHOUSE_BASE_HIGH - WAREHOUSE_BASE_LOW) * _uniform(seed, 3)).alias(
            "_base_charge"
        ),
    )
    warehouse = F.lit(WAREHOUSE_PER_ROW) * F.col("rows_synced") + F.col("_base_charge")
    return staged.select(
        "usage_date",
        "connector",
        "owner",
        F.lit("production").alias("environment"),
        "rows_synced",
        r2("_connector").alias("connector_cost_usd"),
        r2(warehouse).alias("warehouse_cost_usd"),
        r2(F.col("_connector") + warehouse).alias("total_cost_usd"),
    )


def spike_injection(catalog: DataFrame, seed: int = SEED, start: date = START, days: int = DAYS,
                    spikes: DataFrame | None = None) -> DataFrame:
    """Generated billing with a spike plan (the default plan when none is given)."""
    plan = default_spike_plan(catalog) if spikes is None else spikes
    return synthetic_billing(catalog, seed=seed, start=start, days=days, spikes=plan)
