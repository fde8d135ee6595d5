"""The owner team tree: ancestor closure, spend roll-up and alert routing.

The team table is a forest given by parent links, possibly with cycles.
Its transitive closure ``(team, ancestor, hops)`` is built with repeated
joins against the parent edges, one level per round; each round keeps only
pairs not seen before, so the loop stops after at most the tree depth (or
the cycle length) rounds, and every round's new pairs are checkpointed to
the session's reliable checkpoint folder to keep the plan short.  The
closure has at most ``teams x depth`` rows; billing-side inputs are joined to
it, never the reverse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.rounding import cents, from_cents, r2

from spendlens.operators.anomaly import ANOMALY_FLAGS_SQL
from spendlens.operators.reporting import OWNER_SPEND_SQL
from spendlens.session import checkpoint_dir


def team_closure(teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(team, ancestor, hops)`` for every team and every ancestor it reaches,
    including itself at hops 0, and the set of teams that lie on a cycle.

    Parent links to names that are not listed teams end the walk.
    """
    spark = teams.sparkSession
    checkpoint_dir(spark)
    listed = teams.select("team").distinct()
    edges = (
        teams.where(F.col("parent_team").isNotNull())
        .select(F.col("team").alias("_child"), F.col("parent_team").alias("_parent"))
        .join(listed.select(F.col("team").alias("_parent")), "_parent", "left_semi")
    ).checkpoint()
    pairs = listed.select("team", F.col("team").alias("ancestor"), F.lit(0).alias("hops")).checkpoint()
    frontier = pairs
    cycles = listed.where(F.lit(False))
    while True:
        step = frontier.join(edges, frontier.ancestor == edges._child).select(
            "team", F.col("_parent").alias("ancestor"), (F.col("hops") + 1).alias("hops")
        )
        cycles = cycles.unionByName(step.where(F.col("team") == F.col("ancestor")).select("team"))
        fresh = step.join(pairs, ["team", "ancestor"], "left_anti").dropDuplicates(["team", "ancestor"]).checkpoint()
        if fresh.isEmpty():
            break
        pairs = pairs.unionByName(fresh).checkpoint()
        frontier = fresh
    return pairs, cycles.distinct().checkpoint()


def team_rollup(owner_totals: DataFrame, teams: DataFrame) -> DataFrame:
    """Every team (and every owner that is not a team) with its own and rolled-up spend.

    ``owner_totals`` holds ``owner, total_cost_usd`` (trailing owner spend).
    """
    pairs, cycles = team_closure(teams)
    listed = teams.select("team", "parent_team")
    parent_listed = listed.join(
        listed.select(F.col("team").alias("_p")), F.col("parent_team") == F.col("_p"), "left"
    ).select("team", "parent_team", F.col("_p").isNotNull().alias("_has_parent"))
    roots = parent_listed.where(~F.col("_has_parent")).select(F.col("team").alias("ancestor"))
    rooted = pairs.join(roots, "ancestor", "left_semi").select(
        "team", F.col("ancestor").alias("root_team"), F.col("hops").cast("int").alias("depth")
    )
    direct = owner_totals.select(F.col("owner").alias("team"), F.col("total_cost_usd").alias("direct_cost_usd"))
    descendant_cost = (
        pairs.join(direct, "team", "left")
        .groupBy(F.col("ancestor").alias("team"))
        .agg(from_cents(F.coalesce(F.sum(cents("direct_cost_usd")), F.lit(0))).alias("_rollup"))
    )
    on_cycle = cycles.select("team", F.lit(True).alias("_cycle"))
    team_rows = (
        parent_listed.join(rooted, "team", "left")
        .join(direct, "team", "left")
        .join(descendant_cost, "team", "left")
        .join(on_cycle, "team", "left")
        .select(
            "team",
            "parent_team",
            "depth",
            "root_team",
            F.coalesce(F.col("direct_cost_usd"), F.lit(0.0)).alias("direct_cost_usd"),
            F.when(F.col("_cycle").isNull(), F.col("_rollup")).alias("rollup_cost_usd"),
        )
    )
    loose_owners = direct.join(listed.select("team"), "team", "left_anti").select(
        "team",
        F.lit(None).cast("string").alias("parent_team"),
        F.lit(0).alias("depth"),
        F.col("team").alias("root_team"),
        "direct_cost_usd",
        F.col("direct_cost_usd").alias("rollup_cost_usd"),
    )
    return team_rows.unionByName(loose_owners)


def alert_routes(teams: DataFrame) -> DataFrame:
    """Per team, the nearest team at or above it with an alert channel."""
    pairs, _ = team_closure(teams)
    channels = teams.where(F.col("alert_channel").isNotNull()).select(
        F.col("team").alias("ancestor"), "alert_channel"
    )
    best = F.min(F.struct("hops", "ancestor", "alert_channel"))
    return pairs.join(channels, "ancestor").groupBy("team").agg(best.alias("_r")).select(
        "team",
        F.col("_r.ancestor").alias("routed_team"),
        F.col("_r.alert_channel").alias("alert_channel"),
        F.col("_r.hops").cast("int").alias("hops"),
    )


def alert_routing(flags: DataFrame, teams: DataFrame) -> DataFrame:
    """Every flagged connector-day with the alert channel of its owner's nearest team."""
    routes = alert_routes(teams).withColumnRenamed("team", "_team")
    return flags.join(routes, F.col("owner") == F.col("_team"), "left").select(
        "usage_date",
        "connector",
        "owner",
        "environment",
        "excess_cost_usd",
        "anomaly_score",
        "routed_team",
        "alert_channel",
        "hops",
    )


# ---------------------------------------------------------------------------
# DuckDB statements with recursive CTEs.

_CLOSURE_SQL = """
WITH RECURSIVE walk(team, ancestor, hops, path) AS (
    SELECT team, team, 0, [team] FROM owner_teams
    UNION ALL
    SELECT w.team, t.parent_team, w.hops + 1, list_append(w.path, t.parent_team)
    FROM walk AS w JOIN owner_teams AS t ON t.team = w.ancestor
    JOIN owner_teams AS p ON p.team = t.parent_team
    WHERE NOT list_contains(w.path, t.parent_team)
)
SELECT team, ancestor, min(hops) AS hops FROM walk GROUP BY team, ancestor
"""

_CYCLES_SQL = f"""
SELECT DISTINCT c.team FROM ({_CLOSURE_SQL}) AS c
JOIN owner_teams AS t ON t.team = c.ancestor
WHERE t.parent_team = c.team
"""

TEAM_ROLLUP_SQL = f"""
WITH spend AS ({OWNER_SPEND_SQL}),
closure AS ({_CLOSURE_SQL}),
cyc AS ({_CYCLES_SQL}),
roots AS (SELECT team FROM owner_teams AS t
          WHERE parent_team IS NULL OR parent_team NOT IN (SELECT team FROM owner_teams)),
rooted AS (SELECT c.team, c.ancestor AS root_team, c.hops AS depth FROM closure AS c JOIN roots AS r ON r.team = c.ancestor),
roll AS (SELECT c.ancestor AS team, sum(coalesce(s.total_cost_usd, 0.0)) AS rollup
         FROM closure AS c LEFT JOIN spend AS s ON s.owner = c.team GROUP BY c.ancestor)
SELECT t.team, t.parent_team, CAST(rooted.depth AS INTEGER) AS depth, rooted.root_team,
       coalesce(s.total_cost_usd, 0.0) AS direct_cost_usd,
       CASE WHEN t.team IN (SELECT team FROM cyc) THEN NULL ELSE roll.rollup END AS rollup_cost_usd
FROM owner_teams AS t
LEFT JOIN rooted ON rooted.team = t.team
LEFT JOIN spend AS s ON s.owner = t.team
LEFT JOIN roll ON roll.team = t.team
UNION ALL
SELECT s.owner, NULL, 0, s.owner, s.total_cost_usd, s.total_cost_usd
FROM spend AS s WHERE s.owner NOT IN (SELECT team FROM owner_teams)
"""

ALERT_ROUTING_SQL = f"""
WITH closure AS ({_CLOSURE_SQL}),
routes AS (
    SELECT c.team, arg_min(c.ancestor, c.hops) AS routed_team, arg_min(t.alert_channel, c.hops) AS alert_channel,
           min(c.hops) AS hops
    FROM closure AS c JOIN owner_teams AS t ON t.team = c.ancestor
    WHERE t.alert_channel IS NOT NULL GROUP BY c.team
)
SELECT f.usage_date, f.connector, f.owner, f.environment, f.excess_cost_usd, f.anomaly_score,
       r.routed_team, r.alert_channel, CAST(r.hops AS INTEGER) AS hops
FROM ({ANOMALY_FLAGS_SQL}) AS f LEFT JOIN routes AS r ON r.team = f.owner
"""


def anomaly_alert_digest(routed: DataFrame) -> DataFrame:
    """Per alert channel and usage date: the day's routed alerts in one row.

    ``routed`` is the output of :func:`alert_routing`; alerts nobody could be
    routed to form their own rows with NULL team and channel.
    """
    return routed.groupBy("routed_team", "alert_channel", "usage_date").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count_distinct("connector").alias("connector_count"),
        r2(from_cents(F.sum(cents("excess_cost_usd")))).alias("excess_cost_usd"),
        F.max("anomaly_score").alias("worst_score"),
    )


ANOMALY_ALERT_DIGEST_SQL = f"""
SELECT routed_team, alert_channel, usage_date, count(*) AS alert_count,
       count(DISTINCT connector) AS connector_count,
       round_even(sum(excess_cost_usd) * 100, 0) / 100 + 0.0 AS excess_cost_usd,
       max(anomaly_score) AS worst_score
FROM ({ALERT_ROUTING_SQL}) AS routed
GROUP BY routed_team, alert_channel, usage_date
"""
