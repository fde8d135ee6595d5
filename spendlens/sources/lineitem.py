"""Billing rows derived from order-line tables.

Lets every cost job run on the shared order-line data: each supplier becomes
a connector, its nation the owner, and each line's price and tax become
connector and warehouse charges, worked out in whole cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lineitem_billing_view(lineitem: DataFrame, supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """Typed billing rows, one per order line with a known supplier and nation.

    ``c = round(l_extendedprice * 100)`` (half away from zero) and
    ``w = floor(c * round(l_tax * 100) / 100)``; costs are ``c / 100``,
    ``w / 100`` and ``(c + w) / 100``.  Supplier and nation are dimension
    tables, so the joins are left to the planner (broadcast when small).
    """
    li = lineitem.select("l_suppkey", "l_extendedprice", "l_tax", "l_quantity", "l_shipdate")
    sup = supplier.select("s_suppkey", "s_name", "s_nationkey")
    nat = nation.select("n_nationkey", "n_name")
    c = F.round(F.col("l_extendedprice") * 100.0)
    tax_pct = F.round(F.col("l_tax") * 100.0)
    joined = (
        li.join(sup, li.l_suppkey == sup.s_suppkey)
        .join(nat, sup.s_nationkey == nat.n_nationkey)
        .select(
            F.to_date("l_shipdate").alias("usage_date"),
            F.col("s_name").alias("connector"),
            F.col("n_name").alias("owner"),
            c.alias("_c"),
            F.floor(c * tax_pct / 100.0).cast("double").alias("_w"),
            F.col("l_quantity").cast("long").alias("_q"),
        )
    )
    return joined.select(
        "usage_date",
        "connector",
        "owner",
        F.lit("production").alias("environment"),
        (F.col("_q") * 100000).alias("rows_synced"),
        (F.col("_c") / 100.0).alias("connector_cost_usd"),
        (F.col("_w") / 100.0).alias("warehouse_cost_usd"),
        ((F.col("_c") + F.col("_w")) / 100.0).alias("total_cost_usd"),
    )


# The same view as DuckDB SQL over the order-line tables; used in tests.
LINEITEM_BILLING_VIEW_SQL = """
SELECT CAST(l.l_shipdate AS DATE) AS usage_date, s.s_name AS connector, n.n_name AS owner,
       'production' AS environment, CAST(trunc(l.l_quantity) AS BIGINT) * 100000 AS rows_synced,
       l.c / 100 AS connector_cost_usd, l.w / 100 AS warehouse_cost_usd, (l.c + l.w) / 100 AS total_cost_usd
FROM (SELECT *, round(l_extendedprice * 100) AS c,
             floor(round(l_extendedprice * 100) * round(l_tax * 100) / 100) AS w
      FROM lineitem) AS l
JOIN supplier AS s ON l.l_suppkey = s.s_suppkey
JOIN nation AS n ON s.s_nationkey = n.n_nationkey
"""
