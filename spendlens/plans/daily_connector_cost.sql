-- Daily connector cost model over raw_connector_costs: one row per usage date,
-- connector, owner and environment.  The three costs are summed as exact
-- decimals and rounded to cents; the unit cost is the unrounded total sum over
-- the volume sum, per million rows, NULL when no volume was recorded.
SELECT
    usage_date,
    connector,
    owner,
    environment,
    SUM(rows_synced) AS rows_synced,
    CAST(ROUND(SUM(CAST(connector_cost_usd AS DECIMAL(18, 2))), 2) AS DOUBLE) AS connector_cost_usd,
    CAST(ROUND(SUM(CAST(warehouse_cost_usd AS DECIMAL(18, 2))), 2) AS DOUBLE) AS warehouse_cost_usd,
    CAST(ROUND(SUM(CAST(total_cost_usd AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_cost_usd,
    ROUND(
        CAST(SUM(CAST(total_cost_usd AS DECIMAL(18, 2))) AS DOUBLE) / NULLIF(SUM(rows_synced), 0) * 1000000,
        2
    ) AS cost_per_million_rows_usd
FROM raw_connector_costs
GROUP BY usage_date, connector, owner, environment
ORDER BY usage_date, connector
