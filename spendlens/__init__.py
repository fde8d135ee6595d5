"""spendlens: data-platform spend analytics on Spark.

The library turns raw billing lines into a daily cost model, scores each
connector's daily cost against its own trailing history with a rolling robust
z-score, forecasts platform spend, and builds the KPI and dashboard tables a
cost review needs.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst plans the work and it scales
from a laptop to a cluster unchanged.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
