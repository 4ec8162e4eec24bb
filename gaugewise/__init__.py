"""gaugewise: forecasting and monitoring of many daily gauge series on Spark.

Every operator is a plain function from DataFrames to a DataFrame, keyed by
``site_id``.  Jobs in :mod:`gaugewise.plans` read the landed tables from a
folder, run the operators and write their snapshots.
"""

__all__ = ["session", "sources", "functions", "operators", "models", "plans", "streaming"]
