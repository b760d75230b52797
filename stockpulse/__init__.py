"""stockpulse: demand forecasting and stock policy on Spark.

Order lines go in; monthly demand, demand-type segments, model features,
forecasts (boosted trees, Croston-SBA), lumpy-series stock policy, backtests,
request scoring and prediction-log monitors come out, all as Spark DataFrames.

Layout:
    sources/    reading and writing tables (order lines, artifacts, the log)
    functions/  reusable column expressions (parsing, statistics, metrics)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs, one per published result, taking (spark, data_dir)
    streaming/  Structured Streaming versions of the incremental jobs
"""

from stockpulse.config import DemandConfig, DEFAULT_CONFIG

__all__ = ["DemandConfig", "DEFAULT_CONFIG"]
