"""Safety stock and reorder point for lumpy series."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.operators.prepare import before
from stockpulse.operators.profile import exact_quantiles


def inventory_policy(series: DataFrame, segments: DataFrame,
                     cfg: DemandConfig = DEFAULT_CONFIG, demand_type: str = "lumpy") -> DataFrame:
    """Per series of ``demand_type`` over its months before the train cutoff:
    mean, sample sigma (0 for one month), SS = z * sigma * sqrt(L) and
    ROP = mean * L + SS. A series first seen after the cutoff gets no row."""
    keys = list(cfg.series_keys)
    chosen = segments.filter(F.col("demand_type") == demand_type).select(*keys)
    hist = before(series, cfg.train_cutoff).join(chosen, keys, "left_semi")
    stats = hist.groupBy(*keys).agg(
        F.avg(F.col("demand").cast("double")).alias("mean_demand"),
        F.coalesce(F.stddev_samp(F.col("demand").cast("double")), F.lit(0.0)).alias("sigma"),
    )
    ss = F.lit(cfg.service_factor) * F.col("sigma") * F.lit(math.sqrt(cfg.lead_time))
    return stats.select(
        *keys, "mean_demand", "sigma", ss.alias("safety_stock"),
        (F.col("mean_demand") * F.lit(cfg.lead_time) + ss).alias("reorder_point"),
    )


def distribution_summary(df: DataFrame, measures: list[str], count_name: str = "series") -> DataFrame:
    """One row per measure: count, mean, sample std, min, exact interpolated
    quartiles and max. The measures are stacked into (measure, value) rows;
    moments are one grouped aggregate and quartiles come from distributed
    ranks per measure, so no task ever holds all the values."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("m")).select("m.*")
    v = F.col("value")
    moments = stacked.groupBy("measure").agg(
        F.count(v).alias(count_name), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    quartiles = exact_quantiles(stacked, "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], by=("measure",))
    return moments.join(quartiles, "measure", "left").select(
        "measure", count_name, "mean", "std", "min", "p25", "p50", "p75", "max")
