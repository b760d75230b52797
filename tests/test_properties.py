"""Properties: results do not depend on input order or partitioning, and
features never look at the row they describe or later rows."""

import pytest
from pyspark.sql import functions as F

from comparison import rows_match
from stockpulse.operators import features, prepare, segment

FEATURE_COLS = ["demand_lag1", "demand_lag2", "demand_lag3", "demand_lag6", "demand_lag12",
                "demand_rolling_mean_3m", "demand_rolling_std_3m", "demand_rolling_mean_6m",
                "demand_rolling_std_6m", "demand_rolling_mean_12m", "demand_rolling_std_12m"]


def _features(orders):
    m = prepare.monthly_demand(orders)
    return features.feature_table(segment.attach_segments(m, segment.classify_series(m)))


def test_order_and_partitioning_do_not_matter(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/order_lines.parquet")
    shuffled = lines.orderBy(F.rand(7)).repartition(13)
    a = [tuple(r) for r in _features(lines).collect()]
    b = [tuple(r) for r in _features(shuffled).collect()]
    rows_match(a, b)


def test_features_do_not_see_the_current_or_later_rows(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    m = prepare.monthly_demand(lines).filter(
        (F.col("product_code") == "Product_0007") & (F.col("warehouse") == "Whse_A"))
    base = features.feature_table(m.withColumn("demand_type", F.lit("smooth")))
    rows = sorted(base.collect(), key=lambda r: (r.period, r.product_category))
    assert len(rows) > 13
    pivot = rows[len(rows) // 2]
    bumped_monthly = m.withColumn("demand", F.when(
        (F.col("period") == F.lit(pivot.period)) & (F.col("product_category") == pivot.product_category),
        F.col("demand") * 10 + 1).otherwise(F.col("demand")))
    bumped = features.feature_table(bumped_monthly.withColumn("demand_type", F.lit("smooth")))
    after = {(r.period, r.product_category): r for r in bumped.collect()}
    changed_later = False
    for r in rows:
        other = after[(r.period, r.product_category)]
        same = all(r[c] == other[c] for c in FEATURE_COLS)
        if (r.period, r.product_category) <= (pivot.period, pivot.product_category):
            assert same, r.period
        else:
            changed_later = changed_later or not same
    assert changed_later
