"""Profiling of order lines: counts, distributions, Pareto and seasonality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.columns import is_cancelled, month_start, order_quantity, sample_skewness
from stockpulse.session import cut_lineage

#: Groups whose statistics are sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_GROUPS = 100_000


def cleaning_summary(orders: DataFrame) -> DataFrame:
    """Raw, cancelled, kept, undated-kept and zero-kept line counts in one pass."""
    cancelled = is_cancelled("order_demand")
    kept = ~cancelled
    return orders.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(cancelled).alias("cancelled_rows"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(kept & F.col("order_date").isNull()).alias("undated_rows"),
        F.count_if(kept & (order_quantity("order_demand") == 0)).alias("zero_rows"),
    )


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Nulls per column and a 'total' row, from one aggregate then an unpivot."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    counts = counts.withColumn("total", sum((F.col(c) for c in cols), F.lit(0).cast("bigint")))
    return counts.unpivot([], [*cols, "total"], "column_name", "nulls")


def malformed_codes(df: DataFrame, tokens: dict[str, str]) -> DataFrame:
    """Distinct values of each column lacking its expected substring."""
    parts = [
        df.filter(F.col(c).isNotNull() & ~F.col(c).contains(tok))
        .select(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c, tok in tokens.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def cardinalities(df: DataFrame, cols: list[str], approx: bool = False) -> DataFrame:
    """Distinct non-null values per column, exact or from HyperLogLog sketches.

    The sketch form keeps a few kilobytes per column and merges across tasks,
    so it needs no shuffle of the values themselves.
    """
    if approx:
        aggs = [F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, 14))).cast("bigint").alias(c)
                for c in cols]
    else:
        # Counting several columns expands every row, so only distinct combinations get there.
        df = df.select(*cols).distinct()
        aggs = [F.count_distinct(c).alias(c) for c in cols]
    return df.agg(*aggs).unpivot([], cols, "column_name", "distinct_values")


def missing_date_breakdown(profiled: DataFrame, by: str = "warehouse") -> DataFrame:
    return profiled.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_date").isNull()).alias("undated_rows"),
    ).withColumn("undated_share", F.col("undated_rows") / F.col("rows"))


def date_coverage(profiled: DataFrame, by: str = "product_code") -> DataFrame:
    """First and last order day per group and the days between them."""
    return (
        profiled.filter(F.col("order_day").isNotNull())
        .groupBy(by)
        .agg(F.min("order_day").alias("first_date"), F.max("order_day").alias("last_date"))
        .withColumn("days", F.datediff("last_date", "first_date"))
    )


def single_day_orders(profiled: DataFrame) -> DataFrame:
    """All profiled lines of products whose dated lines share one day.

    Such products are usually few; the lines then stay where they are."""
    one_day = date_coverage(profiled).filter(F.col("days") == 0).select("product_code")
    return with_groups(profiled, one_day, "product_code")


def describe(df: DataFrame, col: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max.
    Quartiles come from distributed ranks (``exact_quantiles``), attached as
    scalar subqueries of one shared plan."""
    x = F.col(col)
    q = exact_quantiles(df, col, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    return df.agg(
        F.count(x).alias("count"),
        F.avg(x.cast("double")).alias("mean"),
        F.stddev_samp(x.cast("double")).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ).select("count", "mean", "std", "min", *scalar_fields(q, ["p25", "p50", "p75"]), "max")


def product_totals(profiled: DataFrame) -> DataFrame:
    return profiled.groupBy("product_code").agg(F.sum("quantity").alias("total"))


def group_stats(profiled: DataFrame, by: str) -> DataFrame:
    """Line-quantity statistics per group. The median is exact and comes from
    distributed ranks, so a group holding most lines is never merged in one task."""
    q = F.col("quantity")
    moments = profiled.groupBy(by).agg(
        F.count(q).alias("lines"),
        F.avg(q.cast("double")).alias("mean"),
        F.stddev_samp(q.cast("double")).alias("std"),
        F.min(q).alias("min"),
        F.max(q).alias("max"),
    )
    med = exact_quantiles(profiled, "quantity", [0.5], ["median"], by=(by,))
    return moments.join(med, by, "left").select(by, "lines", "mean", "median", "std", "min", "max")


def skewness_summary(totals: DataFrame) -> DataFrame:
    return totals.agg(
        F.count(F.lit(1)).alias("products"),
        sample_skewness("total").alias("skew_raw"),
        sample_skewness(F.log1p(F.col("total").cast("double"))).alias("skew_log1p"),
    )


def with_groups(rows: DataFrame, groups: DataFrame, by: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, a table of one row per ``by`` value.

    A few values of ``by`` may hold most rows, so the groups are counted and go to every
    executor if they are few; many groups meet their rows in a shuffle."""
    groups = cut_lineage(groups)
    return rows.join(F.broadcast(groups) if groups.count() <= MAX_BROADCAST_GROUPS else groups, by)


def equal_width_histogram(df: DataFrame, col: str, bins: int, count_name: str = "count",
                          by: str | None = None, log: bool = False, weight: str | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; the maximum falls in
    the last bin and a single distinct value puts everything in bin 1.

    With ``by`` every group gets its own range; with ``log`` the values are
    ln(1 + x), and negative x are left out. A row counts ``weight`` times, else once."""
    x = F.col(col).cast("double")
    keys = [by] if by else []
    if log:
        x = F.when(x >= 0, F.log(F.lit(1.0) + x))
    data = df.select(*keys, x.alias("_x"), (F.col(weight) if weight else F.lit(1)).alias("_c"))
    data = data.filter(F.col("_x").isNotNull()).groupBy(*keys, "_x").agg(F.sum("_c").alias("_c"))
    data = cut_lineage(data)
    bounds = data.groupBy(*keys).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    # Without groups the bounds are a single row.
    data = with_groups(data, bounds, by) if by else data.crossJoin(F.broadcast(bounds))
    lo, span = F.col("_lo"), F.col("_hi") - F.col("_lo")
    number = F.when(span == 0, 1).otherwise(F.least(F.floor(F.lit(float(bins)) * (F.col("_x") - lo) / F.when(span != 0, span)) + 1, F.lit(bins)))
    counted = data.groupBy(*keys, "_lo", "_hi", number.cast("int").alias("bin")).agg(F.sum("_c").alias(count_name))
    width = span / F.lit(float(bins))
    return counted.select(*keys, "bin", (lo + (F.col("bin") - 1) * width).alias("lower"),
                          (lo + F.col("bin") * width).alias("upper"), count_name)


def running_totals(df: DataFrame, value: str, sort_key: Column, tiebreak: list[Column],
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``position`` (1-based), ``running_total`` of ``value`` in the order
    (sort_key, *tiebreak) and ``group_total``, within each ``by`` group (globally
    when empty), without funnelling a group's rows into one task.

    Rows are range-partitioned by the whole order, tiebreak included, so that many
    equal keys spread over tasks too. The partition numbers are materialised with
    the rows. Each partition then sums locally, and a table of one row per group and
    partition shifts the sums. The number of partitions is that of every other shuffle.
    """
    by = list(by)
    ranged = cut_lineage(df.repartitionByRange(*[F.col(c) for c in by], sort_key, *tiebreak)
                         .withColumn("_part", F.spark_partition_id()))
    per_part = ranged.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    whole = Window.partitionBy(*by)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *by, "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pos0"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum0"),
        F.sum("_sum").over(whole).alias("group_total"),
    )
    local = Window.partitionBy(*by, "_part").orderBy(sort_key, *tiebreak)
    return (
        ranged.withColumn("_lpos", F.row_number().over(local))
        .withColumn("_lsum", F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, 0)))
        .join(offsets, [*by, "_part"])
        .withColumn("position", (F.col("_pos0") + F.col("_lpos")).cast("bigint"))
        .withColumn("running_total", F.col("_sum0") + F.col("_lsum"))
        .drop("_part", "_pos0", "_sum0", "_lpos", "_lsum")
    )


def _share(part: str) -> Column:
    return F.try_divide(F.col(part).cast("double"), F.col("group_total").cast("double"))


def cumulative_demand(totals: DataFrame) -> DataFrame:
    """Running total and share, smallest product first (ties by code)."""
    run = running_totals(totals, "total", F.col("total"), [F.col("product_code")])
    return run.select("product_code", "position", "total", "running_total", _share("running_total").alias("running_share"))


def pareto(totals: DataFrame, share: float = 0.8, by: str | None = None) -> DataFrame:
    """Largest product first (ties by code), overall or within each ``by`` group:
    share, running share and whether the product is in the head (running share <=
    ``share``).

    The running share is the exact integer running total over the grand total,
    so a head that ends exactly on the threshold is not lost to rounding.
    """
    keys = (by,) if by else ()
    run = running_totals(totals, "total", -F.col("total"), [F.col("product_code")], by=keys)
    return run.select(*keys, "product_code", "position", "total", _share("total").alias("share"),
                      _share("running_total").alias("running_share"),
                      (_share("running_total") <= share).alias("in_head"))


def monthly_trend(profiled: DataFrame, by: str | None = "warehouse", all_label: str = "all") -> DataFrame:
    """Monthly totals per group plus an all-groups row per month (grouping sets);
    with ``by=None`` only the overall monthly totals."""
    dated = profiled.filter(F.col("order_day").isNotNull()).withColumn(
        "period", month_start("order_day"))
    if by is None:
        return dated.groupBy("period").agg(F.sum("quantity").alias("demand")).select(
            "period", F.year("period").alias("year"), F.month("period").alias("month"), "demand")
    # Grouping sets double their input, so they get the monthly totals, not the lines.
    monthly = dated.groupBy(by, "period").agg(F.sum("quantity").alias("demand"))
    agg = monthly.groupingSets([[by, "period"], ["period"]], by, "period").agg(
        F.sum("demand").alias("demand"), F.grouping(by).alias("_g"))
    return agg.select(
        F.when(F.col("_g") == 1, F.lit(all_label)).otherwise(F.col(by)).alias(by),
        "period", F.year("period").alias("year"), F.month("period").alias("month"), "demand")


def seasonality(profiled: DataFrame, by: str | None = "product_category", exclude=()) -> DataFrame:
    """Mean monthly total per group (or overall with ``by=None``) and calendar
    month, over the years that have a total for that month. ``exclude`` drops
    categories first."""
    dated = profiled.filter(F.col("order_day").isNotNull())
    if exclude:
        dated = dated.filter(~F.col("product_category").isin(list(exclude)))
    keys = [by] if by else []
    monthly = dated.groupBy(*keys, month_start("order_day").alias("period")).agg(
        F.sum("quantity").alias("demand"))
    return monthly.groupBy(*keys, F.month("period").alias("month")).agg(
        F.count(F.lit(1)).alias("years"), F.avg(F.col("demand").cast("double")).alias("mean_demand"))


def top_seasonal(season: DataFrame, by: str = "product_category", k: int = 5) -> DataFrame:
    """The k groups with the largest sum of seasonal means (a top-k report)."""
    sums = season.groupBy(by).agg(F.sum("mean_demand").alias("seasonal_sum"))
    top = sums.orderBy(F.desc("seasonal_sum"), F.asc(by)).limit(k)
    w = Window.orderBy(F.desc("seasonal_sum"), F.asc(by))
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def category_scale_profile(monthly: DataFrame) -> DataFrame:
    """Scale and skew of monthly demand per category: the case for excluding
    an outsized category from the pooled model. Median and p99 are exact, from
    distributed ranks."""
    total_rows = monthly.agg(F.count(F.lit(1))).scalar()
    d = F.col("demand")
    per = monthly.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(d).alias("max"),
        sample_skewness(d).alias("skewness"),
    )
    qs = exact_quantiles(monthly, "demand", [0.5, 0.99], ["median", "p99"], by=("product_category",))
    return per.join(qs, "product_category", "left").select(
        "product_category", "rows",
        (F.col("rows") / total_rows).alias("row_share"),
        "median", "p99", "max",
        F.try_divide(F.col("p99"), F.col("median")).alias("p99_over_median"),
        "skewness",
    )


def approx_quantiles(df: DataFrame, by: str, col: str, probs: list[float],
                     names: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact row count and sketch-based quantiles per group (rank error about
    rows / accuracy), without holding the group's values."""
    q = F.percentile_approx(F.col(col), probs, accuracy)
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(by, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def ranked_values(df: DataFrame, col: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct values ``_v`` of ``col`` (per ``by`` group) with their counts
    ``_c`` and the 1-based rank range [_first, _last] they cover in sorted
    order, plus the value count ``n`` (a scalar, or a column when grouped).

    Counting (group, value) pairs is a partial aggregate spread over all
    tasks; ranks then come from ``running_totals`` over the distinct values, so
    neither a large group nor a large table is ever held by one task."""
    by = list(by)
    v = F.col(col).cast("double")
    hist = df.filter(v.isNotNull()).groupBy(*by, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(hist, "_c", F.col("_v"), [], by=tuple(by))
    return ranked.withColumn("_last", F.col("running_total")).withColumn(
        "_first", F.col("running_total") - F.col("_c") + 1).withColumnRenamed("group_total", "_n").drop("running_total", "position")


def quantile_picks(n: Column, probs: list[float], names: list[str]) -> list[Column]:
    """Aggregates over ranked values: linear interpolation between the order
    statistics around position (n - 1) * q, counted from 0."""
    aggs = []
    for q, name in zip(probs, names):
        h = (n - 1).cast("double") * F.lit(float(q))
        lo = F.floor(h) + 1
        hi = F.least(lo + 1, n)
        v_lo = F.max(F.when(F.col("_first") <= lo, F.when(lo <= F.col("_last"), F.col("_v"))))
        v_hi = F.max(F.when(F.col("_first") <= hi, F.when(hi <= F.col("_last"), F.col("_v"))))
        aggs.append((v_lo + (h - F.floor(h)) * (v_hi - v_lo)).alias(name))
    return aggs


def scalar_fields(one_row: DataFrame, names: list[str]) -> list[Column]:
    """Columns of a one-row frame as scalar values, from a single subquery."""
    packed = one_row.select(F.struct(*names).alias("s")).scalar()
    return [packed[n].alias(n) for n in names]


def exact_quantiles(df: DataFrame, col: str, probs: list[float], names: list[str],
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Exact interpolated quantiles (per ``by`` group) without gathering the
    values of a group in one task."""
    return ranked_values(df, col, by).groupBy(*by, "_n").agg(*quantile_picks(F.col("_n"), probs, names)).drop("_n")


def order_history(profiled: DataFrame, bins: int, outsized: tuple[str, ...] = ()) -> DataFrame:
    """Undated lines, monthly trend, seasonality and spread of quantities by group, in
    one long table: profile, level, name, bucket, value.

    Lines are read twice: summed to months for the first three profiles, and counted per
    quantity for the histograms. ``outsized`` categories have no seasonal profile."""
    levels = {"product": "product_code", "warehouse": "warehouse", "category": "product_category"}
    months = cut_lineage(
        profiled.groupBy(*levels.values(), month_start("order_day").alias("period"))
        .agg(F.sum("quantity").alias("quantity"), F.count_if(F.col("order_date").isNull()).alias("undated")))
    values = cut_lineage(profiled.groupBy("warehouse", "product_category", "quantity").agg(F.count(F.lit(1)).alias("lines")))

    def part(rows: DataFrame, profile: str, level: str, name: Column, bucket: Column, value: str) -> DataFrame:
        return rows.select(F.lit(profile).alias("profile"), F.lit(level).alias("level"), name.alias("name"),
                           bucket.cast("int").alias("bucket"), F.col(value).cast("double").alias("value"))

    out = []
    for level in ("category", "product"):
        undated = months.groupBy(levels[level]).agg(F.sum("undated").alias("n")).filter("n > 0")
        out.append(part(undated, "undated", level, F.col(levels[level]), F.lit(0), "n"))
    dated = months.filter(F.col("period").isNotNull())
    trend = dated.groupBy("product_category", "period").agg(F.sum("quantity").alias("sum"))
    out.append(part(trend, "trend", "category", F.col("product_category"), F.year("period") * 100 + F.month("period"), "sum"))
    for level in ("all", "warehouse", "category"):
        rows = dated.filter(~F.col("product_category").isin(list(outsized))) if level == "category" else dated
        name = F.col(levels[level]) if level in levels else F.lit("all")
        sums = rows.groupBy(name.alias("name"), "period").agg(F.sum("quantity").alias("sum"))
        mean = sums.groupBy("name", F.month("period").alias("month")).agg(F.avg(F.col("sum").cast("double")).alias("mean"))
        out.append(part(mean, "season", level, F.col("name"), F.col("month"), "mean"))
    for level in ("warehouse", "category"):
        for log in (False, True):
            found = equal_width_histogram(values, "quantity", bins, by=levels[level], log=log, weight="lines")
            out.append(part(found, "log_histogram" if log else "histogram", level, F.col(levels[level]), F.col("bin"), "count"))
    return reduce(DataFrame.unionByName, out)
