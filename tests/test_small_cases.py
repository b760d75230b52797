"""Small exact cases, with expected values worked out from the formulas.
All input rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG as CFG
from stockpulse.functions.columns import parse_order_date
from stockpulse.operators import croston, evaluate, features, monitor, policy, prepare, profile, segment

D = dt.date
ORDER_SCHEMA = "product_code string, warehouse string, product_category string, order_date string, order_demand string"


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def monthly_rows(spark, values, key=("P", "W")):
    """Monthly rows of one series; values maps a date to its demand."""
    return spark.createDataFrame([(key[0], key[1], "C", p, d) for p, d in values.items()],
                                 "product_code string, warehouse string, product_category string, period date, demand bigint")


def test_cleaning_sums_months_and_drops_zero_months(spark):
    o = orders(spark, [
        ("P", "W", "C", "2015/1/5", "100 "), ("P", "W", "C", "2015/1/20", "50"),
        ("P", "W", "C", "2015/1/9", "(30)"), ("P", "W", "C", None, "70"),
        ("P", "W", "C", "2015/2/2", "0"), ("P", "W", "C", "2015/3/3", "20"),
    ])
    got = {r.period: r.demand for r in prepare.monthly_demand(o).collect()}
    assert got == {D(2015, 1, 1): 150, D(2015, 3, 1): 20}


def test_lags_count_rows_and_gap_filling_counts_months(spark):
    m = monthly_rows(spark, {D(2015, 1, 1): 150, D(2015, 3, 1): 20})
    typed = m.withColumn("demand_type", F.lit("smooth"))
    rows = {r.period: r for r in features.feature_table(typed).collect()}
    assert rows[D(2015, 3, 1)].demand_lag1 == 150
    dense = {r.period: r for r in features.gap_filled_features(prepare.series_months(m)).collect()}
    assert dense[D(2015, 2, 1)].demand == 0
    assert dense[D(2015, 3, 1)].demand_lag1 == 0
    assert dense[D(2015, 3, 1)].demand_lag2 == 150


def test_trailing_windows_need_all_rows(spark):
    m = monthly_rows(spark, {D(2015, i, 1): 10 * i for i in range(1, 5)})
    rows = sorted(features.feature_table(m.withColumn("demand_type", F.lit("x"))).collect(),
                  key=lambda r: r.period)
    assert [r.demand_rolling_mean_3m for r in rows[:3]] == [None, None, None]
    assert rows[3].demand_rolling_mean_3m == 20 and rows[3].demand_rolling_std_3m == 10


def _classify(spark, values, span=(D(2015, 1, 1), D(2015, 5, 1))):
    """Classify one series P/W inside a table whose periods span ``span``."""
    m = monthly_rows(spark, values)
    edges = monthly_rows(spark, {span[0]: 1, span[1]: 1}, key=("Q", "W"))
    seg = segment.classify_series(m.unionByName(edges))
    return seg.filter(F.col("product_code") == "P").first()


@pytest.mark.parametrize("values,adi,cv2,kind", [
    ({D(2015, i, 1): 10 for i in range(1, 6)}, 0.8, 0.0, "smooth"),
    ({D(2015, 1, 1): 1, D(2015, 2, 1): 1, D(2015, 3, 1): 1, D(2015, 4, 1): 1, D(2015, 5, 1): 100},
     0.8, 4.530788, "erratic"),
    ({D(2015, 1, 1): 10, D(2015, 5, 1): 12}, 2.0, 0.016529, "intermittent"),
    ({D(2015, 1, 1): 1, D(2015, 5, 1): 99}, 2.0, 1.9208, "lumpy"),
    ({D(2015, 3, 1): 7}, 4.0, 0.0, "intermittent"),
])
def test_classes(spark, values, adi, cv2, kind):
    r = _classify(spark, values)
    assert r.adi == pytest.approx(adi)
    assert r.cv2 == pytest.approx(cv2, abs=1e-6)
    assert r.demand_type == kind


def test_cv2_boundary_uses_square_of_ratio(spark):
    r = _classify(spark, {D(2015, 1, 1): 3, D(2015, 2, 1): 10, D(2015, 3, 1): 17},
                  span=(D(2015, 1, 1), D(2015, 3, 1)))
    assert r.cv2 == 0.48999999999999994
    assert r.demand_type == "smooth"


def test_adi_boundary_is_not_smooth(spark):
    months = [D(2013 + (i // 12), i % 12 + 1, 1) for i in range(25)]
    r = _classify(spark, {m: 10 for m in months}, span=(D(2013, 1, 1), D(2015, 10, 1)))
    assert r.adi == pytest.approx(1.32)
    assert r.demand_type == "intermittent"


def test_policy_values(spark):
    series = prepare.series_months(monthly_rows(spark, {D(2014, 1, 1): 1, D(2014, 5, 1): 99}))
    segs = spark.createDataFrame([("P", "W", "lumpy")], "product_code string, warehouse string, demand_type string")
    r = policy.inventory_policy(series, segs).first()
    assert (r.mean_demand, round(r.sigma, 6), round(r.safety_stock, 6), round(r.reorder_point, 6)) == \
        (50.0, 69.296465, 161.460762, 211.460762)
    one = prepare.series_months(monthly_rows(spark, {D(2014, 1, 1): 7}))
    r = policy.inventory_policy(one, segs).first()
    assert (r.sigma, r.safety_stock, r.reorder_point) == (0.0, 0.0, 7.0)


def test_croston_fixed_alpha(spark):
    series = prepare.series_months(monthly_rows(spark, {D(2014, 1, 1): 10, D(2014, 3, 1): 20, D(2014, 6, 1): 30}))
    segs = spark.createDataFrame([("P", "W", "intermittent")], "product_code string, warehouse string, demand_type string")
    hist = croston.croston_history(series, segs, D(2016, 1, 1))
    assert croston.croston_sba(hist, alphas=[0.5]).first().forecast == pytest.approx(16.875)
    assert croston.croston_sba(hist, gap_aware=True, alphas=[0.5]).first().forecast == pytest.approx(7.5)


def test_croston_skips_single_month(spark):
    series = prepare.series_months(monthly_rows(spark, {D(2014, 1, 1): 10}))
    segs = spark.createDataFrame([("P", "W", "intermittent")], "product_code string, warehouse string, demand_type string")
    assert croston.croston_history(series, segs, D(2016, 1, 1)).count() == 0


def test_croston_forecast_law(spark, small_dir):
    from stockpulse.plans import demand
    m = demand.common.monthly(spark, small_dir)
    series = prepare.series_months(m)
    hist = croston.croston_history(series, segment.classify_series(m), CFG.test_cutoff)
    fc = croston.croston_sba(hist)
    j = fc.join(hist, ["product_code", "warehouse"]).select(
        "alpha", "forecast", F.array_min(F.transform("history", lambda h: h["y"])).alias("lo"),
        F.array_max(F.transform("history", lambda h: h["y"])).alias("hi")).collect()
    assert j
    for r in j:
        assert (1 - r.alpha / 2) * r.lo - 1e-9 <= r.forecast <= r.hi + 1e-9


def _scored(spark, rows, extra=""):
    return spark.createDataFrame(rows, "actual double, forecast double, demand_type string" + extra)


def test_error_metrics_and_monitor(spark):
    rows = [(10.0, 12.0, "a"), (20.0, 16.0, "a"), (0.0, 5.0, "a")]
    m = {r.segment: r for r in evaluate.segment_metrics(evaluate.scoreable(_scored(spark, rows)), []).collect()}
    assert m["all"].mae == pytest.approx(3) and m["all"].rmse == pytest.approx(3.162278, abs=1e-6)
    assert m["all"].bias == pytest.approx(-1) and m["all"].rows == 2
    log = spark.createDataFrame([(f"id{i}", dt.datetime(2017, 1, 3), a, f) for i, (a, f, _) in enumerate(rows)],
                                "id string, timestamp timestamp_ntz, actual double, forecast double")
    assert monitor.monthly_mae(log).first().mae == pytest.approx(3.666667, abs=1e-6)


@pytest.mark.parametrize("actuals,forecasts,passed", [
    ([100.0], [15100.0], True), ([100.0], [15101.0], False), ([], [], False)])
def test_gate(spark, actuals, forecasts, passed):
    df = spark.createDataFrame(list(zip(actuals, forecasts)), "actual double, forecast double")
    r = evaluate.quality_gate(df, 15000.0).first()
    assert r.passed is passed


@pytest.mark.parametrize("totals,head", [([50, 30, 15, 5], 2), ([50, 35, 15], 1)])
def test_pareto_head(spark, totals, head):
    df = spark.createDataFrame([(f"P{i}", t) for i, t in enumerate(totals)], "product_code string, total bigint")
    got = profile.pareto(df).collect()
    assert sum(r.in_head for r in got) == head
    assert sorted(r.position for r in got) == list(range(1, len(totals) + 1))


def test_skewness_and_quartile(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 3, 10)], "total bigint")
    assert profile.skewness_summary(df).first().skew_raw == pytest.approx(1.763633, abs=1e-6)
    assert profile.describe(df, "total").first().p25 == pytest.approx(1.75)


def test_running_totals_match_a_sequential_sum(spark):
    values = [(f"P{i:03d}", (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(values, "product_code string, total bigint").repartition(7)
    got = {r.product_code: (r.position, r.running_total) for r in profile.cumulative_demand(df).collect()}
    ordered = sorted(values, key=lambda v: (v[1], v[0]))
    run = 0
    for pos, (code, t) in enumerate(ordered, start=1):
        run += t
        assert got[code] == (pos, run)


def test_ranks_in_a_large_group_and_among_equal_totals(spark):
    # Group a has 120,000 distinct totals, group b equal ones but for every hundredth.
    rows = spark.range(240_000).selectExpr(
        "if(id % 2 = 0, 'a', 'b') AS warehouse", "format_string('P%06d', id) AS product_code",
        "if(id % 2 = 0, (id * 7919) % 240007, if(id % 100 = 1, id, 5)) AS total")
    got = profile.pareto(rows, by="warehouse")
    w = Window.partitionBy("warehouse").orderBy(F.desc("total"), "product_code")
    expected = rows.select("warehouse", "product_code", F.row_number().over(w).alias("p"),
                           (F.sum("total").over(w) / F.sum("total").over(Window.partitionBy("warehouse"))).alias("s"))
    both = got.join(expected, ["warehouse", "product_code"])
    assert both.filter("position = p AND abs(running_share - s) < 1e-12").count() == 240_000


@pytest.mark.parametrize("values", [[1.0, 2.0, 3.0, 10.0], [5.0], [2.0, 2.0, 2.0, 7.0, 7.0], [float(i % 13) for i in range(500)]])
def test_exact_quantiles_match_interpolation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    got = profile.exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.75, 0.99, 1.0], ["a", "b", "c", "d", "e", "f"]).first()
    s = sorted(values)
    for name, q in zip("abcdef", [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]):
        h = (len(s) - 1) * q
        lo = int(h // 1)
        hi = min(lo + 1, len(s) - 1)
        assert got[name] == pytest.approx(s[lo] + (h - lo) * (s[hi] - s[lo]))


def test_grouped_exact_quantiles_with_a_hot_group(spark):
    # One group holds most rows, with many repeated values.
    rows = [("hot", float(i % 97)) for i in range(3000)] + [("cold", float(i)) for i in range(7)] + [("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(6)
    got = {r.g: r for r in profile.exact_quantiles(df, "x", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], by=("g",)).collect()}
    for g in ("hot", "cold", "one"):
        s = sorted(x for k, x in rows if k == g)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            h = (len(s) - 1) * q
            lo = int(h // 1)
            hi = min(lo + 1, len(s) - 1)
            assert got[g][name] == pytest.approx(s[lo] + (h - lo) * (s[hi] - s[lo])), (g, name)


@pytest.mark.parametrize("n", [1, 3, 20, 50])
def test_recent_predictions_across_months_with_copies(spark, n):
    # Made-up log rows: a heavily copied newest prediction and sparse older months.
    rows = [("a", dt.datetime(2017, 3, 5), 1.0, None)] * 40
    rows += [(f"b{i}", dt.datetime(2017, 1, 1 + i), float(i), 2.0) for i in range(5)]
    rows += [(f"c{i}", dt.datetime(2016, 11, 3), float(i), None) for i in range(4)]
    rows += [("d", dt.datetime(2016, 7, 1), 9.0, 9.0)] * 3
    log = spark.createDataFrame(rows, "id string, timestamp timestamp_ntz, forecast double, actual double")
    got = [tuple(r) for r in monitor.recent_predictions(log, n).collect()]
    distinct = sorted(set(rows), key=lambda r: (r[1], r[0]), reverse=True)[:n]
    assert got == [tuple(r) for r in distinct]


def test_dates_read_by_cast_are_those_of_the_pattern(spark):
    """Odd date texts made up for the test."""
    texts = ["2014/7/3", "2014/07/03", "2014/007/3", "2014/2/30", "2012/2/29", "2014/7/3 ", " 2014/7/3", "2014-7-3", "2014/7",
             "2014/7/", "2014/7/3\n", "2014/7/3T5", "12014/1/1", "2014/13/1", "0001/1/1", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    both = rows.select("t", parse_order_date("t").alias("ours"), F.try_to_date("t", "yyyy/M/d").alias("pattern")).collect()
    assert [r.t for r in both if r.ours != r.pattern] == [] and sum(r.ours is not None for r in both) == 5


def test_monthly_demand_parses_each_date_once(spark):
    orders = spark.createDataFrame([("P", "W", "C", "2014/7/3", "5"), ("P", "W", "C", None, "7"), ("P", "W", "C", "2014/7/9", "(4)")],
                                   "product_code string, warehouse string, product_category string, order_date string, order_demand string")
    monthly = prepare.monthly_demand(orders)
    assert [(str(r.period), r.demand) for r in monthly.collect()] == [("2014-07-01", 5)]
    assert monthly._jdf.queryExecution().optimizedPlan().toString().count("try_to_date") == 1
