"""Readers and writers: CSV order lines, artifacts, strict parsing, and the
grouped histogram against a brute-force count."""

import csv
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comparison import rows_match
from stockpulse.operators import prepare, profile
from stockpulse.sources import artifacts
from stockpulse.plans import common, demand
from stockpulse.sources.tables import published_path


def _rows(df):
    return [tuple(r) for r in df.collect()]


# Made-up order lines with text that CSV has to quote.
ODD_LINES = [('Product_1 ', 'Whse "A", north', "line\none", None, " 12"), ("", "NA", "null", "2015/1/1", "(3)"),
             ("Prødukt\r\n", "a,b", '"', "2015/1/2", "5"), ("", "NA", "null", "2015/1/1", "(3)")]
TITLES = ["Product_Code", "Warehouse", "Product_Category", "Date", "Order_Demand"]


def _write_csv(path, order, rows):
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow([TITLES[i] for i in order])
        writer.writerows([r[i] for i in order] for r in rows)


def test_malformed_lines_are_set_aside(spark):
    # Made-up lines: two of them hold no whole number, one no day of the calendar.
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [("P", "W", "C", "2015/1/1", q) for q in ("7", "12a", "(3)", "(40", "", "", " 5 ")] + [("P", "W", "C", "2015/2/30", "1"), ("P", "W", "C", None, "9")]
    spark.createDataFrame(lines, ", ".join(f"{c} string" for c in prepare.ORDER_COLUMNS)).write.parquet(f"{out}/order_lines.parquet")
    assert [r.demand for r in demand.build_monthly_demand(spark, out).collect()] == [12]
    aside = spark.read.parquet(published_path(spark, out, "malformed_order_lines"))
    assert sorted(r.order_demand for r in aside.collect()) == ["", "", "1", "12a"]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_artifact_round_trip(spark, small_dir, fmt):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    policy = demand.lumpy_policy(spark, small_dir)
    artifacts.write_artifact(policy, os.path.join(out, "p"), "lumpy_policy", fmt)
    back = artifacts.read_artifact(spark, os.path.join(out, "p"), "lumpy_policy", fmt)
    rows_match(_rows(back), _rows(policy), rel=1e-12)
    feats = common.features(spark, small_dir)
    artifacts.write_artifact(feats, os.path.join(out, "f"), "features", fmt)
    back = artifacts.read_artifact(spark, os.path.join(out, "f"), "features", fmt)
    rows_match(_rows(back), _rows(feats.select(*back.columns)), rel=1e-12)


def test_strict_parsing_fails_on_malformed_text(spark):
    # Made-up lines: one malformed quantity.
    o = spark.createDataFrame([("P", "W", "C", "2015/1/1", "12a"), ("P", "W", "C", "2015/1/1", "(3)")],
                              "product_code string, warehouse string, product_category string, "
                              "order_date string, order_demand string")
    with pytest.raises(Exception, match="malformed quantity"):
        prepare.parse_quantity(o).collect()
    lenient = prepare.parse_quantity(o, strict=False).collect()
    assert [r.quantity for r in lenient] == [None, None]


@pytest.mark.parametrize("log", [False, True])
def test_grouped_histogram_matches_brute_force(spark, small_dir, log):
    lines = prepare.profiled_lines(spark.read.parquet(f"{small_dir}/order_lines.parquet"))
    got = {(r.warehouse, r.bin): r["count"] for r in
           profile.equal_width_histogram(lines, "quantity", 80, by="warehouse", log=log).collect()}
    values = {}
    for r in lines.select("warehouse", "quantity").collect():
        if r.quantity is not None:
            values.setdefault(r.warehouse, []).append(math.log1p(r.quantity) if log else float(r.quantity))
    expected = {}
    for w, xs in values.items():
        lo, hi = min(xs), max(xs)
        width = (hi - lo) / 80.0
        for x in xs:
            b = 1 if hi == lo else min(math.floor((x - lo) / width) + 1, 80)
            expected[(w, b)] = expected.get((w, b), 0) + 1
    assert got == expected


def test_overall_trend_and_seasonality(spark, small_dir):
    lines = prepare.profiled_lines(spark.read.parquet(f"{small_dir}/order_lines.parquet"))
    overall = profile.monthly_trend(lines, by=None)
    per = profile.monthly_trend(lines, by="warehouse").filter(F.col("warehouse") == "all").drop("warehouse")
    rows_match(_rows(overall), _rows(per))
    season = profile.seasonality(lines, by=None)
    assert season.count() == 12
    excl = profile.seasonality(lines, by="product_category", exclude=("Category_019",))
    assert excl.filter(F.col("product_category") == "Category_019").count() == 0
