"""Streaming jobs: after all input has arrived they equal the batch results,
and a second run (a restart with nothing new) changes nothing."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from comparison import rows_match
from stockpulse.plans import common, demand, monitoring, serving
from stockpulse.streaming import jobs, live_tables


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_stream_monthly_demand_equals_batch(spark, odd_dir):
    live = jobs.stream_monthly_demand(spark, odd_dir)
    batch = demand.build_monthly_demand(spark, odd_dir)
    rows_match(_rows(live), _rows(batch))
    again = jobs.stream_monthly_demand(spark, odd_dir)
    rows_match(_rows(again), _rows(batch))


@pytest.mark.parametrize("live,batch", [
    (jobs.stream_monthly_mae, monitoring.monitor_monthly_mae),
    (jobs.stream_input_drift, monitoring.monitor_input_drift),
])
def test_stream_monitors_equal_batch(spark, odd_dir, live, batch):
    rows_match(_rows(live(spark, odd_dir)), _rows(batch(spark, odd_dir)))
    rows_match(_rows(live(spark, odd_dir)), _rows(batch(spark, odd_dir)))


def test_request_stream_equals_batch_scoring(spark, small_dir):
    live = jobs.score_request_stream(spark, small_dir)
    batch = serving.score_requests(spark, small_dir)
    rows_match(_rows(live), _rows(batch.select(*live.columns)))
    rows_match(_rows(jobs.score_request_stream(spark, small_dir)), _rows(batch.select(*live.columns)))


def test_late_files_revise_their_month(spark, small_dir):
    """Lines arriving in a later file update the month they belong to."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    early = lines.filter(F.col("order_date") < "2014")
    late = lines.exceptAll(early)
    _write_file(early, src, "stage1", "order_lines-1.parquet")
    first = jobs.stream_monthly_demand(spark, src).count()
    _write_file(late, src, "stage2", "order_lines-2.parquet")
    live = jobs.stream_monthly_demand(spark, src)
    rows_match(_rows(live), _rows(common.monthly(spark, small_dir)))
    assert 0 < first < live.count()


def _write_file(df, src, stage, name):
    df.coalesce(1).write.parquet(os.path.join(src, stage))
    shutil.copy(_parts(os.path.join(src, stage))[0], os.path.join(src, name))


def _parts(folder):
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_monitor_counts_copies_across_files_once(spark, odd_dir):
    """A second log file repeating ids of the first (and reaching back to old
    months) leaves the monitor equal to the batch monitor of the whole log."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.parquet(f"{odd_dir}/prediction_log.parquet")
    first = log.filter(F.col("timestamp") < "2016-10-01")
    second = log.exceptAll(first).unionAll(first.limit(200))
    _write_file(first, src, "stage1", "prediction_log-1.parquet")
    jobs.stream_monthly_mae(spark, src)
    _write_file(second, src, "stage2", "prediction_log-2.parquet")
    live = jobs.stream_monthly_mae(spark, src)
    whole = spark.read.parquet(os.path.join(src, "prediction_log-*.parquet"))
    from stockpulse.operators import monitor
    rows_match(_rows(live), _rows(monitor.monthly_mae(whole)))
    rows_match(_rows(live), _rows(monitoring.monitor_monthly_mae(spark, odd_dir)))


def test_monitors_read_folder_tables(spark, small_dir):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{small_dir}/prediction_log.parquet").repartition(3).write.parquet(f"{src}/prediction_log.parquet")
    rows_match(_rows(jobs.stream_monthly_mae(spark, src)), _rows(monitoring.monitor_monthly_mae(spark, small_dir)))


def _run_with_stops(monkeypatch, run):
    """Stop the job before its first write, restart it, stop it before the second, and so on."""
    write, stops = DataFrameWriter.parquet, 0
    while True:
        left = [stops]

        def stop_in_time(self, *args, **kwargs):
            if left[0] == 0:
                raise RuntimeError("stopped")
            left[0] -= 1
            return write(self, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", stop_in_time)
        try:
            return _rows(run()), stops
        except Exception as stopped:
            assert "stopped" in str(stopped)
            stops += 1
        finally:
            monkeypatch.setattr(DataFrameWriter, "parquet", write)


def test_live_tables_grow_with_their_keys_only(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/live"
    schema, want = "k string, day date, v int", {}
    for batch in range(7):
        changed = [("a", dt.date(2015, 1, 1), batch), (f"b{batch % 2}", dt.date(2015, 2, 1), batch), (None, None, batch)]
        want |= {r[:2]: r[2] for r in changed}
        live_tables.revise(spark.createDataFrame(changed, schema), path, ["k", "day"], "day", batch)
        assert {r[:2]: r[2] for r in live_tables.read_live(spark, path, schema).collect()} == want
    assert spark.read.parquet(path).count() <= 2 * len(want)
