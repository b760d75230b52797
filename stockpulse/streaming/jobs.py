"""Streaming jobs over folders of arriving files.

Each job keeps its progress (files seen, aggregation state) in a checkpoint
under the storage root, writes its result table from ``foreachBatch`` in a
way that a replayed micro-batch leaves unchanged, and, when run with
``trigger(availableNow=True)``, processes everything available and stops:
the same code serves scheduled incremental runs and always-on streams.

Late data: monthly aggregates keep one state row per key and month with no
watermark, so a row arriving however late revises its own month. The state
is bounded by keys x months, not by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, DemandConfig
from stockpulse.functions.columns import month_start
from stockpulse.operators import scoring
from stockpulse.plans import common, serving
from stockpulse.sources import ingest, prediction_log
from stockpulse.session import cut_lineage
from stockpulse.sources.tables import path_exists, published_path, read_table
from stockpulse.streaming import live_tables

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_backed_state(spark: SparkSession) -> None:
    """Keep large streaming state (dedup ids, monthly sums) on local disk via
    RocksDB instead of the JVM heap, unless the caller chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _file_stream(spark: SparkSession, data_dir: str, table: str, schema) -> DataFrame:
    """New files of a table, stored as single files or as folders of part files."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1000)
            .parquet(f"{data_dir.rstrip('/')}/{table}*.parquet"))


def _run(query) -> None:
    q = query.trigger(availableNow=True).start()
    q.awaitTermination()


def ingest_order_lines(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load order-line files into the typed ``orders`` table (bad lines to
    ``orders_quarantine``); files already loaded are skipped."""
    return ingest.ingest_order_files(
        spark, data_dir, f"{common.ORDER_LINES}*.parquet",
        published_path(spark, data_dir, "orders"),
        published_path(spark, data_dir, "orders_quarantine"),
        published_path(spark, data_dir, "_progress/ingest_order_lines"),
        cfg.order_date_format)


def stream_monthly_demand(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly demand kept current from arriving order lines.

    Clean lines are summed per key and month in a stateful aggregation
    (update mode: only changed sums are emitted). Each micro-batch merges its
    changed sums into the months they belong to (see ``live_tables``). Months whose sum is
    not positive are filtered on read, since later lines may still lift them."""
    _use_disk_backed_state(spark)
    table = published_path(spark, data_dir, "monthly_demand_live")
    quarantine = published_path(spark, data_dir, "monthly_demand_live_quarantine")
    ckpt = published_path(spark, data_dir, "_progress/stream_monthly_demand")
    keys = ["product_code", "warehouse", "product_category", "period"]

    lines = ingest.typed_order_lines(_file_stream(spark, data_dir, common.ORDER_LINES, ingest.RAW_ORDER_SCHEMA),
                                     cfg.order_date_format)
    clean = lines.filter(~F.col("_bad") & ~F.col("cancelled") & F.col("order_day").isNotNull())
    sums = clean.groupBy("product_code", "warehouse", "product_category",
                         month_start("order_day").alias("period")).agg(F.sum("quantity").alias("demand"))

    _run(sums.writeStream.outputMode("update").foreachBatch(lambda changed, i: live_tables.revise(changed, table, keys, "period", i))
         .option("checkpointLocation", ckpt))
    bad = lines.filter(F.col("_bad"))
    _run(bad.writeStream.foreachBatch(lambda b, i: ingest.write_batch(
        b.drop("_bad", "order_day", "quantity", "cancelled"), quarantine, i))
        .option("checkpointLocation", ckpt + "-quarantine"))
    live = live_tables.read_live(
        spark, table, "product_code string, warehouse string, product_category string, period date, demand bigint")
    return live.filter(F.col("demand") > 0)


def _log_monitor(spark: SparkSession, data_dir: str, name: str, measure: str) -> DataFrame:
    """A monthly monitor of the prediction log kept current as the log grows.

    Each micro-batch is de-duplicated on id with a batch aggregate (copies
    collapse inside each task before any shuffle, so a heavily re-appended id
    never lands whole in one task), then checked against the predictions that
    other batches counted in the same months: an id always carries the same
    timestamp. The batch's new predictions go to partitions of its own, each prediction
    once, and the months they revise to a live table with a row for each month. A replayed
    batch rewrites its own part and gives the same result."""
    table = published_path(spark, data_dir, name)
    seen_path = published_path(spark, data_dir, f"{name}_predictions")
    ckpt = published_path(spark, data_dir, f"_progress/{name}")
    month = prediction_log.PARTITION_COLUMN
    if measure == "mae":
        keep = F.col("forecast").isNotNull() & F.col("actual").isNotNull()
        value = F.abs(F.col("forecast") - F.col("actual"))
        out_name = "mae"
    else:
        keep = F.col("demand_lag1").isNotNull()
        value = F.col("demand_lag1")
        out_name = "mean_lag1"
    out_schema = f"date date, {out_name} double"
    seen_schema = f"id string, timestamp timestamp_ntz, v double, {ingest.BATCH_COLUMN} int, {month} string"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(batch.filter(keep).select("id", "timestamp", value.alias("v"))
                           .dropDuplicates(["id"])
                           .withColumn(month, live_tables.month_of("timestamp")))
        # The months touched by this batch: at most one entry per calendar month.
        touched = [r[0] for r in rows.select(month).distinct().collect()]
        if not touched:
            return
        if path_exists(spark, seen_path):
            others = (spark.read.schema(seen_schema).parquet(seen_path)
                      .filter(F.col(month).isin(touched) & (F.col(ingest.BATCH_COLUMN) != batch_id)))
            rows = rows.join(others.select("id"), "id", "left_anti")
        (rows.withColumn(ingest.BATCH_COLUMN, F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(ingest.BATCH_COLUMN, month).parquet(seen_path))
        counted = (spark.read.schema(seen_schema).parquet(seen_path)
                   .filter(F.col(month).isin(touched) & (F.col(ingest.BATCH_COLUMN) <= batch_id)))
        means = counted.groupBy(month_start("timestamp").alias("date")).agg(F.avg("v").alias(out_name))
        live_tables.revise(means, table, ["date"], "date", batch_id)

    log = _file_stream(spark, data_dir, common.PREDICTION_LOG, prediction_log.LOG_SCHEMA)
    _run(log.writeStream.foreachBatch(process).option("checkpointLocation", ckpt))
    return live_tables.read_live(spark, table, out_schema)


def stream_monthly_mae(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly forecast error, kept current while the prediction log grows."""
    return _log_monitor(spark, data_dir, "monitor_monthly_mae_live", "mae")


def stream_input_drift(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly mean lag-1 demand, kept current while the prediction log grows."""
    return _log_monitor(spark, data_dir, "monitor_input_drift_live", "drift")


def score_request_stream(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT_CONFIG) -> DataFrame:
    """Answer requests as they arrive, log each answer once, set unroutable
    requests aside, and resume after a failure without loss or repeats.

    The routing table is published once and joined to each micro-batch
    (stream-static join). Within a batch, copies of a request_id collapse to
    the earliest; across batches, an id already logged or set aside is
    answered once. Copies of a request are made within ``retry_days`` of each other, so a
    batch looks for them only in the months around its own requests. Arrival times are kept
    for every batch, so the result shows the earliest time of a request even where that copy
    arrived last."""
    routes = serving.current_routes(spark, data_dir, cfg)
    log_path = serving.prediction_log_path(spark, data_dir, "prediction_log_stream")
    rejected_path = published_path(spark, data_dir, "unroutable_requests_stream")
    arrivals_path = published_path(spark, data_dir, "request_arrivals_stream")
    ckpt = published_path(spark, data_dir, "_progress/score_request_stream")
    month = prediction_log.PARTITION_COLUMN
    prediction_log.init_log(spark, log_path)
    requests_schema = read_table(spark, data_dir, common.FORECAST_REQUESTS).schema
    stream = _file_stream(spark, data_dir, common.FORECAST_REQUESTS, requests_schema)

    def answer(batch: DataFrame, batch_id: int) -> None:
        reqs = cut_lineage(scoring.distinct_requests(batch))
        ingest.write_batch(reqs.select("request_id", "requested_at"), arrivals_path, batch_id)
        # The log keeps a request without a time under the time of its answer.
        time = F.coalesce("requested_at", F.localtimestamp())
        around = F.array(*[F.date_format(time + F.make_dt_interval(F.lit(d)), "yyyy-MM") for d in (-cfg.retry_days, 0, cfg.retry_days)])
        # One entry per calendar month.
        months = [r[0] for r in reqs.select(F.explode(around)).distinct().collect()]
        if path_exists(spark, rejected_path):
            # Earlier batches only: a replay of this batch must rewrite its own rows.
            seen = (spark.read.schema(f"request_id string, {ingest.BATCH_COLUMN} int, {month} string").parquet(rejected_path)
                    .filter(F.col(month).isin(months) & (F.col(ingest.BATCH_COLUMN) != batch_id)).select("request_id"))
            reqs = reqs.join(seen, "request_id", "left_anti")
        logged = prediction_log.read_log(spark, log_path).filter(F.col(month).isin(months)).select(F.col("id").alias("request_id"))
        reqs = cut_lineage(reqs.join(logged, "request_id", "left_anti"))
        answers = scoring.answer_requests(reqs, routes, cfg)
        prediction_log.append_predictions(spark, scoring.answers_as_log_records(answers), log_path)
        ingest.write_batch(scoring.unroutable(reqs, routes, cfg).withColumn(month, F.date_format(time, "yyyy-MM")), rejected_path, batch_id, month)

    _run(stream.writeStream.foreachBatch(answer).option("checkpointLocation", ckpt))
    arrivals = spark.read.schema("request_id string, requested_at timestamp_ntz").parquet(arrivals_path)
    earliest = arrivals.groupBy("request_id").agg(F.min("requested_at").alias("requested_at"))
    logged = prediction_log.read_log(spark, log_path).withColumnRenamed("id", "request_id")
    return logged.join(earliest, "request_id").select(
        "request_id", "requested_at", "product_code", "warehouse", *scoring.ROUTE_COLUMNS)
