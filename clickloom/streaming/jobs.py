"""Structured Streaming jobs over arriving click-domain files.

Every job reads new Parquet files as a stream, keeps its progress and state in a
checkpoint under a work folder, and writes to a sink that tolerates replays:

* aggregations run in ``update`` mode and ``foreachBatch`` writes each
  micro-batch's changed rows to ``updates/batch=<id>`` (overwritten on replay);
  the table's current value is the newest update per key;
* joins and de-duplication append to the Parquet file sink, whose commit log
  makes a replayed micro-batch write nothing twice.

Event time is the dataset offset turned into a UTC timestamp; watermarks are
set above the lateness the sources allow, so late rows still count while state
for old hours is eventually dropped.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.columns import HOUR_MS, offset_to_timestamp, utc_hour_of_offset
from clickloom.operators import ftrl
from clickloom.operators.impressions import impression_indices
from clickloom.session import scratch_path
from clickloom.sources.tables import SCHEMAS, read_table, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_source(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (or one file) in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # A one-character class turns the file name into a glob, which the file source accepts.
    return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")


def _source(spark, root, name, max_files):
    return stream_source(spark, table_path(root, name), SCHEMAS[name], max_files)


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, so that it is not bounded by the executors' heap."""
    settings = {"spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
                # Counting the rows would look up each key before it is written.
                "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _upsert_sink(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")
    return write


def _latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Current table from the update log: the newest update of every key."""
    updates = spark.read.parquet(f"{out}/updates")
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return (updates.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .drop("_rn", "batch"))


def stream_hourly_display_counts(spark: SparkSession, root: str, work: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Displays per UTC hour, updated as display files arrive; late rows still count.

    The state is one count per hour, so it stays small however long the stream
    runs, and no row is ever too late to count: there is no watermark to drop it.
    """
    work = work or scratch_path(spark, "stream_hourly_display_counts")
    src = _source(spark, root, "display_events", max_files_per_trigger)
    counts = (src.groupBy(utc_hour_of_offset("timestamp").alias("hour"))
              .agg(F.count("display_id").cast("bigint").alias("displays")))
    q = (counts.writeStream.outputMode("update").foreachBatch(_upsert_sink(work))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return _latest(spark, work, ["hour"]).select("hour", "displays")


def stream_ad_click_stats(spark: SparkSession, root: str, work: str | None = None,
                          max_files_per_trigger: int | None = None, reg: float = 10.0) -> DataFrame:
    """Per-ad clicks, shows and smoothed CTR maintained as training clicks stream in.

    State is one row per ad (bounded by the ad catalogue), so no watermark is needed.
    """
    work = work or scratch_path(spark, "stream_ad_click_stats")
    src = _source(spark, root, "clicks_train", max_files_per_trigger)
    stats = (src.groupBy("ad_id")
             .agg(F.count_if(F.col("clicked") == 1).cast("bigint").alias("clicks"),
                  F.count(F.lit(1)).cast("bigint").alias("shows")))
    q = (stats.writeStream.outputMode("update").foreachBatch(_upsert_sink(work))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return (_latest(spark, work, ["ad_id"])
            .select("ad_id", "clicks", "shows",
                    (F.col("clicks") / (F.col("shows") + F.lit(float(reg)))).alias("ctr")))


def stream_hour_visit_pairs(spark: SparkSession, root: str, work: str | None = None,
                            max_files_per_trigger: int | None = None,
                            display_lateness: str = "361 hours",
                            view_lateness: str = "361 hours") -> DataFrame:
    """Stream-stream interval join: views of a display's page by its user within the next hour.

    Rows of either table may be 15 days late; the watermarks allow an hour more, as a
    row right on a watermark already counts as late. Both sides carry one, and the time-range condition on the event-time
    columns lets Spark drop join state older than the hour plus the lateness.
    The exact strict bounds are applied on the millisecond offsets.

    A display is stored for its own hour and the next, and a view for its own. So a row is compared with
    views of neighbouring hours alone, however often a user comes back to a page.
    """
    work = work or scratch_path(spark, "stream_hour_visit_pairs")
    hour = lambda time: F.floor(F.col(time) / HOUR_MS)
    d = (_source(spark, root, "display_events", max_files_per_trigger)
         .select("display_id", F.col("uuid").alias("d_uuid"),
                 F.col("document_id").alias("d_doc"), F.col("timestamp").alias("shown"))
         .withColumn("d_ts", offset_to_timestamp("shown")).withWatermark("d_ts", display_lateness)
         .withColumn("d_hour", F.explode(F.array(hour("shown"), hour("shown") + 1))))
    v = (_source(spark, root, "page_views", max_files_per_trigger)
         .select(F.col("uuid").alias("v_uuid"), F.col("document_id").alias("v_doc"),
                 F.col("timestamp").alias("view_ts"))
         .withColumn("v_ts", offset_to_timestamp("view_ts")).withWatermark("v_ts", view_lateness)
         .withColumn("v_hour", hour("view_ts")))
    cond = ((F.col("d_uuid") == F.col("v_uuid")) & (F.col("d_doc") == F.col("v_doc")) & (F.col("d_hour") == F.col("v_hour"))
            & (F.col("v_ts") >= F.col("d_ts"))
            & (F.col("v_ts") <= F.col("d_ts") + F.expr("INTERVAL 1 HOUR"))
            & (F.col("view_ts") > F.col("shown")) & (F.col("view_ts") < F.col("shown") + HOUR_MS))
    pairs = d.join(v, cond, "inner").select("display_id", "view_ts")
    with _state_on_disk(spark):
        q = (pairs.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
             .start(f"{work}/pairs"))
    _run(q)
    return spark.read.parquet(f"{work}/pairs").select("display_id", "view_ts")


def stream_page_view_dedupe(spark: SparkSession, root: str, work: str | None = None,
                            max_files_per_trigger: int | None = None,
                            lateness: str = "4 days") -> DataFrame:
    """Append each distinct page view once, however late or repeated it arrives.

    The event time is part of the de-duplication key, so the watermark bounds
    the state; it is set above the three days of lateness the source allows.
    """
    work = work or scratch_path(spark, "stream_page_view_dedupe")
    cols = [f.name for f in SCHEMAS["page_views"].fields]
    src = (_source(spark, root, "page_views", max_files_per_trigger)
           .withColumn("_ts", offset_to_timestamp("timestamp")).withWatermark("_ts", lateness))
    distinct = src.dropDuplicates([*cols, "_ts"]).select(*cols)
    q = (distinct.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
         .start(f"{work}/views"))
    _run(q)
    return spark.read.parquet(f"{work}/views").select(*cols)


def online_ftrl_microbatches(spark: SparkSession, root: str, work: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Update the FTRL state from streamed training clicks, one fixed-weight step per micro-batch.

    Each micro-batch gets its features from the dimension tables when it is processed, so
    clicks that land while the job runs are learnt from like all others. The state after batch ``b`` is written to
    ``state/batch=b``; a replayed batch finds its state already written and skips.
    Returns the latest state with weights.
    """
    work = work or scratch_path(spark, "online_ftrl_microbatches")
    params = ftrl.FtrlParams()
    sides = [read_table(spark, root, name) for name in ("promoted_content", "display_events", "documents_meta",
                                                        "documents_topics", "documents_categories")]
    views = read_table(spark, root, "page_views", ["uuid", "document_id"])

    def step(batch: DataFrame, batch_id: int) -> None:
        path = f"{work}/state/batch={batch_id}"
        if _exists(spark, f"{path}/_SUCCESS"):
            return
        prev = _latest_state(spark, work, before=batch_id)
        bags = impression_indices(ftrl.label_counts(batch), *sides, views, carry=("_M", "_C"))
        new = ftrl.counted_batch_update(prev, bags, params)
        new.write.mode("overwrite").parquet(path)

    src = _source(spark, root, "clicks_train", max_files_per_trigger)
    q = (src.writeStream.foreachBatch(step).option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    state = _latest_state(spark, work)
    return state.withColumn("w", ftrl.weight_col(F.col("z"), F.col("n"), params))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _latest_state(spark: SparkSession, work: str, before: int | None = None) -> DataFrame:
    """Newest complete state version (optionally older than ``before``), or the zero state."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{work}/state")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    if fs.exists(base):
        for st in fs.listStatus(base):
            name = st.getPath().getName()
            if not name.startswith("batch="):
                continue
            b = int(name.split("=", 1)[1])
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(f"{work}/state/{name}/_SUCCESS"))
            if done and (before is None or b < before) and (best is None or b > best):
                best = b
    if best is None:
        return ftrl.empty_state(spark)
    return spark.read.parquet(f"{work}/state/batch={best}")
