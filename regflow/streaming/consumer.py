"""The registration consumer on Structured Streaming.

One streaming query reads the topic.  Each micro-batch is read, parsed and freed
of redelivered messages once and counted once, per partition, channel and
6-second pane; these few rows then feed every output:

* **running totals** per ``(topic, partition, channel)``,
* **sliding windows** of 60 seconds every 6 seconds: the batch writes the
  current count of every window it changed,
* **offsets**: last, the next offset of every partition read in the batch goes
  to the group's offset store, which many consumers can share.

Messages are (topic, partition, offset); a message delivered twice counts
once, however late the copy arrives (see :mod:`regflow.streaming.redelivery`).
A source that delivers each offset once, as one Kafka query does, needs
no state for that (``unique_source=True``).
Invalid messages count nowhere but still advance offsets; the batch can set
them aside as well.

Another query on the same source estimates distinct registrants per window
(:func:`run_distinct_estimates`), or prints each batch (:func:`start_console`).

All outputs are idempotent: a retried micro-batch rewrites its own rows, and
a restart continues from the query's checkpoint.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regflow.functions.records import decode_utf8, with_registration
from regflow.functions.timebins import bin_start
from regflow.operators.counts import DEFAULT_SLIDE_SECONDS, DEFAULT_WINDOW_SECONDS, windows_of_panes
from regflow.sources.offset_store import OffsetStore
from regflow.sources.storage import BatchTable, CountTable
from regflow.sources.topics import MESSAGE_KEY
from regflow.streaming.redelivery import drop_redeliveries

TRIGGER = "3 seconds"
WINDOWS_TRIGGER = "6 seconds"
# How late a message may be for the console preview.
PREVIEW_LATENESS = "10 minutes"


def default_state_partitions(spark: SparkSession) -> int | None:
    """The session's task slots: one state partition per core by default."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return None


@contextmanager
def queries_started(spark: SparkSession, available_now: bool, state_partitions: int | None = None):
    """Start queries inside this block with the stream's own settings.

    * State partitions: a stream's state is split into
      ``spark.sql.shuffle.partitions`` parts when it first starts, and its
      checkpoint keeps that number.  Adaptive execution does not resize
      streaming stages, so a batch-sized default (often 200) would give every
      micro-batch hundreds of tiny state tasks.  ``state_partitions`` (the
      session's cores by default) is used instead.
    * A run that processes what is available and stops needs no batches
      that only advance the watermark.

    Each query keeps the session settings it was started with, so they are
    restored as soon as the block ends.
    """
    wanted = {}
    parts = state_partitions or default_state_partitions(spark)
    if parts:
        wanted["spark.sql.shuffle.partitions"] = str(int(parts))
    if available_now:
        wanted["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    previous = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def labelled(messages: DataFrame, columns=("channel",)) -> DataFrame:
    """Message coordinates, timestamp and parse columns (null when the record is invalid)."""
    return with_registration(messages, decode_utf8("value"), list(columns), keep=[*MESSAGE_KEY, "timestamp"])


def without_redeliveries(stream: DataFrame, event_watermark: str | None = None,
                         unique_source: bool = False) -> DataFrame:
    """Drop repeated ``(topic, partition, offset)``.

    By default a bitmap of the offsets seen finds a copy however late it
    arrives, and no record is ever late.  With ``unique_source`` the source
    itself never repeats an offset and nothing is kept.  With
    ``event_watermark`` the stream is watermarked on its ``timestamp``:
    repeats of a message share its timestamp, so they are still found, and
    records later than the watermark are dropped.
    """
    if event_watermark:
        return stream.withWatermark("timestamp", event_watermark).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    return stream if unique_source else drop_redeliveries(stream)


def window_counts(stream: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                  slide_seconds: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """Streaming count per sliding window and channel of valid records, for a stream watermarked on ``timestamp``."""
    valid = stream.where(F.col("channel").isNotNull())
    w = F.window("timestamp", f"{int(window_seconds)} seconds", f"{int(slide_seconds)} seconds")
    counted = valid.groupBy(w.alias("w"), "channel").agg(F.count(F.lit(1)).alias("registrations"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "channel", "registrations")


def window_distinct_estimates(stream: DataFrame, window_seconds: int = 60, slide_seconds: int = 6,
                              lg_config_k: int = 14) -> DataFrame:
    """Streaming estimate of distinct non-empty registrants per sliding window and channel.

    ``stream`` is labelled with ``channel`` and ``field_0`` and watermarked on
    ``timestamp`` (see :func:`without_redeliveries`), so only windows the
    watermark has not passed keep state.  The state is a HyperLogLog sketch
    that stays a sparse list (a few bytes per distinct id) until a window
    holds many ids, and never exceeds about 16 KB at ``lg_config_k=14``
    (about 1% relative error).
    """
    valid = stream.where(F.col("channel").isNotNull())
    w = F.window("timestamp", f"{int(window_seconds)} seconds", f"{int(slide_seconds)} seconds")
    ident = F.col("field_0")
    est = valid.groupBy(w.alias("w"), "channel").agg(
        F.hll_sketch_agg(F.when(ident != "", ident), lg_config_k).alias("sketch"))
    return est.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "channel", F.hll_sketch_estimate("sketch").cast("double").alias("registrants_estimate"))


def run_distinct_estimates(messages: DataFrame, outputs: "ConsumerOutputs", lateness: str = "10 minutes",
                           available_now: bool = False, trigger: str = WINDOWS_TRIGGER,
                           state_partitions: int | None = None) -> None:
    """Run the live distinct-registrant estimate; each batch writes the windows it changed."""
    spark = messages.sparkSession
    stream = without_redeliveries(labelled(messages, ("channel", "field_0")), event_watermark=lateness)
    est = window_distinct_estimates(stream)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        outputs.estimates.write(batch, batch_id)

    with queries_started(spark, available_now, state_partitions):
        q = (est.writeStream.outputMode("update").foreachBatch(per_batch)
             .option("checkpointLocation", outputs.checkpoint("estimates"))
             .trigger(**({"availableNow": True} if available_now else {"processingTime": trigger})).start())
    if available_now:
        q.awaitTermination()


@dataclass
class ConsumerOutputs:
    """Where one consumer keeps its checkpoint and results."""

    work_dir: str

    @property
    def totals(self) -> CountTable:
        """Valid records so far per topic partition and channel."""
        return CountTable(f"{self.work_dir}/totals", "topic string, partition int, channel string")

    @property
    def panes(self) -> CountTable:
        """Valid records per 6-second pane and channel, from which any window's count is summed."""
        return CountTable(f"{self.work_dir}/panes", "pane timestamp, channel string")

    @property
    def windows(self) -> BatchTable:
        """What each micro-batch reported: the current count of every window it changed."""
        return BatchTable(f"{self.work_dir}/windows")

    @property
    def offsets(self) -> OffsetStore:
        return OffsetStore(f"{self.work_dir}/offset_store")

    @property
    def estimates(self) -> BatchTable:
        return BatchTable(f"{self.work_dir}/estimates")

    @property
    def quarantine(self) -> BatchTable:
        return BatchTable(f"{self.work_dir}/quarantine")

    @property
    def preview(self) -> BatchTable:
        return BatchTable(f"{self.work_dir}/preview")

    def checkpoint(self, name: str) -> str:
        return f"{self.work_dir}/checkpoints/{name}"

    def final_estimates(self, spark: SparkSession) -> DataFrame:
        out = self.estimates.latest_per_key(
            spark, ["window_start", "channel"], ["window_end", "registrants_estimate"],
            "window_start timestamp, window_end timestamp, channel string, registrants_estimate double")
        return out.select("window_start", "window_end", "channel", "registrants_estimate")

    def final_totals(self, spark: SparkSession) -> DataFrame:
        return self.partition_totals(spark).groupBy("channel").agg(F.sum("total").alias("total"))

    def partition_totals(self, spark: SparkSession) -> DataFrame:
        """Valid records so far per topic partition and channel."""
        return self.totals.read(spark).withColumnRenamed("n", "total")

    def final_windows(self, spark: SparkSession) -> DataFrame:
        return _windows(self.panes.read(spark))


def _windows(panes: DataFrame) -> DataFrame:
    return windows_of_panes(panes, ["channel"], [F.sum("n").alias("registrations")])


def changed_windows(earlier: DataFrame, added: DataFrame) -> DataFrame:
    """Current count of every window that newly ``added`` panes fall into; ``earlier`` holds the panes before them."""
    both = earlier.withColumn("new", F.lit(False)).unionByName(added.withColumn("new", F.lit(True)))
    windows = windows_of_panes(both, ["channel"], [F.sum("n").alias("registrations"), F.max("new").alias("new")])
    return windows.where("new").drop("new")


def print_preview(batch: DataFrame, batch_id: int, rows: int, outputs: ConsumerOutputs) -> None:
    """Print at most ``rows`` rows of a micro-batch and keep what was printed.

    Like the console sink, only ``rows`` rows ever reach the driver.  Batches
    without rows print an empty table and keep nothing, so the kept preview is
    that of the last batch with results.
    """
    shown = batch.limit(rows).collect()
    print(f"-------------------------------------------\nBatch: {batch_id}\n"
          "-------------------------------------------")
    for r in shown:
        print("\t".join("" if v is None else str(v) for v in r))
    if shown:
        spark = batch.sparkSession
        outputs.preview.write(spark.createDataFrame(shown, batch.schema), batch_id)


def start_console(stream: DataFrame, checkpoint: str, rows: int = 10,
                  trigger: str = WINDOWS_TRIGGER) -> StreamingQuery:
    """Print the sliding window counts of each micro-batch on the console.

    Spark's console sink prints at most ``rows`` rows per batch (only those
    reach the driver), in no particular order; it is for a person watching a
    live stream, so records later than :data:`PREVIEW_LATENESS` are left out.
    :func:`print_preview` prints a consumer's own counts and also keeps the rows.
    """
    counts = window_counts(without_redeliveries(labelled(stream), event_watermark=PREVIEW_LATENESS))
    return (counts.writeStream.format("console").outputMode("update")
            .option("numRows", int(rows)).option("truncate", "false")
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger).start())


def resume_from(messages: DataFrame, starts: DataFrame, broadcast: bool = False) -> DataFrame:
    """Keep messages at or after their partition's start offset.

    ``starts`` has one row per ``(topic, partition)`` with ``start_offset``;
    partitions without a row are read from their first message.  The join
    with the static table runs in every micro-batch.  Pass ``broadcast=True``
    only when the caller has checked that ``starts`` is small (it has one row
    per partition); otherwise it is a shuffle join.
    """
    s = starts.select("topic", "partition", "start_offset")
    joined = messages.join(F.broadcast(s) if broadcast else s, ["topic", "partition"], "left")
    return joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))).drop(
        "start_offset")


@dataclass
class BatchWriter:
    """Writes everything one consumer derives from a micro-batch; called by the streaming query for each one."""

    outputs: ConsumerOutputs
    groupid: str | None
    store: OffsetStore
    totals: bool
    windows: bool
    preview_rows: int
    quarantine: bool

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist() if self.quarantine else batch
        # All other outputs follow from these few rows, so the batch is read once.
        counted = batch.groupBy("topic", "partition", "channel", bin_start("counted_at", DEFAULT_SLIDE_SECONDS).alias("pane")) \
            .agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("last_offset")).persist()
        try:
            if self.quarantine:
                self.set_aside(batch, batch_id)
            # One row per partition read, as few as a consumer's own list of them.
            read = counted.groupBy("topic", "partition").agg(
                (F.max("last_offset") + 1).alias("until_offset"), F.min("pane").alias("first"), F.max("pane").alias("last")).collect()
            valid = counted.where(F.col("channel").isNotNull())
            if self.totals:
                self.outputs.totals.add(valid.groupBy("topic", "partition", "channel").agg(F.sum("n").alias("n")), batch_id)
            if self.windows:
                span = (min(r.first for r in read), max(r.last for r in read)) if read else None
                self.write_windows(valid.groupBy("pane", "channel").agg(F.sum("n").alias("n")), span, batch_id)
            if self.groupid is not None and read:
                # The next offset of every partition read; the others keep what is stored for them.
                self.store.commit(batch.sparkSession, [(self.groupid, r.topic, r.partition, r.until_offset) for r in read])
        finally:
            counted.unpersist()
            batch.unpersist()

    def set_aside(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the batch's invalid messages with the reason and their raw value."""
        bad = batch.where(~F.col("valid"))
        reason = F.when(F.col("null_value"), "null_value").otherwise("field_count").alias("reason")
        self.outputs.quarantine.write(bad.select(*MESSAGE_KEY, reason, "field_count", "value"), batch_id)

    def write_windows(self, panes: DataFrame, span: tuple[datetime, datetime] | None, batch_id: int) -> None:
        """Add the batch's panes, which lie in ``span``, and report the windows they change."""
        spark = panes.sparkSession
        earlier = self.outputs.panes.read(spark, before=batch_id)
        if span:
            reach = F.expr(f"interval {DEFAULT_WINDOW_SECONDS} seconds")
            earlier = earlier.where(F.col("pane").between(F.lit(span[0]) - reach, F.lit(span[1]) + reach))
        self.outputs.panes.add(panes, batch_id)
        changed = changed_windows(earlier, panes)
        self.outputs.windows.write(changed, batch_id)
        if self.preview_rows:
            written = spark.read.schema(changed.schema).parquet(f"{self.outputs.windows.path}/batch_id={batch_id}")
            print_preview(written, batch_id, self.preview_rows, self.outputs)


def start_consumer(messages: DataFrame, outputs: ConsumerOutputs, groupid: str | None, trigger: dict,
                   store: OffsetStore | None = None, unique_source: bool = False, totals: bool = True, windows: bool = True,
                   event_watermark: str | None = None, preview_rows: int = 0, window_time: str = "event",
                   quarantine: bool = False) -> StreamingQuery:
    """Start the consumer's query; see :func:`run_consumer`."""
    if window_time not in ("event", "arrival"):
        raise ValueError("window_time is 'event' or 'arrival'")
    if window_time == "arrival" and event_watermark:
        raise ValueError("arrival-time windows have no late records, so they take no event watermark")
    parsed = ["channel", *(["valid", "null_value", "field_count"] if quarantine else [])]
    stream = with_registration(messages, decode_utf8("value"), parsed,
                               keep=[*MESSAGE_KEY, "timestamp", *(["value"] if quarantine else [])])
    if quarantine:
        stream = stream.withColumn("value", F.when(~F.col("valid"), F.col("value")))
    stream = without_redeliveries(stream, event_watermark, unique_source)
    # The arrival time is that of the micro-batch, the same when it is retried.
    stream = stream.withColumn("counted_at", F.col("timestamp") if window_time == "event" else F.current_timestamp())
    writer = BatchWriter(outputs, groupid, store or outputs.offsets, totals, windows, preview_rows, quarantine)
    return (stream.writeStream.outputMode("append").foreachBatch(writer)
            .option("checkpointLocation", outputs.checkpoint("consumer")).trigger(**trigger).start())


def run_consumer(messages: DataFrame, outputs: ConsumerOutputs, groupid: str | None,
                 initial_store: DataFrame | None = None, available_now: bool = False, trigger: str = TRIGGER,
                 state_partitions: int | None = None, **options) -> None:
    """Run the consumer on a streaming source of messages.

    ``groupid`` names the group whose offsets are committed, to its own store
    (started from ``initial_store``) or to a shared ``store``; without it none are.
    ``totals`` and ``windows`` can be switched off, ``quarantine=True`` keeps
    every invalid message, and ``preview_rows`` prints that many of each batch's windows.

    ``window_time="arrival"`` counts windows over the time messages are
    consumed, as a processing-time consumer does; the default ``"event"``
    counts over message timestamps.  ``event_watermark`` drops messages later than that.

    ``unique_source=True`` says that the source delivers each offset once, so
    no offsets are kept to find copies.  ``state_partitions`` fixes how many parts that state is split
    into when the query first starts (the session's cores by default).

    ``available_now`` processes what is available and returns (backfills,
    tests, scheduled runs); otherwise this call returns once the query is
    stopped, and raises if it failed.  Running again on the same ``outputs``
    resumes from the checkpoint.
    """
    if initial_store is not None:
        outputs.offsets.seed(initial_store)
    with queries_started(messages.sparkSession, available_now, state_partitions):
        query = start_consumer(messages, outputs, groupid,
                               {"availableNow": True} if available_now else {"processingTime": trigger}, **options)
    query.awaitTermination()
