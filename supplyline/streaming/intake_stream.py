"""Batch admission and rejection counts over form actions arriving as a stream.

``stream_intake`` keeps the state of each session in Spark's state store: a few
values, and the SKUs of the open batch as a map with an entry for each. A
micro-batch reads and writes only the entries that its own rows touch, so its
cost follows the new rows, not the size of the batch they join. Exact repeats
are dropped by the stream's own de-duplication first, and a row older than the
session's highest ``seq`` is reported as ``late`` and changes nothing. Both
queries checkpoint their progress and state, so a stop and restart neither
loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from supplyline.operators.validation import validation_input, with_verdict
from supplyline.session import ship_package
from supplyline.sources.tables import stream_reader

OUTPUT_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("action", T.StringType()), T.StructField("batch_no", T.LongType()),
    T.StructField("outcome", T.StringType()),
])
SESSION_STATE = "batch_no long, workbook boolean, vendor string, last_seq long"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Bytes of form files that one micro-batch takes at most, though never less than one file; this bounds what a task holds.
BYTES_PER_BATCH = 1 << 30


class Admission(StatefulProcessor):
    """Admits the products of one session; a locked ``vendor`` means that the open batch holds products."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.session = handle.getValueState("session", SESSION_STATE)
        self.skus = handle.getMapState("skus", "sku string", "seq long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch_no, workbook, vendor, last_seq = self.session.get() or (1, False, None, None)
        stored = vendor is not None  # whether the map holds SKUs of the open batch
        fresh: dict[str, int] = {}  # SKUs admitted to the open batch by these rows
        rows = pd.concat(list(rows)).sort_values("seq")
        batches, outcomes = [], []
        for seq, action, valid, row_vendor, sku in zip(*(rows[c].tolist() for c in ("seq", "action", "is_valid", "vendor", "sku"))):
            batches.append(batch_no)
            if last_seq is not None and seq < last_seq:
                outcomes.append("late")
                continue
            last_seq, closes, outcome = seq, False, "unknown_action"
            if action == "add":
                if not valid:
                    outcome = "invalid"
                elif vendor is not None and vendor != row_vendor:
                    outcome = "wrong_vendor"
                elif sku in fresh or stored and self.skus.containsKey((sku,)):
                    outcome = "duplicate_sku"
                else:
                    outcome, vendor, fresh[sku] = "admitted", row_vendor, seq
            elif action == "generate":
                closes = vendor is not None
                outcome, workbook = ("generated", True) if closes else ("empty_batch", workbook)
            elif action == "download":
                closes = workbook
                outcome, workbook = ("downloaded" if closes else "no_workbook"), False
            elif action == "reset":
                outcome, workbook, closes = "reset", False, True
            if closes:
                if stored:
                    self.skus.clear()
                batch_no, vendor, stored, fresh = batch_no + 1, None, False, {}
            outcomes.append(outcome)
        for sku, seq in fresh.items():
            self.skus.updateValue((sku,), (seq,))
        self.session.update((batch_no, workbook, vendor, last_seq))
        yield pd.DataFrame({"session_id": key[0], "seq": rows["seq"], "action": rows["action"], "batch_no": batches, "outcome": outcomes})

    def close(self) -> None:
        pass


def admission_stream(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    """The streaming admission: one output row per new distinct action.

    Sessions are kept for ever. The query needs the RocksDB state store.
    """
    ship_package(forms.sparkSession)
    checked = with_verdict(validation_input(forms, vendors, adds_only=False)).select(
        "session_id", "seq", "action", "is_valid", F.col("v_vendor").alias("vendor"), F.col("v_sku").alias("sku")
    ).dropDuplicates(["session_id", "seq"])
    return checked.groupBy("session_id").transformWithStateInPandas(
        Admission(), OUTPUT_SCHEMA, "Append", "None")


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Change a setting of the session for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def run_stream_intake(spark: SparkSession, forms_path: str, vendors: DataFrame, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every available form file into ``sink`` (parquet, append) and stop."""
    stream = admission_stream(stream_reader(spark, "product_forms", forms_path, max_files_per_trigger, BYTES_PER_BATCH), vendors)
    with setting(spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB):
        q = (stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
        q.awaitTermination()


def rejection_counts_stream(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    """Adds and rejected adds per vendor and UTC hour of ``ts``, as a streaming aggregate."""
    checked = with_verdict(validation_input(forms, vendors, adds_only=True)).select(
        "session_id", "seq", "ts", "v_vendor", "is_valid").dropDuplicates(["session_id", "seq"])
    return (checked.groupBy(F.col("v_vendor").alias("vendor"), F.window("ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("adds"), F.sum((~F.col("is_valid")).cast("long")).alias("rejected"))
            .select("vendor", F.col("w.start").alias("window_start"), "adds", "rejected"))


def run_stream_rejection_counts(spark: SparkSession, forms_path: str, vendors: DataFrame, sink: str,
                                checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep ``sink`` equal to the counts over every row seen so far (late rows included).

    The aggregate state lives in the checkpoint; each micro-batch rewrites the
    complete result, so a restart resumes the counts without double counting.
    """
    counts = rejection_counts_stream(stream_reader(spark, "product_forms", forms_path, max_files_per_trigger), vendors)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    q = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(publish).trigger(availableNow=True).start())
    q.awaitTermination()
