"""Token ids of a corpus in coded files, and the reader of those files.

Files are written in ascending ``doc_id`` order.  A file row is a frame of
whole documents (:mod:`supplyline.llm.id_coder`) with the ids and lengths of
its documents beside it, in a Parquet container: Spark's writer commits whole
files only, so a lost executor leaves no partial output, and any storage that
Spark reaches will do.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.llm.id_coder import decode_frame, encode_frame
from supplyline.llm.token_ids import WordEncoder, as_texts, slices

#: A frame is closed once it holds this many ids.
FRAME_IDS = 4_000_000
FRAMES = "shard int, start long, n_ids long, doc_ids array<long>, lengths array<long>, data binary"


def write_ids(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every whole text, end each document with ``end_id`` and write coded files to ``path``.

    A null text counts as empty.  Repeated rows are written as often as they
    occur; rows without ``doc_id`` come first.
    """
    def frames(batches):
        encoder, shard = WordEncoder(vocabulary), TaskContext.get().partitionId()
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        size = done = 0

        def frame() -> pa.RecordBatch:
            ids = np.concatenate([h[2] for h in held])
            lengths = np.concatenate([h[1] for h in held])
            doc_ids = pa.concat_arrays([h[0] for h in held])
            ends = pa.array([0, len(lengths)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([done]), pa.array([len(ids)]),
                 pa.ListArray.from_arrays(ends, doc_ids), pa.ListArray.from_arrays(ends, pa.array(lengths)),
                 pa.array([encode_frame(ids)], pa.binary())],
                ["shard", "start", "n_ids", "doc_ids", "lengths", "data"])

        for batch in batches:
            texts = as_texts(batch.column(1))
            for at, to in slices(texts):
                ids, starts = encoder.encode(texts.slice(at, to - at), end_id)
                held.append((batch.column(0).slice(at, to - at), np.diff(starts), ids))
                size += len(ids)
                if size >= FRAME_IDS:
                    yield frame()
                    held, done, size = [], done + size, 0
        if held:
            yield frame()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(frames, FRAMES).write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  With ``keep_ids``
    each row carries its ids as little-endian unsigned 32-bit integers.  A
    block that fails its checksum stops the read.
    """
    stored = spark.read.schema(FRAMES).parquet(path)
    totals = {r[0]: r[1] for r in stored.groupBy("shard").agg(F.sum("n_ids")).collect()}  # a row per written file
    before = np.zeros(max(totals, default=0) + 2, np.int64)
    for shard, n in totals.items():
        before[shard + 1] = n
    before = np.cumsum(before)

    def documents(batches):
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            for row in range(batch.num_rows):
                ids = decode_frame(columns["data"][row].as_py())
                lengths = columns["lengths"][row].values.to_numpy()
                ends = np.cumsum(lengths)
                data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
                parts = [data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                first = before[columns["shard"][row].as_py()] + columns["start"][row].as_py()
                out = [columns["doc_ids"][row].values, pa.array(first + ends - lengths), pa.array(lengths),
                       pa.array(map(zlib.crc32, parts), pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if keep_ids:
                    out.append(pa.array([bytes(p) for p in parts], pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names)

    return stored.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * keep_ids)
