"""Training sequences of power-of-two lengths, each from a single document.

A document's ids are split like its length is written in binary: as many
sequences of the full capacity as fit, then one for each bit that is left,
longest first. A sequence never crosses documents and never needs padding, and
all sequences of one length form a bucket, from which equal batches can be drawn.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.llm.token_ids import WordEncoder, as_texts, slices
from supplyline.session import ship_package

SEQUENCES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
#: Sequence numbers hold the bucket, then the task (23 bits), then the place in the task (36 bits).
TASK_BITS, PLACE_BITS = 23, 36


def binary_pieces(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, start, length)`` of all pieces of documents with these sizes, in order.

    The piece for a bit starts where the size has all higher bits and no others.
    """
    whole = sizes // capacity
    documents = [np.repeat(np.arange(len(sizes)), whole)]
    starts = [capacity * (np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole))]
    lengths = [np.full(whole.sum(), capacity)]
    length = capacity // 2
    while length:
        having = np.flatnonzero(sizes & length)
        documents.append(having)
        starts.append(sizes[having] // (2 * length) * (2 * length))
        lengths.append(np.full(len(having), length))
        length //= 2
    document, start, length = map(np.concatenate, (documents, starts, lengths))
    order = np.lexsort((start, document))
    return document[order], start[order], length[order]


def split_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2,
                    keep_ids: bool = False) -> DataFrame:
    """Split every whole text into sequences of power-of-two lengths up to ``capacity``, itself such a power.

    Returns a row per sequence: ``doc_id``, its ``start`` in the document, its
    ``length`` (which names the bucket), the checksum of its ids, the document's
    size ``doc_tokens``, a ``sequence_id`` that rises from bucket to bucket, and
    ``offset`` 0, as a sequence holds nothing else. With ``keep_ids`` there are
    also its ``ids``, as little-endian unsigned 32-bit integers.

    Null texts are documents of one end id; repeated rows are split as often as
    they occur; an empty table gives no rows; other columns are not read.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity {capacity} is not a power of two")
    ship_package(docs.sparkSession)

    def split(batches):
        encoder, task, seen = WordEncoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts, doc_ids = as_texts(batch.column(1)), batch.column(0)
            for at, to in slices(texts):
                ids, starts = encoder.encode(texts.slice(at, to - at), end_id)
                sizes = np.diff(starts)
                document, start, length = binary_pieces(sizes, capacity)
                first = starts[document] + start
                data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                parts = [data[a:b] for a, b in zip((4 * first).tolist(), (4 * (first + length)).tolist())]
                bucket = np.log2(length).astype(np.int64)
                number = (bucket << TASK_BITS + PLACE_BITS) + (task << PLACE_BITS) + seen + np.arange(len(length))
                seen += len(length)
                columns = [doc_ids.take(pa.array(document + at)), pa.array(start), pa.array(length),
                           pa.array(map(zlib.crc32, parts), pa.int64()), pa.array(sizes[document]), pa.array(number),
                           pa.array(np.zeros(len(length), np.int64))]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
                if keep_ids:
                    columns.append(pa.array([bytes(p) for p in parts], pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(split, SEQUENCES + ", ids binary" * keep_ids)


def write_buckets(docs: DataFrame, path: str, vocabulary: str, capacity: int = 4096, end_id: int = 2) -> None:
    """Store the sequences with their ids as a Parquet table with a folder ``length=N`` for each bucket."""
    split_documents(docs, vocabulary, capacity, end_id, keep_ids=True).write.partitionBy("length").parquet(path)
