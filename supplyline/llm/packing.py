"""Best-fit packing of tokenised documents into sequences of a fixed capacity.

Documents are encoded and, where longer than the capacity, cut into pieces.
The pieces are range-sorted by length, longest first, so that pieces of one
length hold consecutive positions however many tasks they fill.  Packing then
runs in sweeps over lengths: the pieces of a length go to the smallest gaps
that take them, one piece to each gap by rank; the gaps shrink and are sorted
in again, and the next sweep follows; pieces without a gap open sequences.

A sweep moves whole runs of equal pieces to whole runs of equal gaps, so the
plan depends on the distinct lengths (at most the capacity), never on the
number of documents.  It is made from the counts per length and sent to the
tasks, which look up each piece's run by its position.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.llm.token_ids import WordEncoder, as_texts, slices
from supplyline.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text and cut it into pieces of at most ``capacity`` ids.

    A null text counts as empty and has the end id alone.  With ``keep_ids``
    each piece carries its ids as little-endian unsigned 32-bit integers.
    """
    def cut(batches):
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            texts, doc_ids = as_texts(batch.column(1)), batch.column(0)
            for at, to in slices(texts):
                ids, starts = encoder.encode(texts.slice(at, to - at), end_id)
                sizes = np.diff(starts)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(to - at), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = starts[row] + piece * capacity
                last = np.minimum(first + capacity, starts[row + 1])
                data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                parts = [data[4 * a:4 * b] for a, b in zip(first.tolist(), last.tolist())]
                columns = [doc_ids.take(pa.array(row + at)), pa.array(piece, pa.int32()), pa.array(piece * capacity),
                           pa.array(last - first), pa.array(map(zlib.crc32, parts), pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array([bytes(p) for p in parts], pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, PIECES + ", ids binary" * keep_ids)


def plan_sweeps(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int]]:
    """Best-fit placement of ``counts[length]`` pieces, the longest first.

    Returns runs ``(position, sequence, offset)``: the piece at ``position``
    in length order goes to ``sequence`` at ``offset``, and the pieces after
    it, up to the next run, to the sequences after that one.
    """
    runs: list[tuple[int, int, int]] = []
    gaps: list[int] = []  # sizes of gaps in ascending order
    held: dict[int, list[tuple[int, int]]] = {}  # gap size -> runs of sequences (first, number)
    position = opened = 0

    def put(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in held:
                insort(gaps, gap)
            held.setdefault(gap, []).append((first, number))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if (at := bisect_left(gaps, length)) == len(gaps):
                number = -(-left // (capacity // length))
                put(capacity, opened, number)
                opened += number
                continue
            gap = gaps[at]
            first, number = held[gap].pop()
            if not held[gap]:
                del held[gap], gaps[at]
            taken = min(left, number)
            runs.append((position, first, capacity - gap))
            put(gap, first + taken, number - taken)
            put(gap - length, first, taken)
            position, left = position + taken, left - taken
    return runs


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1,
                   keep_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`` (and ``ids``).  Null texts are documents of one end
    id; repeated rows are packed as often as they occur; an empty table gives
    no rows; other columns of ``docs`` are not read.
    """
    def number(batches):
        shard, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(n, shard, np.int32)), pa.array(np.arange(seen, seen + n))],
                [*batch.schema.names, "shard", "place"])
            seen += n

    # Stored first, as a range sort samples its input and would encode all texts a second time.
    pieces = materialize(cut_documents(docs, vocabulary, capacity, end_id, keep_ids), "cut")
    order = [F.desc("length"), F.asc("doc_id"), F.asc("piece")]
    pieces = pieces.repartitionByRange(*order).sortWithinPartitions(*order)
    columns = PIECES + ", ids binary" * keep_ids
    pieces = materialize(pieces.mapInArrow(number, f"{columns}, shard int, place long"), "pieces")

    by_length = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    by_shard = {r[0]: r[1] for r in pieces.groupBy("shard").count().collect()}  # a row per partition
    runs = np.array(plan_sweeps(by_length, capacity), np.int64).reshape(-1, 3)
    before = np.zeros(max(by_shard, default=0) + 2, np.int64)
    for shard, n in by_shard.items():
        before[shard + 1] = n
    before = np.cumsum(before)

    def place(batches):
        for batch in batches:
            table = dict(zip(batch.schema.names, batch.columns))
            position = before[table.pop("shard").to_numpy()] + table.pop("place").to_numpy()
            run = np.searchsorted(runs[:, 0], position, "right") - 1
            table["sequence_id"] = pa.array(runs[run, 1] + position - runs[run, 0])
            table["offset"] = pa.array(runs[run, 2])
            yield pa.RecordBatch.from_pydict(table)

    return pieces.mapInArrow(place, f"{columns}, sequence_id long, offset long")
