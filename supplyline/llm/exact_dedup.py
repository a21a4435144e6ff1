"""Exact de-duplication of texts with a two-pass Bloom filter.

The first pass hashes every text to two slots of a bit array and keeps the
slots that were hit more than once.  In the second pass a row whose two slots
are both kept may have a copy; only such rows are shuffled and compared by
SHA-256.  All other rows are unique and pass straight through.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.session import materialize

#: Slots of the filter for each row, and the largest filter: 2 ** 30 slots are 128 MB.  A corpus with
#: more rows fills the filter further, so that more rows take the exact way; results stay the same.
SLOTS_PER_ROW, MOST_SLOTS = 16, 1 << 30
#: Slots in one bitmap of Spark's ``bitmap_construct_agg``.
BITMAP = 32768


def repeated_slots(slots: DataFrame) -> DataFrame:
    """Bitmaps ``bucket, bits`` of the values of column ``slot`` that occur more than once."""
    return (slots.groupBy("slot").count().filter("count > 1")
            .groupBy(F.expr(f"slot div {BITMAP}").alias("bucket"))
            .agg(F.expr(f"bitmap_construct_agg(slot % {BITMAP})").alias("bits")))


def bit_at(bits: Column, slot: Column) -> Column:
    """Whether ``slot`` is set in its bitmap; a missing bitmap has no slot set."""
    place = slot % BITMAP
    byte = F.conv(F.hex(F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))


def find_copies(docs: DataFrame) -> DataFrame:
    """Mark each document's group of equal texts.

    Returns ``row`` (all columns of ``docs`` in a struct, so that no name can
    clash), ``text_sha256``, ``keep_id`` (the largest ``doc_id`` of the
    group), ``group_size`` and ``kept``.  A null text counts as empty.  Rows
    that repeat both text and ``doc_id`` each count towards the size and are
    all marked as kept; :func:`drop_copies` leaves one of them.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slots, wanted = 1 << 16, docs.count() * SLOTS_PER_ROW
    while slots < min(wanted, MOST_SLOTS):
        slots *= 2
    first = F.xxhash64(text)
    pair = [F.pmod(first, F.lit(slots)), F.pmod(F.xxhash64(first, F.lit(1)), F.lit(slots))]
    kept = F.broadcast(repeated_slots(docs.select(F.explode(F.array(*pair)).alias("slot"))))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.sha2(text, 256).alias("text_sha256"), pair[0].alias("slot1"), pair[1].alias("slot2"))
    for n in "12":
        table = kept.select(F.col("bucket").alias("bucket" + n), F.col("bits").alias("bits" + n))
        rows = rows.join(table, F.expr(f"slot{n} div {BITMAP}") == F.col("bucket" + n), "left")
    rows = rows.select("row", "text_sha256", (bit_at(F.col("bits1"), F.col("slot1"))
                                              & bit_at(F.col("bits2"), F.col("slot2"))).alias("maybe"))

    unique = rows.filter(~F.col("maybe")).select(
        "row", "text_sha256", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    maybe = rows.filter("maybe")
    # As a stored table the groups join row by row, so Spark can split the rows of a very large group.
    groups = materialize(maybe.groupBy("text_sha256").agg(
        F.max("row.doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copies")
    compared = maybe.join(groups, "text_sha256").select(
        "row", "text_sha256", "keep_id", "group_size", F.col("row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
    return unique.unionByName(compared)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest ``doc_id``."""
    found = find_copies(docs).filter("kept")
    alone = found.filter("group_size = 1")
    chosen = found.filter("group_size > 1").dropDuplicates(["text_sha256"])
    return alone.unionByName(chosen).select("row.*")
