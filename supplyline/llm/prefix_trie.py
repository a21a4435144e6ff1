"""Trie of the turns that conversations begin with.

A node stands for a sequence of first turns, and the conversations that start
with it are its members. A node's name is a digest of its turns and their depths,
so all prefixes are named in one pass and equal ones meet by name.

Totals over subtrees follow the van Emde Boas layout. The levels are cut at half
depth into an upper trie and the forest of lower tries that hang from it; both
are summed up in the same way, side by side, down to single levels. Then the
total of each lower trie is grafted onto the nodes above its root. Each round
handles all tries of its height at once, so a trie of ``n`` levels takes
``log n`` rounds, however it is branched.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyline.operators.joins import broadcast_if_small
from supplyline.session import materialize, python_partitions, ship_package

#: Consecutive turn numbers of a conversation that one task puts in order.
CHUNK = 20_000
NAME = ["depth", "x", "y"]
SUMS = ["n_leaves", "saved_tokens"]
NO_ENDS = hashlib.sha256().hexdigest()


def with_earlier(rows: DataFrame, combine: str, **values: str) -> DataFrame:
    """Add, for each of ``values``, what it comes to over all earlier chunks of the conversation.

    ``combine`` is the aggregate. Only conversations of several chunks have a
    row to join; for all others the new columns are 0.
    """
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("conv_id", "chunk").agg(*[F.expr(f"{combine}({v})").alias(n) for n, v in values.items()])
    earlier = chunks.select("conv_id", "chunk", F.row_number().over(Window.partitionBy("conv_id").orderBy("chunk")).alias("at"),
                            *[F.expr(f"{combine}({n})").over(before).alias(n) for n in values]).filter("at > 1").drop("at")
    return rows.join(broadcast_if_small(earlier), ["conv_id", "chunk"], "left").fillna(0, list(values))


def name_prefixes(turns: DataFrame) -> DataFrame:
    """Name every prefix of every conversation: ``conv_id, depth, x, y``, its parent's ``px, py``, and ``words``.

    ``x`` and ``y`` are 128 bits in two numbers: of all turns so far, each hashed with its depth.
    """
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    rows = materialize(turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.xxhash64(*content).alias("a"),
        F.xxhash64(F.lit(1), *content).alias("b"), F.regexp_count(content[1], F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-1 << 62)).alias("chunk")), "turns")
    chunk = Window.partitionBy("conv_id", "chunk")
    place = F.row_number().over(chunk.orderBy(F.col("turn").asc_nulls_first(), "a", "b"))
    steps = with_earlier(rows, "sum", before="1").select(
        "conv_id", "chunk", "words", "a", "b", (F.col("before") + place).alias("depth"))
    steps = materialize(steps.select("conv_id", "chunk", "words", "depth", F.xxhash64("depth", "a", "b").alias("x1"),
                                     F.xxhash64(F.lit(1), "depth", "a", "b").alias("y1")), "steps")
    so_far = chunk.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = with_earlier(steps, "bit_xor", x0="x1", y0="y1")
    for c in "xy":
        named = named.withColumn(c, F.bit_xor(c + "1").over(so_far).bitwiseXOR(F.col(c + "0")))
    return materialize(named.select("conv_id", *NAME, F.col("x").bitwiseXOR(F.col("x1")).alias("px"),
                                    F.col("y").bitwiseXOR(F.col("y1")).alias("py"), "words"), "prefixes")


def add_up(parts: list[DataFrame], where: str = "true") -> DataFrame:
    """Sums by node over all ``parts``, with the node's smallest member."""
    rows = parts[0].select("conv_id", *NAME, *SUMS).filter(where)
    for part in parts[1:]:
        rows = rows.unionByName(part.filter(where), allowMissingColumns=True)
    return rows.groupBy(*NAME).agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])


def sum_tries(values: DataFrame, prefixes: DataFrame, height: int) -> list[DataFrame]:
    """Totals over the subtrees within tries of ``height`` levels, as parts that add up by node."""
    if height == 1:
        return [values]
    half = height // 2
    parts = sum_tries(values, prefixes, half)  # the upper tries and the forests below them
    trie, level = f"(depth - 1) div {height}", f"(depth - 1) % {height}"
    roots = add_up(parts, f"{level} = {half}").select("conv_id", F.expr(trie).alias("trie"), *SUMS)
    above = prefixes.filter(f"{level} < {half}").select("conv_id", *NAME, F.expr(trie).alias("trie"))
    grafts = above.join(roots, ["conv_id", "trie"]).groupBy(*NAME).agg(*[F.sum(c).alias(c) for c in SUMS])
    return [*parts, materialize(grafts, f"grafts-{height}")]


def digest_ends(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the conversations that end there: their ids in ascending order, comma-joined.

    The ids are sorted by node and hashed as they come, so a node may have any number of them.
    """
    ship_package(ends.sparkSession)

    def walk(batches):
        name, digest = None, None
        for batch in batches:
            done = []
            for conv_id, *new in zip(*(c.to_pylist() for c in batch.columns)):
                if new != name:
                    if name:
                        done.append((*name, digest.hexdigest()))
                    name, digest = new, hashlib.sha256(str(conv_id).encode())
                else:
                    digest.update(b",%d" % conv_id)
            yield rows(done)
        if name:
            yield rows([(*name, digest.hexdigest())])

    def rows(done):
        columns = list(zip(*done)) or [()] * 4
        kinds = [pa.int64()] * 3 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(*c) for c in zip(columns, kinds)], [*NAME, "ends_sha256"])

    ordered = (ends.select("conv_id", *[F.col(c).cast("long") for c in NAME])
               .repartition(python_partitions(ends.sparkSession), *NAME).sortWithinPartitions(*NAME, "conv_id"))
    return ordered.mapInArrow(walk, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, a row per node.

    Reads ``conv_id, turn, role, text``; other columns are ignored. A node is known
    by its smallest member ``conv_id`` and its ``depth``; the root has depth 0 and all
    conversations, also those of ``expected`` (column ``conv_id``) that have no turns.
    Returned are also ``parent_conv_id``, the numbers of members, children and
    childless nodes below (``n_convs, n_children, n_leaves``), ``saved_tokens``, the
    words that need not be processed again if each turn of the subtree is processed
    once for all its members, and ``ends_sha256`` over the conversations that end here.

    A null role or text counts as empty; turns without a number come first; equal
    numbers go by content, the same way in every conversation; a repeated row is a
    turn of its own; rows without a ``conv_id`` belong to no conversation. Without
    conversations there are no nodes.
    """
    prefixes = name_prefixes(turns)
    nodes = materialize(prefixes.groupBy(*NAME, "px", "py").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words")), "nodes")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("px").alias("x"), F.col("py").alias("y")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, NAME, "left").fillna(0, ["n_children"]).select(
        "*", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "children")

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NAME)).alias("last"))
    if expected is not None:
        ids = expected.select(F.col("conv_id").cast("long")).filter("conv_id IS NOT NULL").distinct()
        last = last.join(ids, "conv_id", "full")
    ends = materialize(last.select("conv_id", *[F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in NAME]), "ends")
    digests = digest_ends(ends)

    deepest = nodes.agg(F.max("depth")).first()[0] or 1
    sums = add_up(sum_tries(nodes, prefixes, 1 << (deepest - 1).bit_length())).drop("conv_id")
    first, n_convs = ends.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    whole = nodes.agg(F.coalesce(F.sum((F.col("depth") == 1).cast("long")), F.lit(0)),
                      F.coalesce(F.sum("n_leaves"), F.lit(1)), F.coalesce(F.sum("saved_tokens"), F.lit(0))).first()
    root = turns.sparkSession.createDataFrame(
        [(first, n_convs, *whole, 0, 0, 0)] if n_convs else [],
        "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, depth long, x long, y long")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"),
                           F.col("conv_id").alias("parent_conv_id"))
    below = nodes.drop(*SUMS).join(sums, NAME)
    top = below.filter("depth = 1").withColumn("parent_conv_id", F.lit(first))
    rest = below.filter("depth > 1").join(parents, ["depth", "px", "py"])
    found = (root.unionByName(top, allowMissingColumns=True).unionByName(rest, allowMissingColumns=True)
             .join(digests, NAME, "left").fillna(NO_ENDS, ["ends_sha256"]))
    return found.select(*[F.col(c).cast("long").alias(c) for c in
                          ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *SUMS)], "ends_sha256")
