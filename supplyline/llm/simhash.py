"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are searched by the generalised pigeonhole principle.  The 64
bits are divided into parts, correlated bits together.  If each part ``i`` is
searched to its own threshold ``t_i`` and the thresholds sum to ``distance -
parts + 1``, every pair within ``distance`` bits agrees to ``t_i`` bits in some
part; a threshold of -1 leaves a part out.  The thresholds come from dynamic
programming on estimated candidate counts, so a part whose values crowd
together is searched less or not at all.

Each part's values are an index that every fingerprint probes, and candidates
are verified on all 64 bits.  A value that very many fingerprints share would
give a candidate for each pair of them; fingerprints that meet such a value are
linked through common neighbours instead: two fingerprints are within two
bits exactly when some 64-bit value is within one bit of both, so each lists
its 65 neighbours and all that share one are linked to the smallest of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.operators.components import connected_components
from supplyline.session import materialize

BITS = 64
#: Fingerprints on one value of a part, above which they are linked through common neighbours.
CROWDED = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text``, repeats included, as an unsigned integer.

    A-Z are lower-cased and words end at ASCII white space.  Texts of fewer
    words than ``shingle`` have one shingle; those without words have 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, 42) for p in parts), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, print`` for every row; the fingerprint is stored as a signed integer."""
    def each(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, print long")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and how many have bits ``i`` and ``j`` both set, over all of them."""
    def partial(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            data = np.ascontiguousarray(batch.column(0).to_numpy(), "<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(data, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        at, to = np.triu_indices(BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*at.tolist(), -1], pa.int32()), pa.array([*to.tolist(), -1], pa.int32()),
             pa.array([*total[at, to].astype(np.int64).tolist(), n], pa.int64())], ["i", "j", "n"])

    counts, n = np.zeros((BITS, BITS)), 0
    for i, j, m in prints.select("print").mapInArrow(partial, "i int, j int, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        if i < 0:
            n = m
        else:
            counts[i, j] = counts[j, i] = m
    return n, counts


def group_bits(n: int, counts: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into ``parts`` groups of about equal size, correlated bits together."""
    share = np.diag(counts) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(counts / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for part in range(parts, 0, -1):
        size = round(len(left) / part)
        group = [max(left, key=lambda b: related[b, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: related[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def choose_thresholds(costs: list[list[float]], distance: int) -> list[int]:
    """Thresholds of least total cost that sum to ``distance - parts + 1``.

    ``costs[i][t + 1]`` is the cost of searching part ``i`` to threshold ``t``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in enumerate(part, -1):
                option = (cost + more, [*chosen, t])
                if total + t not in step or option < step[total + t]:
                    step[total + t] = option
        best = step
    return best[distance - len(costs) + 1][1]


def signed(bits) -> int:
    """The value with ``bits`` set, as a signed 64-bit integer."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> 63 else value


def flips(bits: list[int], most: int) -> list[int]:
    """All masks that flip up to ``most`` of ``bits``."""
    return [signed(some) for r in range(most + 1) for some in combinations(bits, r)]


def keys(prints: DataFrame, groups: list[list[int]], reach: list[int]) -> DataFrame:
    """``part, value, print``: the values of each part within ``reach`` flips; a reach of -1 leaves a part out."""
    entries = [F.struct(F.lit(part).alias("part"),
                        F.col("print").bitwiseXOR(F.lit(flip)).bitwiseAND(F.lit(signed(bits))).alias("value"))
               for part, (bits, most) in enumerate(zip(groups, reach)) if most >= 0 for flip in flips(bits, most)]
    return prints.select("print", F.explode(F.array(*entries)).alias("key")).select("key.part", "key.value", "print")


def link_prints(prints: DataFrame, distance: int = 2, parts: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Edges ``a, b`` whose components are those of all distinct ``prints`` within ``distance`` bits."""
    if distance % 2:
        raise ValueError("the distance must be even")
    n, counts = bit_counts(prints)
    groups = group_bits(n, counts, parts)
    index = keys(prints, groups, [0] * parts)
    sizes = materialize(index.groupBy("part", "value").count(), "sizes")
    alike = {r[0]: float(r[1]) for r in sizes.groupBy("part").agg(F.sum(F.expr("double(count) * count"))).collect()}
    share = np.diag(counts) / max(n, 1)
    costs = []
    for part, bits in enumerate(groups):
        odds = [2 * share[b] * (1 - share[b]) for b in bits]
        odds = [p / (1 - p) for p in odds]
        near, cost = [1.0], [0.0]  # pairs that differ in 0, 1, .. bits of the part, for each pair that agrees
        for t in range(distance + 1):
            if t:
                near.append(sum(np.prod(some) for some in combinations(odds, t)))
            cost.append(alike.get(part, 0.0) * sum(near) + n * len(flips(bits, t)))
        costs.append(cost)
    reach = choose_thresholds(costs, distance)

    sizes = sizes.filter(F.col("part").isin([part for part, most in enumerate(reach) if most >= 0]))
    index = index.join(sizes, ["part", "value"])
    probes = keys(prints, groups, reach)
    few = index.filter(F.col("count") <= crowded).select("part", "value", F.col("print").alias("other"))
    pairs = (probes.join(few, ["part", "value"])
             .filter((F.col("print") < F.col("other"))
                     & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= distance))
             .select(F.col("print").alias("a"), F.col("other").alias("b")))
    many = probes.join(sizes.filter(F.col("count") > crowded), ["part", "value"], "left_semi").select("print").distinct()
    around = F.array(*[F.col("print").bitwiseXOR(F.lit(f)) for f in flips(list(range(BITS)), distance // 2)])
    around = materialize(many.select("print", F.explode(around).alias("point")), "neighbours")
    least = around.groupBy("point").agg(F.min("print").alias("b"), F.max("print").alias("top")).filter("b < top")
    stars = around.join(least, "point").filter("print > b").select(F.col("print").alias("a"), "b")
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; the component is the smallest ``doc_id`` reachable over links.
    Null and empty texts have fingerprint zero and are linked like any other.
    """
    members = materialize(fingerprints(docs, shingle), "fingerprints")
    prints = materialize(members.groupBy("print").agg(F.min("doc_id").alias("first")), "prints")
    parts = connected_components(link_prints(prints.select("print"), distance))
    joined = prints.join(parts, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    first = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    # As a stored table the names join row by row, so Spark can split the rows of a very common fingerprint.
    names = materialize(joined.join(first, "component").select("print", "component_id"), "names")
    return members.join(names, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates, the one with the smallest ``doc_id``.

    Rows without ``doc_id`` are kept; rows that repeat a kept ``doc_id`` are kept as often as they occur.
    """
    dropped = near_duplicates(docs, shingle, distance).filter("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
