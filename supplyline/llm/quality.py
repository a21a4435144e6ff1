"""A quality score for texts from a factorisation machine.

A text is described by its distinct words, hashed, and by statistics of its
structure (shares of capitals, digits and marks, repeated words, word and line
lengths, size), each cut into steps.  The machine gives every feature a weight
and a short vector; the product of two vectors weighs the pair.  All pairs
together cost no more than one pass over the features, because the sum over
pairs is half of the squared sum less the sum of squares.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.llm.token_ids import as_texts, slices

#: Hashed words, steps of each statistic, and the length of a feature's vector.
WORDS, STEPS, FACTORS = 1 << 15, 24, 6
STATISTICS = ("capitals", "digits", "stops", "other marks", "lines", "accents", "repeated", "varied", "word length", "size")
FEATURES = WORDS + STEPS * len(STATISTICS)
#: Weight of each statistic beside all words together.
LOUDNESS = 0.5
#: Labelled texts the machine is fitted on, at most; a larger table is sampled evenly by a hash of ``doc_id``.
MOST_TRAINING_ROWS = 8_000
#: Bytes of text that are described at a time; a word takes some hundred bytes of memory meanwhile.
PART = 4_000_000

#: Kind of every byte: 0 capital, 1 digit, 2 full stop or comma, 3 other mark, 4 line end, 5 non-ASCII lead, 6 other.
KIND = np.array([0 if 65 <= b <= 90 else 1 if 48 <= b <= 57 else 2 if b in b".,'" else 4 if b == 10
                 else 3 if 33 <= b <= 126 and not 97 <= b <= 122 else 5 if b >= 192 else 6 for b in range(256)], np.uint8)


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each text: numbers, weights and bounds, in rows one after another."""
    n = len(texts)
    split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = split.flatten().dictionary_encode()
    words, code = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(n), counts)
    hashed = np.array([zlib.crc32(w.encode()) % WORDS for w in words], np.int64)
    pairs = np.unique(row * max(1, len(words)) + code)
    owner, word = np.divmod(pairs, max(1, len(words)))
    varied = np.bincount(owner, minlength=n)
    again = np.bincount(row[1:][(code[1:] == code[:-1]) & (row[1:] == row[:-1])], minlength=n)

    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = "".join(texts.to_pylist()).encode()
    kinds = KIND[np.frombuffer(data, np.uint8)]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    shares = []
    for kind in range(6):
        total = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int64)])
        shares.append((total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(sizes, 1))
    shares += [again / np.maximum(counts, 1), varied / np.maximum(counts, 1),
               np.log1p(sizes / np.maximum(counts, 1)) / 4, np.log1p(sizes) / 16]
    steps = np.minimum((np.sqrt(np.array(shares)) * STEPS).astype(np.int64), STEPS - 1)
    fixed = WORDS + np.arange(len(shares))[:, None] * STEPS + steps

    each = varied + len(shares)
    first = np.concatenate([[0], np.cumsum(each)])
    numbers, weights = np.empty(first[-1], np.int64), np.full(first[-1], LOUDNESS, np.float32)
    place = np.arange(len(pairs)) + owner * len(shares)
    numbers[place], weights[place] = hashed[word], (1 / np.sqrt(np.maximum(varied, 1)))[owner]
    at = first[1:, None] - len(shares) + np.arange(len(shares))
    numbers[at] = fixed.T
    return numbers, weights, first


class Machine:
    """Weights of a second-order factorisation machine."""

    def __init__(self, seed: int = 7):
        self.bias = 0.0
        self.table = np.random.default_rng(seed).normal(0, 0.05, (FEATURES, 1 + FACTORS)).astype(np.float32)
        self.table[:, 0] = 0

    def sums(self, numbers: np.ndarray, weights: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The raw score of each row and its weighted sums of vectors."""
        terms = self.table[numbers] * weights[:, None]
        sums = np.add.reduceat(terms, first[:-1], axis=0)
        squares = np.add.reduceat((terms[:, 1:] ** 2).sum(1), first[:-1])
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares), sums[:, 1:]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self.sums(*describe(texts))[0].astype(np.float64), -30, 30)))

    def fit(self, numbers: np.ndarray, weights: np.ndarray, first: np.ndarray, labels: np.ndarray,
            rounds: int = 12, rate: float = 0.1, rows: int = 128, seed: int = 7) -> "Machine":
        """Adaptive gradient steps on the log loss, both labels weighing the same in total."""
        order, n = np.random.default_rng(seed), len(labels)
        share = min(max(labels.mean(), 1 / n), 1 - 1 / n)
        loud = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        past, past_bias = np.full_like(self.table, 1e-4), 1e-4
        for _ in range(rounds):
            shuffled = order.permutation(n)
            for at in range(0, n, rows):
                chosen = shuffled[at:at + rows]
                sizes = first[chosen + 1] - first[chosen]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                picks = np.repeat(first[chosen] - ends[:-1], sizes) + np.arange(ends[-1])
                number, weight = numbers[picks], weights[picks]
                raw, sums = self.sums(number, weight, ends)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) * loud[chosen] / len(chosen)
                each = np.repeat(error, sizes) * weight
                slope = np.repeat(sums, sizes, axis=0) - self.table[number, 1:] * weight[:, None]
                known, group = np.unique(number, return_inverse=True)
                step = np.stack([np.bincount(group, each)] + [np.bincount(group, each * slope[:, f]) for f in range(FACTORS)], 1)
                step += 1e-5 * self.table[known]
                past[known] += step ** 2
                self.table[known] -= rate * step / np.sqrt(past[known])
                past_bias += error.sum() ** 2
                self.bias -= rate * error.sum() / np.sqrt(past_bias)
        return self


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, for measuring the score."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_TRAINING_ROWS) -> Machine:
    """Fit a machine on labelled documents that are not held out.

    Labels other than 0 and 1 and rows without ``doc_id`` are ignored.  A
    document labelled more than once counts each time.  Without labels every
    text scores one half.
    """
    usable = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("quality")).filter(
        "labelled is not null and quality in (0, 1)").filter(~held_out(F.col("labelled")))
    share = min(1.0, most_rows / max(1, usable.count()))
    chosen = usable.filter(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", F.col("text").cast("string"))
    rows = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("quality", "text")

    def features(batches):
        for batch in batches:
            texts = as_texts(batch.column(1))
            for at, to in slices(texts, PART):
                numbers, weights, first = describe(texts.slice(at, to - at))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(numbers, pa.int32())),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(weights))], ["quality", "numbers", "weights"])

    table = rows.mapInArrow(features, "quality int, numbers array<int>, weights array<float>").toArrow().combine_chunks()
    machine = Machine()
    if table.num_rows:
        numbers, weights = table["numbers"].combine_chunks(), table["weights"].combine_chunks()
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(numbers).to_numpy(zero_copy_only=False).astype(np.int64))])
        machine.fit(numbers.flatten().to_numpy(), weights.flatten().to_numpy(), first, table["quality"].to_numpy())
    else:
        machine.table[:] = 0
    return machine


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def each(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), scores(shared.value, batch.column(2))],
                                             ["doc_id", "held_out", "score"])

    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string"))
    scored = rows.mapInArrow(each, f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def scores(machine: Machine, column: pa.Array) -> pa.Array:
    texts = as_texts(column)
    return pa.array(np.concatenate([np.zeros(0), *(machine.score(texts.slice(at, to - at)) for at, to in slices(texts, PART))]))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    place = docs.columns.index("text")

    def each(batches):
        for batch in batches:
            yield batch.filter(pc.greater_equal(scores(shared.value, batch.column(place)), threshold))

    return docs.mapInArrow(each, docs.schema)
