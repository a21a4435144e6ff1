"""Batch admission: replay each session's actions in order.

A browser session holds one open batch at a time.  ``add`` admits a valid
product unless the batch is locked to another vendor or already holds the
SKU; ``generate`` exports a non-empty batch and sets the workbook flag;
``download`` (only with the flag set) closes the batch and discards its
products; ``reset`` closes the batch.  A closed batch is followed by the next
batch number.

The session state is a four-state machine (workbook flag x "something
admitted since the batch opened") driven by the action letters.  Sessions can
be very long (a bulk loader may post a large share of all actions), so the
replay never puts a whole session into one task: each session is cut into
chunks of consecutive ``seq`` values, every chunk is summarised as a
transition table over the four start states, the (few) chunk summaries of a
session are folded in order, and each chunk is then replayed from its known
start state.  Vendor lock and duplicate SKUs follow from grouped aggregates
over ``(session, batch)`` and ``(session, batch, sku)``, which Spark combines
map-side, so no single batch has to fit in one task either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyline.functions.runs import key_runs
from supplyline.operators.validation import validation_input, with_verdict
from supplyline.session import checkpoint_root, materialize, python_partitions, ship_package

# Rows of one session per replay chunk.  Chunks are ranges of ``seq``.
DEFAULT_CHUNK = 50_000

# Action letters of the state machine.
OTHER, VALID_ADD, GENERATE, DOWNLOAD, RESET = 0, 1, 2, 3, 4
# States: bit 1 = workbook flag, bit 0 = something admitted in the open batch.
_STATES = 4


def _transition_tables():
    nxt = np.zeros((5, _STATES), dtype=np.int8)
    brk = np.zeros((5, _STATES), dtype=np.int8)
    for s in range(_STATES):
        flag, dirty = s >> 1, s & 1
        nxt[OTHER, s] = s
        nxt[VALID_ADD, s] = s | 1
        if dirty:
            nxt[GENERATE, s], brk[GENERATE, s] = 2, 1
        else:
            nxt[GENERATE, s] = s
        if flag:
            nxt[DOWNLOAD, s], brk[DOWNLOAD, s] = 0, 1
        else:
            nxt[DOWNLOAD, s] = s
        nxt[RESET, s], brk[RESET, s] = 0, 1
    return nxt, brk


NEXT_STATE, CLOSES_BATCH = _transition_tables()

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("session_id", T.StringType()), T.StructField("chunk", T.LongType())]
    + [T.StructField(f"end_{s}", T.IntegerType()) for s in range(_STATES)]
    + [T.StructField(f"closed_{s}", T.LongType()) for s in range(_STATES)]
)
START_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()), T.StructField("chunk", T.LongType()),
    T.StructField("start_state", T.IntegerType()), T.StructField("closed_before", T.LongType()),
])
REPLAY_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("batch_no", T.LongType()), T.StructField("control", T.StringType()),
])


def _steps(letters: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows that can change the state: those that start a run, controls, and the first of several adds in a row."""
    before = np.r_[OTHER, letters[:-1]]
    return np.flatnonzero(first | (letters >= GENERATE) | ((letters == VALID_ADD) & (before != VALID_ADD)))


def _summarise_chunks(batches):
    """Per (session, chunk), in sorted input: end state and batches closed, for each start state."""
    key, ends, closed = None, [], []

    def row():
        return (*key, *ends, *closed)

    columns = [f.name for f in SUMMARY_SCHEMA.fields]
    for pdf in batches:
        sessions, chunks, letters = pdf["session_id"].to_numpy(), pdf["chunk"].to_numpy(), pdf["letter"].to_numpy()
        first = np.r_[True, (sessions[1:] != sessions[:-1]) | (chunks[1:] != chunks[:-1])][:len(pdf)]
        out = []
        for k in _steps(letters, first):
            if first[k] and key != (sessions[k], int(chunks[k])):
                if key:
                    out.append(row())
                key, ends, closed = (sessions[k], int(chunks[k])), list(range(_STATES)), [0] * _STATES
            letter = letters[k]
            for start, state in enumerate(ends):
                closed[start] += int(CLOSES_BATCH[letter, state])
                ends[start] = int(NEXT_STATE[letter, state])
        yield pd.DataFrame(out, columns=columns)
    yield pd.DataFrame([row()] if key else [], columns=columns)


def _fold_sessions(batches):
    """Per session, in chunk order: the start state and batches closed before each chunk."""
    out = []
    for (session_id,), rows in key_runs(batches, ["session_id"]):
        state, closed = int(rows["state"].iloc[0]), int(rows["closed"].iloc[0])
        for row in rows.itertuples(index=False):
            out.append((session_id, int(row.chunk), state, closed))
            closed += int(getattr(row, f"closed_{state}"))
            state = int(getattr(row, f"end_{state}"))
    yield pd.DataFrame(out, columns=[f.name for f in START_SCHEMA.fields])


_CONTROL = {
    (GENERATE, True): "generated", (GENERATE, False): "empty_batch",
    (DOWNLOAD, True): "downloaded", (DOWNLOAD, False): "no_workbook",
    (RESET, True): "reset",
}


def _replay_chunks(batches):
    """Replay every row from its chunk's known start state: batch number and control outcome.

    Rows are sorted by session, chunk and ``seq``, and each carries its chunk's
    start.  A chunk may span several incoming frames, so its state is carried on.
    """
    key, state, closed = None, 0, 0
    for pdf in batches:
        if pdf.empty:
            continue
        sessions, chunks, letters = pdf["session_id"].to_numpy(), pdf["chunk"].to_numpy(), pdf["letter"].to_numpy()
        starts, befores = pdf["start_state"].to_numpy(), pdf["closed_before"].to_numpy()
        first = np.r_[True, (sessions[1:] != sessions[:-1]) | (chunks[1:] != chunks[:-1])]
        steps = _steps(letters, first)
        at, after = np.empty(len(steps), np.int64), np.empty(len(steps), np.int64)
        control = np.full(len(pdf), None, object)
        for i, k in enumerate(steps):
            if first[k] and key != (sessions[k], chunks[k]):
                key, state, closed = (sessions[k], chunks[k]), int(starts[k]), int(befores[k])
            letter = int(letters[k])
            shut = bool(CLOSES_BATCH[letter, state])
            control[k] = _CONTROL.get((letter, shut))
            at[i] = closed + 1
            closed += shut
            after[i] = closed + 1
            state = int(NEXT_STATE[letter, state])
        batch_no = np.repeat(after, np.diff(np.r_[steps, len(pdf)]))
        batch_no[steps] = at
        yield pd.DataFrame({"session_id": sessions, "seq": pdf["seq"].to_numpy(), "batch_no": batch_no, "control": control})


def replay_sessions(events: DataFrame, chunk_rows: int = DEFAULT_CHUNK, sessions: DataFrame | None = None) -> DataFrame:
    """Batch number and control outcome of every action.

    ``events`` has ``session_id, seq, letter``; the result has ``session_id,
    seq, batch_no, control`` where ``control`` is the outcome of generate,
    download and reset actions (null for the others).  ``sessions`` gives the
    ``state`` and number of ``closed`` batches that earlier actions left
    (see :func:`session_states`); without it sessions start afresh.  Three passes: chunk
    summaries (rows hashed on ``(session, chunk)`` and sorted within their
    partition), an in-order fold of each session's few summaries, and the
    replay of each chunk from its start state.  Python sees whole sorted
    partitions (``mapInPandas``), never one call per group.
    """
    ship_package(events.sparkSession)
    keyed = events.select("session_id", "seq", "letter",
                          F.floor(F.col("seq") / F.lit(chunk_rows)).cast("long").alias("chunk"))
    # An explicit partition count keeps adaptive execution from merging these
    # Python-heavy stages into a single task.
    n = python_partitions(events.sparkSession)
    by_chunk = keyed.repartition(n, "session_id", "chunk").sortWithinPartitions("session_id", "chunk", "seq")
    summaries = by_chunk.mapInPandas(_summarise_chunks, SUMMARY_SCHEMA)
    if sessions is None:
        summaries = summaries.withColumns({"state": F.lit(0), "closed": F.lit(0)})
    else:
        summaries = summaries.join(sessions.select("session_id", "state", "closed"), "session_id", "left").fillna(0, ["state", "closed"])
    starts = (summaries.repartition(n, "session_id").sortWithinPartitions("session_id", "chunk")
              .mapInPandas(_fold_sessions, START_SCHEMA))
    with_start = keyed.join(starts, ["session_id", "chunk"])
    return (with_start.repartition(n, "session_id", "chunk").sortWithinPartitions("session_id", "chunk", "seq")
            .mapInPandas(_replay_chunks, REPLAY_SCHEMA))


def checked_actions(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    """Every distinct action with its verdict and stripped vendor and SKU.

    ``is_valid`` is only meaningful for ``add`` actions.
    """
    checked = with_verdict(validation_input(forms, vendors, adds_only=False))
    return checked.select("session_id", "seq", "ts", "action", "is_valid", "errors",
                          F.col("v_vendor").alias("vendor"), F.col("v_sku").alias("sku")
                          ).dropDuplicates(["session_id", "seq"])


def _letter():
    a = F.col("action")
    return (
        F.when((a == "add") & F.col("is_valid"), F.lit(VALID_ADD))
        .when(a == "generate", F.lit(GENERATE))
        .when(a == "download", F.lit(DOWNLOAD))
        .when(a == "reset", F.lit(RESET))
        .otherwise(F.lit(OTHER))
    ).cast("int")


def assign_batches_detail(forms: DataFrame, vendors: DataFrame, chunk_rows: int = DEFAULT_CHUNK,
                          sessions: DataFrame | None = None, held: DataFrame | None = None) -> DataFrame:
    """Every distinct action with its batch and outcome, plus the admission details.

    Columns: ``session_id, seq, ts, action, vendor, sku, is_valid, errors,
    batch_no, outcome, locked_vendor, first_seq``.  ``locked_vendor`` is set for
    wrong-vendor rows and ``first_seq`` for duplicate-SKU rows.

    To go on from earlier actions, which are then left out, give the state they
    left (``sessions``, see :func:`session_states`) and the products they admitted (``held``:
    ``session_id, batch_no, seq, vendor, sku``), which lock open batches.
    """
    # The checked actions feed the replay twice and the admission aggregates
    # four times: write them once to the checkpoint folder (narrow rows) rather
    # than validating again for every use; this also keeps later plans small.
    checkpoint_root(forms.sparkSession)
    checked = checked_actions(forms, vendors).withColumn("letter", _letter())
    if sessions is not None:
        checked = checked.join(sessions.select("session_id", "last_seq"), "session_id", "left").filter(
            "last_seq IS NULL OR seq > last_seq").drop("last_seq")
    checked = checked.checkpoint()
    replay = replay_sessions(checked.select("session_id", "seq", "letter"), chunk_rows, sessions)
    rows = materialize(checked.join(replay, ["session_id", "seq"]), "replayed")

    valid_adds = rows.filter(F.col("letter") == VALID_ADD)
    product = ["session_id", "batch_no", "seq", "vendor", "sku"]
    earlier = valid_adds.select(*product).filter(F.lit(False)) if held is None else held.select(*product)
    locks = valid_adds.select(*product).unionByName(earlier).groupBy("session_id", "batch_no").agg(
        F.min_by("vendor", "seq").alias("locked_vendor"))
    valid_adds = valid_adds.join(locks, ["session_id", "batch_no"])
    right_vendor = valid_adds.filter(F.col("vendor") == F.col("locked_vendor")).select(*product).unionByName(earlier)
    # The join above leaves a whole batch in one partition; a bulk-loaded one has to be dealt out by SKU.
    holders = right_vendor.repartition("session_id", "batch_no", "sku").groupBy("session_id", "batch_no", "sku").agg(F.min("seq").alias("first_seq"))
    adds = (
        valid_adds.join(holders, ["session_id", "batch_no", "sku"], "left")
        .withColumn(
            "outcome",
            F.when(F.col("vendor") != F.col("locked_vendor"), F.lit("wrong_vendor"))
            .when(F.col("seq") == F.col("first_seq"), F.lit("admitted"))
            .otherwise(F.lit("duplicate_sku")),
        )
        .withColumn("locked_vendor", F.when(F.col("outcome") == "wrong_vendor", F.col("locked_vendor")))
        .withColumn("first_seq", F.when(F.col("outcome") == "duplicate_sku", F.col("first_seq")))
    )
    others = (
        rows.filter(F.col("letter") != VALID_ADD)
        .withColumn(
            "outcome",
            F.when(F.col("action") == "add", F.lit("invalid"))
            .when(F.col("control").isNotNull(), F.col("control"))
            .otherwise(F.lit("unknown_action")),
        )
        .withColumn("locked_vendor", F.lit(None).cast("string"))
        .withColumn("first_seq", F.lit(None).cast("long"))
    )
    cols = ["session_id", "seq", "ts", "action", "vendor", "sku", "is_valid", "errors",
            "batch_no", "outcome", "locked_vendor", "first_seq"]
    return adds.select(*cols).unionByName(others.select(*cols))


def assign_batches(forms: DataFrame, vendors: DataFrame, chunk_rows: int = DEFAULT_CHUNK) -> DataFrame:
    """``session_id, seq, action, batch_no, outcome`` for every distinct action."""
    return assign_batches_detail(forms, vendors, chunk_rows).select(
        "session_id", "seq", "action", "batch_no", "outcome")


def lock_vendor(detail: DataFrame) -> DataFrame:
    """Valid adds refused because the batch is locked to another vendor."""
    return detail.filter(F.col("outcome") == "wrong_vendor").select(
        "session_id", "seq", "batch_no", "vendor", "locked_vendor",
        F.concat(F.lit("Batch already contains products for vendor '"), F.col("locked_vendor"),
                 F.lit("'. Please generate or clear the batch first.")).alias("message"),
    )


def dedupe_skus(detail: DataFrame) -> DataFrame:
    """Adds refused because their SKU is already admitted in the batch."""
    return detail.filter(F.col("outcome") == "duplicate_sku").select(
        "session_id", "seq", "batch_no", "sku", "first_seq",
        F.concat(F.lit("SKU '"), F.col("sku"), F.lit("' is already in the batch.")).alias("message"),
    )


def dedupe_skus_across_batches(detail: DataFrame) -> DataFrame:
    """Admitted adds whose SKU an earlier batch of the session admitted, with the latest such batch."""
    admitted = detail.filter(F.col("outcome") == "admitted").select("session_id", "seq", "batch_no", "sku", "vendor")
    before = Window.partitionBy("session_id", "sku").orderBy("batch_no")
    earlier = {f"earlier_{c}": F.lag(c).over(before) for c in ("batch_no", "seq", "vendor")}
    again = admitted.withColumns(earlier).filter(F.col("earlier_batch_no").isNotNull())
    states = batch_states(detail).select("session_id", F.col("batch_no").alias("earlier_batch_no"), F.col("state").alias("earlier_state"))
    return again.join(states, ["session_id", "earlier_batch_no"], "left").select(
        "session_id", "seq", "batch_no", "sku", "vendor", "earlier_batch_no", "earlier_seq", "earlier_vendor", "earlier_state")


def exportable_batches(detail: DataFrame) -> DataFrame:
    """Batches exported by a generate action, with vendor, size and time of export."""
    generated = detail.filter(F.col("outcome") == "generated").select(
        "session_id", "batch_no", F.col("seq").alias("generated_seq"), F.col("ts").alias("generated_at"))
    admitted = detail.filter(F.col("outcome") == "admitted").groupBy("session_id", "batch_no").agg(
        F.min_by("vendor", "seq").alias("vendor"), F.count(F.lit(1)).alias("products"))
    return generated.join(admitted, ["session_id", "batch_no"]).select(
        "session_id", "batch_no", "vendor", "generated_seq", "generated_at", "products")


def batch_states(detail: DataFrame) -> DataFrame:
    """``session_id, batch_no, state``: how each batch that was closed ended.

    ``generated`` when a generate exported it, ``discarded`` when a download or
    reset closed it; batches still open have no row.
    """
    closing = detail.filter(F.col("outcome").isin("generated", "downloaded", "reset"))
    return closing.select(
        "session_id", "batch_no",
        F.when(F.col("outcome") == "generated", F.lit("generated")).otherwise(F.lit("discarded")).alias("state"),
    )


def session_states(detail: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Where the actions of ``detail`` leave each session: ``session_id, last_seq, state, closed``.

    ``before`` holds the same columns for earlier actions of the sessions.
    """
    closing = F.col("outcome").isin("generated", "downloaded", "reset")
    after = detail.groupBy("session_id").agg(
        F.max("seq").alias("last_seq"), F.count_if(closing).alias("closed"),
        F.max_by("outcome", F.when(closing, F.col("seq"))).alias("last_closing"),
        F.max(F.when(F.col("outcome") == "admitted", F.col("batch_no"))).alias("last_filled"))
    if before is None:
        after = after.withColumns({"state_before": F.lit(0), "closed_before": F.lit(0)})
    else:
        after = after.join(before.select("session_id", F.col("state").alias("state_before"), F.col("closed").alias("closed_before")),
                           "session_id", "left").fillna(0, ["state_before", "closed_before"])
    closed = F.col("closed") + F.col("closed_before")
    fresh = F.col("last_closing").isNotNull()
    workbook = F.when(fresh, F.col("last_closing") == "generated").otherwise(F.col("state_before") >= 2)
    filled = F.coalesce(F.col("last_filled") == closed + 1, F.lit(False)) | (~fresh & (F.col("state_before") % 2 == 1))
    return after.select("session_id", "last_seq", (workbook.cast("int") * 2 + filled.cast("int")).alias("state"),
                        closed.cast("long").alias("closed"))
