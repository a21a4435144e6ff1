"""Posted form actions as a table with a fixed shape.

One row per distinct ``(session_id, seq)``: a repeated delivery is an
identical copy.  Missing scalars read as ``""`` and missing lists as ``[]``;
nothing else changes (no stripping, case folding or conversion).  The 81
lists are gathered in one ``map<string, array<string>>`` so every row has
every list name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.operators.forms import single_rows
from supplyline.sources.schemas import LIST_FIELDS, PRODUCT_SCALARS
from supplyline.sources.tables import read_table


def submissions(forms: DataFrame) -> DataFrame:
    empty = F.array().cast("array<string>")
    lists = F.map_from_arrays(
        F.array(*[F.lit(c) for c in LIST_FIELDS]),
        F.array(*[F.coalesce(F.col(c), empty) for c in LIST_FIELDS]),
    )
    return single_rows(forms).select(
        "session_id", "seq", "ts", F.coalesce("action", F.lit("")).alias("action"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in PRODUCT_SCALARS],
        lists.alias("lists"),
    )


def read_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Read ``product_forms`` with its declared schema (a mismatch is refused) and shape it."""
    return submissions(read_table(spark, root, "product_forms"))
