"""Shared views of posted form actions.

A form action is one row of ``product_forms``.  The jobs see each distinct
``(session_id, seq)`` once, compare stripped text, and read the pricing lists
as one array of level structs aligned on ``level_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.functions.memo import per_context
from supplyline.functions.text import nz, raw_given, strip
from supplyline.operators.joins import broadcast_if_small
from supplyline.session import materialize
from supplyline.sources.schemas import LEVEL_FIELDS, PRODUCT_SCALARS

# Short names of the level struct fields: the list name without ``level_``.
LEVEL_KEYS = [name[len("level_"):] for name in LEVEL_FIELDS]

# Fields that the rules read of every level, and those that they read of levels of one method.
SHARED_KEYS = ["type", "pricing_method", "currency", "moq_uom", "moq_qty", "tier_min_qty", "tier_max_qty"]
METHOD_KEYS = {code: [k for k in LEVEL_KEYS if k.startswith(f"{start}_")] for code, start in {
    "net_cost": "net", "price_levels": "pl", "discount_based": "db", "ehc_based": "ehc",
    "promo_pricing": "pr", "quote_pricing": "qt", "tender_pricing": "td"}.items()}

# Stripped level fields of which any one being given marks a level as used.
USED_STRIPPED = ["type", "pricing_method", "currency", "moq_uom", "moq_qty"]
# Raw level fields of which any one being non-empty marks a level as used.
USED_RAW = [
    "net_list_price", "net_net_cost", "net_effective_date",
    "pl_list_price", "pl_jobber_price", "pl_net_cost", "pl_effective_date",
    "db_base_price", "db_discount_pct", "db_effective_date",
    "ehc_base_price", "pr_promo_price", "qt_price", "td_price",
]
# A level holding only core fields is still emitted as a pricing row.
EMIT_RAW_EXTRA = ["core_part_number", "core_list_price"]


def distinct_actions(forms: DataFrame) -> DataFrame:
    """One row per ``(session_id, seq)``: repeated deliveries are identical copies."""
    return forms.dropDuplicates(["session_id", "seq"])


def repeated_keys(forms: DataFrame) -> DataFrame:
    """Keys ``_session_id, _seq`` of the actions that were delivered more than once, stored."""
    key = ["session_id", "seq"]
    repeated = forms.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1")
    return broadcast_if_small(materialize(repeated.select(*[F.col(c).alias(f"_{c}") for c in key]), "repeated"), unique=True)


def single_rows(forms: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One whole row per ``(session_id, seq)``, for readers of many columns.

    The repeated keys (see :func:`repeated_keys`) are found among the keys
    alone.  Only their rows are moved and compared; all others stay where they
    are stored.
    """
    key = ["session_id", "seq"]
    repeated = repeated_keys(forms) if repeated is None else repeated
    same = F.col("session_id").eqNullSafe(F.col("_session_id")) & F.col("seq").eqNullSafe(F.col("_seq"))
    return forms.join(repeated, same, "left_anti").unionByName(forms.join(repeated, same, "left_semi").dropDuplicates(key))


def add_actions(forms: DataFrame) -> DataFrame:
    """Distinct actions whose action is exactly ``add``."""
    return distinct_actions(forms).filter(F.col("action") == "add")


def stripped_scalar(name: str) -> Column:
    return strip(F.col(name))


def _level_field(key: str, i: Column) -> Column:
    return strip(F.get(F.col(f"level_{key}"), i))


def _is_used(i: Column) -> Column:
    used = F.lit(False)
    for k in USED_STRIPPED:
        used = used | (_level_field(k, i) != "")
    for k in USED_RAW:
        used = used | raw_given(F.get(F.col(f"level_{k}"), i))
    return used


def _per_level(one) -> Column:
    return F.transform(F.coalesce(F.col("level_type"), F.array().cast("array<string>")), one)


@per_context
def levels_column() -> Column:
    """The pricing levels of a form as ``array<struct>``, one per ``level_type`` entry.

    Each struct holds ``pos`` (0-based), ``used`` (the level is validated), the
    stripped fields that all levels have, and for each method a struct of its
    own stripped fields, which is null in levels of other methods: most fields
    belong to methods that a level does not use.  A field reads ``""`` where its
    list is shorter or absent; surplus entries are ignored.
    """

    def one(_x: Column, i: Column) -> Column:
        def fields(method: Column) -> Column:
            own = [F.when(method == code, F.struct(*[_level_field(k, i).alias(k) for k in keys])).alias(code)
                   for code, keys in METHOD_KEYS.items()]
            shared = [(method if k == "pricing_method" else _level_field(k, i)).alias(k) for k in SHARED_KEYS]
            return F.struct(i.alias("pos"), _is_used(i).alias("used"), *shared, *own)

        # An array of one binds the method, so that it is stripped once and not for every comparison.
        return F.get(F.transform(F.array(_level_field("pricing_method", i)), fields), F.lit(0))

    return _per_level(one)


@per_context
def emitted_methods() -> Column:
    """The stripped method of every level that becomes a pricing row, in order."""

    def one(_x: Column, i: Column) -> Column:
        emitted = _is_used(i)
        for k in EMIT_RAW_EXTRA:
            emitted = emitted | raw_given(F.get(F.col(f"level_{k}"), i))
        return F.when(emitted, _level_field("pricing_method", i))

    return F.array_compact(_per_level(one))


def level_count() -> Column:
    return F.size(F.coalesce(F.col("level_type"), F.array().cast("array<string>")))


def zip_to_shortest(lists: list[str]) -> Column:
    return _zip_to_shortest(tuple(lists))


@per_context
def _zip_to_shortest(lists: tuple[str, ...]) -> Column:
    """Align lists by position up to the shortest one; a null list counts as empty.

    Returns ``array<struct<pos, raw_0.., >>`` where ``raw_k`` is the k-th list's
    element as posted (null elements read as ``""``).
    """
    arrays = [F.coalesce(F.col(c), F.array().cast("array<string>")) for c in lists]
    shortest = F.least(*[F.size(a) for a in arrays]) if len(arrays) > 1 else F.size(arrays[0])
    first = arrays[0]

    def one(_x: Column, i: Column) -> Column:
        return F.struct(i.alias("pos"), *[nz(F.get(a, i)).alias(f"v{k}") for k, a in enumerate(arrays)])

    return F.slice(F.transform(first, one), 1, shortest)
