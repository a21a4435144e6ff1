"""Product validation: every rule of the entry form as column expressions.

Each rule group yields, per add action, an ordered ``array<struct<level,
message>>``; ``level`` is the 1-based pricing level a message concerns, or null
for product-level rules.  ``validate_products`` concatenates the groups in the
fixed order and accepts a product only when no message remains.  Nothing runs
in Python: the rules are ``when`` expressions over stripped text, evaluated
row by row inside the scan of the forms, so validation is narrow and never
shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.functions.memo import per_context
from supplyline.functions.text import is_decimal_digits, is_numeric, parse_number, strip
from supplyline.functions.vocab import (
    BARCODE_TYPES, CURRENCIES, HAZMAT_FLAGS, LEVEL_TYPES, PRICING_METHODS, PRODUCT_STATUSES,
    QUANTITY_UNITS,
)
from supplyline.operators.joins import broadcast_if_small
from supplyline.operators.forms import level_count, levels_column, zip_to_shortest
from supplyline.sources.schemas import EHC_REGIONS, LEVEL_FIELDS, PRODUCT_SCALARS

MESSAGE_TYPE = "array<struct<level:int,message:string>>"

REQUIRED_LEVEL_MESSAGE = "At least one pricing level is required."
NO_USED_LEVEL_MESSAGE = "At least one valid pricing level must be entered."


def _msg(cond: Column, text: Column | str, level: Column | None = None) -> Column:
    if level is None:
        level = F.lit(None).cast("int")
    message = F.lit(text) if isinstance(text, str) else text
    return F.when(cond, F.struct(level.alias("level"), message.alias("message")))


def _messages(*items: Column) -> Column:
    if not items:
        return F.array().cast(MESSAGE_TYPE)
    return F.array_compact(F.array(*items)).cast(MESSAGE_TYPE)


# ---------------------------------------------------------------- inputs

def spread(forms: DataFrame) -> DataFrame:
    """Hash-distribute form rows on ``(session_id, seq)`` when the scan has fewer tasks than cores.

    Validation is CPU-heavy per row.  A large table arrives in many splits and
    is left alone; a table stored in a few large row groups would otherwise be
    validated by a few tasks.  Hashing on the key also places repeated
    deliveries together, so the later de-duplication needs no second shuffle.
    """
    if forms.isStreaming:
        return forms
    cores = forms.sparkSession.sparkContext.defaultParallelism
    if forms.rdd.getNumPartitions() < cores:
        return forms.repartition(max(cores, int(forms.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
                                 "session_id", "seq")
    return forms


def validation_input(forms: DataFrame, vendors: DataFrame, adds_only: bool = True) -> DataFrame:
    """Add actions (or all actions) with the fields the rules read.

    Repeated deliveries are identical copies and are NOT removed here: the
    rules run on every row where it is stored and the (narrow) results are
    de-duplicated on ``(session_id, seq)`` afterwards, so the wide form rows
    with their 81 lists are never shuffled.  ``v_vendor_known`` comes from a
    join with the roster, broadcast after its size is checked.
    """
    chosen = forms.filter(F.col("action") == "add") if adds_only else forms
    needed = (["session_id", "seq", "ts", "action"] + PRODUCT_SCALARS + ["desc_code", "desc_value"]
              + LEVEL_FIELDS)
    adds = spread(chosen.select(*needed))
    roster = broadcast_if_small(vendors.select(F.col("vendor").alias("_roster_vendor")).distinct())
    base = adds.select(
        "session_id", "seq", "ts", F.coalesce("action", F.lit("")).alias("action"),
        F.date_format("ts", "yyyy-MM-dd").alias("today"),
        strip("vendor_name").alias("v_vendor"),
        strip("sku").alias("v_sku"),
        strip("unspsc_code").alias("v_unspsc"),
        strip("hazmat_flag").alias("v_hazmat"),
        strip("product_status").alias("v_status"),
        strip("barcode_type").alias("v_btype"),
        strip("barcode_number").alias("v_bnum"),
        strip("quantity_uom").alias("v_quom"),
        strip("quantity_size").alias("v_qsize"),
        zip_to_shortest(["desc_code", "desc_value"]).alias("v_desc_pairs"),
        level_count().alias("v_level_count"),
        levels_column().alias("v_levels"),
    )
    joined = base.join(roster, base["v_vendor"] == roster["_roster_vendor"], "left")
    return joined.withColumn("v_vendor_known", F.col("_roster_vendor").isNotNull()).drop("_roster_vendor")


# ---------------------------------------------------------------- product rules

@per_context
def item_messages() -> Column:
    """Vendor, SKU, UNSPSC, hazmat flag and status."""
    v, sku = F.col("v_vendor"), F.col("v_sku")
    unspsc, hazmat, status = F.col("v_unspsc"), F.col("v_hazmat"), F.col("v_status")
    return _messages(
        _msg(v == "", "Vendor is required."),
        _msg((v != "") & ~F.col("v_vendor_known"),
             F.concat(F.lit("Vendor '"), v, F.lit("' is not in the allowed list."))),
        _msg(sku == "", "Part Number (SKU) is required."),
        _msg((unspsc != "") & ~(is_decimal_digits(unspsc) & (F.length(unspsc) == 8)),
             "UNSPSC Code must be exactly 8 numeric digits if provided."),
        _msg((hazmat != "") & ~hazmat.isin(HAZMAT_FLAGS), "Hazardous Material must be Y or N."),
        _msg((status != "") & ~status.isin(PRODUCT_STATUSES),
             "Product Status must be one of: " + ", ".join(PRODUCT_STATUSES)),
    )


@per_context
def item_code_messages() -> Column:
    """Barcode number and type, quantity unit and size."""
    bnum, btype = F.col("v_bnum"), F.col("v_btype")
    quom, qsize = F.col("v_quom"), F.col("v_qsize")
    digits = is_decimal_digits(bnum)
    n = F.length(bnum)
    given_num = bnum != ""
    return _messages(
        _msg(given_num & ~digits, "Barcode Number must be numeric."),
        _msg(given_num & digits & (btype == "UPC") & (n != 12), "UPC Barcode must be exactly 12 digits."),
        _msg(given_num & digits & (btype == "EAN") & (n != 14), "EAN Barcode must be exactly 14 digits."),
        _msg(given_num & digits & (btype == "") & ~n.isin(12, 14), "Barcode must be 12-digit UPC or 14-digit EAN."),
        _msg((btype != "") & ~btype.isin(BARCODE_TYPES), "Barcode Type must be UPC or EAN."),
        _msg((quom != "") & ~quom.isin(QUANTITY_UNITS),
             "Quantity Size Unit must be one of: " + ", ".join(QUANTITY_UNITS)),
        _msg((qsize != "") & ~is_numeric(qsize), "Quantity Size must be numeric."),
    )


@per_context
def description_messages() -> Column:
    """DES and SHO descriptions longer than 40 characters, one message per pair."""

    def one(p: Column) -> Column:
        code, value = strip(p["v0"]), strip(p["v1"])
        return _msg(code.isin("DES", "SHO") & (F.length(value) > 40),
                    F.concat(F.lit("Description with code "), code, F.lit(" must be <= 40 characters.")))

    return F.array_compact(F.transform(F.col("v_desc_pairs"), one)).cast(MESSAGE_TYPE)


# ---------------------------------------------------------------- level rules

def _level_no(lvl: Column) -> Column:
    return (lvl["pos"] + 1).cast("int")


def _prefix(lvl: Column, tag: str | None) -> Column:
    middle = f" ({tag}): " if tag else ": "
    return F.concat(F.lit("Pricing Level "), _level_no(lvl).cast("string"), F.lit(middle))


def _lmsg(lvl: Column, tag: str | None, cond: Column, text: Column | str) -> Column:
    body = F.lit(text) if isinstance(text, str) else text
    return _msg(cond, F.concat(_prefix(lvl, tag), body), _level_no(lvl))


def _required_numeric(lvl: Column, tag: str, value: Column, name: str) -> list[Column]:
    return [
        _lmsg(lvl, tag, value == "", f"{name} is required."),
        _lmsg(lvl, tag, (value != "") & ~is_numeric(value), f"{name} must be numeric."),
    ]


def _effective_date(lvl: Column, tag: str, value: Column) -> list[Column]:
    return [
        _lmsg(lvl, tag, value == "", "Effective Date is required."),
        _lmsg(lvl, tag, (value != "") & (value < F.col("today")), "Effective Date cannot be before today."),
    ]


def level_messages(lvl: Column) -> list[Column]:
    """Level type, pricing method and currency of one used level."""
    t, m, c = lvl["type"], lvl["pricing_method"], lvl["currency"]
    return [
        _lmsg(lvl, None, t == "", "Level Type is required."),
        _lmsg(lvl, None, (t != "") & ~t.isin(LEVEL_TYPES), "Level Type must be Each, Case, Pallet, or Bulk."),
        _lmsg(lvl, None, m == "", "Pricing Method is required."),
        _lmsg(lvl, None, (m != "") & ~m.isin(PRICING_METHODS), "Invalid Pricing Method selected."),
        _lmsg(lvl, None, c == "", "Currency is required."),
        _lmsg(lvl, None, (c != "") & ~c.isin(CURRENCIES), "Currency must be CAD or USD."),
    ]


def level_quantity_messages(lvl: Column) -> list[Column]:
    """Minimum order quantity and unit and tier quantities of one used level."""
    moq, uom = lvl["moq_qty"], lvl["moq_uom"]
    tmin, tmax = lvl["tier_min_qty"], lvl["tier_max_qty"]
    units = ", ".join(QUANTITY_UNITS)
    return [
        _lmsg(lvl, None, (moq != "") & ~is_numeric(moq), "MOQ must be numeric."),
        _lmsg(lvl, None, (uom != "") & ~uom.isin(QUANTITY_UNITS), f"MOQ Unit must be a valid unit ({units})."),
        _lmsg(lvl, None, (tmin != "") & ~is_numeric(tmin), "Tier Min Qty must be numeric."),
        _lmsg(lvl, None, (tmax != "") & ~is_numeric(tmax), "Tier Max Qty must be numeric."),
    ]


def net_cost_messages(lvl: Column) -> list[Column]:
    tag = "Net Cost"
    return (_required_numeric(lvl, tag, lvl["net_list_price"], "List Price")
            + _required_numeric(lvl, tag, lvl["net_net_cost"], "Net Cost")
            + _effective_date(lvl, tag, lvl["net_effective_date"]))


def price_levels_messages(lvl: Column) -> list[Column]:
    tag = "Price Levels"
    return (_required_numeric(lvl, tag, lvl["pl_list_price"], "List Price")
            + _required_numeric(lvl, tag, lvl["pl_jobber_price"], "Jobber Price")
            + _required_numeric(lvl, tag, lvl["pl_net_cost"], "Net Cost")
            + _effective_date(lvl, tag, lvl["pl_effective_date"]))


def discount_messages(lvl: Column) -> list[Column]:
    tag = "Discount"
    d = lvl["db_discount_pct"]
    value = parse_number(d)
    out_of_range = ~F.isnan(value) & ((value < 0) | (value > 1))
    return (_required_numeric(lvl, tag, lvl["db_base_price"], "Base Price")
            + _required_numeric(lvl, tag, d, "Discount %")
            + [_lmsg(lvl, tag, (d != "") & is_numeric(d) & out_of_range, "Discount % must be between 0.0 and 1.0.")]
            + _effective_date(lvl, tag, lvl["db_effective_date"]))


# Optional numeric fields of an EHC level and their message labels, in order.
EHC_NUMERIC_FIELDS = (
    [("ehc_canadian_blue", "Canadian Blue"), ("ehc_qty_case", "Qty/Case"), ("ehc_moq", "Packaging MOQ")]
    + [(f"ehc_{code}_{kind}", f"{label} {kind.capitalize()}")
       for code, _, label in EHC_REGIONS for kind in ("each", "case")]
)


def ehc_messages(lvl: Column) -> list[Column]:
    tag = "EHC"
    out = _required_numeric(lvl, tag, lvl["ehc_base_price"], "Base Price")
    for key, label in EHC_NUMERIC_FIELDS:
        v = lvl[key]
        out.append(_lmsg(lvl, tag, (v != "") & ~is_numeric(v), f"{label} must be numeric."))
    return out


# Dated methods: code -> (tag, price name, price field, start field, end field)
DATED_METHODS = {
    "promo_pricing": ("Promo", "Promo Price", "pr_promo_price", "pr_start_date", "pr_end_date"),
    "quote_pricing": ("Quote", "Quote Price", "qt_price", "qt_start_date", "qt_end_date"),
    "tender_pricing": ("Tender", "Tender Price", "td_price", "td_start_date", "td_end_date"),
}


def dated_messages(lvl: Column, method: str) -> list[Column]:
    tag, name, price, start, end = DATED_METHODS[method]
    s, e = lvl[start], lvl[end]
    return (_required_numeric(lvl, tag, lvl[price], name)
            + [_lmsg(lvl, tag, s == "", "Start Date is required."),
               _lmsg(lvl, tag, e == "", "End Date is required."),
               _lmsg(lvl, tag, (s != "") & (e != "") & (s > e), "End Date cannot be before Start Date.")])


METHOD_RULES = {
    "net_cost": net_cost_messages,
    "price_levels": price_levels_messages,
    "discount_based": discount_messages,
    "ehc_based": ehc_messages,
    "promo_pricing": lambda lvl: dated_messages(lvl, "promo_pricing"),
    "quote_pricing": lambda lvl: dated_messages(lvl, "quote_pricing"),
    "tender_pricing": lambda lvl: dated_messages(lvl, "tender_pricing"),
}


class OwnFields:
    """A level as the rules of one method read it: its position and the method's own fields."""

    def __init__(self, lvl: Column, method: str):
        self.lvl, self.method = lvl, method

    def __getitem__(self, key: str) -> Column:
        return self.lvl["pos"] if key == "pos" else self.lvl[self.method][key]


def method_messages(lvl: Column, methods: list[str] | None = None) -> Column:
    """The messages of the level's own method, chosen by its exact method code."""
    chosen = methods or list(METHOD_RULES)
    expr = F.array().cast(MESSAGE_TYPE)
    for code in reversed(chosen):
        expr = F.when(lvl["pricing_method"] == code, _messages(*METHOD_RULES[code](OwnFields(lvl, code)))).otherwise(expr)
    return expr


def _per_used_level(fn) -> Column:
    """Concatenate ``fn(level)`` over used levels in position order."""
    used = F.filter(F.col("v_levels"), lambda lvl: lvl["used"])
    return F.flatten(F.transform(used, fn)).cast(MESSAGE_TYPE)


@per_context
def levels_rule_messages() -> Column:
    return _per_used_level(lambda lvl: _messages(*level_messages(lvl)))


@per_context
def level_quantity_rule_messages() -> Column:
    return _per_used_level(lambda lvl: _messages(*level_quantity_messages(lvl)))


def method_rule_messages(methods: list[str]) -> Column:
    return _method_rule_messages(tuple(methods))


@per_context
def _method_rule_messages(methods: tuple[str, ...]) -> Column:
    return _per_used_level(lambda lvl: method_messages(lvl, list(methods)))


@per_context
def require_pricing_messages() -> Column:
    none_posted = F.col("v_level_count") == 0
    none_used = ~F.exists(F.col("v_levels"), lambda lvl: lvl["used"])
    return _messages(
        _msg(none_posted, REQUIRED_LEVEL_MESSAGE),
        _msg(~none_posted & none_used, NO_USED_LEVEL_MESSAGE),
    )


@per_context
def all_messages() -> Column:
    """Every message of an add action, in the order the form reports them."""
    per_level = _per_used_level(
        lambda lvl: F.concat(_messages(*level_messages(lvl), *level_quantity_messages(lvl)), method_messages(lvl))
    )
    none_posted = F.col("v_level_count") == 0
    none_used = ~F.exists(F.col("v_levels"), lambda lvl: lvl["used"])
    pricing = F.when(none_posted, _messages(_msg(F.lit(True), REQUIRED_LEVEL_MESSAGE))).otherwise(
        F.concat(per_level, _messages(_msg(none_used, NO_USED_LEVEL_MESSAGE)))
    )
    return F.concat(item_messages(), item_code_messages(), description_messages(), pricing).cast(MESSAGE_TYPE)


# ---------------------------------------------------------------- jobs

def explode_messages(df: DataFrame, messages: Column) -> DataFrame:
    """One row per message: ``session_id, seq, level, ordinal, message`` (repeated deliveries once)."""
    narrow = df.select("session_id", "seq", messages.alias("_msgs")).dropDuplicates(["session_id", "seq"])
    return (
        narrow.select("session_id", "seq", F.posexplode("_msgs").alias("_i", "_m"))
        .select("session_id", "seq", F.col("_m.level").alias("level"),
                (F.col("_i") + 1).cast("int").alias("ordinal"), F.col("_m.message").alias("message"))
    )


def validate_items(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    return explode_messages(validation_input(forms, vendors), item_messages())


def validate_item_codes(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    return explode_messages(validation_input(forms, vendors), item_code_messages())


def validate_descriptions(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    return explode_messages(validation_input(forms, vendors), description_messages())


def require_pricing(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    return explode_messages(validation_input(forms, vendors), require_pricing_messages())


def _gated(col: Column) -> Column:
    """Level rules run only when the form posts at least one level."""
    return F.when(F.col("v_level_count") > 0, col).otherwise(F.array().cast(MESSAGE_TYPE))


def validate_levels(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    return explode_messages(validation_input(forms, vendors), _gated(levels_rule_messages()))


def validate_level_quantities(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    return explode_messages(validation_input(forms, vendors), _gated(level_quantity_rule_messages()))


def validate_net_cost(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    return explode_messages(validation_input(forms, vendors), _gated(method_rule_messages(["net_cost"])))


def validate_price_levels(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    return explode_messages(validation_input(forms, vendors), _gated(method_rule_messages(["price_levels"])))


def validate_discount(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    return explode_messages(validation_input(forms, vendors), _gated(method_rule_messages(["discount_based"])))


def validate_ehc(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    return explode_messages(validation_input(forms, vendors), _gated(method_rule_messages(["ehc_based"])))


def validate_dated_prices(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    methods = ["promo_pricing", "quote_pricing", "tender_pricing"]
    return explode_messages(validation_input(forms, vendors), _gated(method_rule_messages(methods)))


def with_verdict(checked: DataFrame) -> DataFrame:
    """Add ``errors`` (ordered messages), ``error_count`` and ``is_valid`` to validation input."""
    errors = F.col("_msgs.message")
    return (
        checked.withColumn("_msgs", all_messages())
        .select("*", errors.alias("errors"), F.size(errors).cast("int").alias("error_count"),
                (F.size(errors) == 0).alias("is_valid"))
        .drop("_msgs")
    )


def validate_products(forms: DataFrame, vendors: DataFrame) -> DataFrame:
    """One row per add action: ``session_id, seq, is_valid, errors, error_count``.

    Rejected products are the rows with ``is_valid`` false; their ``errors``
    are the quarantine record.
    """
    return with_verdict(validation_input(forms, vendors)).select(
        "session_id", "seq", "is_valid", "errors", "error_count").dropDuplicates(["session_id", "seq"])
