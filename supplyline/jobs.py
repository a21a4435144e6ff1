"""Runnable jobs: each function takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the intake tables as ``{name}.parquet``.  The
functions read only the tables they need (column pruning and filter pushdown
reach the parquet scans) and return lazy DataFrames; nothing is collected.
Jobs with effects (writing catalogs, landing files, syncing assets) write
below the session's work folder (see :mod:`supplyline.session`) unless an
output root is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.operators import batches, catalog, validation
from supplyline.sources.tables import read_table


def _utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _forms(spark: SparkSession, root: str):
    _utc(spark)
    return read_table(spark, root, "product_forms"), read_table(spark, root, "feed_vendors")


# ---------------------------------------------------------------- validation

def validate_items(spark: SparkSession, root: str) -> DataFrame:
    """Vendor, SKU, UNSPSC, hazmat and status messages per add action."""
    return validation.validate_items(*_forms(spark, root))


def validate_item_codes(spark: SparkSession, root: str) -> DataFrame:
    """Barcode and quantity messages per add action."""
    return validation.validate_item_codes(*_forms(spark, root))


def validate_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Over-long short and long descriptions per add action."""
    return validation.validate_descriptions(*_forms(spark, root))


def require_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Add actions posting no pricing level, or only blank ones."""
    return validation.require_pricing(*_forms(spark, root))


def validate_levels(spark: SparkSession, root: str) -> DataFrame:
    """Level type, method and currency messages of used pricing levels."""
    return validation.validate_levels(*_forms(spark, root))


def validate_level_quantities(spark: SparkSession, root: str) -> DataFrame:
    """MOQ, MOQ unit and tier quantity messages of used pricing levels."""
    return validation.validate_level_quantities(*_forms(spark, root))


def validate_net_cost(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_net_cost(*_forms(spark, root))


def validate_price_levels(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_price_levels(*_forms(spark, root))


def validate_discount(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_discount(*_forms(spark, root))


def validate_ehc(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_ehc(*_forms(spark, root))


def validate_dated_prices(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_dated_prices(*_forms(spark, root))


def validate_products(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and ordered messages of every add action."""
    return validation.validate_products(*_forms(spark, root))


# ---------------------------------------------------------------- admission

def _detail(spark: SparkSession, root: str) -> DataFrame:
    return batches.assign_batches_detail(*_forms(spark, root))


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batch number and outcome of every distinct form action."""
    return batches.assign_batches(*_forms(spark, root))


def lock_vendor(spark: SparkSession, root: str) -> DataFrame:
    return batches.lock_vendor(_detail(spark, root))


def dedupe_skus_across_batches(spark: SparkSession, root: str) -> DataFrame:
    """SKUs admitted again in a later batch of their session."""
    from supplyline.operators import batches
    return batches.dedupe_skus_across_batches(_detail(spark, root))


def dedupe_skus(spark: SparkSession, root: str) -> DataFrame:
    return batches.dedupe_skus(_detail(spark, root))


def exportable_batches(spark: SparkSession, root: str) -> DataFrame:
    return batches.exportable_batches(_detail(spark, root))


# ---------------------------------------------------------------- catalog tables

def _admitted(spark: SparkSession, root: str, *shared: str) -> DataFrame:
    """Admitted form rows; what the ``shared`` sheets read of them is written once to the checkpoint folder."""
    from supplyline.session import materialize
    forms, vendors = _forms(spark, root)
    admitted = catalog.admitted_forms(forms, batches.assign_batches_detail(forms, vendors))
    if shared:
        return materialize(admitted.select(*catalog.form_columns(*shared)), "admitted")
    return admitted


def item_master(spark: SparkSession, root: str) -> DataFrame:
    return catalog.item_master(_admitted(spark, root))


def descriptions(spark: SparkSession, root: str) -> DataFrame:
    return catalog.descriptions(_admitted(spark, root))


def extended_info(spark: SparkSession, root: str) -> DataFrame:
    return catalog.extended_info(_admitted(spark, root))


def attributes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.attributes(_admitted(spark, root))


def part_interchange(spark: SparkSession, root: str) -> DataFrame:
    return catalog.part_interchange(_admitted(spark, root))


def packages(spark: SparkSession, root: str) -> DataFrame:
    return catalog.packages(_admitted(spark, root))


def digital_assets(spark: SparkSession, root: str) -> DataFrame:
    return catalog.digital_assets(_admitted(spark, root))


def pricing_levels(spark: SparkSession, root: str) -> DataFrame:
    return catalog.pricing_levels(_admitted(spark, root))


def pricing(spark: SparkSession, root: str) -> DataFrame:
    return catalog.pricing(catalog.pricing_levels(_admitted(spark, root)))


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalog.batch_summary(_admitted(spark, root))


def _price(method: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return catalog.price_by_method(catalog.pricing_levels(_admitted(spark, root)), method)
    job.__name__ = f"price_{method}"
    job.__doc__ = f"Pricing rows of {method} levels."
    return job


price_net_cost = _price("net_cost")
price_price_levels = _price("price_levels")
price_discount_based = _price("discount_based")
price_ehc_based = _price("ehc_based")
price_promo_pricing = _price("promo_pricing")
price_quote_pricing = _price("quote_pricing")
price_tender_pricing = _price("tender_pricing")
price_core_pricing = _price("core_pricing")


# ---------------------------------------------------------------- reports on intake

def read_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Posted form actions with the fixed schema, one row per action, absent fields empty."""
    from supplyline.sources.submissions import read_submissions as read
    _utc(spark)
    return read(spark, root)


def rejection_reasons_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import reports
    forms, vendors = _forms(spark, root)
    verdicts = validation.with_verdict(validation.validation_input(forms, vendors)).select(
        "session_id", "seq", F.col("v_vendor").alias("vendor"), "errors").dropDuplicates(["session_id", "seq"])
    return reports.rejection_reasons_by_vendor(verdicts)


def vendor_intake_scorecard(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import reports
    forms, vendors = _forms(spark, root)
    detail = batches.assign_batches_detail(forms, vendors)
    return reports.vendor_intake_scorecard(detail, batches.exportable_batches(detail), vendors)


def pricing_method_mix(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import reports
    return reports.pricing_method_mix(pricing(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import reports
    return reports.approx_price_quantiles(pricing(spark, root))


def approx_distinct_skus_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import reports
    forms, _ = _forms(spark, root)
    return reports.approx_distinct_skus_by_vendor(forms)


def unknown_vendor_activity(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import reports
    forms, vendors = _forms(spark, root)
    names = reports.vendor_names(forms, read_table(spark, root, "upload_requests"),
                                 read_table(spark, root, "asset_offers"), read_table(spark, root, "cleanup_requests"))
    return reports.unknown_vendor_activity(names, vendors)


def _exported(spark: SparkSession, root: str, *sheets: str) -> tuple[DataFrame, DataFrame]:
    """What the sheets read of the admitted form rows of exported batches, written once, and the batches."""
    from supplyline.session import materialize

    forms, vendors = _forms(spark, root)
    detail = materialize(batches.assign_batches_detail(forms, vendors).drop("errors"), "outcomes")
    exported = materialize(batches.exportable_batches(detail), "exported-batches")
    inside = detail.join(exported.select("session_id", "batch_no"), ["session_id", "batch_no"], "left_semi")
    return materialize(catalog.admitted_forms(forms, inside).select(*catalog.form_columns(*sheets)), "exported"), exported


def current_item_catalog(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Merge exported products into the catalog stored below ``output_root`` and return its current rows."""
    from supplyline.operators import reports
    from supplyline.session import new_run_folder
    from supplyline.sources.catalog_store import merge_rows

    forms, vendors = _forms(spark, root)
    detail = batches.assign_batches_detail(forms, vendors)
    items = catalog.item_master(catalog.admitted_forms(forms, detail))
    rows = reports.exported_item_rows(items, batches.exportable_batches(detail))
    target = output_root or new_run_folder(spark, "current-items")
    return reports.current_item_catalog(merge_rows(rows, f"{target}/exported_items", ["session_id", "seq"]))


def catalog_history(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Merge exported products into the history stored below ``output_root`` and return all versions."""
    from supplyline.operators import history
    from supplyline.session import new_run_folder
    from supplyline.sources.catalog_store import merge_rows

    admitted, exported = _exported(spark, root, *catalog.SHEETS)
    versions = history.exported_versions(catalog.catalog_tables(admitted), exported)
    target = output_root or new_run_folder(spark, "history")
    return history.catalog_history(merge_rows(versions, f"{target}/versions", ["session_id", "seq"]))


def compare_interchange_prices(spark: SparkSession, root: str, as_of: str = "2026-03-01") -> DataFrame:
    """For each replaced part number, what vendors charge on day ``as_of`` and which product is cheapest."""
    from supplyline.operators import reports
    from supplyline.session import materialize

    forms, vendors = _forms(spark, root)
    detail = materialize(batches.assign_batches_detail(forms, vendors).drop("errors"), "outcomes")
    found, exported = catalog.products(forms), batches.exportable_batches(detail)
    items = catalog.only_admitted(catalog.item_master(found), catalog.admitted_keys(detail))
    current = reports.current_items(reports.exported_item_rows(items, exported))
    # References and prices are joined with the current products by their actions, which leaves out those not admitted.
    # Stored first: filters on derived prices would repeat their long expressions.
    prices = materialize(catalog.pricing(catalog.pricing_levels(found)).select(
        "session_id", "seq", "Currency", "Pricing_Type", "Pricing_Amount", "Effective_Date", "Start_Date", "End_Date"), "prices")
    return reports.compare_interchange_prices(current, catalog.part_interchange(found), prices, as_of)


def interchange_groups(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators.graph import interchange_groups as groups
    forms, vendors = _forms(spark, root)
    found, keys = catalog.products(forms), catalog.admitted_keys(batches.assign_batches_detail(forms, vendors))
    return groups(*[catalog.only_admitted(rows, keys) for rows in (catalog.item_master(found), catalog.part_interchange(found))])


def audit_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import reports
    return reports.audit_vocabularies(catalog.catalog_tables(_admitted(spark, root, *catalog.SHEETS)))


def append_batch(spark: SparkSession, root: str, catalog_root: str) -> DataFrame:
    """Add the products of new form actions to the catalog stored at ``catalog_root``, whose batches may be open."""
    from supplyline.plans.appending import append_products
    return append_products(*_forms(spark, root), catalog_root)


def intake_products(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Whole intake over the tables; outputs go to ``output_root`` (default: a fresh work folder)."""
    from supplyline.plans.intake import intake_products as run
    from supplyline.session import new_run_folder
    forms, vendors = _forms(spark, root)
    return run(forms, vendors, output_root or new_run_folder(spark, "intake"))


def write_catalog(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    from supplyline.session import new_run_folder
    from supplyline.sources.catalog_store import write_catalog as write
    forms, vendors = _forms(spark, root)
    tables = catalog.admitted_tables(forms, batches.assign_batches_detail(forms, vendors))
    return write(tables, output_root or new_run_folder(spark, "catalog"))


def export_workbooks(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    from supplyline.session import new_run_folder
    from supplyline.sources.workbooks import export_workbooks as export
    admitted, exported = _exported(spark, root, *catalog.SHEETS)
    return export(catalog.catalog_tables(admitted), exported, output_root or new_run_folder(spark, "workbooks"))


# ---------------------------------------------------------------- object store

def _blobs(spark: SparkSession, root: str) -> DataFrame:
    _utc(spark)
    return read_table(spark, root, "blob_store")


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.sources import store
    return store.scan_files(_blobs(spark, root))


def fingerprint_files(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.sources import store
    return store.fingerprint_files(_blobs(spark, root))


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.sources import store
    return store.read_manifests(_blobs(spark, root))


def read_markers(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.sources import store
    return store.read_markers(_blobs(spark, root))


def latest_manifest(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.sources import store
    return store.latest_manifest(_blobs(spark, root))


def retain_latest(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.sources import store
    return store.retain_latest(_blobs(spark, root))


def retain_listed(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.sources import store
    return store.retain_listed(read_table(spark, root, "cleanup_requests"), _blobs(spark, root))


def incomplete_landings(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.sources import store
    return store.incomplete_landings(_blobs(spark, root))


def storage_by_vendor_folder(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.sources import store
    return store.storage_by_vendor_folder(_blobs(spark, root))


def duplicate_asset_content(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.sources import store
    return store.duplicate_asset_content(_blobs(spark, root))


def approx_distinct_contents(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.sources import store
    return store.approx_distinct_contents(_blobs(spark, root))


def latest_approved_pricing(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.sources import store
    return store.latest_approved_pricing(_blobs(spark, root))


def delete_files(spark: SparkSession, root: str, enabled: bool = False) -> DataFrame:
    """Apply the retain-latest and clean-up deletion plans to a working copy of the store.

    The listed blobs are first written to a fresh store folder made by this
    run; the plans are then applied there (a dry run unless ``enabled``).
    """
    import uuid as _uuid

    from supplyline.session import materialize, new_run_folder, python_partitions
    from supplyline.sources import store
    from supplyline.sources.objects import claim_store, delete_objects, materialize_store
    blobs = _blobs(spark, root)
    plan = materialize(
        store.retain_latest(blobs).select("container", "path")
        .unionByName(store.retain_listed(read_table(spark, root, "cleanup_requests"), blobs).select("container", "path"))
        .distinct(), "deletions").repartition(python_partitions(spark), "path")
    target = new_run_folder(spark, "store")
    run_id = _uuid.uuid4().hex
    claim_store(target, run_id)
    materialize_store(blobs.join(plan.select("path"), "path", "left_semi"), target).count()
    return delete_objects(plan, target, run_id, enabled)


# ---------------------------------------------------------------- uploads

def _uploads(spark: SparkSession, root: str):
    _utc(spark)
    return read_table(spark, root, "upload_requests")


def validate_uploads(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import uploads
    return uploads.validate_uploads(_uploads(spark, root))


def classify_vendors(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import uploads
    return uploads.classify_vendors(_uploads(spark, root), read_table(spark, root, "feed_vendors"))


def screen_files(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import uploads
    return uploads.screen_files(_uploads(spark, root))


def route_uploads(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import uploads
    return uploads.route_uploads(_uploads(spark, root))


def path_collisions(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import uploads
    return uploads.path_collisions(uploads.route_uploads(_uploads(spark, root)))


def landing_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, the time from each landable request to its completion marker."""
    from supplyline.operators import reports
    from supplyline.plans.landing import landing_plan

    requests = _uploads(spark, root)
    return reports.landing_latency(requests, landing_plan(requests)[3], read_table(spark, root, "landing_store"))


def reconcile_landings(spark: SparkSession, root: str) -> DataFrame:
    """State of every object that upload requests should have left in the store, and which requests to land again."""
    from supplyline.operators import landing_audit
    from supplyline.plans.landing import landing_plan

    requests = _uploads(spark, root)
    expected = landing_audit.expected_objects(requests, *landing_plan(requests)[1:])
    return landing_audit.reconcile_landings(expected, read_table(spark, root, "staged_files"), read_table(spark, root, "landing_store"))


# ---------------------------------------------------------------- assets

def _offers(spark: SparkSession, root: str):
    _utc(spark)
    return read_table(spark, root, "asset_offers"), read_table(spark, root, "blob_store")


def screen_assets(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import assets
    return assets.screen_assets(_offers(spark, root)[0])


def match_assets(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import assets
    return assets.match_assets(*_offers(spark, root))


def plan_asset_sync(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import assets
    return assets.plan_asset_sync(*_offers(spark, root))


def asset_reuse_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    from supplyline.operators import assets
    return assets.asset_reuse_by_vendor(*_offers(spark, root))


# ---------------------------------------------------------------- streams

def stream_intake(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run streaming admission over the forms until caught up; return everything it emitted."""
    from supplyline.session import new_run_folder
    from supplyline.sources.tables import table_path
    from supplyline.streaming.intake_stream import run_stream_intake
    _utc(spark)
    work = work or new_run_folder(spark, "stream-intake")
    run_stream_intake(spark, table_path(root, "product_forms"), read_table(spark, root, "feed_vendors"),
                      f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_rejection_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from supplyline.session import new_run_folder
    from supplyline.sources.tables import table_path
    from supplyline.streaming.intake_stream import run_stream_rejection_counts
    _utc(spark)
    work = work or new_run_folder(spark, "stream-rejections")
    run_stream_rejection_counts(spark, table_path(root, "product_forms"), read_table(spark, root, "feed_vendors"),
                                f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_asset_offers(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    from supplyline.session import new_run_folder
    from supplyline.sources.tables import table_path
    from supplyline.streaming.asset_stream import run_stream_asset_offers
    _utc(spark)
    work = work or new_run_folder(spark, "stream-offers")
    run_stream_asset_offers(spark, table_path(root, "asset_offers"), read_table(spark, root, "blob_store"),
                            f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").drop("batch_id")
