"""Load, validate and reconcile the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from ledgerstar.analytics.catalog import collect_view_metrics, create_persistent_views
from ledgerstar.analytics.reports import summarise_load
from ledgerstar.catalogs.tables import Catalogs, read_catalogs
from ledgerstar.functions.dates import month_key_range
from ledgerstar.operators.frames import literal_rows
from ledgerstar.plans.locations import delivery_folder, target_path, target_store
from ledgerstar.plans.reports import REPORT_MONTH
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.session import create_isolated_session
from ledgerstar.sinks.store import Store
from ledgerstar.sources.balances import BalanceSources
from ledgerstar.sources.tables import read_table
from ledgerstar.warehouse import keys, load, reconcile, validate
from ledgerstar.warehouse.build import build_warehouse
from ledgerstar.warehouse.star import (
    FACT_KEYS,
    FACT_MEASURES,
    FACTS,
    REJECT_SUMMARY_COLUMNS,
    REJECTS,
    Star,
    read_star,
    read_warehouse,
)


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[BalanceSources, Catalogs[DataFrame]]:
    return BalanceSources.read(spark, data_dir), read_catalogs(spark, data_dir)


def warehouse_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the star schema from the three balance sources and the catalogs, and return the stored facts.

    A record is loaded if it has a date, a bank, a non-negative balance and a match in every catalog.
    All other records are quarantined with a reject reason. The existing warehouse is replaced atomically.
    """
    target = target_path(spark, target)
    load.load_warehouse(*_read_inputs(spark, data_dir), target)
    return Store(spark, target).read(FACTS).select(*FACT_KEYS, *FACT_MEASURES)


def mirror_warehouse_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load a mirror warehouse using strict validation, and return the stored facts.

    The mirror includes only sheets with the standard layout and dates on which deposits were reported.
    Comparing it with the main warehouse shows how much data depends on lenient parsing.
    """
    target = target_path(spark, target)
    load.load_mirror(*_read_inputs(spark, data_dir), target)
    return Store(spark, target).read(FACTS).select(*FACT_KEYS, *FACT_MEASURES)


def load_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return every record that a load would reject, with its reject reason.

    Rejects and facts together account for every source record. ``motivo`` is the first check that fails.
    """
    sources, catalogs = _read_inputs(spark, data_dir)
    rejected_df = keys.rejects(
        keys.resolve_keys(sources.records(reused=True), catalogs, only_rejects=True)
    )
    return (
        target_store(spark, target)
        .replace(REJECTS, rejected_df)
        .read()
        .select(*REJECT_SUMMARY_COLUMNS)
    )


def quarantine_reload(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the dimensions, load the quarantined records whose keys now resolve, and return the outcomes.

    Many rejects only reference a late-arriving bank, canton or product, which does not justify a full reload.
    For each source and original ``motivo``, ``resultado`` is either ``loaded`` or the check that now fails.
    Runs an initial load first if ``target`` has no fact table.
    """
    store = target_store(spark, target)
    sources = BalanceSources.read(spark, data_dir).parsed()
    if not store.latest().holds(FACTS):
        load.load_warehouse(sources, read_catalogs(spark, data_dir), store.folder.root)
    load.retry_quarantine(sources, store.folder.root)
    return store.read(load.RETRY_OUTCOMES)


def warehouse_views_publish(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str = "banca_ensayo",
) -> DataFrame:
    """Publish the cube and KPI views over an empty warehouse, load it, and return view metrics for both phases.

    Dashboards query views by name and must see each load without a manual refresh. The views are created once in
    the database ``namespace``; an isolated session queries them before and after importing the star schema from
    ``data_dir``. Overwrites any warehouse at ``target``; use the ``views`` command to publish over existing data.
    """
    store = target_store(spark, target)
    star = read_star(spark, data_dir)
    reader_session = create_isolated_session(spark)
    if Store(spark, data_dir).folder.root == store.folder.root:
        raise ValueError("the star cannot be copied onto itself")
    if store.latest().holds(FACTS):
        load.import_star(
            Star(star.facts.limit(0), star.catalogs.map(lambda df: df.limit(0))),
            store.folder.root,
        )
    create_persistent_views(store, namespace)
    view_metrics = [
        {"fase": "empty", **totals}
        for totals in collect_view_metrics(reader_session, namespace)
    ]
    load.import_star(star, store.folder.root)
    view_metrics += [
        {"fase": "loaded", **totals}
        for totals in collect_view_metrics(reader_session, namespace)
    ]
    return literal_rows(
        spark,
        "fase string, vista string, filas bigint, saldo decimal(30,2)",
        view_metrics,
    )


def warehouse_end_to_end(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build, validate and publish a warehouse from the raw workbooks, and return a summary of its facts.

    Each stage reads the previous stage's stored output and overwrites its own, so an interrupted run is safe
    to rerun. The cube and KPIs are published as views: persisted in the Spark catalog if ``target`` is given,
    and otherwise session-scoped, because scratch storage is deleted when the application exits.
    """
    static_catalogs = (
        read_table(spark, data_dir, name) for name in ("cat_operation", "cat_source")
    )
    folders = delivery_folder(spark, data_dir), target_path(spark, target)
    return summarise_load(
        build_warehouse(
            spark, *folders, *static_catalogs, views_in="default" if target else None
        )
    )


def fact_month_reload(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    month: str = REPORT_MONTH,
) -> DataFrame:
    """Reload one month into a copy of the warehouse, and return row counts, key counts and balances per date.

    Banks restate individual months, so only that month's files are overwritten to avoid a full rewrite.
    Copies the warehouse first if ``target`` has no fact table.
    """
    store = target_store(spark, target)

    def import_star_if_missing() -> None:
        if not store.latest().holds(FACTS):
            load.import_star(read_star(spark, data_dir), store.folder.root)

    _, records = run_concurrently(
        spark,
        import_star_if_missing,
        lambda: BalanceSources.read(spark, data_dir).records_of(month),
    )
    load.reload_month(records, store.folder.root, month)
    return (
        store.read(FACTS)
        .groupBy("tiempo_sk", "tipo_operacion_sk", "fuente_sk")
        .agg(
            count("*").alias("hechos"),
            count_distinct("saldo_sk").alias("claves"),
            F.sum("saldo_total").alias("saldo"),
        )
        .withColumn("recargado", col("tiempo_sk").between(*month_key_range(month)))
    )


def warehouse_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load checks on the warehouse in ``data_dir``.

    Checks for orphan keys, accounting identity violations and negative balances report FALLA if any are found.
    Table sizes, history, hierarchy and time coverage are reported as INFO.
    """
    return validate.build_validation_report(read_star(spark, data_dir))


def warehouse_key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates for each primary key, each business key and the fact table grain.

    Unlike a database, Parquet does not enforce uniqueness, and a duplicate dimension key fans out facts in joins.
    """
    return validate.check_key_constraints(read_star(spark, data_dir))


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with a foreign key that has no matching dimension row.

    These are exactly the facts excluded from the cube, so they explain why its totals are lower.
    """
    return validate.find_orphans(read_star(spark, data_dir))


def source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total balance that each source contributes to the warehouse.

    The master data source produces no facts, so it reports the combined row count of the five catalogs instead.
    """
    return validate.source_lineage(read_star(spark, data_dir))


def accounting_identity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans whose total balance differs from the sum of its components.

    The rounding tolerance is plus or minus five cents. Loans missing any of the three components are not checked.
    """
    return validate.find_identity_violations(
        *read_warehouse(spark, data_dir, "fact_balances")
    )


def entity_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the covered and missing months for the whole warehouse and for each bank.

    A missing snapshot distorts monthly changes and averages without failing any other check.
    """
    return validate.time_coverage(
        *read_warehouse(spark, data_dir, "fact_balances", "cat_entity")
    )


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged deposits with the facts that a load would produce from them, by month.

    Row counts and balances must both match for OK. The row count difference is that month's rejected deposits.
    """
    staging_df = read_table(spark, data_dir, "staging_deposits")
    return reconcile.reconcile_staging_with_facts(
        staging_df, read_catalogs(spark, data_dir)
    )


def stored_deposits_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile staged deposits with the stored deposit facts, by bank and month and in total.

    No load is run, so this also detects facts that were lost, duplicated or modified after loading. Row counts
    and balances must both match for OK. The result is written to ``target``.
    """
    staging_df = read_table(spark, data_dir, "staging_deposits")
    return reconcile.audit_deposits(staging_df, data_dir, target_store(spark, target))


def mirror_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the main and mirror warehouses, and compare their row counts and balances.

    Both sides are read back from storage. Use ``mirror_row_diff`` to find the facts that cause a mismatch.
    """
    inputs = _read_inputs(spark, data_dir)
    root = target_path(spark, target)
    main_path = f"{root}/principal"
    mirror_path = f"{root}/espejo"
    load.load_star_and_mirror(*inputs, main_path, mirror_path)
    return reconcile.compare_stars(Store(spark, main_path), Store(spark, mirror_path))


def mirror_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts whose occurrence counts would differ between the main and mirror loads.

    Facts are compared on their keys and measures. Comparing counts also detects duplicates on only one side.
    """
    return reconcile.diff_star_and_mirror_loads(*_read_inputs(spark, data_dir))
