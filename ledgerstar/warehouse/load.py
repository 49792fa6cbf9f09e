"""Star schema loads: full load, strict mirror load, monthly reload and quarantine retry."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnull,
    monotonically_increasing_id,
    trunc,
)

from ledgerstar.catalogs.publish import (
    build_bank_location_summary,
    updated_entities,
    updated_geography,
    updated_products,
)
from ledgerstar.catalogs.tables import STAGING, SURROGATE_KEYS, Catalogs, cast_to_schema
from ledgerstar.functions.dates import in_month, load_timestamp, month_key_range
from ledgerstar.operators.checks import (
    CheckFailed,
    find_orphan_keys,
    find_duplicate_keys,
    require_no_violations,
)
from ledgerstar.operators.frames import literal_rows, union_by_name
from ledgerstar.runtime.parallel import run_concurrently
from ledgerstar.runtime.scratch import materialize
from ledgerstar.session import (
    AGGREGATE_PUSHDOWN_SETTINGS,
    UNSORTED_WRITES,
    with_settings,
)
from ledgerstar.sinks.audit import AuditEntry, Run
from ledgerstar.sinks.store import Release, Snapshot, Store, Table, WriteResult
from ledgerstar.sources.balances import BalanceSources
from ledgerstar.warehouse import keys
from ledgerstar.warehouse.star import (
    CALENDAR,
    DIMENSIONS,
    FACTS,
    REJECTS,
    Star,
    repartition_by_month,
    build_calendar,
    read_star,
    open_star_store,
    with_month,
)

log = logging.getLogger(__name__)

REFUSED_SHEETS = Table(
    "refused_sheets",
    "ruta string, hoja string, fila_cabecera bigint, faltantes array<string>, registros bigint, resultado string",
)
RETRY_OUTCOMES = Table(
    "retry_outcomes",
    "cod_fuente string, motivo string, resultado string, registros bigint, saldo decimal(30,2)",
)

# Audit log identifiers for each load process and for the combined sources.
STAR_LOAD = "carga_almacen"
MIRROR_LOAD = "carga_espejo"
MONTH_RELOAD = "recarga_mes"
QUARANTINE_RETRY = "recarga_cuarentena"
ALL_SOURCES = "TODAS"

# Surrogate key range reserved for one load: up to 2**20 write tasks, each with its own block of 2**33 IDs.
_KEY_SPAN = 2**53


@dataclass(frozen=True)
class LoadReport:
    """Counts of the records a load wrote as facts and the records it quarantined."""

    written: int
    rejected: int

    @property
    def read(self) -> int:
        """Total records read. Every record is either written or rejected."""
        return self.written + self.rejected


@dataclass(frozen=True)
class KeyedRecords:
    """Load input after key resolution. ``doubtful`` contains at least all ``resolved`` records the load rejects."""

    resolved: DataFrame
    doubtful: DataFrame
    deposit_dates: DataFrame


def _resolve_keys_for_mirror(
    records: DataFrame, catalogs: Catalogs[DataFrame]
) -> KeyedRecords:
    """Resolve keys for raw ``records``, reusing the distinct-value scan for the dates of all deposits, valid or not."""
    key_values = keys.find_distinct_key_values(records)
    resolved = keys.resolve_keys(records, catalogs, reused=True, spellings=key_values)
    deposit_dates = key_values.dates.filter(col("cod_fuente") == STAGING).select(
        "fecha_corte"
    )
    return KeyedRecords(resolved, resolved, deposit_dates)


def _build_facts(resolved: DataFrame, first_key: int = 1) -> DataFrame:
    """Build the fact rows to write. Keys are generated in the write task, so a retry cannot duplicate them."""
    # Rebalance by month to avoid small files, and do it before the derived measures widen the rows.
    rebalanced = resolved.withColumn("mes", trunc("fecha_corte", "month")).hint(
        "rebalance", "mes"
    )
    generated_columns = {
        "saldo_sk": monotonically_increasing_id() + first_key,
        "fecha_carga": load_timestamp(),
    }
    # Each task now writes only a few month partitions, so the pre-write sort can be skipped.
    return with_settings(
        FACTS.cast(with_month(keys.facts(rebalanced)).withColumns(generated_columns)),
        UNSORTED_WRITES,
    )


def _write_catalogs(
    release: Release, catalogs: Catalogs[DataFrame]
) -> dict[str, DataFrame]:
    """Write the five catalogs as dimensions and return the written tables, keyed by surrogate key column."""

    def write_dimension(table: Table, catalog: DataFrame) -> DataFrame:
        return release.replace(table, cast_to_schema(table, catalog)).read()

    written = run_concurrently(
        release.spark,
        *(partial(write_dimension, *pair) for pair in zip(DIMENSIONS, catalogs)),
    )
    return dict(zip(SURROGATE_KEYS, written))


def _write_facts(
    release: Release, resolved: DataFrame, doubtful: DataFrame, **metrics: Column
) -> list[WriteResult]:
    """Overwrite the facts from ``resolved``, collecting ``metrics``, and the rejects from ``doubtful``."""
    return run_concurrently(
        release.spark,
        lambda: release.replace(FACTS, _build_facts(resolved), **metrics),
        lambda: release.replace(REJECTS, keys.rejects(doubtful)),
    )


def _validate_dimension_keys(
    facts: WriteResult, dimensions: dict[str, DataFrame]
) -> None:
    """Fail on duplicate or missing dimension keys, which would fan out or drop facts in the cube."""
    all_keys = union_by_name(
        *(
            df.selectExpr(f"'{key}' AS clave", f"{key} AS valor")
            for key, df in dimensions.items()
        )
    )
    run_concurrently(
        all_keys.sparkSession,
        lambda: require_no_violations(
            find_duplicate_keys(all_keys, all_keys.columns), "repeated dimension keys"
        ),
        lambda: require_no_violations(
            find_orphan_keys(facts.read(), dimensions),
            "fact keys without a dimension row",
        ),
    )


def _record_load_audit(
    run: Run, release: Release, report: LoadReport, message: str | None = None
) -> None:
    run.log(
        release,
        AuditEntry(
            ALL_SOURCES,
            FACTS.name,
            report.read,
            report.written,
            report.rejected,
            message,
        ),
    )
    log.info(
        "%s: %d records read, %d facts, %d rejected",
        run.process,
        report.read,
        report.written,
        report.rejected,
    )


def load_star(
    records: DataFrame | KeyedRecords, catalogs: Catalogs[DataFrame], target: str
) -> LoadReport:
    """Overwrite the star schema at ``target`` from ``catalogs`` and raw or already resolved ``records``.

    Dimensions, facts, rejects and the audit row are published atomically, and only if every foreign key
    matches exactly one dimension row.
    """
    keyed = records if isinstance(records, KeyedRecords) else None
    run = Run(STAR_LOAD)
    spark = catalogs.entity.sparkSession
    with Store(spark, target).publish(free_replaced=True) as release:
        resolved, dimensions = run_concurrently(
            spark,
            lambda: (
                keyed.resolved
                if keyed
                else keys.resolve_keys(records, catalogs, reused=True)
            ),
            lambda: _write_catalogs(release, catalogs),
        )
        reject_candidates = keyed.doubtful if keyed else resolved
        # Safe to collect: distinct days are bounded by the calendar, regardless of the fact count.
        facts, rejects = _write_facts(
            release, resolved, reject_candidates, days=collect_set("tiempo_sk")
        )
        days = literal_rows(
            spark,
            "tiempo_sk int",
            ({"tiempo_sk": day} for day in facts.measures["days"]),
        )
        report = LoadReport(facts.rows, rejects.rows)
        run_concurrently(
            spark,
            lambda: release.replace(
                CALENDAR, build_calendar(keys.get_loaded_dates(days, rejects.read()))
            ),
            lambda: _validate_dimension_keys(facts, dimensions),
            lambda: _record_load_audit(run, release, report),
        )
    return report


def load_warehouse(
    sources: BalanceSources,
    catalogs: Catalogs[DataFrame],
    target: str,
    keyed: KeyedRecords | None = None,
) -> LoadReport:
    """Run ``load_star`` on the three balance sources, reusing the ``keyed`` records if provided."""
    return load_star(keyed or sources.records(reused=True), catalogs, target)


def load_mirror(
    sources: BalanceSources,
    catalogs: Catalogs[DataFrame],
    target: str,
    keyed: KeyedRecords | None = None,
) -> LoadReport:
    """Load a mirror star schema under stricter rules, for reconciliation with the main one.

    Only loan sheets with the standard layout are loaded; the others are recorded in ``REFUSED_SHEETS``.
    The calendar contains only deposit reporting dates. All six dimensions are written before the facts.
    """

    def resolve_regular_records() -> KeyedRecords:
        return _resolve_keys_for_mirror(
            keys.exclude_irregular_sheets(
                sources.records(reused=True, mark_irregular=True)
            ),
            catalogs,
        )

    run = Run(MIRROR_LOAD)
    spark = sources.staging.sparkSession
    store = Store(spark, target)
    if store.latest().holds(FACTS) and not store.latest().holds(REFUSED_SHEETS):
        raise CheckFailed(
            f"{target} holds a main star; the mirror needs a target of its own"
        )
    with store.publish(free_replaced=True) as release:
        records, dimensions, rejected_sheets = run_concurrently(
            spark,
            lambda: keyed or resolve_regular_records(),
            lambda: _write_catalogs(release, catalogs),
            lambda: release.replace(REFUSED_SHEETS, sources.irregular_sheets()),
        )
        log.info("%d loan sheets were refused for their layout", rejected_sheets.rows)
        dates = release.replace(CALENDAR, build_calendar(records.deposit_dates)).read()
        apply_strict_rules = partial(
            keys.strict_route, dated=dates.selectExpr("fecha AS fecha_corte")
        )
        facts, rejects = _write_facts(
            release,
            apply_strict_rules(records.resolved),
            apply_strict_rules(records.doubtful),
        )
        report = LoadReport(facts.rows, rejects.rows)
        run_concurrently(
            spark,
            lambda: _validate_dimension_keys(facts, {"tiempo_sk": dates, **dimensions}),
            lambda: _record_load_audit(run, release, report),
        )
    return report


def load_star_and_mirror(
    sources: BalanceSources, catalogs: Catalogs[DataFrame], main: str, mirror: str
) -> list[LoadReport]:
    """Run ``load_warehouse`` into ``main`` and ``load_mirror`` into ``mirror`` concurrently.

    The loads differ only in which records they accept, so key resolution and reject detection run once for both.
    """
    keyed = _resolve_keys_for_mirror(
        sources.records(reused=True, mark_irregular=True), catalogs
    )
    rejected = keys.find_rejected_by_either_load(keyed.resolved, keyed.deposit_dates)
    keyed = replace(keyed, doubtful=materialize(rejected, "doubtful"))
    return run_concurrently(
        sources.staging.sparkSession,
        lambda: load_warehouse(sources, catalogs, main, keyed),
        lambda: load_mirror(sources, catalogs, mirror, keyed),
    )


def import_star(star: Star, target: str) -> None:
    """Copy an existing warehouse to ``target``, partitioned by month, preserving its keys and orphan facts."""
    spark = star.facts.sparkSession
    with Store(spark, target).publish(free_replaced=True) as release:
        run_concurrently(
            spark,
            lambda: release.replace(
                FACTS, FACTS.cast(repartition_by_month(star.facts))
            ),
            lambda: release.replace(CALENDAR, build_calendar(star.dates())),
            lambda: _write_catalogs(release, star.catalogs),
        )


def _unused_keys(facts: DataFrame) -> int:
    """Return the start of a surrogate key range that ``facts`` does not use."""
    min_key, max_key = facts.agg(F.min("saldo_sk"), F.max("saldo_sk")).first()
    if (max_key or 0) + _KEY_SPAN < 2**63:
        return (max_key or 0) + 1
    if min_key - _KEY_SPAN >= -(2**63):
        return min_key - _KEY_SPAN
    raise CheckFailed("the fact keys leave no free range; load the whole star again")


def _read_facts_with_aggregate_pushdown(snapshot: Snapshot) -> DataFrame:
    """Read the facts with aggregate pushdown where possible, so the min and max key come from file footers."""
    facts = snapshot.read(FACTS)
    session = with_settings(facts, AGGREGATE_PUSHDOWN_SETTINGS).sparkSession
    pushdown_facts = replace(
        snapshot, store=Store(session, snapshot.store.folder.root)
    ).read(FACTS)
    row_count, key_count = pushdown_facts.agg(count("*"), count("saldo_sk")).first()
    # Imported facts may have null keys, and a file with only null keys has no min/max statistics.
    return pushdown_facts if row_count == key_count else facts


def _drop_month(release: Release, facts: DataFrame, month: str) -> None:
    """Delete a month's facts, including those in the null partition with invalid date keys such as 20250231."""
    undated = facts.filter(isnull(FACTS.partition))
    in_key_range = col("tiempo_sk").between(*month_key_range(month))
    release.drop_partitions(FACTS, lambda stored_month: stored_month == month)
    if not undated.filter(in_key_range).isEmpty():
        release.drop_partitions(FACTS, lambda stored_month: stored_month is None)
        release.append(FACTS, undated.filter(~in_key_range | isnull("tiempo_sk")))


def reload_month(records: DataFrame, target: str, month: str) -> LoadReport:
    """Overwrite one ``yyyy-MM`` month of the star schema at ``target`` from that month's raw ``records``.

    Keys are resolved against the existing dimensions. The files and keys of other months are unchanged.
    """
    run = Run(MONTH_RELOAD)
    spark = records.sparkSession
    store = open_star_store(spark, target)
    star = read_star(spark, target)
    is_restated = in_month("fecha_corte", month)
    resolved, first_key = run_concurrently(
        spark,
        lambda: keys.resolve_keys(
            records.filter(is_restated), star.catalogs, reused=True
        ),
        lambda: _unused_keys(star.facts),
    )
    dates = union_by_name(
        store.read(CALENDAR).selectExpr("fecha AS fecha_corte"),
        keys.get_valid_dates(records.filter(is_restated)),
    )
    other_rejects = store.read(REJECTS).filter(~is_restated | isnull("fecha_corte"))
    with store.publish(free_replaced=True) as release:
        _drop_month(release, star.facts, month)
        facts, rejects, _ = run_concurrently(
            spark,
            lambda: release.append(FACTS, _build_facts(resolved, first_key)),
            lambda: release.replace(
                REJECTS,
                union_by_name(other_rejects, keys.rejects(resolved)),
                new=count_if(is_restated),
            ),
            lambda: release.replace(CALENDAR, build_calendar(dates)),
        )
        report = LoadReport(facts.rows, rejects.measures["new"])
        _record_load_audit(run, release, report, month)
    return report


def _update_dimensions(
    release: Release, existing: Catalogs[DataFrame], records: DataFrame
) -> Catalogs[DataFrame]:
    """Merge raw ``records`` into the entity, geography and product dimensions, and return all five as stored."""

    def update_dimension(
        table: Table,
        catalog: DataFrame,
        merge_fn: Callable[..., DataFrame],
        incoming: DataFrame,
    ) -> DataFrame:
        return release.replace(table, table.cast(merge_fn(catalog, incoming))).read()

    summary = build_bank_location_summary(records)
    merge_fns = (updated_entities, updated_geography, updated_products)
    merges = zip(DIMENSIONS, existing, merge_fns, (summary, summary, records))
    entity, geography, product = run_concurrently(
        release.spark, *(partial(update_dimension, *args) for args in merges)
    )
    return existing._replace(entity=entity, geography=geography, product=product)


def _summarize_retry_outcomes(retried: DataFrame) -> DataFrame:
    outcomes = retried.selectExpr(
        "cod_fuente",
        "motivo_previo AS motivo",
        "coalesce(motivo, 'loaded') AS resultado",
        "saldo_total",
    )
    totals = count("*").alias("registros"), F.sum("saldo_total").alias("saldo")
    return RETRY_OUTCOMES.cast(
        outcomes.groupBy("cod_fuente", "motivo", "resultado").agg(*totals)
    )


def retry_quarantine(sources: BalanceSources, target: str) -> LoadReport:
    """Update the dimensions at ``target`` from ``sources``, then load the rejects whose keys now resolve.

    Existing facts are not rewritten or rekeyed. Records move from quarantine to the fact table in a single
    release, so an interrupted run is safe to rerun. Results are summarized in ``RETRY_OUTCOMES``.
    """
    run = Run(QUARANTINE_RETRY)
    spark = sources.staging.sparkSession
    store = open_star_store(spark, target)
    with store.publish(free_replaced=True) as release:
        # Take the snapshot after opening the release, so that any concurrent load causes a conflict.
        snapshot = store.latest()
        if snapshot.holds(REFUSED_SHEETS):
            raise CheckFailed(
                f"{target} holds a mirror, which is only ever loaded whole"
            )
        quarantined = keys.rejects_to_raw_records(snapshot.read(REJECTS))
        catalogs, first_key = run_concurrently(
            spark,
            lambda: _update_dimensions(
                release, DIMENSIONS.map(snapshot.read), sources.records(reused=True)
            ),
            lambda: _unused_keys(_read_facts_with_aggregate_pushdown(snapshot)),
        )
        retried = keys.resolve_keys(quarantined, catalogs, reused=True)
        facts, rejects, _ = run_concurrently(
            spark,
            lambda: release.append(FACTS, _build_facts(retried, first_key)),
            lambda: release.replace(REJECTS, keys.rejects(retried)),
            lambda: release.replace(RETRY_OUTCOMES, _summarize_retry_outcomes(retried)),
        )
        _validate_dimension_keys(
            facts,
            {
                "tiempo_sk": snapshot.read(CALENDAR),
                **dict(zip(SURROGATE_KEYS, catalogs)),
            },
        )
        report = LoadReport(facts.rows, rejects.rows)
        _record_load_audit(run, release, report)
    return report
