from collections import Counter

import pytest

from ledgerstar.catalogs.tables import read_catalogs
from ledgerstar.operators.checks import CheckFailed
from ledgerstar.sinks.audit import AUDIT_LOG
from ledgerstar.sinks.store import Release, Store
from ledgerstar.sources.balances import BalanceSources
from ledgerstar.warehouse import keys, load
from ledgerstar.warehouse.star import DIMENSIONS, FACT_MEASURES, FACTS, REJECTS
from tests.support import rows


def test_retry_loads_each_resolvable_record_once_with_all_measures(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sources = BalanceSources.read(spark, str(awkward_dir))
    catalogs = read_catalogs(spark, str(awkward_dir))
    store = Store(spark, str(tmp_path))
    stale_catalogs = catalogs._replace(
        product=catalogs.product.filter("cod_producto LIKE 'DEP%'")
    )
    initial_load = load.load_warehouse(sources, stale_catalogs, store.folder.root)
    snapshot_before = store.latest()
    old_facts = rows(store.read(FACTS))

    def interrupt_commit(release):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "commit", interrupt_commit)
        load.retry_quarantine(sources, store.folder.root)
    assert store.latest() == snapshot_before

    retry = load.retry_quarantine(sources, store.folder.root)
    facts_df = store.read(FACTS)
    assert (
        initial_load.written and retry.written and retry.read == initial_load.rejected
    )
    assert set(snapshot_before.paths(FACTS)) < set(store.latest().paths(FACTS)) and set(
        old_facts
    ) < set(rows(facts_df))
    assert len(set(rows(facts_df, "saldo_sk"))) == initial_load.written + retry.written
    key_columns = ("producto_sk", "cod_producto")
    assert set(rows(stale_catalogs.product, *key_columns)) < set(
        rows(store.read(DIMENSIONS.product), *key_columns)
    )

    # Exclude the bank key from the comparison: existing facts keep the bank version they were loaded with.
    resolved_df = keys.resolve_keys(
        sources.records(reused=True), DIMENSIONS.map(store.read), reused=True
    )
    compared_columns = (
        "tiempo_sk",
        "geografia_sk",
        "producto_sk",
        "fuente_sk",
        *FACT_MEASURES,
    )
    assert Counter(rows(facts_df, *compared_columns)) >= Counter(
        rows(keys.facts(resolved_df), *compared_columns)
    )
    assert Counter(rows(store.read(REJECTS))) <= Counter(
        rows(keys.rejects(resolved_df))
    )
    assert facts_df.count() + store.read(REJECTS).count() == initial_load.read

    assert load.retry_quarantine(sources, store.folder.root) == load.LoadReport(
        0, retry.rejected
    )
    retry_log_df = store.read(AUDIT_LOG).filter(f"proceso = '{load.QUARANTINE_RETRY}'")
    logged_counts = rows(
        retry_log_df, "filas_leidas", "filas_escritas", "filas_rechazadas"
    )
    assert sorted(logged_counts) == [
        (retry.rejected, 0, retry.rejected),
        (retry.read, retry.written, retry.rejected),
    ]


def test_retry_requires_main_star_schema(spark, awkward_dir, tmp_path):
    sources = BalanceSources.read(spark, str(awkward_dir))
    store = Store(spark, str(tmp_path))
    with pytest.raises(CheckFailed, match="no star"):
        load.retry_quarantine(sources, store.folder.root)
    with store.publish() as release:
        release.declare(FACTS)
        release.declare(load.REFUSED_SHEETS)
    with pytest.raises(CheckFailed, match="mirror"):
        load.retry_quarantine(sources, store.folder.root)
