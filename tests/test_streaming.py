"""Tests for streaming flows across restarts, crashes and resets. All transactions and audit runs are synthetic."""

import datetime as dt
import json
import os
import shutil
import time
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerstar.cli import main
from ledgerstar.feed.dictionary import (
    BankLookup,
    build_bank_lookup,
    publish_dictionary,
    read_bank_lookup,
)
from ledgerstar.feed.retention import enforce_retention
from ledgerstar.operators.checks import CheckFailed
from ledgerstar.operators.frames import literal_rows
from ledgerstar.plans import feed_sql, ingest, ingest_sql
from ledgerstar.sinks.store import Store
from ledgerstar.sources.tables import SCHEMAS, read_table, table_path
from ledgerstar.streaming.audit import AuditPollFlow, HealthDashboardFlow
from ledgerstar.streaming.inbox import FileStreamSource
from ledgerstar.streaming.operations import FLOW_COUNTERS
from ledgerstar.streaming.replay import replay, replay_with_dictionary_versions
from ledgerstar.streaming.transactions import (
    DEAD_LETTERS,
    LATE_LINES,
    TRANSACTIONS,
    ClosingMinutesFlow,
    DeduplicationFlow,
    RawTransactionFlow,
    TrafficFlow,
    TransactionFlow,
)
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    list_data_files,
    rows,
    sql_rows,
)

NOON = dt.datetime(2026, 6, 1, 12, tzinfo=dt.UTC)
SECONDS_PER_DAY = 86_400


def timestamp_at(offset_seconds: float) -> str:
    return (NOON + dt.timedelta(seconds=offset_seconds)).isoformat()


def make_line(
    line_id: int, received: float, happened: float | None = None, **overrides
) -> dict:
    event = {
        "id_tx": f"TX{line_id}",
        "ts": timestamp_at(received if happened is None else happened),
        "cod_entidad": "SOL",
    }
    return {
        "id_linea": line_id,
        "recibido": timestamp_at(received),
        "linea": json.dumps(event | overrides),
    }


def make_malformed_line(line_id: int, received: float) -> dict:
    return {
        "id_linea": line_id,
        "recibido": timestamp_at(received),
        "linea": '{"id_tx": "cut',
    }


def feed(spark, *lines):
    return literal_rows(spark, SCHEMAS["tx_lines"], lines)


def runs(spark, *run_ids):
    entries = (
        {"id_ejecucion": run_id, "proceso": "carga", "estado": "OK"}
        for run_id in run_ids
    )
    return literal_rows(spark, SCHEMAS["audit_log"], entries)


def make_dictionary(spark, *size_groups, edition=None):
    entries = (
        {"cod_entidad": "SOL", "grupo_tamanio": size_group}
        for size_group in size_groups
    )
    schema = "cod_entidad string, grupo_tamanio string, perfil_negocio string"
    return BankLookup(literal_rows(spark, schema, entries), edition)


@pytest.fixture
def places(tmp_path):
    return [str(tmp_path / name) for name in ("source", "target", "progress")]


@pytest.fixture
def make(spark, places):
    """Return a factory that creates each flow with the same paths, simulating a process restart."""

    def create_flow(flow_cls, **options):
        if issubclass(flow_cls, TransactionFlow):
            options.setdefault("dictionary", lambda: make_dictionary(spark, "GRANDE"))
        return flow_cls(spark, *places, **options)

    return create_flow


def process(flow, *input_dfs):
    for df in input_dfs:
        flow.inbox.deliver(df)
    with flow.start(interval_seconds=0, state_partitions=2):
        flow.catch_up()
    return flow


FLOW_COUNT_EXPRESSIONS = [
    (TransactionFlow, "count(*)"),
    (DeduplicationFlow, "count(*)"),
    (TrafficFlow, "sum(documentos)"),
    (HealthDashboardFlow, "sum(ejecuciones)"),
]


def make_single_row_input(flow_cls, spark, row_id):
    return (
        runs(spark, row_id)
        if flow_cls is HealthDashboardFlow
        else feed(spark, make_line(row_id, row_id))
    )


@pytest.mark.parametrize("kind, count", FLOW_COUNT_EXPRESSIONS)
@pytest.mark.parametrize("step", ["write", "_publish_batch"])
def test_writes_exactly_once_despite_crash_before_or_after_publish(
    spark, make, kind, count, step
):
    process(make(kind), make_single_row_input(kind, spark, 1))
    failing_flow = make(kind)
    original_method = getattr(failing_flow, step)
    setattr(failing_flow, step, lambda *args: (original_method(*args), 1 / 0))
    with pytest.raises(StreamingQueryException):
        process(failing_flow, make_single_row_input(kind, spark, 2))

    assert rows(
        process(make(kind), make_single_row_input(kind, spark, 3)).read(), count
    ) == [(3,)]


@pytest.mark.parametrize(
    "kind, table, sql",
    [
        pytest.param(
            TransactionFlow, "tx_lines", ingest_sql.TX_INGEST_STREAM, id="transactions"
        ),
        pytest.param(TrafficFlow, "tx_lines", ingest_sql.TX_RATE_STREAM, id="traffic"),
        pytest.param(
            HealthDashboardFlow,
            "audit_log",
            ingest_sql.AUDIT_HEALTH_STREAM,
            id="health",
        ),
    ],
)
def test_batch_boundaries_do_not_change_the_result(
    spark, awkward_dir, places, kind, table, sql
):
    options = {"maxFilesPerTrigger": "1"}
    if kind is TransactionFlow:
        options["dictionary"] = lambda: build_bank_lookup(
            read_table(spark, str(awkward_dir), "cat_entity")
        )
    flow = kind(
        spark, table_path(str(awkward_dir), table), *places[1:], **options
    ).run_to_end(state_partitions=2)
    assert flow.store.latest().notes["batch"] == 2 and not flow.active
    connection = connect_duckdb(awkward_dir)
    assert_matches_sql(
        flow.read().select(*connection.sql(sql).columns), connection, sql
    )


def test_malformed_lines_are_written_to_output_and_dead_letter_tables(spark, make):
    flow = process(
        make(TransactionFlow),
        feed(spark, make_line(1, 0), make_malformed_line(2, SECONDS_PER_DAY)),
    )
    assert rows(flow.read(), "day(dia)", "tags") == [(1, ()), (2, ("_json_invalido",))]
    assert rows(flow.store.read(DEAD_LETTERS), "id_linea", "linea") == [
        (2, '{"id_tx": "cut')
    ]
    assert str(flow.totals()) == "2 rows in, 2 out, 1 failures"


def test_deduplicates_across_restarts(spark, make):
    initial_df = feed(
        spark,
        make_line(2, 5, id_tx="A"),
        make_line(3, 1, id_tx="A"),
        make_malformed_line(4, 1),
    )
    years_later_df = feed(
        spark,
        make_line(1, 900 * SECONDS_PER_DAY, id_tx="A"),
        make_line(5, 900 * SECONDS_PER_DAY, -SECONDS_PER_DAY, id_tx="a"),
    )
    assert process(make(DeduplicationFlow), initial_df).repeats_dropped() == 1
    restarted_flow = process(make(DeduplicationFlow), years_later_df)
    assert rows(restarted_flow.read(), "id_tx", "id_linea") == [("A", 3), ("a", 5)]
    assert (
        restarted_flow.repeats_dropped()
        == make(DeduplicationFlow).repeats_dropped()
        == 2
    )


def test_very_late_event_updates_its_window(spark, make):
    year_one_fields = {"ts": "0001-01-01T00:00:00+05:00"}
    process(
        make(TrafficFlow),
        feed(
            spark,
            make_line(1, 0),
            make_line(2, 10),
            make_line(3, 30 * SECONDS_PER_DAY),
            make_line(4, 0, **year_one_fields),
        ),
    )
    flow = process(
        make(TrafficFlow),
        feed(
            spark,
            make_line(5, 60 * SECONDS_PER_DAY, 9.999),
            make_line(6, 60 * SECONDS_PER_DAY, **year_one_fields),
        ),
    )
    assert [
        count
        for _, count in sorted(rows(flow.read(), "unix_seconds(inicio)", "documentos"))
    ] == [2, 2, 1, 1]


def test_minute_window_is_finalized_once_based_on_ingestion_time(spark, make):
    def run_batch(*lines):
        flow = process(
            make(ClosingMinutesFlow, lateness_seconds=30), feed(spark, *lines)
        )
        return flow, rows(flow.read(), "minute(minuto)", "transacciones")

    assert (
        run_batch(
            make_line(1, 10),
            make_line(2, 20, happened=SECONDS_PER_DAY),
            make_line(3, 89.999, happened=59),
        )[1]
        == []
    )
    assert run_batch(make_malformed_line(4, 90))[1] == [(0, 2)]
    flow, published = run_batch(make_line(5, 90, happened=30), make_line(6, 91))
    assert published == [(0, 2)] and rows(flow.store.read(LATE_LINES), "id_linea") == [
        (5,)
    ]
    assert rows(flow.minutes(), "sum(publicadas)", "sum(abiertas)", "sum(tardias)") == [
        (2, 2, 1)
    ]


@pytest.mark.parametrize("order", list(permutations(range(3)))[1::2])
def test_every_transaction_is_counted_or_marked_late_regardless_of_file_order(
    spark, make, order
):
    files = [
        [make_line(1, 10), make_line(2, 20)],
        [make_line(3, 30), make_malformed_line(4, 31)],
        [make_line(5, 600), make_line(6, 601)],
    ]
    with make(ClosingMinutesFlow, lateness_seconds=30).start() as flow:
        for file_index in order:
            flow.inbox.deliver(feed(spark, *files[file_index]))
            flow.catch_up()
    late_count = sum(
        {0: 2, 1: 1}[file_index] for file_index in order[order.index(2) + 1 :]
    )
    assert rows(flow.minutes(), "sum(publicadas)", "sum(abiertas)", "sum(tardias)") == [
        (3 - late_count, 2, late_count)
    ]
    assert flow.read().count() == (late_count < 3)


def test_reads_file_with_month_old_modification_time(make, places):
    with make(RawTransactionFlow).start() as flow:
        for i, age_seconds in enumerate([0, 30 * SECONDS_PER_DAY]):
            temp_file = Path(places[0], f"_{i}")
            temp_file.write_text(make_line(i, 0)["linea"])
            os.utime(temp_file, (0, temp_file.stat().st_mtime - age_seconds))
            temp_file.rename(temp_file.with_name(f"{i}.ndjson"))
            flow.catch_up()
    assert rows(flow.read(), "id_tx") == [("TX0",), ("TX1",)]


def test_backlog_counts_only_lines_in_unprocessed_files(make, places):
    flow = make(RawTransactionFlow)
    Path(places[0], "read 100%.ndjson").write_text("a\n")
    assert flow.backlog() == 1 and process(flow).backlog() == 0
    Path(places[0], "new one.ndjson").write_text("b\nc\n")
    (old_file := Path(places[0], "old.ndjson")).write_text("d\n")
    os.utime(old_file, (0, 1))
    assert flow.backlog() == 3


def test_new_lookup_version_applies_without_backfill(spark):
    lookup_versions = [
        make_dictionary(spark, "MEDIANO", edition="first"),
        make_dictionary(spark, "GRANDE", edition="second"),
    ]
    lines_df = feed(
        spark,
        make_line(1, 99.999, happened=500),
        make_line(2, 100, happened=0),
        make_line(3, 100, cod_entidad="OTRO"),
    )
    result_df = replay_with_dictionary_versions(
        lines_df, lookup_versions, [NOON + dt.timedelta(seconds=100)]
    )
    assert rows(result_df, "id_linea", "diccionario", "grupo_tamanio") == [
        (1, "first", "MEDIANO"),
        (2, "second", "GRANDE"),
        (3, "second", "NO_DEFINIDO"),
    ]


def test_empty_lookup_does_not_overwrite_published_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    publish_dictionary(store, make_dictionary(spark, "GRANDE"))
    with pytest.raises(CheckFailed):
        publish_dictionary(store, make_dictionary(spark))
    assert rows(read_bank_lookup(store).entries, "linea") == [
        ('"SOL": "GRANDE|NO_DEFINIDO"',)
    ]


def test_assigns_sequential_ids_to_raw_lines(make, places):
    for i in range(2):
        flow = make(RawTransactionFlow)
        Path(places[0], f"{i}.ndjson").write_text(
            make_line(i, 0)["linea"] + "\nnot json\n"
        )
        process(flow)
    assert rows(flow.read(), "id_linea", "id_tx") == [
        (1, "TX0"),
        (2, None),
        (3, "TX1"),
        (4, None),
    ]


def test_long_running_flow_compacts_and_deletes_obsolete_files(spark, make):
    flow = make(TransactionFlow)
    flow.compact_every, flow.grace_seconds = 2, 0
    with flow.start():
        for i in range(4):
            flow.inbox.deliver(feed(spark, make_line(i, i)))
            flow.catch_up()
    assert (
        flow.read().count() == 4 and len(list_data_files(flow.store.folder.root)) == 1
    )


def test_retention_drops_expired_partitions_while_flow_runs(spark, make):
    with make(TransactionFlow).start() as flow:
        flow.inbox.deliver(
            feed(
                spark,
                make_line(1, 0),
                make_line(2, SECONDS_PER_DAY),
                make_line(3, 8 * SECONDS_PER_DAY),
                make_line(4, 0, happened=20 * SECONDS_PER_DAY),
            )
        )
        flow.catch_up()
        retained_files = {
            file
            for file in list_data_files(flow.store.folder.root)
            if "2026-06-01" not in str(file)
        }
        report = rows(
            enforce_retention(flow.store, TRANSACTIONS).report,
            "dia",
            "borrado",
            "filas_despues",
        )
        assert [row[1:] for row in report] == [
            (True, 0),
            (False, 1),
            (False, 1),
            (False, 1),
        ]
        assert list_data_files(flow.store.folder.root) == retained_files
        assert rows(
            enforce_retention(flow.store, TRANSACTIONS).report, "bool_or(borrado)"
        ) == [(False,)]
        flow.inbox.deliver(feed(spark, make_line(5, 8 * SECONDS_PER_DAY)))
        flow.catch_up()
    assert rows(flow.read(), "id_linea") == [(2,), (3,), (4,), (5,)]


def test_running_flow_deletes_its_expired_partitions(spark, make):
    flow = make(TransactionFlow, keep_days=7)
    flow.grace_seconds = 0
    with flow.start():
        for lines in (
            [make_line(1, 0), make_line(2, SECONDS_PER_DAY)],
            [make_line(3, 8 * SECONDS_PER_DAY)],
        ):
            flow.inbox.deliver(feed(spark, *lines))
            flow.catch_up()
    assert rows(flow.read(), "id_linea") == [(2,), (3,)]
    assert {file.parent.name for file in list_data_files(flow.store.folder.root)} == {
        "dia=2026-06-02",
        "dia=2026-06-09",
    }


def test_partitions_from_other_runs_expire_but_are_not_reported_as_deleted(
    spark, make, places
):
    process(
        make(TransactionFlow),
        feed(spark, make_line(1, 0), make_line(2, 8 * SECONDS_PER_DAY)),
    )
    target_dir, checkpoint_dir = (
        shutil.copytree(directory, f"{directory}-inherited") for directory in places[1:]
    )
    result = enforce_retention(Store(spark, target_dir), TRANSACTIONS)
    assert rows(result.report, "day(dia)", "borrado", "filas_despues") == [
        (1, False, 0),
        (9, False, 1),
    ]
    assert [len(list_data_files(path)) for path in result.remains] == [1]
    assert (
        main(["retention", target_dir])
        == main(["reset", "transactions", places[0], target_dir, checkpoint_dir])
        == 1
    )


def test_reset_purges_all_state_and_replay_restores_output(spark, make, places):
    flow = process(
        make(TransactionFlow), feed(spark, make_line(1, 0), make_malformed_line(2, 0))
    )
    original_rows = rows(flow.read())
    flow.start().reset()
    assert (
        not flow.active
        and list_data_files(places[1]) == set()
        and list(Path(places[2]).iterdir()) == []
    )
    assert flow.store.latest().holds(DEAD_LETTERS) and flow.totals().rows_in == 0
    assert rows(process(flow).read()) == original_rows


def test_flow_rejects_mismatched_checkpoint_or_target(spark, make, places, tmp_path):
    process(make(TrafficFlow), feed(spark, make_line(1, 0)))
    with pytest.raises(CheckFailed, match="progress of trafico is missing"):
        TrafficFlow(spark, places[0], places[1], str(tmp_path / "elsewhere")).start()
    with pytest.raises(CheckFailed, match="target of the flow trafico"):
        make(DeduplicationFlow).reset()


def test_reset_retains_but_ignores_files_from_previous_runs(
    spark, make, places, tmp_path
):
    process(make(TransactionFlow), feed(spark, make_line(1, 0)))
    copied_dirs = [
        shutil.copytree(directory, f"{directory}-inherited") for directory in places[1:]
    ]
    flow = TransactionFlow(
        spark, places[0], *copied_dirs, lambda: make_dictionary(spark)
    )
    assert [
        path.removeprefix("file:").startswith(directory)
        for path, directory in zip(flow.reset(), copied_dirs)
    ] == [True] * 2
    assert (
        flow.read().count() == 0
        and len(list_data_files(copied_dirs[0])) == len(flow.store.leftovers()) == 1
    )
    assert process(flow).read().count() == 1


@pytest.mark.parametrize(
    "overlap, stored", [(0, [1, 5, 900, 901]), (10, [1, 5, 899, 900, 901])]
)
def test_polling_resumes_from_high_water_mark(spark, places, overlap, stored):
    audit_source = FileStreamSource(spark, places[0], SCHEMAS["audit_log"])
    for run_ids in ((1, 5, 900), (2, 899, 901), ()):
        audit_source.deliver(runs(spark, *run_ids))
        flow = process(
            AuditPollFlow(
                spark, audit_source.read, *places[1:], ids_per_poll=5, overlap=overlap
            )
        )
    assert sorted(run_id for (run_id,) in rows(flow.read(), "id_ejecucion")) == stored
    assert flow.mark() == 901 and flow.backlog() == 0 and flow.interval_seconds == 15


def test_single_poll_paginates_entire_backlog_despite_id_gaps(spark, places):
    backlog_df = runs(spark, 1, 10**5, 10**7, 10**9, 10**12)
    flow = AuditPollFlow(spark, lambda: backlog_df, *places[1:])
    flow.page_rows = 2
    with flow.start(interval_seconds=SECONDS_PER_DAY):
        deadline = time.monotonic() + 120
        while flow.mark() != 10**12 and time.monotonic() < deadline:
            flow.query.awaitTermination(0.1)
    assert flow.read().count() == 5 and flow.store.latest().notes["batch"] == 2


def test_state_partition_count_matches_shuffle_partitions(
    spark, make, large_data_plans
):
    flow = replay(make(DeduplicationFlow), [feed(spark, make_line(1, 0))])
    assert (
        len(list(Path(flow.checkpoint().removeprefix("file:")).glob("state/0/[0-9]*")))
        == 5
    )


def test_monitor_reports_flow_metrics(spark, data_dir):
    expected_sql = f"""
        SELECT 'bitacora', count(*), count(*), 0 FROM audit_log
        UNION ALL SELECT 'transacciones', count(*), count(*), count(defecto) FROM ({feed_sql.PARSED_LINES})"""
    samples_df = ingest.ingest_live_monitor(spark, data_dir)
    last_sample_df = samples_df.filter("muestra = 3 AND activo AND pendientes = 0")
    assert rows(
        last_sample_df, "flujo", "filas_entrada", "filas_salida", "fallos"
    ) == sql_rows(connect_duckdb(data_dir), expected_sql)
    assert rows(samples_df.filter("muestra = 1"), "flujo", "pendientes") == rows(
        samples_df.filter("muestra = 2"), "flujo", "filas_entrada"
    )
    valid_metrics_condition = """
        filas_por_segundo > 0 AND latencia_media_ms BETWEEN 0 AND latencia_max_ms + 1 AND latencia_max_ms < 600000"""
    assert (
        samples_df.filter(f"filas_entrada = 0 OR ({valid_metrics_condition})").count()
        == 6
    )


def test_verification_counts_source_rows_independently_and_persists_counters(
    spark, data_root, tmp_path
):
    (data_dir := tmp_path / "tables").mkdir()
    for name in SCHEMAS.keys() - {"loan_csv_lines"}:
        shutil.copy(data_root / "sf0.001" / f"{name}.parquet", data_dir)
    headerless_df = read_table(
        spark, str(data_root / "sf0.001"), "loan_csv_lines"
    ).filter("num_linea > 1")
    headerless_df.write.parquet(table_path(str(data_dir), "loan_csv_lines"))
    verification_df = ingest.ingest_verification(
        spark, str(data_dir), str(tmp_path / "target")
    )
    assert (
        dict(rows(verification_df, "destino", "filas_origen"))["colocaciones"]
        == headerless_df.count()
    )
    counters = {
        name: counts
        for name, *counts in rows(
            Store(spark, str(tmp_path / "target")).read(FLOW_COUNTERS)
        )
    }
    assert (
        len(counters) == 5
        and counters["bitacora"] == [80, 80, 0]
        and counters["transacciones"][:2] == [425, 425]
    )
