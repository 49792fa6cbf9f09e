"""Audit log with one row per run and target, committed atomically with the data it describes."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from ledgerstar.functions.dates import local_now
from ledgerstar.operators.frames import literal_rows
from ledgerstar.sinks.store import Release, Store, Table
from ledgerstar.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

AUDIT_LOG = Table("audit_log", SCHEMAS["audit_log"])


@dataclass(frozen=True)
class AuditEntry:
    """Row counts and status for one source and target of a run. Field names match the audit log columns."""

    fuente: str | None = None
    objeto_destino: str | None = None
    filas_leidas: int | None = None
    filas_escritas: int | None = None
    filas_rechazadas: int = 0
    mensaje: str | None = None
    estado: str = "OK"


class Run:
    """A single run of a load job. The start time is recorded on creation."""

    def __init__(self, process: str):
        self.process = process
        self.started = local_now()

    def log(self, release: Release, *entries: AuditEntry) -> None:
        """Append ``entries``. IDs are assigned here rather than at run start, so they increase in publish order."""
        first_id = time.time_ns() // 1_000
        run_fields = {"proceso": self.process, "inicio": self.started.isoformat()}
        rows = [
            {
                "id_ejecucion": first_id + offset,
                "fin": local_now().isoformat(),
                **run_fields,
                **asdict(entry),
            }
            for offset, entry in enumerate(entries)
        ]
        release.append(AUDIT_LOG, literal_rows(release.spark, AUDIT_LOG.columns, rows))


@contextmanager
def failure_logged(store: Store, process: str) -> Iterator[None]:
    """Append a FALLO row if the block raises, since a failed load commits nothing, including its own audit row."""
    run = Run(process)
    try:
        yield
    except Exception as exc:
        try:
            with store.publish() as release:
                run.log(
                    release,
                    AuditEntry(estado="FALLO", mensaje=f"{type(exc).__name__}: {exc}"),
                )
        except Exception:
            log.exception(
                "the failure of %s could not be logged at %s",
                process,
                store.folder.root,
            )
        raise
