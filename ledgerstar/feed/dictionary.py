"""Bank classification lookup file for the streaming feed: one ``"CODE": "GROUP|PROFILE"`` entry per line."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, format_string, regexp_extract

from ledgerstar.catalogs.entity import get_current_versions
from ledgerstar.functions.dates import local_now
from ledgerstar.operators.checks import CheckFailed
from ledgerstar.sinks.export import replace_export
from ledgerstar.sinks.store import Store, Table

CLASSIFICATION_COLUMNS = ("grupo_tamanio", "perfil_negocio")
UNDEFINED = "NO_DEFINIDO"

LOOKUP_FILE = Table("bank_dictionary", "linea string", format="text")
# Running flows read this versioned copy. Its files are retained while a micro-batch may still be using them.
_LOOKUP_VERSIONS = replace(LOOKUP_FILE, name="_dictionary_editions")

_ENTRY_PATTERN = r'(?s)\A"(.*?)": "([^|]*)\|?(.*)"\z'


@dataclass(frozen=True)
class BankLookup:
    """Bank classifications, one entry per ``cod_entidad``. Enriched rows record the lookup version (``edition``)."""

    entries: DataFrame
    edition: str | None = None


def build_bank_lookup(catalog: DataFrame) -> BankLookup:
    """Build a classification lookup of the banks that have a current version in ``catalog``."""
    return BankLookup(get_current_versions(catalog, *CLASSIFICATION_COLUMNS))


def publish_dictionary(
    store: Store, dictionary: BankLookup, allow_empty: bool = False
) -> None:
    """Replace the published bank lookup. Its version (``edition``) defaults to the current timestamp."""
    line = format_string('"%s": "%s|%s"', "cod_entidad", *CLASSIFICATION_COLUMNS)
    lines = (
        dictionary.entries.fillna(UNDEFINED, CLASSIFICATION_COLUMNS)
        .orderBy("cod_entidad")
        .select(line.alias("linea"))
    )
    with store.publish() as release:
        result = release.replace(
            _LOOKUP_VERSIONS, lines, split=count_if(col("linea").rlike("[\r\n]"))
        )
        if not result.rows and not allow_empty:
            raise CheckFailed("no bank is current; the dictionary stays as it was")
        if result.measures["split"]:
            raise CheckFailed(
                "a code or class holds a line break; the dictionary stays as it was"
            )
        release.notes["dictionary_edition"] = (
            dictionary.edition or local_now().isoformat(timespec="seconds")
        )
    replace_export(store.folder, LOOKUP_FILE, lines)


def read_bank_lookup(store: Store) -> BankLookup:
    """Read the latest published lookup, keeping each entry's raw ``linea``. Comment lines are skipped."""
    snapshot = store.latest()
    if not snapshot.holds(_LOOKUP_VERSIONS):
        raise CheckFailed(f"no dictionary has been published at {store.folder.root}")
    parsed_columns = (
        regexp_extract("linea", _ENTRY_PATTERN, group).alias(name)
        for group, name in enumerate(("cod_entidad", *CLASSIFICATION_COLUMNS), 1)
    )
    entries = snapshot.read(_LOOKUP_VERSIONS).filter(col("linea").rlike(_ENTRY_PATTERN))
    return BankLookup(
        entries.select(*parsed_columns, "linea"), snapshot.notes["dictionary_edition"]
    )
