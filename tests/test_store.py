import shutil
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from ledgerstar.runtime.files import Folder
from ledgerstar.sinks.store import (
    ReleaseConflictError,
    SchemaMismatchError,
    Store,
    Table,
)
from tests.support import assert_rows_equal, list_data_files, rows

UNPARTITIONED_TABLE = Table("plain", "id int, day string, value string", key=("id",))
PARTITIONED_TABLE = replace(UNPARTITIONED_TABLE, name="by_day", partition="day")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def make_df(store, *data):
    return store.spark.createDataFrame(
        list(data), UNPARTITIONED_TABLE.columns
    ).coalesce(1)


def apply_change(store, operation, table, *data):
    with store.publish() as release:
        getattr(release, operation)(table, make_df(store, *data))
    return release


def test_multi_table_release_is_atomic(store):
    apply_change(store, "replace", UNPARTITIONED_TABLE, (1, "a", "old"))
    with pytest.raises(Exception, match="lost"), store.publish() as release:
        release.replace(UNPARTITIONED_TABLE, make_df(store, (2, "a", "new")))
        release.notes["mark"] = 2
        release.replace(
            PARTITIONED_TABLE,
            make_df(store, (2, "a", "new")).filter(raise_error("lost").isNull()),
        )
    assert rows(store.read(UNPARTITIONED_TABLE)) == [(1, "a", "old")]
    assert rows(store.read(PARTITIONED_TABLE)) == [] and store.latest().notes == {}
    assert len(store.leftovers()) == 1


def test_reads_use_snapshot_isolation(store):
    apply_change(store, "replace", UNPARTITIONED_TABLE, (1, "a", "old"))
    snapshot_df = store.read(UNPARTITIONED_TABLE)
    apply_change(store, "replace", UNPARTITIONED_TABLE, (2, "a", "new"))
    assert rows(snapshot_df, "value") == [("old",)] and rows(
        store.read(UNPARTITIONED_TABLE), "value"
    ) == [("new",)]


def test_rejects_schema_mismatch(store):
    with pytest.raises(SchemaMismatchError, match="bigint"):
        store.replace(UNPARTITIONED_TABLE, make_df(store).withColumn("id", lit(2**40)))
    apply_change(store, "append", UNPARTITIONED_TABLE)
    extended_table = replace(
        UNPARTITIONED_TABLE, columns=UNPARTITIONED_TABLE.columns + ", extra int"
    )
    with pytest.raises(SchemaMismatchError, match="extra"), store.publish() as release:
        release.upsert(extended_table, make_df(store).withColumn("extra", lit(1)))


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_upsert_keeps_latest_row_per_key(store, table):
    apply_change(
        store,
        "upsert",
        table,
        (1, "a", "old"),
        (2, "b: 5%", "old"),
        (3, "b: 5%", "old"),
        (None, None, "old"),
    )
    for _ in range(2):
        apply_change(
            store, "upsert", table, (2, "c", "new"), (4, "c", "new"), (None, "c", "new")
        )
    assert_rows_equal(
        rows(store.read(table)),
        [
            (1, "a", "old"),
            (2, "c", "new"),
            (3, "b: 5%", "old"),
            (4, "c", "new"),
            (None, "c", "new"),
        ],
    )


def test_upsert_rewrites_only_partitions_with_matching_keys(store):
    apply_change(
        store,
        "upsert",
        PARTITIONED_TABLE,
        (1, "a", "old"),
        (2, "b", "old"),
        (3, "a", "old"),
    )
    assert (
        apply_change(store, "upsert", PARTITIONED_TABLE, (4, "a", "new")).retired()
        == []
    )
    (retired_path,) = apply_change(
        store, "upsert", PARTITIONED_TABLE, (2, "b", "new")
    ).retired()
    assert retired_path.endswith("day=b")


def test_concurrent_append_succeeds_but_concurrent_upserts_conflict(store):
    apply_change(store, "append", PARTITIONED_TABLE, (1, "a", "x"))
    with store.publish() as retention_release:
        retention_release.drop_partitions(PARTITIONED_TABLE, lambda day: day == "a")
        apply_change(store, "append", PARTITIONED_TABLE, (2, "b", "x"))
    assert rows(store.read(PARTITIONED_TABLE), "id") == [(2,)]

    with pytest.raises(ReleaseConflictError), store.publish() as release:
        release.upsert(PARTITIONED_TABLE, make_df(store, (3, "b", "slow")))
        apply_change(store, "upsert", PARTITIONED_TABLE, (3, "b", "fast"))
    assert rows(store.read(PARTITIONED_TABLE), "id", "value") == [(2, "x"), (3, "fast")]


def test_compaction_merges_previously_compacted_files(store):
    for key in range(13):
        with store.publish() as release:
            release.append(PARTITIONED_TABLE, make_df(store, (key, "a", "x")))
            release.compact(PARTITIONED_TABLE, at_least=3)
    assert len(store.latest().paths(PARTITIONED_TABLE)) == 3
    assert_rows_equal(
        rows(store.read(PARTITIONED_TABLE), "id"), [(key,) for key in range(13)]
    )


def test_cleanup_deletes_only_files_created_by_current_run(store, tmp_path):
    apply_change(store, "replace", PARTITIONED_TABLE, (1, "a", "x"))
    shutil.copytree(tmp_path / "a store", tmp_path / "inherited")
    copied_store = Store(store.spark, str(tmp_path / "inherited"))

    assert store.free(apply_change(store, "replace", PARTITIONED_TABLE).retired()) == []
    assert list_data_files(store.folder.root) == set()

    (retained_path,) = copied_store.free(
        apply_change(copied_store, "replace", PARTITIONED_TABLE).retired()
    )
    assert (
        len(list_data_files(retained_path)) == 1
        and rows(copied_store.read(PARTITIONED_TABLE)) == []
    )
    assert any(
        retained_path.startswith(copied_store.folder.path(name))
        for name in copied_store.leftovers()
    )

    folder = Folder(store.spark, str(tmp_path))
    assert not any(
        map(folder.discard, ["", "inherited", folder.reserve("new-") + "/../inherited"])
    )


def declare_tables(store, prefix: str, count: int = 150) -> None:
    for i in range(count):
        with store.publish() as release:
            release.declare(Table(f"{prefix}_{i}", "id int"))


CONCURRENT_WRITER_SCRIPT = """
import sys
from ledgerstar.session import build_session
from ledgerstar.sinks.store import Store
from tests.test_store import declare_tables
store = Store(build_session("local[1]"), sys.argv[1])
declare_tables(store, "theirs", 1)
print("ready", flush=True)
declare_tables(store, "theirs")
"""


def test_concurrent_processes_do_not_lose_commits(store):
    command = [sys.executable, "-c", CONCURRENT_WRITER_SCRIPT, store.folder.root]
    with subprocess.Popen(
        command, cwd=Path(__file__).parents[1], stdout=subprocess.PIPE, text=True
    ) as writer_process:
        assert "ready\n" in writer_process.stdout
        declare_tables(store, "ours")
    assert writer_process.returncode == 0 and len(store.latest().tables) == 300
