"""Helpers for inspecting Spark results and comparing them against DuckDB."""

import contextlib
import datetime as dt
import io
import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa


@contextlib.contextmanager
def as_if_large(spark):
    """Simulate large-table plans by disabling automatic broadcast joins and partition coalescing.

    Also switch the session to a time zone that observes daylight saving time.
    """
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextlib.contextmanager
def running(spark, plans, data_dir):
    """Yield a dict mapping each plan to a future that resolves to its result as an Arrow table.

    Four plans run concurrently because a single plan leaves most cores idle on small inputs.
    """

    def run(plan):
        return plan(spark, str(data_dir)).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {plan: pool.submit(run, plan) for plan in plans}
    finally:
        pool.shutdown(cancel_futures=True)


def selected_param_values(request, param_name: str) -> list:
    """Return the values of ``param_name`` in the selected tests that use this parametrized fixture instance."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    return [
        case[param_name]
        for case in cases
        if case.get(request.fixturename) == request.param
    ]


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timezone-aware timestamps to naive UTC datetimes."""
    return _to_sorted_tuples((df.selectExpr(*columns) if columns else df).toArrow())


def evaluate(spark, expression, values, schema: str = "x string") -> list:
    """Evaluate ``expression`` for each input and return the results in input order."""
    inputs = [
        (index, *(value if isinstance(value, tuple) else [value]))
        for index, value in enumerate(values)
    ]
    result_df = spark.createDataFrame(inputs, f"place int, {schema}").select(
        "place", expression
    )
    return [value for _, value in sorted(rows(result_df), key=lambda row: row[0])]


def physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_data_files(folder) -> set[Path]:
    """Return the data files under a local path or ``file:`` URI."""
    return set(Path(str(folder).removeprefix("file:")).rglob("part-*"))


def sql_rows(connection, sql: str) -> list[tuple]:
    return _to_sorted_tuples(pa.table(connection.sql(sql)))


def _values_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-11)
    return ours == theirs


def assert_rows_equal(actual: list[tuple], expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates.

    ``expected`` may be in any order; ``actual`` must already be sorted, as returned by ``rows``.
    """
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _type_category(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return "list" if pa.types.is_list(data_type) else str(data_type)


def assert_matches_sql(result, connection, sql: str) -> None:
    """Assert that ``result``, a DataFrame or Arrow table, has the same columns, types and rows as the SQL query."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = pa.table(connection.sql(sql))
    assert [(f.name, _type_category(f.type)) for f in actual.schema] == [
        (f.name, _type_category(f.type)) for f in expected.schema
    ]
    assert_rows_equal(_to_sorted_tuples(actual), _to_sorted_tuples(expected))
