"""Validate approximate results, and output whose serialization may vary, against exact values."""

import json
import math
from fractions import Fraction

from ledgerstar.feed.transactions import JSON_FIELD_MAPPING
from ledgerstar.plans import feed, feed_sql, reports, reports_sql
from tests.support import assert_rows_equal, connect_duckdb, rows, sql_rows


def is_near_percentile(
    estimate, sorted_values, percentile: int, tolerance: str
) -> bool:
    """Return whether the estimate's rank error is within ``tolerance``, a fraction of the value count."""
    if not sorted_values:
        return estimate is None
    quantile = Fraction(percentile, 100)
    relative_error = Fraction(tolerance)
    count = len(sorted_values)
    low = max(1, math.floor((quantile - relative_error) * count))
    high = math.ceil((quantile + relative_error) * count)
    return sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def test_latency_percentiles(spark, data_dir):
    latencies = sql_rows(
        connect_duckdb(data_dir), f"SELECT latencia_ingesta_ms FROM ({feed_sql.EVENTS})"
    )
    exact = sorted(value for (value,) in latencies)
    result = rows(feed.tx_latency_percentiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (percentile, len(exact)) for percentile in (50, 90, 95, 99)
    ]
    assert all(
        is_near_percentile(estimate, exact, percentile, "0.001")
        for percentile, _, estimate in result
    )


def test_p95_latency_per_minute(spark, data_dir):
    exact = {
        minute: values
        for minute, _, values in sql_rows(
            connect_duckdb(data_dir), feed_sql.LATENCIES_PER_MINUTE
        )
    }
    result = rows(feed.dashboard_latency_p95(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in result],
        ((minute, len(values)) for minute, values in exact.items()),
    )
    assert all(
        is_near_percentile(estimate, exact[minute], 95, "0.01")
        for minute, _, estimate in result
    )


def test_alert_threshold(spark, data_dir):
    amounts_sql = f"""
        SELECT if(grouping(tipo_transaccion), 'total', 'tipo'), tipo_transaccion, list(monto ORDER BY monto)
        FROM ({feed_sql.EVENTS}) WHERE monto IS NOT NULL GROUP BY ROLLUP (tipo_transaccion) HAVING count(*) > 0"""
    exact = {
        (level, tx_type): values
        for level, tx_type, values in sql_rows(connect_duckdb(data_dir), amounts_sql)
    }
    result = rows(feed.tx_alert_threshold(spark, data_dir))
    alerts = {
        group: sum(value >= 3000 for value in values) for group, values in exact.items()
    }
    assert_rows_equal(
        [row[:5] for row in result],
        (
            (*group, len(values), alerts[group], 100 * alerts[group] / len(values))
            for group, values in exact.items()
        ),
    )
    assert all(
        is_near_percentile(row[5], exact[row[:2]], 95, "0.001") for row in result
    )


def test_approximate_entity_presence_is_within_tolerance(spark, data_dir):
    exact = sql_rows(connect_duckdb(data_dir), reports_sql.EXACT_PRESENCE)
    result = rows(reports.entity_presence_approx(spark, data_dir))
    assert [row[:3] for row in result] == [row[:3] for row in exact]
    for estimates, counts in zip(result, exact):
        assert all(
            e >= 1 and abs(e - n) <= max(2, 0.05 * n)
            for e, n in zip(estimates[3:], counts[3:])
        )


def test_ndjson_export_matches_events(spark, data_dir):
    exported_df = feed.tx_ndjson_export(spark, data_dir)
    assert_rows_equal(
        rows(exported_df.drop("linea")),
        sql_rows(connect_duckdb(data_dir), feed_sql.EXPORTED_MEMBERS),
    )
    for *values, line in rows(exported_df):
        assert json.loads(line) == {
            name: value
            for name, value in zip(JSON_FIELD_MAPPING, values)
            if value is not None
        }
        assert "\\u" not in line
