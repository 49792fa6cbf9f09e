import datetime as dt
import json
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from ledgerstar.operators import checks, frames, json_objects, ordered, versions
from ledgerstar.operators.lookup import lookup, materialize_lookup
from ledgerstar.runtime.scratch import materialize, new_scratch_path, get_shared_dir
from ledgerstar.runtime.sizes import estimated_bytes, fits_broadcast
from ledgerstar.session import session_settings
from tests.support import assert_rows_equal, physical_plan, rows


def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(6000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_shuffled_lookup_matches_standard_join(spark, large_data_plans, how):
    lookup_df = spark.range(0, 400).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(skewed(spark), lookup_df, "key", how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert rows(joined_df) == rows(
        skewed(spark).join(lookup_df, "key", how), *joined_df.columns
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_shuffled_lookup_splits_skewed_key_without_replicating_table(
    spark, large_data_plans, how
):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = lookup(
            skewed(spark),
            spark.range(500).toDF("key").groupBy("key").count(),
            "key",
            how,
        )
        partition_sizes = Counter(
            partition_id
            for _, partition_id in rows(joined_df, "id", "spark_partition_id()")
        )
    assert max(
        partition_sizes.values()
    ) < 6000 / 10 and "Generate" not in physical_plan(joined_df)


@pytest.mark.parametrize(
    "size, join", [(10**5, "ShuffledHashJoin"), (10**8, "SortMergeJoin")]
)
def test_lookup_uses_sort_merge_join_when_table_is_too_large_to_hash(
    spark, large_data_plans, size, join
):
    lookup_df = (
        spark.range(size).selectExpr("id AS key", "-id AS value").filter("key < 400")
    )
    joined_df = lookup(skewed(spark), lookup_df, "key")
    assert join in physical_plan(joined_df)
    assert rows(joined_df) == rows(
        skewed(spark).join(lookup_df, "key", "left"), *joined_df.columns
    )


def test_broadcasts_only_tables_of_known_small_size(spark):
    keys_df = spark.range(10**7).selectExpr("id % 3 AS key").distinct()
    assert not fits_broadcast(keys_df)
    assert "BroadcastHashJoin" in physical_plan(
        lookup(skewed(spark), materialize_lookup(keys_df, "keys"), "key", "inner")
    )


def test_broadcast_check_accounts_for_uncompressed_size(spark):
    padded_df = materialize(
        spark.range(20_000).selectExpr("id", "repeat('x', 500) AS padding"), "padded"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert (
            estimated_bytes(padded_df) < 2**20
            and not fits_broadcast(padded_df)
            and fits_broadcast(padded_df.select("id"))
        )


def test_row_numbers_and_running_aggregates_span_partitions(spark, large_data_plans):
    values = [random.Random(key).choice([-5, 0, 3, 100]) for key in range(300)]
    df = spark.createDataFrame(list(enumerate(values))[::-1], "key int, value int")
    assert_rows_equal(
        rows(ordered.with_row_number(df, "n", [-col("key")]), "key", "n"),
        ((k, 300 - k) for k in range(300)),
    )
    assert_rows_equal(
        rows(
            ordered.with_running_sum(df, "value", ["key"], "so_far", "total"),
            "key",
            "so_far",
            "total",
        ),
        (
            (key, running_sum, sum(values))
            for key, running_sum in enumerate(accumulate(values))
        ),
    )
    assert_rows_equal(
        rows(ordered.with_preceding_max(df, "value", ["key"], "best"), "key", "best"),
        ((key, max(values[:key], default=None)) for key in range(300)),
    )


def test_row_numbering_uses_one_balanced_shuffle(spark, large_data_plans):
    numbered_df = ordered.with_row_number(skewed(spark), "n", ["key", "id"])
    assert len(re.findall(r"\(\d+\) Exchange", physical_plan(numbered_df))) == 1
    assert (
        max(
            Counter(
                partition_id
                for _, partition_id in rows(numbered_df, "n", "spark_partition_id()")
            ).values()
        )
        < 6000 / 2
    )


def test_running_sum_preserves_precision_and_skips_nulls(spark, large_data_plans):
    amounts_df = spark.range(40).selectExpr(
        "id", "if(id < 20, NULL, 9999999999999999999999999999.01) AS value"
    )
    actual = rows(
        ordered.with_running_sum(amounts_df, "value", ["id"], "so_far", "total"),
        "id",
        "so_far",
        "total",
    )
    amount = Fraction("9999999999999999999999999999.01")
    assert sorted(actual) == [
        (key, max(0, key - 19) * amount, 20 * amount) for key in range(40)
    ]


def test_ties_share_rank_across_partitions(spark, large_data_plans):
    rng = random.Random(0)
    data = [
        (rng.choice(["a"] * 8 + ["b", None]), key, rng.choice([7] * 9 + [1, 2, 9]))
        for key in range(400)
    ]
    df = spark.createDataFrame(data, "market string, key int, value int")
    ranked_df = ordered.with_rank(df, "value", ["market"], "r", "t")
    markets = {
        name: [value for market, _, value in data if market == name]
        for name in ("a", "b", None)
    }
    assert_rows_equal(
        rows(ranked_df),
        (
            (
                m,
                key,
                value,
                1 + sum(other > value for other in markets[m]),
                sum(markets[m]),
            )
            for m, key, value in data
        ),
    )


def test_as_of_lookup_handles_validity_gaps_and_overlaps(spark):
    def to_date(day):
        return None if day is None else dt.date(2024, 1, day)

    history = [("A", 1, 2, 20), ("A", 2, 5, 8), ("A", 3, 9, 8), ("A", 4, 25, 25)]
    catalog_df = spark.createDataFrame(
        [
            (code, version, to_date(start), to_date(end))
            for code, version, start, end in history
        ],
        "code string, version int, fecha_inicio_vig date, fecha_fin_vig date",
    )
    probes = [(code, day) for code in ("A", "B") for day in (None, *range(1, 28))]
    probe_df = spark.createDataFrame(
        [(code, to_date(day)) for code, day in probes], "code string, date date"
    )
    as_of_df = versions.version_as_of(probe_df, catalog_df, "code", "date", ["version"])
    ranges_df = versions.collapse_to_ranges(as_of_df, ["code"], "date")

    def expected(code, day):
        valid_versions = [
            v
            for c, v, start, end in history
            if c == code and day and start <= day <= end
        ]
        return (
            code,
            to_date(day),
            len(valid_versions),
            max(valid_versions, default=None),
        )

    joined_df = versions.lookup_ranges(
        probe_df.union(probe_df), ranges_df, ["code"], "date"
    )
    assert_rows_equal(
        rows(joined_df, "code", "date", "coincidencias", "version"),
        [expected(*probe) for probe in probes] * 2,
    )
    assert ranges_df.count() == 8


def test_version_range_count_is_bounded_for_skewed_keys(spark, large_data_plans):
    rng = random.Random(0)

    def to_date(offset):
        return dt.date(2024, 1, 1) + dt.timedelta(days=offset)

    history = [
        (
            rng.choice("AAAABC"),
            version,
            to_date(start),
            to_date(start + rng.randrange(-1, 6)),
        )
        for version, start in enumerate(rng.choices(range(300), k=400))
    ]
    catalog_df = spark.createDataFrame(
        history, "code string, version int, fecha_inicio_vig date, fecha_fin_vig date"
    )
    dates = [None, to_date(-1), *map(to_date, rng.sample(range(300), 20)), dt.date.max]
    probes = [(code, date) for code in "ABC" for date in dates]
    probe_df = spark.createDataFrame(probes, "code string, date date")
    ranges_df = versions.version_ranges(
        catalog_df, "code", probe_df.select("date"), ["version"]
    )

    def expected(code, date):
        valid_versions = [
            version
            for key, version, start, end in history
            if key == code and date and start <= date <= end
        ]
        return code, date, len(valid_versions), max(valid_versions, default=None)

    joined_df = versions.lookup_ranges(probe_df, ranges_df, ["code"], "date")
    assert_rows_equal(
        rows(joined_df, "code", "date", "coincidencias", "version"),
        [expected(*probe) for probe in probes],
    )
    assert ranges_df.count() <= len(probes)


def test_sequential_ids_have_no_gaps(spark):
    unbalanced_df = spark.range(100, numPartitions=7).filter("id < 10 OR id > 70")
    assert sorted(rows(frames.with_sequential_id(unbalanced_df, "n", 1000), "n")) == [
        (n,) for n in range(1000, 1039)
    ]


def test_checks_detect_orphan_and_duplicate_keys(spark):
    facts_df = spark.createDataFrame([(1, 1), (1, 9), (2, 9)], "a int, b bigint")
    dimensions = {"a": spark.range(3).toDF("a"), "b": spark.range(3).toDF("b")}
    assert rows(checks.find_orphan_keys(facts_df, dimensions)) == [("b", 9, 2)]
    checks.require_unique(facts_df, ["a", "b"])
    with pytest.raises(checks.CheckFailed, match="repeated keys: 2"):
        checks.require_unique(facts_df, ["a"], ["b"])


# Synthetic test data; most lines are intentionally malformed.
JSON_LINES = [
    '{"a": "x"}',
    ' {"a": 1} ',
    "{}",
    '{"a": "x", "a": null}',
    '{"a": null, "\\u0061": "y"}',
    '{"b": {"a": 1, "a": 2}}',
    '{"a": "\\"", "": [], "s": "s", "_guard": true}',
    '{"a": 1} x',
    '{"a": 1},{"a": 2}',
    '{"a": 1}]}',
    '{"a": 1}{}',
    '{"a": 1}],"items":[{},{"a": 2}',
    '{"a": 1,}',
    '{"a": 01}',
    '{"a": 1, "b": "\\x"}',
    '{"a": "\t"}',
    "{'a': 1}",
    '{"a": 1, "b": {"c": tru}}',
    '{"a": "x"',
    '[{"a": 1}]',
    '"a"',
    "17",
    "null",
    "",
    " ",
    '{"a": 1}],"x":[1',
    '{"a": 1},{}],"x":[1',
    '{"a": 1},{}]} x',
    '{"a": 1},',
    '{"broken": "x", "a": "y"}',
]


def parse_json_object_in_python(line):
    try:
        parsed = json.loads(line)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_parses_only_well_formed_json_objects(spark):
    lines_df = spark.createDataFrame([(line,) for line in JSON_LINES], "line string")
    parsed = rows(
        json_objects.with_members(lines_df, "o", "line", ["a"]),
        "line",
        "o IS NOT NULL",
        "o.a",
    )
    values = {
        line: (parse_json_object_in_python(line) or {}).get("a") for line in JSON_LINES
    }
    assert_rows_equal(
        parsed,
        (
            (line, parse_json_object_in_python(line) is not None, a and str(a))
            for line, a in values.items()
        ),
    )


def test_json_number_literals_are_preserved_verbatim(spark):
    values = [
        "1.50",
        "12345678901234567890.1",
        "-0",
        "1E+2",
        "9" * 1100,
        '[1.50,"2.50",{"b":-3e0}]',
    ]
    lines = [
        f'{{"x": "\\" 1", "long": {"7" * 1100}, "a": {value}}}' for value in values
    ]
    lines += ['{1: 2, "a": 3}', '{"a": 1.}', '{"a": -}', '{"a": 1 2}', '{"a": +1}']
    lines_df = spark.createDataFrame(enumerate(lines), "n int, line string")
    parsed_df = json_objects.with_members(lines_df, "o", "line", ["a"])
    assert_rows_equal(rows(parsed_df, "n", "o.a"), enumerate(values + [None] * 5))


def test_member_types_match_python_json_parser(spark):
    type_names = {
        str: "string",
        int: "number",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    lines_df = spark.createDataFrame(
        list(enumerate(JSON_LINES)), "place int, line string"
    )
    assert_rows_equal(
        rows(json_objects.member_types(lines_df, "line")),
        (
            (index, name, type_names[type(value)])
            for index, line in enumerate(JSON_LINES)
            for name, value in (parse_json_object_in_python(line) or {}).items()
        ),
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert all(
        get_shared_dir(spark) in file
        for file in materialize(spark.range(3), "x").inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(unconfigured_spark)
