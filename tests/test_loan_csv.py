import csv
import datetime as dt
import io
import random
from decimal import Decimal

from pyspark.sql.functions import col

from ledgerstar.search.documents import LOAN_DOCUMENTS
from ledgerstar.search.index import COMPLETED_FILES, index_loan_files
from ledgerstar.session import session_settings
from ledgerstar.sinks.store import Store
from ledgerstar.sources.loan_csv import (
    LOAN_EXTRACT,
    MALFORMED_LINES,
    read_lines,
    split_fields,
)
from tests.support import assert_rows_equal, evaluate, list_data_files, rows

HEADER = "fecha_corte;entidad;provincia;canton;segmento;por_vencer;no_devenga_intereses;vencida;total_saldo;archivo_origen"


def test_split_fields_parses_csv_writer_output(spark):
    rng = random.Random(0)
    records = [
        tuple("".join(rng.choices('a; "ñ\\', k=rng.randrange(5))) for _ in range(4))
        for _ in range(300)
    ]
    records.append(('"' * 20_000, "x" * 100_000, "", ""))

    def to_csv_line(record):
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(
            buffer := io.StringIO(), delimiter=";", lineterminator="", quoting=quoting
        ).writerow(record)
        return buffer.getvalue()

    assert evaluate(spark, split_fields(col("x")), map(to_csv_line, records)) == records


def test_split_fields_returns_null_for_unterminated_quote(spark):
    lines = ['a;"b', 'a;"b""', '";a', 'a;5" b']
    assert evaluate(spark, split_fields(col("x")), lines) == [None] * 3 + [
        ("a", '5" b')
    ]


def test_loan_extract_round_trip_is_lossless(spark, tmp_path):
    segments = [
        ' "A"; B ',
        "\\",
        'a\\"',
        "dos\nlíneas",
        "con\rretorno",
        "#x",
        "\t",
        '""',
        "null",
    ]
    date = dt.date(2026, 1, 31)
    amount = Decimal("-0.50")
    records = [
        (date, "SÓL", None, None, name, amount, None, None, None, "a")
        for name in segments
    ]
    records.append((None,) * 4 + ("X",) + (None,) * 4 + ("a",))
    store = Store(spark, str(tmp_path))
    exported = store.replace(
        LOAN_EXTRACT, spark.createDataFrame(records, LOAN_EXTRACT.columns).coalesce(1)
    )
    assert_rows_equal(rows(exported.read()), records)
    (file,) = list_data_files(tmp_path)
    assert file.read_text("utf-8").split("\n")[:2] == [
        HEADER,
        '2026-01-31;SÓL;;;" ""A""; B ";-0.50;;;;a',
    ]


def test_lines_are_numbered_across_splits(spark, tmp_path):
    files = {
        "a.csv": [f"a{number}" * (number % 5) for number in range(500)],
        "b c.csv": ["b1", "b2"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = rows(read_lines(spark, str(tmp_path)))
    assert_rows_equal(
        actual,
        (
            (name, n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines, 1)
        ),
    )


def test_reindexing_does_not_duplicate_documents_or_malformed_lines(spark, tmp_path):
    (folder := tmp_path / "extracts").mkdir()
    # The last line is intentionally truncated.
    lines = [
        HEADER,
        "2026-01-31;SOL;P;C;S;1;0;0;1;first",
        "2026-01-31;SOL;P;C;S;2;0;0;2;other",
        "cut;off",
    ]
    (folder / "1.csv").write_text("\n".join(lines) + "\n")
    (folder / "2.csv").write_text(
        f"{HEADER}\n2026-01-31; SOL ;P;C;S;1.00;0;0;1.0;last\n"
    )
    store = Store(spark, str(tmp_path / "index"))
    for _ in range(2):
        result = index_loan_files(str(folder), store)
        assert (result.rows_in, result.rows_out, result.failures) == (6, 2, 1)
        assert rows(store.read(LOAN_DOCUMENTS), "archivo_origen", "total_saldo") == [
            ("last", 1.0),
            ("other", 2.0),
        ]
        assert rows(store.read(MALFORMED_LINES)) == [("1.csv", 4, "cut;off")]
    assert (
        rows(store.read(COMPLETED_FILES), "archivo", "lineas")
        == [("1.csv", 4)] * 2 + [("2.csv", 2)] * 2
    )


def test_single_row_upsert_rewrites_only_one_bucket(spark, tmp_path):
    store = Store(spark, str(tmp_path / "index"))
    bucket_paths = []
    for count in (200, 1):
        (folder := tmp_path / str(count)).mkdir()
        (folder / "1.csv").write_text(
            "".join(f"2026-01-31;SOL;P;C;S;{n};0;0;{n};x\n" for n in range(count))
        )
        index_loan_files(str(folder), store)
        bucket_paths.append(set(store.latest().paths(LOAN_DOCUMENTS)))
    assert (
        len(bucket_paths[0]) == 16
        and len(bucket_paths[0] - bucket_paths[1]) == 1
        and store.read(LOAN_DOCUMENTS).count() == 200
    )
