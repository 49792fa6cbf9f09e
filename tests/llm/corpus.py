"""Small synthetic corpora for testing the text operators."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import avg, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_rng = random.Random(0)
VOCABULARY = [
    "".join(_rng.choices(string.ascii_lowercase, k=_rng.randint(3, 9)))
    for _ in range(5000)
]


def random_words(seed, num_words: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=num_words)


def random_text(seed, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Exceeds the chunk size used to pass text to Python workers.
LONG_TEXT = random_text("long", 320_000)

# Null and duplicate ids, duplicate rows, and texts that are null, empty, blank, non-ASCII or very long.
EDGE_CASE_DOCS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f"),
    (-4, "one"),
    (-5, "no\u00a0break\u2003em \U0001f600 中文 İß \x00 \x1c\x85 \u2028end"),
    (None, random_text("null id", 60)),
    (None, random_text("another null id", 60)),
    (-6, random_text("repeated row", 60)),
    (-6, random_text("repeated row", 60)),
    (-7, random_text("repeated id", 60)),
    (-7, random_text("repeated id, other text", 60)),
    (-8, LONG_TEXT),
]


def table(spark, data, schema_ddl: str = "doc_id bigint, text string"):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in data], schema)
    )


def with_conflicting_columns(df, *names: str):
    """Add string columns called ``names``, plus one whose name needs quoting."""
    return df.select(
        "*", *(lit("theirs").alias(name) for name in (*names, "odd.`name"))
    )


def per_class_accuracy(
    spark, predictions_df, data_dir, label_col: str
) -> tuple[float, float]:
    """Return the accuracy on held-out documents for class 0 and for class 1."""
    labelled_df = predictions_df.where("held_out").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    accuracies = (
        labelled_df.groupBy(label_col)
        .agg(avg((col("predicted") == col(label_col)).cast("int")))
        .collect()
    )
    return tuple(accuracy for _, accuracy in sorted(accuracies))
