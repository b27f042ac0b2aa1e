"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "row_key",
        "row_no",
        "group",
        "size",
        "count",
        "hash",
        "words",
        "line",
        "position",
        "kept",
        "score",
        "kind",
    ),
    *(
        "fingerprint",
        "language",
        "shard",
        "n_lines",
        "n_dropped",
        "n_words",
        "ids",
        "_copy",
        "_own_0",
        "a.b",
    ),
)
LONG_TEXT = " ".join(f"w{n * n % 10_007}" + "\n" * (n % 17 == 0) for n in range(60_000))
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", "en", "a"),
    (4, "One", "en", None),
    (5, "A line that is Repeated\nshort\n", "en", "b"),
    (5, "A line that is Repeated\nshort\n", "en", "b"),
    (6, "a LINE that is repeated\nshort\n", None, "b"),
    (7, "an id with two texts", "de", ""),
    (7, "the other text of that id", "de", "Z"),
    (None, "a text without an id\n  a line that is repeated\t", "en", "é"),
    (-8, "ÉTÉ été   İstanbul 😀 é \x00 中文", "fr", "😀"),
    (2**62, LONG_TEXT, "en", "a"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_text(seed: int, length: int, language: str = "en") -> str:
    """Generate `length` synthetic words with Zipf-distributed frequencies, as in natural text."""
    rng = random.Random(seed)
    ranks = rng.choices(
        range(1, 2_000), [1 / rank for rank in range(1, 2_000)], k=length
    )
    return " ".join(
        language + "".join(ascii_lowercase[int(digit)] for digit in str(rank))
        for rank in ranks
    )


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) tuples, optionally followed by `lang` and `source`."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, (*row, "en", "web"))) for row in rows], SCHEMA
    )


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with those used by operators."""
    df = spark.createDataFrame(table(rows)).repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(
    path: Path, rows: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    documents = table(rows)
    char_counts = pa.array(
        [len(text or "") for text in documents["text"].to_pylist()], pa.int64()
    )
    pq.write_table(
        documents.append_column("n_chars", char_counts), path / "documents.parquet"
    )
    label_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    label_rows = [dict(zip(label_schema.names, label)) for label in labels]
    pq.write_table(
        pa.Table.from_pylist(label_rows, label_schema), path / "labels.parquet"
    )
    return str(path)


def rows_in(data_dir: str | Path) -> list[tuple]:
    documents = pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in documents.to_pylist()]


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def collect_row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
