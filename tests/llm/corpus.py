"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedstats.llm.statements import load_duckdb_sql
from tests.checks import assert_rows_equal

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "id",
    "text_hash",
    "own",
    "_0",
    "_salt",
    "root",
    "item",
    "lines",
    "count",
    "a.b c",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, length: int) -> str:
    """Generate ``length`` random words. Each seed gives a distinct, reproducible sequence."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(2, 11)))
        for _ in range(length)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null, empty, blank and long texts; null, duplicate and extreme IDs; and duplicate rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\x0b\x0c "),
        (9004, "one"),
        (9005, "x" * 70_000),
        (9006, generate_text("long", 30_000)),
        (
            9007,
            "\x00 naïve\u00a0café \U0001f600 日本語\x1c <|endoftext|> it's #1 & 100% \n\n"
            + generate_text("signs", 40)
            + "\n",
        ),
        (9008, "la " * 500),
        (9009, generate_text("twice", 60)),
        (9009, generate_text("twice", 60)),
        (9010, generate_text("same id", 50)),
        (9010, generate_text("other text", 70)),
        (None, generate_text("no id", 45)),
        (None, generate_text("no id either", 55)),
        (None, None),
        (-1, generate_text("negative", 40)),
        (2**63 - 1, generate_text("largest", 40)),
    ]


def frame(
    spark: SparkSession, rows: Sequence[Sequence], **schema: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame and append ``COLLIDING_COLUMNS``, each filled with its own name."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    colliding_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in COLLIDING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | colliding_columns))


def make_documents_df(
    spark: SparkSession, rows: Sequence[Sequence], *extra_columns: str
) -> DataFrame:
    return frame(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        **dict.fromkeys(extra_columns, pa.string()),
    )


def pages(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    return frame(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def collect_results(df: DataFrame) -> list[dict]:
    """Collect an operator's output as dicts and assert that ``COLLIDING_COLUMNS`` passed through unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


def sort_by_repr(rows) -> list:
    return sorted(rows, key=repr)


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_matches_sql(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(load_duckdb_sql(statement_name))
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
