"""Small test corpora and shared helpers. All texts defined here are synthetic."""

import random
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   \n\t ",
    "one",
    "one",
    "It's   they'll 'S ''s\n'd x'tis 1'm",
    "a<|endoftext|> <|endoftext|>'s  <|endof",
    "text|>",
    "naïve café  x 　y \u0085z \x1c\x00 é",
    "日本語のテキスト 😀👍🏽 \U000e0fff ▁ ▁▁marked▁",
    "12345 6.78 ½ ²",
    " " * 70 + "indented" + " " * 37,
    "=" * 3000,
    "abcdefghij" * 2000,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate a random word sequence that is unlikely to be produced by any other seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def generate_long_text(num_chars: int) -> str:
    """Generate ``num_chars`` characters of text by cycling through a few hundred distinct lines."""
    lines = "".join(f"{generate_prose(seed, 20)}\n" for seed in range(9000, 9300))
    return (lines * (num_chars // len(lines) + 1))[:num_chars]


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(sql).fetchall())


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
