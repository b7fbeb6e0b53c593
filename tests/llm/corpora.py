"""Helpers for building and inspecting small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.sources.scratch import create_literal_df
from tests.comparison import read_sql_file

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
VOCABULARY = [
    "".join(parts)
    for parts in product("ba de ki lo mu né ra si to vü wa ze".split(), repeat=3)
]

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "size count key row kept class_id content origin run anchor bucket sketch digest load seeds item block words "
    "spans host path quality evidence n_words n_bytes n_tokens copies target position part speaker end piece"
).split()


def words(rng: Random, n_words: int) -> list[str]:
    return [
        rng.choice(("the", "of", "and") if rng.random() < 0.2 else VOCABULARY)
        for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(VOCABULARY)
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, lang[, source]]) rows, adding the conflicting columns."""
    padded_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return with_conflicting_columns(
        create_literal_df(spark, padded_rows, DOCUMENTS)
    ).repartition(3)


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def read_texts(folder: str, table_name: str = "documents") -> dict[int, str]:
    table = pq.read_table(Path(folder, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def run_reference_sql(folder: str, query_name: str) -> pa.Table:
    """Run a bundled SQL file in DuckDB against the folder's documents table."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(folder, "documents.parquet"))
        )
        return connection.sql(
            read_sql_file(f"llm/sql/{query_name}.sql")
        ).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
