"""Helpers for building small corpora. All texts in these tests are synthetic."""

import random
import string

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from gridtide.sources.tables import create_small_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row path slot buckets count score start end kind length offset name block node size ids tail "
    "gaps new_text toxic rank shard_id sequence_id _salt _text a.b"
).split()


def documents(spark, rows):
    """Create a DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df):
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict keyed by id, asserting that the ids are unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def generate_words(n_words, seed, alphabet=string.ascii_lowercase):
    """Generate ``n_words`` random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)]


def run_sql_on_documents(sql, tables_dir):
    """Run a DuckDB query against the documents table in ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(sql))
