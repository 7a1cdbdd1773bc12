"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.support import create_df
from tillwatch import schemas

DOCUMENT_SCHEMA = schemas.schema(doc_id=schemas.LONG, text=schemas.STRING)

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = """
    row row_no digest winner place kept weight draw is_good set bucket count group_id version start
    length ids parts found votes masked findings mentions path kind value x a.b `c`
""".split()

_SYLLABLES = [
    onset + vowel for onset in "bdfgklmnprstvz" for vowel in ("a", "e", "io", "ou", "ü")
]


def prose(seed, num_words=80):
    """Generate deterministic sentences of mostly rare pseudo-words and a few common stop words."""
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3))))
        words.append(rng.choice(("the", "of", "and")) if rng.random() < 0.25 else word)
        words[-1] += "." * (rng.random() < 0.1)
    return " ".join(words)


def make_edge_case_rows():
    """Return null, blank, long and non-Latin texts, null and extreme IDs, ties and duplicates."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\r "),
        (903, "word"),
        (904, "Ünïcödé 😀 𝒳 a\u00a0b\u2003c \0 ▁ İß 漢字かな交じり文" * 3),
        (905, prose("long", 60_000)),
        (906, "x" * 20_000),
        (907, "again " * 500),
        (908, prose("repeated row")),
        (908, prose("repeated row")),
        (909, prose("first text of an id")),
        (909, prose("second text of an id")),
        (None, prose("no id")),
        (None, None),
        (-(2**63), prose("least id")),
        (2**63 - 1, prose("greatest id")),
    ]


def documents(spark, rows, num_partitions=3):
    """Build a repartitioned (doc_id, text) DataFrame with a null source and conflicting columns."""
    extra_cols = (lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    source = lit(None).cast("string").alias("source")
    return (
        create_df(spark, rows, DOCUMENT_SCHEMA)
        .repartition(num_partitions)
        .select("*", source, *extra_cols)
    )


def run_sql(statement, **tables):
    """Run a DuckDB query over Arrow tables or Parquet files and return an Arrow table."""
    with duckdb.connect() as conn:
        for name, table in tables.items():
            is_path = isinstance(table, str | Path)
            conn.register(name, conn.read_parquet(str(table)) if is_path else table)
        return pa.table(conn.sql(statement))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
