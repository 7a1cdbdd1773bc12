"""Corpus table loading and the document projection shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from tillwatch.errors import MissingInputError
from tillwatch.session import apply_default_settings
from tillwatch.sources.dataset import Dataset, get_table_path
from tillwatch.sources.files import read_parquet

# Keep Arrow batches small: a task holds several off-heap copies and its worker retains the memory.
TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def load(spark: SparkSession, data_dir: Dataset, name: str) -> DataFrame:
    """Read a dataset's `documents`, `labels` or `pages` table."""
    return read_parquet(spark, get_table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` (null as empty) and `extra_cols`, to avoid name collisions.

    Also sets an Arrow batch size suited to text, unless the session already configures one.
    """
    apply_default_settings(docs.sparkSession, TEXT_SPARK_CONF)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, coalesce("text", lit("")).alias("text"), *extra_cols)


def select_texts_with_row_struct(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Apply `select_texts`, preserving all input columns in a `row` struct."""
    return select_texts(docs, struct("*").alias("row"), *extra_cols)
