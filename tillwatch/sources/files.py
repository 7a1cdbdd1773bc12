"""Reading and writing Parquet, JSON Lines and CSV files."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.types import ArrayType, StructType

from tillwatch.errors import MissingInputError
from tillwatch.functions.text import typed_literal, parse_json_fields
from tillwatch.sources import storage

# RFC 4180 quoting, with whitespace preserved so that padded IDs are not trimmed.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"

# Below this compressed size, task startup overhead exceeds the parsing time.
_MIN_BYTES_PER_TASK = 128 * 1024

# A shuffle before parsing is only worthwhile if it raises parallelism by at least this factor.
_MIN_PARALLELISM_GAIN = 5

_MIN_ROWS_PER_FILE = 20_000


def require_input(spark: SparkSession, path: str) -> None:
    """Raise `MissingInputError` if the path does not exist."""
    if not storage.exists(spark, path):
        raise MissingInputError(f"There is no data at {path}.")


def require_columns(
    spark: SparkSession, path: str, required_columns: Iterable[str]
) -> None:
    """Validate that a Parquet table has these columns, which would otherwise be read as null."""
    require_input(spark, path)
    try:
        actual_columns = spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() == _SCHEMA_INFERENCE_ERROR:
            return
        raise
    require_columns_present(actual_columns, path, required_columns)


def require_columns_present(
    actual_columns: Sequence[str], path: str, required_columns: Iterable[str]
) -> None:
    """Raise `MissingInputError` if any required column is missing from `actual_columns`."""
    if missing := [name for name in required_columns if name not in actual_columns]:
        raise MissingInputError(
            f"The table at {path} has no column {', '.join(missing)}."
        )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory. If a schema is given, return exactly its columns."""
    require_input(spark, path)
    if schema is None:
        return spark.read.parquet(path)
    quoted_columns = ("`" + name.replace("`", "``") + "`" for name in schema.names)
    return spark.read.schema(schema).parquet(path).select(*quoted_columns)


def spread(rows: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition before parsing if too few input splits would leave most cores idle.

    This happens with a few non-splittable files, such as a compressed topic dump. An input with
    enough splits is never shuffled. For a stream, pass a batch read of its files as `scan_df`.
    """
    spark, scan_df = rows.sparkSession, rows if scan_df is None else scan_df
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = scan_df.rdd.getNumPartitions()
    if not 0 < _MIN_PARALLELISM_GAIN * num_splits <= num_cores:
        return rows
    total_bytes = sum(
        storage.get_file_size(spark, unquote(file)) for file in scan_df.inputFiles()
    )
    num_tasks = min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_tasks)
        if num_tasks >= _MIN_PARALLELISM_GAIN * num_splits
        else rows
    )


def coalesce_for_write(cached_df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a cached DataFrame by row count to avoid small files from low-volume batches."""
    return cached_df.coalesce(max(1, row_count // _MIN_ROWS_PER_FILE))


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> None:
    """Overwrite a Parquet directory, writing a `_SUCCESS` marker on completion.

    By default, partitioned output is rebalanced first, so that a small partition becomes one
    file and a large one is written by many tasks.
    """
    if partition_by and rebalance:
        rows = rows.hint("rebalance", partition_by)
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    (
        writer.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path)
    )


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory with `rows` and read the result back."""
    storage.require_safe_overwrite(rows.sparkSession, path)
    write_parquet(rows, path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def read_jsonl(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read JSON Lines as one row per line; a line that is not a JSON object yields all nulls.

    Without a schema, one is inferred in an extra pass over the files.
    """
    require_input(spark, path)
    if schema is None:
        schema = spark.read.json(path, mode="DROPMALFORMED").schema
    return spread(spark.read.text(path)).select(parse_json_fields(col("value"), schema))


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a directory of CSV files with headers. Sort order is kept in file name order."""
    storage.require_safe_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv`. An empty field is null, or an empty string if quoted."""
    require_input(spark, path)
    # No field consists of this Unicode noncharacter, so no string is mistaken for null.
    options = {**_CSV_DIALECT, "multiLine": True, "nullValue": "\uffff"}
    return spark.read.schema(schema).options(**options).csv(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan, avoiding Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(
        inline(typed_literal(records, ArrayType(schema)))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    return create_literal_df(spark, [], schema).limit(0)
