"""Load datasets, given as a directory of `<name>.parquet` tables or a name-to-path mapping."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.errors import MissingInputError
from tillwatch.sources.files import spread
from tillwatch.sources.tables import read_table

Dataset = str | Mapping[str, str]

TABLES = {
    "transactions": schemas.TRANSACTION,
    "transaction_events": schemas.MESSAGE,
    "transaction_lines": schemas.RAW_LINE,
    "raw_transactions": schemas.RAW_EXPORT,
    "feature_store": schemas.FEATURE_ROW,
    "window_reviews": schemas.REVIEW,
    "prediction_events": schemas.MESSAGE,
    "fraud_models": schemas.MODEL_WEIGHTS,
}


def get_table_path(data_dir: Dataset, table_name: str) -> str:
    """Return the path of a standard table, which may be a single file or a directory."""
    if not isinstance(data_dir, Mapping):
        return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"
    if table_name not in data_dir:
        raise MissingInputError(f"No location was given for the table {table_name}.")
    return data_dir[table_name]


def load(spark: SparkSession, data_dir: Dataset, table_name: str) -> DataFrame:
    """Load a standard table. Missing columns, such as `msg_partition`, are read as null."""
    df = read_table(
        spark, get_table_path(data_dir, table_name), TABLES[table_name], verify=False
    )
    return spread(df) if TABLES[table_name] == schemas.MESSAGE else df
