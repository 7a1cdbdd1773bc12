"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns.
See the operator each stage calls for how it handles null, empty, long and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwatch.llm.corpus import load, tokenizer_file
from tillwatch.llm.exact_copies import drop_exact_duplicates
from tillwatch.llm.importance import importance_resample
from tillwatch.llm.near_copies import drop_near_duplicates
from tillwatch.llm.packing import balance_steps, pack_documents, explode_pieces
from tillwatch.llm.queries import BYTE_VOCABULARY, END_OF_DOCUMENT_ID
from tillwatch.llm.secret_scan import mask_secrets, train_forest
from tillwatch.llm.starter_findings import generate_synthetic_findings
from tillwatch.sources.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-resample towards documents labelled high quality, and drop blank texts."""
    return importance_resample(docs, load(spark, sf_dir, "labels")).keep(docs)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID. Null counts as empty."""
    return drop_exact_duplicates(docs)


def keep_dissimilar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every text and recompute `n_chars`. No rows are dropped."""
    masked_df = mask_secrets(docs, train_forest(generate_synthetic_findings(spark)))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, sequence and training step."""
    sequences = pack_documents(
        docs, tokenizer_file(BYTE_VOCABULARY), END_OF_DOCUMENT_ID
    )
    return explode_pieces(sequences).join(balance_steps(sequences), "sequence_id")


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_dissimilar_texts),
    ("secret_scan", mask_credentials),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
