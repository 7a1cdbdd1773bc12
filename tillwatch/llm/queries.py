"""Predefined queries over a corpus dataset, each a function taking `(spark, data_dir)`.

Queries that can be expressed in SQL are followed by a constant with the DuckDB equivalent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillwatch.llm.corpus import load, tokenizer_file
from tillwatch.llm.exact_copies import find_exact_duplicate_groups
from tillwatch.llm.importance import importance_resample
from tillwatch.llm.merge_dropout import encode_documents
from tillwatch.llm.near_copies import find_near_duplicate_groups
from tillwatch.llm.packing import balance_steps, pack_documents, explode_pieces
from tillwatch.llm.repeated_chunks import remove_repeated_passages
from tillwatch.llm.revisits import archive_pages, read_captures, resolve_revisits
from tillwatch.llm.secret_scan import scan_documents, train_forest
from tillwatch.llm.sketches import SimilarityConfig
from tillwatch.llm.starter_findings import generate_synthetic_findings
from tillwatch.llm.surrogates import replace_personal_data
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.workspace import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1

# This key is public and only suitable for previews. Use a secret key for text you will release.
PREVIEW_KEY = b"preview"


def quality_selection(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return each document's importance weight and whether quality resampling selects it."""
    return importance_resample(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    ).verdicts()


def exact_copies(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    return find_exact_duplicate_groups(load(spark, data_dir, "documents"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def dropout_encodings(
    spark: SparkSession, data_dir: Dataset, seed: int = 0
) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE dropout, and verify the round trip."""
    docs = load(spark, data_dir, "documents")
    return encode_documents(docs, tokenizer_file(PIECE_VOCABULARY), seed=seed)


def near_copies(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of 3-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, percent=85)
    return find_near_duplicate_groups(load(spark, data_dir, "documents"), similarity)


def repeated_passages(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Remove passages that already appeared in the same document or an earlier one."""
    return remove_repeated_passages(load(spark, data_dir, "documents"))


def personal_data_surrogates(
    spark: SparkSession, data_dir: Dataset, key: bytes = PREVIEW_KEY
) -> DataFrame:
    """Replace the personal data (PII) in each document with surrogate values."""
    return replace_personal_data(load(spark, data_dir, "documents"), key)


def secret_findings(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return each document with credentials masked, and the model's prediction per candidate."""
    return scan_documents(
        load(spark, data_dir, "documents"),
        train_forest(generate_synthetic_findings(spark)),
    )


def packed_pieces(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the packed sequence, offset and training step of each document piece."""
    docs = load(spark, data_dir, "documents")
    sequences = pack_documents(
        docs, tokenizer_file(BYTE_VOCABULARY), END_OF_DOCUMENT_ID
    )
    pieces = explode_pieces(sequences).withColumn("ids_crc32", crc32("ids")).drop("ids")
    document_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    pieces_with_steps = pieces.join(balance_steps(sequences), "sequence_id")
    return pieces_with_steps.select(
        *document_cols, "sequence_id", "offset", "tier", "step_id"
    )


def archived_pages(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Write pages to deduplicated WARC archives, read them back and return their metadata."""
    archive_path = new_scratch_path(spark, "archives")
    archive_pages(load(spark, data_dir, "pages"), archive_path)
    captures = resolve_revisits(read_captures(spark, archive_path).drop("payload"))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM ranked
"""
