"""End-to-end tests for the predefined corpus queries and the pipeline."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_rows, prose, run_sql
from tests.support import add_parquet_file, assert_rows, collect_rows
from tillwatch import schemas
from tillwatch.llm import queries
from tillwatch.llm.corpus import load
from tillwatch.sources.dataset import get_table_path
from tillwatch.sources.workspace import materialize

LABEL_SCHEMA = schemas.schema(doc_id=schemas.LONG, quality=schemas.INT)


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL, "documents"),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL, "pages"),
    ],
    ids=["exact_copies", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_data, query, statement, table):
    expected = run_sql(statement, **{table: get_table_path(sample_data, table)})
    actual = query(spark, sample_data)
    assert actual.columns == expected.column_names
    assert_rows(actual, expected)


def test_packed_piece_checksums_match_token_ids(spark, sample_data, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary(queries.BYTE_VOCABULARY))
    texts = collect_rows(load(spark, sample_data, "documents").select("doc_id", "text"))
    ids_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, sample_data).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )


def test_pipeline_filters_deduplicates_and_masks_before_packing(
    spark, tmp_path, vocabulary
):
    high_quality = {doc_id: prose(doc_id, 200) for doc_id in range(200)}
    # The low-quality texts and the secret token are synthetic test data.
    low_quality = {
        doc_id: prose(doc_id).replace(" ", "$$$ ") for doc_id in range(200, 260)
    }
    secret_template = f'{high_quality[0]} token = "{{}}"'
    injected = {
        0: secret_template.format(hashlib.sha1().hexdigest()),
        300: high_quality[1],
        301: high_quality[2] + " more",
    }
    docs = documents(spark, (high_quality | low_quality | injected).items())
    docs.write.parquet(get_table_path(tmp_path, "documents"))
    add_parquet_file(
        get_table_path(tmp_path, "labels"),
        [(i, int(i < 200)) for i in range(0, 260, 2)],
        LABEL_SCHEMA,
    )

    ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(vocabulary(queries.BYTE_VOCABULARY))
    expected = (
        {300: high_quality.pop(1)}
        | high_quality
        | {0: secret_template.format("[SECRET]")}
    )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == expected


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_stages_handle_edge_cases_and_preserve_schema(
    spark, tmp_path, vocabulary, rows
):
    add_parquet_file(get_table_path(tmp_path, "labels"), [(None, None)], LABEL_SCHEMA)
    docs = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    results = {
        name: materialize(stage(spark, docs, str(tmp_path)), name)
        for name, stage in corpus_pipeline.STAGES
    }
    assert results.pop("packing").where("start = 0").count() == len(rows)
    assert all(result.dtypes == docs.dtypes for result in results.values())
    assert {name: result.count() for name, result in results.items()} == {
        "quality": sum(bool(text and text.strip()) for _, text in rows),
        "exact_dedup": len({text or "" for _, text in rows}),
        "near_dedup": len(rows),
        "secret_scan": len(rows),
    }
    assert results["secret_scan"].where("NOT n_chars <=> length(text)").isEmpty()
