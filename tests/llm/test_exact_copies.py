"""Tests for exact deduplication against reference SQL, and for the Misra-Gries error bound."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, lit

from tests.llm.corpora import DOCUMENT_SCHEMA, documents, make_edge_case_rows, run_sql
from tests.support import create_arrow_table, assert_rows, collect_rows
from tillwatch.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    find_heavy_hitter_groups,
    misra_gries,
)
from tillwatch.llm.queries import EXACT_COPIES_SQL


def make_skewed_rows():
    """Return one hot key (a third of the rows), groups of varying size and near-identical texts."""
    rng = random.Random(3)
    texts = ["hot"] * 400 + [str(int(rng.paretovariate(0.4))) for _ in range(800)]
    texts += [None, "", "", " ", "Hot", "hot ", "é", "e\u0301"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("capacity", [1, None, 5000])
def test_groups_match_reference_sql_for_any_capacity(spark, capacity):
    docs = documents(spark, make_skewed_rows())
    expected = run_sql(
        EXACT_COPIES_SQL,
        documents=create_arrow_table(make_skewed_rows(), DOCUMENT_SCHEMA),
    )
    assert_rows(find_exact_duplicate_groups(docs, capacity), expected)
    deduped_df = drop_exact_duplicates(docs, capacity)
    assert deduped_df.columns == docs.columns
    expected_rows = [
        make_skewed_rows()[doc_id]
        for doc_id in expected["keep_id"].unique().to_pylist()
    ]
    assert_rows(deduped_df.select("doc_id", "text"), expected_rows)


@pytest.mark.parametrize("capacity", [1, 100])
def test_keeps_exactly_one_row_on_ties(spark, capacity):
    rows = (
        make_edge_case_rows()
        + [(5, "hot")] * 9
        + [(None, "hot"), (None, "nameless"), (None, "nameless")]
    )
    docs = documents(spark, rows)
    distinct_texts = {text or "" for _, text in rows}
    groups = find_exact_duplicate_groups(docs, capacity)
    assert groups.count() == len(rows) and groups.where("kept").count() == len(
        distinct_texts
    )
    assert_rows(
        groups.where("kept AND group_size > 1").select(
            "doc_id", "keep_id", "group_size"
        ),
        [(5, 5, 10), (None, None, 2), (901, 901, 3), (908, 908, 2)],
    )
    deduped_df = drop_exact_duplicates(docs, capacity).select("doc_id")
    assert_rows(deduped_df, groups.where("kept").select("doc_id"))


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        find_exact_duplicate_groups(empty_df).count()
        == drop_exact_duplicates(empty_df).count()
        == 0
    )


def test_heavy_hitters_include_all_frequent_digests_within_capacity(spark):
    digest = coalesce("text", lit("")).cast("binary").alias("digest")
    digests = documents(spark, make_skewed_rows(), 7).select(
        "doc_id", digest, lit(0).alias("row_no")
    )
    heavy_hitters = dict(
        collect_rows(
            find_heavy_hitter_groups(digests, 19).select("digest", "group_size")
        )
    )
    sizes = Counter((text or "").encode() for _, text in make_skewed_rows())
    assert len(heavy_hitters) <= 19 and heavy_hitters.items() <= sizes.items()
    assert {
        text for text, size in sizes.items() if size > sizes.total() / 20
    } <= heavy_hitters.keys()


def test_misra_gries_undercount_is_bounded():
    stream = [(text or "").encode() for _, text in make_skewed_rows()]
    batches = (
        pa.array(stream[start : start + 50]) for start in range(0, len(stream), 50)
    )
    counters = dict(collect_rows(misra_gries(batches, 9)))
    assert len(counters) <= 9
    for digest, count in Counter(stream).items():
        assert count - len(stream) / 10 <= counters.get(digest, 0) <= count
