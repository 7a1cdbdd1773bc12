"""Tests for importance resampling: held-out accuracy, sampling distribution and top-k selection."""

import random

import numpy as np
import pytest

from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_rows, create_df, collect_rows
from tillwatch import schemas
from tillwatch.llm.importance import find_kth_largest, importance_resample

LABEL_SCHEMA = schemas.schema(doc_id=schemas.LONG, quality=schemas.INT)


def make_low_quality_text(seed):
    """Return text corrupted with all caps, symbol noise or repeated words."""
    words = prose(seed).split()
    variants = (
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(sorted(words[:4] * 20)),
    )
    return variants[seed // 5 % 3]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (doc_id, prose(doc_id) if doc_id % 5 else make_low_quality_text(doc_id))
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)]
    return documents(spark, rows), create_df(spark, labels, LABEL_SCHEMA)


def test_filters_held_out_documents_by_quality(corpus):
    docs, labels = corpus
    selection = importance_resample(docs, labels)
    decisions = selection.verdicts().toPandas()
    held_out = decisions[decisions.doc_id >= 300]
    assert (held_out.kept == (held_out.doc_id % 5 > 0)).mean() >= 0.99
    selected_df = selection.keep(docs)
    assert selected_df.columns == docs.columns
    assert_rows(selected_df.select("doc_id"), zip(decisions.doc_id[decisions.kept]))


def test_long_texts_in_rarely_labelled_language_outrank_low_quality_texts(
    spark, corpus
):
    docs, labels = corpus
    foreign_rows = [(i, prose(i, 1500).replace("the", "el")) for i in range(1000, 1012)]
    labels = labels.union(create_df(spark, [(1000, 1), (1001, 1)], LABEL_SCHEMA))
    decisions = importance_resample(
        docs.union(documents(spark, foreign_rows)), labels
    ).verdicts()
    assert decisions.where("doc_id >= 1000 AND kept").count() == len(foreign_rows)


def test_selects_top_k_by_gumbel_perturbed_weight(corpus):
    decisions = importance_resample(*corpus, size=123, seed=5).verdicts().toPandas()
    assert set(decisions.doc_id[decisions.kept]) == set(
        decisions.nlargest(123, "sampling_key").doc_id
    )
    uniform = np.sort(np.exp(-np.exp(decisions.log_weight - decisions.sampling_key)))
    assert np.abs(uniform - np.linspace(0, 1, len(uniform))).max() < 0.07


@pytest.mark.parametrize(
    "labels", [[], [(None, 0), (903, None), (905, 1), (905, 1), (1, 0)]]
)
def test_keeps_all_non_blank_texts_without_negative_examples(spark, labels):
    docs = documents(spark, make_edge_case_rows())
    selection = importance_resample(docs, create_df(spark, labels, LABEL_SCHEMA))
    has_words = [bool(text and text.strip()) for _, text in make_edge_case_rows()]
    expected = [
        (row[0], is_kept, is_kept)
        for row, is_kept in zip(make_edge_case_rows(), has_words)
    ]
    decisions = selection.verdicts().selectExpr(
        "doc_id", "kept", "log_weight IS NOT NULL"
    )
    assert_rows(decisions, expected)
    assert selection.keep(docs).count() == sum(has_words)


def test_keeps_rows_tied_at_cutoff(spark):
    selection = importance_resample(
        documents(spark, [(1, "same")] * 3), create_df(spark, [], LABEL_SCHEMA), size=1
    )
    assert collect_rows(selection.verdicts().select("kept")) == [(True,)] * 3


def test_empty_input_returns_no_rows(spark, corpus):
    empty_df = documents(spark, [])
    selection = importance_resample(empty_df, corpus[1])
    assert selection.verdicts().count() == selection.keep(empty_df).count() == 0


def test_kth_largest_is_exact_with_ties_and_extreme_values(spark):
    rng = random.Random(1)
    values = [rng.randrange(-(2**bits), 2**bits) for bits in range(64)] + [7] * 20
    values += [-(2**63), 2**63 - 1]
    df = create_df(spark, zip([*values, None]), schemas.schema(value=schemas.LONG))
    descending = sorted(values, reverse=True)
    for k in (1, 17, descending.index(7) + 20):
        assert find_kth_largest(df, "value", k) == descending[k - 1]
    assert (find_kth_largest(df, "value", 0), find_kth_largest(df, "value", 999)) == (
        None,
        -(2**63),
    )
