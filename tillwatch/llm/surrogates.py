"""Pseudonymise personal data with surrogates that are consistent and unique across the corpus."""

import itertools
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_first,
    col,
    collect_list,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from tillwatch.llm.corpus import select_texts
from tillwatch.llm.entities import find_mentions
from tillwatch.llm.lookalikes import (
    build_given_name_mapping,
    generate_surrogate,
    match_mention_format,
)
from tillwatch.llm.names import GIVEN_NAMES
from tillwatch.operators.keyed import join_lookup
from tillwatch.sources.workspace import materialize

_ENTITY_KEY = ["kind", "value"]
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
_MENTIONS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS | {"value": pa.string()}))
_REWRITE_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "entities": pa.list_(pa.struct(_SPAN_FIELDS))}
)


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    given_names: Mapping[tuple, Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Return `doc_id`, the rewritten `text`, `n_entities` and their new spans for each input row.

    Replaces e-mail and IP addresses; phone, card, bank account and social security numbers;
    and names that follow a title or start with one of `given_names`, which is keyed by script
    and gender. A surrogate preserves its entity's format, script and gender, and has valid check
    digits. Entities map one-to-one to surrogates across all documents and spellings. Except for
    given names, no surrogate collides with a real entity in the corpus. Keep `key` secret:
    anyone who has it can test guesses of the original values.

    Unlisted names are detected as runs of two or more capitalised words, which also matches some
    places and headings. Their words are treated as surnames, so only suffixes preserve gender.

    Texts are scanned in full; null is treated as empty and invalid bytes as U+FFFD. Null ids and
    duplicate rows get no special handling. Other columns are ignored, and empty input gives
    empty output.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    name_mapping = build_given_name_mapping(key, given_names)

    @arrow_udf("array<struct<start: int, end: int, kind: string, value: string>>")
    def detect_mentions(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_mentions(text.as_py(), name_mapping) for text in texts],
            _MENTIONS_TYPE,
        )

    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    scanned_docs = texts.withColumn(
        "mentions", detect_mentions.asNondeterministic()("text")
    )
    numbered_docs = scanned_docs.withColumn("row_no", monotonically_increasing_id())
    docs_with_mentions = materialize(
        numbered_docs.where(size("mentions") > 0), "mentions"
    )
    mentions = docs_with_mentions.select("row_no", inline("mentions"))
    surrogates = assign_surrogates(
        mentions.select(*_ENTITY_KEY).distinct(), key, name_mapping
    )
    edits = (
        join_lookup(mentions, surrogates, _ENTITY_KEY)
        .groupBy("row_no")
        .agg(collect_list(struct("start", "end", "kind", "surrogate")).alias("edits"))
    )
    schema = "struct<text: string, entities: array<struct<start: int, end: int, kind: string>>>"
    rewrite_udf = arrow_udf(_apply_edits, schema).asNondeterministic()
    rewritten_docs = docs_with_mentions.join(edits, "row_no").withColumn(
        "new", rewrite_udf("text", "edits")
    )
    # Most documents have no mentions. Rescanning them is cheaper than storing or shuffling them.
    unchanged_docs = scanned_docs.where(size("mentions") == 0).select(
        "doc_id", "text", array()
    )
    result = rewritten_docs.select("doc_id", "new.*").union(unchanged_docs)
    n_entities = size("entities").cast("long").alias("n_entities")
    return result.select("doc_id", "text", n_entities, "entities")


def assign_surrogates(
    entities: DataFrame, key: bytes, name_mapping: Mapping[str, str]
) -> DataFrame:
    """Add a `surrogate` to each distinct `kind` and `value`.

    Each entity gets a candidate derived from `key`. If the candidate collides with a real value,
    an already assigned surrogate, or the candidate of a value that sorts earlier, the entity is
    retried with a new candidate.
    """

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        surrogates = [
            (
                name_mapping[value]
                if kind == "given_name"
                else generate_surrogate(key, kind, value, attempt)
            )
            for kind, value, attempt in rows
        ]
        return pa.array(surrogates, pa.string())

    pending = materialize(entities, "entities")
    # Given names are permuted among themselves, so their surrogates are necessarily real names.
    real_entities = pending.where(col("kind") != "given_name")
    reserved = real_entities.select("kind", col("value").alias("surrogate"))
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        asc_nulls_first("value")
    )
    for attempt in itertools.count():
        candidates = pending.withColumn(
            "surrogate", generate_candidates(*_ENTITY_KEY, lit(attempt))
        )
        ranked = (
            candidates.unionByName(reserved.drop("value"), allowMissingColumns=True)
            .withColumn("won", row_number().over(collision_window) == 1)
            .where(col("value").isNotNull())
        )
        ranked = materialize(ranked, "claims")
        reserved = reserved.unionByName(
            ranked.where("won").drop("won"), allowMissingColumns=True
        )
        pending = ranked.where(~col("won")).select(*_ENTITY_KEY)
        if pending.isEmpty():
            return reserved.where(col("value").isNotNull()).select(
                *_ENTITY_KEY, "surrogate"
            )


def _apply_edits(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
    rows = []
    for text, edits in zip(texts.to_pylist(), edit_lists.to_pylist()):
        parts, spans, cursor, shift = [], [], 0, 0
        for start, end, kind, surrogate in sorted(
            tuple(edit.values()) for edit in edits
        ):
            replacement = match_mention_format(text[start:end], kind, surrogate)
            parts += [text[cursor:start], replacement]
            spans.append((start + shift, start + shift + len(replacement), kind))
            cursor = end
            shift = shift + len(replacement) - (end - start)
        rows.append(("".join([*parts, text[cursor:]]), spans))
    return pa.array(rows, _REWRITE_RESULT_TYPE)
