"""Groups of near copies, by fast similarity sketching, banding and exact verification.

1. Every text is sketched once, and texts with equal shingle sets are reduced to one.
2. Texts that share a band are candidates. Each is verified against one *anchor*, the best
   connected text in any of its buckets. This settles a group of near copies in linear work.
3. Where a bucket still holds texts that are not known to be connected, those strays are compared
   with the rest of it, block against block. Blocks have a bounded size, each comparison is a
   task's work of its own, and it emits one link per newly connected text, never the pairs.
   A crowded bucket first loses the texts that have too many shingles to themselves to be linked.
4. Connected components join the links.

No bucket is capped, so the groups are those that verifying every candidate pair would give.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.corpus import select_texts, select_texts_with_row_struct
from tillwatch.llm.ragged import Ragged, apply_text_udf
from tillwatch.llm.sketches import (
    SimilarityConfig,
    compute_band_keys,
    label_connected_components,
    compute_intersection_sizes,
    shingle_sets,
)
from tillwatch.operators.components import connected_components
from tillwatch.operators.keyed import join_lookup
from tillwatch.sources.workspace import materialize

BLOCK_SHINGLES = 1 << 20

# A text weighs at least this many shingles, which bounds the texts in a block as well.
_LEAST_LOAD = 1024

_MEMBER = ["doc_id", "group_id", "smallest_set", "shingles"]


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row per input row: `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id that a chain of links reaches, and that document is kept.
    Texts are read whole. A null, empty or blank text has no shingles and no links. A row with a
    null id has no links either, and is kept with a null component. Rows that share an id are one
    document, with the links of all its texts, and share its verdict. Other columns play no part,
    and no rows give no rows. `block_shingles` bounds a task's memory and changes no result.
    """
    texts = select_texts(docs)
    sketched = materialize(_compute_sketches(texts, similarity), "sketches")
    linkable = sketched.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    candidates = materialize(_find_candidates(linkable), "candidates")
    sets = materialize(
        _compute_candidate_shingles(texts, candidates, similarity), "shingle-sets"
    )
    anchored = materialize(_verify_anchors(candidates, sets, similarity), "anchors")
    unsettled = materialize(
        _find_unresolved_members(candidates, anchored, block_shingles), "unsettled"
    )
    unsettled = _prune_unmatchable_texts(
        unsettled, sets, similarity, block_shingles // _LEAST_LOAD
    )
    links = (
        _link_identical_sets(linkable)
        .unionByName(anchored.select("doc_id", "group_id"))
        .unionByName(_stray_links(unsettled, sets, similarity))
    )
    components = connected_components(links, "doc_id", "group_id")
    grouped = sketched.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    component_id = coalesce("component", "doc_id")
    kept = component_id.eqNullSafe(col("doc_id")).alias("kept")
    return grouped.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The rows that `near_copy_groups` keeps, with all their columns unchanged."""
    dropped = (
        find_near_duplicate_groups(docs, similarity)
        .where(~col("kept"))
        .select("doc_id")
    )
    rows = select_texts_with_row_struct(docs).join(
        materialize(dropped, "near-copies"), "doc_id", "left_anti"
    )
    return rows.select("row.*")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch(block: Ragged) -> pa.Array:
        sets = shingle_sets(block, similarity.shingle_words)
        digests = pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets])
        fields = [sets.lengths, digests, compute_band_keys(sets, similarity).to_lists()]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "buckets"])

    shape = "struct<n_shingles: long, digest: binary, buckets: array<long>>"
    sketches = texts.withColumn("sketch", apply_text_udf(col("text"), sketch, shape))
    return sketches.select("doc_id", "sketch.*")


def _link_identical_sets(linkable: DataFrame) -> DataFrame:
    groups = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("group_id"), count("*").alias("copies")
    )
    return join_lookup(linkable, groups.where("copies > 1"), ["digest"]).select(
        "doc_id", "group_id"
    )


def _find_candidates(linkable: DataFrame) -> DataFrame:
    """One document per set that shares `buckets`, with their total size as its `centrality`."""
    entries = (
        linkable.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
        .select("doc_id", explode("buckets").alias("bucket"))
    )
    shared = entries.groupBy("bucket").count().where(col("count") > 1)
    return (
        join_lookup(entries, shared, ["bucket"])
        .groupBy("doc_id")
        .agg(F.sum("count").alias("centrality"), collect_set("bucket").alias("buckets"))
    )


def _compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def shingle(block: Ragged) -> pa.Array:
        sets = shingle_sets(block, similarity.shingle_words)
        return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()

    # Stored alone, the ids are broadcast as long as they are few, and no other text moves.
    ids = materialize(candidates.select("doc_id"), "candidate-ids")
    wanted = texts.join(ids, "doc_id", "left_semi").distinct()
    return wanted.select(
        "doc_id", apply_text_udf(col("text"), shingle, "array<long>").alias("set")
    )


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("bucket", explode("buckets")).drop("buckets")


def _verify_anchors(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Each candidate's `anchor`, sizes and `group_id`: the anchor if linked to it, or itself."""
    members = _explode_buckets(candidates)
    hubs = members.groupBy("bucket").agg(
        F.max(struct("centrality", "doc_id")).alias("hub")
    )
    anchors = (
        join_lookup(members, hubs, ["bucket"])
        .groupBy("doc_id")
        .agg(F.max("hub")["doc_id"].alias("anchor"))
    )
    pairs = join_lookup(
        anchors.join(sets, "doc_id"), sets.toDF("anchor", "anchor_set"), ["anchor"]
    )
    shared, own, anchors_own = (
        size(each).cast("long")
        for each in (array_intersect("set", "anchor_set"), "set", "anchor_set")
    )
    is_linked = bool_or(similarity.holds(shared, own, anchors_own))
    return pairs.groupBy("doc_id", "anchor").agg(
        when(is_linked, col("anchor")).otherwise(col("doc_id")).alias("group_id"),
        F.sum(greatest(own, lit(_LEAST_LOAD))).alias("load"),
        F.min(own).alias("smallest_set"),
        F.sum(own).alias("shingles"),
    )


def _find_unresolved_members(
    candidates: DataFrame, anchored: DataFrame, block_shingles: int
) -> DataFrame:
    """The members of buckets with several groups. Those outside the hub's group are strays.

    A text lies in the same `block` in all its buckets, beside others with its anchor, so that
    two texts are compared once however many bands they share.
    """
    families = anchored.withColumn("is_linked", col("group_id") == col("anchor"))
    family = ["anchor", "is_linked"]
    sizes = families.groupBy(*family).agg(
        ceil(F.sum("load") / block_shingles).alias("blocks")
    )
    block = xxhash64(*family, pmod(xxhash64("doc_id"), col("blocks"))).alias("block")
    placed = join_lookup(families, sizes, family).select(*_MEMBER, block)
    members = _explode_buckets(materialize(candidates.join(placed, "doc_id"), "blocks"))
    mixed = (
        members.groupBy("bucket")
        .agg(
            max_by("group_id", struct("centrality", "doc_id")).alias("main_group"),
            (F.min("group_id") != F.max("group_id")).alias("is_mixed"),
            count("*").alias("bucket_size"),
            F.min("smallest_set").alias("smallest_rival"),
        )
        .where("is_mixed")
    )
    is_stray = (col("group_id") != col("main_group")).alias("is_stray")
    in_mixed = join_lookup(members, mixed, ["bucket"])
    return in_mixed.select(
        "bucket", "bucket_size", "smallest_rival", *_MEMBER, "block", is_stray
    )


def _prune_unmatchable_texts(
    unsettled: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    crowded_above: int,
) -> DataFrame:
    """Drop from crowded buckets the texts that provably have no link there, in linear work.

    A text cannot share the shingles that no other text in a crowded bucket has. For those that
    only have a template in common, or are heavily edited, the rest is not enough.
    """
    is_crowded = col("bucket_size") > crowded_above
    if (crowd := unsettled.where(is_crowded)).isEmpty():
        return unsettled
    private = (
        sets.join(crowd, "doc_id", "left_semi")
        .select("doc_id", explode("set").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    shareable = col("shingles") - coalesce("private", lit(0))
    best_rival = greatest(shareable, "smallest_rival")
    may_link = similarity.holds(shareable, col("smallest_set"), best_rival)
    hopeful = unsettled.join(private, "doc_id", "left").where(~is_crowded | may_link)
    return materialize(hopeful.drop("private"), "unsettled")


def _stray_links(
    unsettled: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Send strays to meet every block of their buckets, and the others those blocks with strays."""
    visitors = when(col("has_strays"), lit([True, False])).otherwise(lit([True]))
    partners = (
        unsettled.groupBy("bucket", col("block").alias("partner"))
        .agg(bool_or("is_stray").alias("has_strays"))
        .select("bucket", "partner", explode(visitors).alias("is_stray"))
    )
    meeting = {"low": F.least("block", "partner"), "high": greatest("block", "partner")}
    seats = (
        join_lookup(unsettled, partners, ["bucket", "is_stray"])
        .withColumns(meeting)
        .select(*meeting, "block", "doc_id", "group_id")
        .distinct()
    )

    def compare(seated: pa.Table) -> pa.Table:
        return _link_blocks(seated, similarity)

    meetings = seats.join(sets, "doc_id").groupBy(*meeting)
    return meetings.applyInArrow(compare, "doc_id long, group_id long")


def _link_blocks(seated: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare two blocks, or one with itself, and link each group to the least that it reaches."""
    groups, group_of = np.unique(seated["group_id"].to_numpy(), return_inverse=True)
    in_low, in_high = (
        pc.equal(seated["block"], seated[end]).to_numpy() for end in ("low", "high")
    )
    sets = seated["set"].combine_chunks()
    first = Ragged.of_lists(sets.filter(in_low))
    second = (
        first
        if np.array_equal(in_low, in_high)
        else Ragged.of_lists(sets.filter(in_high))
    )
    linked = similarity.holds(
        compute_intersection_sizes(first, second),
        first.lengths[:, None],
        second.lengths,
    )
    left, right = np.nonzero(linked)
    least = groups[
        label_connected_components(
            len(groups), group_of[in_low][left], group_of[in_high][right]
        )
    ]
    return pa.table({"doc_id": groups, "group_id": least}).filter(groups != least)
