"""Detect and mask credentials, using a random forest to filter out false positives.

High-recall regexes extract candidates, and a forest trained on labelled findings classifies them.
The forest is applied as a SQL expression, so a scan is one pass with no Python and no shuffle.
"""

import re
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.errors import UntrainableError
from tillwatch.llm.corpus import select_texts_with_row_struct
from tillwatch.llm.secret_features import (
    features,
    extract_findings,
    split_at_candidates,
    split_quoted_value,
)
from tillwatch.sources.workspace import materialize

MASK = "[SECRET]"
MAX_FINDINGS = 200_000


@dataclass(frozen=True)
class Forest:
    """A random forest with one SQL expression per tree over features `x`: 1 if secret, else 0."""

    trees: tuple[str, ...]

    def votes(self, features_col: str) -> Column:
        """Return the fraction of trees voting secret for each feature array in `features_col`."""
        return expr(self._votes_sql(features_col))

    def grouped_votes(self, groups_col: str) -> Column:
        """Return the `votes` for each group of feature arrays in `groups_col`."""
        return expr(f"transform({groups_col}, members -> {self._votes_sql('members')})")

    def _votes_sql(self, features_col: str) -> str:
        vote_fraction = f"({' + '.join(self.trees)}) / {len(self.trees)}"
        return f"transform({features_col}, x -> {vote_fraction})"


def train_forest(
    findings: DataFrame,
    num_trees: int = 25,
    max_depth: int = 10,
    seed: int = 0,
    max_findings: int = MAX_FINDINGS,
) -> Forest:
    """Train a forest on findings with columns `path`, `before`, `value`, `after` and `is_secret`.

    At most `max_findings` rows are used, sampled by hash. Rows with a null label are ignored, and
    the rest must include both secrets and false positives.
    """
    input_columns = [col(name) for name in ("path", "before", "value", "after")]
    training_df = (
        findings.where(col("is_secret").isNotNull())
        .orderBy(xxhash64(*input_columns), "is_secret")
        .limit(max_findings)
        .select(
            features(*input_columns).alias("x"),
            col("is_secret").cast("double").alias("label"),
        )
    )
    training_df = materialize(training_df, "findings")
    if training_df.agg(F.max("label") - F.min("label")).first()[0] != 1:
        raise UntrainableError(
            "The findings must include both secrets and false alarms."
        )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    model = classifier.fit(
        training_df.select(array_to_vector("x").alias("features"), "label")
    )
    return Forest(tuple(map(tree_as_sql, model.trees)))


def tree_as_sql(tree: DecisionTreeClassificationModel) -> str:
    """Convert a tree over continuous features to nested SQL `if` calls on the array `x`."""
    node_pattern = r"If \(feature (\d+) <= (\S+)\)|Predict: (\d+)"
    preorder_nodes = iter(re.findall(node_pattern, tree.toDebugString))

    def render_subtree() -> str:
        feature, threshold, prediction = next(preorder_nodes)
        return (
            prediction
            or f"if(x[{feature}] <= {threshold}D, {render_subtree()}, {render_subtree()})"
        )

    return render_subtree()


def scan_documents(
    docs: DataFrame, forest: Forest, path_col: str | None = "source", mask: str = MASK
) -> DataFrame:
    """Return `doc_id`, the masked `text`, `n_secrets` and all `findings` for each input row.

    A finding has the candidate's `start` and `length` in code points of the original text, the
    fraction of `votes`, and `is_secret` if that exceeds 0.5. It never includes the value itself.
    `path_col` optionally names the column holding the document's source path.

    A single-line quoted value is masked entirely if it, or the candidate it starts with, is a
    secret. Otherwise its nested candidates are also reported, each classified separately.

    Texts are scanned in full. Null or empty text is returned unchanged with no findings, and a
    null path is treated as neutral. Rows are processed independently, so null ids and duplicate
    rows need no special handling. Other columns are ignored, and empty input gives empty output.
    """
    findings = coalesce("findings", array())
    secrets = F.filter(findings, lambda finding: finding["is_secret"])
    return _add_scan_results(docs, forest, path_col, mask).select(
        "doc_id",
        coalesce("masked", "row.text").alias("text"),
        size(secrets).cast("long").alias("n_secrets"),
        findings.alias("findings"),
    )


def mask_secrets(
    docs: DataFrame, forest: Forest, path_col: str | None = "source", mask: str = MASK
) -> DataFrame:
    """Mask secrets in `text` as `scan_documents` does, preserving all rows and columns."""
    row = col("row").withField("text", coalesce("masked", "row.text"))
    return (
        _add_scan_results(docs, forest, path_col, mask)
        .select(row.alias("row"))
        .select("row.*")
    )


def _add_scan_results(
    docs: DataFrame, forest: Forest, path_col: str | None, mask: str
) -> DataFrame:
    """Add `findings` and the `masked` text; both are null for a text without candidates."""

    def extract_features(finding: Column) -> Column:
        return features(
            col("path"), finding["before"], finding["value"], finding["after"]
        )

    def classify_finding(finding: Column, votes: Column) -> Column:
        span = [
            finding["start"].alias("start"),
            length(finding["value"]).alias("length"),
        ]
        return struct(*span, votes.alias("votes"), (votes > 0.5).alias("is_secret"))

    def propagate_prefix_votes(group: Column, votes: Column) -> Column:
        prefix_votes = when(get(group, 1)["start"] == group[0]["start"], get(votes, 1))
        return array_prepend(
            F.slice(votes, 2, size(votes)), greatest(votes[0], prefix_votes)
        )

    def classify_group(group: Column, votes: Column) -> Column:
        count = when(votes[0] > 0.5, 1).otherwise(size(group))
        return F.slice(zip_with(group, votes, classify_finding), 1, count)

    def mask_part(part: Column, votes: Column) -> Column:
        return concat_ws(
            "", part["plain"], when(votes > 0.5, mask).otherwise(part["value"])
        )

    def mask_part_or_nested(part: Column, votes: Column) -> Column:
        masked_nested = zip_with(
            split_quoted_value(part), F.slice(votes, 2, size(votes)), mask_part
        )
        is_nested_only = (votes[0] <= 0.5) & (array_max(votes) > 0.5)
        masked_outer = mask_part(part, votes[0])
        return when(
            is_nested_only, concat_ws("", part["plain"], masked_nested)
        ).otherwise(masked_outer)

    source_path = col(path_col) if path_col else lit(None)
    return (
        select_texts_with_row_struct(docs, source_path.cast("string").alias("path"))
        .withColumn("parts", split_at_candidates(col("text")))
        .withColumn("found", extract_findings(col("parts")))
        .withColumn(
            "described",
            transform("found", lambda group: transform(group, extract_features)),
        )
        .withColumn(
            "votes",
            zip_with(
                "found", forest.grouped_votes("described"), propagate_prefix_votes
            ),
        )
        .withColumn("findings", flatten(zip_with("found", "votes", classify_group)))
        .withColumn(
            "masked", array_join(zip_with("parts", "votes", mask_part_or_nested), "")
        )
    )
