"""Training and evaluation examples, labelled by the spend rule or by analyst reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, struct, when

from tillwatch.defaults import FEATURE_WINDOW, SCORING_WINDOW, SPEND_THRESHOLD
from tillwatch.functions.fraud import has_usable_features, spend_label
from tillwatch.functions.times import window_start
from tillwatch.operators.feature_store import COMPLETENESS_ORDER
from tillwatch.operators.features import window_features
from tillwatch.operators.keyed import get_max_row_per_key, filter_by_keys
from tillwatch.schemas import FEATURES, WINDOW_KEY

EXAMPLE_COLUMNS = (*WINDOW_KEY, *FEATURES, "label", "review_id")


def label_by_spend(
    features: DataFrame, threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Add `label`: 1 if the window's spend is above the threshold, else 0."""
    return features.withColumn("label", spend_label(col("total_spend"), threshold))


def build_training_set(
    store: DataFrame, threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Return every stored window with its spend label and `features` array (null if unusable)."""
    feature_array = array(*(col(name).cast("double") for name in FEATURES))
    features = when(has_usable_features(), feature_array).alias("features")
    return label_by_spend(store, threshold).select(*WINDOW_KEY, "label", features)


def label_scoring_windows(
    payments: DataFrame, threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Return scoring windows, each with the spend label of its enclosing training window."""
    training_window = Window.partitionBy(
        "user_id", window_start(col("window_start"), FEATURE_WINDOW)
    )
    label = spend_label(F.sum("total_spend").over(training_window), threshold).alias(
        "label"
    )
    return window_features(payments, SCORING_WINDOW).select(
        *WINDOW_KEY, *FEATURES, label
    )


def get_usable_windows(store: DataFrame) -> DataFrame:
    """Return the most complete row with usable features for each non-null user and window."""
    return get_max_row_per_key(
        _filter_usable_rows(store), WINDOW_KEY, COMPLETENESS_ORDER
    )


def get_final_reviews(store: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each window's latest labelled review and its most complete usable features.

    The features are null if the store has no usable row. `reviews` counts the window's labelled
    reviews. Other windows are filtered out first, then both tables are reduced in one aggregation.
    """
    labelled_reviews = reviews.where(col("label").isin(0, 1)).select(
        *WINDOW_KEY, struct("reviewed_at", "review_id", "label").alias("verdict")
    )
    reviewed_rows = filter_by_keys(
        _filter_usable_rows(store), labelled_reviews, WINDOW_KEY
    )
    stored_features = reviewed_rows.select(
        *WINDOW_KEY, struct(*COMPLETENESS_ORDER).alias("stored")
    )
    return (
        stored_features.unionByName(labelled_reviews, allowMissingColumns=True)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max("stored").alias("stored"),
            F.max("verdict").alias("verdict"),
            count("verdict").alias("reviews"),
        )
        .where(col("reviews") > 0)
        .select(*WINDOW_KEY, "verdict.*", "reviews", "stored.*")
    )


def filter_matched_examples(final_reviews: DataFrame) -> DataFrame:
    """Return the rows from `get_final_reviews` that matched a stored window."""
    return final_reviews.where(col("total_spend").isNotNull()).select(*EXAMPLE_COLUMNS)


def reviewed_windows(store: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one example per usable window labelled by analysts, using its final review's label."""
    return filter_matched_examples(get_final_reviews(store, reviews))


def _filter_usable_rows(store: DataFrame) -> DataFrame:
    return store.where(col("user_id").isNotNull() & has_usable_features())
