"""Column expressions for fraud labelling, feature validation and model scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, log1p, when

from tillwatch.defaults import SPEND_THRESHOLD
from tillwatch.functions.amounts import is_finite


def spend_label(total_spend: Column, threshold: float = SPEND_THRESHOLD) -> Column:
    """Return 1 if the spend is strictly above the threshold or NaN, else 0. Null maps to 0."""
    return coalesce(total_spend > threshold, lit(False)).cast("int")


def has_usable_features() -> Column:
    """Return true if total spend and average amount are finite, as training and scoring require."""
    return is_finite(col("total_spend")) & is_finite(col("avg_amount"))


def is_flagged() -> Column:
    """Return true for rows that the model predicted to be fraud."""
    return col("prediction") == 1.0


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Return the label's negative log-likelihood. Numerically stable for extreme log-odds."""
    negative_margin = when(label == 1, -log_odds).otherwise(log_odds)
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
