"""Default business settings shared by the batch and streaming jobs."""

from datetime import timedelta

# Window duration of the feature store, which is the grain that models are trained on.
FEATURE_WINDOW = timedelta(minutes=5)

# Window duration for real-time scoring.
SCORING_WINDOW = timedelta(seconds=30)

# Watermark delay: a window closes once the maximum event time is this far past its end.
ALLOWED_LATENESS = timedelta(minutes=10)

# Without an analyst review, a window is labelled as fraud if its spend exceeds this amount.
SPEND_THRESHOLD = 10_000.0

# Cost per alert (investigation plus customer friction), in the same currency as the payments.
ALERT_COST = 500.0

# Default topics, used when a broker location does not specify one.
PAYMENT_TOPIC = "transaction_events"
PREDICTION_TOPIC = "fraud_predictions"
ALERT_TOPIC = "fraud_alert_changes"
