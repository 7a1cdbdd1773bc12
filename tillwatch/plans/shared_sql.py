"""DuckDB SQL fragments shared across queries. All of them assume the UTC time zone."""

# Numeric string formats, matched after trimming and lowercasing.
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?"
INFINITY_PATTERN = r"[+-]?inf(inity)?"
HEX_FLOAT_PATTERN = r"([+-]?)0x([0-9a-f]*)\.?([0-9a-f]*)p([+-]?\d+)[df]?"

HAS_USABLE_FEATURES = "coalesce(isfinite(total_spend) AND isfinite(avg_amount), false)"
HAS_VALID_AMOUNT = "coalesce(isfinite(amount) AND amount > 0, false)"
SPEND_AGGREGATES = "sum(amount) AS total_spend, count(*) AS transaction_count, avg(amount) AS avg_amount"
FEATURES = "total_spend, transaction_count, avg_amount"
PAYMENT_FIELDS = "event_id, user_id, amount, device, location, event_time"

LOG_ODDS = """(intercept + total_spend * w_total_spend + transaction_count * w_transaction_count
               + avg_amount * w_avg_amount)"""

COMPLETENESS_ORDER = """transaction_count DESC, total_spend DESC NULLS LAST, avg_amount DESC NULLS LAST,
                   window_end DESC"""

CURRENT_MODEL = "(SELECT * FROM fraud_models ORDER BY model_version DESC LIMIT 1)"

VALID_PAYMENTS = f"""(
    SELECT * FROM transactions WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND {HAS_VALID_AMOUNT})"""

USABLE_WINDOWS = f"""(
    SELECT * FROM feature_store WHERE user_id IS NOT NULL AND {HAS_USABLE_FEATURES}
    QUALIFY row_number() OVER (PARTITION BY window_start, user_id ORDER BY {COMPLETENESS_ORDER}) = 1)"""

EXAMPLES = f"""(
    SELECT window_start, user_id, {FEATURES}, label, review_id
    FROM {USABLE_WINDOWS}
    JOIN (SELECT * FROM window_reviews WHERE label IN (0, 1)
          QUALIFY row_number() OVER (PARTITION BY window_start, user_id
                                     ORDER BY reviewed_at DESC, review_id DESC) = 1)
    USING (window_start, user_id))"""


def normalize_text(text: str) -> str:
    """Build an expression that lowercases a string and trims ASCII whitespace."""
    return f"lower(trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"


def number(text: str, pattern: str) -> str:
    """Build an expression that casts a string to DOUBLE if it matches `pattern`, else null."""
    return f"""CASE WHEN regexp_full_match({normalize_text(text)}, '{pattern}')
                    THEN try_cast({normalize_text(text)} AS DOUBLE) END"""


def parse_wire_time(text: str) -> str:
    """Build an expression that parses a wire-format timestamp, or is null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
                    THEN try_cast({text} AS TIMESTAMP)::TIMESTAMPTZ END"""


def window_start(timestamp: str, seconds: int | str) -> str:
    """Build an expression for the start of the epoch-aligned window containing `timestamp`."""
    return f"time_bucket(to_seconds({seconds}), {timestamp}::TIMESTAMP)::TIMESTAMPTZ"


def with_json(table: str, text: str = "try(decode(value))") -> str:
    """Build a subquery that adds a `body` column: `text` if it is a JSON object, else null."""
    return f"""(SELECT *, CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END AS body
                FROM {table})"""


def json_number(field: str) -> str:
    """Build an expression that extracts a field of `body` if it is a JSON number, else null."""
    return f"""CASE WHEN json_type(body, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN (body ->> '$.{field}')::DOUBLE END"""


def payments(relation: str) -> str:
    """Build a subquery that adds the six typed payment fields parsed from the `body` column."""
    return f"""(
        SELECT *, body ->> '$.event_id' AS event_id, body ->> '$.user_id' AS user_id,
               {json_number("amount")} AS amount, body ->> '$.device' AS device,
               body ->> '$.location' AS location,
               {parse_wire_time("(body ->> '$.event_time')")} AS event_time
        FROM {relation})"""


def windows(relation: str, seconds: int, avg_expr: str = "avg(amount)") -> str:
    """Build a subquery that aggregates features per user and tumbling window."""
    return f"""(
        SELECT window_start, window_start + to_seconds({seconds}) AS window_end, user_id,
               sum(amount) AS total_spend, count(*) AS transaction_count, {avg_expr} AS avg_amount
        FROM (SELECT *, {window_start("event_time", seconds)} AS window_start FROM {relation})
        WHERE event_time IS NOT NULL GROUP BY window_start, user_id)"""


def scoring_windows(relation: str) -> str:
    """Build a subquery that aggregates scoring features per user and 30-second window."""
    return windows(relation, 30, "sum(amount) / count(*)")


def watermark(relation: str) -> str:
    """Build a scalar subquery for the watermark: the maximum event time minus 10 minutes."""
    return f"(SELECT max(event_time) - INTERVAL 10 MINUTE FROM {relation})"


def scored(features: str, model: str = CURRENT_MODEL) -> str:
    """Build a subquery that adds model version, probability and prediction to usable features."""
    return f"""(
        SELECT *, 1 / (1 + exp(-{LOG_ODDS})) AS fraud_probability,
               (fraud_probability > 0.5)::DOUBLE AS prediction
        FROM (SELECT *, unnest(model)
              FROM (SELECT *, (SELECT weights FROM {model} AS weights) AS model FROM {features}))
        WHERE {HAS_USABLE_FEATURES})"""


def cross_join_models(features: str) -> str:
    """Build a cross join of usable features and all saved models, with the log-odds as `z`."""
    return f"""(
        SELECT *, {LOG_ODDS} AS z
        FROM (SELECT *, unnest(models, recursive := true)
              FROM (SELECT *, (SELECT list(weights) FROM fraud_models AS weights) AS models
                    FROM {features}))
        WHERE {HAS_USABLE_FEATURES})"""


TOPIC_PAYMENTS = payments(with_json("transaction_events"))

PREDICTIONS = f"""(
    SELECT msg_offset, received_at, value, body ->> '$.user_id' AS user_id,
           {json_number("total_spend")} AS total_spend,
           ({json_number("transaction_count")})::BIGINT AS transaction_count,
           {json_number("avg_amount")} AS avg_amount, {json_number("prediction")} AS prediction,
           coalesce({json_number("probability[1]")},
                    {json_number("probability.values[1]")}) AS fraud_probability
    FROM {with_json("prediction_events")})"""
