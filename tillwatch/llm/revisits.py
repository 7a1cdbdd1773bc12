"""Deduplicated WARC archives that store each payload once, and duplicates as revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    substr,
    to_json,
    when,
)

from tillwatch.llm.warc import encode_headers, read_archives, write_archives
from tillwatch.operators.keyed import join_lookup
from tillwatch.sources.workspace import materialize

# Below this size, a revisit's extra headers take more space than the payload it saves.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a WARC record with generated headers for each row of `page_id`, `url` and `html`.

    Among identical payloads of at least `min_revisit_bytes`, the one with the smallest id is
    written as a response and the rest as revisits of it. Only headers are shuffled by digest to
    find duplicates. `captured_at` is the timestamp of all records and defaults to now.

    Payloads are not truncated, and null is treated as empty. A null url becomes `about:blank`.
    Null ids sort last and are omitted from the headers. Ties on id are broken by url, and fully
    duplicate rows produce identical records. Other columns are ignored, and empty input writes
    no records.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    ).withColumn("record_id", _record_id())
    eligible = captures.where(length("payload") >= min_revisit_bytes)
    revisits = _find_revisits(materialize(eligible.drop("payload"), "headers"))
    records = captures.join(materialize(revisits, "revisits"), "record_id", "left")

    warc_date = lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    is_revisit = col("original").isNotNull()
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE_URI),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_headers = encode_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    block = when(is_revisit, http_headers).otherwise(concat(http_headers, "payload"))
    write_archives(records, path, headers, block)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from WARC archives, with their main headers as columns.

    A response's `payload` is its HTTP body, and `payload_digest` and `payload_bytes` are
    computed from it. All three are null for a revisit until `resolve_revisits` populates them.
    `stated_digest` comes from the record's header, in whichever algorithm its writer used.
    """
    headers = col("headers")
    http_headers_end = expr(r"instr(decode(block, 'ISO-8859-1'), '\r\n\r\n')")
    payload_start = when(http_headers_end > 0, http_headers_end + 4).otherwise(1)
    payload = when(
        headers["warc-type"] == "response", substr(col("block"), payload_start)
    )
    return (
        read_archives(spark, path)
        .where(headers["warc-type"].isin("response", "revisit"))
        .select(
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-type"].alias("record_type"),
            headers["warc-record-id"].alias("record_id"),
            headers["warc-refers-to"].alias("original_id"),
            headers["warc-payload-digest"].alias("stated_digest"),
            payload.alias("payload"),
        )
        .withColumn("payload_bytes", length("payload").cast("long"))
        .withColumn("payload_digest", sha2("payload", 256))
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join each revisit to its original response, adding that record's `page_id` as `refers_to`.

    Many crawlers omit the original's record id. Such revisits are matched on `stated_digest`
    instead. If several responses match, the one with the smallest id is used, with nulls last.

    A revisit also inherits the response's payload columns, or nulls if that record is missing.
    Drop `payload` first unless it is needed, so that only headers are materialized and shuffled.
    """
    captures = materialize(captures, "captures")
    payload_cols = [name for name in captures.columns if name.startswith("payload")]
    responses = captures.where(col("record_type") == "response")
    revisits = captures.where(col("record_type") == "revisit").drop(*payload_cols)
    revisits = revisits.withColumn("sought", coalesce("original_id", "stated_digest"))
    join_key = explode(array_compact(array("record_id", "stated_digest")))
    referenced_keys = revisits.select("sought").distinct()
    original = struct(col("page_id").alias("refers_to"), *payload_cols)
    originals = (
        join_lookup(
            responses.withColumn("sought", join_key),
            referenced_keys,
            ["sought"],
            "left_semi",
        )
        .groupBy("sought")
        .agg(min_by(original, _ranking_key()).alias("original"))
        .select("sought", "original.*")
    )
    resolved = join_lookup(revisits, originals, ["sought"], "left").drop("sought")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that references stay valid across task retries."""
    name_hash = sha2(to_json(struct("page_id", "url", "digest")), 256)
    uuid_pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _ranking_key() -> Column:
    return struct(col("page_id").isNull(), "page_id", "url", "record_id")


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return each duplicate's `record_id` and its `original`, the first capture of its digest."""
    originals = (
        headers.groupBy("digest")
        .agg(F.min(_ranking_key()).alias("original"), count("*").alias("captures"))
        .where(col("captures") > 1)
    )
    is_duplicate = col("record_id") != col("original.record_id")
    duplicates = join_lookup(headers, originals, ["digest"]).where(is_duplicate)
    return duplicates.select("record_id", "original").distinct()
