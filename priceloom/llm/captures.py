"""Write web pages as WARC captures, and assemble captures from individual WARC records.

A capture is a response or revisit record plus the request and metadata records linked to it by
`WARC-Concurrent-To`. The records may appear in any order and in different archives.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.llm.warc import warc_record, write_archives
from priceloom.operators.relational import first_per_key
from priceloom.operators.salting import join_lookup
from priceloom.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000

# Profile URI defined by the WARC standard for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_FIELDS = "page_id long, url string"


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a request, a response or revisit, and a metadata record for every row of `pages`.

    The payload is `html` in UTF-8, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest `page_id` (nulls rank lowest) stores the payload and the
    others become revisits. The metadata preserves `page_id` and `url` exactly, including nulls.
    Other columns are ignored. Duplicate rows produce duplicate records with the same ids.
    `path` must not already exist. `captured_at` defaults to the current time.
    """
    payload = F.concat_ws("", "html").cast("binary")
    df = pages.select("page_id", "url", payload.alias("payload"))
    # The second hash guards against crafted SHA-1 collisions.
    content_key = F.struct(
        F.sha1("payload").alias("sha1"), F.xxhash64("payload").alias("check")
    )
    df = df.withColumns({"content": content_key, "page": F.struct("page_id", "url")})

    large = df.filter(F.length("payload") >= min_revisit_bytes)
    counts = large.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("n")
    )
    originals = counts.filter(F.col("n") > 1).drop("n")
    df = join_lookup(df, originals, ["content"], "page_id", "left")

    original_digest = F.when(
        F.col("original") != F.col("page"), _capture_digest("original")
    )
    df = df.withColumns(
        {"capture": _capture_digest("page"), "revisited": original_digest}
    )
    write_archives(
        df.select(_build_capture_records(captured_at or datetime.now(UTC))), path
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit: `capture_id`, `response`, `requests`, `metadata`.

    `records` must have `record_id`, `record_type` and `concurrent_to`. All its columns become
    fields of the nested structs, so first drop or hash any that need not be shuffled.

    Either record may declare a link, and metadata may also be linked through the request. Attached
    records are deduplicated and sorted by id, and those without a capture are dropped. A capture
    with no attachments or a null id gets empty arrays.
    """
    keys = ("record_id", "record_type", "concurrent_to")
    records = materialize(records).select(*keys, F.struct("*").alias("record"))
    responses = records.filter(F.col("record_type").isin("response", "revisit"))
    auxiliary = records.filter(F.col("record_type").isin("request", "metadata"))

    def explode_links(df: DataFrame, src: str, dst: str) -> DataFrame:
        return df.select(
            F.col("record_id").alias(src), F.explode("concurrent_to").alias(dst)
        )

    response_links = explode_links(responses, "capture_id", "record_id")
    requests = explode_links(
        auxiliary.filter("record_type = 'request'"), "record_id", "capture_id"
    )
    direct = response_links.unionByName(requests)
    metadata = explode_links(
        auxiliary.filter("record_type = 'metadata'"), "record_id", "capture_id"
    )
    indirect = metadata.toDF("record_id", "via").join(
        direct.toDF("capture_id", "via"), "via"
    )
    links = (
        direct.unionByName(metadata)
        .unionByName(indirect.drop("via"))
        .dropna()
        .distinct()
    )

    attached = auxiliary.dropDuplicates(["record_id"]).join(links, "record_id")
    attachments = attached.groupBy("capture_id").agg(
        F.collect_list("record").alias("attached")
    )
    captures = responses.select("record_id", "record").toDF("capture_id", "response")
    return captures.join(attachments, "capture_id", "left").select(
        "capture_id",
        "response",
        _records_of_type("request").alias("requests"),
        _records_of_type("metadata").alias("metadata"),
    )


def restore_pages(captures: DataFrame) -> DataFrame:
    """Restore the pages written by `archive_pages`, one row per capture.

    Returns `page_id`, `url`, `record_type`, `payload` and `refers_to`. For a revisit, the last two
    are the payload and `page_id` of the referenced response, or null if that response is missing.
    """
    page = F.from_json(F.get("metadata", 0)["payload"].cast("string"), _PAGE_FIELDS)
    response_cols = ("response.record_type", "response.refers_to", "response.payload")
    pages = materialize(
        captures.select("capture_id", page.alias("page"), *response_cols)
    )

    referenced_ids = (
        pages.select(F.col("refers_to").alias("capture_id")).dropna().distinct()
    )
    originals = pages.join(referenced_ids, "capture_id", "left_semi")
    originals = originals.select("capture_id", "page.page_id", "payload")
    originals = originals.toDF("refers_to", "original_id", "original_payload")
    originals = first_per_key(originals, ["refers_to"], ["original_id"])

    is_revisit = F.col("record_type") == "revisit"
    revisits = join_lookup(
        pages.filter(is_revisit), originals, ["refers_to"], "capture_id", "left"
    )
    restored = revisits.select(
        "page.*", "record_type", "original_payload", "original_id"
    ).union(
        pages.filter(~is_revisit).select(
            "page.*", "record_type", "payload", F.lit(None)
        )
    )
    return restored.toDF("page_id", "url", "record_type", "payload", "refers_to")


def _records_of_type(record_type: str) -> Column:
    attached = F.coalesce("attached", F.array())
    matching = F.filter(attached, lambda record: record["record_type"] == record_type)
    return F.array_sort(
        matching, lambda a, b: F.when(a["record_id"] < b["record_id"], -1).otherwise(1)
    )


def _build_capture_records(captured_at: datetime) -> Column:
    """Build the response (or revisit), request and metadata records for a page."""
    # Header values cannot contain line breaks, and URIs cannot contain spaces or control characters.
    uri = F.coalesce(
        F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.lit("about:blank")
    )
    is_revisit = F.col("revisited").isNotNull()
    response_id = _record_id("capture", 0)

    def build_record(
        record_type: Column, index: int, fields: dict, block: Column
    ) -> Column:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id("capture", index),
            "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": uri,
        }
        return warc_record(common_fields | fields, block.cast("binary"))

    resp_fields = {
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "content.sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("revisited", 0),
        "Content-Type": F.lit("application/http;msgtype=response"),
    }
    req_fields = {
        "WARC-Concurrent-To": response_id,
        "Content-Type": F.lit("application/http;msgtype=request"),
    }
    metadata_fields = {
        "WARC-Concurrent-To": response_id,
        "Content-Type": F.lit("application/json"),
    }

    prefix = F.lit(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    headers = F.concat(
        prefix, F.length("payload").cast("string"), F.lit("\r\n\r\n")
    ).cast("binary")
    response = F.when(is_revisit, headers).otherwise(F.concat(headers, "payload"))
    request = F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.0\r\n\r\n"))
    return F.array(
        build_record(
            F.when(is_revisit, "revisit").otherwise("response"),
            0,
            resp_fields,
            response,
        ),
        build_record(F.lit("request"), 1, req_fields, request),
        build_record(F.lit("metadata"), 2, metadata_fields, F.to_json("page")),
    )


def _capture_digest(page_col: str) -> Column:
    """Compute the digest for record ids. It must be deterministic across task retries."""
    return F.sha2(F.concat(F.to_json(page_col), "content.sha1"), 256)


def _record_id(digest_col: str, index: int) -> Column:
    """Build a version 8 (custom) UUID whose last digit is the record's index in its capture."""
    layout = (
        ("<urn:uuid:", 1, 8),
        ("-", 9, 4),
        ("-8", 13, 3),
        ("-8", 16, 3),
        ("-", 19, 11),
    )
    parts = (
        F.concat(F.lit(prefix), F.substring(digest_col, pos, n))
        for prefix, pos, n in layout
    )
    return F.concat(*parts, F.lit(f"{index}>"))
