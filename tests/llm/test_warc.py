"""Tests for WARC format compliance, read/write round trips and capture assembly."""

import gzip
import re
import zlib
from random import Random

from pyspark.sql import functions as F

from priceloom.llm.captures import archive_pages, assemble_captures, restore_pages
from priceloom.llm.warc import read_records, warc_record, write_archives
from tests.builders import collect_sorted_rows, create_df_from_tuples
from tests.faults import fail_first_task_attempt
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

PAGES = "page_id long, url string, html string"


def record(record_type, record_id, *concurrent_ids, block=b"", length=None):
    """Build a synthetic WARC record that mimics a third-party crawler's output."""
    headers = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\t<{record_id}>",
        "X-Note: one\r\n two",
    ]
    headers += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    headers.append(f"Content-Length: {len(block) if length is None else length}")
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def read_warc_rows(spark, path):
    pages_df = restore_pages(assemble_captures(read_records(spark, str(path))))
    return collect_sorted_rows(
        pages_df.withColumn("payload", F.col("payload").cast("string"))
    )


def test_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path, no_broadcasts
):
    large_html, small_html = "é" * 500, "a" * 999
    nested_record = record("response", "inner", block=b"x").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        nested_record,
        "\r\n\r\n\r\n",
        "ends\r",
        small_html,
        small_html,
        "big " * 5_000_000,
    ]
    response_rows = [
        (100 + n, f"http://example.com/{n}", text) for n, text in enumerate(texts)
    ]
    response_rows += [
        (None, None, "no id"),
        (50, "a b\r\nWARC-Type: x", "twice"),
        (9, "last", large_html),
    ]
    response_rows += [(50, "a b\r\nWARC-Type: x", "twice")]
    revisit_rows = [(n, f"copy {n}", large_html) for n in (None, 1, 2, 2, 8)]
    pages_df = with_conflicting_columns(
        create_df_from_tuples(spark, PAGES, response_rows + revisit_rows)
    )
    archive_pages(pages_df, str(tmp_path / "out"))

    expected = [
        (n, url, "response", html or "", None) for n, url, html in response_rows
    ]
    expected += [(n, url, "revisit", large_html, 9) for n, url, _ in revisit_rows]
    assert sorted(read_warc_rows(spark, tmp_path / "out"), key=repr) == sorted(
        expected, key=repr
    )


def test_writes_one_gzip_member_per_record_and_discards_failed_task_output(
    spark, tmp_path
):
    pages_df = create_df_from_tuples(
        spark, PAGES, [(n, "http://example.com/", "p" * 1000) for n in range(20)]
    )
    archive_pages(fail_first_task_attempt(pages_df), str(tmp_path / "out"))

    members = []
    for path in (tmp_path / "out").glob("*.warc.gz"):
        data = path.read_bytes()
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(data))
            assert decompressor.eof
            data = decompressor.unused_data
    assert (
        len({re.search(rb"WARC-Record-ID: (\S+)", member)[1] for member in members})
        == 60
    )
    assert len(members) == 60 and sum(b"p" * 1000 in member for member in members) == 1
    for member in members:
        header, _, body = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and b"\r\nWARC-Date: 20" in header
        assert (
            body[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )


def test_binary_payloads_round_trip_and_archives_roll_over_by_size(spark, tmp_path):
    blocks = [Random(n).randbytes(600_000) for n in range(6)]
    blocks_df = create_df_from_tuples(
        spark, "block binary", [(block,) for block in blocks]
    ).coalesce(1)
    records_df = blocks_df.select(
        F.array(warc_record({"WARC-Type": F.lit("resource")}, blocks_df.block))
    )
    write_archives(records_df, str(tmp_path / "out"), megabytes=1)
    assert len(list((tmp_path / "out").glob("*.warc.gz"))) == 3
    actual = read_records(spark, str(tmp_path / "out")).collect()
    assert sorted(row.payload for row in actual) == sorted(blocks)


def test_groups_concurrent_records_in_either_direction_across_archives(spark, tmp_path):
    first_archive = [
        record("warcinfo", "info"),
        record("response", "a", "ask-a"),
        record("response", "c"),
    ]
    first_archive += [
        record("metadata", "note-b2", "ask-b"),
        record("request", "ask-a"),
    ]
    second_archive = [
        record("request", "ask-b", "b"),
        record("revisit", "b", "ask-b", "gone"),
    ]
    second_archive += [record("metadata", "note-b1", "b")] * 2 + [
        record("metadata", "note-a", "ask-a")
    ]
    second_archive += [record("request", "orphan", "gone")]
    (tmp_path / "first.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_archive)))

    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    record_columns = (
        "response.record_type",
        "requests.record_id",
        "metadata.record_id",
    )
    assert collect_sorted_rows(captures_df, "capture_id", *record_columns) == [
        ("<a>", "response", ["<ask-a>"], ["<note-a>"]),
        ("<b>", "revisit", ["<ask-b>"], ["<note-b1>", "<note-b2>"]),
        ("<c>", "response", [], []),
    ]
    assert captures_df.first().response.other_fields == {"x-note": "one two"}


def test_reader_flags_corrupt_records_and_continues(spark, tmp_path):
    # The Content-Length values are intentionally wrong.
    records = [
        record("resource", "short", block=b"12345", length=2),
        record("resource", "fine"),
    ]
    records += [
        record("resource", "junk", length="?"),
        record("resource", "cut", length=10**15),
    ]
    (tmp_path / "damaged.warc").write_bytes(b"noise\n" + b"".join(records))
    actual = collect_sorted_rows(
        read_records(spark, str(tmp_path)), "record_id", "is_intact"
    )
    assert actual == [
        ("<cut>", False),
        ("<fine>", True),
        ("<junk>", False),
        ("<short>", False),
    ]


def test_archiving_handles_empty_input(spark, tmp_path):
    archive_pages(create_df_from_tuples(spark, PAGES, []), str(tmp_path / "out"))
    assert read_warc_rows(spark, tmp_path / "out") == []
