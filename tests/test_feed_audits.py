"""Tests for the response page and extract file audits, with cases small enough to verify by hand.

All pages and files are synthetic, including the malformed ones.
"""

from priceloom.quality import feed
from tests.builders import (
    make_date,
    make_extract_file,
    create_extract_files_df,
    make_item,
    make_timestamp,
    make_response_page,
    create_response_pages_df,
    record,
    collect_sorted_rows,
    create_categories_df,
)


def get_column_types(df):
    return [dtype for _, dtype in df.dtypes]


def make_item_with_shipping(*costs):
    return make_item(
        "a", shippingOptions=[{"shippingCost": {"value": cost}} for cost in costs]
    )


def test_page_coverage_flags_absent_pages_unless_preceded_by_empty_page(spark):
    pages_df = create_response_pages_df(
        spark,
        *[make_response_page(1, 0, make_item("a"), make_item("b"))] * 2,
        make_response_page(1, 200),
        make_response_page(1, 0, category_id="10", http_status=None),
        make_response_page(
            1, 400, category_id="10", response_body='{"itemSummaries": [{'
        ),
        make_response_page(1, 600, make_item("beyond the limit"), category_id="10"),
        make_response_page(1, 0, make_item("untracked"), category_id="99"),
    )
    coverage_df = feed.page_coverage(
        pages_df, create_categories_df(spark), records_per_category=600
    )
    assert collect_sorted_rows(coverage_df) == [
        *((1, "Café", offset, "missing", 0) for offset in (0, 200, 400)),
        (1, "Gadgets", 0, "ok", 2),
        (1, "Gadgets", 200, "empty", 0),
        (1, "Gadgets", 400, "not_needed", 0),
        (1, "House & Yard", 0, "failed", 0),
        (1, "House & Yard", 200, "missing", 0),
        (1, "House & Yard", 400, "unreadable", 0),
        *((1, "Never offered", offset, "missing", 0) for offset in (0, 200, 400)),
    ]
    assert get_column_types(coverage_df)[-2:] == ["string", "bigint"]


def test_pull_progress_counts_item_id_as_new_once_per_pull(spark):
    pages_df = create_response_pages_df(
        spark,
        make_response_page(
            1, 400, make_item("b"), make_item("c"), make_item(None), make_item("")
        ),
        *[make_response_page(1, 0, make_item("a"), make_item("a"), make_item("b"))] * 2,
        make_response_page(1, 200, make_item("c"), http_status=500),
        make_response_page(2, 0, make_item("a")),
    )
    progress_df = feed.pull_progress(pages_df)
    assert collect_sorted_rows(progress_df) == [
        (1, "20", 0, 3, 3, 2),
        (1, "20", 200, 0, 3, 0),
        (1, "20", 400, 4, 7, 1),
        (2, "20", 0, 1, 1, 1),
    ]
    assert get_column_types(progress_df)[-3:] == ["bigint"] * 3


def test_request_usage_is_grouped_by_fetch_date(spark):
    before_midnight = make_timestamp(1, 23, 59)
    after_midnight = make_timestamp(2, 0, 1)
    pages_df = create_response_pages_df(
        spark,
        *[make_response_page(1, 0, make_item("a"), make_item("b"))] * 2,
        make_response_page(1, 200, http_status=429, fetched_at=before_midnight),
        make_response_page(1, 400, make_item("c"), fetched_at=after_midnight),
        make_response_page(2, 0, fetched_at=make_timestamp(5)),
    )
    assert collect_sorted_rows(feed.request_usage(pages_df, daily_quota=4)) == [
        (make_date(1), make_timestamp(1), before_midnight, 2, 1, 2, 0.5, 0),
        (make_date(2), after_midnight, after_midnight, 1, 0, 1, 0.25, 0),
        (make_date(5), make_timestamp(5), make_timestamp(5), 1, 1, 0, 0.25, 2),
    ]


def test_shipping_audit_classifies_first_option_and_counts_cheaper_alternatives(spark):
    items = (
        make_item("a"),
        make_item_with_shipping(),
        make_item_with_shipping("N/A", "1"),
        make_item_with_shipping("0.00", "3"),
        make_item_with_shipping("5", "5"),
    )
    pages_df = create_response_pages_df(
        spark,
        *[make_response_page(1, 0, *items)] * 2,
        make_response_page(1, 200, make_item_with_shipping("5", None, "4.99")),
        make_response_page(1, 0, make_item_with_shipping("2"), category_id="99"),
        make_response_page(
            1, 0, make_item_with_shipping("2"), category_id="10", http_status=500
        ),
    )
    audit_df = feed.shipping_option_audit(pages_df)
    assert collect_sorted_rows(audit_df) == [
        ("20", 6, 2, 1, 1, 2, 1),
        ("99", 1, 0, 0, 0, 1, 0),
    ]
    assert get_column_types(audit_df) == ["string", *["bigint"] * 6]


def test_field_drift_counts_null_fields_as_present(spark):
    pages_df = create_response_pages_df(
        spark,
        *[make_response_page(1, 0, {"itemId": "a", "title": None}, {"itemId": "b"})]
        * 2,
        make_response_page(
            2,
            0,
            {"itemId": None, "badge": {"level": 1}},
            {},
            fetched_at=make_timestamp(4),
        ),
    )
    drift_df = feed.response_field_drift(pages_df)
    assert collect_sorted_rows(drift_df) == [
        ("badge", 1, 0, make_date(4), make_date(4), False),
        ("itemId", 3, 1, make_date(1), make_date(4), True),
        ("title", 1, 1, make_date(1), make_date(1), True),
    ]
    assert get_column_types(drift_df) == [
        "string",
        "bigint",
        "bigint",
        "date",
        "date",
        "boolean",
    ]


def test_file_audit_links_duplicates_to_earliest_delivery_only_for_files_with_records(
    spark,
):
    records = (record("a"), record("b"))
    files_df = create_extract_files_df(
        spark,
        *(
            make_extract_file(file_id, day, *records)
            for file_id, day in [(1, 3), (2, 1), (3, 1)]
        ),
        *(make_extract_file(file_id, 1) for file_id in (4, 5)),
        *(
            make_extract_file(file_id, 1, file_text='[{"item_id": "a"}, {')
            for file_id in (6, 7)
        ),
        make_extract_file(8, 1, file_text=None),
    )
    audit_df = feed.extract_file_audit(files_df)
    assert collect_sorted_rows(audit_df) == [
        (1, "ok", 2, 2),
        (2, "ok", 2, None),
        (3, "ok", 2, 2),
        *((file_id, "empty", 0, None) for file_id in (4, 5)),
        *((file_id, "broken", None, None) for file_id in (6, 7, 8)),
    ]
    assert get_column_types(audit_df) == ["bigint", "string", "bigint", "bigint"]
