"""Tests for title matching and relisting chains on data heavily skewed toward one title."""

from itertools import combinations

from priceloom.analysis import relisting, titles
from tests.builders import make_listing, create_listings_df, collect_sorted_rows


def create_listings_with_titles(spark, **titles_by_item):
    """Create a listings DataFrame with the given titles and sequential prices starting at 0."""
    rows = (
        make_listing(item_id, 1, price, listing_title=titles_by_item[item_id])
        for price, item_id in enumerate(titles_by_item)
    )
    return create_listings_df(spark, *rows)


def test_duplicate_titles_across_tiles_are_paired_exactly_once(spark):
    duplicate_titles = {
        f"c{n:02}": "Oak desk LAMP" if n % 3 else "lamp oak desk red" for n in range(14)
    }
    pairs_df = titles.find_comparable_listings(
        create_listings_with_titles(spark, **duplicate_titles, apart="oak desk"),
        tile_rows=2,
    )
    assert collect_sorted_rows(pairs_df, "item_id", "other_item_id") == list(
        combinations(duplicate_titles, 2)
    )


def test_matching_does_not_truncate_long_titles(spark):
    prefix = " ".join(f"word{n}" for n in range(400))
    suffix = " ".join(f"more{n}" for n in range(200))
    listings_df = create_listings_with_titles(
        spark, a=prefix, b=f"{prefix} {suffix}", c=f"{suffix} {prefix} extra"
    )
    assert collect_sorted_rows(
        titles.find_comparable_listings(listings_df), "item_id", "other_item_id"
    ) == [("b", "c")]


def test_transitively_similar_titles_form_one_product_group(spark):
    chained_titles = {
        f"c{n:02}": " ".join(f"w{i}" for i in range(n, n + 7)) for n in range(30)
    }
    groups_df = titles.assign_product_groups(
        create_listings_with_titles(spark, **chained_titles, untitled=None, blank=" "),
        tile_rows=1,
    )
    assert collect_sorted_rows(groups_df.drop("item_id", "price").distinct()) == [
        ("blank", 1, 31, 31),
        ("c00", 30, 0, 29),
        ("untitled", 1, 30, 30),
    ]


def test_relist_chains_resolve_to_arbitrary_depth(spark):
    chain_rows = [
        make_listing(f"{prefix}{n:03}", 2 * n, 500 - n)
        for n in range(150)
        for prefix in "ab"
    ]
    listings_df = create_listings_df(
        spark, *chain_rows, make_listing("after a long pause", 2 * 149 + 15, 1)
    )
    chains_by_item = {
        row[0]: row[1:]
        for row in collect_sorted_rows(relisting.relist_chains(listings_df))
    }
    assert chains_by_item["b149"] == ("a000", 149, 299, -149)
    assert chains_by_item["b000"] == ("b000", 0, 1, 0)
    assert chains_by_item["after a long pause"] == ("after a long pause", 0, 1, 0)
