"""Listing title analysis: price premiums per word and product matching by title similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.analysis.items import get_latest_snapshots
from priceloom.functions import measures
from priceloom.functions.text import title_words
from priceloom.operators.components import connected_components
from priceloom.operators.relational import null_safe_join
from priceloom.operators.salting import (
    ROWS_PER_SALT,
    replicate_per_salt,
    with_salt,
    join_lookup,
    required_salt_count,
)
from priceloom.operators.similarity import SimilarityJoin
from priceloom.sources.scratch import materialize_lookup, materialize

TITLE_SIMILARITY_THRESHOLD = Fraction(3, 4)


def compute_word_premiums(listings: DataFrame, min_items: int = 5) -> DataFrame:
    """Compare the mean price of items with each word in their latest title to the category mean."""
    items = get_latest_snapshots(listings, "category", "listing_title", "price")
    # Append a null sentinel word to every item to compute the category mean in the same pass.
    words = F.array_append(
        title_words(F.col("listing_title")), F.lit(None).cast("string")
    )
    means = materialize(
        items.withColumn("word", F.explode(words))
        .groupBy("category", "word")
        .agg(F.count("*").alias("total_items"), measures.avg_price())
        .filter(F.col("total_items") >= min_items)
    )
    category_means = means.filter(F.isnull("word")).select(
        "category", F.col("avg_price").alias("usual")
    )
    joined = null_safe_join(
        means.filter(F.isnotnull("word")), category_means, ["category"]
    )
    return joined.withColumn("price_ratio", F.try_divide("avg_price", "usual")).drop(
        "usual"
    )


def find_comparable_listings(
    listings: DataFrame,
    threshold: Fraction = TITLE_SIMILARITY_THRESHOLD,
    tile_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return all item pairs in a category with similar latest titles, and their price difference.

    Identical word sets are deduplicated for the similarity join, then expanded back to items.
    """
    items = _tokenize_latest_listings(listings).filter(F.col("set_id").isNotNull())
    duplicate_sets = items.groupBy("set_id").agg(
        F.count("*").alias("items"), required_salt_count(tile_rows)
    )
    duplicate_sets = materialize_lookup(
        duplicate_sets.filter(F.col("items") > 1).drop("items")
    )
    similar_pairs = SimilarityJoin(
        _get_distinct_word_sets(items), threshold, tile_rows
    ).pairs()
    set_pairs = similar_pairs.union(
        duplicate_sets.select("set_id", "set_id", F.lit(1.0))
    )

    skewed_sets = duplicate_sets.filter(F.col("tiles") > 1)
    salted_items = with_salt(
        items.drop("words").join(skewed_sets, "set_id", "left"), "item_id"
    )

    def join_items(pairs: DataFrame, side: str) -> DataFrame:
        item = F.struct("item_id", "category", "price").alias(side)
        replicated = replicate_per_salt(pairs.join(skewed_sets, "set_id", "left"))
        joined = replicated.join(
            salted_items.select("set_id", "tile", item), ["set_id", "tile"]
        )
        return joined.drop("set_id", "tile")

    flagged_pairs = set_pairs.withColumn(
        "same_words", F.col("set_id") == F.col("other_set_id")
    )
    with_first_item = join_items(flagged_pairs, "one").withColumnRenamed(
        "other_set_id", "set_id"
    )
    item_pairs = join_items(with_first_item, "other").filter(
        ~F.col("same_words") | (F.col("one.item_id") < F.col("other.item_id"))
    )
    first_item = F.least("one", "other")
    second_item = F.greatest("one", "other")
    return item_pairs.select(
        first_item["item_id"].alias("item_id"),
        second_item["item_id"].alias("other_item_id"),
        "one.category",
        "similarity",
        (second_item["price"] - first_item["price"]).alias("price_gap"),
    )


def assign_product_groups(
    listings: DataFrame,
    threshold: Fraction = TITLE_SIMILARITY_THRESHOLD,
    tile_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Assign each item to a product group and add the group's size and price range.

    Groups are the connected components of the title similarity graph.
    """
    items = _tokenize_latest_listings(listings)
    matchable_items = items.filter(F.col("set_id").isNotNull())
    edges = SimilarityJoin(
        _get_distinct_word_sets(matchable_items), threshold, tile_rows
    ).links()
    components = connected_components(edges).toDF("set_id", "product")
    members = join_lookup(
        matchable_items, components, ["set_id"], "item_id", "left"
    ).select("item_id", "price", F.coalesce("product", "set_id").alias("product"))
    group_stats = members.groupBy("product").agg(
        F.min("item_id").alias("group_item_id"),
        F.count("*").alias("group_size"),
        *measures.price_range(),
    )
    unmatchable_items = items.filter(F.col("set_id").isNull())
    singletons = unmatchable_items.select(
        "item_id", "price", "item_id", F.lit(1), "price", "price"
    )
    return (
        join_lookup(members, group_stats, ["product"], "item_id")
        .drop("product")
        .union(singletons)
    )


def _tokenize_latest_listings(listings: DataFrame) -> DataFrame:
    """Return each item's latest price and title words, with a `set_id` hash of words and category.

    Items with no words or no category have a null `set_id` and are never matched.
    """
    items = get_latest_snapshots(listings, "category", "listing_title", "price")
    tokenized = items.withColumn(
        "words", F.sort_array(title_words(F.col("listing_title")))
    )
    # Words never contain a newline, so it is an unambiguous delimiter between words and category.
    digest = F.sha2(F.concat(F.array_join("words", " "), F.lit("\n"), "category"), 256)
    set_id = F.when(F.size("words") > 0, F.unhex(F.substring(digest, 1, 32))).alias(
        "set_id"
    )
    return materialize(
        tokenized.select("item_id", "category", "price", "words", set_id)
    )


def _get_distinct_word_sets(items: DataFrame) -> DataFrame:
    return items.select("set_id", F.col("category").alias("scope"), "words").distinct()
