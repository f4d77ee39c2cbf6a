"""Naive Bayes category prediction from titles, trained by aggregation and applied with a join.

The model is a table with one row per observed (word, category) pair, so neither the vocabulary
nor the set of categories has to fit on one machine. Word counts are smoothed towards the class
priors. A word therefore scores the same in every category where it was never observed, so those
pairs need no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloom.analysis.items import days_before_latest, get_earliest_snapshots
from priceloom.functions.text import title_words
from priceloom.models.fair_price import NEW_WITHIN_DAYS
from priceloom.operators.relational import scalar_aggregate
from priceloom.operators.salting import join_lookup
from priceloom.sources.scratch import materialize

# Pseudo-count that weights the class priors against a word's observed counts.
_SMOOTHING = 1.0
# Sentinel token used to count the class priors. It cannot collide with a real word.
_PRIOR_TOKEN = ""


def train(examples: DataFrame) -> DataFrame:
    """Compute the log-scale `evidence` per `word` and `label` from titles and their categories."""
    word = F.explode(F.array_append(title_words(F.col("listing_title")), _PRIOR_TOKEN))
    words = examples.select(word.alias("word"), F.col("category").alias("label"))
    counts = materialize(
        words.groupBy("word", "label").agg(F.count("*").alias("items"))
    )
    is_prior = F.col("word") == _PRIOR_TOKEN
    class_counts = counts.filter(is_prior)
    priors = class_counts.select(
        "label",
        (F.col("items") / scalar_aggregate(class_counts, F.sum("items"))).alias(
            "share"
        ),
    )
    log_lift = F.log1p(F.col("items") / (_SMOOTHING * F.col("share")))
    evidence = F.when(is_prior, F.log("share")).otherwise(log_lift)
    # Decimal sums are order-independent, so near-ties resolve deterministically.
    return join_lookup(counts, priors, ["label"], "word").select(
        "word", "label", evidence.cast("decimal(8,6)").alias("evidence")
    )


def predict(items: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_category`, which is null if the model is empty. `item_id` must be unique."""
    model = materialize(model)
    is_prior = F.col("word") == _PRIOR_TOKEN
    priors = model.filter(is_prior).select("label", F.col("evidence").alias("prior"))
    words = items.select(
        "item_id", F.explode(title_words(F.col("listing_title"))).alias("word")
    )
    word_scores = join_lookup(words, model.filter(~is_prior), ["word"], "item_id")
    label_scores = materialize(
        word_scores.groupBy("item_id", "label").agg(F.sum("evidence").alias("evidence"))
    )

    def max_by_score(score: Column) -> Column:
        return F.max(F.struct(score.cast("decimal(20,6)").alias("score"), "label"))

    scores_by_item = join_lookup(label_scores, priors, ["label"], "item_id").groupBy(
        "item_id"
    )
    top_labels = scores_by_item.agg(
        max_by_score(F.col("evidence") + F.col("prior")).alias("best")
    )
    # Among categories with no matching words, only the one with the highest prior can be predicted.
    prediction = F.greatest(
        "best", scalar_aggregate(priors, max_by_score(F.col("prior")))
    )["label"]
    scored_items = items.join(top_labels, "item_id", "left")
    return scored_items.withColumn("predicted_category", prediction).drop("best")


def categorize_new_items(
    listings: DataFrame, new_within_days: int = NEW_WITHIN_DAYS
) -> DataFrame:
    """Predict categories for new or uncategorized items, training on all other items."""
    needs_prediction = F.col("category").isNull() | (
        days_before_latest(listings) < new_within_days
    )
    items = get_earliest_snapshots(listings, "listing_title", "category").withColumn(
        "is_open", needs_prediction
    )
    items = materialize(items)
    predictions = predict(
        items.filter("is_open"), train(items.filter(~F.col("is_open")))
    )
    return predictions.select("item_id", "category", "predicted_category")
