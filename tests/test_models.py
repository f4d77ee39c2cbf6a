"""Model tests covering holdout accuracy, target leakage and edge-case input."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta
from random import Random
from statistics import NormalDist, fmean, median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from priceloom.models import (
    asking_price,
    delisting,
    demand,
    fair_price,
    price_index,
    title_category,
)
from priceloom.reports import REPORTS
from priceloom.sources.datasets import read_listings
from tests.builders import (
    make_date,
    make_listing,
    create_listings_df,
    collect_sorted_rows,
    create_df_from_tuples,
)
from tests.comparison import find_connected_components, read_input_rows

OUTCOMES_SCHEMA = (
    "category string, price double, fair_price double, days int, has_ended boolean"
)


@pytest.fixture
def listings(spark, sample_dir):
    return read_listings(spark, sample_dir)


def test_price_index_matches_dense_least_squares_fit(spark, awkward_dir):
    rows = [row for row in read_input_rows(awkward_dir, "listings") if row["price"] > 0]
    dates = sorted({row["snapshot_date"] for row in rows})
    effects = [*dates, *{row["item_id"] for row in rows}]
    design_matrix = [
        [float(e in (row["snapshot_date"], row["item_id"])) for e in effects]
        for row in rows
    ]
    coefficients = np.linalg.lstsq(
        design_matrix, [math.log(row["price"]) for row in rows]
    )[0]
    components = find_connected_components(
        (row["snapshot_date"], row["item_id"]) for row in rows
    )
    (base_component,) = (component for component in components if dates[0] in component)
    index = 100 * np.exp(coefficients - coefficients[0])
    levels = (pytest.approx(level, rel=1e-9) for level in index)
    expected = [
        level if snapshot_date in base_component else None
        for snapshot_date, level in zip(dates, levels)
    ]
    assert len(base_component & set(dates)) > len(dates) / 2

    actual = collect_sorted_rows(
        price_index.item_adjusted_index(read_listings(spark, awkward_dir))
    )
    assert [row[0] for row in actual] == dates
    assert sum(row[1] for row in actual) == len(rows)
    assert [row[2] for row in actual] == expected


def test_price_index_is_null_for_dates_disconnected_from_base_date(spark):
    connected_rows = [
        make_listing("a", 1, 10),
        make_listing("a", 3, 20),
        make_listing("b", 3, 8),
        make_listing("b", 2, 2),
    ]
    disconnected_rows = [
        make_listing("c", 4, 1),
        make_listing("c", 5, 2),
        make_listing("once", 1, 999),
        make_listing("a", 4, 0),
    ]
    actual = collect_sorted_rows(
        price_index.item_adjusted_index(
            create_listings_df(spark, *connected_rows, *disconnected_rows)
        )
    )
    assert [row[2] for row in actual] == pytest.approx([100, 50, 200, None, None])


def test_price_index_is_empty_for_empty_input(spark):
    assert (
        collect_sorted_rows(price_index.item_adjusted_index(create_listings_df(spark)))
        == []
    )


def test_models_score_expected_rows(spark, awkward_dir):
    rows = sorted(
        read_input_rows(awkward_dir, "listings"), key=lambda row: row["snapshot_date"]
    )
    latest_date = rows[-1]["snapshot_date"]
    first_snapshots = {row["item_id"]: row for row in reversed(rows)}
    recent_ids = {
        item_id
        for item_id, row in first_snapshots.items()
        if (latest_date - row["snapshot_date"]).days < 14
    }

    def collect_scored_rows(report, *columns):
        return collect_sorted_rows(
            REPORTS[report](spark, awkward_dir), "item_id", *columns
        )

    assert collect_scored_rows("fair_price_model", "price") == sorted(
        (item_id, first_snapshots[item_id]["price"])
        for item_id in recent_ids
        if first_snapshots[item_id]["price"] > 0
    )
    uncategorized_ids = {
        item_id for item_id, row in first_snapshots.items() if row["category"] is None
    }
    assert collect_scored_rows("category_from_title", "category") == sorted(
        (item_id, first_snapshots[item_id]["category"])
        for item_id in recent_ids | uncategorized_ids
    )
    snapshot_keys = {(row["item_id"], row["snapshot_date"]) for row in rows}
    assert collect_scored_rows("delisting_risk", "snapshot_date", "is_gone") == sorted(
        (
            item_id,
            snapshot_date,
            all(
                (item_id, snapshot_date + timedelta(days_ahead)) not in snapshot_keys
                for days_ahead in range(1, 8)
            ),
        )
        for item_id, snapshot_date in snapshot_keys
        if 7 <= (latest_date - snapshot_date).days <= 13
    )


def test_fair_price_beats_median_baseline_without_target_leakage(listings, tmp_path):
    scored = collect_sorted_rows(
        fair_price.price_new_items(listings, str(tmp_path / "model"))
    )
    is_scored = F.col("item_id").isin([row[0] for row in scored])
    first_snapshots_df = fair_price.get_first_snapshots(listings)
    median_price = median(
        row.price for row in first_snapshots_df.filter(~is_scored).collect()
    )
    log_mae = fmean(
        abs(math.log(estimate / float(price))) for _, price, estimate in scored
    )
    assert log_mae <= 0.5 * fmean(
        abs(math.log(median_price / price)) for _, price, _ in scored
    )

    expected_estimates = pytest.approx([row[2] for row in scored])
    altered_df = listings.withColumn(
        "price", F.when(is_scored, 1).otherwise(F.col("price"))
    )
    rescored_df = fair_price.price_new_items(altered_df, str(tmp_path / "other model"))
    assert [row[2] for row in collect_sorted_rows(rescored_df)] == expected_estimates

    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    reloaded_scores_df = fair_price.with_fair_price(
        first_snapshots_df.filter(is_scored), loaded_model
    )
    assert [
        row[1]
        for row in collect_sorted_rows(reloaded_scores_df, "item_id", "fair_price")
    ] == expected_estimates


def test_fair_price_stays_accurate_with_large_vocabulary(spark, tmp_path):
    rng = Random(3)
    price_by_word = {
        f"model{i}": round(math.exp(rng.uniform(1, 6)), 2) for i in range(6000)
    }
    rows = [
        make_listing(f"{word} {day}", day, price, listing_title=f"lamp {word}")
        for word, price in price_by_word.items()
        for day in (1, 2, 40)
    ]
    scored = collect_sorted_rows(
        fair_price.price_new_items(
            create_listings_df(spark, *rows), str(tmp_path / "model")
        )
    )
    median_price = median(price_by_word.values())
    log_mae = fmean(
        abs(math.log(estimate / float(price))) for _, price, estimate in scored
    )
    assert log_mae <= 0.4 * fmean(
        abs(math.log(median_price / price)) for price in price_by_word.values()
    )


def test_category_prediction_handles_skewed_word_without_broadcast_joins(
    spark, set_option
):
    training_labels = {
        "red lamp": "Café",
        "blue lamp": "Gadgets",
        "lamp": "Gadgets",
        "green lamp": "Gadgets",
    }
    expected_labels = {
        "RED lamp": "Café",
        "lamp": "Gadgets",
        "unheard of": "Gadgets",
        None: "Gadgets",
    }
    rows = [
        make_listing(title, 1, 1, listing_title=title, category=training_labels[title])
        for title in training_labels
    ]
    rows += [
        make_listing(f"{n} {t}", 40, 1, listing_title=t)
        for t in expected_labels
        for n in range(30)
    ]
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    predictions_df = title_category.categorize_new_items(
        create_listings_df(spark, *rows)
    )
    expected = sorted(
        (f"{n} {title}", expected_labels[title])
        for title in expected_labels
        for n in range(30)
    )
    assert (
        collect_sorted_rows(predictions_df, "item_id", "predicted_category") == expected
    )


def test_categories_are_predicted_from_title_only(listings):
    scored = collect_sorted_rows(title_category.categorize_new_items(listings))
    assert (
        fmean(category == predicted for _, category, predicted in scored if category)
        >= 0.75
    )

    is_mislabeled = F.col("item_id").isin(
        [row[0] for row in scored if row[1] is not None]
    )
    altered_df = listings.withColumns(
        {
            "category": F.when(is_mislabeled, "Misfiled").otherwise(F.col("category")),
            "listing_title": F.translate("listing_title", "aeiou", "AEIOU"),
        }
    )
    rescored = collect_sorted_rows(title_category.categorize_new_items(altered_df))
    assert [row[2] for row in rescored] == [row[2] for row in scored]


def test_delisting_risk_meets_auc_threshold_without_lookahead_bias(listings):
    scored = collect_sorted_rows(delisting.delisting_risk(listings))
    active_risks = sorted(risk for *_, is_delisted, risk in scored if not is_delisted)
    delisted_risks = [risk for *_, is_delisted, risk in scored if is_delisted]
    mean_rank = fmean(
        (bisect_left(active_risks, risk) + bisect_right(active_risks, risk)) / 2
        for risk in delisted_risks
    )
    assert mean_rank / len(active_risks) >= 0.65

    first_day = min(row[1] for row in scored)
    renamed_item_id = F.when(
        F.col("snapshot_date") > first_day, F.concat("item_id", F.lit(" renamed"))
    )
    altered_future_df = listings.withColumn(
        "item_id", F.coalesce(renamed_item_id, "item_id")
    )
    rescored = collect_sorted_rows(delisting.delisting_risk(altered_future_df))
    first_day_risks = [
        [row[3] for row in rows if row[1] == first_day] for rows in (scored, rescored)
    ]
    assert first_day_risks[0] == pytest.approx(first_day_risks[1])


def test_delisting_risk_stays_calibrated_when_many_items_share_features(spark):
    items_df = spark.range(300_000).select(
        F.col("id").cast("string").alias("item_id"),
        F.when(F.col("id") % 2 == 0, "Gadgets").alias("category"),
        (F.col("id") % 20).isin(0, 2, 4, 1).alias("leaves"),
    )
    snapshot_dates = F.when(F.col("leaves"), F.lit([make_date(8)])).otherwise(
        F.lit([make_date(8), make_date(12)])
    )
    recent_df = create_listings_df(
        spark, make_listing("scored", 20, 5), make_listing("latest", 30, 5)
    )
    history_df = items_df.withColumn(
        "snapshot_date", F.explode(snapshot_dates)
    ).withColumn("price", F.lit(5))
    risks_df = delisting.delisting_risk(
        recent_df.unionByName(history_df, allowMissingColumns=True)
    )
    assert risks_df.first().gone_probability == pytest.approx(0.3, abs=0.01)


def test_delisting_risk_distinguishes_high_cardinality_categories(spark):
    items_df = spark.range(3000 * 21).select(
        F.col("id").cast("string").alias("item_id"),
        (F.col("id") % 3000).cast("string").alias("category"),
        F.when(F.col("id") < 3000, F.lit([make_date(20)]))
        .when(F.col("id") % 2 == 0, F.lit([make_date(8)]))
        .otherwise(F.lit([make_date(8), make_date(12)]))
        .alias("days"),
    )
    history_df = items_df.withColumn("snapshot_date", F.explode("days")).withColumn(
        "price", F.lit(5)
    )
    latest_df = create_listings_df(spark, make_listing("latest", 30, 5))
    risks_df = delisting.delisting_risk(
        latest_df.unionByName(history_df, allowMissingColumns=True)
    )
    is_correct = (F.col("gone_probability") > 0.5) == (
        F.col("item_id").cast("int") % 2 == 0
    )
    assert collect_sorted_rows(risks_df.groupBy(is_correct).count()) == [(True, 3000)]


def test_demand_curves_beat_constant_exit_rate_baseline_on_holdout(spark, large_dir):
    outcomes_df = demand.compute_item_outcomes(read_listings(spark, large_dir))
    is_holdout = F.xxhash64("item_id") < 0
    priced_outcomes_df = fair_price.with_fair_price(
        outcomes_df, fair_price.train(outcomes_df.filter(~is_holdout))
    )
    market_curve_df = demand.demand_curves(
        priced_outcomes_df.filter(~is_holdout)
    ).filter("is_market")
    rate_by_markup = dict(
        collect_sorted_rows(market_curve_df, "markup", "exits_per_day")
    )

    holdout_df = priced_outcomes_df.filter(is_holdout).select(
        demand.markup_bucket(), "days", "has_ended"
    )
    holdout_rows = [row for row in holdout_df.collect() if row[0] in rate_by_markup]
    baseline_rate = sum(row.has_ended for row in holdout_rows) / sum(
        row.days for row in holdout_rows
    )

    def log_likelihood(rate_fn):
        return sum(
            ended * math.log(rate_fn(markup)) - days * rate_fn(markup)
            for markup, days, ended in holdout_rows
        )

    assert log_likelihood(rate_by_markup.get) > log_likelihood(lambda _: baseline_rate)


@pytest.mark.parametrize("daily_discount", [0.002, 0.2])
def test_recommended_price_is_near_optimal_in_simulated_market(spark, daily_discount):
    def sales_per_day(price):
        return 0.1 * NormalDist(0, 0.2).cdf(math.log(100 / price))

    def discounted_proceeds(price):
        return price * sales_per_day(price) / (sales_per_day(price) + daily_discount)

    rng = Random(2)
    rows = [make_listing("active", 1000, 100)]
    for i in range(3000):
        price = round(100 * math.exp(rng.gauss(0, 0.2)), 2)
        days_listed = math.ceil(rng.expovariate(0.03 + sales_per_day(price)))
        rows += [make_listing(f"ended{i}", day, price) for day in {1, days_listed}]

    listings_df = create_listings_df(spark, *rows)
    (recommendation,) = asking_price.recommend_asking_price(
        listings_df, daily_discount
    ).collect()
    recommended_price = float(recommendation.recommended_price)
    assert discounted_proceeds(recommended_price) >= 0.99 * max(
        map(discounted_proceeds, range(50, 200))
    )
    assert recommendation.expected_days_on_offer == pytest.approx(
        1 / sales_per_day(recommended_price), rel=0.2
    )


@pytest.mark.parametrize(
    ("name", "is_usable"),
    [
        ("fair_price_model", "fair_price > 0 and fair_price < 1e16"),
        ("category_from_title", "predicted_category is not null"),
        ("delisting_risk", "gone_probability between 0 and 1"),
        ("demand_curves", "sales_per_day between 0 and exits_per_day + 1e-12"),
        ("recommend_asking_price", "recommended_price > 0"),
    ],
)
def test_models_handle_edge_case_and_empty_input(spark, data_dirs, name, is_usable):
    estimates_df = REPORTS[name](spark, data_dirs["awkward"])
    assert set(collect_sorted_rows(estimates_df.selectExpr(is_usable))) == {(True,)}
    empty_df = REPORTS[name](spark, data_dirs["empty"])
    assert (empty_df.count(), empty_df.dtypes) == (0, estimates_df.dtypes)


def test_estimates_are_null_without_training_rows(spark, tmp_path):
    short_history_df = create_listings_df(
        spark, make_listing("a", 1, 5), make_listing("b", 9, 5)
    )
    priced_df = fair_price.price_new_items(short_history_df, str(tmp_path / "model"))
    assert collect_sorted_rows(priced_df, "fair_price") == [(None,), (None,)]
    categorized_df = title_category.categorize_new_items(short_history_df)
    assert collect_sorted_rows(categorized_df, "predicted_category") == [
        (None,),
        (None,),
    ]
    assert collect_sorted_rows(delisting.delisting_risk(short_history_df)) == [
        ("a", make_date(1), True, None)
    ]


def test_recommendation_falls_back_to_fair_price_without_ended_listings(spark):
    active_df = create_listings_df(
        spark, make_listing("a", 1, 5), make_listing("a", 20, 6)
    )
    recommendations_df = asking_price.recommend_asking_price(active_df)
    assert collect_sorted_rows(
        recommendations_df, "recommended_price", "expected_days_on_offer"
    ) == [(5, None)]


def test_markups_are_not_clipped_and_small_categories_shrink_toward_market_curve(spark):
    rows = [("Gadgets", 1 + n / 100, 1.0, 5 + n, True) for n in range(90)]
    rows += [(None, 500.0, 1.0, 90, True)] * 10
    curves_df = demand.demand_curves(
        create_df_from_tuples(spark, OUTCOMES_SCHEMA, rows)
    ).filter("NOT is_market")
    weights_df = curves_df.select("category", "category_weight").distinct()
    assert collect_sorted_rows(weights_df) == [(None, 0.25), ("Gadgets", 0.75)]
    assert curves_df.filter("category IS NULL").first().markup == pytest.approx(
        500, rel=0.01
    )


def test_recommendation_falls_back_to_fair_price_when_exit_rate_rises_with_price(spark):
    rows = [make_listing("active", 100, 10)]
    rows += [
        make_listing(f"ended{n}", day, 10 + n / 10)
        for n in range(40)
        for day in (1, 50 - n)
    ]
    (recommendation,) = asking_price.recommend_asking_price(
        create_listings_df(spark, *rows)
    ).collect()
    assert (recommendation.has_evidence, recommendation.evidence_items) == (False, 40)
    assert float(recommendation.recommended_price) == pytest.approx(
        recommendation.fair_price, abs=0.005
    )


def test_models_fit_on_single_training_row(spark, tmp_path):
    listings_df = create_listings_df(
        spark,
        make_listing("old", 1, 5),
        make_listing("a", 30, 7),
        make_listing("b", 37, 9),
    )
    priced_df = fair_price.price_new_items(listings_df, str(tmp_path / "model"))
    assert [row.fair_price for row in priced_df.collect()] == pytest.approx([5, 5])
    assert collect_sorted_rows(delisting.delisting_risk(listings_df)) == [
        ("a", make_date(30), True, 1.0)
    ]
