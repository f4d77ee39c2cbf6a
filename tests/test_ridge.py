"""Test that sharded ridge regression matches Spark's solver without collecting gradients to the driver."""

from random import Random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression

from priceloom.models import asking_price, demand, fair_price
from priceloom.models.ridge import fit_sharded
from tests.builders import (
    make_listing,
    create_listings_df,
    collect_sorted_rows,
    create_df_from_tuples,
)

NUM_FEATURES = 2048


def create_features_df(spark, rows):
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(
        create_df_from_tuples(
            spark, "words array<string>, label double, w double", rows
        )
    )


def make_ridge_regression(**kwargs):
    return LinearRegression(
        regParam=0.002, standardization=False, solver="l-bfgs", **kwargs
    )


@pytest.fixture
def wordy_market(spark, monkeypatch):
    """Return lamps priced at 10 and desks at 40, with a 20,000-word vocabulary too large for Spark's solver."""

    def fail_on_fit(*_):
        pytest.fail(
            "a gradient over the whole vocabulary would be collected at every step"
        )

    monkeypatch.setattr(LinearRegression, "fit", fail_on_fit)
    rows = []
    for product, price in (("desk", 40), ("lamp", 10)):
        title = " ".join(f"{product}{i}" for i in range(10_000))
        rows += [
            make_listing(f"{product} {day}", day, price, listing_title=title)
            for day in (1, 2, 40)
        ]
    return create_listings_df(spark, *rows)


@pytest.mark.parametrize("weighting", [{}, {"weightCol": "w"}])
def test_sharded_fit_matches_spark_solver_at_same_iteration_limit(spark, weighting):
    rng, rows = Random(5), []
    for _ in range(300):
        kind, model = rng.randrange(5), rng.randrange(120)
        label = kind + model % 7 / 4 + rng.gauss(0, 0.3)
        rows.append(
            (["always", f"kind{kind}", f"model{model}"], label, rng.choice([1.0, 0.01]))
        )
    features_df = create_features_df(spark, rows)
    regression = make_ridge_regression(maxIter=13, **weighting)

    expected = regression.fit(features_df)
    actual = fit_sharded(regression, features_df, NUM_FEATURES, parts=3)
    assert actual.intercept == pytest.approx(expected.intercept, abs=1e-8)
    assert actual.coefficients.toArray() == pytest.approx(
        expected.coefficients.toArray(), abs=1e-8
    )


@pytest.mark.parametrize("labels", [[2.0], [2.0, 2.0], [1.0, 3.0]])
def test_sharded_fit_handles_constant_labels_and_empty_shards(spark, labels):
    features_df = create_features_df(
        spark, [([f"word{n}"], label, 1.0) for n, label in enumerate(labels)]
    )
    expected = make_ridge_regression().fit(features_df)
    actual = fit_sharded(make_ridge_regression(), features_df, NUM_FEATURES, parts=5)
    assert actual.intercept == pytest.approx(expected.intercept, abs=1e-8)
    assert actual.coefficients.toArray() == pytest.approx(
        expected.coefficients.toArray(), abs=1e-8
    )


def test_price_recommendations_on_large_vocabulary_do_not_collect_gradients(
    wordy_market,
):
    recommendations = collect_sorted_rows(
        asking_price.recommend_asking_price(wordy_market), "recommended_price"
    )
    assert recommendations == [(10,), (40,)]


def test_demand_curves_on_large_vocabulary_do_not_collect_gradients(wordy_market):
    _, outcomes_df = asking_price.fit_market(wordy_market)
    curve_df = demand.demand_curves(outcomes_df).filter("is_market")
    assert collect_sorted_rows(curve_df, "markup", "days", "ended_items") == [
        (1.0, 4, 4)
    ]


def test_sharded_model_can_be_saved_and_reloaded(wordy_market, tmp_path):
    scored_df = fair_price.price_new_items(wordy_market, str(tmp_path / "model"))
    predictions = collect_sorted_rows(scored_df, "item_id", "fair_price")
    assert dict(predictions) == pytest.approx({"desk 40": 40, "lamp 40": 10}, rel=1e-3)

    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    rescored_df = fair_price.with_fair_price(
        wordy_market.filter("item_id LIKE '% 40'"), loaded_model
    )
    assert collect_sorted_rows(rescored_df, "item_id", "fair_price") == predictions
