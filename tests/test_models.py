"""Tests for the machine learning models, including evaluation on held-out data."""

import json
import random
import shutil
import statistics
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from tests import tapes
from tests.comparing import query_rows, assert_rows_equal, to_sorted_rows
from tests.tapes import add, visit_event
from tillstream.models import scoring
from tillstream.models.fraud import FraudModel, aggregate_account_behavior
from tillstream.models.outliers import score_account_outliers
from tillstream.models.recommendations import recommend
from tillstream.plans.fraud.queries import fraud_classifier, unusual_behavior_scores
from tillstream.plans.shopping.queries import (
    item_recommendations,
    order_propensity_model,
    shopper_segments,
)
from tillstream.sources.shop import Shop

CUTOFF = datetime(2024, 1, 29, tzinfo=UTC)
TEST_START = datetime(2024, 2, 19, tzinfo=UTC)


def area_under_roc(labels_and_scores) -> float:
    """Return ROC AUC: the probability that a positive outranks a negative, counting ties as half."""
    labels, scores = map(np.array, zip(*labels_and_scores, strict=True))
    return float((np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2)


def copy_shop_with_modified_table(
    shop_dir: str, output_dir: Path, table_name: str, transform
) -> str:
    copy_dir = Path(shutil.copytree(shop_dir, output_dir / "changed"))
    path = copy_dir / f"{table_name}.parquet"
    pq.write_table(transform(pq.read_table(path)), path)
    return str(copy_dir)


@pytest.fixture
def observed_session(spark):
    """Return a session that has used an Observation, as every arrival-order replay does."""
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    return session


def test_fraud_classifier_runs_in_session_with_observed_metrics(
    observed_session, odd_shop
):
    scores = to_sorted_rows(fraud_classifier(observed_session, odd_shop))
    assert scores and all(0 <= row[3] <= 1 for row in scores)


def test_score_matches_predicted_probability(observed_session):
    rows = [(1, 0.5, False), (None, 2.0, False), (7, None, True), (4, -1.0, True)]
    df = observed_session.createDataFrame(rows, "a int, b double, outcome boolean")
    features = [col("a"), col("b")]
    model = scoring.fit(df, features, col("outcome"))
    for a, b, _, score in scoring.with_score(df, model, features, "score").collect():
        probabilities = model.predictProbability(Vectors.dense(a or 0, b or 0))
        assert score == pytest.approx(probabilities[1], abs=1e-6)


def test_fraud_model_meets_holdout_auc_and_can_be_reloaded(spark, large_shop, tmp_path):
    scores = to_sorted_rows(fraud_classifier(spark, large_shop, str(tmp_path)))
    auc = area_under_roc(
        (label, score) for _, label, split, score in scores if split == "test"
    )
    assert auc >= 0.75
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)

    events = Shop(spark, large_shop).history("user_id", "event_name", "item_url")
    rescored_df = FraudModel.load(str(tmp_path / "model")).score(
        aggregate_account_behavior(events)
    )
    rescored = dict(to_sorted_rows(rescored_df.select("user_id", "fraud_score")))
    assert rescored == pytest.approx(
        {user: score for user, _, _, score in scores}, abs=1e-5
    )


def test_skew_handling_does_not_change_features(spark, odd_shop, monkeypatch):
    reader = Shop(spark, odd_shop)
    expected = to_sorted_rows(
        aggregate_account_behavior(reader.history("user_id", "event_name", "item_url"))
    )
    monkeypatch.setattr("tillstream.operators.ordered.FLOOD_ROWS", 2)
    assert_rows_equal(
        to_sorted_rows(aggregate_account_behavior(reader.raw_history())), expected
    )


def test_fraud_classifier_scores_every_account_without_label_leakage(
    spark, odd_shop, tmp_path
):
    scores = to_sorted_rows(fraud_classifier(spark, odd_shop))
    assert [row[:3] for row in scores] == query_rows(
        odd_shop,
        """SELECT DISTINCT user_id, verdict, CASE
               WHEN verdict IS NULL THEN 'unlabeled'
               WHEN decided_at >= TIMESTAMP '2024-02-19' THEN 'test' ELSE 'train' END
           FROM history LEFT JOIN verdicts USING (user_id) WHERE user_id <> ''""",
    )
    assert all(0 <= row[3] <= 1 for row in scores)

    def flip_test_labels(reviews):
        is_test = pc.greater_equal(reviews["reviewed_at"], TEST_START)
        return reviews.set_column(3, "is_fraud", pc.xor(reviews["is_fraud"], is_test))

    modified_shop = copy_shop_with_modified_table(
        odd_shop, tmp_path, "fraud_reviews", flip_test_labels
    )
    rescored = to_sorted_rows(fraud_classifier(spark, modified_shop))
    assert [row[1] for row in rescored] != [row[1] for row in scores]
    assert [row[3] for row in rescored] == [row[3] for row in scores]


def test_propensity_model_runs_in_session_with_observed_metrics(
    observed_session, odd_shop
):
    scores = to_sorted_rows(order_propensity_model(observed_session, odd_shop))
    assert scores and all(0 <= row[2] <= 1 for row in scores)


def test_propensity_model_meets_holdout_auc(spark, sample_shop, tmp_path):
    scores = to_sorted_rows(order_propensity_model(spark, sample_shop, str(tmp_path)))
    auc = area_under_roc(row[1:] for row in scores)
    assert auc >= 0.65
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_propensity_scores_use_only_events_before_cutoff(spark, odd_shop, tmp_path):
    cutoff = datetime(2024, 1, 24, tzinfo=UTC)
    scores = to_sorted_rows(order_propensity_model(spark, odd_shop, cut=cutoff))
    assert [row[:2] for row in scores] == query_rows(
        odd_shop,
        """SELECT user_id, count(*) FILTER (
               event_name = 'order_confirmed' AND ts >= '2024-01-24' AND ts < '2024-02-07') > 0
           FROM history WHERE user_id <> '' GROUP BY 1 HAVING min(ts) < '2024-01-24'""",
    )
    modified_shop = copy_shop_with_modified_table(
        odd_shop,
        tmp_path,
        "event_history",
        lambda events: events.filter(pc.field("ts") < cutoff),
    )
    rescored = to_sorted_rows(order_propensity_model(spark, modified_shop, cut=cutoff))
    assert [row[1] for row in rescored] != [row[1] for row in scores]
    assert [row[2] for row in rescored] == [row[2] for row in scores]


@pytest.mark.parametrize("name", ["sample_shop", "odd_shop"])
def test_segments_have_low_within_cluster_variance(spark, request, name):
    shop_dir = request.getfixturevalue(name)
    users = to_sorted_rows(shopper_segments(spark, shop_dir))
    assert [row[:5] for row in users] == query_rows(
        shop_dir,
        """SELECT user_id,
               count(*) FILTER (event_name = 'visit') AS visits,
               count(*) FILTER (event_name = 'add_to_cart') AS adds,
               count(*) FILTER (event_name = 'order_confirmed') AS orders,
               count(*) - visits - adds - orders
           FROM history WHERE user_id <> '' GROUP BY 1""",
    )
    assert len({row[1:] for row in users}) == len({row[1:5] for row in users})
    points = np.log1p([row[1:5] for row in users])
    segments = np.array([row[5] for row in users])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (
        (points - points.mean(0)) ** 2
    ).sum()


def collect_recommendations_and_adds(spark, shop_dir: str) -> tuple[dict, dict, dict]:
    """Return each user's validated recommendations and items added before and after the cutoff."""
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommendations = defaultdict(list)
    for user, item, ts in query_rows(
        shop_dir, "SELECT user_id, item_url, ts FROM history_adds"
    ):
        (train_items if ts < CUTOFF else test_items)[user].add(item)
    for user, rank, item in to_sorted_rows(item_recommendations(spark, shop_dir)):
        recommendations[user].append(item)
        assert rank == len(recommendations[user])
    catalog = set().union(*train_items.values())
    assert recommendations.keys() <= train_items.keys()
    for user, user_items in train_items.items():
        assert len(recommendations[user]) == len(
            set(recommendations[user]) & (catalog - user_items)
        )
        assert len(recommendations[user]) == min(10, len(catalog - user_items))
    return recommendations, train_items, test_items


@pytest.mark.parametrize("name", ["sample_shop", "large_shop"])
def test_recommendations_outperform_popularity_baseline(spark, request, name):
    recommendations, train_items, test_items = collect_recommendations_and_adds(
        spark, request.getfixturevalue(name)
    )
    n_users = Counter(
        item for user_items in train_items.values() for item in user_items
    )
    popular_items = sorted(n_users, key=lambda item: (-n_users[item], item))

    def count_hits(recommender) -> int:
        return sum(
            not test_items[user].isdisjoint(recommender(user)) for user in train_items
        )

    baseline_hits = count_hits(
        lambda user: [item for item in popular_items if item not in train_items[user]][
            :10
        ]
    )
    assert count_hits(recommendations.get) >= 1.2 * baseline_hits


def test_recommendations_match_brute_force_top_k(spark):
    rng = random.Random(5)
    catalog = [f"/{section}/{number}" for section in "abc" for number in range(40)] + [
        " ",
        "bare",
    ]
    samples = (
        rng.choices(catalog, range(1, 123), k=rng.choice([1, 4, 60])) for _ in range(60)
    )
    carts = {
        str(user): list(dict.fromkeys(items)) for user, items in enumerate(samples)
    }
    cooccurrence_counts = defaultdict(Counter)
    category_item_counts = defaultdict(Counter)

    def get_categories(item: str) -> tuple:
        return None, item[: item.rfind("/") + 1]

    def smoothed_share(counts: Counter, item: str) -> float:
        return counts[item] / (counts.total() + 20)

    def score(cart: list[str], item: str) -> float:
        confidences = (
            smoothed_share(cooccurrence_counts[cart_item], item) for cart_item in cart
        )
        category_counts = Counter(
            category for cart_item in cart for category in get_categories(cart_item)
        )
        category_scores = (
            category_counts[category]
            * smoothed_share(category_item_counts[category], item)
            for category in get_categories(item)
        )
        return max(
            sum(confidence for confidence in confidences if confidence >= 0.03),
            *category_scores,
        )

    for cart in carts.values():
        for i, item in enumerate(cart):
            cooccurrence_counts[item].update(
                cart[max(i - 3, 0) : i] + cart[i + 1 : i + 4]
            )
            for category in get_categories(item):
                category_item_counts[category][item] += 1
    timed_payloads = [
        (second, add(user, item))
        for user, cart in carts.items()
        for second, item in enumerate(cart)
    ]
    recommendations = to_sorted_rows(recommend(tapes.events(spark, timed_payloads)))
    for user, cart in carts.items():
        expected_scores = sorted(
            (score(cart, item) for item in category_item_counts[None].keys() - cart),
            reverse=True,
        )
        actual_scores = [
            score(cart, item)
            for row_user, _, item in recommendations
            if row_user == user
        ]
        assert actual_scores == pytest.approx(expected_scores[:10], abs=1e-5)


def test_small_catalog_recommends_all_remaining_items(spark, odd_shop):
    recommendations, _, _ = collect_recommendations_and_adds(spark, odd_shop)
    assert min(map(len, recommendations.values())) < 10


def test_outlier_scores_rank_confirmed_fraud_higher(spark, sample_shop):
    accounts = unusual_behavior_scores(spark, sample_shop)
    scores = dict(to_sorted_rows(accounts.select("user_id", "unusual_score")))
    assert [(user,) for user in scores] == query_rows(
        sample_shop, "SELECT DISTINCT user_id FROM history WHERE user_id <> ''"
    )
    labels = query_rows(sample_shop, "SELECT user_id, verdict FROM verdicts")
    assert (
        area_under_roc(
            (is_fraud, scores[user]) for user, is_fraud in labels if user in scores
        )
        > 0.7
    )


def test_bot_is_top_outlier_by_add_rate(spark):
    timed_payloads = [(0, visit_event(None)), (0, visit_event(""))]
    for i, interval in enumerate([0.1, *range(20, 50)]):
        user = f"shopper-{i}" if i else "script"
        timed_payloads.append((0, visit_event(user, "ads")))
        timed_payloads += [
            ((step + 1) * interval, add(user, f"i{step}")) for step in range(10)
        ]
    users = tapes.make_df(spark, "shop_users", [])
    accounts = score_account_outliers(
        tapes.events(spark, timed_payloads), users
    ).collect()
    *others, top_outlier = sorted(accounts, key=lambda account: account.unusual_score)
    assert (top_outlier.user_id, top_outlier.oddest_trait, len(others)) == (
        "script",
        "add_pace",
        30,
    )
    assert top_outlier.unusual_score > 5 * statistics.median(
        account.unusual_score for account in others
    )
