"""Shopper segmentation by counts of visits, cart adds, orders and other events."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, lit, log1p

from tillstream.functions.events import (
    ADD_TO_CART,
    has_event_name,
    is_order,
    is_visit,
    is_non_empty,
)
from tillstream.models.scoring import build_feature_vector
from tillstream.workspace import has_rows, materialize

_COUNT_COLUMNS = ("n_visits", "n_adds", "n_orders", "n_other")


def segment_shoppers(
    events: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each identified user's event counts and ``segment``, using k-means on the log counts.

    Many users have identical counts, so k-means is fitted on the distinct points, weighted by
    their number of users. This optimizes the same objective on far fewer rows.
    """
    conditions = [is_visit(), has_event_name(ADD_TO_CART), is_order()]
    conditions.append(~(conditions[0] | conditions[1] | conditions[2]))
    user_counts = materialize(
        events.filter(is_non_empty("user_id"))
        .groupBy("user_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in zip(_COUNT_COLUMNS, conditions, strict=True)
            )
        )
    )
    feature_vector = build_feature_vector([log1p(name) for name in _COUNT_COLUMNS])
    weighted_points = materialize(user_counts.groupBy(*_COUNT_COLUMNS).count())
    if not has_rows(weighted_points):
        return user_counts.withColumn("segment", lit(0))

    kmeans = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        weightCol="count",
        predictionCol="segment",
    )
    model = kmeans.fit(weighted_points.withColumn("features", feature_vector))
    return model.transform(user_counts.withColumn("features", feature_vector)).drop(
        "features"
    )
