"""Graph algorithms over accounts linked by the email addresses on their orders.

The graph is bipartite: users link to addresses and never to each other, so an address with n users
needs n edges rather than n squared. Each iteration is materialized to shared storage, and the
algorithms run until convergence.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    least,
    lit,
    struct,
    substr,
    when,
    xxhash64,
)

from tillstream.functions.events import is_order, normalized_email, is_non_empty
from tillstream.operators.joins import LookupTable
from tillstream.operators.ordered import union_by_name
from tillstream.workspace import has_rows, materialize

# Node ID prefixes that distinguish users from addresses in the same graph.
_USER_PREFIX = "u"
_ADDRESS_PREFIX = "a"


def address_links(events: DataFrame) -> DataFrame:
    """Return distinct ``user_id`` and ``address`` pairs from orders, with null for invalid addresses."""
    address = when(col("order_email").contains("@"), normalized_email())
    orders = events.filter(is_order() & is_non_empty("user_id"))
    return orders.select("user_id", address.alias("address")).distinct()


def find_account_groups(links: DataFrame) -> DataFrame:
    """Return each user's connected component, identified by its minimum user ID, and its size."""
    links = materialize(links)
    valid_links = links.filter(col("address").isNotNull())
    min_users = LookupTable(
        valid_links.groupBy("address").agg(F.min("user_id").alias("other")), "address"
    )
    edges = min_users.join(valid_links).select(col("user_id").alias("node"), "other")

    users = links.select(col("user_id").alias("node")).distinct()
    members = materialize(
        users.join(connected_components(edges), "node", "left").select(
            col("node").alias("user_id"), coalesce("label", "node").alias("label")
        )
    )
    groups = members.groupBy("label").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return LookupTable(groups, "label").join(members).drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node``, given edges from ``node`` to ``other``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the node
    with the smallest hash among itself and its neighbors. The graph shrinks by a constant factor per
    iteration, so even a long chain takes a logarithmic number of progressively cheaper iterations.
    """
    label_maps: list[LookupTable] = []
    for iteration in count():
        edges = materialize(_symmetrize_edges(edges))
        if not has_rows(edges):
            break
        # Use each seed twice: a hub takes its minimum neighbor's label, then its other neighbors do.
        label_map = LookupTable(
            _min_neighbor_labels(edges, seed=iteration // 2), "node"
        )
        label_maps.append(label_map)
        for _endpoint in range(2):
            edges = label_map.join(edges).select("other", "label").toDF("node", "other")

    if not label_maps:
        return edges.toDF("node", "label")
    labels = label_maps[0].table.toDF("origin", "node")
    for label_map in label_maps[1:]:
        new_label = coalesce("label", "node").alias("node")
        labels = label_map.join(labels, "left").select("origin", new_label)
    return labels.toDF("node", "label")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "other")
    reverse = struct(col("other").alias("node"), col("node").alias("other"))
    non_loop_edges = edges.filter(col("node") != col("other"))
    return non_loop_edges.select(inline(array(forward, reverse))).distinct()


def _min_neighbor_labels(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(col_name: str) -> Column:
        return struct(
            xxhash64(col_name, lit(seed)).alias("rank"), col(col_name).alias("name")
        )

    min_ranked = F.min(least(rank_by_hash("node"), rank_by_hash("other")))
    return edges.groupBy("node").agg(min_ranked["name"].alias("label"))


def _filter_shared_links(links: DataFrame) -> DataFrame:
    """Keep links to addresses shared by multiple users. Most have one user and connect no accounts."""
    shared_addresses = links.groupBy("address").count().filter(col("count") > 1)
    return LookupTable(shared_addresses, "address").join(links, "left_semi")


def compute_shortest_distances(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Return each reachable user's nearest source and distance in links. Ties go to the lowest source ID.

    Chains are contracted first, in a logarithmic number of iterations. Distances then propagate
    from all sources at once, one whole chain per iteration, and only from the frontier of nodes
    whose best path just improved.
    """
    source_nodes = materialize(
        sources.select(_node_id(_USER_PREFIX, "user_id").alias("node"), "user_id")
    )
    links = _filter_shared_links(materialize(links.filter(col("address").isNotNull())))
    endpoints = _node_id(_USER_PREFIX, "user_id").alias("node"), _node_id(
        _ADDRESS_PREFIX, "address"
    ).alias("other")
    contracted_edges = _contract_chains(
        materialize(_symmetrize_edges(links.select(*endpoints))), source_nodes
    )

    def make_path(length: Column, source: Column) -> Column:
        return struct(length.cast("bigint").alias("length"), source.alias("source"))

    best_paths = source_nodes.select(
        "node", make_path(lit(0), col("user_id")).alias("way")
    )
    frontier = best_paths
    while has_rows(frontier):
        extended_path = make_path(col("way.length") + col("length"), col("way.source"))
        candidates = frontier.toDF("end", "way").join(contracted_edges, "end")
        updated_paths = materialize(
            union_by_name(
                best_paths, candidates.select("node", extended_path.alias("offer"))
            )
            .groupBy("node")
            .agg(
                F.min("way").alias("before"),
                least(F.min("way"), F.min("offer")).alias("way"),
            )
        )
        best_paths = updated_paths.drop("before")
        frontier = updated_paths.filter(~col("way").eqNullSafe(col("before"))).drop(
            "before"
        )
    return best_paths.filter(col("node").startswith(_USER_PREFIX)).select(
        substr("node", lit(len(_USER_PREFIX) + 1)).alias("user_id"),
        (col("way.length") / 2).cast("int").alias("n_links"),
        col("way.source").alias("nearest_source"),
    )


def _node_id(prefix: str, col_name: str) -> Column:
    return concat(lit(prefix), col_name)


def _contract_chains(edges: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """For each edge of a ``node``, return the ``end`` and ``length`` of the chain it leads into.

    A chain runs through non-source nodes of degree two. Uses pointer jumping: each iteration
    doubles the length of every path that still has a next hop (``onward``). Cycles with no
    endpoint never finish and are omitted.
    """
    interior_nodes = (
        edges.groupBy(col("node").alias("end"))
        .agg(
            F.count("*").alias("n"),
            F.min("other").alias("one"),
            F.max("other").alias("another"),
        )
        .filter(col("n") == 2)
        .join(source_nodes.select(col("node").alias("end")), "end", "left_anti")
    )
    next_hop = when(col("one") == col("node"), col("another")).otherwise(col("one"))
    paths = (
        edges.withColumn("end", col("other"))
        .join(interior_nodes, "end", "left")
        .select(
            "node", "other", "end", next_hop.alias("onward"), lit(1).alias("length")
        )
    )
    finished_paths, prev_n_active = [], None
    while True:
        paths = materialize(paths)
        finished_paths.append(paths.filter(col("onward").isNull()))
        active_paths = paths.filter(col("onward").isNotNull())
        n_active = active_paths.count()
        if n_active in (0, prev_n_active):
            return union_by_name(*finished_paths).select("node", "end", "length")
        extensions = union_by_name(active_paths, *finished_paths).toDF(
            "end", "onward", "far_end", "beyond", "more"
        )
        paths = active_paths.join(extensions, ["end", "onward"]).select(
            "node",
            "other",
            col("far_end").alias("end"),
            col("beyond").alias("onward"),
            (col("length") + col("more")).alias("length"),
        )
        prev_n_active = n_active
