"""Channel attribution by removal effect in a first-order Markov chain of users' first journeys.

Removing a channel loses exactly the converting paths that pass through it. Let A be the diagonal
matrix of visit counts per channel minus the matrix of transition counts between channels. Take row
c of the inverse of A and normalize it so that entry c is 1. Its dot product with the per-channel
counts of transitions to an order is the number of orders lost by removing c.

Each task computes these rows for one block of channels with a sparse iterative solver. Time and
memory scale with the number of observed transitions, and the dense matrix is never built.
"""

from collections import deque
from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    when,
)

from tillstream.session import register_pickle_by_value, get_shuffle_partitions
from tillstream.workspace import materialize, compute_aggregates

register_pickle_by_value(__name__)

# Removal effects and solver residuals below these thresholds are treated as numerical noise.
_MIN_EFFECT = 1e-9
_RESIDUAL_TOLERANCE = 1e-15

_CHANNELS_PER_TASK = 128
_CHANNELS_PER_SOLVE = 8
_MAX_SEARCH_DIRECTIONS = 8


def compute_removal_effects(steps: DataFrame) -> DataFrame:
    """Compute ``removal_effect`` and ``credited_orders`` per channel from ``build_journey_steps`` output."""
    has_visit = coalesce("previous", "channel").isNotNull()
    first_journey_steps = steps.filter((col("journey_no") == 0) & has_visit)
    transitions = materialize(
        first_journey_steps.groupBy("previous", "channel").count()
    )
    chain_stats = compute_aggregates(
        transitions,
        n_channels=count_distinct("channel"),
        n_orders=F.sum(when(col("channel").isNull(), col("count"))),
    )
    n_target_blocks = max(ceil(chain_stats.n_channels / _CHANNELS_PER_TASK), 1)
    n_blocks = min(n_target_blocks, get_shuffle_partitions(steps.sparkSession))

    def solve_block(key: tuple, block_transitions: pa.Table) -> pa.Table:
        return _compute_lost_orders(
            block_transitions, slice(key[0].as_py(), None, n_blocks)
        )

    lost_orders = materialize(
        transitions.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(solve_block, "marketing_channel string, n_lost double")
    )
    lost_fraction = col("n_lost") / (chain_stats.n_orders or 1)
    effect = when(lost_fraction >= _MIN_EFFECT, lost_fraction).otherwise(0.0)
    total_effect = compute_aggregates(lost_orders, total=F.sum(effect)).total
    credited_orders = effect * (
        chain_stats.n_orders / total_effect if total_effect else 0.0
    )
    return lost_orders.select(
        "marketing_channel",
        effect.alias("removal_effect"),
        credited_orders.alias("credited_orders"),
    )


def _compute_lost_orders(transitions: pa.Table, block: slice) -> pa.Table:
    """Compute the orders lost by removing each channel in the block.

    A null ``previous`` is the start state, and a null ``channel`` is the order.
    """
    channel_names = transitions["channel"].drop_null().unique().sort()
    source, target = (
        pc.index_in(transitions[col_name], channel_names).fill_null(-1).to_numpy()
        for col_name in ("previous", "channel")
    )
    counts = transitions["count"].to_numpy().astype(float)
    order_counts = np.bincount(
        source[target < 0], counts[target < 0], len(channel_names)
    )

    # Self-transitions cancel out of A. Scaling A to a unit diagonal speeds up convergence.
    is_inbound = (target >= 0) & (source != target)
    scale = (
        np.bincount(target[is_inbound], counts[is_inbound], len(channel_names)) ** -0.5
    )
    off_diagonal = np.flatnonzero(is_inbound & (source >= 0))
    off_diagonal = off_diagonal[
        np.lexsort((source[off_diagonal], target[off_diagonal]))
    ]
    source, target = source[off_diagonal], target[off_diagonal]
    weights = counts[off_diagonal] * scale[source] * scale[target]
    unique_targets, offsets = np.unique(target, return_index=True)

    def apply_matrix(vectors: np.ndarray) -> np.ndarray:
        product = vectors.copy()
        product[:, unique_targets] -= np.add.reduceat(
            vectors.take(source, 1) * weights, offsets, axis=1
        )
        return product

    channel_indices = np.arange(len(channel_names))[block]
    n_lost = []
    for batch in np.array_split(
        channel_indices, ceil(len(channel_indices) / _CHANNELS_PER_SOLVE)
    ):
        unit_vectors = (np.arange(len(channel_names)) == batch[:, None]).astype(float)
        inverse_rows = _solve_conjugate_residual(apply_matrix, unit_vectors) * scale
        n_lost.extend(
            inverse_rows @ order_counts / np.vecdot(inverse_rows, unit_vectors)
        )
    return pa.table(
        {"marketing_channel": channel_names.take(channel_indices), "n_lost": n_lost}
    )


def _solve_conjugate_residual(
    apply_matrix: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``x @ A = rhs`` row by row using generalized conjugate residuals (Eisenstat et al., 1983).

    No channel has more outbound than inbound transitions, and every journey terminates. The
    symmetric part of the matrix is therefore positive definite, which guarantees convergence.
    """
    solution = np.zeros_like(rhs)
    residuals = rhs.copy()
    history = deque(maxlen=_MAX_SEARCH_DIRECTIONS)
    while (
        is_unconverged := np.abs(residuals).max(axis=1, keepdims=True)
        > _RESIDUAL_TOLERANCE
    ).any():
        direction = residuals * is_unconverged
        product = apply_matrix(direction)
        for prev_direction, prev_product in history:
            projection = np.vecdot(product, prev_product)[:, None]
            direction -= projection * prev_direction
            product -= projection * prev_product
        norm = np.where(
            is_unconverged, np.linalg.norm(product, axis=1, keepdims=True), 1
        )
        direction = direction / norm
        product = product / norm
        step_size = np.vecdot(residuals, product)[:, None]
        solution += step_size * direction
        residuals -= step_size * product
        history.append((direction, product))
    return solution
