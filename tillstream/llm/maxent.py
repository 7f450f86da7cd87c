"""NumPy implementation of a hashed maximum-entropy language model (Mikolov et al., 2011).

Each token is a word code whose base-``n_classes`` digits form a path through a hierarchical softmax
(Goodman, 2001). The two lowest digits identify its symbol: a class and a member of that class. If
the symbol covers several words, the next digit selects a frequency band and the remaining digits
index the word within the band. The tree is as deep as needed to distinguish all words. A feature is
a set of preceding words, hashed together with the tree node to a row of a fixed-size weight table.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from tillstream.llm.arrays import lengths_to_offsets, mix64

_BATCH_DECISIONS = 2048

_CACHE_LINE_BYTES = 64

# Symbols of the words at these distances are also features, as they stay informative for rare words.
_SYMBOL_FEATURES = (1, 2)


@dataclass(frozen=True)
class MaxEnt:
    """A hashed maximum-entropy model with a hierarchical softmax.

    Each entry in ``features`` lists the distances, in tokens, back to its context words.
    ``factors`` stores the exponentiated weights, so a softmax needs only multiplications.
    ``priors`` holds the distribution over a node's children: one row per class, one for the root,
    one per symbol, and one per number of words remaining in a band. With all weights zero, the
    priors define a unigram model. ``band_sizes`` holds the number of words per symbol and band.
    """

    features: tuple[tuple[int, ...], ...]
    priors: np.ndarray
    factors: np.ndarray
    band_sizes: np.ndarray

    @classmethod
    def unigram(
        cls,
        masses: np.ndarray,
        features: tuple[tuple[int, ...], ...],
        table_bits: int,
        band_sizes: np.ndarray | None = None,
    ) -> "MaxEnt":
        """Build an untrained model from masses by class, symbol and (with ``band_sizes``) band."""
        n = len(masses)
        if band_sizes is None:
            band_sizes = np.tile(np.arange(n) == 0, (n * n, 1)).astype(np.int64)
            masses = masses.reshape(-1, 1) * band_sizes
        band_masses = masses.reshape(-1, n)
        symbol_masses = band_masses.sum(axis=1).reshape(n, n)
        digit_counts = _count_with_last_digit(
            np.arange(n * n + 1)[:, None], np.arange(n), n
        )
        masses = np.maximum(
            np.vstack(
                [symbol_masses, symbol_masses.sum(axis=1), band_masses, digit_counts]
            ),
            1e-12,
        )
        priors = (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(
            features, priors, np.ones((2**table_bits, n), np.float32), band_sizes
        )

    def moved_by(self, delta: np.ndarray | float) -> "MaxEnt":
        """Return a copy with ``delta`` added to its weights."""
        # NumPy scatter updates are fast only on arrays it allocated itself, not on unpickled ones.
        # Align the table to a cache line so that each row spans as few lines as possible.
        buffer = np.empty(self.factors.size + _CACHE_LINE_BYTES, np.float32)
        offset = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
        factors = buffer[offset : offset + self.factors.size].reshape(
            self.factors.shape
        )
        return replace(
            self, factors=np.multiply(self.factors, np.exp(delta), out=factors)
        )

    def change_since(self, baseline: "MaxEnt") -> np.ndarray:
        return np.log(self.factors / baseline.factors)

    def log_probabilities(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability, given the token count of each text."""
        log_probs = np.zeros(len(codes))
        row_offsets = self.factors.shape[1] * np.arange(_BATCH_DECISIONS)
        for token_indices, rows, prior_rows, outcomes in self._levels(codes, lengths):
            numerators, denominators = np.empty((2, len(token_indices)))
            for start in range(0, len(token_indices), _BATCH_DECISIONS):
                batch = slice(start, start + _BATCH_DECISIONS)
                odds = self._odds(rows[:, batch], prior_rows[batch])
                numerators[batch] = odds.take(
                    row_offsets[: len(odds)] + outcomes[batch]
                )
                # Unlike matmul, einsum rounds a row identically at any position in the batch.
                denominators[batch] = np.einsum("ij->i", odds)
            np.add.at(
                log_probs,
                token_indices,
                np.log(np.maximum(numerators / denominators, np.finfo(float).tiny)),
            )
        return log_probs

    def learn(
        self,
        codes: np.ndarray,
        lengths: np.ndarray,
        rate: float,
        usage_counts: np.ndarray,
    ) -> None:
        """Run gradient descent on these texts in place, adding row usage to ``usage_counts``.

        The gradient is the predicted distribution minus the one-hot outcome. A single sample from
        that distribution gives an unbiased estimate, so each step updates two weights per row
        instead of all of them. A row shared by many tokens in a batch moves by at most their mean
        step, so a text that repeats one word cannot destabilize it.
        """
        n_classes = self.factors.shape[1]
        cumsum_matrix = np.tril(np.ones((n_classes, n_classes), np.float32))
        flat_factors = self.factors.ravel()
        rng = np.random.default_rng(len(codes))
        rows, prior_rows, outcomes = self._batches(codes, lengths)
        # Precompute all steps so that the counts and the weight table do not compete for CPU cache.
        batches = zip(
            rows, prior_rows, outcomes, _steps(rows, rate, usage_counts), strict=True
        )
        for rows, prior_rows, outcomes, steps in batches:
            # Use one column per decision so that sampling is vectorized along whole rows.
            cumulative_odds = cumsum_matrix @ self._odds(rows, prior_rows).T
            is_below_draw = cumulative_odds <= cumulative_odds[-1] * rng.random(
                len(outcomes), np.float32
            )
            sampled = is_below_draw.view(np.uint8).sum(
                axis=0, dtype=np.min_scalar_type(n_classes)
            )
            flat_indices = (rows * n_classes + outcomes).astype(np.intp)
            np.multiply.at(flat_factors, flat_indices.ravel(), steps)
            flat_indices += (_divmod(sampled, n_classes)[1] - outcomes).astype(np.intp)
            np.divide.at(flat_factors, flat_indices.ravel(), steps)

    def _batches(
        self, codes: np.ndarray, lengths: np.ndarray
    ) -> list[list[np.ndarray]]:
        """Split the decisions round-robin into batches of weight rows, prior rows and outcomes."""
        token_indices, *fields = zip(*self._levels(codes, lengths), strict=True)
        n_batches = -(-sum(map(len, token_indices)) // _BATCH_DECISIONS)
        return [_split_round_robin(levels, max(n_batches, 1)) for levels in fields]

    def _levels(
        self, codes: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the softmax decisions at each level of the tree.

        A decision consists of a token index, one weight row per feature, a prior row and an outcome.
        """
        contexts = np.stack(list(self._context_rows(codes, lengths)))
        mask = len(self.factors) - 1
        for token_indices, nodes, prior_rows, outcomes in self._decisions(codes):
            level_contexts = (
                contexts
                if len(token_indices) == len(codes)
                else contexts.take(token_indices, axis=1)
            )
            rows = level_contexts + (nodes & mask).astype(np.int32)
            rows &= mask
            yield token_indices, rows, prior_rows, outcomes

    def _decisions(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the indices, nodes, prior rows and outcomes of the tokens that reach each level."""
        n = self.factors.shape[1]
        token_indices = np.arange(len(codes))
        high_digits, symbols = _divmod(codes, n * n)
        classes, members = _divmod(symbols, n)
        yield token_indices, np.zeros_like(token_indices), np.full_like(
            token_indices, n
        ), classes
        yield token_indices, 1 + classes, classes, members

        token_indices = np.flatnonzero((self.band_sizes.sum(axis=1) > 1).take(symbols))
        symbols, (high_digits, digits) = symbols[token_indices], _divmod(
            high_digits[token_indices], n
        )
        nodes = 1 + n + symbols
        sizes = self.band_sizes.take(symbols * n + digits)
        yield token_indices, nodes, nodes, digits
        while len(unresolved := np.flatnonzero(sizes > 1)):
            nodes = (
                mix64((nodes * n + digits)[unresolved].view(np.uint64)) >> 16
            ).view(np.int64)
            token_indices = token_indices[unresolved]
            sizes = sizes[unresolved]
            high_digits, digits = _divmod(high_digits[unresolved], n)
            yield token_indices, nodes, 1 + n + n * n + np.minimum(sizes, n * n), digits
            sizes = _count_with_last_digit(sizes, digits, n)

    def _context_rows(
        self, codes: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each feature's weight row for every token. Texts are left-padded with hash 0."""
        n_rows, n_classes = self.factors.shape
        starts = lengths_to_offsets(lengths)[:-1]

        def lag(values: np.ndarray, distance: int, fill_value: int) -> np.ndarray:
            values = np.roll(values, distance)
            for position in range(distance):
                values[starts[lengths > position] + position] = fill_value
            return values

        word_hashes = mix64(codes.astype(np.uint64))
        for feature_index, distances in enumerate(self.features):
            hashes = np.broadcast_to(np.uint64(feature_index), len(codes))
            for distance in distances:
                hashes = mix64(hashes + lag(word_hashes, distance, 0))
            yield hashes.astype(np.int32) & (n_rows - 1)

        _, symbols = _divmod(codes, n_classes**2)
        hashes = np.append(
            mix64(np.arange(n_classes**2, dtype=np.uint64)), np.uint64(0)
        )
        for feature_index, distance in enumerate(_SYMBOL_FEATURES, len(self.features)):
            rows = mix64(hashes + feature_index).astype(np.int32) & (n_rows - 1)
            yield lag(rows.take(symbols), distance, rows[-1])

    def _odds(self, rows: np.ndarray, prior_rows: np.ndarray) -> np.ndarray:
        """Return each decision's softmax numerators. Clip mode only serves to skip bounds checks."""
        odds = self.priors.take(prior_rows, axis=0)
        for feature_rows in rows:
            odds *= self.factors.take(feature_rows, axis=0, mode="clip")
        return odds


def _split_round_robin(
    arrays: tuple[np.ndarray, ...], n_batches: int
) -> list[np.ndarray]:
    """Concatenate along the last axis and split it round-robin, using a single transpose."""
    *shape, _ = arrays[0].shape
    n_items = sum(array.shape[-1] for array in arrays)
    padding = np.zeros((*shape, -n_items % n_batches), np.int32)
    padded = np.concatenate([*arrays, padding], axis=-1, dtype=np.int32).reshape(
        *shape, -1, n_batches
    )
    batches = np.ascontiguousarray(padded.swapaxes(-1, -2))
    return [
        batches[..., i, : len(range(i, n_items, n_batches))] for i in range(n_batches)
    ]


def _steps(
    batches: list[np.ndarray], rate: float, usage_counts: np.ndarray
) -> list[np.ndarray]:
    """Return the multiplicative step for each use of a row, damped by the row's count in its batch.

    Also increments ``usage_counts`` in place.
    """
    counts = np.zeros(len(usage_counts), np.int32)
    steps = []
    for batch in batches:
        rows = batch.astype(np.intp).ravel()
        previous_counts = counts.take(rows)
        np.add.at(counts, rows, np.int32(1))
        batch_counts = (counts.take(rows) - previous_counts).astype(np.float32)
        steps.append(np.exp(1 / (1 / rate + batch_counts)))
    usage_counts += counts
    return steps


def _divmod(numbers: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute divmod without modulo, which in NumPy is much slower than division by a constant."""
    quotients = numbers // base
    return quotients, numbers - quotients * base


def _count_with_last_digit(
    n_words: np.ndarray, digit: np.ndarray, base: int
) -> np.ndarray:
    """Count the integers in ``range(n_words)`` whose last digit in ``base`` is ``digit``."""
    return (n_words - digit + base - 1) // base
