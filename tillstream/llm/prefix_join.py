"""Jaccard similarity join within one tile, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Tokens in every set follow the same global order, rarest first. If two sets meet the similarity
threshold, their base prefixes share at least one token, and prefixes extended by ``k - 1`` tokens
share at least ``k``. A longer prefix reads more inverted index entries but leaves fewer candidates
to verify, so ``k`` is chosen per set.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillstream.llm.arrays import expand_indices, lengths_to_offsets

MAX_MATCHES = 8


def choose_required_matches(
    posting_lengths: np.ndarray, base_prefix_length: int, n_partners: int, size: int
) -> int:
    """Return the number of required prefix matches ``k`` that minimizes the estimated cost.

    ``posting_lengths`` holds the posting list length of each token in the longest prefix, whose
    first ``base_prefix_length`` tokens form the base prefix. Each candidate accounts for ``k`` of
    the entries read and costs ``size`` to verify.
    """
    n_entries = np.cumsum(posting_lengths)[base_prefix_length - 1 :]
    n_candidates = np.minimum(n_entries / np.arange(1, len(n_entries) + 1), n_partners)
    return 1 + int(np.argmin(n_entries + n_candidates * size))


@dataclass
class Tile:
    """A group of sets of the given ``sizes``, storing only the last ``n_shared`` ``tokens`` of each.

    The omitted tokens are unique to their set. ``n_plain`` is the number of stored tokens in each
    set's base prefix, and ``is_owned`` flags the ones assigned to this tile. A pair can appear in
    many tiles, so to avoid duplicates only the tile that owns its rarest common token emits it.
    """

    percent: int
    sizes: np.ndarray
    n_shared: np.ndarray
    tokens: np.ndarray
    n_plain: np.ndarray
    is_owned: np.ndarray

    def __post_init__(self):
        vocabulary, self.tokens = np.unique(self.tokens, return_inverse=True)
        self._starts, self._plain_starts = lengths_to_offsets(
            self.n_shared
        ), lengths_to_offsets(self.n_plain)
        self._is_marked = np.zeros(len(vocabulary), bool)

        set_ids, positions = expand_indices(
            np.minimum(self.n_plain + MAX_MATCHES - 1, self.n_shared)
        )
        indexed_tokens = self.tokens[self._starts[set_ids] + positions]
        token_order = np.argsort(indexed_tokens)
        self._owners, self._places = set_ids[token_order], positions[token_order]
        self._list_lengths = np.bincount(indexed_tokens, minlength=len(vocabulary))
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def links(self, n_left: int | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe set with its higher-indexed matches and their intersection sizes.

        If ``n_left`` is given, join the first ``n_left`` sets to the rest instead of self-joining.
        """
        for probe in range(len(self.sizes) - 1 if n_left is None else n_left):
            candidates = self._candidates(
                probe, probe + 1 if n_left is None else n_left
            )
            if len(candidates):
                overlaps = self._overlaps(probe, candidates)
                is_match = overlaps >= self._needed(probe, candidates)
                yield probe, candidates[is_match], overlaps[is_match]

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[self._starts[set_id] : self._starts[set_id + 1]]

    def _needed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        combined_sizes = self.sizes[probe] + self.sizes[candidates]
        return -(-self.percent * combined_sizes // (100 + self.percent))

    def _candidates(self, probe: int, min_set_id: int) -> np.ndarray:
        tokens = self._tokens_of(probe)
        base_prefix_length = self.n_plain[probe]
        posting_lengths = self._list_lengths[
            tokens[: base_prefix_length + MAX_MATCHES - 1]
        ]
        n_required = choose_required_matches(
            posting_lengths - 1, base_prefix_length, len(self.sizes) - 1, len(tokens)
        )

        probe_positions, posting_offsets = expand_indices(
            posting_lengths[: base_prefix_length + n_required - 1]
        )
        entries = self._list_starts[tokens[probe_positions]] + posting_offsets
        set_ids = self._owners[entries]
        positions = self._places[entries]
        is_eligible = (set_ids >= min_set_id) & (
            positions < self.n_plain[set_ids] + n_required - 1
        )
        candidates, first_hit, n_hits = np.unique(
            set_ids[is_eligible], return_index=True, return_counts=True
        )

        probe_pos = probe_positions[is_eligible][first_hit]
        candidate_pos = positions[is_eligible][first_hit]
        n_remaining = np.minimum(
            len(tokens) - probe_pos, self.n_shared[candidates] - candidate_pos
        )
        can_match = (n_hits >= n_required) & (
            n_remaining >= self._needed(probe, candidates)
        )
        can_match &= probe_pos < base_prefix_length
        return candidates[can_match][
            self.is_owned[self._plain_starts[probe] + probe_pos[can_match]]
        ]

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        candidate_indices, positions = expand_indices(self.n_shared[candidates])
        self._is_marked[self._tokens_of(probe)] = True
        is_common = self._is_marked[
            self.tokens[self._starts[candidates][candidate_indices] + positions]
        ]
        self._is_marked[self._tokens_of(probe)] = False
        return np.bincount(candidate_indices[is_common], minlength=len(candidates))
