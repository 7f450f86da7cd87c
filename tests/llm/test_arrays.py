"""Tests for the NumPy and Arrow helpers, checked against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillstream.llm.averaging import PARTIALS_SCHEMA, shares, weighted_mean
from tillstream.llm.texts import Words, slice_by_size


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \n\x00é", max_size=40), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    flat_words = [word for text in expected for word in text]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(flat_words, hashes, strict=True)))
        == len(set(flat_words))
        == len(set(hashes))
    )


def test_slice_by_size_fills_slices_and_isolates_oversized_elements():
    slices = slice_by_size(np.array([4, 4, 4, 30, 0, 10]), 10)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]


def test_weighted_mean_uses_per_row_weights(spark):
    weights_a = np.zeros(300)
    weights_b = np.zeros(300)
    weights_a[[0, 299]], weights_b[0] = 1, 3
    partials = [
        shares(np.full((300, 2), 2.0), weights_a),
        shares(np.full((300, 2), 6.0), weights_b),
    ]
    mean = weighted_mean(
        spark.createDataFrame(pa.Table.from_batches(partials), PARTIALS_SCHEMA),
        (300, 2),
    )
    assert mean[[0, 1, 150, 299], 1].tolist() == [5, 0, 0, 2]
