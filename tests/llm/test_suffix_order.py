"""Suffix arrays and the comparison of passages against brute force, without Spark."""

from collections import Counter

import numpy as np
import pytest

from martkit.llm.repeated_passages import anchored_runs, repeated_starts
from martkit.llm.suffix_order import suffix_order


def test_suffix_order_sorts_all_suffixes():
    rng = np.random.default_rng(3)
    for size in [0, 1, 2, *rng.integers(3, 40, 300)]:
        symbols = rng.integers(0, rng.integers(1, 5), size)
        values = symbols.tolist()
        assert suffix_order(symbols).tolist() == sorted(range(size), key=lambda i: values[i:])


@pytest.mark.parametrize("length", [64, 67, 71, 400])
@pytest.mark.parametrize("letters", [b"abcdefgh ", b"ab"])
def test_repeated_starts_are_those_of_equal_strings(length, letters):
    rng = np.random.default_rng(length)
    base = bytes(rng.choice(list(letters), 1200).tolist())
    anchors, pieces = [], []
    for _ in range(8):
        copy = bytearray(base[rng.integers(50) :])
        copy[rng.integers(len(copy))] = ord("#")
        for first, last, anchor in zip(*anchored_runs(bytes(copy), length)):
            anchors.append(anchor)
            pieces.append(bytes(copy[first : last + length]))
    run, place, again = repeated_starts(np.array(anchors), pieces, length)
    strings = [pieces[r][p : p + length] for r, p in zip(run, place)]
    times = Counter(strings)
    assert again.tolist() == [times[s] > 1 for s in strings]
    assert again.any()
