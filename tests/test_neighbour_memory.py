"""Tests for per-task memory usage when ranking neighbours."""

import tracemalloc

import numpy as np

from counterhand.operators.neighbours import Nearest


def test_peak_memory_is_bounded_for_equidistant_points():
    points = np.random.default_rng(1).choice([-1.0, 1.0], (2_000, 128))
    tracemalloc.start()
    indices, distances = Nearest(5, 128).among(np.zeros((50, 128)), points)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (indices == np.arange(5)).all() and (distances == 128).all()
    assert peak_bytes < 10 * points.nbytes
