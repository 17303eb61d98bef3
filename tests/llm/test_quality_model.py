"""Positive-unlabelled learning on points made up for the test."""

import numpy as np

from crease.llm.quality_model import fit_positive_unlabelled, network


def test_good_points_are_told_apart_without_negative_examples():
    rng = np.random.default_rng(5)
    good = lambda n: rng.normal([2, 0], 1, (n, 2))
    bad = lambda n: rng.normal([-2, 0], 1, (n, 2))
    weights = fit_positive_unlabelled(good(200), np.concatenate([good(300), bad(300)]), prior=0.5)
    score = lambda x: network(weights, x)[2]
    assert ((score(good(500)) > 0).mean() + (score(bad(500)) < 0).mean()) / 2 > 0.93
