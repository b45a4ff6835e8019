"""Test Viterbi and forward-backward against brute-force enumeration of all tag paths."""

from itertools import pairwise, product

import numpy as np
import pytest

from rankfolio.llm.crf import Crf, Sequences, TaggedBatch

N_TAGS, N_FEATURES = 3, 6


def make_random_case(seed: int) -> tuple[Crf, Sequences]:
    rng = np.random.default_rng(seed)
    model = Crf(
        *(
            rng.normal(size=size)
            for size in [(N_FEATURES, N_TAGS), (N_TAGS, N_TAGS), N_TAGS]
        )
    )
    model.transitions[0, 2] = model.initial[2] = -np.inf
    bounds = np.cumsum([0, *rng.permutation([0, 1, 2, 3, 5, 5])])
    return model, Sequences(rng.integers(N_FEATURES, size=(2, bounds[-1])), bounds)


def compute_path_scores(model: Crf, features: np.ndarray) -> dict[tuple, float]:
    return {
        path: sum(
            model.weights[token_features, tag].sum()
            for token_features, tag in zip(features.T, path)
        )
        + sum(model.transitions[transition] for transition in pairwise(path))
        + sum(model.initial[tag] for tag in path[:1])
        for path in product(range(N_TAGS), repeat=features.shape[1])
    }


def compute_loss(model: Crf, batch: Sequences, tags: np.ndarray) -> float:
    total = 0.0
    for start, end in pairwise(batch.bounds):
        scores = compute_path_scores(model, batch.features[:, start:end])
        total += (
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(tags[start:end])]
        )
    return total


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    model, batch = make_random_case(seed)
    path_scores = [
        compute_path_scores(model, batch.features[:, start:end])
        for start, end in pairwise(batch.bounds)
    ]
    assert model.decode(batch).tolist() == [
        tag for scores in path_scores for tag in max(scores, key=scores.get)
    ]


def test_gradient_matches_finite_differences():
    model, batch = make_random_case(0)
    tags = make_random_case(1)[0].decode(batch)
    tagged_batch = TaggedBatch(batch, tags)
    assert tagged_batch.rows.tolist() == list(range(N_FEATURES))
    gradient = tagged_batch.gradient(model)
    base_loss = compute_loss(model, batch, tags)
    eps = 1e-6
    for name, values in vars(model).items():
        for index in np.ndindex(values.shape):
            values[index] += eps
            assert (
                compute_loss(model, batch, tags) - base_loss
            ) / eps == pytest.approx(getattr(gradient, name)[index], abs=1e-4)
            values[index] -= eps
