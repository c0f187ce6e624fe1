"""Tests for vectorized word class assignment on synthetic sequences of word IDs."""

from unittest.mock import patch

import numpy as np
import pytest

from bidloom.llm import word_classes
from bidloom.llm.word_classes import find_best_classes, log_likelihood


def count_pairs(left_ids, right_ids, shape):
    counts = np.zeros(shape)
    np.add.at(counts, (left_ids, right_ids), 1)
    return counts


def count_class_bigrams(sequence, assignments, num_classes):
    return count_pairs(
        assignments[sequence],
        assignments[np.roll(sequence, -1)],
        (num_classes, num_classes),
    )


def compute_best_classes(sequence, assignments, num_classes):
    differs = sequence != np.roll(sequence, -1)
    left = sequence[differs]
    right = np.roll(sequence, -1)[differs]
    shape = (len(assignments), num_classes)
    next_counts = count_pairs(left, assignments[right], shape)
    prev_counts = count_pairs(right, assignments[left], shape)
    self_counts = np.bincount(sequence[~differs], minlength=len(assignments)).astype(
        float
    )
    return find_best_classes(
        count_class_bigrams(sequence, assignments, num_classes),
        assignments,
        next_counts,
        prev_counts,
        self_counts,
    )


def test_best_classes_match_brute_force():
    rng = np.random.default_rng(2)
    sequence = rng.zipf(1.3, 2_000) % 400
    assignments = np.append(0, rng.integers(1, 6, 399))
    for word_id, best_class in enumerate(
        compute_best_classes(sequence, assignments, 6)[1:], 1
    ):
        candidates = (
            np.where(np.arange(400) == word_id, target, assignments)
            for target in range(1, 6)
        )
        likelihoods = [
            log_likelihood(count_class_bigrams(sequence, candidate, 6))
            for candidate in candidates
        ]
        assert likelihoods[best_class - 1] == pytest.approx(max(likelihoods), abs=1e-8)


def test_rare_words_skip_log_terms_for_non_adjacent_classes():
    rng = np.random.default_rng(3)
    vocab_size = 20_000
    num_classes = 64
    assignments = np.append(0, rng.integers(1, num_classes, vocab_size - 1))
    with patch.object(
        word_classes, "_n_log_n", side_effect=word_classes._n_log_n
    ) as n_log_n_spy:
        compute_best_classes(rng.permutation(vocab_size), assignments, num_classes)
    assert (
        sum(np.size(call.args[0]) for call in n_log_n_spy.call_args_list)
        < vocab_size * num_classes / 4
    )
