"""Exchange algorithm (Kneser and Ney, 1993): cluster words to maximise the likelihood of a class bigram model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from bidloom.llm.arrays import lengths_to_offsets

# Gains below this fraction of the log-likelihood terms are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-15
_WORD_BATCH_SIZE = 256


def exchange_clustering(pairs: np.ndarray, classes: int, max_sweeps: int) -> np.ndarray:
    """Assign each unit to a class, where ``pairs[i, j]`` counts how often unit ``i`` is followed by unit ``j``.

    Unit 0 is the document boundary and the only member of class 0. Other units are initialised round-robin across
    the remaining classes, then reassigned one at a time to maximise the likelihood until a sweep changes nothing.
    """
    assignments = np.append(0, 1 + np.arange(len(pairs) - 1) % (classes - 1))
    class_bigrams = class_pairs(pairs, assignments, classes)
    counts = pairs.sum(axis=1)
    for _ in range(max_sweeps):
        previous_assignments = assignments.copy()
        for unit in np.flatnonzero(counts[1:]) + 1:
            current_class = assignments[unit]
            self_count = pairs[unit, unit]
            right_counts, left_counts = (
                np.bincount(assignments, neighbour_counts, classes)
                for neighbour_counts in (pairs[unit], pairs[:, unit])
            )
            right_counts[current_class] -= self_count
            left_counts[current_class] -= self_count
            _add_unit(
                class_bigrams, current_class, -right_counts, -left_counts, -self_count
            )
            assignments[unit] = 1 + np.argmax(
                _compute_gains(class_bigrams, right_counts, left_counts, self_count)[1:]
            )
            _add_unit(
                class_bigrams, assignments[unit], right_counts, left_counts, self_count
            )
        if np.array_equal(previous_assignments, assignments):
            break
    return assignments


def class_pairs(pairs: np.ndarray, assignments: np.ndarray, classes: int) -> np.ndarray:
    """Aggregate unit bigram counts into a class bigram count matrix."""
    membership = np.eye(classes)[assignments]
    return membership.T @ pairs @ membership


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training corpus log-likelihood."""
    return _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(axis=1)).sum()


def find_best_classes(
    class_bigrams: np.ndarray,
    assignments: np.ndarray,
    right_counts: np.ndarray,
    left_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood class for each word, holding all other assignments fixed.

    ``right_counts`` and ``left_counts`` count each word's neighbours by class, excluding the self-bigrams in
    ``self_counts``. A word moves only to a strictly better class, and no word enters or leaves class 0.
    """
    word_indices = np.arange(len(assignments))
    class_totals = class_bigrams.sum(axis=1)
    diagonal = class_bigrams.diagonal()
    counts = right_counts.sum(axis=1) + self_counts
    unique_counts, inverse_indices = np.unique(counts, return_inverse=True)
    gains = (-2 * _n_log_n_delta(class_totals, unique_counts[:, None])).take(
        inverse_indices, axis=0
    )
    flat_indices = np.flatnonzero(
        (right_counts > 0) | (left_counts > 0) | (self_counts > 0)[:, None]
    )
    row_indices, class_ids = np.divmod(flat_indices, len(class_bigrams))
    updated_diagonal = diagonal.take(class_ids) + (
        right_counts[row_indices, class_ids]
        + left_counts[row_indices, class_ids]
        + self_counts.take(row_indices)
    )
    gains.put(
        flat_indices,
        gains.take(flat_indices)
        + (_n_log_n(updated_diagonal) - _n_log_n(diagonal).take(class_ids)),
    )
    baseline_gains = 2 * _n_log_n_delta(
        class_totals[assignments], -counts
    ) - _n_log_n_delta(
        diagonal[assignments],
        -right_counts[word_indices, assignments]
        - left_counts[word_indices, assignments]
        - self_counts,
    )
    for pairs, neighbour_counts, opposite_counts in (
        (class_bigrams, right_counts, left_counts),
        (class_bigrams.T, left_counts, right_counts),
    ):
        _add_cross_class_gains(
            gains, baseline_gains, pairs, assignments, neighbour_counts
        )
        row_indices = np.flatnonzero(neighbour_counts[word_indices, assignments])
        gains[row_indices] += _n_log_n_delta(
            pairs.T[assignments[row_indices]] - opposite_counts[row_indices],
            neighbour_counts[row_indices, assignments[row_indices]][:, None],
        )
    gains[word_indices, assignments] = baseline_gains + _ROUNDING_TOLERANCE * _n_log_n(
        class_totals.sum()
    )
    return np.where(assignments == 0, 0, 1 + gains[:, 1:].argmax(axis=1)).astype(
        assignments.dtype
    )


def _add_cross_class_gains(
    gains: np.ndarray,
    baseline_gains: np.ndarray,
    pairs: np.ndarray,
    assignments: np.ndarray,
    neighbour_counts: np.ndarray,
) -> None:
    """Add, in place, the gains from each word's neighbours on one side that are outside its current class.

    Most words have neighbours in only a few classes, and the gains for a (class, count) pair are shared by all words.
    """
    has_neighbour = neighbour_counts > 0
    has_neighbour[np.arange(len(assignments)), assignments] = False
    row_indices, class_ids = np.divmod(np.flatnonzero(has_neighbour), len(pairs))
    counts = neighbour_counts[row_indices, class_ids]
    flat_indices = (
        assignments.astype(np.intp).take(row_indices) * len(pairs) + class_ids
    )
    terms = _n_log_n(pairs)
    removal_losses = terms.take(flat_indices) - _n_log_n(
        pairs.take(flat_indices) - counts
    )
    baseline_gains[:] = np.bincount(
        np.append(np.arange(len(assignments)), row_indices),
        np.append(baseline_gains, removal_losses),
    )

    encoded_keys = pa.array(
        counts.astype(np.int64) * len(pairs) + class_ids
    ).dictionary_encode()
    key_counts, key_classes = np.divmod(encoded_keys.dictionary.to_numpy(), len(pairs))
    gain_lookup = (
        _n_log_n(pairs.T[key_classes] + key_counts[:, None]) - terms.T[key_classes]
    )
    gain_lookup[np.arange(len(gain_lookup)), key_classes] = 0
    _add_rows(
        gains,
        gain_lookup,
        encoded_keys.indices.to_numpy(),
        np.bincount(row_indices, minlength=len(assignments)),
    )


def _add_rows(
    gains: np.ndarray, table: np.ndarray, row_indices: np.ndarray, lengths: np.ndarray
) -> None:
    """Add the ``table`` rows in each word's segment of ``row_indices`` to its gains, in batches that fit CPU cache."""
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    for start in range(0, np.count_nonzero(lengths), _WORD_BATCH_SIZE):
        word_indices = order[start : start + _WORD_BATCH_SIZE]
        batch_gains = gains.take(word_indices, axis=0)
        batch_offsets = offsets[word_indices]
        for step, num_active in enumerate(
            np.searchsorted(
                -lengths[word_indices], -np.arange(lengths[word_indices[0]])
            )
        ):
            batch_gains[:num_active] += table.take(
                row_indices.take(batch_offsets[:num_active] + step), axis=0
            )
        gains[word_indices] = batch_gains


def _add_unit(
    class_bigrams: np.ndarray,
    target_class: int,
    right_counts: np.ndarray,
    left_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[target_class] += right_counts
    class_bigrams[:, target_class] += left_counts
    class_bigrams[target_class, target_class] += self_count


def _compute_gains(
    class_bigrams: np.ndarray,
    right_counts: np.ndarray,
    left_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Compute the log-likelihood gain from adding an unassigned unit to each class."""
    current_terms = _n_log_n(class_bigrams)
    row_gains = _n_log_n(class_bigrams + right_counts) - current_terms
    column_gains = _n_log_n(class_bigrams + left_counts[:, None]) - current_terms
    within_class_gains = (
        _n_log_n(class_bigrams.diagonal() + right_counts + left_counts + self_count)
        - current_terms.diagonal()
    )
    class_totals = class_bigrams.sum(axis=1) + left_counts
    size_penalty = _n_log_n(class_totals + right_counts.sum() + self_count) - _n_log_n(
        class_totals
    )
    cross_class_gains = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + column_gains.sum(axis=0)
        - column_gains.diagonal()
    )
    return cross_class_gains + within_class_gains - 2 * size_penalty


def _n_log_n_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + delta) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
