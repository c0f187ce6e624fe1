import numpy as np
import pyarrow as pa
import pytest

from bidloom.llm.word_classes import class_pairs, log_likelihood
from bidloom.llm.word_pairs import BlockLayout, BigramCounts

WORDS, CLASSES = 25, 5


def test_exchange_keeps_exact_counts_and_reaches_same_local_optimum_across_layouts(
    spark,
):
    rng = np.random.default_rng(1)
    texts = [np.append(rng.zipf(1.3, 150) % WORDS, 0) for _ in range(3)]
    dense_counts = np.zeros((WORDS, WORDS))
    for text in texts:
        np.add.at(dense_counts, (np.roll(text, 1), text), 1)
    initial_assignments = np.append(0, rng.integers(1, CLASSES, WORDS - 1)).astype(
        np.uint8
    )

    def run_exchange(layout):
        bigrams = BigramCounts.summed(
            spark.createDataFrame(pa.concat_tables(map(layout.count, texts))), layout
        )
        return bigrams.exchange(
            initial_assignments,
            bigrams.class_pairs(initial_assignments, CLASSES),
            max_sweeps=50,
        )

    assignments, class_bigrams = run_exchange(
        BlockLayout.of(WORDS, dense_counts.sum(), tasks=1)
    )
    assert np.array_equal(
        class_bigrams, class_pairs(dense_counts, assignments, CLASSES)
    )
    candidates = (
        np.where(np.arange(WORDS) == word, target, assignments)
        for word in range(1, WORDS)
        for target in range(1, CLASSES)
    )
    best_likelihood = max(
        log_likelihood(class_pairs(dense_counts, candidate, CLASSES))
        for candidate in candidates
    )
    assert best_likelihood == pytest.approx(log_likelihood(class_bigrams))
    assert np.array_equal(
        assignments,
        run_exchange(BlockLayout.of(WORDS, dense_counts.sum(), tasks=40))[0],
    )
