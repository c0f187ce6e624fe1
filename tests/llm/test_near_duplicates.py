import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bidloom.llm.components import connected_components
from bidloom.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from bidloom.llm.signatures import MultiIndex, ShingleSets
from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_words,
    words_of,
)


def shingles(text):
    words = words_of(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def connected_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def brute_force_duplicate_groups(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = connected_component_roots(range(len(texts)), edges)
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    }


def make_edge_case_texts():
    rng = random.Random(3)
    common_doc = generate_words(rng, 120)
    boilerplate = generate_words(rng, 80)
    chain_doc = generate_words(rng, 200)
    long_doc = generate_words(rng, 60_000)
    texts = [
        apply_random_edits(rng, common_doc, rng.randint(1, 4)) for _ in range(150)
    ] + [common_doc[:100]] * 30
    texts += [boilerplate + generate_words(rng, rng.randint(8, 40)) for _ in range(60)]
    for _ in range(25):
        texts.append(chain_doc := apply_random_edits(rng, chain_doc, 4))
    texts += [
        long_doc,
        long_doc[3_000:],
        *(generate_words(rng, rng.randint(1, 90)) for _ in range(30)),
    ]
    for words in (generate_words(rng, 104) for _ in range(10)):
        texts += [words, words[:79], words[-78:]]
    texts = [
        *map(" ".join, texts),
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords ",
        "two words two",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_texts", [1_000, 12])
def test_groups_match_brute_force_pairwise_comparison(spark, request, block_texts):
    if block_texts < 100:
        request.getfixturevalue("as_if_large")
    texts = make_edge_case_texts()
    groups = collect_by_id(
        near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(block_texts=block_texts)
        )
    )
    assert {
        doc_id: tuple(row) for doc_id, row in groups.items()
    } == brute_force_duplicate_groups(texts)


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (None, "a b", 1, 1),
        (4, "a b", 1, 1),
        (4, "a b", 1, 1),
        (6, "A b", None, 2),
        (6, "A b", None, 2),
    ]
    groups_df = near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string, node int, kept int")
    )
    expected = [
        (None, 1, None, True),
        (4, 1, 4, True),
        (4, 1, 4, True),
        (6, 1, 4, False),
        (6, 1, 4, False),
    ]
    assert list(map(tuple, groups_df.orderBy("doc_id").collect())) == expected


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(chunks=4, width=6, errors=2, bits=2)]
)
def test_signatures_within_max_distance_share_a_key_for_any_error_positions(
    spark, index
):
    rng = random.Random(4)
    chunks = (
        range(start, start + index.width)
        for start in range(0, index.symbols, index.width)
    )
    evenly_spread_errors = [
        position for chunk in chunks for position in rng.sample(chunk, index.errors + 1)
    ]
    error_patterns = [
        [],
        evenly_spread_errors,
        *(rng.sample(evenly_spread_errors, index.max_distance) for _ in range(20)),
    ]
    error_patterns += [
        rng.sample(range(index.symbols), index.max_distance) for _ in range(20)
    ]
    rows = [
        (number, [int(position in pattern) for position in range(index.symbols)])
        for number, pattern in enumerate(error_patterns)
    ]
    keyed_rows = index.keyed(
        spark.createDataFrame(rows, "number int, signature array<smallint>")
    ).collect()
    reference_keys = {row.key for row in keyed_rows if row.number == 0}
    assert {row.number for row in keyed_rows if row.key in reference_keys} == set(
        range(len(error_patterns))
    ) - {1}


def test_signature_distances_follow_binomial_distribution_assumed_by_miss_rate():
    rng = random.Random(5)
    texts = [
        " ".join(part)
        for words in (generate_words(rng, 104) for _ in range(1_000))
        for part in (words, words[:79])
    ]
    signatures = MultiIndex().signatures(ShingleSets.of(pa.array(texts), 5).minima(160))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert (distances.mean(), distances.std()) == pytest.approx(
        (40, np.sqrt(30)), abs=0.5
    )


def test_connected_components_handles_long_path_star_and_duplicate_edges(spark):
    path = random.Random(6).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (600, 601),
        (601, 600),
        (700, 700),
    ]
    component_rows = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    ).collect()
    expected = connected_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, component_rows)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
