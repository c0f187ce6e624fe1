"""Executor-side tree training: pack rows into blocks and build residual histograms by node and bin.

Weights and residuals are scaled to integers, so their sums are exact regardless of partitioning.
"""

from __future__ import annotations

import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BINS = 32

_BYTE_VALUES = 256
_COMPARISON_CACHE_SIZE = 2_048
_GC_FREEZE_THRESHOLD = 20_000
_REUSED_BYTES = 16_000_000
# Sized so that row statistics and histogram indices stay in per-core cache while each byte column is aggregated.
_ROWS_PER_RUN = 16_384

# Indexed by node ID: (leaf margin contribution, left child, right child, split feature, threshold).
# Child IDs are -1 for leaves. Children always come after their parent.
Tree = Sequence[tuple[float, int, int, int, float | None]]

# Mixed-radix encoding of each feature's bin within a packed row: (byte index, stride, number of bins).
Layout = Sequence[tuple[int, int, int]]

# A block of training rows: (packed bins, per-row indices into the distinct weights, distinct weights (negative for
# non-clicks), per-tree row sampling bitmasks, margins).
Block = tuple[np.ndarray, np.ndarray, tuple[float, ...], np.ndarray, np.ndarray | float]

# Maps a feature and threshold to a bitmask of the rows that go to the left child.
Comparison = Callable[[int, float], np.ndarray]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chunks(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``target_rows`` rows."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def extract_feature_columns(table: pa.Table) -> np.ndarray:
    """Convert the ``features`` column to a contiguous array of shape (num_features, num_rows)."""
    return np.ascontiguousarray(
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
        .T
    )


def build_byte_layout(thresholds: Sequence[Sequence[float]]) -> Layout:
    """Pack features with few bins into shared bytes, so they are read and aggregated in a single pass."""
    # Thresholds come from a weighted sample, so a feature can have more bins than requested.
    bin_counts = [len(feature_thresholds) + 1 for feature_thresholds in thresholds]
    cardinalities = [1] * len(thresholds)
    layout_by_feature = {}
    for feature, num_bins in sorted(enumerate(bin_counts), key=lambda item: -item[1]):
        byte_index = next(
            byte_index
            for byte_index, cardinality in enumerate(cardinalities)
            if cardinality * max(num_bins, 2) <= _BYTE_VALUES
        )
        layout_by_feature[feature] = byte_index, cardinalities[byte_index], num_bins
        cardinalities[byte_index] *= num_bins
    return [layout_by_feature[feature] for feature in range(len(bin_counts))]


def pack_block(
    table: pa.Table, thresholds: Sequence[Sequence[float]], scale: float
) -> Block:
    """Build a block from a table of ``features``, a signed ``weight`` and sampling mask columns (32 trees each)."""
    layout = build_byte_layout(thresholds)
    packed_bins = np.zeros((len(_byte_cardinalities(layout)), len(table)), np.uint8)
    for (byte_index, stride, _), feature_thresholds, values in zip(
        layout, thresholds, extract_feature_columns(table)
    ):
        packed_bins[byte_index] += (
            np.searchsorted(feature_thresholds, values).astype(np.uint8) * stride
        )
    weights, weight_indices = np.unique(
        np.rint(table["weight"].to_numpy() * scale), return_inverse=True
    )
    mask_columns = (column.to_numpy().view(np.uint32) for column in table.columns[2:])
    sample_masks = np.stack(
        [
            np.packbits(mask_column & (1 << bit) > 0)
            for mask_column in mask_columns
            for bit in range(32)
        ]
    )
    return (
        packed_bins,
        weight_indices.astype(np.min_scalar_type(len(weights))),
        tuple(weights.tolist()),
        sample_masks,
        0.0,
    )


def tree_outputs(trees: Sequence[Tree], columns: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each tree's contribution to the row margins. ``columns`` holds one array per feature."""
    goes_left = _make_cached_comparison(columns.__getitem__)
    num_rows = columns.shape[1]
    return (
        _predict_tree(tree, _compute_node_masks(tree, goes_left, num_rows), num_rows)
        for tree in trees
    )


def advance_block(
    block: Block, layout: Layout, trees: Sequence[Tree], max_masks: int | None = None
) -> Block:
    """Return the block with ``trees`` added to its margins, keeping up to ``max_masks`` later trees' sampling masks."""
    packed_bins, weight_indices, weights, sample_masks, margins = block
    margins = np.full(len(weight_indices), margins)
    goes_left = _make_bin_comparison(packed_bins, layout)
    for tree in trees:
        margins += _predict_tree(
            tree,
            _compute_node_masks(tree, goes_left, len(weight_indices)),
            len(weight_indices),
        )
    return (
        packed_bins,
        weight_indices,
        weights,
        sample_masks[len(trees) :][:max_masks],
        margins,
    )


def compute_node_histograms(
    blocks: Iterable[Block],
    layout: Layout,
    target_nodes: Sequence[tuple[Tree, Sequence[int]]],
    first_tree_index: int,
) -> Iterator[np.ndarray]:
    """Yield partial histograms of sampled row count, weight and residual per feature bin for ``target_nodes``.

    Trees are indexed from ``first_tree_index``. No target node may descend from another. Callers sum the results.
    """
    num_nodes = sum(len(nodes) for _, nodes in target_nodes)
    cardinalities = _byte_cardinalities(layout)
    for weights, block_group in groupby(blocks, lambda block: block[2]):
        accumulator = np.zeros(
            (len(cardinalities), num_nodes, len(weights), _BYTE_VALUES), complex
        )
        for block in block_group:
            _accumulate_block(
                accumulator, block, layout, target_nodes, first_tree_index
            )
        byte_histograms = [
            histogram[..., :cardinality]
            for histogram, cardinality in zip(accumulator, cardinalities)
        ]
        feature_views = (
            byte_histograms[byte_index].reshape(
                num_nodes, len(weights), -1, num_bins, stride
            )
            for byte_index, stride, num_bins in layout
        )
        sums = np.concatenate(
            [np.einsum("nwhbl->nwb", view) for view in feature_views], axis=2
        )
        totals = sums.sum(axis=1)
        yield np.stack([totals.real, np.abs(weights) @ sums.real, totals.imag], axis=1)


def freeze_worker_gc() -> None:
    """Exclude loaded modules from post-task garbage collection, which can take longer than a short task itself."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
        # After freeing an array this large, the C allocator reuses memory for smaller ones instead of calling mmap.
        np.empty(_REUSED_BYTES, np.uint8)


def _byte_cardinalities(layout: Layout) -> list[int]:
    """Return the number of possible values for each byte of a packed row."""
    return list(
        {
            byte_index: stride * num_bins
            for byte_index, stride, num_bins in sorted(layout)
        }.values()
    )


def _accumulate_block(
    histograms: np.ndarray,
    block: Block,
    layout: Layout,
    target_nodes: Sequence[tuple[Tree, Sequence[int]]],
    first_tree_index: int,
) -> None:
    """Accumulate a block into one histogram per byte column, indexed by node, weight and byte value."""
    packed_bins, weight_indices, weights, sample_masks, margins = block
    num_rows = len(weight_indices)
    goes_left = _make_bin_comparison(packed_bins, layout)
    node_offset = 0
    margins = margins if np.ndim(margins) else np.full(num_rows, margins)
    index_dtype = np.min_scalar_type(histograms[0].size)
    for tree_offset, (tree, nodes) in enumerate(target_nodes):
        node_masks = _compute_node_masks(tree, goes_left, num_rows)
        if nodes:
            node_indices, union_mask = _assign_rows_to_nodes(
                [node_masks[node] for node in nodes], num_rows
            )
            sampled_indices = np.flatnonzero(
                np.unpackbits(
                    union_mask & sample_masks[tree_offset], count=num_rows
                ).view(bool)
            )
            for start in range(0, len(sampled_indices), _ROWS_PER_RUN):
                row_indices = sampled_indices[start : start + _ROWS_PER_RUN]
                batch_weight_indices = _take_unchecked(weight_indices, row_indices)
                row_stats = _pack_count_and_residual(
                    np.array(weights),
                    batch_weight_indices,
                    (
                        _take_unchecked(margins, row_indices)
                        if first_tree_index + tree_offset
                        else None
                    ),
                )
                group_offsets = (
                    _take_unchecked(node_indices, row_indices).astype(index_dtype)
                    * len(weights)
                    + batch_weight_indices
                ) * _BYTE_VALUES
                for histogram, column in zip(histograms, packed_bins):
                    np.add.at(
                        histogram[node_offset:].ravel(),
                        (group_offsets + _take_unchecked(column, row_indices)).astype(
                            np.intp
                        ),
                        row_stats,
                    )
            node_offset += len(nodes)
        if tree_offset + 1 < len(target_nodes):
            margins = margins + _predict_tree(tree, node_masks, num_rows)


def _pack_count_and_residual(
    weights: np.ndarray, weight_indices: np.ndarray, margins: np.ndarray | None
) -> np.ndarray:
    """Encode each row as ``complex(1, residual)``, so a single addition accumulates both count and residual.

    The first tree has no ``margins`` and fits the labels as -1 and 1. Later trees fit the negative log-loss gradient.
    """
    row_stats = np.ones(len(weight_indices), complex)
    weight_indices = weight_indices.astype(np.intp)
    if margins is None:
        row_stats.imag = _take_unchecked(weights, weight_indices)
    else:
        row_stats.imag = np.rint(
            _take_unchecked(4 * weights, weight_indices)
            / (
                1
                + np.exp(
                    _take_unchecked(np.copysign(2, weights), weight_indices) * margins
                )
            )
        )
    return row_stats


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds, using ``wrap`` because it is NumPy's fastest mode."""
    return values.take(indices.astype(np.intp, copy=False), mode="wrap")


def _make_cached_comparison(get_column: Callable[[int], np.ndarray]) -> Comparison:
    return lru_cache(_COMPARISON_CACHE_SIZE)(
        lambda feature, threshold: np.packbits(get_column(feature) <= threshold)
    )


def _make_bin_comparison(packed_bins: np.ndarray, layout: Layout) -> Comparison:
    cardinalities = _byte_cardinalities(layout)

    def unpack_bins(feature: int) -> np.ndarray:
        byte_index, stride, num_bins = layout[feature]
        digits = (
            packed_bins[byte_index] // stride if stride > 1 else packed_bins[byte_index]
        )
        # Avoid the modulo operator: NumPy uses SIMD for byte division but not for remainders.
        return (
            digits - digits // num_bins * num_bins
            if stride * num_bins < cardinalities[byte_index]
            else digits
        )

    return _make_cached_comparison(cache(unpack_bins))


def _compute_node_masks(
    tree: Tree, goes_left: Comparison, num_rows: int
) -> list[np.ndarray]:
    """Return one bitmask per node, marking the rows that reach it."""
    node_masks = [np.full((num_rows + 7) // 8, _BYTE_VALUES - 1, np.uint8)] * len(tree)
    for node, (_, left, right, feature, threshold) in enumerate(tree):
        if left >= 0:
            node_masks[left] = node_masks[node] & goes_left(feature, threshold)
            node_masks[right] = node_masks[node] ^ node_masks[left]
    return node_masks


def _assign_rows_to_nodes(
    node_masks: Sequence[np.ndarray], num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's index into the disjoint ``node_masks``, along with the union of those masks."""
    merged_masks = np.array(node_masks)
    bit_planes = []
    while len(merged_masks) > 1:
        merged_masks, odd_masks = merged_masks[::2], merged_masks[1::2]
        bit_planes.append(np.bitwise_or.reduce(odd_masks))
        merged_masks[: len(odd_masks)] |= odd_masks
    node_indices = np.zeros(num_rows, np.min_scalar_type(len(node_masks)))
    for bit_plane in reversed(bit_planes):
        node_indices += node_indices
        node_indices += np.unpackbits(bit_plane, count=num_rows)
    return node_indices, merged_masks[0]


def _predict_tree(
    tree: Tree, node_masks: Sequence[np.ndarray], num_rows: int
) -> np.ndarray:
    leaf_values, leaf_masks = zip(
        *((node[0], mask) for node, mask in zip(tree, node_masks) if node[1] < 0)
    )
    return _take_unchecked(
        np.array(leaf_values), _assign_rows_to_nodes(leaf_masks, num_rows)[0]
    )
