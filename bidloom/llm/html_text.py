"""Extract the main text of web pages with a recurrent block labeller (based on Leonhardt, Anand and Khosla, 2020).

A page is a sequence of leaf blocks. Each block is encoded as a vector of its hashed tag path, hashed words and shape
features. A bidirectional LSTM then classifies each block as main text or boilerplate, using the whole page as context.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from bidloom.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)
from bidloom.llm.html_blocks import HINT_BITS, PATH_BITS, Block, BlockParser
from bidloom.llm.html_examples import LayoutGenerator, labels_from_markup
from bidloom.llm.lstm import BiLstm
from bidloom.llm.sampling import bounded_sample
from bidloom.session import create_literal_df

_TAG_BINS, _WORD_BINS, _SHAPE_VALUES = 32, 32, 8
_INPUT_SIZE = PATH_BITS + _TAG_BINS + _WORD_BINS + _SHAPE_VALUES
_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)
_BATCH_PAGES = 32
_LEARNING_RATE = 0.02
# Maximum sequence length for backpropagation. Longer pages are split into several training sequences.
_TRAINING_BLOCKS = 64
_FILLER_TEXT = "Some words stand in for prose, where no page has any. " * 6


@dataclass(frozen=True)
class LabellerConfig:
    """Training settings: about ``sample_bytes`` of real pages, plus ``layouts`` synthetic pages using their text."""

    sample_bytes: int = 2 * 2**20
    layouts: int = 1_500
    hidden: int = 32
    steps: int = 400
    seed: int = 0


def fit_labeller(pages: DataFrame, config: LabellerConfig = LabellerConfig()) -> BiLstm:
    """Train on a bounded ``html`` sample labelled from its markup. For empty input, only synthetic pages are used."""
    sample = bounded_sample(
        pages.select("html").dropna(), "html", octet_length("html"), config.sample_bytes
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _train(
            sorted({html for batch in batches for html in batch["html"].to_pylist()}),
            config,
        ).weights
        shapes, values = zip(
            *((list(value.shape), value.ravel()) for value in weights.values())
        )
        yield pa.record_batch(
            {"name": list(weights), "shape": shapes, "values": values}
        )

    # Add an empty page so that a training task runs even if the sample is empty.
    sample = (
        sample.select("html")
        .distinct()
        .union(create_literal_df(pages.sparkSession, [("",)], "html string"))
    )
    weight_rows = (
        sample.repartition(1)
        .mapInArrow(
            train_partition, "name string, shape array<long>, values array<float>"
        )
        .collect()
    )
    return BiLstm(
        {name: np.float32(values).reshape(shape) for name, shape, values in weight_rows}
    )


def _train(pages: Sequence[str], config: LabellerConfig) -> BiLstm:
    parsed_pages = list(map(BlockParser().blocks, pages))
    examples = [(blocks, labels_from_markup(blocks)) for blocks in parsed_pages]
    content_texts = [
        block.text
        for blocks, labels in examples
        for block, label in zip(blocks, labels)
        if label != 0
    ]
    layout_generator = LayoutGenerator(
        [_FILLER_TEXT.strip(), *content_texts], random.Random(config.seed)
    )
    examples += [layout_generator.example() for _ in range(config.layouts)]

    features = np.vstack(
        [featurize_blocks(blocks).astype(np.float16) for blocks, _ in examples]
    )
    labels = np.float32([label for _, page_labels in examples for label in page_labels])
    remaining_counts = [
        count
        for _, page_labels in examples
        for count in range(len(page_labels), 0, -_TRAINING_BLOCKS)
    ]
    lengths = np.minimum(remaining_counts, _TRAINING_BLOCKS)
    rng = np.random.default_rng(config.seed)
    offsets = lengths_to_offsets(lengths)

    def sample_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while True:
            sequence_indices = rng.integers(len(lengths), size=_BATCH_PAGES)
            row_indices = concat_ranges(
                offsets[sequence_indices], lengths[sequence_indices]
            )
            yield features[row_indices].astype(np.float32), lengths[
                sequence_indices
            ], labels[row_indices]

    return BiLstm.untrained(_INPUT_SIZE, config.hidden, rng).fit(
        sample_batches(), config.steps, _LEARNING_RATE
    )


def with_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add a ``text`` column with the article blocks from ``html``, in order and separated by blank lines.

    Requires no shuffle and never truncates a page. Null, empty and boilerplate-only pages yield an empty string.
    Preserves all rows, including duplicates, and all other columns. An existing ``text`` column is replaced.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = BlockParser()
        for html in batches:
            chunks = (
                list(map(parser.blocks, html[chunk_slice].to_pylist()))
                for chunk_slice in chunk_slices(html)
            )
            yield pa.concat_arrays(
                [
                    pa.array(_extract_main_texts(chunk, labeller), pa.string())
                    for chunk in chunks
                ]
            )

    return pages.withColumn("text", arrow_udf(extract, "string")("html"))


def featurize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Return one feature row per block: tag path bits, one-hot tag hash, hashed term frequencies and shape features."""
    if not blocks:
        return np.zeros((0, _INPUT_SIZE), np.float32)
    texts, tags, paths, *numeric_fields = zip(*blocks)
    depth, shared_depth, link_density = np.array(numeric_fields)
    packed_paths = np.frombuffer(
        b"".join(path.to_bytes(PATH_BITS // 8, "little") for path in paths), np.uint8
    )
    # Weight the few reliable hint flags above the many noisy hashed names.
    bit_weights = np.where(
        np.arange(PATH_BITS) < HINT_BITS, np.float32(2), np.float32(0.15)
    )
    path_features = (
        np.unpackbits(packed_paths, bitorder="little").reshape(-1, PATH_BITS)
        * bit_weights
    )
    tag_features = np.eye(_TAG_BINS, dtype=np.float32)[
        [zlib.crc32(tag.encode()) % _TAG_BINS for tag in tags]
    ]

    words = TokenizedTexts.of(pa.array(texts, pa.string()), lower=True)
    block_indices = np.repeat(np.arange(len(blocks)), words.counts)
    word_counts = np.maximum(words.counts, 1)
    flat_bins = block_indices * _WORD_BINS + (words.hashes() % _WORD_BINS).astype(
        np.int64
    )
    term_freqs = (
        np.bincount(flat_bins, minlength=len(blocks) * _WORD_BINS).reshape(
            -1, _WORD_BINS
        )
        / word_counts[:, None]
    )
    sentence_counts = np.bincount(
        block_indices, np.isin(words.data[words.ends - 1], _SENTENCE_ENDS), len(blocks)
    )
    shape_features = [
        np.ones(len(blocks)),
        np.log(word_counts) / 2 - 1,
        np.log1p(sentence_counts) / 2,
        np.isin(words.data[words.offsets[1:] - 2], _SENTENCE_ENDS),
        2 * link_density,
        np.tanh(depth / 6),
        np.tanh(shared_depth / 6),
        np.minimum(depth - shared_depth, 4) - 1,
    ]
    return np.hstack(
        [path_features, tag_features, term_freqs, np.column_stack(shape_features)],
        dtype=np.float32,
    )


def _extract_main_texts(pages: list[list[Block]], labeller: BiLstm) -> list[str]:
    lengths = np.array([len(blocks) for blocks in pages])
    is_main = (
        labeller.logits(featurize_blocks(list(chain.from_iterable(pages))), lengths) > 0
    )
    page_masks = np.split(is_main, np.cumsum(lengths)[:-1])
    return [
        "\n\n".join(block.text for block in compress(blocks, mask))
        for blocks, mask in zip(pages, page_masks)
    ]
