"""Compression-based toxicity scoring: flag windows that a toxic dictionary compresses better than a non-toxic one.

Toxic and non-toxic documents differ in only a few words, so zstandard dictionaries of each class's most *frequent*
strings would be nearly identical. They are trained contrastively instead. The toxic dictionary holds the windows that
are far more common in toxic text; the non-toxic (``ordinary``) one holds the non-toxic windows that the toxic one
compresses best, which cancels out spurious matches. A document's features count its windows that pass each of several
thresholds on the two compressed lengths. They are weighted by a logistic regression calibrated on documents held out
from dictionary training.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    exp,
    explode_outer,
    greatest,
    lit,
    log,
    log10,
    log1p,
    min_by,
    octet_length,
    pmod,
    shiftleft,
    size,
    substring_index,
    xxhash64,
    zip_with,
)

from bidloom.functions.numeric import total
from bidloom.llm.joins import broadcast_if_small
from bidloom.llm.sampling import bounded_sample
from bidloom.session import materialize, get_shuffle_partitions

THRESHOLD = 0.5

# (min_saved, max_extra) pairs. A window passes if the toxic dictionary saves at least min_saved bytes over the
# non-toxic one, and needs at most max_extra bytes more than for a window it contains verbatim.
WINDOW_TESTS = ((1, 1), (2, 1), (3, 1), (1, 3), (2, 3))

_WORD = re.compile(r"\w+")
# Zstandard stores very short input uncompressed, so each window is zero-padded to trigger compression.
_PADDING = bytes(24)
_WINDOW_CACHE_SIZE = 2**18
_TRAINING_TASKS = 32
_CALIBRATION_FOLDS = 4
_MIN_LOG_LIKELIHOOD = 3.0
_MIN_RATE_RATIO = 12.0
_L2_PENALTY = 0.1
_PSEUDO_DOCUMENTS = 5.0


@dataclass(frozen=True)
class ToxicityConfig:
    """Training settings. ``sample_bytes`` is the approximate limit on distinct labelled text per class."""

    window_words: int = 1
    sample_bytes: int = 8 * 2**20
    toxic_windows: int = 4_000
    ordinary_windows: int = 30_000


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two zstandard dictionaries and their window length in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def evidence(self, text: Column | str) -> Column:
        """Return a text's features: the count of distinct windows passing each threshold, then the total count."""

        def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            get_bitmask = lru_cache(_WINDOW_CACHE_SIZE)(self._judge())
            bits = (
                np.arange(2 ** len(WINDOW_TESTS))[:, None]
                >> np.arange(len(WINDOW_TESTS))
                & 1
            )
            mask_features = np.column_stack([bits, np.ones(len(bits), int)])
            for texts in batches:
                doc_masks = (
                    bytes(
                        map(
                            get_bitmask,
                            set(_extract_windows(text.as_py(), self.window_words)),
                        )
                    )
                    for text in texts
                )
                counts = [
                    np.bincount(np.frombuffer(masks, np.uint8), minlength=len(bits))
                    @ mask_features
                    for masks in doc_masks
                ]
                yield pa.array(counts, pa.list_(pa.int64()))

        return arrow_udf(extract_features, "array<long>")(text)

    def _judge(self) -> Callable[[str], int]:
        """Return a function that maps a window to a bitmask of the thresholds it passes."""
        toxic_length = _make_compressed_length_fn(self.toxic)
        ordinary_length = _make_compressed_length_fn(self.ordinary)
        verbatim_length = toxic_length(
            " ".join(self.toxic.decode().split()[-self.window_words :])
        )
        max_length = verbatim_length + max(max_extra for _, max_extra in WINDOW_TESTS)

        def get_bitmask(window: str) -> int:
            length = toxic_length(window)
            if length > max_length or (saved := ordinary_length(window) - length) <= 0:
                return 0
            results = (
                saved >= min_saved and length - verbatim_length <= max_extra
                for min_saved, max_extra in WINDOW_TESTS
            )
            return sum(passed << bit for bit, passed in enumerate(results))

        return get_bitmask


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and logistic regression weights; the last weight is the intercept."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based on the full text. Null is treated as empty."""
        *coefs, intercept = self.weights
        terms = zip_with(
            self.dictionaries.evidence(text),
            lit(coefs),
            lambda count, coef: coef * log1p(count),
        )
        return 1 / (1 + exp(-aggregate(terms, lit(intercept), lambda acc, x: acc + x)))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity ``score`` of each row's ``text``, and ``predicted``: 1 if the score is at least 0.5, else 0.

    Scoring reads only the text and needs no shuffle. All rows, including duplicates, are returned with their other
    columns; existing ``score`` and ``predicted`` columns are replaced.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Rows with a null text, id or label are skipped, and other columns are ignored. Duplicate rows and exact or near
    duplicate texts count only once. If the input is empty or has no toxic documents, all scores are below 0.5.
    """
    labels = (
        labels.where(col("toxic").isin(0, 1))
        .select("doc_id", col("toxic").cast("int"))
        .distinct()
    )
    texts = docs.select("doc_id", "text", xxhash64("text").alias("hashed"))
    sizes = (
        texts.select("doc_id", "hashed", octet_length("text").alias("size"))
        .dropna()
        .distinct()
    )
    # Deduplicate by text and label so that duplicates do not consume the sample's byte budget.
    sizes = (
        sizes.join(labels, "doc_id")
        .groupBy("hashed", "size", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sampled_ids = bounded_sample(
        materialize(sizes), "hashed", col("size"), config.sample_bytes, by="toxic"
    ).drop("size")
    sample = texts.join(broadcast_if_small(sampled_ids), ["doc_id", "hashed"]).drop(
        "doc_id", "hashed"
    )
    sample = sample.distinct().repartition(
        min(get_shuffle_partitions(docs.sparkSession), _TRAINING_TASKS), "text"
    )
    sample = materialize(
        sample.withColumn(
            "calibrates", pmod(F.hash("text"), lit(_CALIBRATION_FOLDS)) == 0
        )
    )
    counts = materialize(_count_windows(sample, config.window_words))

    train_dicts = _train_dictionaries(counts.where(~col("calibrates")), config)
    calibration_rows = (
        sample.where("calibrates")
        .select(train_dicts.evidence("text"), "toxic", "stands_for")
        .collect()
    )
    return ToxicityModel(
        _train_dictionaries(counts, config), _calibrate(sorted(calibration_rows))
    )


def _extract_windows(text: str | None, length: int) -> list[str]:
    """Return all sliding windows of ``length`` words, lowercased and without punctuation."""
    words = _WORD.findall((text or "").lower())
    if length == 1 or not words:
        return words
    return [
        " ".join(words[start : start + length])
        for start in range(max(len(words) - length, 0) + 1)
    ]


def _make_compressed_length_fn(dictionary: bytes) -> Callable[[str], int]:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=7,
        hash_log=16,
        chain_log=19,
        window_log=14,
    )
    # A dictionary must be at least eight bytes long, and its first byte is never matched.
    zstd_dict = zstandard.ZstdCompressionDict(
        b"\n" * 8 + dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return lambda window: len(compress(f" {window} ".encode() + _PADDING))


def _count_windows(sample: DataFrame, length: int) -> DataFrame:
    """Compute the per-class document frequency of each ``window``, excluding text duplicated across documents.

    A window counts only in the first document that contains it with the same neighbours, and only if most of that
    document's windows are also first occurrences. Otherwise every word of a heavily duplicated toxic text would look
    toxic.
    """

    def extract_contexts(text: str) -> list[str]:
        windows = _extract_windows(text, length)
        return list(
            set(map("\t".join, zip(windows, ["", *windows], [*windows[1:], ""])))
        )

    def extract_batch_contexts(texts: pa.Array) -> pa.Array:
        return pa.array(map(extract_contexts, texts.to_pylist()), pa.list_(pa.string()))

    # Identify each document by a hash whose lowest bit marks whether it is held out for calibration.
    doc_key = (
        shiftleft(xxhash64("text"), 1)
        .bitwiseOR(col("calibrates").cast("long"))
        .alias("document")
    )
    first_occurrences = (
        sample.select(
            doc_key,
            "toxic",
            arrow_udf(extract_batch_contexts, "array<string>")("text").alias(
                "contexts"
            ),
        )
        .select(
            "document",
            "toxic",
            size("contexts").alias("size"),
            explode_outer("contexts").alias("context"),
        )
        .groupBy("toxic", "context")
        .agg(
            F.min("document").alias("document"),
            min_by("size", "document").alias("size"),
        )
        .withColumn("window", substring_index("context", "\t", 1))
    )
    novel_ratio = F.count("*").over(Window.partitionBy("document", "toxic")) / greatest(
        "size", lit(1)
    )
    deduplicated = first_occurrences.withColumn("own_share", novel_ratio).where(
        "own_share > 0.5 and window is not null"
    )
    return (
        deduplicated.select("document", "toxic", "window")
        .distinct()
        .groupBy("window", (col("document").bitwiseAND(1) == 1).alias("calibrates"))
        .agg(
            F.sum("toxic").alias("in_toxic"),
            F.sum(1 - col("toxic")).alias("in_ordinary"),
        )
    )


def _train_dictionaries(
    counts: DataFrame, config: ToxicityConfig
) -> CompressionDictionaries:
    n_toxic = col("in_toxic")
    n_ordinary = col("in_ordinary")
    total_toxic, total_ordinary = (
        count + 1 for count in counts.agg(total(n_toxic), total(n_ordinary)).first()
    )
    counts = counts.groupBy("window").agg(
        F.sum(n_toxic).alias("in_toxic"), F.sum(n_ordinary).alias("in_ordinary")
    )

    def log_likelihood_term(observed: Column, class_total: int) -> Column:
        expected = (n_toxic + n_ordinary) * (
            class_total / (total_toxic + total_ordinary)
        )
        return observed * log(greatest(observed, lit(1)) / expected)

    # Correct for multiple comparisons: the more windows are tested, the more are overrepresented by chance.
    log_likelihood = log_likelihood_term(n_toxic, total_toxic) + log_likelihood_term(
        n_ordinary, total_ordinary
    )
    is_significant = log_likelihood >= max(
        _MIN_LOG_LIKELIHOOD, float(np.log(total_toxic / 100))
    )
    is_overrepresented = (
        n_toxic / total_toxic >= _MIN_RATE_RATIO * n_ordinary / total_ordinary
    )
    toxic = _build_dictionary_content(
        counts.where(is_significant & is_overrepresented),
        log_likelihood,
        config.toxic_windows,
    )

    def compute_bytes_saved(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_length = _make_compressed_length_fn(b"")
        toxic_length = _make_compressed_length_fn(toxic)
        for windows in batches:
            yield pa.array(
                [
                    base_length(window) - toxic_length(window)
                    for window in windows.to_pylist()
                ],
                pa.int32(),
            )

    bytes_saved = arrow_udf(compute_bytes_saved, "int")("window")
    ordinary = _build_dictionary_content(
        counts.where(~is_overrepresented),
        bytes_saved + log10(n_ordinary),
        config.ordinary_windows,
    )
    return CompressionDictionaries(toxic, ordinary, config.window_words)


def _build_dictionary_content(windows: DataFrame, score: Column, limit: int) -> bytes:
    """Build dictionary content from the top-scoring windows. The highest go last, where matches are cheapest."""
    top_rows = (
        windows.select("window", score.alias("merit"))
        .orderBy(desc("merit"), "window")
        .limit(limit)
        .collect()
    )
    return " ".join(["", *(row["window"] for row in reversed(top_rows)), ""]).encode()


def _calibrate(examples: Iterable[tuple[list[int], int, float]]) -> tuple[float, ...]:
    """Fit ridge logistic regression by Newton's method. Empty non-toxic pseudo-documents keep the fit well defined."""
    pseudo_example = ([0] * (len(WINDOW_TESTS) + 1), 0, _PSEUDO_DOCUMENTS)
    counts, labels, raw_weights = map(np.array, zip(pseudo_example, *examples))
    features = np.column_stack([np.log1p(counts), np.ones(len(labels))])
    sample_weights = np.append(_PSEUDO_DOCUMENTS, raw_weights[1:] / raw_weights.mean())
    penalty = np.append(np.full(counts.shape[1], _L2_PENALTY), _L2_PENALTY / 10)
    coefs = np.zeros(len(penalty))
    for _ in range(30):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (sample_weights * (probs - labels)) + penalty * coefs
        coefs -= np.linalg.solve(
            (features.T * sample_weights * probs * (1 - probs)) @ features
            + np.diag(penalty),
            gradient,
        )
    return tuple(coefs.tolist())
