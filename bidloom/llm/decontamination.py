"""Detect benchmark items in documents, even with changed numbers, names and units. Uses only Spark expressions.

Both sides are normalised to *templates*: "Tom runs 5 km" and "Ann runs ten miles" become ``<name> runs <number>
<unit>``. Sliding windows over the document templates are hash-joined with the benchmark's windows. A match requires a
one-to-one mapping of placeholder values: values that are equal in the item must be equal in the document, and values
that differ in the item must differ in the document.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    initcap,
    inline,
    isnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from bidloom.llm.joins import broadcast_if_small
from bidloom.llm.text import let, or_empty
from bidloom.session import materialize

WINDOW_TOKENS = 13
MIN_ITEM_TOKENS = 6
# Roughly the length of six typical words.
MIN_ITEM_CHARACTERS = 24

# Units of length, mass, volume, time, speed, money and proportion, as spelled in benchmark questions.
UNITS = (
    "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters "
    "inch inches ft foot feet yard yards mile miles "
    "mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds "
    "ml l liter liters litre litres gallon gallons cup cups "
    "ms sec second seconds min minute minutes h hr hour hours day days week weeks month months year years "
    "mph kph knots "
    "$ € £ ¥ cent cents dollar dollars euro euros yen "
    "% percent ° degree degrees"
).split()

# English numbers that are written as one word.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten "
    "eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()

_UNSPACED_SCRIPTS = "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Tham New_Tai_Lue Javanese Balinese"
_IN_SCRIPTS = "".join(rf"\p{{Is{name}}}" for name in _UNSPACED_SCRIPTS.split())
# Kana length and voicing marks belong to no script. The leading range check skips the script lookup for most letters.
_UNSPACED = r"[[^\x00-\u0DFF]&&[\u30FC\uFF70\uFF9E\uFF9F" + _IN_SCRIPTS + "]]"
_WORD = r"[a-zA-Z[\p{L}\p{M}&&[^" + _UNSPACED + "]]]+"
_TOKEN = _WORD + r"|\p{L}\p{M}*|\p{N}+(?:[.,]\p{N}+){0,8}|[$€£¥%°]"
_CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"
_UNIT, _NAME, _NUMBER = 1, 2, 3
# Caps the Bloom filter at about two million blocks, each stored as an index and a mask.
_BLOOM_INDEX_BITS = 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_TOKENS,
    min_item_tokens: int = MIN_ITEM_TOKENS,
) -> DataFrame:
    """Return one row per ``doc_id``, flagging whether its ``text`` shares a template window with a benchmark item.

    Output columns are ``doc_id``, ``contaminated``, ``matched_windows``, ``reparameterised_windows`` (the number of
    non-verbatim matches) and the matched ``item_ids``. See :func:`find_contaminated_windows` for the matching rules.
    Rows with the same id, including null, are aggregated together. Other input columns are ignored.
    """
    matches = find_contaminated_windows(docs, benchmark, window_size, min_item_tokens)
    return (
        matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (count("start") > 0).alias("contaminated"),
            count("start").alias("matched_windows"),
            count_if("reparameterised").alias("reparameterised_windows"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def find_contaminated_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_TOKENS,
    min_item_tokens: int = MIN_ITEM_TOKENS,
) -> DataFrame:
    """Return each document window that matches an item: ``doc_id``, ``start``, ``item_id``, ``reparameterised``.

    Tokens are words, numbers, unit symbols and single letters of unspaced scripts; ``start`` is a zero-based token
    offset. Matching ignores punctuation and whitespace, and covers lowercase, uppercase and title-case copies. Items
    shorter than ``window_size`` must match in full. Items shorter than ``min_item_tokens`` must match verbatim, and
    are skipped as indistinguishable from ordinary text unless their tokens total at least ``MIN_ITEM_CHARACTERS``.
    If several items match a window, verbatim matches take priority, then the smallest ``item_id``. Null or empty
    texts and empty tables produce no matches, texts are never truncated, and duplicate items count once.
    """
    case_variants = explode(
        array_distinct(array("text", lower("text"), initcap("text")))
    ).alias("text")
    char_count = F.length(array_join(_tokenize("text"), "")).alias("characters")
    items = _build_templates(
        benchmark.select("item_id", char_count, case_variants), "item_id", "characters"
    )
    has_enough_tokens = size("values") >= min(min_item_tokens, window_size)
    items = items.where(has_enough_tokens | (col("characters") >= MIN_ITEM_CHARACTERS))
    items = materialize(
        items.withColumn("length", least(size("values"), lit(window_size)))
    )
    lengths = sorted(
        length for (length,) in items.select("length").distinct().collect()
    ) or [window_size]

    item_windows = reduce(
        DataFrame.union,
        (
            _explode_windows(items.where(col("length") == length), "item_id", [length])
            for length in lengths
        ),
    )
    verbatim_lookup = item_windows.groupBy(xxhash64("values").alias("wording")).agg(
        F.min("item_id").alias("same_item"), lit(True).alias("verbatim")
    )
    # Windows that are mostly placeholders, such as a row of numbers, must match verbatim to avoid false positives.
    placeholder_count = size(
        F.filter("template", lambda code: code.isin(_UNIT, _NAME, _NUMBER))
    )
    template_lookup = (
        item_windows.where(
            has_enough_tokens & (3 * placeholder_count <= 2 * size("template"))
        )
        .groupBy("key", _slot_pattern_hash("values").alias("pattern"))
        .agg(F.min("item_id").alias("similar_item"), lit(True).alias("consistent"))
    )
    candidates = _apply_bloom_filter(
        _explode_windows(_build_templates(docs, "doc_id"), "doc_id", lengths),
        item_windows,
    )
    return (
        candidates.withColumns(
            {"pattern": _slot_pattern_hash("values"), "wording": xxhash64("values")}
        )
        .join(broadcast_if_small(template_lookup), ["key", "pattern"], "left")
        .join(broadcast_if_small(verbatim_lookup), "wording", "left")
        .where("verbatim or consistent")
        .select(
            "doc_id",
            "start",
            coalesce("same_item", "similar_item").alias("item_id"),
            isnull("verbatim").alias("reparameterised"),
        )
    )


def _apply_bloom_filter(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Filter out nearly all windows whose ``key`` is not in the benchmark during the scan, with no false negatives.

    Uses a blocked Bloom filter: each key maps to one block and three bits of its mask. Unlike the keys themselves,
    the non-empty blocks always fit in a broadcast, so the corpus is not shuffled even for a very large benchmark.
    """
    block_index = shiftrightunsigned("key", 64 - _BLOOM_INDEX_BITS)
    key_bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    masks = item_windows.groupBy(block_index.alias("cell")).agg(
        bit_or(key_bits).alias("mask")
    )
    windows_with_masks = doc_windows.withColumn("cell", block_index).join(
        broadcast(masks), "cell"
    )
    return windows_with_masks.where(col("mask").bitwiseAND(key_bits) == key_bits)


def _tokenize(text_column: str) -> Column:
    return regexp_extract_all(or_empty(text_column), lit(_TOKEN), 0)


def _build_templates(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Encode each text as lowercase token hashes (``values``) and a copy with placeholders (``template``)."""

    def encode_token(token: Column, token_hash: Column) -> Column:
        return (
            when(token_hash.isin(*(xxhash64(lit(unit)) for unit in UNITS)), _UNIT)
            .when(
                token_hash.isin(*(xxhash64(lit(number)) for number in NUMBER_WORDS)),
                _NUMBER,
            )
            # Fast path: most tokens start with a-z and can skip the regex checks.
            .when(token.between("a", "{"), token_hash)
            .when(token.rlike(_CAPITALISED), _NAME)
            .when(token.rlike(r"^\p{N}"), _NUMBER)
            .otherwise(token_hash)
        )

    def encode_tokens(tokens: Column) -> Column:
        return let(
            transform(tokens, lambda token: xxhash64(lower(token))),
            lambda hashes: struct(
                hashes.alias("values"),
                zip_with(tokens, hashes, encode_token).alias("template"),
            ),
        )

    return df.select(
        *passthrough_columns, inline(transform(array(_tokenize("text")), encode_tokens))
    )


def _explode_windows(
    templates: DataFrame, id_column: str, lengths: Sequence[int]
) -> DataFrame:
    """Return one row per window of each length: ``start``, ``values``, ``template`` and the template hash ``key``."""
    start, length = col("start"), col("length")
    values, template = (
        F.slice(name, start + 1, length) for name in ("values", "template")
    )
    return (
        templates.withColumn("length", explode(lit(list(lengths))))
        .where(length <= size("values"))
        .withColumn("start", explode(sequence(lit(0), size("values") - length)))
        .select(
            id_column,
            start,
            values.alias("values"),
            template.alias("template"),
            xxhash64(template).alias("key"),
        )
    )


def _slot_pattern_hash(values_column: str) -> Column:
    """Hash the first position of each value in a window. Windows whose values map one-to-one have equal hashes."""
    return xxhash64(
        transform(values_column, lambda value: array_position(values_column, value))
    )
