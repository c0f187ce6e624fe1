"""Mix sources according to target weights, using only Spark expressions. A token is a word.

1. Concatenate each source's documents in pseudorandom order and split them into fixed-length blocks.
2. For each output shard, sample the number of blocks per source from a multinomial distribution.
3. Number each source's slots across the shards and map them to blocks with a new pseudorandom permutation per
   epoch, so no block repeats until all have been used.
4. Join slots to blocks on the block index.

Unconstrained sampling would deviate from the targets and could exceed the repeat limit, so each source's cumulative
count is rescaled to end at its quota. All randomness comes from seeded hashes, so the mix is deterministic. Only
:meth:`MixPlan.blocks` shuffles text, and no source is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bidloom.distributed.ordering import with_row_numbers, with_running_sums
from bidloom.functions.numeric import total
from bidloom.llm.joins import broadcast_if_small, join_lookup
from bidloom.llm.text import let, integer_divide, words
from bidloom.session import materialize, get_shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]

_SAMPLING_BUCKETS = 2**14
_SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixConfig:
    """``volume`` is the mix's size as a multiple of the corpus; no token is used more than ``max_repeats`` times.

    ``weights`` maps sources to weights, and unlisted sources get weight 0. A sequence of weights is assigned
    round-robin to the sources, sorted by code point with null last.
    """

    weights: Weights
    volume: float = 1.0
    max_repeats: int = 3
    block_tokens: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume) < 0:
            raise ValueError(
                "A mix needs weights, and neither they nor its volume may be negative"
            )
        if min(self.max_repeats, self.block_tokens, self.shard_blocks) < 1:
            raise ValueError(
                "max_repeats, block_tokens and shard_blocks must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. In all its DataFrames, ``stream`` is a non-null join key for the source."""

    recipe: MixConfig
    documents: DataFrame
    slots: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, tokens ``taken`` and ``source``."""
        joined = self._pieces(self.documents).join(
            self.slots.drop("source"), ["stream", "block"], "left"
        )
        tokens_used = greatest(
            least(col("length"), coalesce("n_tokens", lit(0)) - col("at")), lit(0)
        )
        return (
            joined.groupBy(
                "doc_id", "size", "source_size", "target", "source", "offset"
            )
            .agg(F.sum(tokens_used).alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the mix from the ``docs`` used to plan it: one row per slot, to be read in ``shard``, ``rank`` order.

        Each row has ``source``, ``epoch`` (the pass over that source), the ``block`` index, ``n_tokens``, ``doc_ids``
        and ``text``, with words separated by spaces and documents by newlines. Only a source's last block and its
        last slot can be partial.
        """
        offsets = self.documents.where("size > 0").select(
            "identity", "stream", "offset", "size"
        )
        texts = docs.select(_document_key(), "doc_id", "text").join(
            broadcast_if_small(offsets), "identity"
        )
        segments = self._pieces(texts.withColumn("text", words("text")))
        segment = struct(
            "at",
            "doc_id",
            array_join(F.slice("text", col("start") + 1, "length"), " ").alias("text"),
        )
        packed = segments.groupBy("stream", "block").agg(
            sort_array(collect_set(segment)).alias("pieces")
        )

        limit = col("n_tokens")
        used = F.filter("pieces", lambda x: x["at"] < limit)
        space = lit(" ")
        truncated = transform(
            used,
            lambda x: call_function(
                "substring_index", x["text"], space, limit - x["at"]
            ),
        )
        return packed.join(self.slots, ["stream", "block"]).select(
            "shard",
            "rank",
            "source",
            "epoch",
            "block",
            "n_tokens",
            used["doc_id"].alias("doc_ids"),
            array_join(truncated, "\n").alias("text"),
        )

    def _pieces(self, documents: DataFrame) -> DataFrame:
        """Split documents at block boundaries: ``length`` words from ``start``, at offset ``at`` within ``block``."""
        block_size = self.recipe.block_tokens
        start = col("offset")
        end = col("offset") + col("size")
        blocks = sequence(
            integer_divide(start, block_size),
            integer_divide(greatest(end - 1, start), block_size),
        )
        block_start = col("block") * block_size
        first = greatest(start, block_start)
        return documents.withColumn("block", explode(blocks)).withColumns(
            {
                "start": first - start,
                "at": first - block_start,
                "length": least(end, block_start + block_size) - first,
            }
        )


def mix_sources(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of documents with ``doc_id``, ``source`` and ``text``; other columns are ignored.

    The token budget is allocated by weight. Each target is capped at ``max_repeats`` times the source's size, and the
    excess is redistributed to the other sources. Each source contributes its target, rounded to the nearest word.

    Null is treated as a separate source. A null or empty text has size 0, and a long one spans multiple blocks. Rows
    are deduplicated on ID, source and text; IDs may otherwise be duplicated or null. Empty input gives an empty
    mix.
    """
    stream = coalesce(concat(lit("+"), "source"), lit("-")).alias("stream")
    size = F.size(words("text")).cast("long").alias("size")
    sizes = materialize(
        docs.select(_document_key(), "doc_id", "source", stream, size).distinct()
    )
    sources = _with_targets(
        sizes.groupBy("stream", "source").agg(F.sum("size").alias("source_size")),
        config,
    )

    random_order = [xxhash64("identity", lit(config.seed)), "identity"]
    offsets = with_running_sums(
        sizes, by=["stream"], order=random_order, sums={"end": "size"}
    )
    offsets = materialize(
        offsets.withColumn("offset", col("end") - col("size")).drop("end")
    )
    documents = join_lookup(
        offsets, sources.select("stream", "source_size", "target"), "stream"
    )
    return MixPlan(config, documents, _assign_slots(sources, config))


def _document_key() -> Column:
    """Build a key that distinguishes documents even when their IDs are duplicated or null."""
    return concat_ws(":", "doc_id", xxhash64("text", isnull("source"), "source")).alias(
        "identity"
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common scale factor, up to its cap.

    Sources reach their caps in order of cap / weight. Capping any prefix of that order gives a candidate scale for
    the remaining sources, and the correct scale is the largest candidate.
    """
    weight, cap = col("weight"), col("cap")
    weighted = _with_weights(sources, config.weights).withColumn(
        "cap", col("source_size") * config.max_repeats
    )
    token_budget = config.volume * weighted.agg(total(col("source_size"))).first()[0]
    cumulative = with_running_sums(
        weighted.where(weight > 0),
        by=[],
        order=[cap / weight, "stream"],
        sums={"caps": "cap", "weights": "weight"},
        totals={"all_weights": "weight"},
    )
    candidate_scale = (token_budget - col("caps") + cap) / (
        col("all_weights") - col("weights") + weight
    )
    scale = cumulative.agg(F.max(candidate_scale)).first()[0] or 0.0
    target = least(cap.cast("double"), weight * scale)
    return weighted.select("stream", "source", "source_size", target.alias("target"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return materialize(sources.withColumn("weight", coalesce(*cases, lit(0.0))))
    round_robin = lit([float(weight) for weight in weights])[
        ((col("turn") - 1) % len(weights)).cast("int")
    ]
    return with_row_numbers(sources, order=["stream"], name="turn").withColumn(
        "weight", round_robin
    )


def _assign_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per output slot, with its position, its source block and the number of tokens used."""
    block_size = config.block_tokens
    size = col("source_size")
    slot = col("slot")
    target = F.round("target").cast("long")
    blocks_per_epoch = integer_divide(size + block_size - 1, block_size)
    full_blocks = integer_divide(size, block_size)
    quota = integer_divide(target, size) * blocks_per_epoch + integer_divide(
        target % size + block_size - 1, block_size
    )
    quotas = sources.where(target > 0).withColumn("quota", quota)
    quotas = materialize(
        with_running_sums(
            quotas, by=[], order=["stream"], sums={"tickets_end": "quota"}
        )
    )

    counts = with_running_sums(
        _sample_shard_counts(quotas, config),
        by=["stream"],
        order=["shard"],
        sums={"upto": "count"},
        totals={"drawn": "count"},
    )
    start, end = (
        F.round(cumulative_count / col("drawn") * col("quota")).cast("long")
        for cumulative_count in (col("upto") - col("count"), col("upto"))
    )
    slots = join_lookup(materialize(counts), quotas, "stream").where(end > start)
    # Set the partition count explicitly, or Spark would size partitions for the row count before the explode.
    slots = slots.repartition(
        get_shuffle_partitions(sources.sparkSession), "stream", "shard"
    )
    slots = slots.withColumn("slot", explode(sequence(start, end - 1)))

    # A source's partial block comes last in each epoch, so a slot's token offset can be derived from its index.
    epoch = integer_divide(slot, blocks_per_epoch)
    position = slot % blocks_per_epoch
    permuted = permute(
        position, full_blocks, xxhash64("stream", epoch, lit(config.seed))
    )
    return materialize(
        slots.select(
            "shard",
            xxhash64(slot, "stream", lit(config.seed)).alias("rank"),
            "stream",
            "source",
            epoch.alias("epoch"),
            when(position < full_blocks, permuted).otherwise(position).alias("block"),
            least(
                lit(block_size),
                least(size, target - epoch * size) - position * block_size,
            ).alias("n_tokens"),
        )
    )


def _sample_shard_counts(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Sample the multinomial ``count`` of each ``stream`` in each ``shard``.

    Each source covers an integer range as long as its quota, and each slot samples a ``ticket`` from the combined
    range, with replacement. The range join is bucketed so that it runs as an equi-join. A source that is never
    sampled gets a count of 1.
    """
    n_slots = quotas.agg(total(col("quota"))).first()[0]
    bucket_size = n_slots // _SAMPLING_BUCKETS + 1
    seed = lit(config.seed)
    low = col("tickets_end") - col("quota")
    high = col("tickets_end") - 1

    def sample_index(key_col: str) -> Column:
        return pmod(xxhash64(key_col, seed), lit(max(n_slots, 1)))

    buckets = explode(
        sequence(integer_divide(low, bucket_size), integer_divide(high, bucket_size))
    ).alias("cell")
    source_ranges = quotas.select("stream", "quota", "tickets_end", buckets)
    samples = quotas.sparkSession.range(n_slots).withColumn(
        "ticket", sample_index("id")
    )
    counts = materialize(
        samples.join(
            source_ranges, integer_divide(col("ticket"), bucket_size) == col("cell")
        )
        .where(col("ticket").between(low, high))
        .groupBy(
            "stream", integer_divide(col("id"), config.shard_blocks).alias("shard")
        )
        .count()
    )
    unsampled = quotas.join(counts.select("stream").distinct(), "stream", "left_anti")
    return counts.union(
        unsampled.select(
            "stream",
            integer_divide(sample_index("stream"), config.shard_blocks),
            lit(1),
        )
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, determined by ``key``.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs neither a sort nor a lookup table.
    """

    def swap_or_not(current: Column, round_index: Column, params: Column) -> Column:
        round_key = xxhash64(params["key"], round_index)
        partner = pmod(shiftrightunsigned(round_key, 1) - current, params["size"])
        return when(
            xxhash64(round_key, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    start = index.cast("long")
    return let(
        struct(size.alias("size"), key.alias("key")),
        lambda params: aggregate(
            rounds,
            start,
            lambda acc, round_index: swap_or_not(acc, round_index, params),
        ),
    )
