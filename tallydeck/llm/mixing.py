"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each source's documents are concatenated in a seeded order, once per epoch, and that stream is split into blocks. The
mix has a fixed number of slots, one block each. Slots are allocated one at a time to the source with the highest
``target / (2 * allocated slots + 1)`` and fill the shards in that order, so every shard has integer quotas close to the
targets. Each source then supplies its allocated number of blocks from the start of its stream, and a seeded permutation
assigns them to slots. Taking a prefix keeps documents intact and repeats none until all have been used.
"""

import heapq
import math
import random
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import count, cycle

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    expr,
    inline_outer,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallydeck.llm.tables import split_words
from tallydeck.operators.keyed import null_safe_join
from tallydeck.sources.tables import records_to_df
from tallydeck.storage.scratch import materialized

MAX_SOURCES = 100_000
BLOCKS_PER_SOURCE = 1_000

_PLAN_SCHEMA = (
    "source string, source_no int, source_size long, target double, lanes long, block_tokens long, "
    "stream_tokens long, shard_ends array<long>, stride long, shift long"
)

# The token range a document occupies in its source's stream, for each epoch in which it is sampled.
_EPOCH_RANGES_EXPR = """filter(
    transform(sequence(0, int(stream_tokens DIV greatest(source_size, 1))), epoch -> named_struct(
        'epoch', epoch,
        'low', epoch * source_size + offset,
        'high', least(epoch * source_size + offset + size, stream_tokens))),
    stretch -> stretch.low < stretch.high)"""
_SHARD_SLOT_EXPR = "pmod(block * stride + shift, element_at(shard_ends, -1))"
_BLOCKS_EXPR = (
    "sequence(stretch.low DIV block_tokens, (stretch.high - 1) DIV block_tokens)"
)
_COPIES_EXPR = f"""transform({_EPOCH_RANGES_EXPR}, stretch -> named_struct(
    'epoch', stretch.epoch,
    'pieces', transform({_BLOCKS_EXPR}, block -> named_struct(
        'shard', size(filter(shard_ends, shard_end -> shard_end <= {_SHARD_SLOT_EXPR})),
        'block', block,
        'first_token', greatest(block * block_tokens - stretch.low, 0),
        'tokens', least((block + 1) * block_tokens, stretch.high) - greatest(block * block_tokens, stretch.low)))))"""
_TOKEN_SUM_TEMPLATE = "aggregate({}, 0L, (total, piece) -> total + piece.tokens)"


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget: float = 1.5,
    max_epochs: float = 2,
    block_tokens: int = 128,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Plan which tokens to sample from each document. Tokens are whitespace-delimited words.

    ``budget`` times the corpus size is split by weight, capping each source at ``max_epochs`` times its own size.
    Blocks shrink below ``block_tokens`` if the corpus is too small to average ``BLOCKS_PER_SOURCE`` blocks per source.

    Returns one row per input row: ``doc_id``, a row ``checksum``, ``source``, ``size``, ``source_size``, the source's
    ``target``, the number of tokens ``taken``, and ``copies``, which lists each epoch's ``pieces`` by shard and block.

    A null source is treated like any other, and a source without a weight is not sampled. Each source ends up within
    about one block of its target. Null or blank texts have size 0 and are never sampled. Duplicate rows and rows with a
    null id each count as a document. Ties are broken by source name. The result is deterministic for a given seed,
    regardless of row order or partitioning.
    """
    size = F.size(split_words(col("text"))).cast("long").alias("size")
    doc_sizes = materialized(
        docs.select("doc_id", _checksum(), "source", size), "sizes"
    )
    sources = _collect_source_stats(
        doc_sizes.groupBy("source").agg(
            expr("sum(size) AS size"), expr("count(*) AS docs")
        )
    )
    plan = _build_source_plans(
        sources, weights, budget, max_epochs, block_tokens, shards, seed
    )
    plan = broadcast(records_to_df(docs.sparkSession, plan, _PLAN_SCHEMA))
    return (
        _with_offset(
            null_safe_join(
                doc_sizes, plan.select("source", "source_no", "lanes"), ["source"]
            ),
            seed,
        )
        .join(plan.drop("source"), "source_no")
        .selectExpr(
            "doc_id",
            "checksum",
            "source",
            "size",
            "source_size",
            "target",
            f"{_COPIES_EXPR} AS copies",
        )
        .withColumn("taken", expr(_TOKEN_SUM_TEMPLATE.format("flatten(copies.pieces)")))
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Return one row per document and ``epoch`` sampled by :func:`plan_mix`, with ``pieces`` and ``taken``.

    If a source's stream ends mid-document, that copy's text is truncated to the sampled words, joined by spaces. Rows
    with the same id, source and text are treated as duplicates.
    """
    key = xxhash64("doc_id").alias("key")
    join_keys = ["key", "checksum"]
    # Shuffle the texts once and reuse that partitioning for both deduplication and the join.
    sampled = (
        docs.select(key, _checksum(), struct("*").alias("document"))
        .repartition(*join_keys)
        .dropDuplicates(join_keys)
        .join(
            mix.select(key, "checksum", "size", inline_outer("copies")).filter(
                "epoch IS NOT NULL"
            ),
            join_keys,
        )
        .withColumn("taken", expr(_TOKEN_SUM_TEMPLATE.format("pieces")))
    )
    text = col("document.text")
    truncated = array_join(F.slice(split_words(text), 1, col("taken")), " ")
    document = col("document").withField(
        "text", when(expr("taken = size"), text).otherwise(truncated)
    )
    for name in ("epoch", "pieces", "taken"):
        document = document.withField(name, col(name))
    return sampled.select(document.alias("document")).select("document.*")


def cyclic_source_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[str | None, float]:
    """Assign weights by cycling ``pattern`` over the sources sorted by name, with the null source last."""
    return dict(
        zip(
            (
                row.source
                for row in _collect_source_stats(docs.select("source").distinct())
            ),
            cycle(pattern),
        )
    )


def capped_targets(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Split ``total`` by weight. Any excess over a cap is redistributed, or left unused if all caps are reached."""
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for index in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        targets[index] = min(caps[index], total * weights[index] / remaining_weight)
        total -= targets[index]
        remaining_weight -= weights[index]
    return targets


def sainte_lague(
    weights: Sequence[Fraction], n_slots: int, limits: Sequence[int]
) -> list[int]:
    """Return slot counts, giving each slot to the highest ``weight / (2 * allocated + 1)`` still under its limit."""
    total = sum(weights)
    if not total:
        return [0] * len(weights)
    # Rounding with a slightly larger divisor allocates all but the last few slots in one step.
    bulk_slots = max(n_slots - len(weights), 0)
    allocated = [
        min(limit, (2 * weight * bulk_slots + total) // (2 * total))
        for weight, limit in zip(weights, limits)
    ]
    heap = [
        (-Fraction(weight, 2 * allocated[index] + 1), index)
        for index, weight in enumerate(weights)
        if weight
    ]
    heapq.heapify(heap)
    n_slots -= sum(allocated)
    while n_slots and heap:
        _, index = heapq.heappop(heap)
        if allocated[index] < limits[index]:
            allocated[index] += 1
            n_slots -= 1
            heapq.heappush(
                heap, (-Fraction(weights[index], 2 * allocated[index] + 1), index)
            )
    return allocated


def _checksum() -> Column:
    return xxhash64("source", "text").alias("checksum")


def _collect_source_stats(df: DataFrame) -> list[Row]:
    sources = df.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have at most {MAX_SOURCES} sources; group them first"
        )
    return sources


def _build_source_plans(
    sources: list[Row],
    weights: Mapping[str | None, float],
    budget: float,
    max_epochs: float,
    block_tokens: int,
    shards: int,
    seed: int,
) -> list[dict]:
    if min(budget, max_epochs, *weights.values()) < 0 or min(block_tokens, shards) < 1:
        raise ValueError(
            "weights, budget and epochs cannot be negative, and blocks and shards must be at least 1"
        )
    caps = [Fraction(max_epochs) * row.size for row in sources]
    source_weights = [Fraction(weights.get(row.source, 0)) for row in sources]
    targets = capped_targets(
        Fraction(budget) * sum(row.size for row in sources), source_weights, caps
    )

    block_size = max(
        1, min(block_tokens, sum(targets) // (BLOCKS_PER_SOURCE * max(len(sources), 1)))
    )
    n_slots = round(sum(targets) / block_size)
    limits = [math.ceil(math.floor(cap) / block_size) for cap in caps]
    # Adding slots never reduces a source's allocation, so each prefix of the shards can be apportioned independently.
    cumulative_slots = [
        sainte_lague(targets, n_slots * n_filled // shards, limits)
        for n_filled in range(1, shards + 1)
    ]

    plans = []
    for source_no, (row, shard_ends) in enumerate(zip(sources, zip(*cumulative_slots))):
        rng, n_blocks = random.Random(f"{seed} {row.source}"), max(shard_ends[-1], 1)
        plans.append(
            {
                "source": row.source,
                "source_no": source_no,
                "source_size": row.size,
                "target": float(targets[source_no]),
                "lanes": math.isqrt(row.docs),
                "block_tokens": block_size,
                "stream_tokens": min(
                    shard_ends[-1] * block_size, math.floor(caps[source_no])
                ),
                "shard_ends": shard_ends,
                "stride": next(
                    step
                    for step in count(rng.randrange(1, 1 << 20))
                    if math.gcd(step, n_blocks) == 1
                ),
                "shift": rng.randrange(n_blocks),
            }
        )
    return plans


def _with_offset(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's start offset in its source's token stream.

    A source with n documents is hashed into about sqrt(n) buckets (``lane``), so each running sum covers only about
    sqrt(n) rows.
    """
    doc_hash = xxhash64(lit(seed), "doc_id", "checksum")
    bucketed = doc_sizes.withColumns(
        {"draw": doc_hash, "lane": pmod(doc_hash, "lanes")}
    )
    buckets = bucketed.groupBy("source_no", "lane").agg(expr("sum(size) AS size"))
    bucket_start = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("lane")
    ) - col("size")
    buckets = buckets.select("source_no", "lane", bucket_start.alias("lane_start"))
    bucket_window = Window.partitionBy("source_no", "lane").orderBy("draw", "doc_id")
    offset_in_bucket = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    return bucketed.join(buckets, ["source_no", "lane"]).withColumn(
        "offset", col("lane_start") + offset_in_bucket
    )
