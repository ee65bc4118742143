"""Detect benchmark contamination in documents with greedy string tiling, which also catches reordered passages.

A seed is an n-gram of ``min_match`` tokens; a shorter item has a single seed covering all its tokens. Every tile
(matching span) is a chain of seeds shared by both texts. A single scan can therefore reduce each document to an
excerpt: the tokens covered by seeds that pass a Bloom filter of the benchmark. This avoids shuffling the full text.
Excerpts are joined to items on their seeds, and only candidate pairs that could reach the threshold are tiled.

The Bloom filter is capped in size and is only an optimization. Results are correct for a benchmark of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    xxhash64,
    zeroifnull,
)

from tallydeck.llm.arrays import (
    SpanHasher,
    ngram_starts,
    to_list_array,
    concat_ranges,
    split_batches,
)
from tallydeck.llm.tables import to_utf8_bytes, join_results
from tallydeck.llm.tiling import find_greedy_tiles
from tallydeck.llm.tokens import Tokens
from tallydeck.operators.keyed import null_safe_join, lookup_join
from tallydeck.storage.scratch import materialized

# A seed found in more items than this is treated as boilerplate, such as a prompt prefix shared by every question.
_COMMON_SEED_ITEM_THRESHOLD = 16
_FILTER_PROBES = 3
_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
_TILE_FIELDS = ("item_start", "doc_start", "length")


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    An item matches when tiles of at least ``min_match`` tokens cover ``min_coverage`` of it. Half of a short question
    can be a common phrase, so the tiles must also cover at least ``min_tokens`` tokens, or all of a shorter item.
    A single tile of ``long_tile`` tokens is too long to be a coincidence, and matches regardless of item length.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    long_tile: int = 13
    min_tokens: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.min_match <= self.long_tile or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "tiles need 1 <= min_match <= long_tile, and the coverage must be above 0 and at most 1"
            )

    def is_met(self, covered_sql: str, longest_sql: str) -> Column:
        """Build the match predicate from SQL expressions for the covered token count and the longest tile length.

        The item length is read from the ``n_tokens`` column.
        """
        has_min_tokens = expr(f"({covered_sql}) >= least(n_tokens, {self.min_tokens})")
        return has_min_tokens & (
            expr(f"({covered_sql}) / n_tokens") >= self.min_coverage
        ) | (expr(longest_sql) >= self.long_tile)


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each ``(doc_id, item_id)`` pair that meets the rule, with its ``tiles`` and item token ``coverage``.

    Tokens are case-insensitive runs of letters and digits, or single characters in scripts without spaces. Each tile
    has an ``item_start``, a ``doc_start`` and a ``length``, and spans at least ``min_match`` tokens or all of a shorter
    item. Texts without tokens never match, and duplicate rows count once. Documents with a null id are skipped, but
    items with a null id are included.
    """
    min_match = rule.min_match
    items = _prepare_benchmark_items(benchmark, min_match)
    seed_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
    lengths = (
        items.filter("size(tokens) > 0")
        .selectExpr(f"least(size(tokens), {min_match}) AS length")
        .distinct()
    )
    seed_lengths = [row.length for row in lengths.collect()] or [min_match]
    excerpts = (
        docs.filter("doc_id IS NOT NULL")
        .select(col("doc_id").cast("long"), to_utf8_bytes("text"))
        .mapInArrow(
            partial(
                _extract_candidate_excerpts,
                seed_filter=seed_filter,
                seed_lengths=seed_lengths,
            ),
            "doc_id long, seeds array<long>, excerpt array<long>, positions array<long>",
        )
    )
    excerpts = materialized(excerpts, "excerpts")
    upper_bound_sql = f"unjoined_tokens + count * {min_match}"
    candidates = (
        null_safe_join(
            excerpts.select("doc_id", explode(array_distinct("seeds")).alias("seed")),
            _select_join_seeds(items, rule),
            ["seed"],
        )
        .groupBy("doc_id", "item", "n_tokens", "unjoined_tokens")
        .count()
        .filter(rule.is_met(upper_bound_sql, upper_bound_sql))
    )
    tiled = (
        candidates.join(excerpts.drop("seeds"), "doc_id")
        .join(items.select("item", "item_id", "tokens"), "item")
        .select("doc_id", "item_id", "n_tokens", _match_tiles(min_match).alias("tiles"))
    )
    covered_sql = "aggregate(tiles.length, 0L, (total, length) -> total + length)"
    matches = tiled.filter(rule.is_met(covered_sql, "array_max(tiles.length)"))
    return matches.selectExpr(
        "doc_id", "item_id", f"{covered_sql} / n_tokens AS coverage", "tiles"
    ).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add a ``contaminated`` flag and an ``n_items`` count to each document, using :func:`find_benchmark_matches`.

    Also adds the ``item_id`` and ``coverage`` of the item with the highest coverage, breaking ties by smallest id.
    These are null and 0 for documents with no match.
    """
    match_summary = (
        find_benchmark_matches(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            expr("true AS contaminated"),
            expr("count(*) AS n_items"),
            expr("min(struct(-coverage, item_id)).item_id AS item_id"),
            expr("max(coverage) AS coverage"),
        )
    )
    return join_results(docs, match_summary).withColumns(
        {
            "contaminated": expr("contaminated IS NOT NULL"),
            "n_items": zeroifnull("n_items"),
            "coverage": zeroifnull("coverage"),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop documents in which :func:`find_benchmark_matches` finds a benchmark item."""
    contaminated_ids = find_benchmark_matches(docs, benchmark, rule).select("doc_id")
    return docs.join(materialized(contaminated_ids, "contaminated"), "doc_id", "anti")


def _tokenize(batch: pa.RecordBatch) -> Tokens:
    return Tokens(batch["text"], digits=True, split_unspaced=True)


def _item_seeds(tokens: Tokens, min_match: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and hashes of all n-grams of ``min_match`` tokens. A shorter text is hashed as one seed."""
    ends = (
        np.arange(len(tokens.rows)) + np.minimum(tokens.counts, min_match)[tokens.rows]
    )
    starts = np.flatnonzero(ends <= np.cumsum(tokens.counts)[tokens.rows])
    return starts, SpanHasher(tokens.hashes)(starts, ends[starts])


def _filter_seeds(
    tokens: Tokens, length: int, bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and hashes of the n-grams of ``length`` tokens that pass the Bloom filter."""
    starts = ngram_starts(tokens.rows, length)
    seeds = SpanHasher(tokens.hashes)(starts, starts + length)
    for probe in range(_FILTER_PROBES):
        bit_indices = (seeds + probe * (seeds >> 32)) & (64 * len(bloom_filter) - 1)
        is_set = (bloom_filter[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
        starts, seeds = starts[is_set], seeds[is_set]
    return starts, np.full(len(starts), length), seeds


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Deduplicate benchmark items and compute their tokens, seeds and non-null surrogate key ``item``."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            tokens = _tokenize(batch)
            starts, seeds = _item_seeds(tokens, min_match)
            yield (
                batch.drop_columns("text")
                .append_column(
                    "tokens",
                    to_list_array(
                        tokens.hashes.view(np.int64), tokens.rows, len(batch)
                    ),
                )
                .append_column(
                    "seeds",
                    to_list_array(
                        seeds.view(np.int64), tokens.rows[starts], len(batch)
                    ),
                )
            )

    items = (
        benchmark.select("item_id", to_utf8_bytes("text"))
        .distinct()
        .withColumn("item", xxhash64("item_id", "text"))
    )
    schema = (
        f"{items.drop('text').schema.toDDL()}, tokens array<long>, seeds array<long>"
    )
    return materialized(items.mapInArrow(tokenize_batches, schema), "items")


def _select_join_seeds(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Select the seeds to use as join keys, with one row per occurrence in an item.

    Joining on a boilerplate seed would produce the cross product of all items and documents that contain it. Such
    seeds are excluded when they cannot meet the rule on their own, and the tokens they cover are counted in
    ``unjoined_tokens``.
    """
    seeds = items.selectExpr(
        "item", "size(tokens) AS n_tokens", "posexplode(seeds) AS (start, seed)"
    )
    common_seeds = (
        seeds.groupBy("seed")
        .agg((count_distinct("item") > _COMMON_SEED_ITEM_THRESHOLD).alias("stock"))
        .filter("stock")
    )
    common_positions_sql = (
        f"IF(stock, sequence(start, start + {rule.min_match} - 1), NULL)"
    )
    common_count_sql = (
        f"size(array_distinct(flatten(collect_list({common_positions_sql}))))"
    )
    return (
        lookup_join(seeds, common_seeds, "seed")
        .groupBy("item", "n_tokens")
        .agg(
            expr(f"{common_count_sql} AS stock_tokens"),
            expr("collect_list(struct(seed, stock)) AS seeds"),
        )
        .withColumn("dispensable", ~rule.is_met("stock_tokens", "stock_tokens"))
        .selectExpr(
            "item",
            "n_tokens",
            "IF(dispensable, stock_tokens, 0) AS unjoined_tokens",
            "inline(seeds)",
        )
        .filter("stock IS NULL OR unjoined_tokens = 0")
        .drop("stock")
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the items' seeds as an array of 64-bit words. The bits are computed on the executors."""
    seeds = items.select(explode("seeds").alias("seed"))
    n_bits = min(_MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << seeds.count().bit_length())
    nonzero_words = (
        seeds.withColumn("probe", explode(lit(list(range(_FILTER_PROBES)))))
        .selectExpr(
            f"((seed & {n_bits - 1}) + probe * shiftrightunsigned(seed, 32)) & {n_bits - 1} AS bit"
        )
        .groupBy(expr("bit DIV 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _extract_candidate_excerpts(
    batches: Iterator[pa.RecordBatch], seed_filter: Broadcast, seed_lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        tokens = _tokenize(batch)
        filter_hits = [
            _filter_seeds(tokens, length, seed_filter.value) for length in seed_lengths
        ]
        starts, lengths, seeds = map(np.concatenate, zip(*filter_hits))
        order = np.argsort(starts, kind="stable")
        token_idx = np.unique(concat_ranges(starts, lengths))
        rows = tokens.rows[token_idx]
        columns = {
            "doc_id": batch["doc_id"],
            "seeds": to_list_array(
                seeds[order].view(np.int64), tokens.rows[starts[order]], len(batch)
            ),
            "excerpt": to_list_array(
                tokens.hashes[token_idx].view(np.int64), rows, len(batch)
            ),
            "positions": to_list_array(
                token_idx - (np.cumsum(tokens.counts) - tokens.counts)[rows],
                rows,
                len(batch),
            ),
        }
        yield pa.record_batch(columns).take(np.unique(rows))


def _match_tiles(min_match: int) -> Column:
    def tile_pair(
        tokens: np.ndarray, excerpt: np.ndarray, positions: np.ndarray
    ) -> list[tuple[int, int, int]]:
        # Insert a non-matching sentinel token at each gap in the excerpt so tiles cannot span gaps.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        excerpt, positions = np.insert(excerpt, gaps, 0), np.insert(positions, gaps, -1)
        tiles = find_greedy_tiles(
            tokens.view(np.uint64), excerpt.view(np.uint64), min(min_match, len(tokens))
        )
        return [
            (item_start, positions[excerpt_start], length)
            for item_start, excerpt_start, length in tiles
        ]

    @arrow_udf(f"array<struct<{', '.join(f'{name}: long' for name in _TILE_FIELDS)}>>")
    def tiles_udf(
        tokens: pa.Array, excerpts: pa.Array, positions: pa.Array
    ) -> pa.Array:
        tiles = [
            tile_pair(*[cell.values.to_numpy() for cell in row])
            for row in zip(tokens, excerpts, positions)
        ]
        return pa.array(
            tiles, pa.list_(pa.struct(dict.fromkeys(_TILE_FIELDS, pa.int64())))
        )

    # Mark the UDF nondeterministic to block pushdown of the coverage filter, which would tile every pair twice.
    return tiles_udf.asNondeterministic()("tokens", "excerpt", "positions")
