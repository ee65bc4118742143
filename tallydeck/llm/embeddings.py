"""Find near-duplicate embeddings by joining on spherical-cap filters and verifying with exact cosine similarity.

Each distinct vector is decoded to the caps that contain it (see :mod:`tallydeck.llm.product_codes`). Within a cap,
vectors are first compared by 32-byte SimHash sketches, and full embeddings are shuffled for verification only if they
have a candidate match. Each pair is counted in its first shared cap. Tasks return only per-vector counts and enough
edges to connect each component, so the full set of pairs is never shuffled.

Oversized caps are split into tiles of bounded size and verified across many tasks. This skew usually comes from one
dense cluster of near-duplicates. Vectors within half the threshold angle of the same pivot form a ball, whose members
are all linked without pairwise comparison, so the cost of such a cluster is linear in its size rather than quadratic.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, when

from tallydeck.llm.arrays import SpanHasher, to_list_array
from tallydeck.llm.links import (
    iter_bucket_pairs,
    partition_by_bucket,
    merge_components,
    smallest_linked,
    rebatch_by_bucket,
)
from tallydeck.llm.product_codes import ProductCode, calibrate_product_code
from tallydeck.operators.components import map_to_component
from tallydeck.operators.keyed import null_safe_join, lookup_join
from tallydeck.storage.scratch import materialized

TILE = 128
MAX_DIMENSIONS = 64

_SKETCH_BITS = 256
# Allowed margin, in standard deviations, above the expected sketch Hamming distance of a pair at the threshold.
_SKETCH_MARGIN = 5
# Added to the cosine threshold for ball membership so that rounding error cannot link a pair below min_cosine.
_BALL_MARGIN = 1e-9
_TILE_KEYS = ("cap", "row_part", "column_part")


def group_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.98,
    tile: int = TILE,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` per ``(vec_id, embedding)`` row.

    Two vectors are linked if they are a candidate pair and their double-precision cosine similarity is at least
    ``min_cosine``. Pairs at the threshold are found with a probability of about ``recall``, closer pairs almost always
    and identical vectors always. ``component_id`` is the smallest id in the connected component, and the vector with
    that id is marked ``kept``.

    Vectors of different dimensions are not compared. A vector is never linked if it is null, empty or zero, contains a
    null or non-finite value, or has a null id. Duplicate rows count as one vector but are all returned. If different
    vectors share an id, only one of them is compared.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall < 1:
        raise ValueError(
            "the cosine must be above 0 and at most 1, and the recall between 0 and 1"
        )
    is_valid = expr(
        """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"""
    )
    content_key = when(
        is_valid,
        expr(
            "struct(size(embedding) AS length, xxhash64(embedding), xxhash64(1, embedding))"
        ),
    )
    keyed_vectors = vectors.select(
        col("vec_id").cast("long"), "embedding", content_key.alias("content")
    )
    members = materialized(keyed_vectors.drop("embedding"), "vector-contents")
    exact_groups = (
        members.dropna()
        .groupBy("vec_id")
        .agg(expr("min(content) AS content"))
        .groupBy("content")
    )
    exact_groups = materialized(
        exact_groups.agg(expr("min(vec_id) AS node"), expr("count(*) AS copies")),
        "distinct-vectors",
    )

    join_keys = ["node", "content"]
    deduplicated = (
        keyed_vectors.withColumnRenamed("vec_id", "node")
        .join(exact_groups, join_keys)
        .dropDuplicates(join_keys)
        .drop("content")
    )
    decode = partial(
        _decode,
        codes=_broadcast_product_codes(exact_groups, min_cosine, recall, seed),
        seed=seed,
    )
    decoded = deduplicated.mapInArrow(
        decode, f"{deduplicated.schema.toDDL()}, sketch binary, caps array<long>"
    )

    links = materialized(
        _links(materialized(decoded, "caps"), min_cosine, tile), "verified"
    )
    components = smallest_linked(links.selectExpr("node AS a", "root AS b"))
    groups = exact_groups.join(
        links.groupBy("node").agg(expr("sum(partners) AS partners")), "node", "left"
    )
    groups = groups.selectExpr(
        "content",
        "copies - 1 + coalesce(partners, 0) AS n_links",
        "node AS component_id",
    )
    return (
        lookup_join(
            members, map_to_component(groups, "component_id", components), "content"
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _broadcast_product_codes(
    exact_groups: DataFrame, min_cosine: float, recall: float, seed: int
) -> Broadcast:
    """Broadcast the fields of a product code for each dimension with more than one distinct vector.

    Each code has a few thousand codewords.
    """
    dim_counts = (
        exact_groups.groupBy("content.length")
        .count()
        .filter("count > 1")
        .limit(MAX_DIMENSIONS + 1)
        .collect()
    )
    if len(dim_counts) > MAX_DIMENSIONS:
        raise ValueError(
            f"the vectors have more than {MAX_DIMENSIONS} different lengths"
        )
    codes = {
        dim: vars(calibrate_product_code(dim, n_vectors, min_cosine, recall, seed))
        for dim, n_vectors in dim_counts
    }
    return exact_groups.sparkSession.sparkContext.broadcast(codes)


def _links(vectors: DataFrame, min_cosine: float, tile: int) -> DataFrame:
    """Return rows of a ``node``, a partial neighbor count ``partners`` and a ``root`` in the same component.

    The count includes each neighbor's exact duplicates.
    """
    entries = vectors.select("node", "sketch", explode("caps").alias("cap"))
    large_caps = entries.groupBy("cap").agg(
        expr("count(*) AS size"), expr("min_by(node, xxhash64(node)) AS pivot")
    )
    large_caps = materialized(large_caps.filter(col("size") > tile), "crowded")
    small_cap_entries = partition_by_bucket(
        null_safe_join(entries, large_caps, ["cap"], "anti"), ["cap"]
    )
    candidates = small_cap_entries.mapInArrow(
        partial(_filter_candidates, min_cosine=min_cosine),
        "node long, cap long, company long",
    )
    # Near-duplicates share many caps. A pair is only counted in its first, so keep the first cap per candidate group.
    candidates = candidates.groupBy("node", "company").agg(expr("min(cap) AS cap"))

    large_cap_entries = materialized(
        null_safe_join(entries, large_caps, ["cap"]).select("node", "cap", "pivot"),
        "crowds",
    )
    balls = materialized(_assign_balls(large_cap_entries, vectors, min_cosine), "balls")
    ball_sizes = balls.groupBy("ball").agg(expr("sum(copies) AS ball_copies"))
    ball_links = lookup_join(balls, ball_sizes, "ball").selectExpr(
        "node", "ball_copies - copies", "ball"
    )

    ball_lookup = balls.drop("copies")
    tiles = (
        _assign_tiles(_with_ball(large_cap_entries, ball_lookup), tile)
        .union(candidates.selectExpr("node", "cap", "0", "0"))
        .join(_with_ball(vectors, ball_lookup), "node")
        .selectExpr(
            *(
                "cap",
                "least(part, other) AS row_part",
                "greatest(part, other) AS column_part",
            ),
            *("part", "node", "ball", "copies", "embedding"),
            "slice(caps, 1, int(array_position(caps, cap)) - 1) AS earlier_caps",
        )
    )
    verify = partial(_verify_candidates, min_cosine=min_cosine)
    return (
        partition_by_bucket(tiles, _TILE_KEYS)
        .mapInArrow(verify, "node long, partners long, root long")
        .union(ball_links)
    )


def _assign_balls(
    large_cap_entries: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Assign a ``ball`` to each node within half the threshold angle of the pivot of one of its oversized caps."""

    @arrow_udf("double")
    def cosine_udf(embeddings: pa.Array, pivots: pa.Array) -> pa.Array:
        pairs = (
            _scale_vectors(np.stack([vector.values, pivot.values]))
            for vector, pivot in zip(embeddings, pivots)
        )
        return pa.array(
            [_cosine_similarities(pair[:1], pair[1:]).item() for pair in pairs],
            pa.float64(),
        )

    pivot_candidates = (
        large_cap_entries.select("node", "pivot").distinct().join(vectors, "node")
    )
    return (
        lookup_join(
            pivot_candidates,
            vectors.selectExpr("node AS pivot", "embedding AS centre"),
            "pivot",
        )
        .filter(
            cosine_udf("embedding", "centre")
            >= math.sqrt((1 + min_cosine) / 2) + _BALL_MARGIN
        )
        .groupBy("node", "copies")
        .agg(expr("min_by(pivot, xxhash64(pivot)) AS ball"))
    )


def _with_ball(df: DataFrame, balls: DataFrame) -> DataFrame:
    """Add a ``ball`` id that two nodes share only if they are in the same ball."""
    return df.join(balls, "node", "left").withColumn(
        "ball", expr("xxhash64(ball IS NULL, coalesce(ball, node))")
    )


def _assign_tiles(large_cap_entries: DataFrame, tile: int) -> DataFrame:
    """Hash-partition each oversized cap, pairing each node's ``part`` with every ``other`` part to compare against.

    The cap's largest ball gets dedicated parts, which are numbered last and never compared with each other.
    """
    part_counts = (
        large_cap_entries.groupBy("cap", "ball")
        .count()
        .groupBy("cap")
        .agg(
            expr("max(struct(count, ball)).ball AS core"),
            expr(f"int(ceil(max(count) / {tile})) AS core_parts"),
            expr(f"int(ceil((sum(count) - max(count)) / {tile})) AS outer_parts"),
        )
    )
    hash_sql = "xxhash64(node, cap)"
    return null_safe_join(
        large_cap_entries, part_counts.filter("outer_parts > 0"), ["cap"]
    ).selectExpr(
        "node",
        "cap",
        f"int(IF(ball = core, outer_parts + pmod({hash_sql}, core_parts), pmod({hash_sql}, outer_parts))) AS part",
        "explode(sequence(0, outer_parts + IF(ball = core, 0, core_parts) - 1)) AS other",
    )


def _scale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and rescale each to avoid overflow when squaring. Scaling by a power of two is exact."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return _scale_vectors(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )


def _decode(
    batches: Iterator[pa.RecordBatch], codes: Broadcast, seed: int
) -> Iterator[pa.RecordBatch]:
    """Add each vector's ``sketch`` and sorted ``caps``, dropping vectors whose dimension no other vector shares."""
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for code_idx, (dimension, code) in enumerate(sorted(codes.value.items())):
            if not len(rows := batch.filter(lengths == dimension)):
                continue
            unit_vectors = _to_scaled_matrix(rows["embedding"])
            unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
            row_indices, directions = ProductCode(**code).decode(unit_vectors)
            caps = (
                directions[np.lexsort((directions, row_indices))] * MAX_DIMENSIONS
                + code_idx
            )
            sketches = np.packbits(
                unit_vectors
                @ np.random.default_rng(seed).normal(size=(dimension, _SKETCH_BITS))
                > 0,
                axis=1,
            )
            with_sketches = rows.append_column(
                "sketch", pa.array(map(bytes, sketches), pa.binary())
            )
            yield with_sketches.append_column(
                "caps", to_list_array(caps, row_indices, len(rows))
            )


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Keep entries whose sketch is close in Hamming distance to another in the same cap.

    ``company`` is a hash of the nodes in the entry's connected group of candidates.
    """
    flip_prob = math.acos(min_cosine) / math.pi
    max_distance = _SKETCH_BITS * flip_prob + _SKETCH_MARGIN * (
        1 + math.sqrt(_SKETCH_BITS * flip_prob * (1 - flip_prob))
    )
    for batch, starts in rebatch_by_bucket(batches, ["cap"]):
        sketches = np.frombuffer(
            b"".join(batch["sketch"].to_numpy(False)), np.uint64
        ).reshape(len(batch), -1)
        rows = roots = np.arange(len(batch))
        for left, right in iter_bucket_pairs(starts, len(batch)):
            is_candidate = (
                np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
                <= max_distance
            )
            roots = merge_components(roots, left[is_candidate], right[is_candidate])
        group_hashes = np.zeros(len(batch), np.uint64)
        np.add.at(
            group_hashes,
            roots,
            SpanHasher(batch["node"].to_numpy().view(np.uint64))(rows, rows + 1),
        )
        entries = batch.select(["node", "cap"]).append_column(
            "company", pa.array(group_hashes[roots].view(np.int64))
        )
        yield entries.filter(np.bincount(roots)[roots] > 1)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch, starts in rebatch_by_bucket(batches, _TILE_KEYS):
        nodes, node_indices = np.unique(batch["node"], return_inverse=True)
        copies, balls, part = (
            batch[name].to_numpy() for name in ("copies", "ball", "part")
        )
        in_rows = part == batch["row_part"].to_numpy()
        in_columns = part == batch["column_part"].to_numpy()
        neighbor_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            rows = np.flatnonzero(in_rows[start:end])
            columns = np.flatnonzero(in_columns[start:end])
            matrix = _to_scaled_matrix(batch["embedding"][start:end])
            is_linked = (
                _cosine_similarities(matrix[rows], matrix[columns]) >= min_cosine
            )
            is_linked &= balls[start + rows, None] != balls[start + columns]
            if not is_linked.any():
                continue
            is_linked &= ~_shares_earlier_cap(
                batch["earlier_caps"][start:end], rows, columns
            )
            left, right = np.nonzero(
                np.triu(is_linked)
                if in_rows[start] and in_columns[start]
                else is_linked
            )
            left, right = rows[left], columns[right]
            for src, dst in ((left, right), (right, left)):
                neighbor_counts[start:end] += np.bincount(
                    src, copies[start + dst], end - start
                ).astype(np.int64)
            roots[start:end] = start + merge_components(
                np.arange(end - start), left, right
            )
        neighbor_counts = np.bincount(node_indices, neighbor_counts).astype(np.int64)
        roots = nodes[
            merge_components(np.arange(len(nodes)), node_indices, node_indices[roots])
        ]
        yield pa.record_batch(
            {"node": nodes, "partners": neighbor_counts, "root": roots}
        ).filter(neighbor_counts > 0)


def _shares_earlier_cap(
    earlier_caps: pa.ListArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    caps, cap_indices = np.unique(earlier_caps.flatten(), return_inverse=True)
    membership = np.zeros((len(earlier_caps), len(caps)), np.float32)
    membership[
        np.repeat(np.arange(len(membership)), earlier_caps.value_lengths()), cap_indices
    ] = 1
    return membership[rows] @ membership[columns].T > 0
