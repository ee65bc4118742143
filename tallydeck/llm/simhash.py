"""SimHash near-duplicate detection using covering locality-sensitive hashing, which has no false negatives.

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (SODA 2016). For a radius r, every bit
position is assigned a non-zero vector of r + 1 bits, and each non-zero vector v defines a mask of the positions whose
vector has an odd dot product with v. For any r positions, some v is orthogonal to all their vectors, so two
fingerprints within Hamming distance r are equal under at least one mask.

Fingerprints are deduplicated first. Any bucket that is still oversized is split by covering its unmasked bits again.
Each round roughly halves the unmasked bits and preserves the guarantee, so bucket size is bounded and no edge is lost.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit
from xxhash import xxh64_intdigest

from tallydeck.llm.links import (
    iter_bucket_pairs,
    partition_by_bucket,
    merge_components,
    smallest_linked,
    rebatch_by_bucket,
)
from tallydeck.llm.tables import to_utf8_bytes
from tallydeck.operators.components import map_to_component
from tallydeck.operators.keyed import null_safe_join, lookup_join, union_all
from tallydeck.storage.scratch import materialized

MAX_DISTANCE = 8
MAX_BUCKET_SIZE = 1_024

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_BUCKET_KEYS = ("mask", "masked")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of UTF-8 bytes as a signed long.

    Features are shingles of ``shingle_words`` words, including duplicates, with A-Z lowercased. A shorter text is a
    single shingle, and a text with no words has fingerprint 0. A bit is set if over half of the XXH64 hashes set it.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected. Null and blank texts have fingerprint 0 and are
    matched like any other. Duplicate rows are preserved. A row with a null id adds no edges; it is assigned to its
    fingerprint's component if one exists, and otherwise gets a null ``component_id``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or max_bucket < 2 ** (max_distance + 1):
        raise ValueError(
            f"the distance must be 0 to {MAX_DISTANCE}, and a bucket must hold 2 ** (distance + 1)"
        )
    fingerprints = docs.select(
        col("doc_id").cast("long"),
        fingerprint(to_utf8_bytes("text"), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialized(fingerprints, "fingerprints")
    min_doc_ids = (
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(expr("min(doc_id) AS component_id"))
    )
    min_doc_ids = materialized(min_doc_ids, "distinct-fingerprints")
    components = smallest_linked(
        _links(min_doc_ids.toDF("fingerprint", "node"), max_distance, max_bucket)
    )
    groups = lookup_join(
        fingerprints,
        map_to_component(min_doc_ids, "component_id", components),
        "fingerprint",
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one copy of the lowest-id document per :func:`group_near_duplicates` group, plus rows with a null id."""
    ids = group_near_duplicates(docs, shingle_words, max_distance).groupBy("doc_id")
    ids = ids.agg(
        expr("every(doc_id <> component_id) AS is_later"),
        expr("count(*) > 1 AS is_repeated"),
    )
    ids = materialized(ids.filter("is_later OR is_repeated"), "near-copies")
    canonical_docs = docs.join(ids.filter("is_later"), "doc_id", "anti")
    # dropDuplicates shuffles the texts, so skip it when the ids are unique.
    return (
        canonical_docs
        if ids.filter("is_repeated").isEmpty()
        else canonical_docs.dropDuplicates(["doc_id", "text"])
    )


def covering_masks(base_mask: int, radius: int) -> list[int]:
    """Return masks extending ``base_mask`` such that any ``radius`` of its unset bits are all unset in some mask."""
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    # Sort the unit vectors first so that every mask gains a bit even when few bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    return [
        base_mask
        | sum(
            ((vectors[i % len(vectors)] & vector).bit_count() & 1) << bit
            for i, bit in enumerate(free_bits)
        )
        for vector in vectors
    ]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _links(fingerprints: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Return edges that give the same connected components as linking all fingerprint pairs within ``radius``."""
    edge_dfs = []
    entries = _build_bucket_entries(
        fingerprints, lit(_signed_masks(0, radius)).cast("array<long>")
    )
    while True:
        oversized_buckets = materialized(
            entries.groupBy(*_BUCKET_KEYS).count().filter(col("count") > max_bucket),
            "crowded",
        )
        converged = oversized_buckets.isEmpty()
        bounded_entries = (
            entries
            if converged
            else null_safe_join(entries, oversized_buckets, _BUCKET_KEYS, "anti")
        )
        edge_dfs.append(
            partition_by_bucket(bounded_entries, _BUCKET_KEYS).mapInArrow(
                partial(_spanning_links, radius=radius), "a long, b long"
            )
        )
        if converged:
            return union_all(edge_dfs)
        overflow = materialized(
            null_safe_join(entries, oversized_buckets, _BUCKET_KEYS, "semi"), "overflow"
        )
        entries = _build_bucket_entries(overflow, _refine_masks(radius))


def _build_bucket_entries(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("node", "fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("masked", expr("fingerprint & mask"))


def _signed_masks(base_mask: int, radius: int) -> list[int]:
    return (
        np.array(covering_masks(base_mask % 2**64, radius), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _refine_masks(radius: int) -> Column:
    @arrow_udf("array<long>")
    def refine(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined_masks = [
            _signed_masks(mask, radius) for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined_masks, pa.list_(pa.int64())).take(encoded.indices)

    return refine("mask")


def _spanning_links(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch, starts in rebatch_by_bucket(batches, _BUCKET_KEYS):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        nodes, node_indices = np.unique(batch["node"], return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in iter_bucket_pairs(starts, len(batch)):
            within_radius = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
            )
            roots = merge_components(
                roots,
                node_indices[left[within_radius]],
                node_indices[right[within_radius]],
            )
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})
