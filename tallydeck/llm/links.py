"""Build near-duplicate groups from candidate buckets without materializing all pairs in a group."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallydeck.llm.arrays import run_starts
from tallydeck.operators.components import connected_components
from tallydeck.operators.keyed import lookup_join


def partition_by_bucket(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort entries by bucket key, as required by :func:`rebatch_by_bucket`."""
    return entries.repartition(*keys).sortWithinPartitions(*keys)


def rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align sorted batches to bucket boundaries, yielding each batch with the start offsets of its buckets."""
    pending = []
    for batch in (batch for batch in batches if len(batch)):
        batch = pa.concat_batches([*pending, batch])
        starts = run_starts(*[batch[key].to_numpy() for key in keys])
        pending = [batch[starts[-1] :]]
        if len(starts) > 1:
            yield batch[: starts[-1]], starts[:-1]
    for batch in pending:
        yield batch, np.zeros(1, int)


def iter_bucket_pairs(
    starts: np.ndarray, n_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays of row pairs in the same bucket: first those one row apart, then two apart, and so on."""
    ends = np.append(starts[1:], n_rows)
    rows = np.arange(n_rows)
    bucket_end = np.repeat(ends, ends - starts)
    offset = 1
    while len(rows := rows[rows + offset < bucket_end[rows]]):
        yield rows, rows + offset
        offset += 1


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's new root (the smallest node in its component) after adding the edges ``(left, right)``."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def smallest_linked(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another by the edges ``(a, b)`` with the smallest node in its ``component``."""
    components = connected_components(edges)
    min_nodes = components.groupBy("component").agg(expr("min(node) AS smallest"))
    return lookup_join(components, min_nodes, "component").selectExpr(
        "node", "smallest AS component"
    )
