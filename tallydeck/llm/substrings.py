"""Exact substring deduplication of a corpus using super-k-mer partitioning.

The partitioning follows k-mer counters such as KMC 2 (Deorowicz et al., 2015), with words in place of bases. A window's
minimizer is the smallest hash among its short word n-grams. Identical windows share a minimizer, so it serves as the
partition key. Adjacent windows usually share one too, so they are shuffled as a single string, a super-k-mer. This cuts
the uncompressed shuffle size from about 20x the text to about 3x. Each bucket sorts its windows and compares the actual
words wherever hashes match, so the result is exact.

Two steps keep buckets small under data skew. Super-k-mers are deduplicated both before and after the shuffle, and
windows with a hot minimizer, one frequent enough to overload its bucket, are partitioned by their own hash instead.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, collect_list, desc
from pyspark.sql.pandas.types import from_arrow_schema

from tallydeck.llm.arrays import (
    SpanHasher,
    ngram_starts,
    to_list_array,
    run_starts,
    split_batches,
    slice_by_bytes,
)
from tallydeck.llm.compression import (
    make_compressor,
    make_decompressor,
    train_dictionary,
)
from tallydeck.llm.tables import to_utf8_bytes, join_results
from tallydeck.storage.scratch import materialized

WINDOW = 20
BUCKET_BYTES = 4 << 20

_MINIMIZER_WORDS = 4
_PACK_BATCH_BYTES = 8 << 20
_COMPRESSION_LEVEL = 5
# Fraction of the corpus sampled to plan the bucket layout, and the minimum sample size in bytes.
_PILOT_SHARE, _PILOT_BYTES = 0.005, 2 << 20
_MAX_HOT_MINIMIZERS = 100_000
# The session's shuffle partitions are sized for the input text, but the packed super-k-mers are a few times larger.
_TASKS_PER_PARTITION = 5
_SPANS_SCHEMA = "doc_id long, start long, end long"
_SPAN_REMOVAL_TYPE = pa.struct(
    {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
)
_PACKED_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "doc_id": pa.list_(pa.int64()),
        "start": pa.list_(pa.int32()),
        "end": pa.list_(pa.int32()),
        "packed": pa.binary(),
    }
)


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return word spans ``[start, end)`` that together cover the repeated windows of each ``doc_id``.

    A window is ``window`` consecutive words, delimited by ASCII whitespace. It is repeated if the same words also start
    at an earlier position: in a document with a smaller ID, or earlier in the same document. Spans may overlap. One
    bucket is allocated per ``bucket_bytes`` of text, which bounds task memory without affecting what the spans cover.

    The input is scanned more than once, and its row order must be deterministic across task retries, as it is for a
    file-based table.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), to_utf8_bytes("text")
    )
    layout = _plan_bucket_layout(texts, window, bucket_bytes)

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_repeated_spans_in_bucket(batches, layout)

    # Buckets are equally sized, so round-robin assignment balances tasks better than hash partitioning.
    n_tasks = min(
        layout.buckets,
        _TASKS_PER_PARTITION
        * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    packed = texts.mapInArrow(
        partial(_pack_super_kmers, layout=layout), from_arrow_schema(_PACKED_SCHEMA)
    )
    return (
        packed.repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, _SPANS_SCHEMA)
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove the words covered by :func:`find_repeated_spans` from each row's ``text``.

    Adds ``n_words`` (the original word count) and ``n_removed``. Each word is removed with its trailing whitespace, and
    all other whitespace is preserved. Null texts, texts shorter than a window and rows with a null ID are unchanged.
    Rows that share an ID count as one document: none precedes another, and the same positions are removed from all.
    """

    @arrow_udf("text binary, n_words long, n_removed long")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_spans(text.as_py(), doc_spans.as_py())
                for text, doc_spans in zip(texts, spans)
            ],
            _SPAN_REMOVAL_TYPE,
        )

    spans = materialized(
        find_repeated_spans(docs, window, bucket_bytes), "repeated-spans"
    )
    # Store the spans in n_removed, which is overwritten below, to avoid a name collision with other input columns.
    spans = spans.groupBy("doc_id").agg(
        collect_list(array("start", "end")).alias("n_removed")
    )
    result = remove_spans_udf(to_utf8_bytes("text"), "n_removed")
    return join_results(docs, spans).withColumns(
        {
            "text": coalesce(result["text"].cast("string"), "text"),
            "n_words": result["n_words"],
            "n_removed": result["n_removed"],
        }
    )


@dataclass(frozen=True)
class _BucketLayout:
    """Settings for partitioning windows into buckets. The layout does not affect the result."""

    window: int
    buckets: int
    heavy_minimisers: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    dictionary: bytes = b""


class _TokenizedTexts:
    """Single-spaced texts split into words. ``rows`` maps words to texts; ``firsts`` indexes each text's first word."""

    def __init__(self, texts: list[bytes]) -> None:
        self._data = b" ".join([b"", *texts, b""])
        self._bytes = np.frombuffer(self._data, np.uint8)
        self._starts, self._ends = (
            (np.flatnonzero(np.diff(self._bytes == ord(" "))) + 1).reshape(-1, 2).T
        )
        text_ends = np.cumsum(np.fromiter(map(len, texts), int, len(texts)) + 1)
        word_counts = np.diff(np.searchsorted(self._starts, text_ends), prepend=0)
        self.firsts = np.cumsum(word_counts) - word_counts
        self.rows = np.repeat(np.arange(len(texts)), word_counts)

    def run_hasher(self) -> SpanHasher:
        """Return a hasher for word spans."""
        return SpanHasher(SpanHasher(self._bytes)(self._starts, self._ends))

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each word span ``[start, end)``."""
        return [
            self._data[low:high]
            for low, high in zip(
                self._starts[starts].tolist(), self._ends[ends - 1].tolist()
            )
        ]


def _plan_bucket_layout(
    texts: DataFrame, window: int, bucket_bytes: int
) -> _BucketLayout:
    """Choose the bucket count, then use a pilot sample to detect hot minimizers and train a compression dictionary."""
    n_rows, n_bytes = texts.selectExpr(
        "count(*)", "greatest(sum(length(text)), 1)"
    ).first()
    layout = _BucketLayout(
        window,
        math.ceil(n_bytes / bucket_bytes)
        + texts.sparkSession.sparkContext.defaultParallelism,
    )
    fraction = min(1.0, max(_PILOT_SHARE, _PILOT_BYTES / n_bytes))
    sample = materialized(texts.sample(fraction, seed=0), "pilot")

    def compute_super_kmer_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            super_kmers = _extract_super_kmers(batch, layout)
            sizes = np.fromiter(
                map(len, super_kmers["string"]), np.int64, len(super_kmers)
            )
            yield pa.record_batch(
                {
                    "minimiser": super_kmers["route"].to_numpy().view(np.int64),
                    "bytes": sizes,
                }
            )

    hot_minimizers = (
        sample.mapInArrow(compute_super_kmer_sizes, "minimiser long, bytes long")
        .groupBy("minimiser")
        .agg(F.sum("bytes").alias("bytes"))
        .where(col("bytes") > fraction * bucket_bytes / 2)
        .orderBy(desc("bytes"), "minimiser")
        .limit(_MAX_HOT_MINIMIZERS)
        .toArrow()
    )
    return replace(
        layout,
        heavy_minimisers=np.sort(
            hot_minimizers["minimiser"].to_numpy().view(np.uint64)
        ),
        dictionary=train_dictionary(sample.select("text"), int(fraction * n_rows)),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_super_kmers(batch: pa.RecordBatch, layout: _BucketLayout) -> pd.DataFrame:
    """Merge each run of consecutive windows with the same partition key (``route``) into one single-spaced string."""
    words = _TokenizedTexts(
        [b" ".join(text.split()) for text in batch["text"].to_pylist()]
    )
    hasher = words.run_hasher()
    ngram_size = min(_MINIMIZER_WORDS, layout.window)
    ngram_offsets = np.arange(max(len(words.rows) - ngram_size + 1, 0))
    window_starts = ngram_starts(words.rows, layout.window)
    partition_keys = _sliding_minimum(
        hasher(ngram_offsets, ngram_offsets + ngram_size),
        layout.window - ngram_size + 1,
    )[window_starts]
    if len(layout.heavy_minimisers):
        is_hot = (
            layout.heavy_minimisers.take(
                np.searchsorted(layout.heavy_minimisers, partition_keys), mode="clip"
            )
            == partition_keys
        )
        partition_keys[is_hot] = hasher(
            window_starts[is_hot], window_starts[is_hot] + layout.window
        )

    run_offsets = run_starts(partition_keys, words.rows[window_starts])
    starts = window_starts[run_offsets]
    rows = words.rows[window_starts[run_offsets]]
    ends = starts + np.diff(run_offsets, append=len(window_starts)) + layout.window - 1
    columns = {
        "route": partition_keys[run_offsets],
        "doc_id": batch["doc_id"].to_numpy()[rows],
        "start": starts - words.firsts[rows],
        "string": pd.Series(words.strings(starts, ends), dtype=object),
    }
    return pd.DataFrame(columns)


def _find_first_and_duplicate_rows(
    strings: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each string's first occurrence by ``(doc_id, start)`` and of its later duplicates."""
    codes = pd.factorize(strings)[0]
    order = np.lexsort((starts, doc_ids, codes))
    first_rows = order[run_starts(codes[order])]
    return first_rows, np.flatnonzero(
        (doc_ids != doc_ids[first_rows[codes]]) | (starts != starts[first_rows[codes]])
    )


def _deduplicate_super_kmers(
    super_kmers: pd.DataFrame,
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the first occurrence of each super-k-mer and the spans of duplicates, whose windows are all repeated."""
    first_rows, duplicate_rows = _find_first_and_duplicate_rows(
        *[super_kmers[name].to_numpy() for name in ("string", "doc_id", "start")]
    )
    duplicates = super_kmers.iloc[duplicate_rows]
    lengths = np.array(
        [string.count(b" ") + 1 for string in duplicates["string"]], np.int64
    )
    starts = duplicates["start"].to_numpy(np.int64)
    return super_kmers.iloc[first_rows], _merge_spans(
        duplicates["doc_id"].to_numpy(), starts, starts + lengths
    )


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pd.DataFrame:
    spans = pd.DataFrame({"doc_id": doc_ids, "start": starts, "end": ends}).iloc[
        np.lexsort((starts, doc_ids))
    ]
    running_max_end = spans.groupby("doc_id")["end"].cummax().to_numpy()
    is_new_span = spans["start"].to_numpy() > np.roll(running_max_end, 1)
    is_new_span[run_starts(spans["doc_id"].to_numpy())] = True
    return spans[is_new_span].assign(end=running_max_end[np.roll(is_new_span, -1)])


def _pack_super_kmers(
    batches: Iterator[pa.RecordBatch], layout: _BucketLayout
) -> Iterator[pa.RecordBatch]:
    """For every few megabytes of input, yield compressed super-k-mers and map-side duplicate spans, by bucket."""
    compressor = make_compressor(layout.dictionary, level=_COMPRESSION_LEVEL)
    for batch in split_batches(batches, "text", _PACK_BATCH_BYTES):
        super_kmers, duplicate_spans = _deduplicate_super_kmers(
            pd.concat(
                [
                    _extract_super_kmers(chunk, layout)
                    for chunk in split_batches([batch], "text")
                ]
            )
        )
        if len(super_kmers):
            columns = _group_by_bucket(
                super_kmers.drop(columns="route"),
                super_kmers["route"].to_numpy() % layout.buckets,
            )
            compressed = [
                compressor.compress(b"\n".join(strings))
                for strings in columns.pop("string").to_numpy(False)
            ]
            yield pa.record_batch(
                columns | {"end": [None] * len(compressed), "packed": compressed},
                _PACKED_SCHEMA,
            )
        if len(duplicate_spans):
            columns = _group_by_bucket(
                duplicate_spans, duplicate_spans["doc_id"].to_numpy() % layout.buckets
            )
            yield pa.record_batch(
                columns | {"packed": [None] * len(columns["bucket"])}, _PACKED_SCHEMA
            )


def _group_by_bucket(rows: pd.DataFrame, buckets: np.ndarray) -> dict:
    """Return a dict of columns with one row per bucket, collecting each column of ``rows`` into a list."""
    buckets, bucket_indices = np.unique(buckets, return_inverse=True)
    order = np.lexsort((rows["start"], rows["doc_id"], bucket_indices))
    grouped = {
        name: to_list_array(
            values.to_numpy()[order], bucket_indices[order], len(buckets)
        )
        for name, values in rows.items()
    }
    return {"bucket": buckets, **grouped}


def _find_repeated_spans_in_bucket(
    batches: Iterator[pa.RecordBatch], layout: _BucketLayout
) -> Iterator[pa.RecordBatch]:
    """Find one bucket's repeated spans, deduplicating incrementally so only distinct super-k-mers accumulate."""

    def flatten_columns(batch: pa.RecordBatch, *names: str) -> pd.DataFrame:
        return pd.DataFrame(
            {name: batch[name].flatten().to_numpy().astype(np.int64) for name in names}
        )

    def iter_spans() -> Iterator[pd.DataFrame]:
        decompressor = make_decompressor(layout.dictionary)
        buffered = []
        for batch in batches:
            yield flatten_columns(
                batch.filter(batch["packed"].is_null()), "doc_id", "start", "end"
            )
            batch = batch.filter(batch["packed"].is_valid())
            for chunk in split_batches([batch], "packed", _PACK_BATCH_BYTES):
                strings = b"\n".join(
                    map(decompressor.decompress, chunk["packed"].to_pylist())
                ).split(b"\n")
                buffered.append(
                    flatten_columns(chunk, "doc_id", "start").assign(
                        string=pd.Series(strings, dtype=object)
                    )
                )
                if sum(map(len, buffered[1:])) >= len(buffered[0]):
                    distinct, duplicate_spans = _deduplicate_super_kmers(
                        pd.concat(buffered)
                    )
                    buffered = [distinct]
                    yield duplicate_spans
        if buffered:
            yield _find_repeated_windows(pd.concat(buffered), layout.window)

    return (
        pa.RecordBatch.from_pandas(spans, preserve_index=False)
        for spans in iter_spans()
    )


def _find_repeated_windows(super_kmers: pd.DataFrame, window: int) -> pd.DataFrame:
    strings = pa.array(super_kmers["string"], pa.large_binary())
    chunks = []
    for row_slice in slice_by_bytes(strings):
        words = _TokenizedTexts(super_kmers["string"].iloc[row_slice].tolist())
        window_starts = ngram_starts(words.rows, window)
        chunks.append(
            (
                row_slice.start,
                words,
                window_starts,
                words.run_hasher()(window_starts, window_starts + window),
            )
        )
    hashes = np.sort(np.concatenate([chunk[-1] for chunk in chunks]))
    duplicate_hashes = pd.Index(hashes[1:][hashes[1:] == hashes[:-1]]).unique()

    candidates, source_rows, offsets = [], [], []
    for first_row, words, window_starts, hashes in chunks:
        window_starts = window_starts[duplicate_hashes.get_indexer(hashes) >= 0]
        candidates += words.strings(window_starts, window_starts + window)
        source_rows.append(first_row + words.rows[window_starts])
        offsets.append(window_starts - words.firsts[words.rows[window_starts]])
    source_rows = np.concatenate(source_rows)
    doc_ids = super_kmers["doc_id"].to_numpy()[source_rows]
    starts = super_kmers["start"].to_numpy()[source_rows] + np.concatenate(offsets)
    _, duplicate_rows = _find_first_and_duplicate_rows(
        np.array(candidates, object), doc_ids, starts
    )
    return _merge_spans(
        doc_ids[duplicate_rows], starts[duplicate_rows], starts[duplicate_rows] + window
    )


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[bytes | None, int, int]:
    """Remove the words in ``spans`` and return ``(text, n_words, n_removed)``. The text is None if ``spans`` is."""
    if spans is None:
        return None, len(text.split()), 0
    words = re.findall(rb"\S+\s*", text)
    keep_mask = np.ones(len(words), bool)
    for start, end in spans:
        keep_mask[start:end] = False
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    return (
        leading_whitespace + b"".join(compress(words, keep_mask)),
        len(words),
        len(words) - int(keep_mask.sum()),
    )
