"""Zstandard dictionary helpers. A dictionary lets short texts compress about as well as long ones."""

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, substring, xxhash64

DICTIONARY_BYTES = 110 * 1024

_MAX_SAMPLES = 1_000
_SAMPLE_BYTES = 4_096


def train_dictionary(texts: DataFrame, n_rows: int) -> bytes:
    """Train a compression dictionary on a DataFrame with one binary column and about ``n_rows`` rows.

    Samples at most four megabytes, and returns empty bytes if there is too little text to train on.
    The dictionary only affects the compression ratio.
    """
    sampled = texts.toDF("text").sample(min(1.0, _MAX_SAMPLES / max(n_rows, 1)), seed=0)
    snippets = sampled.select(substring("text", 1, _SAMPLE_BYTES).alias("text")).filter(
        length("text") > 0
    )
    samples = [
        bytes(row.text)
        for row in snippets.orderBy(xxhash64("text")).limit(_MAX_SAMPLES).collect()
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def make_compressor(dictionary: bytes, **options) -> zstandard.ZstdCompressor:
    """Create a compressor, using ``dictionary`` if it is not empty."""
    return zstandard.ZstdCompressor(**_dictionary_kwargs(dictionary), **options)


def make_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """Create a decompressor, using ``dictionary`` if it is not empty."""
    return zstandard.ZstdDecompressor(**_dictionary_kwargs(dictionary))


def _dictionary_kwargs(dictionary: bytes) -> dict:
    return (
        {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    )
