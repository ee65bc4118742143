"""Word-based language identification with backoff to character n-grams.

Implements HeLI (Jauhiainen, Lindén and Jauhiainen, VarDial 2016). A word in any language's vocabulary is scored by
its log frequency in each language. An out-of-vocabulary word backs off to the longest character n-grams with a match.
The model is trained on a bounded sample and broadcast, so classifying a corpus takes one scan and no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallydeck.llm.arrays import (
    concat_ranges,
    run_starts,
    split_batches,
    slice_by_bytes,
)
from tallydeck.llm.tables import to_utf8_bytes
from tallydeck.llm.tokens import Tokens
from tallydeck.sources.tables import records_to_df

UNDETERMINED = "und"
SAMPLE_BYTES = 16_000_000
MAX_LANGUAGES = 2_000

# Feature types in backoff order: the whole word, then n-grams from longest to shortest.
_WHOLE_WORD = 0
_ORDERS = (_WHOLE_WORD, 6, 5, 4, 3, 2, 1)
# Pseudocount for a feature unseen in a language, relative to the total count of the language with the most text.
_SMOOTHING_COUNT = 0.2
_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies of words and n-grams.

    ``tables`` maps each order to a sparse table of four arrays: the feature hashes, the offsets of each feature's
    entries, each entry's language index, and each entry's log frequency ratio relative to an unseen feature.
    """

    languages: list[str]
    tables: dict[int, tuple[pd.Index, np.ndarray, np.ndarray, np.ndarray]]


def fit_language_model(
    labelled_df: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of a sample of whole documents. Rows missing either are dropped.

    The ``sample_bytes`` budget is split equally across languages, and each exceeds its share by at most one document.
    Every word and n-gram in the sample is retained, so the budget also bounds the model size.
    """
    valid_df = labelled_df.where("lang IS NOT NULL AND text <> ''").select(
        "lang", to_utf8_bytes("text")
    )
    languages, sample_df = _balanced_sample(valid_df, sample_bytes)
    counts_pdf = (
        sample_df.mapInArrow(
            _count_features, "order byte, feature long, language short, count long"
        )
        .groupBy("order", "feature", "language")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .to_pandas()
    )
    return LanguageModel(
        languages,
        {
            order: _build_frequency_table(group)
            for order, group in counts_pdf.groupby("order")
        },
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its confidence from 0 to 1.

    Text that is null or contains no letters gets ``und`` with score 0, as does all text if the model is empty.
    Ties are broken by language name. Each row is classified independently, regardless of its id.
    """
    broadcast_tables = docs_df.sparkSession.sparkContext.broadcast(model.tables)
    labels = np.array(model.languages or [UNDETERMINED], object)

    @arrow_udf("lang_pred string, score double")
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        language_ids = np.zeros(len(texts), int)
        confidence = np.zeros(len(texts))
        for row_slice in slice_by_bytes(texts) if broadcast_tables.value else ():
            language_ids[row_slice], confidence[row_slice] = _predict_languages(
                Tokens(texts[row_slice]), broadcast_tables.value, len(labels)
            )
        predicted_labels = pa.array(
            np.where(confidence > 0, labels[language_ids], UNDETERMINED), pa.string()
        )
        return pa.StructArray.from_arrays(
            [predicted_labels, confidence], ["lang_pred", "score"]
        )

    prediction = predict_language_udf(to_utf8_bytes("text"))
    return docs_df.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_confidence(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose language is identified with a confidence of at least ``min_score``, preserving the schema.

    An empty model cannot identify languages, so it only drops rows whose text is null or contains no letters.
    """
    if not model.tables:
        return docs_df.where(col("text").rlike(r"\p{L}"))
    nested_df = docs_df.select("text", struct("*").alias("document"))
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return identify_language(nested_df, model).where(is_confident).select("document.*")


def _balanced_sample(df: DataFrame, sample_bytes: int) -> tuple[list[str], DataFrame]:
    """Return the languages and a stratified sample of distinct texts in hash order. Rows are prefiltered before the shuffle."""
    df = df.withColumns(
        {"draw": pmod(xxhash64("text"), lit(_HASH_RANGE)), "bytes": length("text")}
    )
    language_stats = (
        df.groupBy("lang")
        .agg(F.sum("bytes"), F.min("draw"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    bytes_per_language = sample_bytes / max(len(language_stats), 1)
    thresholds = [
        {
            "lang": lang,
            "language": language_id,
            "last_draw": min_hash
            + int(_HASH_RANGE * min(1, 2 * bytes_per_language / total_bytes)),
        }
        for language_id, (lang, total_bytes, min_hash) in enumerate(language_stats)
    ]
    thresholds = records_to_df(
        df.sparkSession, thresholds, "lang string, language short, last_draw long"
    )
    language_window = Window.partitionBy("language").orderBy("draw", "text")
    sample_df = (
        df.join(broadcast(thresholds), "lang")
        .where("draw <= last_draw")
        .select("language", "draw", "bytes", "text")
        .distinct()
        .withColumn("before", F.sum("bytes").over(language_window) - col("bytes"))
        .where(col("before") < bytes_per_language)
    )
    return [row.lang for row in language_stats], sample_df.select("language", "text")


def _extract_features(
    tokens: Tokens, token_indices: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected tokens' feature hashes for one order, and each feature's position in ``token_indices``."""
    if order == _WHOLE_WORD:
        return tokens.hashes[token_indices].view(np.int64), np.arange(
            len(token_indices)
        )
    # N-grams include the space on either side of a word, except for unigrams, since a space alone is uninformative.
    padding = int(order > 1)
    ngram_counts = np.maximum(
        tokens.ends[token_indices]
        - tokens.starts[token_indices]
        + 2 * padding
        - order
        + 1,
        0,
    )
    starts = concat_ranges(tokens.starts[token_indices] - padding, ngram_counts)
    return tokens.hasher(starts, starts + order).view(np.int64), np.repeat(
        np.arange(len(token_indices)), ngram_counts
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 2 << 20):
        language_ids = batch["language"].to_numpy()
        for language_id in np.unique(language_ids):
            tokens = Tokens(batch["text"].filter(language_ids == language_id))
            _, token_indices, token_counts = np.unique(
                tokens.hashes, return_index=True, return_counts=True
            )
            for order in _ORDERS:
                features, token_positions = _extract_features(
                    tokens, token_indices, order
                )
                codes, unique_features = pd.factorize(features)
                columns = {
                    "order": np.full(len(unique_features), order, np.int8),
                    "feature": unique_features,
                    "language": np.full(len(unique_features), language_id),
                    "count": np.bincount(codes, token_counts[token_positions]).astype(
                        np.int64
                    ),
                }
                yield pa.record_batch(columns)


def _build_frequency_table(
    counts_pdf: pd.DataFrame,
) -> tuple[pd.Index, np.ndarray, np.ndarray, np.ndarray]:
    features, language_ids, counts = (
        column.to_numpy()
        for _, column in counts_pdf.sort_values(["feature", "language"])
        .drop(columns="order")
        .items()
    )
    totals = np.bincount(language_ids, counts)
    log_ratios = np.log(counts / totals[language_ids]) - np.log(
        _SMOOTHING_COUNT / totals.max()
    )
    offsets = run_starts(features)
    return (
        pd.Index(features[offsets]),
        np.append(offsets, len(features)),
        language_ids,
        log_ratios.astype(np.float32),
    )


def _predict_languages(
    tokens: Tokens, tables: dict, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    scores = np.zeros(len(tokens.counts) * n_languages)
    unscored_indices = np.arange(len(tokens.rows))
    for order in (order for order in _ORDERS if order in tables):
        vocabulary, offsets, language_ids, log_ratios = tables[order]
        features, token_positions = _extract_features(tokens, unscored_indices, order)
        feature_ids = vocabulary.get_indexer(features)
        feature_ids, token_positions = (
            feature_ids[feature_ids >= 0],
            token_positions[feature_ids >= 0],
        )
        match_counts = np.bincount(token_positions, minlength=len(unscored_indices))
        n_entries = offsets[feature_ids + 1] - offsets[feature_ids]
        entry_indices = concat_ranges(offsets[feature_ids], n_entries)
        token_positions = np.repeat(token_positions, n_entries)
        score_indices = (
            tokens.rows[unscored_indices[token_positions]] * n_languages
            + language_ids[entry_indices]
        )
        scores += np.bincount(
            score_indices,
            log_ratios[entry_indices] / match_counts[token_positions],
            len(scores),
        )
        unscored_indices = unscored_indices[match_counts == 0]

    # Words are not independent, so scale the scores to grow only with the square root of the word count.
    logits = (
        scores.reshape(-1, n_languages) / np.sqrt(np.maximum(tokens.counts, 1))[:, None]
    )
    confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    return logits.argmax(axis=1), np.where(tokens.counts > 0, confidence, 0)
