"""Schemas and a reader for the corpus tables in a data directory, plus helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_extract_all

from tallydeck.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Regex character class ranges for scripts written without spaces between words: first Thai, Lao, Tibetan, Myanmar,
# Khmer and the Tai scripts, then kana, Bopomofo and Yi, then Han.
UNSPACED_SCRIPT_RANGES = (
    "\u0e00-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf"
    "\u3040-\u312f\u31f0-\u31ff\uff66-\uff9f\ua000-\ua48f"
    "\u3005-\u3007\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003fffd"
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table. The embeddings schema is inferred because vectors may be single or double precision."""
    reader = spark.read if table == "embeddings" else spark.read.schema(SCHEMAS[table])
    return reader.parquet(table_path(data_dir, table))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def to_utf8_bytes(col_name: str) -> Column:
    """Cast a text column to binary so that invalid UTF-8 cannot fail a task. Nulls become empty bytes."""
    return coalesce(col_name, lit("")).cast("binary").alias(col_name)


def held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set, used for evaluation and never for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def join_results(df: DataFrame, results: DataFrame, key: str = "doc_id") -> DataFrame:
    """Left join ``results`` (at most one row per key) onto ``df``, replacing any non-key columns of the same name."""
    return df.drop(*results.drop(key).columns).join(results, key, "left")
