"""Queries that run each corpus operator on a full table in a data directory, returning one row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2

from tallydeck.llm.decontamination import flag_contaminated
from tallydeck.llm.embeddings import group_near_duplicate_vectors
from tallydeck.llm.extraction.main_text import extract_main_text, fit_extractor
from tallydeck.llm.extraction.starter_pages import generate_synthetic_pages
from tallydeck.llm.language import fit_language_model, identify_language
from tallydeck.llm.lines import remove_repeated_lines
from tallydeck.llm.mixing import plan_mix, cyclic_source_weights
from tallydeck.llm.quality import fit_quality_rules, score_quality
from tallydeck.llm.simhash import group_near_duplicates
from tallydeck.llm.substrings import remove_repeated_passages
from tallydeck.llm.tables import held_out, read_corpus, split_words
from tallydeck.llm.warc.archives import build_page_index, read_records, write_archives
from tallydeck.storage.scratch import new_scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
GOOD_QUALITY = 0.7


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out())
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling 3, 1, 2 and a budget of 150% of the corpus."""
    docs = read_corpus(spark, data_dir)
    mix = plan_mix(docs, cyclic_source_weights(docs, SOURCE_WEIGHTS))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing half of a benchmark item in any order, or one of its 13-grams, and report the item."""
    flagged = flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "coverage")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, using a maximum Hamming distance of 4."""
    groups = group_near_duplicates(read_corpus(spark, data_dir))
    hex_expr = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr(
        "doc_id", hex_expr, "component_id", "doc_id = component_id AS kept"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and runs of lines that have at least three words and occur earlier in the corpus."""
    return remove_repeated_lines(read_corpus(spark, data_dir)).select(
        "doc_id", "text", "lines_removed"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, dropping boilerplate such as menus, ads and comments."""
    extracted = extract_main_text(
        read_corpus(spark, data_dir, "pages"),
        fit_extractor(generate_synthetic_pages(spark)),
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and near-duplicate group at a cosine similarity of at least 0.9."""
    return group_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with rules trained without the labels of the 25% holdout set."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    model = fit_quality_rules(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that occur earlier, returning word counts and a hash of each remaining text."""
    cleaned = remove_repeated_passages(read_corpus(spark, data_dir))
    digest = sha2(concat_ws(" ", split_words(col("text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, storing duplicates once, then read them back and return the page index."""
    archives = write_archives(
        read_corpus(spark, data_dir, "pages"), new_scratch_folder(spark, "warc")
    )
    return build_page_index(read_records(archives)).drop("url")
