"""Line-level corpus deduplication by winnowing, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects the minimum line hash in each window of ``min_run``
lines as a fingerprint. Two copies of a run that long must therefore share a fingerprint at the same offset in the run.
Positions are joined on fingerprint, and each match is extended over the preceding and following lines.

Fingerprints are skewed (one boilerplate line can cover a third of all documents), so positions are never self-joined.
Each carries its neighbours' hashes and is matched to the earliest position with an identical extension. A longer match
reaches the next fingerprint on either side, so merging the extensions recovers the full repeated run.

Run length is also measured in words. A run that is shorter than a window but has at least ``min_words`` words is hashed
as a whole and matched to its first occurrence in the same way.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tallydeck.llm.tables import UNSPACED_SCRIPT_RANGES, join_results
from tallydeck.operators.keyed import null_safe_join
from tallydeck.storage.scratch import materialized

MIN_RUN = 3

_PADDING = " \t\r\v\f"
_WORD = rf"[{UNSPACED_SCRIPT_RANGES}]|[^\s{UNSPACED_SCRIPT_RANGES}]+"


def find_repeated_runs(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int | None = None
) -> DataFrame:
    """Return the zero-based ranges ``first_line`` to ``last_line`` of each ``doc_id`` that duplicate earlier lines.

    A line is a duplicate if it is part of a run of ``min_run`` lines or ``min_words`` words that also occurs earlier,
    either in a document with a smaller id or in the same document. ``earliest_doc_id`` is the first document containing
    any such run in the range. Lines are trimmed before comparison. Blank lines neither count towards a run nor break
    it. In scripts without spaces, each character counts as a word.

    ``min_words`` defaults to ``min_run``, the minimum word count of that many lines.
    """
    min_words = min_run if min_words is None else min_words
    if min_run < 1 or min_words < 1:
        raise ValueError("a run has at least one line and one word")
    positions = materialized(_fingerprint_positions(docs, min_run), "line-fingerprints")
    duplicate_fingerprints = (
        positions.groupBy("fingerprint").count().filter("count > 1")
    )
    candidates = null_safe_join(
        positions, duplicate_fingerprints, ["fingerprint"], "semi"
    )
    runs = materialized(
        _extend_to_windows(candidates, min_run).unionByName(
            _short_runs(docs, min_run, min_words)
        ),
        "line-matches",
    )
    first_occurrences = (
        runs.groupBy("fingerprint", "extension")
        .agg(
            expr("min(struct(doc_id, first_line)) AS earliest"),
            expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    matches = null_safe_join(runs, first_occurrences, ["fingerprint", "extension"])
    return _merge_line_ranges(matches.filter("struct(doc_id, first_line) > earliest"))


def remove_repeated_lines(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int | None = None
) -> DataFrame:
    """Remove the lines found by :func:`find_repeated_runs` from each row's ``text`` and add a ``lines_removed`` count.

    A text with all lines removed becomes empty. Null texts, texts shorter than a run and rows with a null id are left
    unchanged. Rows that share an id are one document: none precedes another, and the same lines are removed from all.
    """
    line_numbers = expr(
        "flatten(collect_list(sequence(first_line, last_line))) AS lines_removed"
    )
    joined = join_results(
        docs,
        find_repeated_runs(docs, min_run, min_words)
        .groupBy("doc_id")
        .agg(line_numbers),
    )
    removed = col("lines_removed")
    return joined.withColumns(
        {
            "text": when(removed.isNull(), col("text")).otherwise(
                _remove_lines(col("text"), removed)
            ),
            "lines_removed": coalesce(array_size(removed), lit(0)).cast("long"),
        }
    )


def _non_blank_lines(docs: DataFrame) -> DataFrame:
    """Return the ``texts``, ``hashes`` and ``numbers`` of each document's non-blank lines."""
    lines = transform(
        split("text", "\n"),
        lambda line, index: struct(
            btrim(line, lit(_PADDING)).alias("text"), index.alias("number")
        ),
    )
    hashes_expr = "transform(lines, line -> xxhash64(line.text)) AS hashes"
    return (
        docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
        .select(
            "doc_id", F.filter(lines, lambda line: line["text"] != "").alias("lines")
        )
        .selectExpr(
            "doc_id", "lines.text AS texts", hashes_expr, "lines.number AS numbers"
        )
    )


def _fingerprint_positions(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per fingerprint line, with its hash and the hashes and numbers of lines within a window of it."""
    hashes_expr = f"slice(hashes, start, {window})"
    argmins_expr = f"""array_distinct(transform(
        IF(size(hashes) >= {window}, sequence(1, size(hashes) - {window} + 1), array()),
        start -> int(start - 1 + array_position({hashes_expr}, array_min({hashes_expr})))))"""
    slice_args = f"greatest(at - {window} + 1, 1), least(at, {window}) + {window} - 1"
    position_expr = f"""named_struct(
        'fingerprint', element_at(hashes, at),
        'anchor', least(at, {window}),
        'hashes', slice(hashes, {slice_args}),
        'numbers', slice(numbers, {slice_args}))"""
    return _non_blank_lines(docs).selectExpr(
        "doc_id", f"inline(transform({argmins_expr}, at -> {position_expr}))"
    )


def _extend_to_windows(positions: DataFrame, window: int) -> DataFrame:
    """Explode each position into every full window for which it is the fingerprint."""
    return (
        positions.withColumn(
            "start", expr(f"explode(sequence(1, size(hashes) - {window} + 1))")
        )
        .withColumn("run", F.slice("hashes", col("start"), window))
        .filter("start - 1 + array_position(run, array_min(run)) = anchor")
        .selectExpr(
            "fingerprint",
            "xxhash64(run) AS extension",
            "doc_id",
            "element_at(numbers, start) AS first_line",
            f"element_at(numbers, start + {window} - 1) AS last_line",
        )
    )


def _short_runs(docs: DataFrame, window: int, min_words: int) -> DataFrame:
    """Return runs shorter than a window that have at least ``min_words`` words, each fingerprinted as a whole."""
    # Cap each line's word count at min_words, since further words cannot affect the result.
    prefix_pattern = rf"^(?:\s*(?:{_WORD})){{1,{min_words}}}"
    word_counts = transform(
        "texts",
        lambda line: regexp_count(regexp_extract(line, prefix_pattern, 0), lit(_WORD)),
    )
    lengths_expr = (
        f"filter(sequence(1, {window}), n -> n < {window} AND n <= size(hashes))"
    )
    starts_expr = f"""filter(
        sequence(1, size(hashes) - n + 1),
        at -> aggregate(slice(words, at, n), 0, (total, more) -> total + more) >= {min_words})"""
    run_expr = """named_struct(
        'fingerprint', xxhash64(slice(hashes, at, n)),
        'extension', 0L,
        'first_line', element_at(numbers, at),
        'last_line', element_at(numbers, at + n - 1))"""
    return (
        _non_blank_lines(docs)
        .withColumn("words", word_counts)
        .selectExpr(
            "doc_id",
            f"inline(flatten(transform({lengths_expr}, n -> transform({starts_expr}, at -> {run_expr}))))",
        )
    )


def _merge_line_ranges(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("first_line", "last_line")
    prev_max_end = F.max("last_line").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("detached", col("first_line") > prev_max_end + 1)
        .withColumn("stretch", count_if("detached").over(doc_window))
        .groupBy("doc_id", "stretch")
        .agg(
            expr("min(first_line) AS first_line"),
            expr("max(last_line) AS last_line"),
            expr("min(earliest.doc_id) AS earliest_doc_id"),
        )
        .drop("stretch")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda index: lines[index]), "\n")

    # Bind the split text to a lambda argument so it is evaluated once instead of once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
