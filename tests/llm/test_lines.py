import random
from itertools import combinations_with_replacement

import pytest

from tallydeck.llm import lines, queries, sql
from tallydeck.llm.lines import remove_repeated_lines, find_repeated_runs
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)


def brute_force_line_dedup(texts, min_run):
    seen = set()
    for doc_id, text in enumerate(texts):
        doc_lines, removed = text.split("\n"), set()
        non_blank_indices = [
            index for index, line in enumerate(doc_lines) if line.strip()
        ]
        for run_indices in zip(
            *[non_blank_indices[offset:] for offset in range(min_run)]
        ):
            if (
                run := tuple(doc_lines[index].strip() for index in run_indices)
            ) in seen:
                removed.update(range(run_indices[0], run_indices[-1] + 1))
            seen.add(run)
        yield doc_id, "\n".join(
            line for index, line in enumerate(doc_lines) if index not in removed
        ), len(removed)


@pytest.mark.parametrize("min_run", [1, 2, 3, 5])
def test_line_dedup_matches_brute_force(spark, min_run):
    rng = random.Random(min_run)
    choices = ["a", " a\r", "b", "c", "d", "", " "]
    texts = ["\n".join(rng.choices(choices, k=rng.randint(0, 25))) for _ in range(80)]
    result_df = remove_repeated_lines(make_documents_df(spark, texts), min_run).select(
        "doc_id", "text", "lines_removed"
    )
    assert_rows(result_df, list(brute_force_line_dedup(texts, min_run)))


@pytest.mark.parametrize(("min_run", "min_words"), [(3, 3), (3, 1), (5, 6)])
def test_line_dedup_with_min_words_matches_brute_force(spark, min_run, min_words):
    rng = random.Random(min_words)
    choices = ["a", "b", "c d", " c d\r", "e\tf  g", "h i j k l m n", "", " "]
    docs = [rng.choices(choices, k=rng.randint(1, 9)) for _ in range(80)]
    seen, expected = set(), []
    for doc_id, doc_lines in enumerate(docs):
        non_blank_indices, removed = [
            index for index, line in enumerate(doc_lines) if line.strip()
        ], set()
        for first, last in combinations_with_replacement(non_blank_indices, 2):
            run = tuple(
                line.strip() for line in doc_lines[first : last + 1] if line.strip()
            )
            if run in seen and (
                len(run) >= min_run or len(" ".join(run).split()) >= min_words
            ):
                removed.update(range(first, last + 1))
            seen.add(run)
        expected.append(
            (
                doc_id,
                "\n".join(
                    line for index, line in enumerate(doc_lines) if index not in removed
                ),
                len(removed),
            )
        )
    result_df = remove_repeated_lines(
        make_documents_df(spark, list(map("\n".join, docs))), min_run, min_words
    )
    assert_rows(result_df.select("doc_id", "text", "lines_removed"), expected)


def test_removes_one_and_two_line_duplicates(spark):
    # The copyright notices are synthetic test data.
    long_line = generate_text(0, 400)
    notice = "All rights reserved."
    chinese_notice = "本站内容未经许可不得转载"
    first_text = f"{long_line}\n{notice}\n{chinese_notice}\nHome\nAbout us"
    texts = [
        first_text,
        long_line,
        f"x\n{notice}\ny",
        f"{chinese_notice}\nz",
        "Home\n\nAbout us\nw",
        "About us\nv",
    ]
    result_df = remove_repeated_lines(make_documents_df(spark, texts)).select(
        "doc_id", "text", "lines_removed"
    )
    assert_rows(
        result_df,
        [
            (0, first_text, 0),
            (1, "", 1),
            (2, "x\ny", 1),
            (3, "z", 1),
            (4, "w", 3),
            (5, texts[5], 0),
        ],
    )


def test_match_extends_to_both_ends_of_run(spark):
    texts = ["x a b c d e f g y", "p q a b c d e f g r a b", "c d e z c d e"]
    runs_df = find_repeated_runs(
        make_documents_df(spark, [text.replace(" ", "\n") for text in texts])
    )
    assert_rows(runs_df, [(1, 2, 8, 0), (2, 0, 2, 0), (2, 4, 6, 0)])


def test_matches_reference_sql_on_sample(spark, sample_dir):
    assert_matches_sql(
        queries.deduplicated_lines(spark, sample_dir),
        sql.DEDUPLICATED_LINES_SQL,
        sample_dir,
    )


def test_handles_nulls_duplicates_and_colliding_columns(spark):
    run = "a\nb\nc"
    rows = [
        (0, None),
        (1, ""),
        (2, run),
        (2, run),
        (3, run),
        (3, run),
        (None, run),
        (4, "a\nb"),
    ]
    docs_df = with_colliding_columns(
        make_documents_df(spark, rows), "LINES_REMOVED", "first_line"
    )
    result_df = remove_repeated_lines(docs_df)
    expected = [
        (doc_id, "", 3) if doc_id == 3 else (doc_id, text, 0) for doc_id, text in rows
    ]
    assert_rows(result_df.select("doc_id", "text", "lines_removed"), expected)
    assert_colliding_columns_preserved(result_df)
    assert remove_repeated_lines(docs_df.limit(0)).isEmpty()


def test_handles_text_with_many_lines(spark):
    repeated_block = "\n".join(map(str, range(100_000)))
    result_df = remove_repeated_lines(
        make_documents_df(spark, [f"{repeated_block}\n{repeated_block}\nend"])
    ).select("text", "lines_removed")
    assert_rows(result_df, [(f"{repeated_block}\nend", 100_000)])


def test_plan_has_no_python_udfs(spark, monkeypatch, capsys):
    monkeypatch.setattr(lines, "materialized", lambda df, _label: df)
    remove_repeated_lines(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert "xxhash64" in plan
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
