import math

import pytest

from tallydeck.llm import queries
from tallydeck.llm.quality import (
    STATISTICS,
    Rule,
    RuleEnsemble,
    fit_quality_rules,
    score_quality,
    parse_tree_rules,
)
from tallydeck.llm.tables import read_corpus
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    make_rows_df,
    with_colliding_columns,
)

TREE_DEBUG_STRING = """DecisionTreeClassificationModel: depth=2, numNodes=5, numClasses=2, numFeatures=11
  If (feature 0 <= 10.5)
   Predict: 0.0
  Else (feature 0 > 10.5)
   If (feature 0 <= 2.5E3)
    Predict: 1.0
   Else (feature 0 > 2.5E3)
    Predict: 0.0
"""


def make_labels_df(spark, rows):
    return make_rows_df(spark, "doc_id long, quality int", rows)


def score_texts(spark, model, texts):
    return [
        row.score
        for row in score_quality(make_documents_df(spark, texts), model).collect()
    ]


def test_parses_each_tree_path_into_a_rule():
    expected = [
        "words <= 10.5",
        "words > 10.5",
        "words > 10.5 AND words <= 2500",
        "words > 2500",
    ]
    assert list(map(str, parse_tree_rules(TREE_DEBUG_STRING))) == expected


def test_statistics_match_hand_computed_values(spark):
    expected = (
        10,
        20 / 10,
        6 / 10,
        10 / 3,
        1 / 3,
        10 / 29,
        12 / 20,
        2 / 20,
        2 / 20,
        4 / 20,
        4 / 10,
    )
    bounds = [
        (name, value - 1e-9, value + 1e-9)
        for name, value in zip(STATISTICS, expected, strict=True)
    ]
    model = RuleEnsemble(
        0, {Rule((bound,)): 2.0**-index for index, bound in enumerate(bounds)}
    )
    (score,) = score_texts(spark, model, ["Ab éd | .\n\nAb éd | .\n42 wxyz!?"])
    assert math.log(score / (1 - score)) == pytest.approx(2 - 2.0 ** (1 - len(bounds)))


def test_lasso_selects_few_rules_and_scoring_uses_no_python_udfs(spark, capsys):
    # The low-quality texts are synthetic test data.
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text[:30]}\n" * 20,
    ]
    texts = [transforms[n % 6](generate_text(n, 20 + n % 50)) for n in range(360)]
    labels_df = make_labels_df(spark, [(n, int(n % 6 < 3)) for n in range(300)])
    model = fit_quality_rules(
        with_colliding_columns(make_documents_df(spark, texts), "label"),
        with_colliding_columns(labels_df, "text"),
    )
    assert 2 <= len(model.weights) <= 25
    assert " if " in str(model)
    assert [score >= 0.7 for score in score_texts(spark, model, texts[300:])] == [
        n % 6 < 3 for n in range(60)
    ]
    assert (
        score_texts(spark, model, [f"{texts[0]} {generate_text(0, 200_000).upper()}"])[
            0
        ]
        < 0.3
    )
    score_quality(spark.range(9).selectExpr("string(id) AS text"), model).explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Exchange")
    )


def test_predicts_held_out_labels(spark, sample_dir):
    result_df = queries.quality_scores(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        result_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert pass_rate_by_label[1] >= 0.97
    assert pass_rate_by_label[0] <= 0.1


def test_handles_nulls_duplicates_and_colliding_columns(spark):
    model = RuleEnsemble(0, {Rule((("words", -math.inf, 0),)): -800.0})
    docs_df = with_colliding_columns(
        make_documents_df(spark, [(0, None), (1, ""), (None, "a"), (2, "a"), (2, "a")]),
        "score",
    )
    result_df = score_quality(docs_df, model)
    assert_rows(
        result_df.select("doc_id", "score"),
        [(0, 0.0), (1, 0.0), (None, 0.5), (2, 0.5), (2, 0.5)],
    )
    assert_colliding_columns_preserved(result_df)
    assert score_quality(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "share"),
    [
        ([], 0.5),
        ([(0, 1), (0, 1), (1, None), (None, 0), (9, 0)], 0.75),
        ([(0, 0), (1, 0)], 1 / 6),
        ([(0, 0), (1, 1)], 0.5),
    ],
)
def test_uninformative_labels_fall_back_to_smoothed_class_prior(spark, rows, share):
    model = fit_quality_rules(
        make_documents_df(spark, ["same", "same"]), make_labels_df(spark, rows)
    )
    assert score_texts(spark, model, [None, "other text"]) == pytest.approx([share] * 2)
