import math
from collections import Counter

import pytest

from tallydeck.llm import queries
from tallydeck.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_confidence,
)
from tallydeck.llm.tables import read_corpus
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)

ALPHABETS = {"aa": "abcde", "bb": "cdefg", "ru": "абвгд"}
TRAINING_ROWS = [
    (n, generate_text(n, 300, alphabet), lang)
    for n, (lang, alphabet) in enumerate(ALPHABETS.items())
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_documents_df(spark, TRAINING_ROWS))


def predict_languages(spark, model, texts):
    return [
        (row.lang_pred, row.score)
        for row in identify_language(make_documents_df(spark, texts), model).collect()
    ]


def features(word, order):
    ngrams = (
        [f" {word} "[n : n + order] for n in range(len(word) + 3 - order)]
        if order
        else [word]
    )
    return [ngram for ngram in ngrams if ngram != " "]


def reference_prediction(text):
    scores = Counter(dict.fromkeys(ALPHABETS, 0))
    for word in text.split():
        for order in (0, 6, 5, 4, 3, 2, 1):
            counts_by_lang = {
                lang: Counter(f for w in train_text.split() for f in features(w, order))
                for _, train_text, lang in TRAINING_ROWS
            }
            unseen_prob = 0.2 / max(
                counts.total() for counts in counts_by_lang.values()
            )
            if known_features := [
                f
                for f in features(word, order)
                if any(f in counts for counts in counts_by_lang.values())
            ]:
                for lang, counts in counts_by_lang.items():
                    scores[lang] += sum(
                        math.log(counts[f] / counts.total() or unseen_prob)
                        for f in known_features
                    ) / len(known_features)
                break
    ((best_lang, best_score),) = scores.most_common(1)
    return best_lang, 1 / sum(
        math.exp((score - best_score) / math.sqrt(len(text.split())))
        for score in scores.values()
    )


def test_scores_match_reference_implementation(spark, model):
    texts = [generate_text(seed, 1 + seed % 4, "abcdefgz") for seed in range(20)] + [
        TRAINING_ROWS[1][1][:40]
    ]
    for text, (lang, score) in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        assert (lang, pytest.approx(score, rel=1e-4)) == reference_prediction(text)


def test_known_word_does_not_back_off_to_character_ngrams(spark):
    model = fit_language_model(
        make_documents_df(
            spark, [(0, "xyz xyz abab", "one"), (1, "ababa babab aba bab", "two")]
        )
    )
    assert [
        lang for lang, _ in predict_languages(spark, model, ["ABAB!", "ababab"])
    ] == ["one", "two"]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    result_df = queries.document_languages(spark, sample_dir).join(
        read_corpus(spark, sample_dir), "doc_id"
    )
    accuracy, held_out_fraction = result_df.selectExpr(
        "avg(IF(held_out, int(lang = lang_pred), NULL))", "avg(int(held_out))"
    ).first()
    assert accuracy >= 0.98
    assert held_out_fraction == pytest.approx(0.25, abs=0.03)


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    texts = [None, "", " \n", "12 + 3 = ½", "́"]
    assert predict_languages(spark, model, texts) == [("und", 0)] * len(texts)
    filtered_df = filter_by_language_confidence(
        with_colliding_columns(make_documents_df(spark, [*texts, "где"]), "score"),
        model,
    )
    assert_rows(filtered_df.select("text", "score"), [("где", "theirs")])


def test_tie_resolves_to_first_language(spark, model):
    assert predict_languages(spark, model, ["漢字"]) == [("aa", pytest.approx(1 / 3))]


def test_very_long_text_is_not_truncated(spark, model):
    assert predict_languages(
        spark,
        model,
        [f"{generate_text(1, 90_000, 'ab')} {generate_text(2, 150_000, 'абв')}"],
    ) == [("ru", 1)]


def test_handles_duplicates_null_ids_and_colliding_columns(spark, model):
    docs_df = with_colliding_columns(
        make_documents_df(spark, [(None, "где"), (1, "где"), (1, "где")]),
        "SCORE",
        "language",
        "bytes",
    )
    result_df = identify_language(docs_df, model)
    assert_rows(
        result_df.select("doc_id", "lang_pred"), [(None, "ru"), (1, "ru"), (1, "ru")]
    )
    assert_colliding_columns_preserved(result_df)
    assert identify_language(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(0, "abc", None), (1, None, "aa"), (2, "123", "aa")]]
)
def test_empty_model_predicts_undetermined_and_keeps_texts_with_words(spark, rows):
    model = fit_language_model(with_colliding_columns(make_documents_df(spark, rows)))
    assert predict_languages(spark, model, ["abc"]) == [("und", 0)]
    assert_rows(
        filter_by_language_confidence(
            make_documents_df(spark, ["abc", "12", None]), model
        ).select("text"),
        [("abc",)],
    )


def test_sampling_limits_model_size_and_keeps_rare_languages(spark):
    rows = [(n, generate_text(n, 50), "common") for n in range(400)] + [
        (400, generate_text(0, 50, "абвгд"), "rare")
    ]
    model = fit_language_model(make_documents_df(spark, rows), sample_bytes=4_000)
    assert 200 < len(model.tables[0][0]) < 500
    assert [lang for lang, _ in predict_languages(spark, model, ["где", "word"])] == [
        "rare",
        "common",
    ]
