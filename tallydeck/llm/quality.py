"""An interpretable, rule-based quality classifier over text statistics.

Implements RuleFit (Friedman and Popescu, 2008). Every path from the root of a shallow tree is a candidate rule.
L1-regularized logistic regression selects a small subset, which is compiled into a single column expression. Scoring a
corpus is then a scan with no shuffle, Python UDF or model file.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat_ws,
    exp,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from tallydeck.llm.tables import split_words
from tallydeck.storage.scratch import materialized

MAX_EXAMPLES = 20_000

STATISTICS = (
    "words",
    "mean_word_length",
    "distinct_word_share",
    "words_per_line",
    "repeated_line_share",
    "repeated_line_char_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
)

_SPLIT = re.compile(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of ``(statistic, low, high)`` bounds, each meaning ``low < statistic <= high``."""

    bounds: tuple[tuple[str, float, float], ...]

    def holds(self, statistics: Column) -> Column:
        """Return the rule as a predicate on a struct of statistics."""
        conditions = [
            statistics[name] > low for name, low, _ in self.bounds if low > -math.inf
        ]
        return reduce(
            and_,
            conditions
            + [
                statistics[name] <= high
                for name, _, high in self.bounds
                if high < math.inf
            ],
        )

    def __str__(self) -> str:
        lower_bounds = [
            f"{name} > {low:.4g}" for name, low, _ in self.bounds if low > -math.inf
        ]
        return " AND ".join(
            lower_bounds
            + [
                f"{name} <= {high:.4g}"
                for name, _, high in self.bounds
                if high < math.inf
            ]
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log odds of good quality: an intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as a single expression over a struct of statistics."""
        terms = [
            when(rule.holds(statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        terms.append(lit(self.intercept))
        # Sum pairwise to keep the expression tree shallow, even with many rules.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return "\n".join(
            [
                f"{self.intercept:+.3f}",
                *(f"{weight:+.3f} if {rule}" for rule, weight in ranked),
            ]
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 24,
    max_depth: int = 3,
    l1_penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the full text of up to ``max_examples`` documents with a ``quality`` label of 0 or 1.

    Other label values and labels with no matching document are ignored. Duplicate rows count once. If the training set
    is empty or has only one class, the model has no rules and scores every text with the smoothed positive rate.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "doc_id", "double(quality) AS label"
    )
    sort_keys = (xxhash64(lit(seed), "doc_id"), "doc_id", "label")
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(valid_labels.orderBy(*sort_keys).limit(max_examples)), "doc_id"
    )
    examples = (
        _with_statistics(labelled_docs)
        .select("row.doc_id", "row.label", "statistics")
        .distinct()
    )
    examples = materialized(
        examples.orderBy(*sort_keys, "statistics").limit(max_examples), "examples"
    )

    n_examples, n_positive = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    baseline_model = RuleEnsemble(
        math.log((n_positive + 0.5) / (n_examples - n_positive + 0.5)), {}
    )
    if n_positive in (0, n_examples):
        return baseline_model

    def assemble_features(features: list[Column]) -> DataFrame:
        return examples.select(
            "label",
            array_to_vector(array(*features).cast("array<double>")).alias("features"),
        )

    statistics = col("statistics")
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=128,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    forest = forest.fit(assemble_features([statistics[name] for name in STATISTICS]))
    rules = sorted(
        {rule for tree in forest.trees for rule in parse_tree_rules(tree.toDebugString)}
    )
    if not rules:
        return baseline_model
    lasso = LogisticRegression(
        regParam=l1_penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    lasso = lasso.fit(assemble_features([rule.holds(statistics) for rule in rules]))
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that the full text is of good quality.

    Rows are scored independently, and null text is treated as empty.
    """
    scored = col("row").withField("score", model.probability(col("statistics")))
    return _with_statistics(docs).select(scored.alias("row")).select("row.*")


def parse_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Parse a Spark decision tree's ``toDebugString``, yielding a rule for the path to each non-root node."""
    bounds_by_depth = {}
    for indent, feature, op, threshold in _SPLIT.findall(debug_string):
        name, bounds = STATISTICS[int(feature)], dict(
            bounds_by_depth.get(len(indent) - 1, {})
        )
        low, high = bounds.get(name, (-math.inf, math.inf))
        bounds[name] = (
            (low, float(threshold)) if op == "<=" else (float(threshold), high)
        )
        bounds_by_depth[len(indent)] = bounds
        yield Rule(
            tuple(sorted((name, *interval) for name, interval in bounds.items()))
        )


def _with_statistics(docs: DataFrame) -> DataFrame:
    """Return each input row as a ``row`` struct alongside a ``statistics`` struct of its text features."""

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def count_chars(char_class: str) -> Column:
        return length("unusual") - length(
            regexp_replace("unusual", f"[{char_class}]+", "")
        )

    text = coalesce("text", lit(""))
    # Most characters are lowercase letters or whitespace, so strip them once and count other classes in the remainder.
    tokenized = docs.select(
        struct("*").alias("row"),
        split_words(text).alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        regexp_replace(text, r"[a-z\s]+", "").alias("unusual"),
    )
    n_words = size("words")
    n_lines = size("lines")
    n_chars = length(concat_ws("", "words"))
    distinct_lines = array_distinct("lines")
    line_bytes = octet_length(concat_ws("", "lines"))
    values = (
        n_words,
        ratio(n_chars, n_words),
        ratio(size(array_distinct("words")), n_words),
        ratio(n_words, n_lines),
        ratio(n_lines - size(distinct_lines), n_lines),
        ratio(line_bytes - octet_length(concat_ws("", distinct_lines)), line_bytes),
        ratio(n_chars - count_chars(r"^\p{L}\p{M}"), n_chars),
        ratio(count_chars(r"\p{Lu}"), n_chars),
        ratio(count_chars(r"\p{N}"), n_chars),
        ratio(count_chars(r"^\p{L}\p{M}\p{N}.,"), n_chars),
        ratio(count_chars(".!?"), n_words),
    )
    fields = [
        value.cast("double").alias(name)
        for name, value in zip(STATISTICS, values, strict=True)
    ]
    return tokenized.select("row", struct(*fields).alias("statistics"))
