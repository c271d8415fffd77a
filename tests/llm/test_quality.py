"""Test the quality rules against a Python reference, and the classifier on held-out labels."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import documents, generate_edge_case_documents, generate_text
from tests.support import create_df, get_sample_dir, to_sorted_tuples
from tripmart.llm.logistic import fit_logistic, sigmoid
from tripmart.llm.quality import score_quality, filter_by_quality, train_quality_model
from tripmart.llm.sparse import SparseRows
from tripmart.llm.tables import read_corpus_table

LABEL_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(text):
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_chars, num_symbols = len(b"".join(words).decode()), sum(
        map(text.count, "#*$%&|<>")
    )
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def generate_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


def test_scoring_without_model_uses_only_rules(spark):
    rows = generate_edge_case_documents()
    scored_rows = score_quality(documents(spark, rows), None).collect()
    expected = Counter(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )
    assert Counter(row[:7] for row in scored_rows) == expected
    assert all(
        row.kept != row.base_failed and row.probability is None for row in scored_rows
    )


def test_model_is_accurate_and_calibrated_on_holdout_set(spark):
    corpus, labels = (
        read_corpus_table(spark, get_sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(
        corpus, labels.where("doc_id % 2 = 0"), sample_rows=1000
    )
    holdout = score_quality(corpus, model).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    holdout = holdout.where("not base_failed").toPandas()
    assert holdout.kept[holdout.quality == 1].mean() >= 0.99
    assert holdout.kept[holdout.quality == 0].mean() <= 0.1
    assert abs(holdout.probability.mean() - holdout.quality.mean()) < 0.02
    assert np.square(holdout.probability - holdout.quality).mean() < 0.02


def test_ignores_invalid_labels_and_preserves_passing_rows(spark):
    rows = [(n, generate_text(n, 60)) for n in range(30)] + [
        (n, generate_corrupted_text(n)) for n in range(30, 60)
    ]
    labels = [(n, int(n < 30)) for n in range(5, 55)]
    labels += [(None, 1), (0, None), (999, 0), (5, 1), (6, 0), (7, 3)]
    model = train_quality_model(
        documents(spark, rows + rows[:9]), create_df(spark, LABEL_SCHEMA, labels)
    )

    clean_rows = [
        *rows[:30],
        rows[0],
        (None, generate_text(70, 40)),
        (71, generate_text(71, 50_000)),
    ]
    filtered_df = filter_by_quality(
        documents(spark, [*clean_rows, *rows[30:], (72, None), (73, "")]), model
    )
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        documents(spark, clean_rows)
    )


@pytest.mark.parametrize(
    "labels", [[], [(n, 1) for n in range(9)], [(n, 0) for n in range(9)]]
)
def test_training_returns_none_without_both_classes(spark, labels):
    corpus = documents(spark, [(n, generate_text(n, 40)) for n in range(9)])
    assert train_quality_model(corpus, create_df(spark, LABEL_SCHEMA, labels)) is None


def test_empty_corpus_produces_no_model_or_scores(spark):
    assert (
        train_quality_model(
            documents(spark, []), create_df(spark, LABEL_SCHEMA, [(1, 1)])
        )
        is None
    )
    assert score_quality(documents(spark, []), None).collect() == []


def test_logistic_regression_recovers_known_coefficients():
    values = np.linspace(-3, 3, 200)
    features = SparseRows(np.arange(201), np.zeros(200, np.int32), values, 1)
    weights, intercept = fit_logistic(features, sigmoid(1.5 * values - 0.5), 1e-9)
    assert (weights[0], intercept) == pytest.approx((1.5, -0.5), abs=0.02)
