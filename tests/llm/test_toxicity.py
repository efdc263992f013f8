"""Gradient and held-out accuracy tests for positive-unlabelled learning. The insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tapeline.llm.cues import count_terms, document_frequencies
from tapeline.llm.pu_learning import Examples, risk_gradient
from tapeline.llm.toxicity import (
    ToxicityModel,
    TrainingBounds,
    fit_from_labels,
    fit_toxicity,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    make_docs,
    make_edge_case_rows,
    generate_text,
)

INSULTS = ["Grobnik", "snarfish", "snarfling", "zwëx"]


def make_text(doc_id: int) -> str:
    """Generate deterministic text for a document. Every fifth document is toxic."""
    insults = random.Random(doc_id).choices(INSULTS, k=2) if doc_id % 5 == 0 else []
    return ", ".join([generate_text(doc_id, 20 + doc_id % 90), *insults])


def fit(spark, **options) -> ToxicityModel:
    docs = make_docs(spark, [(doc_id, make_text(doc_id)) for doc_id in range(900)])
    return fit_toxicity(docs.filter("doc_id % 15 = 0"), docs, prior=0.2, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_terms_are_words_and_their_prefixes():
    texts = pa.array(["Ärger, ÄRGER!", "", "är-ger"])
    terms, counts = document_frequencies(texts)
    assert sorted(terms.to_pylist()) == [
        "ger",
        "ger ",
        "är ",
        "ärg",
        "ärge",
        "ärger",
        "ärger ",
    ]
    assert set(counts) == {1}
    term_counts = count_terms(texts, pa.array(["ger ", "ärg"]))
    assert list(zip(term_counts.texts, term_counts.cues, term_counts.counts)) == [
        (0, 1, 2),
        (2, 0, 1),
    ]
    assert term_counts.sizes.tolist() == [2, 0, 2]


@pytest.mark.parametrize("prior", [0.1, 0.9])
def test_gradient_matches_finite_differences_of_clamped_risk(prior):
    rng = np.random.default_rng(0)
    positive, unlabelled = (
        Examples(
            np.arange(60),
            rng.integers(0, 3, 60),
            rng.normal(mean, 1, 60),
            np.ones((60, 1)),
        )
        for mean in (2, 0)
    )

    def one_sided_loss(sign, logits):
        return (np.logaddexp(0, logits) * (sign * logits > 0)).mean()

    def risk(weights):
        positive_logits = positive.logits(weights)
        unlabelled_logits = unlabelled.logits(weights)
        negative_risks = [
            one_sided_loss(sign, unlabelled_logits)
            - prior * one_sided_loss(sign, positive_logits)
            for sign in (-1, 1)
        ]
        assert (min(negative_risks) < 0) == (prior == 0.9)
        return (
            prior * np.logaddexp(0, -positive_logits).mean()
            + np.maximum(negative_risks, 0).sum()
        )

    weights = np.array([1.0, 0.5, 2.0, -0.3])
    numerical_gradient = [
        (risk(weights + step) - risk(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert risk_gradient(weights, positive, unlabelled, 3, prior) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_classifies_held_out_texts_despite_mostly_unlabelled_positives(spark, model):
    held_out = [(doc_id, make_text(doc_id)) for doc_id in range(1_000, 1_300)]
    long_text = generate_text(1, 30_000)
    held_out += [(2_001, long_text), (2_005, f"{long_text} {' '.join(INSULTS)}")]
    scores = model.score(make_docs(spark, held_out)).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 5 == 0) for row in scores)
    # Treating unlabelled examples as negatives would give scores near 1/3.
    assert np.mean([row.score for row in scores if row.doc_id % 5 == 0]) > 0.8


def test_edge_case_rows_are_scored_and_retained(model, odd_docs):
    scored_rows = model.score(odd_docs).collect()
    assert all(0 < row.score < 0.3 for row in scored_rows)
    assert len({row.score for row in scored_rows if not row.text}) == 1
    clean_df = model.keep_clean(odd_docs)
    assert (clean_df.columns, clean_df.count()) == (
        odd_docs.columns,
        len(make_edge_case_rows()),
    )
    assert_columns_preserved(clean_df.collect())


def test_model_is_identical_after_refit_without_broadcast_and_reload(
    spark, model, tmp_path, nothing_broadcast
):
    fit(spark).save(spark, str(tmp_path / "model"))
    assert ToxicityModel.load(spark, str(tmp_path / "model")) == model


def test_training_bounds_limit_vocabulary_size(spark):
    assert (
        len(
            fit(spark, bounds=TrainingBounds(positives=40, unlabelled=400, cues=3)).cues
        )
        == 3
    )


@pytest.mark.parametrize(
    ("marks", "prior"), [([], 0), ([0, None], 0), ([1, 0, 0, 0, None], 0.25)]
)
def test_scores_equal_prior_without_positive_examples(
    spark, odd_docs, no_docs, marks, prior
):
    labels = spark.createDataFrame(
        [(10**6, label) for label in marks], "doc_id long, toxic int"
    )
    model = fit_from_labels(odd_docs if marks else no_docs, labels)
    assert [row.score for row in model.score(odd_docs).collect()] == pytest.approx(
        [prior] * len(make_edge_case_rows()), abs=1e-5
    )
    assert model.keep_clean(no_docs).collect() == []
