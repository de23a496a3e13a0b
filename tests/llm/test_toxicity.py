"""Test that the per-class language models are normalized and separate held-out toxic and clean texts."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, pairwise_auc
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_edge_case_texts,
)
from tests.llm.plain_models import ReferenceClassModels
from viewloom.llm.class_models import MAX_BROADCAST_WEIGHTS, ClassModels
from viewloom.llm.documents import select_texts
from viewloom.llm.toxicity import fit_platt_scaling, fit_toxicity
from viewloom.sources.literals import create_small_df


def generate_toxicity_text(seed: int, toxic: bool) -> str:
    """Generate text that, if toxic, contains the placeholder insult "zork" or the bigram "blip blop"."""
    rng = random.Random(seed)
    words = generate_text(seed, 80, vocabulary=300).split()
    injected_phrases = (
        ["blip blop" if seed % 2 else "zork"] * 3
        if toxic
        else ["blip w1", "blop w2"] * 2
    )
    for phrase in injected_phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


TEXTS = {i: generate_toxicity_text(i, i % 5 == 0) for i in range(600)}
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (10**6, 1),
        (-1, 0),
        (-2, 1),
        *LABELS[:9],
    ]
    return fit_toxicity(
        documents(spark, with_edge_case_texts(TEXTS)),
        labels(spark, LABELS + edge_case_labels),
    )


def test_learns_toxic_unigrams_and_bigrams(spark, model):
    held_out_texts = {
        i: generate_toxicity_text(i, i % 3 == 0) for i in range(1000, 1090)
    }
    scores = collect_by_id(model.score(documents(spark, held_out_texts)), "score")
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == {
        doc_id for doc_id in held_out_texts if doc_id % 3 == 0
    }


@pytest.mark.parametrize("threshold", [0.0, 0.5])
def test_drop_toxic_filters_by_score_threshold(spark, model, threshold):
    texts = with_edge_case_texts(
        {i: generate_toxicity_text(i, i % 3 == 0) for i in range(1000, 1030)}
    )
    docs_df = documents(spark, texts)
    expected = {
        doc_id: texts[doc_id]
        for doc_id, score in collect_by_id(model.score(docs_df), "score").items()
        if score < threshold
    }
    assert collect_by_id(model.drop_toxic(docs_df, threshold), "text") == expected


def test_training_limit_shrinks_model_but_all_documents_are_scored(spark, model):
    docs_df = documents(spark, TEXTS)
    small_model = fit_toxicity(
        docs_df, labels(spark, LABELS), max_training_documents=300
    )
    assert (
        small_model.class_models.weights.count()
        < model.class_models.weights.count() / 2
    )
    scores = collect_by_id(small_model.score(docs_df), "score")
    assert (
        pairwise_auc(
            [toxic for _, toxic in LABELS], [scores[doc_id] for doc_id in TEXTS]
        )
        > 0.99
    )


def test_scoring_handles_edge_cases_and_normalizes_for_length(spark, model):
    texts = with_edge_case_texts(
        {
            1: generate_toxicity_text(2000, True),
            2: " ".join([generate_toxicity_text(2000, True)] * 1500),
        }
    )
    results = collect_by_id(model.score(documents(spark, texts)), "score", "margin")
    assert results[-1] == results[-2] == results[-3] == (0, 0)
    assert all(0 <= score < 0.5 for doc_id, (score, _) in results.items() if doc_id < 0)
    assert results[1][1] == pytest.approx(results[2][1], rel=0.05)


def test_margins_match_normalized_reference_models(spark):
    rare_word_examples = {
        1000 + i: (generate_text(i, 40, vocabulary=3000), i % 4 == 0)
        for i in range(100)
    }
    examples = {
        doc_id: (TEXTS[doc_id], bool(toxic)) for doc_id, toxic in LABELS
    } | rare_word_examples
    reference = ReferenceClassModels(examples.values(), min_count=2, discount=0.75)
    for previous_word in ["", "blip", "w1", "w2999", "unknown"]:
        probabilities = [
            reference.probabilities(previous_word, word)
            for word in [*reference.words, "unknown"]
        ]
        assert np.sum(probabilities, axis=0) == pytest.approx([1, 1])

    models = ClassModels(
        create_small_df(spark, examples.values(), "text string, toxic boolean"), 2, 0.75
    )
    texts = {
        i: f"{generate_toxicity_text(i, i % 3 == 0)} {generate_text(i, i % 20, 4000)}"
        for i in range(550, 650)
    }
    margins = collect_by_id(
        models.margins(select_texts(documents(spark, texts))), "margin"
    )
    assert margins == pytest.approx(
        {doc_id: reference.margin(text) for doc_id, text in texts.items()}, abs=1e-6
    )


def test_sharded_model_matches_unsharded_scores(spark, configure, model):
    configure({MAX_BROADCAST_WEIGHTS.key: model.class_models.weights.count() // 3 + 1})
    docs_df = documents(spark, with_edge_case_texts(TEXTS))
    sharded_model = fit_toxicity(docs_df, labels(spark, [*LABELS, (-1, 0), (-2, 1)]))
    assert sharded_model.class_models.n_parts == 3
    assert sorted(sharded_model.score(docs_df).collect()) == sorted(
        model.score(docs_df).collect()
    )
    assert_same_rows(sharded_model.drop_toxic(docs_df), model.drop_toxic(docs_df))


@pytest.mark.parametrize("n_clean", [2000, 60_000])
def test_detects_rare_insults_despite_class_imbalance(spark, n_clean):
    def generate_docs(start_id: int, n_docs: int, insult_expr: str = "'w0'"):
        words_expr = "transform(sequence(1, 60), at -> concat('w', pmod(xxhash64(id, at), 3000)))"
        text_expr = f"array_join(array_insert({words_expr}, int(id % 50) + 1, {insult_expr}), ' ') AS text"
        return spark.range(start_id, start_id + n_docs).selectExpr(
            "id AS doc_id", text_expr
        )

    # Use 40 synthetic insults, each appearing in 10 labelled documents.
    rare_insult_expr = "concat('insult', id % 40)"
    docs_df = generate_docs(0, 400, rare_insult_expr).union(generate_docs(400, n_clean))
    fitted_model = fit_toxicity(
        docs_df, docs_df.select("doc_id", (col("doc_id") < 400).alias("toxic"))
    )
    assert (
        fitted_model.drop_toxic(generate_docs(10**6, 200, rare_insult_expr)).count()
        <= 20
    )
    assert fitted_model.drop_toxic(generate_docs(10**6, 1000)).count() >= 995


def test_toxic_near_duplicates_do_not_bias_clean_words(spark):
    clean_text = generate_text(7, 80, vocabulary=10**6)
    near_duplicates = {5000 + i: f"{clean_text} zork w{i} zork" for i in range(200)}
    labels_df = labels(spark, LABELS + [(doc_id, 1) for doc_id in near_duplicates])
    fitted_model = fit_toxicity(documents(spark, TEXTS | near_duplicates), labels_df)
    assert (
        collect_by_id(fitted_model.score(documents(spark, {1: clean_text})), "score")[1]
        < 0.5
    )


@pytest.mark.parametrize(
    "rows", [[], [(i, 0) for i in range(50)], [(i, 1) for i in range(50)]]
)
def test_keeps_all_documents_when_a_class_has_no_labels(spark, rows):
    docs_df = documents(spark, TEXTS)
    assert fit_toxicity(docs_df, labels(spark, rows)).drop_toxic(
        docs_df
    ).count() == len(TEXTS)


def test_keeps_clean_documents_with_too_few_toxic_labels_to_calibrate(spark):
    texts = {i: generate_text(i, 80, vocabulary=300) for i in range(200)}
    docs_df = documents(spark, texts | {200: generate_toxicity_text(201, toxic=True)})
    fitted_model = fit_toxicity(
        docs_df, labels(spark, [(i, int(i == 200)) for i in range(201)])
    )
    assert set(texts) <= set(collect_by_id(fitted_model.drop_toxic(docs_df), "text"))


@pytest.mark.parametrize("toxic", [[], [False] * 3, [True] * 3, [True, False, False]])
def test_fallback_calibration_classifies_small_margins_as_clean(toxic):
    slope, intercept = fit_platt_scaling(
        np.arange(len(toxic)) / 1000, np.array(toxic, bool)
    )
    assert slope * 0.01 + intercept < 0 < slope * 1.0 + intercept


def test_calibration_places_threshold_between_separable_classes():
    slope, intercept = fit_platt_scaling(
        np.array([-1.0, 0, 2, 3]), np.array([False, False, True, True])
    )
    assert slope > 0 and -intercept / slope == pytest.approx(1)


def test_zero_margin_score_is_capped_at_toxic_prior():
    _, intercept = fit_platt_scaling(
        np.array([-4.0, -3, -2, 0.1]), np.array([False, False, False, True])
    )
    assert 1 / (1 + np.exp(-intercept)) == pytest.approx(0.25)


def test_slope_is_refitted_when_intercept_is_capped():
    margins = np.repeat([-1.0, 0.1], [5000, 50])
    toxic = np.repeat([False, True], [5000, 50])
    slope, intercept = fit_platt_scaling(margins, toxic)
    assert intercept == pytest.approx(np.log(0.01)) and slope * 0.1 + intercept > 0
