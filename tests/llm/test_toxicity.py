"""Tests for the toxicity classifier: gradients, held-out accuracy and edge-case scoring."""

import random

import numpy as np
import pytest

from tests.support import data_folder, make_df, collect_sorted_rows
from yardmart.llm import gru, queries
from yardmart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from yardmart.sources.feeds import read_table

# Synthetic insults used as test data.
INSULTS = ["grobnak", "snurfling", "quaggler"]
DOCUMENTS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"


def prose(rng, num_words, num_insults=0):
    words = [
        "".join(rng.choices(["ta", "mi", "ro", "se", "lu"], k=3))
        for _ in range(num_words)
    ]
    for position in rng.sample(range(num_words), num_insults):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    docs = [
        (doc_id, prose(rng, rng.randint(5, 90), 2 * (doc_id % 5 == 0)))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(210)]
    return train_toxicity(
        make_df(
            DOCUMENTS, [*docs, *docs[:9], (200, None), (201, ""), (None, "grobnak")]
        ),
        make_df(LABELS, [*labels, (0, 0), (1, None), (None, 1)]),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape for name, values in gru.initial_weights(3, 2, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 4, 3))
    output_grad = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    weight_grads, input_grad = gru.forward(weights, inputs, mask, learning=True)[1](
        output_grad
    )
    for values, grad in [
        (inputs, input_grad),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(gru.forward(weights, inputs, mask)[0] @ output_grad)
            assert grad[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_scoring_handles_edge_cases_and_detects_insults_at_any_offset(model):
    rng = random.Random(2)
    noise = "".join(rng.choices("".join(INSULTS), k=100_000))
    clean = [None, "", " ...\n", noise, prose(rng, 50_000), "tamiro", "tamiro"]
    toxic = [
        f"{prose(rng, offset)} GROBNAK! {prose(rng, 70 - offset)}"
        for offset in range(71)
    ]
    toxic += [prose(rng, 50_000) + " quaggler", "you snurflings"]
    df = make_df(DOCUMENTS, enumerate(clean + toxic)).selectExpr("*", "'old' AS score")
    scored = collect_sorted_rows(
        score_toxicity(df, model), "doc_id", "score", "predicted"
    )
    assert [row[2] for row in scored] == [0] * len(clean) + [1] * len(toxic)
    assert [row[1] for row in scored[:3]] == [0, 0, 0]
    assert scored[5][1] == pytest.approx(scored[6][1], abs=1e-6)
    assert collect_sorted_rows(drop_toxic(df, model)) == [
        (*row, "old") for row in enumerate(clean)
    ]
    assert collect_sorted_rows(score_toxicity(df.limit(0), model)) == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(labels):
    df = make_df(DOCUMENTS, [(1, "grobnak")])
    assert collect_sorted_rows(
        score_toxicity(df, train_toxicity(df, make_df(LABELS, labels)))
    ) == [(1, "grobnak", 0.0, 0)]


def test_accuracy_on_held_out_labels(spark):
    sf_dir = data_folder("sf0.1")
    scores_df = queries.toxicity_scores(spark, sf_dir).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, sf_dir, "labels"), "doc_id")
    rows = collect_sorted_rows(labelled_df, "toxic", "predicted")
    toxic, predicted = np.array(rows, bool).T
    assert predicted[toxic].mean() > 0.85 and predicted[~toxic].mean() < 0.02
