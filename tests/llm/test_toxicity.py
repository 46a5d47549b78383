"""Test the toxicity classifier on held-out documents, misspellings and edge-case rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm.frames import in_fold, labelled_sample
from footfall.llm.plans import read_corpus_table, toxicity_model
from footfall.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, create_documents_df


@pytest.fixture(scope="module")
def model(spark, large_dir):
    return toxicity_model(spark, large_dir)


@pytest.fixture(scope="module")
def held_out(spark, large_dir):
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    return docs.join(labels.filter(in_fold(5, 0)), "doc_id")


def test_held_out_recall_and_false_positive_rate(model, held_out):
    flagged_df = held_out.withColumn(
        "flag", (toxicity_score("text", model) >= 0.5).cast("int")
    )
    flag_rates = dict(flagged_df.groupBy("toxic").agg(F.avg("flag")).collect())
    assert flag_rates[1] >= 0.85 and flag_rates[0] <= 0.01


def test_embeddings_generalize_to_unseen_misspellings(model, held_out, tmp_path):
    clean_text = (
        held_out.filter("toxic = 0 AND quality = 1 AND n_chars BETWEEN 300 AND 600")
        .first()
        .text
    )
    # The insults are synthetic test data.
    texts = pa.array(
        [clean_text, f"{clean_text} IDIOTT! paathetic disgustin wortthless"]
    )
    model.save(str(tmp_path / "model.npz"))
    clean_score, misspelt_score = ToxicityModel.load(
        str(tmp_path / "model.npz")
    ).probabilities(texts)
    assert clean_score < 0.5 < misspelt_score


def test_learns_toxic_word_whose_ngrams_all_occur_in_benign_words(spark):
    # The words are synthetic test data.
    benign_text = "grumblewortish ungrumblewort"
    toxic_word = "grumblewort"
    texts = [benign_text, f"{benign_text} {toxic_word}"]
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(60)], "doc_id long, toxic int"
    )
    model = fit_toxicity(create_documents_df(spark, texts * 30), labels)
    clean_score, toxic_score = model.probabilities(pa.array(texts))
    assert clean_score < 0.1 and toxic_score > 0.9


def test_scores_full_text_without_truncation(spark, model):
    # The insults are synthetic test data.
    texts = [*EDGE_CASE_TEXTS, "the " * 400_000 + "worthless idiot " * 20_000]
    docs = create_documents_df(spark, texts * 2).withColumn("score", F.lit("mine"))
    actual = collect_sorted_by_id(drop_toxic(docs, model))
    assert [(row.text, row.score) for row in actual] == [
        (text, "mine") for text in EDGE_CASE_TEXTS
    ] * 2


def test_batch_scores_match_individual_scores(model):
    texts = pa.array(EDGE_CASE_TEXTS)
    individual_scores = [
        model.probabilities(texts[n : n + 1])[0] for n in range(len(texts))
    ]
    assert np.array_equal(model.probabilities(texts), individual_scores)


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    rows = [(n, n % 2) for n in range(40)] * 2 + [(None, 1), (41, None), (42, 7)]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    sample_df = labelled_sample(
        create_documents_df(spark, ["text"] * 50), labels, "toxic", 5, 100
    )
    assert sorted(row.label for row in sample_df.collect()) == [0] * 5 + [1] * 5


@pytest.mark.parametrize("toxic", [[], [0, 0, 0], [0, 0, 1]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, toxic):
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    model = fit_toxicity(
        create_documents_df(spark, ["some words", "", "other words"]), labels
    )
    assert model.probabilities(pa.array(["other words", None])).max() < 0.5
