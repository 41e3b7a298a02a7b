from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapshot_lake.llm import language, network, quality, queries
from tests.llm.corpora import (
    by_row,
    create_docs_df,
    generate_edge_case_docs,
    generate_text,
    words,
)
from tests.support import data_dir

LABELS_SCHEMA = "doc_id long, quality int"


def test_quality_model_has_high_recall_on_held_out_labels(spark):
    labels_df = queries.read_table(spark, data_dir("sf0.01"), "labels")
    scores_df = (
        queries.quality_scores(spark, data_dir("sf0.01"))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    recalls = (
        scores_df.groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)


def test_quality_model_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(13)
    vocabulary = words(rng, 200)
    texts = [
        (" ### " if i % 2 else " ").join(rng.choices(vocabulary, k=40))
        for i in range(120)
    ]
    docs = [*enumerate(texts), *generate_edge_case_docs(rng)]
    labels = [(i, 1 - i % 2) for i in range(80)] * 2 + [
        (None, 1),
        (81, None),
        (9000, 1),
        (777, 0),
    ]
    docs_df = create_docs_df(spark, docs)
    model = quality.train_quality_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scores = [
        score for (score,) in by_row(quality.score_quality(docs_df, model), "score")
    ]
    assert [score >= 0.5 for score in scores[:120]] == [True, False] * 60
    assert scores[120:125] == [0.0] * 5 and all(0 <= score <= 1 for score in scores)
    assert scores[129] == pytest.approx(scores[130])
    filtered_rows = by_row(quality.filter_quality(docs_df, model), "row", "score")
    assert filtered_rows == [
        (row, "mine") for row, score in enumerate(scores) if score >= 0.5
    ]


def test_quality_model_handles_empty_training_set(spark):
    empty_df = create_docs_df(spark, [])
    model = quality.train_quality_model(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert quality.score_quality(empty_df, model).count() == 0
    assert by_row(
        quality.score_quality(create_docs_df(spark, [(1, "any text")]), model), "score"
    ) == [(0.5,)]


def test_words_with_same_context_get_same_vector(spark):
    vectors = quality.learn_word_vectors(
        create_docs_df(spark, enumerate(["a b cat c d", "a b dog c d", "e f eel g h"]))
    )
    cat, dog, eel = quality.pool_features(vectors, pa.array(["cat", "dog", "eel"]))[0][
        :, :-3
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ eel) < 0.5


def test_quality_scores_match_per_word_reference():
    rng = random.Random(12)
    np_rng = np.random.default_rng(12)
    texts = [generate_text(rng, num_words) for num_words in (1, 2, 40, 9000, 7)]
    vectors = np_rng.normal(size=(2**16, 64)).astype(np.float32)
    net = network.fit_network(
        quality.pool_features(vectors, pa.array(texts))[0],
        np.array([0, 1, 0, 1, 1.0]),
        steps=5,
    )

    def reference_score(text):
        word_vectors = [
            quality.pool_features(vectors, pa.array([word]))[0][0, :64]
            for word in text.split()
        ]
        mean = sum(word_vectors) / len(word_vectors)
        cosine = sum(
            left @ right for left, right in zip(word_vectors, word_vectors[1:])
        ) / max(len(word_vectors) - 1, 1)
        features = np.array(
            [*mean, math.hypot(*mean), cosine, math.log(1 + len(word_vectors))]
        )
        hidden = ((features - net.centre) / net.scale).clip(
            -6, 6
        ) @ net.hidden_weights + net.hidden_bias
        return 1 / (
            1
            + math.exp(
                -(hidden.clip(0) @ net.output_weights + net.output_bias[0])
                / net.temperature
            )
        )

    assert quality.QualityModel(vectors, net).score(pa.array(texts)) == pytest.approx(
        list(map(reference_score, texts)), abs=1e-4
    )


def test_language_model_matches_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    def kernel(left, right):
        ngrams = [
            {f" {t} "[i : i + n] for n in (1, 2) for i in range(len(t) + 3 - n)}
            for t in (left, right)
        ]
        return len(ngrams[0] & ngrams[1]) / math.sqrt(len(ngrams[0]) * len(ngrams[1]))

    rng = random.Random(17)
    langs = ["abcd", "cdef", "efab"]
    train_texts, test_texts = (
        [" ".join(words(rng, 2, lang)) for lang in langs * count] for count in (6, 4)
    )
    gram_matrix = np.array(
        [[kernel(left, right) for right in train_texts] for left in train_texts]
    )
    dual_coefs = np.linalg.solve(
        gram_matrix + 0.01 * len(train_texts) * np.eye(len(train_texts)),
        np.tile(np.eye(3), (6, 1)),
    )
    scores = (
        np.array(
            [
                [kernel(text, train_text) for train_text in train_texts]
                for text in test_texts
            ]
        )
        @ dual_coefs
    )
    model = language.train_language_model(
        create_docs_df(spark, enumerate(train_texts), lang=langs * 6),
        max_length=2,
        ridge=0.01,
    )
    actual = by_row(
        language.identify_languages(
            create_docs_df(spark, enumerate(test_texts)), model
        ),
        "lang_pred",
        "score",
    )
    assert actual == [
        (langs[row.argmax()], pytest.approx(min(row.max(), 1), abs=1e-3))
        for row in scores
    ]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < network.sigmoid(logits)).astype(float)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_language_model_has_high_accuracy_on_held_out_documents(spark):
    docs_df = queries.read_table(spark, data_dir("sf0.01"), "documents")
    predictions_df = (
        queries.document_languages(spark, data_dir("sf0.01"))
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        predictions_df.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        >= 0.98
    )


def test_ngram_presence_dot_products_match_blended_spectrum_kernel():
    texts = ["Banana", "", "bandana", "a", "naïve"]
    ngrams = [
        {
            f" {text.lower()} "[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(text) + 3 - n)
        }
        for text in texts
    ]
    (presence,) = language.ngram_presence_batches(pa.array(texts), 3)
    assert (presence.astype(int) @ presence.T).tolist() == [
        [len(left & right) for right in ngrams] for left in ngrams
    ]


def test_bottom_k_returns_lowest_hashes_per_language(spark):
    rng = random.Random(15)
    hashes = {
        "common": [rng.randrange(-(2**63), 2**63) for _ in range(3000)],
        "extreme": [-(2**63), 1 - 2**63, 2 - 2**63, -1, 0, 1, 2**63 - 1],
        "rare": [2**63 - 1],
    }
    rows = [(lang, value) for lang, values in hashes.items() for value in values]
    sample_df = language.bottom_k_hashes(
        spark.createDataFrame(rows, "lang string, draw long"), 5
    )
    assert sorted(map(tuple, sample_df.collect())) == [
        (lang, value, rank)
        for lang, values in hashes.items()
        for rank, value in enumerate(sorted(values)[:5], 1)
    ]


def test_language_model_handles_edge_case_rows(spark):
    rng = random.Random(14)
    alphabets = {"aa": "abcde", "ru": "абвгд", None: "abcde"}
    langs = ["aa"] * 30 + ["ru"] * 2 + [None] * 40
    docs = [
        (doc_id, " ".join(words(rng, 30, alphabets[lang])))
        for doc_id, lang in enumerate(langs)
    ]
    model = language.train_language_model(
        create_docs_df(spark, [*docs, docs[0], (99, "12")], lang=[*langs, "aa", "zz"]),
        20,
    )
    assert model.languages == ["aa", "ru"]
    long_text = "cab " + " ".join(words(rng, 20_000, "абвгд"))
    texts = [
        None,
        "",
        "12 + 3 😀",
        "Bad cab",
        "ДВА гада",
        long_text,
        generate_text(rng, 1),
    ]
    rows = by_row(
        language.identify_languages(create_docs_df(spark, enumerate(texts)), model),
        "lang_pred",
        "score",
    )
    assert rows[:3] == [("und", 0.0)] * 3 and [lang for lang, _ in rows[3:6]] == [
        "aa",
        "ru",
        "ru",
    ]
    assert all(0 <= score <= 1 for _, score in rows)


def test_language_model_handles_empty_training_set(spark):
    empty_df = create_docs_df(spark, [], lang=[])
    model = language.train_language_model(empty_df)
    assert language.identify_languages(empty_df, model).count() == 0
    assert by_row(
        language.identify_languages(create_docs_df(spark, [(1, "text")]), model),
        "lang_pred",
    ) == [("und",)]
