"""A quality classifier: random-indexing word vectors, pooled per document and scored by a small network.

Every word has a sparse random *index vector*. Its *context vector* is the sum of the index vectors of its neighbours
across the corpus (Kanerva et al., 2000), so words used in similar contexts get similar vectors. Words are hashed into a
fixed number of slots, which bounds the model size regardless of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake.llm import arrays, tasks
from snapshot_lake.llm.network import Network, fit_network
from snapshot_lake.llm.texts import (
    WORDS_AND_PUNCTUATION,
    Texts,
    list_array,
    list_values_and_offsets,
)

_SLOT_BITS = 16
_DIMENSIONS = 64
_NON_ZEROS = 2
_NEIGHBOURS = (-2, -1, 1, 2)
_STRIPES = 32
_FAN_IN = 1024
_WORDS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        features, has_words = pool_features(self.word_vectors, texts)
        return np.where(has_words, self.network.probabilities(features), 0.0)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityModel:
    """Learn word vectors from all texts and train the network on at most ``max_examples`` labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); the documents with the lowest id hashes are sampled. The text is
    the model's only input. Labels with a null in either column, or whose text is missing or has no words, are ignored;
    duplicate labels are averaged. Unless both classes are present, the model predicts a constant score.
    """
    spark = docs.sparkSession
    with tasks.workspace(spark):
        vectors = learn_word_vectors(docs, seed)
        vectors_bc = spark.sparkContext.broadcast(vectors)
        sample_key = F.xxhash64(F.lit(seed), "doc_id")
        avg_labels = (
            labels.select("doc_id", "quality")
            .dropna()
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
        )
        sample = (
            avg_labels.join(docs.select("doc_id"), "doc_id", "semi")
            .orderBy(sample_key)
            .limit(max_examples)
        )

        def extract_features(chunk: pa.Table) -> tasks.Columns:
            features, has_words = pool_features(vectors_bc.value, chunk["text"])
            offsets = np.arange(len(features) + 1) * features.shape[1]
            return {
                "features": list_array(offsets, features.ravel()),
                "has_words": has_words,
            }

        examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        examples = tasks.with_computed_columns(
            examples, extract_features, "features array<float>, has_words boolean"
        )
        examples = (
            examples.where("has_words")
            .select(sample_key.alias("draw"), "features", "label")
            .distinct()
        )
        table = examples.orderBy("draw", "features").limit(max_examples).toArrow()
    features = (
        list_values_and_offsets(table["features"])[0]
        .to_numpy()
        .reshape(len(table), _DIMENSIONS + 3)
    )
    return QualityModel(
        vectors,
        fit_network(features.astype(float), table["label"].to_numpy(), seed=seed),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that the whole text is of good quality. Requires no shuffle.

    Null, empty and blank texts score 0. Identical texts get the same score, and empty input returns no rows. Each text
    is pooled without truncation by a single task, which needs about 30 times the text's size in memory. An existing
    ``score`` column is replaced; all others pass through.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return tasks.with_computed_columns(
        docs,
        lambda chunk: {"score": model_bc.value.score(chunk["text"])},
        "score double",
    )


def filter_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their original columns unchanged."""
    texts, restore_columns = tasks.aside(docs)
    return restore_columns(
        score_quality(texts, model).where(F.col("score") >= threshold)
    )


def learn_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Compute each slot's L2-normalized context vector. Tasks emit partial sums, which are merged by stripe."""

    def compute_partial_sums(tables: Iterator[pa.Table]) -> Iterator[tasks.Columns]:
        rng = np.random.default_rng(seed)
        shape = (len(_NEIGHBOURS), _NON_ZEROS, 1 << _SLOT_BITS)
        dims = rng.integers(_DIMENSIONS, size=shape, dtype=np.int8)
        signs = rng.choice(np.int8([-1, 1]), shape)
        sums = np.zeros(_DIMENSIONS << _SLOT_BITS, np.int32)
        for chunk in (chunk for table in tables for chunk in tasks.iter_chunks(table)):
            slots, offsets = _word_slots(chunk["text"])
            row_indices = arrays.offsets_to_row_indices(offsets)
            for context_idx, distance in enumerate(_NEIGHBOURS):
                left = np.flatnonzero(
                    row_indices[abs(distance) :] == row_indices[: -abs(distance)]
                )
                vector_starts = slots[left - min(distance, 0)] * _DIMENSIONS
                neighbours = slots[left + max(distance, 0)]
                for dim, sign in zip(dims[context_idx], signs[context_idx]):
                    np.add.at(
                        sums,
                        vector_starts + dim[neighbours],
                        sign[neighbours].astype(np.int32),
                    )
        packed = [
            tasks.pack(pa.table({"sum": stripe})) for stripe in np.split(sums, _STRIPES)
        ]
        yield {"stripe": range(_STRIPES), "sums": packed}

    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_DIMENSIONS << _SLOT_BITS) // _STRIPES, np.int64)
        for value in (value for batch in batches for value in batch["sums"]):
            total += tasks.deserialize_table(value)["sum"].to_numpy()
        yield pa.record_batch(
            {
                "stripe": pa.array(key[:1]),
                "sums": [tasks.pack(pa.table({"sum": total}))],
            }
        )

    schema = "stripe int, sums binary"
    partials = tasks.map_tables(
        docs.select(F.col("text").cast("string")), compute_partial_sums, schema
    )
    partials = partials.withColumn("team", F.floor(F.spark_partition_id() / _FAN_IN))
    stripes = (
        partials.groupBy("stripe", "team")
        .applyInArrow(merge, schema)
        .groupBy("stripe")
        .applyInArrow(merge, schema)
    )
    vectors = np.zeros((_STRIPES, (_DIMENSIONS << _SLOT_BITS) // _STRIPES), np.float32)
    collected = stripes.toArrow()
    for stripe, value in zip(collected["stripe"].to_pylist(), collected["sums"]):
        vectors[stripe] = tasks.deserialize_table(value)["sum"].to_numpy()
    vectors = vectors.reshape(-1, _DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_features(
    word_vectors: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature row for each text and a mask of the texts that contain at least one word.

    The features are the mean of the text's word vectors, the norm of that mean, the mean cosine similarity of adjacent
    words and the log word count. The norm and the similarity capture repetition, which the mean alone does not.
    """
    slots, offsets = _word_slots(texts)
    row_indices = arrays.offsets_to_row_indices(offsets)
    counts = np.diff(offsets)
    sums = np.zeros((len(counts), _DIMENSIONS))
    cosine_sums = np.zeros(len(counts))
    for start in range(0, len(slots), _WORDS_PER_BATCH):
        batch_rows = row_indices[start : start + _WORDS_PER_BATCH + 1]
        vectors = word_vectors[slots[start : start + _WORDS_PER_BATCH + 1]]
        adjacent_cosines = np.einsum("ij,ij->i", vectors[1:], vectors[:-1]) * (
            batch_rows[1:] == batch_rows[:-1]
        )
        cosine_sums += np.bincount(batch_rows[1:], adjacent_cosines, len(counts))
        run_offsets = arrays.run_offsets(batch_rows[:_WORDS_PER_BATCH]).tolist()
        for run_start, run_end in zip(run_offsets, run_offsets[1:]):
            sums[batch_rows[run_start]] += vectors[run_start:run_end].sum(
                axis=0, dtype=float
            )
    means = sums / np.maximum(counts, 1)[:, None]
    stats = [
        np.linalg.norm(means, axis=1),
        cosine_sums / np.maximum(counts - 1, 1),
        np.log1p(counts),
    ]
    return np.column_stack([means, *stats]), counts > 0


def _word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash words into slots. Case is preserved and punctuation runs count as words, since both are quality signals."""
    words = Texts.of(texts).words(WORDS_AND_PUNCTUATION)
    return (words.hashes() >> np.uint64(64 - _SLOT_BITS)).view(np.int64), words.offsets
