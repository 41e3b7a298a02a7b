"""Language identification with a string kernel and kernel ridge regression (Ionescu et al., 2014).

The blended-spectrum presence kernel counts the character n-grams of length up to ``max_length`` shared by two texts,
normalised so that self-similarity is 1. N-grams are hashed into a fixed number of feature columns. The regression is
restricted to the span of a few landmark texts (the Nyström method).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake.llm import arrays, tasks
from snapshot_lake.llm.texts import Texts, as_contiguous_array
from snapshot_lake.operators.skew import join_summary

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_COLUMN_BITS = 16
_ROWS_PER_BATCH = 32


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights`` is the landmarks' presence matrix times their dual coefficients, with one column per language. The
    kernel is an inner product of presence vectors, so precomputing this product does not affect the scores.
    """

    languages: list[str]
    weights: np.ndarray
    max_length: int

    def predict(self, texts: pa.Array) -> tasks.Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        scores = np.vstack(
            [
                _normalized_product(batch, self.weights)
                for batch in ngram_presence_batches(texts, self.max_length)
            ]
        )
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        label_indices = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            "score": np.where(has_letter, scores.max(axis=1).clip(0, 1), 0).astype(
                float
            ),
        }


def train_language_model(
    docs: DataFrame,
    max_examples: int = 8000,
    per_language: int = 1000,
    landmarks: int = 256,
    max_length: int = 4,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Fit a one-vs-rest regression for each value of ``lang``.

    Training uses a hash-based sample of distinct, untruncated texts: at most ``per_language`` for each language and
    ``max_examples`` in total. Languages are sampled round-robin, and the first texts become the landmarks. Rows with a
    null ``lang`` or no letters are ignored, and duplicate rows count once.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        F.col("lang").cast("string"),
        F.col("text").cast("string"),
        F.xxhash64("text").alias("draw"),
    )
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))

    def extract_features(chunk: pa.Table) -> tasks.Columns:
        return {
            "bits": [
                np.packbits(row).tobytes()
                for batch in ngram_presence_batches(chunk["text"], max_length)
                for row in batch
            ]
        }

    with tasks.workspace(spark) as workspace:
        text_hashes = workspace.table(
            labelled.select("lang", "draw").distinct(), "draws"
        )
        sample_keys = (
            bottom_k_hashes(text_hashes, per_language)
            .orderBy("turn", "lang")
            .limit(max_examples)
        )
        sample = tasks.with_computed_columns(
            labelled.join(F.broadcast(sample_keys), ["lang", "draw"]),
            extract_features,
            "bits binary",
        )
        sample = workspace.table(
            sample.select("turn", "lang", "bits").distinct(), "sample"
        )
        basis = _unpack_bits(
            sample.orderBy("turn", "lang").limit(landmarks).toArrow()["bits"]
        )
        active_columns = np.flatnonzero(basis.any(axis=0))
        basis = basis[:, active_columns].T / np.sqrt(
            basis.sum(axis=1), dtype=np.float32
        )
        broadcast_basis = spark.sparkContext.broadcast((active_columns, basis))

        def compute_kernel(tables: Iterator[pa.Table]) -> Iterator[tasks.Columns]:
            columns, landmark_basis = broadcast_basis.value
            for chunk in (
                chunk for table in tables for chunk in tasks.iter_chunks(table, "bits")
            ):
                features = _unpack_bits(chunk["bits"])
                kernel = (
                    features[:, columns].astype(np.float32)
                    @ landmark_basis
                    / np.sqrt(features.sum(axis=1))[:, None]
                )
                yield {
                    "turn": chunk["turn"],
                    "lang": chunk["lang"],
                    "kernel": [row.tobytes() for row in kernel],
                }

        kernel_table = tasks.map_tables(
            sample, compute_kernel, "turn int, lang string, kernel binary"
        ).toArrow()

    kernel_table = kernel_table.sort_by([("turn", "ascending"), ("lang", "ascending")])
    languages = sorted(set(kernel_table["lang"].to_pylist()))
    kernel = np.frombuffer(Texts.of(kernel_table["kernel"]).data).reshape(
        len(kernel_table), basis.shape[1]
    )
    targets = np.eye(len(languages))[
        pc.index_in(kernel_table["lang"], pa.array(languages, pa.string())).to_numpy()
    ]
    weights = np.zeros((1 << _COLUMN_BITS, len(languages)), np.float32)
    weights[active_columns] = basis @ _dual_coefficients(
        kernel, basis.T @ basis, targets, ridge
    ).astype(np.float32)
    return LanguageModel(languages, weights, max_length)


def bottom_k_hashes(text_hashes: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` smallest of each ``lang``'s distinct 64-bit ``draw`` hashes, with a 1-based rank in ``turn``.

    Hashes are first counted in bands that double in width, and only the required bands are ranked. A task therefore
    sorts about ``2 * k`` rows per language, regardless of how many texts the language has.
    """
    nonnegative_hash = F.shiftrightunsigned(
        F.col("draw").bitwiseXOR(F.lit(-(2**63))), 1
    )
    banded = text_hashes.withColumn("band", F.length(F.bin(nonnegative_hash)))
    preceding = F.sum("count").over(Window.partitionBy("lang").orderBy("band")) - F.col(
        "count"
    )
    required_bands = (
        banded.groupBy("lang", "band")
        .count()
        .withColumn("preceding", preceding)
        .where(F.col("preceding") < k)
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = join_summary(banded, required_bands, ["lang", "band"], "left_semi").select(
        "lang", "draw", rank.alias("turn")
    )
    return ranked.where(F.col("turn") <= k)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its regression ``score``, clipped to [0, 1], without a shuffle.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    are broken by language name, ascending. Identical texts get identical results, and empty input returns no rows.
    Texts are never truncated: each is processed by a single task that needs about 40 times its size in memory. Added
    columns overwrite input columns of the same name; all others pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return tasks.with_computed_columns(
        docs,
        lambda c: broadcast_model.value.predict(as_contiguous_array(c["text"])),
        "lang_pred string, score double",
    )


def ngram_presence_batches(texts: pa.Array, max_length: int) -> Iterator[np.ndarray]:
    """Yield a hashed n-gram presence matrix for each batch of texts. Texts are lowercased and padded with spaces."""
    for start in range(0, len(texts), _ROWS_PER_BATCH):
        padded = [
            f" {text or ''} ".lower()
            for text in texts[start : start + _ROWS_PER_BATCH].to_pylist()
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        offsets = arrays.lengths_to_offsets([len(text) for text in padded])
        row_starts = arrays.offsets_to_row_indices(offsets) << _COLUMN_BITS
        sentinel = len(padded) << _COLUMN_BITS
        presence = np.zeros(sentinel + 1, bool)
        hashes = np.ones(len(code_points), np.uint32)
        for step in range(min(max_length, len(code_points))):
            hashes = (
                hashes[: len(code_points) - step] ^ code_points[step:]
            ) * np.uint32(0x9E3779B1)
            flat_indices = row_starts[: len(hashes)] + (
                hashes >> np.uint32(32 - _COLUMN_BITS)
            )
            cross_boundary = (offsets[1:-1, None] - np.arange(1, step + 1)).ravel()
            flat_indices[
                cross_boundary[
                    (cross_boundary >= 0) & (cross_boundary < len(flat_indices))
                ]
            ] = sentinel
            presence[flat_indices] = True
        yield presence[:sentinel].reshape(len(padded), -1)


def _normalized_product(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    nonzero_counts = np.array([np.count_nonzero(row) for row in features])
    return features.astype(np.float32) @ weights / np.sqrt(nonzero_counts)[:, None]


def _unpack_bits(bits: pa.Array) -> np.ndarray:
    return (
        np.unpackbits(np.frombuffer(Texts.of(bits).data, np.uint8))
        .view(bool)
        .reshape(len(bits), 1 << _COLUMN_BITS)
    )


def _dual_coefficients(
    kernel: np.ndarray, gram: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit ridge regression on Nyström features and return the dual coefficients for each landmark."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(float))
    above_tolerance = eigenvalues > 1e-5
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel @ whitening
    penalty = ridge * len(features) * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(
        features.T @ features + penalty, features.T @ targets
    )
