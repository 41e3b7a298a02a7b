"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. Its output is written as Parquet and read back as the next stage's ``docs``. All stages except
the last return the same columns as ``documents``.

Every stage processes texts without truncation, returns empty output for empty input, and passes through extra columns
regardless of their names; only the last stage adds columns. Nulls in columns that a stage does not use have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.llm import decontamination, jaccard, lines, mixing, quality
from snapshot_lake.llm.queries import MIXTURE, read_table
from snapshot_lake.sinks.files import write_once


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels and drop the documents it rejects.

    Null, empty and blank texts are dropped. Identical texts get the same result, and a score of exactly 0.5 passes.
    A document with a null id has no label but is scored like any other.
    """
    return quality.filter_quality(
        docs, quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents that become empty.

    Null and blank texts are kept. Null ids sort last, and ties on id are broken by text hash. Rows with the same id
    and text are not deduplicated against each other. ``n_chars`` is updated to the length of the remaining text.
    """
    deduplicated = lines.deduplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each connected component of pairs with Jaccard similarity of at least 0.75.

    Texts without words, including nulls, never match and are all kept. Null ids sort last, and ties on id are broken
    by the lowest text digest. Only one copy of a duplicate row is kept.
    """
    return jaccard.keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole of a shorter item.

    Texts without words, including nulls, are kept. Rows are checked independently, so ids, ties and duplicates have
    no effect.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target proportions with the remaining token count as the budget; return one row per sampled copy.

    Texts without tokens, including nulls, are not sampled. A null source or language counts as ``other``, and duplicate
    rows are sampled together. ``mix_domain``, ``n_tokens``, ``epoch`` and ``epoch_order`` are added or replaced.
    """
    return mixing.mix_sources(docs, MIXTURE)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. The result is empty if the input is empty or a stage drops every row.

    With a ``work_dir``, each stage's output is kept there and a restarted run skips the completed stages. Without
    one, intermediate outputs are deleted once the final result has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    result_dir = work_dir or storage.scratch_folder(spark, "corpus")
    with storage.own_folder(spark, storage.scratch_root(spark)) as temp_dir:
        for name, stage in STAGES:
            location = f"{result_dir if work_dir or name == STAGES[-1][0] else temp_dir}/{name}"
            is_done = storage.exists(spark, location)
            docs = (
                spark.read.parquet(location)
                if is_done
                else write_once(stage(spark, docs, sf_dir), location)
            )
    return docs
