from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapshot_lake import storage
from snapshot_lake.schemas import quote_name
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    Doc,
    create_docs_df,
    generate_edge_case_docs,
    words,
)
from tests.support import collect_sorted_rows


def write_tables(
    spark, data_dir: Path, docs: list[Doc], labels: dict[int, int], benchmark_text: str
) -> str:
    docs_df = create_docs_df(
        spark,
        docs,
        lang=["en"] * (len(docs) - 1) + [None] * bool(docs),
        source=["src1"] * len(docs),
    )
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(16)
    vocabulary = words(rng, 300)

    def generate_line(separator: str = " ") -> str:
        return separator.join(rng.choices(vocabulary, k=80))

    benchmark_text, texts = generate_line(), [
        generate_line(" ### " if doc_id % 2 else " ") for doc_id in range(100)
    ]
    unique_line = generate_line()
    texts += [
        texts[0],
        f"{texts[2]}\n{unique_line}",
        f"{texts[4]} {vocabulary[0]} {vocabulary[1]}",
        f"{generate_line()} {benchmark_text[:150]}",
    ]
    docs = [*enumerate(texts), *generate_edge_case_docs(rng)]
    data_dir = write_tables(
        spark,
        tmp_path,
        docs,
        {doc_id: 1 - doc_id % 2 for doc_id in range(100)},
        benchmark_text,
    )

    current_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_rows = set(range(len(texts)))
    for (name, stage), removed_rows in zip(
        corpus_pipeline.STAGES, [set(range(1, 100, 2)), {100}, {102}, {103}]
    ):
        current_df = storage.materialize(
            stage(spark, current_df, data_dir), storage.scratch_folder(spark, name)
        )
        assert current_df.dtypes == source_df.dtypes
        expected_rows -= removed_rows
        assert sorted(
            row for (row,) in current_df.select("row").collect() if row < len(texts)
        ) == sorted(expected_rows)
    assert tuple(
        current_df.where("doc_id = 101").select("text", "n_chars").first()
    ) == (unique_line, len(unique_line))
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, current_df, data_dir)
    assert (
        0 < mixed_df.count()
        and mixed_df.select("row").subtract(current_df.select("row")).isEmpty()
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    docs = generate_edge_case_docs(random.Random(17))
    data_dir = write_tables(spark, tmp_path, docs, {}, "X")
    source_df = spark.read.parquet(f"{data_dir}/documents.parquet").drop("row")
    blank = {0, 1, 2, 3, 4}
    single_letter = {5}
    duplicate = {10}
    null_id_duplicate = {12}
    for (_, stage), removed_rows in zip(
        corpus_pipeline.STAGES,
        [blank, null_id_duplicate, duplicate | null_id_duplicate, single_letter],
    ):
        result_df = stage(spark, source_df, data_dir)
        expected = [
            (*doc, *["mine"] * len(CONFLICTING_COLUMNS))
            for row, doc in enumerate(docs)
            if row not in removed_rows
        ]
        assert Counter(
            collect_sorted_rows(
                result_df, "doc_id", "text", *map(quote_name, CONFLICTING_COLUMNS)
            )
        ) == Counter(expected)
    mixed_df = corpus_pipeline.mix_to_weights(
        spark, source_df.withColumn("lang", F.lit(None).cast("string")), data_dir
    )
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "text")) == Counter(
        docs[len(blank) :]
    )


def test_restart_skips_completed_stages(spark, tmp_path, monkeypatch):
    def uppercase_with_suffix(spark, docs_df, sf_dir):
        return docs_df.withColumn("text", F.concat(F.upper("text"), F.lit("!")))

    data_dir = write_tables(spark, tmp_path, [(1, "a")], {}, "an item")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", uppercase_with_suffix), ("second", lambda *_: 1 / 0)],
    )
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/work")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", lambda *_: 1 / 0), ("second", uppercase_with_suffix)],
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/work"), "text"
    ) == [("A!!",)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, [], {}, "an item")
        ).count()
        == 0
    )
