"""Tests for the counts and digests that the predefined queries derive from their operators. All PII is synthetic."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapshot_lake.llm import queries
from tests.llm.corpora import generate_text
from tests.support import collect_sorted_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = ["é 10.0.0.1 a@b.co, One two", None, "<" + "x" * 201 + ">"]
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}), path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [9, 10, 11], "text": ["one two", "TWO", "three"]}),
        path / "benchmark.parquet",
    )
    return str(path)


def test_benchmark_contamination(spark, folder):
    assert collect_sorted_rows(queries.benchmark_contamination(spark, folder)) == [
        (1, 10, 2, 2, sha256("10,9"), True),
        (2, 0, 0, 0, sha256(""), False),
        (3, 1, 0, 0, sha256(""), False),
    ]


def test_repeated_bytes(spark, folder):
    actual = collect_sorted_rows(queries.repeated_bytes(spark, folder))
    assert actual[1:] == [(2, 0, 0, 0, sha256("")), (3, 203, 201, 1, sha256("<>"))]


def test_personal_data(spark, folder):
    spans = "email:11:17,ip:2:10"
    assert collect_sorted_rows(queries.personal_data(spark, folder))[:2] == [
        (1, 1, 1, 0, 0, sha256(spans), spans, 2),
        (2, 0, 0, 0, 0, sha256(""), "", 0),
    ]


@pytest.fixture(scope="module")
def copies(tmp_path_factory: pytest.TempPathFactory) -> tuple[str, list[str]]:
    """Write three 60-word documents, where the last is a duplicate of the first."""
    path = tmp_path_factory.mktemp("copies")
    rng = random.Random(18)
    texts = [generate_text(rng, 60), generate_text(rng, 60)]
    columns = {
        "doc_id": [20, 21, 22],
        "text": [*texts, texts[0]],
        "lang": ["en"] * 3,
        "source": ["src1"] * 3,
    }
    pq.write_table(pa.table(columns), path / "documents.parquet")
    return str(path), [sha256(text) for text in (*texts, "")]


def test_repeated_passages_and_lines(spark, copies):
    data_dir, digests = copies
    assert collect_sorted_rows(
        queries.repeated_passages(spark, data_dir).drop("removed_spans")
    ) == [
        (20, 60, 0, 0, True, None, digests[0]),
        (21, 60, 0, 0, False, None, digests[1]),
        (22, 60, 60, 1, True, 20, digests[2]),
    ]
    expected_lines = [
        (20, 1, 0, [], digests[0]),
        (21, 1, 0, [], digests[1]),
        (22, 1, 1, [0], digests[2]),
    ]
    assert (
        collect_sorted_rows(queries.repeated_lines(spark, data_dir)) == expected_lines
    )


def test_near_duplicate_groups_search_and_source_mixture(spark, copies):
    data_dir, _ = copies
    assert collect_sorted_rows(queries.near_duplicate_groups(spark, data_dir)) == [
        (20, 56, 20, 2),
        (21, 56, 21, 1),
        (22, 56, 20, 2),
    ]
    assert collect_sorted_rows(
        queries.similar_documents(spark, data_dir).drop("score")
    )[:2] == [(20, 1, 20), (20, 2, 22)]
    expected_samples = [(doc_id, "web", "en", "src1", 60, 0) for doc_id in (20, 21, 22)]
    assert (
        collect_sorted_rows(queries.source_mixture(spark, data_dir).drop("epoch_order"))
        == expected_samples
    )
