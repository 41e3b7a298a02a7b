from __future__ import annotations

import random
import re

import pytest

from snapshot_lake.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpora import (
    by_row,
    create_docs_df,
    generate_edge_case_docs,
    generate_text,
    words,
)
from tests.support import collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    tokens = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        width = min(10, len(item_tokens := split(item_text)))
        ngrams = {
            tuple(item_tokens[start : start + width])
            for start in range(len(item_tokens) - width + 1)
            if width
        }
        for start in range(len(tokens) - width + 1):
            if tuple(tokens[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(tokens),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 250])
def test_contamination_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(9)
    long_item = words(rng, 25)
    other_item = words(rng, 12)
    items = [
        (2, " ".join(long_item)),
        (10, ", ".join(long_item[5:18])),
        (10, " ".join(other_item)),
        (3, "Short, one!"),
        (4, "?!"),
    ]
    items += [(5, None), (None, "no id here"), (2, " ".join(long_item)), (6, "É")]
    excerpts = [
        "_".join(long_item[start:end])
        for start, end in [(0, 25), (0, 9), (3, 13), (7, 17)]
    ]
    texts = [
        f"{generate_text(rng, 5)} {excerpt}. {generate_text(rng, 5)}"
        for excerpt in excerpts
    ]
    texts += [
        " ".join(other_item[:6]),
        " ".join(other_item[6:]),
        "\n".join(other_item),
        "a SHORT one, short one",
        "no id here é",
        "É",
    ]
    docs = [*enumerate(texts), *generate_edge_case_docs(rng)]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    contamination_df = find_contamination(
        create_docs_df(spark, docs), benchmark_df, broadcast_bytes=broadcast_bytes
    )
    assert by_row(contamination_df, "n_words", "hit_words", "item_ids") == [
        brute_force(text, items) for _, text in docs
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_removes_spans_or_documents(spark, broadcast_bytes):
    docs_df = create_docs_df(
        spark, enumerate(["Keep; the Test-item! Keep.", "Clean", None, "the test item"])
    )
    benchmark_df = spark.createDataFrame([(1, "the test item")], BENCHMARK_SCHEMA)
    redacted_df, filtered_df = (
        decontaminate(docs_df, benchmark_df, mode, 10, broadcast_bytes)
        for mode in ("spans", "documents")
    )
    assert by_row(redacted_df, "text") == [
        ("Keep; ! Keep.",),
        ("Clean",),
        (None,),
        ("",),
    ]
    assert by_row(filtered_df, "doc_id", "n_words") == [(1, "mine"), (2, "mine")]


def test_benchmark_over_broadcast_limit_scans_once_and_writes_only_matches(spark):
    rng = random.Random(10)
    items = [(item_id, generate_text(rng, 40)) for item_id in range(150)]
    docs = [
        (
            doc_id,
            f"{generate_text(rng, 30)} {items[doc_id][1][:150] * (doc_id % 9 == 0)}",
        )
        for doc_id in range(60)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = create_docs_df(spark, docs).select("row", "text")
    contamination_df = find_contamination(
        df.mapInArrow(count_rows, df.schema),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        10,
        1000,
    )
    assert (
        rows_read.value == len(docs)
        and spark.read.parquet(*contamination_df.inputFiles()).count() == 7
    )
    expected = [(row, *brute_force(text, items)) for row, text in docs]
    assert (
        collect_sorted_rows(contamination_df, "row", "n_words", "hit_words", "item_ids")
        == expected
    )


def test_empty_tables(spark):
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    assert by_row(
        find_contamination(create_docs_df(spark, [(1, "a b")]), empty_benchmark_df),
        "n_words",
        "hit_words",
    ) == [(2, [])]
    assert (
        find_contamination(
            create_docs_df(spark, []),
            spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )
