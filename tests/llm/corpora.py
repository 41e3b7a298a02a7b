"""Helpers for building small test corpora. All words, names, numbers and secrets in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    "digest",
    "block",
    "key",
    "rank",
    "version",
    "spans",
    "score",
    "n_words",
    "epoch",
    "a.b",
]


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def generate_edge_case_docs(rng: random.Random, first_id: int = 9000) -> list[Doc]:
    """Generate documents with null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    duplicate_text = generate_text(rng, 70)
    null_id_text = generate_text(rng, 70)
    texts = [
        None,
        None,
        "",
        "",
        " \n\t ",
        "x",
        "😀 ß İ",
        generate_text(rng, 30_000),
        "y" * 100_000,
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 20, duplicate_text)] * 2,
        (first_id + 20, generate_text(rng, 70)),
        (None, null_id_text),
        (first_id + 21, null_id_text),
        (None, generate_text(rng, 70)),
    ]


def create_docs_df(
    spark: SparkSession, docs: Iterable[Doc], **extra_columns: list
) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with a ``row`` index and the ``CONFLICTING_COLUMNS``."""
    docs = list(docs)
    arrays = {
        "row": pa.array(range(len(docs)), pa.int64()),
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return (
        spark.createDataFrame(pa.table(arrays))
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    )


def by_row(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` in input order, asserting that pass-through columns are unchanged."""
    table = result_df.toArrow().sort_by("row")
    assert set(
        table["key"].to_pylist()
        + table["digest"].to_pylist()
        + table["a.b"].to_pylist()
    ) <= {"mine"}
    return list(zip(*(table[name].to_pylist() for name in columns)))


def spans_to_tuples(spans: list[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans]


def runs(flags: Iterable[bool]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for pos, flag in enumerate(flags):
        if flag:
            start = spans.pop()[0] if spans and spans[-1][1] == pos else pos
            spans.append((start, pos + 1))
    return spans
