from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from snapshot_lake.llm.suffixes import remove_repeated_bytes, find_tied_suffixes
from snapshot_lake.llm.texts import Texts
from tests.llm.corpora import (
    by_row,
    create_docs_df,
    apply_word_edits,
    generate_edge_case_docs,
    spans_to_tuples,
    generate_text,
    runs,
)


def brute_force(texts: list[str | None], length: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            removed[start : start + length] |= counts[data[start : start + length]] > 1
        results.append(
            (
                len(data),
                runs(removed),
                np.frombuffer(data, np.uint8)[~removed].tobytes(),
            )
        )
    return results


@pytest.mark.parametrize("length, group_size", [(200, 10_000), (37, 2)])
def test_remove_repeated_bytes_matches_brute_force(spark, length, group_size):
    rng = random.Random(1)
    base = generate_text(rng, 400)
    passage = generate_text(rng, 60)
    repeated = generate_text(rng, 50)
    window = "".join(rng.choices("0123456789", k=length))
    texts = [
        *(apply_word_edits(rng, base, 4) for _ in range(6)),
        *(
            f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
            for _ in range(40)
        ),
        *(
            f"A{window}A",
            f"B{window}B",
            f"C{window[1:]}C",
            window[: length // 2],
            window[length // 2 :],
        ),
        *(
            "z" * length,
            "w" * (length + 1),
            "ab" * length,
            "é" * length + "q",
            f"{repeated}|{repeated}",
        ),
        *("".join(rng.choices("ab", weights=[30, 1], k=600)) for _ in range(8)),
    ]
    docs = [*enumerate(texts), *generate_edge_case_docs(rng)]
    result_df = remove_repeated_bytes(
        create_docs_df(spark, docs), length, group_size, block_bytes=40_000
    )
    actual = [
        (size, spans_to_tuples(spans), kept)
        for size, spans, kept in by_row(result_df, "n_bytes", "removed_spans", "kept")
    ]
    assert actual == brute_force([text for _, text in docs], length)


@given(st.text("ab", min_size=20, max_size=80), st.integers(8, 20))
def test_tied_suffixes_are_sorted_lexicographically(text, depth):
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    tied_starts = find_tied_suffixes(
        Texts.of(pa.array([text])), np.arange(len(windows)), depth
    )
    assert [windows[start] for start in tied_starts] == sorted(
        window for window in windows if windows.count(window) > 1
    )


def test_empty_table(spark):
    assert remove_repeated_bytes(create_docs_df(spark, [])).count() == 0
