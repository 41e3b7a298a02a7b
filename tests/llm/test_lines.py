from __future__ import annotations

import random
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapshot_lake.llm import lines as line_dedup
from snapshot_lake.llm.edit_distance import within_edit_distance
from snapshot_lake.llm.lines import deduplicate_lines, remove_repeated_lines
from tests.llm.corpora import by_row, create_docs_df, generate_text


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=1500, deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_full_levenshtein(left, right, max_edits):
    code_points = [np.array(list(map(ord, text)), np.uint32) for text in (left, right)]
    assert within_edit_distance(*code_points, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits, tile", [(2, 1 << 20), (3, 1000)])
def test_removed_lines_match_brute_force(spark, max_edits, tile):
    rng = random.Random(5)
    base_lines = [generate_text(rng, 6)[:size] for size in (11, 12, 13, 20, 24)] + [
        "ab" * 9,
        "a" * 15,
    ]
    documents = [
        [add_typos(rng, rng.choice(base_lines), rng.randint(0, 5)) for _ in range(5)]
        + [""]
        for _ in range(36)
    ]
    expected, seen = [], []
    for lines in documents:
        removed = []
        for i, line in enumerate(lines[:-1]):
            candidates = (
                prev
                for prev in seen
                if min(len(prev), len(line)) >= 12 and abs(len(prev) - len(line)) <= 3
            )
            if line in seen or any(
                levenshtein(prev, line) <= max_edits for prev in candidates
            ):
                removed.append(i)
            seen.append(line)
        expected.append(
            (
                6,
                removed,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
            )
        )
    docs_df = create_docs_df(spark, enumerate(map("\n".join, documents)))
    result_df = remove_repeated_lines(
        docs_df, max_edits, min_length=12, tile=tile, block_bytes=3000
    )
    assert by_row(result_df, "n_lines", "removed_lines", "clean_text") == expected


def test_resegmenting_templated_lines_finds_all_duplicates(spark):
    rng = random.Random(8)
    lines = [
        f"Posted under number {''.join(rng.choices('01', k=16))} at noon"
        for _ in range(260)
    ]
    lines = [add_typos(rng, line, rng.choice([0, 0, 0, 1, 2])) for line in lines]
    code_points = [np.array(list(map(ord, line)), np.uint32) for line in lines]
    expected = [
        ([0] * any(within_edit_distance(prev, line, 2) for prev in code_points[:i]),)
        for i, line in enumerate(code_points)
    ]
    assert 30 < expected.count(([0],)) < 230
    assert (
        by_row(
            remove_repeated_lines(create_docs_df(spark, enumerate(lines)), tile=1000),
            "removed_lines",
        )
        == expected
    )


def test_templated_lines_avoid_quadratic_comparisons(spark, monkeypatch):
    def count_pairs(entries, tile):
        pair_counts.append(
            sum(
                size * (size - 1) // 2
                for _, size in entries.groupBy("key").count().collect()
            )
        )
        return original_tiled(entries, tile)

    rng = random.Random(9)
    pair_counts = []
    original_tiled = line_dedup._tiled
    monkeypatch.setattr(line_dedup, "_tiled", count_pairs)
    slugs = ["".join(rng.choices(string.ascii_lowercase, k=15)) for _ in range(40_000)]
    lines = [
        f"Read the whole story on our pages: {slug}, or call the desk."
        for slug in slugs
    ]
    result_df = remove_repeated_lines(
        create_docs_df(spark, enumerate([*lines, lines[7][:40] + lines[7][42:]]))
    )
    assert by_row(result_df.where("size(removed_lines) > 0"), "doc_id") == [(40_000,)]
    assert pair_counts[0] < len(lines)


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(6), 20_000)
    cases = [
        ((None, "shared\nown"), "own"),
        ((1, None), None),
        ((2, ""), ""),
        ((3, " \n \n"), " \n \n"),
        ((4, "shared\nshared\nYes."), "shared\nYes."),
        ((4, "shared\nshared\nYes."), "shared\nYes."),
        ((4, "Yes!"), "Yes!"),
        ((5, long_text), long_text),
        ((6, f"X{long_text[1:-1]}X\nrest"), "rest"),
    ]
    fully_duplicated_doc = (7, "shared\n\nYes.")
    docs_df = create_docs_df(spark, [*(doc for doc, _ in cases), fully_duplicated_doc])
    deduplicated_df = deduplicate_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert by_row(deduplicated_df, "text") == [(text,) for _, text in cases]


def test_empty_table(spark):
    assert remove_repeated_lines(create_docs_df(spark, [])).count() == 0
