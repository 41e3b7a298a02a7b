import random

import pytest
from pyspark.sql import functions as F

from snapshot_lake.llm.manifest import (
    Manifest,
    Shape,
    audit_manifest,
    build_manifest,
    root_from_proof,
    find_unlisted_rows,
)
from tests.llm.corpora import generate_edge_case_docs, generate_text
from tests.llm.plain_trees import compute_merkle_audit, hash_leaf
from tests.support import collect_sorted_rows


def documents(spark, rows):
    df = spark.createDataFrame(
        rows, "doc_id long, source string, lang string, n_chars long, text string"
    )
    return df.withColumns(
        dict.fromkeys(
            ["tree", "digest", "position", "row", "leaf", "a.b"], F.lit("mine")
        )
    )


def report(audit_df):
    proof_digest = F.sha2(F.array_join("siblings", ""), 256)
    return collect_sorted_rows(
        audit_df.select(
            "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
        )
    )


def shouted(row):
    return (*row[:4], row[4].upper()) if row[2] == "de" else row


@pytest.mark.parametrize(
    "shape", [Shape(), Shape(fanout=2, block_levels=2)], ids=["wide", "many_tiers"]
)
def test_proofs_match_reference_merkle_tree(spark, shape):
    rng = random.Random(3)
    sources = (
        ["hot"] * 257
        + [None] * 17
        + ["", "é", "￿", "😀"] * 16
        + [f"s{i}" for i in range(14)]
    )
    doc_ids = rng.sample(range(-(2**61), 2**61), len(sources))
    rows = [
        (doc_id, source, rng.choice(["en", "de"]), 5, generate_text(rng, 4))
        for doc_id, source in zip(doc_ids, sources)
    ]
    rows += [
        (doc_id, None, None, None, text)
        for doc_id, text in generate_edge_case_docs(rng)
    ] + [(7, "copies", "en", 1, "x")] * 70
    audit_df = audit_manifest(
        build_manifest(documents(spark, rows), shape=shape),
        documents(spark, map(shouted, rows)),
    ).cache()
    assert report(audit_df) == compute_merkle_audit(rows, shouted, shape.fanout)
    computed_root = root_from_proof(F.col("leaf"), F.col("siblings"), F.col("places"))
    assert collect_sorted_rows(
        audit_df.select(computed_root == F.col("root"), "verified").distinct()
    ) == [(True, False), (True, True)]
    audit_df.unpersist()


def test_persisted_manifest_detects_missing_changed_and_added_rows(spark, tmp_path):
    rows = [
        (1, "a", "en", 1, "kept"),
        (2, "a", "en", 1, None),
        (3, "b", "en", 1, "gone"),
    ]
    root = build_manifest(documents(spark, rows), str(tmp_path / "manifest")).root
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    updated_df = documents(
        spark, [rows[0], (2, "a", "en", 1, ""), (4, "b", "en", 1, "added")]
    )
    audit_df = audit_manifest(manifest, updated_df).select(
        "doc_id", "root", F.col("folded_root").isNull(), "verified"
    )
    assert collect_sorted_rows(audit_df) == [
        (1, root, False, True),
        (2, root, False, False),
        (3, root, True, False),
    ]
    assert collect_sorted_rows(
        find_unlisted_rows(manifest, updated_df), "doc_id", "digest"
    ) == [(2, "mine"), (4, "mine")]
    assert collect_sorted_rows(manifest.subroots())[1] == ("b", hash_leaf(rows[2]))


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark):
    row = (None,) * 5
    for rows, root in [([row], hash_leaf(row)), ([], None)]:
        manifest = build_manifest(documents(spark, rows))
        assert manifest.root == root
        assert collect_sorted_rows(
            audit_manifest(manifest, documents(spark, rows)), "siblings", "verified"
        ) == [([], True)] * len(rows)
