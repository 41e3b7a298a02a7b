from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from snapshot_lake.llm import search as bm25
from snapshot_lake.llm import tasks
from snapshot_lake.llm.wand import PruningConfig
from tests.llm.corpora import Doc, create_docs_df, generate_edge_case_docs, words

QUERIES_SCHEMA = "query_id long, text string"


def terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(docs: list[Doc], queries: list[Doc], k: int) -> list[tuple]:
    term_freqs = [terms(text) for _, text in docs]
    doc_freq = Counter(term for tf in term_freqs for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    length_norms = [
        1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length) for tf in term_freqs
    ]
    hits = []
    for query_id, text in set(queries):
        idf = {
            term: math.log((len(docs) + 1) / (doc_freq[term] + 0.5))
            for term in terms(text)
        }
        scored_docs = [
            (
                round(
                    sum(
                        idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
                        for term in matched_terms
                    ),
                    6,
                ),
                doc_id,
            )
            for (doc_id, _), tf, length_norm in zip(docs, term_freqs, length_norms)
            if (matched_terms := idf.keys() & tf.keys())
        ]
        scored_docs.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1]))
        hits += [
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(scored_docs[:k], 1)
        ]
    return sorted(hits, key=repr)


def corpus() -> list[Doc]:
    rng = random.Random(10)
    vocabularies = [words(rng, 300, letters) for letters in ("abcdef", "ghijké")]
    zipf_weights = [1 / rank for rank in range(1, 301)]
    texts = [
        " ".join(
            rng.choices(rng.choice(vocabularies), zipf_weights, k=rng.randint(1, 90))
        )
        for _ in range(300)
    ]
    return [
        *enumerate(texts + [texts[0].upper(), *[texts[20]] * 15]),
        *generate_edge_case_docs(rng),
    ]


@pytest.mark.parametrize(
    "k, pruning, batch_size",
    [(10, PruningConfig(), 4096), (3, PruningConfig(4, 0.9), 6)],
)
def test_top_k_matches_brute_force(spark, k, pruning, batch_size):
    docs = corpus()
    queries = [*docs[::20], *docs[-15:], (1, "unknown words")]
    index = bm25.build_index(create_docs_df(spark, docs))
    params = bm25.Bm25Params(pruning=pruning)
    hits_df = bm25.search(
        index, spark.createDataFrame(queries, QUERIES_SCHEMA), k, params, batch_size
    )
    assert sorted(map(tuple, hits_df.collect()), key=repr) == brute_force(
        docs, queries, k
    )


def test_top_k_merge_is_exact_across_shards_in_one_task(spark):
    rng = random.Random(3)
    vocabulary = words(rng, 40, "abcd")
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 6))) for _ in range(2000)
    ]
    docs = [(doc_id, rng.choice(texts)) for doc_id in rng.sample(range(20_000), 13_000)]
    index = bm25.build_index(
        create_docs_df(spark, docs).coalesce(1), shard_bytes=tasks.CHUNK_BYTES // 100
    )
    assert index.n_parts == 1 < index.shards.count()
    hits_df = bm25.search(
        index, spark.createDataFrame(docs[:8], QUERIES_SCHEMA), batch_size=4
    )
    assert sorted(map(tuple, hits_df.collect()), key=repr) == brute_force(
        docs, docs[:8], 10
    )


def test_small_remainder_is_merged_into_last_shard(spark):
    docs_df = spark.range(14_000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 100) AS text"
    )
    shard_sizes = [
        row.n_docs
        for row in bm25.build_index(docs_df, shard_bytes=3_000_000)
        .shards.select("n_docs")
        .collect()
    ]
    assert len(shard_sizes) == 2 and sum(shard_sizes) == 14_000


def test_searches_shards_in_every_wave(spark):
    docs_df = spark.range(17, numPartitions=17).selectExpr(
        "id AS doc_id", "'word' AS text"
    )
    index = bm25.build_index(docs_df)
    assert sorted(index.shards.groupBy("wave").count().collect()) == [
        (0, 1),
        (1, 3),
        (2, 12),
        (3, 1),
    ]
    hits_df = bm25.search(
        index, spark.createDataFrame([(1, "word")], QUERIES_SCHEMA), k=20
    )
    assert sorted(hit.doc_id for hit in hits_df.collect()) == list(range(17))


def test_empty_tables(spark):
    queries_df = spark.createDataFrame([(1, "a")], QUERIES_SCHEMA)
    empty_queries_df = spark.createDataFrame([], QUERIES_SCHEMA)
    assert (
        bm25.search(bm25.build_index(create_docs_df(spark, [])), queries_df).count()
        == 0
    )
    assert (
        bm25.search(
            bm25.build_index(create_docs_df(spark, [(1, "a"), (2, None)])),
            empty_queries_df,
        ).count()
        == 0
    )
    assert (
        bm25.search(
            bm25.build_index(create_docs_df(spark, [(2, None)])), queries_df
        ).count()
        == 0
    )
