"""Exact BM25 top-k search over a sharded inverted index, with block-max WAND pruning (Ding and Suel, 2011).

Each shard stores one posting list per term and is searched independently (``llm.wand``), skipping documents that
cannot reach a query's current k-th best score.

Weights use corpus-wide statistics, so scores are comparable across shards and per-shard top-k results merge exactly.
Shards are searched in waves of increasing size. Each wave uses the current k-th best scores as thresholds, so later
waves emit very few hits. Each task also merges results across its shards, so it emits at most k hits per query.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from snapshot_lake import storage
from snapshot_lake.llm import arrays, tasks
from snapshot_lake.llm.texts import ALPHANUMERIC, Texts
from snapshot_lake.llm.wand import PostingLists, PruningConfig, Wand
from snapshot_lake.session import overridden

_SHARD_SCHEMA = (
    "n_docs long, n_words long, docs binary, postings binary, vocabulary binary"
)
# Each file holds a few large rows. Splitting it creates empty partitions, which multiply the cross join's task count.
_WHOLE_FILE_READ_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], "256m"
)
_ROW_BITS = 16
_SCORE_SCALE = 1e6
_QUERY_BYTES = 8192
_HIT_ORDER = [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]


@dataclass(frozen=True)
class SearchIndex:
    """A materialised index with one row per shard, plus the corpus statistics required by BM25.

    Shards built by the same task share a ``part``. The table is partitioned by ``wave``: parts 0, 1-3, 4-15, and so on.
    """

    shards: DataFrame
    frequencies: DataFrame
    id_field: StructField
    n_parts: int
    n_docs: int
    mean_length: float


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters. Each distinct query term adds ``ln(1 + (N - df + 0.5) / (df + 0.5))`` times its saturated TF."""

    k1: float = 1.2
    b: float = 0.75
    pruning: PruningConfig = PruningConfig()


def build_index(docs: DataFrame, shard_bytes: int = 24 << 20) -> SearchIndex:
    """Build an inverted index over ``docs``. Each task shards its own partition, so no text is shuffled.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased, stored as 64-bit hashes. Every row
    is a document, including duplicates. Null and empty texts count towards the statistics but never match.
    """
    spark = docs.sparkSession
    texts_df = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string"))
    with tasks.workspace(spark) as workspace:
        shards = tasks.map_tables(
            texts_df,
            lambda tables: map(_build_shard, _shard_chunks(tables, shard_bytes)),
            _SHARD_SCHEMA,
        )
        shards = shards.withColumn("part", F.spark_partition_id())
        shards = shards.withColumn(
            "wave", F.shiftright(F.length(F.bin(2 * F.col("part"))), 1)
        )
        shards.write.partitionBy("wave").parquet(
            shards_path := storage.scratch_folder(spark, "shards")
        )
        shards = spark.read.schema(shards.schema).parquet(shards_path)
        terms = tasks.map_tables(
            shards.select("vocabulary"), _unpack_vocabularies, "term long, df long"
        )
        doc_freqs = workspace.result(
            terms.groupBy("term").agg(F.sum("df").alias("df")), "frequencies"
        )
    n_parts, n_docs, n_words = shards.agg(
        F.max("part") + 1, F.sum("n_docs"), F.sum("n_words")
    ).first()
    id_field = StructField("doc_id", docs.schema["doc_id"].dataType)
    return SearchIndex(
        shards,
        doc_freqs,
        id_field,
        n_parts or 0,
        n_docs or 0,
        n_words / n_docs if n_words else 1.0,
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25Params = Bm25Params(),
    batch_size: int = 8192,
) -> DataFrame:
    """Return the top ``k`` documents for each query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    Batches of about ``batch_size`` queries are cross joined with the shards. Scores are rounded to six decimals, and
    ties are broken by ascending id, nulls last. Only documents that share a term with the query are returned, so a
    null or empty query produces no rows. Identical queries are deduplicated; different texts with the same
    ``query_id`` are searched separately. An empty index or query table produces no rows. Texts are never truncated:
    each is processed by a single task, which needs about 30 times its size in memory. All other columns are ignored.
    """
    if k < 1 or not 0 < batch_size <= 1 << _ROW_BITS - 1:
        raise ValueError(
            f"Ask for at least one document, in batches of at most {1 << _ROW_BITS - 1} queries."
        )
    unique_queries = (
        queries.select(F.col("query_id").alias("id"), F.col("text").cast("string"))
        .dropna(subset="text")
        .distinct()
    )

    def build_query_batch(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard = _build_shard(list(tasks.iter_chunks(rows)))
        return pa.table(
            {
                "batch": pa.array(key),
                **{name: shard[name] for name in ("docs", "postings", "vocabulary")},
            }
        )

    def extract_batch_terms(tables: Iterator[pa.Table]) -> Iterator[tasks.Columns]:
        for table in tables:
            for batch_id, terms in zip(
                table["batch"].to_pylist(), _unpack_vocabularies([table])
            ):
                yield {"batch": np.full(len(terms), batch_id), "term": terms["term"]}

    with tasks.workspace(queries.sparkSession) as workspace:
        unique_queries = workspace.table(unique_queries, "queries")
        weighted_count = (
            unique_queries.agg(
                F.sum(F.greatest(F.octet_length("text") / _QUERY_BYTES, F.lit(1)))
            ).first()[0]
            or 0
        )
        batch_col = F.pmod(
            F.xxhash64("id", "text"), int(weighted_count) // batch_size + 1
        ).alias("batch")
        batch_schema = "batch long, docs binary, postings binary, vocabulary binary"
        batches = workspace.table(
            unique_queries.select(batch_col, "*")
            .groupBy("batch")
            .applyInArrow(build_query_batch, batch_schema),
            "batches",
        )
        indexed_terms = tasks.map_tables(
            batches, extract_batch_terms, "batch long, term long"
        ).join(index.frequencies, "term")
        indexed_terms = indexed_terms.groupBy("batch").agg(
            F.sort_array(F.collect_list(F.struct("term", "df"))).alias("terms")
        )
        batches = workspace.table(batches.join(indexed_terms, "batch"), "batches")

        id_field = StructField("query_id", queries.schema["query_id"].dataType)
        hit_schema = (
            StructType([id_field, index.id_field])
            .add("query", "long")
            .add("score", "double")
        )
        search_fn = functools.partial(
            _search_shards,
            k=k,
            scoring=scoring,
            n_docs=index.n_docs,
            mean_length=index.mean_length,
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )
        top_hits = (
            queries.sparkSession.createDataFrame([], hit_schema)
            .withColumn("rank", F.lit(0))
            .limit(0)
        )
        for wave in range((2 * max(index.n_parts - 1, 0)).bit_length() // 2 + 1):
            thresholds = top_hits.where(F.col("rank") == k).groupBy(
                F.shiftright("query", 32).alias("batch")
            )
            thresholds = thresholds.agg(
                F.collect_list(F.struct("query", "score")).alias("floors")
            )
            wave_batches = workspace.table(
                batches.join(thresholds, "batch", "left").select(
                    F.struct("*").alias("queries")
                ),
                "wave",
            )
            shard_batch_pairs = index.shards.where(F.col("wave") == wave).join(
                wave_batches.hint("shuffle_replicate_nl")
            )
            hits = tasks.map_tables(shard_batch_pairs, search_fn, hit_schema).union(
                top_hits.drop("rank")
            )
            with overridden(queries.sparkSession, _WHOLE_FILE_READ_CONF):
                top_hits = workspace.table(
                    hits.withColumn("rank", rank).where(F.col("rank") <= k), "best"
                )
        return workspace.result(
            top_hits.select("query_id", "rank", "doc_id", "score"), "hits"
        )


def _unpack_vocabularies(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    return (
        tasks.deserialize_table(value)
        for table in tables
        for value in table["vocabulary"]
    )


def _shard_chunks(
    tables: Iterator[pa.Table], shard_bytes: int
) -> Iterator[list[pa.Table]]:
    """Group chunks into shards. Each shard adds query cost, so a remainder under half a shard is merged into the last."""
    buffer = []
    for chunk in (chunk for table in tables for chunk in tasks.iter_chunks(table)):
        if sum(map(len, buffer)) + len(chunk) > 1 << _ROW_BITS:
            yield buffer
            buffer = []
        buffer.append(chunk)
        cumulative_bytes = np.cumsum(
            [buffered_chunk.nbytes for buffered_chunk in buffer]
        )
        if cumulative_bytes[-1] >= 1.5 * shard_bytes:
            n_chunks = np.searchsorted(cumulative_bytes, shard_bytes) + 1
            yield buffer[:n_chunks]
            buffer = buffer[n_chunks:]
    if buffer:
        yield buffer


def _build_shard(chunks: list[pa.Table]) -> tasks.Columns:
    """Build sorted posting lists. Documents are ordered by most frequent term and length to tighten block-max bounds."""
    terms, term_freqs, n_unique_terms, doc_lengths, top_terms = [], [], [], [], []
    for chunk in chunks:
        words = Texts.of(chunk["text"]).lower().words(ALPHANUMERIC)
        hashes = arrays.sort_rows(words.hashes().view(np.int64), words.offsets)
        run_offsets = arrays.run_offsets(
            arrays.offsets_to_row_indices(words.offsets), hashes
        )
        offsets = np.searchsorted(run_offsets, words.offsets)
        terms.append(hashes[run_offsets[:-1]])
        term_freqs.append(np.diff(run_offsets).astype(np.int32))
        n_unique_terms.append(np.diff(offsets))
        doc_lengths.append(words.counts)
        top_terms += [
            terms[-1][start + term_freqs[-1][start:end].argmax()] if start < end else 0
            for start, end in zip(offsets, offsets[1:])
        ]
    terms, term_freqs, n_unique_terms, doc_lengths = map(
        np.concatenate, (terms, term_freqs, n_unique_terms, doc_lengths)
    )
    doc_order = np.lexsort((-doc_lengths, top_terms))
    rows = np.repeat(np.argsort(doc_order).astype(np.int32), n_unique_terms)
    posting_order = np.argsort(terms)
    terms = terms[posting_order]
    posting_offsets = arrays.run_offsets(terms)
    terms = terms[posting_offsets[:-1]]
    posting_order = posting_order[
        np.argsort(
            arrays.offsets_to_row_indices(posting_offsets) << _ROW_BITS
            | rows[posting_order]
        )
    ]
    ids = pa.concat_tables(chunks)["id"].take(doc_order)
    return {
        "n_docs": [len(ids)],
        "n_words": [doc_lengths.sum()],
        "docs": [tasks.pack(pa.table({"id": ids, "length": doc_lengths[doc_order]}))],
        "postings": [
            tasks.pack(
                pa.table(
                    {"row": rows[posting_order], "count": term_freqs[posting_order]}
                )
            )
        ],
        "vocabulary": [
            tasks.pack(pa.table({"term": terms, "df": np.diff(posting_offsets)}))
        ],
    }


@dataclass(frozen=True)
class _Postings:
    """Concatenated posting lists for a subset of terms."""

    docs: pa.Table
    offsets: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        shard: pa.StructScalar | dict,
        vocabulary: pa.Table,
        term_indices: np.ndarray,
    ) -> _Postings:
        """Load the posting lists for ``term_indices`` in the shard's vocabulary, in the given order."""
        doc_freqs = vocabulary["df"].to_numpy()
        postings = tasks.deserialize_table(shard["postings"]).take(
            arrays.concat_ranges(
                arrays.lengths_to_offsets(doc_freqs)[term_indices],
                doc_freqs[term_indices],
            )
        )
        rows = postings["row"].to_numpy()
        term_freqs = postings["count"].to_numpy()
        return cls(
            tasks.deserialize_table(shard["docs"]),
            arrays.lengths_to_offsets(doc_freqs[term_indices]),
            rows,
            term_freqs,
        )

    def by_row(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a forward index: the row offsets and the sorted indices of the posting lists containing each row."""
        order = np.argsort(self.rows.astype(np.uint16), kind="stable")
        offsets = arrays.lengths_to_offsets(
            np.bincount(self.rows, minlength=len(self.docs))
        )
        return (
            offsets,
            arrays.offsets_to_row_indices(self.offsets).astype(np.int32)[order],
        )

    def weighted(
        self,
        doc_freqs: np.ndarray,
        scoring: Bm25Params,
        n_docs: int,
        mean_length: float,
    ) -> PostingLists:
        """Return the posting lists with their BM25 weights, scaled by ``_SCORE_SCALE``."""
        length_norm = scoring.k1 * (
            1 - scoring.b + scoring.b * self.docs["length"].to_numpy() / mean_length
        )
        weights = np.repeat(
            np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)),
            np.diff(self.offsets),
        )
        weights *= (
            self.counts
            * ((scoring.k1 + 1) * _SCORE_SCALE)
            / (self.counts + length_norm[self.rows])
        )
        return PostingLists(
            self.offsets, self.rows, weights, len(self.docs), scoring.pruning.block_size
        )


def _search_shards(
    tables: Iterator[pa.Table],
    k: int,
    scoring: Bm25Params,
    n_docs: int,
    mean_length: float,
) -> Iterator[pa.Table]:
    """Yield one table per query batch with each query's top-k hits across all of the task's shards."""
    hits_by_batch: dict[int, pa.Table] = {}
    for table, row in ((table, row) for table in tables for row in range(len(table))):
        shard = {name: table[name][row] for name in ("docs", "postings")}
        batch = table["queries"][row]
        shard_vocab, batch_terms = (
            tasks.deserialize_table(table["vocabulary"][row]),
            batch["terms"].values,
        )
        in_shard, term_indices = arrays.lookup_sorted(
            shard_vocab["term"].to_numpy(), batch_terms.field("term").to_numpy()
        )
        if not len(term_indices):
            continue
        terms, doc_freqs = (
            batch_terms.field(name).to_numpy()[in_shard] for name in ("term", "df")
        )
        longest_first = np.argsort(-shard_vocab["df"].to_numpy()[term_indices])
        query_vocab = tasks.deserialize_table(batch["vocabulary"])
        doc_postings = _Postings.of(shard, shard_vocab, term_indices[longest_first])
        query_postings = _Postings.of(
            batch,
            query_vocab,
            np.searchsorted(query_vocab["term"].to_numpy(), terms)[longest_first],
        )
        posting_lists = doc_postings.weighted(
            doc_freqs[longest_first], scoring, n_docs, mean_length
        )

        id_ranks = np.argsort(pc.sort_indices(doc_postings.docs["id"]).to_numpy())
        batch_id = batch["batch"].as_py()
        thresholds = np.ones(len(query_postings.docs), np.int64)
        if (prev_thresholds := batch["floors"].values) is not None:
            _update_score_thresholds(
                thresholds,
                prev_thresholds.field("query"),
                prev_thresholds.field("score"),
            )
        if batch_id in hits_by_batch:
            kth_hits = hits_by_batch[batch_id].filter(
                _rank_hits(hits_by_batch[batch_id]) == k
            )
            _update_score_thresholds(thresholds, kth_hits["query"], kth_hits["score"])
        query_indices, doc_indices, scores = Wand(
            posting_lists, *query_postings.by_row(), thresholds
        ).top(k, id_ranks, scoring.pruning.trailing_share)
        hits = pa.table(
            {
                "query_id": query_postings.docs["id"].take(query_indices),
                "doc_id": doc_postings.docs["id"].take(doc_indices),
                "query": (batch_id << 32) + query_indices,
                "score": scores / _SCORE_SCALE,
            }
        )
        hits = pa.concat_tables([hits_by_batch.get(batch_id, hits[:0]), hits]).sort_by(
            _HIT_ORDER
        )
        hits_by_batch[batch_id] = hits.filter(_rank_hits(hits) <= k)
    yield from hits_by_batch.values()


def _rank_hits(hits: pa.Table) -> np.ndarray:
    """Return the 1-based rank of each hit within its query. ``hits`` must already be sorted."""
    query_keys = hits["query"].to_numpy()
    return np.arange(1, len(query_keys) + 1) - np.searchsorted(query_keys, query_keys)


def _update_score_thresholds(
    thresholds: np.ndarray, query_keys: pa.Array, scores: pa.Array
) -> None:
    np.maximum.at(
        thresholds,
        query_keys.to_numpy() & 0xFFFFFFFF,
        np.rint(scores.to_numpy() * _SCORE_SCALE).astype(np.int64),
    )
