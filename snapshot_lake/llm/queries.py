"""Predefined corpus queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``benchmark``
(item_id, text). Long results are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake.llm import (
    decontamination,
    jaccard,
    language,
    lines,
    mixing,
    passages,
    pii,
    quality,
    search,
    secret_scan,
    suffixes,
)
from snapshot_lake.llm.pii_patterns import PATTERN_KINDS
from snapshot_lake.llm.secret_rules import GENERIC_RULES

MIXTURE = mixing.Mixture(
    domains={
        "web": mixing.Domain(0.5, {f"src{i}": 1 for i in range(0, 10)}),
        "books": mixing.Domain(0.3, {f"src{i}": 1 for i in range(10, 16)}),
        "science": mixing.Domain(0.2, {f"src{i}": 1 for i in range(16, 20)}),
    },
    languages={"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16},
    other_domain=0.05,
    other_language=0.05,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def assign_fold(n_folds: int) -> Column:
    """Assign each row to a fold deterministically by hashing its ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words that are near-duplicates of an earlier document's, and summarize per document."""
    deduped = passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduped.select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_passages"),
        ((F.size("removed_spans") > 0) | F.col("is_source")).alias("shares_passage"),
        "source_id",
        "removed_spans",
        F.sha2("clean_text", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and summarize per document."""
    return lines.remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        F.sha2("clean_text", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a third of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(3).eqNullSafe(1)
    model = quality.train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items matched."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized training stream weighted by ``MIXTURE``."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), MIXTURE)
    domain = F.col("mix_domain").alias("domain")
    return mixed.select(
        "doc_id", domain, "lang", "source", "n_tokens", "epoch", "epoch_order"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings, and summarize per document."""
    return suffixes.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the regex matches, plus all detected spans."""

    def format_spans(col_name: str) -> Column:
        return F.array_join(
            F.transform(
                col_name, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.find_pii(
        read_table(spark, data_dir, "documents"), pii.train_tagger()
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of each document whose id is divisible by 20."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.where(F.col("doc_id") % 20 == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.search(search.build_index(docs), queries)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5).eqNullSafe(0)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity of at least 0.75 on five-word shingles."""
    groups = jaccard.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest of the generic rule matches, plus all detected spans."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size("secrets").cast("long").alias("n_spans"),
    )
