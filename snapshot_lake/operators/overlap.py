"""Find the exact set of index pairs with similar compositions, without an all-pairs comparison.

This is a set-similarity join with prefix and position filters (Bayardo et al., WWW 2007; Xiao et al.,
WWW 2008). Each index's tickers are sorted in one global order, by ascending frequency. Similar indices must share a
ticker in their prefixes, so frequent tickers, which would match nearly every pair, are rarely used as join keys.
A bitmap filter on each index's tickers (Sandes et al., 2020) then prunes most false positives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.operators.holdings import get_latest_holdings
from snapshot_lake.operators.skew import join_summary, with_position

INDICES_PER_BLOCK = 1_000
TICKERS_PER_BLOCK = 256
_BANDS_PER_FREQUENCY = 256
_BITMAP_WORDS = 16


def compute_index_overlap(
    raw: DataFrame, min_jaccard: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return all index pairs whose latest ticker sets have a Jaccard similarity of at least ``min_jaccard``."""
    if not 0 < min_jaccard <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1.")
    scratch_dir = storage.scratch_folder(raw.sparkSession, "overlap")
    latest_holdings = get_latest_holdings(raw).select(
        "indice", "codigo", F.zeroifnull("weight").alias("weight")
    )
    members = storage.materialize(latest_holdings, f"{scratch_dir}/members")
    candidates = find_candidate_pairs(members, min_jaccard, scratch_dir)

    # Salt the join by ticker block so that verifying a large index's pairs is distributed across many tasks.
    num_blocks = F.ceil(F.col("small_size") / TICKERS_PER_BLOCK)
    index_sizes = members.groupBy(F.col("indice").alias("small")).agg(
        F.count("*").alias("small_size")
    )
    tickers = join_summary(
        members.toDF("small", "codigo", "small_weight"), index_sizes, ["small"]
    )
    tickers = tickers.withColumn(
        "block", F.pmod(F.xxhash64("codigo"), num_blocks)
    ).drop("small_size")
    shared_count = F.col("shared_count")
    return (
        candidates.withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .join(tickers, ["small", "block"])
        .join(members.toDF("large", "codigo", "large_weight"), ["large", "codigo"])
        .groupBy("small", "large", "sizes")
        .agg(
            F.count("*").alias("shared_count"),
            F.sum(F.least("small_weight", "large_weight")).alias("shared_weight"),
        )
        .where(_meets_jaccard_threshold(shared_count, F.col("sizes"), min_jaccard))
        .select(
            F.least("small", "large").alias("indice_a"),
            F.greatest("small", "large").alias("indice_b"),
            shared_count,
            (shared_count / (F.col("sizes") - shared_count)).alias("jaccard"),
            "shared_weight",
        )
    )


def find_candidate_pairs(
    members: DataFrame, threshold: Fraction, scratch_dir: str
) -> DataFrame:
    """Return the candidate index pairs (``small``, ``large``) in ``members`` to verify, with no false negatives.

    Each ticker flips one bit of its index's bitmap, so the Hamming distance is a lower bound on differing tickers.
    """
    bit_position = F.pmod(F.xxhash64("codigo"), 64 * _BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_position % 64).cast("int")
    )
    words = [
        F.bit_xor(F.when(F.floor(bit_position / 64) == i, bit_mask).otherwise(0))
        for i in range(_BITMAP_WORDS)
    ]
    bitmaps = storage.materialize(
        members.groupBy("indice").agg(F.array(*words).alias("bits")),
        f"{scratch_dir}/bitmaps",
    )
    pairs = _find_prefix_filter_pairs(
        storage.materialize(_rank_by_rarity(members), f"{scratch_dir}/ranked"),
        threshold,
    )
    for side in ("small", "large"):
        pairs = join_summary(pairs, bitmaps.toDF(side, f"{side}_bits"), [side])
    hamming_distance = sum(
        F.bit_count(F.col("small_bits")[i].bitwiseXOR(F.col("large_bits")[i]))
        for i in range(len(words))
    )
    max_shared_count = F.floor((F.col("sizes") - hamming_distance) / 2)
    return pairs.where(
        _meets_jaccard_threshold(max_shared_count, F.col("sizes"), threshold)
    ).drop("small_bits", "large_bits")


def _meets_jaccard_threshold(
    shared_count: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check ``shared_count / (size_sum - shared_count) >= threshold`` in integer arithmetic to avoid rounding errors."""
    return (
        shared_count * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _rank_by_rarity(members: DataFrame) -> DataFrame:
    """Rank members rarest first, adding the index ``size`` and the ``remaining`` ticker count from each member onward."""
    frequencies = members.groupBy("codigo").agg(F.count("*").alias("frequency"))
    members_with_frequency = join_summary(
        members.select("indice", "codigo"), frequencies, ["codigo"]
    )
    band = F.col("frequency") * _BANDS_PER_FREQUENCY + F.pmod(
        F.xxhash64("codigo"), _BANDS_PER_FREQUENCY
    )
    return (
        with_position(members_with_frequency, ["indice"], band, ["codigo"])
        .where(F.col("frequency") > 1)
        .select(
            "indice",
            "codigo",
            "frequency",
            F.col("total").alias("size"),
            (F.col("total") - F.col("preceding")).alias("remaining"),
        )
    )


def _find_prefix_filter_pairs(
    ranked_members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs (``small``, ``large``) sharing a ticker with enough remaining in both lists to reach the threshold."""
    size = F.col("size")
    remaining = F.col("remaining")
    # Salt the join by block to handle skew from tickers that appear in many prefixes, e.g. in near-duplicate indices.
    num_blocks = F.ceil(F.col("frequency") / INDICES_PER_BLOCK)
    small_prefixes = ranked_members.where(
        _meets_jaccard_threshold(remaining, 2 * size, threshold)
    ).select(
        "codigo",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        F.col("indice").alias("small"),
        size.alias("small_size"),
        remaining.alias("small_remaining"),
    )
    large_prefixes = ranked_members.where(
        remaining * threshold.denominator >= size * threshold.numerator
    ).select(
        "codigo",
        F.pmod(F.xxhash64("indice"), num_blocks).alias("block"),
        F.col("indice").alias("large"),
        size.alias("large_size"),
        remaining.alias("large_remaining"),
    )
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (F.col("small") < F.col("large"))
    )
    can_reach_threshold = _meets_jaccard_threshold(
        F.least("small_remaining", "large_remaining"),
        small_size + large_size,
        threshold,
    )
    return (
        small_prefixes.join(large_prefixes, ["codigo", "block"])
        .where(is_ordered & can_reach_threshold)
        .select("small", "large", small_size, (small_size + large_size).alias("sizes"))
        .distinct()
    )
