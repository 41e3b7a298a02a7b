"""Mix sources to target weights by allocating a token budget across a hierarchy of domains, languages and sources."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake.llm import tasks
from snapshot_lake.operators.skew import with_position

OTHER = "other"
Leaf = tuple[str, ...]

_LEAF = "struct<domain: string, lang: string, source: string>"
_BAND_BITS = 16


@dataclass(frozen=True)
class Domain:
    """A domain's weight relative to other domains, and the relative weights of its sources."""

    weight: float
    sources: Mapping[str, float]


@dataclass(frozen=True)
class Mixture:
    """Target weights. They need not sum to 1, and a weight of 0 excludes its branch.

    Unlisted or null sources map to the domain ``other``, and unlisted or null languages map to the language
    ``other``. The size of the tree is therefore bounded by this configuration.
    """

    domains: Mapping[str, Domain]
    languages: Mapping[str, float] = field(default_factory=dict)
    other_domain: float = 0.0
    other_language: float = 1.0

    def __post_init__(self) -> None:
        sources = [
            source for domain in self.domains.values() for source in domain.sources
        ]
        if len(set(sources)) < len(sources) or OTHER in (
            *self.domains,
            *self.languages,
        ):
            raise ValueError(
                f"A source belongs to one domain, and the name {OTHER!r} is reserved."
            )

    def weight(self, node: Leaf) -> Fraction:
        """Return the weight of a domain, language or source node relative to its siblings."""
        domain = self.domains.get(node[0], Domain(self.other_domain, {OTHER: 1}))
        by_depth = {
            1: domain.weight,
            2: self.languages.get(node[-1], self.other_language),
        }
        weight = (
            by_depth[len(node)] if len(node) in by_depth else domain.sources[node[2]]
        )
        if weight < 0:
            raise ValueError(f"The weight of {node} is negative.")
        return Fraction(str(weight))

    def leaf(self) -> Column:
        """Return the (domain, language, source) struct whose budget a row counts against."""
        source = F.col("source").cast("string")
        lang = F.col("lang").cast("string")
        cases = [
            F.when(source.isin(*domain.sources), name)
            for name, domain in self.domains.items()
            if domain.sources
        ]
        domain = F.coalesce(*cases, F.lit(OTHER))
        known_lang = F.when(lang.isin(list(self.languages)), lang).otherwise(OTHER)
        return F.struct(
            domain, known_lang, F.when(domain != OTHER, source).otherwise(OTHER)
        ).cast(_LEAF)


def allocate_budget(
    mixture: Mixture, capacities: Mapping[Leaf, int], budget: int
) -> dict[Leaf, int]:
    """Allocate ``budget`` across the leaves, capping each at its capacity.

    A leaf's shortfall is redistributed to its siblings in proportion to their weights. It propagates to the parent's
    siblings only when all of the leaf's siblings are exhausted. Allocations are integers that sum to the budget or
    the total usable capacity, whichever is smaller.
    """
    usable = {
        leaf: capacity
        for leaf, capacity in capacities.items()
        if capacity and all(mixture.weight(leaf[:depth]) for depth in (1, 2, 3))
    }
    budgets: dict[Leaf, int] = {(): budget}
    for depth in (1, 2, 3):
        capacities_by_parent: dict[Leaf, dict[Leaf, int]] = defaultdict(
            lambda: defaultdict(int)
        )
        for leaf, capacity in usable.items():
            capacities_by_parent[leaf[: depth - 1]][leaf[:depth]] += capacity
        for parent, children in capacities_by_parent.items():
            budgets |= _water_fill(
                budgets[parent],
                children,
                {child: mixture.weight(child) for child in children},
            )
    return {leaf: budgets[leaf] for leaf in usable}


def _water_fill(
    budget: int, capacities: Mapping[Leaf, int], weights: Mapping[Leaf, Fraction]
) -> dict[Leaf, int]:
    """Give each node a capped, weighted share of the remaining budget, lowest capacity-to-weight ratio first."""
    allocations = {}
    remaining_weight = sum(weights.values())
    for node in sorted(
        capacities, key=lambda node: (capacities[node] / weights[node], node)
    ):
        allocations[node] = min(
            capacities[node], -(-budget * weights[node] // remaining_weight)
        )
        budget -= allocations[node]
        remaining_weight -= weights[node]
    return allocations


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    budget: int | None = None,
    max_epochs: int = 2,
    seed: int = 0,
    token_count: Column | None = None,
) -> DataFrame:
    """Sample ``budget`` tokens (default: the total in ``docs``) according to the weights in ``mixture``.

    Each leaf's documents are repeated for up to ``max_epochs`` epochs, with a per-epoch order determined by ``seed``.
    The leaf contributes the longest prefix of that sequence that fits its budget; documents are never truncated.
    ``token_count`` gives the tokens per row and defaults to counting whitespace-delimited tokens.

    Returns one row per sampled document per epoch, with ``mix_domain``, ``n_tokens``, ``epoch`` (zero-based) and
    ``epoch_order`` (the sort key within an epoch). These overwrite input columns of the same name; all others pass
    through. Only counts are shuffled, and a large leaf is ranked in range buckets across many tasks.

    Null texts and texts without tokens are never sampled. Rows with the same leaf, id and text tie in every epoch and
    are included or excluded together. Null ids are allowed, and empty input returns no rows. Texts of any length are
    counted in full; the first one that exceeds its leaf's remaining budget ends that leaf's prefix.
    """
    n_tokens = (
        F.regexp_count("text", F.lit(r"\S+")) if token_count is None else token_count
    ).cast("long")
    doc_hash = F.xxhash64("doc_id", "text")
    with tasks.workspace(docs.sparkSession) as scratch:
        sizes = docs.select(
            mixture.leaf().alias("leaf"),
            doc_hash.alias("identity"),
            n_tokens.alias("n_tokens"),
        )
        sizes = scratch.table(sizes, "sizes").where(F.col("n_tokens") > 0)
        totals = {
            tuple(leaf): total
            for leaf, total in sizes.groupBy("leaf").sum("n_tokens").collect()
        }
        capacities = {leaf: total * max_epochs for leaf, total in totals.items()}
        budgets = allocate_budget(
            mixture, capacities, sum(totals.values()) if budget is None else budget
        )
        quotas = docs.sparkSession.createDataFrame(
            [
                (leaf, *divmod(leaf_budget, totals[leaf]))
                for leaf, leaf_budget in budgets.items()
            ],
            f"leaf {_LEAF}, full_epochs int, rest long",
        )
        plan = scratch.result(
            quotas.join(_compute_cutoffs(sizes, quotas, seed), "leaf", "left"),
            "mixture",
        )

    quota_col = tasks.temp_column_name()
    doc_col = tasks.temp_column_name()
    joined = docs.join(
        F.broadcast(plan.select(F.struct("*").alias(quota_col))),
        mixture.leaf() == F.col(quota_col).leaf,
    )
    candidates = joined.withColumn(
        doc_col, F.struct(doc_hash.alias("identity"), n_tokens.alias("n_tokens"))
    )
    last_epoch = F.col(quota_col).full_epochs
    row_hash = F.col(doc_col).identity
    in_prefix = F.coalesce(
        _epoch_sort_key(seed, last_epoch, row_hash) <= F.col(quota_col).cutoff,
        F.lit(False),
    )
    n_epochs = F.when(
        F.col(doc_col).n_tokens > 0, last_epoch + in_prefix.cast("int")
    ).otherwise(0)
    sampled = candidates.withColumn(
        "epoch", F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1)))
    )
    output_cols = {
        "mix_domain": F.col(quota_col).leaf.domain,
        "n_tokens": F.col(doc_col).n_tokens,
        "epoch_order": _epoch_sort_key(seed, F.col("epoch"), row_hash),
    }
    return sampled.withColumns(output_cols).drop(quota_col, doc_col)


def _epoch_sort_key(seed: int, epoch: Column, doc_hash: Column) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), epoch.cast("int"), doc_hash)


def _compute_cutoffs(sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Return the sort key of the last document that fits the budget in each leaf's partial epoch."""
    sort_key = _epoch_sort_key(seed, F.col("full_epochs"), F.col("identity")).alias(
        "order"
    )
    partial_epoch = sizes.join(F.broadcast(quotas.where("rest > 0")), "leaf").groupBy(
        "leaf", "rest", sort_key
    )
    partial_epoch = partial_epoch.agg(F.sum("n_tokens").alias("n_tokens"))
    bucket = F.shiftright("order", 64 - _BAND_BITS)
    positioned = with_position(
        partial_epoch, ["leaf"], bucket, ["order"], F.col("n_tokens")
    )
    return (
        positioned.where("preceding + n_tokens <= rest")
        .groupBy("leaf")
        .agg(F.max("order").alias("cutoff"))
    )
