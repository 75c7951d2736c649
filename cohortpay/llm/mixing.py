"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame functions.

Each source is first replicated in full as many times as its target allows. The remaining words are
sampled without replacement: documents are ranked by the odds of a uniform random number divided by
their odds of inclusion, and selected in that order until the sample reaches its fixed size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortpay.functions.barrier import evaluate_once
from cohortpay.llm.documents import sanitise_text
from cohortpay.llm.staging import LookupTable, stage
from cohortpay.llm.words import WORD_PATTERN
from cohortpay.operators.ordering import with_row_number

RANDOM_BITS = 52


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a sequence that
    is cycled over the sources in code-point order, nulls last. The total budget is ``volume`` times the
    corpus word count, and each source is capped at ``max_copies`` times its own. A document's inclusion
    probability is proportional to its size raised to ``size_power``; 0 gives uniform sampling.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_copies: int = 2
    size_power: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.volume, self.size_power) < 0
            or self.max_copies < 1
        ):
            raise ValueError(
                f"a mix needs weights, no negative setting and at least one copy, got {self}"
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many copies of each document the mix includes.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, the source's ``target``, the words ``taken``,
    ``copies`` and ``source``. Each source is within half a document of its target. Null is treated as its
    own source. Null or blank text has size 0 and is never selected. The random number is a hash of
    ``doc_id``, even if null, so results are deterministic and rows with the same id, source and size are
    selected together.
    """
    sizes = stage(docs.select(*_source_and_size_columns()), "sizes")
    return _allocate_copies(sizes, _compute_quotas(sizes, config), config).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "origin.source",
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build the mix by repeating each row, with all its columns, as many times as ``plan_mix`` specifies."""
    quotas = _compute_quotas(
        stage(docs.select(*_source_and_size_columns()), "sizes"), config
    )
    allocated = _allocate_copies(
        docs.select(*_source_and_size_columns(), F.struct("*").alias("row")),
        quotas,
        config,
    )
    return allocated.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _source_and_size_columns() -> list[Column]:
    """Return the id, source and word count columns. The source is wrapped in a struct for null-safe joins."""
    size = evaluate_once(
        F.regexp_count(sanitise_text(), F.lit(WORD_PATTERN)).cast("long")
    )
    source_key = F.struct(F.col("source").cast("string").alias("source"))
    return [
        F.col("doc_id").cast("long"),
        source_key.alias("origin"),
        size.alias("size"),
    ]


def _compute_quotas(sizes: DataFrame, config: MixConfig) -> LookupTable:
    """Compute each source's target word count, number of full copies and sampling cutoff rank."""
    sources = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        F.sum(_sampling_propensity(config).cast("decimal(28, 0)") * F.col("size"))
        .cast("double")
        .alias("mass"),
        F.ceil(F.sqrt(F.count("*"))).alias("strata"),
    )
    sources = stage(_with_source_weights(sources, config.weights), "sources")
    limit = F.col("source_size").cast("double") * config.max_copies
    target = F.least(
        limit, F.col("weight") * _solve_words_per_weight(sources, limit, config.volume)
    )
    full_copies = F.coalesce(
        F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0)
    )
    target_cols = {
        "target": target,
        "whole": full_copies,
        "wanted": target - full_copies * F.col("source_size"),
    }
    targets = LookupTable.of(sources.withColumns(target_cols), "targets")
    return LookupTable.of(
        targets.rows.join(_find_cutoff_ranks(sizes, targets, config), "origin", "left"),
        "quotas",
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    numbered = with_row_number(sources, [], [source.asc_nulls_last()], "place")
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit(list(map(float, weights))), weight_index)
    ).drop("place")


def _solve_words_per_weight(sources: DataFrame, limit: Column, volume: float) -> float:
    """Find the words per unit weight by water-filling, redistributing any excess over a source's ``limit``."""
    words_per_weight = 0.0
    while True:
        is_capped = limit <= F.col("weight") * words_per_weight
        sum_cols = (
            "source_size",
            F.when(is_capped, limit).otherwise(0),
            F.when(~is_capped, F.col("weight")),
        )
        total_words, capped_words, uncapped_weight = sources.agg(
            *map(F.sum, sum_cols)
        ).first()
        if (
            not uncapped_weight
            or (volume * total_words - capped_words) / uncapped_weight
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (volume * total_words - capped_words) / uncapped_weight


def _sampling_propensity(config: MixConfig) -> Column:
    """Return the sampling weight, rounded up to an integer so that sums do not depend on row order."""
    return F.ceil(F.pow("size", config.size_power))


def _pareto_rank(config: MixConfig) -> Column:
    """Return the Pareto quotient Q, mapped to Q / (1 + Q) to keep it below 1, with the id as a tie-breaker.

    A document with inclusion probability 1 has quotient 0.
    """
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id"), 64 - RANDOM_BITS
    )
    uniform = (random_bits + 0.5) / 2.0**RANDOM_BITS
    inclusion_prob = F.least(
        F.lit(1.0),
        F.try_divide(F.col("wanted") * _sampling_propensity(config), F.col("mass")),
    )
    numerator = uniform * (1 - inclusion_prob)
    return F.struct(
        (numerator / (numerator + (1 - uniform) * inclusion_prob)).alias("quotient"),
        "doc_id",
    )


def _find_cutoff_ranks(
    sizes: DataFrame, targets: LookupTable, config: MixConfig
) -> DataFrame:
    """Find the rank at which each source's sample comes closest to its remaining word budget.

    Word counts are aggregated by strata of the quotient, and only the stratum containing the cutoff is
    sorted. In both windows, a partition has about sqrt(n) rows for a source with n documents.
    """
    ranked = targets.join_to(sizes, ["origin"], "doc_id").filter(
        "size > 0 AND wanted > 0"
    )
    ranked = ranked.withColumn("rank", _pareto_rank(config))
    ranked = ranked.withColumn(
        "stratum", F.floor(F.col("rank.quotient") * F.col("strata"))
    )

    def compute_remaining_budget(df: DataFrame, order_col: str) -> DataFrame:
        group_sizes = df.groupBy("origin", "wanted", order_col).agg(
            F.sum("size").alias("size")
        )
        preceding_words = F.sum("size").over(
            Window.partitionBy("origin").orderBy(order_col)
        ) - F.col("size")
        return group_sizes.withColumn("wanted", F.col("wanted") - preceding_words)

    cutoff_strata = (
        compute_remaining_budget(ranked, "stratum")
        .filter("wanted > 0 AND wanted <= size")
        .drop("size")
    )
    candidates = LookupTable.of(cutoff_strata, "last-strata").join_to(
        ranked.drop("wanted"), ["origin", "stratum"], "doc_id"
    )
    cutoffs = compute_remaining_budget(candidates, "rank").filter(
        "wanted > 0 AND wanted <= size"
    )
    return cutoffs.select(
        "origin",
        F.col("rank").alias("last"),
        F.expr("2 * wanted >= size").alias("with_last"),
    )


def _allocate_copies(
    df: DataFrame, quotas: LookupTable, config: MixConfig
) -> DataFrame:
    rank, cutoff = _pareto_rank(config), F.col("last")
    is_sampled = F.coalesce(
        F.when(F.col("with_last"), rank <= cutoff).otherwise(rank < cutoff),
        F.lit(False),
    )
    copies = F.when(
        F.col("size") > 0, F.col("whole") + is_sampled.cast("int")
    ).otherwise(0)
    return quotas.join_to(df, ["origin"], "doc_id").withColumn(
        "copies", copies.cast("int")
    )
