"""Personal data (PII) detection by bootstrapping from seeds, based on Snowball (Agichtein and Gravano, 2000).

Seeds are addresses and numbers in validated formats, and patterns are the words around them. Confidence
propagates back and forth over the bipartite graph of patterns and the distinct identifiers they match.
Trusted patterns thus discover identifiers in formats that no rule covers, which in turn provide support
for more patterns. The corpus is scanned once; all later steps use the extracted mentions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortpay.llm import identifiers
from cohortpay.llm.documents import select_texts
from cohortpay.llm.identifiers import KINDS
from cohortpay.llm.spans import prefilter_texts
from cohortpay.llm.staging import LookupTable, stage
from cohortpay.llm.words import slice_text_batches

MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "instance": pa.int64(),
        "patterns": pa.list_(pa.string()),
    }
)
MENTIONS_SCHEMA = pa.schema({"doc_id": pa.int64(), "mentions": pa.list_(MENTION_TYPE)})
# Use decimals for deterministic sums; sums of doubles depend on row order.
CONFIDENCE_DECIMAL_TYPE = "decimal(10, 9)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that determine when a pattern is trusted.

    A pattern's precision for a kind is the confidence-weighted count of identifiers of that kind, divided
    by all identifiers it matches, with unlabelled ones weighted by ``unknown_weight``. Its confidence is
    the Wilson lower bound on that precision with z-score ``deviations``, so several distinct identifiers
    are needed to reach the ``confidence`` threshold. ``generations`` caps the number of iterations; each
    one moves further from the seeds and increases the risk of semantic drift.
    """

    confidence: float = 0.6
    unknown_weight: float = 0.25
    deviations: float = 2.0
    generations: int = 3


@dataclass(frozen=True)
class PersonalDataResult:
    """Detected ``spans`` with their ``doc_id``, and the trusted ``patterns`` with their kind and confidence."""

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> PersonalDataResult:
    """Detect PII spans in each row, with fields ``kind``, ``start``, ``end``, ``confidence`` and ``certain``.

    Seeds are marked certain and always reported, even when two kinds overlap. Null or empty texts have no
    spans. Rows are scanned independently regardless of id, but duplicate texts do not increase a pattern's
    support. Ties between patterns go to the kind that sorts last.
    """
    if config.generations < 1:
        raise ValueError(
            f"there must be at least one generation, got {config.generations}"
        )
    scanned = select_texts(docs).mapInArrow(_scan, from_arrow_schema(MENTIONS_SCHEMA))
    scanned = stage(
        scanned.withColumn("row", F.monotonically_increasing_id()), "mentions"
    )
    mention_patterns = scanned.select("row", F.inline("mentions")).withColumn(
        "pattern", F.explode("patterns")
    )
    trusted = _bootstrap_patterns(mention_patterns, config)

    matches = trusted.join_to(
        mention_patterns.where("kind IS NULL").drop("kind"), ["pattern"], "row"
    )
    best = matches.groupBy("row", "start", "end").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    span = F.struct(
        "best.kind", "start", "end", "best.confidence", F.lit(False).alias("certain")
    )
    discovered = LookupTable.of(
        best.groupBy("row").agg(F.collect_list(span).alias("discovered")), "discovered"
    )
    seeds = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()), _seed_span
    )
    spans = F.sort_array(F.concat(seeds, F.coalesce("discovered", F.array())))
    joined = discovered.join_to(scanned, ["row"], "row", "left")
    return PersonalDataResult(
        joined.select("doc_id", spans.alias("spans")), trusted.rows
    )


def _seed_span(mention: Column) -> Column:
    span = mention.dropFields("instance", "patterns")
    return span.withField("confidence", F.lit(1.0)).withField("certain", F.lit(True))


def _bootstrap_patterns(
    mention_patterns: DataFrame, config: BootstrapConfig
) -> LookupTable:
    """Iteratively expand the set of trusted patterns, starting from the seeds.

    A pattern's confidence is fixed when it is first trusted, so its own discoveries cannot inflate it.
    """
    graph = stage(
        mention_patterns.groupBy("pattern", "instance").agg(
            F.min("kind").alias("seed")
        ),
        "graph",
    )
    seed_edges = graph.select(
        "pattern", F.col("seed").alias("kind"), F.lit(1.0).alias("confidence")
    )
    trusted = LookupTable.of(_select_reliable_patterns(seed_edges, config), "patterns")
    previous_count = 0
    for _ in range(1, config.generations):
        if trusted.count == previous_count:
            break
        previous_count = trusted.count
        matches = trusted.join_to(graph.where("seed IS NULL"), ["pattern"], "instance")
        best = matches.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        candidates = trusted.join_to(graph, ["pattern"], "instance", "left_anti")
        edges = (
            LookupTable.of(best, "instances")
            .join_to(candidates, ["instance"], "pattern", "left")
            .select(
                "pattern",
                F.coalesce("seed", "best.kind").alias("kind"),
                F.when(F.col("seed").isNull(), F.col("best.confidence"))
                .otherwise(1.0)
                .alias("confidence"),
            )
        )
        trusted = LookupTable.of(
            trusted.rows.union(_select_reliable_patterns(edges, config)), "patterns"
        )
    return trusted


def _select_reliable_patterns(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the patterns whose Wilson lower bound meets the confidence threshold.

    Each row of ``edges`` holds a ``pattern`` and the ``kind`` and ``confidence`` of an identifier it matches.
    """

    def sum_support(kind: str) -> Column:
        total = F.sum(
            F.when(
                F.col("kind") == kind, F.col("confidence").cast(CONFIDENCE_DECIMAL_TYPE)
            )
        )
        return F.struct(
            total.cast("double").alias("support"), F.lit(kind).alias("kind")
        )

    best = F.greatest(*map(sum_support, KINDS))
    trials = F.count("kind") + config.unknown_weight * F.count_if(
        F.col("kind").isNull()
    )
    pattern_stats = edges.groupBy("pattern").agg(
        best.alias("best"), trials.alias("trials")
    )
    successes = F.col("best.support")
    trials = F.col("trials")
    z = config.deviations
    margin = z * F.sqrt(
        F.try_divide(successes * (trials - successes), trials) + z**2 / 4
    )
    confidence = F.try_divide(successes + z**2 / 2 - margin, trials + z**2)
    scored = pattern_stats.select(
        "pattern", "best.kind", confidence.alias("confidence")
    )
    return scored.where(F.col("confidence") >= config.confidence)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        flagged = zip(
            batch["text"],
            prefilter_texts(batch["text"], identifiers.PREFILTER_PATTERN),
            strict=True,
        )
        mentions = [
            _extract_mention_records(text.as_py()) if is_candidate else []
            for text, is_candidate in flagged
        ]
        yield pa.record_batch([batch["doc_id"], mentions], MENTIONS_SCHEMA)


def _extract_mention_records(text: str) -> list[tuple]:
    """Return one record per mention. Identifiers are hashed so their raw values need not be stored."""
    records = []
    for kind, start, end in identifiers.find_mentions(text):
        instance_hash = xxhash.xxh3_64_intdigest(text[start:end].lower().encode()) >> 1
        records.append(
            (
                kind,
                start,
                end,
                instance_hash,
                identifiers.extract_context_patterns(text, start, end),
            )
        )
    return records
