"""An exact Jaccard self-join on word shingles, using parity sketches and the pigeonhole principle.

1. Documents with identical shingle sets are deduplicated.
2. Each set is sketched per size band. Similar sets differ in so few positions that they must share a
   signature, even after each drops its most frequent signatures, which come from boilerplate.
3. Documents that share a signature are grouped under their minimum id, the pivot. These neighbourhoods
   are split into tiles of bounded size, where pairs are prefiltered by Hamming distance and verified
   against their shingles.
4. The resulting edges are merged into connected components. The tiles of a large neighbourhood are then
   compared with each other, but only for documents that are not yet connected, so a large cluster of
   near-duplicates is never expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortpay.llm import ragged
from cohortpay.llm.components import connected_components, replace_with_roots
from cohortpay.llm.documents import (
    deduplicate_by_id,
    select_texts,
    keep_ids,
    exclude_ids,
)
from cohortpay.llm.parity import NUM_BANDS, ShingleSets, Sketches, find_spanning_links
from cohortpay.llm.staging import (
    LookupTable,
    shard_count,
    stage,
    stage_result,
    stage_with_totals,
)
from cohortpay.llm.words import slice_text_batches

SHINGLES_PER_SHARD = 3_000_000
# A signature's documents are collected into a list only if there are at most this many.
MAX_RARE_SIGNATURE_DOCS = 16
# A shingle set occupies one tile slot per this many shingles, rounded up.
SHINGLES_PER_SLOT = 2048
MIN_TILE_SIZE = 48
TILES_PER_TASK = 4

PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, spare array<long>"
)
POSTING_SCHEMA = "shard long, signatures binary, holders binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``width``-word shingles is at least ``percent``%."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"shingles need a word, and the percentage must be from 1 to 100, got {self}"
            )


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_places: int = 512,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Null or blank text has no shingles
    and matches nothing. Rows are deduplicated by id, keeping the text that sorts last. A row with a null
    id matches nothing and has no component. Shingles are compared by their 64-bit hashes.
    ``tile_places`` limits how many documents a task compares at once, and does not affect the result.
    """
    return _compute_components(
        deduplicate_by_id(select_texts(docs)), similarity, tile_places
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_places: int = 512,
) -> DataFrame:
    """Keep the row with the minimum id in each of the ``jaccard_components``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = _compute_components(
        select_texts(docs), similarity, tile_places
    ).filter("doc_id != component_id")
    return exclude_ids(
        docs, LookupTable.of(duplicates.select("doc_id"), "near-duplicates")
    )


def _compute_components(
    texts: DataFrame, similarity: SimilarityConfig, tile_places: int
) -> DataFrame:
    def compute() -> DataFrame:
        raw_profiles = texts.mapInArrow(
            partial(_compute_profiles, similarity=similarity), PROFILE_SCHEMA
        )
        profiles, total_shingles = stage_with_totals(
            raw_profiles, "profiles", F.col("n_shingles")
        )
        duplicates = _find_exact_duplicates(profiles)
        duplicate_ids = LookupTable(
            duplicates.rows.select(F.col("node").alias("doc_id")),
            duplicates.count,
            duplicates.size,
        )
        unique_texts = exclude_ids(
            texts.filter(F.col("doc_id").isNotNull()), duplicate_ids
        )
        shared = _find_shared_signatures(unique_texts, similarity, total_shingles)
        members = _build_neighbourhoods(_select_rarest_signatures(shared, profiles))
        labelled = profiles.select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
        )
        for root_mapping in (
            duplicates,
            *_link_candidates(members, texts, similarity, tile_places),
        ):
            labelled = replace_with_roots(
                labelled, root_mapping, "component_id", "doc_id"
            )
        return labelled

    return stage_result(texts.sparkSession, "components", compute)


def _find_exact_duplicates(profiles: DataFrame) -> LookupTable:
    """Map each duplicate document (``node``) to the minimum id with the same shingle set (``root``)."""
    non_empty = profiles.filter("n_shingles > 0").select("digest", "doc_id")
    groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("root"), F.count("doc_id").alias("holders")
    )
    duplicate_digests = LookupTable.of(
        groups.filter("holders > 1").drop("holders"), "equal-sets"
    )
    duplicates = duplicate_digests.join_to(non_empty, ["digest"], "doc_id").filter(
        "doc_id != root"
    )
    return LookupTable.of(
        duplicates.select(F.col("doc_id").alias("node"), "root"), "copies"
    )


def _find_shared_signatures(
    texts: DataFrame, similarity: SimilarityConfig, total_shingles: int
) -> DataFrame:
    """Return a row per shared signature and document. Most signatures are unique and never become rows."""
    shards = shard_count(texts.sparkSession, total_shingles, SHINGLES_PER_SHARD)
    # A posting's shard depends on its batch slice, so sort to make the slices deterministic on task retry.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    postings = sorted_texts.mapInArrow(
        partial(_emit_postings, similarity=similarity, shards=shards), POSTING_SCHEMA
    )
    shared = postings.groupBy("shard").applyInArrow(
        _filter_shared_signatures, "signature long, doc_id long"
    )
    return stage(shared, "shared")


def _select_rarest_signatures(shared: DataFrame, profiles: DataFrame) -> DataFrame:
    """Drop each sketch's ``spare`` most frequent signatures. Return the rest with the document as ``member``.

    ``holders`` is a signature's document frequency, or null if it is rare. ``typical`` is the running sum
    of those frequencies within a sketch, so it is higher for members with more common signatures.
    """
    doc_counts = shared.groupBy("signature").agg(F.count("*").alias("holders"))
    frequent = LookupTable.of(
        doc_counts.filter(F.col("holders") > MAX_RARE_SIGNATURE_DOCS), "common"
    )
    with_counts = frequent.join_to(shared, ["signature"], "doc_id", "left")
    slots = F.ceil(F.col("n_shingles") / SHINGLES_PER_SLOT).alias("places")
    by_band = F.inline(F.arrays_zip("bands", "spare")).alias("band", "spare")
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("holders"), "signature"
    )
    ranked = (
        with_counts.withColumn("band", F.pmod("signature", F.lit(NUM_BANDS)))
        .join(
            profiles.select("doc_id", slots, by_band).hint("shuffle_hash"),
            ["doc_id", "band"],
        )
        .withColumn("rank", F.row_number().over(frequency_window))
        .withColumn("typical", F.sum("holders").over(frequency_window))
    )
    member = F.struct("doc_id", "places", "typical").alias("member")
    return stage(
        ranked.filter("rank > spare").select("signature", "holders", member), "rarest"
    )


def _build_neighbourhoods(signatures: DataFrame) -> DataFrame:
    """Group members by ``pivot``, the minimum id per signature. Any two matching documents share a pivot."""
    pivot = F.min("member.doc_id").alias("pivot")
    all_members = F.collect_list("member").alias("all")
    rare_groups = (
        signatures.filter("holders IS NULL")
        .groupBy("signature")
        .agg(pivot, all_members)
    )
    rare_members = rare_groups.filter(F.size("all") > 1).select(
        "pivot", F.inline("all")
    )
    frequent = signatures.filter("holders IS NOT NULL")
    pivots = frequent.groupBy("signature").agg(pivot, F.count("*").alias("left"))
    pivots = LookupTable.of(pivots.filter("left > 1").drop("left"), "pivots")
    frequent_members = pivots.join_to(frequent, ["signature"], "member").select(
        "pivot", "member.*"
    )
    members = (
        rare_members.union(frequent_members)
        .groupBy("pivot", "doc_id", "places")
        .agg(F.max("typical").alias("typical"))
    )
    return stage(members, "neighbourhoods")


def _link_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_places: int
) -> list[LookupTable]:
    """Return the connected components found within tiles, then those found by linking roots across tiles."""
    candidates = keep_ids(
        texts, LookupTable.of(members.select("doc_id").distinct(), "candidates")
    )
    shingle_fn = partial(_compute_shingles, width=similarity.width)
    shingle_sets = stage(
        candidates.mapInArrow(shingle_fn, "doc_id long, shingles binary"), "sets"
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        component_ids = tile["component_id"].to_numpy()
        tile_sets = ShingleSets(*ragged.from_binary(tile["shingles"], np.uint64))
        edges = np.array(
            find_spanning_links(tile_sets, component_ids, similarity.percent), np.int64
        ).reshape(-1, 2)
        return pa.table(
            {"left": component_ids[edges[:, 0]], "right": component_ids[edges[:, 1]]}
        )

    def find_components(tiled: DataFrame) -> LookupTable:
        tiles = tiled.select("pivot", "tile", "doc_id", "component_id").join(
            shingle_sets.hint("merge"), "doc_id"
        )
        # Materialise the edges so that two Python UDFs do not share a task, where each would need its own worker.
        edges = stage(
            tiles.groupBy("pivot", "tile").applyInArrow(
                verify_tile, "left long, right long"
            ),
            "links",
        )
        return connected_components(edges)

    # The first pass replicates very few rows, so its tiles can be small enough to give every task several.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    initial_tile_size = min(
        tile_places,
        max(MIN_TILE_SIZE, members.count() // (TILES_PER_TASK * num_partitions)),
    )
    tile_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum("places") / initial_tile_size).alias("tiles"),
        F.max_by("doc_id", "typical").alias("centre"),
    )
    large_pivots = LookupTable.of(tile_counts.filter("tiles > 1"), "large")
    members = members.withColumn("component_id", F.col("doc_id"))
    local_components = find_components(
        _assign_overlapping_tiles(
            large_pivots.join_to(members, ["pivot"], "doc_id", "left")
        )
    )
    if not large_pivots.count:
        return [local_components]
    relabelled = replace_with_roots(
        large_pivots.join_to(members, ["pivot"], "doc_id"),
        local_components,
        "component_id",
        "doc_id",
    )
    return [
        local_components,
        find_components(_build_tile_pairs(relabelled, tile_places)),
    ]


def _assign_tile(num_tiles: Column, draw: int = 0) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id", F.lit(draw)), num_tiles)


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition members into tiles, replicating some so that components can span tiles.

    One member in eight is also assigned to a second tile. The member with the highest ``typical`` score is
    replicated to every tile, as it is likely the original of many edited copies that do not match each other.
    """
    num_tiles = F.coalesce("tiles", F.lit(1))
    second_tile = F.when(
        _assign_tile(F.lit(8), draw=1) == 0, _assign_tile(num_tiles, draw=2)
    ).otherwise(_assign_tile(num_tiles))
    tile_ids = F.when(
        F.col("doc_id") == F.col("centre"), F.sequence(F.lit(0), num_tiles - 1)
    )
    tile_ids = tile_ids.otherwise(
        F.array_distinct(F.array(_assign_tile(num_tiles), second_tile))
    )
    return members.withColumn("tile", F.explode(tile_ids))


def _build_tile_pairs(members: DataFrame, tile_places: int) -> DataFrame:
    """Build tiles that pair members outside a neighbourhood's largest component with each other and with it."""
    component_sizes = members.groupBy("pivot", "component_id").agg(
        F.sum("places").alias("places")
    )
    plans = component_sizes.groupBy("pivot").agg(
        F.max_by("component_id", "places").alias("largest"),
        F.ceil(F.max("places") / tile_places).alias("inside"),
        F.ceil((F.sum("places") - F.max("places")) / tile_places).alias("outside"),
    )
    with_plans = LookupTable.of(plans.filter("outside > 0"), "tile-plans").join_to(
        members, ["pivot"], "doc_id"
    )
    num_inside = F.col("inside")
    num_outside = F.col("outside")
    in_largest = F.col("component_id") == F.col("largest")
    own_tile = F.when(in_largest, num_outside + _assign_tile(num_inside)).otherwise(
        _assign_tile(num_outside)
    )
    num_pairs = F.when(in_largest, num_outside).otherwise(num_outside + num_inside)
    replicated = with_plans.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_pairs - 1))
    )
    return replicated.withColumn(
        "tile", F.greatest(own_tile, "other") * num_outside + F.least(own_tile, "other")
    )


def _compute_profiles(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = ShingleSets.of(batch["text"], similarity.width)
        sketches = Sketches.of(shingle_sets, similarity.percent)
        row_offsets = np.searchsorted(sketches.rows, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingle_sets[row])
                    for row in range(len(batch))
                ],
                "bands": pa.ListArray.from_arrays(row_offsets, sketches.bands),
                "spare": pa.ListArray.from_arrays(row_offsets, sketches.spare),
            }
        )


def _emit_postings(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig, shards: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition postings by signature, sending at most two documents per signature from each slice.

    Two are enough to show that a signature is shared. The remaining postings go to negative shard ids,
    partitioned by document, so that a very frequent signature does not skew any shard.
    """
    for batch in slice_text_batches(batches):
        sketches = Sketches.of(
            ShingleSets.of(batch["text"], similarity.width), similarity.percent
        )
        signatures = sketches.signatures
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy()[sketches.rows], np.diff(sketches.offsets)
        )
        shard_ids = ragged.assign_buckets(signatures.view(np.uint64), shards)
        order = np.argsort(signatures)
        overflow = order[2:][signatures[order[2:]] == signatures[order[:-2]]]
        shard_ids[overflow] = ~ragged.assign_buckets(
            ragged.mix64(doc_ids[overflow].view(np.uint64)), shards
        )
        order = np.argsort(shard_ids, kind="stable")
        offsets = ragged.run_offsets(shard_ids[order])
        yield pa.record_batch(
            {
                "shard": shard_ids[order[offsets[:-1]]],
                "signatures": ragged.to_binary(signatures[order], offsets),
                "holders": ragged.to_binary(doc_ids[order], offsets),
            }
        )


def _filter_shared_signatures(shard: pa.Table) -> pa.Table:
    signatures, doc_ids = (
        ragged.from_binary(shard[name], np.int64)[0]
        for name in ("signatures", "holders")
    )
    order = np.argsort(signatures)
    if shard["shard"][0].as_py() >= 0:
        counts = np.diff(ragged.run_offsets(signatures[order]))
        order = order[np.repeat(counts > 1, counts)]
    return pa.table({"signature": signatures[order], "doc_id": doc_ids[order]})


def _compute_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = ShingleSets.of(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": ragged.to_binary(shingle_sets.hashes, shingle_sets.offsets),
            }
        )
