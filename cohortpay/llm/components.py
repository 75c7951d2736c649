"""Distributed connected components using alternating large-star and small-star steps.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpay.llm.staging import LookupTable, stage_with_totals
from cohortpay.operators.joins import estimate_row_bytes

EDGE_SCHEMA = "node long, root long"


def connected_components(edges_df: DataFrame) -> LookupTable:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest ID in its component.

    Root nodes are omitted from the result. To handle skew, high-degree nodes are pre-aggregated
    before shuffles and salted in joins.
    """
    edges = LookupTable.of(_contract_edges(edges_df), "edges")
    while edges.count:
        min_neighbours, num_unconverged = _find_min_neighbours(edges.rows)
        if not num_unconverged:
            break
        large_star_df = min_neighbours.join_to(edges.rows, ["root"], "node").select(
            "node", "lowest"
        )
        min_roots = LookupTable.of(
            large_star_df.groupBy("node").agg(F.min("lowest").alias("root")), "least"
        )
        small_star_df = min_roots.join_to(large_star_df, ["node"], "lowest").select(
            "lowest", "root"
        )
        edges = LookupTable.of(
            _contract_edges(min_roots.rows.union(small_star_df)), "edges"
        )
    return edges


def replace_with_roots(
    df: DataFrame, components: LookupTable, id_col: str, salt_col: str
) -> DataFrame:
    """Replace each ID in ``id_col`` with the root of its component."""
    if not components.count:
        return df
    joined_df = components.join_to(
        df.withColumn("node", F.col(id_col)), ["node"], salt_col, "left"
    )
    return joined_df.withColumn(id_col, F.coalesce("root", id_col)).select(*df.columns)


def _find_min_neighbours(edges_df: DataFrame) -> tuple[LookupTable, int]:
    """Return the minimum ID among each node and its neighbours, and the number of unconverged nodes.

    The graph has converged when every component is a star centred on its smallest ID.
    """
    symmetric_df = edges_df.toDF("root", "other").union(edges_df.select("root", "node"))
    min_df = symmetric_df.groupBy("root").agg(
        F.min(F.least("root", "other")).alias("lowest"),
        ((F.min("other") < F.col("root")) & (F.count("*") > 1)).alias("unsettled"),
    )
    *staged, unconverged = stage_with_totals(
        min_df, "lowest", F.lit(1), estimate_row_bytes(min_df), F.col("unsettled")
    )
    return LookupTable(*staged), unconverged


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Contract the components within each batch into stars and deduplicate the edges.

    Sorting makes task retries deterministic, as some of the earlier output may already have been consumed.
    """
    sorted_df = edges_df.toDF("node", "root").sortWithinPartitions("root", "node")
    return sorted_df.mapInArrow(_contract_local_components, EDGE_SCHEMA).distinct()


def _contract_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest ID in its batch-local component, reducing the number of iterations."""
    for batch in batches:
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        left, right = node_idx.reshape(2, -1)
        root = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            left, right = root[left], root[right]
        is_non_root = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
        )
