"""Exact top-k inner product search with a vector-approximation file (Weber, Schek and Blott, 1998).

The VA-file is a table of pages. Each page quantises every dimension at the quantiles of its own vectors, and
stores each vector's cell alongside the vector. A search scans the cells to bound each score, then reads exact
vectors in descending order of upper bound until no remaining candidate can displace the k-th result.

Queries are also split into blocks. A task processes one block and one page at a time, so neither side is
broadcast or collected, and it emits only k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortpay.functions.barrier import evaluate_once
from cohortpay.llm import ragged
from cohortpay.llm.staging import stage
from cohortpay.operators.ordering import top_n_per_group

VALUES_PER_PAGE = 1 << 19
MAX_BOUNDS_PER_BLOCK = 1 << 20
# Vectors with a squared norm below this limit have inner products that fit in a bigint.
SQUARED_LENGTH_LIMIT = 9.2e18
NO_SCORE = np.iinfo(np.int64).min + 1

PAGE_SCHEMA = "page long, ids binary, marks binary, cells binary, vectors binary"
QUERY_BLOCK_SCHEMA = "block long, query_ids binary, queries binary"


def quantise_embeddings(embeddings: DataFrame, scale: float = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``: ``embedding`` multiplied by ``scale`` and floored.

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors whose
    norm is large enough that scores could overflow.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    vector = F.when(
        squared_norm < SQUARED_LENGTH_LIMIT, F.transform(scaled, lambda x: F.floor(x))
    )
    return embeddings.select(
        F.col("vec_id").cast("long"), evaluate_once(vector).alias("vector")
    ).dropna()


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index. ``pages`` is a regular DataFrame; write it out and read it back to persist the index."""

    pages: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, bits: int = 6, page_values: int = VALUES_PER_PAGE
    ) -> ApproximationFile:
        """Build the index from the output of ``quantise_embeddings``, using ``bits`` per component."""
        if not 1 <= bits <= 8:
            raise ValueError(f"a component takes 1 to 8 bits, got {bits}")

        def build_page(page: pa.Table) -> pa.Table:
            page = page.sort_by("vec_id")
            matrix = _to_vector_matrix(page["vector"])
            arrays = (
                page["vec_id"].to_numpy(),
                *_quantise_to_cells(matrix, bits),
                matrix,
            )
            columns = [page["group"][:1], *([array.tobytes()] for array in arrays)]
            return pa.table(columns, names=["page", "ids", "marks", "cells", "vectors"])

        return cls(
            stage(
                _group_by_hash(vectors, page_values).applyInArrow(
                    build_page, PAGE_SCHEMA
                ),
                "pages",
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        skip_own_id: bool = True,
        block_values: int = VALUES_PER_PAGE,
    ) -> DataFrame:
        """Return the top ``k`` matches for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties go to the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns them all.
        Shorter vectors are zero-padded. Indexed rows with the same id are separate candidates, while
        queries with the same id are ranked together.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        blocks = stage(
            _group_by_hash(queries, block_values).applyInArrow(
                _pack_query_block, QUERY_BLOCK_SCHEMA
            ),
            "queries",
        )
        pages = _replicate_rows(self.pages, blocks, "block")
        tiles = pages.join(
            _replicate_rows(blocks, self.pages, "page"), ["page", "block"]
        )
        search_fn = partial(_search_tiles, k=k, skip_own_id=skip_own_id)
        candidates = tiles.mapInArrow(
            search_fn, "query_id long, vec_id long, score long"
        )
        ranked = top_n_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class VectorPage:
    """Vectors sorted by id, with the centre and half-widths of each vector's cell."""

    ids: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    vectors: np.ndarray

    @classmethod
    def unpack(
        cls, ids: bytes, marks: bytes, cells: bytes, vectors: bytes
    ) -> VectorPage:
        ids = np.frombuffer(ids, np.int64)
        cells = np.frombuffer(cells, np.uint8).reshape(len(ids), -1)
        bin_edges = np.frombuffer(marks, np.int64).reshape(-1, 2)
        bin_idx = cells.astype(np.int64) * cells.shape[1] + np.arange(cells.shape[1])
        low = bin_edges[bin_idx, 0]
        high = bin_edges[bin_idx, 1]
        return cls(
            ids,
            (low + high) / 2,
            (high - low) / 2,
            np.frombuffer(vectors, np.int64).reshape(cells.shape),
        )

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query and cell, widened to cover rounding error."""
        relative_error = 4 * (queries.shape[1] + 2) * np.finfo(np.float64).eps
        centre_scores = queries @ self.centres.T
        margin = (
            np.abs(queries)
            @ (self.radii + relative_error * (np.abs(self.centres) + self.radii)).T
        )
        return centre_scores - margin, centre_scores + margin

    def nearest(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top-k rows, their scores (padded with ``NO_SCORE``) and the total vectors read."""
        k = min(k, len(self.ids))
        lower, upper = self.bounds(queries)
        lower[excluded] = -np.inf
        threshold = np.partition(lower, -k, axis=1)[:, -k, None]
        query_idx, row_idx = np.divmod(
            np.flatnonzero((upper >= threshold) & ~excluded), len(self.ids)
        )
        candidate_upper = upper[query_idx, row_idx]
        order = np.lexsort((-candidate_upper, query_idx))
        row_idx = row_idx[order]
        candidate_upper = candidate_upper[order]
        offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1))
        cursor, end = offsets[:-1].copy(), offsets[1:]

        top_rows = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), NO_SCORE)
        active = np.flatnonzero(cursor < end)
        batch_size = k
        num_reads = 0
        while len(active):
            positions = cursor[active, None] + np.arange(batch_size)
            in_range = positions < end[active, None]
            rows = row_idx[np.where(in_range, positions, 0)]
            scores = np.where(
                in_range,
                np.einsum("qd,qrd->qr", queries[active], self.vectors[rows]),
                NO_SCORE,
            )
            rows, scores = np.hstack([top_rows[active], rows]), np.hstack(
                [top_scores[active], scores]
            )
            top_idx = np.lexsort((rows, -scores), axis=1)[:, :k]
            top_rows[active], top_scores[active] = (
                np.take_along_axis(array, top_idx, 1) for array in (rows, scores)
            )
            cursor[active] += batch_size
            num_reads += in_range.sum()
            active = active[cursor[active] < end[active]]
            active = active[candidate_upper[cursor[active]] >= top_scores[active, -1]]
            batch_size = max(
                k,
                min(
                    2 * batch_size, MAX_BOUNDS_PER_BLOCK // max(1, queries[active].size)
                ),
            )
        return top_rows, top_scores, num_reads


def _group_by_hash(vectors: DataFrame, values_per_group: int) -> GroupedData:
    """Hash-partition the vectors into groups of about ``values_per_group`` components."""
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_groups = max(1, -(-count * (width or 1) // values_per_group))
    group = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_groups))
    return vectors.select("vec_id", "vector", group.alias("group")).groupBy("group")


def _replicate_rows(df: DataFrame, other_df: DataFrame, index_col: str) -> DataFrame:
    """Replicate ``df`` for each page or block index, from 0 to the maximum ``index_col`` in ``other_df``."""
    max_index = other_df.agg(F.max(index_col)).first()[0] or 0
    return df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.lit(max_index).cast("long")))
    ).hint("merge")


def _to_vector_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _quantise_to_cells(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each dimension into equal-frequency bins; return each bin's min and max, and each vector's bins."""
    order = np.argsort(vectors, axis=0)
    num_bins = min(1 << bits, len(vectors))
    bin_by_rank = np.arange(len(vectors)) * num_bins // len(vectors)
    cells = np.empty(vectors.shape, np.uint8)
    np.put_along_axis(cells, order, bin_by_rank[:, None], axis=0)
    sorted_values = np.take_along_axis(vectors, order, axis=0)
    offsets = ragged.run_offsets(bin_by_rank)
    return (
        np.stack([sorted_values[offsets[:-1]], sorted_values[offsets[1:] - 1]], axis=2),
        cells,
    )


def _pack_query_block(block: pa.Table) -> pa.Table:
    ids = block["vec_id"].to_numpy()
    queries = _to_vector_matrix(block["vector"])
    return pa.table(
        {
            "block": block["group"][:1],
            "query_ids": [ids.tobytes()],
            "queries": [queries.tobytes()],
        }
    )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    for (tile,) in (
        batch.slice(row, 1).to_pylist()
        for batch in batches
        for row in range(len(batch))
    ):
        page = VectorPage.unpack(
            tile["ids"], tile["marks"], tile["cells"], tile["vectors"]
        )
        query_ids = np.frombuffer(tile["query_ids"], np.int64)
        width = page.vectors.shape[1]
        queries = np.frombuffer(tile["queries"], np.int64).reshape(len(query_ids), -1)[
            :, :width
        ]
        queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
        chunk_size = max(1, MAX_BOUNDS_PER_BLOCK // len(page.ids))
        for start in range(0, len(queries), chunk_size):
            ids = query_ids[start : start + chunk_size]
            excluded = (ids[:, None] == page.ids) & skip_own_id
            rows, scores, _ = page.nearest(
                queries[start : start + chunk_size], excluded, k
            )
            query_idx, rank = np.nonzero(scores != NO_SCORE)
            matches = {
                "query_id": ids[query_idx],
                "vec_id": page.ids[rows[query_idx, rank]],
                "score": scores[query_idx, rank],
            }
            yield pa.record_batch(matches)
