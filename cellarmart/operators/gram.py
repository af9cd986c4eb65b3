"""Repeated products of a sparse matrix's Gram matrix with a vector, for iterative solvers.

The matrix has a ``weight`` per ``owner`` and ``item``. Each owner sums the weighted values of its items, and each
item the weighted sums of its owners. Owners are hash-partitioned into cached blocks, so their sums are never
shuffled. Items are hash-partitioned by ``home``. Both sides know which items they share, so each item partition
and owner block exchange a single array of values in item order, without keys, as the blocks of Spark's ALS do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from cellarmart.operators.joins import get_shuffle_partitions
from cellarmart.workspace import cached

# Target number of matrix cells per task. In larger blocks, more cells reuse each shuffled value.
CELLS_PER_BLOCK = 1_500_000

_BLOCK_PAYLOAD_SCHEMA = "home int, block int, numbers binary"


def block_count(cells: DataFrame, num_cells: int) -> int:
    """Return the number of blocks to partition ``num_cells`` matrix cells into."""
    spark = cells.sparkSession
    return max(
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
        -(-num_cells // CELLS_PER_BLOCK),
    )


def _hash_to_block(key: str, blocks: int) -> Column:
    return pmod(F.hash(key), lit(blocks))


@contextmanager
def _cached_by_block(rows: DataFrame, blocks: int, *order: str) -> Iterator[DataFrame]:
    with cached(
        rows.repartitionById(blocks, order[0]).sortWithinPartitions(*order)
    ) as partitioned:
        # Populate the cache first; until then Spark ignores its partitioning and sort order.
        partitioned.count()
        yield partitioned


@contextmanager
def in_blocks(cells: DataFrame, blocks: int) -> Iterator[DataFrame]:
    """Cache ``cells`` partitioned by their owner's ``block``. Each owner's cells must fit in one task."""
    with_block_ids = cells.withColumns(
        {
            "block": _hash_to_block("owner", blocks),
            "home": _hash_to_block("item", blocks),
        }
    )
    with _cached_by_block(
        with_block_ids, blocks, "block", "home", "item"
    ) as partitioned:
        yield partitioned


@contextmanager
def gram_product(
    laid_out: DataFrame, blocks: int, damping: float
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that maps a vector, with a ``value`` for every ``item``, to its Gram matrix ``product``.

    ``laid_out`` must be partitioned by ``in_blocks``. Each owner's sum is divided by its total weight plus ``damping``.
    """

    # These functions are nested so they are pickled by value and executors do not need the package.
    def get_sorted_routes(routes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        routes = routes.sort_by([("block", "ascending"), ("item", "ascending")])
        return routes["block"].to_numpy(), routes["item"].to_numpy()

    def pack_payloads(
        values: np.ndarray, home_ids: np.ndarray, block_ids: np.ndarray
    ) -> pa.Table:
        offsets = np.flatnonzero(
            np.r_[
                True,
                (home_ids[1:] != home_ids[:-1]) | (block_ids[1:] != block_ids[:-1]),
            ]
        )
        payloads = [
            chunk.astype("<f8").tobytes() for chunk in np.split(values, offsets[1:])
        ]
        return pa.table(
            {
                "home": home_ids[offsets],
                "block": block_ids[offsets],
                "numbers": payloads,
            }
        )

    def unpack_payloads(payloads: pa.Table, sender_col: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(payloads.sort_by(sender_col)["numbers"].to_pylist()), "<f8"
        )

    def scatter_vector(routes: pa.Table, vector: pa.Table) -> pa.Table:
        if not routes.num_rows:
            return pa.schema(
                {"home": pa.int32(), "block": pa.int32(), "numbers": pa.binary()}
            ).empty_table()
        (block_ids, items), vector = get_sorted_routes(routes), vector.sort_by("item")
        values = vector["value"].to_numpy()[
            np.searchsorted(vector["item"].to_numpy(), items)
        ]
        return pack_payloads(values, routes["home"].to_numpy(), block_ids)

    def multiply_block(cells: pa.Table, payloads: pa.Table) -> pa.Table:
        cells = cells.combine_chunks().sort_by(
            [("home", "ascending"), ("item", "ascending")]
        )
        block_ids, home_ids, items, weights = (
            cells[name].to_numpy() for name in ("block", "home", "item", "weight")
        )
        owner_indices = (
            cells["owner"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        is_first = np.r_[True, items[1:] != items[:-1]]
        item_indices = np.cumsum(is_first) - 1
        sums = np.bincount(
            owner_indices, weights * unpack_payloads(payloads, "home")[item_indices]
        )
        sums /= np.bincount(owner_indices, weights) + damping
        return pack_payloads(
            np.bincount(item_indices, weights * sums[owner_indices]),
            home_ids[is_first],
            block_ids[is_first],
        )

    def gather_products(routes: pa.Table, payloads: pa.Table) -> pa.Table:
        items, item_indices = np.unique(
            get_sorted_routes(routes)[1], return_inverse=True
        )
        return pa.table(
            {
                "item": items,
                "product": np.bincount(
                    item_indices, unpack_payloads(payloads, "block")
                ),
            }
        )

    def apply_cogrouped(
        cached_df: DataFrame,
        incoming_df: DataFrame,
        key: str,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        # Re-alias the columns so the same DataFrame can be used in two steps of one plan.
        cached_df = cached_df.toDF(*cached_df.columns)
        return (
            cached_df.groupBy(key)
            .cogroup(incoming_df.repartitionById(blocks, key).groupBy(key))
            .applyInArrow(func, schema)
        )

    matrix = laid_out.select("block", "home", "item", "owner", "weight")
    with _cached_by_block(
        matrix.select("home", "block", "item").distinct(),
        blocks,
        "home",
        "block",
        "item",
    ) as routing:

        def compute_product(vector: DataFrame) -> DataFrame:
            scattered = apply_cogrouped(
                routing,
                vector.select(_hash_to_block("item", blocks).alias("home"), "*"),
                "home",
                scatter_vector,
                _BLOCK_PAYLOAD_SCHEMA,
            )
            partial_products = apply_cogrouped(
                matrix, scattered, "block", multiply_block, _BLOCK_PAYLOAD_SCHEMA
            )
            return apply_cogrouped(
                routing,
                partial_products,
                "home",
                gather_products,
                "item long, product double",
            )

        yield compute_product
