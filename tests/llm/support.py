"""Shared test helpers for the training-data operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable
from itertools import accumulate

import duckdb

from tests.support import load

DOCUMENTS_SCHEMA = "doc_id long, text string"


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def run_duckdb_query(query: str, data_dir: str, table: str) -> list[tuple]:
    """Run a DuckDB query against one Parquet table in ``data_dir`` and return all result rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).fetchall()


def read_document_texts(data_dir: str) -> list[tuple[int, str]]:
    """Return the ID and text of every document."""
    return [(row["doc_id"], row["text"]) for row in load(data_dir, "documents")]


class SyntheticTextGenerator:
    """Generate synthetic prose from the given syllables, with Zipf-like word frequencies to mimic real text."""

    def __init__(self, syllables: str, seed: int = 0):
        self.random = random.Random(seed)
        candidate_words = (
            "".join(self.random.choices(syllables.split(), k=2 + rank % 3))
            for rank in range(4000)
        )
        self._words = list(dict.fromkeys(candidate_words))
        self._weights = list(
            accumulate(1 / (rank + 3) for rank in range(len(self._words)))
        )

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._words, cum_weights=self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count)).capitalize() + "."
