"""A read-only map from strings to small integers, stored in shard files that Python workers memory-map.

Each shard contains the sorted 64-bit key digests, their values, and the original keys to resolve hash
collisions. All workers on a node share one copy in the page cache and load only the pages they probe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from cellarmart.llm.arrays import as_bytes, hash_strings
from cellarmart.llm.runtime import with_computed_columns
from cellarmart.sources.files import write_bytes
from cellarmart.workspace import materialize_with_metrics, new_scratch_folder

# Target shard size. Each shard is sorted by a single task, and the driver distributes one shard at a time.
SHARD_BYTES = 32 << 20
# All shards are copied to every node. This limit fits roughly 200 million hostnames.
MAX_TOTAL_BYTES = 8 << 30
MISSING = -1

# Per-entry overhead in addition to the key: the digest, the key offset and the value.
_ENTRY_BYTES = 13


class TooManyKeys(ValueError):
    """Raised when the total size of the entries exceeds ``MAX_TOTAL_BYTES``."""


@dataclass(frozen=True)
class DigestArray:
    """Shard file names and the number of digest ``bits`` in use. Fewer than 64 is only useful to force collisions."""

    shards: Sequence[str | None]
    bits: int

    @classmethod
    def build(cls, entries: DataFrame, bits: int = 64) -> DigestArray:
        """Write distinct ``key`` strings and their ``value`` (0 to 127) to sorted shards and ship them to all executors."""
        spark = entries.sparkSession
        entries = entries.select("key", col("value").cast("byte"))
        hashed_df = with_computed_columns(
            entries, lambda keys: [_hash_keys(keys, bits)], "digest long", "key"
        )
        hashed_df, metrics = materialize_with_metrics(
            hashed_df, size=F.sum(octet_length("key") + _ENTRY_BYTES)
        )
        total_bytes = metrics["size"] or 1
        if total_bytes > MAX_TOTAL_BYTES:
            raise TooManyKeys(
                f"{total_bytes} bytes of keys are too many to copy to every machine"
            )
        shards = [None] * math.ceil(total_bytes / SHARD_BYTES)
        sharded_df = hashed_df.withColumn("shard", pmod("digest", lit(len(shards))))
        serialized_df = sharded_df.groupBy("shard").applyInArrow(
            _serialize_shard, "shard long, content binary"
        )
        for shard, content in serialized_df.toLocalIterator():
            path = write_bytes(
                spark, f"{new_scratch_folder(spark, 'digests')}.arrow", content
            )
            spark.sparkContext.addFile(path)
            shards[shard] = path.rpartition("/")[2]
        return cls(tuple(shards), bits)

    def get(self, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is not found."""
        encoded_keys = keys.dictionary_encode()
        query_digests = _hash_keys(encoded_keys.dictionary, self.bits)
        values = np.full(len(query_digests), MISSING, np.int8)
        shard_ids = query_digests % len(self.shards)
        for shard in np.unique(shard_ids):
            if self.shards[shard]:
                indices = np.flatnonzero(shard_ids == shard)
                values[indices] = _probe(
                    _memory_map_shard(self.shards[shard]),
                    query_digests[indices],
                    encoded_keys.dictionary.take(indices),
                )
        return values[encoded_keys.indices.to_numpy()]


def _hash_keys(keys: pa.Array, bits: int) -> np.ndarray:
    return hash_strings(as_bytes(keys)).view(np.int64) >> (64 - bits)


def _serialize_shard(key, entries):
    entries = (
        entries.select(["digest", "key", "value"]).sort_by("digest").combine_chunks()
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, entries.schema) as writer:
        writer.write_table(entries)
    return pa.table(
        {"shard": [key[0].as_py()], "content": [sink.getvalue().to_pybytes()]}
    )


@lru_cache(maxsize=MAX_TOTAL_BYTES // SHARD_BYTES)
def _memory_map_shard(name: str) -> pa.RecordBatch:
    return pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)


def _probe(
    shard: pa.RecordBatch, query_digests: np.ndarray, keys: pa.Array
) -> np.ndarray:
    """Binary-search all digests at once, then resolve collisions by scanning equal digests for a matching key."""
    stored_digests = shard["digest"].to_numpy()
    positions = np.searchsorted(stored_digests, query_digests)
    ends = np.searchsorted(stored_digests, query_digests, "right")
    values = np.full(len(query_digests), MISSING, np.int8)
    while len(pending := np.flatnonzero((positions < ends) & (values == MISSING))):
        is_match = pc.equal(
            shard["key"].take(positions[pending]), keys.take(pending)
        ).to_numpy(zero_copy_only=False)
        values[pending[is_match]] = shard["value"].to_numpy()[
            positions[pending[is_match]]
        ]
        positions += 1
    return values
