"""Lookup tables from 64-bit hashes to integer rows, stored as sorted, memory-mapped arrays.

A table is a folder of shards, each written by one task. A shard buckets hashes by their leading
bits and stores the bucket offsets instead of those bits. Rows are dictionary-encoded.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from marketheat.llm.arrays import (
    hash_rows,
    narrowed,
    lengths_to_offsets,
    approx_argsort_hashes,
    run_offsets,
    to_list_array,
)
from marketheat.sources.files import open_folder

_KEYS_PER_BUCKET = 12
# A quarter of Linux's default per-process limit on memory maps.
_MOST_OPEN_MAPS = 16_384
# Workers on a node share memory-mapped files via the page cache; fetched shards are per worker.
_MAPPED_BYTES = 8 * 2**30
_FETCHED_BYTES = 64 * 2**20


@dataclass(frozen=True)
class ShardedHashTable:
    """A table of ``2 ** shard_bits`` files in a shared ``folder``, with ``width`` integers per row.

    Lookups compare ``key_bits`` bits of a hash in addition to its shard and bucket bits. The false
    positive rate is about 1 in 500 million with 32 bits, and zero with 64.
    """

    folder: str
    shard_bits: int
    width: int
    key_bits: int = 64

    @property
    def shards(self) -> int:
        return 2**self.shard_bits

    @property
    def is_mounted(self) -> bool:
        return self.folder.startswith("file:")

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.shard_bits)).view(np.int64)

    def write(
        self, shard: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write one shard's hashes and rows idempotently. ``hashes`` must be sorted ascending."""
        bucket_bits = (len(hashes) // _KEYS_PER_BUCKET).bit_length()
        buckets, keys = self._split(hashes, bucket_bits)
        # Append an all-zero sentinel entry, which is returned for missing hashes.
        keys, *columns = (
            np.pad(column, (0, 1)) for column in (keys, *map(narrowed, columns))
        )
        encoded = pa.array(hash_rows(columns)).dictionary_encode()
        distinct_indices = np.zeros(len(encoded.dictionary), dtype=np.int64)
        distinct_indices[encoded.indices.to_numpy()] = np.arange(len(keys))
        arrays = {
            "starts": narrowed(
                lengths_to_offsets(np.bincount(buckets, minlength=2**bucket_bits))
            ),
            "keys": keys,
            "codes": narrowed(encoded.indices.to_numpy()),
            "rows": np.stack(
                [column[distinct_indices] for column in columns], axis=1
            ).ravel(),
        }
        batch = pa.record_batch(
            {name: to_list_array(x, [0, len(x)]) for name, x in arrays.items()}
        )
        fs, root = open_folder(self.folder)
        fs.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write(batch)
        fs.move(temp_path, f"{root}/{shard}.arrow")

    def read_rows(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows and the number of hashes that map to each."""
        _, _, codes, rows = self._open(shard)
        rows = rows.reshape(-1, self.width)
        return rows, np.bincount(codes[:-1], minlength=len(rows))

    def stored_bytes(self) -> int:
        """Estimate the table size from one shard, since hashes are uniformly distributed."""
        fs, root = open_folder(self.folder)
        with fs.open_input_file(f"{root}/0.arrow") as source:
            return source.size() * self.shards

    def lookup(self, hashes: np.ndarray, mapped: dict) -> np.ndarray:
        """Return the row for each hash, or zeros if it is missing. ``mapped`` caches open shards.

        Hashes are looked up in sorted order so that each shard is read once, sequentially.
        """
        order = approx_argsort_hashes(hashes)
        hashes = hashes.take(order)
        shards = self.shard_of(hashes)
        results = [np.zeros((0, self.width), dtype=np.uint8)]
        for start, end in pairwise(run_offsets(shards)):
            cache_key = self.folder, shards[start]
            if cache_key not in mapped:
                if len(mapped) >= _MOST_OPEN_MAPS:
                    # Access is cyclic, so evict the newest shard: it will be needed again last.
                    mapped.popitem()
                mapped[cache_key] = self._open(shards[start])
            results.append(self._find(hashes[start:end], *mapped[cache_key]))
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return np.concatenate(results).take(inverse_order, axis=0)

    def _find(self, hashes: np.ndarray, *shard: np.ndarray) -> np.ndarray:
        """Look up each hash in its bucket with a vectorized binary search."""
        starts, keys, codes, rows = shard
        buckets, query_keys = self._split(hashes, (len(starts) - 1).bit_length() - 1)
        pos = starts.take(buckets).astype(np.int64)
        last = starts[1:].take(buckets) - np.int64(1)
        is_nonempty = pos <= last
        for bit in reversed(range(int((last - pos).max()).bit_length())):
            probe = np.minimum(pos + (1 << bit), last)
            pos += (probe - pos) * (keys.take(probe) <= query_keys)
        pos[(keys.take(pos) != query_keys) | ~is_nonempty] = -1
        return rows.reshape(-1, self.width).take(codes.take(pos), axis=0)

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        buckets = hashes << self.shard_bits >> (64 - bucket_bits)
        keys = hashes << (self.shard_bits + bucket_bits) >> (64 - self.key_bits)
        return buckets.view(np.int64), keys.astype(f"uint{self.key_bits}")

    def _open(self, shard: int) -> list[np.ndarray]:
        """Load a shard's arrays: memory-mapped on a shared mount, fetched from any other store."""
        fs, root = open_folder(self.folder)
        open_file = pa.memory_map if self.is_mounted else fs.open_input_file
        with open_file(f"{root}/{shard}.arrow") as source:
            return [
                column.values.to_numpy()
                for column in pa.ipc.open_file(source).get_batch(0)
            ]


def fits_in_worker_memory(
    tables: Sequence[ShardedHashTable], worker_bytes: int | None = None
) -> bool:
    """Return whether the stored tables are small enough for each worker to open every shard.

    The default limit is 8 GB on a shared mount and 64 MB on any other store.
    """
    if worker_bytes is None:
        worker_bytes = _MAPPED_BYTES if tables[0].is_mounted else _FETCHED_BYTES
    return sum(table.stored_bytes() for table in tables) <= worker_bytes
