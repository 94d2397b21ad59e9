"""A bit map of the 64-bit keys that occur more than once in a large table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tripmart.llm.hashing import scramble

# Largest map that is sent to the workers. More keys share its bits, which only costs some more false hits.
MAP_BYTES = 256_000_000
PART_KEYS = 2_000_000
HELD_KEYS = 2_000_000


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


@dataclass(frozen=True)
class RepeatMap:
    """Holds every repeated key, and by chance some others. A key has two bits in its part's row."""

    bits: np.ndarray

    @staticmethod
    def places(keys: np.ndarray, size: int) -> Iterator[np.ndarray]:
        for turn in range(2):
            yield (scramble(keys + np.uint64(turn)) % np.uint64(size)).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        held, parts = np.ones(len(keys), bool), part_of(keys, len(self.bits))
        for at in self.places(keys, 8 * self.bits.shape[1]):
            held &= self.bits[parts, at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
        return held


def _binaries(column: pa.Array) -> Iterator[bytes]:
    return (value.as_py() for value in column)


def repeat_map(
    rows: DataFrame, total: int, packed_keys: Callable[[pa.Array], Iterable[bytes]] = _binaries, part_keys: int = PART_KEYS
) -> Broadcast:
    """The map of about ``total`` keys, of at most about ``MAP_BYTES`` however many they are.

    ``packed_keys`` makes the keys from the one column of ``rows``; without it, the column holds
    them. A task sends a key at most twice for each ``HELD_KEYS`` it reads, and marks ``part_keys`` at a time."""
    parts = 1 + total // part_keys
    size = 8 * -(-min(max(total, 1), MAP_BYTES) // parts)

    def packed(held: list[bytes]) -> pa.RecordBatch:
        found, counts = np.unique(np.frombuffer(b"".join(held), np.uint64), return_counts=True)
        cuts = np.searchsorted(part_of(found, parts), np.arange(parts + 1))
        rows = [np.concatenate([found[a:b], found[a:b][counts[a:b] > 1]]).tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(parts)), pa.array(rows, pa.binary())], ["part", "keys"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for keys in packed_keys(batch.column(0)):
                held.append(keys)
                size += len(keys)
                if size > 8 * HELD_KEYS:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def mark(part: pd.DataFrame) -> pd.DataFrame:
        marked = np.zeros(size, bool)
        found, counts = np.unique(np.frombuffer(b"".join(part["keys"]), np.uint64), return_counts=True)
        for places in RepeatMap.places(found[counts > 1], size):
            marked[places] = True
        return pd.DataFrame({"part": part["part"].iloc[:1], "bits": [np.packbits(marked, bitorder="little").tobytes()]})

    maps = rows.mapInArrow(gather, "part long, keys binary").groupBy("part").applyInPandas(mark, "part long, bits binary").toPandas()
    table = np.zeros((parts, size // 8), np.uint8)
    for row in maps.itertuples():
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(RepeatMap(table))
