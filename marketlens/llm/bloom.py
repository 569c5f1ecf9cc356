"""A size-bounded Bloom filter for discarding most non-matching hashes before a join."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MAX_CELLS = 2**22
CELLS_PER_HASH = 16
# Each hash sets three bits in one 64-bit cell. Its low bits select the cell, and the 6-bit fields
# at these offsets select the bit positions.
HASH_BIT_OFFSETS = (46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of at most 32 MB. It has no false negatives; false positives increase as it fills."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Build a filter from a column of uniformly distributed 64-bit hashes."""
        num_cells = min(MAX_CELLS, 1 << (CELLS_PER_HASH * df.count()).bit_length())
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {offset}) & 63))"
            for offset in HASH_BIT_OFFSETS
        )
        cell_masks = (
            df.groupBy(expr(f"{column} & {num_cells - 1}"))
            .agg(expr(f"bit_or({bitmask})"))
            .toArrow()
        )
        cells = np.zeros(num_cells, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.cells[hashes & (len(self.cells) - 1)]
        is_candidate = cells != 0
        cells, hashes = cells[is_candidate], hashes[is_candidate]
        is_candidate[is_candidate] = np.all(
            [cells >> (hashes >> offset & 63) & 1 for offset in HASH_BIT_OFFSETS],
            axis=0,
        )
        return is_candidate
