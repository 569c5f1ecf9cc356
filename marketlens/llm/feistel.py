"""A keyed permutation of 0 .. size - 1 that any task can evaluate without a lookup table or a sort."""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np

from marketlens.llm.words import mix64

ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A Feistel network over the smallest even bit width that can represent `size` values.

    Cycle walking reapplies the network to out-of-range outputs until they are in range, which takes fewer than
    four passes on average.
    """

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, lambda x: self._network(x, self._round_keys))

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, lambda x: self._network(x, self._round_keys[::-1]))

    @property
    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(shake_128(self.key.encode()).digest(8 * ROUNDS), "<i8")

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        return right << half_bits | left

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values, np.int64)
        if ((values < 0) | (values >= self.size)).any():
            raise ValueError(f"values must lie in 0 .. {self.size - 1}")
        values = permute(values)
        while (out_of_range := values >= self.size).any():
            values[out_of_range] = permute(values[out_of_range])
        return values
