"""Vectorised tokenization and hashing of a batch of texts, without creating a Python object per token."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

WHITESPACE = b" \t\n\v\f\r"
ASCII_PUNCTUATION_AND_SPACE = bytes(
    code for code in range(128) if not chr(code).isalnum()
)
# Regular expressions that match the same tokens as splitting on each separator set above.
WHITESPACE_DELIMITED_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The multipliers of the SplitMix64 finaliser, and an odd multiplier for chaining hashes.
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB
CHAIN = 0x2545F4914F6CDD1D


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    bits = values.astype(np.uint64)
    shifted = np.empty_like(bits)
    for shift, multiplier in ((30, MIX_FIRST), (27, MIX_SECOND)):
        bits ^= np.right_shift(bits, shift, out=shifted)
        bits *= multiplier
    bits ^= np.right_shift(bits, 31, out=shifted)
    return bits.view(np.int64)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * CHAIN + second)


def offsets_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(size)` for each group size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class TokenizedTexts:
    """The flattened token sequence of a batch of UTF-8 texts, with ASCII letters lower-cased.

    Token i is `data[starts[i]:ends[i]]`. Text t has `counts[t]` tokens, starting at token index `bounds[t]`.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE) -> None:
        # Pad with trailing spaces so that eight-byte reads of the last token stay in bounds.
        self.data = b" ".join([b"", *texts, b" " * 8]).lower()
        token_mask = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(token_mask[1:] != token_mask[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each token, the number of tokens left in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        hashes = self._eight_bytes(self.starts, lengths) + lengths
        long_token_idx = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_token_idx] - 1) // 8
        token_idx = np.repeat(long_token_idx, num_extra_chunks)
        offset = 8 * (offsets_within_groups(num_extra_chunks) + 1)
        np.add.at(
            hashes,
            token_idx,
            combine(
                self._eight_bytes(
                    self.starts[token_idx] + offset, lengths[token_idx] - offset
                ),
                offset,
            ),
        )
        return mix64(hashes)

    def shingles(self, width: int) -> np.ndarray:
        """Hash the shingle of `width` tokens starting at each token, truncated at the end of its text."""
        shingle_hashes = self.hashes
        for offset in range(1, width):
            shingle_hashes = shingle_hashes * CHAIN + np.roll(self.hashes, -offset) * (
                self.remaining > offset
            )
        return mix64(shingle_hashes)

    def _eight_bytes(
        self, offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        return mix64(sliding_view[offsets] << 8 * (8 - np.minimum(remaining_bytes, 8)))
