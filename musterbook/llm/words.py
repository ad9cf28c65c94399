"""Vectorized word splitting and hashing for batches of texts. Runs on executors."""

from collections.abc import Sequence

import numpy as np

SPACE = ord(" ")
# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def read_packed_bytes(
    content: bytes, positions: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Pack ``sizes`` bytes (0 to 8) from each position into a little-endian uint64.

    ``content`` must have at least eight bytes available from each position.
    """
    return (
        np.ndarray(len(content) - 7, "<u8", content, strides=1)[positions]
        & LOW_BYTE_MASKS[sizes]
    )


class Words:
    """The words in a batch of UTF-8 texts. A word is a run of ASCII alphanumeric or non-ASCII characters.

    ``folded`` holds the concatenated, normalized texts, with text t starting at ``offsets[t]``. Word w is
    ``folded[starts[w]:ends[w]]``, and text t contains words ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]):
        self.folded = b" ".join([b"", *texts, bytes(8)]).translate(NORMALIZATION_TABLE)
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        is_word_byte = np.frombuffer(self.folded, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.lengths = self.ends - self.starts

    def _bytes_at(self, positions: np.ndarray, size: int) -> np.ndarray:
        """Pack up to ``size`` bytes (at most eight) of each word into a uint64, capped at the word's length."""
        return read_packed_bytes(self.folded, positions, np.minimum(self.lengths, size))

    def hashes(self) -> np.ndarray:
        """Hash each word from its length and its first and last eight bytes."""
        prefix_hashes = mix64(self._bytes_at(self.starts, 8)) + self.lengths.astype(
            np.uint64
        )
        return mix64(
            prefix_hashes ^ self._bytes_at(np.maximum(self.starts, self.ends - 8), 8)
        )

    def stem_hashes(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each word, so that its inflected forms share a hash."""
        return mix64(self._bytes_at(self.starts, size) ^ np.uint64(size << 60))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1


class HashSet:
    """Sorted 64-bit hashes with a Bloom-style prefilter that rejects nearly all non-members in one lookup."""

    def __init__(self, members: np.ndarray):
        self.members = members
        bits = min(len(members).bit_length() + 7, 26)
        self._shift = np.uint64(64 - bits)
        self._flags = np.zeros(2**bits, bool)
        self._flags[self._slots(members)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` that are in the set, and the first index of each in ``members``."""
        candidates = np.flatnonzero(self._flags[self._slots(hashes)])
        member_indices = np.minimum(
            np.searchsorted(self.members, hashes[candidates]), len(self.members) - 1
        )
        is_match = self.members[member_indices] == hashes[candidates]
        return candidates[is_match], member_indices[is_match]
