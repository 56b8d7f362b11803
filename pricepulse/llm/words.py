"""Words of many texts as arrays, with hashed affixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# In lower-case text, letters are a-z and every byte of a character beyond ASCII.
ONLY_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
EDGE = b" " * 8
CHUNK_BYTES = 4_000_000


def chunks(texts: list[bytes], size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a list of texts into slices of about ``size`` bytes; a longer text is a slice of its own."""
    begin = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(begin, i)
            begin, held = i, 0
        held += len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))


class Words:
    """The runs of letters of some texts, in lower case."""

    def __init__(self, texts: list[bytes]):
        parts = [t.decode("utf-8", "replace").lower().encode().translate(ONLY_LETTERS) for t in texts]
        self.data = np.frombuffer(EDGE + b" ".join(parts) + EDGE, np.uint8)
        # Eight bytes from each place on, as one number with the first byte lowest.
        self.eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        letter = self.data != 32
        edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(p) + 1 for p in parts]) + len(EDGE) if parts else np.zeros(0, np.int64)
        self.text_of = np.searchsorted(text_ends, self.starts, side="right")

    def prefix(self, length: int) -> np.ndarray:
        """The first ``length`` bytes of each word (a shorter word: all of it)."""
        size = np.minimum(self.ends - self.starts, length).astype(np.uint64)
        return self.eight[self.starts] << (np.uint64(64) - np.uint64(8) * size)

    def suffix(self, length: int) -> np.ndarray:
        """The last ``length`` bytes of each word (a shorter word: all of it)."""
        size = np.minimum(self.ends - self.starts, length).astype(np.uint64)
        return self.eight[self.ends - 8] >> (np.uint64(64) - np.uint64(8) * size)

    def whole(self) -> np.ndarray:
        """A number for each word, from its first and last eight bytes and its length."""
        return self.prefix(8) * np.uint64(0x9E3779B97F4A7C15) ^ self.suffix(8) + (self.ends - self.starts).astype(np.uint64)


def bucket(values: np.ndarray, kind: int, bits: int) -> np.ndarray:
    """Hash numbers of one kind of feature to ``bits`` bits."""
    h = (values + np.uint64(kind)) * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return (h >> np.uint64(64 - bits)).astype(np.int64)
