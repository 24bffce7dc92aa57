"""Per-process cache of encoded text chunks.

Subword tokenizers never merge across a space that follows another character,
so a text's ids are the joined ids of its space-separated chunks. Text repeats
most of its chunks, which makes a dictionary lookup per chunk several times
cheaper than encoding.
"""

from __future__ import annotations

from collections.abc import Callable


class ChunkCache(dict):
    """Maps a chunk to its ids as little-endian unsigned 32-bit integers.

    ``encode`` computes missing entries. After ``limit`` new entries the older
    generation is forgotten, which bounds memory and never changes a result.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 300_000):
        super().__init__()
        self.encode, self.limit, self.older = encode, limit, {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = self.encode(chunk)
        if len(chunk) <= 64:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def join(self, chunks: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, chunks))
