"""SentencePiece BPE encoding and decoding.

The encoder finds the one segmentation that merging would end in, without
running the merges over the text. An Aho-Corasick automaton lists the pieces
that match at each position. The encoder takes the longest piece, checks that
merging the previous piece and this one together would leave both as they are,
and steps back when no piece fits. A bit field marks positions from which the
text cannot be finished, so none is tried twice.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chunks import ChunkCache
from quarry.session import read_table

SPACE = "▁"
# No piece has a space mark after another character.
_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCodec:
    """Encodes and decodes with a BPE model that falls back to bytes.

    ``model`` is the content of a model file with identity normalisation and a
    leading space mark.
    """

    def __init__(self, model: bytes):
        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = table.bos_id(), table.eos_id()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.surfaces: list[bytes] = []
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for i in range(table.get_piece_size()):
            piece = table.id_to_piece(i)
            if table.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surfaces.append(bytes([int(piece[3:5], 16)]))
            elif table.is_control(i):
                self.surfaces.append(b"")
            elif table.is_unknown(i):
                self.surfaces.append(" ⁇ ".encode())
            else:
                self.ids[piece], self.scores[piece] = i, table.get_score(i)
                self.surfaces.append(piece.replace(SPACE, " ").encode())
        for piece in self.ids:
            if self.merge(piece) == [piece]:  # other pieces are never the outcome of merging
                self.automaton.add_word(piece)
        self.automaton.make_automaton()
        self.compatible = lru_cache(1 << 18)(self._compatible)
        self.cache = ChunkCache(self._encode_chunk)

    def merge(self, text: str) -> list[str]:
        """Pieces left after merging: best score first, then leftmost."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str, int]] = []

        def offer(left: int, right: int) -> None:
            if 0 <= left and right < len(parts):
                joined = parts[left] + parts[right]
                if joined in self.scores:
                    heapq.heappush(queue, (-self.scores[joined], left, joined, right))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, left, joined, right = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def _compatible(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]

    def segment(self, chunk: str) -> list[str]:
        """Pieces of a chunk; characters outside the vocabulary stand alone."""
        if chunk.startswith(SPACE * 2):  # runs of spaces have pieces of equal score: only merging orders them
            return self.merge(chunk)
        size, compatible = len(chunk), self.compatible
        starts: list[list[int]] = [[] if c in self.ids else [1] for c in chunk]
        for last, length in self.automaton.iter(chunk):
            starts[last + 1 - length].append(length)  # by their end, so the longest comes last
        path: list[str] = []
        position = failed = 0
        while position < size:
            if not starts[position]:
                failed |= 1 << position
                position -= len(path.pop())
                continue
            end = position + starts[position].pop()
            piece = chunk[position:end]
            if failed >> end & 1 or path and not compatible(path[-1], piece):
                continue
            path.append(piece)
            position = end
        return path

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a chunk that follows a space."""
        ids = array("I")
        for part in _CHUNKS.findall(SPACE + chunk.replace(" ", SPACE)):
            for piece in self.segment(part):
                if piece in self.ids:
                    ids.append(self.ids[piece])
                else:
                    ids.extend(self.byte_ids[b] for b in piece.encode())
        return ids.tobytes()

    def encode(self, text: str) -> array:
        """Ids of a whole text between the begin and the end id."""
        ids = array("I", [self.begin])
        if "  " in text or text[:1] == " " or text[-1:] == " " or SPACE in text:  # runs of spaces merge
            ids.frombytes(self._encode_chunk(text))
        elif text:
            ids.frombytes(self.cache.join(text.split(" ")))
        ids.append(self.end)
        return ids

    def decode(self, ids: array) -> str:
        """Text of a list of ids, without the space that encoding put first."""
        joined = b"".join(map(self.surfaces.__getitem__, ids))
        return joined.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``ids`` (array of int) and ``decoded``.

    Null text counts as empty and gives the begin and end ids. Other columns
    are left out, repeated rows are kept, and an empty table gives no rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(model)
        for batch in batches:
            ids = [codec.encode(t or "") for t in batch["text"]]
            yield pd.DataFrame({id_col: batch["id"], "ids": ids, "decoded": [codec.decode(x) for x in ids]})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"`{id_col}` {kind}, ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode_pieces`, with counts and digests in place of ids and text.

    Columns: ``id_col``, ``n_tokens`` (all ids), ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256``. Digests are
    taken where the ids are made, so no ids leave the task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(model)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = codec.encode(text or "")
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                             hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, id_col, batch["id"].array)
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"`{id_col}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; the model is read once on the driver."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return piece_digests(read_table(spark, data_dir, "documents"), model)
