"""Packing documents into training sequences by the sum-of-squares rule.

Documents are tokenised and cut into whole sequences; what remains of each goes
to the open sequence whose use leaves the smallest sum of squared counts of open
sequences per fill level. That keeps the fill levels spread out, so later
remainders find an exact place. The counts per level are all the rule needs.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.session import read_table

# How byte-level models split text into words before merging bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as long as this exhausts the stack of the faster library.
_LONG_SPACE = 50_000
_SPACES = re.compile(rf"\s{{{_LONG_SPACE}}}")
_COLUMNS = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class ByteEncoder:
    """Ids of whole texts under a byte-level BPE tokenizer file's content.

    The file's vocabulary and merge order go to the faster of two libraries that
    read the same kind of model; special tokens in a text keep their own ids.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)
        specials = {t["content"]: t["id"] for t in model["added_tokens"]}
        # The byte alphabet: printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        ranks = {bytes(letters[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in specials}
        self.special = tuple(specials)
        self.definition = definition
        self.encoding = tiktoken.Encoding("documents", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=specials)

    @cached_property
    def patient(self) -> Tokenizer:
        """The slower library, which takes white space of any length."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __call__(self, text: str) -> bytes:
        if len(text) > _LONG_SPACE and _SPACES.search(text):
            return array("I", self.patient.encode(text, add_special_tokens=False).ids).tobytes()
        ids = (self.encoding.encode(text, allowed_special="all") if any(s in text for s in self.special)
               else self.encoding.encode_ordinary(text))
        return array("I", ids).tobytes()


class Packer:
    """Places token runs into sequences of ``size`` ids and yields full ones.

    A run is ``(key, start, ids, total)`` with ids as bytes. At most
    ``max_open`` sequences stay open; beyond that, and at the end, the emptiest
    are cut up to fill the others, so at most one sequence ends unfilled.
    """

    def __init__(self, size: int = 1024, max_open: int = 4096):
        self.size, self.max_open = size, max_open
        self.counts = np.zeros(size + 1, np.int64)
        self.levels: list[list[list]] = [[] for _ in range(size)]

    def level_for(self, length: int) -> int:
        """Fill level to use for a run; 0 opens a sequence. Ties take the fullest."""
        fits = self.size - length + 1
        change = 2 * (self.counts[length:length + fits] - self.counts[:fits]) + 2
        change[-1] = 1 - 2 * self.counts[fits - 1]  # a full sequence leaves the counts
        change[0] = 2 * self.counts[length] + 1 if fits > 1 else 0
        change[1:][self.counts[1:fits] == 0] = np.iinfo(np.int64).max
        return int(fits - 1 - np.argmin(change[::-1]))

    def add(self, key, ids: bytes) -> Iterator[list]:
        total, whole = len(ids) // 4, len(ids) // 4 // self.size * self.size
        for start in range(0, whole, self.size):
            yield [(key, start, ids[4 * start:4 * (start + self.size)], total)]
        if whole == total:
            return
        length = total - whole
        level = self.level_for(length)
        runs = self.levels[level].pop() if level else []
        self.counts[level] -= bool(level)
        runs.append((key, whole, ids[4 * whole:], total))
        if level + length == self.size:
            yield runs
            return
        self.levels[level + length].append(runs)
        self.counts[level + length] += 1
        if self.counts.sum() > self.max_open:
            yield from self.top_up()

    def top_up(self) -> Iterator[list]:
        """Fill the fullest open sequences with runs cut from the emptiest."""
        waiting = [runs for level in self.levels for runs in level]
        self.__init__(self.size, self.max_open)
        low, high = 0, len(waiting) - 1
        while low < high:
            room = self.size - sum(len(r[2]) for r in waiting[high]) // 4
            while room and low < high:
                key, start, ids, total = waiting[low].pop()
                taken = ids[max(0, len(ids) - 4 * room):]
                rest = len(ids) - len(taken)
                waiting[high].append((key, start + rest // 4, taken, total))
                if rest:
                    waiting[low].append((key, start, ids[:rest], total))
                room -= len(taken) // 4
                low += not waiting[low]
            if not room:
                yield waiting[high]
                high -= 1
        if low == high and waiting[low]:
            fill = sum(len(r[2]) for r in waiting[low]) // 4
            if fill == self.size:
                yield waiting[low]
            else:
                self.levels[fill].append(waiting[low])
                self.counts[fill] += 1

    def close(self) -> Iterator[list]:
        yield from self.top_up()
        yield from (runs for level in self.levels for runs in level)
        self.__init__(self.size, self.max_open)


@lru_cache(1)
def _encoder(definition: str) -> ByteEncoder:
    return ByteEncoder(definition)


def pack_documents(docs: DataFrame, definition: str, size: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts in the document, its
    length, the checksum of its ids, the document's tokens, its sequence and its
    offset there.

    Every document's ids end with ``end_id``, so a null or empty text is one
    piece of one id. Each task packs its own input split in a single pass and
    numbers its sequences from its partition number; at most one sequence a task
    needs padding. Repeated rows are packed each; other columns are left out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, packer = _encoder(definition), Packer(size)
        sequence, end = TaskContext.get().partitionId() << 33, array("I", [end_id]).tobytes()

        def rows(full: Iterator[list]) -> Iterator[tuple]:
            nonlocal sequence
            for runs in full:
                offset = 0
                for key, start, ids, total in runs:
                    yield key, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset
                    offset += len(ids) // 4
                sequence += 1

        names = [id_col, *(c.split()[0] for c in _COLUMNS.split(", "))]
        for batch in batches:
            yield pd.DataFrame([r for key, text in zip(batch["id"], batch["text"])
                                for r in rows(packer.add(key, encode(text or "") + end))], columns=names)
        yield pd.DataFrame(list(rows(packer.close())), columns=names)

    # Ids travel as text, because pandas would round large ones next to a null.
    packed = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(run, f"`{id_col}` string, {_COLUMNS}")
    return packed.withColumn(id_col, F.col(id_col).cast(docs.schema[id_col].dataType))


def tokenizer_definition(tokenizer_dir: str | None = None) -> str:
    """Content of the byte-level tokenizer file, read on the driver."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_definition(tokenizer_dir))
