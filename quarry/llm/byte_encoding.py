"""Byte-level BPE encoding and decoding through a table of distinct words.

A text repeats most of its words, and no token reaches from one word into the space
before the next. So texts are split into words and stored as word numbers, in blocks
that share a list of words. The lists are parted by word, so that each distinct word
of the whole corpus meets in one place, where it is encoded once. Its ids go back to
the blocks and are put together by position. Ids are decoded by a join with the
vocabulary, which is small enough for every task to hold.
"""

from __future__ import annotations

import json
import os
import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.session import read_table, run_dir, shuffle_parts

def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: printable bytes are
    themselves, the others follow from character 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


def pieces(definition: str) -> list[bytes]:
    """The bytes that each id of a tokenizer file stands for."""
    model, letters = json.loads(definition), byte_letters()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ids = model["model"]["vocab"] | special
    found = [b""] * (max(ids.values()) + 1)
    for piece, i in ids.items():
        found[i] = piece.encode() if piece in special else bytes(letters[c] for c in piece)
    return found


def word_pattern(special: list[str]) -> re.Pattern:
    """Matches words, each with the white space before it.

    A tokenizer always cuts between letters or digits and the punctuation listed
    here. Runs with anything else in them stay whole, apostrophes and the special
    tokens' own marks among them. The controls from 1C to 1F are no white space to
    tokenizers.
    """
    letters = "A-Za-z0-9À-ÖØ-öø-ÿ"
    marks = "".join(re.escape(c) for c in string.punctuation if c != "'" and c not in "".join(special))
    space = r"[^\S\x1C-\x1F]"
    end = rf"(?=[{letters}{marks}]|{space}|\Z)"
    return re.compile(rf"{space}*+(?:[{letters}]++{end}|[{marks}]++{end}|(?:\S|[\x1C-\x1F])++)|\s+")


def _packed(numbers: np.ndarray) -> bytes:
    """Integers compressed byte by byte of all: the high ones are mostly zero."""
    return zstandard.ZstdCompressor(level=3).compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def numbered_words(docs: DataFrame, special: list[str], parts: int, block_words: int = 5_000_000, block_entries: int = 400_000) -> DataFrame:
    """Texts as word numbers, and the words that the numbers stand for.

    There are three kinds of rows. A document has its ``id`` and ``size`` in words.
    One row a block has the numbers of all its documents' words as ``data`` and no
    id. A ``part`` of the block's words has its list as ``data`` and how many words
    are in each class of frequency. Frequent words have small numbers: words are
    numbered by class, then part, then place in the list. A block ends with the
    document that takes it past either size.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = word_pattern(special).findall
        block, known, texts, filled = TaskContext.get().partitionId() << 33, {}, [], 0

        def close() -> pd.DataFrame:
            nonlocal block, known, texts, filled
            numbers = np.concatenate([n for _, n in texts])
            rank = [32 - n.bit_length() for n in np.bincount(numbers, minlength=len(known)).tolist()]
            listed = sorted((zlib.crc32(w.encode()) % parts, rank[n], w) for w, n in known.items())
            order = np.lexsort(([p for p, _, _ in listed], [r for _, r, _ in listed]))
            place = np.zeros(len(known), np.uint32)
            place[[known[listed[i][2]] for i in order]] = np.arange(len(known))
            rows = [(block, i, key, len(n), None, None, None) for i, (key, n) in enumerate(texts)]
            rows.append((block, None, None, None, None, None, _packed(place[numbers])))
            for part, entries in groupby(listed, itemgetter(0)):
                entries = list(entries)
                words = json.dumps([w for _, _, w in entries], ensure_ascii=False).encode()
                rows.append((block, None, None, None, part, np.bincount([r for _, r, _ in entries], minlength=33), zstandard.compress(words)))
            block, known, texts, filled = block + 1, {}, [], 0
            return pd.DataFrame(rows, columns=["block", "doc", "id", "size", "part", "classes", "data"], dtype=object)

        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                words = split(text or "")
                for word in set(words).difference(known):
                    known[word] = len(known)
                texts.append((key, np.fromiter(map(known.__getitem__, words), np.uint32, len(words))))
                filled += len(words) + 1
                if filled >= block_words or len(known) >= block_entries:
                    yield close()
        if texts:
            yield close()

    return docs.select(F.col("id").cast("string").alias("id"), "text").mapInPandas(
        run, "block bigint, doc int, id string, size bigint, part int, classes array<int>, data binary")


@lru_cache(1)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(lists: DataFrame, definition: str) -> DataFrame:
    """Lists of words with their ids in place of the words: the number of ids of each
    word, then all ids. Every distinct word is encoded once."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        lists = [json.loads(zstandard.decompress(d)) for d in group["data"]]
        words, known = list(set().union(*lists)), {}
        for i in range(0, len(words), 5_000):
            some = words[i:i + 5_000]
            known |= {w: f.ids for w, f in zip(some, _tokenizer(definition).encode_batch_fast(some, add_special_tokens=False))}
        ids = ([known[w] for w in listed] for listed in lists)
        return group.assign(data=[_packed(np.array([*map(len, x), *chain.from_iterable(x)])) for x in ids])

    return lists.select("block", "part", "classes", "data").groupBy("part").applyInPandas(
        run, "block bigint, part int, classes array<int>, data binary")


def _ids_by_number(lists: pd.DataFrame) -> list[bytes]:
    """The ids of each word of a block, given the lists of all its parts."""
    found, rank = [], []
    for classes, data in lists.sort_values("part")[["classes", "data"]].itertuples(index=False):
        size, data = int(classes.sum()), _unpacked(data)
        stop = 4 * np.cumsum(data[:size], dtype=np.int64)
        ids = data[size:].tobytes()
        found += [ids[i:j] for i, j in zip([0, *stop[:-1].tolist()], stop.tolist())]
        rank.append(np.repeat(np.arange(len(classes)), classes))
    return [found[i] for i in np.argsort(np.concatenate(rank), kind="stable").tolist()] if found else []


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_tokens``, ``ids`` (as little-endian
    unsigned 32-bit integers) and ``decoded``, the text that the ids stand for.

    ``definition`` is the content of a byte-level BPE tokenizer file without a
    prefix space. Its special tokens in a text get their own ids. Null text counts
    as empty and has no ids. Repeated rows are kept, ids are integers or null, and
    other columns are left out.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "byte_encoding")
    surfaces, special = pieces(definition), [t["content"] for t in json.loads(definition)["added_tokens"]]
    numbered = numbered_words(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), special, shuffle_parts(spark))
    numbered.write.parquet(f"{folder}/numbered")
    texts, lists = (spark.read.parquet(f"{folder}/numbered").where(kind) for kind in ("part is null", "part is not null"))

    def run(texts: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        known = _ids_by_number(lists)
        numbers = _unpacked(texts["data"].dropna().iloc[0])
        rows, start = [], 0
        for key, size in texts[texts["doc"].notna()].sort_values("doc")[["id", "size"]].itertuples(index=False):
            stop = start + int(size)
            ids = b"".join([known[i] for i in numbers[start:stop].tolist()])
            start = stop
            text = b"".join([surfaces[i] for i in np.frombuffer(ids, "<u4").tolist()])
            rows.append((key, len(ids) // 4, ids, text.decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["id", "n_tokens", "ids", "decoded"])

    blocks = texts.select("block", "doc", "id", "size", "data").groupBy("block").cogroup(encode_words(lists, definition).groupBy("block"))
    return blocks.applyInPandas(run, "id string, n_tokens bigint, ids binary, decoded string").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_tokens", "ids", "decoded")


def tokenizer_definition(tokenizer_dir: str | None = None) -> str:
    """Content of the byte-level tokenizer file, read on the driver."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def byte_encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; ids and texts are returned as digests."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer_definition(tokenizer_dir))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
