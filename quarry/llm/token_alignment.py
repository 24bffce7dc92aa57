"""Which tokens of one tokenizer stand for which of another.

Both tokenizers cut a text into tokens; tokens that share bytes are linked. How often
two tokens are linked in the whole corpus tells which is the best match of which.

The links of a block of documents are kept as records of a token pair and a document.
Records are parted by the second token into compressed runs, each sorted by pair. Runs
are merged to count every pair. The counts then go back to the runs, and what each
pair adds to a document comes out without a row per link.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.byte_encoding import byte_letters, tokenizer_definition
from quarry.llm.packing import ByteEncoder
from quarry.session import read_table, run_dir

# Neither tokenizer joins a space that follows another character with what is before it.
_CUTS = re.compile(r"(?<=\S) ")
_PARTS = 16
_LONG_WORD = 10_000  # the faster library takes no white space of any length
_SLICE = 1 << 21  # characters split and aligned at once
_SHIFT = 28
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _packed(*arrays: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.concatenate([a.astype("<i8") for a in arrays]).tobytes())


def _unpacked(run: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(run), "<i8")


class WordAligner:
    """Aligns words, each with the space before it, and remembers the outcome.

    ``counts`` has the tokens of both sides, groups and links of each word,
    ``groups`` its groups as text, and ``links`` its linked pairs as
    ``b << 28 | a``. A word whose tokens don't give back its bytes is in ``odd``.
    """

    def __init__(self, definition: str, model: bytes):
        self.left = Tokenizer.from_str(definition)
        self.left.encode_special_tokens = True
        self.left.no_truncation()
        self.left.no_padding()
        self.fast = ByteEncoder(definition).encoding.encode_ordinary
        letters = byte_letters()
        self.left_bytes = {i: bytes(letters.get(c, 32) for c in p) for p, i in self.left.get_vocab().items()}
        self.right = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.right.id_to_piece, range(self.right.get_piece_size()))
        self.right_bytes = [bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.left_size = np.array([len(self.left_bytes[i]) for i in range(len(self.left_bytes))])
        self.right_size = np.array(list(map(len, self.right_bytes)))
        self.names = [str(i) for i in range(max(len(self.left_size), len(self.right_size)))]
        self.space = self.right.piece_to_id("▁")
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.odd: set[str] = set()
        self.counts: list[tuple[int, int, int, int]] = []
        self.groups: list[str] = []
        self.links: list[np.ndarray] = []

    def learn(self, words: list[str]) -> None:
        """Align all ``words`` at once, by where their tokens end."""
        left = [self.fast(" " + w) if len(w) < _LONG_WORD else self.left.encode(" " + w, add_special_tokens=False).ids for w in words]
        right = [ids if w else [self.space] for w, ids in zip(words, self.right.encode(words, num_threads=1))]
        for i, word in enumerate(words):
            self.numbers[word] = len(self.numbers)
            whole = (" " + word).encode()
            if b"".join([self.right_bytes[b] for b in right[i]]) != whole or b"".join([self.left_bytes[a] for a in left[i]]) != whole:
                self.odd.add(word)
                left[i] = right[i] = []
        (a, ends_a, n_a), (b, ends_b, n_b) = _ends(left, self.left_size), _ends(right, self.right_size)
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.diff(ends, prepend=-1) > 0]  # a link ends wherever a token does
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        links = b[at_b] << _SHIFT | a[at_a]
        n_links = np.bincount(ends >> 32, minlength=len(words))
        shared = (ends_a[at_a] == ends) & (ends_b[at_b] == ends)
        n_groups = np.bincount(ends[shared] >> 32, minlength=len(words))
        self.counts += zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist())
        self.links += np.split(links, np.cumsum(n_links)[:-1])
        names_a, names_b = ([self.names[i] for i in ids.tolist()] for ids in (a, b))
        i = j = 0
        groups = []
        for next_i, next_j in zip((at_a[shared] + 1).tolist(), (at_b[shared] + 1).tolist()):
            one = next_i - i == 1 == next_j - j
            groups.append(f"{names_a[i]}|{names_b[j]}" if one else f"{','.join(names_a[i:next_i])}|{','.join(names_b[j:next_j])}")
            i, j = next_i, next_j
        stop = np.cumsum(n_groups).tolist()
        self.groups += [";".join(groups[i:j]) for i, j in zip([0, *stop[:-1]], stop)]


def _ends(tokens: list[list[int]], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids, where each ends (the word's place in the high half), and ids per word."""
    count = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ids = np.fromiter(chain.from_iterable(tokens), np.int64, count.sum())
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes[ids])])
    first = np.repeat(np.cumsum(count) - count, count)
    return ids, (np.repeat(np.arange(len(tokens)), count) << 32) + ends[1:] - ends[first], count


@lru_cache(1)
def _aligner(definition: str, model: bytes) -> WordAligner:
    return WordAligner(definition, model)


def _runs(aligner: WordAligner, texts: list[np.ndarray]) -> Iterator[tuple[int, bytes, bytes]]:
    """Part, pairs and records of each run of a block, given its texts as word numbers.

    Pairs are an array of pairs followed by one of their links in the block; records
    are each pair's number of documents, then the documents, then the links there.
    """
    words = np.concatenate(texts)
    if not len(words):
        return
    used, at = np.unique(words, return_inverse=True)
    links = [aligner.links[i] for i in used]
    size = np.array([len(x) for x in links])
    pairs, place = np.unique(np.concatenate(links), return_inverse=True)
    part = (pairs >> _SHIFT) % _PARTS
    order = np.argsort(part, kind="stable")
    place = np.argsort(order)[place]
    pairs, part = pairs[order], part[order]

    times = size[at]
    link = np.repeat((np.cumsum(size) - size)[at] - (np.cumsum(times) - times), times) + np.arange(times.sum())
    doc = np.repeat(np.repeat(np.arange(len(texts)), [len(t) for t in texts]), times)
    records, n = np.unique(place[link] * len(texts) + doc, return_counts=True)
    pair, doc = np.divmod(records, len(texts))
    first = np.searchsorted(pair, np.arange(len(pairs) + 1))
    totals = np.add.reduceat(n, first[:-1])
    for low in np.flatnonzero(np.diff(part, prepend=-1)):
        high = np.searchsorted(part, part[low], "right")
        here = slice(first[low], first[high])
        yield int(part[low]), _packed(pairs[low:high], totals[low:high]), _packed(np.diff(first[low:high + 1]), doc[here], n[here])


def aligned_blocks(docs: DataFrame, definition: str, model: bytes, digest: bool, block_words: int = 1_000_000) -> DataFrame:
    """Rows of documents (``doc`` is the place in the ``block``) and of their runs."""
    names = ["block", "doc", "id", *_COUNTS, "groups", "part", "pairs", "records"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(definition, model)
        block, ids, texts, groups = TaskContext.get().partitionId() << 33, [], [], []

        def close() -> pd.DataFrame:
            nonlocal block
            size = np.array([len(t) for t in texts], np.int64)
            sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(np.array([*aligner.counts, (0,) * 4])[np.concatenate(texts)], axis=0)])
            stop = np.cumsum(size)
            rows = [(block, i, key, *n, text, None, None, None) for i, (key, n, text) in enumerate(zip(ids, (sums[stop] - sums[stop - size]).tolist(), groups))]
            rows += [(block, None, None, *[None] * 5, *r) for r in _runs(aligner, texts)]
            block += 1
            for held in (ids, texts, groups):
                held.clear()
            if len(aligner.counts) > 300_000:
                aligner.forget()
            return pd.DataFrame(rows, columns=names, dtype=object)

        filled = 0
        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum() // _SLICE
            for _, some in batch.groupby(size):
                split = [_CUTS.split(t) if t else [] for t in some["text"]]
                if new := list(set().union(*split).difference(aligner.numbers)):
                    aligner.learn(new)
                for key, words in zip(some["id"], split):
                    if not aligner.odd.isdisjoint(words):
                        words = []
                    numbers = np.fromiter(map(aligner.numbers.__getitem__, words), np.int64, len(words))
                    joined = ";".join([aligner.groups[i] for i in numbers.tolist()])
                    ids.append(key)
                    texts.append(numbers)
                    groups.append(hashlib.sha256(joined.encode()).hexdigest() if digest and joined else joined)
                    filled += len(words) + 1
                if filled >= block_words:
                    yield close()
                    filled = 0
        if ids:
            yield close()

    return docs.select(F.col("id").cast("string").alias("id"), "text").mapInPandas(
        run, f"block bigint, doc bigint, id string, {', '.join(f'{c} bigint' for c in _COUNTS)}, groups string, part int, pairs binary, records binary")


def pair_counts(runs: DataFrame) -> DataFrame:
    """``part``, ``pair``, its links ``n`` in the corpus, and whether no pair with the
    same second token has more (``best``). ``runs`` has ``part``, ``share``, ``pairs``.

    Each task merges the runs of one part and share, so no task holds a part of the
    whole corpus; a second token has at most as many pairs as there are first ones.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        entries = (zip(*np.split(_unpacked(r), 2)) for r in group["pairs"])
        merged = [(pair, sum(n for _, n in same)) for pair, same in groupby(heapq.merge(*entries, key=itemgetter(0)), itemgetter(0))]
        return pd.DataFrame(merged, columns=["pair", "n"]).assign(part=group["part"].iloc[0])

    counted = (runs.select("part", "share", "pairs").groupBy("part", "share").applyInPandas(run, "pair bigint, n bigint, part int")
               .groupBy("part", "pair").agg(F.sum("n").alias("n")))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", _SHIFT)))
    return counted.withColumn("best", F.col("n") == most)


def _sums(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """For each run, the best links and the summed counts of each document in its block."""
    def run(runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("pair")
        known, n, best = (counts[c].to_numpy() for c in ("pair", "n", "best"))
        rows = []
        for block, pairs, records in zip(runs["block"], runs["pairs"], runs["records"]):
            pairs, records = np.split(_unpacked(pairs), 2)[0], _unpacked(records)
            at = np.repeat(np.searchsorted(known, pairs), records[:len(pairs)])
            doc, times = np.split(records[len(pairs):], 2)
            sums = np.zeros((2, doc.max() + 1), np.int64)
            np.add.at(sums[0], doc, best[at] * times)
            np.add.at(sums[1], doc, n[at] * times)
            rows.append((block, sums.tobytes()))
        return pd.DataFrame(rows, columns=["block", "sums"])

    return runs.groupBy("part", "share").cogroup(counts.groupBy("part", "share")).applyInPandas(run, "block bigint, sums binary")


def align_documents(docs: DataFrame, definition: str, model: bytes, digest: bool = False, share_runs: int = 64,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, tokens of both sides (``n_a``, ``n_b``),
    ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups``.

    ``definition`` is a byte-level BPE tokenizer file's content, which encodes a
    space and the text; ``model`` is that of a SentencePiece file, which adds the
    space. A group ends where tokens of both sides end; ``groups`` lists the ids as
    ``a,a|b;a|b``, or with ``digest`` its SHA-256 where there are any. ``n_best``
    counts links to the token most often linked with the second one (ties
    included), and ``count_sum`` adds up how often each link occurs in the corpus.

    A null or empty text, and one that either side can't give back, has no tokens
    and counts nowhere. Repeated rows are counted each; ids are integers or null;
    other columns are left out.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "token_alignment")
    aligned_blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), definition, model, digest).write.parquet(f"{folder}/blocks")
    texts, runs = (spark.read.parquet(f"{folder}/blocks").where(kind) for kind in ("part is null", "part is not null"))
    shares = texts.where("doc = 0").count() // share_runs + 1
    runs = runs.select("block", "part", "pairs", "records", F.pmod(F.xxhash64("block"), F.lit(shares)).alias("share"))
    pair_counts(runs).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts").withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint"))))

    def run(texts: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros((2, len(texts)), np.int64)
        for part in parts["sums"]:
            part = np.frombuffer(part, np.int64).reshape(2, -1)
            sums[:, :part.shape[1]] += part
        at = texts["doc"].to_numpy()
        return texts.drop(columns=["block", "doc"]).assign(n_best=sums[0][at], count_sum=sums[1][at])

    texts = texts.select("block", "doc", "id", *_COUNTS, "groups")
    kinds = ", ".join(f"{c} bigint" for c in (*_COUNTS, "n_best", "count_sum"))
    done = texts.groupBy("block").cogroup(_sums(runs, counts).groupBy("block")).applyInPandas(run, f"id string, groups string, {kinds}")
    return done.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *_COUNTS, "n_best", "count_sum", "groups")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of two tokenizers in all documents; groups are returned as digests."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = align_documents(read_table(spark, data_dir, "documents"), tokenizer_definition(tokenizer_dir), model, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
