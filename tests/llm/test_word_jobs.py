"""Byte encoding, token alignment and importance resampling against plain versions."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.byte_encoding import encode_documents, pieces, tokenizer_definition
from quarry.llm.importance_sampling import kth_key, resample
from quarry.llm.packing import ByteEncoder
from quarry.llm.token_alignment import align_documents

# Made-up text: white space, marks and special tokens of all kinds in random order.
PARTS = ["a", "word", "the", "ing", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ", "é", "😀", "中文", "12", "'s", "don't", "!", "...",
         "<|endoftext|>", "<s>", "<0x0A>", "\x00", "​", "é", "(", ", "]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = ["".join(draw.choices(PARTS, k=draw.randrange(1, 40))) for _ in range(1500)]
    return [None, "", " ", "\n\n", "end ", "▁a b", " " * 3000 + "x", "x" * 5000, "<|endoftext|>", *made, made[0]]


@pytest.fixture(scope="module")
def table(spark, texts):
    rows = [((1 << 60) + i, t, "kept out", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None)], "doc_id bigint, text string, ids string, block int").repartition(4)


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition()


def test_bytes_match_the_library(table, texts, definition):
    tokenizer = Tokenizer.from_str(definition)
    got = {r["doc_id"]: (np.frombuffer(r["ids"], "<u4").tolist(), r["n_tokens"], r["decoded"]) for r in encode_documents(table, definition).collect()}
    assert len(got) == len(texts) + 1 and None in got
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[(1 << 60) + i] == (ids, len(ids), tokenizer.decode(ids, skip_special_tokens=False))
    assert encode_documents(table.limit(0), definition).count() == 0


def test_white_space_of_any_length(definition):
    text = "a" + "\n" * 1_000_000 + "b<|endoftext|>"
    want = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ByteEncoder(definition)(text), np.uint32).tolist() == want


def test_alignment_matches_all_overlaps(table, texts, definition):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    left, right = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    left.encode_special_tokens = True
    left_bytes = pieces(definition)

    def right_bytes(i: int) -> bytes:
        piece = right.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if right.is_byte(i) else piece.replace("▁", " ").encode()

    def spans(ids, surface):
        ends = np.cumsum([len(surface(i)) for i in ids]).tolist()
        return list(zip(ids, [0, *ends[:-1]], ends))

    facts, counts = [], Counter()
    for text in [*texts, "no id"]:
        a, b = (left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)) if text else ([], [])
        if text and not b"".join(map(left_bytes.__getitem__, a)) == b"".join(map(right_bytes, b)) == (" " + text).encode():
            a = b = []
        a, b = spans(a, left_bytes.__getitem__), spans(b, right_bytes)
        links, j = [], 0
        for x, start, end in a:
            while j < len(b) and b[j][2] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][1] < end:
                links.append((x, b[k][0]))
                k += 1
        shared = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b)) for low, high in zip([0, *shared], shared)]
        facts.append((len(a), len(b), len(groups), links, ";".join(groups)))
        counts.update(links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = {r["doc_id"]: tuple(r)[1:] for r in align_documents(table, definition, model, share_runs=1).collect()}
    for i, (n_a, n_b, n_groups, links, groups) in enumerate(facts[:-1]):
        want = (n_a, n_b, n_groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), groups)
        assert got[(1 << 60) + i] == want, texts[i]
    assert align_documents(table.limit(0), definition, model).count() == 0


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 35)])
def test_draws_match_a_full_sort(table, texts, longest, percent):
    target = ["the word the end", "word 12", None]
    size = 500

    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % size for r in runs]

    found = {(1 << 60) + i: features(t) for i, t in enumerate(texts)} | {None: features("no id")}
    corpus, wanted = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in features(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())

    def score(key, buckets):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + size) / ((corpus[b] + 1) * (t + size)))) for b in buckets)
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        return weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))

    scores = {k: score(k, f) for k, (_, f) in found.items()}
    able = [k for k, (n, _) in found.items() if n >= 5]
    drawn = sorted(able, key=lambda k: (-scores[k][1], k or 1 << 63))[:percent * len(able) // 100]
    rank = {k: i + 1 for i, k in enumerate(drawn)}
    spark = table.sparkSession
    got = resample(table, spark.createDataFrame([(x,) for x in target], "text string"), percent, 5, size, longest, seed=7).collect()
    assert {tuple(r) for r in got} == {(k, len(f), *scores[k], rank.get(k)) for k, (_, f) in found.items()} and drawn
    assert resample(table.limit(0), table.limit(0)).count() == 0


def test_selection_with_many_equal_rows(spark):
    rows = spark.range(900).select((F.col("id") % 3).alias("x"), F.when(F.col("id") < 600, 5).otherwise(F.col("id")).alias("y"))
    in_order = sorted(tuple(r) for r in rows.collect())
    for k in (1, 200, 201, 450, 900):
        assert kth_key(rows, ["x", "y"], k, pivots=3) == in_order[k - 1]
    assert kth_key(rows, ["x", "y"], 901) is None


def test_hashing_words_takes_little_memory():
    import tracemalloc
    from quarry.llm.toxicity import _sentences
    texts = ["Made up for the test. " * 50] * 4_000
    tracemalloc.start()
    assert sum(count for _, _, count in _sentences(texts)) == 200_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
