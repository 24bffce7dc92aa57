"""Vector, URL list and chat operators on small made-up rows."""

from datetime import datetime

import numpy as np

from quarry.llm.chat_format import rotate_perspectives
from quarry.llm.url_filters import judge_captures
from quarry.llm.vector_dedup import near_duplicate_vectors, near_pairs


def test_vector_links(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 12))
    data = np.concatenate([base, base[:40] + rng.normal(scale=0.25, size=(40, 12)), base[:5], base[:20] * 3]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11]
    rows += [(len(data) + i, v, 0) for i, v in enumerate(odd)] + [(len(data) + 5, data[0].tolist(), None)]
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
    label = np.arange(len(data)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(data), dtype=bool)
    root = np.arange(len(data))
    for _ in data:
        root = np.minimum(root, np.where(linked, root, len(data)).min(axis=1))
    want = {i: (int(linked[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(data))}
    want |= {i: (0, i, True) for i in range(len(data), len(rows))}
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    assert {r[0]: tuple(r)[1:] for r in near_duplicate_vectors(vectors).collect()} == want
    assert linked.any()


def test_runs_of_uneven_length():
    rng = np.random.default_rng(3)
    data = rng.normal(size=(2048, 4))
    data /= np.linalg.norm(data, axis=1)[:, None]
    for m, n in ((0, 5), (1, 257), (1, 2048), (2048, 3), (700, 300)):
        left, right = data[:m], data[-n:]
        got = {(int(i), int(j)) for a, b in near_pairs(left, right, np.eye(2, 4), 0.93) for i, j in zip(a, b)}
        assert got == set(map(tuple, np.argwhere(left @ right.T >= 0.93).tolist()))


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda n: datetime(2025, 1, n)
    changes = spark.createDataFrame([
        ("bad", "example.com", "add", day(5)), ("bad", "example.com", "add", day(5)), ("bad", "example.com", "remove", day(10)),
        ("ads", "www.example.com/promo/", "add", day(2)), ("ads", None, "add", day(1)), ("bad", "other.org", "remove", day(1)),
    ], "list string, pattern string, action string, at timestamp")
    captures = spark.createDataFrame([
        (1, "https://WWW.example.com:80/promo/x?q=1", day(4)), (2, "http://www.example.com/promo", day(5)), (3, "http://example.com", day(10)),
        (4, "http://myexample.com/", day(6)), (5, None, day(6)), (6, "not a url", day(6)), (7, "http://a.example.com/", None), (3, "http://example.com", day(10)),
    ], "page_id int, url string, fetched_at timestamp")
    got = sorted((r["page_id"], r["lists"], r["blocked"]) for r in judge_captures(captures, changes).collect())
    assert got == [(1, ["ads"], True), (2, ["ads", "bad"], True), *[(i, [], False) for i in (3, 3, 4, 5, 6, 7)]]


def test_each_participant_is_the_assistant_once(spark):
    # The dialogue is made up for the test.
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bo", "Hé 😀"), (1, 3, "ann", None), (1, 3, "ann", None), (1, 4, None, "?"), (2, 0, "ann", "x"), (None, 0, "ann", "lost"),
    ], "conv_id int, turn int, role string, text string")
    rows = {(r["conv_id"], r["speaker"]): r for r in rotate_perspectives(turns).collect()}
    assert set(rows) == {(1, "ann"), (1, "bo"), (2, "ann")}
    ann = rows[1, "ann"]
    assert [ann["text"][s["start"]:s["end"]] for s in ann["trained"]] == ["Hi", ""]
    assert "<|user|>bo\nHé 😀<|end|>" in ann["text"] and "<|system|>\nBe kind." in ann["text"] and "<|user|>unknown\n?" in ann["text"]
    assert [rows[1, "bo"]["text"][s["start"]:s["end"]] for s in rows[1, "bo"]["trained"]] == ["Hé 😀"]


def test_parts_of_a_long_dialogue_make_up_the_whole(spark):
    # The dialogue is made up for the test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "cy", "Hello"), (1, 70, "system", "Be brief.")]
    turns += [(1, i, ("ann", "bo")[i % 2], f"é {i}") for i in range(2, 200) if i != 70]
    turns = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    whole = {r["speaker"]: r for r in rotate_perspectives(turns, part_turns=1000).collect()}
    parts = sorted(rotate_perspectives(turns).collect(), key=lambda r: r["part"])
    assert set(whole) == {"ann", "bo", "cy"} and len(parts) == 12
    for speaker, full in whole.items():
        text, trained = "", []
        for r in (r for r in parts if r["speaker"] == speaker):
            assert r["start"] == len(text) and r["text"].startswith("<|system|>\nBe kind.<|end|>\n")
            assert ("Be brief." in r["text"]) == (r["part"] > 0)
            text += r["text"][r["carried"]:]
            trained += [(s["start"] - r["carried"] + r["start"], s["end"] - r["carried"] + r["start"]) for s in r["trained"]]
        assert (text, trained) == (full["text"], [tuple(s) for s in full["trained"]])
