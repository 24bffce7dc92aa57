"""The stored index on small made-up documents."""

import math
from collections import Counter

from quarry.operators import search_index

TEXTS = {1: "the cat and the dog", 2: "The CAT; cat!", 3: "a dog", 4: None, 5: "", 6: "birds sing", 7: "cat"}


def _scores(words: set[str]) -> dict[int, float]:
    terms = {i: Counter("".join(c if c.isalnum() else " " for c in (t or "").lower()).split()) for i, t in TEXTS.items()}
    docs = Counter(t for c in terms.values() for t in c)
    weights = {i: {t: n * math.log(1 + len(TEXTS) / docs[t]) for t, n in c.items()} for i, c in terms.items()}
    return {i: sum(w.get(t, 0) for t in words) / math.hypot(*w.values()) for i, w in weights.items() if words & w.keys()}


def _write(spark, folder, texts):
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def test_ranks_and_keeps_the_index(spark, tmp_path, monkeypatch):
    docs = _write(spark, f"{tmp_path}/docs", TEXTS)
    index = search_index.stored_index(docs)
    want = sorted(_scores({"cat", "dog"}).items(), key=lambda x: (-round(x[1], 9), x[0]))
    got = [tuple(r) for r in search_index.rank_documents(index, "Cat dog cat", 10).collect()]
    assert [g[0] for g in got] == [w[0] for w in want] and all(math.isclose(g[1], w[1]) for g, w in zip(got, want))
    among = docs.where("doc_id <> 7")
    assert [r[0] for r in search_index.rank_documents(index, "cat dog", 2, among).collect()] == [w[0] for w in want if w[0] != 7][:2]
    assert search_index.rank_documents(index, "?!", 5).count() == 0

    builds = []
    build = search_index.write_index
    monkeypatch.setattr(search_index, "write_index", lambda *a: builds.append(1) or build(*a))
    search_index.stored_index(spark.read.parquet(f"{tmp_path}/docs"))
    assert not builds
    changed = _write(spark, f"{tmp_path}/docs", TEXTS | {8: "cat bird"})
    assert search_index.rank_documents(search_index.stored_index(changed), "bird", 5).first()["doc_id"] == 8
    assert builds


def test_search_reads_only_matching_terms(spark, tmp_path):
    docs = _write(spark, f"{tmp_path}/docs", TEXTS)
    ranked = search_index.rank_documents(search_index.stored_index(docs), "cat", 5)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(term,cat)" in plan or "In(term, [cat])" in plan


def test_positions_stay_with_their_document_while_weights_are_made(spark, tmp_path):
    from quarry.operators.search import postings, term_weights
    docs = _write(spark, f"{tmp_path}/docs", TEXTS)
    found = postings(docs, term_weights(docs))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("ObjectHashAggregate") < plan.index("Exchange")
    assert {(r["doc_id"], r["term"]): r["positions"] for r in found.collect()}[1, "the"] == [0, 3]


def test_text_is_not_dealt_out_before_the_build(spark, tmp_path, monkeypatch):
    from quarry.plans import documents
    spark.createDataFrame([(i, t, len(t or "")) for i, t in TEXTS.items()], "doc_id bigint, text string, n_chars bigint").coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet")
    plans = []
    build = search_index.stored_index
    monkeypatch.setattr(search_index, "stored_index",
                        lambda docs: plans.append(docs._jdf.queryExecution().executedPlan().toString()) or build(docs))
    for search in (documents.search_match, documents.search_filtered, documents.build_search_index):
        search(spark, str(tmp_path))
    assert len(plans) == 3 and not any("Exchange" in p for p in plans)
