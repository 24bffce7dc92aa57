import math
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import search
from quarry.plans import documents as D
from quarry.plans import embeddings as E
from tests.oracle import assert_same

CASES = [
    (D.build_search_index, D.SEARCH_INDEX_SQL),
    (D.cluster_agreement, D.CLUSTER_AGREEMENT_SQL),
    (D.search_match, D.SEARCH_MATCH_SQL),
    (D.search_filtered, D.SEARCH_FILTERED_SQL),
    (D.search_phrase, D.SEARCH_PHRASE_SQL),
    (E.assign_nearest, E.ASSIGN_NEAREST_SQL),
    (E.update_centroids, E.UPDATE_CENTROIDS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    n = assert_same(fn(spark, folder), sql, folder, rel=1e-6)
    if scale == "sf0.01":
        assert n > 0


def _brute_tfidf(texts: dict[int, str], stops: set[str]) -> dict:
    tf = {d: Counter(t for t in re.findall(r"[^\W]{2,}|_{2,}", x.lower()) if t not in stops)
          for d, x in texts.items()}
    tf = {d: Counter({t: c for t, c in cnt.items()}) for d, cnt in tf.items()}
    n = len(texts)
    df = Counter(t for cnt in tf.values() for t in cnt)
    total = Counter()
    for cnt in tf.values():
        total.update(cnt)
    vocab = sorted((t for t in df if 2 <= df[t] <= 0.5 * n), key=lambda t: (-total[t], t))[:10000]
    vs = set(vocab)
    out = {}
    for d, cnt in tf.items():
        w = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in cnt.items() if t in vs}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            out[(d, t)] = v / norm
    return out


def test_tfidf_matches_brute_force(spark):
    # Made-up documents for the test, with repeated words and a stop word.
    texts = {1: "Apple apple banana the", 2: "banana cherry apple", 3: "cherry date", 4: "date date fig x"}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {(r.doc_id, r.term): r.weight for r in search.tfidf_vocabulary(df, ["the"]).collect()}
    want = _brute_tfidf(texts, {"the"})
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_tfidf_unit_length(spark, sf001):
    w = D.tfidf_vocabulary(spark, sf001)
    norms = w.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("n")).toPandas()
    assert len(norms) > 0 and (abs(norms.n - 1) < 1e-9).all()


def test_hashed_features_match_brute_force(spark):
    texts = {1: "River river bank", 2: "bank of the east", 3: "", 4: None, 5: "East a river, east!"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {(r.doc_id, r["index"]): r.weight for r in search.hashed_features(docs, 5, stop_words=["of", "the"]).collect()}

    words = {i: [w for w in re.findall(r"\w{2,}", (t or "").lower()) if w not in ("of", "the")] for i, t in texts.items()}
    known = spark.createDataFrame([(w,) for w in sorted({w for ws in words.values() for w in ws})], "w string")
    bucket = {r.w: r.b for r in known.select("w", F.pmod(F.hash("w"), F.lit(5)).alias("b")).collect()}
    counts = {i: Counter(bucket[w] for w in ws) for i, ws in words.items()}
    weight = {b: math.log((len(texts) + 1) / (sum(b in c for c in counts.values()) + 1)) for b in bucket.values()}
    want = {(i, b): n * weight[b] / math.hypot(*(m * weight[x] for x, m in c.items())) for i, c in counts.items() for b, n in c.items()}
    assert got == pytest.approx(want)


def test_top_terms_are_the_heaviest_means(spark):
    from quarry.operators.clustering import top_terms

    weights = spark.createDataFrame([(1, "a", 0.5), (2, "a", 0.25), (1, "b", 0.25), (2, "b", 0.5), (2, "c", 1.5), (4, "a", 1.0)],
                                    "doc_id bigint, term string, weight double")
    clusters = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1), (5, None)], "doc_id bigint, cluster int")
    got = {(r.cluster, r["rank"]): (r.term, round(r.weight, 9)) for r in top_terms(weights, clusters, 2).collect()}
    assert got == {(0, 1): ("c", 0.5), (0, 2): ("a", 0.25), (1, 1): ("a", 1.0)}


def test_highlight_brute_force(spark, sf001):
    got = D.search_highlight(spark, sf001).toPandas()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").toPandas()
    terms = {"the", "river"}
    want = []
    for r in docs.itertuples():
        lines = [ln for ln in (r.text or "").split("\n")
                 if terms & {t for t in re.split(r"[^\w]|_", ln.lower()) if t}]
        for i, ln in enumerate(lines[:3], start=1):
            marked = re.sub(r"(?i)(?<![^\W_])(river|the)(?![^\W_])", r"<em>\1</em>", ln)
            want.append((r.doc_id, i, r.lang, r.source, marked))
    g = sorted(map(tuple, got[["doc_id", "n", "lang", "source", "snippet"]].itertuples(index=False)), key=str)
    assert g == sorted(want, key=str)


def test_top_terms_and_clusters(spark, sf001):
    t = D.cluster_top_terms(spark, sf001).toPandas()
    assert len(t) > 0 and t.groupby("cluster")["rank"].max().max() <= 10
    c = D.cluster_documents(spark, sf001).toPandas()
    assert len(c) > 0


def test_kmeans_laws(spark, sf001):
    res = E.kmeans_embeddings(spark, sf001, k=10, restarts=2, ks=(10,)).toPandas()
    assert res.cluster.nunique() == 10 and res.cost.nunique() == 1
    seeds_cost = spark.read.parquet(f"{sf001}/embeddings.parquet")
    from quarry.operators.clustering import lloyd
    _, one_step, _ = lloyd(seeds_cost, "embedding", E.seed_centroids(seeds_cost, 10), 1)
    assert res.cost.iloc[0] <= one_step + 1e-6


def test_silhouette_brute_force(spark):
    import numpy as np
    from quarry.operators.clustering import silhouette
    rng = np.random.default_rng(1)
    # Made-up points for the test: two blobs and a singleton cluster.
    pts = [(i, int(i % 2), [float(x) for x in rng.normal(i % 2 * 5, 1, 3)]) for i in range(40)] + [(99, 7, [50.0, 0.0, 0.0])]
    df = spark.createDataFrame(pts, "vec_id bigint, label int, embedding array<double>")
    got = silhouette(df, "embedding", "label", block_rows=7).first()
    X = np.array([p[2] for p in pts]); lab = np.array([p[1] for p in pts])
    D_ = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    s = []
    for i in range(len(pts)):
        same = (lab == lab[i]); same[i] = False
        if same.sum() == 0:
            s.append(0.0); continue
        a = D_[i, same].mean()
        b = min(D_[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert got.rows == len(pts) and got.silhouette == pytest.approx(float(np.mean(s)))
