"""Cases that once gave wrong results, with made-up rows and known answers."""

from pyspark.sql import functions as F

from quarry.functions.logs import logged_date_parts
from quarry.operators import bi, clustering, search
from quarry.session import run_dir
from quarry.sources.tables import replace_partition, storage_report


def test_unknown_month_is_null(spark):
    df = spark.createDataFrame([("20/Foo/2009:10:00:00 +0000",), ("20/Oct/2009:10:00:00 +0000",)], "t string")
    assert [r[0] for r in df.select(logged_date_parts(F.col("t"))[1]).collect()] == [None, 10]


def test_rerun_of_an_empty_partition_clears_it(spark):
    out = run_dir(spark, "hours")
    rows = spark.createDataFrame([(1, "d", "00"), (2, "d", "01")], "n int, day string, hour string")
    for hour in ("00", "01"):
        replace_partition(rows.where(F.col("hour") == hour), out, {"day": "d", "hour": hour})
    replace_partition(rows.where("false"), out, {"day": "d", "hour": "01"})
    assert [r["n"] for r in spark.read.schema(rows.schema).parquet(out).collect()] == [1]


def test_small_share_is_judged_per_country(spark):
    df = spark.createDataFrame([("A", "m1", 6.0), ("A", "m2", 6.0), ("B", "m1", 80.0), ("C", "m1", 8.0)], "country string, market string, sales double")
    assert {r["member"]: r["sales"] for r in bi.regroup_members(df, below=0.1).collect()} == {"A": 12.0, "B": 80.0, "Other": 8.0}


def test_phrase_is_split_like_the_text(spark):
    docs = spark.createDataFrame([(1, "a plot of 5 m² here", "en", "s")], "doc_id bigint, text string, lang string, source string")
    assert search.search_phrase(docs, "5 m² here").count() == 1
    assert search.search_highlight(docs, "m²").count() == 1


def test_no_cluster_stays_empty_when_seeds_are_equal(spark):
    df = spark.createDataFrame([(i, [float(i // 5 * 10), float(i % 5)]) for i in range(20)], "vec_id bigint, v array<double>")
    cents, _, _ = clustering.lloyd(df, "v", [[0.0, 0.0], [0.0, 0.0], [10.0, 0.0], [20.0, 0.0]])
    assert clustering.nearest(df, "v", cents).select("cluster").distinct().count() == 4


def test_files_without_rows_are_counted(spark):
    out = run_dir(spark, "files")
    rows = spark.range(3)
    rows.coalesce(1).write.parquet(out)
    rows.where("id < 0").coalesce(1).write.mode("append").parquet(out)
    report = storage_report(spark, {"t": spark.read.parquet(out)}).first()
    assert (report["files"], report["rows"]) == (2, 3)


def test_every_document_is_vectorised_and_topics_are_told_apart(spark):
    # Made-up texts on two topics, and two documents without any term.
    topics = ["harbour vessel anchor sailor", "oven flour butter pastry"]
    rows = [(i, " ".join(topics[i % 2].split()[: 2 + i % 3])) for i in range(20)] + [(20, None), (21, "")]
    vectors = search.document_vectors(spark.createDataFrame(rows, "doc_id bigint, text string"), ["the"]).checkpoint()
    clusters = {r["doc_id"]: r["cluster"] for r in clustering.cluster_vectors(vectors, 3).collect()}
    assert len(clusters) == 22
    assert not {clusters[i] for i in range(0, 20, 2)} & {clusters[i] for i in range(1, 20, 2)}
    latent = {r["doc_id"]: r["latent"] for r in clustering.latent_semantics(vectors, 2).collect()}
    assert len(latent) == 22 and latent[20] == [0.0, 0.0]
    assert abs(sum(a * b for a, b in zip(latent[0], latent[1]))) < 1e-6
