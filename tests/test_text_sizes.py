from quarry.operators.search import text_parts


def test_partitions_follow_the_text(spark):
    docs = spark.createDataFrame([(i, "word " * 200) for i in range(40)] + [(40, None)], "doc_id bigint, text string")
    assert text_parts(docs, part_bytes=1000) == 40
    assert text_parts(docs) == text_parts(docs.limit(0)) == int(spark.conf.get("spark.sql.shuffle.partitions"))
