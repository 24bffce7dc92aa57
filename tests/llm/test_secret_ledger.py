"""A ledger that several runs share, with rules that change between them."""

from dataclasses import replace

from quarry.llm.secret_scan import Rule, find_secrets


def test_only_current_rules_and_new_pairs_count(spark, tmp_path):
    # The credentials are made up for the test.
    docs = spark.createDataFrame([(1, "key=abc id=77"), (2, "key=abc id=77"), (3, None)], "doc_id bigint, text string")
    ledger = f"{tmp_path}/ledger"
    key, number = Rule("key", "key=[a-z]+"), Rule("number", "id=[0-9]+")

    def found(rules, docs=docs):
        return {r["doc_id"]: [tuple(s) for s in r["found"]] for r in find_secrets(docs, ledger=ledger, rules=rules).collect()}

    assert find_secrets(docs.limit(0)).count() == 0
    spark.createDataFrame([], "blob binary, rules array<string>, found array<struct<start:int,key:string,end:int>>").write.parquet(ledger)
    assert found((key, number)) == {1: [(0, 0, 7), (8, 1, 13)], 2: [(0, 0, 7), (8, 1, 13)], 3: []}
    scanned = spark.read.parquet(ledger).count()
    assert found((number, key))[1] == [(0, 1, 7), (8, 0, 13)]  # another order
    assert found((number,))[1] == [(8, 0, 13)]  # a rule less
    assert spark.read.parquet(ledger).count() == scanned == 2
    assert found((replace(key, pattern="no match", version=2), number))[1] == [(8, 1, 13)]
    more = docs.union(spark.createDataFrame([(4, "id=5")], docs.schema))
    before = spark.read.parquet(ledger).count()
    assert found((number,), more)[4] == [(0, 0, 4)]
    assert spark.read.parquet(ledger).count() == before + 1
