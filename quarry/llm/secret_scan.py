"""Secrets in every version of every file, each distinct content scanned once.

Contents are addressed by their digest. A ledger records which rule versions have
scanned which content and what they found, so a run scans only new pairs of the
two. Findings are then joined back to all paths that hold the content. All
matching runs in Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table, run_dir

_FOUND = "array<struct<start:int,rule:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost matches of ``pattern`` whose ``group`` has at
    least ``least`` characters. Raise ``version`` with every change."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"

    def spans(self, text: Column, order: int) -> Column:
        """Spans in code points. The texts between matches give the positions."""
        pattern = F.lit(self.pattern)
        parts = F.arrays_zip(F.split(text, self.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, 0).alias("match"),
                             F.regexp_extract_all(text, pattern, self.group).alias("value"))

        def step(state: Column, part: Column) -> Column:
            start = state["at"] + F.length(part["gap"])
            end = (start + F.coalesce(F.length(part["match"]), F.lit(0))).cast("int")
            one = F.array(F.struct(start.cast("int").alias("start"), F.lit(order).alias("rule"), end.alias("end")))
            return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= self.least, F.concat(state["found"], one))
                            .otherwise(state["found"]).alias("found"))

        empty = F.array().cast(_FOUND)
        found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda state: state["found"])
        return F.when(text.rlike(self.pattern), found).otherwise(empty)


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}+"),
    Rule("hex", r"[0-9a-f]{32,}+"),
)


def scan_new(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, first_run: bool = False) -> None:
    """Scan contents that some rule version hasn't seen and append to ``ledger``.

    ``docs`` has ``id``, ``blob`` (digest) and ``text``. One row of each new
    content is read in full; the others only count as its paths.
    """
    keys = F.array(*(F.lit(r.key) for r in rules))
    one = docs.groupBy("blob").agg(F.min("id").alias("first"))
    if first_run:
        one = one.withColumn("todo", keys)
    else:
        done = docs.sparkSession.read.parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        one = (one.join(done, "blob", "left").where(F.size(F.array_except(keys, F.coalesce("done", F.array().cast("array<string>")))) > 0)
               .select("blob", "first", F.array_except(keys, F.coalesce("done", F.array().cast("array<string>"))).alias("todo")))
    new = docs.alias("d").join(one.alias("o").hint("shuffle_hash"),
                               F.col("d.id").eqNullSafe(F.col("o.first")) & (F.col("d.blob") == F.col("o.blob")))
    found = F.concat(*(F.when(F.array_contains("o.todo", r.key), r.spans(F.col("d.text"), i)).otherwise(F.array().cast(_FOUND))
                       for i, r in enumerate(rules)))
    named = F.transform(found, lambda s: F.struct(s["start"], F.element_at(keys, s["rule"] + 1).alias("key"), s["end"]))
    new.select("o.blob", F.col("o.todo").alias("rules"), named.alias("found")).write.mode("append").parquet(ledger)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ledger: str | None = None,
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per input row: ``id_col`` and ``found``, its spans by start and rule.

    ``ledger`` is the folder of an earlier run's ledger; without it a new one is
    started. Null texts count as empty and have no spans; other columns are left
    out and repeated rows are kept.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    first_run = ledger is None
    ledger = ledger or run_dir(spark, "secret_ledger")
    scan_new(docs, ledger, rules, first_run)
    keys = F.array(*(F.lit(r.key) for r in rules))
    # Findings of rule versions that are no longer in use stay in the ledger and are left out here.
    current = F.transform(F.filter("found", lambda s: F.array_contains(keys, s["key"])),
                          lambda s: F.struct(s["start"], (F.array_position(keys, s["key"]) - 1).cast("int").alias("rule"), s["end"]))
    hits = (spark.read.parquet(ledger).select("blob", current.alias("found")).where(F.size("found") > 0)
            .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found")))
    return docs.select("id", "blob").join(hits, "blob", "left").select(
        F.col("id").alias(id_col), F.coalesce("found", F.array().cast(_FOUND)).alias("found"))


def redacted(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """Text with every span replaced; overlapping spans become one mark."""
    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        kept = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, kept).otherwise(state["out"]).alias("out"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def secret_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts per kind and the spans as text."""
    def listed(found: Column) -> Column:
        names = F.array(*(F.lit(r.kind) for r in RULES))
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.element_at(names, s["rule"] + 1), s["start"], s["end"])), ",")

    def count(order: int) -> Column:
        return F.size(F.filter("found", lambda s: s["rule"] == order)).cast("bigint").alias(f"n_{RULES[order].kind}")

    scanned = find_secrets(read_table(spark, data_dir, "documents"))
    counts = [count(i) for i in range(len(RULES))]
    return scanned.select("doc_id", *counts, F.sha2(listed(F.col("found")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
