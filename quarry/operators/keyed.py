"""Keyed tables as snapshots: single-row database commands become tables of
changes applied in bulk, and each operator returns a new snapshot.

Per-key state is resolved with fixed-size aggregates (``max_by`` over a
sequence number), which combine map-side, so a key with a large share of the
changes does not gather them in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shuffle_parts


def upsert_latest(base: DataFrame, changes: DataFrame, key: list[str], seq: str) -> DataFrame:
    """Insert or replace whole records; the largest ``seq`` per key wins."""
    rows = base.unionByName(changes, allowMissingColumns=True)
    others = [c for c in rows.columns if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(seq)).alias("r"))
    return latest.select(*key, "r.*")


def patch_fields(base: DataFrame, patches: DataFrame, key: str, types: dict[str, str]) -> DataFrame:
    """Set the named fields and keep the others.

    ``patches`` holds (key, field, value, seq) with ``value`` as JSON text of
    the field's type (NULL sets NULL). Per (key, field) the largest seq wins;
    a flag per field tells a patched NULL from an unpatched field, which a
    plain ``coalesce`` could not. Patches for unknown keys are ignored."""
    latest = patches.where(F.col("field").isin(*types)).groupBy(key, "field").agg(
        F.max_by(F.col("value"), F.col("seq")).alias("value"))
    wide = latest.groupBy(key).agg(*[
        F.max(F.when(F.col("field") == f, F.lit(True))).alias(f"__set_{f}") for f in types
    ], *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f"__val_{f}") for f in types])
    j = base.join(wide, key, "left")
    out = []
    for c in base.columns:
        if c in types:
            new = F.from_json(F.col(f"__val_{c}"), types[c]) if types[c].startswith(("array", "struct", "map")) \
                else F.col(f"__val_{c}").try_cast(types[c])
            out.append(F.when(F.coalesce(F.col(f"__set_{c}"), F.lit(False)), new).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def pull_values(df: DataFrame, where: Column, col: str, value) -> DataFrame:
    """Remove every occurrence of ``value`` from array ``col`` where the
    condition is true; rows where it is false or unknown are unchanged."""
    return df.withColumn(col, F.when(where, F.array_remove(F.col(col), value)).otherwise(F.col(col)))


def delete_rows(df: DataFrame, where: Column) -> DataFrame:
    """Remove every row where the condition is true; unknown keeps the row."""
    return df.where(~F.coalesce(where, F.lit(False)))


def document_predicate(conditions: list[tuple[str, str, object]]) -> Column:
    """AND of document-style field conditions over possibly missing fields.

    ops: eq, ne, gt, gte, lt, lte, in, nin. A missing or NULL field fails eq,
    gt, gte, lt, lte and in, and passes ne and nin."""
    parts = []
    for field, op, value in conditions:
        c = F.col(field)
        if op == "eq":
            p = F.coalesce(c == value, F.lit(False))
        elif op == "ne":
            p = F.coalesce(c != value, F.lit(True))
        elif op == "gt":
            p = F.coalesce(c > value, F.lit(False))
        elif op == "gte":
            p = F.coalesce(c >= value, F.lit(False))
        elif op == "lt":
            p = F.coalesce(c < value, F.lit(False))
        elif op == "lte":
            p = F.coalesce(c <= value, F.lit(False))
        elif op == "in":
            p = F.coalesce(c.isin(*value), F.lit(False))
        elif op == "nin":
            p = F.coalesce(~c.isin(*value), F.lit(True))
        else:
            raise ValueError(f"unknown operator {op!r}")
        parts.append(p)
    return reduce(lambda a, b: a & b, parts, F.lit(True))


def expire_rows(df: DataFrame, written_at: str, ttl: Column, as_of: Column) -> DataFrame:
    """Rows whose time to live has not passed at ``as_of``; NULL TTL never expires."""
    return df.where(ttl.isNull() | ((F.col(written_at) + ttl) > as_of))


def cell_snapshot(changes: DataFrame, key: str = "key", field: str = "field", seq: str = "seq",
                  op: str = "op", amount: str = "amount") -> DataFrame:
    """Per (row, field) the latest change decides: DELETE removes the cell,
    anything else sets its value."""
    last = changes.groupBy(key, field).agg(F.max_by(F.struct(F.col(op).alias("op"), F.col(amount).alias("v"),
                                                             F.col(seq).alias("s")), F.col(seq)).alias("c"))
    return last.where(F.col("c.op") != "DELETE").select(key, field, F.col("c.v").alias("value"),
                                                        F.col("c.s").alias("seq"))


def cells_as_maps(cells: DataFrame, key: str = "key", field: str = "field", value: str = "value") -> DataFrame:
    """The same cells read back as one map of field to value per row."""
    return cells.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(field, value))).alias("cells"))


def counter_values(changes: DataFrame, key: str = "key", seq: str = "seq", op: str = "op",
                   amount: str = "amount") -> DataFrame:
    """Last SET per key (0 if none) plus the INCRs after it; DELETEs ignored.

    Changes are parted by ranges of key and ``seq``, so a busy key spreads over many
    tasks. Each range gives one state per key: its value, and whether a SET in it
    makes earlier ranges void. The few states of a key are then added up in order.
    """
    rank = (F.col(op) == "SET").alias("set")  # an INCR of the same seq comes first, as only later ones count
    typed = changes.where(F.col(op).isin("SET", "INCR")).select(
        F.col(key).cast("string").alias("key"), F.col(seq).alias("seq"), rank, F.coalesce(F.col(amount), F.lit(0)).cast("bigint").alias("amount"))
    order = ("key", "seq", "set")
    ranged = typed.repartitionByRange(shuffle_parts(changes.sparkSession), *order).sortWithinPartitions(*order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId() << 33
        for at, batch in enumerate(batches):
            keys = batch["key"].ne(batch["key"].shift()) & ~(batch["key"].isna() & batch["key"].shift().isna())
            run_of = keys.cumsum()
            place = pd.Series(range(len(batch)), batch.index)
            last = place.where(batch["set"]).groupby(run_of).transform("max").fillna(-1)
            counted = batch["amount"].where(place >= last, 0)
            yield pd.DataFrame({"key": batch["key"].groupby(run_of).head(1).to_numpy(), "at": part + at,
                                "set": batch["set"].groupby(run_of).any().to_numpy(), "amount": counted.groupby(run_of).sum().to_numpy()})

    states = ranged.mapInPandas(run, "key string, at bigint, set boolean, amount bigint")
    in_order = F.array_sort(F.collect_list(F.struct("at", "set", "amount")))
    value = F.aggregate(in_order, F.lit(0).cast("bigint"), lambda sum, one: F.when(one["set"], one["amount"]).otherwise(sum + one["amount"]))
    return states.groupBy("key").agg(value.alias("value")).select(F.col("key").cast(changes.schema[key].dataType).alias(key), "value")


def score_range(changes: DataFrame, lo, hi, key: str = "key", member: str = "field", seq: str = "seq",
                score: str = "amount") -> DataFrame:
    """Members whose latest score lies in [lo, hi], ranked from 0 by score then member."""
    latest = changes.groupBy(key, member).agg(F.max_by(F.col(score), F.col(seq)).alias("score"))
    kept = latest.where(F.col("score").between(lo, hi))
    w = Window.partitionBy(key).orderBy("score", member)
    return kept.select(key, F.col(member).alias("member"), "score",
                       (F.row_number().over(w) - 1).cast("int").alias("rank"))
