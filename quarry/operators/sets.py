"""Set operations with bag semantics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every left row with no equal right row (NULLs equal NULLs); other
    duplicates survive. A null-safe anti join against the distinct right
    rows: unlike ``subtract`` it keeps left duplicates, unlike ``exceptAll``
    it removes all copies of a matched row."""
    r = right.distinct()
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[c]) for c in left.columns])
    return left.join(r, cond, "left_anti")


def intersect_sets(members: DataFrame, pairs: DataFrame, key: str = "key", member: str = "member") -> DataFrame:
    """Common members of two keyed sets for every (key_a, key_b) pair; an
    unknown key is the empty set."""
    m = members.select(key, member).distinct()
    a = pairs.join(m.withColumnRenamed(key, "key_a"), "key_a")
    both = a.join(m.select(F.col(key).alias("key_b"), member), ["key_b", member], "left_semi")
    return both.select("key_a", "key_b", member)
