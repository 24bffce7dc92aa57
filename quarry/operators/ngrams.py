"""Book 1-gram trends: decade shares and their rises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A kept gram is made only of ASCII letters, '+', apostrophe and '-'.
KEPT_GRAM_PATTERN = r"^[A-Za-z+'\-]+$"


def normalise_grams(unigrams: DataFrame, min_year: int = 1890) -> DataFrame:
    """Kept rows with the gram lower-cased and the decade as the year's first
    three digits (1987 gives 198). The pattern is checked before lower-casing."""
    return unigrams.where(
        (F.col("year") >= min_year) & F.col("gram").rlike(KEPT_GRAM_PATTERN)
    ).select(
        F.lower("gram").alias("gram"),
        F.substring(F.col("year").cast("string"), 1, 3).cast("int").alias("decade"),
        "occurrences",
    )


def decade_ratios(normalised: DataFrame) -> DataFrame:
    """Each (gram, decade)'s share of the decade's kept occurrences.

    The decade totals come from the (gram, decade) aggregate and have one row
    per decade, so they are broadcast; no window gathers a decade into one task."""
    per_gram = normalised.groupBy("gram", "decade").agg(F.sum("occurrences").alias("occ"))
    totals = per_gram.groupBy("decade").agg(F.sum("occ").alias("total"))
    return per_gram.join(F.broadcast(totals), "decade").select(
        "gram", "decade", (F.col("occ") / F.col("total")).alias("ratio"))


def decade_trends(ratios: DataFrame, min_ratio: float = 0.001, min_decade: int = 190, k: int = 200) -> DataFrame:
    """Ratio over the previous decade's ratio, for later decades passing both
    thresholds; a gap between decades gives no row. First k by decade, then
    increase descending, then gram."""
    later = ratios.where((F.col("ratio") > min_ratio) & (F.col("decade") >= min_decade))
    earlier = ratios.select("gram", (F.col("decade") + 1).alias("decade"), F.col("ratio").alias("prev"))
    return (
        later.join(earlier, ["gram", "decade"])
        .select("gram", "decade", "ratio", (F.col("ratio") / F.col("prev")).alias("increase"))
        .orderBy(F.col("decade"), F.col("increase").desc(), F.col("gram"))
        .limit(k)
    )
