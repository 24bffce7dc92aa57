"""Near-duplicate documents by compressed minimum hashes.

A document's set of word shingles is summarised in 128 registers. Each keeps the
smallest hash of its bucket as a count of leading zeros and ten mantissa bits.
Four registers make a band; documents that agree in one of the 32 bands are
candidates. Registers then estimate the similarity, corrected for chance
agreement, and pairs that could reach the threshold are confirmed on full sets.
Both steps together miss a pair at the threshold of 0.75 with a chance of about
one in a hundred thousand.

No group is expanded into all its pairs. Documents with equal sets are one node.
Each document is first compared with one other, the leading one that it shares most
bands with. Where a band still spans several components, its documents are compared
with three leading ones, and only then with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.words import hashed_words, mix, shingles
from quarry.session import read_table, run_dir

REGISTERS, ROWS, MANTISSA = 128, 4, 10
_BUCKET_BITS = 7
_BLOCK = 1024
# For each register, the order in which others are asked for a value when it is empty.
_LENDERS = np.argsort(mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """Compressed minimum hashes of a non-empty sorted array of distinct hashes.

    An empty register borrows from another in a fixed order, so short texts
    agree as often as their sets overlap, too.
    """
    edges = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)
    at = np.searchsorted(hashes, edges)
    lowest = hashes[np.minimum(at, len(hashes) - 1)]
    filled = (at < len(hashes)) & (lowest >> np.uint64(64 - _BUCKET_BITS) == np.arange(REGISTERS, dtype=np.uint64))
    rest = (lowest << np.uint64(_BUCKET_BITS)) >> np.uint64(15)  # 49 bits, exact as a double
    zeros = 49 - np.frexp(rest.astype(np.float64))[1]
    mantissa = ((rest << (zeros + 1).astype(np.uint64)) & np.uint64((1 << 49) - 1)) >> np.uint64(49 - MANTISSA)
    values = (zeros << MANTISSA | mantissa.astype(np.int64)).astype("<u2")
    borrowed = values[_LENDERS[np.arange(REGISTERS), filled[_LENDERS].argmax(axis=1)]]
    return np.where(filled, values, borrowed)


def may_reach(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether registers leave a similarity of ``threshold`` possible.

    Agreement by chance is taken off first: two independent minima fall into the
    same cell in proportion to the cell's relative width. The margin is 4.5
    standard errors, and wider for sets smaller than the number of registers.
    """
    agree = (left == right).mean(axis=-1)
    chance = 0.72 / (1 << MANTISSA) * n_left * n_right / (n_left + n_right) ** 2.0
    similarity = (agree - chance) / (1 - chance)
    error = np.sqrt(threshold * (1 - threshold) / np.minimum(REGISTERS, np.minimum(n_left, n_right)))
    return (similarity >= threshold - 4.5 * error) & (np.minimum(n_left, n_right) >= threshold * np.maximum(n_left, n_right))


def _sets(texts, width: int) -> Iterator[np.ndarray]:
    for words, _ in hashed_words(texts, lower=True):
        yield np.unique(shingles(words, width))


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``id``, ``n`` (set size), two digests of the set, and the registers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for found in _sets(batch["text"], width):
                digest = [int(mix(found ^ np.uint64(seed)).sum(dtype=np.uint64).astype(np.int64)) for seed in (1, 2)]
                rows.append((len(found), *digest, registers(found).tobytes() if len(found) else None))
            out = pd.DataFrame(rows, columns=["n", "d1", "d2", "registers"])
            out.insert(0, "id", batch["id"].array)
            yield out

    # Ids travel as text, because pandas would round large ones next to a null.
    return (docs.select(F.col("id").cast("string").alias("id"), "text").mapInPandas(run, "id string, n bigint, d1 bigint, d2 bigint, registers binary")
            .withColumn("id", F.col("id").cast("bigint")))


def _pick(pairs: DataFrame, facts: DataFrame, value: str, test) -> DataFrame:
    """Pairs ``a``, ``b`` whose two values of column ``value`` pass ``test``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[test(batch), ["a", "b"]] if len(batch) else batch[["a", "b"]]

    for side in "ab":
        pairs = pairs.join(facts.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col(value).alias(f"v_{side}")), side)
    return pairs.mapInPandas(run, "a bigint, b bigint")


def _by_registers(pairs: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    def test(batch: pd.DataFrame) -> np.ndarray:
        left, right = (np.frombuffer(b"".join(batch[c]), "<u2").reshape(-1, REGISTERS) for c in ("v_a", "v_b"))
        return may_reach(left, right, batch["n_a"].to_numpy(), batch["n_b"].to_numpy(), threshold)

    return _pick(pairs, known, "registers", test)


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``id``, ``n`` and the whole shingle set of the documents in ``wanted``."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(_sets(batch["text"], width))
            yield pd.DataFrame({"id": batch["id"], "n": [len(s) for s in found], "found": [s.tobytes() for s in found]})

    return docs.select("id", "text").join(wanted.distinct().hint("shuffle_hash"), "id").mapInPandas(build, "id bigint, n bigint, found binary")


def _linked(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    shared = int((left[np.minimum(np.searchsorted(left, right), len(left) - 1)] == right).sum())
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def _by_sets(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirm pairs on the full sets, which are built for their documents only."""
    def test(batch: pd.DataFrame) -> np.ndarray:
        return np.array([_linked(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent)
                         for a, b in zip(batch["v_a"], batch["v_b"])])

    return _pick(pairs, _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), width), "found", test)


def _first_pairs(members: DataFrame) -> DataFrame:
    """Each document with the lowest one of most of its bands."""
    return (members.where("id <> low").groupBy("id", "low").agg(F.count("*").alias("n")).groupBy("id")
            .agg(F.max_by("low", F.struct("n", "low")).alias("a")).select("a", F.col("id").alias("b")))


def _placed(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``band``, ``id`` and the ``root`` of its component so far."""
    return members.join(roots, "id", "left").select("band", "id", F.coalesce("component", "id").alias("root"))


def _pairs_apart(placed: DataFrame) -> DataFrame:
    """Documents with up to three leading ones of a band that are in other components."""
    one = F.struct("id", "root")
    leads = (placed.groupBy("band").agg(F.min("root").alias("first"), F.max("root").alias("last"), F.min(one).alias("low"), F.max(one).alias("high"),
                                        F.min_by(one, F.xxhash64("id", "band")).alias("any"))
             .where("first < last").select("band", F.array("low", "high", "any").alias("leads")))
    return (placed.join(leads, "band").select("id", "root", F.explode("leads").alias("lead")).where("root <> lead.root")
            .select(F.least("id", "lead.id").alias("a"), F.greatest("id", "lead.id").alias("b")).distinct())


def _rest_of_bands(placed: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links across components in bands that still span several.

    A band's documents are dealt into blocks, and each task compares two blocks,
    so no large band meets in one task. Pairs are confirmed where they are found
    and only links leave the task. A pair that shares several bands is tried in
    the first of them.
    """
    spans = (placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
             .where("low < high and size > 3").select("band", F.ceil(F.col("size") / _BLOCK).cast("int").alias("blocks")))
    open_bands = placed.join(spans, "band").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).checkpoint()
    dealt = (open_bands.join(_full_sets(docs, open_bands.select("id"), width), "id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("p", F.least("block", "other")).withColumn("q", F.greatest("block", "other")))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in group["found"]]
        values = np.stack([registers(s) for s in sets])
        bands = values.view("<u8")
        here = int((bands == bands[0]).all(axis=0).argmax())
        ids, roots, sizes, block = (group[c].to_numpy() for c in ("id", "root", "n", "block"))
        found = []
        for i in np.flatnonzero(block == group["p"].iloc[0]):
            others = np.flatnonzero((block == group["q"].iloc[0]) & (roots != roots[i]) & ((block != block[i]) | (ids > ids[i])))
            near = others[may_reach(values[i], values[others], sizes[i], sizes[others], percent / 100)]
            near = near[(bands[near] == bands[i]).argmax(axis=1) == here]
            found += [(ids[i], ids[j]) for j in near if _linked(sets[i], sets[j], percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return dealt.groupBy("band", "p", "q").applyInPandas(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """One row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (it is that id).

    Two texts are linked when their sets of ``width``-word shingles, in lower
    case, share at least ``percent`` percent of their union. A shorter text is
    one shingle; a null or empty text is linked with nothing. Ids are integers;
    a row without an id is in no group and comes back with a null component,
    kept. Other columns are left out.
    """
    spark, threshold = docs.sparkSession, percent / 100
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    folder = run_dir(spark, "near_duplicates")
    sketches(docs, width).write.parquet(f"{folder}/sketches")
    every = spark.read.parquet(f"{folder}/sketches")

    same = every.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("id").alias("first"))
    known = every.join(same.select(F.col("first").alias("id")).distinct(), "id").dropDuplicates(["id"])
    known.write.parquet(f"{folder}/nodes")
    known = spark.read.parquet(f"{folder}/nodes")

    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = REGISTERS // ROWS
        seeds = mix(np.arange(1, count + 1, dtype=np.uint64))
        for batch in batches:
            keys = mix(np.frombuffer(b"".join(batch["registers"]), "<u8").reshape(-1, count) ^ seeds)
            yield pd.DataFrame({"band": keys.ravel().view(np.int64), "id": np.repeat(batch["id"].to_numpy(), count)})

    banded = known.select("id", "registers").mapInPandas(bands, "band bigint, id bigint")
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").drop("high")
    banded.join(shared, "band").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    def confirm(pairs: DataFrame, name: str) -> DataFrame:
        _by_sets(_by_registers(pairs, known, threshold).checkpoint(), docs, width, percent).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # What is known of the components stands in for the links that led to it.
    roots = components(confirm(_first_pairs(members), "first_links"))
    roots = components(roots.toDF("a", "b").union(confirm(_pairs_apart(_placed(members, roots)), "links")))
    _rest_of_bands(_placed(members, roots), docs, width, percent).write.parquet(f"{folder}/more_links")
    more = spark.read.parquet(f"{folder}/more_links")
    if not more.isEmpty():
        roots = components(roots.toDF("a", "b").union(more))
    member = every.join(same, ["n", "d1", "d2"], "left").select("id", "n", F.coalesce("first", "id").alias("node"))
    return (member.join(roots.withColumnRenamed("id", "node"), "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
