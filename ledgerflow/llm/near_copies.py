"""Near-copy groups by one-permutation MinHash, banded buckets and star-shaped candidate links.

How a table of texts becomes groups:

1. Every text is turned into its set of word shingles. Texts with equal sets are one class from here
   on, so thousands of exact copies cost as much as one text.
2. One hash of each shingle both picks a bin and competes to be the bin's minimum. Bins left empty
   borrow the value of another bin, chosen by a fixed random walk over the bins (optimal densification).
   The bins are cut into bands; classes that agree on a whole band meet in a bucket.
3. A bucket links its members to one centre instead of to each other, so candidate links grow with the
   members and not with their square. The centre is the member with most company over all buckets,
   which in a group of edited copies is the text that was copied.
4. Every candidate link is confirmed on the full shingle sets, and confirmed links are joined to groups.
   Members that a bucket's centre did not confirm try the next centre, among themselves.
5. A text just too far from a centre can still be a copy of another copy. Then both differ from the centre
   in some same shingle, since texts that share no difference are further apart than each is from the
   centre. So texts left outside their centre's group are compared with those that share a difference.
6. Texts that no centre of a shared bucket confirmed are joined on their rarest shingles, which any two
   linked sets have in common. So the number of centres decides the cost, and never the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.hashing import mix, shingle_set, word_hashes
from ledgerflow.llm.storage import saved

#: With 40 bands of 5 bins, two sets of similarity 0.8 miss every bucket once in ten million cases.
BANDS, ROWS = 40, 5
#: Steps of the walk that fills empty bins; a longer search falls back to the first full bin.
WALK = 512


def near_copy_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, rounds: int = 3,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` percent of their union.

    Words are runs of non-space characters, with A-Z lower-cased. A text of fewer than ``shingle_words``
    words is one shingle; a null, empty or blank text has no shingles and is linked with nothing.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept`` (true for that smallest id). Rows that repeat an id count as one document and
    get equal answers; a row with a null id follows its copies and is kept only if it has none with an
    id. An empty table gives an empty table, and other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    profiles = saved(texts.mapInArrow(_profiler(shingle_words), _PROFILE), "shingle-profiles")
    classes = (profiles.where("n_shingles > 0").groupBy("digest")
               .agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands")))
    members = _shared_buckets(classes.where("class_id is not null"))
    sets = _shingle_sets(members, texts, shingle_words)
    stars, waiting = _compared_stars(members, sets, percent, rounds)
    links = stars.where("linked").select("a", "b")
    groups = saved(connected_components(links), "star-groups")
    groups = connected_components(links.unionByName(_links_past_centres(stars, groups, sets, percent))
                                  .unionByName(_links_without_centre(waiting, groups, sets, percent)))
    by_digest = classes.select("digest", "class_id").join(
        groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "digest", F.coalesce("component", "class_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (profiles.drop("bands").join(by_digest, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


_PROFILE = "doc_id long, n_shingles long, digest binary, bands array<long>"


def _profiler(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands = [], [], []
            for text in batch.column("text"):
                shingles = _shingles(text.as_py(), shingle_words)
                counts.append(len(shingles))
                digests.append(_digest(shingles))
                bands.append(band_keys(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "bands"])
    return run


def _shingles(text: bytes | None, size: int) -> np.ndarray:
    return shingle_set(word_hashes((text or b"").lower().split()), size)


def _digest(shingles: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets: two different mixes, each summed over the set."""
    first, second = mix(shingles), mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    return first.sum(dtype=np.uint64).tobytes() + second.sum(dtype=np.uint64).tobytes()


_BINS = BANDS * ROWS
_BOUNDS = np.array([min(i * 2**64 // _BINS, 2**64 - 1) for i in range(_BINS + 1)], dtype=np.uint64)
_PROBES = (mix(np.arange(_BINS * WALK, dtype=np.uint64) + np.uint64(1)) % np.uint64(_BINS)).astype(np.int64).reshape(_BINS, WALK)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band of a sorted shingle set; none for an empty set."""
    if not len(shingles):
        return np.empty(0, dtype=np.int64)
    starts = np.searchsorted(shingles, _BOUNDS)
    full = starts[:-1] < starts[1:]
    values = shingles[np.minimum(starts[:-1], len(shingles) - 1)]
    empty = np.flatnonzero(~full)
    if len(empty):
        hits = full[_PROBES[empty]]
        source = _PROBES[empty, hits.argmax(axis=1)]
        values[empty] = values[np.where(hits.any(axis=1), source, np.flatnonzero(full)[0])]
    key = np.arange(BANDS, dtype=np.uint64)
    for row in values.reshape(BANDS, ROWS).T:
        key = mix(key ^ row)
    return key.view(np.int64)


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """Rows ``(bucket, class_id, company)`` of all buckets with two members or more.

    ``company`` adds up the sizes of the buckets that a class is in.
    """
    entries = classes.select("class_id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(entries.join(shared, "bucket"), "shared-buckets")
    company = members.groupBy("class_id").agg(F.sum("size").alias("company"))
    return members.drop("size").join(company, "class_id")


def _shingle_sets(members: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """The full shingle set of every class that shares a bucket."""
    wanted = members.select(F.col("class_id").alias("doc_id")).distinct()
    return saved(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_set_writer(shingle_words), "doc_id long, shingles binary")
                 .dropDuplicates(["doc_id"]), "shingle-sets")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b"))


def _compared_stars(members: DataFrame, sets: DataFrame, percent: int, rounds: int) -> tuple[DataFrame, DataFrame]:
    """Centres ``a`` and members ``b`` that are ``linked``, or not but near enough to share a neighbour.

    The second table has the members that none of their bucket's centres confirmed.
    """
    members = saved(members, "bucket-members")
    found = None
    for _ in range(rounds):
        centre = members.groupBy("bucket").agg(
            F.max(F.struct("company", (-F.col("class_id")).alias("order"))).alias("top")).select(
            "bucket", (-F.col("top.order")).alias("a"))
        starred = saved(members.join(centre, "bucket").where("class_id <> a"), "stars")
        pairs = starred.select("a", F.col("class_id").alias("b")).distinct()
        compared = saved(_with_sets(pairs, sets).mapInArrow(_comparer(percent), "a long, b long, linked boolean"), "compared")
        found = compared if found is None else found.unionByName(compared)
        members = starred.withColumnRenamed("class_id", "b").join(compared.where("linked"), ["a", "b"], "left_anti").select(
            "bucket", F.col("b").alias("class_id"), "company")
    return found, saved(members.select("bucket", "class_id"), "waiting-members")


def _links_past_centres(stars: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of texts outside their centre's group with texts that differ from the centre in a same shingle."""
    def group(node: str, name: str) -> DataFrame:
        return groups.select(F.col("node").alias(node), F.col("component").alias(name))

    placed = stars.join(group("a", "_centre"), "a", "left").join(group("b", "_group"), "b", "left").select(
        "a", "b", "linked", F.coalesce("_group", "b").alias("group"), F.coalesce("_centre", "a").alias("centre"))
    outside = saved(placed.where("group <> centre").drop("centre", "linked").distinct(), "outside-stars")
    inside = placed.where("linked").join(outside.select("a").distinct(), "a", "left_semi").select("a", "b", "group")
    around = outside.withColumn("outside", F.lit(True)).unionByName(inside.distinct().withColumn("outside", F.lit(False)))
    differences = saved(_with_sets(around, sets).mapInArrow(
        _differences, "a long, b long, group long, outside boolean, total long, shingles array<long>"), "differences")
    pairs = _sharing_differences(differences, percent).distinct()
    return saved(_with_sets(pairs, sets).mapInArrow(_comparer(percent), "a long, b long, linked boolean")
                 .where("linked").select("a", "b"), "links-past-centres")


def _sharing_differences(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs of a text outside its centre's group with texts linked to the centre that can be near enough.

    To be linked with a text outside, a text has to share at least ``percent / (100 + percent)`` of its own
    differences. So it is enough to look at those that the fewest texts outside have, one more than may be missing.
    Two texts outside are not paired here, since both stay in their bucket for its next centre.
    """
    entries = differences.withColumn("apart", F.size("shingles")).withColumn("shingle", F.explode("shingles")).drop("shingles")
    strays = entries.where("outside").select("a", "shingle", F.col("b").alias("stray"), F.col("group").alias("_own"),
                                             F.col("total").alias("_total"), F.col("apart").alias("_apart"))
    common = strays.groupBy("a", "shingle").agg(F.count("*").alias("holders"))
    known = entries.where("not outside").join(common, ["a", "shingle"], "left").groupBy("a", "b", "group", "total", "apart").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("holders", F.lit(0)).alias("holders"), "shingle"))).alias("_all"))
    rarest = F.expr(f"slice(_all, 1, cast(apart - apart * {percent} div {100 + percent} + 1 as int))")
    ranked = known.select("a", "b", "group", "total", "apart", F.explode(rarest).alias("_one")).where("_one.holders > 0").select(
        "a", "b", "group", "total", "apart", "_one.shingle")
    # Two texts differ at least by as much as their distances from the centre do.
    reachable = F.expr(f"{100 + percent} * abs(apart - _apart) <= {100 - percent} * (total + _total)")
    return strays.join(ranked, ["a", "shingle"]).where("group <> _own").where(reachable).select(F.col("stray").alias("a"), "b")


def _links_without_centre(waiting: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts that no centre of a shared bucket confirmed.

    Linked sets have at least ``percent`` percent of either one in common. So if all sets are sorted in one
    order, rarest shingles first, two linked ones meet among the first of both, one more than may be missing.
    Where they first meet, enough shingles have to follow in both.
    """
    placed = waiting.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "bucket", "class_id", F.coalesce("component", "class_id").alias("group"))
    mixed = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    apart = placed.join(mixed, "bucket", "left_semi").select("class_id", "group").distinct()
    entries = saved(apart.join(sets.withColumnRenamed("doc_id", "class_id"), "class_id").mapInArrow(
        _unpacked, "class_id long, group long, shingles array<long>"), "waiting-sets").withColumn("shingle", F.explode("shingles")).drop("shingles")
    common = entries.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    sorted_sets = entries.join(common, "shingle", "left").groupBy("class_id", "group").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("holders", F.lit(1)).alias("holders"), "shingle"))).alias("_all"))
    first = F.expr(f"slice(_all, 1, cast(size(_all) * {100 - percent} div 100 + 1 as int))")
    rarest = saved(sorted_sets.select("class_id", "group", F.size("_all").alias("total"), F.posexplode(first).alias("place", "_one")).where("_one.holders > 1").select(
        "class_id", "group", F.col("_one.shingle").alias("shingle"), "total", (F.col("total") - F.col("place")).alias("rest")), "rarest-shingles")
    others = rarest.select("shingle", F.col("class_id").alias("b"), F.col("group").alias("_group"), F.col("total").alias("_total"), F.col("rest").alias("_rest"))
    enough = F.expr(f"{100 + percent} * least(rest, _rest) >= {percent} * (total + _total)")
    pairs = rarest.join(others, "shingle").where("class_id < b and group <> _group").where(enough).select(F.col("class_id").alias("a"), "b").distinct()
    return saved(_with_sets(pairs, sets).mapInArrow(_comparer(percent), "a long, b long, linked boolean")
                 .where("linked").select("a", "b"), "links-without-centre")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.frombuffer(x.as_py(), np.int64) for x in batch.column("shingles")]
        yield pa.RecordBatch.from_arrays([batch.column("class_id"), batch.column("group"), pa.array(found, pa.list_(pa.int64()))],
                                         names=["class_id", "group", "shingles"])


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that only one of two sets has, and the size of the second set."""
    for batch in batches:
        found = [np.setxor1d(np.frombuffer(x.as_py(), np.int64), np.frombuffer(y.as_py(), np.int64), assume_unique=True)
                 for x, y in zip(batch.column("left"), batch.column("right"))]
        totals = pa.array([len(y.as_py()) // 8 for y in batch.column("right")], pa.int64())
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("a", "b", "group", "outside")), totals, pa.array(found, pa.list_(pa.int64()))],
                                         names=["a", "b", "group", "outside", "total", "shingles"])


def _set_writer(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_shingles(text.as_py(), shingle_words).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])
    return run


def _comparer(percent: int):
    """Keeps linked pairs, and pairs no further apart than two links in a row can reach."""
    def similarity(left: bytes, right: bytes) -> tuple[int, int]:
        a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
        if 100 * min(len(a), len(b)) < (2 * percent - 100) * max(len(a), len(b)):
            return -1, 1
        common = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * common, len(a) + len(b) - common

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [similarity(x.as_py(), y.as_py()) for x, y in zip(batch.column("left"), batch.column("right"))]
            linked = pa.array([common >= percent * union for common, union in found], pa.bool_())
            near = pa.array([common >= (2 * percent - 100) * union for common, union in found], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), linked], names=["a", "b", "linked"]).filter(near)
    return run
