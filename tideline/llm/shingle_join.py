"""Near duplicates by an exact Jaccard join of n-gram sets in prefix trees.

Two documents link when their sets of word n-grams have a Jaccard similarity of at least
``SIMILAR_PERCENT`` percent.  The steps, each exact:

1. Sets are told apart by a hash, so exact copies are one set from here on.
2. A set is dropped when too few of the n-grams at its start, in one global order, occur in
   any other set: any similar set would have to share more of them.
3. The n-grams of the rest are counted and put in a new global order, rarest first.  N-grams
   of one set only can be left out; a set that keeps too few is dropped.
4. Sets that start alike are joined in a prefix tree, which links most copies cheaply.
5. Similar sets share one of their rarest n-grams.  The sets of each such n-gram that are
   not all linked yet are compared in prefix trees.

A group of sets that exceeds a block is split into blocks, and step 5 compares every pair of
them, so no task gathers an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.components import connected_components
from tideline.llm.shingles import set_hash, shingle_sets
from tideline.llm.staging import stage

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Texts whose sets a task holds at a time.
SLICE_TEXTS = 512
#: Sets compared in one prefix tree.
BLOCK_SETS = 256
#: Bounds the broadcast that thins out texts before they are shuffled.
KEY_GROUPS = 1 << 20


def least_overlap(size):
    """The n-grams that a set of this size shares with any similar one."""
    return -(-SIMILAR_PERCENT * size // 100)


def spare(size):
    """How many n-grams the start of a set is longer than one common n-gram needs."""
    return size // 16


def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for start in range(0, len(rows), SLICE_TEXTS):
            yield rows.iloc[start:start + SLICE_TEXTS]


def set_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first n-grams of each row's set, in the order of their hashes."""
    for rows in slices(batches):
        sets = list(shingle_sets(rows["text"], SHINGLE_WORDS))
        yield pd.DataFrame({
            "set_key": [set_hash(s) for s in sets],
            "start": [s[:len(s) - least_overlap(len(s)) + 1 + spare(len(s))].view(np.int64) for s in sets]})


def set_sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in slices(batches):
        sets = list(shingle_sets(rows["text"], SHINGLE_WORDS))
        yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "row_key": rows["row_key"],
                            "set_key": [set_hash(s) for s in sets], "n_shingles": [len(s) for s in sets]})


def whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in slices(batches):
        sets = list(shingle_sets(rows["text"], SHINGLE_WORDS))
        yield pd.DataFrame({"set_key": [set_hash(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]})


def similar_pairs(sets: list[np.ndarray], sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the sets similar to it, by one walk through the prefix tree of all.

    ``sets`` are in one global order.  ``sizes`` count also n-grams that were left out because no
    other set has them.  Sorted sets form the tree: sets below a node are neighbours.  The
    overlaps of all sets with the path to a node are computed once for everything below it,
    and sets that cannot reach the needed overlap below a node are not followed there.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].tobytes())
    lengths = np.array([len(sets[i]) for i in order])
    shared = [0]
    for a, b in zip(order, order[1:]):
        n = min(len(sets[a]), len(sets[b]))
        differ = np.flatnonzero(sets[a][:n] != sets[b][:n])
        shared.append(int(differ[0]) if len(differ) else n)
    shared.append(0)
    vocabulary, columns = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(s) for s in sets])
    columns = np.split(columns, ends[:-1])
    holds = np.zeros((len(vocabulary), len(sets)), dtype=np.uint8)
    for i, c in enumerate(columns):
        holds[c, i] = 1

    def needed(others: np.ndarray, size: int) -> np.ndarray:
        total = sizes[others] + size
        return -(-SIMILAR_PERCENT * total // (100 + SIMILAR_PERCENT))

    # (depth, sets followed below this node, their overlaps with the path to it)
    path = [(0, np.arange(len(sets)), np.zeros(len(sets), dtype=np.int64))]
    for at, i in enumerate(order):
        while path[-1][0] > shared[at]:
            path.pop()
        depth, follow, overlap = path[-1]
        fork = shared[at + 1]
        if fork > depth:
            overlap = overlap + holds[columns[i][depth:fork]][:, follow].sum(axis=0, dtype=np.int64)
            end = at + 1
            while end < len(order) and shared[end] >= fork:
                end += 1
            below = order[at:end]
            reach = overlap + lengths[at:end].max() - fork
            open_ = reach >= needed(follow, sizes[below].min())
            follow, overlap, depth = follow[open_], overlap[open_], fork
            path.append((depth, follow, overlap))
        overlap = overlap + holds[columns[i][depth:]][:, follow].sum(axis=0, dtype=np.int64)
        yield i, follow[overlap >= needed(follow, sizes[i])]


def joined(group: pd.DataFrame) -> pd.DataFrame:
    """The sets of one group with ``root``, the smallest key among those they are linked to."""
    group = group.drop_duplicates("set_key").sort_values("set_key", ignore_index=True)
    parent = list(range(len(group)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, others in similar_pairs(group["shingles"].tolist(), group["n_shingles"].to_numpy()):
        for j in others.tolist():
            a, b = root(i), root(j)
            parent[max(a, b)] = min(a, b)
    keys = group["set_key"].to_numpy()
    return pd.DataFrame({"set_key": keys, "root": keys[[root(i) for i in range(len(keys))]]})


JOINED = "set_key long, root long"


def in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Add ``blocks``, the number of blocks that the group ``key`` needs, and the row's ``block``."""
    counts = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"))
    return rows.join(counts, key).withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))


def candidate_sets(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """``set_key``, ``n_shingles`` and ordered ``shingles`` of the sets that may have a similar one."""
    starts = rows.select("text").mapInPandas(set_starts, "set_key long, start array<long>")
    alone = (starts.select("set_key", F.explode("start").alias("shingle"))
             .groupBy("shingle").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("other"))
             .where("set_key = other").groupBy("set_key").agg(F.count(F.lit(1)).alias("alone")))
    distinct = sizes.groupBy("set_key").agg(F.min("row_key").alias("row_key"), F.min("n_shingles").alias("n_shingles"))
    least = percent_of(F.col("n_shingles"))
    length = F.col("n_shingles") - least + 1 + F.floor(F.col("n_shingles") / 16)
    left = stage(distinct.where("n_shingles > 0").join(alone, "set_key", "left")
                 .where(length - F.coalesce("alone", F.lit(0)) >= F.floor(least / 16) + 1)
                 .select("row_key", "set_key", "n_shingles"), "candidates")

    # Few rows are left. At most KEY_GROUPS groups of keys are broadcast, to shuffle fewer texts.
    group = F.pmod("row_key", F.lit(KEY_GROUPS)).alias("key_group")
    wanted = (rows.withColumn("key_group", group)
              .join(F.broadcast(left.select(group).distinct()), "key_group", "left_semi")
              .join(left.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]))
    sets = stage(wanted.select("text").mapInPandas(whole_sets, "set_key long, shingles array<long>"), "shingles")
    # Both sides of the join below read the same rows and columns, so Spark shuffles them once.
    held = (sets.where("set_key IS NOT NULL").select("set_key", F.explode("shingles").alias("shingle"))
            .repartition("shingle"))
    common = (held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("set_key").alias("one"),
                                          F.max("set_key").alias("other"))
              .where("one < other").select("shingle", "n"))
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("n", "shingle"))), lambda x: x["shingle"])
    return (held.join(common, "shingle").groupBy("set_key").agg(ordered.alias("shingles"))
            .join(left.select("set_key", "n_shingles"), "set_key").where(F.size("shingles") >= least))


def percent_of(size: Column) -> Column:
    """``least_overlap`` as a column."""
    return F.ceil(F.lit(SIMILAR_PERCENT) * size / 100)


def linked_sets(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the sets that are linked to others."""
    # Copies with few changes mostly start with the same n-gram.
    starting = sets.withColumn("first", F.col("shingles")[0])
    once = stage(in_blocks(starting, "first").groupBy("first", "block").applyInPandas(joined, JOINED), "links")
    roots = starting.join(once.where("set_key = root").select("set_key"), "set_key")
    twice = stage(in_blocks(roots, "first").groupBy("first", "block").applyInPandas(joined, JOINED)
                  .select(F.col("set_key").alias("root"), F.col("root").alias("top")), "links")
    tops = stage(once.join(twice, "root").select("set_key", "top"), "tops")

    # The rarest n-grams of a set, less those that no other set has.
    rarest = F.size("shingles") - percent_of(F.col("n_shingles")) + 1
    rare = (sets.select("set_key", F.explode(F.slice("shingles", F.lit(1), rarest.cast("int"))).alias("shingle"))
            .join(tops, "set_key"))
    # Groups with the same smallest top mostly hold the same sets, so they are compared as one.
    open_ = (rare.groupBy("shingle").agg(F.min("top").alias("group"), F.max("top").alias("last"))
             .where("group != last").select("shingle", "group"))
    members = stage(rare.join(open_, "shingle").select("group", "set_key").distinct(), "groups")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (in_blocks(members, "group").withColumn("other", other)
             .select("set_key", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .join(sets, "set_key"))
    rest = pairs.groupBy("group", "low", "high").applyInPandas(joined, JOINED).where("set_key != root").distinct()
    return connected_components(tops.select(F.col("set_key").alias("a"), F.col("top").alias("b"))
                                .unionByName(rest.select(F.col("set_key").alias("a"), F.col("root").alias("b"))))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents that are linked by near duplicates, one row per row of ``docs``.

    * ``doc_id``; ``row_key``, a hash of id and text;
    * ``n_shingles``: distinct n-grams of five words, or 1 for a shorter text;
    * ``component_id``: the smallest ``doc_id`` that links lead to, the row's own included;
    * ``kept_key``: the ``row_key`` of one row of the group, which has that id.

    Null texts and texts without words have no n-grams and link with nothing.  A null id takes
    part, but is only a ``component_id`` where the whole group has none.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(doc_id, text).alias("row_key"))
    sizes = stage(rows.mapInPandas(set_sizes, "doc_id long, row_key long, set_key long, n_shingles long"), "set-sizes")
    sets = stage(candidate_sets(rows, sizes), "sets")
    linked = stage(linked_sets(sets), "linked-sets")
    alone = F.when(F.col("n_shingles") == 0, F.col("row_key")).otherwise(F.coalesce("component", "set_key"))
    labelled = (sizes.join(linked, F.col("set_key") == F.col("node"), "left")
                .select("doc_id", "row_key", "n_shingles", (F.col("n_shingles") == 0).alias("empty"), alone.alias("label")))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key")))
    groups = labelled.groupBy("empty", "label").agg(first.alias("first"))
    return (labelled.join(groups, ["empty", "label"])
            .select("doc_id", "row_key", "n_shingles", F.col("first.doc_id").alias("component_id"),
                    F.col("first.row_key").alias("kept_key")))
