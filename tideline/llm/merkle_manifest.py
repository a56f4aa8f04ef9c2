"""A hash tree over a dataset, and proofs that single rows belong to it.

Each source has a tree whose leaves are its rows' digests in id order.  Three consecutive
nodes (fewer at the end) make one of the next level, until one remains, the subroot.  The
subroots, in the order of their sources, are the leaves of a last tree, which gives the root.

Rows are proved in partitions of neighbouring leaves.  A partition first lists the tree nodes
that it can neither hold nor derive, each once however many of its rows need it.  These are
fetched in one join.  The nodes that several rows share are then derived once, and every
row's own proof is read off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.joins import bounded_broadcast
from tideline.llm.ordering import with_position
from tideline.llm.staging import stage

ARITY = 3
#: Levels of a tree that are built in one group; rows are proved in partitions of as many leaves.
BLOCK_LEVELS = 7
BLOCK_LEAVES = ARITY ** BLOCK_LEVELS
#: The tree over the subroots; the trees of sources count from 0.
TOP = -1
NODE = "tree long, leaves long, level int, place long, digest string"
#: Stands for the row's own node in a step of its proof.
OWN = "_"
PLACE = ["_tree", "_trees", "_leaves", "_place", "_digest"]


class Manifest(NamedTuple):
    """``leaves`` are the rows with their places in the trees, ``nodes`` all digests (columns of ``NODE``)."""
    leaves: DataFrame
    nodes: DataFrame


def row_digest(*columns: Column | str) -> Column:
    """One digest of several values: each as ``-`` if null, else its UTF-8 length, a colon and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def joint_digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def width(leaves: int, level: int) -> int:
    """How many nodes a tree has on a level."""
    return -(-leaves // ARITY ** level)


def runs(places: set[int], nodes: int) -> Iterator[range]:
    """The runs of nodes that make one node of the next level, for all nodes at ``places``."""
    for first in {p - p % ARITY for p in places}:
        yield range(first, min(first + ARITY, nodes))


def nodes_above(group: pd.DataFrame) -> pd.DataFrame:
    """The nodes above a group of neighbouring nodes, up to ``BLOCK_LEVELS`` levels higher."""
    group = group.sort_values("place")
    tree, leaves, level, first = (int(group[c].iloc[0]) for c in ("tree", "leaves", "level", "place"))
    digests, out = group["digest"].tolist(), []
    for above in range(level + 1, level + 1 + BLOCK_LEVELS):
        if width(leaves, above - 1) == 1:
            break
        digests = [joint_digest(digests[i:i + ARITY]) for i in range(0, len(digests), ARITY)]
        first //= ARITY
        out += [(tree, leaves, above, first + i, d) for i, d in enumerate(digests)]
    return pd.DataFrame(out, columns=["tree", "leaves", "level", "place", "digest"])


def all_nodes(leaves: DataFrame) -> DataFrame:
    """The nodes of the trees over ``leaves`` (columns of ``NODE``), leaves included."""
    nodes, level, open_ = leaves, 0, leaves.where("leaves > 1")
    while not open_.isEmpty():
        block = F.floor(F.col("place") / BLOCK_LEAVES)
        added = stage(open_.groupBy("tree", block).applyInPandas(nodes_above, NODE), "nodes")
        nodes, level = nodes.unionByName(added), level + BLOCK_LEVELS
        open_ = added.where((F.col("level") == level) & (F.col("leaves") > ARITY ** level))
    return nodes


def build_manifest(rows: DataFrame, leaf: str = "leaf", tree: str = "source", order: str = "doc_id") -> Manifest:
    """The hash trees over a narrow table, whose column ``leaf`` holds each row's digest (see ``row_digest``).

    Leaves of one tree ascend by ``order``, nulls first, then by digest, so repeated rows are a
    leaf each.  Trees ascend by name in UTF-8, null first.  An empty table has no nodes.
    """
    rows = stage(rows, "digests")
    placed = with_position(rows, F.col(tree).asc(), F.col(order).asc(), F.col(leaf).asc())
    sizes = placed.groupBy(F.col(tree).alias("_name")).agg(F.min("position").alias("_first"),
                                                           F.count(F.lit(1)).alias("_leaves"))
    trees = with_position(stage(sizes, "trees"), F.col("_name").asc()).withColumnRenamed("position", "_tree")
    n_trees = F.lit(trees.count()).cast("long")
    leaves = stage(placed.join(bounded_broadcast(trees), F.col(tree).eqNullSafe(F.col("_name")))
                   .select(*rows.columns, "_tree", n_trees.alias("_trees"), "_leaves",
                           (F.col("position") - F.col("_first")).alias("_place"), F.col(leaf).alias("_digest")), "leaves")
    level = F.lit(0).alias("level")
    nodes = all_nodes(leaves.select(F.col("_tree").alias("tree"), F.col("_leaves").alias("leaves"), level,
                                    F.col("_place").alias("place"), F.col("_digest").alias("digest")))
    subroots = nodes.where(F.pow(F.lit(float(ARITY)), "level") >= F.col("leaves"))
    top = all_nodes(stage(subroots.select(F.lit(TOP).cast("long").alias("tree"), n_trees.alias("leaves"), level,
                                          F.col("tree").alias("place"), "digest"), "subroots"))
    return Manifest(leaves, nodes.unionByName(top))


def missing(places: set[int], leaves: int) -> Iterator[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the leaves at ``places``, give the tree's root."""
    level = 0
    while (nodes := width(leaves, level)) > 1:
        for run in runs(places, nodes):
            yield from ((level, p) for p in run if p not in places)
        places, level = {p // ARITY for p in places}, level + 1


def missing_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each partition of leaves has to fetch, from its own tree and from the one over the subroots."""
    for rows in batches:
        out = []
        for tree, block, leaves, trees, places in rows.itertuples(index=False):
            out += [(tree, block, tree, *node) for node in missing(set(places.tolist()), leaves)]
            out += [(tree, block, TOP, *node) for node in missing({tree}, trees)]
        yield pd.DataFrame(out, columns=["for_tree", "for_block", "tree", "level", "place"])


def derive(places: set[int], known: dict[tuple[int, int], str], leaves: int) -> tuple[dict[int, str], str]:
    """The steps from each leaf at ``places`` to the root, and the root.

    ``known`` holds the digests of these leaves and of all ``missing`` nodes.  A step has the
    digests of one run in order, with ``OWN`` in place of the row's own node, and ends in a slash.
    """
    levels, level = [], 0
    while (nodes := width(leaves, level)) > 1:
        steps = {}
        for run in runs(places, nodes):
            digests = [known[level, p] for p in run]
            known[level + 1, run[0] // ARITY] = joint_digest(digests)
            steps |= {p: "".join([*digests[:i], OWN, *digests[i + 1:], "/"]) for i, p in enumerate(run)}
        levels.append(steps)
        places, level = {p // ARITY for p in places}, level + 1
    above = {0: ""}
    for steps in reversed(levels):
        above = {p: step + above[p // ARITY] for p, step in steps.items()}
    return above, known[level, 0]


def own_proofs(rows: pa.Table, fetched: pa.Table) -> pa.Table:
    """Proofs of one partition's rows."""
    tree, trees, leaves = (rows[c][0].as_py() for c in ("_tree", "_trees", "_leaves"))
    places = rows["_place"].to_pylist()
    known: dict[int, dict] = {tree: {(0, p): d for p, d in zip(places, rows["_digest"].to_pylist())}, TOP: {}}
    for node in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place", "digest"))):
        known[node[0]][node[1:3]] = node[3]
    steps, subroot = derive(set(places), known[tree], leaves)
    known[TOP][0, tree] = subroot
    above, root = derive({tree}, known[TOP], trees)
    added = {"subroot": [subroot] * len(rows), "root": [root] * len(rows), "proof": [steps[p] + above[tree] for p in places]}
    rows = rows.drop_columns(PLACE)
    for name, values in added.items():
        rows = rows.append_column(name, pa.array(values, pa.string()))
    return rows


def prove(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to all or some leaves of a manifest.

    A proof is as long as the trees are high, and enough to check the row without the rest
    of the dataset (see ``folded``).
    """
    block = F.floor(F.col("_place") / BLOCK_LEAVES).alias("_block")
    partitions = leaves.groupBy("_tree", block).agg(F.first("_leaves"), F.first("_trees"), F.collect_list("_place"))
    wanted = stage(partitions.mapInPandas(
        missing_nodes, "for_tree long, for_block long, tree long, level int, place long"), "missing-nodes")
    fetched = nodes.join(bounded_broadcast(wanted), ["tree", "level", "place"])
    schema = leaves.drop(*PLACE).schema
    for name in ("subroot", "root", "proof"):
        schema = schema.add(name, "string")
    return leaves.groupBy("_tree", block).cogroup(fetched.groupBy("for_tree", "for_block")).applyInArrow(own_proofs, schema)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest gives with its proof; the dataset's own if nothing was changed."""
    steps = F.filter(F.split(proof, "/"), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(OWN), node), 256))


def check_copies(docs: DataFrame, copied_text: str, doc_id: str = "doc_id", source: str = "source",
                 fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars"), text: str = "text") -> DataFrame:
    """Whether copies of the documents' texts still belong to the dataset that ``docs`` is.

    One row per row of ``docs``, with its id, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (a digest of all digests in the proof), ``folded_root``, which the copy gives with that
    proof, and ``verified``, whether this is the root.  Nulls in any column are values of their own.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                       row_digest(*fields, text).alias("leaf"), row_digest(*fields, copied_text).alias("copy_leaf"))
    proved = prove(*build_manifest(rows))
    siblings = F.translate("proof", f"{OWN}/", "")
    return (proved.withColumn("folded_root", folded(F.col("copy_leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
