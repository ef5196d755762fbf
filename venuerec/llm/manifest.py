"""A Merkle manifest of a dataset: one root hash per group of rows and one for all.

Every row is a leaf.  Within a group, runs of neighbouring nodes become the slots of
one parent: an aggregate with one condition per slot spreads a run over columns.
Their concatenation is hashed to the parent, and leaving out a node's own slot gives
its siblings.  The groups' roots are the leaves of one more tree.

A row's siblings on the way up prove that it belongs to the root: hashing the row
again and folding them in must give the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec.llm.scratch import Scratch
from venuerec.operators.ranking import dense_row_ids

FANOUT = 3
NULL_FIELD = "-"
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*fields: Column) -> Column:
    """Hexadecimal SHA-256 of a row: each field as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit(NULL_FIELD))
                             for t in texts)), 256)


def _slots(fanout: int) -> list[str]:
    return [f"slot_{i}" for i in range(fanout)]


def _joined(slots: list[str]) -> Column:
    """The digests of consecutive slots in one string; the empty slots of a short run add nothing."""
    return F.concat_ws("", *slots) if slots else F.lit("")


def _grow(scratch: Scratch, nodes: DataFrame, largest: int, fanout: int) -> list[DataFrame]:
    """The levels of many trees at once, from (tree, place, nodes_of_tree, digest) leaves up to the roots.

    A tree that is down to one node is finished and has no row in the levels above.
    """
    levels = [nodes]
    while largest > 1:
        children = levels[-1].where("nodes_of_tree > 1")
        slot = F.col("place") % fanout
        parents = (children.groupBy("tree", F.floor(F.col("place") / fanout).alias("parent"))
                   .agg(F.first("nodes_of_tree").alias("children"),
                        *(F.max(F.when(slot == i, F.col("digest"))).alias(name) for i, name in enumerate(_slots(fanout)))))
        levels.append(scratch.write(parents.select(
            "tree", F.col("parent").alias("place"), F.ceil(F.col("children") / fanout).alias("nodes_of_tree"),
            F.sha2(_joined(_slots(fanout)), 256).alias("digest"), *_slots(fanout))))
        largest = -(-largest // fanout)
    return levels


def _with_steps(levels: list[DataFrame], fanout: int) -> DataFrame:
    """The leaves with ``steps``: what stands before and after them and each ancestor in its run, lowest first."""
    place = F.col("place") % fanout
    upper = [f"upper_{name}" for name in _slots(fanout)]
    before = F.coalesce(*(F.when(place == i, _joined(upper[:i])) for i in range(fanout)))
    after = F.coalesce(*(F.when(place == i, _joined(upper[i + 1:])) for i in range(fanout)))
    none = F.array().cast(STEPS)
    found = levels[-1].withColumn("steps", none)
    for nodes in reversed(levels[:-1]):
        parents = found.select("tree", F.col("place").alias("parent"), F.col("steps").alias("above"),
                               *(F.col(a).alias(b) for a, b in zip(_slots(fanout), upper)))
        steps = F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), "above")
        found = (nodes.withColumn("parent", F.floor(F.col("place") / fanout)).join(parents, ["tree", "parent"], "left")
                 .select(*nodes.columns, F.coalesce(steps, none).alias("steps")))
    return found


def merkle_proofs(rows: DataFrame, group: str, order: str, digest: str, fanout: int = FANOUT) -> DataFrame:
    """The rows with ``subroot``, ``root`` and the ``steps`` that prove each of them.

    ``digest`` names the column of row hashes.  Groups are ordered by name and rows by
    ``order``, null first; rows that tie there are ordered by digest, so the hashes
    depend on the rows alone.  An empty table gives no rows.  Every column of ``rows``
    is carried along, whatever its name, but ``subroot``, ``root`` and ``steps``, which
    are replaced.

    The levels of the trees are written to the work folder, where the result reads them.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    hashed = scratch.write(rows.select(F.struct("*").alias("row"), F.col(group).alias("name"),
                                       F.col(order).alias("rank"), F.col(digest).alias("digest")))
    numbered = dense_row_ids(hashed, [F.asc("name"), F.asc("rank"), F.asc("digest")])
    groups = scratch.write(numbered.groupBy("name").agg(F.min("id").alias("first"), F.count("*").alias("rows")))
    trees = dense_row_ids(groups, [F.asc("first")], "tree").select(
        "tree", "first", F.col("rows").alias("nodes_of_tree"), F.col("name").alias("tree_name"))
    largest, n_trees = groups.agg(F.coalesce(F.max("rows"), F.lit(0)), F.count("*")).first()
    leaves = numbered.join(trees, F.col("name").eqNullSafe(F.col("tree_name"))).select(
        "tree", (F.col("id") - F.col("first")).alias("place"), "nodes_of_tree", "digest", "row")
    levels = _grow(scratch, leaves, largest, fanout)

    subroots = reduce(DataFrame.unionByName, (level.where("nodes_of_tree = 1").select("tree", "digest") for level in levels))
    top = scratch.write(subroots.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"),
                                        F.lit(n_trees).cast("bigint").alias("nodes_of_tree"), "digest"))
    top_levels = _grow(scratch, top, n_trees, fanout)
    root = top_levels[-1].select("digest").first()
    of_tree = scratch.write(_with_steps(top_levels, fanout).select(
        (F.col("place") + 1).alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("top_steps")))
    scratch.drop(hashed, groups, top)
    carried = [F.col("row")[name].alias(name) for name in rows.columns if name not in ("subroot", "root", "steps")]
    return _with_steps(levels, fanout).join(of_tree, "tree").select(
        *carried, "subroot", F.lit(root and root[0]).alias("root"), F.concat("steps", "top_steps").alias("steps"))


def siblings_digest(steps: Column) -> Column:
    """Hash of all siblings, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(digest: Column, steps: Column) -> Column:
    """The root that a row of this digest would have beside the given siblings."""
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
