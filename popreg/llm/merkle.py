"""Merkle manifest of a dataset: one hash for all rows, and a short proof for each.

Every row becomes a leaf, the SHA-256 of its fields.  The leaves of a group
(a source) stand in key order; every ``FANOUT`` consecutive nodes become the
hash of their concatenation until one, the group's root, is left.  The group
roots, in order of their names, are hashed likewise to the dataset's root.
A row's proof is its siblings on every level: whoever holds the row and the
proof can recompute the root and so show that the row is unchanged.

Each level is one window over runs of ``FANOUT`` nodes: lag and lead columns at
the fixed offsets 1 to ``FANOUT - 1``, masked by a node's slot in its run and by
the run's length, are its siblings, and the first child's row hashes the
parent.  Places in a group come from one distributed sort and the row counts of
its partitions, so a group that holds a large share of all rows is never
gathered in one task.  Proofs are handed down from parents to children,
so the upper part of a proof is built once for all rows below it.

Defined results for odd input: a null field is ``-``, so it differs from an
empty one; a null group is a group of its own and comes first; rows with the
same key stand in order of their leaves, null keys first; equal rows are
leaves of their own with the same result up to their place; an empty table has
no rows and no root; columns that are not fields are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popreg.session import materialise

FANOUT = 16
_STEP = "struct<left:string,right:string>"


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf(fields: Sequence[Column]) -> Column:
    """Hash of a row's fields, each as its length in bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return _sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree``, from 0, and the tree's ``size``."""
    # Written once: sorting again could cut the rows into other partitions.
    ordered = materialise(rows.orderBy("tree", *order).withColumn("part", F.spark_partition_id()), "manifest-order")
    counts = ordered.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    parts = Window.partitionBy("tree")
    before = F.sum("n").over(parts.orderBy("part")) - F.col("n")
    starts = counts.select("tree", "part", before.alias("start"), F.sum("n").over(parts).alias("size"))
    number = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return (ordered.withColumn("number", number).join(starts, on=["tree", "part"])
            .withColumn("place", F.col("start") + F.col("number")).drop("part", "number", "start"))


def _runs(nodes: DataFrame) -> tuple[DataFrame, Column, Column]:
    """The nodes with their ``run`` and ``slot``, and the hashes to the left and right of each in its run."""
    run = F.floor(F.col("place") / FANOUT)
    rows = nodes.withColumn("run", run).withColumn("slot", (F.col("place") % FANOUT).cast("int"))
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("run") * FANOUT)
    window = Window.partitionBy("tree", "run").orderBy("slot")
    left = [F.when(F.col("slot") >= k, F.lag("node", k).over(window)) for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(F.col("slot") + k < length, F.lead("node", k).over(window)) for k in range(1, FANOUT)]
    return rows, F.concat_ws("", *left), F.concat_ws("", *right)


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: the first child of each run hashes it.  The root of a finished tree is handed on."""
    rows, _, right = _runs(nodes)
    found = rows.withColumn("right", right).filter("slot = 0")
    node = F.when(F.col("size") == 1, F.col("node")).otherwise(_sha256(F.concat("node", "right")))
    return found.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"),
                        node.alias("node"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the trees, from the given nodes to one root for each tree."""
    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(materialise(_parents(levels[-1].select("tree", "place", "size", "node")), "manifest-level"))
        largest = -(-largest // FANOUT)
    return levels


def _hand_down(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest nodes with their ``path``, the siblings on every level upwards.

    ``roots`` has each tree's further columns and the ``path`` above its root.
    """
    kept = [c for c in roots.columns if c not in ("tree", "path")]
    found = levels[-1].join(roots, on="tree")
    for nodes in reversed(levels[:-1]):
        rows, left, right = _runs(nodes)
        own = rows.withColumn("own", F.when(F.col("size") > 1, F.array(F.struct(left.alias("left"), right.alias("right"))))
                              .otherwise(F.array().cast(f"array<{_STEP}>")))
        above = found.select("tree", F.col("place").alias("run"), F.col("path").alias("above"), *kept)
        found = (own.join(above, on=["tree", "run"]).withColumn("path", F.concat("own", "above"))
                 .drop("own", "above", "run", "slot"))
    return found


def manifest(docs: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "source",
             received: Mapping[str, Column] | None = None) -> DataFrame:
    """(key, leaf, subroot, root, proof_sha256, folded_root, verified) for every row.

    ``received`` gives fields of a copy of the rows that is to be checked:
    ``folded_root`` is the root recomputed from the copy's leaf and the
    original proof, and ``verified`` says whether it equals ``root``.
    Without it the rows themselves are checked.
    """
    own = [F.col(f) for f in fields]
    copied = [(received or {}).get(f, F.col(f)) for f in fields]
    # A mark before every name keeps the null group apart and first.
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                         F.col(key).alias("key"), leaf(own).alias("node"), leaf(copied).alias("copy"))
    levels = _levels(_placed(leaves, ["key", "node", "copy"]))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    upper = _levels(_placed(subroots, ["name"]))
    top = upper[-1].select("tree", F.col("node").alias("root"), F.array().cast(f"array<{_STEP}>").alias("path"))
    roots = _hand_down(upper, top).select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "path")
    found = _hand_down(levels, roots)
    proof = F.array_join(F.transform("path", lambda s: F.concat(s.left, s.right)), "")
    folded = F.aggregate("path", F.col("copy"), lambda node, s: _sha256(F.concat(s.left, node, s.right)))
    return found.select(F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root",
                        _sha256(proof).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
