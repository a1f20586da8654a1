"""Record linkage: clusters of register records that may be one person.

Two records are linked when they share a blocking key (for example the
national id, or the full name with parents and birth date).  Clusters are the
connected components of these links.

Links are never expanded into all pairs: each key contributes a star, one
edge from its smallest record to every other record of the key.  The
components of that edge list are found with the Large-Star / Small-Star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014), alternating

* large-star: every node links each strictly larger neighbour to the
  smallest id of its neighbourhood, and
* small-star: every node links itself and each smaller neighbour to the
  smallest of those,

until the edge set stops changing.  Each step is a grouped minimum, a join
and a distinct, emitting at most one edge per existing edge, so a key shared
by a large share of all records costs one edge per record.  The rounds grow
with the logarithm of the component size (about a dozen for a chain of
twenty thousand records) and end with every component as a star around its
smallest id.  Each round's edges are written as a table in the shared
checkpoint folder and read back, which cuts the lineage and the plan and
lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popreg.session import materialise

MAX_ROUNDS = 1_000
#: Groups over which the neighbours of one node are dealt.
SALTS = 16


def memberships(records: DataFrame, id_col: str, keys: dict[str, Column]) -> DataFrame:
    """(id, key) rows for every non-null blocking key; keys are tagged by name."""
    parts = [records.select(F.col(id_col).alias("id"),
                            F.concat(F.lit(name + "\u0001"), expr).alias("key")).filter(F.col("key").isNotNull())
             for name, expr in keys.items()]
    m = parts[0]
    for p in parts[1:]:
        m = m.unionByName(p)
    m = m.distinct()
    linked = m.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= 2)
    return m.join(linked.select("key"), on="key", how="left_semi")


def star_edges(members: DataFrame) -> DataFrame:
    """Undirected edges (hi, lo), lo < hi: each key's smallest id to its other ids."""
    named = members.select(F.col("key").alias("u"), F.col("id").alias("v"))
    return (_with_minimum(named).filter(F.col("v") != F.col("m"))
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())


def _with_minimum(pairs: DataFrame) -> DataFrame:
    """(u, v, m) for every pair (u, v); m is the smallest v of u.

    The pairs of one u are dealt over ``SALTS`` groups: each finds its own
    minimum, at most ``SALTS`` minima of a u meet, and the result is joined
    back group by group.  So a u that holds a large share of all pairs is
    never gathered in one task.
    """
    dealt = pairs.withColumn("salt", F.pmod(F.hash("v"), F.lit(SALTS)))
    minima = (dealt.groupBy("u", "salt").agg(F.min("v").alias("m"))
              .withColumn("m", F.min("m").over(Window.partitionBy("u"))))
    return dealt.join(minima, on=["u", "salt"]).drop("salt")


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
            .unionByName(edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))))


def _large_star(edges: DataFrame) -> DataFrame:
    return (_with_minimum(_both_ways(edges)).filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # Edges run from the larger id to the smaller, so a node's smaller neighbours are its own edges.
    low = _with_minimum(edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
    moved = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
    return low.select(moved.alias("hi"), F.col("m").alias("lo")).distinct()


def components_of_edges(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, component) for every id with an edge, from edges (hi, lo) with lo < hi.

    ``component`` is the smallest id connected to ``id``; the smallest ids
    themselves have no row.  Runs until the edge set is stable;
    ``max_rounds`` only guards against a runaway loop and raises instead of
    returning partial components.
    """
    edges = materialise(edges.select("hi", "lo").distinct(), "link-edges")
    for _ in range(max_rounds):
        new = materialise(_small_star(_large_star(edges)), "link-edges")
        # One job tells whether any edge appeared or disappeared.
        diff = (new.withColumn("in_new", F.lit(True))
                .join(edges.withColumn("in_old", F.lit(True)), on=["hi", "lo"], how="full_outer")
                .filter(F.col("in_new").isNull() | F.col("in_old").isNull()))
        moved = diff.limit(1).count()
        edges = new
        if not moved:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(members: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, component) for every id of ``members``; component is the smallest connected id."""
    members = materialise(members.select("id", "key"), "link-members")
    lows = components_of_edges(star_edges(members), max_rounds)
    return (members.select("id").distinct().join(lows, on="id", how="left")
            .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component")))


def clusters(members: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, cluster_id, cluster_size) for every record in a cluster of two or more."""
    comp = connected_components(members, max_rounds)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, on="component").select("id", F.col("component").alias("cluster_id"), "cluster_size")
