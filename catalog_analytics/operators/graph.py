"""Graph walks expressed as iterated joins.

* ``follow_to_root``   -- follow one outgoing pointer per node to the end of
  the chain, by pointer doubling: after round ``i`` every node points
  ``2**i`` hops ahead, so a chain of length ``d`` takes ``log2(d)`` rounds.
  Nodes on or leading into a loop never reach an end and are reported as such.
* ``ancestor_pairs``   -- every (node, ancestor) pair met walking pointers,
  breadth-first, stopping before a node repeats.
* ``connected_components`` -- undirected components by minimum-label
  propagation with pointer jumping; the label of a component is its smallest
  node.
* ``evaluate_dag_bottom_up`` -- a value per node computed from its children's
  values, one level per round; nodes that reach a loop stay unresolved.

Every round ends in a reliable checkpoint so the plan does not grow, and a lost
executor recomputes at most one round. The driver only counts rows between
rounds; no table data reaches it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .checkpoint import cut_lineage


def follow_to_root(df: DataFrame, node: str = "node", nxt: str = "next") -> DataFrame:
    """Walk ``node -> next`` pointers to the last node of each chain.

    ``df`` has one row per node; ``next`` is NULL at the end of a chain. A
    ``next`` that names no node is treated as a chain end in its own right.
    Returns ``(node, root, hops)`` for every node of ``df``: ``root`` is the
    node where the walk stops and ``hops`` the links followed (0 at an end).
    Both are NULL when the walk runs into a loop.
    """
    edges = df.select(F.col(node).alias("node"), F.col(nxt).alias("next")).dropDuplicates(["node"])
    ends = (edges.select(F.col("next").alias("node")).where(F.col("node").isNotNull())
            .join(edges.select("node"), "node", "left_anti").distinct()
            .select("node", F.lit(None).cast(edges.schema["next"].dataType).alias("next")))
    nodes = edges.unionByName(ends)
    state = nodes.select(
        "node",
        F.coalesce(F.col("next"), F.col("node")).alias("anc"),
        F.when(F.col("next").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("hops"),
        F.col("next").isNull().alias("done"))
    state = cut_lineage(state)
    jump = 1
    finish_after_next = False
    while True:
        undone = state.where(~F.col("done")).count()
        if undone == 0 or finish_after_next:
            break
        if undone <= jump:
            # Every finite chain still open is at most ``undone + jump`` long,
            # which the next doubling covers; what stays open after it loops.
            finish_after_next = True
        t = state.select(F.col("node").alias("t_node"), F.col("anc").alias("t_anc"),
                         F.col("hops").alias("t_hops"), F.col("done").alias("t_done"))
        stepped = (state.join(t, state["anc"] == t["t_node"], "left")
                   .select("node",
                           F.when(F.col("done"), F.col("anc")).otherwise(F.col("t_anc")).alias("anc"),
                           F.when(F.col("done"), F.col("hops"))
                           .otherwise(F.col("hops") + F.col("t_hops")).alias("hops"),
                           (F.col("done") | F.col("t_done")).alias("done")))
        state = cut_lineage(stepped)
        jump *= 2
    result = state.select(
        "node",
        F.when(F.col("done"), F.col("anc")).alias("root"),
        F.when(F.col("done"), F.col("hops")).alias("hops"))
    return result.join(edges.select("node"), "node", "left_semi")


def ancestor_pairs(df: DataFrame, node: str = "node", nxt: str = "next") -> DataFrame:
    """All ``(node, ancestor, dist)`` pairs reached by walking ``next`` pointers.

    Each node is its own ancestor at distance 0. The walk stops at a NULL
    ``next``, at a ``next`` that names no node, or before revisiting a node, so
    every node on a loop is an ancestor of every node on that loop. One state
    table holds the pairs found so far, flagging the newest ones; each round
    extends only those and is checkpointed once.
    """
    edges = df.select(F.col(node).alias("node"), F.col(nxt).alias("next")).dropDuplicates(["node"])
    known = edges.select(F.col("node").alias("next"))
    links = edges.where(F.col("next").isNotNull()).join(known, "next", "left_semi") \
        .select(F.col("node").alias("anc"), F.col("next").alias("up"))
    state = cut_lineage(edges.select("node", F.col("node").alias("anc"), F.lit(0).alias("dist"),
                                     F.lit(True).alias("fresh")))
    while True:
        step = (state.where("fresh").join(links, "anc")
                .select("node", F.col("up").alias("anc"), (F.col("dist") + 1).alias("dist"))
                .join(state.select("node", "anc"), ["node", "anc"], "left_anti")
                .dropDuplicates(["node", "anc"])
                .withColumn("fresh", F.lit(True)))
        state = cut_lineage(state.withColumn("fresh", F.lit(False)).unionByName(step))
        if state.where("fresh").limit(1).count() == 0:
            break
    return state.drop("fresh")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    ``nodes`` holds a ``node`` column; ``edges`` hold ``src`` and ``dst``.
    Endpoints missing from ``nodes`` are added. Returns ``(node, label)``.
    Each round takes the minimum label over a node's neighbours (combined
    map-side, so hub nodes do not concentrate a shuffle) and then jumps each
    label to its own label, which halves chain lengths.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = cut_lineage(both)
    all_nodes = (nodes.select(F.col(node).alias("node")).where(F.col("node").isNotNull())
                 .unionByName(both.select(F.col("a").alias("node"))).distinct())
    labels = cut_lineage(all_nodes.select("node", F.col("node").alias("label")))
    while True:
        offers = (both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("nl").alias("nl")))
        relaxed = (labels.join(offers, "node", "left")
                   .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jumped = (relaxed.alias("x").join(relaxed.alias("y"), F.col("x.label") == F.col("y.node"), "left")
                  .select(F.col("x.node").alias("node"),
                          F.least(F.col("x.label"), F.coalesce(F.col("y.label"), F.col("x.label"))).alias("label")))
        jumped = cut_lineage(jumped)
        changed = (jumped.join(labels.select("node", F.col("label").alias("old")), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels


def evaluate_dag_bottom_up(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Resolve a value per node from its children, leaves first.

    ``nodes``: ``(node, base)``; ``edges``: ``(parent, child, weight)``, where a
    child missing from ``nodes`` counts as a leaf with base 0. A node's value is
    its base plus the sum of ``weight * value`` over its edges, and its depth is
    0 without children, else 1 plus the deepest child. Nodes that can reach a
    loop never resolve and get NULL value and depth. Returns ``(node, base, value, depth)``.
    One state table is updated and checkpointed once per level.
    """
    base = nodes.select("node", "base")
    e = edges.select("parent", "child", "weight")
    child_only = (e.select(F.col("child").alias("node")).distinct()
                  .join(base, "node", "left_anti").select("node", F.lit(0).cast("long").alias("base")))
    fanout = e.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    state = cut_lineage(
        base.unionByName(child_only).join(fanout, "node", "left")
        .select("node", "base", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                F.when(F.col("n_children").isNull(), F.col("base")).alias("value"),
                F.when(F.col("n_children").isNull(), F.lit(0)).alias("depth")))
    done = state.where(F.col("value").isNotNull()).count()
    while True:
        ready = (e.join(state.where(F.col("value").isNotNull())
                        .select(F.col("node").alias("child"), F.col("value").alias("cv"), F.col("depth").alias("cd")),
                        "child")
                 .groupBy(F.col("parent").alias("node"))
                 .agg(F.count("*").alias("n_done"), F.sum(F.col("weight") * F.col("cv")).alias("total"),
                      F.max("cd").alias("deepest")))
        complete = F.col("value").isNull() & (F.col("n_done") == F.col("n_children"))
        state = cut_lineage(
            state.join(ready, "node", "left")
            .select("node", "base", "n_children",
                    F.when(complete, F.col("base") + F.col("total")).otherwise(F.col("value")).alias("value"),
                    F.when(complete, F.col("deepest") + 1).otherwise(F.col("depth")).alias("depth")))
        now = state.where(F.col("value").isNotNull()).count()
        if now == done:
            break
        done = now
    return state.select("node", "base", F.col("value").cast("long").alias("value"), F.col("depth").cast("int").alias("depth"))
