"""Graph algorithms over edge lists, without materialising node pairs.

Communities are linked through shared members. Building the community-to-community edge list
would emit every pair of a member's communities (quadratic in a prolific member's reach), so the
components use one star of links per member, and PageRank iterates over the (member, node) edges.
Both run until they are done, however many rounds that takes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.session import shared_dir, written


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node of undirected links with the smallest node it reaches: `node`, `component`.

    Each round merges every node into the neighbour (or itself) that comes first in a random order,
    which removes a constant share of the nodes on average, even from long chains. A node's label is
    then followed through the rounds. Links with a null end are ignored."""
    edges = links.select(F.col(left).alias("u_"), F.col(right).alias("v_")).dropna()
    edges = written(edges.distinct(), "links")
    nodes = edges.select(F.explode(F.array("u_", "v_")).alias("node")).distinct()
    parents, left_over = [], edges.where("u_ != v_")
    while not left_over.isEmpty():
        salt = F.lit(len(parents))
        both = left_over.select("u_", "v_").union(left_over.select("v_", "u_"))
        near = both.groupBy("u_").agg(F.min(F.struct(F.xxhash64("v_", salt).alias("h"), "v_")).alias("near"))
        own = F.struct(F.xxhash64("u_", salt).alias("h"), F.col("u_").alias("v_"))
        parent = written(near.select("u_", F.least("near", own)["v_"].alias("p_")), "parents")
        parents.append(parent)
        left_over = (
            left_over.join(parent, "u_")
            .select(F.col("p_").alias("a_"), F.col("v_").alias("u_"))
            .join(parent, "u_")
            .select(F.least("a_", "p_").alias("u_"), F.greatest("a_", "p_").alias("v_"))
            .where("u_ != v_")
            .distinct()
        )
        left_over = written(left_over, "links")
    labels = nodes.withColumn("u_", F.col("node"))
    for parent in parents:
        labels = labels.join(parent, "u_", "left").select("node", F.coalesce("p_", "u_").alias("u_"))
    labels = written(labels, "labels")
    smallest = labels.groupBy("u_").agg(F.min("node").alias("component"))
    return labels.join(smallest, "u_").select("node", "component")


def connected_components(edges: DataFrame, member: str, node: str) -> DataFrame:
    """Label every node with the smallest node reachable through shared members.

    Returns ``node`` and ``component``. Each member links its nodes to the smallest of them;
    a null member links none."""
    edges = edges.select(F.col(member).alias("m_"), F.col(node).alias("n_"))
    hubs = edges.groupBy("m_").agg(F.min("n_").alias("hub_"))
    links = edges.join(hubs, "m_", "left").select("n_", F.coalesce("hub_", "n_").alias("hub_"))
    return linked_components(links, "n_", "hub_").withColumnRenamed("node", node)


def bipartite_pagerank(
    edges: DataFrame,
    member: str,
    node: str,
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """PageRank of the node graph whose edge weight w(u, v) is the number of members shared by
    u and v (u != v), computed from member-node edges only.

    With W(u) the total weight of u, S(a) the sum of PR(u) / W(u) over member a's nodes, and
    d(v) the number of v's members that have other nodes, the incoming rank of v is
    sum of S(a) over v's members minus d(v) * PR(v) / W(v). Nodes without links are left out.

    A round shrinks the distance to the final ranks by the damping at least, so their number follows
    from damping and tolerance; it stops earlier once no rank moves by the tolerance."""
    edges = edges.select(member, node).distinct()
    reach = edges.groupBy(member).agg(F.count(F.lit(1)).alias("reach")).where(F.col("reach") > 1)
    linked = edges.join(reach, member)
    nodes = linked.groupBy(node).agg(
        F.sum(F.col("reach") - 1).alias("weight"), F.count(F.lit(1)).alias("linking")
    )
    links = _checkpointed(linked.select(member, node))
    n = nodes.count()
    if n == 0:
        return nodes.select(node, F.lit(0.0).alias("pagerank")).limit(0)
    teleport = (1.0 - damping) / n
    ranks = _checkpointed(nodes.withColumn("pagerank", F.lit(1.0 / n)))
    for _ in range(math.ceil(math.log(tolerance / 2) / math.log(damping))):
        share = ranks.select(node, (F.col("pagerank") / F.col("weight")).alias("share"))
        per_member = links.join(share, node).groupBy(member).agg(F.sum("share").alias("s"))
        incoming = links.join(per_member, member).groupBy(node).agg(F.sum("s").alias("sum_s"))
        updated = ranks.join(incoming, node).select(
            node,
            "weight",
            "linking",
            (
                F.lit(teleport)
                + F.lit(damping)
                * (F.col("sum_s") - F.col("linking") * F.col("pagerank") / F.col("weight"))
            ).alias("pagerank"),
            F.col("pagerank").alias("previous"),
        )
        updated = _checkpointed(updated)
        delta = updated.agg(F.max(F.abs(F.col("pagerank") - F.col("previous")))).first()[0]
        ranks = updated.drop("previous")
        if delta is not None and delta < tolerance:
            break
    return ranks.select(node, "pagerank")
