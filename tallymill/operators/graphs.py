"""Connected components and PageRank, as repeated joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tallymill.functions.text import null_to_zero
from tallymill.operators.joins import join_salted, union_all
from tallymill.sources.scratch import materialize

DAMPING = 0.85

# A node with more links than this is split into as many salted copies as it takes.
LINKS_PER_SALT = 50_000

# How many iterations of PageRank run between two cuts of the lineage.
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Each ``node`` on an edge (``node``, ``other``) with the smallest node, ``root``, it reaches.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edges never multiply, and a chain of n nodes takes about
    log n steps.
    """
    links = edges.where(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    links = materialize(links.distinct(), "links")
    while not _are_stars(links):
        links = materialize(
            _small_star(materialize(_large_star(links), "links")), "links"
        )
    roots = links.select(col("other").alias("node"), "other").distinct()
    return links.unionByName(roots).withColumnRenamed("other", "root")


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Move the lower end of every link on to that end's own smallest neighbour."""
    onward = _smallest_neighbours(links).withColumnRenamed("node", "other")
    moved = join_salted(links, onward, ["other"], ["node"], "left")
    return moved.select("node", coalesce("smallest", "other").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node, and each of its smaller neighbours, to the smallest of them."""
    joined = join_salted(links, _smallest_neighbours(links), ["node"], ["other"])
    other = col("other")
    smallest = col("smallest")
    upper = when(other == smallest, col("node")).otherwise(other)
    return joined.select(upper.alias("node"), smallest.alias("other")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node that has a smaller neighbour has no other link."""
    ends = links.select(posexplode(array("node", "other")).alias("lower", "end"))
    degrees = ends.groupBy("end").agg(
        F.min("lower").alias("lower"), count("*").alias("degree")
    )
    return degrees.where((col("lower") == 0) & (col("degree") > 1)).isEmpty()


def page_rank(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Each ``node`` with its ``score`` after so many iterations from equal scores.

    Edges have a ``source``, a ``target`` and a ``weight``; a node without any passes its score on
    to all. What every node gets in an iteration depends on a sum over all nodes, which would
    force a separate job each time. Instead the nodes record how much of a unit placed on every
    node reaches them after 0, 1, 2, ... steps. The scores are a weighted sum of those amounts,
    and the weights follow from their totals.
    """
    links = materialize(salted_links(nodes, edges), "shares")
    copies = (
        links.where(col("salt") > 0)
        .groupBy("node")
        .agg(F.max("salt").alias("last_salt"))
    )
    hubs = materialize(copies, "hubs")
    has_hubs = not hubs.isEmpty()
    amounts = [f"after_{steps}" for steps in range(iterations + 1)]
    reached = nodes.withColumn(amounts[0], lit(1.0))
    for step in range(1, iterations + 1):
        kept = (
            f"max(if(share IS NULL, {name}, NULL)) AS {name}" for name in amounts[:step]
        )
        received = null_to_zero(F.sum(col("share") * col(amounts[step - 1])))
        followed = (
            follow_salted(links, reached, hubs)
            if has_hubs
            else links.join(reached, "node")
        )
        reached = followed.groupBy(col("target").alias("node")).agg(
            *map(expr, kept), received.alias(amounts[step])
        )
        if step % _CHECKPOINT_INTERVAL == 0 or step == iterations:
            reached = materialize(reached, "page-rank")
    weights = _step_weights(reached.agg(*map(F.sum, amounts)).first())
    score = sum(
        col(name) * weight for name, weight in zip(amounts, weights, strict=True)
    )
    return reached.select("node", score.alias("score"))


def salted_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each link with the ``share`` that its ``node`` passes on, and which copy of it does so."""
    outgoing = edges.groupBy("source").agg(
        F.sum("weight").alias("total"), ceil(count("*") / LINKS_PER_SALT).alias("salts")
    )
    shares = join_salted(edges, outgoing, ["source"], ["target"]).select(
        col("source").alias("node"),
        "target",
        (DAMPING * col("weight") / col("total")).alias("share"),
        pmod(xxhash64("target"), "salts").alias("salt"),
    )
    # A link to itself without a share keeps each node, and its earlier amounts, in the table.
    return union_all(
        [shares, nodes.withColumns({"target": col("node"), "salt": lit(0)})]
    )


def follow_salted(links: DataFrame, reached: DataFrame, hubs: DataFrame) -> DataFrame:
    """Join links with the amounts on their nodes, copying a hub's up to its ``last_salt``."""
    salts = explode(sequence(lit(0), null_to_zero("last_salt")))
    copies = reached.join(hubs, "node", "left").withColumn("salt", salts)
    return links.join(copies, ["node", "salt"])


def _step_weights(totals: tuple[float | None, ...]) -> list[float]:
    """How much was placed on every node 0, 1, 2, ... steps ago, to keep the scores' sum at 1."""
    if totals[0] is None:
        return [0.0] * len(totals)
    weights: list[float] = []
    for _ in totals:
        passed_on = sum(
            weight * total for weight, total in zip(weights, totals[1:], strict=False)
        )
        weights.insert(0, (1 - passed_on) / totals[0])
    return weights
