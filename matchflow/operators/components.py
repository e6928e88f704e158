"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of the longest chain, and the number of edges never grows. Before each
iteration, every task flattens its edges with a local union-find, which saves most iterations on small graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.operators.lookup import lookup
from matchflow.operators.union_find import flatten_edges
from matchflow.scratch import materialize, release


def build_star_edges(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Build one edge from each member to the minimum member of its group, skipping single-row groups."""
    centres = df.groupBy(group_col).agg(
        F.min(member_col).alias("_centre"), F.count("*").alias("_size")
    )
    with_centres = lookup(
        df, materialize(centres.filter("_size > 1")), [group_col], load="_size"
    )
    return with_centres.select(member_col, "_centre").dropna()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a two-column edge list with the minimum node in its connected component.

    Returns `node` and `component`. The minimum node of each component is omitted.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    to_release: list[DataFrame] = []
    while True:
        flattened = materialize(
            edges.filter("high <> low")
            .distinct()
            .mapInArrow(flatten_edges, edges.schema)
        )
        release(*to_release)
        parents = materialize(_find_min_neighbours(flattened))
        if _is_star_forest(parents):
            release(flattened)
            return parents.select("node", F.col("parent").alias("component"))
        large_star_edges = materialize(_large_star(flattened, parents))
        release(flattened, parents)
        min_neighbours = materialize(_find_min_neighbours(large_star_edges))
        edges = _small_star(large_star_edges, min_neighbours)
        to_release = [large_star_edges, min_neighbours]


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("parent"), (F.min("low") != F.max("low")).alias("is_forked")
    )


def _is_star_forest(parents: DataFrame) -> bool:
    multi_parent_nodes = parents.filter("is_forked").select("node")
    internal_nodes = (
        parents.select(F.col("parent").alias("node"))
        .distinct()
        .join(parents, "node", "left_semi")
    )
    return multi_parent_nodes.union(internal_nodes).isEmpty()


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with its minimum neighbour. A large component's centre is a hot key."""
    joined = lookup(
        edges, parents.select(F.col("node").alias("low"), "parent"), ["low"]
    )
    return joined.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect every node and all of its smaller neighbours to its minimum neighbour.

    The join on `high` is not skewed: flattening leaves each node one smaller neighbour per batch of edges.
    """
    siblings = edges.join(parents.withColumnRenamed("node", "high"), "high").select(
        "low", "parent"
    )
    return siblings.union(parents.select("node", "parent")).toDF("high", "low")
