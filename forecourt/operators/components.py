"""Connected components of an undirected graph.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It never adds edges, and a chain of n nodes takes about
log n iterations. Edges always point from the greater ``node`` to the smaller ``root``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    when,
)

from forecourt.operators.lookup import flag_matches, lookup
from forecourt.operators.reshape import union_by_name
from forecourt.sources.scratch import materialize

# Pruning converged components costs about one iteration, so it needs this many edges to pay off.
MIN_EDGES_TO_PRUNE = 500_000


def connected_components(
    pairs_df: DataFrame,
    src_col: str,
    dst_col: str,
    min_edges_to_prune: int = MIN_EDGES_TO_PRUNE,
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node of its component.

    Roots themselves get no row. The loop runs until convergence, so the result is complete. Most
    components are tiny and converge early; they are pruned to keep later iterations small.
    """
    edges_df = materialize(
        pairs_df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    converged_dfs = []
    while True:
        edges_df = materialize(_small_star(_large_star(edges_df)))
        n_changed, n_unchanged = edges_df.agg(
            count_if("moved"), count_if(~col("moved"))
        ).first()
        if not n_changed:
            return union_by_name(edges_df, *converged_dfs).select("node", "root")
        if n_unchanged >= max(n_changed, min_edges_to_prune):
            flagged_df = materialize(_flag_unconverged(edges_df))
            converged_dfs.append(flagged_df.filter(~col("unfinished")))
            edges_df = flagged_df.filter("unfinished").drop("unfinished")


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its smaller endpoint."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return lookup(edges_df, min_neighbours_df, "root").select(
        "node",
        coalesce("smallest", "root").alias("root"),
        isnotnull("smallest").alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """For each node with several roots, redirect the other roots to the smallest one."""
    is_non_min_root = col("root") != col("smallest")
    rewired_df = lookup(edges_df, _find_min_neighbours(edges_df), "node").select(
        when(is_non_min_root, col("root")).otherwise(col("node")).alias("node"),
        col("smallest").alias("root"),
        (col("moved") | is_non_min_root).alias("moved"),
    )
    return rewired_df.groupBy("node", "root").agg(bool_or("moved").alias("moved"))


def _flag_unconverged(edges_df: DataFrame) -> DataFrame:
    """Flag the edges of stars that may not have converged.

    Any connection from a star to the rest of the graph leaves a moved edge at the star's root. A
    root with no incident moved edge is therefore the centre of a complete component.
    """
    active_nodes_df = edges_df.filter("moved").select(
        explode(array("node", "root")).alias("root")
    )
    return flag_matches(edges_df, active_nodes_df, "root", flag="unfinished")
