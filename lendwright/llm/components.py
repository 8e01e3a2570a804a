"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lendwright.llm.frames import shuffled_join
from lendwright.operators.lineage import materialize_as_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots have no output row.

    ``edges_df`` has the same two columns, with the smaller endpoint as ``root``. In each iteration, a
    node picks its smallest neighbour as its parent, shortcuts to its grandparent and moves its other
    edges to the parent, until every component is a star (Liu and Tarjan, 2019). The iteration count
    is logarithmic in the length of the longest path. The centre of a large star is only used as a
    join key, never as a grouping key.
    """
    edges_df = materialize_as_parquet(
        edges_df.select("node", "root").distinct(), "links"
    )
    while True:
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        root_parents_df = parents_df.toDF("root", "above")
        endpoints_df = shuffled_join(
            shuffled_join(edges_df, parents_df, ["node"]),
            root_parents_df,
            ["root"],
            "left",
        ).selectExpr(
            "if(root = parent, node, parent) as one",
            "coalesce(above, root) as other",
            "root != parent or above is not null as moved",
        )
        observation = Observation()
        updated_edges_df = (
            endpoints_df.filter("one != other")
            .groupBy(
                F.greatest("one", "other").alias("node"),
                F.least("one", "other").alias("root"),
            )
            .agg(F.max("moved").alias("moved"))
            .observe(observation, F.count_if("moved").alias("moves"))
        )
        edges_df = materialize_as_parquet(updated_edges_df.drop("moved"), "links")
        if not observation.get.get("moves"):
            return edges_df
