"""Distributed connected components for graphs of any size and diameter."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from aerostrata import limits
from aerostrata.kernels.graphs import local_roots
from aerostrata.operators.balanced_join import balanced_join
from aerostrata.operators.ordered import range_partition
from aerostrata.scratch import cut_lineage, checkpoint_with_metrics, write_scratch_table


def connected_components(edges: DataFrame, locality: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` in the edge list (``src``, ``dst``) to the ``root`` of its component.

    Each iteration contracts the components within each partition. Nodes shared between partitions
    link their local roots, and these links form a much smaller graph for the next iteration.
    Roots are chosen by a hash reseeded every iteration, so node numbering cannot slow convergence.
    Edges with similar ``locality`` values start in the same partition, which saves iterations.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    mappings: list[DataFrame] = []
    while True:
        graph, seed = checkpoint_with_metrics(edges), lit(len(mappings))
        num_partitions = math.ceil(graph.count / limits.TASK_ROWS)
        ranks = (
            xxhash64(endpoint, seed).alias(f"{endpoint}_rank")
            for endpoint in ("src", "dst")
        )
        partition_roots = (
            range_partition(graph.rows, num_partitions, [*locality, "src", "dst"])
            .select("src", "dst", *ranks)
            .mapInArrow(local_roots, f"node {node_type}, root {node_type}")
        )
        if num_partitions <= 1:
            break
        partition_roots = write_scratch_table(partition_roots)
        representative = min_by("root", xxhash64("root", seed))
        mappings.append(
            cut_lineage(
                partition_roots.groupBy("node").agg(representative.alias("via"))
            )
        )
        root_edges = partition_roots.join(mappings[-1], "node").filter(
            col("root") != col("via")
        )
        edges = root_edges.selectExpr("root AS src", "via AS dst").distinct()
        locality = ()

    roots = partition_roots
    for mapping in reversed(mappings):
        resolved = balanced_join(
            mapping, roots.withColumnRenamed("node", "via"), ["via"], "left"
        )
        roots = resolved.select("node", coalesce("root", "via").alias("root"))
    return roots
