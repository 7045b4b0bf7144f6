"""Connected components."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cohortlake.sources.files import materialize

LINKS_PER_TASK = 250_000


def _links(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    non_loop_edges = edges.filter(col(src_col) != col(dst_col))
    links = non_loop_edges.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    return materialize(links.distinct(), "links")


def _label_with_union_find(links: DataFrame) -> DataFrame:
    """Label components with union-find in a single task. The caller must check that the edge count is small."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: object) -> object:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for batch in batches:
            for endpoints in zip(batch["low"].to_pylist(), batch["high"].to_pylist()):
                low, high = sorted(map(find_root, endpoints))
                parents[high] = low
        if parents:
            columns = [
                pa.array(values, batch["low"].type)
                for values in (list(parents), list(map(find_root, parents)))
            ]
            yield pa.record_batch(columns, names=["node", "component"])

    return links.coalesce(1).mapInArrow(
        label_partition, links.toDF("node", "component").schema
    )


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label every ``node`` that has a neighbour with its ``component``, identified by one of its members.

    Each iteration contracts the graph by mapping every node to the lowest-hash node among itself and its neighbours.
    The hash is salted per iteration, so the number of iterations is logarithmic even for one long chain
    (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). Once at most
    ``links_per_task`` edges remain, a single-task union-find replaces the many small remaining iterations.
    """
    links = _links(edges, src_col, dst_col)
    contractions = []
    while links.count() > links_per_task:
        low_hash, high_hash = (
            xxhash64(endpoint, lit(len(contractions))) for endpoint in ("low", "high")
        )
        min_hash_node = when(low_hash <= high_hash, col("low")).otherwise(col("high"))
        node_mapping = materialize(
            links.withColumn("node", explode(array("low", "high")))
            .groupBy("node")
            .agg(min_by(min_hash_node, least(low_hash, high_hash)).alias("merged")),
            "merges",
        )
        contractions.append(node_mapping)
        remapped_links = links.join(node_mapping.toDF("low", "new_low"), "low").join(
            node_mapping.toDF("high", "new_high"), "high"
        )
        links = _links(remapped_links, "new_low", "new_high")

    # Propagate labels back from the smallest graph, which keeps the total work linear.
    labels = _label_with_union_find(links)
    for node_mapping in reversed(contractions):
        propagated = node_mapping.join(
            labels.withColumnRenamed("node", "merged"), "merged", "left"
        )
        labels = propagated.select(
            "node", coalesce("component", "merged").alias("component")
        )
    return labels
