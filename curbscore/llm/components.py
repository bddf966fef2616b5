"""Connected components of a document graph, each labelled with its smallest id."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscore.operators.graph import connected_components
from curbscore.operators.joins import lookup_join
from curbscore.scratch import materialize


def find_connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each ``doc_id`` in ``links`` with its ``component_id``.

    ``links`` is a materialized edge list (``source``, ``target``). Each task first runs a local
    union-find on about ``links_per_task`` edges, regardless of degree skew. Distributed iterations
    are then needed only to reconcile labels that differ between tasks.
    """
    num_partitions = max(1, math.ceil(links.count() / links_per_task))
    local_components = materialize(
        links.withColumn(
            "part", F.pmod(F.xxhash64("source", "target"), F.lit(num_partitions))
        )
        .groupBy("part")
        .applyInArrow(_union_find, "doc_id long, component_id long")
    )
    if num_partitions == 1:
        return local_components
    doc_roots = materialize(
        local_components.groupBy("doc_id").agg(F.min("component_id").alias("node"))
    )
    root_links = local_components.join(doc_roots, "doc_id").selectExpr(
        "component_id AS source", "node AS target"
    )
    labelled = materialize(connected_components(doc_roots, root_links))
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    components = lookup_join(labelled, component_ids, ["component"])
    return materialize(components.select("doc_id", "component_id"))


def _union_find(links: pa.Table) -> pa.Table:
    """Run a vectorized union-find, attaching larger roots to smaller ones until convergence."""
    endpoints = np.concatenate([links["source"].to_numpy(), links["target"].to_numpy()])
    ids, indices = np.unique(endpoints, return_inverse=True)
    pairs = indices.reshape(2, -1)
    parent = np.arange(len(ids))
    while (pairs[0] != pairs[1]).any():
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        pairs = parent[pairs]
    return pa.table({"doc_id": ids, "component_id": ids[parent]})
