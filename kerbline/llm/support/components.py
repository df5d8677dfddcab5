"""Distributed connected components, with bounded task size for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.support.storing import materialize
from kerbline.llm.support.texts import Columns, map_batches
from kerbline.operators.skew import join_dimension

EDGE_SCHEMA = pa.schema({"node": pa.int64(), "parent": pa.int64()})


def connected_components(edges: DataFrame, edges_per_task: int = 1 << 20) -> DataFrame:
    """Map each ``node`` to its ``parent``, the smallest node in its component. That root gets no row of its own.

    In each iteration, every task contracts its partition of the edges into stars, then pointer jumping replaces
    each parent with its own parent. Edges are partitioned by their larger endpoint, so star centres cause no skew.
    """
    endpoints = F.greatest("node", "parent").alias("node"), F.least(
        "node", "parent"
    ).alias("parent")
    edges = materialize(edges.select(*endpoints))
    while (n_partitions := -(-edges.count() // edges_per_task)) > 1:
        stars = materialize(
            map_batches(
                edges.repartition(n_partitions, "node"), EDGE_SCHEMA, _contract_to_stars
            ).distinct()
        )
        parent_lookup = stars.groupBy(F.col("node").alias("below")).agg(
            F.min("parent"), F.count("*")
        )
        parent_lookup = materialize(
            parent_lookup.toDF("parent", "grandparent", "n_parents")
        )
        with_grandparents = materialize(
            join_dimension(stars, parent_lookup, ["parent"])
        )
        if (
            parent_lookup.where(F.col("n_parents") > 1).isEmpty()
            and with_grandparents.dropna(subset="grandparent").isEmpty()
        ):
            return stars
        edges = with_grandparents.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
    return materialize(map_batches(edges.coalesce(1), EDGE_SCHEMA, _contract_to_stars))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([column.to_numpy() for column in batch] for batch in batches),
        ]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    yield nodes[is_leaf], nodes[roots[is_leaf]]
