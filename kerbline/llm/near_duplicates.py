"""Exact Jaccard similarity join on word shingles using T-occurrence search, returning connected components or edges.

1. Compute the document frequency of each shingle. A document with too many unique shingles cannot match any
   other. The rest are deduplicated by shingle set into nodes, which keep only their shared shingles.
2. Sort the nodes to co-locate similar ones and partition them into cells of bounded size. Each cell is an
   inverted index, searched with DivideSkip for the nodes that reach the required overlap.
3. Matching nodes share one of their rarest shingles, the *prefix* (Xiao et al., 2008), which determines the other
   cells a node must probe. The first pass probes each cell with its own nodes and one pivot per prefix shingle.
   This merges a group of duplicates, however large, in time linear in its size.
4. In the second pass, each node probes every cell where a node of another cluster shares a prefix shingle with it.
   No edge between clusters is missed, and pairs within a cluster are never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.support.arrays import (
    lengths_to_offsets,
    is_run_start,
    row_indices,
    concat_ranges,
    row_sums,
)
from kerbline.llm.support.components import EDGE_SCHEMA, connected_components
from kerbline.llm.support.ngram_counts import COUNTED, Block, WordBlocks
from kerbline.llm.support.storing import materialize, materialize_with_cleanup
from kerbline.llm.support.t_occurrence import InvertedIndex
from kerbline.llm.support.texts import Columns, map_batches, ngram_hashes
from kerbline.operators.skew import join_dimension, get_shuffle_partitions

_PROFILE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_shingles": pa.int64(), "n_shared": pa.int64()}
    | {
        "fingerprint": pa.binary(),
        "locality": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)
_NODE_SCHEMA = pa.schema([*_PROFILE_SCHEMA, ("node", pa.int64()), ("cell", pa.int64())])
_EDGE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "other_id", "intersection", "union"], pa.int64())
)
_MEMBER_COLUMNS = ["doc_id", "representative"]

# A node id packs the partition id and the row index within that partition, leaving the top bits of a long free.
_ROW_BITS, _NODE_BITS = 28, 52

# Fixed overhead added to each node's shingle count, which bounds the number of nodes in a cell.
_NODE_WEIGHT = 64


def duplicate_components(
    docs: DataFrame, words: int = 5, percent: int = 80, cell_size: int = 1 << 18
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's shingle set holds its distinct n-grams of ``words`` words, split on ASCII whitespace and with
    A to Z lowercased; a shorter text is a single shingle. Shingles are compared by 64-bit hash. Two documents
    share an edge if their intersection is at least ``percent`` of their union. ``cell_size``, in shingles,
    affects only speed and memory.

    Null or blank texts have no shingles and no edges. Every row is a separate document, so duplicate rows
    match each other and each gets a result. Null ids are ignored when choosing ``component_id``, which is null
    if the component has no other ids. Empty input returns an empty result. Other columns are ignored.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_components(
            _build_profiles(docs, words, percent), percent, cell_size
        ),
    )


def similar_pairs(
    docs: DataFrame, words: int = 5, percent: int = 80, cell_size: int = 1 << 18
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct shingle sets, and the ``representative`` of each ``doc_id``.

    A representative is the smallest id with the same set. An edge has the representatives ``doc_id`` and
    ``other_id``, smaller first, and the sizes of their ``intersection`` and ``union``. Exact duplicates are not
    expanded into pairs, but distinct, mutually similar texts produce quadratically many edges, so use
    :func:`duplicate_components` if only the groups are needed. See that function for definitions and edge cases.
    """
    profiles = _build_profiles(docs, words, percent)
    nodes = materialize(_assign_nodes_to_cells(profiles, cell_size))
    cells = _seated(
        nodes,
        _init_singleton_labels(nodes),
        materialize(_remaining_probes(_init_singleton_labels(nodes), percent)),
        cell_size,
    )
    edges = cells.applyInArrow(
        lambda cell: _list_edges(cell, percent), from_arrow_schema(_EDGE_SCHEMA)
    )
    ids = F.sort_array(F.array("doc_id", "other_id"))
    members = _assign_component_ids(
        profiles, nodes.select("fingerprint", F.col("doc_id").alias("component_id"))
    )
    return edges.withColumns({"doc_id": ids[0], "other_id": ids[1]}), members.drop(
        "n_shingles"
    ).toDF(*_MEMBER_COLUMNS)


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`duplicate_components`, with all its columns.

    Rows with the same id and text are deduplicated. Otherwise, rows that share an id (including null) are
    kept or dropped together: they are kept if any of them has the smallest id in its component.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    per_id = components.groupBy("doc_id").agg(
        F.max(is_representative).alias("stays"), F.count("*").alias("n_rows")
    )
    affected_ids = materialize(
        per_id.where(~F.col("stays") | (F.col("n_rows") > 1)).withColumnRenamed(
            "doc_id", "id"
        )
    )
    same_id = docs["doc_id"].eqNullSafe(affected_ids["id"])
    unique_docs = docs.join(affected_ids, same_id, "left_anti")
    ids_to_deduplicate = affected_ids.where("stays")
    if ids_to_deduplicate.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(ids_to_deduplicate, same_id, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _build_profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def compute_profiles() -> DataFrame:
        corpus = WordBlocks(docs, F.lit(COUNTED), mark_ends=False)
        frequencies = corpus.tally(lambda block: _shingle_sets(block, words)[0])
        return corpus.map(
            [frequencies],
            _PROFILE_SCHEMA,
            partial(_profile_block, words=words, percent=percent),
        )

    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle has at least one word, and percent is from 1 to 100"
        )
    return materialize_with_cleanup(docs.sparkSession, compute_profiles)


def _find_components(profiles: DataFrame, percent: int, cell_size: int) -> DataFrame:
    nodes = materialize(_assign_nodes_to_cells(profiles, cell_size))

    def probe_and_merge(members: DataFrame, probes: DataFrame) -> DataFrame:
        cells = _seated(nodes, members, probes, cell_size)
        edges = cells.applyInArrow(
            lambda cell: _merge_clusters(cell, percent), from_arrow_schema(EDGE_SCHEMA)
        )
        merged = connected_components(edges).toDF("label", "merged")
        return (
            join_dimension(members, merged, ["label"])
            .withColumn("label", F.coalesce("merged", "label"))
            .drop("merged")
        )

    members = _init_singleton_labels(nodes)
    local_probes = members.select("node", "cell", "label", "n_shared")
    members = materialize(
        probe_and_merge(
            members, materialize(local_probes.unionByName(_pivot_probes(members)))
        )
    )
    if not (probes := materialize(_remaining_probes(members, percent))).isEmpty():
        members = materialize(
            probe_and_merge(members, probes).select("label", "doc_id", "fingerprint")
        )
    components = join_dimension(
        members,
        members.groupBy("label").agg(F.min("doc_id").alias("component_id")),
        ["label"],
    )
    return _assign_component_ids(
        profiles, components.select("fingerprint", "component_id")
    )


def _init_singleton_labels(nodes: DataFrame) -> DataFrame:
    """Drop the shingle sets and give each node its own cluster ``label``."""
    return nodes.drop("locality", "shared").withColumn("label", F.col("node"))


def _assign_component_ids(profiles: DataFrame, set_components: DataFrame) -> DataFrame:
    """Assign each document the ``component_id`` of its shingle set, or its own id if it cannot match any other."""
    documents = profiles.select("doc_id", "n_shingles", "fingerprint")
    candidates = join_dimension(
        documents.dropna(subset="fingerprint"), set_components, ["fingerprint"]
    )
    singletons = documents.where(F.col("fingerprint").isNull()).withColumn(
        "component_id", F.col("doc_id")
    )
    return singletons.unionByName(candidates).drop("fingerprint")


def _shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingles in ascending order, and their offsets."""
    lengths = np.diff(block.offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)
    shingles = ngram_hashes(block.words, block.offsets, words)[
        concat_ranges(block.offsets[1:] - counts, counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct = is_run_start(shingles, row_indices(offsets))
    return shingles[distinct], lengths_to_offsets(row_sums(distinct, offsets))


def _profile_block(
    block: Block, counts: list[np.ndarray], words: int, percent: int
) -> Columns:
    """Compute each document's shingle counts, plus its search fields if it shares enough shingles to have a match."""
    (shingles, offsets), (frequencies,) = _shingle_sets(block, words), counts
    sizes = np.diff(offsets)
    n_shared = row_sums(frequencies > 1, offsets)
    prefix_lengths = n_shared - -(-percent * sizes // 100) + 1
    search_fields = [(None, None, None, None)] * len(sizes)
    for doc in np.flatnonzero((sizes > 0) & (prefix_lengths > 0)):
        doc_shingles, frequency = (
            values[offsets[doc] : offsets[doc + 1]]
            for values in (shingles, frequencies)
        )
        shared = doc_shingles[frequency > 1]
        prefix = shared[
            np.argsort(frequency[frequency > 1], kind="stable")[: prefix_lengths[doc]]
        ]
        # Similar sets usually share their smallest hashes.
        locality = shared[:4].astype(">u8").tobytes()
        search_fields[doc] = (
            hashlib.blake2b(doc_shingles, digest_size=16).digest(),
            locality,
            prefix.view(np.int64),
            shared.tobytes(),
        )
    return block.doc_ids, sizes, n_shared, *map(list, zip(*search_fields))


def _assign_nodes_to_cells(profiles: DataFrame, cell_size: int) -> DataFrame:
    """Assign a ``node`` id and a ``cell`` to each distinct shingle set that may have matches."""

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        base_id = TaskContext.get().partitionId() << _ROW_BITS
        n_assigned = 0
        total_weight = 0
        for batch in batches:
            offsets = total_weight + lengths_to_offsets(
                batch["n_shared"].to_numpy() + _NODE_WEIGHT
            )
            yield *batch.columns, base_id + n_assigned + np.arange(
                len(batch)
            ), base_id + offsets[:-1] // cell_size
            n_assigned = n_assigned + len(batch)
            total_weight = offsets[-1]

    set_columns = [
        F.first(name).alias(name)
        for name in _PROFILE_SCHEMA.names
        if name not in ("doc_id", "fingerprint")
    ]
    sets = (
        profiles.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), *set_columns)
    )
    sort_keys = ["locality", "fingerprint"]
    sorted_sets = (
        sets.select(_PROFILE_SCHEMA.names)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return map_batches(sorted_sets, _NODE_SCHEMA, assign_ids)


def _pivot_probes(members: DataFrame) -> DataFrame:
    """Build probes from each prefix shingle's pivot to the other cells with that prefix shingle.

    Among the nodes with the shingle in their prefix, the pivot has the lowest fraction of unique shingles.
    """
    unique_permille = F.expr("1000 * (n_shingles - n_shared) div n_shingles")
    candidates = members.select(
        "cell",
        (F.shiftleft(unique_permille, _NODE_BITS) + F.col("node")).alias("pivot"),
        "prefix",
    )
    per_cell = candidates.select(
        "cell", "pivot", F.explode("prefix").alias("shingle")
    ).groupBy("shingle", "cell")
    per_cell = per_cell.agg(F.min("pivot").alias("local"))
    pivots = per_cell.groupBy("shingle").agg(
        F.min("local").alias("pivot"), F.count("*").alias("n_cells")
    )
    remote_cells = per_cell.join(pivots.where(F.col("n_cells") > 1), "shingle").where(
        F.col("local") != F.col("pivot")
    )
    probes = remote_cells.select(
        (F.col("pivot") % (1 << _NODE_BITS)).alias("node"), "cell"
    ).distinct()
    return probes.join(members.select("node", "label", "n_shared"), "node")


def _remaining_probes(members: DataFrame, percent: int) -> DataFrame:
    """Build probes from each node to the cells where it may match a higher-ranked cluster.

    Larger clusters have a higher rank (``standing``), so most of a group is not sent to other cells. If a prefix
    shingle is the first that a node shares with a candidate, the shingles after it bound their overlap, and
    therefore the candidate's size. That upper bound is the node's ``reach``.
    """
    cluster_sizes = members.groupBy("label").agg(
        F.floor(F.log2(F.count("*"))).alias("magnitude")
    )
    cluster_rank = F.shiftleft("magnitude", _NODE_BITS) + F.col("label")
    ranked = join_dimension(
        members.drop("doc_id", "fingerprint"), cluster_sizes, ["label"]
    ).withColumn("standing", cluster_rank)
    max_match_size = F.expr(
        f"(n_shared - place) * {100 + percent} div {percent} - n_shingles"
    )
    postings = ranked.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).withColumn("reach", max_match_size)
    postings = postings.drop("prefix", "magnitude", "place")

    bounds = (
        F.max("standing").alias("highest"),
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("widest"),
    )
    may_match = (
        (F.col("standing") < F.col("highest"))
        & (F.col("smallest") <= F.col("reach"))
        & (F.col("n_shingles") <= F.col("widest"))
    )
    per_shingle = postings.groupBy("shingle").agg(
        *bounds, F.min("standing").alias("lowest")
    )
    cross_cluster_shingles = materialize(
        per_shingle.where(F.col("lowest") < F.col("highest")).drop("lowest")
    )
    postings = materialize(
        join_dimension(postings, cross_cluster_shingles, ["shingle"], "inner")
    )
    probe_postings = postings.where(may_match).drop(
        "cell", "highest", "smallest", "widest"
    )
    probes = probe_postings.join(
        postings.groupBy("shingle", "cell").agg(*bounds), "shingle"
    ).where(may_match)
    return probes.select("node", "cell", "label", "n_shared").distinct()


def _seated(
    nodes: DataFrame, members: DataFrame, probes: DataFrame, cell_size: int
) -> GroupedData:
    """Group the index rows and probe rows of each probed cell, replicating cells with many probes to limit skew."""
    load = F.sum(F.col("n_shared") + _NODE_WEIGHT)
    replica_counts = probes.groupBy("cell").agg(
        F.least(F.ceil(load / (2 * cell_size)), F.count("*")).alias("copies")
    )
    key_columns = ["node", "cell", "label"]
    probe_rows = probes.join(replica_counts, "cell").select(
        *key_columns, F.pmod(F.xxhash64("node"), "copies"), F.lit(True)
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    index_rows = members.join(replica_counts, "cell").select(
        *key_columns, replica_id.alias("copy"), F.lit(False).alias("visiting")
    )
    cell_rows = index_rows.union(probe_rows).join(
        nodes.select("node", "doc_id", "n_shingles", "shared"), "node"
    )
    return cell_rows.repartition(get_shuffle_partitions(nodes), "cell", "copy").groupBy(
        "cell", "copy"
    )


class _CellIndex:
    """Inverted index over one cell.

    ``rows`` holds the indexed rows (``residents``) sorted by label, followed by the probe rows (``visitors``).
    """

    def __init__(self, rows: pa.Table, percent: int) -> None:
        self.rows = rows.sort_by([("visiting", "ascending"), ("label", "ascending")])
        self._percent = percent
        self.labels, self.sizes = (
            self.rows["label"].to_numpy().copy(),
            self.rows["n_shingles"].to_numpy(),
        )
        self.residents = slice(len(rows) - int(rows["visiting"].to_numpy().sum()))
        self.visitors = range(self.residents.stop, len(rows))
        self._sets = [
            np.frombuffer(shared, np.uint64)
            for shared in self.rows["shared"].to_pylist()
        ]
        self._n_shared = np.array(
            [len(shared) for shared in self._sets[self.residents]]
        )
        self._index = InvertedIndex(self._sets[self.residents])

    def search(
        self, probe: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield the indexed rows in ``candidate_mask`` that match the probe, each with its intersection size."""
        min_overlap = -(
            -self._percent
            * (self.sizes[probe] + self.sizes[self.residents])
            // (100 + self._percent)
        )
        np.frombuffer(candidate_mask, bool)[self._n_shared < min_overlap] = False
        return self._index.search(self._sets[probe], min_overlap, candidate_mask)


def _merge_clusters(rows: pa.Table, percent: int) -> pa.Table:
    """Return label pairs of connected clusters. Clusters merge on each match, so a probe needs one edge to each."""
    cell, edges = _CellIndex(rows, percent), []
    for probe in cell.visitors:
        candidate_mask = bytearray(cell.labels[cell.residents] != cell.labels[probe])
        for neighbor, _ in cell.search(probe, candidate_mask):
            edges.append({"node": cell.labels[neighbor], "parent": cell.labels[probe]})
            merge_mask = cell.labels == cell.labels[neighbor]
            cell.labels[merge_mask] = cell.labels[probe]
            np.frombuffer(candidate_mask, bool)[merge_mask[cell.residents]] = False
    return pa.Table.from_pylist(edges, EDGE_SCHEMA)


def _list_edges(rows: pa.Table, percent: int) -> pa.Table:
    """Return each probe's edges to indexed rows with higher labels, so that every edge is listed once."""
    cell, edges = _CellIndex(rows, percent), []
    doc_ids = cell.rows["doc_id"].to_pylist()
    for probe in cell.visitors:
        for neighbor, overlap in cell.search(
            probe, bytearray(cell.labels[cell.residents] > cell.labels[probe])
        ):
            union = cell.sizes[probe] + cell.sizes[neighbor] - overlap
            edges.append(
                dict(
                    zip(
                        _EDGE_SCHEMA.names,
                        (doc_ids[probe], doc_ids[neighbor], overlap, union),
                    )
                )
            )
    return pa.Table.from_pylist(edges, _EDGE_SCHEMA)
