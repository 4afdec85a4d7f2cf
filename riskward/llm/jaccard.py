"""An exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

Documents with identical shingle sets form an equivalence class, represented in the join by its smallest id. The sets
are partitioned into tiles of bounded size. Each tile is indexed in an R-tree and searched using the sum of
element-wise minima as an upper bound on the overlap. Candidate pairs are then verified against their shingles.

Prefix filtering co-locates similar sets without comparing every pair of tiles. Two similar sets always share one of
their rarest shingles, so each set is assigned to the block of each such shingle's leader, the eligible set with the
smallest id that contains it. Small blocks are packed into shared tiles. A large block, such as a cluster of
near-duplicates, is split into tiles that are first self-joined. Only the sets still outside the block's largest
connected component are then replicated to its other tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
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
    first,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskward.llm import tokens
from riskward.llm.components import connected_components, relabel
from riskward.llm.corpus import MAX_BROADCAST_ROWS, Store, keep, scratch
from riskward.llm.rtree import (
    CountVectorRTree,
    build_count_vectors,
    meets_jaccard_threshold,
)
from riskward.llm.shingles import build_shingle_sets
from riskward.session import broadcast_if_small, shuffle_partitions

_QUERY_BATCH_SIZE = 64
# A set takes one tile slot per this many shingles, capped at an eighth of the tile's capacity.
_SHINGLES_PER_SLOT = 1024
_SHARED_TILE = -1


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and ASCII-lowercased. A text shorter than ``width`` words yields one shingle.
    Texts without words and rows with a null id never match. Rows that share an id form a single graph node, which
    can match through any of their texts. ``tile_places`` limits the sets per task and does not affect the result.
    """

    width: int = 5
    percent: int = 80
    tile_places: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for every row.

        Pairs that are already connected are skipped, which avoids quadratic cost on clusters of near-duplicates.
        """
        with scratch(docs.sparkSession) as store:
            members, sets = self._classes(docs, store)
            assignments = self._homes(sets, store).withColumn(
                "component", col("set_id")
            )
            initial_components = connected_components(
                self._join(_assign_intra_tile_roles(assignments), sets, spanning=True),
                store,
            )
            members = relabel(
                members.withColumnRenamed("class_id", "component_id"),
                "component_id",
                initial_components,
            )
            if not (split_blocks := assignments.where(col("tiles") > 1)).isEmpty():
                cross_tile_rows = self._across_tiles(
                    store(relabel(split_blocks, "component", initial_components)), store
                )
                merged_components = connected_components(
                    self._join(cross_tile_rows, sets, spanning=True), store
                )
                members = relabel(members, "component_id", merged_components)
            return keep(members)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the rows whose id is the smallest in their connected component, preserving all columns.

        Rows with the same id and text are reduced to one. Rows with a null id are all kept.
        """
        grouped = (
            self.components(docs)
            .groupBy("doc_id")
            .agg(F.min("component_id"), count("*"))
        )
        duplicates = keep(
            grouped.toDF("doc_id", "first", "rows").where("doc_id != first OR rows > 1")
        )

        def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
            ids = broadcast_if_small(
                ids.select(col("doc_id").alias("id")), MAX_BROADCAST_ROWS
            )
            return docs.join(ids, docs["doc_id"] == ids["id"], how)

        unique_docs = filter_by_ids(duplicates, "left_anti")
        repeated_ids = duplicates.where("doc_id = first")
        if repeated_ids.isEmpty():
            return unique_docs
        return unique_docs.union(
            filter_by_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the class membership (``doc_id``, ``n_shingles``, ``class_id``) and all matching pairs of classes.

        Each pair has ``class_id``, the larger ``other_id`` and their ``jaccard``. Identical sets share a class, but
        a cluster of distinct near-duplicates yields a quadratic number of pairs; use ``components`` to avoid that.
        """
        with scratch(docs.sparkSession) as store:
            members, sets = self._classes(docs, store)
            assignments = self._homes(sets, store).withColumn(
                "component", col("set_id")
            )
            tile_rows = _assign_intra_tile_roles(assignments).unionByName(
                self._across_tiles(assignments.where(col("tiles") > 1), store)
            )
            return keep(members), keep(
                self._join(tile_rows, sets, spanning=False).distinct()
            )

    def _classes(self, docs: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
        """Return each row's equivalence class, and one shingle set for each class that could match another."""
        rows = store(build_shingle_sets(docs, self.width, self.percent))
        sets = store(
            rows.where("size(shingles) > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("set_id"), first("shingles").alias("shingles"))
        )
        class_id = when(col("doc_id").isNotNull(), coalesce("set_id", "doc_id")).alias(
            "class_id"
        )
        return (
            rows.join(sets, ["digest", "n_shingles"], "left").select(
                "doc_id", "n_shingles", class_id
            ),
            sets,
        )

    def _homes(self, sets: DataFrame, store: Store) -> DataFrame:
        """Assign each set to the tiles that index it, keyed by ``area`` and ``tile``, with the count of ``tiles``."""
        size = col("n_shingles")
        n_shared = F.size("shingles").cast("long")
        prefix = F.slice(
            "shingles", 1, (n_shared - ceil(size * self.percent / 100) + 1).cast("int")
        )
        slots = least(
            ceil(n_shared / _SHINGLES_PER_SLOT), lit(math.ceil(self.tile_places / 8))
        )
        ranked_shingles = posexplode(prefix).alias("rank", "shingle")
        postings = sets.select(
            "set_id",
            size,
            n_shared.alias("shared"),
            slots.alias("places"),
            ranked_shingles,
        )
        # Positional filter: two sets overlap by at most the shingles remaining in either from their first shared one.
        # In the smaller set, that bound must meet the threshold against an equal-sized set; only such sets can lead.
        max_overlap = col("shared") - col("rank")
        is_leader_candidate = meets_jaccard_threshold(
            max_overlap, size, size, self.percent
        )
        leaders = store(
            postings.groupBy("shingle")
            .agg(
                F.min(when(is_leader_candidate, col("set_id"))).alias("leader"),
                F.min(when(is_leader_candidate, size)).alias("smallest"),
                count("*").alias("holders"),
            )
            .where("holders > 1 AND leader IS NOT NULL")
        )
        block_members = store(
            postings.join(leaders, "shingle")
            .where(
                meets_jaccard_threshold(
                    max_overlap, size, col("smallest"), self.percent
                )
            )
            .select("leader", "set_id", "places")
            .distinct()
        )
        block_loads = store(
            block_members.groupBy("leader").agg(F.sum("places").alias("load"))
        )
        total_load = block_loads.agg(F.sum("load")).first()[0] or 0
        num_shared_tiles = max(
            math.ceil(2 * total_load / self.tile_places),
            shuffle_partitions(sets.sparkSession),
        )
        num_tiles = ceil(col("load") / self.tile_places)
        area = when(num_tiles > 1, col("leader")).otherwise(
            pmod(xxhash64("leader"), num_shared_tiles)
        )
        tile = when(
            num_tiles > 1, pmod(xxhash64("set_id", "leader"), num_tiles)
        ).otherwise(_SHARED_TILE)
        assignments = block_members.join(block_loads, "leader").withColumns(
            {"area": area, "tile": tile, "tiles": num_tiles}
        )
        # Replicate the leader to every tile of its block so that the first pass can already connect the tiles.
        leader_tiles = when(
            (col("set_id") == col("leader")) & (num_tiles > 1),
            sequence(lit(0), num_tiles - 1),
        )
        assignments = assignments.withColumn(
            "tile", explode(coalesce(leader_tiles, array("tile")))
        )
        return store(
            assignments.select("set_id", "places", "area", "tile", "tiles").distinct()
        )

    def _across_tiles(self, assignments: DataFrame, store: Store) -> DataFrame:
        """Replicate the sets outside an area's largest component to all its tiles, in tile-sized query groups."""
        component_loads = assignments.groupBy("area", "component").agg(
            F.sum("places").alias("load")
        )
        areas = store(
            component_loads.groupBy("area").agg(
                F.max(struct("load", "component"))["component"].alias("main"),
                ceil((F.sum("load") - F.max("load")) / self.tile_places).alias(
                    "parties"
                ),
            )
        )
        pending = assignments.join(areas.where("parties > 0"), "area")
        index_rows = pending.withColumn(
            "party", expr("explode(sequence(0L, parties - 1))")
        )
        query_rows = (
            pending.where("component != main")
            .dropDuplicates(["area", "set_id"])
            .withColumn("party", pmod(xxhash64("set_id"), "parties"))
            .withColumn("tile", expr("explode(sequence(0L, tiles - 1))"))
        )
        return _assign_join_roles(index_rows, indexed=True, query=False).unionByName(
            _assign_join_roles(query_rows, indexed=False, query=True)
        )

    def _join(self, tile_rows: DataFrame, sets: DataFrame, spanning: bool) -> DataFrame:
        percent = self.percent

        def join_tile(tile: pa.Table) -> pa.Table:
            return (
                _find_spanning_edges(tile, percent)
                if spanning
                else _find_all_edges(tile, percent)
            )

        tiles = tile_rows.join(sets.drop("digest"), "set_id").groupBy(
            "area", "tile", "party"
        )
        return tiles.applyInArrow(
            join_tile,
            "class_id long, other_id long" + ("" if spanning else ", jaccard double"),
        )


def _assign_intra_tile_roles(assignments: DataFrame) -> DataFrame:
    return _assign_join_roles(
        assignments.withColumn("party", lit(-1)), indexed=True, query=True
    )


def _assign_join_roles(df: DataFrame, indexed: bool, query: bool) -> DataFrame:
    roles = lit(indexed).alias("indexed"), lit(query).alias("query")
    return df.select("area", "tile", "party", "set_id", "component", *roles)


def _verify_candidates(
    tile: pa.Table, components: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield query rows with their matching rows and Jaccard similarities.

    Candidates already in the query row's component are skipped. Callers may update ``components`` between yields.
    """
    shingles, bounds = tokens.from_list_array(tile["shingles"])
    sizes = tile["n_shingles"].to_numpy()
    lengths = np.diff(bounds)
    vectors = build_count_vectors(shingles, bounds)
    index_rows, query_rows = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("indexed", "query")
    )
    tree = CountVectorRTree(vectors[index_rows], sizes[index_rows])
    codes, uniques = pd.factorize(shingles)
    last_query_row = np.full(len(uniques), -1, np.int32)
    for batch in np.split(
        query_rows, range(_QUERY_BATCH_SIZE, len(query_rows), _QUERY_BATCH_SIZE)
    ):
        query_indices, hits = tree.search(vectors[batch], sizes[batch], percent)
        for start, end in pairwise(tokens.run_bounds(query_indices)):
            row = batch[query_indices[start]]
            candidates = index_rows[hits[start:end]]
            if len(candidates := candidates[components[candidates] != components[row]]):
                last_query_row[codes[bounds[row] : bounds[row + 1]]] = row
                in_query = (
                    last_query_row[
                        codes[
                            tokens.concat_ranges(
                                bounds[candidates], lengths[candidates]
                            )
                        ]
                    ]
                    == row
                )
                overlap = tokens.sums(
                    in_query, tokens.counts_to_bounds(lengths[candidates])
                )
                is_match = meets_jaccard_threshold(
                    overlap, sizes[row], sizes[candidates], percent
                )
                yield row, candidates[is_match], (
                    overlap / (sizes[row] + sizes[candidates] - overlap)
                )[is_match]


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return edges that span the tile's connected components, at most one per row."""
    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    for row, matches, _ in _verify_candidates(tile, components, percent):
        to_merge = components[np.append(matches, row)]
        components[np.isin(components, to_merge)] = to_merge.min()
    return pa.table({"class_id": components, "other_id": initial_components}).filter(
        components != initial_components
    )


def _find_all_edges(tile: pa.Table, percent: int) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    edges = [(ids[:0], ids[:0], np.zeros(0))]
    for row, matches, jaccard in _verify_candidates(tile, ids, percent):
        edges.append(
            (
                np.minimum(ids[row], ids[matches]),
                np.maximum(ids[row], ids[matches]),
                jaccard,
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*edges))), ["class_id", "other_id", "jaccard"]
    )
