"""Near-duplicate detection with MinHash LSH, Bayesian candidate pruning and exact Jaccard verification.

Every pair that shares a band is either tested or already known to be connected, without
materializing all pairs in a bucket:

1. Texts with identical shingle sets are deduplicated into a single node.
2. Each node is paired with the pivot of each of its buckets: the most central member, which for
   edited copies is the original. This is linear in the bucket size, and connects most components.
3. A bucket whose non-pivot nodes still span several components is split into tiles of bounded size,
   skipping pairs within its largest component. A task tests a tile and returns only a spanning forest.

Texts are shuffled only if they belong to a pair that passes pruning or to such a bucket.
"""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundstats.llm import minhash
from roundstats.llm.arrays import run_offsets
from roundstats.llm.minhash import SimilaritySettings
from roundstats.llm.tasks import (
    iter_sorted_groups,
    map_text_chunks,
    repartition_if_small,
)
from roundstats.operators.components import connected_components
from roundstats.operators.joins import Lookup, join_lookup
from roundstats.workspace import materialize_with, stage

# A tile is a pair of blocks. A block holds about this many nodes, or fewer if their texts are long.
_BLOCK_NODES = 192
_BLOCK_SHINGLES = 192 * 1024


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Two texts are connected if the
    Jaccard similarity of their shingle sets meets the threshold. `component_id` is the smallest id in
    the connected component, and the row with that id is kept. Texts that are null or have no words
    match nothing. Rows are distinguished by their text, so ids need not be unique. `component_id` is
    null only if every id in the group is null. Other columns are ignored.
    """
    return _assign_duplicate_groups(
        _add_text_key(documents, doc_id, text), similarity
    ).drop("text_key")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    groups = _assign_duplicate_groups(
        _add_text_key(documents, doc_id, text), similarity
    )
    join_keys = [f"{name}_{uuid.uuid4().hex}" for name in ("doc_id", "text_key")]
    key_counts = (
        groups.groupBy("doc_id", "text_key", "kept")
        .count()
        .toDF(*join_keys, "kept", "count")
    )
    duplicates = Lookup.of(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)),
        any_repeated=F.bool_or("kept"),
    )
    keyed_df = documents.withColumns(
        dict(zip(join_keys, [F.col(doc_id).cast("long"), F.xxhash64(text)]))
    )
    deduplicated_df = join_lookup(
        keyed_df, duplicates.select(*join_keys), join_keys, "left_anti"
    )
    if duplicates.totals["any_repeated"]:
        repeated_keys = Lookup.of(duplicates.rows.filter("kept").select(*join_keys))
        deduplicated_df = deduplicated_df.union(
            join_lookup(keyed_df, repeated_keys, join_keys, "left_semi").dropDuplicates(
                join_keys
            )
        )
    return deduplicated_df.drop(*join_keys)


def _add_text_key(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    return documents.select(F.col(doc_id).cast("long"), F.xxhash64(text), text).toDF(
        "doc_id", "text_key", "text"
    )


def _assign_duplicate_groups(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    sketch = map_text_chunks(
        lambda chunk: minhash.sketch(chunk, similarity), minhash.SKETCH_SCHEMA, "text"
    )
    sketches = stage(
        repartition_if_small(texts)
        .withColumn("sketch", sketch)
        .select("doc_id", "text_key", "sketch.*")
    )
    nodes = stage(_deduplicate_shingle_sets(sketches))
    components = Lookup.of(_find_connected_components(nodes, texts, similarity))

    node_components = join_lookup(
        nodes.select("node", "set_key", "doc_id", "copies"),
        components,
        ["node"],
        "left",
    )
    node_components = node_components.withColumn(
        "component", F.coalesce("component", "node")
    )
    component_stats = node_components.groupBy("component").agg(
        F.min("doc_id").alias("least_id"), F.sum("copies").alias("size")
    )
    duplicate_groups = Lookup.of(component_stats.filter(F.col("size") > 1).drop("size"))
    min_id_by_set = Lookup.of(
        join_lookup(node_components, duplicate_groups, ["component"]).select(
            "set_key", "least_id"
        )
    )
    joined_df = join_lookup(
        sketches.drop("signature"), min_id_by_set, ["set_key"], "left"
    )
    component_id = F.coalesce("least_id", "doc_id")
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return joined_df.select(
        "doc_id",
        "text_key",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, represented by its row with the smallest id.

    Node ids are stable only after the result has been written.
    """
    first_row = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", "text_key", "n_shingles", "signature")
    ).alias("first")
    distinct_sets = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(first_row, F.count("*").alias("copies"))
    )
    first_row_columns = (
        f"first.{name}" for name in ("doc_id", "text_key", "n_shingles", "signature")
    )
    return distinct_sets.select(
        F.monotonically_increasing_id().alias("node"),
        "set_key",
        "copies",
        *first_row_columns,
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Map each non-root `node` to its `component`, identified by the root (first) node of that component."""
    bucket_members = stage(_find_shared_buckets(nodes, similarity))
    candidate_nodes = Lookup.of(
        nodes.join(bucket_members, "node", "left_semi").select(
            "node", "doc_id", "text_key", "signature"
        )
    )
    candidates = join_lookup(texts, candidate_nodes, ["doc_id", "text_key"]).select(
        "node", "signature", "text"
    )
    candidates = stage(candidates.dropDuplicates(["node"]))

    pivots = bucket_members.groupBy("bucket").agg(
        F.max_by("node", F.struct("neighbours", "node")).alias("pivot")
    )
    non_pivots = join_lookup(bucket_members, Lookup.of(pivots), ["bucket"]).filter(
        F.col("node") != F.col("pivot")
    )
    components = connected_components(
        _find_pivot_edges(non_pivots, candidates, similarity)
    )
    member_components = join_lookup(non_pivots, Lookup.of(components), ["node"], "left")
    tiles = _assign_tiles(
        member_components.withColumn("component", F.coalesce("component", "node"))
    )
    tile_edges, metrics = materialize_with(
        _links_in_tiles(tiles, candidates, similarity), links=F.count("*")
    )
    return (
        connected_components(components.union(tile_edges))
        if metrics["links"]
        else components
    )


def _find_shared_buckets(nodes: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each node's LSH buckets that have multiple members. `neighbours` sums their sizes as a centrality score."""
    n_bands, band_width = similarity.banding
    band_bytes = band_width * minhash.SIGNATURE_TYPE.itemsize
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(n_bands)
    ]
    bands = nodes.select(
        "node", "n_shingles", F.posexplode(F.array(*buckets)).alias("band", "bucket")
    )
    bucket_members = join_lookup(
        bands,
        Lookup.of(bands.groupBy("bucket").count().filter(F.col("count") > 1)),
        ["bucket"],
    )
    return bucket_members.withColumn(
        "neighbours", F.sum("count").over(Window.partitionBy("node"))
    ).drop("count")


def _find_pivot_edges(
    non_pivots: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def passes_pruning(
        node_signatures: pa.Array, pivot_signatures: pa.Array
    ) -> pa.Array:
        signatures = minhash.decode_signatures(
            pa.concat_arrays([node_signatures, pivot_signatures])
        )
        indices = np.arange(len(node_signatures))
        return pa.array(
            np.isin(
                indices,
                minhash.prune_candidate_pairs(
                    signatures, indices, indices + len(indices), similarity
                ),
            )
        )

    def meets_threshold(node_texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays([node_texts, pivot_texts]).dictionary_encode()
        shingle_sets = minhash.compute_shingle_sets(
            encoded.dictionary, similarity.shingle_words
        )
        pairs = encoded.indices.to_numpy().reshape(2, -1).T
        return pa.array(
            [
                minhash.meets_jaccard_threshold(
                    shingle_sets[a], [shingle_sets[b]], similarity
                )[0]
                for a, b in pairs
            ],
            pa.bool_(),
        )

    pairs = stage(non_pivots.select("node", "pivot").distinct())
    pairs = stage(
        _passing(pairs, candidates.select("node", "signature"), passes_pruning)
    )
    return _passing(pairs, candidates.select("node", "text"), meets_threshold)


def _passing(pairs: DataFrame, node_values: DataFrame, predicate) -> DataFrame:
    """Return the pairs whose node and pivot values satisfy `predicate`.

    The join is salted to avoid skew: a pivot's value is replicated once per block of its pairs.
    """
    salt_counts = pairs.groupBy("pivot").agg(
        F.ceil(F.count("*") / _BLOCK_NODES).alias("ways")
    )
    skewed_pivots = Lookup.of(salt_counts.filter(F.col("ways") > 1))
    n_salts = F.coalesce("ways", F.lit(1))
    left = join_lookup(pairs, skewed_pivots, ["pivot"], "left").withColumn(
        "way", F.pmod(F.xxhash64("node"), n_salts)
    )
    right = join_lookup(
        node_values.toDF("pivot", "theirs"), skewed_pivots, ["pivot"], "left"
    )
    right = right.select(
        "pivot", "theirs", F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("way")
    )
    joined_df = left.join(node_values.toDF("node", "own"), "node").join(
        right, ["pivot", "way"]
    )
    return joined_df.filter(
        map_text_chunks(predicate, "boolean", "own", F.col("theirs"))
    ).select("node", "pivot")


def _assign_tiles(bucket_members: DataFrame) -> DataFrame:
    """Explode the members of buckets that span several components into one row per member and `tile`.

    The blocks of a bucket's largest component (its `core`) get negative ids and are not paired with each other.
    """
    node_load = F.greatest(F.col("n_shingles"), F.lit(_BLOCK_SHINGLES // _BLOCK_NODES))
    component_loads = bucket_members.groupBy("bucket", "component").agg(
        F.sum(node_load).alias("load")
    )
    largest_component = F.max(F.struct("load", "component"))
    bucket_loads = component_loads.groupBy("bucket").agg(
        largest_component.alias("core"), F.sum("load").alias("all")
    )
    unresolved_buckets = bucket_loads.filter(F.col("all") > F.col("core.load")).select(
        "bucket",
        F.col("core.component").alias("core"),
        F.ceil(F.col("core.load") / _BLOCK_SHINGLES).alias("core_blocks"),
        F.ceil((F.col("all") - F.col("core.load")) / _BLOCK_SHINGLES).alias(
            "other_blocks"
        ),
    )
    in_core = F.col("component") == F.col("core")
    node_hash = F.xxhash64("node")
    block = F.when(in_core, -1 - F.pmod(node_hash, "core_blocks")).otherwise(
        F.pmod(node_hash, "other_blocks")
    )
    partner_blocks = F.sequence(
        F.when(in_core, 0).otherwise(-F.col("core_blocks")), F.col("other_blocks") - 1
    )
    block_members = join_lookup(
        bucket_members, Lookup.of(unresolved_buckets), ["bucket"]
    ).withColumn("block", block)
    tile_members = block_members.withColumn("partner", F.explode(partner_blocks))
    return tile_members.select(
        _tile_key().alias("tile"),
        "band",
        "block",
        "partner",
        "node",
        "component",
        "n_shingles",
    )


def _tile_key() -> Column:
    return F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )


def _links_in_tiles(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            if edges := list(_find_spanning_edges(tile, similarity)):
                yield pa.record_batch(list(np.array(edges).T), ["node", "component"])

    partitioned_tiles = (
        tiles.join(candidates, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return partitioned_tiles.mapInArrow(find_edges, "node long, component long")


def _find_spanning_edges(
    tile: pa.Table, similarity: SimilaritySettings
) -> Iterator[tuple[int, int]]:
    """Yield edges between the components of a tile, skipping those made redundant by earlier edges."""
    left, right = _find_candidate_pairs(tile, similarity)
    if not len(left):
        return
    candidate_rows = np.union1d(left, right)
    shingle_sets = dict(
        zip(
            candidate_rows.tolist(),
            minhash.compute_shingle_sets(
                tile["text"].take(candidate_rows), similarity.shingle_words
            ),
        )
    )
    components = tile["component"].to_numpy().copy()
    offsets = run_offsets(left)
    for node, neighbours in zip(left[offsets[:-1]], np.split(right, offsets[1:-1])):
        neighbours = neighbours[components[neighbours] != components[node]]
        if len(neighbours):
            is_similar = minhash.meets_jaccard_threshold(
                shingle_sets[node],
                [shingle_sets[neighbour] for neighbour in neighbours.tolist()],
                similarity,
            )
            for component in np.unique(components[neighbours[is_similar]]):
                yield component, components[node]
                components[components == component] = components[node]


def _find_candidate_pairs(
    tile: pa.Table, similarity: SimilaritySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's unconnected pairs that pass pruning. A pair is considered only in its first shared band."""
    block, partner, component, set_sizes = (
        tile[name].to_numpy()
        for name in ("block", "partner", "component", "n_shingles")
    )
    is_eligible = (partner[:, None] == block) & (component[:, None] != component)
    passes_size_filter = similarity.reached(set_sizes[:, None], set_sizes)
    left, right = np.nonzero(
        np.triu(is_eligible & passes_size_filter & passes_size_filter.T)
    )
    signatures = minhash.decode_signatures(tile["signature"])
    band_width = similarity.banding[1]
    earlier_bands = signatures[:, : tile["band"][0].as_py() * band_width].reshape(
        len(tile), -1, band_width
    )
    for band in earlier_bands.transpose(1, 0, 2):
        if not len(left):
            break
        band_differs = (band[left] != band[right]).any(axis=1)
        left = left[band_differs]
        right = right[band_differs]
    remaining = minhash.prune_candidate_pairs(signatures, left, right, similarity)
    return left[remaining], right[remaining]
