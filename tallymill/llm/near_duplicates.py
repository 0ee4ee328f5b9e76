"""Near-duplicate document clustering using LSH banding over SetSketch registers.

Documents with an identical band of registers share an LSH *bucket*. Comparing all pairs in a bucket
would take quadratic time, and connected components only need a spanning set of edges. The steps:

1. Deduplicate documents with identical shingle sets, keeping the smallest id as representative.
2. Compare each document with one *hub*, the most central document in any of its buckets. This
   resolves most near-duplicate clusters.
3. Treat a bucket as unresolved unless all its documents are linked to one hub. From hot buckets,
   prune documents that share too few shingles with other components to reach the threshold.
   This eliminates documents that only share a common passage.
4. Compare all remaining candidate pairs in *tiles*, each covering two size-bounded document blocks.

Each comparison filters on a likelihood-based similarity estimate, then verifies on the full shingle
sets. A tile returns a spanning forest of its edges rather than every matching pair.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from tallymill.llm import arrays
from tallymill.llm.corpus import select_document_texts, deduplicate_by_id
from tallymill.llm.parcels import (
    PARCEL_SCHEMA,
    pack_records,
    choose_num_partitions,
    unpack_records,
)
from tallymill.llm.salting import salted_join, salts
from tallymill.llm.set_sketch import (
    NUM_REGISTERS,
    estimate_jaccard,
    shingle_sets,
    compute_set_sketches,
)
from tallymill.operators.graphs import connected_components
from tallymill.sources.scratch import Workspace
from tallymill.sources.sizing import broadcast_if_few_rows

# A band is four registers (eight bytes). At similarity 0.75, all 48 miss with probability 1e-8.
_BAND_BYTES = 8
_NUM_BANDS = 2 * NUM_REGISTERS // _BAND_BYTES
# Skip a pair's exact comparison only if the log-likelihood ratio against a match reaches this.
_MAX_LOG_LIKELIHOOD_RATIO = 20

CROWD = 64
BLOCK_SHINGLES = 400_000

_LEFT, _RIGHT, _BOTH = -1, 1, 0

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, registers binary"
_CANDIDATE_SCHEMA = "doc_id long, text string, registers binary"
# A shingle in a block, with the min and max component id of the documents that contain it.
_SHINGLE_DTYPE = np.dtype(
    [("shingle", "<u8"), ("block", "<i8"), ("first", "<i8"), ("last", "<i8")]
)


def near_duplicate_groups(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``.

    Two documents are linked if their shingle sets (see ``shingle_sets``) have a Jaccard
    similarity of at least ``percent``. The LSH bands are tuned for thresholds of 70 and above;
    recall drops below that.

    Null texts and texts without words match nothing, long texts are not truncated, and exact
    duplicates keep the smallest id. Null ids are dropped, duplicate ids count once (see
    ``deduplicate_by_id``), other columns are ignored, and empty input gives empty output.
    """
    texts = select_document_texts(docs)
    with Workspace(docs.sparkSession, "near-duplicates") as work:
        sketches = work.store(
            texts.mapInArrow(partial(_compute_sketches, shingle_words), _SKETCH_SCHEMA)
        )
        digest_groups = work.store(
            sketches.groupBy("digest").agg(F.min("doc_id").alias("node"), salts())
        )
        canonical_ids = broadcast_if_few_rows(
            digest_groups.select(col("node").alias("doc_id"))
        )
        doc_buckets = _assign_lsh_buckets(
            sketches.where(col("n_shingles") > 0).join(canonical_ids, "doc_id", "semi")
        )
        members = work.store(
            _get_bucket_members(
                doc_buckets, work.store(_find_shared_buckets(doc_buckets))
            )
        )
        doc_blocks = work.store(_assign_blocks(work.store(_assign_hubs(members))))
        # Shuffle texts for the comparisons, since they are much smaller than their shingle sets.
        candidates = work.store(
            texts.join(
                broadcast_if_few_rows(members.select("doc_id")), "doc_id", "semi"
            ).mapInArrow(partial(_with_registers, shingle_words), _CANDIDATE_SCHEMA)
        )
        match_params = {"percent": percent, "width": shingle_words}
        hub_edges = work.store(
            _find_edges(
                work.store(_build_hub_tiles(doc_blocks)), candidates, **match_params
            )
        )
        labelled = work.store(_label_by_hub(doc_blocks, hub_edges))
        cells = work.store(_get_unresolved_cells(labelled.join(members, "doc_id")))
        hot_docs = broadcast_if_few_rows(
            work.store(_get_hot_bucket_docs(cells, labelled))
        )
        hot_docs = work.store(candidates.drop("registers").join(hot_docs, "doc_id"))
        cells = work.store(_prune_hot_buckets(cells, hot_docs, **match_params))
        edges = hub_edges.unionByName(
            _find_edges(work.store(_open_tiles(cells)), candidates, **match_params)
        )

        roots = digest_groups.join(
            connected_components(work.store(edges)), "node", "left"
        )
        component = coalesce("root", "node")
        return work.result(
            salted_join(sketches.drop("registers"), roots, "digest").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                (col("doc_id") == component).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Keep the lowest-id document of each group in ``near_duplicate_groups``, with all columns."""
    groups = near_duplicate_groups(docs, percent, shingle_words)
    duplicate_ids = groups.where(~col("kept")).select("doc_id")
    return deduplicate_by_id(docs).join(
        broadcast_if_few_rows(duplicate_ids), "doc_id", "anti"
    )


def _compute_sketches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in arrays.iter_text_blocks(batches, arrays.SMALL_BLOCK_BYTES):
        shingles, offsets = shingle_sets(docs["text"], width)
        # Empty sets must not match each other, so use the document id as their digest.
        digests = [
            (
                hashlib.sha256(doc_shingles).digest()[:16]
                if len(doc_shingles)
                else str(doc_id).encode()
            )
            for doc_id, doc_shingles in zip(
                docs["doc_id"], np.split(shingles, offsets[1:-1]), strict=True
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "registers": _compute_registers(shingles, offsets),
            }
        )


def _with_registers(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in arrays.iter_text_blocks(batches, arrays.SMALL_BLOCK_BYTES):
        yield docs.append_column(
            "registers", _compute_registers(*shingle_sets(docs["text"], width))
        )


def _build_shingle_arrays(docs: pa.Table, width: int) -> pa.Array:
    shingles, offsets = shingle_sets(docs["text"].combine_chunks(), width)
    return arrays.list_array(pa.array(shingles), offsets)


def _compute_registers(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    registers = compute_set_sketches(shingles, offsets).reshape(-1)
    return arrays.binary_array(registers, np.arange(len(offsets)) * 2 * NUM_REGISTERS)


def _assign_lsh_buckets(sketches: DataFrame) -> DataFrame:
    keys = (
        f"xxhash64({band}, substring(registers, {band * _BAND_BYTES + 1}, {_BAND_BYTES}))"
        for band in range(_NUM_BANDS)
    )
    return sketches.selectExpr(
        "doc_id", "n_shingles", f"explode(array({', '.join(keys)})) bucket"
    )


def _find_shared_buckets(doc_buckets: DataFrame) -> DataFrame:
    return (
        doc_buckets.groupBy("bucket")
        .agg(count("*").alias("size"), salts())
        .where("size > 1")
    )


def _get_bucket_members(doc_buckets: DataFrame, shared_buckets: DataFrame) -> DataFrame:
    """Return documents in shared ``buckets``, with the total size of those buckets as ``pull``."""
    return (
        salted_join(doc_buckets, shared_buckets, "bucket")
        .groupBy("doc_id", "n_shingles")
        .agg(collect_list("bucket").alias("buckets"), F.sum("size").alias("pull"))
    )


def _assign_hubs(members: DataFrame) -> DataFrame:
    doc_buckets = members.select(
        "doc_id", "n_shingles", "pull", explode("buckets").alias("bucket")
    )
    bucket_hubs = doc_buckets.groupBy("bucket").agg(
        F.max(struct("pull", "doc_id")).alias("best"), salts()
    )
    return (
        salted_join(doc_buckets.drop("pull"), bucket_hubs, "bucket")
        .groupBy("doc_id", "n_shingles")
        .agg(F.max("best")["doc_id"].alias("hub"))
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each hub's documents into blocks sized by shingle and register count."""
    total_size = F.sum(col("n_shingles") + NUM_REGISTERS)
    block_counts = members.groupBy("hub").agg(
        ceil(total_size / BLOCK_SHINGLES).alias("blocks"), salts()
    )
    block = xxhash64("hub", pmod(xxhash64("doc_id", "hub"), "blocks"))
    return salted_join(members, block_counts, "hub").select(
        *members.columns, block.alias("block")
    )


def _build_hub_tiles(doc_blocks: DataFrame) -> DataFrame:
    non_hubs = doc_blocks.where(col("doc_id") != col("hub")).withColumnRenamed(
        "block", "tile"
    )
    hubs = non_hubs.select(col("hub").alias("doc_id"), "tile", lit(_LEFT).alias("side"))
    return hubs.distinct().union(non_hubs.select("doc_id", "tile", lit(_RIGHT)))


def _label_by_hub(doc_blocks: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Label documents with their hub if linked to it, and move the rest to separate blocks."""
    joined = doc_blocks.join(
        hub_edges.withColumnRenamed("other", "doc_id"), "doc_id", "left"
    )
    label = when(col("node").isNotNull() | (col("doc_id") == col("hub")), col("hub"))
    block = shiftrightunsigned(xxhash64("block", label.isNull()), 1)
    return joined.select(
        "doc_id", "n_shingles", label.alias("label"), block.alias("block")
    )


def _get_unresolved_cells(members: DataFrame) -> DataFrame:
    """Group the ``docs`` of each unresolved bucket into cells by block and label.

    ``crowded`` flags hot buckets; ``outside`` flags cells without the bucket's most common label.
    """
    cells = (
        members.select("doc_id", "block", "label", explode("buckets").alias("bucket"))
        .groupBy("bucket", "block", "label")
        .agg(collect_list("doc_id").alias("docs"))
    )
    size_and_label = when(col("label").isNotNull(), struct("size", "label"))
    buckets = (
        cells.groupBy("bucket", "label")
        .agg(F.sum(size("docs")).alias("size"), salts("block"))
        .groupBy("bucket")
        .agg(
            F.sum("size").alias("size"),
            F.max(size_and_label).alias("main"),
            bit_or("salts").alias("salts"),
        )
        .where(~col("size").eqNullSafe(col("main.size")))
    )
    return salted_join(cells, buckets, "bucket", "block").select(
        *cells.columns,
        (col("size") > CROWD).alias("crowded"),
        coalesce(col("label") != col("main.label"), lit(True)).alias("outside"),
    )


def _get_hot_bucket_docs(cells: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return documents in hot buckets. Those with the same ``family`` are known to be connected."""
    doc_ids = cells.where("crowded").select(explode("docs").alias("doc_id")).distinct()
    component = coalesce("label", "doc_id").alias("family")
    return labelled.join(doc_ids, "doc_id").select(
        "doc_id", "n_shingles", "block", component
    )


def _prune_hot_buckets(
    cells: DataFrame, hot_docs: DataFrame, percent: int, width: int
) -> DataFrame:
    """Remove documents from hot buckets if they cannot produce a new edge.

    The number of shingles a document shares with other components is an upper bound on its
    intersection with any one of them. Shared shingles are determined once per block and shingle.
    """
    total_shingles = hot_docs.agg(F.sum("n_shingles")).first()[0] or 0
    num_partitions = choose_num_partitions(
        hot_docs.sparkSession, total_shingles, BLOCK_SHINGLES
    )

    def pack_block_shingles(block: pa.Table) -> pa.Table:
        sets = _build_shingle_arrays(block, width)
        records = np.empty(_set_sizes(sets).sum(), _SHINGLE_DTYPE)
        records["shingle"], records["block"] = _hashes(sets), block["block"][0].as_py()
        records["first"] = records["last"] = np.repeat(
            block["family"].to_numpy(), _set_sizes(sets)
        )
        records = _merge_component_ranges(records)
        records = records[arrays.run_start_mask(records["shingle"])]
        return pa.table(pack_records(records, records["shingle"] % num_partitions))

    def find_shared_shingles(packed: pa.Table) -> pa.Table:
        records = _merge_component_ranges(unpack_records(packed, _SHINGLE_DTYPE))
        records = records[records["first"] != records["last"]]
        return pa.table(pack_records(records["shingle"], records["block"]))

    def find_eligible_docs(block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        sets = _build_shingle_arrays(block, width)
        overlaps = _intersection_sizes(
            sets, np.sort(unpack_records(shared_shingles, _SHINGLE_DTYPE["shingle"]))
        )
        eligible_ids = block["doc_id"].filter(
            100 * overlaps >= percent * _set_sizes(sets)
        )
        return pa.table(
            {"block": block["block"][:1], "able": pa.array([eligible_ids.to_numpy()])}
        )

    block_shingles = hot_docs.groupBy("block").applyInArrow(
        pack_block_shingles, PARCEL_SCHEMA
    )
    shared_shingles = block_shingles.groupBy("part").applyInArrow(
        find_shared_shingles, PARCEL_SCHEMA
    )
    eligible_docs = (
        hot_docs.groupBy("block")
        .cogroup(shared_shingles.groupBy("part"))
        .applyInArrow(find_eligible_docs, "block long, able array<long>")
    )
    docs = when(col("crowded"), array_intersect("docs", "able")).otherwise(col("docs"))
    pruned = cells.join(eligible_docs, "block", "left").withColumn("docs", docs)
    return pruned.where(size("docs") > 0).drop("able", "crowded")


def _merge_component_ranges(records: np.ndarray) -> np.ndarray:
    """Sort by shingle and give each record the min and max component id for its shingle."""
    records = np.take(records, np.argsort(records["shingle"]))
    is_run_start = arrays.run_start_mask(records["shingle"])
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    records["first"] = np.minimum.reduceat(records["first"], run_starts)[run_ids]
    records["last"] = np.maximum.reduceat(records["last"], run_starts)[run_ids]
    return records


def _open_tiles(cells: DataFrame) -> DataFrame:
    """Build tiles pairing each ``outside`` cell with its bucket's cells of another or no label."""
    cell = struct("block", "label", "docs")
    outside_cells = cells.where("outside").select("bucket", cell.alias("far"))
    outside_with_salts = (
        cells.groupBy("bucket").agg(salts("block")).join(outside_cells, "bucket")
    )
    cell_pairs = salted_join(cells, outside_with_salts, "bucket", "block").where(
        coalesce(col("label") != col("far.label"), lit(True))
        & ((col("block") != col("far.block")) | (size("docs") > 1))
    )
    block = col("block")
    other_block = col("far.block")
    side = (
        when(block < other_block, _LEFT)
        .when(block > other_block, _RIGHT)
        .otherwise(_BOTH)
    )
    tile_sides = array(
        struct(side.alias("side"), col("docs")),
        struct((-side).alias("side"), col("far.docs").alias("docs")),
    )
    tile = xxhash64(least(block, other_block), greatest(block, other_block))
    return (
        cell_pairs.select(tile.alias("tile"), inline(tile_sides))
        .groupBy("tile", "side")
        .agg(array_distinct(flatten(collect_list("docs"))).alias("docs"))
        .select(explode("docs").alias("doc_id"), "tile", "side")
    )


def _find_edges(
    doc_tiles: DataFrame, candidates: DataFrame, percent: int, width: int
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, percent, width)

    tiles = candidates.join(broadcast_if_few_rows(doc_tiles), "doc_id").groupBy("tile")
    return tiles.applyInArrow(find_tile_edges, "node long, other long")


def _find_spanning_edges(tile: pa.Table, percent: int, width: int) -> pa.Table:
    """Return a spanning forest of the tile's matches, from ``node`` (left) to ``other`` (right)."""
    doc_ids = tile["doc_id"].to_numpy()
    sides = tile["side"].to_numpy()
    packed, _ = arrays.byte_view(tile["registers"].combine_chunks())
    registers = packed.view("<u2").reshape(-1, NUM_REGISTERS)
    bands = packed.view(np.uint64).reshape(-1, _NUM_BANDS)
    sets = _build_shingle_arrays(tile, width)
    sizes = _set_sizes(sets)
    components = np.arange(len(tile))
    right_rows = np.flatnonzero(sides != _LEFT)
    src_rows = []
    dst_rows = []
    for src in np.flatnonzero(sides != _RIGHT):
        if sides[src] == _BOTH:
            right_rows = right_rows[right_rows != src]
        candidates = right_rows[components[right_rows] != components[src]]
        candidates = candidates[(bands[candidates] == bands[src]).any(axis=1)]
        if not len(candidates):
            continue
        _, log_likelihood_ratios = estimate_jaccard(
            registers[src],
            sizes[src],
            registers[candidates],
            sizes[candidates],
            percent / 100,
        )
        candidates = candidates[log_likelihood_ratios < _MAX_LOG_LIKELIHOOD_RATIO]
        overlaps = _intersection_sizes(
            sets.take(candidates), _hashes(sets[src : src + 1])
        )
        for dst in candidates[
            100 * overlaps >= percent * (sizes[src] + sizes[candidates] - overlaps)
        ]:
            if components[dst] != components[src]:
                components[components == components[dst]] = components[src]
                src_rows.append(src)
                dst_rows.append(dst)
    return pa.table({"node": doc_ids[src_rows], "other": doc_ids[dst_rows]})


def _hashes(sets: pa.Array) -> np.ndarray:
    return sets.flatten().to_numpy()


def _set_sizes(sets: pa.Array) -> np.ndarray:
    return sets.value_lengths().to_numpy().astype(np.int64)


def _intersection_sizes(sets: pa.Array, sorted_hashes: np.ndarray) -> np.ndarray:
    """Count the hashes in each set that also appear in ``sorted_hashes``."""
    match_indices, _ = arrays.lookup_hashes(_hashes(sets), sorted_hashes)
    return np.diff(
        np.searchsorted(match_indices, arrays.sizes_to_offsets(_set_sizes(sets)))
    )
