"""Exact Jaccard similarity self-join on word shingles, using multi-ordering prefix filtering.

Two similar sets share a prefix token under *any* global token ordering, so each additional ordering
prunes more candidates without false negatives (Rong et al., "Efficient and Scalable Processing of
String Similarity Join", 2013). The stages run from cheapest to most expensive:

1. Deduplicate identical sets, keeping one representative of each.
2. Prune sets whose hash-ordered prefix is mostly unique, without generating any pairs.
3. Sort the remaining sets under several orderings, each starting with a different permutation of
   the rare shingles. Pairs that match on rare shingles must match under every ordering.
4. Group sets that match on a common shingle into a neighbourhood instead of pairing them. Split it
   into tiles of bounded size and intersect the candidates of all orderings within each tile.
5. Verify the remaining candidates on the full sets and compute the transitive closure of the links.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.llm.batches import map_texts
from gridtide.llm.components import connected_components
from gridtide.llm.corpus import deduplicate_by_id
from gridtide.llm.joins import (
    broadcast_if_small,
    explode_buckets,
    hash_bucket,
    with_group_aggregates,
)
from gridtide.llm.prefix_filter import SimilarityParams, all_links, spanning_links
from gridtide.llm.words import shingle_sets
from gridtide.operators.keys import join_lookup
from gridtide.sources.snapshots import Snapshot, materialize
from gridtide.tuning import broadcast_rows

# A shingle is rare if it occurs in at most this many sets, which bounds its candidate pairs.
_MAX_RARE_FREQUENCY = 8

# Probes are truncated to 48 bits to reduce shuffle size. Collisions can only add false positives.
_PROBE_MASK = (1 << 48) - 1

# Fixed per-set cost added to a block's load, so that the number of tiny sets is bounded too.
_SET_OVERHEAD = 256


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityParams = SimilarityParams(),
    block_shingles: int = 250_000,
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their shingle sets.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum ``doc_id``) for
    each document. The threshold is inclusive. Shingles are compared by 64-bit hashes. Each task
    verifies two blocks of about ``block_shingles`` shingles at a time; this setting does not affect
    the result.

    A text shorter than the shingle size yields one shingle. Null or blank texts yield none and are
    never linked. Long texts are not truncated. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored. Empty input returns no rows.
    """
    membership, sets, blocks = _build_neighbourhoods(docs, similarity, block_shingles)
    roots = _resolve_components(blocks, sets, similarity, block_shingles)
    with_roots = join_lookup(
        membership, roots.rows, ["node"], "left", n_rows=roots.n_rows
    )
    return with_roots.select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id")
    )


def jaccard_links(
    docs: DataFrame,
    similarity: SimilarityParams = SimilarityParams(),
    block_shingles: int = 250_000,
) -> tuple[DataFrame, DataFrame]:
    """Return the self-join's membership and links, with the semantics of ``jaccard_components``.

    Membership maps each ``doc_id`` to a ``node``, the minimum id with an identical set. Each link
    has ``node`` (the smaller id), ``other`` and their ``jaccard``. The link count is quadratic in
    the size of a near-duplicate cluster, so prefer components when only the clusters are needed.
    """
    membership, sets, blocks = _build_neighbourhoods(docs, similarity, block_shingles)
    tiles = (
        _with_shingle_sets(blocks, sets)
        .withColumns(
            {"node": F.col("doc_id"), "met": explode_buckets(F.col("n_blocks"))}
        )
        .withColumns(
            {"band": F.least("block", "met"), "block": F.greatest("block", "met")}
        )
    )
    schema_cols = [F.col("node").alias("other"), F.lit(1.0).alias("jaccard")]
    links = _apply_per_tile(
        tiles, partial(all_links, similarity=similarity), *schema_cols
    )
    return membership.select("doc_id", "n_shingles", "node"), links.distinct()


def _build_neighbourhoods(
    docs: DataFrame, similarity: SimilarityParams, block_shingles: int
) -> tuple[DataFrame, DataFrame, Snapshot]:
    """Return the identical-set membership, the candidate sets and their block assignments.

    Both endpoints of every link share a neighbourhood, keyed by ``pivot``. Each member is assigned
    to one ``block`` of the neighbourhood's ``n_blocks``.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    sig_schema = "n_shingles long, digest binary, probes array<long>, spare long"
    signatures = materialize(
        map_texts(docs, partial(_compute_signatures, similarity=similarity), sig_schema)
    ).rows
    membership = _group_identical_sets(signatures)
    candidates = materialize(_filter_by_shared_probes(signatures, membership))

    texts = docs.join(
        broadcast_if_small(candidates.rows, candidates.n_rows), "doc_id", "left_semi"
    )
    set_schema = "shingles array<long>, size long, prefix_length int"
    sets = materialize(
        map_texts(texts, partial(_compute_full_sets, similarity=similarity), set_schema)
    ).rows
    prefixes = materialize(_compute_prefixes(sets, similarity)).rows
    matches = _match_on_rare_shingles(prefixes, similarity).union(
        _match_on_common_shingles(prefixes, similarity)
    )

    load_agg = (F.sum, F.col("size") + _SET_OVERHEAD)
    members = (
        with_group_aggregates(
            materialize(matches.distinct()).rows, "pivot", "doc_id", load=load_agg
        )
        .withColumn("n_blocks", F.ceil(F.col("load") / block_shingles))
        .withColumn("block", hash_bucket(F.col("n_blocks"), "doc_id"))
        .drop("load")
    )
    return (
        membership.rows,
        sets,
        materialize(members, n_split=F.count_if(F.col("n_blocks") > 1)),
    )


def _compute_signatures(
    texts: list[bytes], similarity: SimilarityParams
) -> Iterator[tuple]:
    """Yield each set's size, digest, hash-ordered prefix and allowed number of unique probes.

    The prefix is extended so that similar sets must share several of its tokens, not just one.
    """

    def required_overlap(size: int) -> int:
        return min(2 + size // 12, similarity.least_overlap(size))

    for shingles in shingle_sets(texts, similarity.shingle_words):
        size = len(shingles)
        probes = (
            shingles[: similarity.prefix_length(size, required_overlap(size))]
            & _PROBE_MASK
        )
        max_unique = len(probes) - required_overlap(similarity.least_overlap(size))
        yield size, blake2b(shingles, digest_size=16).digest(), probes, max_unique


def _compute_full_sets(
    texts: list[bytes], similarity: SimilarityParams
) -> Iterator[tuple]:
    for shingles in shingle_sets(texts, similarity.shingle_words):
        yield shingles, len(shingles), similarity.prefix_length(len(shingles))


def _group_identical_sets(signatures: DataFrame) -> Snapshot:
    """Map each document to a representative ``node``, shared by identical non-empty sets."""
    groups = with_group_aggregates(
        signatures.drop("probes"), "digest", "doc_id", least=(F.min, "doc_id")
    )
    node = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return materialize(
        groups.select("doc_id", "n_shingles", "spare", node.alias("node")),
        n_copies=F.count_if(F.col("doc_id") != F.col("node")),
    )


def _filter_by_shared_probes(signatures: DataFrame, membership: Snapshot) -> DataFrame:
    """Return the ids of representatives that share enough probes to be link candidates."""
    is_duplicate = F.col("doc_id") != F.col("node")
    duplicates = membership.rows.filter(is_duplicate).select("doc_id")
    unique_counts = (
        signatures.join(
            broadcast_if_small(duplicates, membership.figures["n_copies"]),
            "doc_id",
            "anti",
        )
        .select("doc_id", F.explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_unique"))
    )
    return (
        membership.rows.filter(~is_duplicate & (F.col("n_shingles") > 0))
        .join(unique_counts, "doc_id", "left")
        .filter(F.coalesce("n_unique", F.lit(0)) <= F.col("spare"))
        .select("doc_id")
    )


def _common_shingles(sets: DataFrame) -> DataFrame:
    """Return each set's common (non-rare) shingles, sorted by ascending frequency."""
    postings = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    counts = (
        postings.groupBy("shingle").count().filter(F.col("count") > _MAX_RARE_FREQUENCY)
    )
    common = materialize(counts, total=F.sum("count"))
    limit = broadcast_rows(sets.sparkSession)
    if common.n_rows <= max(limit, 0):
        with_counts = postings.join(F.broadcast(common.rows), "shingle")
    else:
        # Fewer than `limit` shingles can be this frequent, and none of the others is a hot key.
        is_hot = F.col("count") > common.figures["total"] / max(limit, 1)
        hot_keys = F.broadcast(common.rows.filter(is_hot))
        cold_postings = postings.join(hot_keys, "shingle", "anti").join(
            common.rows.filter(~is_hot), "shingle"
        )
        with_counts = postings.join(hot_keys, "shingle").unionByName(cold_postings)
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    return with_counts.groupBy("doc_id").agg(sorted_shingles.alias("common"))


def _compute_prefixes(sets: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Compute each set's rare prefix under every ordering and the common prefix that follows it."""
    common = F.coalesce("common", F.array().cast("array<long>"))
    split_sets = sets.join(_common_shingles(sets), "doc_id", "left").withColumns(
        {"common": common, "rare": F.array_except("shingles", common)}
    )

    def rare_prefix(ordering: int) -> Column:
        rehashed = F.transform(
            "rare", lambda shingle: F.xxhash64(shingle, F.lit(ordering))
        )
        return F.slice(F.sort_array(rehashed), 1, F.col("prefix_length"))

    common_length = F.greatest(F.col("prefix_length") - F.size("rare"), F.lit(0))
    return split_sets.select(
        "doc_id",
        "size",
        F.size("rare").alias("n_rare"),
        F.array(*map(rare_prefix, range(similarity.n_orders))).alias("rare_prefixes"),
        F.slice("common", 1, common_length).alias("common_prefix"),
    )


def _match_on_rare_shingles(
    prefixes: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Find pairs matching on rare shingles in every ordering and key both sets by one ``pivot``.

    If two similar sets share any rare shingle, their first shared token is rare in every ordering.
    Their overlap is bounded by the tokens remaining in either set from there (positional filter).
    """
    postings = (
        prefixes.select(
            "doc_id", "size", F.posexplode("rare_prefixes").alias("order", "prefix")
        )
        .select(
            "doc_id", "size", "order", F.posexplode("prefix").alias("position", "token")
        )
        .select(
            "token",
            "order",
            "doc_id",
            "size",
            F.expr("size - position").alias("remaining"),
        )
    )
    pivot_postings = postings.toDF(
        "token", "order", "pivot", "pivot_size", "pivot_remaining"
    )
    max_overlap = F.least("remaining", "pivot_remaining")
    pairs = (
        postings.join(pivot_postings, ["token", "order"])
        .filter(F.col("pivot") < F.col("doc_id"))
        .filter(similarity.is_reached(max_overlap, F.col("size"), F.col("pivot_size")))
        .groupBy("pivot", "pivot_size", "doc_id", "size")
        .agg(F.bit_or(F.expr("shiftleft(1, `order`)")).alias("orders"))
        .filter(F.bit_count("orders") == similarity.n_orders)
    )
    endpoints = F.stack(F.lit(2), "doc_id", "size", "pivot", "pivot_size")
    return pairs.select("pivot", endpoints.alias("doc_id", "size"))


def _match_on_common_shingles(
    prefixes: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return the sets with a common shingle in their prefix, keyed by that shingle's ``pivot``.

    The pivot is the set where the shingle has the earliest position. Most shingles of a
    near-duplicate cluster get the same pivot, so the cluster is verified once, not per shingle.
    """
    postings = prefixes.select(
        "doc_id",
        "size",
        "n_rare",
        F.posexplode("common_prefix").alias("index", "token"),
    ).select(
        "token", "doc_id", "size", (F.col("n_rare") + F.col("index")).alias("position")
    )
    with_token_stats = with_group_aggregates(
        postings,
        "token",
        "doc_id",
        earliest=(F.min, F.struct("position", "doc_id")),
        least_size=(F.min, "size"),
    )
    remaining = F.col("size") - F.col("position")
    candidates = with_token_stats.filter(
        similarity.is_reached(remaining, F.col("size"), F.col("least_size"))
    )
    return candidates.select(F.col("earliest.doc_id").alias("pivot"), "doc_id", "size")


def _resolve_components(
    blocks: Snapshot, sets: DataFrame, similarity: SimilarityParams, block_shingles: int
) -> Snapshot:
    """Map each non-root ``node`` to its ``root``, the minimum id in its component.

    Large neighbourhoods are split into blocks, and each block is first verified together with block
    0. This connects most of a near-duplicate cluster in linear time. Only the sets left outside the
    largest component are then compared against all blocks.
    """
    last_block = F.when(F.col("block") == 0, F.col("n_blocks") - 1).otherwise(
        F.col("block")
    )
    tiles = _with_shingle_sets(blocks, sets).select(
        "pivot",
        F.lit(0).alias("band"),
        F.explode(F.sequence("block", last_block)).alias("block"),
        F.col("doc_id").alias("node"),
        "shingles",
    )
    roots = connected_components(_verify_tiles(tiles, similarity))
    if not blocks.figures["n_split"]:
        return roots

    multi_block_members = (
        blocks.rows.filter("n_blocks > 1")
        .join(roots.rows.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("node", F.coalesce("root", "doc_id"))
    )
    unresolved = materialize(
        _with_largest_component(multi_block_members, block_shingles)
    )
    if not unresolved.n_rows:
        return roots
    cross_tiles = _build_cross_component_tiles(_with_shingle_sets(unresolved, sets))
    cross_links = materialize(_verify_tiles(cross_tiles, similarity))
    return (
        connected_components(roots.rows.union(cross_links.rows))
        if cross_links.n_rows
        else roots
    )


def _with_shingle_sets(members: Snapshot, sets: DataFrame) -> DataFrame:
    hinted_members = broadcast_if_small(members.rows, members.n_rows)
    return sets.select("doc_id", "shingles").join(hinted_members, "doc_id")


def _with_largest_component(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the members of neighbourhoods that contain more than one component.

    Adds ``bulk``, the largest component by load, and ``n_bands``, the block count for the rest.
    """
    load = F.sum(F.col("size") + _SET_OVERHEAD).alias("load")
    remaining_load = F.sum("load") - F.max("load")
    largest_components = (
        members.groupBy("pivot", "node")
        .agg(load)
        .groupBy("pivot")
        .agg(
            F.max(F.struct("load", "node"))["node"].alias("bulk"),
            F.ceil(remaining_load / block_shingles).alias("n_bands"),
        )
    )
    return join_lookup(members, largest_components.filter("n_bands > 0"), ["pivot"])


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Pair each band of sets outside the largest component with each block of its neighbourhood."""
    n_bands = F.col("n_bands")
    n_blocks = F.col("n_blocks")
    outside_largest = (
        members.filter(F.col("node") != F.col("bulk"))
        .withColumn("band", hash_bucket(n_bands, "doc_id"))
        .withColumn("block", explode_buckets(n_blocks))
    )
    return members.withColumn("band", explode_buckets(n_bands)).unionByName(
        outside_largest
    )


def _verify_tiles(tiles: DataFrame, similarity: SimilarityParams) -> DataFrame:
    find_links = partial(spanning_links, similarity=similarity)
    return _apply_per_tile(tiles, find_links, F.col("node").alias("root"))


def _apply_per_tile(
    tiles: DataFrame, func: Callable[[pa.Table], pa.Table], *schema_cols: Column
) -> DataFrame:
    """Apply ``func`` to each tile. The output schema is ``node`` followed by ``schema_cols``."""
    keys = ("pivot", "band", "block")
    grouped = tiles.select(*keys, "node", "shingles").groupBy(*keys)
    schema = tiles.select("node", *schema_cols).schema.toNullable()
    return grouped.applyInArrow(lambda tile: func(tile), schema)
