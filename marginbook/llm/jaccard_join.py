"""Exact Jaccard similarity join on word shingle sets, using parity sketches.

1. Texts with identical shingle sets are deduplicated, so duplicates add no further work.
2. Sets are joined within each size band, using sketch cells as join keys (see
   `parity_sketch.generate_join_keys`). Each set drops its most frequent keys, which prevents
   boilerplate from generating candidates.
3. Keys that map to the same central set (the hub) form one candidate group (`crowd`), so near
   duplicates are compared once rather than once per key. Each group is split into tiles of bounded size.
4. Within a tile, most pairs are pruned by the Hamming distance of their bit sketches, and the rest are
   verified against the full sets.

A text's shingle set contains its distinct n-grams of `shingle_words` words, with A-Z lowercased. A
shorter text is a single shingle. A null or blank text has an empty set and matches nothing. Texts are
never truncated, and the threshold is inclusive. There are no false negatives.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.llm.batches import split_list_array, map_chunks
from marginbook.llm.corpus import doc_key, with_doc_key, join_on_doc_key
from marginbook.llm.parity_sketch import (
    Threshold,
    build_bit_sketches,
    fingerprint,
    generate_join_keys,
    build_shingle_sets,
)
from marginbook.llm.staging import (
    low_disk_writes,
    join_lookup_table,
    materialise,
    materialise_result,
)
from marginbook.operators.components import connected_components
from marginbook.operators.ordered import over_group, add_running_aggregates
from marginbook.runtime.scratch import staged_briefly

# Target shingles per block in the first pass, which compares each block of a candidate group with its hub.
BLOCK_SHINGLES = 64_000
# Minimum set size assumed when sizing blocks, which also bounds the number of sets per block.
_MIN_SET_SHINGLES = 1_000
# Blocks compared pairwise are up to this many times larger, to reduce replication in the shuffle.
_MAX_BLOCK_GROWTH = 48


class SimilarPairs(NamedTuple):
    """Join result: `links` (`set_a` < `set_b`, `jaccard`) and the `members` (`doc_id`, `n_shingles`) per `set_id`."""

    links: DataFrame
    members: DataFrame


class _Candidates(NamedTuple):
    members: DataFrame
    crowds: DataFrame
    shingles: DataFrame
    threshold: Threshold
    block_shingles: int


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets. Set ids are only valid within a single result."""
    candidates = _generate_candidates(docs, shingle_words, similarity, block_shingles)
    tiles = _build_block_pair_tiles(
        candidates, candidates.crowds.withColumn("settled", F.lit(False))
    )
    links = (
        _find_links_in_tiles(candidates, tiles, every_link=True)
        .select("set_a", "set_b", "jaccard")
        .distinct()
    )
    return SimilarPairs(
        links, candidates.members.select("set_id", "doc_key.doc_id", "n_shingles")
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row of `docs`.

    Clusters are the connected components of the similarity graph. `component_id` is the component's
    smallest id, or null if all its ids are null. Repeated rows are treated like any other duplicates.
    Pairs already known to be connected are skipped, so large clusters are not expanded into all pairs.
    """
    members = _materialise_components(docs, shingle_words, similarity, block_shingles)
    component_stats = members.groupBy("component").agg(
        F.min("doc_key.doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
    )
    labelled = join_lookup_table(
        members, materialise(component_stats, "classes"), "component"
    )
    return labelled.select(
        "doc_key.doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, preserving all columns."""
    members = _materialise_components(docs, shingle_words, similarity, BLOCK_SHINGLES)
    min_doc_key = F.min(F.struct(F.isnull("doc_key.doc_id"), "doc_key"))["doc_key"]
    representatives = members.groupBy("component").agg(min_doc_key.alias("doc_key"))
    distinct_rows = with_doc_key(docs).dropDuplicates(["doc_key"])
    return distinct_rows.join(representatives, "doc_key", "left_semi").select("row.*")


def _materialise_components(
    docs: DataFrame, shingle_words: int, similarity: float, block_shingles: int
) -> DataFrame:
    def compute_components() -> DataFrame:
        return _find_connected_components(
            _generate_candidates(docs, shingle_words, similarity, block_shingles)
        )

    return materialise_result(docs.sparkSession, compute_components, "components")


def _generate_candidates(
    docs: DataFrame, shingle_words: int, similarity: float, block_shingles: int
) -> _Candidates:
    threshold = Threshold.of(similarity)
    texts = docs.select(doc_key(), "text")
    sketched = _compute_sketches(texts, shingle_words, threshold)
    with low_disk_writes(docs.sparkSession), staged_briefly(
        sketched, "sketches"
    ) as sketches:
        sets = materialise(
            sketches.groupBy("fingerprint").agg(F.min("row_id").alias("set_id")), "sets"
        )
        rows = sketches.select("row_id", "doc_key", "n_shingles", "fingerprint")
        members = materialise(
            join_lookup_table(rows, sets, "fingerprint").drop("fingerprint"),
            "set-members",
        )
        duplicates = materialise(
            members.filter("row_id != set_id").select("row_id"), "copies"
        )
        set_sketches = join_lookup_table(
            sketches, duplicates, "row_id", "left_anti"
        ).withColumnRenamed("row_id", "set_id")
        candidate_groups = materialise(
            _group_candidates(_select_rarest_keys(set_sketches)), "crowds"
        )

    def extract_shingles(chunk: pa.RecordBatch) -> dict:
        return {
            "shingles": [
                hashes.view(np.int64)
                for hashes in build_shingle_sets(chunk["text"], shingle_words)
            ]
        }

    representatives = members.filter("row_id = set_id").select("doc_key", "set_id")
    candidate_docs = materialise(
        representatives.join(candidate_groups, "set_id", "left_semi"), "wanted"
    )
    candidate_texts = (
        join_on_doc_key(texts, candidate_docs)
        .select("set_id", "text")
        .dropDuplicates(["set_id"])
    )
    shingles = map_chunks(
        candidate_texts, extract_shingles, "shingles array<long>", carry=["set_id"]
    )
    shingles = materialise(shingles, "shingles")
    candidate_groups = materialise(
        _prune_unmatchable_sets(candidate_groups, shingles, threshold), "close-crowds"
    )
    return _Candidates(members, candidate_groups, shingles, threshold, block_shingles)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, threshold: Threshold
) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(chunk["text"], shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [fingerprint(shingles) for shingles in sets],
            "bands": [
                [
                    (spare, len(keys), keys)
                    for spare, keys in generate_join_keys(shingles, threshold)
                ]
                for shingles in sets
            ],
        }

    schema = """n_shingles long, fingerprint binary,
        bands array<struct<spare int, offered int, keys array<long>>>"""
    # Fingerprint documents without words by their key, so they are not treated as duplicates of each other.
    fallback_fingerprint = F.unhex(F.md5(F.to_json("doc_key")))
    return map_chunks(texts, sketch_chunk, schema, carry=["doc_key"]).withColumns(
        {
            "fingerprint": F.when(
                F.col("n_shingles") > 0, F.col("fingerprint")
            ).otherwise(fallback_fingerprint),
            "row_id": F.monotonically_increasing_id(),
        }
    )


def _find_shared_keys(set_sketches: DataFrame) -> DataFrame:
    """Return the join keys of each set and band that also occur in other sets, with their frequency in `sets`."""
    keys = set_sketches.selectExpr(
        "set_id", "posexplode(bands.keys) AS (band, keys)"
    ).selectExpr("set_id", "band", "explode(keys) AS key")

    def find_shared(parity: int) -> DataFrame:
        key_counts = add_running_aggregates(
            keys.filter(f"key & 1 = {parity}"),
            "key",
            ["set_id", "band"],
            sets=over_group("sum", "1"),
        )
        return materialise(key_counts.filter("sets > 1"), "shared-keys")

    # This is by far the largest shuffle. Processing the keys in two passes halves its peak disk usage.
    return find_shared(0).union(find_shared(1))


def _select_rarest_keys(set_sketches: DataFrame) -> DataFrame:
    """Return each set's shared keys, excluding the `spare` most frequent. Similar sets still share a key.

    Sets with a higher fraction of shared keys, such as the source of many near duplicates, get a lower `rank`.
    """
    bands = set_sketches.selectExpr(
        "set_id", "n_shingles", "bands.spare", "bands.offered"
    )
    ranked = (
        _find_shared_keys(set_sketches)
        .join(bands, "set_id")
        .groupBy(
            "set_id",
            "n_shingles",
            "band",
            F.expr("spare[band] AS spare"),
            F.expr("offered[band] AS offered"),
        )
        .agg(F.expr("sort_array(collect_list(struct(sets, key))).key AS shared"))
        .filter("size(shared) > spare")
    )
    rarest_keys = ranked.selectExpr(
        "set_id",
        "n_shingles",
        "struct(-size(shared) / offered AS remoteness, set_id) AS rank",
        "explode(slice(shared, 1, size(shared) - spare)) AS key",
    )
    return materialise(rarest_keys, "rarest-keys")


def _group_candidates(keys: DataFrame) -> DataFrame:
    """Assign all sets that share a join key to one candidate group (`crowd`), identified by its hub's set id."""
    hubs = (
        keys.groupBy("key")
        .agg(F.min("rank").alias("hub"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    hub_members = join_lookup_table(keys, materialise(hubs, "hubs"), "key").select(
        "hub", "set_id", "n_shingles"
    )
    hub_members = materialise(hub_members.distinct(), "followers")
    # If a hub is itself assigned to a hub with a lower `rank`, reassign its members to that hub.
    parent_hubs = hub_members.groupBy(F.col("set_id").alias("hub_id")).agg(
        F.min("hub")["set_id"].alias("crowd")
    )
    assignments = join_lookup_table(
        hub_members.withColumn("hub_id", F.col("hub.set_id")), parent_hubs, "hub_id"
    )
    return assignments.select("crowd", "set_id", "n_shingles").distinct()


def _prune_unmatchable_sets(
    groups: DataFrame, shingles: DataFrame, threshold: Threshold
) -> DataFrame:
    """Drop sets with too many shingles that occur in no other set of their candidate group.

    The similarity upper bound assumes a match that contains all of the set's shared shingles and is as small
    as the group allows. This prunes groups that only share a long passage, as well as heavily edited copies.
    """
    unshared_counts = (
        groups.join(shingles, "set_id")
        .select("crowd", "set_id", F.explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .agg(F.count("*").alias("sets"), F.min("set_id").alias("set_id"))
        .filter("sets = 1")
        .groupBy("crowd", "set_id")
        .agg(F.count("*").alias("unshared"))
    )
    min_sizes = groups.groupBy("crowd").agg(F.min("n_shingles").alias("smallest"))
    max_overlap = F.expr("n_shingles - coalesce(unshared, 0)")
    total_size = F.col("n_shingles") + F.greatest("smallest", max_overlap)
    set_stats = join_lookup_table(groups, min_sizes, "crowd").join(
        unshared_counts, ["crowd", "set_id"], "left"
    )
    return set_stats.filter(
        threshold.allows(total_size - 2 * max_overlap, total_size)
    ).select(*groups.columns)


def _find_connected_components(candidates: _Candidates) -> DataFrame:
    """Return `candidates.members` with a `component` label added to each row."""
    block_counts = candidates.crowds.groupBy("crowd").agg(
        _block_count(candidates, F.lit(True)).alias("blocks")
    )
    groups = materialise(
        join_lookup_table(candidates.crowds, block_counts, "crowd"), "sized-crowds"
    )
    links = materialise(
        _find_links_in_tiles(candidates, _build_hub_tiles(groups), every_link=False),
        "links",
    )

    multi_block_groups = groups.filter("blocks > 1").drop("blocks")
    if not multi_block_groups.isEmpty():
        hub_connected = links.filter("reaches_hub").selectExpr(
            "crowd", "explode(array(set_a, set_b)) AS set_id"
        )
        flagged = multi_block_groups.join(
            hub_connected.distinct().withColumn("settled", F.lit(True)),
            hub_connected.columns,
            "left",
        )
        tiles = _build_block_pair_tiles(
            candidates, materialise(flagged.fillna({"settled": False}), "split-crowds")
        )
        links = links.unionByName(
            _find_links_in_tiles(candidates, tiles, every_link=False)
        )

    labels = connected_components(links.select("set_a", "set_b")).withColumnRenamed(
        "node", "set_id"
    )
    labelled = join_lookup_table(candidates.members, labels, "set_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "set_id"))


def _block_count(candidates: _Candidates, condition: Column) -> Column:
    weight = F.when(
        condition, F.greatest("n_shingles", F.lit(_MIN_SET_SHINGLES))
    ).otherwise(0)
    return F.ceil(F.sum(weight) / candidates.block_shingles)


def _build_hub_tiles(groups: DataFrame) -> DataFrame:
    """Build one tile per block and replicate the group's hub to each. Single-block groups need no second pass."""
    tiles = groups.selectExpr(
        "crowd", "pmod(xxhash64(set_id), blocks) AS tile", "set_id"
    )
    return (
        tiles.union(tiles.withColumn("set_id", F.col("crowd")))
        .distinct()
        .withColumn("settled", F.lit(False))
    )


def _build_block_pair_tiles(candidates: _Candidates, groups: DataFrame) -> DataFrame:
    """Build tiles that pair each unresolved set with its whole group. `settled` sets are already connected."""

    def count_blocks(condition: Column) -> Column:
        base_count = _block_count(candidates, condition)
        return F.ceil(F.greatest(F.sqrt(base_count), base_count / _MAX_BLOCK_GROWTH))

    is_connected = F.col("settled")
    block_counts = groups.groupBy("crowd").agg(
        count_blocks(~is_connected).alias("open"),
        count_blocks(is_connected).alias("done"),
    )
    block_pairs = join_lookup_table(
        groups, block_counts.filter("open > 0"), "crowd"
    ).selectExpr(
        "*",
        "if(settled, open + pmod(xxhash64(set_id), done), pmod(xxhash64(set_id), open)) AS block",
        "explode(sequence(0L, if(settled, open, open + done) - 1)) AS other",
    )
    tile_expr = "least(block, other) * (open + done) + greatest(block, other) AS tile"
    return block_pairs.selectExpr("crowd", tile_expr, "set_id", "settled")


def _find_links_in_tiles(
    candidates: _Candidates, tiles: DataFrame, every_link: bool
) -> DataFrame:
    threshold = candidates.threshold

    def find_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("settled", "ascending"), ("set_id", "ascending")])
        set_ids = tile["set_id"].to_numpy()
        hub_id = tile["crowd"][0].as_py()
        sets = split_list_array(tile["shingles"])
        pairs, jaccard, labels = _verify_pairs(
            sets, tile["settled"].to_numpy(), threshold, every_link
        )
        return pa.table(
            {
                "crowd": np.full(len(pairs), hub_id),
                "set_a": set_ids[pairs].min(axis=1),
                "set_b": set_ids[pairs].max(axis=1),
                "jaccard": jaccard,
                "reaches_hub": np.isin(labels[pairs[:, 0]], labels[set_ids == hub_id]),
            }
        )

    schema = "crowd long, set_a long, set_b long, jaccard double, reaches_hub boolean"
    return (
        tiles.join(candidates.shingles, "set_id")
        .groupBy("crowd", "tile")
        .applyInArrow(find_links, schema)
    )


def _verify_pairs(
    sets: list[np.ndarray],
    is_connected: np.ndarray,
    threshold: Threshold,
    every_link: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the matching index pairs, their Jaccard similarities and each set's component label.

    Already connected sets must come last. If `every_link` is false, only links that merge two components are found.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = build_bit_sketches(sets)
    labels = np.where(is_connected, -1, np.arange(len(sets)))
    pairs, jaccard = [], []
    for i in np.flatnonzero(~is_connected):
        candidate_indices = (
            i + 1 + np.flatnonzero((labels[i + 1 :] != labels[i]) | every_link)
        )
        distance = np.bitwise_count(sketches[candidate_indices] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidate_indices[
            threshold.allows(distance, sizes[i] + sizes[candidate_indices])
        ]:
            if labels[j] == labels[i] and not every_link:
                continue
            total_size = sizes[i] + sizes[j]
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if threshold.allows(total_size - 2 * overlap, total_size):
                pairs.append((i, j))
                jaccard.append(overlap / (total_size - overlap))
                labels[labels == labels[j]] = labels[i]
    return (
        np.array(pairs, np.int64).reshape(-1, 2),
        np.array(jaccard, np.float64),
        labels,
    )
