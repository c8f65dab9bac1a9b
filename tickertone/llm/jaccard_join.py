"""Exact Jaccard similarity self-join on document shingle sets, using parity sketches.

Two sets are linked if they meet the similarity threshold. Linked sets differ in at most `slack`
shingles (see `max_symmetric_difference`), so their sketches differ in at most that many blocks. By
the pigeonhole principle, they match in at least one of any `slack + 1` blocks. If both select
blocks in the same order, here rarest first, they share a selected block (prefix filtering).

1. Deduplicate identical sets, keeping the smallest id.
2. Prune sets with more than `slack` unique blocks, which cannot have a link. This removes most of
   a corpus, including documents that only share boilerplate.
3. Bucket the remaining sets by their rarest blocks. Verify each against its `hub`, the most typical
   set in any of its buckets, which connects a cluster of near-duplicates in linear time.
4. In buckets that still span several components, compare the sets outside the largest component
   with all the others.

There are no false negatives. Sets are compared in tiles of bounded size, without materializing all
pairs. Only a cluster whose members all just miss the threshold takes quadratic time, in sketch
comparisons.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns, alias_columns
from tickertone.functions.windows import UNBOUNDED_FRAME, SeriesWindow
from tickertone.llm.batches import from_binary, slices, to_binary, to_list
from tickertone.llm.components import connected_components
from tickertone.llm.joins import semi_join_ids, join_group_aggregates, anti_join_ids
from tickertone.llm.lineage import settled
from tickertone.llm.parity_sketches import (
    Sketches,
    band_counts,
    max_symmetric_difference,
    find_verified_links,
)
from tickertone.llm.shingles import build_shingle_sets
from tickertone.operators.skew import join_lookup, running_total, spread

# Tile capacity in shingles. Each set adds a fixed overhead, which bounds the sets per tile.
TILE_SHINGLES = 500_000
_SHINGLES_PER_SET = 400
_SET_STATS_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, slack long, bands long"
)
_BLOCKS_SCHEMA = "doc_id long, band byte, bucket long"
_LINK_COLUMNS = ["doc_id", "other_id", "n_common", "n_union"]

Batches = Iterator[pa.RecordBatch]


class JaccardJoin(NamedTuple):
    """The connected components of similar documents, and the links that connect them.

    `groups` has one row per `doc_id`, with `n_shingles`, `copy_of` (the smallest id with the same
    set) and `component_id` (the smallest id in its component). `links` has `doc_id`, `other_id`,
    `n_common` and `n_union` for enough verified pairs of distinct sets to connect every component.
    """

    groups: DataFrame
    links: DataFrame


def _build_shingle_sets(batches: Batches, words: int, percent: int) -> Batches:
    for batch in slices(batches, "text"):
        shingles, offsets = build_shingle_sets(batch["text"], words)
        sizes = np.diff(offsets)
        sets = to_binary(shingles, offsets)
        digests = [*map(xxhash.xxh3_128_digest, to_list(sets))]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary(), mask=sizes == 0),
                "slack": max_symmetric_difference(sizes, percent),
                "bands": band_counts(sizes, percent),
                "shingles": sets,
            }
        )


def _blocks(batches: Batches, percent: int) -> Batches:
    for batch in slices(batches, "shingles"):
        sketches = Sketches(*from_binary(batch["shingles"], np.uint64), percent)
        sketch_idx, keys = sketches.block_keys()
        doc_ids = batch["doc_id"].take(sketches.owner[sketch_idx])
        bands = sketches.band[sketch_idx]
        yield pa.record_batch(
            {"doc_id": doc_ids, "band": bands.astype(np.int8), "bucket": keys}
        )


def _compute_set_stats(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Return one row per id, with its shingle set statistics and `copy_of`."""

    def compute_stats(batches: Batches) -> Batches:
        return (
            batch.drop_columns("shingles")
            for batch in _build_shingle_sets(batches, words, percent)
        )

    largest_sets = (
        texts.mapInArrow(compute_stats, _SET_STATS_SCHEMA)
        .groupBy("doc_id")
        .agg(*alias_columns(largest="max(struct(n_shingles, digest, slack, bands))"))
        .select("doc_id", "largest.*")
    )
    set_stats = join_group_aggregates(
        largest_sets, "digest", spread_by="doc_id", how="left", copy_of="min(doc_id)"
    )
    return settled(with_columns(set_stats, copy_of="nvl(copy_of, doc_id)"))


def _get_candidate_sets(
    texts: DataFrame, set_stats: DataFrame, words: int, percent: int
) -> DataFrame:
    """Return the deduplicated shingle sets that share enough blocks in some band to have a link."""

    def compute_blocks(batches: Batches) -> Batches:
        return _blocks(_build_shingle_sets(batches, words, percent), percent)

    unique_block_stats = (
        anti_join_ids(texts, set_stats.filter("copy_of != doc_id").select("doc_id"))
        .mapInArrow(compute_blocks, _BLOCKS_SCHEMA)
        .groupBy("bucket", "band")
        .agg(*alias_columns(holders="count(*)", doc_id="min(doc_id)"))
        .filter("holders = 1")
        .groupBy("doc_id", "band")
        .count()
        .groupBy("doc_id")
        .agg(*alias_columns(bands_with_own="count(*)", fewest_own="min(count)"))
    )
    candidates = settled(
        set_stats.filter("copy_of = doc_id AND bands > 0")
        .join(unique_block_stats.hint("merge"), "doc_id", "left")
        .filter("(bands_with_own = bands AND fewest_own > slack) IS NOT TRUE")
        .select("doc_id", "digest")
    )
    sets = semi_join_ids(texts, candidates.select("doc_id")).mapInArrow(
        partial(_build_shingle_sets, words=words, percent=percent),
        f"{_SET_STATS_SCHEMA}, shingles binary",
    )
    joined = sets.join(candidates.toDF("doc_id", "wanted").hint("merge"), "doc_id")
    return settled(
        joined.filter("digest = wanted").dropDuplicates(["doc_id"]).drop("wanted")
    )


def _bucket_members(sets: DataFrame, percent: int) -> DataFrame:
    """Bucket each set by its rarest blocks, if shared, with mean block rarity as `untypical`."""
    blocks = sets["doc_id", "shingles"].mapInArrow(
        partial(_blocks, percent=percent), _BLOCKS_SCHEMA
    )
    block_counts = join_group_aggregates(
        blocks, "bucket", spread_by="doc_id", holders="count(*)"
    )
    sketch_window = SeriesWindow(("doc_id", "band"), "holders, bucket")
    ranked = with_columns(
        block_counts.join(sets.select("doc_id", "slack").hint("merge"), "doc_id"),
        place=sketch_window.row_number(),
        untypical=sketch_window.over("avg(1 / holders)", UNBOUNDED_FRAME),
    )
    prefix_blocks = ranked.filter("place <= slack + 1 AND holders > 1")
    return settled(prefix_blocks.select("doc_id", "bucket", "untypical"))


def _assign_tiles(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Partition `docs` into tiles, co-locating those with the same `hub` and component."""
    with_sizes = docs.join(sets.select("doc_id", "n_shingles").hint("merge"), "doc_id")
    sort_columns = ["hub", "component_id", "doc_id"]
    weight = f"n_shingles + {_SHINGLES_PER_SET}"
    with_offsets = running_total(
        with_columns(with_sizes, corpus="0"), ["corpus"], sort_columns, weight
    )
    return settled(
        with_offsets.selectExpr(*sort_columns, f"preceding div {TILE_SHINGLES} AS tile")
    )


def _verify(seats: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the verified links between components in each comparison group (`meeting`)."""

    def verify_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        shingles, offsets = from_binary(group["shingles"].combine_chunks(), np.uint64)
        links = find_verified_links(
            shingles, offsets, group["component_id"].to_numpy(), percent
        )
        left, right, n_common = np.array(list(links), np.int64).reshape(-1, 3).T
        doc_ids = group["doc_id"].to_numpy()
        sizes = np.diff(offsets)
        endpoints = doc_ids[np.minimum(left, right)], doc_ids[np.maximum(left, right)]
        return pa.table(
            [*endpoints, n_common, sizes[left] + sizes[right] - n_common], _LINK_COLUMNS
        )

    # Collect each set's comparison groups first, so the join shuffles its shingles only once.
    doc_groups = seats.groupBy("doc_id", "component_id").agg(
        *alias_columns(meetings="collect_set(meeting)")
    )
    group_members = doc_groups.join(
        sets.select("doc_id", "shingles").hint("merge"), "doc_id"
    ).selectExpr("explode(meetings) AS meeting", "doc_id", "component_id", "shingles")
    schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
    return settled(
        spread(group_members, "meeting")
        .groupBy("meeting")
        .applyInArrow(verify_group, schema)
    )


def _with_components(
    rows: DataFrame, links: DataFrame, key: str = "doc_id"
) -> DataFrame:
    roots = connected_components(
        links.selectExpr("doc_id AS node", "other_id AS other")
    )
    with_roots = join_lookup(
        rows, roots.withColumnRenamed("node", key), key, spread_by="doc_id"
    )
    return with_columns(with_roots, component_id=f"nvl(root, {key})").drop("root")


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Assign a `hub` to every set that shares at least one bucket with another set."""
    agg_kwargs = {
        "having": "size > 1",
        "size": "count(*)",
        "best": "min(struct(untypical, doc_id))",
    }
    hub_candidates = join_group_aggregates(
        members, "bucket", spread_by="doc_id", **agg_kwargs
    )
    return hub_candidates.groupBy("doc_id").agg(*alias_columns(hub="min(best).doc_id"))


def _get_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets; `outsider` flags those outside the largest."""
    with_components = members.select("doc_id", "bucket").join(
        components.hint("merge"), "doc_id"
    )
    largest_components = settled(
        with_components.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            *alias_columns(
                components="count(*)", largest="max(struct(count, component_id))"
            )
        )
        .filter("components > 1")
        .selectExpr("bucket", "largest.component_id AS majority")
    )
    unresolved = join_lookup(
        with_components, largest_components, "bucket", spread_by="doc_id"
    ).filter("majority IS NOT NULL")
    return settled(
        with_columns(unresolved, outsider="component_id != majority").drop("majority")
    )


def _assign_remaining_comparisons(members: DataFrame, sets: DataFrame) -> DataFrame:
    """For each unresolved bucket, group every tile's `outsider` rows with every tile's members."""
    tiles = _assign_tiles(
        members.select("doc_id", "hub", "component_id").distinct(), sets
    )
    tiled_members = members.join(
        tiles.selectExpr("doc_id", "tile AS host").hint("merge"), "doc_id"
    )
    probes = tiled_members.filter("outsider").withColumnRenamed("host", "guest")
    tile_pairs = settled(
        probes.select("bucket", "guest")
        .distinct()
        .join(tiled_members.select("bucket", "host").distinct().hint("merge"), "bucket")
        .selectExpr(
            "*", "xxhash64(least(guest, host), greatest(guest, host)) AS meeting"
        )
    ).hint("merge")
    probe_assignments = probes.join(tile_pairs, ["bucket", "guest"])
    return probe_assignments.unionByName(
        tiled_members.join(tile_pairs, ["bucket", "host"])
    )


def jaccard_join(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> JaccardJoin:
    """Link documents whose full-text shingle sets have a Jaccard similarity of at least `percent`.

    Each set holds the distinct n-grams of `shingle_words` words, with A-Z lower-cased, as 64-bit
    hashes. A shorter text yields one shingle. Groups are exact for any `percent`, but below about
    70 the sketches prune few candidates.

    Null texts and texts without words have no shingles and no links. Duplicate rows count once. If
    an id has several texts, only the largest set is used, with ties broken by digest. Rows with a
    null id are dropped, extra columns are ignored, and empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity is a percentage above 0")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    set_stats = _compute_set_stats(texts, shingle_words, percent)
    sets = _get_candidate_sets(texts, set_stats, shingle_words, percent)
    members = _bucket_members(sets, percent)

    tiles = _assign_tiles(
        with_columns(_assign_hubs(members), component_id="doc_id"), sets
    )
    assignments = tiles.selectExpr(
        "tile AS meeting", "explode(array(doc_id, hub)) AS doc_id"
    )
    links = _verify(with_columns(assignments, component_id="doc_id"), sets, percent)
    unresolved = _get_unresolved_buckets(
        members, _with_components(tiles.select("doc_id", "hub"), links)
    )
    if unresolved.count():
        links = links.union(
            _verify(_assign_remaining_comparisons(unresolved, sets), sets, percent)
        )
    groups = _with_components(set_stats, links, "copy_of")
    return JaccardJoin(
        groups["doc_id", "n_shingles", "component_id", "copy_of"], links.distinct()
    )
