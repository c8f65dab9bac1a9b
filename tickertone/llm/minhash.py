"""Group near-duplicate documents using banded min-max hashing (LSH) and exact verification.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Documents that share a signature band become candidates. They are partitioned into tiles of
   bounded size, with near duplicates mostly co-located, and compared exactly within each tile.
3. A bucket that still spans several components is unresolved. Two of its members can only match if
   they share one of their rarest shingles, which splits large buckets that share only boilerplate.
4. For each such shingle, the documents outside its largest component are compared with the other
   documents that contain it, tile by tile.

This accounts for every match between documents that share a bucket without materializing all pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sql import with_columns, alias_columns
from tickertone.functions.windows import SeriesWindow
from tickertone.llm.batches import (
    from_binary,
    lengths_to_offsets,
    slices,
    to_binary,
    to_list,
)
from tickertone.llm.components import connected_components
from tickertone.llm.joins import semi_join_ids, join_group_aggregates, anti_join_ids
from tickertone.llm.lineage import settled
from tickertone.llm.shingles import (
    band_count,
    compute_band_keys,
    build_shingle_sets,
    find_spanning_edges,
)
from tickertone.operators.skew import join_lookup, spread

# Average tile size in shingles. A fixed per-document overhead bounds the documents per tile.
TILE_SHINGLES = 400_000
_SHINGLES_PER_DOCUMENT = 400
_NUM_PIVOTS = 3

Batches = Iterator[pa.RecordBatch]


def _compute_sketches(batches: Batches, shingle_words: int, bands: int) -> Batches:
    for batch in slices(batches, "text"):
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        sizes = np.diff(offsets)
        digests = map(xxhash.xxh3_128_digest, to_list(to_binary(shingles, offsets)))
        band_keys = compute_band_keys(shingles, offsets[:-1][sizes > 0], bands)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(list(digests), pa.binary(), mask=sizes == 0),
                "buckets": pa.ListArray.from_arrays(
                    lengths_to_offsets(bands * (sizes > 0)), band_keys.ravel()
                ),
            }
        )


def _build_shingle_sets(batches: Batches, shingle_words: int) -> Batches:
    for batch in slices(batches, "text"):
        shingles = to_binary(*build_shingle_sets(batch["text"], shingle_words))
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})


def _explode_shingles(batches: Batches) -> Batches:
    for batch in slices(batches, "shingles"):
        shingles, offsets = from_binary(batch["shingles"], np.int64)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        yield batch.drop_columns("shingles").take(row_indices).append_column(
            "bucket", shingles
        )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Hash-partition each `home` group into tiles and pick pivots (`guests`) for all its tiles."""
    weight_expr = f"sum(n_shingles + {_SHINGLES_PER_DOCUMENT})"
    pivot_exprs = ", ".join(
        f"min_by(doc_id, xxhash64(doc_id, {seed}))" for seed in range(_NUM_PIVOTS)
    )
    return join_group_aggregates(
        candidates.select("doc_id", "n_shingles", "home"),
        "home",
        spread_by="doc_id",
        tiles=f"ceil({weight_expr} / {TILE_SHINGLES})",
        guests=f"array(home, {pivot_exprs})",
    ).withColumn("tile", F.expr("array(home, tiles, pmod(xxhash64(doc_id), tiles))"))


def _confirm(seats: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare full shingle sets per `meeting` key and return each merged component's `root`."""

    def find_edges(group: pa.Table) -> pa.Table:
        shingles, offsets = from_binary(group["shingles"].combine_chunks(), np.uint64)
        edges = list(
            find_spanning_edges(
                shingles, offsets, group["component_id"].to_numpy(), percent
            )
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
        )

    candidates = (
        seats.select("meeting", "doc_id", "component_id")
        .distinct()
        .join(sets, "doc_id")
    )
    comparison_groups = spread(candidates, "meeting").groupBy("meeting")
    edges = comparison_groups.applyInArrow(find_edges, "node long, other long")
    return connected_components(edges).withColumnRenamed("node", "component_id")


def _relabel_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookup(rows, roots, "component_id", spread_by="doc_id")
    return with_columns(joined, component_id="coalesce(root, component_id)").drop(
        "root"
    )


def _get_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components and multiple tiles."""
    return settled(
        join_group_aggregates(
            members.select("doc_id", "bucket").join(components, "doc_id"),
            "bucket",
            spread_by="doc_id",
            having="is_open",
            is_open="min(component_id) < max(component_id) AND min(tile) < max(tile)",
        )
    )


def _rarest_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return each member's rarest shared shingles as `bucket` keys (prefix filtering).

    Shared shingles are ranked by descending frequency and kept if their rank is at least `percent`
    of the set size. Matching sets share at least `percent` of either set, so their last common
    shingle always reaches that rank in both.
    """
    member_sets = sets.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    ).distinct()
    shingles = member_sets.selectExpr(
        "doc_id",
        "xxhash64(shingles) AS version",
        "length(shingles) div 8 AS size",
        "shingles",
    ).mapInArrow(_explode_shingles, "doc_id long, version long, size long, bucket long")
    shared_shingles = join_group_aggregates(
        shingles, "bucket", spread_by="doc_id", having="holders > 1", holders="count(*)"
    )
    frequency_window = SeriesWindow(("doc_id", "version"), "holders DESC, bucket")
    ranked = with_columns(shared_shingles, place=frequency_window.row_number())
    return settled(
        ranked.filter(f"100 * place >= {percent} * size").select("doc_id", "bucket")
    )


def _with_largest_component(members: DataFrame) -> DataFrame:
    """Add the id of each bucket's largest component as `majority`."""
    sizes = members.groupBy("bucket", "component_id").count()
    aggregates = alias_columns(majority="max(struct(count, component_id)).component_id")
    largest_components = settled(sizes.groupBy("bucket").agg(*aggregates))
    return join_lookup(members, largest_components, "bucket", spread_by="doc_id")


def _assign_remaining_comparisons(members: DataFrame) -> DataFrame:
    """Assign documents to comparison groups for the tile pairs that are still unchecked.

    Documents outside a bucket's largest component are re-tiled, and each new tile is paired with
    every tile in the bucket that it has not been compared with.
    """
    minority_members = members.filter("component_id != majority")
    probe_tiles = _assign_tiles(minority_members.dropDuplicates(["doc_id"])).selectExpr(
        "doc_id", "tile AS party"
    )
    probes = settled(minority_members.join(probe_tiles, "doc_id"))
    tile_pairs = (
        probes.groupBy("bucket", "party")
        .agg(*alias_columns(own_tile="if(min(tile) = max(tile), min(tile), NULL)"))
        .join(members.select("bucket", "tile").distinct(), "bucket")
        .filter("tile IS DISTINCT FROM own_tile")
        .selectExpr("bucket", "party", "tile", "xxhash64(party, tile) AS meeting")
    )
    probe_assignments = probes.drop("tile").join(tile_pairs, ["bucket", "party"])
    return probe_assignments.unionByName(members.join(tile_pairs, ["bucket", "tile"]))


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return a row per distinct set and shared bucket, with the bucket's smallest id as `home`."""
    exploded = (
        sketches.groupBy("digest", "n_shingles")
        .agg(*alias_columns(doc_id="min(doc_id)", buckets="first(buckets)"))
        .selectExpr("doc_id", "n_shingles", "explode(buckets) AS bucket")
    )
    agg_kwargs = {"having": "size > 1", "size": "count(*)", "home": "min(doc_id)"}
    return settled(
        join_group_aggregates(exploded, "bucket", spread_by="doc_id", **agg_kwargs)
    )


def _find_component_merges(
    texts: DataFrame, sketches: DataFrame, words: int, percent: int
) -> Iterator[DataFrame]:
    """Yield the component merges found within tiles, then those from unresolved buckets."""
    members = _bucket_members(sketches)
    candidates = members.groupBy("doc_id").agg(
        *alias_columns(n_shingles="max(n_shingles)", home="min(home)")
    )
    tiles = settled(_assign_tiles(candidates))
    sets = settled(
        semi_join_ids(texts, tiles.select("doc_id")).mapInArrow(
            partial(_build_shingle_sets, shingle_words=words),
            "doc_id long, shingles binary",
        )
    )
    assignments = tiles.selectExpr(
        "xxhash64(tile) AS meeting", "explode(guests || array(doc_id)) doc_id"
    )
    roots = _confirm(with_columns(assignments, component_id="doc_id"), sets, percent)
    yield roots

    components = _relabel_components(
        with_columns(tiles.drop("guests", "tiles"), component_id="doc_id"), roots
    )
    if not (unresolved := _get_unresolved_buckets(members, components)).count():
        return
    if (
        remaining := _get_unresolved_buckets(
            _rarest_shingles(unresolved, sets, percent), components
        )
    ).count():
        yield _confirm(
            _assign_remaining_comparisons(settled(_with_largest_component(remaining))),
            sets,
            percent,
        )


def near_duplicate_groups(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Return `n_shingles`, `component_id`, `kept` and `n_rows` (input row count) per `doc_id`.

    Documents match if the Jaccard similarity of their full-text shingle sets is at least `percent`.
    `component_id` is the smallest id in the connected component, and that document is `kept`.
    Matches are verified on the full sets; banding's false negative rate is below one in a million.

    Text that is null or has no words has no shingles and no matches. Duplicate rows count once. An
    id with several texts uses the one with the largest `component_id`, so it is kept if any of them
    is. Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity is a percentage above 0")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    sketches = settled(
        texts.mapInArrow(
            partial(
                _compute_sketches,
                shingle_words=shingle_words,
                bands=band_count(percent),
            ),
            "doc_id long, n_shingles long, digest binary, buckets array<long>",
        )
    )
    distinct_docs = sketches.groupBy("doc_id", "n_shingles", "digest").agg(
        *alias_columns(n_rows="count(*)")
    )
    exact_groups = join_group_aggregates(
        distinct_docs, "digest", spread_by="doc_id", how="left", first="min(doc_id)"
    )
    groups = with_columns(exact_groups, component_id="coalesce(first, doc_id)")
    for roots in _find_component_merges(texts, sketches, shingle_words, percent):
        groups = _relabel_components(groups, roots)
    per_doc = groups.groupBy("doc_id").agg(
        *alias_columns(
            own="max(struct(component_id, n_shingles))", n_rows="sum(n_rows)"
        )
    )
    kept_expr = "doc_id = own.component_id AS kept"
    return per_doc.selectExpr(
        "doc_id", "own.n_shingles", "own.component_id", kept_expr, "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate `docs` to one row per kept id and text. Keep all columns and all null-id rows."""
    groups = near_duplicate_groups(docs, percent, shingle_words)
    affected_ids = settled(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    result = anti_join_ids(docs, affected_ids.select("doc_id"))
    if (duplicate_ids := affected_ids.filter("kept").select("doc_id")).count():
        result = result.unionByName(
            semi_join_ids(docs, duplicate_ids).dropDuplicates(["doc_id", "text"])
        )
    return result
