"""Build a prefix trie of conversations using van Emde Boas recursion.

A forest of height H is split at H / 2. Prefixes that reach the split are assigned IDs and become
the roots of the lower forests. The upper trie and the lower forests now have half the height and
share one table, so each recursion level processes all of them together. As the recursion unwinds,
each lower forest's totals are added to its ancestors in the upper trie.

A trie of depth D therefore takes log D levels. Each turn remains a separate row: conversations and
node members are never collected, and every aggregation uses map-side combining.

A prefix's ID is a 128-bit XOR of the hashes of its turns, each hashed together with its depth.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tickertone.functions.sql import (
    with_columns,
    alias_columns,
    explode_records,
    named_struct,
)
from tickertone.llm.batches import SLICE_ROWS, slices
from tickertone.llm.lineage import settled
from tickertone.operators.skew import join_lookup, running_total

# Maximum number of a conversation's turns per join key, and of IDs per row.
RUN_LENGTH = 4096
_HASH_COLUMNS = ("high", "low")
_CONTENT_HASHES = {"high": "xxhash64(role, text)", "low": "xxhash64(text, role, 1)"}
_WORD_COUNT_EXPR = r"bigint(regexp_count(text, r'[^\x20\x09-\x0D]+'))"
_TOTALS = {"n_leaves": "sum(n_leaves)", "saved_tokens": "sum(saved_tokens)"}


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by `depth` and `conv_id`, the smallest member conversation ID.

    `nodes` also contains `parent_conv_id`, `n_convs` (member count), `n_children`, `words` (word
    count of the node's last turn), and two subtree totals: `n_leaves` and `saved_tokens`, the
    number of words saved by processing each shared prefix only once.

    `ends` maps each conversation (`member`) to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


class _Forests(NamedTuple):
    """Recursion state: `routes` maps turns to nodes; `shared` holds totals for multi-member nodes.

    A single-member node starts a linear chain, which has one leaf and no saved tokens.
    """

    routes: DataFrame
    nodes: DataFrame
    shared: DataFrame
    shared_depth: int


def _clean_turns(turns: DataFrame) -> DataFrame:
    return turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    ).filter("conv_id IS NOT NULL")


def _build_steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Compute each turn's `depth`, hash and word count, and add a depth-0 row per conversation."""
    keyed_turns = with_columns(_clean_turns(turns), place="xxhash64(conv_id, turn)")
    duplicate_keys = settled(keyed_turns.groupBy("place").count().filter("count > 1"))
    # Carry the text into the sort only when needed to break ties between equal turn numbers.
    hashed_turns = join_lookup(
        keyed_turns, duplicate_keys, "place", spread_by="text"
    ).select(
        "conv_id",
        "turn",
        *alias_columns(
            tie="if(count > 1, struct(role, text), NULL)",
            words=_WORD_COUNT_EXPR,
            **_CONTENT_HASHES,
        ),
    )
    turn_counts = settled(hashed_turns.groupBy(*hashed_turns.columns).count())
    numbered_turns = running_total(turn_counts, ["conv_id"], ["turn", "tie"], "count")
    steps = _explode_depths(
        numbered_turns, "preceding + 1", "preceding + count"
    ).selectExpr(
        "conv_id",
        "depth",
        *(f"xxhash64({column}, depth) AS {column}" for column in _HASH_COLUMNS),
        "high AS content",
        "words",
    )
    conv_ids = turn_counts.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.selectExpr("bigint(conv_id)").dropna())
    root_columns = alias_columns(**dict.fromkeys(steps.columns[1:], "0L"))
    return settled(steps.union(conv_ids.distinct().select("conv_id", *root_columns)))


def _explode_depths(df: DataFrame, start_expr: str, end_expr: str) -> DataFrame:
    runs = df.selectExpr(
        "*", f"explode(sequence({start_expr}, {end_expr}, {RUN_LENGTH})) AS run"
    )
    depths_expr = f"sequence(run, least(run + {RUN_LENGTH - 1}, {end_expr}))"
    return runs.selectExpr("*", f"explode({depths_expr}) AS depth")


def _walk(segments: DataFrame, steps: DataFrame, **aggregates: str) -> DataFrame:
    """Compute the IDs of each segment's `root` and of the `node` reached by its `steps`."""
    combined = with_columns(segments, is_root="true").unionByName(
        steps, allowMissingColumns=True
    )
    root = named_struct(
        **{column: f"max({column}) FILTER (WHERE is_root)" for column in _HASH_COLUMNS}
    )
    node = named_struct(**{column: f"bit_xor({column})" for column in _HASH_COLUMNS})
    return combined.groupBy("conv_id", "top").agg(
        *alias_columns(root=root, node=node, **aggregates)
    )


def _split_segments(
    segments: DataFrame, steps: DataFrame, half_height: int
) -> DataFrame:
    """Split each segment in half, rooting the lower half (if any) at the split node."""
    # The first step below the split is included only to detect whether a lower half exists.
    included_steps = with_columns(steps, place=f"depth % {2 * half_height}").filter(
        f"place <= {half_height}"
    )
    upper_steps = included_steps.selectExpr(
        "conv_id",
        "depth - place AS top",
        "place",
        *(
            f"if(place < {half_height}, {column}, 0) AS {column}"
            for column in _HASH_COLUMNS
        ),
    )
    halves_expr = explode_records(
        named_struct(top="top", root="root", present="true"),
        named_struct(
            top=f"top + {half_height}", root="node", present=f"reach = {half_height}"
        ),
    )
    halves = _walk(segments, upper_steps, reach="max(place)").selectExpr(
        "conv_id", halves_expr
    )
    return halves.filter("present").select("conv_id", "top", "root.*")


def _build_base_forests(segments: DataFrame, steps: DataFrame) -> _Forests:
    """Build forests of height 1 by grouping identical steps from the same root into one node."""
    content_aggs = {column: f"max({column})" for column in ("content", "words")}
    edges = _walk(segments, steps.withColumnRenamed("depth", "top"), **content_aggs)
    routes = settled(edges.withColumnsRenamed({"top": "depth", "root": "parent"}))
    node_stats = routes.groupBy("node", "parent", "depth").agg(
        *alias_columns(conv_id="min(conv_id)", n_convs="count(*)", **content_aggs)
    )
    child_counts = (
        node_stats.filter("depth > 0")
        .groupBy(*alias_columns(node="parent"))
        .agg(*alias_columns(n_children="count(*)", chains="count_if(n_convs = 1)"))
    )
    nodes = settled(
        node_stats.join(child_counts.hint("merge"), "node", "left").fillna(0)
    )
    shared = nodes.filter("n_convs > 1").selectExpr(
        *("node", "parent", "depth", "conv_id"),
        "if(n_children = 0, 1, chains) AS n_leaves",
        "(n_convs - 1) * words AS saved_tokens",
    )
    return _Forests(
        routes, nodes, shared, shared.selectExpr("max(depth)").first()[0] or 0
    )


def _merge_forests(forests: _Forests, half_height: int) -> _Forests:
    """Add each lower forest's totals to its upper-half ancestors, using any one member's path."""
    if half_height > forests.shared_depth:
        return forests
    run_length = min(half_height, RUN_LENGTH)
    lower_totals = (
        forests.shared.filter(f"depth % {2 * half_height} = {half_height}")
        .groupBy("parent", "depth")
        .agg(*alias_columns(conv_id="min(conv_id)", **_TOTALS))
        .selectExpr(
            "conv_id",
            *_TOTALS,
            f"explode(sequence(depth - {half_height}, depth - 1, {run_length})) run",
        )
    )
    routes = forests.routes.filter(f"depth < {forests.shared_depth}")
    ancestors = with_columns(routes, run=f"depth - depth % {run_length}")
    increments = ancestors.join(lower_totals.hint("merge"), ["conv_id", "run"]).select(
        *forests.shared.columns
    )
    by_node = forests.shared.union(increments).groupBy("node", "parent", "depth")
    return forests._replace(
        shared=settled(by_node.agg(*alias_columns(conv_id="min(conv_id)", **_TOTALS)))
    )


def _build_forests(segments: DataFrame, steps: DataFrame, height: int) -> _Forests:
    """Build forests from segments of up to `height` steps, each starting at `top` under a root ID."""
    if height == 1:
        return _build_base_forests(segments, steps)
    half_height = height // 2
    return _merge_forests(
        _build_forests(
            _split_segments(segments, steps, half_height), steps, half_height
        ),
        half_height,
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build a prefix trie from rows with `conv_id`, `turn`, `role` and `text` columns.

    Each distinct prefix of d (role, text) pairs is a node at depth d; the root has depth 0.
    `conversations` may supply additional `conv_id`s with no turns, which end at the root.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. Duplicate rows
    count as separate turns. Null roles and texts become empty strings, rows with a null ID are
    dropped, and other columns are ignored. With no conversations, the trie has no nodes or root.
    """
    steps = _build_steps(turns, conversations)
    max_depth = steps.selectExpr("max(depth)").first()[0] or 0
    segments = steps.filter("depth = 0").selectExpr(
        "conv_id", "depth AS top", *_HASH_COLUMNS
    )
    routes, nodes, shared, _ = _build_forests(
        segments, steps, 1 << max_depth.bit_length()
    )

    parents = shared.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    node_totals = nodes.join(
        shared.select("node", *_TOTALS).hint("merge"), "node", "left"
    )
    trie_nodes = join_lookup(
        node_totals, parents, "parent", spread_by="conv_id"
    ).selectExpr(
        *("conv_id", "depth"),
        "if(depth > 0, nvl(parent_conv_id, conv_id), NULL) AS parent_conv_id",
        *("n_convs", "n_children"),
        "nvl(n_leaves, 1) AS n_leaves",
        "nvl(saved_tokens, 0) AS saved_tokens",
        *("words", "content"),
    )
    last_node = named_struct(
        **{column: f"max_by(node.{column}, depth)" for column in _HASH_COLUMNS}
    )
    terminal_nodes = routes.groupBy(*alias_columns(member="conv_id")).agg(
        *alias_columns(depth="max(depth)", node=last_node)
    )
    ends = join_lookup(
        terminal_nodes, shared.select("node", "conv_id"), "node", spread_by="member"
    )
    return PrefixTrie(
        trie_nodes, ends.selectExpr("member", "nvl(conv_id, member) conv_id", "depth")
    )


def with_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add each node's last `role` and `text` from the source turns; both are null for the root."""
    texts = (
        with_columns(_clean_turns(turns), content=_CONTENT_HASHES["high"])
        .drop("turn")
        .distinct()
    )
    return nodes.join(texts, ["conv_id", "content"], "left").drop("content")


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_node_digests() -> Iterator[dict]:
        runs = (
            run for batch in slices(batches, "members") for run in batch.to_pylist()
        )
        for (conv_id, depth), node_runs in groupby(
            runs, itemgetter("conv_id", "depth")
        ):
            digest = hashlib.sha256(next(node_runs)["members"])
            for run in node_runs:
                digest.update(b"," + run["members"])
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    for rows in batched(iter_node_digests(), SLICE_ROWS):
        yield pa.RecordBatch.from_pylist(list(rows))


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a hash of the conversation IDs that end at each node.

    IDs are sorted in ascending order and comma-separated. Runs of IDs are sorted and serialised in
    parallel. SHA-256 is sequential, so each node's runs are then streamed through it in order.
    """
    members_expr = "binary(array_join(CAST(sort_array(collect_list(member)) AS ARRAY<STRING>), ','))"
    digests = (
        trie.ends.groupBy(
            "conv_id",
            "depth",
            *alias_columns(run=f"member - pmod(member, {RUN_LENGTH})"),
        )
        .agg(*alias_columns(members=members_expr))
        .repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", "run")
        .mapInArrow(_compute_digests, "conv_id long, depth long, ends_sha256 string")
    )
    hashed_nodes = trie.nodes.join(digests.hint("merge"), ["conv_id", "depth"], "left")
    return hashed_nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()})
