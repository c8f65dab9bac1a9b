"""A merge-on-read Parquet table that supports upserts by key."""

from collections.abc import Collection, Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickertone.functions.sql import alias_columns
from tickertone.functions.windows import SeriesWindow
from tickertone.operators.cleaning import take_first_rows
from tickertone.operators.skew import broadcast_if_small, rebalance_by_keys
from tickertone.schemas import LONG, schema
from tickertone.session import temporary_default_setting, task_count
from tickertone.sources import filesystem
from tickertone.sources.tables import batched_listing, create_small_dataframe
from tickertone.sources.workspace import Workspace

_MONTH, _BUCKET = "key_month", "key_bucket"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

PartitionKey = tuple[str, ...]
"""The directory names that identify a row's partition within a revision."""


class KeyedTable:
    """A table that stores upserts as numbered revisions and reads the latest row for each key.

    Rows are partitioned by the month of the `time` key, if any, and by a hash bucket of the first
    key. An update lists and reads only the affected partitions, so adding a day for the whole
    market scans one month regardless of history length. Only changed rows are written.

    A revision becomes visible only once fully written, so an interrupted writer can safely be
    retried. Every `snapshot_every` revisions, the changed partitions are compacted into a snapshot
    to keep reads fast. Concurrent writers are not supported.

    Set `wide`, together with `time`, when rows cost more to shuffle than to scan. The first
    revision is then written by bucket without rebalancing, in about 12 files per partition, and
    reads join updates only against rows at or after each series' earliest update.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        declared_schema: StructType,
        keys: Sequence[str],
        time: str | None = None,
        snapshot_every: int = 20,
        *,
        wide: bool = False,
    ):
        if time is not None and time not in keys:
            raise ValueError(
                f"{time} must be a key, or an update could move a row to another cell"
            )
        self.workspace = workspace
        self.name = name
        self.declared = schema(
            **{field.name: field.dataType for field in declared_schema}
        )
        self.keys = list(keys)
        self.time = time
        self.snapshot_every = snapshot_every
        self.wide = wide and time is not None

    def revisions(self) -> list[int]:
        """Return the committed revision numbers in ascending order."""
        return self._finished("revision")

    def next_revision(self) -> int:
        """Return the number following the last committed revision."""
        return max(self.revisions(), default=-1) + 1

    def upsert(self, df: DataFrame, revision: int | None = None) -> None:
        """Insert or replace the rows in `df`, whose keys must be unique and non-null.

        Callers that number their own updates, such as streaming jobs, can retry an interrupted
        upsert by passing the same `revision`.
        """
        if revision is None:
            revision = self.next_revision()
        self._write("revision", revision, df)
        if revision and revision % self.snapshot_every == 0:
            _, delta_revisions = self._chain(revision + 1)
            changed_partitions = {
                partition for partition, _ in self._folders("revision", delta_revisions)
            }
            self._write(
                "snapshot", revision, self._latest(revision + 1, changed_partitions)
            )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or the state prior to revision `before`.

        If `near` is given, prune to its rows' partitions, across all months if it has no `time`.
        """
        before = self.next_revision() if before is None else before
        if not before:
            return self._load([]).drop("_revision")
        return self._latest(before, None if near is None else self._cells(near))

    def changes(self, since: int, before: int | None = None) -> DataFrame:
        """Return all rows written from revision `since` (inclusive) to `before` (exclusive)."""
        revisions = (
            n for n in self.revisions() if n >= since and (before is None or n < before)
        )
        paths = [
            self.workspace.path(self.name, f"revision-{revision}")
            for revision in revisions
        ]
        return self._load(paths).drop("_revision")

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by the first key so that each task holds rows from a single bucket."""
        tasks_per_bucket = max(task_count(df.sparkSession) // self._bucket_count, 1)
        return df.repartition(tasks_per_bucket * self._bucket_count, self.keys[0])

    @cached_property
    def _layout(self) -> str:
        """The partition layout, fixed on first write and persisted as a marker directory name.

        There is about one partition per task of that session, per year if the table has a `time`.
        """
        spark = self.workspace.spark
        num_tasks = task_count(self.workspace.spark)
        layout = (
            f"_monthly_buckets-{max(num_tasks // 12, 2)}"
            if self.time
            else f"_buckets-{num_tasks}"
        )
        for marker in filesystem.list_glob_matches(
            spark, self.workspace.path(self.name, "_*buckets-*")
        ):
            layout = marker.rpartition("/")[2]
        filesystem.make_dirs(spark, self.workspace.path(self.name, layout))
        return layout

    @property
    def _bucket_count(self) -> int:
        return int(self._layout.rpartition("-")[2])

    @property
    def _placement(self) -> dict[str, str]:
        """The SQL expression for each partition column."""
        bucket = {_BUCKET: f"pmod(hash({self.keys[0]}), {self._bucket_count})"}
        month = {_MONTH: f"year({self.time}) * 100 + month({self.time})"}
        return month | bucket if self._layout.startswith("_monthly") else bucket

    def _cells(self, df: DataFrame) -> set[PartitionKey]:
        month_wildcard = {} if self.time in df.columns else {_MONTH: "'*'"}
        partition_rows = (
            df.select(*alias_columns(**self._placement | month_wildcard))
            .distinct()
            .collect()
        )
        return {
            tuple(f"{name}={row[name]}" for name in self._placement)
            for row in partition_rows
        }

    def _write(self, kind: str, revision: int, df: DataFrame) -> None:
        partition_columns = list(self._placement)
        metadata_columns = alias_columns(_revision=f"{revision}L", **self._placement)
        output_df = df.select(*self.declared.names, *metadata_columns)
        skip_rebalance = self.wide and revision == 0
        partitioned_df = (
            self.spread(output_df)
            if skip_rebalance
            else rebalance_by_keys(output_df, *partition_columns)
        )
        # Opening a file per partition dominates small writes, so run those on all cores too.
        with temporary_default_setting(df.sparkSession, _MIN_PARTITION_SIZE_CONF, "8k"):
            self.workspace.write(
                f"{self.name}/{kind}-{revision}",
                partitioned_df,
                folders=partition_columns,
            )

    def _finished(self, kind: str) -> list[int]:
        pattern = self.workspace.path(self.name, f"{kind}-*", "_SUCCESS")
        markers = filesystem.list_glob_matches(self.workspace.spark, pattern)
        return sorted(
            int(path.split("/")[-2].removeprefix(f"{kind}-")) for path in markers
        )

    def _chain(self, before: int) -> tuple[list[int], list[int]]:
        """Return the snapshots and subsequent revisions that form the state prior to `before`."""
        # The latest revision may still be retried, so do not use its snapshot yet.
        snapshots = [
            revision for revision in self._finished("snapshot") if revision < before - 1
        ]
        return snapshots, [
            n for n in self.revisions() if max(snapshots, default=-1) < n < before
        ]

    def _folders(
        self,
        kind: str,
        revisions: Iterable[int],
        cells: Collection[PartitionKey] | None = None,
    ) -> list[tuple[PartitionKey, str]]:
        """List (partition, path) pairs for `cells` in these revisions or snapshots, oldest first."""
        partition_globs = [f"{name}=*" for name in self._placement]
        if cells:
            partition_globs[0] = (
                "{" + ",".join({partition[0] for partition in cells}) + "}"
            )
        patterns = (
            self.workspace.path(self.name, f"{kind}-{n}", *partition_globs)
            for n in revisions
        )
        spark = self.workspace.spark
        paths = (
            path
            for pattern in patterns
            for path in filesystem.list_glob_matches(spark, pattern)
        )
        partition_paths = (
            (tuple(path.split("/")[-len(partition_globs) :]), path) for path in paths
        )
        return [
            (partition, path)
            for partition, path in partition_paths
            if cells is None
            or partition in cells
            or (f"{_MONTH}=*", partition[-1]) in cells
        ]

    def _load(self, paths: Sequence[str]) -> DataFrame:
        spark = self.workspace.spark
        file_schema = schema(self.declared, _revision=LONG)
        if not paths:
            return create_small_dataframe(spark, [], file_schema)
        with batched_listing(spark):
            return spark.read.schema(file_schema).parquet(
                *paths, recursiveFileLookup=True
            )

    def _latest(self, before: int, cells: Collection[PartitionKey] | None) -> DataFrame:
        """Merge updates into each partition's base data and return the latest row for each key.

        A partition's oldest directory holds most rows, which are not shuffled if updates are small.
        """
        snapshots, delta_revisions = self._chain(before)
        paths_by_partition = {
            partition: [path]
            for partition, path in self._folders("snapshot", snapshots, cells)
        }
        for partition, path in self._folders("revision", delta_revisions, cells):
            paths_by_partition.setdefault(partition, []).append(path)
        df = self._load([paths[0] for paths in paths_by_partition.values()])
        if delta_paths := [
            path for paths in paths_by_partition.values() for path in paths[1:]
        ]:
            updates_df = latest_df = self._load(delta_paths)
            if any(len(paths) > 2 for paths in paths_by_partition.values()):
                latest_df = take_first_rows(
                    updates_df, 1, SeriesWindow(self.keys, "_revision DESC")
                ).drop("place")
            df = self._not_replaced(df, updates_df).unionByName(latest_df)
        return df.selectExpr(*self.declared.names)

    def _not_replaced(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        if not self.wide:
            return base_df.join(updates_df, self.keys, "left_anti")
        cutoffs_df = updates_df.groupBy(self.keys[0]).agg(
            *alias_columns(_since=f"min({self.time})")
        )
        with_cutoff_df = base_df.join(
            broadcast_if_small(cutoffs_df), self.keys[0], "left"
        )
        unaffected_df = with_cutoff_df.filter(f"_since IS NULL OR {self.time} < _since")
        candidates_df = with_cutoff_df.filter(f"{self.time} >= _since").drop("_since")
        # Avoid an anti-join: Spark would push it below the filter and shuffle every row.
        joined_df = candidates_df.join(
            updates_df.selectExpr(*self.keys, "true AS _replaced"), self.keys, "left"
        )
        unmatched_df = joined_df.filter("_replaced IS NULL").drop("_replaced")
        return unaffected_df.drop("_since").unionByName(unmatched_df)
