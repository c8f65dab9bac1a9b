"""Write one named file per symbol directly from Spark tasks to a locally mounted file system.

Without its native library, Hadoop spawns a process to set permissions on every local file and
directory it creates, and the job commit moves files sequentially. For small files, this overhead
far exceeds the write time. Other file systems still use Spark's writer.
"""

import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain
from pathlib import Path
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickertone.sources import filesystem

Writer = Callable[[Iterator[pa.RecordBatch], BinaryIO], None]
"""A callback that writes one symbol's rows to an open file. Row order is not guaranteed."""


def local_path(spark: SparkSession, path: str) -> Path | None:
    """Resolve `path` to a local path, or return None if it is on another file system."""
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def write_files(
    rows: DataFrame,
    folder: Path,
    get_relative_path: Callable[[pa.RecordBatch], str],
    write_batches: Writer,
) -> int:
    """Write one file per symbol under `folder` and return the number of files written.

    `get_relative_path` must return the same path for any batch of a symbol's rows. Each file is
    renamed into place only once complete, so tasks are safe to retry.
    """

    def write_symbol(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        target = folder / get_relative_path(first_batch)
        target.parent.mkdir(parents=True, exist_ok=True)
        temp_path = target.with_name(f".attempt-{uuid.uuid4().hex}")
        with temp_path.open("xb") as file:
            write_batches(chain([first_batch], batches), file)
        temp_path.replace(target)
        yield pa.record_batch([pa.array([True], pa.bool_())], ["done"])

    folder.mkdir(parents=True, exist_ok=True)
    return (
        rows.groupBy("symbol")
        .applyInArrow(write_symbol, "done boolean")
        .toArrow()
        .num_rows
    )


@contextmanager
def all_or_none(empty: Path) -> Iterator[Path]:
    """Yield a hidden staging directory that atomically replaces the `empty` one on success."""
    staging_dir = empty.with_name(f".draft-{uuid.uuid4().hex}")
    staging_dir.mkdir()
    try:
        yield staging_dir
        staging_dir.rename(empty)
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)
