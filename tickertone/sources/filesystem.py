"""Path and directory utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

# On a local file system, Hadoop writes a checksum file for every file, which takes a third of the
# write time for tables with one small file per symbol. Other file systems ignore these options.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def join(directory: str, *segments: str) -> str:
    """Join path segments onto `directory`, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *segments])


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename_all(
    spark: SparkSession, directory: str, moves: Iterable[tuple[str, str]]
) -> None:
    """Rename each source to its target on `directory`'s file system. Target parents must exist."""
    # Look up the file system and Path class once, as this is much slower than a rename.
    (fs, _), path_cls = (
        get_filesystem_and_path(spark, directory),
        spark._jvm.org.apache.hadoop.fs.Path,
    )
    for source, target in moves:
        if not fs.rename(path_cls(source), path_cls(target)):
            raise OSError(f"Could not rename {source} to {target}")


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    return len(_glob(spark, pattern))


def list_glob_matches(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    if not (statuses := _glob(spark, pattern)):
        return []
    # Fetch all paths as one string to avoid several JVM round trips per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
