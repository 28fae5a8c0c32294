"""File utilities built on the Hadoop FileSystem API, for any file system Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``OSError`` on failure."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if ``path`` contains anything but complete or partial job output.

    Job output means part files and hidden entries. This prevents a mistyped output path from
    overwriting unrelated data.
    """

    def count_matches(pattern: str) -> int:
        return len(fs.globStatus(hadoop_path.suffix(f"/{pattern}")) or ())

    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path) and (
        fs.isFile(hadoop_path) or count_matches("[^_.]*") > count_matches("part-*")
    ):
        raise ValueError(f"{path} holds something other than earlier output")


def overlap(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether ``folder`` equals, contains or is inside a path or any of its glob matches."""

    def qualify_path(fs, hadoop_path) -> str:
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    folder_uri = qualify_path(*_resolve_path(spark, folder))
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = [status.getPath() for status in fs.globStatus(hadoop_path) or ()]
    candidate_uris = [qualify_path(fs, match) for match in (hadoop_path, *matches)]
    return any(
        uri.startswith(folder_uri) or folder_uri.startswith(uri)
        for uri in candidate_uris
    )
