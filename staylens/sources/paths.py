"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

# File systems with atomic folder renames, and the per-job UUID in output file names.
_ATOMIC_SCHEMES = ("file", "hdfs", "viewfs")
_JOB_ID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed batch write."""
    return exists(spark, f"{folder}/_SUCCESS")


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system rather than HDFS or an object store."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return a file's size in bytes, or None for a folder, glob pattern or missing path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_entry_numbers(spark: SparkSession, folder: str, prefix: str = "") -> list[int]:
    """Return the numbers of a folder's entries named `<prefix><number>`, in ascending order."""
    names = list_entry_names(spark, folder)
    matches = (re.fullmatch(rf"{re.escape(prefix)}(-?\d+)", name) for name in names)
    return sorted(int(match.group(1)) for match in matches if match)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. It must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for folders the caller named and created in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def move_output(spark: SparkSession, source: str, target: str) -> None:
    """Move a fully written output folder, or resume an interrupted move.

    If the folder cannot be renamed atomically, files are moved one by one, with `_SUCCESS` last.
    Task files already in the target are kept, so readers never see the same rows under two names.
    """
    fs, hadoop_path = _get_fs_and_path(spark, source)
    is_atomic = fs.getUri().getScheme() in _ATOMIC_SCHEMES or fs.isFile(hadoop_path)
    if is_atomic and not exists(spark, target):
        move(spark, source, target)
        return
    make_folder(spark, target)
    already_moved = {
        _JOB_ID.sub("", name)
        for name in list_entry_names(spark, target)
        if "=" not in name
    }
    for name in sorted(
        list_entry_names(spark, source), key=lambda name: name == "_SUCCESS"
    ):
        if _JOB_ID.sub("", name) not in already_moved:
            move_output(spark, f"{source}/{name}", f"{target}/{name}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. It must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(bytearray(text.encode()))
