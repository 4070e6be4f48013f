"""Files that tasks write and read themselves, in the shared checkpoint folder.

Paths are URIs (``file:``, ``s3:``, ``hdfs:`` ...), opened through Arrow's file
systems, so that every executor sees what another one wrote. A file carries the
task attempt in its name: a repeated or speculative attempt never overwrites
another one's file, and only the attempt whose output Spark commits is named in
the manifest that readers start from.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from revmine.session import scratch_path


def new_folder(spark: SparkSession, name: str) -> str:
    """Create a fresh folder under the shared checkpoint folder and return its URI."""
    uri = scratch_path(spark, name)
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)
    return uri


def attempt_name(prefix: str) -> str:
    """A file name that no other task attempt uses."""
    task = TaskContext.get()
    return f"{prefix}-{task.partitionId():05d}-{task.taskAttemptId()}"


def open_output(folder: str, name: str):
    system, path = fs.FileSystem.from_uri(folder)
    return system.open_output_stream(f"{path}/{name}", compression=None)


def open_input(folder: str, name: str):
    """Open for random access; files on a local or mounted disk are memory-mapped."""
    from pyarrow import memory_map

    system, path = fs.FileSystem.from_uri(folder)
    if isinstance(system, fs.LocalFileSystem):
        return memory_map(f"{path}/{name}")
    return system.open_input_file(f"{path}/{name}")


def remove_file(folder: str, name: str) -> None:
    """Delete a file that the calling task has written."""
    system, path = fs.FileSystem.from_uri(folder)
    system.delete_file(f"{path}/{name}")
