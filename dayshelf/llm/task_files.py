"""Direct binary file I/O from Spark tasks, on any filesystem Arrow supports (shared mount, HDFS, S3, GCS)."""

from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from dayshelf.storage import files


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its qualified path. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, str(path))
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    file_system.mkdirs(hadoop_path)
    return files.qualify_path(spark, path)


def attempt_file_name(suffix: str) -> str:
    """Return a file name that is unique to the current task attempt and sorts by partition id."""
    return f"shard-{TaskContext.get().partitionId():08d}-{uuid4().hex}{suffix}"


def open_for_writing(path: str) -> pa.NativeFile:
    """Open a buffered output stream to a new file."""
    file_system, arrow_path = files.resolve_arrow_path(path)
    return file_system.open_output_stream(
        arrow_path, compression=None, buffer_size=1 << 20
    )


def open_for_reading(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, arrow_path = files.resolve_arrow_path(path)
    return file_system.open_input_file(arrow_path)
