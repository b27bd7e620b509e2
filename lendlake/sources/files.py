"""Small-file helpers that use the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def modified_at(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = locate(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file, failing if it already exists."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename_if_absent(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a path unless the destination exists. Return whether it was renamed."""
    file_system, source_path = locate(spark, path)
    _, target_path = locate(spark, new_path)
    return not file_system.exists(target_path) and file_system.rename(
        source_path, target_path
    )


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a text file unless it exists. Return whether it was created."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    return rename_if_absent(spark, temp_path, path)
