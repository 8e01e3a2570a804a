"""Hadoop FileSystem helpers for small files and directories on any storage Spark is configured to access."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or '' if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move any remaining part files from ``source`` to ``target``, preserving relative paths."""
    file_system, source_path = _get_filesystem_and_path(spark, source)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path

    def move_recursively(source_dir, target_dir) -> None:
        file_system.mkdirs(target_dir)
        for entry in file_system.listStatus(source_dir):
            path = entry.getPath()
            name = entry.getPath().getName()
            if entry.isDirectory():
                move_recursively(path, path_cls(target_dir, name))
            elif name.startswith("part-") and not file_system.rename(
                path, path_cls(target_dir, name)
            ):
                raise OSError(f"could not move {path} to {target_dir}")

    if file_system.exists(source_path):
        move_recursively(source_path, path_cls(target))


def delete_working_copy(spark: SparkSession, path: str) -> None:
    """Recursively delete a working copy that the caller created during this run."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.delete(hadoop_path, True)
