"""File system operations that Spark has no API for. They use Hadoop, so they support any URI that Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(base_path: str, *parts: str) -> str:
    """Join path components onto a base directory or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None for a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    status = filesystem.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Raise ``OSError`` if the destination exists or the rename fails."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    _, new_hadoop_path = resolve_hadoop_path(spark, new_path)
    if filesystem.exists(new_hadoop_path) or not filesystem.rename(
        hadoop_path, new_hadoop_path
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file by writing a hidden temporary file and renaming it, so readers never see a partial write."""
    parent_dir, _, file_name = path.rpartition("/")
    temp_path = join(parent_dir, f".{file_name}.draft")
    filesystem, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files, using Spark's existing file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.relation().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )
