"""Directory and small-file utilities for any file system Spark supports (local, HDFS, object stores)."""

import json
import uuid
from collections.abc import Iterable
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Name prefixes found in a Spark output directory: data files, markers and checksums.
SPARK_OUTPUT_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    ".part-",
    "._SUCCESS",
    ".spark-staging",
)

_owned_dirs: set[str] = set()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Glob patterns are supported."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path) or bool(file_system.globStatus(hadoop_path))


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Nothing lies at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the total size in bytes and the file count of a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return 0, 0
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def require_disjoint_paths(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise ``ValueError`` if the output path equals, contains or is nested under an input path."""
    target = resolve_hadoop_path(spark, output)[1].toString().rstrip("/") + "/"
    for path in inputs:
        source = resolve_hadoop_path(spark, path)[1].toString().rstrip("/") + "/"
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"The output {output} overlaps the input {path}")


def require_safe_overwrite(
    spark: SparkSession, folder: str, prefixes: tuple[str, ...] = SPARK_OUTPUT_PREFIXES
) -> None:
    """Raise if the directory contains anything but previous output, so a mistyped path cannot cause data loss."""
    unexpected = [
        name for name in list_dir(spark, folder) if not name.startswith(prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"Refusing to replace {folder}: {unexpected[0]!r} in it is not earlier output"
        )


def create_dir(spark: SparkSession, path: str) -> str:
    """Create a directory if it is missing. :func:`remove_dir_if_owned` only removes directories created here."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path) and file_system.mkdirs(hadoop_path):
        _owned_dirs.add(hadoop_path.toString())
    return path


def remove_dir_if_owned(spark: SparkSession, path: str) -> None:
    """Remove a directory only if this process created it, since other directories may be in use elsewhere."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if hadoop_path.toString() in _owned_dirs:
        _owned_dirs.discard(hadoop_path.toString())
        file_system.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file via a temporary file and rename, so an interruption leaves the previous file or none."""
    file_system, hadoop_path = _resolve_raw_filesystem(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}.unfinished"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _replace(spark, file_system, temp_path, hadoop_path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document, such as fitted statistics or a report, as a single JSON file."""
    write_text(spark, path, json.dumps(document, indent=2, default=str))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    require_path_exists(spark, path)
    file_system, hadoop_path = _resolve_raw_filesystem(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _resolve_raw_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Resolve a path, bypassing local checksums: a file and its checksum sidecar cannot be renamed atomically."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.getRawFileSystem()
        if hadoop_path.toUri().getScheme() == "file"
        else file_system
    ), hadoop_path


def _replace(
    spark: SparkSession, file_system: JavaObject, source: JavaObject, target: JavaObject
) -> None:
    if file_system.isDirectory(target):
        raise IsADirectoryError(target.toString())
    if not file_system.rename(source, target):
        # HDFS and object stores require the OVERWRITE option to rename over an existing file.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(target.toUri(), file_system.getConf()).rename(
            source, target, options
        )
