"""Path and small-file utilities for any file system Spark supports, plus the shared CSV options."""

import os
import uuid
from collections.abc import Sequence
from contextlib import closing, suppress

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# RFC 4180 quoting, to preserve commas, quotes, backslashes, line breaks and leading or trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of every data file under `paths`, without reading file contents.

    Directory modification times are ignored because object stores do not track them.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    return files.selectExpr(
        "concat_ws('-', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths of the immediate subdirectories of `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return sorted(
        status.getPath().toString()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the files and directories directly under `path`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file. If it already exists, leave it unchanged and return False.

    On HDFS and on mounted file systems that support hard links, only one concurrent writer succeeds.
    Elsewhere, including most object stores, callers must serialize their writes.
    """
    (fs, hadoop_path), (_, temp_path) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.getUri().getScheme() == "file":
        # A rename would overwrite a concurrently created file, whereas a hard link fails if the destination exists.
        with suppress(OSError):
            os.link(
                *(
                    fs.makeQualified(file_path).toUri().getPath()
                    for file_path in (temp_path, hadoop_path)
                )
            )
            return True
    return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
