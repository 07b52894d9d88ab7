"""Hadoop file system utilities for shared scratch space and job output folders."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Matches entries created by Spark writers: part files, partitions, markers and staging folders.
_SPARK_OUTPUT = re.compile(r"\.?(part-|_SUCCESS|_temporary|spark-staging).*|\w+=.*")


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    # Fetch the paths as a single string to avoid one JVM call per entry.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def next_numbered_name(spark: SparkSession, folder: str, prefix: str) -> str:
    """Return ``prefix`` followed by the next sequence number for that prefix in the folder."""
    used_numbers = [
        int(name[len(prefix) :])
        for name in list_entry_names(spark, folder)
        if name.startswith(prefix)
    ]
    return f"{prefix}{max(used_numbers, default=-1) + 1:04d}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to signal completion."""
    write_bytes(spark, path, b"")


def shared_root(spark: SparkSession) -> str:
    """Return the root folder that is shared by all executors and survives executor loss.

    It is configured by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary
    folder, because on a cluster each node would see a different one.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="airtoll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a temporary run folder and delete it on exit."""
    folder = run_folder(spark, name)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def stored(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of the DataFrame in shared storage, deleting it on exit."""
    with scratch_folder(rows.sparkSession, name) as folder:
        yield write_table(rows, f"{folder}/rows")


def check_writable(
    spark: SparkSession, folders: Iterable[str], overwrite: bool
) -> None:
    """Raise ``FileExistsError`` if an output folder exists and ``overwrite`` is not set.

    Even with ``overwrite``, a folder must contain only Spark output, so that a mistyped path
    cannot delete unrelated files.
    """
    for folder in folders:
        if not overwrite and exists(spark, folder):
            raise FileExistsError(
                f"{folder} exists; ask to overwrite it or name another folder"
            )
        for name in list_entry_names(spark, folder) if overwrite else ():
            if not _SPARK_OUTPUT.fullmatch(name):
                raise FileExistsError(
                    f"{folder} holds {name}, which is not the output of a job"
                )


def writer_for(rows: DataFrame, folder: str, overwrite: bool) -> DataFrameWriter:
    """Validate the output folder and return a writer for it. Overwrites replace all partitions."""
    check_writable(rows.sparkSession, [folder], overwrite)
    writer = rows.write.mode("overwrite" if overwrite else "errorifexists")
    return writer.options(path=folder, partitionOverwriteMode="static")


def write_table(rows: DataFrame, folder: str, overwrite: bool = False) -> DataFrame:
    """Write the rows as Parquet and return a DataFrame backed by the written files."""
    writer_for(rows, folder, overwrite).save(format="parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
