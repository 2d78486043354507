"""Shared cluster storage and file utilities that work on any Hadoop file system."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Materialiser = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/tallyhouse/{purpose}-{uuid.uuid4().hex}"


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialise ``rows`` as Parquet in a new folder and read them back.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics, so that
    joins broadcast small tables and not large ones.
    """
    spark = rows.sparkSession
    path = path or new_work_folder(spark, "stored")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materialiser]:
    """Yield a function like :func:`stored` for temporary tables that are read only within the ``with`` block.

    The tables are written to a dedicated folder, which is deleted on exit.
    """
    folder = new_work_folder(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield lambda rows: stored(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify ``location`` with the scheme and authority of the file system that Spark would use for it."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``folder`` that match the glob ``pattern``."""
    escaped_folder = re.sub(r"[][{}*?]", r"\\\g<0>", folder)
    fs, path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def list_input_files(scan: DataFrame, files_per_task: int) -> tuple[DataFrame, int]:
    """Return a DataFrame with the ``path`` of each input file of ``scan``, and the file count.

    The listing stays in the JVM, as ``scan.inputFiles()`` would make one Py4J call per file.
    """
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = scan._jdf.inputFiles()
    uri_list = jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        jvm.scala.Predef.copyArrayToImmutableIndexedSeq(uris)
    )
    uri_rdd = spark._jsc.parallelize(uri_list, len(uris) // files_per_task + 1)
    uri_dataset = spark._jsparkSession.createDataset(
        uri_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    decoded = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(decoded, r"\A([^/]*:)///", "$1/").alias("path")
    return DataFrame(uri_dataset.toDF(), spark).select(path), len(uris)


def get_file_count_and_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the number of files at or under ``location`` and their total size in bytes."""
    fs, path = _resolve_hadoop_path(spark, location)
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def write_text(spark: SparkSession, target: str, text: str) -> None:
    """Create the UTF-8 file ``target``, which must not exist yet."""
    fs, path = _resolve_hadoop_path(spark, target)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
