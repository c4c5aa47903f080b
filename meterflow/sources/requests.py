"""Reading request logs and writing usage tables as Parquet.

Request files are always read with the declared schema: Spark then never
infers a schema per file, every path yields the same nested field names
(including the capital ``V`` of ``Value``), and a column missing from old
files reads as NULL instead of failing. Paths are passed through as given, so
a folder listed twice is read twice.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from meterflow.schema import REQUEST_SCHEMA, without_fields
from meterflow.session import work_path

REQUESTS_TABLE = "billing_requests"
LATE_REQUESTS_TABLE = "billing_requests_late"
APPS_TABLE = "apps"
RECEIPTS_TABLE = "request_receipts"


def require_paths(paths: Iterable[str] | str) -> list[str]:
    """Return the paths as a list; refuse an empty list before anything is read or written."""
    if isinstance(paths, str):
        paths = [paths]
    paths = [str(p) for p in paths]
    if not paths:
        raise ValueError("at least one input path is required")
    return paths


def read_requests(spark: SparkSession, paths: Iterable[str] | str, skip: tuple[str, ...] = ()) -> DataFrame:
    """Read one or more folders or files of request records as one table.

    ``skip`` leaves fields out of the declared schema by dotted path (for
    example ``contrib.user_index``), so that the scan does not read them.
    """
    schema = without_fields(REQUEST_SCHEMA, skip) if skip else REQUEST_SCHEMA
    return spark.read.schema(schema).parquet(*require_paths(paths))


def table_path(data_dir: str, table: str) -> str:
    """Location of a table stored as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a non-request table of a data folder with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, table))


def _split(path: str) -> tuple[str, str, str]:
    parts = urlsplit(path)
    scheme = parts.scheme if len(parts.scheme) > 1 else ""  # a drive letter is not a scheme
    scheme = "s3a" if scheme in ("s3", "s3n") else scheme
    if scheme in ("", "file"):
        return "file", "", posixpath.normpath(parts.path if scheme else path)
    return scheme, parts.netloc, posixpath.normpath(parts.path or "/")


def paths_overlap(a: str, b: str) -> bool:
    """True when one path equals or contains the other (after normalization)."""
    sa, na, pa = _split(a)
    sb, nb, pb = _split(b)
    if (sa, na) != (sb, nb):
        return False
    pa, pb = pa.rstrip("/") + "/", pb.rstrip("/") + "/"
    return pa.startswith(pb) or pb.startswith(pa)


def refuse_overlap(output_path: str, input_paths: Iterable[str]) -> None:
    """Raise if the output folder is, contains or lies inside an input path.

    Overwriting a folder that the same job reads would delete its input.
    Relative paths, default file systems and patterns are resolved first.
    """
    outputs = _resolved(output_path)
    for p in input_paths:
        if any(paths_overlap(a, b) for a in outputs for b in _resolved(p)):
            raise ValueError(f"output path {output_path!r} overlaps input path {p!r}")


def _resolved(path: str) -> list[str]:
    """Full paths that Spark would read for a path: what a pattern matches, else the path itself."""
    session = SparkSession.active()
    hadoop_path = session._jvm.org.apache.hadoop.fs.Path(path)
    try:
        system = hadoop_path.getFileSystem(session._jsc.hadoopConfiguration())
        matches = system.globStatus(hadoop_path) or []
        return [m.getPath().toString() for m in matches] or [system.makeQualified(hadoop_path).toString()]
    except Py4JJavaError:  # a store that this session can't open is compared by name
        return [path]


def write_parquet(df: DataFrame, path: str, *, files: int | None = None, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet, replacing what was at ``path``.

    ``files`` caps the number of output files. The rows are first written by as
    many tasks as computed them, into a work folder, and then joined into that
    many files: a task that writes one of few files reads compressed columns, a
    fraction of what shuffled rows take.
    ``files=0`` or ``None`` leaves the file count to adaptive execution, which
    sizes the final partitions by bytes.
    """
    if files:
        parts = work_path(df.sparkSession, "parts")
        df.write.option("compression", "zstd").parquet(parts)
        df = df.sparkSession.read.schema(df.schema).parquet(parts).coalesce(files)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned(
    df: DataFrame, path: str, partition: str, *, replace_all: bool = True, rebalance: bool = True
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition``.

    ``replace_all`` replaces the whole folder; otherwise only the partitions
    present in ``df`` are replaced (dynamic partition overwrite) and the others
    are kept. The ``rebalance`` hint clusters rows by the partition column and
    lets adaptive execution split oversized groups and merge small ones, so
    each partition gets a few well-sized files instead of one per task, and a
    very large partition is still written by many tasks. Pass
    ``rebalance=False`` when every input task already holds a single
    partition's rows (a copy of a partitioned table, or one day's data), which
    saves the extra shuffle.
    """
    if rebalance:
        df = df.hint("rebalance", partition)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
