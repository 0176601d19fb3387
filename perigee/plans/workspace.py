"""Where jobs keep the tables they write.

Tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder. A
local session without that setting gets a private folder of its own, which is
also registered as the checkpoint folder so that ``DataFrame.checkpoint``
works the same way in development as on a cluster.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, set up on a local session if it is missing."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="perigee-")
    sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared root (not yet created)."""
    return f"{shared_root(spark)}/perigee/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used where a plan reads and then overwrites the same table, or where a
    long chain of loads would otherwise replay its whole history after a lost
    executor.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the workspace and return it read back.

    For rows that several later steps read in part: they open only the columns they use and,
    with ``by``, only the values of that column they ask for.
    """
    folder = new_folder(df.sparkSession, purpose)
    (df.write.partitionBy(by) if by else df.write).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def _located(spark: SparkSession, path: str):
    """The path and its file system as Spark sees them: without a scheme, the cluster's default."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_local_path(spark: SparkSession, path: str) -> bool:
    return _located(spark, path)[1].getUri().getScheme() == "file"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists in the file system that Spark itself would read it from."""
    hpath, files = _located(spark, path)
    return files.exists(hpath)


def file_state(spark: SparkSession, path: str) -> tuple:
    """Name, size and change time of every file at or below ``path``."""
    hpath, files = _located(spark, path)
    found, state = files.listFiles(hpath, True), []
    while found.hasNext():
        status = found.next()
        state.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(state))


DONE = ".done"
_OWN_VERSIONS: dict[str, list[int]] = {}


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version that ``write_version`` left at ``path``."""
    hpath, files = _located(spark, path)
    if not files.exists(hpath):
        return None
    names = [status.getPath().getName() for status in files.listStatus(hpath)]
    done = [int(name.removesuffix(DONE)) for name in names if name.endswith(DONE)]
    return f"{path}/{max(done)}" if done else None


def write_version(df: DataFrame, path: str) -> None:
    """Replace a small state table so that a stop at any moment leaves the old or the new one.

    Each write goes to a folder of its own and counts once its marker file exists. The
    last two versions stay; older ones are removed if this process wrote them.
    """
    spark = df.sparkSession
    latest = latest_version(spark, path)
    number = int(latest.rsplit("/", 1)[1]) + 1 if latest else 0
    df.write.mode("overwrite").parquet(f"{path}/{number}")
    marker, files = _located(spark, f"{path}/{number}{DONE}")
    files.create(marker).close()
    own = _OWN_VERSIONS.setdefault(path, [])
    own.append(number)
    while len(own) > 2:
        old = own.pop(0)
        files.delete(_located(spark, f"{path}/{old}{DONE}")[0], False)
        files.delete(_located(spark, f"{path}/{old}")[0], True)


def copy_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a table folder on the local disk without a Spark job.

    Files are hard-linked where the disk allows it: Spark never changes a
    written file, it only adds new files and removes old ones, so the copy and
    the original stay independent. This is for local folders only; callers
    copy tables on shared storage with a Spark job instead.
    """
    if not (is_local_path(spark, src) and is_local_path(spark, dst)):
        raise ValueError("copy_folder copies local folders only")

    def link_or_copy(a: str, b: str) -> None:
        try:
            os.link(a, b)
        except OSError:
            shutil.copy2(a, b)

    shutil.copytree(_local(src), _local(dst), copy_function=link_or_copy)


def _local(path: str) -> str:
    return path.replace("file:", "", 1) if path.startswith("file:") else path
