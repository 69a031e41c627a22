"""Session-level helpers: shared work folders, lineage cuts and file-system access.

Iterative and restartable jobs need a folder every executor can reach. The
cluster names it in ``spark.checkpoint.dir``; only a local-mode session without
that setting gets a private temporary folder, because on a cluster a machine-local
folder would be lost with its executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for job outputs."""
    return f"{checkpoint_dir(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession) -> str:
    """Where jobs leave what outlives them: rejected rows, late records and models.

    The setting ``spark.quarry.output.dir`` names it; by default it is the
    folder ``quarry`` in the session's warehouse.
    """
    chosen = spark.conf.get("spark.quarry.output.dir", None)
    return (chosen or f"{spark.conf.get('spark.sql.warehouse.dir')}/quarry").rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh path ``<output folder>/<name>/<UTC time>-<random>``; the last in order is the newest."""
    return f"{output_folder(spark)}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and drop its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has cores.

    A large input is already split into many file splits and passes through
    unchanged; a single-row-group file would otherwise leave one task doing all
    the per-row work (tokenising, parsing).
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@contextmanager
def shuffle_partitions(spark: SparkSession, least: int) -> Iterator[None]:
    """Shuffle into ``least`` partitions or more inside the block, then as the session did before.

    Spark merges small partitions by itself but never splits large ones, so a
    number that suits small tables makes tasks that grow with the input. Only
    what runs inside the block is affected.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    if int(before) >= least:
        yield
        return
    spark.conf.set(name, str(least))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def with_fields_once(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Append computed columns that are evaluated exactly once per row.

    A later filter on these columns would otherwise be rewritten in terms of
    their expressions and pushed below earlier operators, including the
    repartition of :func:`ensure_parallelism`, repeating costly expressions
    (regular expressions over long lines) in a single scan task. Producing
    them in a generator keeps them where they are written.
    """
    packed = F.struct(*[col.alias(name) for name, col in fields.items()])
    return df.select(*df.columns, F.inline(F.array(packed)))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


class FileSystem:
    """Small wrapper over the Hadoop file system the session is configured for.

    It works the same on a local disk, HDFS or an object store, which is why the
    jobs use it instead of Python's ``os`` module for commit markers and listings.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def size(self, p: str) -> int:
        """Bytes stored in a file or folder."""
        return int(self._fs.getContentSummary(self._path(p)).getLength())

    def is_file(self, p: str) -> bool:
        return self.exists(p) and bool(self._fs.getFileStatus(self._path(p)).isFile())

    def rename(self, p: str, to: str) -> None:
        if not self._fs.rename(self._path(p), self._path(to)):
            raise RuntimeError(f"could not rename {p} to {to}")

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(p))]

    def write_text_atomically(self, p: str, text: str) -> None:
        """Write a small file under a temporary name, then rename it into place.

        Fails if ``p`` already exists, so two writers cannot both commit it.
        """
        parent = p.rsplit("/", 1)[0]
        tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
        out = self._fs.create(self._path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(self._path(tmp), self._path(p)):
            self._fs.delete(self._path(tmp), False)
            raise RuntimeError(f"could not commit {p}: it exists already")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Jobs that run pandas code in tasks call this; it zips the installed package
    once per application and hands it to ``addPyFile``, the same route as
    ``spark-submit --py-files``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="quarry-pyfiles-"), "quarry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
