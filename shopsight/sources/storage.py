"""Result storage: whole-table replacement, exports and reusable tables.

A stored result is a folder holding immutable versions plus a log of commit
markers::

    <root>/<name>/data/<version>/      Parquet (or CSV) files of one version
    <root>/<name>/_commits/<version>   empty marker, created after the write

A version becomes current only when its marker exists, and the current version
is the greatest committed one. Replacing a table therefore never touches the
previous content: a run stopped midway leaves the last committed version in
place, and readers never see a half-written table. Old versions stay until an
operator removes them; nothing here deletes data.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored results and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. When the session names none,
    results go under the session's warehouse folder. On a cluster that folder
    must not be a local path, which other machines could not read.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {WORK_DIR_CONF} to a folder that all machines share")
        root = warehouse.rstrip("/") + "/_shopsight_work"
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder and cut its lineage.

    Used where two branches of one plan must see the very same rows, for
    example partition ids assigned after a range shuffle.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{work_root(df.sparkSession)}/rdd-checkpoints")
    return df.checkpoint(eager=True)


def data_store(spark: SparkSession, root: str) -> str:
    """The folder that keeps the stored tables of the data set under ``root``, the same in every run."""
    return f"{work_root(spark)}/shopsight/stores/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/shopsight/{job}/{_new_version()}"


def _new_version() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _touch(spark: SparkSession, path: str) -> None:
    fs, jpath = _filesystem(spark, path)
    fs.create(jpath, False).close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _filesystem(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def path_state(spark: SparkSession, path: str) -> str:
    """A text that changes whenever files under path are added or replaced."""
    fs, jpath = _filesystem(spark, path)
    return f"{fs.getContentSummary(jpath).getLength()}-{fs.getFileStatus(jpath).getModificationTime()}"


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _filesystem(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


class VersionedTable:
    """A named result under a root folder that each write replaces whole."""

    def __init__(self, root: str, name: str):
        self.root = root.rstrip("/")
        self.name = name
        self.base = f"{self.root}/{name}"

    def data_path(self, version: str) -> str:
        return f"{self.base}/data/{version}"

    def versions(self, spark: SparkSession) -> list[str]:
        return [v for v in _list_names(spark, f"{self.base}/_commits") if not v.startswith(".")]

    def current_path(self, spark: SparkSession) -> str:
        versions = self.versions(spark)
        if not versions:
            raise FileNotFoundError(f"no committed version of {self.base}")
        return self.data_path(versions[-1])

    def write(self, df: DataFrame, fmt: str = "parquet", **options) -> str:
        """Write df as a new version, then commit it; returns the data path."""
        spark = df.sparkSession
        version = _new_version()
        path = self.data_path(version)
        writer = df.write.mode("errorifexists").format(fmt)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save(path)
        _touch(spark, f"{self.base}/_commits/{version}")
        return path

    def read(self, spark: SparkSession, fmt: str = "parquet", schema=None, **options) -> DataFrame:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load(self.current_path(spark))


def replace_table(df: DataFrame, root: str, name: str) -> str:
    """Materialise df under a table name, replacing the previous content whole."""
    return VersionedTable(root, name).write(df)


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of a table stored with :func:`replace_table`."""
    return VersionedTable(root, name).read(spark)


def export_corpus(df: DataFrame, root: str, name: str = "corpus", column: str = "text") -> str:
    """Export one text column as CSV with a header line and no row-number column.

    Each export is a new version of the named CSV folder; the previous export
    stays readable until the new one is committed.
    """
    return VersionedTable(root, name).write(
        df.select(column), fmt="csv", header="true", emptyValue='""', quoteAll="false", lineSep="\n"
    )


def read_corpus(spark: SparkSession, root: str, name: str = "corpus", column: str = "text") -> DataFrame:
    """Read the current corpus export back; quoted empty texts stay empty strings.

    The export writes no NULL, so the NULL marker is set to a character that
    cannot occur in cleaned text, and an empty field reads as the empty text.
    """
    return VersionedTable(root, name).read(
        spark, fmt="csv", schema=f"{column} string", header="true", emptyValue="", nullValue="\u0000", lineSep="\n"
    )


def save_word_vectors(df: DataFrame, path: str) -> str:
    """Store a ``word, vector`` table at a path for reuse by later jobs."""
    df.select("word", "vector").write.mode("errorifexists").parquet(path)
    return path


def load_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Load a word-vector table saved with :func:`save_word_vectors`."""
    return spark.read.parquet(path).select("word", "vector")
