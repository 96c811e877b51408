"""Where jobs keep their tables, and how they replace them.

Intermediate and output tables live under the shared folder the cluster
names in ``spark.checkpoint.dir``: every executor can read it, so a lost
executor never takes a written table with it.

A published table is a folder of numbered parts that are never overwritten or
deleted here: whole versions, and changes on top of the latest one. Old parts
can be removed by age, once no query reads them any more.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails if the cluster names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        found = spark.sparkContext.getCheckpointDir()
        configured = found if found else None
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    return configured.rstrip("/")


def job_dir(spark: SparkSession, name: str, source: str = "") -> str:
    """A lasting folder for one job's tables over one source folder.

    A later run of the job over the same source, in this or another process,
    finds the folder again, so a stream resumes from its checkpoint; another
    source gets its own folder.
    """
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", name)
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/ledgerline/{safe}-{digest}"


@contextmanager
def written_out(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as a table written to a new folder under the shared one, which is deleted when the block ends."""
    spark = df.sparkSession
    folder = f"{shared_dir(spark)}/ledgerline/staging-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path, files = _folder(spark, folder)
        files.delete(path, True)


def drop_at_exit(spark: SparkSession, folder: str) -> None:
    """Have ``folder``, which this run has written, deleted when the driver process ends."""
    path, files = _folder(spark, folder)
    files.deleteOnExit(path)


def for_this_run(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written to a new folder under the shared one, which is deleted when the driver process ends.

    Unlike a checkpoint it has a known size, which tells Spark whether it is small enough to broadcast.
    """
    spark = df.sparkSession
    folder = f"{shared_dir(spark)}/ledgerline/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    drop_at_exit(spark, folder)
    return spark.read.schema(df.schema).parquet(folder)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoints at the shared folder so ``DataFrame.checkpoint`` works."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


@dataclass(frozen=True)
class Part:
    """One written folder of a published table."""

    number: int
    whole: bool
    key: str
    folder: str


def _folder(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and its file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _all_parts(spark: SparkSession, path: str) -> list[Part]:
    folder, files = _folder(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    split = [name.split("-") for name in sorted(names)]
    return [Part(int(s[0]), s[1] == "table", s[2], f"{path}/{'-'.join(s)}") for s in split if len(s) == 4]


def table_parts(spark: SparkSession, path: str) -> list[Part]:
    """What the table at ``path`` now consists of: its latest whole version, then the changes published since.

    Of changes with equal keys, the last ones count. Folders whose write did not finish are left out.
    """
    _, files = _folder(spark, path)
    done = [p for p in _all_parts(spark, path) if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{p.folder}/_SUCCESS"))]
    whole = [p for p in done if p.whole][-1:]
    changes = {p.key: p for p in done if not p.whole and not (whole and p.number <= whole[0].number)}
    return whole + sorted(changes.values(), key=lambda p: p.number)


def new_part(spark: SparkSession, path: str, *, whole: bool, key: str = "", number: int | None = None) -> str:
    """The folder for the next part of the table at ``path``; it counts once a write to it has finished."""
    if number is None:
        number = max((p.number for p in _all_parts(spark, path)), default=0) + 1
    return f"{path}/{number:010d}-{'table' if whole else 'changes'}-{key.replace('-', '_')}-{uuid.uuid4().hex}"


def _publish(df: DataFrame, folder: str, partition_by: list[str] | None) -> str:
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(folder)
    return folder


def publish_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, *, key: str = "", number: int | None = None
) -> DataFrame:
    """Write ``df`` as the whole content of the table at ``path`` and read it back.

    Every write goes to a folder of its own, and readers take the latest
    complete one. Whoever still reads an earlier version is not disturbed, and
    ``df`` may itself be computed from the table. ``number`` is that of the
    last part which ``df`` takes in, if others may have been published since.
    """
    folder = _publish(df, new_part(df.sparkSession, path, whole=True, key=key, number=number), partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def publish_changes(df: DataFrame, path: str, key: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` beside the table at ``path``; publishing under the same key again replaces it."""
    _publish(df, new_part(df.sparkSession, path, whole=False, key=key), partition_by)


def read_parts(spark: SparkSession, path: str, schema: StructType) -> list[DataFrame]:
    """The parts of the table at ``path``, oldest first; none if nothing was published yet."""
    return [spark.read.schema(schema).parquet(p.folder).select(schema.fieldNames()) for p in table_parts(spark, path)]


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of the table at ``path`` and of its changes; no rows if nothing was published yet."""
    parts = read_parts(spark, path, schema)
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def size_of(spark: SparkSession, part: Part) -> int:
    """Bytes that a part takes."""
    folder, files = _folder(spark, part.folder)
    return files.getContentSummary(folder).getLength()


def file_bytes(df: DataFrame) -> int:
    """Length of all files behind ``df``; 0 if it was not read from files."""
    found = [_folder(df.sparkSession, name) for name in df.inputFiles()]
    return sum(files.getFileStatus(path).getLen() for path, files in found)


def state_of(*sources: DataFrame) -> str:
    """A digest of the files behind ``sources``: their names, lengths and times of change."""
    lines = []
    for name in sorted({name for source in sources for name in source.inputFiles()}):
        path, files = _folder(sources[0].sparkSession, name)
        status = files.getFileStatus(path)
        lines.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(lines).encode("utf-8")).hexdigest()


def kept_table(
    path: str, sources: list[DataFrame], build: Callable[[], DataFrame], partition_by: list[str] | None = None
) -> DataFrame:
    """The table at ``path`` if it was built from ``sources`` as they are now; else built anew and published."""
    spark, state = sources[0].sparkSession, state_of(*sources)
    stored = table_parts(spark, path)
    built = build()
    if stored and stored[0].whole and stored[0].key == state:
        return spark.read.schema(built.schema).parquet(stored[0].folder).select(built.columns)
    return publish_table(built, path, partition_by, key=state)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Read the Parquet table at ``path`` with ``schema``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
