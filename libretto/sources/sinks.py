"""Publishing tables so that a rerun replaces them atomically.

A published table is a folder with the files of each run and a small
``commits`` log. A run writes its files to a new folder; only after that write
has committed does it append one row to the log, naming the folders that make
up the table. Readers take the newest row. A run that stops part-way leaves a
folder that no reader ever sees, so a table is always one complete copy: the
previous one until the new commit lands, then the new one.

A table may be split into numbered parts. A commit then names a new folder for
each part that it changes and the old folders of the others.

Files of earlier runs are kept, since a reader may still be using them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from libretto.session import run_id

COMMITS = "commits"
COMMIT = "batch long, run string, parts map<string,string>"
PART = "part"


def _commit(spark: SparkSession, location: str, run: str, parts: dict[int, str],
            batch: int | None) -> None:
    named = {str(n): path for n, path in parts.items()}
    row = spark.createDataFrame([(batch, run, named)], COMMIT)
    row = row.withColumn("committed_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").json(f"{location.rstrip('/')}/{COMMITS}")


def publish(df: DataFrame, location: str, batch: int | None = None) -> str:
    """Write ``df`` as the new content of the table at ``location``; return its path.

    ``batch`` is the number of a stream's batch. A batch that is repeated after a
    failure writes a new folder, like any other run.
    """
    run = run_id()
    path = f"{location.rstrip('/')}/snapshot={run}"
    df.write.parquet(path)
    _commit(df.sparkSession, location, run, {0: path}, batch)
    return path


def publish_parts(df: DataFrame, location: str, others: dict[int, str], batch: int) -> None:
    """Replace those parts of a table that occur in ``df``'s column ``part``.

    ``others`` are the folders of the table to build on, by part.
    """
    run = run_id()
    path = f"{location.rstrip('/')}/snapshot={run}"
    df.write.partitionBy(PART).parquet(path)
    spark = df.sparkSession
    written = [r[PART] for r in spark.read.schema(df.schema).parquet(path)
               .select(PART).distinct().collect()]
    _commit(spark, location, run, others | {n: f"{path}/{PART}={n}" for n in written}, batch)


def latest_parts(spark: SparkSession, location: str, before: int | None = None) -> dict[int, str]:
    """The folders of the newest commit by part; empty if nothing was published.

    With ``before``, the newest commit of the last batch with a smaller number. A
    repeated batch thus starts from the same table as its first attempt.
    """
    log = f"{location.rstrip('/')}/{COMMITS}"
    newest = [F.desc("committed_at"), F.desc("run")]
    try:
        commits = spark.read.schema(f"{COMMIT}, committed_at timestamp").json(log)
        if before is not None:
            commits = commits.where(F.col("batch") < before)
            newest = [F.desc("batch"), *newest]
        row = commits.where("parts is not null").orderBy(*newest).first()
    except Exception as exc:  # the log does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return {}
        raise
    return {int(n): path for n, path in row["parts"].items()} if row else {}


def read_parts(spark: SparkSession, parts: dict[int, str]) -> DataFrame | None:
    """The rows in the given folders, or None if there are none."""
    return spark.read.parquet(*parts.values()) if parts else None


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """The newest committed content of the table at ``location``."""
    table = read_parts(spark, latest_parts(spark, location))
    if table is None:
        raise FileNotFoundError(f"no committed snapshot under {location}")
    return table


def publish_and_read(df: DataFrame, location: str) -> DataFrame:
    """Publish ``df`` and return what reads back from the committed snapshot."""
    return df.sparkSession.read.parquet(publish(df, location))
