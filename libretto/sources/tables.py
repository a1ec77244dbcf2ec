"""Reading the exam tables with their declared schemas.

A table named ``t`` lives at ``{root}/t.parquet``: a single Parquet file or a
folder of Parquet files. Reading conforms the file to the declared schema:
a declared column missing from the file is an error (never a column of
NULLs), and every column is cast to its declared type with ``try_cast``, so
flags or grades stored as text become integers and unreadable values NULL.
Casts that are no-ops disappear in the optimizer, and the conformed frame
still prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from libretto.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table file lacks a column its declared schema requires."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Select the declared columns of ``df``, cast to the declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{name}: missing declared column(s) {missing}")
    by_name = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if by_name[field.name] != field.dataType:
            col = col.try_cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(cols)


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` and conform it to its declared schema.

    Every part file must have the declared columns.
    """
    schema = schema or SCHEMAS[name]
    table = spark.read.parquet(table_path(root, name))
    conformed = conform(table, schema, name)
    check_files(table, table_path(root, name), schema)
    return conformed


# For each column type a value that real rows hardly have. It stands in for a column that
# a file lacks.
ABSENT = {
    "tinyint": "-128Y", "smallint": "-32768S", "int": "-2147483647", "bigint": "-9223372036854775807L",
    "boolean": "true", "float": "float('-3.4E38')", "double": "-1.7E308D", "string": "'\U0010ffff'", "date": "date'0001-01-01'",
    "timestamp": "timestamp'0001-01-01 00:00:00'", "timestamp_ntz": "timestamp_ntz'0001-01-01 00:00:00'",
}


def check_files(table: DataFrame, path: str, schema: StructType) -> None:
    """Fail if any part file of the Parquet table in ``path`` lacks a column of ``schema``.

    Reading a folder looks at the columns of one file and gives NULL where another file
    lacks one. Here a default value takes that place, as for columns added to a table
    later, and one job searches all files for such values. Files that have the column
    are passed over by the least and greatest values in their footers.
    """
    if len(table.inputFiles()) < 2:
        return
    wanted = [f for f in table.schema.fields if f.name in schema.names]
    unsure = [f.name for f in wanted if f.dataType.simpleString() not in ABSENT]
    if unsure:
        raise SchemaMismatch(f"{path}: column(s) {unsure} are stored as a type that can't be checked")
    marks = {f.name: ABSENT[f.dataType.simpleString()] for f in wanted}
    fields = [StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": marks[f.name]}) for f in wanted]
    spark = table.sparkSession
    marked = spark.read.schema(StructType(fields)).parquet(path)
    found = (marked.where(" or ".join(f"`{c}` = {value}" for c, value in marks.items()))
             .select("_metadata.file_path").distinct())
    for row in found.toLocalIterator():
        # A row may really hold such a value. The file's own columns decide.
        conform(spark.read.parquet(unquote(row.file_path)), schema, unquote(row.file_path))


class ChangedFiles(ValueError):
    """Files whose rows a stream has taken were rewritten since."""


def refuse_changed_files(spark: SparkSession, root: str, name: str, checkpoint: str) -> None:
    """Fail if a file of table ``name`` was rewritten after a stream had read it.

    A stream reads each file once, so it would never see rows added to such a file. The
    files that it has read, with their times, are in its checkpoint.
    """
    try:
        log = spark.read.text(f"{checkpoint}/sources/0")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return
        raise

    def plain(path: str) -> Column:
        """Both "file:/data" and "file:///data" occur."""
        return F.regexp_replace(path, "^([^:/]+):/+", "$1:/")

    read = (log.where("value like '{%'")
            .select(F.from_json("value", "path string, timestamp long").alias("file"))
            .select(plain("file.path").alias("path"), "file.timestamp"))
    now = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
           .load(f"{root.rstrip('/')}/{name}[.]parquet")
           .select(plain("_metadata.file_path").alias("path"),
                   F.unix_millis("_metadata.file_modification_time").alias("now")))
    changed = [r.path for r in read.join(now, "path").where("now <> timestamp").limit(5).collect()]
    if changed:
        raise ChangedFiles(f"{name}: rewritten after being read: {changed}. Add new rows as new "
                           "files, or start again with a new output and checkpoint")


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its Parquet files, in arrival order.

    The glob ``name[.]parquet`` matches exactly ``name.parquet``, whether it is
    one file or a folder that new files land in. A file counts as new however old
    its timestamp is. A file that lacks a declared column is an error.
    """
    schema = SCHEMAS[name]
    read_table(spark, root, name)
    reader = (spark.readStream.schema(schema).option("latestFirst", "false")
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}[.]parquet")


class StarTables:
    """The five normalized tables.

    Tables may be given as DataFrames or read on first use through
    ``reader`` (a function of the table's file name), so a job reads the
    schema and file listing only of the tables it touches.
    """

    FILES = {"programs": "programs", "activities": "activities", "students": "students",
             "sessions": "exam_sessions", "enrollments": "enrollments"}

    def __init__(self, programs: DataFrame | None = None, activities: DataFrame | None = None,
                 students: DataFrame | None = None, sessions: DataFrame | None = None,
                 enrollments: DataFrame | None = None,
                 reader: Callable[[str], DataFrame] | None = None) -> None:
        self._tables = {"programs": programs, "activities": activities, "students": students,
                        "sessions": sessions, "enrollments": enrollments}
        self._reader = reader

    def _table(self, name: str) -> DataFrame:
        df = self._tables[name]
        if df is None:
            if self._reader is None:
                raise ValueError(f"star table {name!r} was not given")
            df = self._tables[name] = self._reader(self.FILES[name])
        return df

    @property
    def programs(self) -> DataFrame:
        return self._table("programs")

    @property
    def activities(self) -> DataFrame:
        return self._table("activities")

    @property
    def students(self) -> DataFrame:
        return self._table("students")

    @property
    def sessions(self) -> DataFrame:
        return self._table("sessions")

    @property
    def enrollments(self) -> DataFrame:
        return self._table("enrollments")

    def _with(self, name: str, df: DataFrame) -> "StarTables":
        return StarTables(**{**self._tables, name: df}, reader=self._reader)

    def with_sessions(self, sessions: DataFrame) -> "StarTables":
        return self._with("sessions", sessions)

    def with_enrollments(self, enrollments: DataFrame) -> "StarTables":
        return self._with("enrollments", enrollments)


def load_star(spark: SparkSession, root: str) -> StarTables:
    """The five star tables under ``root``, each read on first use."""
    return StarTables(reader=lambda name: read_table(spark, root, name))


def load_wide(spark: SparkSession, root: str) -> DataFrame:
    """Read the wide sign-up table under ``root``."""
    return read_table(spark, root, "exam_facts")
