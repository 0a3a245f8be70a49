"""CSV play objects: listing, header reading and parsing into the play log.

Play files land as CSV objects under a prefix, each with its own header:
columns may be reordered, missing or extra, a file may start with a
byte-order mark, use CRLF line ends, hold quoted fields with commas, doubled
quotes or line breaks, or have a header and no rows. Spark's CSV reader
binds columns by position across files, so a reordered header would swap
values silently. Instead each object is parsed by its own header with
built-in expressions, running in the task that holds the object:

* the content is split into CSV records by one quote-aware regular
  expression (``regexp_extract_all``), blank lines skipped;
* each record is split into fields by a second one; doubled quotes are
  unescaped, and an empty field is NULL;
* a column's value is the field at the position its name has in the
  object's header (names lower-cased, spaces as underscores), NULL when the
  header lacks it.

The same code parses objects listed from a folder (``binaryFile``), the
``play_files`` table (path, content) and a file stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riffle.functions.names import normalise_name_col
from riffle.session import qualified_uri

# One CSV field. Only a quote at its start opens a quoted section, which may hold
# commas and line breaks; any other quote, as in 6" phone, is plain text, and so
# is one that is never closed. Possessive quantifiers keep matching linear.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^,\r\n]*+)'
# One CSV record. Blank lines match nothing and are skipped.
RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
# One field of a record: starts at the record start or after a comma.
FIELD_PATTERN = rf"(?<=^|,){_FIELD}"
BYTE_ORDER_MARK = "\ufeff"

PLAY_LOG_COLUMNS = ("user_id", "track_id", "listen_time", "device")
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def is_csv_path(path: Column) -> Column:
    """True when the object key ends in '.csv', compared case-sensitively."""
    return path.endswith(".csv")


def _unquote(field: Column, empty_as_null: bool) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value) if empty_as_null else value


def record_fields(record: Column, empty_as_null: bool = True) -> Column:
    """The fields of one CSV record as an array of text."""
    raw = F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 0)
    return F.transform(raw, lambda f: _unquote(f, empty_as_null))


def content_records(content: Column) -> Column:
    """All CSV records of an object's text, header first; BOM dropped."""
    text = F.regexp_replace(content, "^" + BYTE_ORDER_MARK, "")
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def header_names(records: Column) -> Column:
    """Normalised column names of the header record (NULL when no records)."""
    first = F.try_element_at(records, F.lit(1))
    return F.transform(record_fields(first, empty_as_null=False), normalise_name_col)


def field_by_name(fields: Column, header: Column, name: str) -> Column:
    """The field under column ``name`` of the header, NULL when absent."""
    idx = F.array_position(header, F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(fields, idx))


def with_records(objects: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``records`` (all CSV records) and ``header`` (normalised names)."""
    recs = content_records(F.col(content_col))
    return objects.withColumn("records", recs).withColumn("header", header_names(F.col("records")))


def parse_play_objects(
    objects: DataFrame,
    keep: Sequence[str] = ("path",),
    columns: Sequence[str] = PLAY_LOG_COLUMNS,
    named: Observation | None = None,
) -> DataFrame:
    """One row per data record of every object: ``keep`` columns, ``line_no``
    (1 for the first record after the header) and ``columns`` as text.

    ``named`` learns, when the rows are first computed, for each of ``columns``
    whether any header names it; files without data records count too.
    """
    records = with_records(objects)
    if named is not None:
        records = records.observe(named, *[F.max(F.array_contains("header", c)).alias(c) for c in columns])
    parsed = records.select(*keep, "header", F.posexplode("records").alias("pos", "record"))
    fields = record_fields(F.col("record"))
    return parsed.where(F.col("pos") > 0).select(
        *keep,
        F.col("pos").cast("bigint").alias("line_no"),
        *[field_by_name(fields, F.col("header"), c).alias(c) for c in columns],
    )


def spread_objects(objects: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """Deal objects round-robin over at least ``min_tasks`` partitions
    (default: the default parallelism) when they sit in fewer.

    Each row holds a whole file, and parsing it is far more work than moving
    it, so a table of objects stored as one row group, or a listing of small
    files packed into a few partitions, is spread before parsing. Inputs
    already spread over enough partitions are returned unchanged.
    """
    target = min_tasks or objects.sparkSession.sparkContext.defaultParallelism
    if objects.rdd.getNumPartitions() >= target:
        return objects
    return objects.repartition(target)


class HiddenObjectsError(RuntimeError):
    """Raised when play files lie under names that Spark's file readers skip."""


def refuse_hidden_objects(spark: SparkSession, root: str) -> None:
    """Raise :class:`HiddenObjectsError` when a '.csv' object under ``root`` would be skipped.

    File readers leave out files and folders whose names start with '_' or '.'.
    Plays in such objects would be lost without a sign, so a run stops and names
    some of them; they have to be renamed. A root that does not exist yet is fine.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    store = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def matching(pattern: str) -> list:
        return store.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{pattern}")) or []

    # One level of folders after another; only hidden entries come to Python.
    hidden: list[str] = []
    level = ""
    while len(matching(f"{level}*")):
        for entry in matching(f"{level}[_.]*"):
            below = store.listFiles(entry.getPath(), True)
            while below.hasNext() and len(hidden) < 10:
                key = below.next().getPath().toString()
                if key.endswith(".csv") and key not in hidden:
                    hidden.append(key)
        level += "*/"
    if hidden:
        raise HiddenObjectsError(f"play files under {root} with hidden names: {hidden}")


def list_objects(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Objects under ``root`` at any depth whose file name matches ``glob``
    (case-sensitive): ``path`` (the key relative to ``root``), ``content``
    (UTF-8 text) and ``modified``. A play file that the listing would hide is an error."""
    refuse_hidden_objects(spark, root)
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return object_keys(raw, root)


def object_keys(raw: DataFrame, root: str) -> DataFrame:
    """Turn ``binaryFile`` rows into (path key, content text, modified)."""
    prefix = qualified_uri(root) + "/"
    key = F.when(
        F.col("path").startswith(prefix), F.col("path").substr(F.lit(len(prefix) + 1), F.length("path"))
    ).otherwise(F.col("path"))
    return raw.select(
        key.alias("path"),
        F.col("content").cast("string").alias("content"),
        F.col("modificationTime").alias("modified"),
    )


def read_play_objects(spark: SparkSession, root: str) -> DataFrame:
    """The merged play log of every '.csv' object under ``root``.

    Raises ``FileNotFoundError`` when there is no such object, rather than
    returning an empty log.
    """
    objects = list_objects(spark, root)
    if objects.select("path").isEmpty():
        raise FileNotFoundError(f"no .csv play objects under {root}")
    return parse_play_objects(spread_objects(objects))
