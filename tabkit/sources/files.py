"""Text and CSV files.

Small text files are read whole, many to a task. Large ones are read with exact
per-file line numbers without sending a file to one task: Spark splits them into
blocks, each block is read in order within its task, so a row's number is (lines
in earlier blocks of its file) + (its place within the block). Only a table of
block line counts, one row per block, is prefix-summed.
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabkit.functions import col, strip_line_end

# CSV options that make a write/read round trip exact: NULL is written as \N
# (so it stays apart from the empty string, which Spark writes as ""), quotes
# are doubled, spaces are kept, and a value may span lines. Text that begins with
# a backslash gets one more, so that it is never taken for NULL.
LOSSLESS_CSV = {
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}


# Characters that stand as %XX in the name of a partition's folder, and the name for no value.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Text files below this size are read in one piece: opening a file as lines takes Spark several times as long.
WHOLE_FILE_BYTES = 1 << 20
_COMPRESSED = r"\.(bz2|deflate|gz|lz4|lzo|lzo_deflate|passthrough|snappy|zst)$"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _mounted(spark: SparkSession, folder: str) -> str | None:
    """``folder`` as every machine's own programs can open it, or None if it lies in storage that only Spark reaches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    storage = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return storage.makeQualified(path).toUri().getPath() if storage.getUri().getScheme() == "file" else None


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let each task list many folders; by default each folder has its own task, up to 10,000, which takes longer than the listing."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, min(int(before), 8 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def _read_whole() -> Column:
    """Whether a scanned file is small and plain enough to be read in one piece."""
    return (F.col("_metadata.file_size") < WHOLE_FILE_BYTES) & ~F.col("_metadata.file_name").rlike(_COMPRESSED)


def _lines_of(content: Column) -> Column:
    """The lines of a whole text file that is not empty; as in Spark's text reader, a byte order mark at its start is no text."""
    return F.split(F.regexp_replace(content.cast("string"), r"\A\x{FEFF}|\n\z", ""), "\n", -1)


def _scan(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Every file under ``path`` as a whole and as lines; folder names are not parsed, which takes the driver long for many."""
    reader = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n")
    with few_listing_tasks(spark):
        whole, large = reader.format("binaryFile").load(path), reader.format("text").load(path)
    return whole.where(_read_whole() & (F.col("_metadata.file_size") > 0)), large.where(~_read_whole())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(line)`` per line of the text files under ``path``, in folders of any depth, blank lines included."""
    whole, large = _scan(spark, path)
    return whole.select(F.explode(_lines_of(F.col("content"))).alias("line")).union(large.select("value"))


def write_text_files(
    df: DataFrame, folder: str, path: str = "path", line_no: str = "line_no", line: str = "line", mode: str = "errorifexists"
) -> None:
    """Write one text file per value of ``path``, its lines in ``line_no`` order, each ended by a newline.

    Files land under ``folder/<path>=<value>/``. All lines of one file are
    written by one task, in order; different files are written in parallel.
    In a mounted folder the tasks write plain files: for many small files, Spark's
    writer takes most of its time to set permissions and to move each file at the end.
    """
    lines = df.repartition(col(path)).sortWithinPartitions(col(path), col(line_no)).select(col(line).alias("value"), col(path))
    root = _mounted(df.sparkSession, folder)
    whole = lines if root is None else df.sparkSession.createDataFrame([], lines.schema)  # without rows, this prepares the folder
    whole.write.mode(mode).option("lineSep", "\n").partitionBy(path).text(folder)
    if root is None:
        return
    name = f"part-{uuid.uuid4().hex}.txt"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for value, own in groupby(rows, lambda row: row[0]):
            place = f"{root}/{path}={_ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', value or '') or _NO_VALUE}"
            os.makedirs(place, exist_ok=True)
            started = f"{place}/.{uuid.uuid4().hex}"
            with open(started, "wb") as file:
                file.writelines((text or b"") + b"\n" for _, text in own)
            os.replace(started, f"{place}/{name}")  # a repeated task replaces its own file
        yield from ()

    plain = lines.select(col(path).cast("string").alias("path"), F.col("value").cast("binary").alias("text"))
    plain.mapInArrow(write, "done boolean").write.format("noop").mode("overwrite").save()


def number_lines(raw: DataFrame, path: str = "path", strip_cr: bool = True) -> DataFrame:
    """Number the lines of a text scan ``(value, path)``: ``(path, line_no, line)``, 1-based per file.

    Must be applied directly to a file scan: each block of a file is read in
    order by one task, so a line's number is the lines of the file's earlier
    blocks plus its place in its block. Only the table of block line counts,
    one row per block, is ordered. A carriage return before the newline is
    removed when ``strip_cr`` is set.
    """
    tagged = raw.select(
        col(path),
        F.col("value"),
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    blocks = tagged.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    text = strip_line_end(F.col("value")) if strip_cr else F.col("value")
    return tagged.join(offsets, ["_file", "_block"]).select(
        col(path),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        text.alias("line"),
    )


def _folder_value(name: str) -> Column:
    """What a scanned file's folder ``<name>=<value>`` says, as a column ``name``."""

    def decoded(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    value = F.regexp_extract(decoded(F.col("_metadata.file_path")), f"/{re.escape(name)}=([^/]*)/[^/]*$", 1)
    return F.when(value != _NO_VALUE, decoded(value)).alias(name)


def read_numbered_lines(spark: SparkSession, folder: str, path: str = "path", strip_cr: bool = True) -> DataFrame:
    """Read a folder written by ``write_text_files``: ``(path, line_no, line)``, line numbers 1-based.

    Lines end at a newline only; a carriage return before it is removed when
    ``strip_cr`` is set.
    """
    whole, large = _scan(spark, folder)
    value = _folder_value(path)
    lines = whole.select(value, F.posexplode(_lines_of(F.col("content"))).alias("_at", "_line"))
    text = strip_line_end(F.col("_line")) if strip_cr else F.col("_line")
    numbered = lines.select(col(path), (F.col("_at") + 1).cast("bigint").alias("line_no"), text.alias("line"))
    return numbered.union(number_lines(large.select("value", value), path, strip_cr))


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, comment: str | None = "#", **options
) -> DataFrame:
    """Read CSV with a header; types come from ``schema`` or are inferred when it is None."""
    reader = spark.read.option("header", True)
    if comment:
        reader = reader.option("comment", comment)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite", **options) -> None:
    """Write CSV with a header, replacing earlier output at ``path``.

    ``single_file`` puts the rows into one file. In a mounted folder many tasks write
    it together; other storage takes a file from one writer only, to which all rows go.
    """
    options = {"header": True, **options}
    root = _mounted(df.sparkSession, path) if single_file else None
    if root is not None:
        _write_one_csv(df, path, root, mode, options)
    else:
        (df.repartition(1) if single_file else df).write.mode(mode).options(**options).csv(path)


def _write_one_csv(df: DataFrame, path: str, root: str, mode: str, options: dict) -> None:
    """Write one CSV file: each task writes its rows as a part, then each part is copied to its place in the file."""
    spark, parts = df.sparkSession, f"-parts-{uuid.uuid4().hex}"
    path, root = path.rstrip("/"), root.rstrip("/")
    df.write.options(**{**options, "header": False}).csv(path + parts)
    earlier = set(os.listdir(root)) if mode == "append" and os.path.isdir(root) else set()
    spark.createDataFrame([], df.schema).coalesce(1).write.mode(mode).options(**options).csv(path)
    (name,) = (f for f in os.listdir(root) if f.startswith("part-") and f not in earlier)  # holds the header
    os.remove(f"{root}/.{name}.crc")  # the checksum of the header alone
    whole, places = f"{root}/{name}", []
    end = os.path.getsize(whole)
    for part in sorted(f for f in os.listdir(root + parts) if f.startswith("part-")):
        places.append((f"{root}{parts}/{part}", end))
        end += os.path.getsize(places[-1][0])

    def copy(place: tuple[str, int]) -> None:
        with open(place[0], "rb") as part, open(whole, "r+b") as file:
            file.seek(place[1])
            shutil.copyfileobj(part, file, 1 << 20)

    spark.sparkContext.parallelize(places, max(len(places), 1)).foreach(copy)
    shutil.rmtree(root + parts)


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def write_csv_lossless(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """``write_csv`` with the options of an exact round trip."""
    marked = {c: F.when(col(c).startswith("\\"), F.concat(F.lit("\\"), col(c))).otherwise(col(c)) for c in _text_columns(df)}
    write_csv(df.withColumns(marked), path, single_file=single_file, mode=mode, **LOSSLESS_CSV)


def read_csv_lossless(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read back a folder written by ``write_csv_lossless`` with the given schema."""
    df = read_csv(spark, path, schema=schema, comment=None, mode="FAILFAST", **LOSSLESS_CSV)
    return df.withColumns({c: F.when(col(c).startswith("\\"), F.substring(col(c), 2, F.length(col(c)))).otherwise(col(c)) for c in _text_columns(df)})


def columns_schema(columns: Sequence[tuple[str, str]]) -> str:
    """A DDL schema string from ``(name, type)`` pairs."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)
