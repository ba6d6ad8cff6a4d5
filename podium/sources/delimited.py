"""Delimited text: parsing delivered CSV result lines, reading written reports.

Result files arrive line by line (the ``entry_lines`` table). Each record is
parsed with Spark's own CSV parser (``from_csv``) on the executors: fields
are comma-separated, optionally double-quoted, ``""`` inside quotes is one
quote, and commas inside quotes are text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header of a delivered result file, in order.
HEADER = (
    "ID",
    "Name",
    "Sex",
    "Age",
    "Team",
    "NOC",
    "Games",
    "Year",
    "Season",
    "City",
    "Sport",
    "Event",
    "Medal",
)

FIELDS = tuple(h.lower() for h in HEADER)

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

#: Where the parser puts a record that has too few or too many fields.
MISFIT = "misfit"


def parse_record(line: str | Column, fields: Sequence[str] = FIELDS) -> Column:
    """Struct of string fields parsed from one CSV record.

    Missing trailing fields are null, extra fields are ignored, quotes are
    removed and doubled quotes undone. Nothing is trimmed. An empty field is
    null here; ``text_field`` tells it from a missing one. ``misfit`` holds
    the record if it doesn't have exactly these fields, as the parser itself
    counts them, stray quotes included.
    """
    line = F.col(line) if isinstance(line, str) else line
    schema = ", ".join(f"`{f}` STRING" for f in (*fields, MISFIT))
    return F.from_csv(line, schema, {**_CSV_OPTIONS, "columnNameOfCorruptRecord": MISFIT})


def text_field(record: Column, name: str, fields: Sequence[str] = FIELDS) -> Column:
    """A field of a parsed record, with an empty one as empty text.

    Empty fields at the end of a record that is too short count as missing,
    and so do all fields of a record without any text.
    """
    present = record[MISFIT].isNull() & F.coalesce(*[record[f] for f in fields]).isNotNull()
    if later := [record[f] for f in fields[fields.index(name) + 1 :]]:
        present = present | F.coalesce(*later).isNotNull()
    return F.coalesce(record[name], F.when(present, F.lit("")))


def parsed_once(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """``keep`` columns plus the parsed record ``_r``. The parse sits in a
    generator, so the optimizer cannot copy it into every later reference to
    a field: each line is parsed once.
    """
    return lines.select(*keep, F.inline(F.array(F.struct(parse_record(line_col).alias("_r")))))


def scan_strings(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """One all-string row per non-header line: ``line_id`` plus the 13 fields.

    A header line is one whose first field is ``ID``. ``NA`` stays text.
    """
    parsed = parsed_once(lines.withColumnRenamed(id_col, "line_id"), ["line_id"], line_col)
    return parsed.where(F.col("_r.id").isNull() | (F.col("_r.id") != F.lit(HEADER[0]))).select(
        "line_id", *[text_field(F.col("_r"), f).alias(f) for f in FIELDS]
    )


def missing_to_null(c: Column) -> Column:
    """``NA`` or an empty field read as missing."""
    return F.when(c.isin("NA", ""), F.lit(None).cast("string")).otherwise(c)


_INT_FIELDS = {"id": "bigint", "age": "int", "year": "int"}


def scan_typed(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """As ``scan_strings`` with ``id`` bigint and ``age``, ``year`` int.

    ``NA`` or an empty field is null in every column; a number field that is
    not an integer (``twenty``, ``1988?``) becomes null instead of failing.
    """
    strings = scan_strings(lines, line_col, id_col)
    cols = [F.col("line_id")]
    for f in FIELDS:
        c = missing_to_null(F.col(f))
        cols.append(c.try_cast(_INT_FIELDS[f]).alias(f) if f in _INT_FIELDS else c.alias(f))
    return strings.select(*cols)


#: A line that ends inside a quoted value: complete fields, then an opening quote without its closing one.
#: A quote counts as opening at the start of a field only; text after a closing quote belongs to its field.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+'
ENDS_QUOTED = rf'\A(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED}\z'

#: CSV files up to this size are read by one task each.
WHOLE_FILE_BYTES = 128 * 1024 * 1024

#: Names of compressed files, which can't be read in parts.
COMPRESSED = r"\.(gz|deflate|bz2|lz4|snappy|zst)$"


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file in ``path``, from the listing alone; compressed files count as none."""
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    if not files.where(F.col("path").rlike(COMPRESSED)).isEmpty():
        return 0
    return files.agg(F.max("length")).first()[0] or 0


def line_end(spark: SparkSession, path: str) -> str:
    """How the header line of the CSV files in ``path`` ends."""
    start = b"".join(spark.sparkContext.binaryRecords(path, 1).take(1 << 16))
    found = re.search(rb"\r\n?|\n", start)
    return found[0].decode() if found else "\n"


def csv_records(lines: DataFrame) -> DataFrame:
    """``record``: the CSV records of text files without their headers, joined
    from ``lines`` where quoted values hold line breaks. As in Spark's own
    reader, such a break becomes a line feed.

    ``lines`` has ``value``, ``file``, ``block`` (where the part of the file
    that Spark read starts) and ``id``, ascending within a block. After some
    lines no quoted value is open, whatever came before. Between the first and
    the last of these a block is joined on its own; the few lines around the
    borders of blocks are joined by file, as are blocks without quoted values.
    """
    opens, stays = F.col("value").rlike(ENDS_QUOTED), F.concat(F.lit('"'), "value").rlike(ENDS_QUOTED)
    kinds = lines.withColumns({"opens": opens.cast("int"), "stays": stays.cast("int")})
    block = Window.partitionBy("file", "block")
    closed = F.when(F.col("opens") + F.col("stays") == 0, F.col("id"))
    inner = (F.col("id") > F.min(closed).over(block)) & (F.col("id") <= F.max(closed).over(block))
    parts = kinds.withColumn("part", F.when(inner, F.col("block")).otherwise(-1))

    # A line turns what it finds (open or closed), keeps it, or ends the same way in any case (known).
    order = Window.partitionBy("file", "part").orderBy("block", "id")
    known = F.when(F.col("opens") == F.col("stays"), (F.col("opens") + F.col("turns")) % 2)
    return (
        parts.withColumn("turns", F.sum((F.col("opens") > F.col("stays")).cast("int")).over(order))
        .withColumn("open", (F.coalesce(F.last(known, ignorenulls=True).over(order), F.lit(0)) + F.col("turns")) % 2)
        .withColumn("inside", F.lag("open", 1, 0).over(order) == 1)
        .where("inside or value != ''")
        .withColumn("number", F.sum((~F.col("inside")).cast("int")).over(order))
        .groupBy("file", "part", "number")
        .agg(F.array_sort(F.collect_list(F.struct("block", "id", "value"))).alias("lines"))
        .where("part >= 0 or number > 1")
        .select(F.array_join("lines.value", "\n").alias("record"))
    )


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files in parts, whatever their size; quoted values may
    hold line breaks. Lines are shuffled only where some do. All lines end in
    the same way."""
    end = line_end(spark, path)
    lines = spark.read.text(path, lineSep=end)
    if lines.where(F.col("value").rlike(ENDS_QUOTED)).isEmpty():
        return spark.read.schema(schema).options(**_CSV_OPTIONS, header=True, lineSep=end).csv(path)
    placed = lines.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
    )
    fields = ", ".join(f"{f.name} STRING" for f in schema.fields)
    record = F.from_csv("record", fields, {**_CSV_OPTIONS, "multiLine": "true", "lineSep": "\n"})
    return csv_records(placed).select(F.inline(F.array(record)))


def read_headed_csv(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    schema: T.StructType,
    line_breaks: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read CSV files that name their columns in a header line.

    ``headers`` maps each header to the column of ``schema`` that it fills.
    Columns are found by header, in any order; others are ignored. ``NA`` and
    empty fields are null, quoted or not, and so is text in a number column.
    All other text stays as it is. Lines may end in a line feed, a carriage
    return or both. If ``path`` is a folder, its files share one header.

    Quoted values may hold line breaks, so each file is read in one task. If
    one has more than ``whole_file_bytes``, all are read in parts, except
    compressed ones. Where no value holds a line break, ``line_breaks=False``
    lets Spark split any file without looking for them.
    """
    options = {**_CSV_OPTIONS, "header": True, "multiLine": line_breaks}
    found = spark.read.options(**options).csv(path).columns
    missing = [h for h in headers if h not in found]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    places = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(found))])
    if line_breaks and largest_file(spark, path) > whole_file_bytes:
        rows = read_large_csv(spark, path, places)
    else:
        rows = spark.read.schema(places).options(**options).csv(path)
    header_of = {column: header for header, column in headers.items()}
    return rows.select(
        *[
            missing_to_null(F.col(f"c{found.index(header_of[f.name])}")).try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_headerless_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated text with no header; names and types by position.

    Quoting is off (fields are taken verbatim between tabs) and an empty
    field is null.
    """
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "false")
        .option("quote", "")
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
