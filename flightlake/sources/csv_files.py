"""Reading a landing area of delivered files: object listing and gzip CSV lines.

``list_objects`` lists every object under a landing root (any depth) with its
size and arrival time, using the ``binaryFile`` source without reading
contents.  ``read_flight_lines`` parses delivered CSV files into the line
table the staging jobs read (``source_file``, ``record_no``, the 24 flight
columns as text, ``n_fields``, ``extra_fields``) and returns each file's
header line for the landing listing.

Columns bind by each file's own header (trimmed, case-folded), so files
with different column orders stay correct.  Parsing uses Spark's CSV reader
in multi-line mode, so quoted commas, doubled quotes and line breaks inside
a value survive.  A gzip file cannot be split, so each file is read in order
by one task; line numbers come from ``monotonically_increasing_id`` minus the
id of the file's header row.  Files are parsed twice: once for their headers
(one row per file, sent to every task) and once for their lines, which are
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.schemas import AIRPORT_REQUIRED_COLUMNS, RAW_FLIGHT_COLUMNS

# Every line of another width is malformed for the reader, which then keeps its
# raw text here; the line's field count and surplus fields are read from that text.
_RAW = "_raw_record"
# Fields that one line may have at most; the reader reserves room for them.
MAX_FIELDS = 1_000_000
# Stands for a separating comma while a line is split: no valid text contains it.
_CUT = "\uffff"
# Fields that pandas reads as missing, besides empty ones.
MISSING_ZONE_VALUES = (
    "NA", "N/A", "n/a", "<NA>", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def _relative(path: Column, root: str) -> Column:
    """A file URI as an object key relative to ``root`` (percent escapes decoded)."""
    root = root.rstrip("/") + "/"
    rel = F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)
    # URI paths escape with %XX only; keep a literal "+" from becoming a space.
    return F.url_decode(F.regexp_replace(rel, r"\+", "%2B"))


def _uri(root: str) -> str:
    return root if "://" in root else f"file:{root}"


def _objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects under ``root`` with their URI (``uri``) and key relative to ``root``."""
    objects = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return objects.select(
        F.col("path").alias("uri"),
        _relative(F.col("path"), _uri(root)).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root``: path (relative to ``root``), size_bytes, modified_at."""
    return _objects(spark, root).drop("uri")


def _positional_schema(width: int) -> T.StructType:
    return T.StructType(
        [T.StructField(f"_c{i}", T.StringType()) for i in range(width)] + [T.StructField(_RAW, T.StringType())]
    )


def _outside_quotes(record: Column, change) -> Column:
    """A record as its parts between quotes; ``change`` applies to those outside of quoted fields."""
    return F.transform(F.split(record, '"', -1), lambda part, i: F.when(i % 2 == 0, change(part)).otherwise(part))


def count_fields(record: Column) -> Column:
    """Fields of a raw record: commas outside of quotes, plus one."""
    commas = _outside_quotes(record, lambda part: F.regexp_replace(part, "[^,]+", ""))
    every_other = F.filter(commas, lambda _, i: i % 2 == 0)
    return F.length(F.array_join(every_other, "")) + 1


def split_fields(record: Column) -> Column:
    """Fields of a raw record without their quotes, empty ones as NULL."""
    cut = F.array_join(_outside_quotes(record, lambda part: F.replace(part, F.lit(","), F.lit(_CUT))), '"')

    def content(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))

    return F.transform(F.split(cut, _CUT, -1), content)


def read_csv_rows(spark: SparkSession, paths: list[str], width: int | None = None) -> DataFrame:
    """Rows of CSV files with file path, position, fields and field count (header included).

    Empty fields read as NULL.  ``width`` defaults to the fields of the widest header (one pass over
    the files).  Fields beyond it are split off the raw text of their record, so a broken line with
    many commas is kept whole and makes no other line wider.
    """
    if width is None:
        # Spark does not answer from raw records alone, so a parsed field is read with them.
        heads = read_csv_rows(spark, paths, 1).groupBy("_file").agg(
            F.min_by("_raw", "_id").alias("_raw"), F.max(F.col("_fields")[0]).alias("_field")
        )
        width = heads.agg(F.max(count_fields(F.col("_raw"))), F.max("_field")).first()[0] or 1
    fields = F.array(*[F.col(f"_c{i}") for i in range(width)])
    raw = F.col(_RAW)
    rows = (
        spark.read.schema(_positional_schema(width))
        .option("header", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("maxColumns", MAX_FIELDS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("columnNameOfCorruptRecord", _RAW)
        .csv(paths)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.monotonically_increasing_id().alias("_id"),
            fields.alias("_fields"),
            F.when(raw.isNotNull(), count_fields(raw)).otherwise(F.lit(width)).alias("_n"),
            raw.alias("_raw"),
        )
    )
    if width == 1:
        return rows
    whole = F.when(F.col("_n") > width, split_fields(F.col("_raw"))).otherwise(F.col("_fields"))
    return rows.withColumn("_fields", whole)


def read_flight_lines(spark: SparkSession, root: str, paths: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parses delivered flight files into (lines, headers).

    ``paths`` defaults to every ``.csv.gz`` object under ``root``.  ``lines``
    has the line-table columns; ``headers`` has one row per file with its
    header line as delivered (fields joined by commas).
    """
    if paths is None:
        listed = _objects(spark, root).filter(F.col("path").endswith(".csv.gz"))
        # One row per delivered file: the list of files to open.
        paths = [r[0] for r in listed.select("uri").collect()]
    # The header is each file's first row, i.e. its smallest id.
    first = read_csv_rows(spark, paths, len(RAW_FLIGHT_COLUMNS)).groupBy("_file").agg(
        F.min("_id").alias("_head_id"), F.min_by(F.struct("_fields", "_n", "_raw"), "_id").alias("_head")
    )
    # An empty name keeps its place, so the names after it still bind to their own fields.
    names = F.transform(
        F.slice("_head._fields", F.lit(1), F.col("_head._n")),
        lambda v: F.lower(F.trim(F.regexp_replace(F.coalesce(v, F.lit("")), "^\ufeff", ""))),
    )
    line = F.coalesce("_head._raw", F.array_join("_head._fields", ",", ""))
    found = first.select("_file", "_head_id", names.alias("_names"), line.alias("header_line"))
    # One row per delivered file, like the list of files itself.
    heads = spark.createDataFrame(found.collect(), found.schema)
    width = heads.agg(F.max(F.size("_names"))).first()[0] or 1
    # Where each flight column stands in a file; of equal names the last one counts.
    places = F.array(*[
        F.size("_names") - F.nullif(F.array_position(F.reverse("_names"), F.lit(name)), F.lit(0))
        for name in RAW_FLIGHT_COLUMNS
    ])
    bound = heads.select(
        "_file", "_head_id", F.size("_names").alias("_width"), places.cast("array<int>").alias("_places")
    )
    rows = read_csv_rows(spark, paths, width)
    data = rows.join(F.broadcast(bound), "_file", "inner").filter(F.col("_id") != F.col("_head_id"))
    n_fields = F.col("_n")
    width = F.col("_width")
    extra = F.slice(F.col("_fields"), width + 1, F.greatest(n_fields - width, F.lit(0)))
    cols = [F.get("_fields", F.col("_places")[i]).alias(name) for i, name in enumerate(RAW_FLIGHT_COLUMNS)]
    lines = data.select(
        _relative(F.col("_file"), _uri(root)).alias("source_file"),
        (F.col("_id") - F.col("_head_id")).cast("int").alias("record_no"),
        *cols,
        n_fields.cast("long").alias("n_fields"),
        F.when(n_fields > width, F.array_join(extra, ",", "")).alias("extra_fields"),
    )
    headers = heads.select(_relative(F.col("_file"), _uri(root)).alias("path"), "header_line")
    return lines, headers


def landing_listing(spark: SparkSession, root: str, headers: DataFrame) -> DataFrame:
    """The landing listing: every object with its size, arrival time and header line."""
    return list_objects(spark, root).join(headers, "path", "left")


def _after_header(rows: DataFrame, names: Column) -> DataFrame:
    """Rows below the first of each file, with that first row's ``names`` and field count."""
    heads = rows.groupBy("_file").agg(
        F.min("_id").alias("_head_id"), F.min_by("_n", "_id").alias("_head_n"), F.min_by(names, "_id").alias("_names")
    )
    return rows.join(heads, "_file").filter(F.col("_id") != F.col("_head_id"))


def read_airport_directory(spark: SparkSession, path: str) -> DataFrame:
    """The airport directory CSV as text; an empty field is NULL and ``NA`` is a value.

    Columns bind by their case-sensitive header names, so ``id`` and ``ID`` are different columns.
    """
    rows = read_csv_rows(spark, [path])
    # The header: one row of names per file.
    heads = rows.groupBy("_file").agg(F.min_by("_fields", "_id").alias("names")).collect()
    for head in heads:
        names = [(name or "").removeprefix("\ufeff") for name in head["names"]]
        missing = [c for c in AIRPORT_REQUIRED_COLUMNS if c not in names]
        if missing:
            raise ValueError(f"airport directory lacks columns: {', '.join(missing)}")
    names = F.transform("_fields", lambda v: F.regexp_replace(F.coalesce(v, F.lit("")), "^\ufeff", ""))
    data = _after_header(rows, names)

    def column(name: str) -> Column:
        place = F.array_position("_names", F.lit(name)).cast("int")
        return F.nullif(F.get("_fields", place - 1), F.lit("")).alias(name)

    return data.select(*[column(name) for name in AIRPORT_REQUIRED_COLUMNS])


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """The time zone CSV: its two columns by position, with the usual signs for missing values as NULL."""
    rows = read_csv_rows(spark, [path])
    # A parsed field is read along, see read_csv_rows.
    widths = rows.groupBy("_file").agg(
        F.min_by("_n", "_id").alias("header"), F.max("_n").alias("widest"), F.max(F.col("_fields")[0])
    )
    for file in widths.collect():
        if (file["header"], file["widest"]) != (2, 2):
            raise ValueError(f"zone file has {max(file['header'], file['widest'])} columns instead of two")

    def column(place: int, name: str) -> Column:
        value = F.col("_fields")[place]
        return F.when((value != "") & ~value.isin(*MISSING_ZONE_VALUES), value).alias(name)

    return _after_header(rows, F.col("_fields")).select(column(0, "iata_code"), column(1, "timezone"))
