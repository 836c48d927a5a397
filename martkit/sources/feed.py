"""Delivered CSV sales files: scanning, line numbering, validation and loading.

Files are read as text, one row per physical line, so a large file is
split across tasks.  Line numbers are rebuilt from the position of each
split inside its file: the rows before a split are the sum of the rows of
the earlier splits of the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import integer_text_ok, parse_integer
from martkit.functions.csv import csv_fields, strip_line_end
from martkit.operators.typing import typed_mapping
from martkit.schema import NUMERIC_COLUMNS, SALES_COLUMNS, SALES_SCHEMA
from martkit.session import new_run_dir

FIELD_COUNT = len(SALES_COLUMNS)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SALES_COLUMNS])

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered CSV files as string columns, with ``feed_file`` naming each row's file.

    The header row of every file is skipped; quoted fields may hold commas
    and doubled quotes; a trailing carriage return ends the line; empty
    lines give no row; missing fields are NULL and extra ones dropped; an
    empty field is NULL.  Nothing is trimmed: a line of blanks is a row.
    """
    df = (
        spark.read.schema(RAW_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    rows = df.select(F.col("_metadata.file_name").alias("feed_file"), *SALES_COLUMNS)
    # Spark's CSV reader skips lines that hold nothing but blanks; they have one field.
    first, *others = SALES_COLUMNS
    blanks = spark.read.text(path).select(F.col("_metadata.file_name").alias("feed_file"), strip_line_end(F.col("value")).alias(first))
    blanks = blanks.where(F.col(first).rlike(r"\A[\x00-\x20]+\z"))
    return rows.unionByName(blanks.select("*", *[F.lit(None).cast("string").alias(c) for c in others]))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of the files under ``path`` with their file and split position."""
    return with_line_source(spark.read.text(path))


def with_line_source(text: DataFrame) -> DataFrame:
    """Lines of a text-source DataFrame (batch or streaming) with file and split columns."""
    return text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_name").alias("feed_file"),
        F.col("_metadata.file_block_start").alias("__block"),
    )


def _positioned(lines: DataFrame) -> DataFrame:
    return lines.withColumn("__pos", F.monotonically_increasing_id())


def _splits(raw: DataFrame) -> DataFrame:
    """Per file split: its number of lines, the position of the first, and the lines before it in the file."""
    splits = raw.groupBy(F.col("__path").alias("__p"), F.col("__block").alias("__b")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first")
    )
    # One row per file split: bounded by the input size over the split size.
    earlier = Window.partitionBy("__p").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    return splits.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))


def _line_no(raw: DataFrame, splits: DataFrame) -> DataFrame:
    """``raw`` with the 1-based number of every line in its file."""
    joined = raw.join(splits, (raw["__path"] == splits["__p"]) & (raw["__block"] == splits["__b"]), "inner")
    return joined.withColumn("line_no", (F.col("__before") + (F.col("__pos") - F.col("__first")) + 1).cast("long"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Give every physical line its 1-based number in its file.

    ``lines`` comes from ``with_line_source`` and holds whole files.  No
    single task sees a whole file: each split counts its own lines and
    learns its offset from the splits before it in the same file.
    """
    raw = _positioned(lines)
    return _line_no(raw, _splits(raw)).select("feed_file", "__path", "line_no", "line")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the files under ``path``: ``feed_file``, ``line_no`` (from 1), ``line``.

    A trailing carriage return is removed by the line reader.
    """
    return number_lines(text_lines(spark, path))


def line_problem(fields: F.Column, line: F.Column) -> F.Column:
    """The first reason a strict load rejects a data line, or NULL when it is good.

    'blank', 'field_count' (not 12 fields), 'bad_number' (a non-empty
    Revenue, Units_Sold, Day, Month or Year that is not a sign and digits
    within its integer range) or 'negative_units'.
    """
    bad_number = F.lit(False)
    for i, name in enumerate(SALES_COLUMNS):
        if name in NUMERIC_COLUMNS:
            bad_number = bad_number | ~F.coalesce(integer_text_ok(fields[i], NUMERIC_COLUMNS[name]), F.lit(True))
    units = parse_integer(fields[SALES_COLUMNS.index("Units_Sold")], 64)
    return (
        F.when(strip_line_end(line) == "", F.lit("blank"))
        .when(F.size(fields) != FIELD_COUNT, F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(units < 0, F.lit("negative_units"))
    )


def keep_where(df: DataFrame, condition: F.Column, columns: list[F.Column]) -> DataFrame:
    """``columns`` of the rows meeting ``condition``, evaluating each expression once per row.

    A plain ``where`` over a computed column is pushed below the projection
    that computes it, so an expensive expression (the field split) would run
    in the filter and again in the projection.  Exploding a one-element
    array, or NULL for rows to drop, keeps the rows without that duplication.
    """
    kept = F.when(condition, F.array(F.struct(*columns)))
    return df.select(F.explode(kept).alias("__kept")).select("__kept.*")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Data lines (``line_no > 1``) that a strict load rejects, with the reason.

    ``lines`` has ``feed_file``, ``line_no`` and ``line``; one output row per
    bad input row, so a line recorded twice is listed twice.
    """
    # Split once; the reason refers to the fields many times.
    data = lines.where(F.col("line_no") > 1).select("feed_file", "line_no", "line", csv_fields(F.col("line")).alias("__f"))
    reason = line_problem(F.col("__f"), F.col("line"))
    return keep_where(
        data, reason.isNotNull(), [F.col("feed_file"), F.col("line_no"), reason.alias("reason"), F.col("line")]
    )


def _named_texts(fields: F.Column, header: F.Column) -> list[F.Column]:
    """The 12 columns as text, each taken from the field its header names."""
    positions = {c: F.array_position(header, c).cast("int") for c in SALES_COLUMNS}
    return [F.when(at > 0, F.try_element_at(fields, at)).alias(c) for c, at in positions.items()]


_MAPPINGS = [(f.name, f.name, f.dataType.simpleString()) for f in SALES_SCHEMA.fields]

# Files whose headers are sent to every task; more of them are joined by a shuffle.
MAX_BROADCAST_FILES = 1_000_000


class StrictLoadError(ValueError):
    """A strict load met bad lines and loaded nothing."""


def parse_feed(lines: DataFrame, keep_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split the lines of whole files into typed rows and quarantined lines.

    ``lines`` comes from ``with_line_source``.  Line 1 of each file is its
    header, and columns map by header name.  Blank lines are skipped; a line
    without exactly 12 fields is quarantined.  Numbers convert after trimming
    blanks; anything else becomes NULL.  Returns ``(rows, quarantine)``; with
    ``keep_file`` each row also names its file as ``feed_file``.

    Good lines stay where they were read: they meet only a small table of
    headers, one row per file.  Line numbers are worked out for quarantined
    lines alone.
    """
    spark = lines.sparkSession
    run = new_run_dir(spark, "feed")
    raw = _positioned(lines)
    _splits(raw).write.parquet(f"{run}/splits")
    splits = spark.read.parquet(f"{run}/splits")
    first = splits.where(F.col("__b") == 0).select("__p", F.col("__first").alias("__head"))
    few = first.count() <= MAX_BROADCAST_FILES
    headers = raw.join(F.broadcast(first) if few else first, (F.col("__path") == F.col("__p")) & (F.col("__pos") == F.col("__head")))
    headers.select("__p", "__head", csv_fields(F.col("line")).alias("__header")).write.parquet(f"{run}/headers")
    headers = spark.read.parquet(f"{run}/headers")

    data = raw.join(F.broadcast(headers) if few else headers, F.col("__path") == F.col("__p")).drop("__p")
    data = data.where((F.col("__pos") != F.col("__head")) & (strip_line_end(F.col("line")) != ""))
    data = data.select("*", csv_fields(F.col("line")).alias("__fields"))
    complete = F.size("__fields") == FIELD_COUNT
    file = ["feed_file"] if keep_file else []
    good = keep_where(data, complete, [F.col(c) for c in (*file, "__fields", "__header")])
    texts = good.select(*file, *_named_texts(F.col("__fields"), F.col("__header")))
    rows = typed_mapping(texts, [*((c, c, "string") for c in file), *_MAPPINGS], on_error="null")
    bad = keep_where(data, ~complete, [F.col(c) for c in ("feed_file", "__path", "__block", "__pos", "line")])
    quarantine = _line_no(bad, splits).select("feed_file", "line_no", F.lit("field_count").alias("reason"), "line")
    return rows, quarantine


def load_lines(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    strict: bool = False,
    mode: str = "append",
) -> DataFrame:
    """Parse the lines of whole files and write typed rows and quarantined lines (see ``load_feed``)."""
    if strict:
        bad = validate_lines(number_lines(lines)).limit(1).collect()
        if bad:
            raise StrictLoadError(f"{bad[0]['feed_file']} line {bad[0]['line_no']}: {bad[0]['reason']}")
    rows, quarantine = parse_feed(lines)
    quarantine.write.mode(mode).parquet(quarantine_path)
    rows.write.mode(mode).parquet(table_path)
    return rows


def load_feed(
    spark: SparkSession,
    path: str,
    table_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Load the delivered files under ``path`` into the typed source table at ``table_path``.

    Rows are appended (loading never deduplicates: a file loaded twice is
    in the table twice).  Malformed lines are appended to the quarantine
    table with file name and line number.  With ``strict`` any line that
    ``validate_lines`` rejects fails the load before anything is written.
    Returns the rows this load appended.
    """
    return load_lines(text_lines(spark, path), table_path, quarantine_path, strict=strict)
