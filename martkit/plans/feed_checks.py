"""Checks of the delivered feed lines: strict validation and a per-file summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.inputs import car_sales_feed
from martkit.sources.feed import validate_lines


def resent_files(lines: DataFrame) -> DataFrame:
    """Files that re-send an earlier one, as ``feed_file`` and ``resent_of``, the first name among the copies.

    Two files are copies when their sets of distinct ``(line_no, line)`` are
    equal.  Each file's set gets an order-free fingerprint (count and two
    independent hash sums); files sharing a fingerprint point at the
    smallest name among them, and that match is then confirmed exactly by
    joining the file's lines against the representative's.  Every file is
    compared with one representative only, never with all its copies.
    """
    pairs = lines.select("feed_file", "line_no", "line").distinct()
    fp = pairs.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("__h1"),
        F.sum(F.hash("line_no", "line").cast("decimal(38,0)")).alias("__h2"),
    )
    reps = fp.groupBy("__n", "__h1", "__h2").agg(F.min("feed_file").alias("__rep"))
    cand = fp.join(reps, ["__n", "__h1", "__h2"]).select("feed_file", "__rep").where(F.col("feed_file") != F.col("__rep"))
    mine = pairs.join(cand, "feed_file")
    theirs = pairs.select(F.col("feed_file").alias("__rep"), F.col("line_no").alias("__ln"), F.col("line").alias("__l"))
    missing = mine.join(
        theirs,
        (mine["__rep"] == theirs["__rep"]) & (mine["line_no"] == theirs["__ln"]) & (mine["line"] == theirs["__l"]),
        "left_anti",
    ).select("feed_file").distinct()
    return cand.join(missing, "feed_file", "left_anti").withColumnRenamed("__rep", "resent_of")


def feed_file_summary(lines: DataFrame, bad: DataFrame) -> DataFrame:
    """Per file: physical rows, data lines, bad lines and the earlier file it re-sends (see ``resent_files``)."""
    counts = lines.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("physical_rows"),
        F.count_distinct(F.when(F.col("line_no") > 1, F.col("line_no"))).alias("data_lines"),
    )
    bad_lines = bad.groupBy("feed_file").agg(F.count_distinct("line_no").alias("bad_lines"))
    return (
        counts.join(bad_lines, "feed_file", "left")
        .join(resent_files(lines), "feed_file", "left")
        .select(
            "feed_file", "physical_rows", "data_lines", F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"), "resent_of"
        )
    )


def feed_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered data line that a strict load would reject, with the first reason."""
    return validate_lines(car_sales_feed(spark, data_dir))


def feed_file_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts, bad lines and re-sent copies per delivered file."""
    lines = car_sales_feed(spark, data_dir)
    return feed_file_summary(lines, validate_lines(lines))


# DuckDB: one field per match, quotes kept; then unquoted, '' meaning NULL.
_FIELDS = (
    "list_transform(regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda f: CASE WHEN f = '' THEN NULL WHEN length(f) >= 2 AND f LIKE '\"%\"' "
    "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)"
)


def _int_ok(f: str, bits: int) -> str:
    lim = "9223372036854775807" if bits == 64 else "2147483647"
    low = "9223372036854775808" if bits == 64 else "2147483648"
    t = f"trim({f}, ' ')"
    d = f"ltrim(regexp_replace({t}, '^[+-]', ''), '0')"
    return (
        f"({f} IS NULL OR (regexp_full_match({t}, '[+-]?[0-9]+') AND "
        f"(length({d}) < {len(lim)} OR (length({d}) = {len(lim)} AND "
        f"{d} <= CASE WHEN starts_with({t}, '-') THEN '{low}' ELSE '{lim}' END))))"
    )


_CHECKS = [(3, 64), (4, 64), (6, 32), (7, 32), (8, 32)]

FEED_VALIDATION_SQL = f"""
WITH l AS (SELECT feed_file, line_no, line, {_FIELDS} AS f FROM car_sales_feed WHERE line_no > 1),
r AS (
  SELECT feed_file, line_no, line,
    CASE WHEN regexp_replace(line, '\\r$', '') = '' THEN 'blank'
         WHEN len(f) <> 12 THEN 'field_count'
         WHEN NOT ({' AND '.join(_int_ok(f'f[{i + 1}]', b) for i, b in _CHECKS)}) THEN 'bad_number'
         WHEN TRY_CAST(trim(f[5], ' ') AS BIGINT) < 0 THEN 'negative_units'
    END AS reason
  FROM l)
SELECT feed_file, line_no, reason, line FROM r WHERE reason IS NOT NULL
"""

FEED_FILE_SUMMARY_SQL = f"""
WITH v AS ({FEED_VALIDATION_SQL}),
p AS (SELECT DISTINCT feed_file, line_no, line FROM car_sales_feed),
eq AS (
  SELECT a.feed_file, MIN(b.feed_file) AS resent_of
  FROM (SELECT DISTINCT feed_file FROM p) a JOIN (SELECT DISTINCT feed_file FROM p) b ON b.feed_file < a.feed_file
  WHERE NOT EXISTS (SELECT line_no, line FROM p WHERE p.feed_file = a.feed_file
                    EXCEPT SELECT line_no, line FROM p WHERE p.feed_file = b.feed_file)
    AND NOT EXISTS (SELECT line_no, line FROM p WHERE p.feed_file = b.feed_file
                    EXCEPT SELECT line_no, line FROM p WHERE p.feed_file = a.feed_file)
  GROUP BY a.feed_file)
SELECT c.feed_file, CAST(COUNT(*) AS BIGINT) AS physical_rows,
       CAST(COUNT(DISTINCT CASE WHEN c.line_no > 1 THEN c.line_no END) AS BIGINT) AS data_lines,
       CAST((SELECT COUNT(DISTINCT line_no) FROM v WHERE v.feed_file = c.feed_file) AS BIGINT) AS bad_lines,
       ANY_VALUE(eq.resent_of) AS resent_of
FROM car_sales_feed c LEFT JOIN eq ON eq.feed_file = c.feed_file
GROUP BY c.feed_file
"""
