from pyspark.sql import functions as F

from martkit.functions.columns import calendar_date, model_category, parse_integer, ratio
from martkit.functions.csv import csv_fields


def test_model_category_cases(spark):
    df = spark.createDataFrame([("Aa-M1",), ("Bb-M2-X",), ("PLAIN",), ("-M3",), (None,), ("Ünï-M9",)], "m string")
    got = [r[0] for r in df.select(model_category("m")).collect()]
    assert got == ["Aa", "Bb", "PLAIN", "", None, "Ünï"]


def test_ratio_guards_zero_and_null(spark):
    df = spark.createDataFrame([(100, 4), (7, 2), (50, 0), (None, 3), (5, None)], "r bigint, u bigint")
    got = [r[0] for r in df.select(ratio("r", "u")).collect()]
    assert got == [25.0, 3.5, None, None, None]


def test_parse_integer_strict_text(spark):
    values = ["12", " 7 ", "+3", "-4", "x", "1.5", "2.0", "", "  ", "9223372036854775807",
              "9223372036854775808", "-9223372036854775808", "0009", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_integer("t", 64)).collect()]
    assert got == [12, 7, 3, -4, None, None, None, None, None, 9223372036854775807,
                   None, -9223372036854775808, 9, None]
    got32 = [r[0] for r in df.select(parse_integer("t", 32)).collect()]
    assert got32[9] is None and got32[0] == 12


def test_calendar_date_rejects_impossible_dates(spark):
    df = spark.createDataFrame([(2020, 2, 29), (2021, 2, 29), (2020, 13, 1), (2020, 4, 31), (None, 1, 1), (2024, 12, 31)],
                               "y int, m int, d int")
    got = [r[0] for r in df.select(calendar_date("y", "m", "d").cast("string")).collect()]
    assert got == ["2020-02-29", None, None, None, None, "2024-12-31"]


def test_csv_fields_rfc4180(spark):
    lines = [
        'B1,D1,"Able, Inc",x',
        ',D2,,',
        '"say ""hi""",b\r',
        'a',
        '"",b',
        '"' + "x," * 50_000 + '",b',
        '"' + '""' * 10_000 + '",b\r\r',
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r[0] for r in df.select(csv_fields(F.col("line"))).collect()]
    assert got[0] == ["B1", "D1", "Able, Inc", "x"]
    assert got[1] == [None, "D2", None, None]
    assert got[2] == ['say "hi"', "b"]
    assert got[3] == ["a"]
    assert got[4] == [None, "b"]
    assert got[5] == ["x," * 50_000, "b"]
    assert got[6] == ['"' * 10_000, "b\r"]
