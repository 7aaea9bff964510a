"""Feed jobs against their result SQL, and the line parser on hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabflow import students as S
from tabflow.operators import feed
from tabflow.plans import feed as P
from tests.oracle import assert_same

CASES = [
    (P.parse_feed_lines, P.PARSE_FEED_LINES_SQL),
    (P.feed_quarantine, P.FEED_QUARANTINE_SQL),
    (P.feed_file_validation, P.FEED_FILE_VALIDATION_SQL),
    (P.feed_schema_from_header, P.FEED_SCHEMA_FROM_HEADER_SQL),
    (P.duplicate_feed_files, P.DUPLICATE_FEED_FILES_SQL),
    (P.feed_arrivals_hourly, P.FEED_ARRIVALS_HOURLY_SQL),
    (P.feed_vs_history_drift, P.FEED_VS_HISTORY_DRIFT_SQL),
    (P.late_files_by_district, P.LATE_FILES_BY_DISTRICT_SQL),
    (P.feed_vs_history_numeric_drift, P.FEED_VS_HISTORY_NUMERIC_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_odd(spark, tables_odd, job, sql):
    assert_same(job(spark, tables_odd), sql, tables_odd)


def test_line_rules(spark):
    header = ";".join(S.RECORD_FIELDS)
    row = ['"GP"', '"F"', "15"] + ['"x"'] * 29 + ["12"]
    row_semicolon = list(row)
    row_semicolon[10] = '"course;home"'
    lines = [
        ("f", 1, "﻿" + header + "\r"),  # header with a byte-order mark and CRLF
        ("f", 2, ";".join(row) + "\r"),
        ("f", 3, "\r"),  # blank
        ("f", 4, ";".join(row_semicolon)),
        ("f", 5, ";".join(row[:20])),  # truncated
        ("f", 6, ";".join(['""'] + row[1:])),  # quoted empty field
        ("f", 7, header),  # a header in the middle of a file
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in feed.classify_lines(df).collect()}
    assert [got[i]["kind"] for i in range(1, 8)] == ["header", "data", "blank", "data", "bad", "data", "header"]
    assert got[2]["crlf"] and not got[4]["crlf"]
    assert got[4]["fields"][10] == "course;home"
    assert got[5]["n_fields"] == 20
    assert got[6]["fields"][0] is None
    assert got[2]["fields"][0] == "GP" and got[2]["fields"][32] == "12"


def test_split_with_other_separators(spark):
    from pyspark.sql import functions as F

    from tabflow.functions import split_fields, unquote_fields

    rows = [('a|"b|c"|d',), ("x|y|",), ('"p;q"|r',)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(unquote_fields(split_fields(F.col("t"), "|"))).collect()]
    assert got == [["a", "b|c", "d"], ["x", "y", None], ["p;q", "r"]]


def test_unquoted_fields_of_odd_lines(spark):
    from tabflow.functions import split_fields, unquote_fields
    from tabflow.functions.feedline import BOM, line_fields

    # Made-up lines: quoted separators, lone quotes, byte-order marks, empty fields and the inner mark.
    lines = ['"a";b;"c"', "", '"', '""', ";", '"";""', "a;;b", 'a;"b;c";d', '"a"b;"c"', ' "a";b', f'"{BOM}a";b', f'{BOM}"a";b',
             'a\x01;b;"\x01s;"', 'x"y;z"w', '"a;b', '"""";a', None]
    df = spark.createDataFrame([(t,) for t in lines], "t string").select(
        "t", line_fields(F.col("t")).alias("got"), unquote_fields(split_fields(F.col("t"))).alias("expected"))
    rows = df.collect()
    assert [r.got for r in rows] == [r.expected for r in rows]
    assert rows[0].got == ["a", "b", "c"] and rows[6].got == ["a", None, "b"] and rows[7].got == ["a", "b;c", "d"]


def test_a_line_is_parsed_once_however_many_fields_are_used(spark):
    from tabflow.session import settings
    from tabflow.streaming.feed import clean_features, projection

    lines = spark.range(1).selectExpr("'f' AS file_name", "int(id) AS line_no", "string(id) AS line")

    def functions_over_fields(df) -> int:
        with settings(spark, {"spark.sql.debug.maxToStringFields": 10_000}):
            return df._jdf.queryExecution().optimizedPlan().toString().count("lambdafunction")

    assert functions_over_fields(clean_features(lines)) == functions_over_fields(projection(lines, ("school",)))
