"""Column expressions and line parsing on small hand-made inputs."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from marquee.functions.columns import clamp, popularity_rate, release_year_of, title_without_year, week_of
from marquee.sources.lines import classify_rating_lines, scan_item_lines, scan_rating_lines
from marquee.sources.tables import LINES_SCHEMA


def test_week_rounds_to_nearest_sunday(spark):
    df = spark.createDataFrame([(838985046,), (561599,), (561600,)], "ts long")
    assert [r[0] for r in df.select(week_of("ts")).collect()] == [839116800, 259200, 864000]


def test_week_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(838985046,)], "ts long")
        assert df.select(week_of("ts")).first()[0] == 839116800
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_title_year_cases(spark):
    titles = ["B (a) (1995)", "x", "A ()", "Y (95)", "Z (1990) ", "Z(1990)"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [(r[0], r[1]) for r in df.select(title_without_year("title"), release_year_of("title")).collect()]
    assert got == [("B (a)", 1995), ("x", None), ("A", None), ("Y", 95), ("Z (1990) ", None), ("Z(1990)", None)]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(0.2,), (3.3,), (5.4,), (None,)], "x double")
    assert [r[0] for r in df.select(clamp(F.col("x"))).collect()] == [0.5, 3.3, 5.0, None]


def test_rate_rounds_half_to_even_and_needs_positive_age(spark):
    df = spark.createDataFrame([(5, 2), (7, 2), (3, 0), (3, None), (3, -1)], "n long, age int")
    assert [r[0] for r in df.select(popularity_rate("n", "age")).collect()] == [2, 4, None, None, None]


def _lines(spark, texts, landed="2008-11-16 00:00:00"):
    t = datetime.datetime.fromisoformat(landed)
    return spark.createDataFrame([("f", i + 1, s, t) for i, s in enumerate(texts)], LINES_SCHEMA)


def test_rating_line_statuses(spark):
    # Made-up landed lines covering each rejection rule.
    texts = ["", "\r", "1::2::3", "1::2::3::4::5", "u1::2::3::100", "1::2::4,5::100", "-1::2::3::100",
             " 1::2::3::100", "1::2::3.7::100", "1::2::0::100", "1::2::4.0::100", "1::2::4::99999999999",
             "1\t2\t3\t100", "1::2::4.5::100\r", "user_id::item_id::rating::ts"]
    got = [r["status"] for r in classify_rating_lines(_lines(spark, texts)).orderBy("line_no").collect()]
    assert got == ["empty", "empty", "field_count", "field_count", "bad_number", "bad_number", "bad_number",
                   "bad_number", "rating_out_of_scale", "rating_out_of_scale", "valid", "ts_after_landing",
                   "field_count", "valid", "bad_number"]


def test_scan_rating_lines_is_lenient(spark):
    # Made-up lines: spaces around fields, signs, off-scale values and junk.
    texts = [" 12 :: 7 :: 6 :: -5 ", "1::2::NA::3", "1\t2\t3\t4", "１::2::3::4", "1::2::.5::3::extra"]
    rows = scan_rating_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert [(r.user_id, r.item_id, r.rating, r.ts) for r in rows] == [
        (12, 7, 6.0, -5), (1, 2, None, 3), (None, None, None, None), (None, 2, 3.0, 4), (1, 2, 0.5, 3)]


def test_item_lines_bounded_split(spark):
    texts = ["2::X: Y (2001)::C::D", "3::Short", "", ' 1 ::"Quoted" Thing, The (1990)::A\r', "x12::T::G"]
    rows = scan_item_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert [(r.item_id, r.title, r.genres, r.valid) for r in rows] == [
        (2, "X: Y (2001)", "C::D", True), (3, "Short", "", True), (None, "", "", False),
        (1, '"Quoted" Thing, The (1990)', "A", True), (None, "T", "G", False)]
