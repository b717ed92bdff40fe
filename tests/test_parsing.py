"""Parsing upload lines: fields, blanks, quoting, keys."""

import csv

from pyspark.sql import functions as F

from geoforge.functions.keys import with_keys
from geoforge.functions.text import csv_fields, csv_line, drop_trailing_cr, is_blank, strip_ws
from geoforge.operators import uploads

from helpers import lines_df

# Made-up upload lines covering quoting, padding, short rows and blanks.
ODD_LINES = [
    "mkoster,4 Juniper Street,,Fernvale,OH,04417,USA,,,",
    '"Ode, Kim","618 TANNERY RD",""," Brackwell"," OH","04409","USA",,,',
    'a,"say ""hi""",x,y,z,1,USA',
    ",,,,,,",
    "only,three,fields",
    "",
    "   \t ",
    "\r",
    "x,1 MAIN ST,,Town,MA,1803,US\r",
    '"ab"cd,e',
    'a, "b,c"',
    "trail,",
    ",lead",
]


def test_fields_match_python_csv(spark):
    df = spark.createDataFrame([(l,) for l in ODD_LINES], "line string")
    got = df.select("line", csv_fields(drop_trailing_cr(F.col("line"))).alias("f")).collect()
    for row in got:
        text = row["line"][:-1] if row["line"].endswith("\r") else row["line"]
        expected = next(csv.reader([text])) if text else [""]
        assert list(row["f"]) == expected, row["line"]


def test_blank_lines(spark):
    df = spark.createDataFrame([(l,) for l in ODD_LINES], "line string")
    got = {r["line"]: r["b"] for r in df.select("line", is_blank(F.col("line")).alias("b")).collect()}
    assert got[""] and got["   \t "] and got["\r"]
    assert not got[",,,,,,"] and not got["only,three,fields"]


def test_scan_keeps_text_and_counts_fields(spark):
    out = {r["line_id"]: r for r in uploads.scan_address_csv(lines_df(spark, ODD_LINES)).collect()}
    assert len(out) == len(ODD_LINES) - 3
    assert out[0]["zip"] == "04417" and out[0]["n_fields"] == 10
    assert out[1]["username"] == "Ode, Kim" and out[1]["city"] == " Brackwell"
    assert out[2]["address"] == 'say "hi"'
    assert out[4]["n_fields"] == 3 and out[4]["country"] == ""
    assert out[8]["country"] == "US"


def test_project_marks_short_lines(spark):
    rows = {r["line_id"]: r["well_formed"] for r in uploads.project_address_fields(lines_df(spark, ODD_LINES)).collect()}
    assert rows[0] and rows[3] and not rows[4]


def test_location_string_is_verbatim(spark):
    rows = {r["line_id"]: r["location"] for r in uploads.location_string(lines_df(spark, ODD_LINES)).collect()}
    assert rows[0] == "4 Juniper Street, Fernvale OH 04417 USA"
    assert rows[3] == ",    "
    assert 4 not in rows


def test_keys_ignore_case_and_spacing(spark):
    df = spark.createDataFrame(
        [("12 main street", " lowell ", "ma", "1852-1234", "united  states"),
         ("12  MAIN ST ", "LOWELL", " MA", "01852", "USA"),
         ("STREET", "", "", "", "")],
        "address string, city string, state string, zip string, country string",
    )
    k = with_keys(df).select("k_address", "k_city", "k_state", "k_zip", "k_country").collect()
    assert tuple(k[0]) == tuple(k[1]) == ("12 MAIN ST", "LOWELL", "MA", "01852", "USA")
    assert tuple(k[2]) == ("ST", "", "", "", "")


def test_strip_keeps_inner_space(spark):
    df = spark.createDataFrame([(" \tvan Norwick\r ",), ("",), ("   ",)], "s string")
    assert [r[0] for r in df.select(strip_ws(F.col("s"))).collect()] == ["van Norwick", "", ""]


def test_csv_line_round_trips(spark):
    # Made-up values with commas, quotes and padding.
    values = [("a,b", 'q"q', " pad ", "", "x\ny")]
    df = spark.createDataFrame(values, "a string, b string, c string, d string, e string")
    text = df.select(csv_line(*[F.col(c) for c in "abcde"]).alias("t")).first()["t"]
    assert text == '"a,b","q""q", pad ,,"x\ny"'
    assert next(csv.reader([text.replace("\n", "\\n")]))[:4] == ["a,b", 'q"q', " pad ", ""]
