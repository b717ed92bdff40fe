"""Reading CSV files: order, numbering, raw text kept; end-to-end file geocoding."""

import csv
import glob
import os

from geoforge.plans import jobs
from geoforge.sources.files import read_address_lines, read_name_pool

from helpers import gaz_df

# Made-up upload file content: CRLF line ends, a quoted comma, a leading-zero ZIP, a blank line.
CONTENT = ('mkoster,4 Juniper Street,,Fernvale,OH,04417,USA,,,\r\n'
           '"Ode, K",618 Tannery Road,,Brackwell,OH,04409,USA,,,\r\n'
           '\r\n'
           'hbrandt, 73 Quarry Street,,Wexcombe,Oh,04421,USA,,,\r\n')


def test_read_keeps_order_and_text(spark, scratch):
    p = os.path.join(scratch, "upload.csv")
    with open(p, "w", newline="") as f:
        f.write(CONTENT * 300)
    df = read_address_lines(spark, p).orderBy("line_id").collect()
    assert [r["line_no"] for r in df] == list(range(1, 1201))
    assert [r["line_id"] for r in df] == list(range(1200))
    assert [r["line"] for r in df[:4]] == [l + "\r" for l in CONTENT.split("\r\n")[:4]]


def test_many_small_splits_stay_in_order(spark, scratch):
    p = os.path.join(scratch, "big.csv")
    rows = [f"u{i},{i} MAIN ST,,Town,MA,01001,USA" for i in range(20000)]
    with open(p, "w") as f:
        f.write("\n".join(rows) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = [r["line"] for r in read_address_lines(spark, p).orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == rows


def test_pool_file_positions(spark, scratch):
    p = os.path.join(scratch, "names")
    with open(p, "w") as f:
        f.write("Sorrel\nTamsin\n\nTamsin\n")
    assert [tuple(r) for r in read_name_pool(spark, p).orderBy("pos").collect()] == [
        (0, "Sorrel"), (1, "Tamsin"), (2, ""), (3, "Tamsin")]


def test_geocode_file_end_to_end(spark, scratch):
    p = os.path.join(scratch, "in.csv")
    with open(p, "w", newline="") as f:
        f.write(CONTENT)
    gaz = gaz_df(spark, [("4 JUNIPER ST", "FERNVALE", "OH", "04417", "USA", 40.1250375, -82.5001625),
                         ("73 QUARRY ST", "WEXCOMBE", "OH", "04421", "USA", 40.7003125, -82.9000875)])
    out = jobs.geocode_file(spark, p, gaz, os.path.join(scratch, "out"))
    parts = sorted(glob.glob(os.path.join(out["geocoded"], "**", "part-*"), recursive=True))
    data = b"".join(open(x, "rb").read() for x in parts).decode()
    assert data == ("mkoster,4 Juniper Street,,Fernvale,OH,04417,USA,40.1250375,-82.5001625\r\n"
                    "hbrandt, 73 Quarry Street,,Wexcombe,Oh,04421,USA,40.7003125,-82.9000875\r\n")
    assert [r[:7] for r in csv.reader(data.splitlines())][1][0] == "hbrandt"
    rej = spark.read.parquet(out["rejects"]).collect()
    assert [(r["line_no"], r["status"]) for r in rej] == [(2, "not_found")]
