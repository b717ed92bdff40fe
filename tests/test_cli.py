"""The command line runs both jobs on files."""

import glob
import os

from geoforge.__main__ import main

from helpers import gaz_df

# Made-up inputs: a header line in each list, as the original lists have.
NAMES = "name\nWren\nAsh\nO'Hara\n"
ADDRESSES = "ADDRESS,,,,,,,,\n12 MAIN ST,, Lowell, MA, 01852,USA,,,\n"
UPLOAD = "u1,12 Main Street,,Lowell,MA,01852,USA,,,\r\nbad,row\r\nu2,12 MAIN ST,,Lowell,MA,1852,US\r\n"


def _lines(folder):
    parts = sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True))
    return [l for p in parts for l in open(p, "rb").read().split(b"\r\n") if l]


def test_cli_geocode_and_generate(spark, scratch):
    gaz = os.path.join(scratch, "gaz")
    gaz_df(spark, [("12 MAIN ST", "LOWELL", "MA", "01852", "USA", 42.5, -71.3)]).write.parquet(gaz)
    for name, text in [("names", NAMES), ("addresses", ADDRESSES), ("up.csv", UPLOAD)]:
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(text)
    def j(*p):
        return os.path.join(scratch, *p)

    assert main(["geocode", "--gazetteer", gaz, "--out", j("g1"), j("up.csv")]) == 0
    assert len(_lines(j("g1", "geocoded"))) == 2
    assert main(["geocode", "--gazetteer", gaz, "--out", j("g2"), "--stop-on-error", j("up.csv")]) == 0
    assert len(_lines(j("g2", "geocoded"))) == 1
    assert main(["generate", "-x", "25", "-n", j("names"), "-a", j("addresses"), "--out", j("m"), "--gazetteer", gaz]) == 0
    members = _lines(j("m", "members"))
    assert len(members) == 25 and not any(m.startswith(b"n") for m in members)
    assert len(_lines(j("m", "geocoded"))) == 25
