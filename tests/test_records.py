"""Records that run over several lines, against Python's csv module, for any size of splits."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from geoforge.functions.text import csv_fields
from geoforge.sources.files import read_address_records


def read(spark, path, split_bytes):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        rows = read_address_records(spark, path).select("source", "line_no", "line", csv_fields(F.col("line")).alias("f")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    return sorted(rows, key=lambda r: (r.source, r.line_no))


@pytest.mark.parametrize("split_bytes", [40, 1_000, 1 << 20])
def test_equal_to_csv_module(spark, scratch, split_bytes):
    rnd = random.Random(12)
    value = lambda: "".join(rnd.choices(["a", "7", " ", ",", '"', '""', "\n", "\n\n", "é"], k=rnd.randrange(0, 7)))
    for name in "ab":
        with open(f"{scratch}/{name}.csv", "w", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows([value() for _ in range(4)] for _ in range(150))
    rows = read(spark, f"{scratch}/*.csv", split_bytes)
    for name in "ab":
        with open(f"{scratch}/{name}.csv", newline="") as f:
            assert [r.f for r in rows if r.source.endswith(f"{name}.csv")] == list(csv.reader(f))


def test_stray_quotes_as_the_csv_module_reads_them(spark, scratch):
    # Made-up damage: quotes anywhere in a field.  The last line closes whatever is open.
    rnd = random.Random(3)
    for k in range(12):
        text = "".join(rnd.choices(["ab", ",", '"', "\n", " "], k=120)) + '\n"'
        end = next(e for e in ("", "\n", '"\n', 'x"\n') if list(csv.reader(io.StringIO(text + e + "last,1\n")))[-1] == ["last", "1"])
        with open(f"{scratch}/{k:02}.csv", "w", newline="") as f:
            f.write(text + end + "last,1\n")
    rows = read(spark, f"{scratch}/*.csv", 50)
    for k in range(12):
        with open(f"{scratch}/{k:02}.csv", newline="") as f:
            want = [r or [""] for r in csv.reader(f)]
        assert [r.f for r in rows if r.source.endswith(f"{k:02}.csv")] == want


def test_quote_that_is_never_closed_loses_no_line(spark, scratch):
    with open(f"{scratch}/open.csv", "w") as f:
        f.write('a,"1\n2",x\nb,"3\nc,4\nd,5\n')
    assert [r.line for r in read(spark, f"{scratch}/open.csv", 6)] == ['a,"1\n2",x', 'b,"3', "c,4", "d,5"]
