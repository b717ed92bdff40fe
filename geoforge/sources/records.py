"""CSV records whose quoted fields run over several lines, put together from lines read in parallel.

Whether a line break ends a record depends on all quotes before it, back to the
beginning of the file.  Yet a line can do only four things to the state "inside quotes":
keep it, reverse it, or set it to one of two values, and a sequence of lines does one of
the same four.  So every split of a file is summed up on its own, the few sums are put in
order, and each split then learns the state it begins in.  A large file is read by many
tasks, and the splits' borders never change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The inside of a quoted field up to its end, where doubled quotes stand for one.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
# Whole fields with their commas, then the opening quote of a field that the line doesn't close.
_LEFT_OPEN = rf'(?:(?:"{_INSIDE}"[^,]*+|[^",][^,]*+|),)*+"{_INSIDE}\z'


def _effect(line: Column) -> tuple[Column, Column]:
    """Is the line's end inside quotes, if its beginning is outside them, and if it is inside?"""
    plain = ~line.contains('"')
    from_outside = F.when(plain, F.lit(0)).otherwise(line.rlike(rf"\A{_LEFT_OPEN}").cast("int"))
    from_inside = F.when(plain, F.lit(1)).otherwise(line.rlike(rf'\A{_INSIDE}(?:\z|"[^,]*+,{_LEFT_OPEN})').cast("int"))
    return from_outside, from_inside


def _state(last_set: Column, reversals: Column, begin: Column) -> Column:
    """1 inside quotes, 0 outside: the last value set, or else the first, reversed as often as lines did since."""
    return (F.coalesce(last_set, begin) + reversals) % 2


def _followed(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add what all rows up to each one do together, from each row's ``sets`` (0, 1 or null) and ``reverses`` (0 or 1).

    ``last_set`` is given as it would be without any reversal, so that only the number of all of them counts.
    """
    so_far = Window.partitionBy(*group).orderBy(order)
    rows = rows.withColumn("reversals", F.sum("reverses").over(so_far))
    return rows.withColumn("last_set", F.last((F.col("sets") + F.col("reversals")) % 2, ignorenulls=True).over(so_far))


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Join lines of files to records: ``source``, ``line``, and the place (``_block``, ``_mid``) of its first line.

    ``_block`` tells a file's splits apart and orders them, as ``_mid`` does with the lines
    of a split; other columns are those of the first line.  If a quote is never closed, the lines after it
    are no one's record: they are returned one by one, so a stray quote loses nothing.
    """
    others = [c for c in lines.columns if c not in ("source", "line", "_block", "_mid")]
    outside, inside = _effect(F.col("line"))
    rows = lines.withColumns({"outside": outside, "inside": inside})
    rows = rows.withColumns({"sets": F.when(F.col("outside") == F.col("inside"), F.col("outside")), "reverses": (F.col("outside") > F.col("inside")).cast("int")})
    rows = _followed(rows, ["source", "_block"], "_mid")

    splits = rows.groupBy("source", "_block").agg(F.max_by(F.struct("last_set", "reversals"), "_mid").alias("end"))
    splits = splits.select("source", "_block", _state(F.col("end.last_set"), F.col("end.reversals"), F.lit(None)).alias("sets"),
                           F.when(F.col("end.last_set").isNull(), F.col("end.reversals") % 2).otherwise(0).alias("reverses"))
    after = _state(F.col("last_set"), F.col("reversals"), F.lit(0))
    in_order = Window.partitionBy("source").orderBy("_block")
    begins = _followed(splits, ["source"], "_block").withColumn("begin", F.lag(after, 1, 0).over(in_order)).select("source", "_block", "begin")

    rows = rows.join(begins, ["source", "_block"]).withColumn("open_after", _state(F.col("last_set"), F.col("reversals"), F.col("begin")))
    within = Window.partitionBy("source", "_block").orderBy("_mid")
    rows = rows.withColumn("open_before", F.coalesce(F.lag("open_after").over(within), F.col("begin")))
    rows = rows.select("source", "_block", "_mid", "line", *others, "open_before", "open_after", F.sum(1 - F.col("open_before")).over(within).alias("record"))

    counts = rows.groupBy("source", "_block").agg(F.max("record").alias("records"), F.max_by("open_after", "_mid").alias("open"))
    whole = Window.partitionBy("source")
    counts = counts.select("source", "_block", (F.sum("records").over(in_order) - F.col("records")).alias("earlier"),
                           # The record that a quote leaves open at the end of the file.
                           F.when(F.max_by("open", "_block").over(whole) == 1, F.sum("records").over(whole)).alias("unclosed"))
    rows = rows.join(counts, ["source", "_block"]).withColumn("record", F.col("record") + F.col("earlier"))

    alone = ((F.col("open_before") == 0) & (F.col("open_after") == 0)) | F.coalesce(F.col("record") == F.col("unclosed"), F.lit(False))
    columns = ["source", "_block", "_mid", "line", *others]
    parts = F.sort_array(F.collect_list(F.struct("_block", "_mid", "line", *others)))
    joined = rows.where(~alone).groupBy("source", "record").agg(parts.alias("parts")).select(
        "source", F.col("parts")[0]["_block"].alias("_block"), F.col("parts")[0]["_mid"].alias("_mid"),
        F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("line"), *[F.col("parts")[0][c].alias(c) for c in others])
    return rows.where(alone).select(*columns).unionByName(joined)
