"""Approximate counts, heavy hitters and reproducible samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoforge.functions.dates import utc_date
from geoforge.functions.draws import keep_with_probability
from geoforge.functions.keys import with_keys
from geoforge.operators.uploads import filter_blank_rows, location_text, parse_lines, well_formed_lines
from geoforge.session import stored

# Relative standard deviation asked of HyperLogLog++: 0.5 % keeps a 2 % bound
# at four standard deviations, with 2^15 registers (32 KiB) per group.
HLL_RSD = 0.005


def approx_distinct_usernames(members: DataFrame, lines: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """Estimated number of distinct usernames over members and upload lines."""
    from_lines = parse_lines(lines, ["line_id"]).select("username")
    names = members.select("username").unionByName(from_lines)
    return names.agg(F.approx_count_distinct("username", rsd).cast("double").alias("estimate"))


def approx_distinct_locations(lines: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """Per UTC day of arrival: well-formed lines and the estimated distinct lookup texts."""
    wf = well_formed_lines(lines, ["line_id", "received_at"])
    return wf.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count("*").alias("lines"), F.approx_count_distinct(location_text(wf), rsd).cast("double").alias("estimate")
    )


def heavy_hitter_addresses(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(k_address, k_zip) keys holding at least ``min_share`` of well-formed lines.

    Counts are exact: a grouped count aggregates partially per task, and the
    total comes from the same grouped rows, so the table is read once.
    """
    k = with_keys(well_formed_lines(lines, ["line_id"]))
    counts = stored(k.groupBy("k_address", "k_zip").agg(F.count("*").alias("_n")), "address-counts")
    total = counts.agg(F.sum("_n")).first()[0] or 0
    out = counts.filter(F.col("_n") >= F.lit(min_share * total)) if total else counts.limit(0)
    res = out.select("k_address", "k_zip", (F.col("_n") / F.lit(float(max(total, 1)))).alias("share"))
    return res


def sample_lines_per_source(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Non-blank lines kept independently with probability ``fraction``, decided by seed and line_id."""
    return filter_blank_rows(lines).filter(keep_with_probability(seed, F.col("line_id"), fraction))
