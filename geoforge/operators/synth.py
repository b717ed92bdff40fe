"""Synthetic members drawn from a name pool and an address pool.

Rows come from ``spark.range(n)``; each row draws a first name, a last name
and an address line by position with a seeded hash (see
``geoforge.functions.draws``), then joins the pools on position.  Spark
broadcasts pools whose size it knows to be small, so generated rows aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoforge.functions.draws import draw_position
from geoforge.functions.text import csv_fields, field, strip_ws
from geoforge.session import stored
from geoforge.sources.tables import POOL_ADDRESS_FIELDS

DEFAULT_DOMAIN = "test.com"
ROWS_PER_PARTITION = 1_000_000


def scan_name_pool(pool: DataFrame) -> DataFrame:
    """pos and the name stripped of white space at both ends; blank lines stay as ''."""
    return pool.select("pos", strip_ws(F.col("name")).alias("name"))


def scan_address_pool(pool: DataFrame) -> DataFrame:
    """pos and the six address fields of each stripped pool line ('' where absent)."""
    f = csv_fields(strip_ws(F.col("line")))
    return pool.select("pos", f.alias("_f")).select(
        "pos", *[field(F.col("_f"), i + 1).alias(name) for i, name in enumerate(POOL_ADDRESS_FIELDS)]
    )


def strip_pool_lines(names: DataFrame, addresses: DataFrame) -> DataFrame:
    """Both pools' lines stripped at both ends, tagged with their pool."""
    n = names.select(F.lit("name").alias("pool"), "pos", strip_ws(F.col("name")).alias("text"))
    a = addresses.select(F.lit("address").alias("pool"), "pos", strip_ws(F.col("line")).alias("text"))
    return n.unionByName(a)


def _pool_size(pool: DataFrame) -> int:
    size = pool.count()
    if size < 2:
        raise ValueError(f"a pool needs at least 2 lines to draw from, found {size}")
    return size


def generate_rows(spark: SparkSession, n: int) -> DataFrame:
    """Exactly n rows with row_id 0..n-1."""
    if n is None or n < 0:
        raise ValueError("the number of rows to generate must be >= 0")
    parts = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION)) if n else 1
    return spark.range(0, n, 1, parts).withColumnRenamed("id", "row_id")


def sample_name_pairs(spark: SparkSession, names: DataFrame, n: int, seed: int, skip_first: bool = True) -> DataFrame:
    """row_id, first_pos, last_pos, first_name, last_name.

    Positions are drawn from 1..size-1 (the first line is a header), or from
    0..size-1 with ``skip_first=False``.
    """
    size = _pool_size(names)
    pool = scan_name_pool(names)
    rows = generate_rows(spark, n).select(
        "row_id",
        draw_position(seed, "first", F.col("row_id"), size, skip_first).alias("first_pos"),
        draw_position(seed, "last", F.col("row_id"), size, skip_first).alias("last_pos"),
    )
    first = pool.select(F.col("pos").alias("first_pos"), F.col("name").alias("first_name"))
    last = pool.select(F.col("pos").alias("last_pos"), F.col("name").alias("last_name"))
    return rows.join(first, "first_pos").join(last, "last_pos").select(
        "row_id", "first_pos", "last_pos", "first_name", "last_name"
    )


def sample_addresses(spark: SparkSession, addresses: DataFrame, n: int, seed: int, skip_first: bool = True) -> DataFrame:
    """row_id, addr_pos and the six address fields of the drawn pool line."""
    size = _pool_size(addresses)
    pool = scan_address_pool(addresses).withColumnRenamed("pos", "addr_pos")
    rows = generate_rows(spark, n).select(
        "row_id", draw_position(seed, "address", F.col("row_id"), size, skip_first).alias("addr_pos")
    )
    return rows.join(pool, "addr_pos").select("row_id", "addr_pos", *POOL_ADDRESS_FIELDS)


def username_of(first: F.Column, last: F.Column) -> F.Column:
    """First character (code point) of the first name, then the whole last name."""
    return F.concat(F.substring(first, 1, 1), last)


def derive_username(pairs: DataFrame) -> DataFrame:
    return pairs.select("row_id", "first_name", "last_name",
                        username_of(F.col("first_name"), F.col("last_name")).alias("username"))


def derive_email(usernames: DataFrame, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    return usernames.select("row_id", "username", F.concat("username", F.lit("@" + domain)).alias("email"))


MEMBER_COLUMNS = ["username", "first_name", "last_name", "password", "active", "email"]


def member_records(pairs: DataFrame, password: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """The six-field member record of each drawn name pair."""
    u = username_of(F.col("first_name"), F.col("last_name"))
    return pairs.select(
        "row_id",
        u.alias("username"),
        "first_name",
        "last_name",
        F.lit(password).alias("password"),
        F.lit(True).alias("active"),
        F.concat(u, F.lit("@" + domain)).alias("email"),
    )


def generate_members(
    spark: SparkSession, names: DataFrame, addresses: DataFrame, n: int, seed: int, password: str,
    domain: str = DEFAULT_DOMAIN, skip_first: bool = True, extend_pool: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Member record and drawn address for every row_id, from one set of draws.

    ``extend_pool`` may add columns to the address pool, one row per ``pos``; every
    row that draws the address gets them.

    Both draws are computed from row_id alone, so the name side and the
    address side are built in the same pass over ``range(n)`` without a join
    on row_id.
    """
    name_size, addr_size = _pool_size(names), _pool_size(addresses)
    npool = scan_name_pool(names)
    apool = scan_address_pool(addresses)
    # Stored, the extended pool has a known size and can be broadcast like a plain one.
    apool = (stored(extend_pool(apool), "pool") if extend_pool else apool).withColumnRenamed("pos", "addr_pos")
    rows = generate_rows(spark, n).select(
        "row_id",
        draw_position(seed, "first", F.col("row_id"), name_size, skip_first).alias("first_pos"),
        draw_position(seed, "last", F.col("row_id"), name_size, skip_first).alias("last_pos"),
        draw_position(seed, "address", F.col("row_id"), addr_size, skip_first).alias("addr_pos"),
    )
    first = npool.select(F.col("pos").alias("first_pos"), F.col("name").alias("first_name"))
    last = npool.select(F.col("pos").alias("last_pos"), F.col("name").alias("last_name"))
    joined = rows.join(first, "first_pos").join(last, "last_pos").join(apool, "addr_pos")
    u = username_of(F.col("first_name"), F.col("last_name"))
    return joined.select(
        "row_id", u.alias("username"), "first_name", "last_name", F.lit(password).alias("password"),
        F.lit(True).alias("active"), F.concat(u, F.lit("@" + domain)).alias("email"), *[c for c in apool.columns if c != "addr_pos"],
    )


def draw_uniformity_check(spark: SparkSession, names: DataFrame, addresses: DataFrame, n: int, seed: int) -> DataFrame:
    """Observed and expected draw counts per pool and position 1..size-1.

    Counts are grouped on the drawn positions (at most size-1 groups per pool,
    partially aggregated per task) and right-joined to every position so
    undrawn ones show 0.
    """
    name_size, addr_size = _pool_size(names), _pool_size(addresses)
    rows = generate_rows(spark, n)
    draws = rows.select(F.explode(F.array(
        F.struct(F.lit("first").alias("pool"), draw_position(seed, "first", F.col("row_id"), name_size).alias("pos")),
        F.struct(F.lit("last").alias("pool"), draw_position(seed, "last", F.col("row_id"), name_size).alias("pos")),
        F.struct(F.lit("address").alias("pool"), draw_position(seed, "address", F.col("row_id"), addr_size).alias("pos")),
    )).alias("d")).select("d.pool", "d.pos")
    observed = draws.groupBy("pool", "pos").agg(F.count("*").alias("observed"))
    npos = names.select("pos").filter("pos >= 1")
    apos = addresses.select("pos").filter("pos >= 1")
    positions = (
        npos.select(F.lit("first").alias("pool"), "pos")
        .unionByName(npos.select(F.lit("last").alias("pool"), "pos"))
        .unionByName(apos.select(F.lit("address").alias("pool"), "pos"))
    )
    expected = F.when(F.col("pool") == "address", F.lit(n / (addr_size - 1))).otherwise(F.lit(n / (name_size - 1)))
    return positions.join(observed, ["pool", "pos"], "left").select(
        "pool", "pos", F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"), expected.alias("expected")
    )
