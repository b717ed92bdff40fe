"""URL filters: long lists of hosts and paths, most of which no URL is on.

A list entry is a host and the beginning of a path; it covers its host and all
subdomains.  Every URL gives the few keys under which an entry could stand:
endings of its host with beginnings of its path.  A blocked Bloom filter of the
entries, a table of 64-bit words, lets possible hits pass; an exact
join on the key removes the false ones.  Of several entries, the longest decides.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most this many 64-bit words (8 MB with their numbers); longer lists let more false hits pass to the join.
MAX_WORDS = 1 << 19
ENTRIES_PER_WORD = 4


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; '' without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(h: Column) -> Column:
    """A 64-bit word with the bits set that three parts of a hash name."""
    one = [F.element_at(F.lit([1 << b if b < 63 else -(1 << 63) for b in range(64)]), F.pmod(F.shiftright(h, s), F.lit(64)).cast("int") + 1) for s in (0, 6, 12)]
    return one[0].bitwiseOR(one[1]).bitwiseOR(one[2])


def filter_urls(pages: DataFrame, entries: DataFrame, url_col: str = "url", unlisted: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``entries(host, path, verdict)`` may be of any size; rows with a null count for nothing.
    ``rule`` is the deciding entry's host and path, null where none fits, and ``verdict`` its verdict, else
    ``unlisted``.  Equally long entries: the last in code-point order, then the last verdict.  Null URLs and
    those without ``://`` have no host and no path.  Input columns named like the new ones are replaced.
    """
    url = F.col(url_col).cast("string")
    listed = entries.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("key"), "verdict", F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length"))
    shape = listed.agg(F.count("*"), F.collect_set("labels"), F.collect_set("length")).first()
    words = min(MAX_WORDS, max(1, shape[0] // ENTRIES_PER_WORD))

    def word(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(words))

    bloom = listed.groupBy(word(F.col("key")).alias("word")).agg(F.bit_or(_bits(F.xxhash64("key", F.lit(1)))).alias("bits"))

    # Only endings with as many labels, and beginnings of such lengths, as the list has.
    hosts = F.filter(F.array(*[F.when(F.size(F.split("host", r"\.")) >= n, F.substring_index("host", ".", -n)) for n in sorted(shape[1])]).cast("array<string>"), lambda h: h.isNotNull())
    paths = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(shape[2])]).cast("array<string>"), lambda p: p.isNotNull())
    urls = pages.select(url.alias("url")).where(F.col("url").contains("://")).distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keys = urls.select("url", F.explode(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))).alias("key"))
    mask = _bits(F.xxhash64("key", F.lit(1)))
    possible = keys.withColumn("word", word(F.col("key"))).join(F.broadcast(bloom), "word").where(F.col("bits").bitwiseAND(mask) == mask).select("url", "key")
    best = possible.join(listed, "key").groupBy("url").agg(F.max(F.struct(F.length("key").alias("n"), F.col("key").alias("rule"), "verdict")).alias("best"))
    rest = pages.drop("host", "path", "rule", "verdict")
    out = rest.join(best.withColumnRenamed("url", "_url"), url == F.col("_url"), "left")
    return out.select(*rest.columns, url_host(url).alias("host"), url_path(url).alias("path"), F.col("best.rule").alias("rule"),
                      F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))
