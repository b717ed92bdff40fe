"""Learned helpers: regional clusters of members and a no-result risk model."""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoforge.functions.draws import draw_hash
from geoforge.operators.provider import provider_calls
from geoforge.session import ensure_checkpoint_dir, stored

COS_42 = math.cos(math.radians(42.0))


def kmeans_points(points: DataFrame, k: int = 20, max_rounds: int = 100, lng_scale: float = COS_42) -> DataFrame:
    """Lloyd's k-means on (lat, lng * lng_scale) with a deterministic start.

    The start is the first ``k`` distinct points ordered by (lat, lng).  Each
    round assigns every point to its nearest centre (ties to the lower
    cluster) with one array expression over the ``k`` centres, and moves the
    centres to their points' means with a grouped average; only the ``k``
    centres travel to the driver.  Rounds stop when no assignment changes,
    counted in the same pass, or after ``max_rounds``.
    Returns the input columns plus cluster, center_lat, center_lng.
    """
    ensure_checkpoint_dir(points.sparkSession)
    p = points.withColumn("_x", F.col("lat")).withColumn("_y", F.col("lng") * F.lit(lng_scale)).checkpoint()
    start = p.select("_x", "_y").distinct().orderBy("_x", "_y").limit(k).collect()
    centres = [(r["_x"], r["_y"]) for r in start]

    def assign(cs):
        d = F.array(*[F.pow(F.col("_x") - F.lit(x), 2) + F.pow(F.col("_y") - F.lit(y), 2) for x, y in cs])
        return (F.array_position(d, F.array_min(d)) - 1).cast("int")

    before = F.lit(-1)
    for _ in range(max_rounds):
        now = assign(centres)
        means = p.groupBy(now.alias("cluster")).agg(
            F.avg("_x").alias("x"), F.avg("_y").alias("y"), F.count_if(now != before).alias("changed")
        ).collect()
        if not any(r["changed"] for r in means):
            break
        before = now
        moved = {r["cluster"]: (r["x"], r["y"]) for r in means}
        centres = [moved.get(i, c) for i, c in enumerate(centres)]
    cx = F.array(*[F.lit(x) for x, _ in centres])
    cy = F.array(*[F.lit(y) for _, y in centres])
    out = p.withColumn("cluster", assign(centres))
    return out.withColumn("center_lat", cx[F.col("cluster")]).withColumn(
        "center_lng", cy[F.col("cluster")] / F.lit(lng_scale)
    ).drop("_x", "_y")


def member_location_clusters(geocoded_members: DataFrame, k: int = 20) -> DataFrame:
    """Regional cluster and its centre for every member whose current address geocoded."""
    pts = geocoded_members.filter(F.col("status") == "ok").select("member_id", "lat", "lng")
    return kmeans_points(pts, k).select("member_id", "cluster", "center_lat", "center_lng")


def _is_held_out(location: F.Column, share: float = 0.2) -> F.Column:
    """A fixed ``share`` of locations, chosen by a hash of the text alone."""
    return F.pmod(draw_hash(7, "holdout", location), F.lit(1000)) < F.lit(int(share * 1000))


def location_features(df: DataFrame) -> DataFrame:
    """Add ``features`` of the location: words, word pairs (a street name with its suffix) and character trigrams, hashed, plus shape flags."""
    words = RegexTokenizer(inputCol="location", outputCol="_words", pattern=r"[\s,]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    chars = RegexTokenizer(inputCol="location", outputCol="_chars", pattern="", toLowercase=False, minTokenLength=1)
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_tri")
    tf_w = HashingTF(inputCol="_words", outputCol="_fw", numFeatures=1 << 16)
    tf_p = HashingTF(inputCol="_pairs", outputCol="_fp", numFeatures=1 << 16)
    tf_c = HashingTF(inputCol="_tri", outputCol="_fc", numFeatures=1 << 16)
    assemble = VectorAssembler(inputCols=["_fw", "_fp", "_fc", "_shape"], outputCol="features")
    stages = PipelineModel([words, pairs, chars, trigrams, tf_w, tf_p, tf_c, assemble])
    return stages.transform(_with_shape(df)).select(*df.columns, "features").withMetadata("features", {})


def _with_shape(df: DataFrame) -> DataFrame:
    loc = F.col("location")
    shape = F.array(
        F.length(loc).cast("double") / 50.0,
        loc.rlike(r"\b[0-9]{5}\b").cast("double"),
        loc.rlike(r"(?i)\b(n/a|po box|unknown|none)\b").cast("double"),
        loc.rlike(r"\s{2,}").cast("double"),
        (F.upper(loc) == loc).cast("double"),
        (F.lower(loc) == loc).cast("double"),
    )
    return df.withColumn("_shape", array_to_vector(shape))


def geocode_failure_model(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit a no-result model on past calls; return (scores per location, held-out rows).

    Training rows are calls answered 'OK' or 'ZERO_RESULTS' (label 1), one
    per call_id; 20 % of distinct locations, picked by a hash of the text, are
    held out before fitting.  Scores cover every distinct logged location.
    """
    calls = provider_calls(log).filter(F.col("status").isin("OK", "ZERO_RESULTS"))
    rows = calls.select("location", (F.col("status") == "ZERO_RESULTS").cast("double").alias("label"))
    # The assembler's plan names each of 200,000 features, and every task of every training step would
    # load these names, which takes longer than the step. Rows read from files come without that plan.
    train = stored(location_features(rows.filter(~_is_held_out(F.col("location")))).select("label", "features"), "features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.003).fit(train)
    locs = location_features(log.select("location").distinct())
    scored = model.transform(locs).select("location", vector_to_array("probability")[1].alias("p_no_result"))
    held = model.transform(location_features(rows.filter(_is_held_out(F.col("location"))))).select(
        "location", "label", vector_to_array("probability")[1].alias("p_no_result")
    )
    return scored, held


# Duplicate accounts: Fellegi-Sunter record linkage ---------------------------------------

DETAILS = ["email", "first", "last", "address", "zip"]
AGREEMENTS = [f"same_{c}" for c in DETAILS]
# What counts as evidence; the ZIP follows from the address and would count twice.
EVIDENCE = ["email", "first", "last", "address"]
# People keep, and change, each detail at least this often, so no single one decides.
LEAST_RATE = 0.05
# Details that two accounts of one person share.
BLOCKS = [("first", "email"), ("email", "address"), ("last", "address", "zip"), ("first", "address", "zip"), ("first", "last", "zip")]


def account_details(members: DataFrame, current: DataFrame) -> DataFrame:
    """member_id and the normalised ``DETAILS`` of every account; missing ones are empty."""
    from geoforge.functions.keys import norm_text, with_keys
    from geoforge.functions.text import strip_ws

    addr = with_keys(current).select("member_id", F.col("k_address").alias("address"), F.col("k_zip").alias("zip"))
    return members.select(
        "member_id",
        F.coalesce(F.lower(strip_ws(F.col("email"))), F.lit("")).alias("email"),
        norm_text(F.col("first_name")).alias("first"),
        norm_text(F.col("last_name")).alias("last"),
    ).join(addr, "member_id", "left").fillna("", ["address", "zip"])


def _agreement(a: str, b: str) -> F.Column:
    return F.coalesce((F.col(a) == F.col(b)) & (F.col(a) != ""), F.lit(False)).cast("int")


def candidate_pairs(accounts: DataFrame, large_block: int = 100) -> DataFrame:
    """Pairs of accounts (member_id > candidate_id) worth comparing, with their agreements.

    Accounts with the same details form one profile, and each is paired with the
    profile's first account.  Every two profiles that share a block are
    paired through their first accounts.  A block is a combination of
    details that few people share (``BLOCKS``).  One of more than ``large_block``
    profiles is cut into parts of about that size, and every two parts are compared
    on their own, so that all its pairs are formed but no task has to form them alone.
    """
    profiles = accounts.groupBy(*DETAILS).agg(F.min("member_id").alias("member_id"))

    def complete(details):
        return reduce(and_, [F.col(c) != "" for c in details])

    first = profiles.withColumnRenamed("member_id", "candidate_id")
    copies = accounts.join(first, DETAILS).where(F.col("member_id") != F.col("candidate_id"))
    copies = copies.where(reduce(or_, [complete(shared) for shared in BLOCKS]))
    copies = copies.select("member_id", "candidate_id", *[(F.col(c) != "").cast("int").alias(f"same_{c}") for c in DETAILS])

    def block(number, shared):
        key = F.struct(F.lit(number).alias("rule"), *[F.col(c).alias(f"key_{i}") for i, c in enumerate(shared)])
        return F.when(complete(shared), key)

    # Two-part keys repeat a part, so that all keys have the same shape.
    keys = F.array(*[block(i, (*shared, shared[-1])[:3]) for i, shared in enumerate(BLOCKS)])
    blocks = profiles.select("member_id", *DETAILS, F.explode(F.array_compact(keys)).alias("block"))
    parts = F.ceil(F.col("count") / large_block).cast("int")
    large = blocks.groupBy("block").count().where(F.col("count") > large_block).select("block", parts.alias("parts"))
    blocks = blocks.join(large, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    blocks = blocks.withColumn("part", F.pmod(F.xxhash64("member_id"), F.col("parts")).cast("int"))
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = blocks.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    a, b = blocks.alias("a"), blocks.alias("b")
    same = [_agreement(f"a.{c}", f"b.{c}").alias(f"same_{c}") for c in DETAILS]
    # Pairs within a part meet where it is compared with itself.
    near = a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.low") == F.col("b.low")) & (F.col("a.high") == F.col("b.high"))
                  & (F.col("a.member_id") > F.col("b.member_id")) & ((F.col("a.low") == F.col("a.high")) | (F.col("a.part") != F.col("b.part"))))
    near = near.select(F.col("a.member_id"), F.col("b.member_id").alias("candidate_id"), *same).distinct()
    return copies.unionByName(near)


def chance_agreement(accounts: DataFrame) -> dict[str, float]:
    """Per detail, how often two accounts drawn at random agree on it."""
    values = accounts.select(F.explode(F.array(*[F.struct(F.lit(c).alias("detail"), F.col(c).alias("value")) for c in DETAILS])).alias("_v"))
    held = values.groupBy("_v").count().groupBy("_v.detail").agg(
        F.sum(F.when(F.col("_v.value") != "", F.pow("count", F.lit(2)))).alias("same"), F.sum("count").alias("all"))
    return {r["detail"]: (r["same"] or 0.0) / r["all"] ** 2 for r in held.collect()}


def fellegi_sunter_em(counts: list[tuple[tuple[int, ...], int]], u: list[float], total: float, rounds: int = 20_000, tol: float = 1e-10):
    """EM for the two-class model with independent agreements; returns (p, m).

    ``counts`` holds (agreement pattern, number of candidate pairs); at most 2^k
    patterns, so rounds are cheap.  The rest of the ``total`` pairs of accounts are
    taken for different people, who agree at the rates ``u``.  ``p`` is the
    share of all pairs that are one person.  Warns if the rates still move after ``rounds``.
    """
    k = len(counts[0][0]) if counts else 0
    p, m = 0.1 * sum(n for _, n in counts) / total, [0.9] * k

    def clamp(x):
        return max(LEAST_RATE, min(1 - LEAST_RATE, x))

    for _ in range(rounds):
        post = []
        for g, n in counts:
            wm, wu = p, 1 - p
            for i, gi in enumerate(g):
                wm *= m[i] if gi else 1 - m[i]
                wu *= u[i] if gi else 1 - u[i]
            post.append((g, n, wm / (wm + wu)))
        sm = sum(n * q for _, n, q in post)
        new_p = sm / total
        new_m = [clamp(sum(n * q * g[i] for g, n, q in post) / max(sm, 1e-12)) for i in range(k)]
        delta = abs(new_p - p) / p + sum(abs(a - b) for a, b in zip(new_m, m))
        p, m = new_p, new_m
        if delta < tol:
            break
    else:
        warnings.warn(f"agreement rates still moved by {delta:.1e} after {rounds} rounds", stacklevel=2)
    return p, m


@dataclass
class AccountModel:
    """Share of pairs that are one person, and how often accounts of one person, or of two, agree on each of ``EVIDENCE``."""

    p_same: float
    same: list[float]
    different: list[float]

    def score(self) -> F.Column:
        """The probability that a pair with the columns ``AGREEMENTS`` is one person."""
        odds = F.lit(math.log(self.p_same / (1 - self.p_same)))
        for detail, m, u in zip(EVIDENCE, self.same, self.different):
            odds = odds + F.when(F.col(f"same_{detail}") == 1, math.log(m / u)).otherwise(math.log((1 - m) / (1 - u)))
        return 1 / (1 + F.exp(-odds))


def fit_account_model(accounts: DataFrame, candidates: DataFrame) -> AccountModel | None:
    """Fit on ``account_details`` and their ``candidate_pairs``; None without any pair.

    The pattern counts (at most 16 rows) are the only data brought to the driver,
    where EM fits the rates at which accounts of one person agree
    (Fellegi-Sunter); the rates of other pairs are those of random accounts.
    """
    evidence = [f"same_{c}" for c in EVIDENCE]
    counts = [(tuple(r[c] for c in evidence), r["n"]) for r in candidates.groupBy(*evidence).agg(F.count("*").alias("n")).collect()]
    if not counts:
        return None
    chance = chance_agreement(accounts)
    u = [max(1e-12, min(1 - 1e-6, chance[c])) for c in EVIDENCE]
    n = accounts.count()
    p, m = fellegi_sunter_em(counts, u, n * (n - 1) / 2)
    return AccountModel(p, m, u)


def score_account_pairs(pairs: DataFrame, accounts: DataFrame, model: AccountModel) -> DataFrame:
    """Given ``pairs(member_id, candidate_id)`` with ``AGREEMENTS`` and ``p_same_person``; other columns stay.

    ``accounts`` are the ``account_details`` of all members of the pairs.
    """
    a = accounts.select("member_id", *[F.col(c).alias(f"a_{c}") for c in DETAILS])
    b = accounts.select(F.col("member_id").alias("candidate_id"), *[F.col(c).alias(f"b_{c}") for c in DETAILS])
    joined = pairs.join(a, "member_id").join(b, "candidate_id")
    return joined.select(*pairs.columns, *[_agreement(f"a_{c}", f"b_{c}").alias(f"same_{c}") for c in DETAILS]).withColumn("p_same_person", model.score())


def precision_and_recall(scored: DataFrame, label: str = "same", least: float = 0.5) -> tuple[float, float]:
    """How many pairs scored ``least`` or more are one person by their label, and how many of those labelled so are found."""
    found = F.col("p_same_person") >= least
    hits, called, real = scored.agg(F.count_if(found & F.col(label)), F.count_if(found), F.count_if(label)).first()
    return hits / max(1, called), hits / max(1, real)


def duplicate_account_model(members: DataFrame, current: DataFrame) -> DataFrame:
    """Probability that each candidate pair of accounts belongs to one person.

    Candidate pairs come from ``candidate_pairs``, with an agreement
    pattern over email, first name, last name, address key and ZIP, by which
    they are scored (see ``fit_account_model``).  Output:
    member_id, candidate_id, the agreements and p_same_person.
    """
    accounts = stored(account_details(members, current), "accounts")
    pairs = stored(candidate_pairs(accounts), "pairs")
    model = fit_account_model(accounts, pairs)
    score = F.lit(None).cast("double") if model is None else model.score()
    return pairs.select("member_id", "candidate_id", *AGREEMENTS, score.alias("p_same_person"))
