"""Conversations from messages that quote each other, as in mail and forums.

Lines that begin with ``>`` are quotes; as many marks, as many levels.  A message's
lines of one level are a passage.  It is known by hashes of its lines, and, since mail programs break
lines anew, by hashes of runs of its words.  Each hash is joined to the latest earlier message of
the conversation that wrote it itself.  A message replies to the one that most of its outermost
quotes come from.  Its own text is what stays without quotes and the lines that announce
them.  All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoforge.functions.text import strip_ws
from geoforge.operators.ordering import last_before
from geoforge.session import stored

# Words in a run, and neighbouring runs of which the one with the smallest hash is kept: both sides
# keep the same, so passages with RUN + NEIGHBOURS - 1 words in common always meet.
RUN, NEIGHBOURS = 5, 6
_MARKS = r"^((?:[ \t]*>)+)"
# "Ann wrote:" and the like before a quote, also if the mail program broke the line.
_ANNOUNCED = (r"(?im)^(?:On [^\n]{0,200}[^.!?:\n]\n)?(?![ \t]*>)[^\n]{0,300}\b(?:wrote|writes|schrieb|escribió|a écrit)\b[^\n:>]{0,100}:[ \t\r]*\n"
              r"(?=(?:[ \t\r]*\n)?[ \t]*>)")


def _leveled(line: Column) -> Column:
    """A line as its number of quote marks and what follows them."""
    marks = F.regexp_extract(line, _MARKS, 1)
    return F.when(line.contains(">"), F.struct(F.length(F.regexp_replace(marks, r"[ \t]", "")).alias("level"), F.substring(line, F.length(marks) + 1, F.length(line)).alias("text"))
                  ).otherwise(F.struct(F.lit(0).alias("level"), line.alias("text")))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` applied to a value that is computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _hashes(lines: Column) -> Column:
    """(passage, n) of a passage's lines and of some of its runs of words; ``n`` is its weight in characters."""
    bare = F.transform(lines, lambda x: F.lower(x["text"]))
    whole = F.filter(F.transform(bare, lambda x: F.regexp_replace(x, r"[\s\p{Punct}]+", "")), lambda x: x != "")
    words = F.filter(F.split(F.array_join(bare, " "), r"[\s\p{Punct}]+"), lambda w: w != "")

    def runs(w: Column) -> Column:
        return F.when(F.size(w) >= RUN, F.transform(F.sequence(F.lit(1), F.size(w) - RUN + 1), lambda i: F.xxhash64(F.slice(w, i, RUN))))

    def smallest(h: Column) -> Column:
        return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(h) - NEIGHBOURS + 1)), lambda i: F.array_min(F.slice(h, i, NEIGHBOURS))))

    picked = F.coalesce(_let(_let(words, runs), lambda h: F.when(h.isNotNull(), smallest(h))), F.array().cast("array<bigint>"))
    return F.concat(F.transform(whole, lambda x: F.struct(F.xxhash64(x).alias("passage"), F.length(x).alias("n"))),
                    F.transform(picked, lambda h: F.struct(h.alias("passage"), F.lit(RUN * NEIGHBOURS).alias("n"))))


def link_quotes(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per message: conversation, turn, role, text without quotes, ``reply_to``, ``thread`` and ``depth``.

    ``reply_to`` is the turn quoted, always an earlier one, or null; ``thread`` the turn that the chain of
    replies begins with, and ``depth`` its length.  Ordered by thread and turn, every reply follows what it answers.
    Quotes of unknown origin are removed all the same.  Null and empty texts quote nothing; messages without conversation or turn
    are threads of their own, with a null thread where the turn is null.  Repeated rows are linked alike.  Other columns are ignored.
    """
    text = F.regexp_replace(F.col(text_col).cast("string"), _ANNOUNCED, "")
    rows = messages.select(F.col(conversation_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.transform(F.split(text, "\n"), _leveled).alias("lines"))
    rows = stored(rows, "messages")
    levels = rows.where("conv is not null and turn is not null").select("conv", "turn", "lines", F.explode(F.array_distinct(F.transform("lines", lambda x: x["level"]))).alias("level"))
    passages = levels.select("conv", "turn", "level", F.filter("lines", lambda x: x["level"] == F.col("level")).alias("lines"))
    hashes = passages.select("conv", "turn", "level", F.inline(_hashes(F.col("lines"))))
    # Once per message: did it write the passage itself, and at which level does it quote it?
    quoted = F.min(F.when(F.col("level") > 0, F.col("level"))).alias("level")
    once = hashes.groupBy("conv", "passage", "turn").agg(F.max(F.when(F.col("level") == 0, F.col("turn"))).alias("writer"), quoted, F.max("n").alias("n"))

    votes = last_before(once, ["conv", "passage"], ["turn"], "writer", "origin").where("level is not null and origin is not null")
    votes = votes.groupBy("conv", "turn", "level", "origin").agg(F.sum("n").alias("n"))
    reply = votes.groupBy("conv", "turn").agg(F.max(F.struct(-F.col("level"), "n", "origin")).alias("best")).select("conv", "turn", F.col("best.origin").alias("reply_to"))

    # Each round doubles the length of the chains known, so few rounds reach the first message; chains that have reached it rest.
    moving = stored(reply.select("conv", "turn", F.col("reply_to").alias("thread"), F.lit(1).cast("bigint").alias("depth")), "chains")
    reply, ended = moving.select("conv", "turn", F.col("thread").alias("reply_to")), None
    while True:
        chains = moving if ended is None else ended.unionByName(moving)
        further = chains.select("conv", F.col("turn").alias("thread"), F.col("thread").alias("_next"), F.col("depth").alias("_more"))
        jumped = stored(moving.join(further, ["conv", "thread"], "left").select(
            "conv", "turn", F.coalesce("_next", "thread").alias("thread"), (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"), F.col("_next").isNotNull().alias("moved")), "chains")
        moving, rested = jumped.where("moved").drop("moved"), jumped.where("NOT moved").drop("moved")
        ended = rested if ended is None else ended.unionByName(rested)
        if moving.isEmpty():
            break
    own = strip_ws(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["text"]), "\n"))
    linked = rows.join(reply.join(ended, ["conv", "turn"]), ["conv", "turn"], "left")
    return linked.select(F.col("conv").alias(conversation_col), F.col("turn").alias(turn_col), F.col("role").alias(role_col), own.alias(text_col),
                         "reply_to", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).cast("bigint").alias("depth"))
