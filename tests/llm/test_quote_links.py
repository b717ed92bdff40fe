"""Quotation links.  All messages are invented for the tests."""

import random
import textwrap

from geoforge.llm.quote_links import link_quotes


def linked(spark, rows):
    got = link_quotes(spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, thread string")).collect()
    return {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread, r.depth) for r in got}, len(got)


def test_nested_quotes_and_unknown_origin(spark):
    rows = [
        (1, 0, "a", "Shall we meet on Monday?\nBring the maps."), (1, 1, "b", "Another matter: the roof leaks."),
        (1, 2, "b", "> Shall we meet on  monday\nYes."), (1, 3, "a", "> > Shall we meet on Monday?\n>Yes.\nFine then."),
        (1, 4, "c", "> nobody wrote this\nHello"), (2, 5, "c", "> Yes.\nother conversation"), (1, 6, "a", "> Another matter: the roof leaks.\nCall someone"),
        (1, 7, "x", None), (1, 8, "x", ""), (None, 9, "x", "> Yes."), (1, None, "x", "> Yes."),
    ]
    got, n = linked(spark, rows + rows[2:3])
    assert n == len(rows) + 1
    assert got[1, 2] == ("Yes.", 0, 0, 1)
    assert got[1, 3] == ("Fine then.", 2, 0, 2)
    assert got[1, 4] == ("Hello", None, 4, 0)
    assert got[2, 5] == ("other conversation", None, 5, 0)
    assert got[1, 6] == ("Call someone", 1, 1, 1)
    assert got[1, 7] == (None, None, 7, 0) and got[1, 8] == ("", None, 8, 0)
    assert got[None, 9] == ("", None, 9, 0) and got[1, None] == ("", None, None, 0)


def test_rewrapped_quotes_of_long_lines(spark):
    # Conversations in which each reply quotes what it answers, and that message's own quotes, wrapped anew each time.
    rnd = random.Random(5)
    words = ["harbour", "slate", "ribbon", "seven", "orchard", "the", "of", "and", "lantern", "copper", "we", "saw", "quiet", "bridge", "north"]
    rows, answers, bodies = [], {}, {}
    for conv in range(12):
        for turn in range(8):
            own = ", ".join(" ".join(rnd.choices(words, k=6)) for _ in range(rnd.randrange(4, 12)))
            body = [own]
            if turn:
                answers[conv, turn] = rnd.randrange(turn)
                width = rnd.randrange(30, 76)
                quoted = [("> " if not line.startswith(">") else ">") + part for line in bodies[conv, answers[conv, turn]]
                          for part in ([line] if line.startswith(">") else textwrap.wrap(line, width))]
                body = ["On Tuesday, 3 March, Ann Example", "<ann@mail.example> wrote:", *quoted, own] if turn % 2 else ["Bo Example wrote:", "", *quoted, own]
            bodies[conv, turn] = body
            rows.append((conv, turn, "a", "\n".join(body)))
    got, _ = linked(spark, rows)
    assert {k: v[1] for k, v in got.items() if k[1]} == answers
    assert all(got[c, t][0] == bodies[c, t][-1] for c, t in got)


def test_repeated_lines_belong_to_their_latest_writer(spark):
    rows = [(1, t, "a", f"Thank you all\nword {t}" if t < 5 else "> Thank you all\nYou are welcome") for t in (0, 1, 2, 3, 7)]
    got, _ = linked(spark, rows)
    assert got[1, 7][:2] == ("You are welcome", 3)


def test_sentences_that_announce_no_quote_stay(spark):
    text = "On Monday I left.\nThis is what she wrote: nothing.\nHe wrote:\nno quote follows"
    assert linked(spark, [(1, 0, "a", text), (1, 1, "a", "On Monday I left.\nAnn wrote:\n> He wrote:\nI see")])[0] == {
        (1, 0): (text, None, 0, 0), (1, 1): ("On Monday I left.\nI see", 0, 0, 1)}


def test_very_long_message(spark):
    long = " ".join(f"w{i % 977}x{i}" for i in range(300_000))
    quote = "\n".join("> " + line for line in textwrap.wrap(long[:5_000], 70))
    got, _ = linked(spark, [(1, 0, "a", long), (1, 1, "b", quote + "\nshort")])
    assert got[1, 1] == ("short", 0, 0, 1)


def test_long_chain(spark):
    rows = [(1, i, "a", (f"> message number {i - 1}\n" if i else "") + f"message number {i}") for i in range(70)]
    got, _ = linked(spark, rows)
    assert all(got[1, i] == (f"message number {i}", i - 1 if i else None, 0, i) for i in range(70))


def test_empty_table(spark):
    assert linked(spark, []) == ({}, 0)
