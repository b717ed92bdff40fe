"""Secret scan.  All credentials here are made up for the tests."""

import random
import re

from geoforge.llm.secret_scan import CANDIDATE, PLACEHOLDER, Automaton, _candidates, find_secrets, fit_secret_formats, pattern_spans, redact_secrets, train_secret_formats

RND = random.Random(11)
HEX = ["".join(RND.choice("0123456789abcdef") for _ in range(40)) for _ in range(200)]
PLAIN = ["".join(RND.choice(["tion", "ing", "the", "an", "er"]) for _ in range(7)) for _ in range(300)]
MODEL = fit_secret_formats({"hex": HEX}, PLAIN)


def spans(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, text string, secrets string")
    return [[tuple(s) for s in r.secrets] for r in find_secrets(df, MODEL).collect()]


def test_fixed_patterns(spark):
    key = "AKIA" + "Q7" * 8
    rows = [
        (1, f'é Api_Key: "abc123" and PASSWORD=\'x\' {key}', None),
        (2, "password: token: abcdefg", None),  # the first match is too short and uses up the second's name
        (3, f"token = {HEX[0]}", "x"),
        (4, None, None), (4, "", None), (None, "AKIA123 deadbeef toſen=abcdefgh", None),
    ]
    got = spans(spark, rows)
    text = rows[0][1]
    assert got[0] == [("assign", 2, text.index(' and') - 1), ("access", text.index(key), len(text))]
    assert got[1] == []
    assert got[2] == [("assign", 0, 48), ("hex", 8, 48)]
    assert got[3:] == [[], [], []]


def brute_force_spans(text):
    """Fixed patterns as their rules read, found character by character."""
    out, lower = [], text.translate({c: c + 32 for c in range(65, 91)})
    at = 0
    while at < len(text):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if lower.startswith(n, at)), None)
        m = name and re.compile(r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)").match(text, at + len(name))
        if m and len(m[1]) >= 6:
            out.append((at, 0, "assign", m.end()))
        at = m.end() if m else at + 1
    for order, kind, first, rest, least in ((1, "access", "AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 20), (2, "hex", "", "0123456789abcdef", 24)):
        at = 0
        while at < len(text):
            end = at + len(first) if text.startswith(first, at) else at
            while (end > at or not first) and end < len(text) and text[end] in rest:
                end += 1
            if end - at >= least:
                out.append((at, order, kind, end))
            at = max(end, at + 1) if end - at > len(first) else at + 1
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def test_fixed_patterns_equal_brute_force():
    rnd = random.Random(2)
    pieces = ["token", "SECRET", "api_key", "apikey", "passwd", "=", ": ", '"', "'", " ", "AKIA", "AKIA" + "B2" * 9, "é", "0123456789abcdef" * 2, "a1b2c3", "Z", "-x_.", "\n"]
    for _ in range(2_000):
        text = "".join(rnd.choices(pieces, k=rnd.randrange(1, 14)))
        assert [s[:3] for s in pattern_spans(text)] == brute_force_spans(text), text


def test_candidates_touch_no_span():
    rnd = random.Random(4)
    for _ in range(500):
        text = " ".join(rnd.choice([HEX[0][:30], HEX[1][:18], "token=" + HEX[2][:20], PLAIN[0], "word"]) for _ in range(12))
        taken = pattern_spans(text)
        free = [m.span() for m in CANDIDATE.finditer(text) if not any(s[1] < m.end() and m.start() < s[2] for s in taken)]
        assert [m.span() for m in _candidates(text, taken)] == free


def test_very_long_text(spark):
    # A made-up configuration file of 3 MB with 60,000 credentials in one document.
    line = f"token = {HEX[5]}\n"
    found = spans(spark, [(1, line * 60_000, None), (2, "é" * 2_000_000 + HEX[6], None)])
    assert len(found[0]) == 120_000 and found[0][-1] == ("hex", len(line) * 60_000 - 41, len(line) * 60_000 - 1)
    assert found[1] == [("hex", 2_000_000, 2_000_040)]


def test_long_formats_are_learned(spark):
    # Made-up keys of 300 characters, all behind a name.
    rnd = random.Random(6)
    keys = ["".join(rnd.choice("GHJKQXZ") for _ in range(300)) for _ in range(60)]
    df = spark.createDataFrame([(i, f"secret={k} {PLAIN[i]}") for i, k in enumerate(keys)], "doc_id bigint, text string")
    model = train_secret_formats(df)
    assert all(map(model.is_secret, ("".join(rnd.choice("GHJKQXZ") for _ in range(300)) for _ in range(20))))


def test_learned_format_finds_what_no_pattern_does(spark):
    short = HEX[3][:20]
    got = spans(spark, [(1, f"see {short} there, {PLAIN[0]} and {PLAIN[1]}", None)])
    assert got == [[("learned", 4, 24)]]


def test_many_unlabelled_secrets_are_all_found():
    # Half of the unlabelled tokens are made-up credentials, too short for the fixed patterns; several draws, as one can be lucky.
    for seed in range(5):
        rnd = random.Random(seed)
        short = ["".join(rnd.choice("0123456789abcdef") for _ in range(20)) for _ in range(300)]
        numbers = ["".join(rnd.choice("0123456789") for _ in range(16)) for _ in range(50)]
        model = fit_secret_formats({"hex": HEX}, PLAIN + short + numbers)
        assert sum(map(model.is_secret, short)) >= 0.95 * len(short)
        assert not any(map(model.is_secret, PLAIN + numbers))


def test_merging_gives_few_states_and_keeps_chances():
    # After each pair, a word ends with the same chance: two states tell all there is.
    automaton = Automaton(["ab" * (1 + int(RND.expovariate(0.3))) for _ in range(300)])
    reached, todo = {0}, [0]
    while todo:
        new = {to for to, _ in automaton.moves[todo.pop()].values()} - reached
        reached |= new
        todo += new
    assert len(reached) <= 4
    assert automaton.log_likelihood("ababab") > automaton.log_likelihood("aabbab") + 1


def test_redaction_and_training(spark):
    rows = [(i, f"words before token = \"{h}\" words after {PLAIN[i]}", "s") for i, h in enumerate(HEX)] + [(900, None, None), (901, "clean text", "s")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    left = {r.doc_id: r.text for r in redact_secrets(df, train_secret_formats(df)).collect()}
    assert left == {i: f'words before {PLACEHOLDER}" words after {PLAIN[i]}' for i in range(len(HEX))} | {900: None, 901: "clean text"}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert find_secrets(df, train_secret_formats(df)).count() == 0
