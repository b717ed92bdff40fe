"""Provider lookups: one call per distinct location, a pause after each, errors per location."""

# Made-up lines; three share one location.
LINES = ["a,1 A ST,,T,MA,01001,USA", "b,1 A ST,,T,MA,01001,USA", "c,1 A ST,,T,MA,01001,USA",
         "d,2 B ST,,T,MA,01001,USA", "e,3 BOOM ST,,T,MA,01001,USA", "short"]


def fake_client(calls=None):
    """An in-process stand-in for a provider: answers from the street number, notes each call in a file."""
    def lookup(location):
        if calls:
            with open(calls, "a") as f:
                f.write(location + "\n")
        if "BOOM" in location:
            raise RuntimeError("provider unavailable")
        if location.startswith("2 "):
            return None
        return ("place " + location, 42.0, -71.0)
    return lookup


def test_second_run_calls_only_what_failed(spark, scratch):
    from geoforge.plans import jobs

    locations = spark.createDataFrame([(x,) for x in ("1 A ST", "1 A ST", "2 B ST", "3 BOOM ST")], "location string")
    table, calls = f"{scratch}/answers", f"{scratch}/calls"
    options = {"sleep": lambda s: None}
    assert jobs.call_unanswered(locations, lambda: fake_client(calls), table, parts=2, **options) == 3
    assert jobs.call_unanswered(locations, lambda: fake_client(calls), table, **options) == 1
    assert sorted(open(calls).read().splitlines()) == ["1 A ST", "2 B ST", "3 BOOM ST", "3 BOOM ST"]
    assert {r.location: r.status for r in jobs.read_answers(spark, table).collect()} == {"1 A ST": "ok", "2 B ST": "not_found", "3 BOOM ST": "error"}
