"""URL filter against trying every entry on every URL."""

import random

from geoforge.llm.url_filter import filter_urls

ENTRIES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def expected(url, entries):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in entries if (host == h or host.endswith("." + h)) and path.startswith(p)] if host else []
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_verdicts(spark):
    rnd = random.Random(2)
    urls = [f"{rnd.choice(['http', 'https'])}://{rnd.choice(['', 'www.', 'm.', 'WWW.'])}{rnd.choice(['example', 'Émile', 'other'])}.{rnd.choice(['com', 'net', 'org', 'COM'])}"
            f"{rnd.choice(['', '/', '/en/', '/en', '/es/1', '/fr/?x=/en/', '?a=b', '#/en/', '/fr/x#y'])}" for _ in range(300)]
    urls += [None, "", "example.com/en/", "://", "x://com", "x://com/", "a://b://example.com/en/", "http://example.com./en/", "http://a\nb.com/en/\nc", urls[0]]
    # Invented entries of other lengths, so that the filter has many words.
    more = ENTRIES + [(f"h{i}.example.org", "/" + "p" * (i % 5), "block") for i in range(200)] + [("example.org", "/e", "block")]
    for entries in (ENTRIES, more, []):
        pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
        got = filter_urls(pages, spark.createDataFrame([*entries, (None, "/", "block")], "host string, path string, verdict string")).collect()
        assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: expected(u, entries) for i, u in enumerate(urls)}
        assert len(got) == len(urls)


def test_empty_pages(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string")
    assert filter_urls(pages, spark.createDataFrame(ENTRIES, "host string, path string, verdict string")).count() == 0
