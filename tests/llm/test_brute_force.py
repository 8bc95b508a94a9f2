"""Licenses, shared lines and revisits against plain Python that looks at everything; all rows are made up for the test."""

import datetime as dt
import random
import re

from unitwise.llm.licenses import LEAST_SHARE, NOTICES, PHRASES, scan_licenses
from unitwise.llm.revisits import canonical_url, resolve_revisits
from unitwise.llm.shared_lines import LONG_LINE, shared_lines


def _words(text):
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w]


def test_license_phrases_and_whole_notices(spark):
    rng = random.Random(7)
    parts = [*PHRASES, *[p.title() for p in PHRASES], "MIT", "License", "license,", "cc-by", "by", "gnu general", "é", "word"]
    texts = [rng.choice([" ", "\n", "; "]).join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(80)]
    texts += [f"{' '.join(['filler'] * rng.randrange(9))} {text.upper()} more" for _, text in NOTICES] + [None, "", texts[3]]
    rows = list(enumerate(texts)) + [(None, texts[0])]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for key, text in rows:
        words, row = _words(text), got[key]
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        joined = f" {' '.join(words)} "
        whole = {label for label, notice in NOTICES if f" {' '.join(_words(notice))} " in joined}
        labels = set(filter(None, row.labels.split(",")))
        assert whole | {label for _, label in places} <= labels
        # Every other label stands for a notice that has most of its words in the text.
        for label in labels - whole - {label for _, label in places}:
            assert max(len(set(_words(n)) & set(words)) / len(set(_words(n))) for name, n in NOTICES if name == label) >= LEAST_SHARE


def test_shared_lines_count_distinct_sites_exactly(spark):
    rng = random.Random(8)
    lines = [f"line {k}" for k in range(30)] + [f"long {k} " + "words " * 30 for k in range(30)] + ["", "  ", "\t"]
    docs = []
    for k in range(400):
        chosen = [lines[min(int(rng.expovariate(0.06)), len(lines) - 1)] for _ in range(rng.randrange(5))]
        chosen.append(lines[rng.randrange(30, 63)] if rng.random() < 0.1 else f"own {k}")
        source = None if k % 17 == 0 else "hot" if rng.random() < 0.4 else f"s{rng.randrange(25)}"
        docs.append((k, source, "\n".join(rng.choice(["", " "]) + line for line in chosen)))
    sites, places = {}, {}
    for k, source, text in docs:
        for line in text.split("\n"):
            if line.strip():
                sites.setdefault(line.strip(), set()).add(source)
                places.setdefault(line.strip(), []).append(k)
    for least in (2, 6, 12):
        want = sorted(
            (min(places[line]), len(places[line]), len(line), len(found) >= least)
            for line, found in sites.items() if len(found) >= least or (len(found) > 1 and len(line) >= LONG_LINE)
        )
        got = shared_lines(spark.createDataFrame(docs, "doc_id long, source string, text string"), least).collect()
        assert sorted((r.keeper, r.times, r.size, r.common) for r in got) == want
        assert {r.common for r in got} == ({True} if least == 2 else {True, False})


def test_revisits_take_the_latest_earlier_response(spark):
    rng = random.Random(9)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    urls = ["http://a.example/x", "HTTPS://A.example:443/x/", "http://a.example/x?utm_source=m", "http://b.example/", "http://c.example/?q=1", None]
    rows = []
    for k in range(500):
        headers = {rng.choice(["ETag", "etag"]): rng.choice(['"1"', 'W/"1"', '"2"'])} if rng.random() < 0.7 else rng.choice([None, {}, {"Last-Modified": "x"}])
        when = None if rng.random() < 0.03 else start + dt.timedelta(seconds=rng.randrange(120))
        status = rng.choice([200, 304, 304, 404])
        rows.append((k, rng.choice(urls), when, status, headers, "long " * 20_000 if k == 5 else f"body {k}" if status == 200 else None))
    schema = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    captures = spark.createDataFrame(rows, schema)
    pages = {r.url: r.page for r in captures.select("url", canonical_url(captures.url).alias("page")).distinct().collect()}
    assert len(set(pages.values())) == 4

    def validators(headers):
        low = {k.lower(): v for k, v in (headers or {}).items()}
        return low.get("etag", "").removeprefix("W/") or None, low.get("last-modified")

    want = {}
    for key, url, when, status, headers, _ in rows:
        if status != 304:
            continue
        earlier = [r for r in rows if r[3] == 200 and url and when and r[2] and pages[r[1]] == pages[url] and (r[2], r[0]) < (when, key)]
        if not earlier:
            want[key] = ("missing", None, None)
            continue
        old = max(earlier, key=lambda r: (r[2], r[0]))
        common = [a == b for a, b in zip(validators(old[4]), validators(headers), strict=True) if a and b]
        outcome = "unchecked" if not common else "resolved" if common[0] else "changed"
        want[key] = (outcome, None, None) if outcome == "changed" else (outcome, old[0], old[5])
    got = resolve_revisits(captures).collect()
    assert {r.record_id: (r.outcome, r.response_id, r.body) for r in got} == want and len(got) == len(want)
    assert {outcome for outcome, *_ in want.values()} == {"missing", "resolved", "changed", "unchecked"}
