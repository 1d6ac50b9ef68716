"""Not-modified captures against a walk through all captures of a page; the captures are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from fiscalflow.llm.revisits import KEPT_HEADERS, resolve_revisits

SCHEMA = "capture_id long, url string, at timestamp, status int, headers map<string,string>, page string, full int"


def plain(rows: list[tuple]) -> list[tuple]:
    """Outcome, response and headers of each revisit, looking at every capture."""
    result = []
    for capture, page, at, status, headers in rows:
        if status != 304:
            continue
        earlier = [row for row in rows if page and at and row[1] == page and row[2] and row[2] < at and row[3] == 200]
        _, answer, old = max(((row[2], row[0], row[4] or {}) for row in earlier), key=lambda row: row[:2], default=(None, None, None))
        new, outcome = headers or {}, "no response"
        if answer is not None:
            same = next((old[name].removeprefix("W/") == new[name].removeprefix("W/") for name in ("etag", "last-modified") if name in old and name in new), None)
            outcome = {None: "no validator", True: "resolved", False: "validators differ"}[same]
        merged = (old | {name: value for name, value in new.items() if name not in KEPT_HEADERS}) if outcome == "resolved" else None
        result.append((capture, outcome, answer if merged is not None else None, merged))
    return sorted(result, key=str)


@pytest.mark.parametrize("hot", [0.0, 0.6])
def test_revisits_match_a_walk_through_all_captures(spark, hot):
    """Changing tags, revisits before any response, equal times, partial answers, repeated rows and captures without url or time."""
    chosen, start, rows = random.Random(8), datetime(2024, 1, 1), []
    for capture in range(400):
        page = "hot.example/" if chosen.random() < hot else chosen.choice([None, "a.example/x", "b.example/y?z=1", "c.example"])
        at = start + timedelta(hours=chosen.randrange(60)) if chosen.random() > 0.05 else None
        headers = {name: value for name, value in (
            ("etag", chosen.choice(['"1"', 'W/"1"', '"2"'])), ("last-modified", chosen.choice("ab")), ("content-length", str(capture)), ("date", str(at)),
        ) if chosen.random() < 0.7}
        rows.append((capture, page, at, chosen.choice([200, 206, 304, 304, 404]), headers or None))
    rows += chosen.sample(rows, 40)
    urls = [page and chosen.choice(["http://", "https://", ""]) + page + chosen.choice(["", "#top"]) for _, page, *_ in rows]
    table = spark.createDataFrame([(row[0], url, *row[2:], "x", 1) for row, url in zip(rows, urls, strict=True)], SCHEMA)
    found = [(row["capture_id"], row["outcome"], row["response_id"], row["headers"]) for row in resolve_revisits(table).collect()]
    # Both versions put the headers of a page in their own order.
    ordered = [(*row[:3], row[3] and sorted(row[3].items())) for row in found]
    canonical = [(capture, page and page.removesuffix("/"), at, status, headers) for capture, page, at, status, headers in rows]
    assert sorted(ordered, key=str) == sorted(((*row[:3], row[3] and sorted(row[3].items())) for row in plain(canonical)), key=str)


def test_addresses_and_header_names_in_other_letter_case(spark):
    table = spark.createDataFrame([
        (1, "http://A.example:80/x/", datetime(2024, 1, 1), 200, {"ETag": "a", "Content-Length": "9"}, "", 1),
        (2, "https://a.example/x#top", datetime(2024, 1, 2), 304, {"etag": "W/a", "Content-Length": "0", "Date": "d"}, "", 1),
    ], SCHEMA)
    (found,) = resolve_revisits(table).collect()
    assert (found["response_id"], found["headers"]) == (1, {"etag": "W/a", "content-length": "9", "date": "d"})
    assert resolve_revisits(table.limit(0)).count() == 0
