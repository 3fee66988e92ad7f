"""Tests for the effective-dated URL blocklist. All hosts and entries are synthetic."""

import random
import re

from tests.support import at, to_multiset, create_df
from tillwatch.llm.urls import apply_url_blocklist, build_validity_intervals

ENTRY_SCHEMA = "pattern string, action string, category string, listed_at timestamp_ntz"
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def test_builds_validity_intervals_from_entries(either_spark):
    entries = [
        ("Bad.example/", "block", "spam", at(1)),
        ("bad.example", "block", "spam", at(1)),
        ("bad.example", "remove", None, at(3)),
        ("bad.example", "remove", None, at(5)),
        ("bad.example", "block", None, at(5)),
        ("never.example", "remove", None, at(1)),
        (None, "block", "spam", at(1)),
        ("bad.example", None, "spam", at(2)),
        ("bad.example", "allow", "spam", None),
    ]
    intervals_df = build_validity_intervals(
        create_df(either_spark, ENTRY_SCHEMA, entries)
    )
    assert to_multiset(
        intervals_df.select("pattern", "category", "valid_from", "valid_to")
    ) == to_multiset(
        [("bad.example", "spam", at(1), at(3)), ("bad.example", None, at(5), None)]
    )


def test_hosts_and_paths_match_only_at_segment_boundaries(spark, capsys):
    entries = [
        (pattern, "block", "spam", at(1))
        for pattern in ("bad.example", "ok.example/a b/c", "[::1]")
    ]
    blocked_by_url = {
        "https://bad.example": True,
        " HTTP://user:x@WWW.Bad.Example.:8080/?q#f": True,
        "bad.example:80/x": True,
        "http://%62ad.example\\@ok.example/": True,
        "http://[::1]:80/": True,
        "http://ok.example//A%20b/c/" + "d/" * 50_000: True,
        "http://ok.example/a%20b/cd": False,
        "http://ok.example/a+b/c": False,
        "http://notbad.example/%zz": False,
        "http://bad.example.org/": False,
        "http://bad.example@ok.example/?bad.example": False,
        "http://" + "a." * 50_000 + "bad.example": False,
        "": False,
        None: False,
    }
    captures_df = create_df(
        spark,
        CAPTURE_SCHEMA,
        [*((url, at(1)) for url in blocked_by_url), ("bad.example", None)] * 2,
    )
    conflicting_columns_df = captures_df.selectExpr(
        "*", "1 AS entry", "2 AS host", "3 AS blocked"
    )
    result_df = apply_url_blocklist(
        conflicting_columns_df, create_df(spark, ENTRY_SCHEMA, entries)
    )
    expected = [
        (url, is_blocked, 1, 2)
        for url, is_blocked in [*blocked_by_url.items(), ("bad.example", False)]
    ]
    assert to_multiset(
        result_df.select("url", "blocked", "entry", "host")
    ) == to_multiset(expected * 2)
    result_df.explain()
    assert not re.search(
        "Python|Pandas|InArrow|NestedLoop|Cartesian", capsys.readouterr().out
    )


def test_matches_point_in_time_replay_for_every_capture(either_spark):
    rng = random.Random(0)
    patterns_by_specificity = [
        "m.a.example/x",
        "m.a.example",
        "a.example/x/y",
        "a.example/x",
        "a.example",
    ]
    entries = [
        (pattern, rng.choice(["block", "allow", "remove"]), None, at(day))
        for pattern in patterns_by_specificity
        for day in sorted(rng.sample(range(3, 30), 6))
    ]
    urls = [
        f"{host}{path}"
        for host in ("a.example", "m.a.example", "b.example")
        for path in ("", "/x", "/x/y/z")
    ]

    def replay_blocklist(url, fetched_at):
        state = {
            pattern: action
            for pattern, action, _, listed_at in entries
            if listed_at <= fetched_at
        }
        active_patterns = [
            pattern
            for pattern in patterns_by_specificity
            if pattern in url and state.get(pattern, "remove") != "remove"
        ]
        return (
            (state[active_patterns[0]] == "block", active_patterns[0])
            if active_patterns
            else (False, None)
        )

    captures = [(url, at(day)) for url in urls for day in range(1, 32)]
    result_df = apply_url_blocklist(
        create_df(either_spark, CAPTURE_SCHEMA, captures),
        create_df(either_spark, ENTRY_SCHEMA, entries),
    )
    assert to_multiset(
        result_df.select("url", "fetched_at", "blocked", "pattern")
    ) == to_multiset((*capture, *replay_blocklist(*capture)) for capture in captures)


def test_handles_empty_entries_or_captures(spark):
    captures = [("a.example", at(1))]
    entries = [("a.example", "block", None, at(1))]
    assert (
        not apply_url_blocklist(
            create_df(spark, CAPTURE_SCHEMA, captures),
            create_df(spark, ENTRY_SCHEMA, []),
        )
        .first()
        .blocked
    )
    assert apply_url_blocklist(
        create_df(spark, CAPTURE_SCHEMA, []), create_df(spark, ENTRY_SCHEMA, entries)
    ).isEmpty()
