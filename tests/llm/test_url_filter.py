"""Each capture is judged by the list as it stood at fetch time. All hosts and entries are made up for the tests."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from walletlens.llm.url_filter import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from walletlens.operators.frames import create_small_df


def day(offset):
    return None if offset is None else datetime(2023, 1, 1) + timedelta(offset)


def entries(spark, rows):
    timestamped_rows = [
        (pattern, action, day(start), day(end)) for pattern, action, start, end in rows
    ]
    schema = "pattern STRING, action STRING, effective_at TIMESTAMP_NTZ, expires_at TIMESTAMP_NTZ"
    return create_small_df(spark, timestamped_rows, schema)


def make_captures_df(spark, rows):
    return create_small_df(
        spark,
        [(url, day(time)) for url, time in rows],
        "url STRING, fetched_at TIMESTAMP_NTZ",
    )


def expected_rule_as_of(history, url, time):
    """Replay the blocklist history up to ``time`` and return the most specific matching ``(pattern, action)``."""
    action_by_pattern = {}
    for pattern, action, start, end in sorted(
        history, key=lambda e: (e[2], ACTIONS.index(e[1]), e[3] or 10**9)
    ):
        if start <= time:
            action_by_pattern[pattern] = (
                action if end is None or time < end else "remove"
            )
    host, *path = url.split("/")
    matching_rules = [
        (rule_host.count("."), len(rule_path), pattern, action)
        for pattern, action in action_by_pattern.items()
        for rule_host, *rule_path in [pattern.split("/")]
        if action != "remove"
        and f".{host}".endswith(f".{rule_host}")
        and path[: len(rule_path)] == rule_path
    ]
    return max(matching_rules)[2:] if matching_rules else (None, None)


def test_flags_match_blocklist_replay_without_python_udfs(any_spark, executed_plans):
    rng = random.Random(5)
    hosts = ["hot.example"] * 4 + [
        "a.hot.example",
        "b.a.hot.example",
        "shot.example",
        "other.test",
    ]

    def generate_url():
        return "/".join(
            [
                rng.choice(hosts),
                *rng.choices(["x", "xy"], k=rng.choice([0, 0, 1, 2, 3])),
            ]
        )

    starts = rng.choices(range(1, 60), k=250)
    history = [
        (
            generate_url(),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start, start + 3]),
        )
        for start in starts
    ]
    captures = [(generate_url(), rng.randrange(70)) for _ in range(600)]
    rows = flag_blocked_captures(
        make_captures_df(any_spark, captures), entries(any_spark, history)
    ).collect()
    assert not re.search("Python|Pandas|Arrow", executed_plans())
    expected = [
        (url, day(time), *expected_rule_as_of(history, url, time))
        for url, time in captures
    ]
    assert Counter(
        (row.url, row.fetched_at, row.listed_pattern, row.blocked) for row in rows
    ) == Counter((*fields, action == "block") for *fields, action in expected)


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("https://A.example./news/", "block", 1, None),
        ("a.example/news", "remove", 5, None),
        ("a.example/news", " Block", 8, 10),
        ("a.example/news", "allow", 8, None),
        ("a.example/news", "allow", 12, None),
        *[
            (None, "block", 1, None),
            ("", "block", 1, None),
            ("b.example", None, 1, None),
        ],
        *[
            ("b.example", "ban", 1, None),
            ("b.example", "block", None, None),
            ("b.example", "block", 4, 3),
        ],
    ]
    assert sorted(
        build_validity_intervals(entries(spark, history)).collect(),
        key=lambda row: row.valid_from,
    ) == [
        ("a.example/news", "block", day(1), day(5)),
        ("a.example/news", "block", day(8), day(10)),
        ("a.example/news", "allow", day(12), None),
    ]


def test_handles_edge_case_rows(spark):
    blocklist_df = entries(
        spark,
        [
            (pattern, "block", 0, None)
            for pattern in ("bad.example", "site.test/a b", "[::1]")
        ],
    )
    blocked = [
        *[
            (" HTTPS://user:pw@WWW.Bad.Example.:8080/x?y#z", 0),
            ("bad.example", 1),
            ("bad.example", 1),
        ],
        *[("http://site.test//a%20b/c", 1), ("http://[::1]:80/", 1)],
        ("http://" + "a." * 5000 + "bad.example" + "/b" * 50_000, 1),
    ]
    allowed = [
        *[
            (None, 1),
            ("", 1),
            ("::::", 1),
            ("bad.example", None),
            (None, None),
            ("bad.example", -1),
        ],
        *[
            ("http://bad.example@good.test/", 1),
            ("http://good.test/?bad.example", 1),
            ("site.test/a%zz", 1),
        ],
    ]
    rows = flag_blocked_captures(
        with_conflicting_columns(make_captures_df(spark, blocked + allowed), "Blocked"),
        blocklist_df,
    ).collect()
    assert Counter((row.url, row.fetched_at, row.blocked) for row in rows) == Counter(
        (url, day(time), (url, time) in blocked) for url, time in blocked + allowed
    )
    assert_conflicting_columns_preserved(rows)
    assert (
        flag_blocked_captures(make_captures_df(spark, []), blocklist_df).collect() == []
    )
    unmatched_df = flag_blocked_captures(
        make_captures_df(spark, blocked[:1]), entries(spark, [])
    )
    assert [row.blocked for row in unmatched_df.collect()] == [False]
