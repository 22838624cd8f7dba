"""Test the temporal join of URL rules against a per-capture reference. All sites are fictional."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from stowline.llm.url_filter import (
    ACTIONS,
    SCOPES,
    apply_url_rules,
    build_validity_intervals,
)
from stowline.operators.frames import literal_frame
from tests.support.data import assert_same_rows, rows_of

ENTRY_SCHEMA = """scope string, pattern string, action string,
    effective_at timestamp, expires_at timestamp"""


def day(number):
    return (
        None
        if number is None
        else datetime(1969, 11, 1, tzinfo=UTC) + timedelta(number)
    )


def make_entries_df(spark, rows):
    columns = "scope", "pattern", "action", "effective_at", "expires_at"
    records = [dict(zip(columns, (*row[:3], *map(day, row[3:])))) for row in rows]
    return literal_frame(spark, records, ENTRY_SCHEMA)


def make_captures_df(spark, rows):
    records = [
        {"url": url, "moment": number, "fetched_at": day(number)}
        for url, number in rows
    ]
    return literal_frame(
        spark, records, "url string, moment long, fetched_at timestamp"
    )


def pattern_matches(scope, pattern, host, path):
    return {
        "domain": f".{host}".endswith(f".{pattern}"),
        "host": host == pattern,
        "path": f"{host}{path}/".startswith(f"{pattern}/"),
        "url": host + path == pattern,
    }[scope]


def reference_verdict(entries, host, path, fetch_day):
    latest_actions = {}
    for scope, pattern, action, start, end in sorted(
        entries,
        key=lambda entry: (
            entry[3],
            ACTIONS.index(entry[2]),
            entry[4] is None,
            entry[4],
        ),
    ):
        if start <= fetch_day and pattern_matches(scope, pattern, host, path):
            is_expired = end is not None and end <= fetch_day
            latest_actions[SCOPES.index(scope), len(pattern), pattern] = (
                "remove" if is_expired else action
            )
    active_rules = [
        (rule, action) for rule, action in latest_actions.items() if action != "remove"
    ]
    (*_, pattern), action = max(active_rules, default=([None], None))
    return action == "block", pattern


def test_verdicts_match_point_in_time_reference(spark):
    rng = random.Random(8)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = []
    for _ in range(90):
        scope = rng.choice(SCOPES)
        start = rng.randrange(0, 200, 10)
        pattern = rng.choice(hosts) + (
            rng.choice(paths) if scope in ("path", "url") else ""
        )
        end = rng.choice([None, start + rng.randrange(-10, 90, 10)])
        entries.append((scope, pattern, rng.choice(ACTIONS), start, end))
    fetches = [
        tuple(map(rng.choice, (hosts, paths, range(-5, 260, 5)))) for _ in range(900)
    ]
    captures_df = make_captures_df(
        spark, [(f"https://{host}{path}", t) for host, path, t in fetches]
    )
    result_df = apply_url_rules(
        captures_df, make_entries_df(spark, entries + entries[:9])
    )
    expected = [
        (f"https://{h}{p}", t, *reference_verdict(entries, h, p, t))
        for h, p, t in fetches
    ]
    assert_same_rows(
        rows_of(result_df.select("url", "moment", "blocked", "rule.pattern")), expected
    )


def test_handles_skewed_pattern_and_timestamp(spark):
    """A naive range join of captures and intervals would need billions of comparisons."""
    entries_df = spark.range(50_000).selectExpr(
        "'domain' AS scope",
        "'a.test' AS pattern",
        "if(id % 3 = 0, 'block', 'allow') AS action",
        "timestamp_seconds(2 * id) AS effective_at",
        "timestamp(NULL) AS expires_at",
    )
    captures_df = spark.range(100_000).selectExpr(
        "concat('https://a.test/', id) AS url",
        "greatest(id, 49998) AS second",
        "timestamp_seconds(second) AS fetched_at",
    )
    is_correct = F.expr(
        "blocked = (second DIV 2 % 3 = 0) AND unix_seconds(rule.valid_from) = second DIV 2 * 2"
    )
    result_df = apply_url_rules(captures_df, entries_df)
    assert rows_of(result_df.groupBy(is_correct).count()) == [(True, 100_000)]


def test_builds_disjoint_intervals_and_ignores_invalid_entries(spark):
    history = [
        ("block", 0, None),
        ("remove", 5, None),
        ("allow", 90, None),
        ("block", 90, 95),
    ]
    invalid_entries = [
        ("host", None, "block", 1),
        ("host", "a.test", "ban", 2),
        (None, "a", "block", 3),
    ]
    entries = [("host", "WWW.A.test.", *change) for change in history] + [
        ("host", "a.test", "allow")
    ]
    intervals = (
        build_validity_intervals(make_entries_df(spark, entries + invalid_entries))
        .toArrow()
        .to_pylist()
    )
    expected = [
        ("host", "a.test", "block", day(start), day(start + 5)) for start in (0, 90)
    ]
    assert_same_rows([tuple(row.values()) for row in intervals], expected)


def test_normalizes_urls_and_retains_edge_case_captures(spark):
    blocked_urls = [
        "HTTP://user:word@WWW.A.Test.:8080//forum/x?y=1#z",
        " a.test/forum ",
        "//a.test/forum/?",
        "https://a.test/forum" + "/x" * 50_000,
    ]
    allowed_urls = [
        "https://a.test/Forum",
        "https://a.test@b.test/forum",
        "https://b.test/?a.test/forum",
    ]
    allowed_urls += [None, "", "not a url", "http://", "http://[::1]/forum"]
    rows = [(url, 1) for url in blocked_urls * 2 + allowed_urls] + [
        (blocked_urls[0], None)
    ]
    captures_df = make_captures_df(spark, rows).withColumns(
        {"rule": F.lit(1), "given": F.lit("mine")}
    )
    entries_df = make_entries_df(spark, [("path", "https://a.test/forum/", "block", 0)])
    result_df = apply_url_rules(captures_df, entries_df).select(
        "url", "moment", "given", "blocked"
    )
    assert_same_rows(
        rows_of(result_df),
        [(url, t, "mine", url in blocked_urls and t == 1) for url, t in rows],
    )
    assert apply_url_rules(captures_df, entries_df.limit(0)).filter(
        "NOT blocked"
    ).count() == len(rows)
    assert apply_url_rules(captures_df.limit(0), entries_df).isEmpty()
