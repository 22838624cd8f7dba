"""Point-in-time filtering of web captures against the URL blocklist and allowlist at fetch time.

The lists are stored as a log of timestamped *entries* with these columns:

- ``scope`` and ``pattern``: a ``domain`` including its subdomains, an exact ``host``, a ``path``
  including its subpaths (``example.org/forum``), or an exact ``url``.
- ``action``: ``block``, ``allow``, or ``remove`` to take the pattern off the list.
- ``effective_at``, and ``expires_at``, which is null for an entry that never expires.

An entry is valid from ``effective_at`` until it expires or the pattern's next entry supersedes it.
For entries with the same timestamp, precedence is ``block``, then ``allow``, then ``remove``, and
remaining ties go to the later expiry. Entries with no ``effective_at``, an unparseable pattern, or
an unknown scope or action are ignored.

URLs and patterns are normalized before matching: the host is lowercased, and the scheme, user info,
port, fragment, a leading ``www.`` and trailing or repeated slashes are removed.

The as-of join sorts each pattern's intervals and captures into one timeline, where each capture
takes the most recently started interval. This keeps the work linear even under heavy skew, such as
one pattern having a third of the entries and a third of the captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.frames import lookup_join, union_all
from stowline.operators.ordered import (
    max_before,
    min_after,
    with_grouped_running_aggregates,
)
from stowline.scratch import materialize

# Both are ordered from lowest to highest precedence.
SCOPES = ("domain", "host", "path", "url")
ACTIONS = ("remove", "allow", "block")
RULE_KEY = ("scope", "pattern")
# A timeline is split into slices if it exceeds both this and the average shuffle partition size.
MIN_SLICE_ROWS = 256

# Captures the host, path and query of a URL, with or without a scheme.
URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#\\]*@)?(\[[^\]/]*\]|[^\s/?#:\\]*)(?::\d*)?"
    r"([/\\][^?#]*)?(\?[^#]*)?(?:#|\s*$)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return non-overlapping validity intervals and their ``action`` per ``scope`` and ``pattern``.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for an open-ended interval.
    """
    host, path, query = _parse_url(F.col("pattern"))
    scope = F.col("scope")
    pattern = F.when(scope == "url", F.concat(host, path, query))
    pattern = pattern.when(scope == "path", F.concat(host, path)).otherwise(host)
    normalized = entries.filter(
        scope.isin(*SCOPES) & F.col("action").isin(*ACTIONS)
    ).select(
        "scope",
        pattern.alias("pattern"),
        "action",
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        F.col("expires_at").cast("timestamp"),
    )
    precedence = F.struct(
        _position_in("action", ACTIONS), F.isnull("expires_at"), "expires_at", "action"
    )
    normalized = normalized.dropna(subset=["pattern", "valid_from"])
    changes = normalized.groupBy(*RULE_KEY, "valid_from").agg(
        F.max(precedence).alias("entry")
    )
    changes = with_grouped_running_aggregates(
        changes,
        RULE_KEY,
        ["valid_from"],
        MIN_SLICE_ROWS,
        replaced_at=min_after("valid_from"),
    )
    valid_to = F.least("replaced_at", "entry.expires_at").alias("valid_to")
    intervals = changes.select(*RULE_KEY, "entry.action", "valid_from", valid_to)
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Set ``blocked`` and ``rule`` on every row of ``captures`` (``url``, ``fetched_at``).

    ``rule`` is the interval that applied, or null. Among rules active at fetch time, the most
    specific scope takes precedence, then the longest pattern. A capture with no timestamp or an
    unparseable URL matches no rule and is not blocked.
    """
    intervals = materialize(build_validity_intervals(entries))
    fetch_time = F.col("fetched_at").cast("timestamp")
    fetches = captures.select("url", fetch_time.alias("moment")).dropna().distinct()
    active_rules = _join_active_intervals(
        _expand_candidate_patterns(fetches, intervals), intervals
    )

    rule = F.struct(*RULE_KEY, "action", "valid_from", "valid_to")
    specificity = F.struct(_position_in("scope", SCOPES), F.length("pattern"))
    best_matches = active_rules.groupBy("url", "moment").agg(
        F.max_by(rule, specificity).alias("rule")
    )
    input_df = captures.drop("rule", "blocked")
    keyed_df = input_df.select(
        "url", fetch_time.alias("moment"), F.struct("*").alias("given")
    )
    blocked = F.col("rule.action").eqNullSafe("block").alias("blocked")
    return lookup_join(keyed_df, best_matches, ["url", "moment"]).select(
        "given.*", blocked, "rule"
    )


def _join_active_intervals(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to its pattern's interval at fetch time, dropping unmatched rows."""
    matched = lookup_join(
        candidates, intervals.select(*RULE_KEY).distinct(), RULE_KEY, "left_semi"
    )
    interval = F.struct("valid_from", "valid_to", "action").alias("opens")
    start_events = intervals.select(
        *RULE_KEY, F.col("valid_from").alias("moment"), interval
    )
    # Start events have a null ``turn``, so they sort before fetches with the same timestamp. The
    # tiebreaker also lets those fetches be split across slices.
    timeline = union_all([matched.withColumn("turn", F.xxhash64("url")), start_events])
    timeline = with_grouped_running_aggregates(
        timeline,
        RULE_KEY,
        ["moment", "turn"],
        MIN_SLICE_ROWS,
        latest=max_before("opens"),
    )
    fetches = timeline.filter("opens IS NULL").select(
        "url", "moment", *RULE_KEY, "latest.*"
    )
    return fetches.filter(
        "valid_from <= moment AND (valid_to IS NULL OR moment < valid_to)"
    )


def _expand_candidate_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each fetch into every pattern that could match it, up to the maximum rule depth."""
    max_depth_expr = F.max(F.size(F.split("pattern", "[./]")))
    max_depth = (
        intervals.filter(F.col("scope") != "url").agg(max_depth_expr).first()[0] or 1
    )
    url_parts = dict(zip(("host", "path", "query"), _parse_url(F.col("url"))))
    fetches = fetches.withColumns(url_parts).filter("host IS NOT NULL")
    fetches = fetches.withColumns(
        {
            "labels": F.split("host", r"\."),
            "steps": F.split(F.concat("host", "path"), "/"),
        }
    )

    def depth_range(array_col: str) -> Column:
        return F.sequence(F.lit(1), F.least(F.size(array_col), F.lit(max_depth)))

    def rule_key(scope: str, pattern: Column) -> Column:
        return F.struct(F.lit(scope).alias("scope"), pattern.alias("pattern"))

    def domain_key(depth: Column) -> Column:
        return rule_key("domain", F.array_join(F.slice("labels", -depth, depth), "."))

    def path_key(depth: Column) -> Column:
        return rule_key("path", F.array_join(F.slice("steps", 1, depth), "/"))

    exact_keys = F.array(
        rule_key("host", F.col("host")),
        rule_key("url", F.concat("host", "path", "query")),
    )
    ancestor_keys = F.transform(depth_range("labels"), domain_key), F.transform(
        depth_range("steps"), path_key
    )
    return fetches.select(
        "url", "moment", F.inline(F.concat(*ancestor_keys, exact_keys))
    )


def _parse_url(url: Column) -> tuple[Column, Column, Column]:
    """Return the normalized host (null if missing), path and query."""
    host, path, query = (
        F.regexp_extract(url, URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.nullif(
        F.regexp_replace(F.lower(host), r"^www\.(?=.*\.[^.])|\.$", ""), F.lit("")
    )
    path = F.regexp_replace(F.regexp_replace(F.rtrim(path), r"[/\\]+", "/"), "/$", "")
    return host, path, F.regexp_replace(F.rtrim(query), r"^\?$", "")


def _position_in(column: str, values: tuple[str, ...]) -> Column:
    return F.array_position(F.array(*map(F.lit, values)), F.col(column))
