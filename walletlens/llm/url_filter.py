"""Point-in-time matching of captured pages against a URL blocklist, as of each page's fetch time.

The blocklist is a table of timestamped entries with ``pattern``, ``action``, ``effective_at`` and ``expires_at``. A
pattern is a host, which also matches its subdomains, optionally followed by whole path segments, as in
``example.org/forum``. The ``block`` and ``allow`` actions apply from ``effective_at`` until the pattern's next entry
or their own expiry, if any; ``remove`` only ends the previous entry. Timestamps are timezone-naive UTC.

Both the validity intervals and the as-of join use running aggregates over sorted range partitions. A skewed host with
a third of all captures or entries is thus spread over many tasks, and no capture is joined to a pattern's full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.llm.rows import column, bind_once
from walletlens.operators.grouping import Measure
from walletlens.operators.joins import lookup_join
from walletlens.operators.running import with_running_aggregates
from walletlens.workspace import (
    SizedFrame,
    get_shuffle_partitions,
    write_out,
    write_and_count,
)

# In ascending priority. Among entries with the same pattern and timestamp, the highest priority takes precedence.
ACTIONS = ("remove", "allow", "block")

_RESULT_COLUMNS = ("blocked", "listed_pattern", "listed_from", "listed_until")

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2) without query or fragment.
_URL_REGEX = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the ``pattern``, ``action``, ``valid_from`` and ``valid_to`` of each entry's validity interval.

    Intervals include ``valid_from`` and exclude ``valid_to``, which is null if open-ended. A pattern's intervals never
    overlap. Entries without a host, an effective time or a known action are ignored. For the same pattern and
    timestamp, the precedence is ``block``, then ``allow``, then ``remove``, with ties broken by the latest expiry.
    """
    priority = F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action")))
    expiry = F.col("expires_at").try_cast("timestamp_ntz")
    start = F.col("effective_at").try_cast("timestamp_ntz")
    entry = F.struct(
        priority.alias("strength"), expiry.isNull().alias("lasts"), expiry.alias("end")
    )
    changes = (
        entries.filter(
            (priority > 0)
            & start.isNotNull()
            & (F.size(_host_labels(F.col("pattern"))) > 0)
        )
        .groupBy(
            _build_pattern(
                _host_labels(F.col("pattern")), _path_segments(F.col("pattern"))
            ).alias("pattern"),
            start.alias("valid_from"),
        )
        .agg(F.max(entry).alias("entry"))
    )
    valid_from_desc = "TIMESTAMP_NTZ '1970-01-01' - valid_from"
    return (
        _with_pattern_running_aggregate(
            write_and_count(changes),
            [valid_from_desc],
            Measure("next_change", "min", "valid_from"),
        )
        .select(
            "pattern",
            F.element_at(
                F.lit(list(ACTIONS)), F.col("entry.strength").cast("int")
            ).alias("action"),
            "valid_from",
            F.least("next_change", "entry.end").alias("valid_to"),
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` and the matching entry's ``listed_pattern``, ``listed_from`` and ``listed_until`` to each capture.

    Among entries valid at fetch time, the longest host takes precedence, then the longest path, so a more specific
    ``allow`` can override a ``block``. Scheme, user, port, query and host case are ignored. If no entry matches, as for
    a null, empty or malformed URL or a null fetch time, the capture is not blocked and the other three columns are
    null. URLs may be of any length, duplicate rows are kept, and either table may be empty. Other columns pass through
    unchanged, except that any with the same name as an output column is replaced.
    """
    passthrough_cols = [
        name for name in captures.columns if name.lower() not in _RESULT_COLUMNS
    ]
    fetch_key = F.struct(
        column(url_col).alias("url"),
        column(time_col).try_cast("timestamp_ntz").alias("time"),
    )
    keyed = captures.select(
        fetch_key.alias("fetch"), F.struct(*map(column, passthrough_cols)).alias("row")
    )
    matches = write_and_count(
        _match_most_specific_entries(
            keyed.select("fetch").distinct(),
            write_out(build_validity_intervals(entries)),
        )
    )
    return lookup_join(keyed, matches, ["fetch"], "CAST(row AS STRING)").selectExpr(
        "row.*",
        "entry.action <=> 'block' AS blocked",
        "entry.pattern AS listed_pattern",
        "entry.valid_from AS listed_from",
        "entry.valid_to AS listed_until",
    )


def _match_most_specific_entries(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each fetch to the most specific interval that matches its URL and contains its fetch time."""
    pattern = F.col("pattern")
    host_depth = F.size(_host_labels(pattern))
    path_depth = F.size(F.split(pattern, "/")) - 1
    listed_patterns = write_and_count(intervals.select("pattern").distinct())
    max_host_depth, max_path_depth = listed_patterns.frame.agg(
        F.max(host_depth), F.max(path_depth)
    ).first()
    candidates = _candidate_patterns(
        F.col("fetch.url"), max_host_depth or 1, max_path_depth or 0
    )
    probes = fetches.filter("fetch.time IS NOT NULL").select(
        "fetch", "fetch.time", F.explode(candidates).alias("pattern")
    )

    interval_starts = intervals.selectExpr(
        "pattern",
        "valid_from AS time",
        "struct(valid_from, valid_to, action, pattern) AS opened",
    )
    matched_probes = lookup_join(probes, listed_patterns, ["pattern"], "fetch", "inner")
    timeline = matched_probes.unionByName(interval_starts, allowMissingColumns=True)
    # Interval rows have a null URL, so they sort before fetches with the same timestamp.
    return (
        _with_pattern_running_aggregate(
            write_and_count(timeline),
            ["time", "fetch.url"],
            Measure("latest", "max", "opened"),
        )
        .filter(
            "fetch IS NOT NULL AND latest IS NOT NULL AND (latest.valid_to IS NULL OR time < latest.valid_to)"
        )
        .groupBy("fetch")
        .agg(F.max_by("latest", F.struct(host_depth, path_depth)).alias("entry"))
    )


def _with_pattern_running_aggregate(
    events: SizedFrame, order_by: list[str], measure: Measure
) -> DataFrame:
    num_partitions = get_shuffle_partitions(events.frame.sparkSession)
    return with_running_aggregates(
        events, ["pattern"], order_by, [measure], least_ranges=num_partitions
    ).frame


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_REGEX, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    path = F.rtrim(F.regexp_extract(url, _URL_REGEX, 2))
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    return F.array_remove(F.split(decoded, r"[/\\]"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _candidate_patterns(
    url: Column, max_host_depth: int, max_path_depth: int
) -> Column:
    """Return every combination of a URL's host suffixes and path prefixes, up to the blocklist's maximum depths."""

    def combine(labels: Column, segments: Column) -> Column:
        hosts = F.transform(
            F.slice(labels, 1, max_host_depth),
            lambda _, i: F.slice(labels, -i - 1, i + 1),
        )
        depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_path_depth)))
        paths = F.transform(depths, lambda depth: F.slice(segments, 1, depth))
        return F.flatten(
            F.transform(
                hosts,
                lambda host: F.transform(
                    paths, lambda path: _build_pattern(host, path)
                ),
            )
        )

    return bind_once(
        _host_labels(url),
        lambda labels: bind_once(
            _path_segments(url), lambda segments: combine(labels, segments)
        ),
    )
