"""Filter captured URLs against the blocklists and allowlists in effect at fetch time.

The lookup is point-in-time because domains change owners and lists get corrected, so the current
lists do not apply to older captures.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.toolkit.asof import join_nearest
from rowtide.toolkit.keyed import latest_by
from rowtide.toolkit.scratch import materialize, materialize_all
from rowtide.toolkit.skew import skew_join
from rowtide.toolkit.timeline import Timeline, following

# Ordered from lowest to highest precedence.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)*+"
    r"(\[[^\]]*+\]|[^/?#:\s]*+)(?::[0-9]*+)?([^?#\s]*+)"
)
_MAX_TIMESTAMP_US = 2**63 - 1
_LISTING_KEY = ["rule", "list_name"]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries to (`rule`, `list_name`, `action`, `valid_from`, `valid_to`).

    `entries` has `list_name`, `rule` (a domain with an optional path), `action` (one of `ACTIONS`),
    `dated_at` and `expires_at`. An entry is valid from its date until it expires or is superseded
    by a newer entry for the same rule and list. `valid_to` is exclusive, and null if open-ended.
    Ties on date go to the strictest action, then the latest expiry. Entries without a domain, a
    date or a known action are dropped, and a null `list_name` defaults to "".
    """
    labels, segments = _parse_url(F.col("rule"))
    valid_entries = entries.select(
        _format_rule(labels, segments).alias("rule"),
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        _micros("dated_at").alias("since"),
        F.coalesce(_micros("expires_at"), F.lit(_MAX_TIMESTAMP_US)).alias("until"),
        "action",
        _precedence(F.col("action")).alias("precedence"),
    ).where("rule RLIKE '^[^/]' AND since IS NOT NULL AND precedence > 0")
    events = materialize(
        latest_by(valid_entries, [*_LISTING_KEY, "since"], "precedence", "until")
    )

    events = Timeline.of(events, _LISTING_KEY, "since").scan(
        events, next=following(F.col("since"))
    )
    end = F.least("until", "next")
    return events.where((F.col("action") != "remove") & (F.col("since") < end)).select(
        *_LISTING_KEY,
        "action",
        F.timestamp_micros("since").alias("valid_from"),
        F.timestamp_micros(F.nullif(end, F.lit(_MAX_TIMESTAMP_US))).alias("valid_to"),
    )


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture's `page_id`, `url`, `fetched_at`, `blocked` flag and matching entry.

    A rule matches its domain and all subdomains, and its path as a prefix of whole segments.
    Scheme, credentials, port, query, fragment and host case are ignored. Among the
    `validity_intervals` active at `fetched_at`, the longest domain wins, then the longest path.
    Ties go to a block, then to the alphabetically last list. If nothing matches, as for a null URL
    or fetch time, the capture is not blocked and `rule`, `list_name`, `action`, `valid_from` and
    `valid_to` are null. Every input row is preserved, including duplicates.
    """
    intervals = materialize(
        validity_intervals(entries).withColumn("pos", _micros("valid_from"))
    )
    captures = captures.select(
        "page_id", "url", "fetched_at", _micros("fetched_at").alias("pos")
    )
    fetches, listings = materialize_all(
        captures.select("url", "pos").dropna().distinct(),
        intervals.select(_LISTING_KEY).distinct(),
    )
    candidates = materialize(
        skew_join(_with_candidate_rules(fetches, listings), listings, ["rule"])
    )

    is_expired = F.col("pos") >= _micros("match.valid_to")
    active = join_nearest(candidates, intervals, _LISTING_KEY, "url")
    active = active.where(F.col("match").isNotNull() & ~is_expired.eqNullSafe(True))
    entry_cols = [*_LISTING_KEY, "match.action", "match.valid_from", "match.valid_to"]
    priority = F.struct("depth", _precedence(F.col("match.action")), "list_name")
    best_matches = active.groupBy("url", "pos").agg(
        F.max_by(F.struct(*entry_cols), priority).alias("entry")
    )

    joined = skew_join(captures, materialize(best_matches), ["url", "pos"], "left")
    is_blocked = F.col("entry.action").eqNullSafe("block").alias("blocked")
    return joined.select("page_id", "url", "fetched_at", is_blocked, "entry.*")


def _with_candidate_rules(fetches: DataFrame, listings: DataFrame) -> DataFrame:
    """Explode each fetch into every `rule` that could match, up to the maximum listed `depth`."""
    max_depth = listings.agg(
        *[F.max(F.size(part)) for part in _parse_url(F.col("rule"))]
    ).first()
    labels, segments = _parse_url(F.col("url"))

    def explode_lengths(array_col: str, max_length: int | None) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.least(F.size(array_col), F.lit(max_length or 0)))
        )

    candidates = (
        fetches.withColumns({"labels": labels, "segments": segments})
        .withColumn("n_labels", explode_lengths("labels", max_depth[0]))
        .where("n_labels > 0")
        .withColumn("n_segments", explode_lengths("segments", max_depth[1]))
    )
    domain = F.slice("labels", -F.col("n_labels"), F.col("n_labels"))
    rule = _format_rule(domain, F.slice("segments", 1, F.col("n_segments")))
    depth = F.struct("n_labels", "n_segments")
    return candidates.select("url", "pos", rule.alias("rule"), depth.alias("depth"))


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return F.array_remove(F.split(F.lower(host), r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _format_rule(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _precedence(action: Column) -> Column:
    return F.array_position(F.lit(list(ACTIONS)), action)


def _micros(col_name: str) -> Column:
    return F.unix_micros(F.col(col_name).cast("timestamp"))
