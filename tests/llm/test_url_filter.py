"""All URLs and filter lists in these tests are synthetic."""

from collections import Counter
from random import Random

from rowtide.llm.url_filter import ACTIONS, filter_urls, validity_intervals
from tests.llm.support import collect_row_counts
from tests.support import timestamp_at, make_df, collect_rows

ENTRIES_SCHEMA = "list_name string, rule string, action string, dated_at timestamp, expires_at timestamp"
# The last three columns collide with column names used by the operator.
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp, rule string, pos int, blocked string"


def day(offset: int | None):
    return None if offset is None else timestamp_at(days=offset)


def make_url_lists(spark, entries):
    rows = [
        (*fields, day(start_day), day(expiry_day))
        for *fields, start_day, expiry_day in entries
    ]
    return make_df(spark, ENTRIES_SCHEMA, rows)


def run_url_filter(spark, captures, entries):
    captures_df = make_df(
        spark,
        CAPTURES_SCHEMA,
        [(page_id, url, day(fetch_day)) for page_id, url, fetch_day in captures],
    )
    return filter_urls(captures_df, make_url_lists(spark, entries))


def test_entries_are_valid_until_expired_or_superseded(spark):
    entries = [
        ("ads", "A.test", "block", 1, None),
        ("ads", "a.test.", "remove", 3, None),
        ("ads", "a.test", "block", 5, 6),
        ("ads", "a.test", "block", 8, 20),
        ("ads", "a.test", "allow", 9, None),
        ("ads", "a.test", "remove", 9, None),
        (None, "https://a.test/x/", "block", 2, None),
        ("ads", "b.test", "block", 4, 4),
        ("ads", None, "block", 1, None),
        ("ads", "/x", "block", 1, None),
        ("ads", "a.test", "ban", 2, None),
        ("ads", "a.test", None, 2, None),
        ("ads", "a.test", "block", None, None),
    ]
    day_exprs = [
        f"(unix_seconds({column}) - 1740960000) div 86400"
        for column in ("valid_from", "valid_to")
    ]
    intervals = validity_intervals(make_url_lists(spark, entries * 2))
    assert collect_rows(
        intervals.selectExpr("rule", "list_name", *day_exprs, "action")
    ) == [
        ("a.test", "ads", 1, 3, "block"),
        ("a.test", "ads", 5, 6, "block"),
        ("a.test", "ads", 8, 9, "block"),
        ("a.test", "ads", 9, None, "allow"),
        ("a.test/x", "", 2, None, "block"),
    ]


def test_applies_most_specific_rule_as_of_fetch_time(spark):
    entries = [
        ("ads", "bad.test", "block", 2, 8),
        ("ads", "bad.test/news", "allow", 4, 6),
        ("kids", "tie.test", "allow", 0, None),
        ("adult", "tie.test", "block", 1, None),
    ]
    cases = [
        ("http://bad.test", 1, False),
        ("http://bad.test", 2, True),
        ("http://bad.test", 8, False),
        ("HTTPS://name:word@WWW.Bad.Test.:8443/a?b=c#d", 3, True),
        ("bad.test/news/1", 3, True),
        ("bad.test/news/1", 4, False),
        ("bad.test/news/1", 6, True),
        ("bad.test/newsletter", 4, True),
        ("http://notbad.test/bad.test?bad.test", 3, False),
        ("http://bad.test@good.test/", 3, False),
        ("http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 3, True),
        ("http://tie.test", 5, True),
        ("http://bad.test", None, False),
        (None, 3, False),
        ("", 3, False),
    ]
    captures = [
        (page_id or None, url, fetch_day)
        for page_id, (url, fetch_day, _) in enumerate(cases)
    ]
    assert collect_row_counts(
        run_url_filter(spark, captures * 2, entries), "page_id", "blocked"
    ) == Counter(
        [(page_id or None, blocked) for page_id, (*_, blocked) in enumerate(cases)] * 2
    )


def test_skewed_host_with_long_history_matches_brute_force(strained):
    rng = Random(0)
    hosts = ["hot.test"] * 6 + ["m.hot.test", "a.test", "b.test"]
    paths = ["", "", "/x", "/x/y", "/z"]
    entries = [
        (rng.choice("pq"), rng.choice(hosts) + rng.choice(paths), rng.choice(ACTIONS))
        + (start_day, rng.choice([None, start_day + 9]))
        for start_day in sorted(rng.sample(range(400), 300))
    ]
    captures = [
        (page_id, rng.choice(hosts) + rng.choice(paths), rng.randrange(420))
        for page_id in range(900)
    ]

    def find_best_match(url: str, fetch_day: int) -> tuple:
        host, *path = url.split("/")
        latest_entries = {
            entry[:2]: entry for entry in entries if entry[3] <= fetch_day
        }
        candidates = [(0, 0, False, None, None)]
        for list_name, rule, action, _, expiry_day in latest_entries.values():
            domain, *prefix = rule.split("/")
            matches = (
                f".{host}".endswith(f".{domain}") and path[: len(prefix)] == prefix
            )
            if (
                matches
                and action != "remove"
                and (expiry_day is None or fetch_day < expiry_day)
            ):
                candidates.append(
                    (len(domain), len(prefix), action == "block", list_name, rule)
                )
        return max(candidates)[2:]

    actual = collect_row_counts(
        run_url_filter(strained, captures, entries),
        "page_id",
        "blocked",
        "list_name",
        "rule",
    )
    assert actual == Counter(
        (page_id, *find_best_match(url, fetch_day))
        for page_id, url, fetch_day in captures
    )


def test_handles_empty_inputs(spark):
    assert collect_rows(
        run_url_filter(spark, [(1, "a.test", 1)], []), "page_id", "blocked"
    ) == [(1, False)]
    assert not run_url_filter(
        spark, [], [("ads", "a.test", "block", 1, None)]
    ).collect()
