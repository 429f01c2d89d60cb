"""As-of joins on log position.

Both sides are unioned into one timeline, which avoids joining a row to every version of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.toolkit.timeline import Timeline, following, previous


def join_nearest(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    row_id: str,
    *,
    forward: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Add a `match` struct to every row: the latest version at or before its `pos`, or null.

    With `forward`, match the first version strictly after `pos` instead. Both sides must contain
    `keys` and `pos`, and `versions` must be unique on them; null keys never match. `row_id` lets
    many rows at one position, such as a snapshot, be split across tasks. `distinct` also
    deduplicates both sides. The inputs are read more than once, so materialize them first if they
    are expensive to compute.
    """
    probes = rows.withColumn("_tie", F.xxhash64(row_id))
    payload = F.struct(*[column for column in versions.columns if column not in keys])
    candidates = versions.dropna(subset=list(keys)).select(
        *keys, "pos", payload.alias("match")
    )
    # Versions have a null tiebreaker, so they sort before rows at the same position.
    combined = probes.unionByName(candidates, allowMissingColumns=True)
    timeline = Timeline.of(combined, keys, "pos", "_tie")
    scan_fn = following if forward else previous
    matched = timeline.scan(
        timeline.distinct(combined) if distinct else combined,
        match=scan_fn(F.col("match")),
    )
    return matched.where(F.col("_tie").isNotNull()).select(*rows.columns, "match")
