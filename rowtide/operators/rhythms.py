"""Traffic seasonality, such as hour-of-day or day-of-week patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.search import array_literal


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def smooth_seasonality(
    df: DataFrame, counts_column: str, num_buckets: int, prior_records: int
) -> Column:
    """Smooth each row's array of per-bucket counts towards the distribution across all rows.

    Each row's total is preserved. The global distribution acts as a prior worth `prior_records`
    records, so it dominates for low-traffic rows and has little effect on high-traffic rows.
    """
    totals = df.agg(
        *[F.zeroifnull(F.sum(F.col(counts_column)[i])) for i in range(num_buckets)]
    ).first()
    prior_shares = array_literal(
        [count / max(sum(totals), 1) for count in totals], "double"
    )
    weight = array_sum(counts_column) / (array_sum(counts_column) + prior_records)
    return F.zip_with(
        counts_column,
        prior_shares,
        lambda count, share: (count + prior_records * share) * weight,
    )
