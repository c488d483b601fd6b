"""Column expressions for review labels, rounding, time parts and statistics.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation. Nothing reads the session time
zone: calendar parts are computed from the epoch in UTC, so results do not
depend on the machine or session that runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating-based sentiment labels.
SENTIMENT_LABELS = ("Positive", "Neutral", "Negative")

# Purchase-type labels: verified first, everything else second.
CUSTOMER_TYPES = ("Verified Purchase", "Non-Verified Purchase")

# Review-length buckets as (exclusive upper bound in characters, label), from
# shortest to longest; the last bucket has no upper bound.
LENGTH_BUCKETS = (
    (50, "Very Short (<50)"),
    (200, "Short (50-199)"),
    (500, "Medium (200-499)"),
    (1000, "Long (500-999)"),
    (None, "Very Long (1000+)"),
)

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round to ``scale`` decimals, halves away from zero.

    Spark's ``round`` works on the shortest decimal form of a double with
    HALF_UP, so a mean of 23/40 gives 0.58, as the exact fraction would.
    """
    return F.round(_col(c), scale)


def mean(c: Column | str, scale: int = 2) -> Column:
    """Mean of the non-null values, rounded half away from zero."""
    return round_half_up(F.avg(_col(c)), scale)


def review_count() -> Column:
    """Rows in the group, nulls and repeats included."""
    return F.count(F.lit(1)).alias("review_count")


def is_valid_rating(rating: Column | str = "rating") -> Column:
    """True for ratings from 1 to 5 inclusive; NaN is false and null gives
    null, which ``where`` and ``count_if`` treat as failing.

    NaN sorts above every number in Spark, so ``between`` rejects it. The
    plain comparison lets Spark push the range into the Parquet scan.
    """
    return _col(rating).between(1, 5)


def is_nonblank_text(text: Column | str = "text") -> Column:
    """True when the text has something besides U+0020 spaces at its ends;
    null text gives null, which ``where`` and ``count_if`` treat as failing.

    Spark's ``trim`` strips only the plain space, so a tab, a newline or a
    no-break space counts as text.
    """
    return F.trim(_col(text)) != F.lit("")


def epoch_millis_to_timestamp(millis: Column | str = "timestamp") -> Column:
    """Epoch milliseconds to a timestamp in whole seconds.

    The division truncates toward zero, as integral division does, so the
    fraction of a second is dropped rather than rounded.
    """
    return F.timestamp_seconds(F.call_function("div", _col(millis), F.lit(1000)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    seconds = F.unix_seconds(_col(ts))
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def sentiment(rating: Column | str = "rating") -> Column:
    """Positive for 4 and up, Neutral for exactly 3, Negative otherwise.

    The last branch catches everything else, so 3.5 and null are Negative.
    """
    r = _col(rating)
    positive, neutral, negative = SENTIMENT_LABELS
    return F.when(r >= 4, positive).when(r == 3, neutral).otherwise(negative)


def customer_type(flag: Column | str = "verified_purchase") -> Column:
    """Verified when the flag, as lower-case text, is 'true'; otherwise not.

    Works for boolean and text flags alike: null, '1' and 'yes' are not
    verified.
    """
    verified, other = CUSTOMER_TYPES
    text = F.lower(_col(flag).cast("string"))
    return F.when(text == "true", verified).otherwise(other)


def length_category(length: Column | str = "review_length") -> Column:
    """Length bucket label; a null length falls through to the last bucket."""
    n = _col(length)
    expr = None
    for bound, label in LENGTH_BUCKETS:
        if bound is None:
            return expr.otherwise(label)
        cond = n < bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    raise ValueError("LENGTH_BUCKETS must end with an unbounded bucket")


def category_order(label: Column | str = "review_length_category") -> Column:
    """Position 1-5 of a length bucket label, null for any other label."""
    pairs = []
    for position, (_, name) in enumerate(LENGTH_BUCKETS, start=1):
        pairs += [F.lit(name), F.lit(position)]
    return F.try_element_at(F.create_map(*pairs), _col(label)).cast("int")


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation that is null instead of failing.

    Only rows where both values are present take part. A constant column, or
    fewer than two rows, gives null (plain ``corr`` divides by zero there).
    """
    both = _col(x).isNotNull() & _col(y).isNotNull()
    xs = F.when(both, _col(x).cast("double"))
    ys = F.when(both, _col(y).cast("double"))
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
