"""Follow-up attribution: did a user act on what they were shown within a day window?

Both heavy queries ask the same question: for an exposure on day ``d``, is
there a follow-up event of the same user (and tenant, and lane or title) on a
day in ``[d + min_lag, d + max_lag]``?  Written as a join with a range
condition, Spark can only hash on the equality keys and must test every pair
of days inside a key, which for a heavy user is quadratic in the number of
active days.

Here the window is turned into an exact equi-join instead: every follow-up
day ``f`` is expanded into the exposure days it can answer for,
``f - max_lag .. f - min_lag`` (at most ``max_lag - min_lag + 1`` rows), and
the exposure joins on equal day.  The expanded rows are reduced to distinct
keys, with the map-side partial aggregate collapsing repeats before the
shuffle, so a hot user or a redelivered event costs no more than one row per
key and day.  The join is then one-to-at-most-one per exposure key, with no
residual predicate and no fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lag_days(min_lag: int, max_lag: int) -> Column:
    if min_lag > max_lag:
        raise ValueError(f"min_lag {min_lag} > max_lag {max_lag}")
    return F.explode(F.sequence(F.lit(min_lag), F.lit(max_lag)))


def not_null(*columns: str) -> Column:
    """True when every named column is non-null (null keys never join)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def follow_up_credits(events: DataFrame, keys: list[str], day: str = "base_date",
                      min_lag: int = 0, max_lag: int = 7, credit_day: str = "credit_day") -> DataFrame:
    """One row per (keys, exposure day) that some follow-up answers, with the earliest such follow-up day.

    ``events`` holds follow-ups with non-null ``keys`` and a ``day`` column.  The
    result has columns ``keys + [credit_day, first_follow_up]``; ``credit_day``
    is an exposure day ``d`` such that a follow-up falls on ``d + min_lag ..
    d + max_lag`` and ``first_follow_up`` is the earliest of those follow-up days.
    """
    lagged = (events
              .where(not_null(*keys, day))
              .select(*keys, F.col(day).alias("_follow_day"), _lag_days(min_lag, max_lag).alias("_lag"))
              .select(*keys, F.date_sub("_follow_day", F.col("_lag")).alias(credit_day), "_follow_day"))
    return lagged.groupBy(*keys, credit_day).agg(F.min("_follow_day").alias("first_follow_up"))


def attribute(exposures: DataFrame, credits: DataFrame, keys: list[str], day: str = "base_date",
              credit_day: str = "credit_day") -> DataFrame:
    """Left-join exposures to follow-up credits on ``keys`` and ``day == credit_day``.

    Adds ``first_follow_up`` (null when none).  Exposures with a null key find
    no match (null never equals null) and are kept.  The join key is composite,
    so rows with a null user still spread over shuffle partitions by their
    other key columns instead of piling up in one.
    """
    return exposures.join(credits.withColumnRenamed(credit_day, day), on=[*keys, day], how="left")


def title_match_credits(views: DataFrame, keys: list[str], day: str = "base_date",
                        asset: str = "asset_id", show: str = "tvshow_asset_id",
                        min_lag: int = 1, max_lag: int = 7, deal_out: bool = False) -> DataFrame:
    """Watch credits keyed by each title id a view can match, for an equi-join with recommended titles.

    A view matches a recommended title when either its asset id or its show id
    equals it; it is credited to its show id when there is one, else to its
    asset id.  Each view is expanded into its distinct non-null match ids and
    into the recommendation days it answers for (``day - max_lag .. day -
    min_lag``), then reduced to distinct ``(keys, match_id, rec_day, credit)``
    rows.  Splitting the OR condition into match ids turns the join into an
    equality on the title, instead of a per-user residual test.  A title
    usually has one credit, so the join rarely yields more than one row per
    recommended title.

    With ``deal_out`` the credits are shuffled by the join's keys before they
    become distinct, which saves the join's own shuffle.  Views that are stored
    by user need neither.
    """
    ids = F.array_distinct(F.filter(F.array(F.col(asset), F.col(show)), lambda x: x.isNotNull()))
    lagged = (views
              .where(not_null(*keys, day))
              .select(*keys, F.col(day).alias("_view_day"),
                      F.coalesce(F.col(show), F.col(asset)).alias("credit"),
                      F.explode(ids).alias("match_id"))
              .select(*keys, "match_id", "credit", "_view_day", _lag_days(min_lag, max_lag).alias("_lag"))
              .select(*keys, "match_id", F.date_sub("_view_day", F.col("_lag")).alias("rec_day"), "credit"))
    return (lagged.repartition(*keys, "match_id", "rec_day") if deal_out else lagged).distinct()
