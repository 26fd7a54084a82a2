"""Joins Spark has no single operator for: as-of (versioned) and interval joins.

Both avoid a nested loop.  The versioned or interval side is normally a
dimension (prices, promotions); when its size is checked to be small it is
broadcast, so the fact side is never shuffled and a hot key (one product or
customer holding a large share of the facts) costs nothing extra.  Beyond
the limit the join runs as a shuffle join on the key plus a calendar bucket,
which spreads a hot key over its months, with adaptive skew splitting on top.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension (rows) shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def version_intervals(versions: DataFrame, keys, valid_from: str, tiebreak: str | None = None) -> DataFrame:
    """Turn versions into validity intervals [valid_from, valid_to) per key.

    Several versions on one date keep only the one with the greatest
    ``tiebreak`` (entered last).  ``valid_to`` is the key's next version
    date, NULL for the open-ended last version.
    """
    keys = _keys(keys)
    others = [c for c in versions.columns if c not in keys and c != valid_from]
    order = [F.col(tiebreak)] if tiebreak else []
    packed = F.struct(*[o.alias("__tb") for o in order], *[F.col(c) for c in others])
    best = versions.groupBy(*keys, valid_from).agg(F.max(packed).alias("__v"))
    best = best.select(*keys, valid_from, *[F.col(f"__v.{c}").alias(c) for c in others])
    w = Window.partitionBy(*keys).orderBy(valid_from)
    return best.withColumn("valid_to", F.lead(valid_from).over(w))


def asof_join(events: DataFrame, versions: DataFrame, keys, event_date: str, valid_from: str,
              tiebreak: str | None = None, max_broadcast_rows: int = BROADCAST_ROW_LIMIT, how: str = "inner") -> DataFrame:
    """Each event with the latest version of its key dated on or before the event.

    Events without such a version are dropped, or kept with ``how="left"``.  The result has
    the event's columns followed by the version's columns (``valid_from``
    keeps its name; the helper column ``valid_to`` is dropped).
    """
    keys = _keys(keys)
    iv = version_intervals(versions, keys, valid_from, tiebreak)
    ev_date = F.col(f"__e.{event_date}")
    in_force = (ev_date >= F.col(f"__v.{valid_from}")) & (
        F.col("__v.valid_to").isNull() | (ev_date < F.col("__v.valid_to"))
    )
    vcols = [c for c in iv.columns if c not in keys and c != "valid_to"]
    if fits_broadcast(iv, max_broadcast_rows):
        cond = [F.col(f"__e.{k}") == F.col(f"__v.{k}") for k in keys] + [in_force]
        joined = events.alias("__e").join(F.broadcast(iv.alias("__v")), on=cond, how=how)
    else:
        hi = events.agg(F.max(F.col(event_date))).scalar()
        bucketed = iv.withColumn("__hi", hi).withColumn(
            "__bucket",
            F.explode(
                F.sequence(
                    F.trunc(F.col(valid_from), "month"),
                    F.trunc(
                        F.coalesce(F.date_sub(F.col("valid_to"), 1), F.greatest(F.col("__hi"), F.col(valid_from))),
                        "month",
                    ),
                    F.expr("interval 1 month"),
                )
            ),
        ).drop("__hi")
        ev = events.withColumn("__bucket", F.trunc(F.col(event_date), "month"))
        cond = [F.col(f"__e.{k}") == F.col(f"__v.{k}") for k in keys] + [
            F.col("__e.__bucket") == F.col("__v.__bucket"),
            in_force,
        ]
        joined = ev.alias("__e").join(bucketed.alias("__v"), on=cond, how=how)
    return joined.select(*[F.col(f"__e.{c}") for c in events.columns], *[F.col(f"__v.{c}") for c in vcols])


def interval_join(events: DataFrame, intervals: DataFrame, event_date: str, start: str, end: str,
                  keys: Sequence[str] = (), how: str = "inner",
                  max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Events matched to every interval (both ends inclusive) containing their date.

    Intervals whose end precedes their start never match.  Each interval is
    expanded into the calendar buckets it spans, giving the join an equality
    key (bucket, plus optional ``keys``) instead of a nested loop; the
    residual ``between`` keeps the result exact.  A broadcast interval side
    uses month buckets; beyond the broadcast limit the shuffle join uses day
    buckets, so no single month's events meet in one task.
    """
    keys = list(keys)
    valid = intervals.filter(F.col(end) >= F.col(start))

    def expand(unit: str) -> DataFrame:
        step = F.expr(f"interval 1 {unit}")
        lo = F.trunc(F.col(start), "month") if unit == "month" else F.col(start)
        hi = F.trunc(F.col(end), "month") if unit == "month" else F.col(end)
        return valid.withColumn("__bucket", F.explode(F.sequence(lo, hi, step)))

    iv = expand("month")
    if fits_broadcast(iv, max_broadcast_rows):
        right = F.broadcast(iv.alias("__i"))
        ev = events.withColumn("__bucket", F.trunc(F.col(event_date), "month"))
    else:
        right = expand("day").alias("__i")
        ev = events.withColumn("__bucket", F.col(event_date))
    cond = [F.col(f"__e.{k}") == F.col(f"__i.{k}") for k in keys] + [
        F.col("__e.__bucket") == F.col("__i.__bucket"),
        F.col(f"__e.{event_date}").between(F.col(f"__i.{start}"), F.col(f"__i.{end}")),
    ]
    joined = ev.alias("__e").join(right, on=cond, how=how)
    icols = [c for c in intervals.columns if c not in keys]
    return joined.select(*[F.col(f"__e.{c}") for c in events.columns], *[F.col(f"__i.{c}") for c in icols])
