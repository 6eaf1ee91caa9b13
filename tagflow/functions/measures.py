"""Column expressions for listener counts and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, greatest, lit, nullif, when

from tagflow.config import NICHE, TIER_MIN_LISTENERS


def popularity_tier(listeners: Column) -> Column:
    """Map a listener count to its popularity tier: mega, major, mid or niche."""
    cases = [
        when(listeners >= threshold, tier)
        for tier, threshold in TIER_MIN_LISTENERS.items()
    ]
    return coalesce(*cases, lit(NICHE))


def listener_drift(old: Column, new: Column) -> Column:
    """Return the relative change in listener count, `abs(new - old) / max(old, 1)`."""
    abs_change = F.abs(new.cast("decimal(20,0)") - old.cast("decimal(20,0)"))
    return abs_change.cast("double") / greatest(old, lit(1))


def safe_percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is 0.

    Rounds half up to one decimal, using integer arithmetic to avoid floating-point error on ties.
    """
    tenths = call_function("div", part * 2000 + whole, nullif(whole * 2, lit(0)))
    return tenths / 10
