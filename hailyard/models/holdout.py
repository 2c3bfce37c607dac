"""The time-based train/holdout split shared by all demand forecasts."""

from hailyard.functions.clock import HOURS_PER_WEEK

HOLDOUT_HOURS = 2 * HOURS_PER_WEEK
MIN_TRAINING_HOURS = 2 * HOURS_PER_WEEK


def split(hours: range) -> tuple[range, range]:
    """Split `hours` into a training range and a final two-week holdout. Both are empty if the history is too short."""
    if len(hours) < MIN_TRAINING_HOURS + HOLDOUT_HOURS:
        return range(0), range(0)
    return hours[:-HOLDOUT_HOURS], hours[-HOLDOUT_HOURS:]
