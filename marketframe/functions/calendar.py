"""Date-part helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.functions.columns import col

# Weekday flag names, Monday first; Monday is day 0.
WEEKDAY_FLAGS = ["is_monday", "is_tuesday", "is_wednesday", "is_thursday", "is_friday"]
# Month flag names, January first; January is month 1.
MONTH_FLAGS = ["is_jan", "is_feb", "is_mar", "is_apr", "is_may", "is_jun",
               "is_jul", "is_aug", "is_sep", "is_oct", "is_nov", "is_dec"]


def weekday_monday0(d: str | Column) -> Column:
    """0 for Monday through 6 for Sunday (``dayofweek`` would give Monday = 2)."""
    return F.weekday(col(d))


def previous_weekday(d: str | Column) -> Column:
    """The latest Monday-to-Friday date strictly before ``d``; holidays are not considered."""
    wd = weekday_monday0(d)
    back = F.when(wd == 0, 3).when(wd == 6, 2).otherwise(1)
    return F.date_sub(col(d), back)
