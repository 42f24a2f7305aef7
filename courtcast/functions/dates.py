"""Game dates and seasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_FIRST_MONTH_OF_SEASON = 7


def parse_game_date(date_str: Column) -> Column:
    """Parse an M/d/yyyy string as a date, returning null for invalid input.

    The pattern check and ISO cast keep the result independent of the session's parser policy.
    """
    iso_date = F.regexp_replace(date_str, _MONTH_DAY_YEAR_PATTERN, "$3-$1-$2")
    return F.when(date_str.rlike(_MONTH_DAY_YEAR_PATTERN), iso_date.try_cast("date"))


def get_game_date(box_scores: DataFrame) -> Column:
    """Return `game_date` as a date column, parsing it if it is still a raw string."""
    column = F.col("game_date")
    return (
        column
        if dict(box_scores.dtypes)["game_date"] == "date"
        else parse_game_date(column)
    )


def get_season(date: Column) -> Column:
    """Return a date's season. Seasons run from July to June and are named by their end year."""
    return F.year(date) + (F.month(date) >= _FIRST_MONTH_OF_SEASON).cast("int")
