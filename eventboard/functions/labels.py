"""Display and naming expressions used by the board and the publishers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventboard import schemas

# Display colors of the lines; any other line value gets the fallback.
LINE_COLORS = {"blue": "#1E90FF", "red": "#DC143C", "green": "#32CD32"}
FALLBACK_COLOR = "0xFFFFFF"

DEFAULT_TRAIN_STATUS = "out_of_service"
BROKEN_STATUS = "broken_down"

# Weather shown before the first reading.
DEFAULT_TEMPERATURE = 70.0
DEFAULT_WEATHER_STATUS = "sunny"


def station_slug(name: Column) -> Column:
    """Lower-case; '/' becomes '_and_'; blank and '-' become '_'; apostrophes go."""
    lowered = F.lower(name)
    anded = F.replace(lowered, F.lit("/"), F.lit("_and_"))
    return F.translate(anded, " -'", "__")


def station_topic(name: Column, prefix: str = schemas.ARRIVAL_TOPIC_PREFIX) -> Column:
    """Arrival topic of a station: the prefix followed by the station's slug."""
    return F.concat(F.lit(prefix), station_slug(name))


def line_color(line: Column) -> Column:
    expr = None
    for name, color in LINE_COLORS.items():
        expr = (F.when(line == name, F.lit(color)) if expr is None
                else expr.when(line == name, F.lit(color)))
    return expr.otherwise(F.lit(FALLBACK_COLOR))


def train_status(status: Column) -> Column:
    """The status, with a missing one read as out of service."""
    return F.coalesce(status, F.lit(DEFAULT_TRAIN_STATUS))


def status_label(status: Column) -> Column:
    return F.replace(status, F.lit("_"), F.lit(" "))


def is_broken(status: Column) -> Column:
    return status == F.lit(BROKEN_STATUS)


def platform_of(direction: Column) -> Column:
    """Platform 'a' for direction exactly 'a'; every other value (null too) is 'b'."""
    return F.when(direction == "a", F.lit("a")).otherwise(F.lit("b"))


def weather_label(temperature: Column, status: Column) -> Column:
    """'<whole degrees>° | <Status Words>', e.g. '-3° | Partly Cloudy'.

    Degrees are truncated toward zero; underscores become blanks before
    title-casing, so each word is capitalised.  Null in, null out.
    """
    degrees = temperature.try_cast("long").cast("string")
    words = F.initcap(F.replace(status, F.lit("_"), F.lit(" ")))
    return F.concat(degrees, F.lit("° | "), words)
