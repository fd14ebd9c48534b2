"""Built-in column expressions: coercion, calendar parts, weather terms, bands and labels.

Everything here is a JVM-side ``Column`` so it stays inside whole-stage code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted load range in MW, both bounds included.
LOAD_MIN_MW = 300.0
LOAD_MAX_MW = 3000.0

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def parse_number(text: str | Column) -> Column:
    """Text to double when it is a plain number, else NULL (no 'NaN', '1,234', 'oops', '12d')."""
    t = col(text)
    return F.when(t.rlike(PLAIN_NUMBER), F.trim(t).try_cast("double"))


def is_valid_load(c: str | Column = "load_mw", lo: float = LOAD_MIN_MW, hi: float = LOAD_MAX_MW) -> Column:
    """Present, not NaN and inside [lo, hi]."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (x >= F.lit(lo)) & (x <= F.lit(hi))


def hour_floor(c: str | Column = "ts") -> Column:
    """The whole hour a naive time falls in, built from its own fields (no session zone)."""
    x = col(c)
    return F.make_timestamp_ntz(F.year(x), F.month(x), F.dayofmonth(x), F.hour(x), F.lit(0), F.lit(0))


def day_floor(c: str | Column = "ts") -> Column:
    """Midnight of the day a naive time falls in."""
    return F.to_date(col(c)).cast("timestamp_ntz")


#: Microseconds of an hour.
HOUR_US = 3_600_000_000


def microseconds(c: str | Column = "ts") -> Column:
    """A naive time as microseconds since 1970, built from its own fields (no session zone)."""
    x = col(c)
    minutes = (F.unix_date(F.to_date(x)).cast("long") * 24 + F.hour(x)) * 60 + F.minute(x)
    return minutes * F.lit(60_000_000) + (F.date_part(F.lit("SECOND"), x) * 1_000_000).cast("long")


def day_of_week(c: str | Column = "ts") -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(col(c)) - 1).cast("int")


def calendar_parts(ts: str = "ts") -> dict[str, Column]:
    return {
        "hour": F.hour(F.col(ts)).cast("int"),
        "day_of_week": day_of_week(ts),
        "month": F.month(F.col(ts)).cast("int"),
    }


def hdd_flag(temp: str | Column = "temp_c", base: float = 18.0) -> Column:
    """Heating degree flag: temp < base; NULL when temperature is NULL."""
    return col(temp) < F.lit(base)


def cdd_flag(temp: str | Column = "temp_c", base: float = 22.0) -> Column:
    """Cooling degree flag: temp > base; NULL when temperature is NULL."""
    return col(temp) > F.lit(base)


def windchill(temp: str | Column = "temp_c", wind: str | Column = "windspeed_kmh") -> Column:
    """The product of temperature and wind speed, a missing wind counting as 1."""
    return col(temp) * F.coalesce(col(wind), F.lit(1.0))


def season(month: str | Column = "month") -> Column:
    """Winter Dec-Feb, Spring Mar-May, Summer Jun-Aug, anything else Fall."""
    m = col(month)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def cyclic(x: str | Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*x/period."""
    a = F.lit(2.0 * math.pi) * col(x).cast("double") / F.lit(float(period))
    return F.sin(a), F.cos(a)


def round2(c: str | Column) -> Column:
    """Half-up rounding to two places."""
    return F.round(col(c), 2)


def load_band(c: str | Column) -> Column:
    """Map colour band of an allocated load: NULL stays NULL, zero is a value."""
    x = col(c)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x < 100, "under_100")
        .when(x < 200, "100_200")
        .when(x < 300, "200_300")
        .otherwise("300_plus")
    )


def residual_band(c: str | Column) -> Column:
    """Band of an absolute residual: under 10, 10 to 25, 25 and more."""
    a = F.abs(col(c))
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < 10, "under_10")
        .when(a < 25, "10_25")
        .otherwise("25_plus")
    )


# Accuracy targets per horizon: RMSE in MW and scatter index in percent.
RMSE_TARGETS = {"H1": 50.0, "H2": 75.0, "H3": 100.0}
SI_TARGETS = {"H1": 5.0, "H2": 7.0, "H3": 10.0}

# Forecast horizons and their lengths in hours.
HORIZONS = {"H1": 24, "H2": 48, "H3": 168}


def lookup(mapping: dict[str, float], key: str | Column) -> Column:
    """Constant-map lookup; unknown keys give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.try_element_at(F.create_map(*pairs), col(key))


def target_status(metric: str | Column, target: str | Column) -> Column:
    """on_target if metric <= target, near if <= 1.2 * target, else below; NULL in, NULL out."""
    m, t = col(metric), col(target)
    return (
        F.when(m.isNull() | t.isNull(), F.lit(None).cast("string"))
        .when(m <= t, "on_target")
        .when(m <= t * 1.2, "near")
        .otherwise("below")
    )


def config_label(algorithm: str = "model_algorithm", weather: str = "use_weather", rolling: str = "use_rolling") -> Column:
    """Algorithm with underscores as spaces, ' (W)' or ' (B)' for weather, '+R' for rolling."""
    return F.concat(
        F.coalesce(F.regexp_replace(F.col(algorithm), "_", " "), F.lit("")),
        F.when(F.col(weather) == F.lit(True), F.lit(" (W)")).otherwise(F.lit(" (B)")),
        F.when(F.col(rolling) == F.lit(True), F.lit("+R")).otherwise(F.lit("")),
    )


def priority(c: str | Column, order: tuple[str, ...]) -> Column:
    """Position of a value in a priority list; unlisted values (and NULL) rank after all listed ones."""
    x = col(c)
    expr = F.when(F.lit(False), F.lit(0))
    for i, v in enumerate(order):
        expr = expr.when(x == F.lit(v), F.lit(i))
    return expr.otherwise(F.lit(len(order)))


def nulls_last(c: str | Column, alias: str) -> list[Column]:
    """Two struct fields that sort a nullable value ascending with NULLs after every value."""
    x = col(c)
    return [x.isNull().alias(f"{alias}_null"), x.alias(alias)]


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed hours from ``earlier`` to ``later`` as a double, to the microsecond."""
    us = F.timestamp_diff("MICROSECOND", col(earlier), col(later))
    return us.cast("double") / F.lit(3_600_000_000.0)


def end_of_day_if_date(text: str) -> Column:
    """A date-only bound means the last microsecond of that day; a full time is taken as is."""
    if len(text.strip()) == 10:
        return F.lit(text.strip()).cast("date").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND")
    return F.lit(text.strip()).cast("timestamp_ntz")


def start_of_day_if_date(text: str) -> Column:
    return F.lit(text.strip()).cast("timestamp_ntz")
