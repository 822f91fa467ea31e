"""Column-level cleaning rules for landed API text.

Every function takes and returns a ``Column`` so the rules run inside the
JVM (whole-stage codegen) over whole tables; nothing here is a Python UDF.
Landed values keep the API's text form: a job first normalises each raw text
column once with :func:`clean_text` (one projection), then the parsers below
read the cleaned column defensively with ``try_cast``-style operations (ANSI
mode would otherwise raise on bad input). Keeping the two steps apart keeps the
generated code small: a parser never re-inlines the cleaning expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased text that means "no value" in the landed data. The two-character
# sequence backslash-n covers both '\n' and '\N' after lower-casing.
NULL_TOKENS = ("", "null", "n/a", "-", "\\n")

# A plain decimal number as the API writes it: optional sign, digits, optional
# fraction, optional exponent. Parsed as a wide decimal, which accepts exactly
# this form (no NaN, Infinity or type suffixes) without a regular expression. Plain
# integers, which most values are, are read as such first, in a fraction of the time. A text
# with a point is none, and trying it as one costs more than reading it as a decimal.
NUMBER_TYPE = "decimal(38,10)"

# Lap-time text minutes:seconds.fraction, e.g. 1:27.066 or 1:02.5.
LAP_TIME_RE = r"^([0-9]+):([0-9]{2})\.([0-9]{1,3})$"

# Calendar-date layouts tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd")

# Lowest and highest position value accepted for a grid slot or a finish.
POSITION_MIN = 0
POSITION_MAX = 60


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters collapsed by :func:`clean_text`.
WHITESPACE = (" ", "\t", "\n", "\r", "\f", "\x0b")


def clean_text(c, max_len: int | None = None) -> Column:
    """Collapse white-space runs, trim, map null-like text to NULL, cut to max_len."""
    v = _col(c)
    # The regular expression runs only on values holding white space at all.
    has_space = reduce(lambda a, b: a | b, [v.contains(ch) for ch in WHITESPACE])
    s = F.trim(F.regexp_replace(v, r"\s+", " "))
    # Most values start with a digit or are long, so they are no token.
    short = ((v < "0") | (v >= ":")) & (F.octet_length(v) <= max(map(len, NULL_TOKENS)))
    is_token = lambda x: F.lower(x).isin(*NULL_TOKENS)
    out = (F.when(has_space, F.when(~is_token(s), s))
           .when(~(short & is_token(v)), v))
    if max_len is not None:
        out = F.substring(out, 1, max_len)
    return out


def _plain_int(c) -> Column:
    """Text without a point read as an integer, else NULL."""
    return F.when(~_col(c).contains("."), _col(c).try_cast("int"))


def to_number(c) -> Column:
    """Cleaned text read as a decimal number (double), else NULL."""
    return F.coalesce(_plain_int(c).cast("double"), _col(c).try_cast(NUMBER_TYPE).try_cast("double"))


def to_int(c) -> Column:
    """Cleaned text read as a decimal number and truncated toward zero, else NULL."""
    return F.coalesce(_plain_int(c), _col(c).try_cast(NUMBER_TYPE).try_cast("int"))


def number_of(c) -> Column:
    """Raw text cleaned and read as a number (for small tables; facts clean first)."""
    return to_number(clean_text(c))


def int_of(c) -> Column:
    """Raw text cleaned and read as a truncated integer."""
    return to_int(clean_text(c))


def date_of(c) -> Column:
    """Raw text cleaned and parsed as a date."""
    return parse_date(clean_text(c))


def clamp_position(c) -> Column:
    """A position outside 0..60 becomes NULL; 0 passes."""
    v = _col(c)
    return F.when(v.between(POSITION_MIN, POSITION_MAX), v)


def is_digits(c) -> Column:
    return _col(c).rlike(r"^[0-9]+$")


def parse_date(c) -> Column:
    """Cleaned text as a date: first layout that parses of yyyy-MM-dd, dd/MM/yyyy, yyyy/MM/dd."""
    s = _col(c)
    return F.coalesce(*[F.try_to_date(s, fmt) for fmt in DATE_FORMATS])


def date_key(c) -> Column:
    """A date as its yyyyMMdd integer key."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def lap_time_ms(c) -> Column:
    """'1:27.066' -> 87066; '27.066' -> 27066; fraction right-padded to millis."""
    s = _col(c)
    # After the format check the parts split on ':' and '.' without more regex work.
    rest = F.substring_index(s, ":", -1)
    minutes = F.substring_index(s, ":", 1)
    seconds = F.substring_index(rest, ".", 1)
    millis = F.rpad(F.substring_index(rest, ".", -1), 3, "0")
    clock = (minutes.try_cast("bigint") * 60000 + seconds.try_cast("bigint") * 1000
             + millis.try_cast("bigint"))
    plain = F.round(to_number(s) * 1000).try_cast("bigint")
    return F.when(s.rlike(LAP_TIME_RE), clock).otherwise(plain)


def lap_time_seconds(c) -> Column:
    """Lap-time text in seconds with 3 decimals."""
    return F.round(lap_time_ms(c) / 1000.0, 3)


def duration_seconds(c) -> Column:
    """Pit duration: drop anything from the first '(', then plain seconds or m:ss.SSS."""
    s = _col(c)
    head = F.trim(F.split(s, r"\(", 2).getItem(0))
    plain = F.round(to_number(head), 3)
    return F.coalesce(plain, lap_time_seconds(head))


def _whole(c) -> Column:
    s = _col(c)
    return F.when(~s.contains(".") & ~s.contains("e") & ~s.contains("E"),
                  s.try_cast(NUMBER_TYPE).try_cast("bigint"))


def _seconds_ms(c) -> Column:
    return F.round(to_number(c) * 1000).try_cast("bigint")


def _json_number(c, path: str) -> Column:
    """Whole number at ``path`` of a JSON text. Number rules need no cleaned text, which would parse the JSON for every rule."""
    return to_number(F.get_json_object(c, path)).try_cast("bigint")


def race_time_ms(c) -> Column:
    """Race time: JSON object text with millis, else h:m:s, m:s or seconds text."""
    s = _col(c)
    is_json = s.startswith("{")
    json_ms = _json_number(s, "$.millis")
    parts = F.split(s, ":")
    n = F.size(parts)
    p0, p1, p2 = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3))
    hms = _whole(p0) * 3600000 + _whole(p1) * 60000 + _seconds_ms(p2)
    ms = _whole(p0) * 60000 + _seconds_ms(p1)
    plain = _seconds_ms(s)
    text = F.when(n == 3, hms).when(n == 2, ms).otherwise(plain)
    return F.when(is_json, json_ms).otherwise(text)


def fastest_lap_seconds(c) -> Column:
    """Fastest-lap time: JSON {time, milliseconds} text or m:ss.SSS text, in seconds."""
    s = _col(c)
    is_json = s.startswith("{")
    json_ms = _json_number(s, "$.milliseconds")
    json_time = clean_text(F.get_json_object(s, "$.time"))
    ms = F.when(is_json, json_ms).otherwise(lap_time_ms(s))
    text = F.when(is_json, json_time).otherwise(s)
    return F.coalesce(F.round(F.nullif(ms, F.lit(0)) / 1000.0, 3), lap_time_seconds(text))


def title_from_ref(c) -> Column:
    """Fallback label from an API slug: underscores to spaces, words capitalised."""
    return F.initcap(F.replace(_col(c), F.lit("_"), F.lit(" ")))


def full_name(forename, surname) -> Column:
    return F.trim(F.concat_ws(" ", F.coalesce(_col(forename), F.lit("")),
                              F.coalesce(_col(surname), F.lit(""))))


def position_gain(grid, position) -> Column:
    """grid - position when both are present and > 0, else NULL."""
    g, p = _col(grid), _col(position)
    return F.when((g > 0) & (p > 0), g - p)


def race_ref(season, rnd) -> Column:
    """'2024-05': season, dash, round zero-padded to at least two digits."""
    return F.format_string("%d-%02d", _col(season), _col(rnd))
