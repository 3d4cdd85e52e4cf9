"""Detection and parsing of free-form date and timestamp columns.

Type inference accepts only two formats to avoid ambiguity. This module is the lenient alternative: it handles
month names, weekdays, ordinals, two-digit years, twelve-hour times and dates without a day or a year. A value such
as 03/04/2024 could be in March or April, so the day/month order is inferred per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.evaluation import evaluate_once
from doorplate.functions.values import is_full_match

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
# Two-digit years below this are in the 2000s, as in POSIX.
CENTURY_PIVOT = 69
# Default for a missing year; it must be a leap year. A missing day defaults to 1.
PLACEHOLDER_YEAR = 2000
# SQL expression that selects the parsed timestamp for each day/month order.
FIELD_ORDER_EXPRESSIONS = {
    "month first": "month_first",
    "day first": "day_first",
    "mixed": "coalesce(month_first, day_first)",
}

_MONTH = (
    "(jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)
_WEEKDAY = "(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_NOISE = rf"\b(?:{_WEEKDAY}|the|of|at)\b\.?|(?<=\d)(?:(?:st|nd|rd|th)\b|t(?=\d))"
_TIME = (
    r"(?:\A| )(\d\d?)(?=:| ?[ap]\.?m)(?::(\d\d)(?::(\d\d)(?:\.\d+)?)?)? ?(?:([ap])\.?m\.?)?"
    r" ?(?:z|utc|gmt|[ecmp][sd]t)?(?:[+-]\d\d:?\d\d)?\z"
)
_SEPARATOR = "[-/. ]+"

# Each format's regex, and a replacement that orders its capture groups as year, month, day.
DATE_FORMATS = {
    "year first": (rf"(\d{{4}})({_SEPARATOR})(\d\d?)\2(\d\d?)", "$1 $3 $4"),
    "year last": (rf"(\d\d?)({_SEPARATOR})(\d\d?)\2(\d{{4}}|\d\d)", "$4 $1 $3"),
    "digits only": (r"((?:19|20)\d\d)(\d\d)(\d\d)", "$1 $2 $3"),
    "month name first": (
        rf"{_MONTH}{_SEPARATOR}(\d\d?){_SEPARATOR}'?(\d{{4}}|\d\d)",
        "$3 $1 $2",
    ),
    "day, month name": (rf"(\d\d?)[-/. ]*{_MONTH}[-/. ]*'?(\d{{4}}|\d\d)", "$3 $2 $1"),
    "year, month name": (
        rf"(\d{{4}}){_SEPARATOR}{_MONTH}{_SEPARATOR}(\d\d?)",
        "$1 $2 $3",
    ),
    "month name, no day": (rf"{_MONTH}{_SEPARATOR}(?:(\d{{4}})|'(\d\d))", "$2$3 $1 "),
    "year first, no day": (r"((?:19|20)\d\d)[-/](\d\d?)", "$1 $2 "),
    "year last, no day": (r"(\d\d?)[-/]((?:19|20)\d\d)", "$2 $1 "),
    "month name first, no year": (rf"{_MONTH}{_SEPARATOR}(\d\d?)", " $1 $2"),
    "day, month name, no year": (rf"(\d\d?){_SEPARATOR}{_MONTH}\.?", " $2 $1"),
}


def with_free_form_dates(cells: DataFrame) -> DataFrame:
    """Parse the ``value`` column as a free-form date, ignoring any time zone.

    Adds the format name (``spelling``), the ``partial`` and ``yearless`` flags, and the timestamps ``month_first``
    and ``day_first``, which differ only for the 'year last' format and are null for an invalid date or time.
    """
    normalised = F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower("value"), _NOISE, " "), r"[\s,]+", " "
        )
    )
    date_str = F.col("_day")
    parse_exprs = [
        F.when(
            is_full_match(date_str, pattern),
            F.concat(
                F.regexp_replace(date_str, rf"\A{pattern}\z", repl), F.lit(f" {name}")
            ),
        )
        for name, (pattern, repl) in DATE_FORMATS.items()
    ]
    months = ", ".join(f"'{month}'" for month in MONTHS)
    field_exprs = {
        "_year": f"""try_cast(_date[0] AS INT)
            + IF(length(_date[0]) = 2, IF(try_cast(_date[0] AS INT) < {CENTURY_PIVOT}, 2000, 1900), 0)""",
        "_month": f"coalesce(try_cast(_date[1] AS INT), INT(array_position(array({months}), left(_date[1], 3))))",
        "_day": "coalesce(try_cast(_date[2] AS INT), 1)",
        "_hour": """CASE WHEN coalesce(get(_time, 3), '') = '' THEN coalesce(try_cast(_time[0] AS INT), 0)
            WHEN INT(_time[0]) BETWEEN 1 AND 12 THEN INT(_time[0]) % 12 + IF(_time[3] = 'p', 12, 0) END""",
        "_minute": "coalesce(try_cast(get(_time, 1) AS INT), 0)",
        "_second": "coalesce(try_cast(get(_time, 2) AS INT), 0)",
    }
    timestamp_sql = f"try_make_timestamp_ntz(coalesce(_year, {PLACEHOLDER_YEAR}), {{}}, {{}}, _hour, _minute, _second)"
    return (
        cells.withColumn("_text", F.when(F.col("value").rlike("[0-9]"), normalised))
        .withColumn("_day", F.regexp_replace("_text", _TIME, ""))
        .withColumn(
            "_time",
            F.split(
                F.regexp_replace(
                    F.regexp_extract("_text", _TIME, 0), _TIME, "$1 $2 $3 $4"
                ),
                " ",
            ),
        )
        .withColumn("_date", F.split(F.coalesce(*parse_exprs), " ", 4))
        .withColumns({name: F.expr(sql) for name, sql in field_exprs.items()})
        .selectExpr(
            *cells.columns,
            "_date[3] AS spelling",
            "_date[0] = '' OR _date[2] = '' AS partial",
            "_date[0] = '' AS yearless",
            f"{timestamp_sql.format('_month', '_day')} AS month_first",
            f"IF(_date[3] = 'year last', {timestamp_sql.format('_day', '_month')}, month_first) AS day_first",
        )
    )


def with_parsed_timestamp(
    df: DataFrame, text: Column, field_order: str, output_col: str
) -> DataFrame:
    """Add ``text`` parsed as a timestamp using ``field_order``, or null if it cannot be parsed."""
    parsed = with_free_form_dates(df.withColumn("value", text))
    return parsed.select(
        *df.columns,
        evaluate_once(F.expr(FIELD_ORDER_EXPRESSIONS[field_order])).alias(output_col),
    )


def detect_date_columns(cells: DataFrame, column_keys: Sequence[str]) -> DataFrame:
    """Infer the temporal type of each column identified by ``column_keys`` from its non-blank strings in ``value``.

    temporal_type is 'date' or 'timestamp' if every non-blank value parses, unless all are bare eight-digit numbers;
    otherwise it is null. field_order is the first entry in ``FIELD_ORDER_EXPRESSIONS`` that parses the most values;
    'mixed' tries month first and falls back to day first. The counts, formats and bounds are based on that order.
    """

    def build_stats_sql(field_order: str, timestamp: str) -> str:
        timestamp_with_year = f"IF(yearless, NULL, {timestamp})"
        return f"""named_struct(
            'field_order', IF(any(spelling = 'year last' AND {timestamp} IS NOT NULL), '{field_order}', NULL),
            'date_count', count({timestamp}),
            'partial_count', count_if(partial AND {timestamp} IS NOT NULL),
            'time_count', count_if(hour({timestamp}) + minute({timestamp}) + second({timestamp}) > 0),
            'spellings', array_join(sort_array(collect_set(IF({timestamp} IS NULL, NULL, spelling))), '; '),
            'earliest', min({timestamp_with_year}),
            'latest', max({timestamp_with_year}))"""

    column_stats = (
        with_free_form_dates(cells)
        .groupBy(*column_keys)
        .agg(
            F.expr("count_if(trim(value) != '') AS filled_count"),
            F.expr(
                f"array({', '.join(build_stats_sql(*item) for item in FIELD_ORDER_EXPRESSIONS.items())}) AS orders"
            ),
        )
    )
    best_order = "element_at(orders, INT(array_position(orders.date_count, array_max(orders.date_count)))) AS found"
    is_temporal = "filled_count > 0 AND found.date_count = filled_count AND found.spellings != 'digits only'"
    return column_stats.selectExpr("*", best_order).selectExpr(
        *column_keys,
        f"IF({is_temporal}, IF(found.time_count > 0, 'timestamp', 'date'), NULL) AS temporal_type",
        "filled_count",
        "found.*",
    )
