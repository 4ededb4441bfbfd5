"""Date and calendar expressions, as SQL text.

Day counts are calendar-date differences: 23:59 to the next day's 00:01 is one
day.  Weekdays run from Sunday 0 to Saturday 6, and seasons are those of the
southern hemisphere.  Timestamps carry no zone; the session runs in UTC so
that truncation never shifts them.
"""

from __future__ import annotations


def day_diff_sql(start: str, end: str) -> str:
    """Signed calendar days from ``start`` to ``end``; NULL if either is NULL."""
    return f"datediff(to_date({end}), to_date({start}))"


def hour_diff_sql(start: str, end: str) -> str:
    """Signed whole hours between the two instants, both truncated to the hour."""
    return f"timestampdiff(HOUR, date_trunc('HOUR', {start}), date_trunc('HOUR', {end}))"


def weekday_sunday0_sql(d: str) -> str:
    """Day of week with Sunday 0 to Saturday 6 (Spark counts Sunday as 1)."""
    return f"(dayofweek({d}) - 1)"


def semester_sql(d: str) -> str:
    return f"CASE WHEN month({d}) <= 6 THEN 1 ELSE 2 END"


def southern_season_sql(d: str) -> str:
    """Dec-Feb Summer, Mar-May Autumn, Jun-Aug Winter, Sep-Nov Spring."""
    m = f"month({d})"
    return (f"CASE WHEN {m} IN (12, 1, 2) THEN 'Summer' WHEN {m} IN (3, 4, 5) THEN 'Autumn' "
            f"WHEN {m} IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END")


def calendar_parts_sql(d: str) -> dict:
    """Named calendar parts of a date expression."""
    return {
        "year": f"year({d})",
        "semester": semester_sql(d),
        "quarter": f"quarter({d})",
        "month_number": f"month({d})",
        "month_name": f"date_format({d}, 'MMM')",
        "week_of_year": f"weekofyear({d})",
        "week_of_month": f"CAST(ceil(dayofmonth({d}) / 7.0) AS INT)",
        "day_of_year": f"dayofyear({d})",
        "day_of_month": f"dayofmonth({d})",
        "day_of_week": weekday_sunday0_sql(d),
        "day_name_of_week": f"date_format({d}, 'EEE')",
        "season": southern_season_sql(d),
    }


def calendar_flags_sql(d: str) -> dict:
    """Weekend and month/quarter boundary flags of a date expression."""
    return {
        "is_weekend": f"{weekday_sunday0_sql(d)} IN (0, 6)",
        "is_month_start": f"{d} = trunc({d}, 'MM')",
        "is_month_end": f"{d} = last_day({d})",
        "is_quarter_start": f"{d} = trunc({d}, 'QUARTER')",
        "is_quarter_end": f"{d} = date_sub(add_months(trunc({d}, 'QUARTER'), 3), 1)",
    }
