"""Multi-format date parsing and time-zone-independent calendar arithmetic.

Trying timestamp parsers in sequence throws an exception on every failed attempt. Instead, a single regex rewrites
the matching format to an ISO string, and a single cast validates the date.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats in order of precedence. Slash-separated dates are day-first unless that gives an invalid month.
STANDARD_FORMATS = (
    "Y-M-D h:m:s.f",
    "Y-M-D h:m:s",
    "D.M.Y h:m:s",
    "D/M/Y h:m:s",
    "M/D/Y h:m:s",
    "D.M.Y",
    "Y-M-D",
    "D/M/Y",
    "M/D/Y",
)
FALLBACK_FORMATS = (
    "Y/M/D",
    "M-D-Y",
    "D-M-Y",
    "Y-M-DTh:m:s",
    "YYYYMMDD",
    "D Mon Y",
    "D Month Y",
)
ALL_FORMATS = STANDARD_FORMATS + FALLBACK_FORMATS
ISO_FORMATS = ("Y-M-D", "Y-M-D h:m:s", "Y-M-D h:m:s.f", "Y-M-DTh:m:s", "Y-M-DTh:m:s.f")

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_SHORT_MONTH_NAMES = tuple(name[:3] for name in MONTH_NAMES)
_TIME_PATTERN = "(?:2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]"

# Format token -> (ISO date part, regex). Longer tokens must come before their prefixes.
_FORMAT_TOKENS = {
    "YYYY": ("year", "(?!0000)[0-9]{4}"),
    "Y": ("year", "(?!0000)[0-9]{4}"),
    "Month": ("name", f"(?i:{'|'.join(MONTH_NAMES)})"),
    "Mon": ("name", f"(?i:{'|'.join(_SHORT_MONTH_NAMES)})"),
    "MM": ("month", "1[0-2]|0[1-9]"),
    "M": ("month", "1[0-2]|0?[1-9]"),
    "DD": ("day", "[0-9]{2}"),
    "D": ("day", "[0-9]{1,2}"),
    "h:m:s.f": ("time", _TIME_PATTERN + r"\.[0-9]{1,6}"),
    "h:m:s": ("time", _TIME_PATTERN),
}
_FORMAT_TOKEN_PATTERN = re.compile("|".join([*map(re.escape, _FORMAT_TOKENS), "."]))
_SPACE = r"\p{IsWhite_Space}"
_PREFIX_PATTERN = rf"{_SPACE}*+[A-Za-z]*+{_SPACE}*+"
_ISO_DATE_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"


def parse_date(value: Column, formats: Sequence[str] = ALL_FORMATS) -> Column:
    """Parse a value as ``timestamp_ntz`` using the first matching format, or return null if none gives a valid date.

    Surrounding whitespace and leading letters, such as a weekday name, are ignored.
    """
    text = value.cast("string")
    numeric_formats = [fmt for fmt in formats if "Mon" not in fmt]
    month_name_formats = [fmt for fmt in formats if "Mon" in fmt]
    candidates = [
        _to_iso_string(text, group)
        for group in (numeric_formats, month_name_formats)
        if group
    ]
    if "Y-M-D" in formats:
        candidates.insert(0, F.when(text.rlike(_ISO_DATE_PATTERN), text))
    return F.coalesce(
        *(candidate.try_cast("timestamp_ntz") for candidate in candidates)
    )


def matched_format_index(
    text: Column, formats: Sequence[str] = STANDARD_FORMATS
) -> Column:
    """Return the 1-based index of the format that :func:`parse_date` uses, or null if parsing fails."""
    indices = (
        F.when(matches_format(text, fmt), index)
        for index, fmt in enumerate(formats, start=1)
    )
    return F.when(parse_date(text, formats).isNotNull(), F.coalesce(*indices))


def matches_format(text: Column, *formats: str) -> Column:
    """Check whether the text matches any of the formats, without validating that the date exists."""
    return text.rlike(_build_format_regex(formats)[0])


def _build_format_regex(formats: Sequence[str]) -> tuple[str, dict[str, str]]:
    """Return a regex matching any of the formats, and the capture group references for each date part."""
    group_refs: dict[str, str] = defaultdict(str)
    group_count = 0
    alternatives = []
    for fmt in formats:
        fragments = []
        for token in _FORMAT_TOKEN_PATTERN.findall(fmt):
            if token in _FORMAT_TOKENS:
                date_part, token_pattern = _FORMAT_TOKENS[token]
                group_count += 1
                group_refs[date_part] += f"${group_count}"
                fragments.append(f"({token_pattern})")
            else:
                fragments.append(f"{_SPACE}++" if token == " " else re.escape(token))
        alternatives.append("".join(fragments))
    return rf"\A{_PREFIX_PATTERN}(?:{'|'.join(alternatives)}){_SPACE}*+\z", group_refs


def _to_iso_string(text: Column, formats: Sequence[str]) -> Column:
    """Rewrite text in ISO format. Unmatched groups are empty, so non-matching text becomes the invalid date ``--``."""
    pattern, group_refs = _build_format_regex(formats)
    month = (
        _parse_month_name(text) if "name" in group_refs else F.lit(group_refs["month"])
    )
    replacement = F.concat_ws(
        "-",
        F.lit(group_refs["year"]),
        month,
        F.lit(f"{group_refs['day']} {group_refs['time']}"),
    )
    return F.regexp_replace(text, F.lit(rf"{pattern}|\A(?s:.*)"), replacement)


def _parse_month_name(text: Column) -> Column:
    name = F.regexp_extract(text, "[0-9][^0-9A-Za-z]*+([A-Za-z]{3})", 1)
    return F.find_in_set(F.lower(name), F.lit(",".join(_SHORT_MONTH_NAMES))).cast(
        "string"
    )


def round_timestamp(timestamp: Column, precision: int = 0) -> Column:
    """Round a ``timestamp_ntz`` half up to ``precision`` fractional-second digits."""
    if precision >= 6:
        return timestamp
    step = F.expr(f"INTERVAL {10 ** (6 - precision)} MICROSECONDS")
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    num_steps = ((timestamp - midnight + step / 2) * 10**precision).cast("bigint")
    return midnight + step * num_steps


def timestamp_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a wall-clock time. Plain ``lit`` would apply the system time zone."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(F.trunc(date_col, "month").cast("string"), 1, 7)


def month_index(period: Column | str) -> Column:
    """Convert a ``YYYY-MM`` string to a sequential month index, for ranges and differences."""
    return (
        F.substring(period, 1, 4).cast("int") * 12
        + F.substring(period, 6, 2).cast("int")
        - 1
    )


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in whole years. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = F.month(as_of) * 100 + F.dayofmonth(as_of) < F.month(
        birth_date
    ) * 100 + F.dayofmonth(birth_date)
    return F.year(as_of) - F.year(birth_date) - before_birthday.cast("int")
