"""Opt-in lenient parsing for dates that match no known format. It is heuristic and runs in a Python UDF."""

import re
from datetime import date, datetime

import pandas as pd
from dateutil import parser
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DATE = date(2000, 1, 1)


def parse_free_form_date(text: Column, default: date = DEFAULT_DATE) -> Column:
    """Parse a free-form date, month first, into a struct of ``parsed`` and ``assumed``.

    The result is independent of the current date: missing fields are filled from ``default`` and listed in
    ``assumed``, and two-digit years resolve to within fifty years of ``default``. Leading letters are stripped only
    if parsing fails with them, so ``March 5, 2025`` keeps its month. Time zones are ignored.
    """
    base = datetime(default.year, default.month, default.day)
    alternate = datetime(
        2008 if base.year == 2004 else 2004,
        3 if base.month == 1 else 1,
        2 if base.day == 1 else 1,
    )

    class FixedCenturyParserInfo(parser.parserinfo):
        def convertyear(self, year: int, century_specified: bool = False) -> int:
            min_year = base.year - 50
            return (
                year
                if century_specified or year >= 100
                else min_year + (year - min_year) % 100
            )

    date_parser = parser.parser(FixedCenturyParserInfo())

    def parse_value(value: str | None) -> tuple[str | None, str | None]:
        if value is None or not re.search("[0-9]", value):
            return None, None
        normalized = " ".join(value.split())
        for candidate in (normalized, re.sub("^[A-Za-z]+", "", normalized)):
            try:
                parsed, reparsed = (
                    date_parser.parse(candidate, default=dt, ignoretz=True)
                    for dt in (base, alternate)
                )
            except (ValueError, ArithmeticError):
                continue
            assumed = [
                part
                for part in ("year", "month", "day")
                if getattr(parsed, part) != getattr(reparsed, part)
            ]
            return parsed.isoformat(), ",".join(assumed) or None
        return None, None

    @F.pandas_udf("parsed string, assumed string")
    def parse_batch(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(parse_value, values), columns=["parsed", "assumed"])

    return parse_batch(text).cast("struct<parsed: timestamp_ntz, assumed: string>")
