"""Publication date and year from the free-form date parts of a citation.

Citation dates come as text parts: a year, a month given as digits or as an
English name, a day, and sometimes only a free-text ``MedlineDate`` such as
``1998 Nov-Dec``.  The rules:

* year: ``pub_year`` when present and not empty, and then it must be ASCII
  digits once outer spaces are trimmed (else the date is NULL); otherwise the
  first four consecutive digits of ``medline_date``; otherwise 1900;
* month: digits give that number; an English month name or its three-letter
  form, in any case, gives its number; anything else gives 1;
* day: digits give that number, anything else 1;
* impossible dates (year 0, month 13, 30 February, day 0) are NULL.

``publication_year`` is stricter: an integer only when the text is ASCII digits
and nothing else, with no 1900 fallback.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their three-letter forms, lower case, with month numbers.
MONTH_NAMES = {
    "jan": 1, "january": 1,
    "feb": 2, "february": 2,
    "mar": 3, "march": 3,
    "apr": 4, "april": 4,
    "may": 5,
    "jun": 6, "june": 6,
    "jul": 7, "july": 7,
    "aug": 8, "august": 8,
    "sep": 9, "september": 9,
    "oct": 10, "october": 10,
    "nov": 11, "november": 11,
    "dec": 12, "december": 12,
}

_DIGITS = r"\A[0-9]+\z"


def _digits_to_int(c: Column) -> Column:
    return c.try_cast("int")


def first_four_digits(text: Column) -> Column:
    """The first run of four ASCII digits in free text, or NULL."""
    return F.regexp_substr(text, F.lit("[0-9]{4}"))


def publication_year(pub_year: Column) -> Column:
    """Integer year only when the text is all ASCII digits; otherwise NULL."""
    return F.when(pub_year.rlike(_DIGITS), _digits_to_int(pub_year))


def _month_number(pub_month: Column) -> Column:
    by_name = F.create_map(*[x for k, v in MONTH_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return (
        F.when(pub_month.rlike(_DIGITS), _digits_to_int(pub_month))
        .otherwise(F.coalesce(F.element_at(by_name, F.lower(pub_month)), F.lit(1)))
    )


def _year_number(pub_year: Column, medline_date: Column) -> Column:
    trimmed = F.trim(pub_year)
    return (
        F.when(pub_year.isNotNull() & (pub_year != ""),
               F.when(trimmed.rlike(_DIGITS), _digits_to_int(trimmed)))
        .otherwise(F.coalesce(_digits_to_int(first_four_digits(medline_date)), F.lit(1900)))
    )


def publication_date(pub_year: Column, pub_month: Column, pub_day: Column, medline_date: Column,
                     strict: bool = False) -> Column:
    """Calendar date from the parts, NULL when the parts name no real date.

    With ``strict`` an impossible date (or a year that is not digits) raises
    an error naming the parts instead, for loads that must stop on bad dates.
    """
    y = _year_number(pub_year, medline_date)
    m = _month_number(pub_month)
    d = F.when(pub_day.rlike(_DIGITS), _digits_to_int(pub_day)).otherwise(F.lit(1))
    ts = F.try_make_timestamp_ntz(years=y, months=m, days=d, hours=F.lit(0), mins=F.lit(0), secs=F.lit(0))
    date = F.when((y >= 1) & (m >= 1) & (d >= 1), ts.cast("date"))
    if not strict:
        return date
    parts = F.concat_ws("/", F.coalesce(pub_year, F.lit("")), F.coalesce(pub_month, F.lit("")),
                        F.coalesce(pub_day, F.lit("")), F.coalesce(medline_date, F.lit("")))
    return F.when(date.isNull(), F.raise_error(F.concat(F.lit("impossible publication date: "), parts))) \
        .otherwise(date).cast("date")
