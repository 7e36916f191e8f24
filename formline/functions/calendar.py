"""Column helpers that parse the text calendar fields of a match row.

All of them return NULL instead of raising on text they cannot read, which
keeps them safe under ANSI mode and inside whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formline.functions.common import as_col

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def round_number(c) -> Column:
    """First run of digits in a round label ('Matchweek 12' -> 12), else NULL."""
    return F.regexp_extract(as_col(c), r"(\d+)", 1).try_cast("int")


def parse_date(c) -> Column:
    """ISO 'yyyy-mm-dd' text to a date; anything else, or an impossible day, is NULL."""
    c = as_col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def kickoff_hour(c) -> Column:
    """Hour of the first HH:MM in the text ('20:00 (23:00)' -> 20), else NULL."""
    return F.regexp_extract(as_col(c), r"(\d{2}):\d{2}", 1).try_cast("int")


def day_code(date_col) -> Column:
    """Weekday of a date with Monday 0 through Sunday 6."""
    return F.weekday(as_col(date_col))


def round_half_even(c, places: int = 2) -> Column:
    """Round as NumPy does: scale, round half to even, scale back.

    Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10**places)
    return F.rint(as_col(c) * scale) / scale + F.lit(0.0)
