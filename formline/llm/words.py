"""Words of a text as Spark expressions: runs of anything but the ASCII white space characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\u000b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; a null, empty or blank text has none."""
    body = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(body) > 0, F.split(body, SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]
