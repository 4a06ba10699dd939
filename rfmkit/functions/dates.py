"""Invoice date parsing.

Till exports write dates as ``M/d/yy H:mm``.  Parsing goes through a regular
expression and ``try_make_timestamp_ntz`` rather than a datetime pattern so
that the rules are explicit (one or two digit month, day and hour, a two digit
year meaning 20yy, a two digit minute, nothing around it) and so that bad text
gives null whatever the ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Month/day/two-digit-year hour:minute, anchored at both ends.
INVOICE_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})\z"


def _part(text: Column, group: int) -> Column:
    return F.regexp_extract(text, INVOICE_DATE_PATTERN, group).try_cast("int")


def parse_invoice_date(text: Column) -> Column:
    """Timestamp without time zone for ``M/d/yy H:mm`` text, else null."""
    return F.try_make_timestamp_ntz(
        years=F.lit(2000) + _part(text, 3),
        months=_part(text, 1),
        days=_part(text, 2),
        hours=_part(text, 4),
        mins=_part(text, 5),
        secs=F.lit(0),
    )


def invoice_month(ts: Column) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(ts, "yyyy-MM")
