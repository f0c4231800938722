"""Date parsing and labelling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strict_date(c, fmt: str = DATE_FORMAT) -> Column:
    """Parse text that is exactly a real calendar date in ``fmt``; anything else is null.

    The shape check rejects padded, signed or over-long text that a lenient
    parser would accept; ``try_to_date`` then rejects impossible days such as
    2023-02-29. Nulls stay null and never raise, whatever the ANSI setting.
    """
    c = _col(c)
    if fmt != DATE_FORMAT:
        return F.try_to_date(c, fmt)
    return F.when((F.length(c) == 10) & c.rlike(_DATE_SHAPE), F.try_to_date(c, fmt))


def month_label(c) -> Column:
    """Calendar month of a date as 'yyyy-MM'; null for a null date."""
    return F.date_format(_col(c), "yyyy-MM")
