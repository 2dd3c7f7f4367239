"""Reading rules for the text columns of the raw exports.

A bad value becomes NULL and the row is kept.
"""

from pyspark.sql import Column, functions as F

from shoplens.schema import MONEY

# Day, month and four-digit year, separated twice by the same one of - / .
# with a one- or two-digit day and month.
DAY_FIRST_DATE_PATTERN = r"^\d{1,2}([-/.])\d{1,2}\1\d{4}\z"

# An optional minus, digits, and optionally a point with one or two digits.
MONEY_PATTERN = r"^-?\d+(\.\d{1,2})?\z"


def parse_day_first_date(text: Column | str) -> Column:
    """Day-first text date to DATE; NULL unless it names a real calendar day."""
    text = F.col(text) if isinstance(text, str) else text
    # try_to_date rejects impossible days such as 31-02.
    return F.when(text.rlike(DAY_FIRST_DATE_PATTERN), F.try_to_date(F.translate(text, "/.", "--"), "d-M-yyyy"))


def parse_money(text: Column | str) -> Column:
    """Money text to DECIMAL(18,2); NULL for anything but plain decimal digits."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast(MONEY))


def valid_rating(rating: Column | str) -> Column:
    """A star rating from 1 to 5; anything else is NULL."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return F.when(rating.between(1, 5), rating)
