"""Parse raw strings into numbers, labels and months. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, replace, trim, try_to_date, when

# Spark's cast also accepts 'NaN', 'inf' and '12d', none of which is a valid amount or score.
_DECIMAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_MONTH = (
    r"\A(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-(19|[2-9][0-9])[0-9]{2}\z"
)


def to_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or null if invalid. Never returns NaN."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_percent(text: Column) -> Column:
    """Parse a percentage with an optional percent sign: both '13.5%' and '13.5' become 13.5."""
    return to_number(replace(text.cast("string"), lit("%")))


def fill_default(value: Column, default: float = 0.0) -> Column:
    """Replace nulls in ``value`` with ``default``."""
    return coalesce(value, lit(default))


def normalize_label(label: Column) -> Column:
    """Lowercase a label and trim surrounding spaces. Tabs and misspellings are left unchanged."""
    return trim(lower(label))


def parse_month(text: Column) -> Column:
    """Parse strict 'MMM-yyyy' text to the first of the month; null if invalid or before 1900."""
    return when(text.rlike(_MONTH), try_to_date(text, "MMM-yyyy"))
