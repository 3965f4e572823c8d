"""US-formatted numbers and percentages as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_unicode_ws

DECIMAL = "decimal(18,6)"
# Digits with optional comma groups of three, optional decimals.
US_NUMBER = r"^(?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?$|^\.\d+$"


def parse_us_number(text: Column) -> Column:
    """Exact decimal of a US-grouped number such as '120,000.00'; null when blank or malformed."""
    s = strip_unicode_ws(text)
    return F.when(s.rlike(US_NUMBER), F.regexp_replace(s, ",", "").try_cast(DECIMAL))


def parse_us_percent(text: Column) -> Column:
    """Fraction of a percentage such as '12.5%' (0.125); the '%' sign is optional."""
    s = F.regexp_replace(strip_unicode_ws(text), r"\s*%$", "")
    return F.when(s.rlike(US_NUMBER), (F.regexp_replace(s, ",", "").try_cast("decimal(24,10)") / 100).cast(DECIMAL))
