"""Form dates: the first of several US formats that fits the whole text, as wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_unicode_ws

# Accepted date formats, tried in this order: (regex over the whole trimmed text, field order).
# m and d take one or two digits, Y four digits, y two digits (69-99 in the 1900s, else 2000s).
DATE_FORMATS = (
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "mdY"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2}) ([AaPp][Mm])$", "mdYHMSp"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{2})$", "mdy"),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", "Ymd"),
    (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", "mdY"),
    (r"^(\d{1,2})-(\d{1,2})-(\d{2})$", "mdy"),
)


def _two_digit_year(y: Column) -> Column:
    return F.when(y >= 69, y + 1900).otherwise(y + 2000)


def _try_format(s: Column, pattern: str, order: str) -> Column:
    def grp(i: int) -> Column:
        return F.regexp_extract(s, pattern, i).cast("int")

    fields = {}
    i = 1
    for ch in order:
        if ch == "p":
            fields["p"] = F.upper(F.regexp_extract(s, pattern, i))
        else:
            fields[ch] = grp(i)
        i += 1
    year = _two_digit_year(fields["y"]) if "y" in fields else fields["Y"]
    hour = F.lit(0)
    minute = F.lit(0)
    second = F.lit(0)
    if "H" in fields:
        h = fields["H"]
        valid_h = (h >= 1) & (h <= 12)
        hour = F.when(valid_h, (h % 12) + F.when(fields["p"] == "PM", 12).otherwise(0))
        minute, second = fields["M"], fields["S"]
    ts = F.try_make_timestamp_ntz(year, fields["m"], fields["d"], hour, minute, second)
    return F.when(s.rlike(pattern), ts)


def parse_form_date(raw: Column) -> Column:
    """Timestamp (without zone) of the first format that fits the trimmed text; null when none does."""
    s = strip_unicode_ws(raw)
    return F.coalesce(*[_try_format(s, p, o) for p, o in DATE_FORMATS])


def is_blank_text(raw: Column) -> Column:
    return raw.isNull() | (strip_unicode_ws(raw) == "")
