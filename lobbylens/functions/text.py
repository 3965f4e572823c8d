"""Text cleaning as Column expressions.

Every function here takes and returns a ``Column`` and is built from ``regexp_replace`` and
friends, so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as Python's str.strip() sees it once non-ASCII text is gone.
_ASCII_WS = " \t\n\r\x0B\f"


def _lit(pattern: str) -> Column:
    return F.lit(pattern)


def strip_ascii_ws(c: Column) -> Column:
    """Remove leading and trailing ASCII white space (space, tab, CR, LF, VT, FF)."""
    return strip_chars(c, _ASCII_WS)


def strip_unicode_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; no-break space counts, zero-width space does not."""
    return F.regexp_replace(c, _lit(r"(?U)^\s+|\s+$"), _lit(""))


def strip_chars(c: Column, chars: str) -> Column:
    """Remove every leading and trailing occurrence of the characters in ``chars``."""
    return F.btrim(c, _lit(chars))


def collapse_spaces(c: Column) -> Column:
    """Turn runs of two or more spaces into one space."""
    return F.regexp_replace(c, _lit(" {2,}"), _lit(" "))


def _profile_core(c: Column, non_ascii: str, lower: bool) -> Column:
    s = F.regexp_replace(c, _lit(r"[^\x00-\x7F]"), _lit(non_ascii))
    s = F.replace(s, _lit("\n"), _lit(" "))
    s = strip_ascii_ws(s)
    s = strip_chars(s, '"')
    s = strip_chars(s, "'")
    if lower:
        s = F.lower(s)
    s = strip_ascii_ws(s)
    return collapse_spaces(s)


# The one literal name the rule-based profile patches, and its replacement.
GRAPH_PROFILE_PATCH = ("legi\\x company", "legi-x company")


def graph_profile(c: Column) -> Column:
    """Name profile used by rule-based matching.

    Delete non-ASCII characters, newline to space, strip white space, then double quotes, then
    single quotes, then white space, collapse space runs. Case is kept. One literal name is patched.
    """
    # A comparison would hold the whole profile twice, and cleaning in several steps would double it each time.
    return F.regexp_replace(_profile_core(c, "", lower=False), _lit(r"\A\Q" + GRAPH_PROFILE_PATCH[0] + r"\E\z"), _lit(GRAPH_PROFILE_PATCH[1]))


def learned_profile(c: Column) -> Column:
    """Name profile used by learned matching: non-ASCII becomes '?', the result is lower-cased."""
    return _profile_core(c, "?", lower=True)


def clean_text(c: Column) -> Column:
    """Strip outer white space, then delete no-break and zero-width spaces and their entities.

    Nothing is put in place of a deleted character, so inner spacing and case are unchanged.
    """
    s = F.regexp_replace(c, _lit(r"^[ \t\n\r]+|[ \t\n\r]+$"), _lit(""))
    return F.regexp_replace(s, _lit(r"\u00A0|\u200B|&nbsp;|&#160;"), _lit(""))


def is_blank(c: Column) -> Column:
    """True for null or white-space-only text."""
    return c.isNull() | (strip_unicode_ws(c) == F.lit(""))


def nonblank(c: Column) -> Column:
    """True for text that has a non-white-space character (false for null)."""
    return F.coalesce(strip_unicode_ws(c) != F.lit(""), F.lit(False))


def whole_word(word: str) -> str:
    """Regex for ``word`` where no letter, digit or underscore adjoins it."""
    import re

    return r"(?<![A-Za-z0-9_])" + re.escape(word) + r"(?![A-Za-z0-9_])"


def bind(c: Column, fn) -> Column:
    """Evaluate ``c`` once and pass it to ``fn`` as a lambda variable.

    Keeps expression trees small when a value is used several times inside a higher-order loop.
    """
    return F.transform(F.array(c), fn).getItem(0)


def join_nonblank(parts: list[Column], sep: str) -> Column:
    """Join the parts that are neither null nor blank with ``sep``; '' when none is left."""
    return F.array_join(F.filter(F.array(*parts), lambda x: x.isNotNull() & (strip_unicode_ws(x) != "")), sep)


def last_word(c: Column) -> Column:
    """What follows the last space, as 'TAX' in '15. General issue area code TAX'."""
    return F.substring_index(F.trim(c), " ", -1)


def after_first_word(c: Column) -> Column:
    """What follows the first space, as 'New York' in 'City New York'; null for a single word."""
    s = F.trim(c)
    return F.when(F.instr(s, " ") > 0, F.trim(F.substring(s, F.instr(s, " ") + 1, F.length(s))))
