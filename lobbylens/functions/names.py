"""Client-name rules as Column expressions: aliases, name keys, acronyms and rough names.

Words and phrases match whole: no letter, digit or underscore may adjoin them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import bind, collapse_spaces, graph_profile, strip_ascii_ws, whole_word

# Alias markers, tried in this order; the first one found splits the name on all its occurrences.
ALIAS_MARKERS = (
    "fka:", "fka", "f/k/a", "f/k/a/", "formerly known as", "formerly know as", "formerly filed as",
    "formerly reported as", "formerly", "formally known as", "also known as", "formally", "former",
    "d/b/a", "dba",
)
# A name that contains a marker but is one organization.
ALIAS_EXEMPT = ("dba international",)
# The quoted marker that always splits first.
QUOTED_FKA = '"fka"'

# Legal-form words removed from cleaned name keys, in the order they are removed.
LEGAL_FORM_WORDS = (
    "l l c", "llc", "l c", "lc", "l l p", "llp", "l p", "lp", "pllc", "pllp", "incorperated",
    "ltd", "l t d", "company", "corporations", "corps", "corporation", "corp", "companies",
    "incorporated", "inc",
)
# Phrases that introduce the real client when a firm files on its behalf.
INTERMEDIARY_PHRASES = ("on behalf of", "obo", "o/b/o", "on behalf")

# Words that may give their initial or nothing in an acronym, and words with two initials.
ACRONYM_OPTIONAL_WORDS = ("and", "for", "in", "of")
ACRONYM_ALTERNATES = {"southwest": ("s", "sw")}

# Rough-name rules of learned matching.
ROUGH_SUBSTITUTIONS = (("&", "and"), ("twenty first century", "21st century"))
ROUGH_CUT_AFTER = (
    "on behalf of", "livingston group for", "livingston group", "capitol strategies",
    "alcalde and fay", "white house consulting", "the ickes and enright group", "corporation",
    "dla piper us for", "obo",
)
ROUGH_GENERIC_WORDS = (
    "american", "l p", "corporation", "international", "national", "association", "incorporated",
    "l l c", "tribe", "u s", "university of", "coalition", "professional", "town of", "group",
    "technologies", "u s a", "company", "limited", "political action committee", "city of",
    "informal coalitions", "associates",
)
ROUGH_SHORT_TOKENS = ("llc", "inc", "corp", "llp", "of", "the")


def split_aliases(name: Column) -> Column:
    """Array of aliases of a raw client name, after the graph profile and lower-casing.

    A quoted ``"fka"`` splits first; otherwise the first marker found as a whole word splits the
    name on each of its whole-word occurrences. Pieces are trimmed and empty pieces dropped.
    """
    def parts(n: Column) -> Column:
        expr = F.when(F.instr(n, QUOTED_FKA) > 0, F.split(n, re.escape(QUOTED_FKA)))
        exempt = n.isin(*ALIAS_EXEMPT)
        for m in ALIAS_MARKERS:
            pat = whole_word(m)
            expr = expr.when(~exempt & n.rlike(pat), F.split(n, pat))
        return F.when(n.isNotNull(), expr.otherwise(F.array(n)))

    pieces = F.transform(bind(F.lower(graph_profile(name)), parts), strip_ascii_ws)
    return F.filter(pieces, lambda p: p != F.lit(""))


def _replace_words(s: Column, words, repl: str) -> Column:
    for w in words:
        s = F.regexp_replace(s, whole_word(w), repl)
    return s


def _cut_after(s: Column, phrase_re: str, phrase_len: int, present: Column) -> Column:
    """Keep the text after the last occurrence of a phrase when the name is long enough."""
    cut = F.regexp_replace(s, "(?s)^.*" + phrase_re, "")
    return F.when(present & (F.length(s) > phrase_len + 4), cut).otherwise(s)


def _phrase_cutter(phrase: str):
    pat = whole_word(phrase)

    def cut(v: Column) -> Column:
        return _cut_after(v, pat, len(phrase), v.rlike(pat))

    return cut


def _rough_cutter(phrase: str):
    pat = whole_word(phrase)

    def cut(v: Column) -> Column:
        a = strip_ascii_ws(collapse_spaces(F.regexp_replace(v, "(?s)^.*" + pat, "")))
        return F.when(v.rlike(pat) & (F.length(a) > 2), a).otherwise(v)

    return cut


def _rough_dropper(word: str):
    pat = whole_word(word)

    def drop(v: Column) -> Column:
        a = strip_ascii_ws(collapse_spaces(F.regexp_replace(v, pat, " ")))
        return F.when(F.length(a) > 2, a).otherwise(v)

    return drop


def _fixpoint_step(s: Column) -> Column:
    def step(p: Column) -> Column:
        u = F.when(p.startswith("(") & p.endswith(")") & (F.length(p) >= 2),
                   F.substring(p, F.lit(2), F.length(p) - 2)).otherwise(p)
        lead = F.regexp_replace(u, r"^(?:[-):/]|client(?![A-Za-z0-9_]))+", "")
        return bind(F.regexp_replace(lead, r"[(:/]+$", ""),
                    lambda t: F.when(F.instr(t, "(") == 0, F.regexp_replace(t, r"\)+$", "")).otherwise(t))

    return bind(graph_profile(s), step)


def name_key(alias: Column) -> Column:
    """Cleaned name key of one alias; '' when nothing is left."""
    s = alias
    s = F.when(F.instr(s, "city") == 0, F.regexp_replace(s, whole_word("co"), " ")).otherwise(s)
    s = F.regexp_replace(s, r"[?',.]", " ")
    s = F.regexp_replace(s, whole_word("u s a"), "usa")
    s = F.regexp_replace(s, whole_word("u s"), "us")
    s = F.regexp_replace(s, whole_word("assn"), "association")
    s = F.regexp_replace(s, "&", " and ")
    s = _replace_words(s, LEGAL_FORM_WORDS, " ")
    s = graph_profile(s)
    for ph in INTERMEDIARY_PHRASES:
        s = bind(s, _phrase_cutter(ph))
    s = bind(s, lambda v: _cut_after(v, re.escape("(for "), len("(for "), F.instr(v, "(for ") > 0))
    # Repeat the clean-up until nothing changes; each real step removes at least one character,
    # so the string length bounds the number of steps.
    init = F.struct(s.alias("s"), F.lit(False).alias("done"))
    loop = F.aggregate(
        F.sequence(F.lit(0), F.coalesce(F.length(s), F.lit(0))),
        init,
        lambda acc, _: F.when(acc["done"], acc).otherwise(
            bind(_fixpoint_step(acc["s"]), lambda n: F.struct(n.alias("s"), (n == acc["s"]).alias("done")))
        ),
    )["s"]
    return graph_profile(F.regexp_replace(loop, "-", " "))


def acronym_pattern(words: Column) -> Column:
    """Regex that matches the acronyms a list of words may give."""
    opt = F.array(*[F.lit(w) for w in ACRONYM_OPTIONAL_WORDS])

    def piece(w: Column) -> Column:
        first = F.substring(w, 1, 1)
        expr = F.when(F.array_contains(opt, w), F.concat(F.lit("(?:"), first, F.lit(")?")))
        for word, alts in ACRONYM_ALTERNATES.items():
            expr = expr.when(w == word, F.lit("(?:" + "|".join(sorted(alts, key=len, reverse=True)) + ")"))
        return expr.otherwise(F.concat(F.lit(r"\Q"), first, F.lit(r"\E")))

    return F.concat(F.lit("^"), F.array_join(F.transform(words, piece), ""), F.lit("$"))


def acronym_variants(alias: Column) -> Column:
    """``[long name, acronym]`` when the alias ends in a bracketed acronym of its words, else ``[alias]``."""
    m = r"^([A-Za-z0-9_' ]*)\((.*)\)$"
    long_name = F.regexp_extract(alias, m, 1)
    acro = F.regexp_extract(alias, m, 2)
    words = F.filter(F.split(long_name, " "), lambda w: w != "")
    matched = alias.rlike(m) & (F.size(words) > 0)
    hit = matched & F.coalesce(F.regexp_like(acro, acronym_pattern(words)), F.lit(False))
    return F.when(hit, F.array(graph_profile(long_name), graph_profile(acro))).otherwise(F.array(alias))


def rough_name(learned: Column) -> Column:
    """Rough name of learned matching: punctuation to spaces, intermediaries cut, generic words removed.

    A cut or removal applies only if more than two characters remain.
    """
    s = collapse_spaces(F.regexp_replace(learned, r"[-.,()]", " "))
    for k, v in ROUGH_SUBSTITUTIONS:
        s = F.regexp_replace(s, re.escape(k) if not k[0].isalnum() else whole_word(k), v)
    for ph in ROUGH_CUT_AFTER:
        s = bind(s, _rough_cutter(ph))
    for w in ROUGH_GENERIC_WORDS + ROUGH_SHORT_TOKENS:
        s = bind(s, _rough_dropper(w))
    return s
