"""Licences quoted or declared in texts, recognised by known sentences and notices.

A text becomes one line of lower-case words, in which different spellings of a licence's name are made equal
(``SPELLINGS``). Known are the ``SENTENCES`` of licence texts, and notices: a licence of ``NOTICES`` after words
such as "under the terms of" or "License:". Their identifiers, in text order, are matched against ordered rules:
a licence applies if the sentences of its rule occur in that order, whatever stands between them. Texts without
any anchor word are passed over.

Everything is one projection of DataFrame expressions, so there is no shuffle. Null and empty texts have
no sentences and no licences; repeated rows get equal results.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

#: Sentences of common licences, as lower-case words.
SENTENCES = {
    "apache2-use": "you may not use this file except in compliance with the license",
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
        "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
        "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
        "furnished to do so subject to the following conditions"
    ),
    "mit-keep": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "bsd-use": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        "conditions are met"
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
    ),
    "bsd-name": "endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies"
    ),
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is",
    "unlicense-free": "this is free and unencumbered software released into the public domain",
    "zlib-grant": (
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and "
        "redistribute it freely subject to the following restrictions"
    ),
    "boost-grant": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license"
    ),
    "reserved": "all rights reserved",
}
#: Spellings of licence names, as patterns over lower-case words, and what replaces them, in this order.
SPELLINGS = (
    (r"\blicence", "license"),
    (r"\b(?:gnu )?(?:lesser|library) general public license(?: lgpl)?\b|\bgnu lgpl", "lgpl"),
    (r"\b(?:gnu )?affero general public license(?: agpl)?\b|\bgnu agpl", "agpl"),
    (r"\bgnu general public license(?: gpl)?\b|\bgnu gpl", "gpl"),
    (r"\bmozilla public license(?: mpl)?\b", "mpl"),
    (r"\beclipse public license(?: epl)?\b", "epl"),
    (r"\beuropean union public license(?: eupl)?\b", "eupl"),
    # The GPL and the AGPL name each other where they allow to combine works.
    (r"(?<!work licensed under )\bversion (\d(?: \d)?) of the ([al]?gpl|mpl|epl|eupl|apache license)\b", "$2 $1"),
    (
        r"\b([al]?gpl|mpl|epl|eupl|apache|artistic)(?: software)?(?: license)?(?: as published by the free software foundation)?"
        r"(?: either)?(?: version| ?v)? ?(\d)",
        "$1 $2",
    ),
    (r"\b([al]?gpl|mpl|epl|apache|artistic) (\d)(?! \d\b)", "$1 $2 0"),
    (r"\b([al]?gpl \d \d)(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?\b", "$1 or later"),
    (r"\bcreativecommons org publicdomain zero\b", "under cc0"),
    (r"\bcreativecommons org licenses\b", "under cc"),
    (r"\b(?:creative commons (?:cc0|zero|0)|cc0|cc zero)(?: universal)?(?: version| v)?(?: ?1 0)?\b", "cc0 1 0"),
    (r"\b(?:creative commons|cc)(?: license)? (?:attribution|by)\b", "cc by"),
    (r"\bcc by non ?commercial\b", "cc by nc"),
    (r"\bcc by( nc)? share ?alike\b", "cc by$1 sa"),
    (r"\bcc by( nc)? no ?deriv(?:ative)?s?(?: works)?\b", "cc by$1 nd"),
    (r"\b(cc by(?: nc)?(?: sa| nd)?)(?: international| unported)?(?: license)?(?: version| v)? ?(\d \d)\b", "$1 $2"),
    (r"\b(?:new|revised|modified|3 clause|three clause) bsd\b|\bbsd (?:3|three) clause\b", "bsd 3 clause"),
    (r"\b(?:simplified|2 clause|two clause) bsd\b|\bbsd (?:2|two) clause\b", "bsd 2 clause"),
    (r"\bboost software license(?: version)?(?: 1 0)?\b", "bsl 1 0"),
    (r"\b(?:expat|mit x11|x11 mit) license\b", "mit license"),
)
#: Licences recognised by notices. Those without a version stand for notices that give none.
NOTICES = (
    "Apache-2.0", "MIT", "GPL-3.0-only", "GPL-3.0-or-later", "CC-BY-NC-4.0", "CC-BY-4.0",
    *(f"{x}-{y}" for x in ("GPL-1.0", "GPL-2.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for y in ("only", "or-later")),
    *(
        f"CC-{x}-{y}" for x in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for y in ("1.0", "2.0", "2.5", "3.0", "4.0")
        if (x, y) not in (("BY", "4.0"), ("BY-NC", "4.0"))
    ),
    "CC0-1.0", "Apache-1.1", "MPL-1.1", "MPL-2.0", "EPL-1.0", "EPL-2.0", "EUPL-1.1", "EUPL-1.2", "BSD-2-Clause", "BSD-3-Clause", "0BSD", "ISC", "Zlib",
    "BSL-1.0", "Unlicense", "WTFPL", "Artistic-2.0",
    "GPL", "LGPL", "AGPL", "MPL", "BSD", "CC-BY", "CC-BY-SA", "CC-BY-ND", "CC-BY-NC", "CC-BY-NC-SA", "CC-BY-NC-ND",
)
NOTICE_NAMES = {
    "Apache-2.0": "apache2-notice", "MIT": "mit-notice", "GPL-3.0-only": "gpl3-notice", "GPL-3.0-or-later": "gpl-free",
    "CC-BY-NC-4.0": "cc-by-nc4-notice", "CC-BY-4.0": "cc-by4-notice",
}
#: What stands before the licence's name in a notice.
LEAD = (
    r"(?:under|(?:governed|covered) by|subject to|licensed as|licenses? as|license identifier as|license is)"
    r"(?: (?:the|a|an|terms|and|conditions|of|either|both))*"
)
#: Licence and the sentences that must occur in this order.
RULES = (
    *((licence, (NOTICE_NAMES.get(licence, f"{licence.lower()}-notice"),)) for licence in NOTICES),
    ("Apache-2.0", ("apache2-use",)),
    ("MIT", ("mit-grant", "mit-keep")),
    ("BSD", ("bsd-use", "bsd-source")),
    ("BSD-3-Clause", ("bsd-use", "bsd-source", "bsd-name")),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense-free",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("proprietary", ("reserved",)),
)
#: Every known sentence and notice holds one of these.
ANCHORS = r"licen|permission|redistribut|reserved|public\s*domain|under\s|(?:governed|covered)\s+by|subject\s+to"


def _notices() -> dict[str, str]:
    """The words of each licence in a notice, and the notice's name."""
    found = {}
    for licence, (name, *_) in RULES[: len(NOTICES)]:
        words = re.sub(r"[^a-z0-9]+", " ", licence.lower())
        found[words] = name
        if words.endswith(" only"):
            found[words.removesuffix(" only")] = name
    return found


def licence_words(text: Column) -> Column:
    """A text as one line of lower-case words, with equal spellings of licence names."""
    words = F.regexp_replace(F.lower(text), r"(licen[sc]es?|license-identifier)[\"']?\s*[:=]", "$1 as ")
    words = F.regexp_replace(words, r"(?<=\d)\+", " or later ")
    words = F.trim(F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "))
    for pattern, name in SPELLINGS:
        words = F.regexp_replace(words, pattern, name)
    return words


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``license_sentences`` (identifiers in text order) and ``licenses`` (distinct, in the order of the rules)."""
    notices = _notices()
    either = lambda words: "(?:" + "|".join(sorted(words, key=len, reverse=True)) + ")(?![^ ])"
    # A notice can name several licences: "under MIT or Apache-2.0".
    more = r"\G(?: license)? (?:and|or|and or)(?: the)? "
    pattern = f"(?<![^ ]){either(SENTENCES.values())}|(?<![^ ]){LEAD} {either(notices)}|{more}{either(notices)}"
    known = F.create_map(*map(F.lit, chain.from_iterable([*((words, name) for name, words in SENTENCES.items()), *notices.items()])))
    name_of = lambda x: F.coalesce(
        F.try_element_at(known, x), F.try_element_at(known, F.regexp_replace(x, f"^(?:{LEAD}|(?: license)? (?:and|or|and or)(?: the)?) (?={either(notices)}$)", ""))
    )
    names = F.transform(F.regexp_extract_all(licence_words(F.col(text)), F.lit(pattern), F.lit(0)), name_of)
    relevant = F.lower(text).rlike(ANCHORS)
    others = [c for c in docs.columns if c not in ("license_sentences", "licenses")]
    found = docs.select(*others, F.when(relevant, names).otherwise(F.array().cast("array<string>")).alias("license_sentences"))
    line = F.concat(F.lit(" "), F.array_join("license_sentences", "  "), F.lit(" "))
    single = F.create_map(*map(F.lit, chain.from_iterable((names[0], licence) for licence, names in RULES if len(names) == 1)))
    matches = [F.when(line.rlike(".*".join(f" {name} " for name in names)), F.lit(licence)) for licence, names in RULES if len(names) > 1]
    applied = F.concat(F.transform("license_sentences", lambda x: F.try_element_at(single, x)), F.array(*matches))
    order = F.array(*map(F.lit, dict.fromkeys(licence for licence, _ in RULES)))
    return found.withColumns({
        "licenses": F.when(F.size("license_sentences") > 0, F.array_intersect(order, applied)).otherwise(F.array().cast("array<string>")),
        "license_sentences": F.array_distinct("license_sentences"),
    }).select(*others, "license_sentences", "licenses")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document and the sentences they were recognised by."""
    return scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses", "license_sentences")
