"""Licence recognition by sentence rules.

A text is read as a row of words, so it does not matter how a notice is
wrapped, indented, punctuated or marked as a comment. Known licence sentences
are found anywhere in that row in one Aho-Corasick pass. Their identifiers, in
the order of the text, are then matched against ordered rules: each rule is a
sequence of identifiers that makes up a licence, longer and more specific ones
first. Identifiers that a rule used are gone for later rules. The name of a
licence is such a sentence only where the words around it grant or declare
that licence; denials, comparisons and passing mentions don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.licence_names import TAG, licence_names, tagged_licences

# Known licence sentences, or the part of them that does not vary: identifier, and its forms. The names of licences
# are known too, each with the licence as its identifier.
SENTENCES = {
    "mitGrant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "mitNotice": ["The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software",
                  "The above copyright notice and this permission notice (including the next paragraph) shall be "
                  "included in all copies or substantial portions of the Software"],
    "iscGrant": [f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee "
                 "is hereby granted" for both in ("and", "and/or")],
    "iscNotice": ["provided that the above copyright notice and this permission notice appear in all copies"],
    "bsdGrant": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "bsdSource": ["Redistributions of source code must retain the above copyright notice"],
    "bsdBinary": ["Redistributions in binary form must reproduce the above copyright notice"],
    "bsdAdvertising": ["All advertising materials mentioning features or use of this software must display the following"],
    "bsdNames": ["to endorse or promote products derived from this software without"],
    "zlibGrant": ["Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely"],
    "boostGrant": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                   "software and accompanying documentation covered by this license"],
    "unlicenseGrant": ["This is free and unencumbered software released into the public domain"],
    "rightsReserved": ["All rights reserved"],
    # The titles of whole licence texts, which mention other licences, and their last sentences.
    "text:GPL-1.0": ["GNU General Public License Version 1, February 1989"],
    "text:GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "text:GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "text:LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "text:LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "text:LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "text:AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "text:GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002"],
    "text:GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "text:Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "text:MPL-2.0": ["Mozilla Public License Version 2.0 1"],
    "textEnd": ["END OF TERMS AND CONDITIONS", "why-not-lgpl.html", "That's all there is to it",
                "use the GNU Lesser General Public License instead of this License",
                "use the GNU Library General Public License instead of this License",
                "how to apply and follow the GNU AGPL", "to permit their use in free software",
                "permanent authorization for you to choose that version for the Library",
                "Incompatible With Secondary Licenses\", as defined by the Mozilla Public License, v. 2.0"],
}

# Ordered rules: licence, and a pattern of identifiers that follow one another. The rights that the copyright line
# of a permissive notice reserves are part of that notice.
RULES = [
    ("BSD-4-Clause", "(rightsReserved )?bsdGrant bsdSource bsdBinary bsdAdvertising bsdNames"),
    ("BSD-3-Clause", "(rightsReserved )?bsdGrant bsdSource bsdBinary bsdNames"),
    ("BSD-2-Clause", "(rightsReserved )?bsdGrant bsdSource bsdBinary"),
    ("MIT", "(MIT )?(rightsReserved )?mitGrant mitNotice"),
    ("ISC", "(rightsReserved )?iscGrant iscNotice"),
    ("0BSD", "(rightsReserved )?iscGrant"),
    ("Zlib", "zlibGrant"),
    ("BSL-1.0", "boostGrant"),
    ("Unlicense", "unlicenseGrant"),
]
WHOLE_TEXT = re.compile(r"(?<!\S)text:(\S+)(?:(?: (?!text:)\S+)* textEnd(?!\S))?")

# Every known sentence has one of these words, or means nothing without one that has.
CUES = (r"(?i)licen[sc]|reserved|permission|permitted|redistribut|endorse|gpl|gfdl|commons|\bcc\b|cc0|unencumbered|"
        r"\bmit\W+no\b|zero\W+clause|\b(?:released|distributed|available|published)\W+under\b")
# Different spellings of one word, and "+" behind a version.
SPELLINGS = [(re.compile(pattern), word) for pattern, word in (
    ("licence", "license"), ("noncommercial", "non commercial"), ("sharealike", "share alike"),
    (r"no[ -]?deriv(?:ative)?s(?: works)?\b", "noderivs"), (r"(?<=[0-9])\+(?![^\s,;.:)])", " or later"))]
# Letters that mark a comment line, the word "version" before a number, and ".0" behind one.
UNREAD = re.compile(r"^[ \t]*(?:dnl|rem)\b|(?:\b|(?<=[gme]pl))v(?:er(?:sion)?)?[^a-z0-9]{0,20}(?=[0-9])|"
                    r"(?<=[gme]pl)(?=[0-9])|(?<=[0-9])(?<!\.[0-9])\.0(?!\.?[0-9])", re.MULTILINE)
WORD = re.compile(r"[0-9]+(?:\.[0-9]+)+|[a-z0-9]+|[.!?](?=[^a-z0-9\s]{0,3}(?:\s|$))")


def normalised(text: str) -> str:
    """Small-letter words and sentence ends, a space around each; versions and spellings in one form."""
    text = text.lower()
    for pattern, word in SPELLINGS:
        text = pattern.sub(word, text)
    return f" {' '.join(WORD.findall(UNREAD.sub(' ', text)))} "


@lru_cache(maxsize=1)
def known_sentences() -> ahocorasick.Automaton:
    known = ahocorasick.Automaton()
    for name, form in [*licence_names(), *((name, form) for name, forms in SENTENCES.items() for form in forms)]:
        form = normalised(form)
        known.add_word(form, (name, len(form)))
    known.make_automaton()
    return known


@lru_cache(maxsize=1)
def spelled() -> dict[str, str]:
    """Known licences by their names in small letters."""
    return {licence.lower(): licence for licence, _ in licence_names()}


# Words that make the sentence around a licence's name a grant or a declaration, and words before it that deny it.
DECLARING = re.compile(r" (?:licen[cs]\w*|released|distributed?|redistribute|available|published|provided|offered|covered|governed|"
                       r"under|terms|copyright|copyrighted|comply|compliance) ")
DENYING = re.compile(r" (?:not|never|no longer|isn t|aren t|neither|nor|unlike|instead of|rather than)(?: [^ .!?]+){0,3} $")
SENTENCE_END = re.compile(r" [.!?] ")
NEARBY = 120


def declares(words: str, start: int, end: int, others: list[tuple[int, int]]) -> bool:
    """Whether the sentence around a licence's name, at start to end of the normalised words, declares that licence.

    A name with hardly a word beside it, as in a heading, does too. `others`
    are the names next to it; their words don't count.
    """
    before = SENTENCE_END.split(words[max(0, start - NEARBY):start + 1])[-1]
    after = SENTENCE_END.split(words[end - 1:end + NEARBY])[0]
    if DENYING.search(f" {before.lstrip()}"):
        return False
    granting = lambda low, high: DECLARING.search(words[low:high].replace(" license ", "  "))
    if granting(start, end):
        return True
    around = list(words[start - len(before) + 1:end - 1 + len(after)])
    for low, high in [(start, end), *(other for other in others if not granting(*other))]:
        low, high = max(0, low - start + len(before) - 1), max(0, high - start + len(before) - 1)
        around[low:high] = " " * len(around[low:high])
    rest = "".join(around).split()
    return len(rest) <= 3 or bool(DECLARING.search(f" {' '.join(rest)} "))


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known licence sentences of a text, in order, then the licences of its SPDX tags.

    A sentence inside a longer known one does not count, nor does a licence's
    name where nothing declares the licence.
    """
    tagged = [licence for tag in TAG.findall(text) for licence in tagged_licences(tag, spelled())]
    words = normalised(TAG.sub(" . ", text))
    hits = sorted((last + 1 - length, -length, name) for last, (name, length) in known_sentences().iter(words))
    found, end = [], 0
    for start, length, name in hits:
        if start - length > end:
            end = start - length
            found.append((start, end, name))
    spans = [(start, end) for start, end, _ in found]
    return [name for n, (start, end, name) in enumerate(found)
            if name in SENTENCES or declares(words, start, end, spans[max(0, n - 3):n + 4])] + tagged


def match_rules(ids: list[str]) -> list[str]:
    """Licences granted by RULES, in their order, then those named, then "Proprietary" if other rights are reserved.

    Each identifier serves one rule. A family without a version is left out
    beside one of its versions.
    """
    left, found = WHOLE_TEXT.sub(r"\1", " ".join(ids)), []
    for licence, rule in RULES:
        left, times = re.subn(rf"(?<!\S)(?:{rule})(?!\S)", "-", left)
        found += [licence] * bool(times)
    named = left.split()
    found += [name for name in named if name != "-" and name not in SENTENCES]
    found += ["Proprietary"] * ("rightsReserved" in named)
    families = {re.split("-[0-9]", licence)[0] for licence in found if re.search("-[0-9]", licence) and licence != "MIT-0"}
    return [licence for licence in dict.fromkeys(found) if licence not in families]


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `licences` its whole text grants or declares, and the `sentences` they rest on.

    Both arrays are empty for texts without licence sentences, empty texts and
    null texts. Repeated rows are read alike; an empty table gives no rows. Texts that hold none of the words every known sentence needs
    are not searched.
    """
    table = docs.select(F.col(id_col).alias("id"), F.when(F.col(text_col).rlike(CUES), F.col(text_col)).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [sentence_ids(text) if text else [] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(column, pa.list_(pa.string())) for column in (
                map(match_rules, ids), ids))], ["id", "licences", "sentences"])

    kind = table.schema["id"].dataType.simpleString()
    return (table.mapInArrow(find, f"id {kind}, licences array<string>, sentences array<string>")
            .withColumnRenamed("id", id_col))
