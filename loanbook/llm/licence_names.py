"""Names of licences, in the forms in which texts mention them.

`licence_names()` lists (licence, form) for the common licence families.
Licences are named by their SPDX identifiers, where "GPL-2.0" stands for that
version alone and "GPL-2.0-or-later" for a choice of later ones. A name without
a version gives the family alone, such as "GPL".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

# Family, versions, full names, and short names that need a word about licensing beside them.
FAMILIES = [
    ("GPL", "1.0 2.0 3.0", ["GNU General Public License", "GNU GPL", "GPL"], []),
    ("LGPL", "2.0 2.1 3.0", ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"], []),
    ("AGPL", "1.0 3.0", ["GNU Affero General Public License", "GNU AGPL", "AGPL"], []),
    ("GFDL", "1.1 1.2 1.3", ["GNU Free Documentation License", "GFDL"], []),
    ("Apache", "1.0 1.1 2.0", ["Apache License", "Apache Software License"], ["Apache"]),
    ("MPL", "1.0 1.1 2.0", ["Mozilla Public License"], ["MPL"]),
    ("EPL", "1.0 2.0", ["Eclipse Public License"], ["EPL"]),
    ("EUPL", "1.0 1.1 1.2", ["European Union Public Licence"], ["EUPL"]),
    ("CDDL", "1.0 1.1", ["Common Development and Distribution License"], ["CDDL"]),
    ("CPL", "1.0", ["Common Public License"], ["CPL"]),
    ("Artistic", "1.0 2.0", ["Artistic License"], ["Artistic"]),
    ("BSL", "1.0", ["Boost Software License"], ["Boost"]),
    ("BUSL", "1.1", ["Business Source License"], ["BUSL"]),
    ("OFL", "1.0 1.1", ["SIL Open Font License", "Open Font License"], ["OFL"]),
    ("ODbL", "1.0", ["Open Database License"], ["ODbL"]),
    ("OSL", "1.0 2.0 2.1 3.0", ["Open Software License"], ["OSL"]),
    ("AFL", "2.0 2.1 3.0", ["Academic Free License"], ["AFL"]),
]
# Licences without versions, or with one only.
SINGLE = [
    ("MIT", [], ["MIT", "MIT/Expat", "Expat", "MIT/X11"]),
    ("MIT-0", ["MIT No Attribution"], ["MIT-0", "MIT No Attribution"]),
    ("BSD", [], ["BSD", "BSD-style"]),
    ("0BSD", ["Zero-Clause BSD", "BSD Zero Clause License"], ["0BSD", "Zero-Clause BSD", "BSD Zero Clause"]),
    ("BSD-2-Clause", [], ["BSD-2-Clause", "2-Clause BSD", "two-clause BSD", "Simplified BSD", "BSD 2-Clause \"Simplified\""]),
    ("BSD-3-Clause", [], ["BSD-3-Clause", "3-Clause BSD", "three-clause BSD", "New BSD", "Modified BSD", "Revised BSD",
                          "BSD 3-Clause \"New\" or \"Revised\""]),
    ("BSD-4-Clause", [], ["BSD-4-Clause", "4-Clause BSD", "four-clause BSD", "Original BSD"]),
    ("ISC", ["Internet Systems Consortium License"], ["ISC"]),
    ("Zlib", ["zlib/libpng license"], ["zlib"]),
    ("Unlicense", ["the Unlicense", "License: Unlicense", "unlicense.org"], []),
    ("WTFPL", ["Do What The Fuck You Want To Public License"], ["WTFPL"]),
    ("PostgreSQL", [], ["PostgreSQL"]),
    ("PSF-2.0", ["Python Software Foundation License"], ["PSF"]),
    ("NCSA", ["University of Illinois/NCSA Open Source License"], ["NCSA"]),
    ("Artistic", [f"{word} the Artistic License" for word in ("under", "of", "and", "or")] +
     ["The \"Artistic License\" Preamble"], []),
    ("CC0-1.0", ["CC0", "CC0 1.0", "Creative Commons Zero", "creativecommons.org/publicdomain/zero/1.0"], []),
]
# Also plain words: without a version they name no licence.
PLAIN_WORDS = {"Artistic License", "Artistic Licence", "Open Software License"}
CREATIVE_COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
LATER = ["or later", "or newer", "or above", "or greater", "or higher", "or any later", "or (at your option) any later",
         "of the License, or (at your option) any later", "of the License, or any later", "of the License, or later"]
PUBLISHED = ["", " as published by the Free Software Foundation", " as published by the Free Software Foundation, either",
             ", either"]
BESIDE = ["License: {}", "License is {}", "License is the {}", "Licensed {}", "{} License", "{} Licence", "{} licensed",
          *(f"{verb} under {the}{{}}" for verb in ("licensed", "released", "distributed", "available", "published")
            for the in ("", "the ", "a "))]


def family_names(family: str, versions: str, full: list[str], short: list[str]) -> Iterator[tuple[str, str]]:
    gnu = "GNU" in full[0]
    for name in [*full, *(form.format(name) for name in short for form in BESIDE)]:
        if name not in PLAIN_WORDS:
            yield family, name
        for version in versions.split():
            later = f"{family}-{version}" + "-or-later" * gnu
            for published in PUBLISHED if gnu else [""]:
                yield f"{family}-{version}", f"{name}{published} {version}"
                yield from ((later, f"{name}{published} {version} {tail}") for tail in LATER if gnu)
            yield f"{family}-{version}", f"version {version} of the {name}"
            yield from ((later, f"version {version} {tail} of the {name}") for tail in LATER[:7] if gnu)
            yield from ((later, f"version {version} of the {name}{published} {tail}")
                        for published in PUBLISHED[:2] for tail in LATER[:7] if gnu)
    for name in short:
        for version in versions.split():
            yield from ((f"{family}-{version}", form.format(f"{name} {version}")) for form in BESIDE)


def creative_commons_names() -> Iterator[tuple[str, str]]:
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        words = " ".join(CREATIVE_COMMONS[part] for part in code.split("-"))
        names = [f"Creative Commons {words}", f"Creative Commons {words} License", f"CC {code}", f"Creative Commons {code}",
                 f"creativecommons.org/licenses/{code}"]
        for name in [*names, *(form.format(f"CC {code}") for form in BESIDE)]:
            if name != "CC BY":  # also how a copy was sent
                yield f"CC-{code}", name
            yield from ((f"CC-{code}-{version}", f"{name} {version}") for version in ("1.0", "2.0", "2.5", "3.0", "4.0"))


def licence_names() -> Iterator[tuple[str, str]]:
    for family in FAMILIES:
        yield from family_names(*family)
    for licence, full, short in SINGLE:
        yield from ((licence, name) for name in [*full, *(form.format(name) for name in short for form in BESIDE)])
    yield from creative_commons_names()


# "SPDX-License-Identifier:" and identifiers joined by AND, OR and WITH, with brackets.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*((?:\([ \t]*){0,9}[a-z0-9][a-z0-9.+:-]*"
                 r"(?:[ \t)]{1,9}(?:AND|OR|WITH)[ \t(]{1,9}[a-z0-9][a-z0-9.+:-]*)*)", re.IGNORECASE)


def tagged_licences(expression: str, spelled: dict[str, str]) -> list[str]:
    """Licences of an SPDX expression; exceptions after WITH are none. `spelled` has known ones by small letters."""
    found = []
    words = re.sub("[()]", " ", expression).split()
    for before, word in zip([""] + words, words):
        if word.upper() not in ("AND", "OR", "WITH", "NONE", "NOASSERTION") and before.upper() != "WITH":
            word = re.sub(r"(?i)-only$", "", re.sub(r"\+$", "-or-later", word.rstrip(".:")))
            found.append(spelled.get(word.lower(), word))
    return found
