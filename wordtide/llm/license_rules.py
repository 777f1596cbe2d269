"""Patterns for known license sentences, and rules that map sequences of them to licenses.

The phrases come from public license texts and their standard notices. Patterns match normalized sentences: lowercased,
with punctuation replaced by single spaces, "licence" by "license", and "v2" or "2.0" by "version 2".
Licenses are named by their SPDX identifiers.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    license: str
    category: str
    sentences: tuple[str, ...]


_GRANT = (
    r"(?<!not )(?<!not be )(?<!never )"
    r"(?:(?:licensed|released|distributed|available|published|provided|covered|modify it) under"
    r"|governed by|subject to|spdx license identifier)"
    r"(?: \S+){0,24}? "
)
_GPL = r"(?:general public license|gpl)"
_CC = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"
_NO_FURTHER_TERM = rf"(?!(?:{_NC}|{_SA}|{_ND})\b)"


def _version_pattern(version: str) -> str:
    return rf"(?:(?: (?!version)\S+){{0,10}} version)? {version}(?![.\d])"


# Licenses that a single sentence can grant by name, mapped to (category, pattern matching the name's variants).
_NAMES = {
    "AGPL-3.0": ("copyleft", rf"(?:affero {_GPL}|agpl){_version_pattern('3')}"),
    "LGPL-3.0": ("copyleft", rf"(?:lesser {_GPL}|lgpl){_version_pattern('3')}"),
    "LGPL-2.1": ("copyleft", rf"(?:lesser {_GPL}|lgpl){_version_pattern('2.1')}"),
    "GPL-3.0": ("copyleft", rf"(?<!affero )(?<!lesser ){_GPL}{_version_pattern('3')}"),
    "GPL-2.0": ("copyleft", rf"(?<!library )(?<!lesser ){_GPL}{_version_pattern('2')}"),
    "GFDL-1.3": (
        "copyleft",
        rf"(?:free documentation license|gfdl){_version_pattern('1.3')}",
    ),
    "MPL-2.0": ("copyleft", rf"(?:mozilla public license|mpl){_version_pattern('2')}"),
    "EPL-2.0": ("copyleft", rf"(?:eclipse public license|epl){_version_pattern('2')}"),
    "CC-BY-NC-ND": ("noncommercial", _CC + _NC + _ND),
    "CC-BY-NC-SA": ("noncommercial", _CC + _NC + _SA),
    "CC-BY-NC": ("noncommercial", _CC + _NC + _NO_FURTHER_TERM),
    "CC-BY-ND": ("no-derivatives", _CC + _ND),
    "CC-BY-SA": ("copyleft", _CC + _SA),
    "CC-BY": ("permissive", _CC + _NO_FURTHER_TERM),
    "Apache-2.0": (
        "permissive",
        rf"apache(?: software)?(?: license)?{_version_pattern('2')}",
    ),
    "BSD-3-Clause": (
        "permissive",
        r"(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    "BSD-2-Clause": ("permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "MIT": ("permissive", r"(?:mit license|(?<=under |identifier | or )mit)"),
    "ISC": ("permissive", r"(?:isc license|(?<=under |identifier | or )isc)"),
    "BSL-1.0": (
        "permissive",
        rf"(?:boost software license|bsl){_version_pattern('1')}",
    ),
    "CC0-1.0": ("public-domain", r"(?:cc0|creative commons zero)"),
    "Unlicense": ("public-domain", r"unlicense"),
}

SENTENCES = {
    **{f"grants:{name}": _GRANT + pattern for name, (_, pattern) in _NAMES.items()},
    "bsd-permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"this permission notice shall be included in all copies or substantial portions",
    "isc-permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with",
    "isc-notice": r"copyright notice and this permission notice appear in all copies",
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "zlib-alterations": r"altered source versions must be plainly marked as such",
    "unlicense-dedication": r"free and unencumbered software released into the public domain",
    "later-version": r"(?:or (?:at your option )?any later version|(?<=\d )or later)",
    "rights-reserved": (
        r"(?:all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados)"
    ),
}

# Prefilter: every known sentence contains one of these stems, so sentences without any are skipped.
LEGAL_STEMS = (
    *(
        "licen",
        "under",
        "governed",
        "subject",
        "distribut",
        "permission",
        "software",
        "source",
        "later",
    ),
    *("right", "recht", "droit", "derecho"),
)

_BSD = ("bsd-permission", "bsd-source", "bsd-binary")

# The first matching rule consumes its sentences, so longer sequences must come before their subsequences.
RULES = (
    Rule("BSD-4-Clause", "permissive", (*_BSD, "bsd-advertising", "bsd-endorsement")),
    Rule("BSD-3-Clause", "permissive", (*_BSD, "bsd-endorsement")),
    Rule("BSD-2-Clause", "permissive", _BSD),
    Rule("MIT", "permissive", ("mit-permission", "mit-notice")),
    Rule("MIT-0", "permissive", ("mit-permission",)),
    Rule("ISC", "permissive", ("isc-permission", "isc-notice")),
    Rule("0BSD", "permissive", ("isc-permission",)),
    Rule("Zlib", "permissive", ("zlib-permission", "zlib-origin", "zlib-alterations")),
    Rule("Unlicense", "public-domain", ("unlicense-dedication",)),
    *(
        Rule(f"{name}-or-later", "copyleft", (f"grants:{name}", "later-version"))
        for name in _NAMES
        if "GPL" in name
    ),
    *(
        Rule(name, category, (f"grants:{name}",))
        for name, (category, _) in _NAMES.items()
    ),
    Rule("all-rights-reserved", "proprietary", ("rights-reserved",)),
)
