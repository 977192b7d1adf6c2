"""Sentence patterns and matching rules for licence detection.

Sentence patterns are regexes over normalised text: lowercase, single spaces between words, no
punctuation except the dot in version numbers, and the spelling "license". Rules are regexes over
sequences of sentence ids, where each id is followed by one space.
"""

from __future__ import annotations

from typing import NamedTuple

# An unrecognised sentence is classified as legal text if it contains one of these terms, otherwise as prose.
LEGAL_TERMS_PATTERN = "licen[cs]|copyright|warrant[iy]|redistribution"
# Prefilter: every known sentence contains one of these keywords, so other sentences can skip normalisation.
KEYWORD_PATTERN = (
    f"{LEGAL_TERMS_PATTERN}|under|subject|permission|reserved|domain|provided|endorse"
)

_GRANTED = "(?:licensed|released|distributed|published|available|provided|modify it) under|subject to"
_UNDER = f"(?:{_GRANTED}) (?:the terms of )?(?:the |an? )?"
_TAG = "spdx license identifier "
_VERSION = "(?:version |v ?)?"

# Creative Commons licences: (abbreviated conditions, full conditions, family). Longer variants come first.
_CREATIVE_COMMONS = {
    "CC-BY-NC-ND": (
        "by nc nd",
        "attribution non ?commercial no ?deriv(?:ative)?s",
        "non_commercial",
    ),
    "CC-BY-NC-SA": (
        "by nc sa",
        "attribution non ?commercial share ?alike",
        "non_commercial",
    ),
    "CC-BY-NC": ("by nc", "attribution non ?commercial", "non_commercial"),
    "CC-BY-ND": ("by nd", "attribution no ?deriv(?:ative)?s", "restricted"),
    "CC-BY-SA": ("by sa", "attribution share ?alike", "copyleft"),
    "CC-BY": ("by", "attribution", "permissive"),
}

# GNU licences: (name qualifier, abbreviation, version pattern).
_GNU = {
    "AGPL-3.0": ("affero ", "agpl", r"3(?:\.0)?"),
    "LGPL-3.0": ("lesser ", "lgpl", r"3(?:\.0)?"),
    "LGPL-2.1": ("lesser ", "lgpl", r"2\.1"),
    "GPL-3.0": ("", "gpl", r"3(?:\.0)?"),
    "GPL-2.0": ("", "gpl", r"2(?:\.0)?"),
}


def _build_creative_commons_pattern(abbreviation: str, full_name: str) -> str:
    return f"(?:cc {abbreviation}|creative commons {full_name})"


def _build_gnu_pattern(qualifier: str, abbreviation: str, version: str) -> str:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    return f"(?:gnu {qualifier}general public license{publisher} |(?:gnu )?{abbreviation} ?){_VERSION}{version}"


# Licences that a single sentence can grant by name: (name pattern, family).
_NAMED_LICENSES = {
    **{
        f"{name}-{version}": (
            f"{_build_creative_commons_pattern(abbreviation, full_name)} (?:license )?{_VERSION}{version}",
            family,
        )
        for name, (abbreviation, full_name, family) in _CREATIVE_COMMONS.items()
        for version in ("4.0", "3.0")
    },
    **{
        name: (_build_creative_commons_pattern(*names), family)
        for name, (*names, family) in _CREATIVE_COMMONS.items()
    },
    **{name: (_build_gnu_pattern(*parts), "copyleft") for name, parts in _GNU.items()},
    "MPL-2.0": (rf"(?:mozilla public license|mpl) {_VERSION}2\.0", "copyleft"),
    "EPL-2.0": (rf"(?:eclipse public license|epl) {_VERSION}2\.0", "copyleft"),
    "Apache-2.0": (
        rf"apache (?:software )?(?:license )?{_VERSION}2(?:\.0)?",
        "permissive",
    ),
    "BSD-3-Clause": ("(?:bsd 3 clause|3 clause bsd|new bsd)", "permissive"),
    "BSD-2-Clause": ("(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    "MIT": ("mit", "permissive"),
    "ISC": ("isc", "permissive"),
    "CC0-1.0": ("(?:cc0|creative commons zero)", "public_domain"),
    "Unlicense": ("unlicense", "public_domain"),
}

# If several patterns match at the same position, the first one listed takes precedence.
SENTENCE_PATTERNS = {
    "denial": rf"(?:not|never|no longer|isn t) (?:be |been )?{_UNDER}\w+",
    **{
        f"under:{name}": f"(?:{_UNDER}|{_TAG}){pattern}"
        for name, (pattern, _) in _NAMED_LICENSES.items()
    },
    "any-later-version": "(?:or at your option any later version|(?<![a-z] )or later)",
    "rights-reserved": "all rights reserved",
    "copyright": r"copyright (?:c )?\d{4}",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "be used to endorse or promote products derived from this software without specific prior",
    "as-is": "software is provided (?:by [a-z0-9 ]{1,80} )?as is",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?:dedicated to|placed in|released into|work is in) the public domain",
}

# Fallback ids for unrecognised sentences.
OTHER_LEGAL = "legal"
PROSE = "prose"


class Rule(NamedTuple):
    license: str
    family: str
    sequence: str


# Each rule consumes the sentences it matches, so more specific rules must come first.
RULES = (
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-endorse (?:as-is )?",
    ),
    Rule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary as-is "),
    Rule("MIT", "permissive", "mit-grant mit-notice (?:as-is )?"),
    Rule("MIT-0", "permissive", "mit-grant as-is "),
    Rule("ISC", "permissive", "isc-grant as-is "),
    Rule("Unlicense", "public_domain", "unlicense-grant "),
    *(
        Rule(f"{name}-or-later", "copyleft", f"under:{name} any-later-version ")
        for name in _GNU
    ),
    *(
        Rule(name, family, f"under:{name} ")
        for name, (_, family) in _NAMED_LICENSES.items()
    ),
    Rule("Public-Domain", "public_domain", "public-domain "),
    Rule("All-Rights-Reserved", "restricted", "rights-reserved "),
)

# Directly between a copyright line and a grant, "all rights reserved" is boilerplate and is matched with the grant.
PREAMBLE = "(?:copyright rights-reserved )?"

# Ordered from most to least restrictive.
FAMILIES = ("restricted", "non_commercial", "copyleft", "permissive", "public_domain")
