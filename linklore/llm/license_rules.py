"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns are Java regular expressions over normalised sentences: lower-case letters and digits with
single spaces between words, so "Apache License, Version 2.0" becomes "apache license version 2 0".
The wording comes from the public licence texts, and the names are SPDX identifiers where available.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and the sequence of sentence ids that identifies it. An id ending in ``?`` is optional."""

    license: str
    category: str
    sentences: str


# In order of precedence: grants from most to least restrictive, then proprietary if nothing is granted.
CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
    "proprietary",
)

# Cheap prefilter that skips most texts: every known sentence contains one of these once lowercased.
CUE_KEYWORDS = (
    "licen",
    "right",
    "©",
    "redistribut",
    "permission",
    "provided",
    "domain",
    "subject",
    "under",
)

GRANT_PATTERN = (
    r"(?:(?<!not )\b(?:licensed|released|distributed|published|available|offered|modify it)(?: to you)? under"
    r"|\bsubject to|\blicenses this file to you under|\bspdx license identifier|^license)"
    r" (?:the terms (?:and conditions )?of )?(?:.{1,60} (?:or|and) )?(?:the |an? )?"
)
CREATIVE_COMMONS_TERMS = {
    "NC": "non ?commercial",
    "ND": r"no ?deriv\w+(?: works)?",
    "SA": "share ?alike",
}
CREATIVE_COMMONS_KINDS = {
    "BY-NC-ND": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
CREATIVE_COMMONS_VERSIONS = ("4.0", "3.0", "2.0")
GNU_TITLES = {"AGPL": "affero ", "GPL": "", "LGPL": "(?:lesser|library) "}
GNU_VERSIONS = {"AGPL": ("3.0",), "GPL": ("3.0", "2.0"), "LGPL": ("3.0", "2.1", "2.0")}


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"(?:version |v ?)?{major}" + (
        r"(?: 0)?(?! [1-9]\b)" if minor == "0" else f" {minor}"
    )


def _gnu_pattern(family: str, version: str) -> str:
    name = f"(?:gnu )?(?:{GNU_TITLES[family]}general public license|{family.lower()})"
    publisher = f"(?: {family.lower()})?(?: as published by the free software foundation)?(?: either)?"
    return f"{name}{publisher} ?{_version_pattern(version)}"


def _creative_commons_pattern(kind: str, version: str) -> str:
    full_terms = "".join(
        f" {CREATIVE_COMMONS_TERMS[term]}" for term in kind.split("-")[1:]
    )
    short_name = kind.lower().replace("-", " ")
    return f"(?:cc|creative commons) (?:{short_name}|attribution{full_terms})(?: license)? {_version_pattern(version)}"


# Licences that a single sentence can grant by name, as (identifier, category, name pattern).
NAMED_LICENSES = (
    *(
        (f"CC-{kind}-{version}", category, _creative_commons_pattern(kind, version))
        for kind, category in CREATIVE_COMMONS_KINDS.items()
        for version in CREATIVE_COMMONS_VERSIONS
    ),
    *(
        (f"{family}-{version}", "copyleft", _gnu_pattern(family, version))
        for family, versions in GNU_VERSIONS.items()
        for version in versions
    ),
    (
        "MPL-2.0",
        "copyleft",
        f"(?:mozilla public license|mpl) {_version_pattern('2.0')}",
    ),
    (
        "EPL-2.0",
        "copyleft",
        f"(?:eclipse public license|epl) {_version_pattern('2.0')}",
    ),
    (
        "Apache-2.0",
        "permissive",
        f"apache(?: software)?(?: license)? {_version_pattern('2.0')}",
    ),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons (?:cc0|zero))"),
    ("Unlicense", "public_domain", "unlicense"),
)

SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c |copyright )?\d{4}",
    "rights-reserved": "all rights reserved",
    "as-is": "(?:software|work|program) is provided (?:by .{1,80} )?as is",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice (?:.{1,40} )?shall be included",
    "isc-permission": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": "endorse or promote products derived from this software without .{1,30} permission",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?<!not )(?:dedicated to|placed in|is in) the public domain",
    **{f"grant-{name}": GRANT_PATTERN + pattern for name, _, pattern in NAMED_LICENSES},
}

BSD_OPENING = "rights-reserved? bsd-permission bsd-source bsd-binary"
# Each rule consumes the sentences it matches, so longer sequences must precede their subsequences.
RULES = (
    LicenseRule("BSD-3-Clause", "permissive", f"{BSD_OPENING} bsd-endorsement as-is?"),
    LicenseRule("BSD-2-Clause", "permissive", f"{BSD_OPENING} as-is?"),
    LicenseRule(
        "MIT", "permissive", "rights-reserved? mit-permission mit-notice as-is?"
    ),
    LicenseRule("ISC", "permissive", "rights-reserved? isc-permission as-is"),
    LicenseRule("Unlicense", "public_domain", "unlicense-release"),
    *(
        LicenseRule(name, category, f"grant-{name}")
        for name, category, _ in NAMED_LICENSES
    ),
    LicenseRule("Public-Domain", "public_domain", "public-domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights-reserved"),
)
