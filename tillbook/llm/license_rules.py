"""Sentence patterns for license detection, and rules that map sequences of them to licenses.

Patterns are regular expressions over normalized sentences: lowercase, words and numbers separated
by single spaces, "licence" spelled "license", and "version 2.0" or "v2" reduced to "2". They quote
the public license texts and their standard notices. Licenses are named by SPDX identifier.
"""

from dataclasses import dataclass

# Ordered from most to least permissive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
)


@dataclass(frozen=True)
class LicenseRule:
    """Matches a license when its sentences occur in order and close together.

    A ``fallback`` rule applies only to documents that no earlier rule matched.
    """

    license: str
    terms: str
    sentences: tuple[str, ...]
    fallback: bool = False


# Name pattern and versions for each GNU license family.
_GNU_FAMILIES = {
    "AGPL": ("(affero general public license|affero gpl|agpl)", ("3.0",)),
    "LGPL": (
        "((lesser|library) (general public license|gpl)|lgpl)",
        ("3.0", "2.1", "2.0"),
    ),
    "GPL": (
        "(?<!affero |lesser |library )(general public license|gpl)",
        ("3.0", "2.0"),
    ),
}
_FSF_CLAUSE_PATTERN = (
    "( license)?( as published by the free software foundation)?( either)?"
)
# Creative Commons licenses, with the conditions that each adds to attribution.
_NC = "(nc|non ?commercial)"
_SA = "(sa|share ?alike)"
_ND = "(nd|no ?deriv\\w*)"
_CC_LICENSES = {
    "CC-BY-NC-SA": (f" {_NC} {_SA}", "restricted"),
    "CC-BY-NC-ND": (f" {_NC} {_ND}", "restricted"),
    "CC-BY-NC": (f" {_NC}", "restricted"),
    "CC-BY-ND": (f" {_ND}", "restricted"),
    "CC-BY-SA": (f" {_SA}", "copyleft"),
    "CC-BY": ("", "permissive"),
}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", " ") + "(?! \\d\\b)"


def _build_named_licenses() -> dict[str, tuple[str, str]]:
    """Map each license identifiable from a single sentence to its pattern and category."""
    licenses = {
        "MIT": ("mit license|(license|identifier|under|under the) mit", "permissive"),
        "ISC": ("isc license|(license|identifier) isc", "permissive"),
        "Apache-2.0": ("apache( software)?( license)? 2", "permissive"),
        "BSD-3-Clause": (
            "bsd 3 clause|3 clause bsd|(new|modified) bsd license",
            "permissive",
        ),
        "BSD-2-Clause": (
            "bsd 2 clause|2 clause bsd|simplified bsd license",
            "permissive",
        ),
        "BSL-1.0": ("boost software license|bsl 1", "permissive"),
        "MPL-2.0": ("(mozilla public license|mpl) 2", "copyleft"),
        "EPL-2.0": ("(eclipse public license|epl) 2", "copyleft"),
        "CC0-1.0": ("cc0|creative commons zero", "public_domain"),
        "Unlicense": (
            "unlicense|unencumbered software released into the public",
            "public_domain",
        ),
    }
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            pattern = f"{name}{_FSF_CLAUSE_PATTERN} {_version_pattern(version)}|{_version_pattern(version)} of the gnu {name}"
            licenses[f"{family}-{version}"] = pattern, "copyleft"
    for family, (conditions, category) in _CC_LICENSES.items():
        name = f"(cc by|commons attribution|licenses by){conditions}"
        for version in _CC_VERSIONS:
            licenses[f"{family}-{version}"] = (
                f"{name}( license)? {_version_pattern(version)}",
                category,
            )
        licenses[family] = (
            f"{name}(?! ({_NC}|{_SA}|{_ND}|(license )?[234])\\b)",
            category,
        )
    return licenses


_NAMED_LICENSES = _build_named_licenses()

SENTENCE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and( or)? distribute this software for any purpose",
    "isc_disclaimer": "provided as is and the authors? disclaims? all warranties",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "or_later": "any later version|\\d or later",
    "rights_reserved": "all rights reserved",
    "public_domain": "(released|dedicated|placed) (in|into|to) the public domain",
    "some_license": "licensed under|under the terms of .{0,80}license|spdx license identifier",
} | {license: pattern for license, (pattern, _) in _NAMED_LICENSES.items()}

# Prefilter: a sentence is only normalized and matched if its lowercase form contains a keyword.
KEYWORDS = (
    *(
        "licen",
        "permission",
        "redistribution",
        "advertising",
        "endorse",
        "misrepresented",
    ),
    *(
        "disclaim",
        "reserved",
        "domain",
        "later",
        "gpl",
        "bsd",
        "apache",
        "commons",
        "under",
    ),
    *("cc0", "cc by", "cc-by", "mpl-2", "epl-2", "bsl-1"),
)

_BSD_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")
_GNU_LICENSES = [license for license in _NAMED_LICENSES if "GPL" in license]
# Each rule consumes the sentences it matches, so longer rules must precede their subsets.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd_advertising", "bsd_endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenseRule("ISC", "permissive", ("isc_grant", "isc_disclaimer")),
    LicenseRule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    *(
        LicenseRule(f"{gnu}-or-later", "copyleft", (gnu, "or_later"))
        for gnu in _GNU_LICENSES
    ),
    *(LicenseRule(f"{gnu}-only", "copyleft", (gnu,)) for gnu in _GNU_LICENSES),
    *(
        LicenseRule(name, _NAMED_LICENSES[name][1], (name,))
        for name in _NAMED_LICENSES
        if name not in _GNU_LICENSES
    ),
    LicenseRule("LicenseRef-Unknown", "unknown", ("some_license",), fallback=True),
    LicenseRule(
        "LicenseRef-AllRightsReserved",
        "restricted",
        ("rights_reserved",),
        fallback=True,
    ),
    LicenseRule(
        "LicenseRef-PublicDomain", "public_domain", ("public_domain",), fallback=True
    ),
)
