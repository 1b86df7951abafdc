"""Licence sentence patterns, and the rules that map sentence sequences to licences.

Sentence patterns are Java regular expressions over normalised text: lower case, American spelling,
and single spaces for all punctuation except ``+`` and the dots inside version numbers. Licences are
named by SPDX identifier; a family name without a version means the text does not specify one.
"""

import re
from typing import NamedTuple

# From least to most restrictive.
CATEGORIES = (
    "none",
    "unknown",
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Prefilter: every known sentence contains one of these, so other sentences can be skipped.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liab",
    "endorse",
    "advertising",
    "misrepresent",
    "notice",
    "domain",
    "under",
)
# A sentence that matches this but no known pattern indicates unrecognised licence terms.
LEGAL_WORDING_PATTERN = (
    r"licensed under|license agreement|terms of (?:the|this) .{0,80}license|spdx lic"
)
UNKNOWN = "Unknown"


class Rule(NamedTuple):
    """A licence and the regex that detects it in a string of ``;``-terminated sentence ids."""

    licence: str
    category: str
    sequence: str


# Clauses from widely used public licences.
_CLAUSE_PATTERNS = {
    "Copyright": r"\bcopyright (?:c )?(?:19|20)\d\d\b",
    "AllRightsReserved": r"\ball rights reserved\b",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy of",
    "MitNotice": r"copyright notice and this permission notice .{0,40}shall be included in all",
    "AsIs": r"software is provided as is without warranty of any kind",
    "BoostGrant": r"permission is hereby granted free of charge to any person or organization",
    "BoostNotice": r"the copyright notices in the software and this entire statement",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification",
    "BsdSource": r"redistributions of source code must retain the (?:above )?copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "IscNotice": r"the above copyright notice and this permission notice appear in all",
    "IscAsIs": r"software is provided as is and .{1,60} disclaims all warranties",
    "ZlibGrant": r"permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": r"the origin of this software must not be misrepresented",
    "ZlibAltered": r"altered source versions must be plainly marked as such and must not be misrep",
    "Unlicense": r"free and unencumbered software released into the public domain",
    "PublicDomain": r"(?<!not )\b(?:dedicated|released|placed) (?:in|to|into) the public domain",
    "OrLater": r"\bany later version\b|(?<=\d) or later\b|(?<=gpl ?v?\d(?:\.\d)?)\+",
}

# Matches wording that grants a licence, as opposed to mentioning or denying it.
_GRANT_PATTERN = (
    r"(?:(?<!not |never |t )\b(?:licensed|released|distributed|published|available|provided|offered"
    r"|shared|modify it|modify this document) under|\b(?:governed by|subject to the terms of)"
    r"|\bspdx license identifier|^license)(?: \S+){0,12}? "
)
_GNU_VERSION = (
    r" ?(?:[al]?gpl )?(?:as published by the free software foundation )?(?:either )?"
)

# Each entry is (family name, category, name pattern, versions).
_FAMILIES = (
    (
        "AGPL",
        "copyleft",
        rf"(?:affero general public license|agpl){_GNU_VERSION}",
        ("3.0",),
    ),
    (
        "LGPL",
        "weak_copyleft",
        rf"(?:(?:lesser|library) general public license|lgpl){_GNU_VERSION}",
        ("3.0", "2.1", "2.0"),
    ),
    (
        "GPL",
        "copyleft",
        rf"(?<!affero |lesser |library )(?:general public license|gpl){_GNU_VERSION}",
        ("3.0", "2.0", "1.0"),
    ),
    ("GFDL", "copyleft", r"(?:free documentation license|gfdl)", ("1.3", "1.2")),
    ("Apache", "permissive", r"apache(?: software)?(?: license)?", ("2.0", "1.1")),
    ("MPL", "weak_copyleft", r"(?:mozilla public license|mpl)", ("2.0", "1.1")),
    ("EPL", "weak_copyleft", r"(?:eclipse public license|epl)", ("2.0", "1.0")),
    ("EUPL", "copyleft", r"(?:european union public license|eupl)", ("1.2", "1.1")),
    ("Artistic", "permissive", r"artistic(?: license|(?= \d))", ("2.0",)),
    ("ODbL-1.0", "copyleft", r"(?:open database license|odbl)", ()),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1\.0)", ()),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
        (),
    ),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)", ()),
    (
        "BSD",
        "permissive",
        r"(?<!clause |new |modified |simplified )bsd(?! \d clause)",
        (),
    ),
    ("MIT", "permissive", r"mit(?= license| style| or | and |$)|identifier mit", ()),
    ("ISC", "permissive", r"isc", ()),
    ("Zlib", "permissive", r"zlib", ()),
    ("Unlicense", "public_domain", r"unlicense", ()),
    ("CC0-1.0", "public_domain", r"(?:cc0|creative commons zero)", ()),
)
_OR_LATER_FAMILIES = ("AGPL", "LGPL", "GPL", "GFDL")

# Creative Commons licence conditions and their valid combinations.
_CC_CONDITION_PATTERNS = {
    "NC": r"(?:nc|non ?commercial)",
    "ND": r"(?:nd|no ?deriv\w*+(?: works)?)",
    "SA": r"(?:sa|share ?alike)",
}
_CC_CATEGORIES = {
    (): "permissive",
    ("SA",): "copyleft",
    ("ND",): "no_derivatives",
    ("NC",): "non_commercial",
    ("NC", "SA"): "non_commercial",
    ("NC", "ND"): "non_commercial",
}


def _build_cc_families() -> list[tuple]:
    no_more_conditions = (
        rf"(?! (?:{'|'.join(_CC_CONDITION_PATTERNS.values())})\b)(?: license)?"
    )
    return [
        (
            "-".join(["CC-BY", *conditions]),
            category,
            " ".join(
                [
                    r"(?:cc by|creative commons (?:attribution|by))",
                    *map(_CC_CONDITION_PATTERNS.get, conditions),
                ]
            )
            + no_more_conditions,
            ("4.0", "3.0", "2.5", "2.0"),
        )
        for conditions, category in _CC_CATEGORIES.items()
    ]


def _build_notice_rules() -> tuple[dict[str, str], list[Rule]]:
    """Build sentence patterns and rules for each family's versioned and unversioned notices."""
    sentence_patterns, rules = {}, []
    for family, category, family_pattern, versions in (
        *_FAMILIES,
        *_build_cc_families(),
    ):
        version_suffixes = {
            f"{family}-{version}": r" ?(?:version |v ?)?"
            + re.escape(version).replace(r"\.0", r"(?:\.0)?")
            + r"(?![.\d])"
            for version in versions
        }
        versioned_patterns = {
            name: f"(?:{family_pattern}){suffix}"
            for name, suffix in version_suffixes.items()
        }
        no_version = (
            f"(?!(?:{family_pattern})(?:{'|'.join(version_suffixes.values())}))"
            if versions
            else ""
        )
        for name, pattern in {
            **versioned_patterns,
            family: rf"{no_version}(?:{family_pattern})\b",
        }.items():
            sentence_patterns[f"Under{name}"] = _GRANT_PATTERN + pattern
            notice = re.escape(f"Under{name};")
            if family in _OR_LATER_FAMILIES and name != family:
                rules.append(Rule(f"{name}-or-later", category, f"{notice}OrLater;"))
                name += "-only"
            rules.append(Rule(name, category, notice))
    return sentence_patterns, rules


_NOTICE_SENTENCES, _NOTICE_RULES = _build_notice_rules()

SENTENCE_PATTERNS = {**_CLAUSE_PATTERNS, **_NOTICE_SENTENCES}

# Rules apply in order and consume the sentences they match, so where two overlap, the longer
# must come first.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant;BsdSource;BsdBinary;BsdAdvertising;BsdEndorsement;",
    ),
    Rule("BSD-3-Clause", "permissive", "BsdGrant;BsdSource;BsdBinary;BsdEndorsement;"),
    Rule("BSD-2-Clause", "permissive", "BsdGrant;BsdSource;BsdBinary;"),
    Rule("BSD-1-Clause", "permissive", "BsdGrant;BsdSource;"),
    Rule("MIT", "permissive", "MitGrant;MitNotice;(?:AsIs;)?"),
    Rule("MIT-0", "permissive", "MitGrant;AsIs;"),
    Rule("BSL-1.0", "permissive", "BoostGrant;BoostNotice;(?:AsIs;)?"),
    Rule("ISC", "permissive", "IscGrant;IscNotice;(?:IscAsIs;)?"),
    Rule("0BSD", "permissive", "IscGrant;IscAsIs;"),
    Rule("Zlib", "permissive", "ZlibGrant;ZlibOrigin;ZlibAltered;"),
    Rule("Unlicense", "public_domain", "Unlicense;PublicDomain;(?:AsIs;)?"),
    *_NOTICE_RULES,
    Rule("LicenseRef-Public-Domain", "public_domain", "PublicDomain;"),
    # Many licence headers start with this phrase; it means proprietary only if no licence follows.
    Rule(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        "(?:(?<!Copyright;)AllRightsReserved;|AllRightsReserved;(?!Copyright;|<))",
    ),
)
# Sentences that imply no licence terms unless a rule matches them.
NEUTRAL_SENTENCE_IDS = ("Copyright", "AllRightsReserved", "OrLater", "AsIs")
