"""Regex patterns for licence notice sentences, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercased, non-alphanumeric runs collapsed to a space, US spelling of 'license'.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# A sentence containing one of these stems is licence-related, even if it matches no pattern.
LEGAL_STEMS = ("licen", "copyright", "©", "warrant", "redistribut")
# Every known sentence contains a stem from either LEGAL_STEMS or OTHER_STEMS.
OTHER_STEMS = (
    "under",
    "reserved",
    "domain",
    "permission",
    "liable",
    "advertising",
    "misrepresented",
    "notice",
)

_NOT_NEGATED_PATTERN = r"(?<!not |never |no longer |n t |not be |not been )"
_GRANT_PATTERN = (
    rf"\b{_NOT_NEGATED_PATTERN}(?:(?:licensed|licenses|released|distributed|published|provided|available|shared|modify it)"
    r"(?: \w+){0,4}? under|governed by(?=.* license)|subject to(?=.* license)|license identifier|^license)"
    r"(?: (?!not\b)\w+){0,12}? "
)
_VERSION_PATTERN = r"(?:(?:(?: \w+){0,8}? version| ?v)? ?([1-4](?: [015])?))?\b"

# Licence names as they appear in notices, optionally followed by a version.
_LICENSE_NAME_PATTERNS = {
    "apache": r"apache(?: software)?(?: license|(?= v?[12]))",
    "agpl": r"affero general public license|agpl",
    "lgpl": r"(?:lesser|library) general public license|lgpl",
    "gpl": r"(?<!affero |lesser |library )general public license|gpl",
    "gfdl": r"free documentation license|gfdl",
    "mpl": r"mozilla public license|mpl",
    "epl": r"eclipse public license|epl",
    "cc0": r"cc0|creative commons zero",
}
_CC_TERMS = {
    "nc": r"non ?commercial|nc",
    "sa": r"share ?alike|sa",
    "nd": r"no ?deriv\w*(?: works)?|nd",
}
_CC_VARIANTS = {
    "by": "permissive",
    "by-sa": "copyleft",
    "by-nd": "no_derivatives",
    "by-nc": "non_commercial",
    "by-nc-sa": "non_commercial",
    "by-nc-nd": "non_commercial",
}
_LICENSE_NAME_PATTERNS |= {
    f"cc-{variant}": r"(?:creative commons|cc) (?:attribution|by)"
    + "".join(f" (?:{_CC_TERMS[term]})" for term in variant.split("-")[1:])
    + rf"(?! (?:{'|'.join(_CC_TERMS.values())})\b)(?: license)?"
    for variant in _CC_VARIANTS
}

# Sentence ID -> regex. A capture group extracts the version, which is appended to the ID, e.g. 'gpl@3.0'.
SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright (?:c|copyright|\d{4})\b",
    "rights-reserved": r"\ball rights reserved\b",
    "public-domain": rf"\b{_NOT_NEGATED_PATTERN}(?:released|placed|dedicated|is) (?:in|into|to) the public domain\b",
    **{
        name: rf"{_GRANT_PATTERN}(?:{pattern}){_VERSION_PATTERN}"
        for name, pattern in _LICENSE_NAME_PATTERNS.items()
    },
    "or-later": r"\b(?:any later version|\d or later)\b",
    "mit": rf"{_GRANT_PATTERN}(?:mit|expat)(?: style)?(?: license| or| and|$)",
    "isc": rf"{_GRANT_PATTERN}isc\b",
    "bsd-2": rf"{_GRANT_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "bsd-3": rf"{_GRANT_PATTERN}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)\b",
    "bsd": rf"{_GRANT_PATTERN}(?<!clause |simplified |new |modified )bsd(?: style)? license\b",
    "unencumbered": r"\bfree and unencumbered software\b",
    "mit-grant": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "mit-notice": r"\bcopyright notice and this permission notice (?:\w+ ){0,4}shall be included in all copies\b",
    "isc-grant": r"\bpermission to use copy modify and(?: or)? distribute this software for any purpose with or\b",
    "bsd-grant": r"\bredistribution and use in source and binary forms with or without modification are permitted\b",
    "bsd-source": r"\bredistributions of source code must retain the (?:above )?copyright notice\b",
    "bsd-binary": r"\bredistributions in binary form must reproduce the (?:above )?copyright notice\b",
    "bsd-advertising": r"\ball advertising materials mentioning features or use of this software\b",
    "bsd-endorsement": r"\bbe used to endorse or promote products derived from this software\b",
    "zlib-grant": r"\bpermission is granted to anyone to use this software for any purpose including commercial\b",
    "zlib-origin": r"\bthe origin of this software must not be misrepresented\b",
    "zlib-altered": r"\baltered source versions must be plainly marked as such\b",
    "zlib-notice": r"\bthis notice may not be removed or altered from any source distribution\b",
    "compliance": r"\byou may not use this file except in compliance with the license\b",
    "obtain-copy": r"\b(?:may obtain|should have received) a copy of the (?:\w+ ){0,4}license\b",
    "see-license": r"\bsee the (?:\w+ ){0,4}license for (?:more details|the specific language)\b",
    "no-warranty": r"\bwithout (?:any )?warrant(?:y|ies)\b|\bas is (?:and|without) (?:\w+ ){1,6}warrant",
    "no-liability": r"\bin no event (?:shall|will) (?:\w+ ){1,10}liable\b",
}


class LicenseRule(NamedTuple):
    """A licence detection rule. ``sequence`` lists consecutive sentence IDs; a '?' suffix marks one as optional.

    '{}' in the licence name is a placeholder for the version captured from the first sentence. A ``fallback`` rule
    applies only if no regular rule matches the document.
    """

    license: str
    category: str
    sequence: str
    fallback: bool = False


# The first matching rule consumes a sentence, so longer sequences must precede their subsequences.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd-grant bsd-source bsd-binary bsd-endorsement"
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary no-warranty"
    ),
    LicenseRule("MIT", "permissive", "mit-grant mit-notice"),
    LicenseRule("MIT-0", "permissive", "mit-grant no-warranty"),
    LicenseRule("ISC", "permissive", "isc-grant no-warranty?"),
    LicenseRule(
        "Zlib", "permissive", "zlib-grant zlib-origin zlib-altered zlib-notice"
    ),
    LicenseRule("Unlicense", "public_domain", "unencumbered public-domain"),
    LicenseRule("Apache{}", "permissive", "apache compliance? obtain-copy?"),
    *(
        LicenseRule(f"{name.upper()}{{}}-or-later", "copyleft", f"{name} or-later")
        for name in ("agpl", "lgpl", "gpl", "gfdl")
    ),
    *(
        LicenseRule(f"{name.upper()}{{}}", "copyleft", name)
        for name in ("agpl", "lgpl", "gpl", "gfdl", "mpl", "epl")
    ),
    *(
        LicenseRule(f"CC-{variant.upper()}{{}}", category, f"cc-{variant}")
        for variant, category in _CC_VARIANTS.items()
    ),
    LicenseRule("CC0-1.0", "public_domain", "cc0"),
    LicenseRule("MIT", "permissive", "mit"),
    LicenseRule("ISC", "permissive", "isc"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd-3"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-2"),
    LicenseRule("BSD", "permissive", "bsd"),
    LicenseRule("Public-Domain", "public_domain", "public-domain", fallback=True),
    # Many open-source licences start with this phrase, so it means proprietary only when no licence is granted.
    LicenseRule("All-Rights-Reserved", "proprietary", "rights-reserved", fallback=True),
)
