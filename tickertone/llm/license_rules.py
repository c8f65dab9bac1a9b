"""Sentences from public licenses and notices, and the sentence sequences that identify a license.

Sentence matching ignores case, punctuation, articles and the words "license" and "version". All
variants of "is licensed under" are normalized to "under".
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that matches `license` when the given sentence identifiers occur in order."""

    license: str
    sentences: tuple[str, ...]


class LicenseCatalog(NamedTuple):
    """Sentence variants by identifier, matching rules, and licenses by category.

    If a document's licenses span several categories, the first category listed takes precedence.
    """

    sentences: Mapping[str, Sequence[str]]
    rules: Sequence[LicenseRule]
    categories: Mapping[str, Sequence[str]]


_GNU_NAMES = {
    "GPL": "GNU General Public License",
    "LGPL": "GNU Lesser General Public License",
    "AGPL": "GNU Affero General Public License",
}
_GNU_VERSIONS = (
    ("GPL", "2.0"),
    ("GPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "3.0"),
    ("AGPL", "3.0"),
)
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_GNU_SCOPES = ("", " only", " or later", " or any later version")


def _cc_license_ids(*terms: str) -> list[str]:
    return [f"CC-{key}-{version}" for key in terms for version in _CC_VERSIONS]


# SPDX identifiers mapped to the aliases used in one-line notices.
_NAMES = {
    "MIT": (),
    "ISC": (),
    "Apache-2.0": (),
    "BSD-2-Clause": ("2-clause BSD License",),
    "BSD-3-Clause": ("3-clause BSD License",),
    "MPL-2.0": ("Mozilla Public License 2.0",),
    "Unlicense": (),
    "CC0-1.0": ("CC0",),
    **{
        f"{family}-{version}": [
            f"{name} {version}{scope}"
            for name in (family, f"GNU {family}", _GNU_NAMES[family])
            for scope in _GNU_SCOPES
        ]
        for family, version in _GNU_VERSIONS
    },
    **{
        f"CC-{key}-{version}": (f"Creative Commons {name} {version}",)
        for key, name in _CC_TERMS.items()
        for version in _CC_VERSIONS
    },
}

# Sentences from the license texts and their standard file headers.
_TEXTS = {
    "rights-reserved": "All rights reserved.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer in the documentation and/or other materials"
        " provided with the distribution."
    ),
    "bsd-advertising": (
        "All advertising materials mentioning features or use of this software must display the"
        " following acknowledgement:"
    ),
    "bsd-endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written"
        " permission."
    ),
    "apache-compliance": "You may not use this file except in compliance with the License.",
    "apache-title": "Apache License, Version 2.0, January 2004",
    "apache-terms": "Terms and conditions for use, reproduction, and distribution",
    "mpl-header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "unlicense-dedication": (
        "This is free and unencumbered software released into the public domain."
    ),
    "gnu-verbatim": (
        "Everyone is permitted to copy and distribute verbatim copies of this license document, but"
        " changing it is not allowed."
    ),
    "GPL-2.0-title": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0-title": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.1-title": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0-title": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "AGPL-3.0-title": "GNU Affero General Public License, Version 3, 19 November 2007",
    **{
        f"{family}-{version}-header": (
            f"You can redistribute it and/or modify it under the terms of the {_GNU_NAMES[family]} as"
            f" published by the Free Software Foundation, either version {version} of the License,"
            " or (at your option) any later version."
        )
        for family, version in _GNU_VERSIONS
    },
}
_GNU = [f"{family}-{version}" for family, version in _GNU_VERSIONS]
_BSD = ("bsd-grant", "bsd-source", "bsd-binary")


def _scopes(spdx: str) -> Sequence[str]:
    return _GNU_SCOPES if spdx in _GNU else [""]


COMMON_LICENSES = LicenseCatalog(
    sentences={
        **{name: (text,) for name, text in _TEXTS.items()},
        "gnu-free-software": (
            "This program is free software:",
            "This library is free software:",
        ),
        **{
            f"{spdx}-notice": (
                *(f"SPDX-License-Identifier: {spdx}{scope}" for scope in _scopes(spdx)),
                *(f"Licensed under {name}" for name in (spdx, *aliases)),
            )
            for spdx, aliases in _NAMES.items()
        },
    },
    rules=(
        LicenseRule("MIT", ("mit-grant", "mit-condition")),
        LicenseRule("ISC", ("isc-grant",)),
        LicenseRule("BSD-2-Clause", _BSD),
        LicenseRule("BSD-3-Clause", (*_BSD, "bsd-endorsement")),
        LicenseRule("BSD-4-Clause", (*_BSD, "bsd-advertising", "bsd-endorsement")),
        LicenseRule("Apache-2.0", ("Apache-2.0-notice", "apache-compliance")),
        LicenseRule("Apache-2.0", ("apache-title", "apache-terms")),
        LicenseRule("MPL-2.0", ("mpl-header",)),
        LicenseRule("Unlicense", ("unlicense-dedication",)),
        *(LicenseRule(spdx, (f"{spdx}-title", "gnu-verbatim")) for spdx in _GNU),
        *(LicenseRule(spdx, ("gnu-free-software", f"{spdx}-header")) for spdx in _GNU),
        *(LicenseRule(spdx, (f"{spdx}-notice",)) for spdx in _NAMES),
        LicenseRule("All-Rights-Reserved", ("rights-reserved",)),
    ),
    categories={
        "restricted": _cc_license_ids("BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"),
        "copyleft": (*_GNU, "MPL-2.0", *_cc_license_ids("BY-SA")),
        "permissive": (
            *("MIT", "ISC", "Apache-2.0", *_cc_license_ids("BY")),
            *("BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"),
        ),
        "public-domain": ("Unlicense", "CC0-1.0"),
        # Many open licenses also start with this phrase, so it applies only if nothing else matches.
        "proprietary": ("All-Rights-Reserved",),
    },
)
