"""Built-in license data: texts of short licenses, digests of long ones, notices and aliases.

Licenses are keyed by SPDX identifier. Additional licenses can be loaded from files; see
``licenses.read_license_texts``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Published license texts, excluding titles and copyright lines.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_TERMS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": MIT,
}

# Start and end phrases that delimit license terms, in canonical form. Titles, addresses and
# appendices are excluded because they vary between copies.
TERMS_BOUNDARIES = {
    "permission is hereby granted free of charge": "other dealings in software",
    "permission to use copy modify": "performance of this software",
    "redistribution and use in source": "possibility of such damage",
    "apache license 2 0 january 2004": "such warranty or additional liability",
    "precise terms and conditions for copying": "end of terms and conditions",
    "this version of gnu lesser general public license": "choose that version for library",
    "mozilla public license 1 1 definitions": "file described in exhibit",
    "mozilla public license 2 0 definitions": "as defined by mozilla public license 2 0",
    "statement of purpose laws of most jurisdictions": "this cc0 or use of work",
    "purpose of this license is to make manual": "addendum how to use this license",
}

# SHA-256 digests of the canonical terms of long licenses, as extracted from the published texts by
# ``licenses.extract_license_terms``.
TERMS_DIGESTS = {
    "Apache-2.0": "2efddc0e192473718f41c7b23a6ed99aba023cc32f7af40c23bca91ebe03f88a",
    "CC0-1.0": "5c1b827f70dfffb6fce2ccd8e575b8b29fb135332f6953c890f8984d2890a95b",
    "GFDL-1.2": "b16c23a39266d5b2c98325ced511f8a62f18b9dab41d5f5edf8731bd06626083",
    "GFDL-1.3": "c8fde30f8577e229bf5e1b8e25307254f52e52e7a9019f782ae5cc060037b60b",
    "GPL-1.0": "8409ccca22dbf4d0124d98c6404fcfa325dc7bafd0eba28aff670bc1bf39a0c6",
    "GPL-2.0": "3999b0fd272e15f3aa9f96c6532b10a342349cad567ff086d2e68bc31c609c8e",
    "GPL-3.0": "0f7a764965db36b9823e3cb0b362890cc3986fd023d11313a213ebcc1340922b",
    "LGPL-2.0": "ac8663bdc597fdb6f5caee2d2a52d09dc4f3e88acfb1d2b1d59f172696dbcf0a",
    "LGPL-2.1": "93985e1733b6bafcc075bbac25b8e2f084f30c7308ffe460a9659adc05f3ea2e",
    "LGPL-3.0": "7b0a47a645ac1b7d3cede2e447b6ba202d5b15f1f33a0e42f2813620114e2626",
    "MPL-1.1": "06deb9ce646d170b4e1b6b769b5205577d94825bc31bf3844490b0fcad8da959",
    "MPL-2.0": "424452798cb066f980bc9c811ba20199dc38c3f2ef2858a9ca2638d1a6411182",
}

# Standard license notices used in file headers.
NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License
        at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}
_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the
    terms of the {name} as published by the Free Software Foundation, either version {version} of
    the License, or (at your option) any later version."""

# Fragments used to build one-line notices, such as "This work is released under the MIT License."
_NOTICE_SUBJECTS = (
    "",
    "This file is",
    "This project is",
    "This software is",
    "This work is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_LICENSE_NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "Apache-2.0": ["Apache License 2.0"],
    "BSD-2-Clause": ["Simplified BSD License", "2-Clause BSD License"],
    "BSD-3-Clause": ["New BSD License", "3-Clause BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "Unlicense": [],
}
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Identifier patterns for each license category, ordered from least to most restrictive.
CATEGORY_PATTERNS = {
    "permissive": r"^(0BSD|Apache|BSD|CC0|CC-BY-\d|ISC|MIT|Unlicense|Zlib)",
    "copyleft": r"^([AL]?GPL|GFDL|MPL|CC-BY-SA)",
    "other": r"",
    "restricted": r"^CC-BY-N",
    "proprietary": rf"^{ALL_RIGHTS_RESERVED}$",
}


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for each built-in license text, notice and generated variant."""
    yield from NOTICES.items()
    yield from LICENSE_TEXTS.items()
    aliases_by_id = {
        license_id: [license_id, *alt_names]
        for license_id, alt_names in _LICENSE_NAMES.items()
    }
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            license_id = f"{family}-{float(version)}"
            aliases = product(
                [name, family, f"GNU {family}"], [version, float(version)]
            )
            aliases_by_id[license_id] = [
                f"{alias} {version_number}" for alias, version_number in aliases
            ]
            for work_type in ("program", "library"):
                yield license_id, _GNU_NOTICE.format(
                    work=work_type, name=name, version=version
                )
            for version_suffix in ("only", "or-later"):
                yield license_id, f"SPDX-License-Identifier: {license_id}-{version_suffix}"
    for (terms, name), version in product(_CREATIVE_COMMONS.items(), ["3.0", "4.0"]):
        license_id, full_name = (
            f"CC-{terms}-{version}",
            f"Creative Commons {name} {version}",
        )
        aliases_by_id[license_id] = [
            license_id,
            full_name,
            f"{full_name} International",
        ]

    for license_id, aliases in aliases_by_id.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in aliases + [
            f"{alias} License" for alias in aliases if "icense" not in alias
        ]:
            yield license_id, f"License: {name}"
            if license_id in LICENSE_TEXTS:
                yield license_id, f"{name}\n{LICENSE_TEXTS[license_id]}"
            for subject, verb in product(_NOTICE_SUBJECTS, _NOTICE_VERBS):
                yield license_id, f"{subject} {verb} {name}"
