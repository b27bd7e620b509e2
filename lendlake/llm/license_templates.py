"""Text templates for the license scanner, keyed by SPDX identifier."""

from dataclasses import dataclass
from pathlib import Path

# License categories, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)


@dataclass(frozen=True)
class LicenseTemplate:
    license: str
    terms: str
    text: str

    def __post_init__(self):
        if self.terms not in TERMS:
            raise ValueError(f"The terms of {self.license} must be one of {TERMS}")


def load_templates(template_dir: str) -> list[LicenseTemplate]:
    """Load extra templates, such as full license texts, from ``<terms>/<license>.txt`` files."""
    paths = sorted(Path(template_dir).glob("*/*.txt"))
    return [
        LicenseTemplate(path.stem, path.parent.name, path.read_text("utf-8"))
        for path in paths
    ]


def _gnu_license_entry(
    short_name: str, long_name: str, version: str
) -> tuple[str, ...]:
    return (
        "copyleft",
        f"the GNU {long_name} Public License, version {version}",
        f"the GNU {long_name} Public License v{version}",
        f"the GNU {short_name} v{version}",
        f"the {short_name}v{version}",
    )


def _cc_license_entry(terms: str, short_name: str, long_name: str) -> tuple[str, ...]:
    return (
        terms,
        f"CC {short_name} 4.0",
        f"a Creative Commons {long_name} 4.0 International License",
    )


# Each license's terms, followed by the aliases used in one-line notices.
_LICENSES = {
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License 2.0"),
    "GPL-2.0": _gnu_license_entry("GPL", "General", "2"),
    "GPL-3.0": _gnu_license_entry("GPL", "General", "3"),
    "LGPL-2.1": _gnu_license_entry("LGPL", "Lesser General", "2.1"),
    "LGPL-3.0": _gnu_license_entry("LGPL", "Lesser General", "3"),
    "AGPL-3.0": _gnu_license_entry("AGPL", "Affero General", "3"),
    "CC-BY-4.0": _cc_license_entry("permissive", "BY", "Attribution"),
    "CC-BY-SA-4.0": _cc_license_entry("copyleft", "BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _cc_license_entry(
        "no-derivatives", "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _cc_license_entry(
        "non-commercial", "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _cc_license_entry(
        "non-commercial", "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _cc_license_entry(
        "non-commercial", "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": ("public-domain", "CC0 1.0", "CC0 1.0 Universal"),
    "Unlicense": ("public-domain", "the Unlicense"),
    "LicenseRef-All-Rights-Reserved": ("reserved",),
}

_NOTICES = ("Licensed under {}", "Released under {}", "This work is licensed under {}")

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {}
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

# Full texts of the short licenses, and standard file headers for the long ones.
_LICENSE_TEXTS = {
    "MIT": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
    AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
    OF THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "Apache-2.0": """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License.""",
    "MPL-2.0": """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, terms, text)
        for spdx_id, (terms, *aliases) in _LICENSES.items()
        for text in (
            f"SPDX-License-Identifier: {spdx_id}",
            *(notice.format(alias) for alias in aliases for notice in _NOTICES),
        )
    ),
    *(
        LicenseTemplate(spdx_id, _LICENSES[spdx_id][0], text)
        for spdx_id, text in _LICENSE_TEXTS.items()
    ),
)
