"""License notice and text templates for the scanner, labeled with SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text variant of a license. `terms` is its category, such as permissive or copyleft."""

    license: str
    terms: str
    text: str


# License names as they appear in short notices.
_LICENSE_NAMES = {
    ("MIT", "permissive"): ["the MIT License"],
    ("Apache-2.0", "permissive"): [
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ],
    ("BSD-2-Clause", "permissive"): ["the BSD 2-Clause License"],
    ("BSD-3-Clause", "permissive"): ["the BSD 3-Clause License"],
    ("ISC", "permissive"): ["the ISC License"],
    ("MPL-2.0", "copyleft"): ["the Mozilla Public License, Version 2.0"],
    ("GPL-2.0", "copyleft"): ["the GNU General Public License, version 2"],
    ("GPL-3.0", "copyleft"): ["the GNU General Public License, version 3"],
    ("LGPL-2.1", "copyleft"): ["the GNU Lesser General Public License, version 2.1"],
    ("LGPL-3.0", "copyleft"): ["the GNU Lesser General Public License, version 3"],
    ("AGPL-3.0", "copyleft"): ["the GNU Affero General Public License, version 3"],
    ("GPL", "copyleft"): ["the GNU General Public License"],
    ("CC0-1.0", "public-domain"): ["CC0 1.0 Universal"],
}

# Creative Commons licenses as (abbreviation, full name, terms).
_CREATIVE_COMMONS = [
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
]

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies."""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _build_notice_templates() -> list[LicenseTemplate]:
    names = dict(_LICENSE_NAMES)
    for abbreviation, full_name, terms in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            cc_aliases = [
                f"CC {abbreviation} {version}",
                f"a Creative Commons {full_name} {version}",
            ]
            names[f"CC-{abbreviation}-{version}", terms] = cc_aliases
    # Omit `SPDX` from tag templates; otherwise the tag prefix alone would match short identifiers.
    tags = [
        LicenseTemplate(name, terms, f"License-Identifier: {name}")
        for name, terms in names
    ]
    return tags + [
        LicenseTemplate(identifier, terms, f"{verb} under {name}")
        for (identifier, terms), aliases in names.items()
        for name in aliases
        for verb in ("Licensed", "Released", "Distributed")
    ]


TEMPLATES = (
    *_build_notice_templates(),
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_CONDITIONS),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE_HEADER),
    LicenseTemplate("MPL-2.0", "copyleft", _MPL_HEADER),
    LicenseTemplate(
        "GPL-2.0", "copyleft", _GNU_HEADER.format(name="General", version="2")
    ),
    LicenseTemplate(
        "GPL-3.0", "copyleft", _GNU_HEADER.format(name="General", version="3")
    ),
    LicenseTemplate(
        "LGPL-2.1", "copyleft", _GNU_HEADER.format(name="Lesser General", version="2.1")
    ),
    LicenseTemplate(
        "LGPL-3.0", "copyleft", _GNU_HEADER.format(name="Lesser General", version="3")
    ),
    LicenseTemplate(
        "AGPL-3.0", "copyleft", _GNU_HEADER.format(name="Affero General", version="3")
    ),
    LicenseTemplate("Unlicense", "public-domain", _UNLICENSE),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved"
    ),
)
