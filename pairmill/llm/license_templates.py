"""Text templates for common licenses and license notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from pathlib import Path

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# A one-sentence notice combines a subject, a verb and one of the license's names.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
    "Text is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_LICENSE_NAMES = {
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache 2.0",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License", "the terms of the MIT License"),
    "MPL-2.0": (
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ),
    "Unlicense": ("the Unlicense",),
}

# GNU licenses as (short name, full name, version).
_GNU_LICENSES = (
    ("AGPL", "GNU Affero General Public License", "3"),
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
)
_GNU_GRANT = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License, or
    (at your option) any later version."""

# Creative Commons license conditions, their valid combinations, and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CODES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("3.0", "4.0")

# Full published texts for short licenses, and standard file headers for long ones.
_BSD_TEMPLATE = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
    CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
    EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
    THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_LICENSE_TEXTS = {
    ALL_RIGHTS_RESERVED: "All rights reserved.",
    "Apache-2.0": """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_TEMPLATE.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEMPLATE.format(third_clause=_BSD_THIRD_CLAUSE),
    "ISC": """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN
    NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
    OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE.""",
    "MIT": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
    AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def _format_gnu_identifier(short_name: str, version: str) -> str:
    return f"{short_name}-{float(version)}"


def _iter_license_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from _LICENSE_NAMES.items()
    for short_name, name, version in _GNU_LICENSES:
        aliases = (
            f"the {name}, version {version}",
            f"the {name} v{version}",
            f"the {short_name}v{version}",
        )
        yield _format_gnu_identifier(short_name, version), aliases
    for code, version in product(_CC_CODES, _CC_VERSIONS):
        conditions = "-".join(_CC_CONDITIONS[part] for part in code.split("-"))
        full_name = f"a Creative Commons {conditions} {version} International License"
        yield f"CC-{code}-{version}", (f"CC {code} {version}", full_name)


def build_standard_templates() -> list[tuple[str, str]]:
    """Return (license, text) pairs covering full texts, file headers, notices and SPDX tags."""
    templates = list(_LICENSE_TEXTS.items())
    for short_name, name, version in _GNU_LICENSES:
        grant = _GNU_GRANT.format(name=name, version=version)
        templates.append((_format_gnu_identifier(short_name, version), grant))
    for identifier, names in _iter_license_names():
        templates.append((identifier, f"SPDX-License-Identifier: {identifier}"))
        templates += (
            (identifier, " ".join(parts))
            for parts in product(_NOTICE_SUBJECTS, _NOTICE_VERBS, names)
        )
    return templates


def read_templates(directory: str) -> list[tuple[str, str]]:
    """Read license templates from the `<identifier>.txt` files in a local directory."""
    paths = sorted(Path(directory).glob("*.txt"))
    return [(path.stem, path.read_text(encoding="utf-8")) for path in paths]
