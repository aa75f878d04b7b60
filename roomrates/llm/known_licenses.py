"""Licence texts and notices as they are commonly written, by their SPDX identifier."""

from __future__ import annotations

import re
from importlib import resources

# Names under which notices refer to a licence.
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
}

# Notices that put a text under a licence.
NOTICES = [
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "Distributed under the {}",
    "This work is licensed under {}",
    "This work is licensed under the {}",
    "This project is licensed under the {}",
]

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# Headings over texts that have none of their own.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", 'BSD 3-Clause "New" or "Revised" License'],
}


def _usual_copies(license_id: str, text: str) -> list[str]:
    """The text and the other forms in which whole copies of it are common."""
    copies = [text]
    if license_id in HEADINGS:
        # Conditions are numbered or have bullets.
        copies.append(re.sub(r"(?m)^\d\. ", "* ", text))
        return copies + [f"{heading}\n\n{copy}" for heading in HEADINGS[license_id] for copy in copies]
    # A copy whose holder is filled in has a copyright line in place of the template's.
    copies.append(re.sub(r"(?m)^ *Copyright \[yyyy\].*$", "", text))
    # Advice on how to apply the licence is often left out.
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    copies += [terms, terms + end]
    if license_id.startswith("CC-"):
        # The licence proper stands between notes of its publisher.
        copies.append(re.split(r"(?m)^=+$", text)[2])
    if license_id == "CC0-1.0":
        copies.append(text.partition("\n")[2])
    return copies


def full_texts() -> list[tuple[str, str]]:
    """Whole licences, most of them from the files in ``licenses``."""
    files = sorted(resources.files(__package__).joinpath("licenses").iterdir(), key=lambda file: file.name)
    texts = [("MIT", _MIT), ("ISC", _ISC)]
    texts += [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files if file.name.endswith(".txt")]
    return [(license_id, copy) for license_id, text in texts for copy in dict.fromkeys(_usual_copies(license_id, text))]


def known_texts() -> list[tuple[str, str]]:
    """Every known text with its licence: whole licences, names and notices."""
    notices = [
        (license_id, notice.format(name))
        for license_id, names in LICENSE_NAMES.items()
        for name in names
        for notice in ["{}", *NOTICES]
    ]
    return full_texts() + notices + [(license_id, f"SPDX-License-Identifier: {license_id}") for license_id in LICENSE_NAMES]
