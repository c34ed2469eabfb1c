"""Well-known licence texts and notices, by SPDX identifier.

Longer texts are packaged as files in ``licenses``.
"""

import re
from importlib import resources
from itertools import product

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

TEXTS = {
    "MIT": "MIT License\n\n" + _MIT_GRANT,
    "ISC": f"""ISC License

{_ISC_GRANT}, provided that the above
copyright notice and this permission notice appear in all copies.

{_ISC_DISCLAIMER}""",
    "0BSD": f"""BSD Zero Clause License

{_ISC_GRANT}.

{_ISC_DISCLAIMER}""",
}

#: Titles that works put above the texts that are often used without their own.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "BSD License", "The BSD License", "New BSD License"],
    "Zlib": ["zlib License", "The zlib License", "The zlib/libpng License"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}

#: How works name a licence in a notice.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0 License"],
    "MIT": ["MIT License", "MIT"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL v2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL v3", "GPLv3", "GPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPL v2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL v3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL v3", "AGPLv3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution 4.0 License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike 4.0 License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial 4.0 License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
}
_SUBJECTS = ["", "This work is ", "This project is ", "This software is ", "This program is ", "This file is "]
_VERBS = ["Licensed under ", "Released under ", "Distributed under "]

#: Identifiers in SPDX lines that have no names above.
_MORE_IDS = """0BSD AFL-3.0 Apache-1.1 Artistic-2.0 BSD-4-Clause BUSL-1.1 CC-BY-3.0 CC-BY-SA-3.0 CC-BY-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0 CDDL-1.0 CDDL-1.1
ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 MIT-0 MPL-1.1 MS-PL NCSA OFL-1.1 OSL-3.0 PostgreSQL PSF-2.0 Python-2.0 WTFPL Zlib""".split()
_GNU_IDS = ["GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "GFDL-1.3"]

_APACHE = 'Licensed under the Apache License, Version 2.0 (the "License")'
_APACHE_USE = f"{_APACHE}; you may not use this file except in compliance with the License."
_APACHE_COPY = f"{_APACHE_USE} You may obtain a copy of the License at"
#: Notices in other words, of one line or one paragraph.
HEADERS = {
    "Apache-2.0": [_APACHE, _APACHE_USE, _APACHE_COPY, f"{_APACHE_COPY} http://www.apache.org/licenses/LICENSE-2.0"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "This Source Code Form is subject to the terms of the Mozilla Public",
    ],
}
#: (identifier, name, version) of the licences whose notice allows redistribution "under the terms of" them.
_GNU_TERMS = [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]


def _gnu_headers() -> list[tuple[str, str]]:
    found = []
    for (short, name, version), subject, later in product(_GNU_TERMS, ("program", "library", "file", "software"), (True, False)):
        terms = f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation"
        identifier = f"{short}-{version if '.' in version else version + '.0'}"
        if later:
            found.append((f"{identifier}-or-later", f"{terms}, either version {version} of the License, or (at your option) any later version."))
        else:
            found += [(identifier, f"{terms}, version {version}."), (identifier, f"{terms}, version {version} of the License.")]
    return found


def notices() -> list[tuple[str, str]]:
    """(identifier, notice) for the lines and paragraphs by which works state their licence."""
    found = [(i, f"{subject}{verb}{the}{name}") for i, names in NAMES.items() for subject, verb, the, name in product(_SUBJECTS, _VERBS, ("", "the "), names)]
    spdx = {i: i for i in [*NAMES, *_MORE_IDS, *_GNU_IDS]} | {f"{i}-only": i for i in _GNU_IDS} | {f"{i}-or-later": f"{i}-or-later" for i in _GNU_IDS}
    found += [(i, f"SPDX-License-Identifier: {written}") for written, i in spdx.items()]
    return [*found, *((i, text) for i, texts in HEADERS.items() for text in texts), *_gnu_headers()]


def packaged_texts() -> dict[str, str]:
    """The licence texts that are packaged as files."""
    files = (f for f in resources.files("starmart.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt"))
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in files}


def variants(name: str, text: str) -> list[str]:
    """A licence text as works carry it: with other titles, without appendix, preface or numbers."""
    found = [text]
    if name in TITLES:
        body = text.removeprefix(TITLES[name][0]).lstrip()
        bodies = [body, re.sub(r"(?m)^\s*\d\.\s+", "", body), body.replace("and/or distribute", "and distribute")]
        found += [f"{title}\n\n{b}" for title in ("", *TITLES[name]) for b in bodies]
    end = "END OF TERMS AND CONDITIONS"
    if end in text:
        found += [text.split(end)[0] + end, text.split(end)[0]]
    parts = re.split(r"(?m)^={60,}$", text)
    if len(parts) == 4:  # title, preface, licence, closing remarks
        found += [parts[2], parts[0] + parts[2]]
    offices = r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301\s+USA"
    return [*found, re.sub(offices, "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", text)]
