"""Standard texts of common short licences, headers and notices, plus digests of long licences.

Licences are keyed by SPDX identifier. Copyright lines are omitted because matching
ignores them.
"""

from itertools import product

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without
specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
or implied. See the License for the specific language governing permissions and limitations under
the License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
    "GPL-2.0-or-later": _GPL_HEADER.format(version=2),
    "GPL-3.0-or-later": _GPL_HEADER.format(version=3),
    "MPL-2.0": _MPL_HEADER,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Output of ``licenses.compute_license_digests`` for the published texts of long licences. A second
# entry for a licence covers the text up to END OF TERMS AND CONDITIONS, without the appendix.
LONG_TEXT_DIGESTS = [
    ("Apache-2.0", "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8"),
    ("Apache-2.0", "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "d9bede14bc6733252a6af0f8346469b64bd8b813a3c2c22eef6459a3ab2ecf51"),
    (
        "GFDL-1.2-only",
        "14e38fe255b8c3b46e4ef8f98d5e1b93ab1b52177615c0853879e38309be705c",
    ),
    (
        "GFDL-1.3-only",
        "c956c133b63da8eb5d66d4eadf1d9bc9c7adbdb4faaa4d86fa7deb7864c519c4",
    ),
    (
        "GPL-1.0-only",
        "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
    ),
    (
        "GPL-1.0-only",
        "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
    ),
    (
        "GPL-2.0-only",
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    ),
    (
        "GPL-2.0-only",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ),
    (
        "GPL-3.0-only",
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
    ),
    (
        "GPL-3.0-only",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    ),
    (
        "LGPL-2.0-only",
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    ),
    (
        "LGPL-2.0-only",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ),
    (
        "LGPL-2.1-only",
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    ),
    (
        "LGPL-2.1-only",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    (
        "LGPL-3.0-only",
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    ("MPL-1.1", "4f5b1f698b043ceeef2571345293dbfb84bd53d5d3ce0401781310653bc7d08c"),
    ("MPL-2.0", "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723"),
]

# Aliases used for each licence in notices, in addition to its identifier.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2", "GPL-2.0"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3", "GPL-3.0"],
    "GPL-2.0-or-later": ["GNU General Public License, version 2 or later"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "Unlicense": [],
}

# The parts of a one-line notice that come before the licence's name.
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under")
_ARTICLES = ("", "a", "the", "the terms of the")


def build_short_texts() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs for the standard texts, their titled variants and SPDX tags."""
    variants = list(TEXTS.items())
    for identifier, names in NAMES.items():
        variants.append((identifier, f"SPDX-License-Identifier: {identifier}"))
        if identifier in TEXTS:
            titles = (names[0], f"The {names[0]}", f"The {names[0]} ({identifier})")
            variants += [
                (identifier, f"{title}\n{TEXTS[identifier]}") for title in titles
            ]
    return variants


def build_notice_prefixes() -> list[str]:
    """Return every prefix that can precede the licence name in a one-line notice."""
    return [" ".join(parts) for parts in product(_SUBJECTS, _VERBS, _ARTICLES)]


def build_license_aliases() -> list[tuple[str, str]]:
    """Return (identifier, alias) pairs, including each identifier as its own alias."""
    return [
        (identifier, name)
        for identifier, names in NAMES.items()
        for name in (identifier, *names)
    ]
