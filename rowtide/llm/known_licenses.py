"""Built-in license definitions, labeled with their SPDX identifiers."""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE.
"""

# Full texts of common short licenses, and standard headers of long ones.
LICENSE_TEXTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.
    """,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
        THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
        SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
        ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
        OR PERFORMANCE OF THIS SOFTWARE.
    """,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.
    """,
    "GPL-3.0-or-later": """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either version
        3 of the License, or (at your option) any later version.
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
        See the GNU General Public License for more details.
        You should have received a copy of the GNU General Public License along with this program.
        If not, see <https://www.gnu.org/licenses/>.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.
    """,
    "LicenseRef-Proprietary": "All rights reserved.",
}

# Digests of the published full texts of long licenses, as computed by `scan_licenses`. The second
# entry is the Apache License without its appendix.
LICENSE_DIGESTS = {
    "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8": "Apache-2.0",
    "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a": "Apache-2.0",
    "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c": "Artistic-1.0-Perl",
    "b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a": "CC0-1.0",
    "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663": "GFDL-1.2-only",
    "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47": "GFDL-1.3-only",
    "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8": "GPL-1.0-only",
    "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae": "GPL-2.0-only",
    "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e": "GPL-3.0-only",
    "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4": "LGPL-2.0-only",
    "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce": "LGPL-2.1-only",
    "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98": "LGPL-3.0-only",
    "6a73418c469b880b609f6c16f1c936e49c495fe907a7e1c4f270c4a290179d6d": "MPL-1.1",
    "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723": "MPL-2.0",
}

# Optional titles that may precede a license's text.
LICENSE_TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
}

# A one-line notice is one of these prefixes followed by one of the names below.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
    "License:",
)
LICENSE_NAMES = {
    "MIT": ("the MIT License", "MIT"),
    "ISC": ("the ISC License",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache 2.0",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "GPL-2.0-only": ("the GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0-only": ("the GNU General Public License, version 3", "GPLv3"),
    "GPL-3.0-or-later": ("the GNU General Public License, version 3 or later",),
    "LGPL-3.0-only": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0-only": ("the GNU Affero General Public License, version 3",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "Unlicense": ("the Unlicense",),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
}


def list_license_texts() -> list[tuple[str, str]]:
    """Return all built-in (SPDX id, text) pairs, including titled variants and one-line notices."""
    entries = list(LICENSE_TEXTS.items())
    for spdx, titles in LICENSE_TITLES.items():
        entries += [(spdx, title + LICENSE_TEXTS[spdx]) for title in titles]
    for spdx, names in LICENSE_NAMES.items():
        entries += [
            (spdx, f"{prefix} {name}") for prefix in NOTICE_PREFIXES for name in names
        ]
        entries.append((spdx, f"SPDX-License-Identifier: {spdx}"))
    return entries
