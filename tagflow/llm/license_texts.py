"""Reference texts and notices for common public licenses, keyed by SPDX identifier."""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so"""
_MIT_CONDITION = """, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software."""
_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies."""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.
You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>."""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Full license texts, or the standard header for long licenses.
LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + "." + _ISC_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-3.0-or-later": _GPL_HEADER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT_GRANT + _MIT_CONDITION + _MIT_DISCLAIMER,
    "MIT-0": _MIT_GRANT + "." + _MIT_DISCLAIMER,
    "MPL-2.0": _MPL_HEADER,
    "Zlib": _ZLIB,
}

# The first three words of each license text, deduplicated.
OPENING_WORDS = sorted(
    {" ".join(text.split()[:3]).rstrip(",") for text in LICENSE_TEXTS.values()}
)

# Canonical digests of long licenses, both as published and truncated at the end of their terms.
WHOLE_TEXT_DIGESTS = [
    ("Apache-2.0", "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2"),
    ("Apache-2.0", "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe"),
    ("CC0-1.0", "908f7e4cf2d7bd3b70c816f652cefc83b24cc66abf27bceef5b28d9cdd4a148e"),
    (
        "GFDL-1.2-only",
        "450e2698788e3550bf5ab60a4f03c29aa9e03b79b536585688be1cdc0e2fbc68",
    ),
    (
        "GFDL-1.3-only",
        "a269956cc1194192b181852bba2d9cc08c2a3fbbb90c77ad9c0f52fb330536d7",
    ),
    (
        "GPL-1.0-only",
        "c306b3615801c36b1db5bea9ea7a151745b51407263b2ad066cec7e2dcf13f6b",
    ),
    (
        "GPL-1.0-only",
        "0460830f1601ab5f615dd93818221b48820590af661686bdf540c70fe3d696a4",
    ),
    (
        "GPL-2.0-only",
        "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b",
    ),
    (
        "GPL-2.0-only",
        "80edaf5771a2ca5e7df6a5c023beb15391e60cf1bbae81a82600bb184fecef39",
    ),
    (
        "GPL-3.0-only",
        "819b06c3996f37850917e7a4bd9811c4ff2e4e1b9fa0722a8cfb495eab6588cf",
    ),
    (
        "GPL-3.0-only",
        "8c24ccf35998bd73317aa0801f6e6cbd865514baf55f246a48a8e890d1abc3d1",
    ),
    (
        "LGPL-2.0-only",
        "62c306bba7828a02209a0800a2da19ae063811f86f71a2638a0ef1d8b335004f",
    ),
    (
        "LGPL-2.0-only",
        "2894b2cb46a2c83844eec54a57337498c55bc0779fe2dbdd14bc94a567a3c32e",
    ),
    (
        "LGPL-2.1-only",
        "b62d04c0ab535d82cb96aefa3f4237155d798a1f839aca5ae98ba49f03f3bc7b",
    ),
    (
        "LGPL-2.1-only",
        "303c35384a2d8ff561e8480f4d8bc87bd79ea2d92d62ba0b24d22e2c1f88f1e3",
    ),
    (
        "LGPL-3.0-only",
        "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    ),
    ("MPL-1.1", "a1ea0c4b634aa7b4256d56525c941092a1facf7d3e96c4ecb68ba71bc6744f7d"),
    ("MPL-2.0", "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b"),
]

# Names used for each license in titles and one-line notices.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MIT-0": ["MIT No Attribution"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "Zlib": ["zlib License"],
} | {
    f"CC-{terms}-{version}": [f"CC {terms} {version}", f"CC {terms} {version} License"]
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
}

# Phrases that can precede the license name in a one-line notice.
_NOTICE_PREFIXES = [
    f"{subject}{verb} under {article}"
    for subject in (
        "",
        "This work is ",
        "This project is ",
        "This software is ",
        "This file is ",
    )
    for verb in ("licensed", "released", "distributed")
    for article in ("", "a ", "the ", "the terms of the ")
]

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def list_license_variants() -> list[tuple[str, str]]:
    """Return (license id, text) pairs for titled and untitled license texts and one-line notices."""
    variants = [(ALL_RIGHTS_RESERVED, "All rights reserved."), *LICENSE_TEXTS.items()]
    for license_id in sorted(LICENSE_TEXTS.keys() | LICENSE_NAMES.keys()):
        variants.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        for name in LICENSE_NAMES.get(license_id, ()):
            variants += [(license_id, prefix + name) for prefix in _NOTICE_PREFIXES]
            if license_id in LICENSE_TEXTS:
                variants += [
                    (license_id, article + name + LICENSE_TEXTS[license_id])
                    for article in ("", "The ")
                ]
    return variants
