"""Default templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text, header or notice to match against.

    ``key_words`` distinguish it from similar licences: a match must contain all of them,
    regardless of how well the remaining text aligns.
    """

    license: str
    name: str
    text: str
    key_words: str = ""


# (SPDX identifier, name used in one-line notices, required keywords)
_LICENSE_CITATIONS = [
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "GNU 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "GNU 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2 1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *[
        (f"CC-{terms}-4.0", f"CC {terms} 4.0", f"CC {terms} 4")
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    ],
]
_NOTICE_VERBS = ("Licensed", "Released", "Distributed")

# Standard licence texts and file headers, without their copyright lines.
_MIT = """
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
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.

    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
    AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE.
"""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:

    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.

    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
    {third_clause}
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
    AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at

        http://www.apache.org/licenses/LICENSE-2.0

    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
    either express or implied. See the License for the specific language governing permissions and
    limitations under the License.
"""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {kind} Public License as published by the Free Software Foundation, either version
    {version} of the License, or (at your option) any later version.
"""
_GNU_VERSIONS = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE_HEADER = """
    This is free and unencumbered software released into the public domain.

    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software,
    either in source code form or as a compiled binary, for any purpose, commercial or
    non-commercial, and by any means.
"""

TEMPLATES = (
    Template("MIT", "text", _MIT),
    Template("ISC", "text", _ISC),
    Template("BSD-2-Clause", "text", _BSD.format(third_clause="")),
    Template(
        "BSD-3-Clause", "text", _BSD.format(third_clause=_BSD_THIRD_CLAUSE), "endorse"
    ),
    Template("Apache-2.0", "header", _APACHE_HEADER, "Apache"),
    Template("MPL-2.0", "header", _MOZILLA_HEADER, "Mozilla"),
    Template("Unlicense", "header", _UNLICENSE_HEADER),
    *[
        Template(
            spdx_id,
            "header",
            _GNU_HEADER.format(kind=kind, version=version),
            f"{kind} {version}",
        )
        for spdx_id, kind, version in _GNU_VERSIONS
    ],
    *[
        Template(spdx_id, "notice", f"{verb} under {citation}", keywords)
        for spdx_id, citation, keywords in _LICENSE_CITATIONS
        for verb in _NOTICE_VERBS
    ],
    Template("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved"),
)
