"""Reference texts and notices for common licenses, keyed by SPDX identifier."""

from typing import NamedTuple

# License categories in increasing order of precedence. Any grant overrides "all rights reserved".
TERMS = ("reserved", "permissive", "copyleft", "noncommercial")

# Maps spelling variants in license texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}

# One-line notices have the form "<subject> <verb> under <license name>".
NOTICE_SUBJECTS = (
    "",
    "this work is",
    "this file is",
    "this project is",
    "this software is",
)
NOTICE_VERBS = ("licensed", "released", "distributed", "available")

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
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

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

_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>."""


class License(NamedTuple):
    """A license's category, the names used in notices, and its full texts or file headers."""

    terms: str
    names: tuple[str, ...]
    texts: tuple[str, ...] = ()


def _make_gnu_license(short_name: str, name: str, version: str) -> License:
    names = (
        f"{name}, version {version}",
        f"{name} v{version}.0",
        f"{short_name} v{version}",
    )
    return License("copyleft", names, (_GNU_HEADER.format(name=name, version=version),))


def _make_cc_license(terms: str, short_name: str, name: str) -> License:
    return License(
        terms,
        (f"CC {short_name} 4.0", f"Creative Commons {name} 4.0 International License"),
    )


LICENSES = {
    "AGPL-3.0": _make_gnu_license("AGPL", "GNU Affero General Public License", "3"),
    "Apache-2.0": License(
        "permissive",
        ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
        (_APACHE_HEADER,),
    ),
    "BSD-2-Clause": License(
        "permissive", ("BSD 2-Clause License",), (_BSD.format(third_clause=""),)
    ),
    "BSD-3-Clause": License(
        "permissive",
        ("BSD 3-Clause License",),
        (_BSD.format(third_clause=_NO_ENDORSEMENT),),
    ),
    "CC-BY-4.0": _make_cc_license("permissive", "BY", "Attribution"),
    "CC-BY-NC-4.0": _make_cc_license(
        "noncommercial", "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-SA-4.0": _make_cc_license("copyleft", "BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": License("permissive", ("CC0 1.0", "CC0 1.0 Universal")),
    "GPL-2.0": _make_gnu_license("GPL", "GNU General Public License", "2"),
    "GPL-3.0": _make_gnu_license("GPL", "GNU General Public License", "3"),
    "ISC": License("permissive", ("ISC License",), (_ISC,)),
    "LicenseRef-Reserved": License("reserved", (), ("All rights reserved.",)),
    "MIT": License("permissive", ("MIT License", "MIT License (MIT)"), (_MIT,)),
    "MPL-2.0": License(
        "copyleft", ("Mozilla Public License 2.0", "MPL 2.0"), (_MPL_HEADER,)
    ),
}
