"""Templates for common public licenses and their notices. Labels are SPDX identifiers."""

from spindrift.llm.licenses.automata import Template

# Phrases that indicate a family of licensing terms without identifying a specific license.
TELLTALE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

_LICENSE = '<<var;name="spelling";match="license|licence">>'
_LICENSED_UNDER = """
    <<var;name="grant";match="licensed|released|distributed|published|available">> under
    <<beginOptional>> the terms of <<endOptional>> <<var;name="article";match="the|a|an|">>"""
_VERSION = '<<var;name="version";match="version {0}|v {0}|v{0}|{0}">>'
_COPYRIGHT_HOLDER = '<<var;name="holder";match=".+">>'

_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice
    <<beginOptional>> (including the next paragraph) <<endOptional>>
    shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    <<var;name="spelling";match="noninfringement|non-infringement">>. IN NO EVENT SHALL {_COPYRIGHT_HOLDER}
    BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE."""

_ISC = f"""
    Permission to use, copy, modify, <<var;name="conjunction";match="and|and/or">> distribute this
    software for any purpose with or without fee is hereby granted, provided that the above
    copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_COPYRIGHT_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
    {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""

_BULLET = '<<var;name="bullet";match=".{0,1}">>'
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_NO_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {_COPYRIGHT_HOLDER} nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_COPYRIGHT_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
    TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
    LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
    THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_NOTICE = f"""
    {_LICENSED_UNDER} Apache <<beginOptional>> {_LICENSE} <<endOptional>> {_VERSION.format("2.0")}
    <<beginOptional>> (the "License"); you may not use this file except in compliance with the
    License. <<beginOptional>> You may obtain a copy of the License at <<endOptional>>
    <<endOptional>>"""

_MOZILLA_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
    <<beginOptional>> If a copy of the MPL was not distributed with this file, You can obtain one
    at <<endOptional>>"""

# Maps each GNU license's short name to its title qualifier and versions.
_GNU_FAMILY = {
    "gpl": ("", ("2", "3")),
    "lgpl": ("Lesser", ("2.1", "3")),
    "agpl": ("Affero", ("3",)),
}

# The Creative Commons licenses, the spellings of their elements, and their versions.
_CREATIVE_COMMONS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CREATIVE_COMMONS_ELEMENTS = {
    "by": "Attribution",
    "sa": "ShareAlike|Share Alike",
    "nd": "NoDerivatives|NoDerivs|No Derivatives",
    "nc": "NonCommercial|Non Commercial",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")


def _build_gnu_notice(name: str, qualifier: str, version: str) -> Template:
    titles = f"GNU {qualifier} General Public License|GNU {name}|{name}"
    return Template(
        f"{name}-{float(version)}",
        f"""{_LICENSED_UNDER} <<var;name="title";match="{titles}">>
        <<beginOptional>> as published by the Free Software Foundation, <<endOptional>>
        <<beginOptional>> either <<endOptional>> {_VERSION.format(version)}
        <<beginOptional>> of the License, <<endOptional>>
        <<beginOptional>> or (at your option) any later version <<endOptional>>""",
    )


def _build_creative_commons_notices(name: str, version: str) -> list[Template]:
    elements = (
        f'<<var;name="{part}";match="{_CREATIVE_COMMONS_ELEMENTS[part]}">>'
        for part in name.split("-")
    )
    titles = f"CC {name}", f"Creative Commons {' '.join(elements)}"
    suffix = f'<<var;name="scope";match="International|Unported|">> <<beginOptional>> {_LICENSE}'
    return [
        Template(
            f"cc-{name}-{version}",
            f"{_LICENSED_UNDER} {title} {version} {suffix} <<endOptional>>",
        )
        for title in titles
    ]


LICENSES = (
    Template("mit", _MIT),
    Template("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template("isc", _ISC),
    Template("isc", f"{_LICENSED_UNDER} ISC {_LICENSE}"),
    Template("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template("bsd-2-clause", f"{_LICENSED_UNDER} BSD 2-Clause {_LICENSE}"),
    Template("bsd-3-clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    Template("bsd-3-clause", f"{_LICENSED_UNDER} BSD 3-Clause {_LICENSE}"),
    Template("apache-2.0", _APACHE_NOTICE),
    Template("mpl-2.0", _MOZILLA_NOTICE),
    Template("cc0-1.0", f"{_LICENSED_UNDER} CC0 <<beginOptional>> 1.0 <<endOptional>>"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        _build_gnu_notice(name, qualifier, version)
        for name, (qualifier, versions) in _GNU_FAMILY.items()
        for version in versions
    ),
    *(
        notice
        for name in _CREATIVE_COMMONS
        for version in _CREATIVE_COMMONS_VERSIONS
        for notice in _build_creative_commons_notices(name, version)
    ),
)
