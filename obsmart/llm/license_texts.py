"""Reference texts of common licenses and their standard notices, labelled with SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a license. `keys` holds any keywords that distinguish it from similar licenses.

    All keywords must be aligned. Each occurrence of the first one seeds an alignment, so it should be a rare word.
    """

    license: str
    keys: str
    text: str


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The Software is provided
"as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the Software or the use or other dealings in the Software.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_THIRD_CONDITION = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at. Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "as is" basis, without warranties or conditions of any kind, either
express or implied. See the License for the specific language governing permissions and limitations under the License.
"""

_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
"""

_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
"""

# (SPDX identifier, title, distinguishing keyword, version)
_GNU_LICENSES = [
    ("GPL-2.0", "General", "general", "2"),
    ("GPL-3.0", "General", "general", "3"),
    ("LGPL-2.1", "Lesser General", "lesser", "2.1"),
    ("LGPL-3.0", "Lesser General", "lesser", "3"),
    ("AGPL-3.0", "Affero General", "affero", "3"),
]
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]


def _build_templates() -> list[LicenseTemplate]:
    templates = [
        LicenseTemplate("MIT", "", _MIT),
        LicenseTemplate("MIT", "mit license", "Released under the MIT License."),
        LicenseTemplate("ISC", "", _ISC),
        LicenseTemplate("BSD-2-Clause", "", _BSD_CONDITIONS),
        LicenseTemplate(
            "BSD-2-Clause", "bsd 2", "Licensed under the BSD 2-Clause License."
        ),
        LicenseTemplate("BSD-3-Clause", "", _BSD_CONDITIONS + _BSD_THIRD_CONDITION),
        LicenseTemplate(
            "BSD-3-Clause", "bsd 3", "Licensed under the BSD 3-Clause License."
        ),
        LicenseTemplate("Apache-2.0", "apache 2.0", _APACHE),
        LicenseTemplate(
            "Apache-2.0",
            "apache 2.0",
            "Licensed under the Apache License, Version 2.0.",
        ),
        LicenseTemplate("MPL-2.0", "mozilla 2.0", _MOZILLA),
        LicenseTemplate(
            "MPL-2.0", "mozilla 2.0", "Licensed under the Mozilla Public License 2.0."
        ),
        LicenseTemplate(
            "Unlicense",
            "unencumbered",
            "This is free and unencumbered software released into the public domain",
        ),
        LicenseTemplate("CC0-1.0", "cc0", "CC0 1.0 Universal"),
    ]
    for spdx_id, kind, keyword, version in _GNU_LICENSES:
        notice = f"Licensed under the GNU {kind} Public License, version {version}."
        header = _GNU.format(kind=kind, version=version)
        templates += [
            LicenseTemplate(spdx_id, f"gnu {keyword} {version}", text)
            for text in (notice, header)
        ]
    for code in _CREATIVE_COMMONS_LICENSES:
        title = " ".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        for version in ("3.0", "4.0"):
            spdx_id, short_name, long_name = (
                f"CC-{code}-{version}",
                f"CC {code} {version}",
                f"Commons {title} {version}",
            )
            templates.append(
                LicenseTemplate(spdx_id, short_name, f"Licensed under {short_name}.")
            )
            templates.append(
                LicenseTemplate(
                    spdx_id,
                    long_name,
                    f"Licensed under a Creative {long_name} License.",
                )
            )
    return templates


def _add_spdx_templates(templates: list[LicenseTemplate]) -> list[LicenseTemplate]:
    spdx_ids = dict.fromkeys(template.license for template in templates)
    return [
        *templates,
        *(
            LicenseTemplate(
                spdx_id, f"spdx {spdx_id}", f"SPDX-License-Identifier: {spdx_id}"
            )
            for spdx_id in spdx_ids
        ),
    ]


TEMPLATES = (
    *_add_spdx_templates(_build_templates()),
    LicenseTemplate("All-Rights-Reserved", "reserved rights", "All rights reserved."),
)
