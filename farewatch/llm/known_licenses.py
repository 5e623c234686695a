"""Built-in licence catalogue: short licence texts, digests of long ones, and common notices."""

from __future__ import annotations

from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)
ALL_RIGHTS_RESERVED = "All rights reserved."
NO_LICENSE = "LicenseRef-All-Rights-Reserved"

# SPDX identifier, category, and the aliases used in licence notices.
LICENSES = (
    ("CC0-1.0", "public-domain", ("CC0 1.0", "CC0 1.0 Universal")),
    ("Unlicense", "public-domain", ("Unlicense",)),
    ("0BSD", "permissive", ("BSD Zero Clause License",)),
    ("Apache-2.0", "permissive", ("Apache License, Version 2.0", "Apache 2.0 License")),
    ("Artistic-1.0-Perl", "permissive", ("Perl Artistic License",)),
    ("BSD-2-Clause", "permissive", ("BSD 2-Clause License", "Simplified BSD License")),
    ("BSD-3-Clause", "permissive", ("BSD 3-Clause License", "New BSD License")),
    ("CC-BY-4.0", "permissive", ("CC BY 4.0",)),
    ("ISC", "permissive", ("ISC License",)),
    ("MIT", "permissive", ("MIT License",)),
    (
        "AGPL-3.0",
        "copyleft",
        ("GNU Affero General Public License, version 3", "AGPLv3"),
    ),
    ("CC-BY-SA-4.0", "copyleft", ("CC BY-SA 4.0",)),
    ("GFDL-1.2", "copyleft", ("GNU Free Documentation License, Version 1.2",)),
    ("GFDL-1.3", "copyleft", ("GNU Free Documentation License, Version 1.3",)),
    ("GPL-1.0", "copyleft", ("GNU General Public License, version 1",)),
    ("GPL-2.0", "copyleft", ("GNU General Public License, version 2", "GPLv2")),
    ("GPL-3.0", "copyleft", ("GNU General Public License, version 3", "GPLv3")),
    ("LGPL-2.0", "copyleft", ("GNU Library General Public License, version 2",)),
    (
        "LGPL-2.1",
        "copyleft",
        ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    ),
    (
        "LGPL-3.0",
        "copyleft",
        ("GNU Lesser General Public License, version 3", "LGPLv3"),
    ),
    ("MPL-1.1", "copyleft", ("Mozilla Public License, Version 1.1",)),
    ("MPL-2.0", "copyleft", ("Mozilla Public License, Version 2.0",)),
    ("CC-BY-NC-4.0", "non-commercial", ("CC BY-NC 4.0",)),
    ("CC-BY-NC-ND-4.0", "non-commercial", ("CC BY-NC-ND 4.0",)),
    ("CC-BY-NC-SA-4.0", "non-commercial", ("CC BY-NC-SA 4.0",)),
)
# One-line notices follow the template "<subject> <verb> under <article> <alias>".
NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
NOTICE_VERBS = ("licensed", "released", "distributed")
NOTICE_ARTICLES = ("", "the", "the terms of the")

# The published text of each licence or standard header, without its copyright line.
_PERMISSION_TO_USE = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
TEXTS = {
    "0BSD": f"{_PERMISSION_TO_USE}.\n\n{_ISC_DISCLAIMER}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_NO_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version
3 of the License, or (at your option) any later version.""",
    "ISC": f"""{_PERMISSION_TO_USE}, provided that the above copyright notice and this permission
notice appear in all copies.\n\n{_ISC_DISCLAIMER}""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
}

# Precomputed license_digest values for long licences, both as published and without the appendix.
DIGESTS = {
    "Apache-2.0": (
        "85048a349f58ac6a9ea81ae4f3fa1aaf5c88942942d66655733b6179a01c98f6",
        "26aa5745c67d44d10c851ac399c6f0e586b9e92f4391b2e7363512519c3dd104",
        "93250ca1b0430942ff7c02181de8afb9ad55a9a998cb87d30b8362404c8aa8a5",
    ),
    "Artistic-1.0-Perl": (
        "281ae4ca460d538174c2047388b262118102df14fdce109ae5b296758df45e5a",
    ),
    "BSD-3-Clause": (
        "2d9a50bd8fcf45fd8108d71f7a0a38dc7157a1d67cc4b8a03a597c414a224542",
    ),
    "CC0-1.0": ("982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a",),
    "GFDL-1.2": ("cbe586914ae4e6bdebd86ff1066a3acd34daeafe0ddcba1a9ab813de0139f650",),
    "GFDL-1.3": ("9792d7d25d3d498281c67f960cf30402b16b44048b93c4a68b1de639bc60f4ab",),
    "GPL-1.0": (
        "92d090dbbdd09c26a81dfadef791cbab1bf322b2eab101afb96ec5aea20b2189",
        "45f82fdaaf4ed0a52ada5dd0d91a70d1f4bb2971a305117c6bfba42d6cece8bd",
    ),
    "GPL-2.0": (
        "96a3a67ea816be29abb69fa8b1c9a6ec9830904de6386c5cafa743eeaf7c082a",
        "494a57d8a236049f1b300a44301c8451a1bff7c75ea89b950694ed4d59e213a3",
    ),
    "GPL-3.0": (
        "3bbf604bf7961b43afef5bc00c5433f82cf9bf43a2b2858801a17ca186c1fb7f",
        "6b8df51eb6ce515cf3de7d2bfa3e7e32450eb2ab08605283760ad23a7fa399b9",
    ),
    "LGPL-2.0": (
        "386dd3c66b1ba7192aa2ce060451cf9a0dca05b88ca424af49ea246d650966c0",
        "b99ba550eb289d2a56370cf12274dd78319e7210f4ea5111c6d8bbcf8126f382",
    ),
    "LGPL-2.1": (
        "2ee756e4983513d86836c8e1cc458645bfb7fe912b615ba9b45cd0cef5962fa2",
        "a0d5952c8bff67050cbee62b351f964a55d84e08795e70feb1d733aabf9f94e4",
    ),
    "LGPL-3.0": ("a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",),
    "MPL-1.1": ("e88c5283dcadd5f66dea827f6f653ed17d34fb9499da74aced5342f916a476c1",),
    "MPL-2.0": ("1158de9e265204c8ccb9b1bce4d00757334c9efdfa9fe9ab2458f06b1a587ef8",),
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, which callers can extend with their own rows.

    Each row has a ``license``, a ``category`` and either a ``text`` or its ``digest``.
    """
    rows = [(NO_LICENSE, "proprietary", ALL_RIGHTS_RESERVED, None)]
    for license_id, category, aliases in LICENSES:
        notice_parts = product(
            NOTICE_SUBJECTS, NOTICE_VERBS, ["under"], NOTICE_ARTICLES, aliases
        )
        texts = [f"SPDX-License-Identifier: {license_id}", *map(" ".join, notice_parts)]
        texts += [TEXTS[license_id]] if license_id in TEXTS else []
        rows += [(license_id, category, text, None) for text in texts]
        rows += [
            (license_id, category, None, digest)
            for digest in DIGESTS.get(license_id, ())
        ]
    columns = list(map(list, zip(*rows, strict=True)))
    return spark.createDataFrame(
        pa.table(columns, ["license", "category", "text", "digest"])
    )
