"""Licence catalog: full texts of short common licences, standard notices of long ones, and one-line statements."""

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.columns import nested_literal

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

# Maps each SPDX identifier to its category and the aliases used in licence statements.
_LICENSES = {
    "0BSD": ("permissive", ["Zero-Clause BSD"]),
    "AGPL-3.0": (
        "copyleft",
        ["GNU Affero General Public License, version 3", "AGPLv3"],
    ),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "BSD-2-Clause": ("permissive", ["Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["New BSD"]),
    "CC-BY-4.0": ("permissive", ["Creative Commons Attribution 4.0 International"]),
    "CC-BY-NC-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial 4.0 International"],
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International"],
    ),
    "CC0-1.0": ("public-domain", ["CC0"]),
    "GPL-2.0": ("copyleft", ["GNU General Public License, version 2", "GPLv2"]),
    "GPL-3.0": ("copyleft", ["GNU General Public License, version 3", "GPLv3"]),
    "ISC": ("permissive", []),
    "LGPL-3.0": (
        "copyleft",
        ["GNU Lesser General Public License, version 3", "LGPLv3"],
    ),
    "MIT": ("permissive", []),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    ),
}
# A statement combines one option from each tuple, in order, with the licence name inserted before the last.
_STATEMENT_PARTS = (
    ("", "This work is", "This project is", "This software is"),
    ("licensed under", "released under", "distributed under"),
    ("", "a", "the", "the terms of the"),
    ("", "license"),
)

# Licence and notice texts, as published by the licence stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE_NOTICE = (
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at""",
    "http://www.apache.org/licenses/LICENSE-2.0",
    """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
    on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
    the specific language governing permissions and limitations under the License.""",
)
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {kind} Public License as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""
_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
_ALL_RIGHTS_RESERVED = "All rights reserved."
_LICENSE_TEXTS = (
    ("0BSD", _ISC.format(condition="")),
    ("AGPL-3.0", _GNU_NOTICE.format(kind="Affero General", version=3)),
    ("Apache-2.0", _APACHE_NOTICE[0]),
    ("Apache-2.0", "\n".join(_APACHE_NOTICE)),
    ("BSD-2-Clause", _BSD.format(third_clause="")),
    ("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    ("GPL-2.0", _GNU_NOTICE.format(kind="General", version=2)),
    ("GPL-3.0", _GNU_NOTICE.format(kind="General", version=3)),
    ("ISC", _ISC.format(condition=_ISC_CONDITION)),
    ("LGPL-3.0", _GNU_NOTICE.format(kind="Lesser General", version=3)),
    ("MIT", _MIT),
    ("MPL-2.0", _MOZILLA_NOTICE),
)


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return ``license``, ``category`` and ``text`` for every built-in licence text variant."""
    entries = [
        {"license": name, "category": _LICENSES[name][0], "text": text}
        for name, text in _iter_license_texts()
    ]
    entries.append(
        {
            "license": "LicenseRef-Reserved",
            "category": "proprietary",
            "text": _ALL_RIGHTS_RESERVED,
        }
    )
    entries_array = nested_literal(
        entries, "array<struct<license: string, category: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(entries_array))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog from the files at ``path``, each named after its licence, e.g. ``Apache-2.0.txt``.

    The category is null for a licence that is not built in.
    """
    name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    categories = nested_literal(
        {spdx_id: category for spdx_id, (category, _) in _LICENSES.items()},
        "map<string, string>",
    )
    files = spark.read.text(str(path), wholetext=True)
    return files.select(
        name.alias("license"),
        categories[name].alias("category"),
        F.col("value").alias("text"),
    )


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    for spdx_id, text in _LICENSE_TEXTS:
        titles = "", f"{spdx_id} License", f"The {spdx_id} License ({spdx_id})"
        for title, rights_notice in product(titles, ("", _ALL_RIGHTS_RESERVED)):
            yield spdx_id, f"{title} {rights_notice}\n{text}"
    for spdx_id, (_, aliases) in _LICENSES.items():
        for name, subject, verb, article, suffix in product(
            [spdx_id, *aliases], *_STATEMENT_PARTS
        ):
            yield spdx_id, f"{subject} {verb} {article} {name} {suffix}"
