"""Templates for detecting common licenses: short license texts, standard headers and typical notices."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from fairnight.execution import create_small_dataframe

RESERVED = "LicenseRef-All-Rights-Reserved"
# A license that resembles a template but has a different name or version.
UNKNOWN = "LicenseRef-Unknown"

# Maps each SPDX identifier to the names used for that license in notices.
_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "EPL-2.0": ("the Eclipse Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GPLv3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Unlicense": ("the Unlicense",),
    "CC0-1.0": (
        "CC0 1.0",
        "the Creative Commons Zero 1.0 Universal Public Domain Dedication",
    ),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
}
_NOTICES = (
    "Licensed under {}.",
    "This work is released under {}.",
    "Distributed under the terms of {}.",
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} This software is provided by the copyright holders and contributors "as is" and any express or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular
purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect,
incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods
or services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability,
whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of
this software, even if advised of the possibility of such damage."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# The variant, version and release date of each GNU license.
_GNU_EDITIONS = {
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}
_GNU_TITLE = "GNU {name} Public License\nVersion {version}, {date}"


class Template(NamedTuple):
    """A reference text for a license. ``marks`` holds the name and version markers that a match must contain."""

    license: str
    text: str
    marks: tuple[str, ...] = ()


def _extract_markers(name: str) -> tuple[str, ...]:
    """Extract the title and, if present, the version from a license name."""
    parts = re.match(
        r"(?i)(?:the |a )?(.+?)(?: License)?(?:,?(?: version)? (\d[\d.]*)(?: .*)?)?$",
        name,
    ).groups()
    return tuple(filter(None, parts))


def _build_notices(name: str) -> list[str]:
    """Build the notices for a license name, including the bare name unless it is a single word."""
    bare_name = re.sub("^(the|a) ", "", name)
    return [notice.format(name) for notice in _NOTICES] + [bare_name] * (
        " " in bare_name
    )


TEMPLATES = (
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD.format("")),
    Template("BSD-3-Clause", _BSD.format(_BSD_THIRD_CLAUSE)),
    Template("Apache-2.0", _APACHE, ("Apache", "2.0")),
    Template("MPL-2.0", _MOZILLA, ("Mozilla Public", "2.0")),
    Template("Unlicense", _UNLICENSE),
    Template(RESERVED, "All rights reserved."),
    *(
        Template(
            spdx,
            text_format.format(name=name, version=version, date=date),
            (f"GNU {name} Public", version),
        )
        for spdx, (name, version, date) in _GNU_EDITIONS.items()
        for text_format in (_GNU, _GNU_TITLE)
    ),
    *(Template(spdx, f"SPDX-License-Identifier: {spdx}", (spdx,)) for spdx in _NAMES),
    *(
        Template(spdx, text, _extract_markers(name))
        for spdx in _NAMES
        for name in _NAMES[spdx]
        for text in _build_notices(name)
    ),
)


def get_builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license``, ``text`` and ``marks`` columns."""
    return create_small_dataframe(
        spark, TEMPLATES, "license string, text string, marks array<string>"
    )


def load_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Load full license texts as templates from files named ``LICENSE_ID.txt``, as in the SPDX license list."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        license_id.alias("license"), col("value").alias("text")
    )
