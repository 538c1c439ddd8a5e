"""Standard notices and opening text of common licences, keyed by SPDX identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from lakelevel.scratch import create_local_dataframe

PROPRIETARY = "LicenseRef-All-Rights-Reserved"
UNKNOWN = "NOASSERTION"

# SPDX identifier, full name and short name.
_NAMES = [
    ("MIT", "MIT License", "MIT"),
    ("ISC", "ISC License", "ISC"),
    ("Apache-2.0", "Apache License, Version 2.0", "Apache 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License", "Simplified BSD"),
    ("BSD-3-Clause", "BSD 3-Clause License", "New BSD"),
    ("GPL-1.0", "GNU General Public License, version 1", "GPLv1"),
    ("GPL-2.0", "GNU General Public License, version 2", "GPLv2"),
    ("GPL-3.0", "GNU General Public License, version 3", "GPLv3"),
    ("LGPL-2.0", "GNU Library General Public License, version 2", "LGPLv2"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3", "LGPLv3"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3", "AGPLv3"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1", "MPL 1.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0", "MPL 2.0"),
    ("EPL-2.0", "Eclipse Public License v. 2.0", "EPL 2.0"),
    ("Unlicense", "Unlicense", "The Unlicense"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal", "CC0 1.0"),
    (
        "CC-BY-4.0",
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ),
    (
        "CC-BY-SA-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ),
    (
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ),
    (
        "CC-BY-ND-4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    (
        "CC-BY-NC-SA-4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
        "CC BY-NC-SA 4.0",
    ),
    (
        "CC-BY-NC-ND-4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
        "CC BY-NC-ND 4.0",
    ),
]

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {0}General Public License as published by the Free Software Foundation, either version {1} of the
License, or (at your option) any later version."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

_TEXTS = [
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
        the following conditions:""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    ("BSD-2-Clause", _BSD_TERMS),
    (
        "BSD-3-Clause",
        _BSD_TERMS
        + """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission.""",
    ),
    ("GPL-2.0", _GNU_NOTICE.format("", "2")),
    ("GPL-3.0", _GNU_NOTICE.format("", "3")),
    ("LGPL-2.1", _GNU_NOTICE.format("Lesser ", "2.1")),
    ("LGPL-3.0", _GNU_NOTICE.format("Lesser ", "3")),
    ("AGPL-3.0", _GNU_NOTICE.format("Affero ", "3")),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (PROPRIETARY, "All rights reserved."),
]


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``license`` and ``text`` rows.

    To extend them, union the result with :func:`load_templates` or your own notices.
    """
    notices = [
        (identifier, notice)
        for identifier, name, short_name in _NAMES
        for notice in (
            name,
            f"Licensed under the {name}",
            f"Licensed under {short_name}",
            f"SPDX-License-Identifier: {identifier}",
        )
    ]
    return create_local_dataframe(
        spark, notices + _TEXTS, "license string, text string"
    )


def load_templates(spark: SparkSession, path: str) -> DataFrame:
    """Load full licence texts as templates from a directory of files named by identifier, such as ``MIT.txt``."""
    identifier = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(path, wholetext=True).select(
        identifier.alias("license"), col("value").alias("text")
    )
