"""Notice templates for the license scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice's standard text. Key phrases in square brackets are required; other words raise the score."""

    label: str
    text: str


# Standard notices for common open licenses, plus "All rights reserved".
NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to [any person obtaining a copy]",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("mit", "[The MIT License (MIT)]"),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "apache-2",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    Template("apache-2", "Licensed [under the Apache 2.0 License]"),
    Template("gpl-2", "licensed under the [GNU General Public License], [version 2]"),
    Template("gpl-3", "licensed under the [GNU General Public License], [version 3]"),
    Template(
        "gpl-2",
        "[GNU General Public License as published by the Free Software Foundation]; either [version 2]",
    ),
    Template(
        "gpl-3",
        "[GNU General Public License as published by the Free Software Foundation], either [version 3]",
    ),
    Template("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    Template("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template("agpl-3", "under the terms of the [GNU Affero General Public License]"),
    Template("gfdl", "under the terms of the [GNU Free Documentation License]"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template("epl", "made available under the terms of the [Eclipse Public License]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], [with or without modification]",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or [distribute this software for any purpose]",
    ),
    Template("boost-1", "Distributed under the [Boost Software License], Version 1.0"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    Template("cc-by", "licensed under [CC BY 4.0]"),
    Template(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    Template("cc-by-sa", "licensed under [CC BY-SA]"),
    Template("cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-nd", "licensed under [CC BY-ND]"),
    Template(
        "cc-by-nd", "licensed under a [Creative Commons Attribution-NoDerivatives]"
    ),
    Template(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial]"
    ),
    Template("cc-by-nc-sa", "licensed under [CC BY-NC-SA]"),
    Template("cc-by-nc-nd", "licensed under [CC BY-NC-ND]"),
    Template("all-rights-reserved", "[All rights reserved]"),
)

# Minimal phrases that identify a license. The whole phrase is required, so only exact occurrences match.
MENTIONS = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)
