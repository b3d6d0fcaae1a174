"""Text templates for detecting license notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license label and its notice text. Bracketed phrases are required; without brackets, the whole text is."""

    label: str
    text: str


# Short phrases for which every scan reports each occurrence.
CORE_PHRASES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Names, identifiers and opening sentences of common public licenses.
NOTICES = (
    Template("agpl-3", "GNU Affero General Public License, version 3"),
    Template(
        "agpl-3",
        "under the terms of the [GNU Affero General Public License] as published by the Free Software Foundation, "
        "either [version 3] of the License",
    ),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("apache-2", "Apache License 2.0"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided "
        "that the following conditions are met",
    ),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International License"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation; "
        "either [version 2] of the License",
    ),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
        "either [version 3] of the License",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] "
        "[is hereby granted]",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
