"""Text templates for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license label and the text that identifies it. Matching ignores case and punctuation."""

    label: str
    text: str


# Phrases for which the corpus report counts every occurrence.
BASE_PHRASES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Names of licenses and rights statements.
LICENSE_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl", "GNU General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl-2", "Mozilla Public License, Version 2"),
)

# Opening sentences of the standard notices. These are fuzzy-matched to tolerate minor rewording.
LICENSE_NOTICES = (
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = BASE_PHRASES + LICENSE_NAMES + LICENSE_NOTICES
