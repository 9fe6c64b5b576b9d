"""Labelled sentences from which the licence classifier learns.

Most notices put the name of a licence into one of a few customary phrases, so they are made from both by rule. Texts
that grant a licence without naming it, and sentences that name one without granting it, stand beside them.
"""

from __future__ import annotations

# What each licence family is called in running text, and its SPDX identifiers.
NAMES = {
    "mit": ["MIT License", "MIT"],
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache License"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License", "GNU GPL, version 2", "GPL version 3", "GPLv3", "GPLv2", "GPL"],
    "lgpl": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License", "GNU LGPL", "LGPL version 3", "LGPLv3", "LGPL"],
    "agpl": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "GNU AGPL", "AGPL version 3", "AGPLv3", "AGPL"],
    "bsd": ["BSD License", "BSD 3-Clause License", "2-clause BSD License", "BSD-style license", "BSD"],
    "mpl": ["Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL 2.0", "MPL"],
    "epl": ["Eclipse Public License, version 2.0", "Eclipse Public License", "EPL 2.0", "EPL"],
    "isc": ["ISC License", "ISC"],
    "boost": ["Boost Software License, Version 1.0", "Boost Software License", "Boost License"],
    # Only the missing suffix tells this one from the next three, so it needs more examples.
    "cc-by": ["Creative Commons Attribution 4.0 International License", "Creative Commons Attribution 2.5 License", "Creative Commons Attribution License",
              "Creative Commons Attribution", "CC BY 4.0", "CC BY 2.5", "CC BY 2.0", "CC BY"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike License", "CC BY-SA 4.0", "CC BY-SA"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial License", "CC BY-NC 4.0", "CC BY-NC"],
    "cc-by-nd": ["Creative Commons Attribution-NoDerivatives 4.0 International License", "Creative Commons Attribution-NoDerivatives License", "CC BY-ND 4.0", "CC BY-ND"],
    "public-domain": ["Creative Commons Zero license", "CC0 1.0", "CC0", "Unlicense", "public domain"],
}
IDENTIFIERS = {
    "mit": ["MIT"], "apache": ["Apache-2.0"], "gpl": ["GPL-2.0-or-later", "GPL-3.0-only"], "lgpl": ["LGPL-2.1-or-later", "LGPL-3.0-only"],
    "agpl": ["AGPL-3.0-or-later"], "bsd": ["BSD-3-Clause", "BSD-2-Clause"], "mpl": ["MPL-2.0"], "epl": ["EPL-2.0"], "isc": ["ISC"],
    "boost": ["BSL-1.0"], "cc-by": ["CC-BY-4.0"], "cc-by-sa": ["CC-BY-SA-4.0"], "cc-by-nc": ["CC-BY-NC-4.0"], "cc-by-nd": ["CC-BY-ND-4.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}

# Phrases that grant the licence they name.
GRANTS = [
    "Released under the {}.",
    "Licensed under the {}.",
    "{} licensed.",
    "This work is licensed under a {}.",
    "This project is licensed under the terms of the {}, see the LICENSE file.",
    "Distributed under {}.",
    "Available under the {} license.",
    "The text is available under the {} licence.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "Use of this source code is governed by the {}.",
    "Published by the authors under the {}.",
    "All the files of this package are under the {}.",
    "The program and its manual are offered under the {}; see the file COPYING.",
    "Copyright 2020 by the authors, under the {}.",
    "You can use and change it under the terms of the {}.",
]
TAGS = ["SPDX-License-Identifier: {}", "License: {}", "Released under the {} license."]

# Phrases that name a licence but do not grant it.
MENTIONS = [
    "This project is not licensed under the {}.",
    "It is not released under the {}.",
    "The text is not available under the {}.",
    "The library was never distributed under {}.",
    "We no longer publish our code under the {}.",
    "The article compares the {} with other licences.",
    "Critics of the {} say that it is too long.",
    "A talk about the history of the {} was held on Monday.",
    "The code isn't licensed under the {}.",
    "You cannot get this program under the {}.",
    "None of the pictures are under the {}.",
    "Many companies prefer the {} to their own terms.",
    "He told us what the {} means for authors.",
    "Questions about the {} are answered in chapter four.",
]

# Texts that grant a licence in words of their own.
GRANTING_TEXTS = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction.",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "lgpl": ["You should have received a copy of the GNU Lesser General Public License along with this library."],
    "agpl": ["You should have received a copy of the GNU Affero General Public License along with this program."],
    "bsd": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, you can obtain one at http://mozilla.org/MPL/2.0/ under this license.",
    ],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "public-domain": [
        "Released into the public domain.",
        "This is free and unencumbered software released into the public domain.",
        "The author has dedicated this work to the public domain by waiving all rights to it under copyright law.",
    ],
}

# Made-up sentences that speak of licences, copyright or warranty without granting a licence of a known family.
OTHER_TEXTS = [
    "A driver must carry a valid licence at all times.",
    "The company renewed its fishing license for another year.",
    "Her license was suspended after the accident.",
    "The committee discussed changes to the copyright law of the country.",
    "Copyright disputes between the two studios went on for a decade.",
    "The dealer offers a warranty of two years on all used cars.",
    "Please read the license terms before you install the program.",
    "The software license costs forty dollars per seat and month.",
    "They licensed the song to a film studio for a small fee.",
    "You need permission from the landlord to paint the walls.",
    "The city will redistribute the funds among its schools.",
    "This product is licensed under a commercial agreement with the vendor.",
    "Released under a license that is described on our web page.",
    "This work is licensed to the reader for personal use only.",
    "All rights reserved. No part of this book may be copied without permission of the publisher.",
    "General questions about the public library and its version of the catalogue.",
    "Students from MIT presented their work on free software.",
    "She studied physics at MIT before she moved to Berlin.",
    "The Apache helicopter landed near the village.",
    "An Apache web server answers the requests.",
    "The foundation published version 3 of its report on public health.",
    "License: Proprietary",
    "License: see the file of that name",
    "The novel will enter the public domain in ten years.",
]


# How often each granting text stands among the notices, so that a few texts are not lost among hundreds of phrases.
TEXT_COPIES = 5


def _filled(phrases: list[str], names: list[str]) -> list[str]:
    # "MIT License license" is no notice.
    return [p.format(n) for p in phrases for n in names if not (n.lower().endswith("license") and "{} licen" in p)]


NOTICES = {
    family: [*_filled(GRANTS, names), *_filled(TAGS, IDENTIFIERS[family]), *TEXT_COPIES * GRANTING_TEXTS.get(family, [])]
    for family, names in NAMES.items()
}
OTHER = [*OTHER_TEXTS, *_filled(MENTIONS, [name for names in NAMES.values() for name in names])]

# What a passage must hold most of before it counts as a notice of the family.
TEMPLATES = {family: [*names, *IDENTIFIERS[family], *GRANTING_TEXTS.get(family, [])] for family, names in NAMES.items()}
