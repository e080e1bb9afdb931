"""Licence notice text used to train the licence scanner and validate its matches."""

# Names used to cite the licences in each family.
NAMES = {
    "apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
    ],
    "mit": [
        "MIT License",
        "MIT licence",
        "Expat License",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": ["BSD License", "BSD-style license", "BSD 2-Clause License", "BSD-3-Clause"],
    "isc": ["ISC License", "SPDX-License-Identifier: ISC"],
    "gpl": [
        "GNU General Public License",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
        "GPL-2.0",
        "GPL-3.0",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ],
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPLv3", "AGPL-3.0"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "cc-by": [
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International",
        "CC BY",
    ],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "cc-by-nd": ["Creative Commons Attribution-NoDerivatives", "CC BY-ND"],
    "cc-by-nc": [
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
    ],
    "public-domain": ["Creative Commons Zero", "CC0", "Unlicense"],
}

# Standard clauses that identify each licence family without naming it.
CLAUSES = {
    "apache": [
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    ],
    "mpl": [
        "If a copy of the MPL was not distributed with this file, You can obtain one"
    ],
    "public-domain": [
        "This is free and unencumbered software",
        "released into the public domain",
        "dedicated to the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced",
    ],
}

# Notice templates that take a licence name, and version suffixes that may follow the name.
NOTICE_FORMATS = [
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "The text is available under {}; additional terms may apply",
    "Use of this source code is governed by {} that can be found in the LICENSE file",
    "This program is free software: you can redistribute it and/or modify it under the terms of {}",
    "Copyright (c) the authors. All rights reserved. Licensed under {}",
    "You should have received a copy of {} along with this program",
]
VERSIONS = [
    "",
    " 1.0",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International License",
    ", version 2",
    ", version 3",
    " or later",
]

# Licences outside the families above, used as training examples for the "unknown" class.
OTHER_NAMES = [
    "Academic Free License",
    "Artistic License",
    "Boost Software License",
    "Business Source License",
    "Common Development and Distribution License",
    "Eclipse Public License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "LaTeX Project Public License",
    "Open Database License",
    "Open Government Licence",
    "Server Side Public License",
    "SIL Open Font License",
    "zlib License",
]

# Sentences that share vocabulary with licence notices but do not grant a licence.
HARD_NEGATIVES = [
    "She renewed her driving license under the new rules",
    "The general public was not told about the second version",
    "He studied at MIT before he went to work on free software",
    "The Apache web server was released in the spring",
    "All seats are reserved, and the rights of passengers apply",
    "The House of Commons praised the creative work of the authors",
    "Permission was granted to copy the file for any person who asked",
    "This program is available to all under the age of twelve",
    "The gnu is distributed over much of the south",
    "You may obtain a copy of the report from the public library",
    "The scores rose from 1.0 and 2.0 to 2.1, 3.0 and 4.0",
    "Details are at http://www.example.org",
    "Er kam mit dem Zug und ging mit uns",
    "The terms of the treaty can be found in the source",
]
