"""Reference text for public licences, and negative examples for the licence classifier."""

# The names of each licence family, as they appear in notices.
NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "Apache": ["Apache License", "Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD": [
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-style license",
    ],
    "GPL": ["GNU General Public License", "GNU GPL", "GPLv2", "GPLv3"],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
    ],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL"],
    "MPL": ["Mozilla Public License", "MPL 2.0"],
    "CC-BY": ["CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution"],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "public-domain": ["CC0 1.0", "Creative Commons Zero", "Unlicense"],
}

# The SPDX identifiers of each family.
IDENTIFIERS = {
    "MIT": ["MIT"],
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "GPL": ["GPL-2.0", "GPL-3.0"],
    "LGPL": ["LGPL-2.1", "LGPL-3.0"],
    "AGPL": ["AGPL-3.0"],
    "MPL": ["MPL-2.0"],
    "public-domain": ["CC0-1.0"],
}

# Characteristic sentences from the licence texts and their standard notices.
CLAUSES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "Apache": [
        "you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ],
    "MPL": [
        "If a copy of the MPL was not distributed with this file, You can obtain one at"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
}

# Licence grant statements, with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {} International License.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation.",
]
VERSIONS = [
    "",
    "",
    " 4.0",
    " 3.0",
    ", Version 2.0",
    ", version 3",
    ", version 2",
    " v1.1",
]

# Synthetic names that represent licences outside the known families.
UNLISTED_NAMES = [
    "Zorbel License",
    "Quennish Public License",
    "Vantry General License",
    "Open Marlet Software License",
    "Free Dunmere Documentation License",
]

# Hard negatives: synthetic sentences that use licence vocabulary but are not notices.
NON_LICENSE_TEXTS = [
    "She renewed her driving license last week.",
    "You need a license to fish in the lake.",
    "He is a licensed plumber and works under the city's rules.",
    "The prisoners were released under the terms of the treaty.",
    "They studied at MIT and at Berkeley.",
    "The Apache lived in the south west.",
    "The library is open to the general public free of charge.",
    "All seats are reserved, and all people have equal rights.",
    "Version 2.0 of the software was released in March.",
    "Send it by Friday and cc the creative team.",
]
