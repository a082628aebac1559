"""Default licence text and notice templates for licence scanning.

Phrases in braces distinguish a licence from similar ones and must match exactly.
"""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Licence names as they appear in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": [
        "the {GNU Affero General Public License}, version {3}",
        "the {AGPLv3} license",
    ],
    "Apache-2.0": ["the {Apache} License, Version {2.0}"],
    "BSD-2-Clause": ["the {BSD 2-Clause} License"],
    "BSD-3-Clause": ["the {BSD 3-Clause} License"],
    "CC-BY-4.0": [
        "{CC BY 4.0}",
        "a Creative Commons {Attribution 4.0} International License",
    ],
    "CC-BY-NC-4.0": [
        "{CC BY-NC 4.0}",
        "a Creative Commons {Attribution-NonCommercial 4.0}",
    ],
    "CC-BY-NC-ND-4.0": ["{CC BY-NC-ND 4.0}"],
    "CC-BY-NC-SA-4.0": ["{CC BY-NC-SA 4.0}"],
    "CC-BY-ND-4.0": [
        "{CC BY-ND 4.0}",
        "a Creative Commons {Attribution-NoDerivatives 4.0}",
    ],
    "CC-BY-SA-4.0": [
        "{CC BY-SA 4.0}",
        "a Creative Commons {Attribution-ShareAlike 4.0}",
    ],
    "CC0-1.0": ["{CC0} 1.0 Universal"],
    "GPL-2.0": ["the {GNU General Public License}, version {2}", "the {GPLv2} license"],
    "GPL-3.0": ["the {GNU General Public License}, version {3}", "the {GPLv3} license"],
    "ISC": ["the {ISC} License"],
    "LGPL-3.0": ["the {GNU Lesser General Public License}, version {3}"],
    "MIT": ["the {MIT} License"],
    "MPL-2.0": ["the {Mozilla Public License}, version {2.0}"],
    "ODbL-1.0": ["the {Open Database License}"],
}

# Grant clauses and standard headers of the licences, as published.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: 1. Redistributions of source code
must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to {endorse or promote} products derived from this software without
specific prior written permission."""
_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {GNU General Public License} as published by the Free Software Foundation, either
{version %d} of the License, or (at your option) any later version."""
_LICENSE_TEXTS = {
    "Apache-2.0": """Licensed under the {Apache License}, Version {2.0} (the "License"); you may not
    use this file except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}",
    "GPL-2.0": _GPL_HEADER % 2,
    "GPL-3.0": _GPL_HEADER % 3,
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
    or without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the {Mozilla Public License},
    v. {2.0}. If a copy of the MPL was not distributed with this file, You can obtain one""",
    "Unlicense": "This is free and {unencumbered} software released into the {public domain}.",
    "etalab-2.0": "sous {Licence Ouverte} version {2.0}",
}
_RIGHTS_RESERVED_NOTICES = [
    "All rights reserved",
    "Tous droits réservés",
    "Alle Rechte vorbehalten",
    "Todos los derechos reservados",
]

TEMPLATES = (
    *(Template(license, text) for license, text in _LICENSE_TEXTS.items()),
    *(
        Template(license, f"{verb} under {name}")
        for license, names in _LICENSE_NAMES.items()
        for name in names
        for verb in ("Licensed", "Released", "Distributed", "Available")
    ),
    *(
        Template(license, f"SPDX-License-{{Identifier: {license}}}")
        for license in _LICENSE_NAMES
    ),
    *(
        Template("All-rights-reserved", f"{{{text}}}")
        for text in _RIGHTS_RESERVED_NOTICES
    ),
)
