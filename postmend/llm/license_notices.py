"""How licenses show in texts: grants, titles, headers and the usual short wordings.

A short license is given by its whole grant.  A long one is given by its title and by
passages that only it has, which every copy of its full text holds.
"""

from __future__ import annotations

from collections.abc import Iterator

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so")
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.")

# SPDX identifier -> wordings.  What several BSD licenses share has a name of its own,
# and so has the notice that nothing is licensed.
_SINGLE = {
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "under the Apache License 2.0",
        "under the Apache 2.0 License",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable "
        "copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and "
        "distribute the Work and such Derivative Works in Source or Object form",
    ),
    "LicenseRef-BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "BSD-2-Clause": (
        f"{_BSD_BINARY} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
        "IMPLIED WARRANTIES",
        "under the BSD 2-Clause License",
        "under the Simplified BSD License",
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
        "under the BSD 3-Clause License",
        "under the New BSD License",
    ),
    "Artistic-1.0-Perl": (
        "The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright "
        "Holder maintains some semblance of artistic control over the development of the package",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0",
        "Boost Software License - Version 1.0 - August 17th, 2003",
    ),
    "CC0-1.0": (
        "Creative Commons Legal Code CC0 1.0 Universal",
        "under the Creative Commons CC0 1.0 Universal",
        "under CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "EPL-2.0": (
        "under the terms of the Eclipse Public License 2.0",
        "under the Eclipse Public License v2.0",
        "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    ),
    "ISC": (
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies",
        "Released under the ISC License",
        "Licensed under the ISC License",
    ),
    "0BSD": (f"{_ISC_GRANT}. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES",),
    "MIT": (
        f"{_MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software",
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Distributed under the MIT License",
        "Available under the MIT License",
        "under the terms of the MIT License",
        "under the MIT License",
    ),
    "MIT-0": (f"{_MIT_GRANT}. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND",),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions. 1.0.1. \"Commercial Use\" means distribution",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "under the Mozilla Public License 2.0",
        "under the Mozilla Public License, Version 2.0",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity",
        "\"Secondary License\" means either the GNU General Public License, Version 2.0, the GNU Lesser General Public License, "
        "Version 2.1, the GNU Affero General Public License, Version 3.0, or any later versions of those licenses",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
    ),
}

# Short name, name in texts, version and date of the title.
_GNU = (
    ("GPL", "General Public License", "1", "February 1989"),
    ("GPL", "General Public License", "2", "June 1991"),
    ("GPL", "General Public License", "3", "29 June 2007"),
    ("LGPL", "Library General Public License", "2", "June 1991"),
    ("LGPL", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL", "Affero General Public License", "3", "19 November 2007"),
    ("GFDL", "Free Documentation License", "1.1", "March 2000"),
    ("GFDL", "Free Documentation License", "1.2", "November 2002"),
    ("GFDL", "Free Documentation License", "1.3", "3 November 2008"),
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_REGIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}


def _gnu_wordings() -> Iterator[tuple[str, str]]:
    for short, name, version, date in _GNU:
        spdx = f"{short}-{version if '.' in version else f'{version}.0'}"
        given = f"redistribute it and/or modify it under the terms of the GNU {name}"
        yield f"{spdx}-or-later", (
            f"{given} as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version")
        yield f"{spdx}-or-later", f"under the GNU {name}, version {version} or later"
        yield f"{spdx}-or-later", f"under the terms of the GNU {name}, Version {version} or any later version"
        yield f"{spdx}-only", f"{given} as published by the Free Software Foundation, version {version} of the License"
        yield f"{spdx}-only", f"{given} version {version} as published by the Free Software Foundation"
        yield f"{spdx}-only", f"This work is licensed under the GNU {name}, version {version}"
        yield f"{spdx}-only", f"under the GNU {name}, version {version}"
        yield f"{spdx}-only", f"under the GNU {name} v{version}"
        yield f"{spdx}-only", f"under the GNU {short} version {version}"
        yield f"{spdx}-only", f"GNU {name} Version {version}, {date}"


def _creative_commons_wordings() -> Iterator[tuple[str, str]]:
    for code, title in _CREATIVE_COMMONS.items():
        for version, region in _REGIONS.items():
            spdx = f"CC-{code}-{version}"
            name = f"Creative Commons {title} {version} {region}"
            yield spdx, f"This work is licensed under a {name} License"
            yield spdx, f"under the {name} License"
            yield spdx, f"under a Creative Commons {title} {version} License"
            yield spdx, f"Licensed under CC {code} {version}"
            yield spdx, f"Creative Commons Legal Code {title} {version} {region}"
            yield spdx, f"agree to be bound by the terms and conditions of this {name} Public License"


# Identifiers that begin like another license's; known by their tags alone.
_LONGER_IDENTIFIERS = (
    "BSD-2-Clause-Patent", "BSD-2-Clause-Views", "BSD-3-Clause-Clear", "BSD-3-Clause-Attribution", "BSD-3-Clause-LBNL",
    "MIT-CMU", "MIT-Modern-Variant", "MIT-advertising", "MIT-feh", "MIT-enna", "MPL-2.0-no-copyleft-exception",
    "Zlib-acknowledgement", "ISC-Veillard",
)


def _all_wordings() -> dict[str, tuple[str, ...]]:
    found = {spdx: list(wordings) for spdx, wordings in _SINGLE.items()}
    for spdx, wording in (*_gnu_wordings(), *_creative_commons_wordings()):
        found.setdefault(spdx, []).append(wording)
    found.update((spdx, []) for spdx in _LONGER_IDENTIFIERS)
    return {
        spdx: (*wordings, *([] if spdx.startswith("LicenseRef") else [f"SPDX-License-Identifier: {spdx}"]))
        for spdx, wordings in found.items()}


NOTICES = _all_wordings()
