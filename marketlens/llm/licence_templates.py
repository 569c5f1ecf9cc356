"""The licences that a scan recognises by default, and the template texts used to detect them."""

from importlib.resources import files

# SPDX identifiers mapped to their commonly cited names.
LICENCE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("GNU General Public License, version 2",),
    "GPL-3.0": ("GNU General Public License, version 3",),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "Unlicense": ("Unlicense",),
}
CITATIONS = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
)

# Standard notices and grant clauses, as published with each licence.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. {}"
    "This software is provided by the copyright holders and contributors as is and any express or implied warranties, "
    "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose "
    "are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, "
    "incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of "
    "substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any "
    "theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising "
    "in any way out of the use of this software, even if advised of the possibility of such damage."
)
NOTICES = {
    "AGPL-3.0": (
        _GNU_NOTICE.format("Affero General Public", "3"),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
        "Apache License Version 2.0, January 2004 www.apache.org/licenses",
    ),
    "BSD-2-Clause": (_BSD_CLAUSES.format(""),),
    "BSD-3-Clause": (
        _BSD_CLAUSES.format(
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
            "promote products derived from this software without specific prior written permission. "
        ),
    ),
    "GPL-2.0": (
        _GNU_NOTICE.format("General Public", "2"),
        "GNU General Public License Version 2, June 1991",
    ),
    "GPL-3.0": (
        _GNU_NOTICE.format("General Public", "3"),
        "GNU General Public License Version 3, 29 June 2007",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.1": (_GNU_NOTICE.format("Lesser General Public", "2.1"),),
    "LGPL-3.0": (_GNU_NOTICE.format("Lesser General Public", "3"),),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

# This phrase also precedes many open licences, so it applies only when a file has no other notice.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

TEMPLATES = {
    **{
        licence: (
            f"SPDX-License-Identifier: {licence}",
            f"License: {licence}",
            *(citation.format(name) for name in names for citation in CITATIONS),
            *NOTICES.get(licence, ()),
        )
        for licence, names in LICENCE_NAMES.items()
    },
    ALL_RIGHTS_RESERVED: ("All rights reserved",),
}


def whole_texts() -> dict[str, tuple[str, ...]]:
    """Load the full texts of long licences. They cite other licences, so passage matching can't identify them."""
    paths = files(__package__).joinpath("licence_texts").iterdir()
    return {
        path.name.removesuffix(".txt"): (path.read_text(encoding="utf-8"),)
        for path in paths
    }
