"""Default templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a ``license``. Similar licenses share a ``family``, whose best match alone is reported."""

    family: str
    license: str
    text: str


# Standard notices and opening clauses of widely used licenses, keyed by family and SPDX identifier.
_LICENSE_TEXTS = {
    ("Apache", "Apache-2.0"): (
        "Licensed under the Apache License, Version 2.0",
        "under the Apache 2.0 license",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "MIT"): (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("ISC", "ISC"): (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("BSD", "BSD-2-Clause"): (
        "under the BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("BSD", "BSD-3-Clause"): (
        "under the BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    ("GNU", "GPL-2.0"): (
        "under the GNU General Public License, version 2",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    ("GNU", "GPL-3.0"): (
        "under the GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    ("GNU", "LGPL-2.1"): (
        "under the GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",
    ),
    ("GNU", "LGPL-3.0"): (
        "under the GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3",
    ),
    ("GNU", "AGPL-3.0"): (
        "under the GNU Affero General Public License, version 3",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3",
    ),
    ("Mozilla", "MPL-2.0"): (
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("Unlicense", "Unlicense"): (
        "This is free and unencumbered software released into the public domain",
    ),
    ("Creative Commons", "CC0-1.0"): ("CC0 1.0 Universal",),
}

# Abbreviations and full names of the Creative Commons 4.0 licenses.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_LICENSE_TEXTS |= {
    ("Creative Commons", f"CC-{short}-4.0"): (
        f"CC {short} 4.0",
        f"Creative Commons {long} 4.0",
    )
    for short, long in _CREATIVE_COMMONS.items()
}

TEMPLATES = (
    *(
        LicenseTemplate(family, name, text)
        for (family, name), texts in _LICENSE_TEXTS.items()
        for text in texts
    ),
    *(
        LicenseTemplate(family, name, f"SPDX-License-Identifier: {name}")
        for family, name in _LICENSE_TEXTS
    ),
    LicenseTemplate("Reserved", "All-Rights-Reserved", "All rights reserved"),
)
