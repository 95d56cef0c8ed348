"""Default text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A named text template for a license, where ``license`` is the SPDX identifier."""

    license: str
    name: str
    text: str


_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# License titles as they appear in one-line notices.
_TITLES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    **{
        spdx_id: f"the {title}, version {version}"
        for spdx_id, (title, version) in _GNU_LICENSES.items()
    },
    **{f"CC-{terms}-4.0": f"CC {terms} 4.0" for terms in _CREATIVE_COMMONS_TERMS},
    "CC0-1.0": "CC0 1.0",
}
# The grant clause from each license's full text or standard header.
_GRANTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted"
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License."
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{
        spdx_id: f"under the terms of the {title} as published by the Free Software Foundation, "
        f"either version {version} of the License"
        for spdx_id, (title, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-4.0": f"Creative Commons {title} 4.0 International"
        for terms, title in _CREATIVE_COMMONS_TERMS.items()
    },
}
# A unique passage for each license whose full text contains none of the templates above.
_PASSAGES = {
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND "
        "CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"
    ),
    "MPL-2.0": (
        'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each '
        "individual or legal entity"
    ),
    "GPL-2.0": (
        "the danger that redistributors of a free program will individually obtain patent licenses"
    ),
    "GPL-3.0": (
        "We, the Free Software Foundation, use the GNU General Public License for most of our "
        "software; it applies also to any other work"
    ),
    "LGPL-2.1": (
        "the Lesser General Public License, applies to some specially designated software "
        "packages--typically libraries"
    ),
    "LGPL-3.0": (
        "This version of the GNU Lesser General Public License incorporates the terms and "
        "conditions of version 3 of the GNU General Public License, supplemented by"
    ),
    "AGPL-3.0": (
        "specifically designed to ensure cooperation with the community in the case of network "
        "server software"
    ),
    "CC0-1.0": (
        "Certain owners wish to permanently relinquish those rights to a Work for the purpose of "
        "contributing to a commons"
    ),
}

TEMPLATES = (
    *(
        LicenseTemplate(
            spdx_id, f"{spdx_id} {verb.lower()} notice", f"{verb} under {title}"
        )
        for spdx_id, title in _TITLES.items()
        for verb in ("Licensed", "Released")
    ),
    *(
        LicenseTemplate(spdx_id, f"{spdx_id} text", text)
        for spdx_id, text in _GRANTS.items()
    ),
    *(
        LicenseTemplate(spdx_id, f"{spdx_id} passage", text)
        for spdx_id, text in _PASSAGES.items()
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "reservation of rights",
        "All rights reserved.",
    ),
)
