"""Reference texts used to train the licence classifier and confirm its predictions.

The templates are the public licences' own operative sentences, the notices that their stewards
recommend, and their SPDX tags.
"""

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A licence family's names, as used in notices, and excerpts from its licence text."""

    names: tuple[str, ...]
    paragraphs: tuple[str, ...] = ()


def _build_gnu_notice(name: str, version: str) -> str:
    return (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the GNU {name} as published by the Free Software Foundation, either version {version} "
        "of the License, or (at your option) any later version."
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    name_formats = (
        "CC {code} 4.0",
        "CC {code} 3.0",
        "CC {code} license",
        "Creative Commons {title} 4.0 International License",
        "Creative Commons {title} 3.0 Unported License",
        "Creative Commons {title} License",
        "https://creativecommons.org/licenses/{code}/4.0/",
    )
    return LicenceFamily(
        tuple(
            fmt.format(code=code, title=title)
            for code, title in variants
            for fmt in name_formats
        )
    )


FAMILIES = {
    "MIT": LicenceFamily(
        ("MIT", "MIT License", "MIT (Expat) License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    "Apache": LicenceFamily(
        (
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache-2.0",
            "Apache License",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License. You may obtain a copy of the License at "
            "http://www.apache.org/licenses/LICENSE-2.0",
            "Unless required by applicable law or agreed to in writing, software distributed under "
            'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF '
            "ANY KIND, either express or implied.",
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD-3-Clause", "BSD 2-Clause License", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC", "ISC License"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies.",
        ),
    ),
    "GPL": LicenceFamily(
        (
            "GNU General Public License",
            "GNU General Public License, version 2",
            "GNU General Public License, version 3",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        (
            _build_gnu_notice("General Public License", "2"),
            _build_gnu_notice("General Public License", "3"),
        ),
    ),
    "LGPL": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
            "LGPLv3",
        ),
        (_build_gnu_notice("Lesser General Public License", "3"),),
    ),
    "AGPL": LicenceFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
        (_build_gnu_notice("Affero General Public License", "3"),),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "Mozilla Public License, version 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
            "If a copy of the MPL was not distributed with this file, You can obtain one at "
            "https://mozilla.org/MPL/2.0/.",
        ),
    ),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "To the extent possible under law, the author has waived all copyright and related or "
            "neighboring rights to this work.",
            "This work is dedicated to the public domain.",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (
            "All rights reserved.",
            "Copyright. All rights reserved.",
            "No part of this publication may be reproduced or transmitted in any form without the "
            "prior written permission of the publisher.",
            "Unauthorized copying of this file is strictly prohibited. "
            "Proprietary and confidential.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
        ),
    ),
}

# Notice sentences with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Hard negatives (the unknown class): licences outside FAMILIES, and prose with the same vocabulary.
OTHER_LICENCES = (
    "Eclipse Public License, version 2.0",
    "European Union Public Licence 1.2",
    "Boost Software License, Version 1.0",
    "GNU Free Documentation License, version 1.3",
    "Artistic License 2.0",
    "SIL Open Font License",
    "Open Government Licence 3.0",
    "license that came with your copy",
)
NON_LICENCE_TEXTS = (
    "She studied at MIT and holds a pilot's license.",
    "The Apache server was released under pressure, and version 2.0 is available.",
    "The general public may obtain a copy of the report free of charge.",
    "All seats are reserved, and the rights of passengers are limited by law.",
    "The bar is licensed to sell wine under the terms of a local permit.",
    "Creative people met in the House of Commons to talk about international attribution.",
    "This program is free to use, but the software needs a later version of the file.",
    "You need permission to modify, merge or publish the source code and its documentation.",
    "The engine has 900 cc, and was built by a company in the public sector.",
    "Mozilla, GNU and BSD were the subject of a work on the free software movement.",
    "The prisoner was released into the care of the foundation under the following conditions.",
    "The author gave notice in writing that the domain is no longer in use.",
    "Copyright law is hard to apply without any kind of restriction.",
    "Alle Teilnehmer haben Rechte. Tous ont des droits. Todos los asientos están reservados.",
)
