"""Text templates for detecting common licence families."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A family's licence names and sentences from their standard notices."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _build_license_phrases(short_name: str) -> tuple[str, ...]:
    """Build licence phrases for an abbreviation that is too ambiguous to match on its own."""
    verbs = ("Licensed", "Released", "Distributed")
    return (
        f"License: {short_name}",
        f"{short_name}-licensed",
        *(f"{verb} under {short_name}." for verb in verbs),
    )


def _build_gnu_family(title: str, short_name: str, *aliases: str) -> LicenseFamily:
    version_suffixes = [
        f"{separator}{version}"
        for separator in ("v", "-", " v", " version ")
        for version in (2, 3)
    ]
    versioned_names = (
        name + suffix for name in (short_name, *aliases) for suffix in version_suffixes
    )
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        f" of the GNU {title} as published by the Free Software Foundation."
    )
    names = (
        f"GNU {title}",
        f"GNU {short_name}",
        f"{short_name} License",
        *aliases,
        *versioned_names,
    )
    return LicenseFamily(
        names, (notice, *_build_license_phrases(short_name), f"under the {short_name}")
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    versioned_formats = (
        "CC {0} 4.0",
        "CC {0} 3.0",
        "CC {0} 2.5",
        "CC {0} 2.0",
        "CC {0} 1.0",
    )
    name_formats = (
        *versioned_formats,
        "CC {0}",
        "CC {0} License",
        "Creative Commons {1}",
    )
    names = tuple(
        name_format.format(*variant)
        for variant in variants
        for name_format in name_formats
    )
    return LicenseFamily(
        names,
        tuple(
            phrase
            for short_name, _ in variants
            for phrase in _build_license_phrases(f"CC {short_name}")
        ),
    )


FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            ' software and associated documentation files (the "Software"), to deal in the'
            " Software without restriction.",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software.",
            *_build_license_phrases("MIT"),
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Software License", "Apache-2.0"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
            " file except in compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under"
            ' the License is distributed on an "AS IS" BASIS.',
            *_build_license_phrases("Apache"),
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-style License", "BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met.",
            "Redistributions of source code must retain the above copyright notice, this list of"
            " conditions and the following disclaimer.",
            *_build_license_phrases("BSD"),
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted.",
            *_build_license_phrases("ISC"),
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-2.0", "MPL-1.1"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one.",
            *_build_license_phrases("MPL"),
        ),
    ),
    "GPL": _build_gnu_family("General Public License", "GPL"),
    "LGPL": _build_gnu_family("Lesser General Public License", "LGPL", "Lesser GPL"),
    "AGPL": _build_gnu_family("Affero General Public License", "AGPL", "Affero GPL"),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "Creative Commons Zero", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            *_build_license_phrases("CC0"),
        ),
    ),
    "proprietary": LicenseFamily(
        ("Proprietary License", "End User License Agreement"),
        (
            "All rights reserved.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
}

# Format strings for statements that declare a licence by name.
STATEMENT_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}, Version 2.0.",
    "Released under the {}.",
    "This work is licensed under a {} 4.0 International License.",
    "This work is licensed under the {}, version 3.",
    "This project is distributed under the terms of the {}; see the LICENSE file.",
    "Use of this source code is governed by a {}.",
    "Text is available under the {}; additional terms may apply.",
)

# Negative examples: licences outside FAMILIES, and sentences that only resemble licence statements.
OTHER_LICENSE_NAMES = (
    "Artistic License",
    "Eclipse Public License",
    "same license",
    "following terms",
)
HARD_NEGATIVES = (
    "She studied at MIT and lost her driving license.",
    "The Apache helicopter and the Apache web server share a name.",
    "Seats are reserved for the general public, and all have equal rights.",
    "Creative people met on the commons, invited by CC.",
    "Mozilla released version 3 of its free software for GNU and BSD systems.",
    "The site runs under Apache on a machine under BSD.",
)
