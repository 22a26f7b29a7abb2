"""Text templates for detecting common licenses."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseTemplate(NamedTuple):
    """Reference text for a license. A match must include every word in ``required``."""

    license: str
    category: str
    text: str
    required: str = ""


# SPDX identifier, category, and the names used for the license in one-line notices.
_LICENSE_NAMES = (
    ("CC0-1.0", "public_domain", "CC0 1.0", "the CC0 license"),
    ("Unlicense", "public_domain", "the Unlicense"),
    ("MIT", "permissive", "the MIT License"),
    ("ISC", "permissive", "the ISC License"),
    ("BSD-2-Clause", "permissive", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "the BSD 3-Clause License"),
    (
        "Apache-2.0",
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    ("MPL-2.0", "copyleft", "the Mozilla Public License, version 2.0"),
    ("GPL-2.0", "copyleft", "the GNU General Public License, version 2", "the GPLv2"),
    ("GPL-3.0", "copyleft", "the GNU General Public License, version 3", "the GPLv3"),
    ("LGPL-2.1", "copyleft", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "copyleft", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "copyleft", "the GNU Affero General Public License, version 3"),
    ("CC-BY-4.0", "permissive", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    *(
        (
            f"CC-BY-{tag}-4.0",
            category,
            f"CC BY-{tag} 4.0",
            f"Creative Commons Attribution-{name} 4.0",
        )
        for tag, category, name in (
            ("SA", "copyleft", "ShareAlike"),
            ("ND", "restricted", "NoDerivatives"),
            ("NC", "restricted", "NonCommercial"),
            ("NC-SA", "restricted", "NonCommercial-ShareAlike"),
            ("NC-ND", "restricted", "NonCommercial-NoDerivatives"),
        )
    ),
    ("all-rights-reserved", "proprietary"),
)

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

# Identifier, required distinguishing words, and the license's grant text or standard header.
_LICENSE_TEXTS = (
    (
        "MIT",
        "sublicense",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    (
        "ISC",
        "fee",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("BSD-2-Clause", "binary", _BSD_TEXT),
    (
        "BSD-3-Clause",
        "endorse",
        f"""{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior
        written permission.""",
    ),
    (
        "Apache-2.0",
        "Apache 2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "MPL-2.0",
        "Mozilla 2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *(
        (identifier, f"{name} {version}", _GNU_NOTICE.format(name, version))
        for identifier, name, version in (
            ("GPL-2.0", "General", "2"),
            ("GPL-3.0", "General", "3"),
            ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"),
            ("AGPL-3.0", "Affero General", "3"),
        )
    ),
    (
        "Unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "reserved", "All rights reserved."),
    ("all-rights-reserved", "vorbehalten", "Alle Rechte vorbehalten."),
    ("all-rights-reserved", "réservés", "Tous droits réservés."),
    ("all-rights-reserved", "reservados", "Todos los derechos reservados."),
)


def common_licenses() -> list[LicenseTemplate]:
    """Return templates for the notices, SPDX tags and grant texts of common licenses."""
    templates, category_by_license = [], {}
    for identifier, category, *names in _LICENSE_NAMES:
        category_by_license[identifier] = category
        tag = f"SPDX-License-Identifier: {identifier}"
        templates.append(LicenseTemplate(identifier, category, tag, required=tag))
        for name in names:
            words = name.lower().replace(",", "").replace(".0", "").split()
            required = " ".join(
                word for word in words if word not in ("the", "license", "version")
            )
            templates.append(
                LicenseTemplate(identifier, category, f"under {name}", required)
            )
    for identifier, required, text in _LICENSE_TEXTS:
        templates.append(
            LicenseTemplate(identifier, category_by_license[identifier], text, required)
        )
    return templates
