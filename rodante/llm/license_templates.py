"""Templates for licence notices and licence texts, labelled with SPDX identifiers."""

from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for `license`. A match must include all `required` words, which distinguish it from similar licences.

    It must not include any `excluded` words, which appear only in those similar licences.
    """

    license: str
    text: str
    required: str = ""
    excluded: str = ""


# SPDX identifier, the name that follows "licensed under", and the required words of that name.
_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Zlib", "the zlib License", "zlib"),
    ("Unlicense", "the Unlicense", "Unlicense"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("Apache-2.0", "the Apache 2.0 License", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("EPL-2.0", "the Eclipse Public License, version 2.0", "Eclipse 2"),
    ("BSL-1.0", "the Boost Software License, Version 1.0", "Boost"),
    ("ODbL-1.0", "the Open Database License", "Open Database"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
)

# SPDX identifier, full name, version and distinguishing keyword of each GNU licence.
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2", "GNU"),
    ("GPL-3.0", "GNU General Public License", "3", "GNU"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "Lesser"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "Lesser"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "Affero"),
)

# The conditions of Creative Commons licences, and the combinations and versions in use.
_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

# Licence grant clauses and standard file headers, quoted verbatim from their publishers.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Required and excluded words for full licence texts that closely resemble another licence.
_RESTRICTIONS = "NonCommercial monetary NoDerivs NoDerivatives"
_DISTINGUISHING_WORDS = {
    "MIT": ("substantial", ""),
    "ISC": ("appear", ""),
    "BSD-3-Clause": ("endorse", ""),
    "EPL-2.0": ("Secondary", ""),
    "GPL-2.0": ("threatened", ""),
    "GPL-3.0": ("threatened", ""),
    "LGPL-2.1": ("Lesser", ""),
    "CC-BY-3.0": ("demarcate", f"ShareAlike {_RESTRICTIONS}"),
    "CC-BY-SA-3.0": ("demarcate ShareAlike", _RESTRICTIONS),
    "CC-BY-SA-4.0": ("ShareAlike", _RESTRICTIONS),
}


def _iter_license_names() -> Iterator[tuple[str, str, str]]:
    yield from _NAMES
    for identifier, name, version, keyword in _GNU:
        yield identifier, f"the {name}, version {version}", f"{keyword} {version}"
    for combination in _COMBINATIONS:
        full_name = "-".join(
            _CONDITIONS[condition] for condition in combination.split("-")
        )
        for version in _CREATIVE_COMMONS_VERSIONS:
            identifier = f"CC-{combination}-{version}"
            yield identifier, f"CC {combination} {version}", f"CC {combination} {version}"
            yield identifier, f"a Creative Commons {full_name} {version}", f"{full_name} {version}"


STANDARD_TEMPLATES = (
    *(
        Template(identifier, f"licensed under {name}", required)
        for identifier, name, required in _iter_license_names()
    ),
    *(
        Template(name, f"SPDX-License-Identifier: {name}", name)
        for name in dict.fromkeys(row[0] for row in _iter_license_names())
    ),
    *(
        Template(
            identifier,
            _GNU_HEADER.format(name=name, version=version),
            f"{keyword} {version}",
        )
        for identifier, name, version, keyword in _GNU
    ),
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    Template("Apache-2.0", _APACHE_HEADER, "Apache 2"),
    Template("MPL-2.0", _MOZILLA_HEADER, "Mozilla 2"),
    Template("Unlicense", _UNLICENSE, "unencumbered"),
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "All rights reserved"
    ),
)


def load_known_templates() -> list[Template]:
    """Return the standard notices and clauses, plus the full text of each licence in `license_texts`."""
    folder = files(__package__) / "license_texts"
    names = sorted(
        file.name.removesuffix(".txt")
        for file in folder.iterdir()
        if file.name.endswith(".txt")
    )
    texts = {
        name: (folder / f"{name}.txt").read_text(encoding="utf-8") for name in names
    }
    return [
        *STANDARD_TEMPLATES,
        *(
            Template(name, texts[name], *_DISTINGUISHING_WORDS.get(name, ()))
            for name in names
        ),
    ]
