"""Templates for well-known licenses, as ``(SPDX identifier or label, text)`` pairs.

Full license texts are loaded from ``license_texts``. Short license notices are generated here from each
family's standard wording, names and versions. Names are kept short enough that all of their shingles
must match, so one version is never mistaken for another. The AGPL is largely identical to the GPL, so
its template is derived from the GPL text; it is meant for matching only and is not a legal copy.
"""

from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import product

_NOTICES = (
    ("All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "under the MIT License"),
    ("MIT", "terms of the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
# Identifiers that have another identifier as a prefix and would otherwise be matched as the shorter one.
_LONGER_IDENTIFIERS = (
    "MIT-0",
    "MIT OR Apache-2.0",
    "Apache-2.0 OR MIT",
    "BSD-2-Clause-Patent",
    "BSD-3-Clause-Clear",
)

# GNU licenses and their versions, followed by the three common forms of the standard header.
_GNU = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2", "2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
)
_GNU_GRANT = "is free software: you can redistribute it and/or modify it under the terms of the {name}"
_GNU_PUBLISHER = "as published by the Free Software Foundation"
_GNU_NOTICES = (
    f"{_GNU_GRANT} {_GNU_PUBLISHER}, either version {{version}} of the License, or (at your option) any later version.",
    f"{_GNU_GRANT} {_GNU_PUBLISHER}, version {{version}}.",
    f"{_GNU_GRANT} version {{version}} {_GNU_PUBLISHER}.",
    "{name}, version {version}",
    "{name} v{version}",
)

# Edits that turn GPL 3 into the AGPL, as (start marker, exclusive end marker or None for end of text, replacement).
_AFFERO_REPLACEMENTS = (
    ("29 June 2007", "Copyright", "19 November 2007"),
    (
        "kinds of works.",
        "The licenses for most software",
        "kinds of works, specifically designed to ensure cooperation with the community in the case of network "
        "server software.",
    ),
    (
        "By contrast,",
        "intended to guarantee",
        "By contrast, our General Public Licenses are",
    ),
    ("We, the Free Software Foundation", "When we speak of free software", ""),
    (
        "To protect your rights",
        "The precise terms and conditions",
        "Developers that use our General Public Licenses protect your rights with two steps: (1) assert copyright on "
        "the software, and (2) offer you this License which gives you legal permission to copy, distribute and/or "
        "modify the software. A secondary benefit of defending all users' freedom is that improvements made in "
        "alternate versions of the program, if they receive widespread use, become available for other developers to "
        "incorporate. Many developers of free software are heartened and encouraged by the resulting cooperation. "
        "However, in the case of software used on network servers, this result may fail to come about. The GNU "
        "General Public License permits making a modified version and letting the public access it on a server "
        "without ever releasing its source code to the public. The GNU Affero General Public License is designed "
        "specifically to ensure that, in such cases, the modified source code becomes available to the community. It "
        "requires the operator of a network server to provide the source code of the modified version running there "
        "to the users of that server. Therefore, public use of a modified version, on a publicly accessible server, "
        "gives the public access to the source code of the modified version. An older license, called the Affero "
        "General Public License and published by Affero, was designed to accomplish similar goals. This is a "
        "different license, not a version of the Affero GPL, but Affero has released a new version of the Affero GPL "
        "which permits relicensing under this license.",
    ),
    (
        "13. Use with the",
        "14. Revised Versions",
        "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other "
        "provision of this License, if you modify the Program, your modified version must prominently offer all "
        "users interacting with it remotely through a computer network (if your version supports such interaction) "
        "an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding "
        "Source from a network server at no charge, through some standard or customary means of facilitating copying "
        "of software. This Corresponding Source shall include the Corresponding Source for any work covered by "
        "version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph. "
        "Notwithstanding any other provision of this License, you have permission to link or combine any covered "
        "work with a work licensed under version 3 of the GNU General Public License into a single combined work, "
        "and to convey the resulting work. The terms of this License will continue to apply to the part which is the "
        "covered work, but the work with which it is combined will remain governed by version 3 of the GNU General "
        "Public License.",
    ),
    (
        "If the program does terminal interaction",
        "You should also get your employer",
        "If your software can interact with users remotely through a computer network, you should also make sure "
        "that it provides a way for users to get its source. For example, if your program is a web application, its "
        'interface could display a "Source" link that leads users to an archive of the code. There are many ways you '
        "could offer source, and different solutions will be better for different programs; see section 13 for the "
        "specific requirements.",
    ),
    (
        "follow the GNU GPL",
        None,
        "follow the GNU AGPL, see <https://www.gnu.org/licenses/>.",
    ),
)

# The Creative Commons licenses and their versions.
_CREATIVE_COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-NC": ("Attribution-NonCommercial",),
    "BY-NC-SA": (
        "Attribution-NonCommercial-ShareAlike",
        "Attribution-Noncommercial-Share Alike",
    ),
    "BY-NC-ND": (
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ),
}
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def read_templates(folder: Traversable) -> list[tuple[str, str]]:
    """Read a template from each ``<identifier>.txt`` file in a folder, the layout used by the SPDX license list."""
    text_files = (file for file in folder.iterdir() if file.name.endswith(".txt"))
    return sorted(
        (file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in text_files
    )


def _derive_affero_text(gpl_text: str) -> str:
    text = gpl_text.replace("GNU General", "GNU Affero General").replace(
        "GNU GENERAL", "GNU AFFERO GENERAL"
    )
    for start_marker, end_marker, replacement in _AFFERO_REPLACEMENTS:
        start = text.index(start_marker)
        text = f"{text[:start]}{replacement}\n{text[text.index(end_marker, start) :] if end_marker else ''}"
    return text


def _generate_gnu_notices() -> Iterator[tuple[str, str]]:
    for family, name, versions in _GNU:
        yield family, f"{_GNU_GRANT} {_GNU_PUBLISHER}.".format(name=name)
        for version, notice in product(versions, _GNU_NOTICES):
            yield f"{family}-{float(version)}", notice.format(
                name=name, version=version
            )


def _generate_creative_commons_notices() -> Iterator[tuple[str, str]]:
    for (code, names), version in product(
        _CREATIVE_COMMONS.items(), _CREATIVE_COMMONS_VERSIONS
    ):
        full_names = (f"Creative Commons {name} {version}" for name in names)
        for notice in (
            f"CC {code} {version}",
            f"licenses/{code}/{version}",
            *full_names,
        ):
            yield f"CC-{code}-{version}", notice


def _generate_templates() -> Iterator[tuple[str, str]]:
    full_texts = read_templates(files(__package__) / "license_texts")
    full_texts.append(("AGPL-3.0", _derive_affero_text(dict(full_texts)["GPL-3.0"])))
    text_templates = [
        *full_texts,
        *_NOTICES,
        *_generate_gnu_notices(),
        *_generate_creative_commons_notices(),
    ]
    yield from text_templates
    for identifier in sorted(
        {name for name, _ in text_templates}.union(_LONGER_IDENTIFIERS)
    ):
        yield identifier, f"SPDX-License-Identifier: {identifier}"


TEMPLATES = tuple(_generate_templates())
