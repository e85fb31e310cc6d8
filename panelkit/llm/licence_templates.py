"""Templates of licence notices and licence texts, by the licences' SPDX names.

The words in braces tell a licence from its other versions and variants; they must occur as they are.
``BSD`` stands for the opening that the BSD licences share, where nothing says which one it is.
"""

from __future__ import annotations

from pathlib import Path

TEXTS = Path(__file__).parent / "licence_texts"
# Before it stand only the telling words of a text that has no braces of its own.
TEXT_FOLLOWS = "\0"

OPENINGS = ["Licensed under the", "Released under the", "Distributed under the", "Available under the",
            "This project is licensed under the", "This project is licensed under the terms of the",
            "This work is licensed under the", "Distributed under the terms of the"]

NAMES = {
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0",
                   "Apache Software License, Version 2.0"],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License", "0BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "4-Clause BSD License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "NCSA": ["University of Illinois/NCSA Open Source License"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons CC0 1.0", "Creative Commons Zero v1.0"],
}

GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
         " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
         " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
         " the Software, and to permit persons to whom the Software is ")

NOTICES = {
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in"
        " compliance with the License.",
    ],
    "MIT": [GRANT + "furnished to do so, {subject to the following conditions}:"],
    "MIT-0": [GRANT + "{furnished to do so. The software is provided} \"as is\", without warranty of any kind"],
    "0BSD": [
        "{Permission to use}, copy, modify, and/or distribute this software for any purpose {with or without fee is hereby"
        " granted. The software is provided} \"as is\"",
    ],
    "BSD": [
        "{Redistribution and use} in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."],
    "CC0-1.0": ["To the extent possible under law, the author has {waived all copyright} and related or neighboring rights"
                " to this work."],
    "AGPL-3.0": ["{GNU Affero General Public License Version 3, 19 November 2007}"],
}

# What each text in the folder must hold.
TELLING = {
    "Apache-2.0": ["Apache License Version 2.0 January 2004"], "BSD-2-Clause": ["Redistribution and use"],
    "BSD-3-Clause": ["Redistribution and use", "endorse or promote products"],
    "BSD-4-Clause": ["All advertising materials", "Redistribution and use"],
    "BSL-1.0": ["Boost Software License Version 1.0"], "CC-BY-SA-4.0": ["Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal"], "GFDL-1.2": ["GNU Free Documentation License Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3"], "GPL-1.0": ["GNU General Public License Version 1"],
    "GPL-2.0": ["GNU General Public License Version 2 June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3 29 June 2007"],
    "ISC": ["Permission to use", "with or without fee is hereby granted provided that"],
    "LGPL-2.0": ["GNU Library General Public License Version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1 February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3 29 June 2007"],
    "MIT": ["Permission is hereby granted", "The above copyright notice and this permission notice"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"], "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "NCSA": ["Permission is hereby granted", "Redistributions of source code"],
    "OFL-1.1": ["SIL Open Font License Version 1.1"], "Unlicense": ["free and unencumbered software"],
    "Zlib": ["must not be misrepresented"],
}

GNU = {"GPL": ("General", ["1", "2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
CREATIVE_COMMONS = {
    "BY": ["Attribution"], "BY-SA": ["Attribution-ShareAlike"], "BY-NC": ["Attribution-NonCommercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}


def gnu_notices(short: str, kind: str, version: str) -> list[str]:
    title, full = f"GNU {kind} Public License", version if "." in version else version + ".0"
    names = {f"{title}{x}" for v in (version, full) for x in (f", version {v}", f" v{v}", f" {v}")}
    names |= {f"{short}v{version}", f"GNU {short} v{version}", f"GNU {short} version {version}"}
    notices = [f"{opening} {{{name}}}" for name in sorted(names) for opening in OPENINGS]
    start = "This program is free software: you can redistribute it and/or modify it under the terms of the "
    return [*notices, f"{start}{{{title}}} as published by the Free Software Foundation, either {{version {version}}} of the"
                      " License, or (at your option) any later version.",
            f"{start}{{{title} version {version}}} as published by the Free Software Foundation.",
            f"{start}{{{title}}} as published by the Free Software Foundation; {{version {version}}} of the License."]


def creative_commons_notices(short: str, titles: list[str], version: str) -> list[str]:
    notices = [f"{verb} under {{CC {short} {version}}}" for verb in ("Licensed", "Released", "Distributed", "Available")]
    for title in titles:
        for scope in ("", " International", " Unported", " Generic"):
            notices += [f"{opening} Creative Commons {{{title} {version}}}{scope} License"
                        for opening in ("Licensed under a", "Licensed under the", "This work is licensed under a")]
        notices.append("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and"
                       f" conditions of this Creative Commons {{{title} {version}}} International Public License")
    return notices


def all_templates() -> dict[str, list[str]]:
    found = {name: [f"{opening} {{{x}}}" for x in names for opening in OPENINGS] for name, names in NAMES.items()}
    for short, (kind, versions) in GNU.items():
        for v in versions:
            found[f"{short}-{v if '.' in v else v + '.0'}"] = gnu_notices(short, kind, v)
    found["LGPL-2.0"] = gnu_notices("LGPL", "Library General", "2")
    for short, titles in CREATIVE_COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{short}-{v}"] = creative_commons_notices(short, titles, v)
    for name in found:
        found[name].append(f"SPDX-License-{{Identifier: {name}}}")
    for name, notices in NOTICES.items():
        found.setdefault(name, []).extend(notices)
    for path in sorted(TEXTS.glob("*.txt")):
        telling = "".join(f"{{{x}}}" for x in TELLING[path.stem])
        found[path.stem].append(f"{telling}{TEXT_FOLLOWS}{path.read_text()}")
    return found
