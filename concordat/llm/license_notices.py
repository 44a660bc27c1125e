"""Standard notice texts and names of public licenses, with their SPDX identifiers."""

from __future__ import annotations

SPDX_TAG = "SPDX-License-Identifier:"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License."""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_HEADER = """free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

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


def standard_notices() -> list[tuple[str, str]]:
    """Return `(license_id, notice_text)` pairs. A license may have multiple notices."""
    notices = [
        ("MIT", _MIT),
        ("MIT", "the MIT License"),
        ("MIT", "MIT License"),
        ("ISC", _ISC),
        ("ISC", "the ISC License"),
        ("ISC", "ISC License"),
        ("BSD-2-Clause", _BSD_2),
        ("BSD-2-Clause", "BSD 2-Clause License"),
        ("BSD-3-Clause", _BSD_3),
        ("BSD-3-Clause", "BSD 3-Clause License"),
        ("Apache-2.0", _APACHE),
        ("Apache-2.0", "Apache License, Version 2.0"),
        ("Apache-2.0", "Apache License 2.0"),
        ("MPL-2.0", _MOZILLA),
        ("MPL-2.0", "Mozilla Public License, Version 2.0"),
        ("MPL-2.0", "Mozilla Public License 2.0"),
        ("Unlicense", _UNLICENSE),
        ("CC0-1.0", "CC0 1.0 Universal"),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]
    for license_id, (name, version) in _GNU_LICENSES.items():
        notices.append(
            (f"{license_id}-or-later", _GNU_HEADER.format(name=name, version=version))
        )
        for suffix in (
            "later",
            "any later version",
            "(at your option) any later version",
        ):
            notices.append(
                (f"{license_id}-or-later", f"{name}, version {version} or {suffix}")
            )
        notices.append((f"{license_id}-only", f"{name}, version {version}"))
    for code, terms in _CREATIVE_COMMONS_TERMS.items():
        notices.append((f"CC-{code}-4.0", f"Creative Commons {terms} 4.0"))
        notices.append((f"CC-{code}-4.0", f"under CC {code} 4.0"))
    return notices + [(spdx_id, f"{SPDX_TAG} {spdx_id}") for spdx_id in dict(notices)]
