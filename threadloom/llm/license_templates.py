"""Standard notices for common public licenses, as officially published or commonly cited."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Notice text for a ``license``. Templates in a ``family`` are nearly identical, so only the best match is kept."""

    license: str
    family: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions"""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the
Free Software Foundation, either version {version} of the License"""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

COMMON_LICENSES = (
    Template("MIT", "MIT grant", _MIT),
    Template("MIT", "MIT notice", "under the MIT License"),
    Template("Apache-2.0", "Apache header", _APACHE),
    Template("Apache-2.0", "Apache notice", "under the Apache License, Version 2.0"),
    Template("BSD", "BSD grant", _BSD),
    Template("ISC", "ISC grant", _ISC),
    Template("MPL-2.0", "Mozilla header", _MPL),
    Template(
        "Unlicense",
        "Unlicense grant",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("CC0-1.0", "CC0 notice", "CC0 1.0 Universal"),
    Template("Proprietary", "Reservation of rights", "All rights reserved."),
    *(
        Template(license, family, notice.format(name=name, version=version))
        for license, (name, version) in _GNU_LICENSES.items()
        for family, notice in (
            ("GNU header", _GNU),
            ("GNU notice", "{name}, version {version}"),
        )
    ),
    *(
        Template(f"CC-{code}-{version}", family, f"{notice} {version}")
        for code, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for family, notice in (
            ("Creative Commons code", f"CC {code}"),
            ("Creative Commons name", f"Creative Commons {name}"),
        )
    ),
)
