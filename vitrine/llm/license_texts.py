"""Wording of common licences: short notices, the usual file headers, SPDX tags,
the short licences in full and the title lines of the long ones."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED."""


def _gnu(name: str, version: str, date: str, program: str = "program") -> tuple[str, ...]:
    return (
        f"This work is licensed under the GNU {name} Public License, version {version}.",
        f"licensed under the GNU {name} Public License v{version}",
        *([] if "." in version else [f"licensed under the GNU {name} Public License v{version}.0"]),
        f"""This {program} is free software: you can redistribute it and/or modify it under the terms of the
        GNU {name} Public License as published by the Free Software Foundation, either version {version} of the
        License, or (at your option) any later version.""",
        f"GNU {name} PUBLIC LICENSE Version {version}, {date}",
    )


def _creative_commons(short: str, long: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {short} {version}.",
        f"This work is licensed under a Creative Commons {long} {version} International License.",
    )


NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "licensed under the Apache License 2.0",
        "Apache License Version 2.0, January 2004",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ),
    "MIT": (
        "Released under the MIT License.",
        "licensed under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    "GPL-2.0": _gnu("General", "2", "June 1991"),
    "GPL-3.0": _gnu("General", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "February 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General", "3", "19 November 2007"),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        "Mozilla Public License Version 2.0",
    ),
    "EPL-2.0": ("Eclipse Public License - v 2.0", "under the terms of the Eclipse Public License 2.0"),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.", "Boost Software License - Version 1.0"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "BSD-2-Clause": (f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",),
    "BSD-3-Clause": (f"{_BSD_CONDITIONS} {_BSD_NAMES} {_BSD_DISCLAIMER}",),
    #: The opening that all BSD licences share, where the conditions do not follow.
    "BSD": (
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution", "4.0"),
    "CC-BY-3.0": _creative_commons("BY", "Attribution", "3.0"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike", "4.0"),
    "CC-BY-SA-3.0": _creative_commons("BY-SA", "Attribution-ShareAlike", "3.0"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial", "4.0"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives", "4.0"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "4.0"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "4.0"),
    "CC0-1.0": ("Licensed under CC0 1.0.", "Creative Commons CC0 1.0 Universal"),
    "All-Rights-Reserved": ("All rights reserved.",),
}

for _name in NOTICES.keys() - {"BSD", "All-Rights-Reserved"}:
    _endings = ("", "-only", "-or-later") if "GPL" in _name else ("",)
    NOTICES[_name] += tuple(f"SPDX-License-Identifier: {_name}{ending}" for ending in _endings)
