"""Text templates for detecting common licenses."""

from typing import NamedTuple

from starloom.llm.license_texts import BSD_DISCLAIMER, FULL_TEXTS


class Template(NamedTuple):
    """One variant of a license's text. Matching ignores case, punctuation and line breaks."""

    license: str
    text: str


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_3_CONDITIONS = (
    f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
    "to endorse or promote products derived from this software without specific prior written permission."
)
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
# Official license names, keyed by SPDX family and version for GNU and by code for Creative Commons.
_GNU_LICENSE_NAMES = {
    ("GPL-2.0", "2"): "GNU General Public License",
    ("GPL-3.0", "3"): "GNU General Public License",
    ("LGPL-2.1", "2.1"): "GNU Lesser General Public License",
    ("LGPL-3.0", "3"): "GNU Lesser General Public License",
    ("AGPL-3.0", "3"): "GNU Affero General Public License",
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# License IDs as they appear in a source file's SPDX-License-Identifier tag.
_SPDX_IDS = (
    *(
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "CC0-1.0",
        "ISC",
        "MIT",
        "MPL-2.0",
        "Unlicense",
    ),
    *(spdx_id for spdx_id, _ in _GNU_LICENSE_NAMES),
    *(f"CC-{code}-4.0" for code in _CREATIVE_COMMONS),
)

# Templates for full license texts, grant clauses, file headers and common one-line notices.
COMMON_LICENSES = (
    Template("All-Rights-Reserved", "All rights reserved."),
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template("BSD-2-Clause", f"{_BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    Template("BSD-3-Clause", _BSD_3_CONDITIONS),
    Template("BSD-3-Clause", f"{_BSD_3_CONDITIONS} {BSD_DISCLAIMER}"),
    Template("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template("MIT", "Licensed under the MIT License."),
    Template("MIT", "Released under the MIT License."),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        Template(spdx_id, _GNU_HEADER.format(name=name, version=version))
        for (spdx_id, version), name in _GNU_LICENSE_NAMES.items()
    ),
    *(
        Template(spdx_id, f"licensed under the {name}, version {version}")
        for (spdx_id, version), name in _GNU_LICENSE_NAMES.items()
    ),
    *(
        Template(f"CC-{code}-4.0", f"Licensed under CC {code} 4.0")
        for code in _CREATIVE_COMMONS
    ),
    *(
        Template(f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International")
        for code, name in _CREATIVE_COMMONS.items()
    ),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDS
    ),
    *(Template(spdx_id, text) for spdx_id, text in FULL_TEXTS.items()),
)
