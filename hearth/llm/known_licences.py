"""Texts by which works state their licence, under the licences' common short names."""

from __future__ import annotations

from pathlib import Path

# Names that notices give to a licence.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons Zero v1.0 Universal License"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPLv2", "the GPL, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPLv3", "the GPL, version 3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPLv3"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License", "MIT"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL 2.0"],
}

# Notices that name no licence, and short whole licences; longer ones are the files in ``licences``.
TEXTS = {
    "all-rights-reserved": ["All rights reserved."],
    "MIT": ["""MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""],
    "ISC": ["""ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""],
}


# Where a licence's terms end and advice on using it begins, which many copies leave out.
_END = "END OF TERMS AND CONDITIONS"
# The BSD licence names its first holder; other works put a general word there.
_BSD_HOLDER = [("the University", "the copyright holder"), ("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND"), ("THE REGENTS OR", "THE COPYRIGHT HOLDER OR")]


def whole_licences() -> list[tuple[str, str]]:
    """Pairs of licence and text for whole licences, in the forms in which works usually hold them."""
    found = [(licence, text) for licence in ("MIT", "ISC") for text in TEXTS[licence]]
    found += [(licence, text.split("\n", 1)[1]) for licence, text in found if text.split("\n", 1)[0].endswith("License")]
    for path in sorted((Path(__file__).parent / "licences").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        found.append((path.stem, text))
        if _END in text:
            found.append((path.stem, text[: text.index(_END) + len(_END)]))
        if path.stem == "BSD-3-Clause":
            for named, general in _BSD_HOLDER:
                text = text.replace(named, general)
            found += [(path.stem, text), (path.stem, text.replace("All rights reserved.", ""))]
    return found


def known_texts() -> list[tuple[str, str]]:
    """Pairs of licence and text: every name in a plain notice, the other notices, and the whole licences."""
    notices = [(licence, f"Licensed under {name}.") for licence, names in NAMES.items() for name in names]
    return notices + [("all-rights-reserved", text) for text in TEXTS["all-rights-reserved"]] + whole_licences()
