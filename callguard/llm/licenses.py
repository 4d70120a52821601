"""Finding licence notices in texts by conditional compression.

A block of text that follows a template shrinks far more when the compressor has seen that
template. Each template becomes a raw zstandard dictionary, and those that save nothing are
dropped. All others are compared with the block word by word, which tells versions of a licence
apart and drops what merely sounds alike. A template that shares too few words with a block to
be close to it needs neither step.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callguard.llm.batches import with_text_columns

# Licence notices as they are commonly written, by SPDX id.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
# Full texts and standard headers, several for a licence where its wording has parts that often stand alone.
AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
BSD_3 = BSD_2 + (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
TEXTS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
            "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
            'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
            "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
            "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
            "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
            "DEALINGS IN THE SOFTWARE."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction'),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE "
            'IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
            "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
            "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER "
            "IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
            "PERFORMANCE OF THIS SOFTWARE."),
    ("BSD-2-Clause", BSD_2 + AS_IS),
    ("BSD-3-Clause", BSD_3 + AS_IS),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("GPL-2.0", GNU.format("General Public License", "2")),
    ("GPL-3.0", GNU.format("General Public License", "3")),
    ("LGPL-2.1", GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", GNU.format("Affero General Public License", "3")),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("LicenseRef-all-rights-reserved", "ALL RIGHTS RESERVED."),
]
# Candidate blocks lie around these.
CUES = ("license", "licence", "licensed", "copyright", "redistribution", "permission", "creative commons", "free software",
        "rights reserved")
CUE = re.compile("|".join(CUES), re.IGNORECASE)
# Characters around a cue that are compared with a short template; longer ones take twice their length.
LEAST_REACH = 150
# Share of a template's words that may be missing, changed or added.
MOST_DIFFERENT = 0.2
# Savings this close are a tie, which the differences decide: licences may differ by a version number only.
TIED_BYTES = 12
WORD = re.compile(r"\w+(?:[.-]\w+)*")

FOUND = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("saved_bytes", T.IntegerType()),
    T.StructField("differences", T.ArrayType(T.StringType())),
]))


class Scanner:
    """Compares blocks with a set of templates."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.plain = zstandard.ZstdCompressor()
        self.templates = []
        for name, text in templates:
            words = WORD.findall(text.lower())
            given = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(
                text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            self.templates.append((name, words, Counter(words), given, max(LEAST_REACH, 2 * len(text))))
        self.reach = max(reach for *_, reach in self.templates)

    def scan(self, text: str) -> list[dict]:
        """The notices in a whole text, in order, without overlaps."""
        low = text.lower()
        if not any(cue in low for cue in CUES):
            return []
        found, done = [], 0
        for cue in CUE.finditer(text):
            if cue.start() >= done:
                start = max(done, cue.start() - self.reach)
                notice = self.compare(text[start : cue.end() + self.reach], cue.start() - start)
                if notice:
                    notice["start"] += start
                    done = notice["end"] = notice["end"] + start
                    found.append(notice)
        return found

    def compare(self, block: str, cue: int) -> dict | None:
        """The template that saves most bytes of the text around a cue, among those whose wording it has."""
        every = [(m.group().lower(), m.start(), m.end()) for m in WORD.finditer(block)]
        starts = [start for _, start, _ in every]
        ranked, held = [], {}
        for at, (*_, given, reach) in enumerate(self.templates):
            if reach not in held:
                near = every[bisect_left(starts, cue - reach) : bisect_left(starts, cue + reach)]
                data = block[max(0, cue - reach) : cue + reach].encode()
                held[reach] = near, Counter(word for word, *_ in near), data, len(self.plain.compress(data))
            *_, data, size = held[reach]
            saving = size - len(given.compress(data))
            if saving > 0:
                ranked.append((-saving, at))
        best, fewest, enough = None, 0, 0
        for cost, at in sorted(ranked):
            if -cost < enough:
                break
            name, wanted, counted, _, reach = self.templates[at]
            places, present, *_ = held[reach]
            # Each word that the block lacks is a difference.
            if sum(max(0, n - present[word]) for word, n in counted.items()) > MOST_DIFFERENT * len(wanted):
                continue
            words = [word for word, *_ in places]
            same = [m for m in SequenceMatcher(None, wanted, words, autojunk=False).get_matching_blocks() if m.size]
            if not same:
                continue
            # Chance matches of single words far from the longest run are no part of a notice.
            core = max(same, key=lambda m: m.size)
            same = [m for m in same if abs((m.b - m.a) - (core.b - core.a)) <= 1 + MOST_DIFFERENT * len(wanted)]
            first, last = same[0].b, same[-1].b + same[-1].size
            changes = SequenceMatcher(None, wanted, words[first:last], autojunk=False).get_opcodes()
            differences = [f"-{w}" for kind, a, b, *_ in changes if kind != "equal" for w in wanted[a:b]]
            differences += [f"+{w}" for kind, _, _, a, b in changes if kind != "equal" for w in words[first:last][a:b]]
            around = places[first][1] <= cue < places[last - 1][2]
            if around and len(differences) <= MOST_DIFFERENT * len(wanted) and (best is None or len(differences) < fewest):
                enough = enough or -cost - TIED_BYTES
                fewest = len(differences)
                best = {"license": name, "start": places[first][1], "end": places[last - 1][2], "saved_bytes": -cost,
                        "differences": differences}
        return best


def scan_licenses(df: DataFrame, text: str = "text", templates: dict[str, str] | None = None) -> DataFrame:
    """Add ``licenses``: licence, place in the text, bytes saved and word differences of each notice.

    Differences name template words that the text lacks (``-word``) and words it adds
    (``+word``). Whole texts are scanned. A null or empty text and one without notices have
    an empty array. ``templates`` has texts by licence and takes the place of the usual ones. Other columns pass through; a column named ``licenses`` is replaced.
    """

    def start():
        scanner = Scanner([*TEMPLATES.items(), *TEXTS] if templates is None else [*templates.items()])
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("saved_bytes", pa.int32()), ("differences", pa.list_(pa.string()))]))
        return lambda texts: [pa.array(map(scanner.scan, texts), kind)]

    return with_text_columns(df, text, [T.StructField("licenses", FOUND)], start)


def license_notices(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each notice: its document, licence, place, bytes saved and differences."""
    rows = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return scan_licenses(rows).select("doc_id", F.explode("licenses").alias("notice")).select("doc_id", "notice.*")
