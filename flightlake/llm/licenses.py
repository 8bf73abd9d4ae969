"""Licence notices in text, found by fingerprints and confirmed by aligning the words."""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.text import Words, slices

#: Words of a fingerprint, and neighbouring fingerprints of a template of which the least is indexed.
#: Texts are searched for all of these, so every shared run of five words, and every copy of a
#: shorter template, is found.
GRAM_WORDS = 3
WINDOW = 3
#: Words that a copy may insert or leave out without losing the alignment.
BAND = 8
#: A part of a licence counts when it has so many words, or the whole template if that is shorter.
PART_WORDS = 20

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: 1. Redistributions of source code must retain "
    "the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR '
    "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
    "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, "
    "DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER "
    "IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT "
    "OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_GPL_START = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version "
)
_GPL_END = (
    " of the License, or (at your option) any later version. This program is distributed in the hope that "
    "it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
    "FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should "
    "have received a copy of the GNU General Public License along with this program"
)

#: Short licences whole, and notices as their publishers word them.
TEMPLATES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software '
    "without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom "
    "the Software is furnished to do so, subject to the following conditions: The above copyright notice "
    "and this permission notice shall be included in all copies or substantial portions of the Software. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN "
    "NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
    "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "MIT notice": "Released under the MIT License.",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
    "BSD notice": "Released under the BSD License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use "
    "this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
    'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
    "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
    "permissions and limitations under the License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": f"{_GPL_START}3{_GPL_END}. If not, see <https://www.gnu.org/licenses/>.",
    "GPL-2.0": f"{_GPL_START}2{_GPL_END}; if not, write to the Free Software Foundation, Inc., 51 Franklin "
    "Street, Fifth Floor, Boston, MA 02110-1301 USA.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0 notice": "This work is licensed under the GNU General Public License, version 2.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
}


def winnowed(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The least of every ``WINDOW`` neighbouring fingerprints: hash and word position."""
    grams, rows = words.shingles(GRAM_WORDS)
    if not len(grams):
        return grams, np.zeros(0, np.int64)
    per_row = np.diff(rows)
    begin, end = np.repeat(rows[:-1], per_row), np.repeat(rows[1:], per_row)
    at = np.arange(len(grams))
    chosen = np.zeros(len(grams), bool)
    first = np.maximum(np.minimum(at, end - WINDOW), begin)
    least = first
    for i in range(1, WINDOW):
        other = np.minimum(first + i, end - 1)
        least = np.where(grams[other] < grams[least], other, least)
    chosen[least] = True
    picked = np.flatnonzero(chosen)
    row = np.searchsorted(rows, picked, side="right") - 1
    return grams[picked], picked - rows[row] + words.rows[row]


@lru_cache(maxsize=100_000)
def align(template: tuple[int, ...], text: tuple[int, ...]) -> tuple[int, int, int, int]:
    """Best local alignment within a band around the diagonal: words matched, first and last + 1 in
    the text, and how many words of the template it spans.

    ``text`` starts ``BAND`` words before the place where the template would start. Of equally good
    alignments, the one that ends nearest to the diagonal counts.
    """
    best = (0, 0, 0, 0, 0, 0)
    above: dict[int, tuple[int, int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int, int]] = {}
        for j in range(i, min(i + 2 * BAND + 1, len(text))):
            score, matched, start, top = above.get(j - 1, (0, 0, j, i))
            same = word == text[j]
            cell = (score + 2, matched + 1, start, top) if same else (score - 1, matched, start, top)
            for near in (above.get(j), row.get(j - 1)):
                if near and near[0] - 1 > cell[0]:
                    cell = (near[0] - 1, *near[1:])
            if cell[0] > 0:
                row[j] = cell
                if cell[0] >= best[0]:
                    best = max(best, (cell[0], -abs(j - i - BAND), cell[1], cell[2], j + 1, i + 1 - cell[3]))
        above = row
    return best[2:]


class Index:
    """Winnowed fingerprints of all templates: hash to templates and word positions."""

    def __init__(self, templates: Mapping[str, str]):
        self.names = list(templates)
        words = Words(pa.array(templates.values(), pa.string()))
        self.words = [tuple(words.hashes[a:b].tolist()) for a, b in zip(words.rows, words.rows[1:])]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for gram, place in zip(*winnowed(words)):
            owner = int(np.searchsorted(words.rows, place, side="right")) - 1
            self.places[int(gram)].append((owner, int(place - words.rows[owner])))
        self.grams = np.array(sorted(self.places), np.uint64)

    def matches(self, words: Words, row: int, hits: list[tuple[int, int]], least: float) -> list[tuple]:
        """Non-overlapping notices of one text, those with most words first."""
        begin, end = int(words.rows[row]), int(words.rows[row + 1])
        starts = {(t, place - at) for gram, place in hits for t, at in self.places[gram]}
        found = []
        for template, start in starts:
            own = self.words[template]
            low, high = start - BAND, start + len(own) + BAND
            window = words.hashes[max(low, begin) : min(high, end)].tolist()
            padded = (0,) * max(0, begin - low) + tuple(window)
            matched, first, last, span = align(own, padded)
            if matched >= least * max(span, min(len(own), PART_WORDS)):
                found.append((matched / len(own), matched, self.names[template], low + first, low + last))
        found = sorted(set(found), key=lambda m: (-m[1], -m[0], m[3], m[2]))
        alike = defaultdict(set)
        for match in found:
            alike[match[1], *match[3:]].add(match[2])
        # Notices taken so far, by place: only the neighbours of a match can overlap it.
        begins: list[int] = []
        taken: list[tuple] = []
        for match in found:
            at = bisect.bisect(begins, match[3])
            before, after = taken[at - 1 : at] if at else [], taken[at : at + 1]
            if all(other[4] <= match[3] for other in before) and all(other[3] >= match[4] for other in after):
                name = match[2] if match[0] == 1.0 else " or ".join(sorted(alike[match[1], *match[3:]]))
                begins.insert(at, match[3])
                taken.insert(at, (*match[:2], name, *match[3:]))
        return taken


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    key: str = "doc_id",
    text: str = "text",
    least: float = 0.85,
) -> DataFrame:
    """One row per licence notice: the key, ``license``, ``coverage`` (share of the template's
    words found in order), ``start_word``, ``end_word`` and the ``passage``.

    A part of a licence is reported with its coverage; when several licences have the same part,
    ``license`` names them all. A part matches when ``least`` of its words do. Where notices overlap,
    the one with most words in common is reported, then the best covered. Null and
    empty texts have none. Rows that repeat are scanned and reported as often as they occur. Texts
    are scanned whole, wherever their rows lie; nothing is shuffled.
    """
    schema = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("license", T.StringType()),
            T.StructField("coverage", T.DoubleType()),
            T.StructField("start_word", T.LongType()),
            T.StructField("end_word", T.LongType()),
            T.StructField("passage", T.StringType()),
        ]
    )
    templates = dict(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(templates)
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            grams, ends = words.shingles(GRAM_WORDS)
            known = np.flatnonzero(np.isin(grams, index.grams))
            hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
            rows = np.searchsorted(ends, known, side="right") - 1
            places = known - ends[rows] + words.rows[rows]
            for row, gram, place in zip(rows.tolist(), grams[known].tolist(), places.tolist()):
                hits[row].append((gram, place))
            found = []
            for row, own in hits.items():
                content, base = batch.column("text")[row].as_py().encode(), int(words.row_bytes[row])
                for coverage, _, name, first, last in index.matches(words, row, own, least):
                    passage = content[words.starts[first] - base : words.ends[last - 1] - base].decode()
                    start = int(words.rows[row])
                    found.append((row, name, coverage, first - start, last - start, passage))
            columns = list(zip(*found)) or [()] * 6
            keys = batch.column("key").take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    keys,
                    pa.array(columns[1], pa.string()),
                    pa.array(columns[2], pa.float64()),
                    pa.array(columns[3], pa.int64()),
                    pa.array(columns[4], pa.int64()),
                    pa.array(columns[5], pa.string()),
                ],
                schema.names,
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, schema).withColumnRenamed("key", key)
