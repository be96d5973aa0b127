"""Find license notices in texts: winnowed fingerprints, then banded
alignment."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowscope.llm.texts import flat, hashes, mix, rolling, slices, sliding_min, word_bounds, word_codes

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the"
)

#: Wording of common notices, by SPDX identifier. Words in brackets tell a
#: license from its siblings: they must all be there, side by side.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the [Apache] License, [Version 2.0].",
        "Licensed under the [Apache] License, [Version 2.0] (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied.",
    ],
    "Apache-1.1": ["Licensed under the [Apache] License, [Version 1.1]."],
    "MIT": [
        "Released under the [MIT] License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "MPL-2.0": [
        "Licensed under the [Mozilla] Public License, [Version 2.0].",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0.] If a copy of the MPL was not distributed with this "
        "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "MPL-1.1": [
        "Licensed under the [Mozilla] Public License, [Version 1.1].",
        "The contents of this file are subject to the [Mozilla] Public License [Version 1.1] (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    "EPL-2.0": ["made available under the terms of the [Eclipse] Public License [2.0]", "Licensed under the [Eclipse] Public License, [Version 2.0]."],
    "EPL-1.0": ["made available under the terms of the [Eclipse] Public License [v1.0]", "Licensed under the [Eclipse] Public License, [Version 1.0]."],
    "BSL-1.0": ["Distributed under the [Boost] Software License, [Version 1.0]."],
    "ISC": [
        "Licensed under the [ISC] License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, [provided that] the "
        "above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby [granted. THE SOFTWARE] IS "
        "PROVIDED \"AS IS\"",
    ],
    "Unlicense": [
        "Released under the [Unlicense].",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "Zlib": [
        "Licensed under the [zlib] License.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it "
        "freely, subject to the following restrictions",
    ],
    "CC0-1.0": [
        "Released under [CC0 1.0].",
        "Licensed under [CC0 1.0] Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ],
    "BSD-2-Clause": ["Licensed under the [BSD 2-Clause] License.", "Licensed under the [2-Clause BSD] License.", _BSD + " [distribution. THIS SOFTWARE] IS PROVIDED"],
    "BSD-3-Clause": [
        "Licensed under the [BSD 3-Clause] License.",
        "Licensed under the [3-Clause BSD] License.",
        _BSD + " distribution. 3. [Neither the name] of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ],
    # the beginning that both have, where the rest is missing
    "BSD-2-Clause OR BSD-3-Clause": [_BSD[: _BSD.index(": 1.")]],
}
for _id, _name, _versions in (("GPL", "General", "123"), ("LGPL", "Lesser General", "23"), ("LGPL", "Library General", "2"), ("AGPL", "Affero General", "3")):
    for _version in [f"{x}.0" for x in _versions] + ["2.1"] * (_name == "Lesser General"):
        _short = _version.removesuffix(".0")
        TEMPLATES.setdefault(f"{_id}-{_version}", []).extend(
            f"{_start} [GNU {_name} Public License] {_end}"
            for _number in dict.fromkeys([_short, _version])
            for _start, _end in (
                ("This work is licensed under the", f"[version {_number}]."),
                ("you can redistribute it and/or modify it under the terms of the", f"as published by the Free Software Foundation; either [version {_number}] of the License, or (at your option) any later version."),
                ("you can redistribute it and/or modify it under the terms of the", f"as published by the Free Software Foundation, [version {_number}]."),
            )
        )
for _id, _name in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_id}-{_version}"] = [
            f"Licensed under [CC {_id} {_version}].",
            f"Licensed under a [Creative Commons {_name} {_version}] {'International' if _version == '4.0' else 'Unported'} License.",
        ]

#: Words of a fingerprint, and consecutive ones of which the least is kept.
GRAM, WINNOW = 3, 2
MATCH = "doc_id long, license string, template int, coverage double, start_word long, end_word long"


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """Find ``templates`` (license: wordings) in every whole text: (doc_id,
    license, template, coverage, start_word, end_word), one row per match.

    coverage is the share of the wording's words found in order, at least
    ``least_coverage``; start_word and end_word bound the match among the
    text's words. Letter case and punctuation around words don't count. Words
    of a wording in [brackets] must all be found, with no word between them.
    Of matches that overlap, of whatever license, the longest counts. A wording of
    fewer than ``GRAM`` words is never found. Texts without a match, empty and
    null ones have no row; a null doc_id is kept. Other columns are ignored.

    An inverted index of the wordings' fingerprints picks the places to look
    at; only those are aligned, within a band around the diagonal on which
    the fingerprints agree."""
    index = _Index(templates or TEMPLATES)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _scan(batches, index, least_coverage), MATCH)


def _plain(words: np.ndarray) -> np.ndarray:
    """Hashes of the words without letter case and outer punctuation."""
    return mix(hashes(np.array([re.sub(r"^\W+|\W+$", "", w.decode().lower()) for w in words.tolist()], object)))


def _fixed(text: str) -> list[range]:
    """The places of the words in each pair of brackets."""
    return [range(len(text[: m.start()].split()), len(text[: m.end()].split())) for m in re.finditer(r"\[[^]]*\]", text)]


#: What stands for a word without letters and digits.
MARK = _plain(np.array([b"*"], object))[0]


class _Index:
    def __init__(self, templates: dict[str, list[str]]):
        self.templates = [(name, i, _plain(np.array(text.encode().split(), object)), _fixed(text)) for name, texts in templates.items() for i, text in enumerate(texts)]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, _, words, _) in enumerate(self.templates):
            grams = rolling(words, GRAM)
            for at in np.flatnonzero(np.isin(grams, sliding_min(grams, min(WINNOW, len(grams))))).tolist() if len(grams) else ():
                self.places[int(grams[at])].append((number, at))
        self.known = np.sort(np.array(list(self.places), np.uint64))


def _scan(batches: Iterator[pa.RecordBatch], index: _Index, least: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, bounds = flat(batch.column("text"))
        starts, ends, first = word_bounds(data, bounds)
        codes, distinct = word_codes(data, starts, ends)
        words = _plain(distinct)[codes]
        grams = rolling(words, GRAM)
        hits = np.zeros(0, np.int64)
        if len(index.known) and len(grams):
            hits = np.flatnonzero(index.known[np.minimum(np.searchsorted(index.known, grams), len(index.known) - 1)] == grams)
        texts = np.searchsorted(first, hits, "right") - 1
        diagonals: dict[tuple[int, int], list[int]] = defaultdict(list)
        for at, text in zip(hits.tolist(), texts.tolist()):
            for number, place in index.places[int(grams[at])]:
                diagonals[text, number].append(at - place)
        found: dict[int, list[tuple]] = defaultdict(list)
        for (text, number), places in diagonals.items():
            name, template, wanted, fixed = index.templates[number]
            band, last = 2 + len(wanted) // 10, None
            for place in sorted(set(places)):
                if last is not None and place - last <= band:
                    continue  # the band of the last alignment reaches here
                last = place
                low, high = max(place - band, int(first[text])), min(place + len(wanted) + 2 * band, int(first[text + 1]))
                part = words[low:high]
                match = _align(wanted, part, place - low, 2 * band)
                if len(match) >= max(1, least * len(wanted)) and all(_together(match, part, places) for places in fixed):
                    start, end = low + min(match.values()) - int(first[text]), low + max(match.values()) + 1 - int(first[text])
                    found[text].append((len(match), len(match) / len(wanted), start, end, name, template))
        rows = []
        for text, matches in sorted(found.items()):
            taken: list[tuple[int, int]] = []
            for _, coverage, start, end, name, template in sorted(matches, key=lambda x: (-x[0], -x[1], x[2:])):
                if all(end <= a or start >= b for a, b in taken):
                    taken.append((start, end))
                    rows.append((text, name, template, coverage, start, end))
        columns = list(zip(*rows)) or [()] * 6
        types = [pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
        ids = batch.column("doc_id").cast(pa.int64()).take(pa.array(columns[0], pa.int64()))
        yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, t) for x, t in zip(columns[1:], types))], names=[x.split()[0] for x in MATCH.split(", ")])


def _together(match: dict[int, int], words: np.ndarray, places: range) -> bool:
    """Whether the words at ``places`` were all found, with at most marks such
    as those of a comment between them."""
    if any(i not in match for i in places):
        return False
    between = set(range(match[places[0]], match[places[-1]])) - {match[i] for i in places}
    return all(words[j] == MARK for j in between)


def _align(wanted: np.ndarray, words: np.ndarray, place: int, band: int) -> dict[int, int]:
    """The most words of ``wanted`` found in order in ``words``, within
    ``band`` of the diagonal that starts at ``place``: the place of each in
    both. Everything outside the band counts as unlike."""
    equal = wanted[:, None] == words[None, :]
    equal &= np.abs(np.arange(len(words))[None, :] - np.arange(len(wanted))[:, None] - place) <= band
    best = np.zeros((len(wanted) + 1, len(words) + 1), np.int64)
    for i in range(len(wanted)):
        np.maximum.accumulate(np.append(0, np.maximum(best[i, 1:], best[i, :-1] + equal[i])), out=best[i + 1])
    i, j, hits = len(wanted), len(words), {}
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            hits[i] = j
    return hits
