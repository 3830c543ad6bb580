"""Licence scan: passages of a text compared with licence notices.

Lines, blank-line separated paragraphs and whole texts are passages, and so is every
run of words as long as a notice that begins with one of its word pairs, since notices
also stand inside longer lines. Words are normalised, and a passage is compared with a
notice by the Dice coefficient of their sets of word pairs. The coefficient can only
reach the threshold when the two sets are of similar size, so each passage meets few
notices, and passages that share no word pair with any notice meet none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from dumpling.llm.texts import add_text_columns, find_words, ngrams

SIMILARITY = 0.8

_COMMON: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
        "this file except in compliance with the License. You may obtain a copy of the License at https://www.mozilla.org/MPL/",
    ),
    (
        "MIT-0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
)

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)

#: Licences that are named in one sentence.
_NAMES = (
    ("Apache-1.1", "Apache License, Version 1.1"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Artistic-2.0", "Artistic License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CDDL-1.0", "Common Development and Distribution License, version 1.0"),
    ("EPL-1.0", "Eclipse Public License, version 1.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"),
    ("ISC", "ISC License"),
    ("MIT", "MIT License"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("OFL-1.1", "SIL Open Font License, Version 1.1"),
    ("Zlib", "zlib License"),
)
_GNU = (
    ("GPL-1.0", "General Public License", "1"),
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
    ("GFDL-1.1", "Free Documentation License", "1.1"),
    ("GFDL-1.2", "Free Documentation License", "1.2"),
    ("GFDL-1.3", "Free Documentation License", "1.3"),
)
#: Without a version, any version that was ever published may be chosen.
_GNU_UNVERSIONED = (
    ("GPL-1.0-or-later", "General Public License"),
    ("LGPL-2.0-or-later", "Library General Public License"),
    ("LGPL-2.1-or-later", "Lesser General Public License"),
    ("AGPL-3.0-or-later", "Affero General Public License"),
    ("GFDL-1.1-or-later", "Free Documentation License"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))


def _all_notices() -> Iterator[tuple[str, str]]:
    """The common notices and those that only differ in the licence's name and version."""
    yield from _COMMON
    yield "BSD-2-Clause", _BSD
    yield "BSD-3-Clause", f"{_BSD} 3. {_BSD_NAMES}"
    yield "BSD-4-Clause", f"{_BSD} 3. {_BSD_ADVERTISING} 4. {_BSD_NAMES}"
    for opening in ("Licensed", "Released", "Distributed"):
        for license, name in _NAMES:
            yield license, f"{opening} under the {name}."
    for opening in ("Licensed", "Released", "Distributed", "This work is licensed"):
        for license, name in _GNU_UNVERSIONED:
            yield license, f"{opening} under the GNU {name}."
        for license, name, version in _GNU:
            yield f"{license}-only", f"{opening} under the GNU {name}, version {version}."
            yield f"{license}-or-later", f"{opening} under the GNU {name}, version {version} or later."
    for license, name, version in _GNU:
        if license.startswith("GFDL"):
            grant = f"Permission is granted to copy, distribute and/or modify this document under the terms of the GNU {name}, Version {version}"
            yield f"{license}-only", f"{grant}."
            yield f"{license}-or-later", f"{grant} or any later version published by the Free Software Foundation."
        else:
            grant = (
                "This program is free software: you can redistribute it and/or modify it under the terms of the "
                f"GNU {name} as published by the Free Software Foundation,"
            )
            yield f"{license}-only", f"{grant} version {version} of the License."
            yield f"{license}-or-later", f"{grant} either version {version} of the License, or (at your option) any later version."
    for code, name in _CREATIVE_COMMONS:
        for version, region in _CREATIVE_COMMONS_VERSIONS:
            yield f"CC-{code}-{version}", f"Licensed under CC {code} {version}."
            yield f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} {region} License."


#: Notices by which works name their licence, under the licence's SPDX identifier.
NOTICES: tuple[tuple[str, str], ...] = tuple(dict.fromkeys(_all_notices()))


class Notices:
    """Word-pair sets of the notices, ordered by size, and for each word pair the notices that have it."""

    def __init__(self, notices: tuple[tuple[str, str], ...], similarity: float) -> None:
        words = find_words([text for _, text in notices])
        grams, _, offsets = ngrams(words.hashes, words.offsets, 2)
        sets = [(np.unique(grams[a:b]), name, int(b - a)) for (name, _), a, b in zip(notices, offsets[:-1], offsets[1:])]
        self.sets = sorted((x for x in sets if len(x[0])), key=lambda x: (len(x[0]), x[1]))
        self.sizes = np.array([len(s) for s, _, _ in self.sets])
        pairs = np.concatenate([np.zeros(0, np.uint64), *[s for s, _, _ in self.sets]])
        order = np.argsort(pairs, kind="stable")
        #: Which notice each entry of ``pairs`` belongs to.
        self.pairs, self.owner = pairs[order], np.repeat(np.arange(len(self.sets)), self.sizes)[order]
        self.longest = max([size for _, _, size in self.sets], default=0)
        self.similarity = similarity
        self.ratio = similarity / (2 - similarity)

    def alike(self, grams: np.ndarray) -> list[tuple[str, float, int]]:
        """Name, similarity and size of both sets, for each notice like enough to a passage with the word pairs ``grams``."""
        own = np.unique(grams)
        low, high = np.searchsorted(self.sizes, [len(own) * self.ratio - 1e-9, len(own) / self.ratio + 1e-9])
        found = []
        for notice, name, _ in self.sets[low:high]:
            both = len(own) + len(notice)
            dice = 2 * len(np.intersect1d(own, notice, assume_unique=True)) / both
            if dice >= self.similarity:
                found.append((name, dice, both))
        return found


def _passages(words, text_ends: np.ndarray) -> list[np.ndarray]:
    """Word offsets of the lines, of the paragraphs of several lines and of the texts."""
    breaks = np.flatnonzero(words.codes == 10)
    blank = np.zeros(len(breaks), dtype=bool)
    blank[1:] = np.diff(np.searchsorted(words.starts, breaks)) == 0
    ends = breaks[blank | np.isin(breaks, text_ends)]
    return [*[np.concatenate([[0], np.searchsorted(words.starts, x)]) for x in (breaks, ends)], words.offsets]


def _distinct(at: np.ndarray, before: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Distinct word pairs among those at the places ``at``, in each window of ``size`` places.

    ``before`` is the last earlier place of the same pair, or -1.
    """
    inside = np.searchsorted(at, starts + size) - np.searchsorted(at, starts)
    again = before > at - size
    return inside - np.searchsorted(at[again] - size, starts) + np.searchsorted(np.sort(before[again]), starts)


def _windows(grams: np.ndarray, ends: np.ndarray, notices: Notices) -> Iterator[tuple[int, int, str, float, int]]:
    """First and last word pair, name, similarity and size of both sets, for the windows that are like a notice of their length.

    Every window that begins with a pair of the notice is compared, and the last one of each text.
    """
    low, high = (np.searchsorted(notices.pairs, grams, side) for side in ("left", "right"))
    place = np.flatnonzero(high > low)
    if not len(place):
        return
    count = (high - low)[place]
    at = np.repeat(place, count)
    owner = notices.owner[np.arange(len(at)) - np.repeat(np.cumsum(count) - count - low[place], count)]
    order = np.argsort(owner, kind="stable")
    at, bounds = at[order], np.searchsorted(owner[order], np.arange(len(notices.sets) + 1))
    same = np.argsort(grams, kind="stable")
    before = np.full(len(grams), -1)
    before[same[1:]] = np.where(grams[same[1:]] == grams[same[:-1]], same[:-1], -1)
    for i, (notice, name, size) in enumerate(notices.sets):
        hits = at[bounds[i] : bounds[i + 1]]
        text = np.searchsorted(ends, hits, "right")
        starts = np.minimum(hits, ends[text] - size)
        starts = np.unique(starts[starts >= ends[text - 1]])
        shared = _distinct(hits, before[hits], starts, size)
        enough = shared >= notices.ratio * len(notice) - 1e-9
        starts, shared = starts[enough], shared[enough]
        if len(starts):
            both = _distinct(np.arange(len(grams)), before, starts, size) + len(notice)
            dice = 2 * shared / both
            for k in np.flatnonzero(dice >= notices.similarity).tolist():
                yield int(starts[k]), int(starts[k]) + size - 1, name, float(dice[k]), int(both[k])


def scan(texts: list[str | None], notices: Notices) -> list[list[dict]]:
    """The licence notices in each text, in text order: name, similarity, and place in characters.

    Where several notices fit, the one counts that exceeds the least similarity by most word pairs.
    """
    words = find_words(texts)
    text_starts = np.concatenate([[0], np.cumsum([len(t or "") + 1 for t in texts])])
    found: list[list[dict]] = [[] for _ in texts]
    grams, first, text_ends = ngrams(words.hashes, words.offsets, 2)
    if not len(notices.sets) or not len(grams):
        return found
    fits = {(int(first[a]), int(first[b]) + 1, *rest) for a, b, *rest in _windows(grams, text_ends, notices)}
    for offsets in _passages(words, text_starts[1:] - 1):
        grams, _, ends = ngrams(words.hashes, offsets, 2)
        at = np.minimum(np.searchsorted(notices.pairs, grams), len(notices.pairs) - 1)
        hits = np.concatenate([[0], np.cumsum(notices.pairs[at] == grams)])
        shared, size = hits[ends[1:]] - hits[ends[:-1]], np.diff(ends)
        # whole texts only matter where they are too short for a window of the longest notice
        short = size < notices.longest if offsets is words.offsets else size > 0
        for i in np.flatnonzero((shared > 0) & (shared >= notices.ratio * notices.sizes[0] / 2) & short):
            for match in notices.alike(grams[ends[i] : ends[i + 1]]):
                fits.add((int(offsets[i]), int(offsets[i + 1]) - 1, *match))
    taken = np.zeros(len(words.starts), dtype=bool)
    for a, b, name, dice, both in sorted(fits, key=lambda x: (-x[4] * (x[3] - notices.similarity), -x[3], x)):
        if not taken[a : b + 1].any():
            taken[a : b + 1] = True
            start, end = int(words.starts[a]), int(words.ends[b])
            text = int(np.searchsorted(text_starts, start, "right")) - 1
            shift = int(text_starts[text])
            found[text].append({"license": name, "similarity": dice, "start": start - shift, "end": end - shift})
    return [sorted(x, key=lambda match: match["start"]) for x in found]


def find_licenses(
    docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, similarity: float = SIMILARITY
) -> DataFrame:
    """``doc_id, license, similarity, start, end`` for each licence notice in each whole text.

    ``start`` and ``end`` are character positions of the notice's first and last word.
    Null and empty texts and texts without a notice give no row.
    """
    item = StructType(
        [
            StructField("license", StringType()),
            StructField("similarity", DoubleType()),
            StructField("start", IntegerType()),
            StructField("end", IntegerType()),
        ]
    )
    known = Notices(notices, similarity)
    rows = add_text_columns(docs, [StructField("found", ArrayType(item))], lambda texts: [scan(texts, known)], ["doc_id"])
    return rows.select("doc_id", F.inline("found"))
