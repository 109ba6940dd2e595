"""Licence notices in texts, found by the likeness of their words to templates.

Text and templates are reduced to lower-case words without punctuation.  A passage is
compared with a template by the Dice coefficient over pairs of neighbouring words.
Two passages can only reach a likeness L when their sizes differ by less than a factor
(2 - L) / L, so texts that are too short for a template are never compared with it and
passages outside the bounds are never tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from conformer.llm.text_hash import shingle_hashes, text_bytes, word_hashes

LIKENESS = 0.8

#: Notices by licence: the short forms in common use, and the permission texts themselves.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
    "required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
    "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "MIT": "Released under the MIT License.",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights "
    "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
    "whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission "
    "notice shall be included in all copies or substantial portions of the Software.",
    "ISC text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
    "version.",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
    "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Apache-2.0 short": "Licensed under the Apache License 2.0.",
    "MIT short": "Licensed under the MIT License.",
    "GPL-3.0 short": "Licensed under the GNU General Public License v3.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL header": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later "
    "version.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "AGPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
    "version.",
    "CC-BY-4.0 short": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-SA-4.0 short": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "CC0-1.0 short": "Licensed under CC0 1.0 Universal.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
}

_SEPARATORS = np.ones(256, dtype=bool)
_SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _pairs(data: np.ndarray) -> np.ndarray:
    words = word_hashes(data, _SEPARATORS)[1]
    return shingle_hashes(words, 2) if len(words) > 1 else words[:0]


@cache
def _template_pairs() -> tuple[dict[str, np.ndarray], np.ndarray]:
    templates = {name: np.unique(_pairs(np.frombuffer(text.encode(), np.uint8))) for name, text in TEMPLATES.items()}
    return templates, np.unique(np.concatenate(list(templates.values())))


def find_notices(data: np.ndarray, least: float = LIKENESS) -> list[tuple[str, float, int, int]]:
    """(licence, likeness, first word, words) of the best separate passages in a text's UTF-8 bytes."""
    templates, known = _template_pairs()
    pairs = _pairs(data)
    place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
    hits = np.flatnonzero(known[place] == pairs)
    found = []
    for name, template in templates.items():
        longest = int(len(template) * (2 - least) / least)
        if len(pairs) < len(template) * least / (2 - least) or len(hits) < len(template) * least / (2 - least):
            continue
        own = hits[np.isin(pairs[hits], template)]
        for k, first in enumerate(own):
            # Passages start and end with a pair of the template; others only lose by it.
            ends = own[k:np.searchsorted(own, first + longest)]
            shared = np.arange(1, len(ends) + 1)  # at most: repeated pairs count once below
            bound = 2 * shared / (ends - first + 1 + len(template))
            for j in np.argsort(-bound):
                if bound[j] < least:
                    break
                passage = np.unique(pairs[first:ends[j] + 1])
                likeness = 2 * np.isin(passage, template).sum() / (len(passage) + len(template))
                if likeness >= least:
                    found.append((name, float(likeness), int(first), int(ends[j] - first + 2)))
                    break
    chosen: list[tuple[str, float, int, int]] = []
    for notice in sorted(found, key=lambda f: (-f[1], -f[3], f[2], f[0])):
        if all(notice[2] + notice[3] <= c[2] or c[2] + c[3] <= notice[2] for c in chosen):
            chosen.append(notice)
    return sorted(chosen, key=lambda f: f[2])


def scan_licenses(docs: DataFrame, least: float = LIKENESS) -> DataFrame:
    """One row for each licence notice in the texts of ``docs``.

    Columns: doc_id, license, likeness (at least ``least``), first_word (from 0) and
    n_words of the passage.  Passages of a document do not overlap; the likelier wins.
    Documents without a notice, with an empty or a NULL text give no row.
    """
    names = ["license", "likeness", "first_word", "n_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(k, *notice) for k, data in enumerate(text_bytes(batch.column("text"))) for notice in find_notices(data, least)]
            columns = list(zip(*found, strict=True)) or [[]] * 5
            types = [pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(columns[0], pa.int64())),
                                              *[pa.array(c, t) for c, t in zip(columns[1:], types, strict=True)]], ["doc_id", *names])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, license string, likeness double, first_word long, n_words long")
