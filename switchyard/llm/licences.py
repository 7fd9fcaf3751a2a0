"""Finding licence notices in texts.

Texts are read in overlapping windows of words. MinHash values of a window's word triples retrieve
the templates that share one, a band being a single value, so that a window holding a template
meets it with near certainty; then the template's triples are counted exactly. The words that tell
a licence's version and variant must stand there as in the template, and where one licence's words
are part of another's ("LGPL version 2" in "LGPL version 2.1"), the longer match decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from switchyard.llm.frames import add_block_columns
from switchyard.llm.words import LETTERS_AND_DIGITS, mix, split_words

# How notices lead up to a licence's name.
_LEADS = ("under the", "under a", "under an", "licensed under", "released under", "distributed under", "available under",
          "published under", "provided under", "terms of the", "of this", "SPDX-License-Identifier:")
# Names, and for families with versions those versions; a name without a version names the family.
_NAMES = {
    "MIT": ["MIT License", "MIT Licence", "MIT/X11 License", "Expat License"],
    "BSD": ["BSD License", "BSD Licence", "BSD-style License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD",
            "New BSD License", "Modified BSD License", "Revised BSD License", "Simplified BSD License"],
    "ISC": ["ISC License", "ISC Licence"],
    "CC0-1.0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "Unlicense": ["Unlicense"],
    "Apache-2.0": ["Apache 2.0", "Apache-2.0", "Apache v2"],
    "BSL-1.0": ["Boost Software License", "Boost License", "BSL-1.0"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
# Names so short that only these words before or after them make a notice.
_SHORT = ("MIT", "ISC", "BSD", "Apache", "Zlib")
_AROUND = ("SPDX-License-Identifier: {}", "licensed under {}", "released under {}", "distributed under {}", "available under {}",
           "is {} licensed", "The {0} License ({0})")
_VERSIONED = {
    "Apache": (["2.0"], ["Apache License", "Apache Software License"]),
    "MPL": (["1.1", "2.0"], ["Mozilla Public License", "MPL"]),
    "EPL": (["1.0", "2.0"], ["Eclipse Public License", "EPL"]),
    "GPL": (["2", "3"], ["GNU General Public License", "GNU General Public License (GPL)", "GNU GPL", "GPL"]),
    "LGPL": (["2", "2.1", "3"], ["GNU Lesser General Public License", "GNU Lesser General Public License (LGPL)",
                                 "GNU Library General Public License", "GNU LGPL", "LGPL"]),
    "Artistic": (["1.0", "2.0"], ["Artistic License"]),
    "EUPL": (["1.1", "1.2"], ["European Union Public Licence", "European Union Public License", "EUPL"]),
    "AGPL": (["3"], ["GNU Affero General Public License", "GNU Affero General Public License (AGPL)", "GNU AGPL", "AGPL"]),
}
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# Longer notices and the openings of licence texts. Words between asterisks must stand as written.
_LONG = {
    "Apache-2.0": ["Licensed *under the Apache License, Version 2.0*",
                   "*Apache License Version 2.0*, January 2004 http://www.apache.org/licenses/"],
    "MIT": ["Released *under the MIT License*",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "GPL-2.0": ["*GNU General Public License Version 2, June 1991*"],
    "GPL-3.0": ["This work is licensed *under the GNU General Public License, version 3*",
                "*GNU General Public License Version 3, 29 June 2007*"],
    "LGPL-2.0": ["*GNU Library General Public License Version 2, June 1991*"],
    "LGPL-2.1": ["*GNU Lesser General Public License Version 2.1, February 1999*"],
    "LGPL-3.0": ["*GNU Lesser General Public License Version 3, 29 June 2007*"],
    "AGPL-3.0": ["*GNU Affero General Public License Version 3, 19 November 2007*"],
    "MPL-2.0": ["This Source Code Form is subject to the *terms of the Mozilla Public License, v. 2.0*",
                "*Mozilla Public License Version 2.0* 1. Definitions"],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to", "*CC0 1.0 Universal*",
                "*creativecommons.org/publicdomain/zero/1.0*"],
    "Artistic-2.0": ["*SPDX-License-Identifier: Artistic-2.0*"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}


def _usual_notices() -> dict[str, list[str]]:
    notices = defaultdict(list, {name: list(texts) for name, texts in _LONG.items()})

    def add(licence: str, names: list[str]) -> None:
        notices[licence] += [f"*{lead} {name}*" for name in names for lead in _LEADS]

    for licence, names in _NAMES.items():
        add(licence, names)
    for name in _SHORT:
        notices[name] += [f"*{words.format(name)}*" for words in _AROUND]
    for family, (versions, names) in _VERSIONED.items():
        add(family, names)
        for version in versions:
            licence = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
            add(licence, [f"{name}{link}{version}" for name in names for link in (" version ", " v", " v. ", " ", "v")])
            if family.endswith("GPL"):
                notices[licence] += [f"under the *terms of the {name} as published* by the Free Software Foundation, "
                                     f"either *version {version} of the License*" for name in names if name.endswith("License")]
    for short, long in _COMMONS.items():
        names = [f"CC {short}", f"Creative Commons {short}", f"Creative Commons {long}"]
        add(f"CC-{short}", names)
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            add(f"CC-{short}-{version}", [f"{name} {version}" for name in names])
            notices[f"CC-{short}-{version}"].append(f"*creativecommons.org/licenses/{short}/{version}*")
    return dict(notices)


# Notices by which works name their licence.
NOTICES = _usual_notices()
BANDS = 24
_WORDS = 3
_TABLE = 1 << 18
_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)

FOUND = T.ArrayType(T.StructType([
    T.StructField("licence", T.StringType()), T.StructField("containment", T.DoubleType()),
    T.StructField("first_word", T.LongType())]))


def _triples(hashes: np.ndarray) -> np.ndarray:
    if len(hashes) < _WORDS:
        return np.zeros(0, np.uint64)
    return mix(hashes[:-2] * np.uint64(3) + mix(hashes[1:-1] * np.uint64(5) + hashes[2:]))


def _places(words: np.ndarray, run: np.ndarray) -> list[int]:
    """Where ``run`` stands in ``words``."""
    starts = np.flatnonzero(words[:max(len(words) - len(run) + 1, 0)] == run[0]).tolist()
    return [at for at in starts if np.array_equal(words[at:at + len(run)], run)]


def _decide(matches: list[tuple]) -> list[dict]:
    """One entry for each licence of ``matches`` (licence, share, place, spans of its name), less
    those whose names all lie within longer ones of other licences."""
    spans = {(licence, *span) for licence, _, _, named in matches for span in named}
    inner = {(licence, a, b) for licence, a, b in spans for other, c, d in spans
             if other != licence and c <= a and b <= d and b - a < d - c}
    found = {}
    for licence, share, place, named in matches:
        if not named or any((licence, *span) not in inner for span in named):
            old = found.get(licence, (0.0, place))
            found[licence] = max(old[0], share), min(old[1], place)
    return [{"licence": n, "containment": c, "first_word": p} for n, (c, p) in sorted(found.items())]


class Templates:
    """Templates by the window that holds them: the least power of two of which they fill at most
    three quarters, or three words for those of three. Windows begin every quarter, or every word,
    so one of them holds a whole notice."""

    def __init__(self, notices: Mapping[str, list[str]]):
        self.names: list[str] = []
        self.sets: list[np.ndarray] = []
        self.required: list[list[np.ndarray]] = []
        by_width = defaultdict(list)
        for name, texts in notices.items():
            for text in texts:
                words, *required = (split_words(pa.array([t]), LETTERS_AND_DIGITS).hashes
                                    for t in (text, *re.findall(r"\*([^*]+)\*", text)))
                if len(words) < _WORDS:
                    raise ValueError(f"a notice of {name} has fewer than {_WORDS} words")
                width = _WORDS if len(words) == _WORDS else 8
                while width > _WORDS and 4 * len(words) > 3 * width:
                    width *= 2
                by_width[width].append(len(self.names))
                self.names.append(name)
                self.sets.append(np.unique(_triples(words)))
                self.required.append(required)
        self.bands = {}
        for width, members in by_width.items():
            table = np.zeros((BANDS, _TABLE), bool)
            values = defaultdict(list)
            for member in members:
                for band, least in enumerate((self.sets[member] * _FACTORS[:, None]).min(axis=1).tolist()):
                    table[band, least % _TABLE] = True
                    values[band, least].append(member)
            self.bands[width] = table, dict(values)

    def candidates(self, hashes: np.ndarray):
        """Windows (begin, end, template) that share a MinHash value with a template."""
        triples = _triples(hashes)
        found = set()
        for band, factor in enumerate(_FACTORS if len(triples) else ()):
            least, reach = triples * factor, 1
            for width in sorted(self.bands):
                if width == _WORDS and band:
                    continue  # one triple has the same least value as its template in any band
                wanted = min(width - _WORDS + 1, len(triples))
                while reach < wanted:  # least value of ever longer runs
                    step = min(reach, wanted - reach)
                    least = np.minimum(least[:-step], least[step:])
                    reach += step
                table, values = self.bands[width]
                stride = max(width // 4, 1)
                starts = np.unique(np.append(np.arange(0, len(least), stride), len(least) - 1))
                some = least[starts]
                for at in np.flatnonzero(table[band, (some & np.uint64(_TABLE - 1)).astype(np.int64)]).tolist():
                    for member in values.get((band, int(some[at])), ()):
                        found.add((int(starts[at]), int(starts[at]) + width, member))
        return found


def find_licences(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, containment: float = 0.8,
                  text: str = "text") -> DataFrame:
    """``docs`` with ``licences``: for each licence named in the whole text the largest share of a
    notice's word triples that one window holds, at least ``containment``, and the first word of
    the first such window's match. Words of a notice between asterisks must stand there as written.

    Words are runs of letters and digits, A-Z lower-cased. Null and empty texts name none. The
    templates travel with the tasks, so they should be notices, not whole licence texts."""
    shared = docs.sparkSession.sparkContext.broadcast(Templates(notices))

    def block(texts: pa.Array) -> list[pa.Array]:
        templates = shared.value
        words = split_words(texts, LETTERS_AND_DIGITS)
        found: list[list[tuple]] = [[] for _ in range(len(texts))]
        for begin, end, member in sorted(templates.candidates(words.hashes)):
            at = int(np.searchsorted(words.bounds, begin, "right")) - 1
            while at < len(texts) and words.bounds[at] < end:  # the texts that the window touches
                first = max(begin, int(words.bounds[at]))
                inside = words.hashes[first:min(end, int(words.bounds[at + 1]))]
                first -= int(words.bounds[at])
                required = templates.required[member]
                places = [_places(inside, run) for run in required]
                if all(places):
                    triples = _triples(inside)
                    common = np.isin(triples, templates.sets[member])
                    share = len(np.unique(triples[common])) / len(templates.sets[member])
                    if share >= containment:
                        spans = [(first + p, first + p + len(required[0])) for p in places[0]] if places else []
                        found[at].append((templates.names[member], share, first + int(np.argmax(common)), spans))
                at += 1
        rows = [_decide(matches) for matches in found]
        return [pa.array(rows, pa.list_(pa.struct([("licence", pa.string()), ("containment", pa.float64()),
                                                   ("first_word", pa.int64())])))]

    return add_block_columns(docs, text, [T.StructField("licences", FOUND)], block)
