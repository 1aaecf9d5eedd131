"""License notices in texts, found by the smallest hashes of overlapping windows.

Templates and texts are cut into the same overlapping windows of word
shingles. A band is the smallest hash of a window. Each band leads to the
templates that have it, and only these are compared with the text. A text
that holds 0.8 or more of a template's shingles holds one of its windows
unchanged if edits lie apart, and equal windows have equal bands, so retrieval
is certain for these. A template counts if the text holds enough of its
shingles: one of 29 words or more also with any single word changed, a line of
a few words only as it is. Lines with SPDX identifiers are read as they are.

Only built-in column functions are used, and texts are never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

# The GNU licenses: identifier, kind and version as their notices write them.
GNU = (
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
)
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_NAMES = "used to endorse or promote products derived from this software without specific prior written permission"

# Public notices by which works name their license, with its SPDX identifier.
# The lines of a notice are passages that may stand apart.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}.") for name, kind, version in GNU),
    *((name, f"it under the terms of the GNU {kind} Public License version {version} as published by the Free Software Foundation") for name, kind, version in GNU),
    *((name, f"it under the terms of the GNU {kind} Public License as published by the Free Software Foundation, version {version} of the License") for name, kind, version in GNU),
    *((f"{name}-or-later", f"it under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version") for name, kind, version in GNU),
    ("GPL-1.0-or-later", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 1, or (at your option) any later version"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", BSD_GRANT),
    ("BSD-2-Clause", "provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),  # no third condition between them
    ("BSD-3-Clause", f"{BSD_GRANT}\n{BSD_NAMES}"),
    ("BSD-4-Clause", f"{BSD_GRANT}\nAll advertising materials mentioning features or use of this software must display the following acknowledgement\n{BSD_NAMES}"),
    *((f"CC-{code}-{version}", f"Licensed under CC {code} {version}.") for code, _ in CREATIVE_COMMONS for version in ("3.0", "4.0")),
    *((f"CC-{code}-4.0", f"licensed under a Creative Commons {terms} 4.0 International License") for code, terms in CREATIVE_COMMONS),
    *((f"CC-{code}-3.0", f"licensed under a Creative Commons {terms} 3.0 Unported License") for code, terms in CREATIVE_COMMONS),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
)

# A line that names licenses by identifier: one, or several joined by operators.
SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?"
SPDX_LINE = rf"{SPDX_TAG}[ \t]*([( \t]*{_SPDX_ID}(?:[) \t]+(?:AND|OR|WITH)[( \t]+{_SPDX_ID})*)"


def spdx_names(text: Column) -> Column:
    """The licenses of a text's SPDX lines, without exceptions, by the names that TEMPLATES has."""
    named = F.array_join(F.regexp_extract_all(text, F.lit(SPDX_LINE), 1), " AND ")
    plain = F.regexp_replace(named, rf"\bWITH[( \t]+{_SPDX_ID}", "")
    own = F.filter(F.split(plain, r"[() \t]+"), lambda x: ~x.isin("", "AND", "OR", "NONE", "NOASSERTION"))
    own = F.transform(own, lambda x: F.regexp_replace(x, r"^([AL]?GPL-[0-9.]+)\+$", "$1-or-later"))
    own = F.transform(own, lambda x: F.regexp_replace(x, r"^([AL]?GPL-[0-9.]+)-only$", "$1"))
    return F.when(text.contains(SPDX_TAG), own).otherwise(F.array().cast("array<string>"))


def shingles(text: Column) -> Column:
    """Hashes of all runs of SHINGLE_WORDS words, in text order; words are runs of letters and digits in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def runs(own: Column) -> Column:
        count = F.size(own) - (SHINGLE_WORDS - 1)
        at = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(SHINGLE_WORDS)]))

    return F.element_at(F.transform(F.array(words), runs), 1)


def bands(hashes: Column, size: int) -> Column:
    """The smallest hash of each window of ``size`` shingles, a power of two, at every place of a text."""
    width = 1
    while width < size:
        step = width
        hashes = F.element_at(F.transform(F.array(hashes), lambda own: F.zip_with(own, F.slice(own, step + 1, F.greatest(F.size(own) - step, F.lit(0))), lambda a, b: F.least(a, b))), 1)
        width *= 2
    return hashes


def longs(values: Iterable[int]) -> Column:
    """A constant array."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def window_size(shingle_count: int) -> int:
    """The largest window that is whole in a template even after a fifth of its shingles is gone."""
    return 1 if shingle_count < 3 else 2 if shingle_count < 5 else 4


def licensed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES,
             containment: float = 0.8) -> DataFrame:
    """(``id_col``, licenses) for every row: the sorted identifiers of all licenses that the text names.

    Notices share words, as those of two versions of a license do. One that a
    text holds less of than of another counts only if most of what it has
    besides the other is there too, and one that is part of another doesn't
    count beside it. Null texts name none. Each line of a template needs
    SHINGLE_WORDS words or more.
    """
    # The templates are constants; their hashes come from the same expressions as the texts'.
    lines = [(i, line) for i, (_, notice) in enumerate(templates) for line in notice.split("\n")]
    known = docs.sparkSession.createDataFrame(lines, "template int, line string").select("template", shingles(F.col("line")).alias("own"))
    known = known.select("template", "own", *[bands(F.col("own"), s).alias(f"of_{s}") for s in (1, 2, 4)]).collect()
    held_by = [sorted({h for k in known if k["template"] == i for h in k["own"]}) for i in range(len(templates))]

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), shingles(text).alias("one"), spdx_names(text).alias("tagged"))
    rows = rows.withColumn("two", bands(F.col("one"), 2))
    rows = rows.withColumn("four", F.zip_with("two", F.slice("two", F.lit(3), F.greatest(F.size("two") - 2, F.lit(0))), lambda a, b: F.least(a, b)))
    retrieved = [F.array().cast("array<int>")]
    for size, column in ((1, "one"), (2, "two"), (4, "four")):
        routes: dict[int, set[int]] = {}
        for k in known:
            for hashed in k[f"of_{size}"] if window_size(len(k["own"])) == size else ():
                if hashed is not None:
                    routes.setdefault(hashed, set()).add(k["template"])
        if routes:
            led_to = F.map_from_arrays(longs(routes), F.from_json(F.lit(json.dumps([sorted(t) for t in routes.values()])), "array<array<int>>"))
            retrieved.append(F.flatten(F.transform(F.array_intersect(column, longs(routes)), lambda band: F.element_at(led_to, band))))
    rows = rows.withColumn("retrieved", F.array_distinct(F.concat(*retrieved)))
    notices = F.from_json(F.lit(json.dumps([{"name": name, "own": own} for (name, _), own in zip(templates, held_by)])), "array<struct<name string, own array<bigint>>>")

    def named(found: Column, run: Column) -> Column:
        """The names of the notices that the text holds; ``run`` has the ``found`` shingles at all their places, in order."""

        def share(own: Column, some: Column) -> Column:
            return F.size(F.array_intersect(own, some)) / F.size(own)

        def place(own: Column) -> Column:
            """The share and the shingles of a notice where the text holds most of it, so that two others don't add up to it."""

            def stretch(i: Column) -> Column:
                return F.slice(run, i, F.size(own) + F.floor(F.size(own) / 4).cast("int"))

            return F.array_max(F.transform(F.sequence(F.lit(1), F.size(run)), lambda i: F.struct(share(own, stretch(i)).alias("share"), F.array_intersect(own, stretch(i)).alias("found"))))

        likely = F.filter(F.transform("retrieved", lambda i: F.get(notices, i)), lambda t: share(t["own"], found) >= containment)
        placed = F.transform(likely, lambda t: F.struct(t["name"].alias("name"), t["own"].alias("own"), place(t["own"]).alias("at")))
        held = F.filter(placed, lambda t: t["at"]["share"] >= containment)

        def explained(t: Column, r: Column) -> Column:
            """Whether the notice ``t`` is there only as far as ``r`` is."""
            rest = F.array_except(t["own"], r["own"])
            part = (F.size(rest) == 0) & (F.size(r["own"]) > F.size(t["own"]))
            less = (r["at"]["share"] > t["at"]["share"]) & (2 * F.size(F.array_intersect(rest, t["at"]["found"])) <= F.size(rest))
            return F.arrays_overlap(t["own"], r["own"]) & (part | less)

        return F.element_at(F.transform(F.array(held), lambda all_held: F.transform(F.filter(all_held, lambda t: ~F.exists(all_held, lambda r: explained(t, r))), lambda t: t["name"])), 1)

    every = longs(sorted({h for own in held_by for h in own}))
    names = bound(F.array_intersect(every, F.col("one")), lambda found: bound(F.filter("one", lambda h: F.array_contains(found, h)), lambda run: named(found, run)))
    noticed = F.when(F.size("retrieved") > 0, names).otherwise(F.array().cast("array<string>"))
    return rows.select(id_col, F.array_sort(F.array_distinct(F.concat(noticed, "tagged"))).alias("licenses"))
