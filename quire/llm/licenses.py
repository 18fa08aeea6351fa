"""License detection by ordered signature rules.

A text is reduced to its words (lower-cased letters, digits and non-ASCII characters) with
single blanks between them, so that marks and line ends never hide a phrase.  Exact phrases
come first; then sentences of license texts and the license names below, each name in a number
of wordings, give a few hundred regular expressions in order of priority.  A rule is tried only
if its keyword, which every match of it contains, is in the text.  A detection that lies inside
one of a higher priority is dropped; exact phrases always stay.

Null and empty texts have no words and no detections.  Rows are judged one by one.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.text import alphanumeric, utf8

#: Phrases that name a license outright, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: How a version follows a name: "version 2", "v2" or just "2".
_V = r"(?: version| v|v)? ?"
#: What notices put between the name of a GNU license and its version.
_FSF = r"(?: as published by the free software foundation)?(?: either)?"

#: Label, keyword and name pattern of licenses whose name says the version; such a name is a
#: detection wherever it stands.  Names are written as words.  Every name has the keyword in
#: it; blanks around a keyword stand for the ends of its word.
VERSIONED = (
    ("agpl-3", "affero", r"(?:gnu )?affero (?:general public licen[sc]e|gpl)" + _FSF + _V + r"3(?: 0)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl" + _V + r"3(?: 0)?"),
    ("lgpl-3", "lesser general", r"(?:gnu )?lesser general public licen[sc]e" + _FSF + _V + r"3(?: 0)?"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl" + _V + r"3(?: 0)?"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[sc]e" + _FSF + _V + r"2 1"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl" + _V + r"2 1"),
    ("lgpl-2", "library general", r"(?:gnu )?library general public licen[sc]e" + _FSF + _V + r"2(?: 0)?"),
    ("lgpl-2", "lgpl", r"(?:gnu )?lgpl" + _V + r"2(?: 0)?"),
    ("gpl-3", "general public", r"(?:gnu )?general public licen[sc]e" + _FSF + _V + r"3(?: 0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl" + _V + r"3(?: 0)?"),
    ("gpl-2", "general public", r"(?:gnu )?general public licen[sc]e" + _FSF + _V + r"2(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl" + _V + r"2(?: 0)?"),
    ("apache-2", "apache", r"apache(?: software)? licen[sc]e" + _V + r"2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e" + _V + r"1 1"),
    ("mpl-2", "mozilla", r"mozilla public licen[sc]e" + _V + r"2(?: 0)?"),
    ("mpl-2", "mpl", r"mpl" + _V + r"2 0"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e" + _V + r"1 1"),
    ("epl-2", "eclipse", r"eclipse public licen[sc]e" + _V + r"2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public licen[sc]e" + _V + r"1(?: 0)?"),
    ("artistic-2", "artistic", r"artistic licen[sc]e" + _V + r"2(?: 0)?"),
)

#: The same for names that need a wording around them.
FAMILIES = (
    ("agpl", "affero", r"(?:gnu )?affero general public"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public"),
    ("lgpl", "library general", r"(?:gnu )?library general public"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl", "general public", r"(?:gnu )?general public"),
    ("gpl", " gpl ", r"(?:gnu )?gpl"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation"),
    ("apache-2", "apache", r"apache ?v?2(?: 0)?"),
    ("apache", "apache", r"apache(?: software)?"),
    ("mit-0", " mit ", r"mit (?:no attribution|0)"),
    ("mit", " mit ", r"mit"),
    ("mit", " expat ", r"expat"),
    ("mit", " x11 ", r"x11"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", r"bsd"),
    ("isc", " isc ", r"isc"),
    ("mpl", "mozilla", r"mozilla public"),
    ("epl", "eclipse", r"eclipse public"),
    ("cddl", "development and distribution", r"common development and distribution"),
    ("eupl", "european union", r"european union public"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("boost", "boost software", r"boost software"),
    ("boost", "bsl 1 0", r"bsl 1 0"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("postgresql", "postgresql", r"postgresql"),
    ("python", "python software foundation", r"python software foundation"),
    ("openssl", "openssl", r"openssl"),
    ("ofl-1.1", "open font", r"(?:sil )?open font"),
    ("odbl", "database", r"open (?:data commons )?(?:open )?database"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc0", "commons zero", r"creative commons zero"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commons attribution", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "commons attribution", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "commons attribution", r"creative commons attribution share ?alike"),
    ("cc-by", "commons attribution", r"creative commons attribution"),
)

#: Names that are ordinary words too: they count only in a notice that says "license".
ORDINARY = (
    ("artistic", " artistic ", r"artistic"),
    ("boost", " boost ", r"boost"),
)

#: How a notice names a license, surest first, with the score of each wording.
WORDINGS = (
    (1.0, r"spdx license identifier {name}(?: (?:only|or later))?"),
    (0.95, r"licen[sc]ed (?:to you )?under (?:the )?(?:terms of (?:the )?)?{name}{maybe_license}"),
    (0.95, r"(?:released|distributed|available|published|shared) under (?:the )?(?:terms of (?:the )?)?{name}{maybe_license}"),
    (0.9, r"(?:subject to|under) the (?:terms of (?:the )?)?{name}{license}"),
)
#: Wordings that ordinary words may form by chance.
SHORT_WORDINGS = (
    (0.8, r"{name}{license}"),
    (0.8, r"licen[sc]e {name}"),
)

#: Sentences that stand in the full text of a license or in its standard notice: label, keyword
#: and wording.
SIGNATURES = (
    ("boost", "person or organization", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl-1.1", "font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-3-clause", "endorse or promote", r"names? of (?:its|the|any) contributors may be used to endorse or promote products derived from this software"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification"),
    ("postgresql", "written agreement", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose"),
    ("gpl", "program is free software", r"this program is free software you can redistribute it and or modify it"),
    ("lgpl", "library is free software", r"this library is free software you can redistribute it and or modify it"),
    ("gpl-3", "29 june 2007", r"gnu general public license version 3 29 june 2007"),
    ("gpl-2", "june 1991", r"gnu general public license version 2 june 1991"),
    ("lgpl-2.1", "february 1999", r"gnu lesser general public license version 2 1 february 1999"),
    ("lgpl-3", "29 june 2007", r"gnu lesser general public license version 3 29 june 2007"),
    ("agpl-3", "19 november 2007", r"gnu affero general public license version 3 19 november 2007"),
    ("apache-2", "january 2004", r"apache license version 2 0 january 2004"),
    ("mpl-2", "source code form", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl-2", "eclipse public license", r"accompanying program is provided under the terms of this eclipse public license"),
    ("zlib", "altered source versions", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("openssl", "openssl toolkit", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("artistic-2", "artistic license", r"copyright holder allows you to use copy modify and distribute this package under the artistic license"),
    ("cc0", "waives", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cc-by", "international public license", r"bound by the terms and conditions of this creative commons attribution [1-4] [05] international public license"),
    ("cc-by-sa", "international public license", r"bound by the terms and conditions of this creative commons attribution sharealike [1-4] [05] international public license"),
)

#: Short statements, tried last: label, score, keyword and wording.
STATEMENTS = (
    ("public-domain", 0.8, "the public domain", r"(?:dedicated to|released into|in) the public domain"),
    ("cc-by-nc", 0.9, "cc by nc", r"cc by nc"),
    ("cc-by", 0.7, "cc by", r"cc by"),
    ("all-rights-reserved", 0.6, "all rights reserved", r"all rights reserved"),
)


@cache
def rules() -> list[tuple[int, str, float, bytes, re.Pattern]]:
    """All rules as priority, label, score, keyword and pattern, highest priority first."""
    version = r"(?: version [1-4](?: [0-9])?)?"
    sure, maybe = r" licen[sc]e" + version, r"(?: licen[sc]e)?" + version
    made = [(label, 0.9, keyword, wording) for label, keyword, wording in SIGNATURES]
    for score, wording in WORDINGS + SHORT_WORDINGS:
        named = [(f, "(?: licen[sc]e)?", "(?: licen[sc]e)?") for f in VERSIONED] + [(f, maybe, sure) for f in FAMILIES]
        if (score, wording) in WORDINGS:
            named += [(f, sure, sure) for f in ORDINARY]
        made += [
            (label, score, keyword, wording.format(name=f"(?:{name})", maybe_license=after_verb, license=after))
            for (label, keyword, name), after_verb, after in named
        ]
    made += [(label, score, keyword, wording) for label, score, keyword, wording in STATEMENTS]
    return [
        (priority, label, score, keyword.encode(), re.compile(rb"(?<= )" + pattern.encode() + rb"(?= )"))
        for priority, (label, score, keyword, pattern) in enumerate(made, start=1)
    ]


@cache
def keywords() -> frozenset[bytes]:
    """The keywords of all rules."""
    return frozenset(keyword for _, _, _, keyword, _ in rules())


def phrase_places(joined: bytes, phrases: dict[str, str]) -> list[tuple[int, int, int, str, float]]:
    """Every place of every phrase, overlapping ones included."""
    found = []
    for phrase, label in phrases.items():
        wanted = b" " + phrase.encode() + b" "
        at = joined.find(wanted)
        while at >= 0:
            found.append((at + 1, at + len(wanted) - 1, 0, label, 1.0))
            at = joined.find(wanted, at + 1)
    return found


def detect(data: bytes | None, phrases: dict[str, str] = PHRASES) -> tuple[int, list[dict]]:
    """Number of words and the detections that stand, by place.

    A detection has its first word, number of words, label, score and whether it is one of
    the exact phrases.
    """
    words = alphanumeric(data)
    joined = b" " + b" ".join(words) + b" "
    found = phrase_places(joined, phrases)
    present = {keyword for keyword in keywords() if keyword in joined}
    if present:
        for priority, label, score, keyword, pattern in rules():
            if keyword in present:
                found += [(m.start(), m.end(), priority, label, score) for m in pattern.finditer(joined)]
    standing: list[tuple[int, int, int, str, float]] = []
    reach: dict[int, int] = {}  # furthest end so far of each priority
    for start, end, priority, label, score in sorted(found, key=lambda d: (d[0], -d[1], d[2])):
        if not priority or not any(p < priority and end <= far for p, far in reach.items()):
            standing.append((start, end, priority, label, score))
        reach[priority] = max(end, reach.get(priority, 0))
    begins = np.cumsum([1, *(len(w) + 1 for w in words)])
    first = np.searchsorted(begins, [d[0] for d in standing]).tolist()
    after = np.searchsorted(begins, [d[1] for d in standing]).tolist()
    return len(words), [
        dict(word=word, words=end - word, label=label, score=score, exact=not priority)
        for word, end, (_, _, priority, label, score) in zip(first, after, standing)
    ]


def licenses(text: str | Column = "text", phrases: dict[str, str] = PHRASES) -> Column:
    """Struct column with ``n_words`` and the ``found`` detections of a text column."""

    @F.arrow_udf("struct<n_words: long, found: array<struct<word: long, words: long, label: string, score: double, exact: boolean>>>")
    def of(texts: pa.Array) -> pa.Array:
        one = pa.struct([("word", pa.int64()), ("words", pa.int64()), ("label", pa.string()), ("score", pa.float64()),
                         ("exact", pa.bool_())])
        rows = [detect(t, phrases) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in rows], pa.int64()), pa.array([f for _, f in rows], pa.list_(one))],
            names=["n_words", "found"],
        )

    return of(utf8(text))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, with the places of the exact phrases."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = docs.select("doc_id", licenses().alias("l")).select("doc_id", "l.*").withColumn(
        "exact", F.filter("found", lambda d: d["exact"])
    )

    def labels(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{column}.label"))), ",")

    return found.select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.word").alias("first_word"), F.array_max("exact.word").alias("last_word"),
        labels("exact").alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"),
    )
