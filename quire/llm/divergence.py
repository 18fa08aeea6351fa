"""Quality rules: documents whose character or word histogram is unlike any language.

Two histograms describe a text: its characters by class (lower case, upper case, digits,
blanks, sentence marks, symbols, characters beyond ASCII) and its common words (the function words of
a language, everything else counted together).  The references are the typical histograms
of each language over the whole corpus (the median share of each character class, so that a
minority of odd documents does not count, and the mean share of each common word).  A document's distance to a language is the
Jensen-Shannon distance (square root of the divergence in bits, 0 to 1) of each histogram,
and the document is kept if some language is near enough in both.

A text in a language without a reference has nothing to be compared with and is judged by the
counting rules alone.  Its language has no reference if the text is listed under one that the
corpus hardly has, if its common words point to one, or if most of its characters are beyond
ASCII, as in other scripts.

Short texts give unreliable histograms, so each rule has a minimum length below which it
passes the text.  Simple counting rules (too short, too repetitive) come first.

Null and empty texts have zero counts and fail the length rule.  Rows are judged one by
one.  Rows without a language are judged but are not part of any reference; a corpus
without references is judged by the counting rules alone.  A histogram counts once per
language towards its reference, so a large group of copies does not pull it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.text import blank_separated, utf8

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Shortest texts (characters, words) that the two histograms are trusted for.
MIN_CHARACTERS = 200
MIN_HISTOGRAM_WORDS = 100

#: Largest accepted Jensen-Shannon distances.
MAX_CHARACTER_DISTANCE = 0.18
MAX_WORD_DISTANCE = 0.33

#: Function words of the languages that references are made for.
COMMON_WORDS = {
    "en": "the of and to in is that for it was on are as with by at be this have from or not but",
    "fr": "de la le les et des en un une du que est pour qui dans par sur au plus ne se ce il elle",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más",
    "it": "di e il la che un a per è in una non sono del con si da come le i della più ma al dei",
    "pt": "de a o que e do da em um para é com não uma os no se na por mais as dos como mas foi",
    "nl": "de van een het en in is dat op te zijn met voor niet aan er om ook als bij door naar dan",
    "pl": "w i z na do się nie to że jest o a jak po co ale od za tym przez są ze dla być tak",
    "sv": "och i att en som det är av för på med den till ett om har inte de var jag men så från",
}
_WORDS = {lang: [w.encode() for w in words.split()] for lang, words in COMMON_WORDS.items()}

_SYMBOLS = b"#*$%&|<>"
_CLASSES = 7
#: Share of common words that shows a language, and how far it must lead those with references.
SURE_SHARE, SURE_LEAD = 0.15, 1.5


def _character_class(byte: int) -> int:
    char = chr(byte)
    if byte >= 0x80:
        return 6
    if char.isalpha():
        return 0 if char.islower() else 1
    if char.isdigit():
        return 2
    if char.isspace() or byte < 0x20:
        return 3
    return 4 if char in ".,;:!?'\"()-" else 5


_CLASS_OF = np.array([_character_class(b) for b in range(256)])
#: Bytes that begin a character.
_LEADS = np.array([b < 0x80 or b >= 0xC0 for b in range(256)])
_BLANKS = [0x20, *range(0x09, 0x0E)]
#: Letters stay and are lower-cased where ASCII; all other characters become blanks.
_LETTERS = bytes(
    b + 32 if chr(b).isupper() and b < 0x80 else b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of three words that the text has at least twice."""
    n = len(words)
    if n < 4:
        return 0
    number: dict[bytes, int] = {}
    fresh = count()
    ids = np.fromiter((number[w] if w in number else number.setdefault(w, next(fresh)) for w in words), np.int64, n)
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    inside = np.zeros(n, dtype=bool)
    for k in range(3):
        inside[starts + k] = True
    return int(inside.sum())


def count_rules(data: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    data = data or b""
    words = blank_separated(data)
    of = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (
        len(words),
        int(of[_LEADS].sum() - of[_BLANKS].sum()),
        int(of[list(_SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def histograms(data: bytes | None) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Characters by class, and for each language its common words and the rest."""
    data = data or b""
    of = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) * _LEADS
    words = data.translate(_LETTERS).split()
    times = Counter(words)
    common = {}
    for lang, listed in _WORDS.items():
        own = [times[w] for w in listed]
        common[lang] = np.array([*own, len(words) - sum(own)], dtype=np.float64)
    return np.bincount(_CLASS_OF, weights=of, minlength=_CLASSES), common


def distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms; 0 if one of them is empty."""
    if not a.sum() or not b.sum():
        return 0.0
    p, q = a / a.sum(), b / b.sum()
    m = (p + q) / 2
    divergence = sum((x[x > 0] * np.log2(x[x > 0] / m[x > 0])).sum() / 2 for x in (p, q))
    return float(np.sqrt(max(0.0, divergence)))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[list, list]]:
    """Typical histograms of every listed language over all its documents that are long
    enough: ``{language: (character classes, common words)}``."""

    @F.arrow_udf("struct<classes: array<int>, words: array<int>>")
    def of(texts: pa.Array, langs: pa.Array) -> pa.Array:
        rows = []
        for data, own in zip(texts.to_pylist(), langs.to_pylist()):
            classes, common = histograms(data)
            fits = common[own].sum() >= MIN_HISTOGRAM_WORDS
            rows.append(dict(classes=classes.astype(int), words=common[own].astype(int)) if fits else None)
        ints = pa.list_(pa.int32())
        return pa.array(rows, pa.struct([("classes", ints), ("words", ints)]))

    listed = docs.where(F.col(lang).isin(list(_WORDS))).select(F.col(lang).alias("lang"), of(utf8(text), lang).alias("h"))
    distinct = listed.where("h is not null").select("lang", "h.classes", "h.words").distinct()
    cells = distinct.select(
        "lang",
        F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("counts")) for kind in ("classes", "words")])).alias("s"),
    ).select("lang", "s.kind", F.posexplode("s.counts").alias("cell", "n"), F.aggregate("s.counts", F.lit(0).cast("int"), lambda a, b: a + b).alias("all"))
    # every document weighs the same; one row per language, histogram and cell remains
    share = F.col("n") / F.col("all")
    shares = cells.groupBy("lang", "kind", "cell").agg(
        F.when(F.col("kind") == "words", F.avg(share)).otherwise(F.percentile_approx(share, 0.5)).alias("share")
    ).collect()
    out: dict[str, tuple[list, list]] = {}
    for r in sorted(shares, key=lambda r: r["cell"]):
        out.setdefault(r["lang"], ([], []))[r["kind"] == "words"].append(r["share"])
    return out


def lacks_reference(classes: np.ndarray, common: dict[str, np.ndarray], references: dict[str, tuple[list, list]]) -> bool:
    """Whether a text is in another script or in a listed language that has no reference."""
    if 2 * classes[6] > classes.sum() - classes[3]:
        return True
    shares = {lang: 1 - own[-1] / max(own.sum(), 1) for lang, own in common.items()}
    other = max((share for lang, share in shares.items() if lang not in references), default=0.0)
    return other >= max(SURE_SHARE, SURE_LEAD * max(shares[lang] for lang in references))


def language_distances(data: bytes | None, references: dict[str, tuple[list, list]]) -> tuple[str | None, float, float]:
    """The nearest language and the two distances to it; short texts count as distance 0."""
    classes, common = histograms(data)
    if references and lacks_reference(classes, common, references):
        return None, 0.0, 0.0
    best: tuple[float, str | None, float, float] = (0.0, None, 0.0, 0.0)
    for lang, (ref_classes, ref_words) in references.items():
        d_chars = distance(classes, np.array(ref_classes)) if classes.sum() >= MIN_CHARACTERS else 0.0
        own = common[lang]
        d_words = distance(own, np.array(ref_words)) if own.sum() >= MIN_HISTOGRAM_WORDS else 0.0
        worst = max(d_chars / MAX_CHARACTER_DISTANCE, d_words / MAX_WORD_DISTANCE)
        if best[1] is None or worst < best[0]:
            best = (worst, lang, d_chars, d_words)
    return best[1:]


def quality_rules(references: dict[str, tuple[list, list]], text: str | Column = "text", lang: str | Column = "lang") -> Column:
    """Struct column: the counts, ``base_failed``, the nearest language with both distances
    (null and zeros if there is none to compare with), and ``kept``."""
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = ", ".join(f"{f}: long" for f in fields)

    @F.arrow_udf(f"struct<{schema}, base_failed: boolean, nearest: string, character_distance: double, word_distance: double, kept: boolean>")
    def of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, langs in batches:
            columns: list[list] = [[] for _ in range(10)]
            for data, listed in zip(texts.to_pylist(), langs.to_pylist()):
                counts = count_rules(data)
                failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
                known = listed is None or listed in references
                lang, d_chars, d_words = language_distances(data, references if known else {})
                near = d_chars <= MAX_CHARACTER_DISTANCE and d_words <= MAX_WORD_DISTANCE
                for column, value in zip(columns, (*counts, failed, lang, d_chars, d_words, near and not failed)):
                    column.append(value)
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.string(), pa.float64(), pa.float64(), pa.bool_()]
            names = [*fields, "base_failed", "nearest", "character_distance", "word_distance", "kept"]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return of(utf8(text), lang)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, language distances and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", quality_rules(language_references(docs)).alias("q")).select("doc_id", "q.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the counting rules and read like one of their corpus's languages."""
    return docs.where(quality_rules(language_references(docs))["kept"])
