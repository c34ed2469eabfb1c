"""Find licence texts and licence notices by digest.

A text is brought to a canonical form: lower case, without punctuation and copyright
statements, with one spelling for equivalent words.  Line breaks don't matter to it.  Its digest is then looked up among the
digests of known texts by a hash join.  Whole documents, their paragraphs and their single
lines are looked up alike, so a document that is a licence and one that merely ends in a
notice are both found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.license_texts import TEXTS, notices, packaged_texts, variants

#: A sign, or the word with a sign, a year or a placeholder after it.
_DATED = r"(?:\bcopyright\W+(?:(?:c\W+)?(?:(?:19|20)\d\d\b|yyyy\b|year\b)|c\b)|\bcopyright\s*©|©|\(c\)\W*(?=(?:19|20)\d\d\b|copyright\b))"
#: The word, with a capital letter, before a holder; before other words it is part of the wording.
_NAMED = r"\b(?-i:C)opyright\s+(?!(?:and|or|in|is|on|for|to|of|as|by|notices?|holders?|owners?|laws?|licen[sc]es?|statements?|interests?|rights?|protection|permission|disclaimer|act|office|treaty)\b)(?=\w)"
#: Words with which the wording goes on after the names of the holders.
_WORDING = (
    r"(?:permission\W+(?:is|to)|redistributions?\W+(?:and|of|in)|everyone\W+is|all\W+rights\W+reserved|(?:dual\W+)?(?:licen[sc]ed|released|distributed|published|available)\W+under"
    r"|this\W+(?:work|program|library|software|file|package|project|code|source|document|material|product|is|licen[sc]e)|the\W+(?:software|work|program)\W+is|you\W+(?:may|can)|use\W+of\W+this|spdx|preamble"
    r"|(?:apache|mit|isc|zlib|boost\W+software)\W+licen[sc]e|bsd\W+(?:\d|zero|licen[sc]e)|mozilla\W+public|gnu\W+(?:general|lesser|library|affero|free)|creative\W+commons\W+(?:legal|attribution)|attribution\W+(?:\w+\W+)?4"
    r"|copyright\W+(?:c\W+)?(?:19|20)\d\d)\b"
)
#: Copyright statements up to the wording or the end of the text, else to the end of their line.
_COPYRIGHT = re.compile(rf"(?:{_DATED}|{_NAMED})(?:(?:\W*+\w++){{0,30}}?(?=\W+{_WORDING}|\W*\Z)|[^\n]*)|\ball\s+rights\s+reserved\b", re.I)
_WORD = re.compile(r"\w+")
_BLANK_LINE = re.compile(r"\n[^\w\n]*\n")
_OR_LATER = re.compile(r"(?<=\d)\+")
#: Where some licences name the holders in their wording.
_HOLDERS = re.compile(r"\b(neither the names? of|provided by|in no event shall) (?:\w+ ){1,20}?(?=may be used|as is|be liable)")
#: Words that licence texts use for one another.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense", "organisation": "organization",
    "organisations": "organizations", "favour": "favor", "honour": "honor", "fulfil": "fulfill", "recognise": "recognize", "authorise": "authorize",
    "authorised": "authorized", "merchantability": "merchantability", "merchantibility": "merchantability", "noninfringement": "noninfringement",
    "acknowledgement": "acknowledgment", "judgement": "judgment", "programme": "program", "utilisation": "utilization", "analogue": "analog",
    "modelled": "modeled", "whilst": "while", "v1": "1", "v2": "2", "v3": "3", "version": "", "https": "http",
}


def canonical(text: str) -> str:
    """The canonical form: words by single spaces."""
    lower = text.lower()
    if "copyright" in lower or "©" in lower or "(c)" in lower or "reserved" in lower:
        lower = _COPYRIGHT.sub(" ", text).lower()
    if "+" in lower:
        lower = _OR_LATER.sub(" or later", lower)
    form = " ".join(w for w in (EQUIVALENT.get(w, w) for w in _WORD.findall(lower)) if w)
    return _HOLDERS.sub(r"\1 ", form) if "liable" in form else form


def digest(text: str) -> bytes | None:
    """128-bit digest of the canonical form; none for a text without words."""
    form = canonical(text)
    return xxhash.xxh3_128_digest(form.encode()) if form else None


def known_licenses(spark: SparkSession) -> DataFrame:
    """The packaged licence texts and notices as (license, text)."""
    texts = [(name, variant) for name, text in (TEXTS | packaged_texts()).items() for variant in variants(name, text)]
    return spark.createDataFrame([*texts, *notices()], "license string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each text as a whole (line -1), of each of its lines and of its paragraphs of several lines (by number)."""
    for batch in batches:
        ids, lines, marks = [], [], []
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            whole = text.as_py() or ""
            parts = whole.split("\n")
            paragraphs = [p for p in _BLANK_LINE.split(whole) if "\n" in p.strip()] if len(parts) > 1 else []
            if paragraphs == [whole]:
                paragraphs = []
            for line, part in [(-1, whole), *(enumerate([*parts, *paragraphs]) if len(parts) > 1 else [])]:
                mark = digest(part)
                if mark:
                    ids.append(row)
                    lines.append(line)
                    marks.append(mark)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.int32()), pa.array(marks, pa.binary())], ["id", "line", "digest"])


def scan_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Look every whole text, paragraph and line up among known licences.

    ``licenses`` has license and text.  Returns one row per id: ``text_license`` if the
    whole text is a known one, and ``notices``, the sorted names of the licences whose
    notice or text is one of its lines or paragraphs.  Missing and empty texts match nothing; rows
    that share an id are one document; rows without an id are left out.
    """
    known = licenses.select(F.lit(0).cast("long").alias("id"), "text", "license").groupBy("text").agg(F.min("license").alias("license"))
    marks = known.mapInArrow(_digest_known, "license string, digest binary").groupBy("digest").agg(F.min("license").alias("license"))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(_digests, "id long, line int, digest binary").join(marks, "digest")
    per_document = found.groupBy("id").agg(
        F.min(F.when(F.col("line") < 0, F.col("license"))).alias("text_license"), F.sort_array(F.collect_set("license")).alias("notices")
    )
    return rows.select("id").distinct().join(per_document, "id", "left").select(
        F.col("id").alias(id_col), "text_license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )


def _digest_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(name, digest(text or "")) for text, name in zip(*(c.to_pylist() for c in batch.columns))]
        rows = [r for r in rows if r[1]]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["license", "digest"])
