"""Recognise licences by the digest of their normalised text.

Copies of a licence differ in case, punctuation, line breaks, the copyright line and a few spellings.
With those normalised, a copy has the digest of the known text, and an equality join finds it.  A text is
looked up as a whole and line by line, since documents often carry a one-line notice.

Copies also come with another title or none, and without the advice that follows the terms.  Each known
text has a digest for every such form.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TEXTS = Path(__file__).parent / "licence_texts"
#: Spellings that licence matching treats as equal, the second taking the place of the first.
EQUIVALENT = {
    "licence": "license",
    "sub license": "sublicense",
    "organisation": "organization",
    "recognise": "recognize",
    "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "http": "https",
}
#: Where the terms of a licence end and advice on its use begins.
_END = "END OF TERMS AND CONDITIONS"
#: The publisher of the GNU licences has moved; copies name any of its addresses.
_ADDRESS = r"\b(?:51 franklin|59 temple|675 mass)[a-z0-9 ]{1,50}? usa\b ?"
_NOTICES = ("Licensed under the {}", "Released under the {}", "Distributed under the {}", "This work is licensed under the {}")


def normalised(text: Column) -> Column:
    """Lower case, without copyright lines and titles' punctuation, in one spelling, with single spaces."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[\s/*#;-]*(?:copyright\s*(?:\(c\)|©|\d|<)|\(c\)\s|©|all rights reserved).*$", " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENT.items():
        text = F.regexp_replace(text, rf"\b{spelling}(?=s?\b)", usual)
    return F.trim(F.regexp_replace(text, _ADDRESS, ""))


def telling_words(texts: list[str]) -> list[str]:
    """A few words of which every known text has at least one, so that a text without any is no licence."""
    spelled = {word for pair in EQUIVALENT.items() for spelling in pair for word in spelling.split()}
    left = [{word for word in text.split() if len(word) > 3 and not {word, word.removesuffix("s")} & spelled} or set(text.split()) for text in texts]
    words = []
    while left:
        counts = Counter(word for text in left for word in text)
        words.append(max(sorted(counts), key=lambda word: (counts[word], len(word))))
        left = [text for text in left if words[-1] not in text]
    return words or ["(?!)"]


def known_licences(spark: SparkSession) -> DataFrame:
    """The texts, in all their forms, and one-line notices that come with this library: ``licence``, ``text``."""
    titles = defaultdict(list)
    for licence, title in _pairs("titles.tsv"):
        titles[licence].append(title)
    rows = _pairs("notices.tsv")
    for file in sorted(_TEXTS.glob("*.txt")):
        licence = file.stem.split("_")[0]
        rows += [(licence, text) for text in _forms(file.read_text(), titles[licence])]
    for licence in sorted({licence for licence, _ in rows}):
        gnu = ("-only", "-or-later") if re.match("A?L?GPL|GFDL", licence) else ()
        rows += [(licence, f"SPDX-License-Identifier: {licence}{ending}") for ending in ("", *gnu)]
        # "BSD License" may head a text but does not tell which of them a notice means.
        named = [title.removeprefix("The ") for title in titles[licence] if re.search(r"\d", title) or not re.search(r"\d", licence)]
        rows += [(licence, notice.format(title)) for title in named for notice in _NOTICES]
    return spark.createDataFrame(rows, "licence string, text string")


def _pairs(name: str) -> list[tuple[str, ...]]:
    return [tuple(line.split("\t")) for line in (_TEXTS / name).read_text().splitlines()]


def _forms(text: str, titles: list[str]) -> list[str]:
    """A licence text under each title and none, with and without what follows its terms."""
    for title in sorted(titles, key=len, reverse=True):
        own = re.match(r"\W*" + r"\W+".join(re.findall(r"\w+", title)) + r"\b", text, re.IGNORECASE)
        if own:
            text = text[own.end() :]
            break
    terms, end, _ = text.partition(_END)
    bodies = dict.fromkeys((text, terms + end, terms))
    return [f"{title}\n{body}" for body in bodies for title in ("", *titles)]


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of ``known`` (``licence``, ``text``) that ``docs`` (``doc_id``, ``text``) hold.

    Returns one row per document and licence: ``doc_id``, ``licence``, ``whole_text`` (the document is the
    licence and nothing else) and ``n_lines`` (single lines that are a notice of it).  Null and empty
    texts hold none; rows with one ``doc_id`` are one document, and a null id is kept as it is.
    """
    digests = known.select("licence", F.sha2(normalised("text"), 256).alias("digest"), normalised("text").alias("known"))
    digests = digests.where("known != ''")
    docs = docs.where(F.lower("text").rlike("|".join(telling_words([row["known"] for row in digests.select("known").collect()]))))
    digests = digests.groupBy("digest").agg(F.min("licence").alias("licence"))
    whole = docs.select("doc_id", F.lit(True).alias("whole_text"), F.col("text").alias("part"))
    lines = docs.select("doc_id", F.lit(False).alias("whole_text"), F.explode(F.split("text", "\n")).alias("part"))
    return (
        whole.union(lines.where("part rlike '[A-Za-z]'"))
        .withColumn("digest", F.sha2(normalised("part"), 256))
        .join(digests, "digest")
        .groupBy("doc_id", "licence")
        .agg(F.max("whole_text").alias("whole_text"), F.count_if(~F.col("whole_text")).alias("n_lines"))
    )
