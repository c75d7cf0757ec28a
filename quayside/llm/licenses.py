"""License detection with ordered signature rules.

A signature is a pattern over the normalised words of a text.  A cheap
keyword test decides which signatures run at all.  Where detections overlap,
one whose words lie inside those of a stronger detection is suppressed, so
"GNU General Public License" inside a Lesser GPL notice names no second license.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.spans import match_lengths, with_positions
from quayside.session import read_table

NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: Phrases whose words, standing consecutively, always yield the label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, keywords of which every form of the name contains one, and the name as a pattern over words.
NAMES = [
    ("mit", "mit expat", "(?:the )?(?:mit|expat)(?: x11)?"),
    ("apache-1.1", "apache", "(?:the )?apache(?: software)?(?: licen[cs]e)?(?: version)? 1 1"),
    ("apache-2", "apache", "(?:the )?apache(?: software)?(?: licen[cs]e)?(?: version| v)? ?2(?: 0)?"),
    ("bsd-2-clause", "bsd", "(?:the )?(?:2|two|simplified|freebsd)(?: clause)? bsd|(?:the )?bsd 2(?: clause)?"),
    ("bsd-3-clause", "bsd", "(?:the )?(?:3|three|new|modified|revised)(?: clause)? bsd|(?:the )?bsd 3(?: clause)?"),
    ("bsd-4-clause", "bsd", "(?:the )?(?:4|four|original)(?: clause)? bsd|(?:the )?bsd 4(?: clause)?"),
    ("isc", "isc", "(?:the )?isc"),
    ("zlib", "zlib", "(?:the )?zlib(?: libpng)?"),
    ("gpl-1", "gnu gpl", "(?:the )?(?:gnu general public licen[cs]e|gnu gpl|gpl)(?: version| v)? ?1(?: 0)?"),
    ("gpl-2", "gnu gpl", "(?:the )?(?:gnu general public licen[cs]e|gnu gpl|gpl)(?: version| v)? ?2(?: 0)?"),
    ("gpl-3", "gnu gpl", "(?:the )?(?:gnu general public licen[cs]e|gnu gpl|gpl)(?: version| v)? ?3(?: 0)?"),
    ("gpl", "gnu gpl", "(?:the )?(?:gnu general public licen[cs]e|gnu gpl|gpl)"),
    ("lgpl", "gnu lgpl", "(?:the )?(?:gnu (?:lesser|library) general public licen[cs]e|gnu lgpl|lgpl)"),
    ("agpl", "affero agpl", "(?:the )?(?:gnu affero general public licen[cs]e|gnu agpl|agpl)"),
    ("lgpl-2", "gnu lgpl", "(?:the )?(?:gnu (?:lesser|library) general public licen[cs]e|gnu lgpl|lgpl)(?: version| v)? ?2(?: 0)?"),
    ("lgpl-2.1", "gnu lgpl", "(?:the )?(?:gnu (?:lesser|library) general public licen[cs]e|gnu lgpl|lgpl)(?: version| v)? ?2 1"),
    ("lgpl-3", "gnu lgpl", "(?:the )?(?:gnu (?:lesser|library) general public licen[cs]e|gnu lgpl|lgpl)(?: version| v)? ?3(?: 0)?"),
    ("agpl-3", "affero agpl", "(?:the )?(?:gnu affero general public licen[cs]e|gnu agpl|agpl)(?: version| v)? ?3(?: 0)?"),
    ("mpl-1.1", "mozilla mpl", "(?:the )?(?:mozilla public licen[cs]e|mpl)(?: version| v)? ?1 1"),
    ("mpl-2", "mozilla mpl", "(?:the )?(?:mozilla public licen[cs]e|mpl)(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "eclipse epl", "(?:the )?(?:eclipse public licen[cs]e|epl)(?: version| v)? ?1(?: 0)?"),
    ("epl-2", "eclipse epl", "(?:the )?(?:eclipse public licen[cs]e|epl)(?: version| v)? ?2(?: 0)?"),
    ("cddl-1", "distribution cddl", "(?:the )?(?:common development and distribution licen[cs]e|cddl)(?: version| v)?(?: 1(?: 0)?)?"),
    ("eupl-1.2", "european eupl", "(?:the )?(?:european union public licen[cs]e|eupl)(?: version| v)?(?: 1 2)?"),
    ("artistic-2", "artistic", "(?:the )?artistic licen[cs]e(?: version)? 2(?: 0)?"),
    ("boost-1", "boost", "(?:the )?boost software licen[cs]e(?: version)?(?: 1(?: 0)?)?"),
    ("psf-2", "python", "(?:the )?python software foundation licen[cs]e(?: version)?(?: 2)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "(?:the )?wtfpl"),
    ("ofl-1.1", "sil ofl", "(?:the )?(?:sil open font licen[cs]e|ofl)(?: version| v)?(?: 1 1)?"),
    ("odbl-1", "database odbl", "(?:the )?(?:open database licen[cs]e|odbl)(?: version| v)?(?: 1(?: 0)?)?"),
    ("cc0", "commons cc0 cc", "(?:the )?(?:creative commons zero|cc0|cc zero)(?: 1 0)?"),
    ("cc-by", "commons cc", "(?:a |the )?(?:creative commons attribution|cc by)(?: [1-4] [05])?"),
    ("cc-by-sa", "commons cc", "(?:a |the )?(?:creative commons attribution share ?alike|cc by sa)(?: [1-4] [05])?"),
    ("cc-by-nd", "commons cc", "(?:a |the )?(?:creative commons attribution no ?deriv(?:ative)?s|cc by nd)(?: [1-4] [05])?"),
    ("cc-by-nc", "commons cc", "(?:a |the )?(?:creative commons attribution non ?commercial|cc by nc)(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commons cc", "(?:a |the )?(?:creative commons attribution non ?commercial share ?alike|cc by nc sa)(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "commons cc", "(?:a |the )?(?:creative commons attribution non ?commercial no ?deriv(?:ative)?s|cc by nc nd)(?: [1-4] [05])?"),
    ("public-domain", "domain", "(?:the )?public domain"),
]
#: How a notice speaks of a license: a word it contains, pattern with NAME for the license's name, strength up to 4.
NOTICES = [
    ("spdx", "spdx licen[cs]e identifier NAME", 4),
    ("under", "(?:licen[cs]ed|released|distributed|published|available|provided|covered) under (?:the )?(?:terms of )?NAME(?: licen[cs]e)?", 3),
    ("under", "(?:use|redistribute|copy|modify) (?:it |this \\S+ )?under (?:the )?(?:terms of )?NAME(?: licen[cs]e)?", 3),
    ("dedicated", "dedicated to NAME", 3),
    ("licen", "licen[cs]e(?:d)?(?: is| type| name)? NAME", 2),
    ("licen", "NAME(?: public)? licen[cs]e", 2),
    ("subject", "subject to (?:the )?(?:terms of )?NAME", 3),
    ("agree", "agree to (?:the )?(?:terms of )?NAME", 2),
]
_GNU = "(?:\\S+ (?:it |this \\S+ )?under (?:the )?(?:terms of )?)?(?:the )?gnu "
_HEADER = " as published by the free software foundation(?: either)?(?: version)? "
_BSD = "redistribution and use in source and binary forms with or without modification are permitted"
#: Wording that identifies a license without its title: label, a word that it contains, pattern over words.
WORDINGS = [
    ("gpl-1", "foundation", f"{_GNU}general public licen[cs]e{_HEADER}1"),
    ("gpl-2", "foundation", f"{_GNU}general public licen[cs]e{_HEADER}2"),
    ("gpl-3", "foundation", f"{_GNU}general public licen[cs]e{_HEADER}3"),
    ("lgpl-2", "foundation", f"{_GNU}(?:lesser|library) general public licen[cs]e{_HEADER}2"),
    ("lgpl-2.1", "foundation", f"{_GNU}(?:lesser|library) general public licen[cs]e{_HEADER}2 1"),
    ("lgpl-3", "foundation", f"{_GNU}(?:lesser|library) general public licen[cs]e{_HEADER}3"),
    ("agpl-3", "foundation", f"{_GNU}affero general public licen[cs]e{_HEADER}3"),
    ("gpl-2", "1991", "gnu general public licen[cs]e version 2 june 1991"),
    ("gpl-3", "2007", "gnu general public licen[cs]e version 3 29 june 2007"),
    ("lgpl-2.1", "1999", "gnu lesser general public licen[cs]e version 2 1 february 1999"),
    ("lgpl-3", "2007", "gnu lesser general public licen[cs]e version 3 29 june 2007"),
    ("agpl-3", "2007", "gnu affero general public licen[cs]e version 3 19 november 2007"),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("boost-1", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl-1.1", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "hereby", "permission to use copy modify (?:and |or |and or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-2-clause", "redistribution", _BSD),
    ("bsd-3-clause", "redistribution", f"{_BSD}(?: \\S+){{0,200}}? (?:neither the names? of|the names? of the author) \\S+"),
    ("bsd-4-clause", "redistribution", f"{_BSD}(?: \\S+){{0,200}}? all advertising materials mentioning features(?:(?: \\S+){{0,100}}? (?:neither the names? of|the names? of the author) \\S+ \\S+)?"),
    ("zlib", "altered", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("apache-2", "apache", "apache org licenses licen[cs]e 2 0"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "you just do what the fuck you want to"),
    ("cc0", "deed", "associated a work with this deed has dedicated the work to the public domain"),
]
#: A text without any of these notices names no license and is not searched further.
ANCHORS = (" licen[cs]ed? | spdx | dedicated  to | agree  to "
           "| subject  to | " + " | ".join(sorted({word for _, word, _ in WORDINGS})) + " "
           "| (?:licen[cs]ed|released|distributed|published|available|provided|covered|use|redistribute|copy|modify)  (?:it  |this  \\S+  )?under ")


@dataclass(frozen=True)
class Signature:
    label: str
    cue: str
    keywords: tuple[str, ...]
    pattern: str
    strength: int

    def spaced(self) -> str:
        """The pattern as it applies to a stream of :func:`word_stream`."""
        return f" {self.pattern} ".replace(" ", "  ").replace("  ?", "(?:  )?")[1:-1]


def signatures() -> list[Signature]:
    """Every license name in every form of notice, and the wordings."""
    return [Signature(label, cue, tuple(keywords.split()), notice.replace("NAME", f"(?:{name})"), strength)
            for cue, notice, strength in NOTICES for label, keywords, name in NAMES] + [
            Signature(label, word, (word,), pattern, 4) for label, word, pattern in WORDINGS]


def word_stream(text: Column) -> Column:
    """The text's words in lower case, each between spaces of its own: `` a  b  c ``."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD, "  ")
    inner = F.trim(spaced)
    return F.when(inner == "", F.lit("")).otherwise(F.concat(F.lit(" "), inner, F.lit(" ")))


def _spaced(phrase: str) -> str:
    return f" {phrase.replace(' ', '  ')} "


def _count_words(stream: Column) -> Column:
    return ((F.length(stream) - F.length(F.replace(stream, F.lit(" "), F.lit("")))) / 2).cast("long")


def with_phrases(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, the phrase places (``n_base``, ``first_word``, ``last_word``) and ``base`` labels from ``stream``."""
    stream, counts, firsts, lasts, labels = F.col("stream"), [], [], [], []
    for phrase, label in PHRASES.items():
        here, size = F.lit(_spaced(phrase)), len(_spaced(phrase))
        found = stream.contains(_spaced(phrase))
        counts.append(F.when(found, (F.length(stream) - F.length(F.replace(stream, here, F.lit("")))) / size).otherwise(0).cast("long"))
        firsts.append(F.when(found, _count_words(F.substring_index(stream, _spaced(phrase), 1))))
        lasts.append(F.when(found, F.col("n_words") - _count_words(F.substring_index(stream, _spaced(phrase), -1)) - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    return docs.withColumn("n_words", _count_words(stream)).withColumns({
        "n_base": reduce(lambda a, b: a + b, counts), "first_word": F.least(*firsts), "last_word": F.greatest(*lasts),
        "base": F.array_sort(F.array_compact(F.array(*labels)))})


def detections(docs: DataFrame, key: str, rules: list[Signature] | None = None) -> DataFrame:
    """Surviving detections: ``key``, ``label``, ``strength``, ``start`` and ``end`` (character positions in ``stream``).

    A detection is suppressed when its interval lies inside that of a stronger
    one, or inside a longer one of equal strength.
    """
    rules = rules or signatures()
    table = F.from_json(F.lit(json.dumps([
        {"rule": i, "label": r.label, "cue": r.cue, "keywords": r.keywords, "strength": r.strength, "pattern": r.spaced()} for i, r in enumerate(rules)])),
        "array<struct<rule: int, label: string, cue: string, keywords: array<string>, strength: int, pattern: string>>")
    stream = F.col("stream")
    words = F.split(F.lit(" ".join(sorted({w for r in rules for w in (r.cue, *r.keywords)}))), " ")
    noticed = docs.where(stream.rlike(ANCHORS)).withColumn("_seen", F.filter(words, lambda w: F.contains(stream, w)))
    able = F.filter(table, lambda r: F.array_contains("_seen", r["cue"]) & F.arrays_overlap("_seen", r["keywords"]))
    tried = noticed.select(key, "stream", F.explode_outer(able).alias("r"))
    sized = tried.select(key, "r.rule", "r.label", "r.strength", match_lengths(stream, F.col("r.pattern")).alias("lengths"))
    rows = with_positions(sized, [key, "rule"])
    before = Window.partitionBy(key).orderBy("start", F.desc("end"), F.desc("strength"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    levels = sorted({r.strength for r in rules})
    inside = reduce(lambda a, b: a | b, [
        (F.col("strength") <= level) & (F.coalesce(F.max(F.when(F.col("strength") == level, F.col("end"))).over(before), F.lit(-1)) >= F.col("end"))
        for level in levels])
    return rows.withColumn("inside", inside).where(~F.col("inside")).drop("inside")


def find_licenses(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key``, word counts, phrase places, ``labels`` and ``score`` for every document.

    ``score`` is the strongest surviving detection on a scale to 1; a phrase
    alone counts 0.75 and a text that names no license 0.  Null and empty
    texts have no words, and ``first_word`` and ``last_word`` are null where no
    phrase occurs.  Each ``key`` must identify one document.
    """
    streams = docs.select(F.col(key), word_stream(F.col(text)).alias("stream"))
    found = detections(streams, key).groupBy(key).agg(
        F.collect_set("label").alias("more"), F.max("strength").alias("strength"))
    labels = F.array_sort(F.array_union("base", F.coalesce("more", F.array())))
    phrase = F.when(F.col("n_base") > 0, 0.75).otherwise(0.0)
    return (with_phrases(streams).drop("stream").join(found, key, "left")
            .withColumn("labels", labels)
            .withColumn("score", F.greatest(phrase, F.coalesce(F.col("strength") / 4, F.lit(0.0)))).drop("more", "strength"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names."""
    found = find_licenses(read_table(spark, tables_dir, "documents"), "doc_id")
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")
