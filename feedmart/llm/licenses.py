"""Licenses named or quoted in texts, found by ordered signature rules.

A signature is a pattern over the plain words of a text, so punctuation, line breaks and comment marks
don't matter. It is tried only on texts that hold its keyword. Signatures of four ranks find tags, notices,
titles and mere mentions; a match inside a match of the same or a higher rank is part of it and doesn't
count. All steps are Spark expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import written

#: Between words: all of ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: How sure a match of each rank is, from mention to tag.
CONFIDENCE = (0.5, 0.8, 0.9, 1.0)
MENTION, TITLE, NOTICE, TAG = range(1, 5)

#: Phrases that name a license family: label, phrase.
FAMILIES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

V = "(?: version| v)?"
GNU = "(?:gnu )?"
#: Licenses: label, a word of the title, the title.
TITLES = (
    ("0bsd", "0bsd", "0bsd|bsd 0bsd"),
    ("0bsd", "zero", "(?:bsd )?zero clause bsd(?: licen[sc]e)?"),
    ("aal", "attribution", "attribution assurance licen[sc]e"),
    ("afl-3.0", "academic", f"academic free licen[sc]e{V} v?3(?: 0)?"),
    ("agpl-3.0", "affero", f"{GNU}affero general public licen[sc]e{V}(?: v?3(?: 0)?)?"),
    ("agpl-3.0", "agplv3", f"{GNU}agplv3"),
    ("agpl-3.0", "agpl", f"{GNU}agpl{V} v?3(?: 0)?"),
    ("apache-1.1", "apache", f"apache(?: software)?(?: licen[sc]e)?{V} v?1 1"),
    ("apache-2.0", "apache", f"apache(?: software)?(?: licen[sc]e)?{V} v?2(?: 0)?"),
    ("apache-2.0", "apachev2", "apachev2"),
    ("apsl-2.0", "apple", f"apple public source licen[sc]e{V}(?: v?2(?: 0)?)?"),
    ("artistic-1.0", "artistic", f"artistic licen[sc]e{V} v?1(?: 0)?"),
    ("artistic-2.0", "artistic", f"artistic licen[sc]e{V} v?2(?: 0)?"),
    ("beerware", "beer", "beer ware licen[sc]e"),
    ("blueoak-1.0.0", "oak", f"blue oak model licen[sc]e{V}(?: v?1 0 0)?"),
    ("bsd-2-clause", "2", "(?:bsd 2 clause|2 clause bsd)(?: licen[sc]e)?"),
    ("bsd-2-clause", "simplified", "simplified bsd(?: licen[sc]e)?"),
    ("bsd-2-clause", "freebsd", "freebsd licen[sc]e"),
    ("bsd-3-clause", "3", "(?:bsd 3 clause|3 clause bsd)(?: licen[sc]e)?"),
    ("bsd-3-clause", "revised", "revised bsd(?: licen[sc]e)?"),
    ("bsd-3-clause", "new", "new bsd(?: licen[sc]e)?"),
    ("bsd-4-clause", "4", "(?:bsd 4 clause|4 clause bsd)(?: licen[sc]e)?"),
    ("bsl-1.0", "boost", f"boost software licen[sc]e{V}(?: v?1(?: 0)?)?"),
    ("busl-1.1", "business", f"business source licen[sc]e{V}(?: v?1 1)?"),
    ("cc-by-4.0", "attribution", f"creative commons attribution(?: international)?{V} v?4(?: 0)?(?: international)?"),
    ("cc-by-4.0", "by", f"cc by{V} v?4(?: 0)?"),
    ("cc-by-3.0", "by", f"cc by{V} v?3(?: 0)?"),
    ("cc-by-sa-4.0", "sharealike", f"creative commons attribution sharealike{V} v?4(?: 0)?(?: international)?"),
    ("cc-by-sa-4.0", "sa", f"cc by sa{V} v?4(?: 0)?"),
    ("cc-by-sa-3.0", "sa", f"cc by sa{V} v?3(?: 0)?"),
    ("cc-by-nc-4.0", "noncommercial", f"creative commons attribution noncommercial{V} v?4(?: 0)?(?: international)?"),
    ("cc-by-nc-4.0", "nc", f"cc by nc{V} v?4(?: 0)?"),
    ("cc-by-nc-sa-4.0", "noncommercial", f"creative commons attribution noncommercial sharealike{V} v?4(?: 0)?(?: international)?"),
    ("cc-by-nc-sa-4.0", "nc", f"cc by nc sa{V} v?4(?: 0)?"),
    ("cc-by-nc-nd-4.0", "noderivatives", f"creative commons attribution noncommercial noderivatives{V} v?4(?: 0)?(?: international)?"),
    ("cc-by-nc-nd-4.0", "nd", f"cc by nc nd{V} v?4(?: 0)?"),
    ("cc-by-nd-4.0", "nd", f"cc by nd{V} v?4(?: 0)?"),
    ("cc0-1.0", "cc0", f"(?:creative commons )?cc0{V}(?: v?1(?: 0)?)?(?: universal)?"),
    ("cc0-1.0", "zero", f"creative commons zero{V}(?: v?1(?: 0)?)?(?: universal)?"),
    ("cddl-1.0", "development", f"common development and distribution licen[sc]e{V}(?: v?1 0)?"),
    ("cddl-1.0", "cddl", f"cddl{V}(?: v?1 0)?"),
    ("cpal-1.0", "attribution", f"common public attribution licen[sc]e{V}(?: v?1 0)?"),
    ("cpl-1.0", "common", f"common public licen[sc]e{V}(?: v?1 0)?"),
    ("ecl-2.0", "educational", f"educational community licen[sc]e{V}(?: v?2 0)?"),
    ("elastic-2.0", "elastic", f"elastic licen[sc]e{V} v?2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public licen[sc]e{V} v?1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public licen[sc]e{V} v?2(?: 0)?"),
    ("eupl-1.2", "european", f"european union public licen[sc]e{V}(?: v?1 2)?"),
    ("gfdl-1.3", "documentation", f"{GNU}free documentation licen[sc]e{V}(?: v?1 3)?"),
    ("gpl-2.0", "general", f"{GNU}general public licen[sc]e{V} v?2(?: 0)?"),
    ("gpl-2.0", "gplv2", f"{GNU}gplv2"),
    ("gpl-2.0", "gpl", f"{GNU}gpl{V} v?2(?: 0)?"),
    ("gpl-3.0", "general", f"{GNU}general public licen[sc]e{V} v?3(?: 0)?"),
    ("gpl-3.0", "gplv3", f"{GNU}gplv3"),
    ("gpl-3.0", "gpl", f"{GNU}gpl{V} v?3(?: 0)?"),
    ("isc", "isc", "isc licen[sc]e"),
    ("lgpl-2.1", "lesser", f"{GNU}lesser general public licen[sc]e{V} v?2 1"),
    ("lgpl-2.1", "lgpl", f"{GNU}lgpl{V} v?2 1"),
    ("lgpl-3.0", "lesser", f"{GNU}lesser general public licen[sc]e{V} v?3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", f"{GNU}lgplv3"),
    ("lppl-1.3c", "latex", f"latex project public licen[sc]e{V}(?: v?1 3c)?"),
    ("mit", "mit", "(?:the )?mit licen[sc]e|mit x11 licen[sc]e"),
    ("mit", "expat", "expat licen[sc]e"),
    ("mpl-1.1", "mozilla", f"mozilla public licen[sc]e{V} v?1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public licen[sc]e{V} v?2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl{V} v?2(?: 0)?"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source licen[sc]e"),
    ("odbl-1.0", "database", f"open database licen[sc]e{V}(?: v?1 0)?"),
    ("ofl-1.1", "font", f"(?:sil )?open font licen[sc]e{V}(?: v?1 1)?"),
    ("osl-3.0", "open", f"open software licen[sc]e{V} v?3(?: 0)?"),
    ("php-3.01", "php", f"php licen[sc]e{V}(?: v?3 01)?"),
    ("postgresql", "postgresql", "postgresql licen[sc]e"),
    ("psf-2.0", "python", f"python software foundation licen[sc]e{V}(?: v?2)?"),
    ("qpl-1.0", "q", f"q public licen[sc]e{V}(?: v?1 0)?"),
    ("sspl-1.0", "server", f"server side public licen[sc]e{V}(?: v?1)?"),
    ("unicode-3.0", "unicode", f"unicode licen[sc]e{V}(?: v?3)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl-1.0", "universal", f"universal permissive licen[sc]e{V}(?: v?1 0)?"),
    ("w3c", "w3c", "w3c software(?: notice)?(?: and document)? licen[sc]e"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e"),
    ("zpl-2.1", "zope", f"zope public licen[sc]e{V}(?: v?2 1)?"),
)

#: Sentences of license texts, and addresses where they are kept: label, a word, the words.
PASSAGES = (
    ("agpl-3.0", "agpl", r"www gnu org licenses agpl(?: 3 0)?"),
    ("apache-2.0", "apache", r"www apache org licenses license 2 0"),
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the license"),
    ("bsd-2-clause", "redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("bsl-1.0", "boost", r"www boost org license 1 0 txt"),
    ("cc-by-4.0", "creativecommons", r"creativecommons org licenses by 4 0"),
    ("cc-by-3.0", "creativecommons", r"creativecommons org licenses by 3 0"),
    ("cc-by-sa-4.0", "creativecommons", r"creativecommons org licenses by sa 4 0"),
    ("cc-by-sa-3.0", "creativecommons", r"creativecommons org licenses by sa 3 0"),
    ("cc-by-nc-4.0", "creativecommons", r"creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-sa-4.0", "creativecommons", r"creativecommons org licenses by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "creativecommons", r"creativecommons org licenses by nc nd 4 0"),
    ("cc-by-nd-4.0", "creativecommons", r"creativecommons org licenses by nd 4 0"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("epl-2.0", "eclipse", r"www eclipse org legal epl 2 0"),
    ("gpl-2.0", "gnu", r"www gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", r"www gnu org licenses gpl 3 0"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl-2.1", "gnu", r"www gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", r"www gnu org licenses lgpl 3 0"),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "opensource", r"opensource org licenses mit"),
    ("mpl-2.0", "mozilla", r"(?:www )?mozilla org mpl 2 0"),
    ("ofl-1.1", "sil", r"scripts sil org ofl"),
    ("public-domain", "domain", r"(?:released|dedicated|placed)(?: in| in to| into| to) the public domain"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", "unlicense", r"unlicense org"),
    ("wtfpl", "wtfpl", r"www wtfpl net"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
)
UNDER = (
    "(?:licen[sc]ed|released|distributed|published|provided|offered|covered|available|use is governed)(?: by| under| subject to)"
    "(?: the)?(?: terms(?: and conditions)? of)?(?: the)?"
)


def signatures() -> Iterator[dict]:
    """All rules in order: a tag, a notice and a title for each license, then its texts, then families."""
    tags = {label: label.replace(".", " ").replace("-", " ") for label, *_ in TITLES}
    for label, words in tags.items():
        yield {"label": label, "keyword": "spdx", "rank": TAG, "pattern": f"spdx license identifier {words}(?: only| or later)?"}
    for label, keyword, title in TITLES:
        yield {"label": label, "keyword": keyword, "rank": NOTICE, "pattern": f"{UNDER} (?:{title})"}
        yield {"label": label, "keyword": keyword, "rank": TITLE, "pattern": title}
    for label, keyword, words in PASSAGES:
        yield {"label": label, "keyword": keyword, "rank": NOTICE, "pattern": words}
    for label, phrase in FAMILIES:
        yield {"label": label, "keyword": "license", "rank": MENTION, "pattern": phrase}


RULE = "label string, keyword string, rank int, pattern string, number int"
MATCH = "array<struct<label:string,rank:int,number:int,start:int,end:int>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _places(words: Column, test: Callable[[Column], Column]) -> Column:
    """Places, from 0, of the words that pass a test."""
    return F.filter(F.transform(words, lambda word, i: F.when(test(word), i)), lambda i: i.isNotNull())


def _matches(line: Column, rule: Column) -> Column:
    """Where a rule matches in words with a space on both sides: its first word, and the one after its last."""

    def match(start: Column, last: Column) -> Column:
        about = [rule[name].alias(name) for name in ("label", "rank", "number")]
        return F.struct(*about, start.alias("start"), (last + 1).alias("end"))

    def spans(marked: Column) -> Column:
        words = F.split(F.substr(marked, F.lit(2)), " ")
        starts = _places(words, lambda word: F.startswith(word, F.lit("\x01")))
        last = _places(words, lambda word: F.endswith(word, F.lit("\x02")))
        return F.when(F.contains(marked, F.lit("\x01")), F.zip_with(starts, last, match)).otherwise(F.array().cast(MATCH))

    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    return _let(F.regexp_replace(line, pattern, F.lit("\x01$0\x02")), spans)


def scan(text: Column) -> Column:
    """The number of a text's words, and all matches of all rules."""
    known = list(signatures())
    rules = F.from_json(F.lit(json.dumps([rule | {"number": i} for i, rule in enumerate(known)])), f"array<struct<{RULE}>>")
    keywords = F.array(*map(F.lit, sorted({rule["keyword"] for rule in known})))

    def found(words: Column, held: Column) -> Column:
        tried = F.filter(rules, lambda rule: F.array_contains(held, rule["keyword"]))
        line = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return _let(line, lambda line: F.flatten(F.transform(tried, lambda rule: _matches(line, rule))))

    def scanned(words: Column) -> Column:
        matches = _let(F.array_intersect(words, keywords), lambda held: F.when(F.size(held) > 0, found(words, held)))
        return F.struct(F.size(words).alias("n_words"), F.coalesce(matches, F.array().cast(MATCH)).alias("matches"))

    # Lowering other letters than A-Z as well makes no word into one that a rule names.
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), BETWEEN, " ")
    return _let(F.array_remove(F.split(plain, " "), ""), scanned)


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: `key`, `n_words`, `n_base`, `first_word`, `last_word`, `base_labels`, `labels`, `score`.

    The base are all places that name a license family: their number, the first and last word where one
    starts, and their labels. `labels` adds those of all other matches that count; `score` is how sure the
    surest match is, 0 without one. Null and empty texts have no words and no labels; rows that repeat are
    judged each."""
    scanned = docs.select(F.monotonically_increasing_id().alias("row_"), docs[key], scan(docs[text].cast("string")).alias("scan_"))
    scanned = written(scanned.select("row_", key, "scan_.*"), "license-matches")
    earlier = Window.partitionBy("row_").orderBy("start", F.desc("end"), F.desc("rank"), "number").rowsBetween(Window.unboundedPreceding, -1)
    reached = [F.max(F.when(F.col("rank") >= rank, F.col("end"))).over(earlier) for rank in range(1, len(CONFIDENCE) + 1)]
    matches = scanned.select("row_", F.inline("matches")).withColumn("reached", F.element_at(F.array(*reached), F.col("rank")))
    sure = F.element_at(F.array(*map(F.lit, CONFIDENCE)), F.col("rank"))
    counted = matches.where("reached is null or reached < end").groupBy("row_").agg(F.collect_set("label").alias("found"), F.max(sure).alias("score"))
    base = F.filter("matches", lambda match: match["rank"] == MENTION)
    starts, labels = F.transform("base", lambda match: match["start"]), F.transform("base", lambda match: match["label"])
    return (
        scanned.withColumn("base", base)
        .join(counted, "row_", "left")
        .select(
            key,
            F.col("n_words").cast("long").alias("n_words"),
            F.size("base").cast("long").alias("n_base"),
            F.array_min(starts).cast("long").alias("first_word"),
            F.array_max(starts).cast("long").alias("last_word"),
            _joined(labels).alias("base_labels"),
            _joined(F.concat(labels, F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )
