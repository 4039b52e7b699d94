"""Personal data in texts: identifiers by pattern, and terms that give them away by co-occurrence.

Email addresses, IP addresses, payment cards and phone numbers are found by pattern. A term near such
an entity can reveal it as well, for instance a name that never occurs without one address. How much a
term tells about an entity is their pointwise mutual information in the corpus; knowing the entity
itself tells its information content. Terms that reach a share of that, and hardly meet the entity by
chance, are removed wherever they occur; identifiers are generalised to their kind. All steps are Spark
expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.session import written

KINDS = ("email", "ip", "card", "phone")
#: Possessive forms of the patterns: the same matches without backtracking over long runs.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to match.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
TERM = r"[\p{L}\p{N}]{2,}+"
BETWEEN = r"[^\p{L}\p{N}]+"
SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"
#: A span to replace, and where the one before it ended.
CUT = "array<struct<after:bigint,start:bigint,end:bigint,kind:string>>"
#: Elements that are worked through together.
GROUP = 128


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(F.try_to_number(p, F.lit("999")), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _validity(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def of_kind(found: Column, kind: str) -> Column:
    return F.filter(found, lambda span: span["kind"] == kind)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """What `use` makes of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def grouped(items: Column) -> Column:
    """An array cut into arrays of `GROUP` elements. Work that copies or searches an array takes time with
    the square of its length; done by groups, it stays close to proportional."""

    def cut(all_: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(GROUP)), lambda at: at <= F.size(all_))
        return F.transform(starts, lambda at: F.slice(all_, at, F.lit(GROUP)))

    return bound(items, cut)


def collected(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a running place: `step` gives the next place and an array of results.

    Returns all results as an array of type `kind`."""

    def state(at: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), found.alias("found"))

    def one(s: Column, item: Column) -> Column:
        at, more = step(s["at"], item)
        return state(at, F.concat(s["found"], more))

    def many(s: Column, group: Column) -> Column:
        part = F.aggregate(group, state(s["at"], F.array().cast(kind)), one)
        return F.aggregate(F.array(part), s, lambda t, p: state(p["at"], F.concat(t["found"], F.array(p["found"]))))

    return F.flatten(F.aggregate(grouped(items), state(start, F.array().cast(f"array<{kind}>")), many)["found"])


def spans(text: Column, kind: str, pattern: str | Column) -> Column:
    """All matches with their places in characters, from the texts between them."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, F.lit(pattern), F.lit(-1))

    def add(at: Column, pair: Column) -> tuple[Column, Column]:
        begin = at + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        return end, F.array(F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value")))

    pairs = F.arrays_zip(gaps.alias("gap"), values.alias("value"))
    return collected(F.filter(pairs, lambda p: p["value"].isNotNull()), F.lit(0).cast("bigint"), add, SPAN)


def entities(text: Column) -> Column:
    """Valid identifiers of all kinds, by kind and then by place."""
    found = []
    for kind in KINDS:
        valid = F.filter(spans(text, kind, PATTERNS[kind]), _validity(kind))
        held = F.contains(text, F.lit(HINTS[kind])) & F.regexp_like(text, F.lit(PATTERNS[kind]))
        found.append(F.when(held, valid).otherwise(F.array().cast(SPAN)))
    return F.concat(*found)


def written_spans(column: Column) -> Column:
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def ranges(found: Column) -> Column:
    """Groups of entities, each with the places where its first one starts and its last one ends."""

    def reach(group: Column) -> Column:
        start, end = F.array_min(F.transform(group, lambda e: e["start"])), F.array_max(F.transform(group, lambda e: e["end"]))
        return F.struct(start.alias("start"), end.alias("end"), group.alias("own"))

    return F.transform(grouped(found), reach)


def _meets(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def outside(words: Column, groups: Column) -> Column:
    """The words that overlap no entity. Groups of entities that lie elsewhere are passed over as a whole."""
    return F.filter(words, lambda w: ~F.exists(groups, lambda g: _meets(g, w) & F.exists(g["own"], lambda e: _meets(e, w))))


def nearby_terms(text: Column, found: Column, reach: int) -> Column:
    """Whole words within `reach` characters of an entity, each with a hash of the entity."""

    def around(e: Column, part: Column) -> Column:
        """The words of a part of the text, before and after an entity in it."""
        begin = F.greatest(F.lit(0), e["start"] - reach)
        before = F.substr(part["text"], begin - part["at"] + 1, e["start"] - begin)
        after = F.substr(part["text"], e["end"] - part["at"] + 1, F.lit(reach))
        left = F.filter(spans(before, "term", TERM), lambda w: (begin == 0) | (w["start"] > 0))
        right = F.filter(spans(after, "term", TERM), lambda w: (w["end"] < reach))

        def placed(words: Column, offset: Column) -> Column:
            return F.transform(
                words,
                lambda w: F.struct(
                    F.sha1(e["value"]).alias("entity"),
                    F.lower(w["value"]).alias("term"),
                    (w["start"] + offset).alias("start"),
                    (w["end"] + offset).alias("end"),
                ),
            )

        return F.concat(placed(left, begin), placed(right, e["end"]))

    def of_group(group: Column, groups: Column) -> Column:
        """Only the text around a group and the entities in it matter to the group."""
        begin = F.greatest(F.lit(0), group["start"] - reach)
        space = F.struct(begin.alias("start"), (group["end"] + reach).alias("end"))
        own = F.substr(text, begin + 1, group["end"] + reach - begin)
        part = F.struct(begin.alias("at"), own.alias("text"), F.filter(groups, lambda g: _meets(g, space)).alias("near"))

        def terms(p: Column) -> Column:
            return outside(F.flatten(F.transform(group["own"], lambda e: around(e, p))), p["near"])

        return F.array_distinct(F.transform(bound(part, terms), lambda w: F.struct(w["entity"].alias("entity"), w["term"].alias("term"))))

    return F.array_distinct(F.flatten(bound(ranges(found), lambda groups: F.transform(groups, lambda g: of_group(g, groups)))))


def revealing_terms(found: DataFrame, share: float, chance: float) -> DataFrame:
    """Each `term` whose mutual information with an entity reaches `share` of the entity's information.

    Probabilities are shares of all texts. If term and entity were independent, they would meet in as many
    texts with a probability of at most `chance` (Chernoff's bound). A single meeting can be enough when
    both are rare among many texts."""
    near = found.select(F.explode("near_").alias("n")).select("n.entity", "n.term")
    pairs = written(near.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both_")), "pii-pairs")
    if pairs.isEmpty():
        return pairs.select("term")
    entity = found.select(F.explode(F.array_distinct(F.transform("entities_", lambda e: F.sha1(e["value"])))).alias("entity"))
    entity = entity.groupBy("entity").agg(F.count(F.lit(1)).alias("e_"))
    words = found.select(F.explode(F.array_distinct(F.transform(F.split("text_", BETWEEN), lambda w: F.lower(w)))).alias("term"))
    term = words.groupBy("term").agg(F.count(F.lit(1)).alias("t_"))
    total = F.lit(float(found.count()))
    expected = F.col("e_") * F.col("t_") / total
    told, own = F.log2(F.col("both_") / expected), F.log2(total / F.col("e_"))
    evidence = F.col("both_") * (F.log(F.col("both_") / expected) - 1) + expected
    joined = pairs.join(entity, "entity").join(term, "term")
    return joined.where((own > 0) & (told >= own * share) & (evidence >= -math.log(chance))).select("term").distinct()


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    columns: tuple[str, ...] = ("doc_id",),
    reach: int = 60,
    share: float = 0.9,
    chance: float = 0.01,
) -> DataFrame:
    """The named columns of every row, `entities` (identifiers by kind, then place) and `terms` (words
    that reveal one of any text, by place). Places are in characters, the end exclusive.

    A null or empty text has none. Repeated rows get the same spans each."""
    own = [docs[c].alias(f"c{i}_") for i, c in enumerate(columns) if c != text]
    body = F.coalesce("text_", F.lit(""))
    base = docs.select(*own, docs[text].alias("text_")).withColumn("entities_", entities(body))
    near = F.when(F.size("entities_") > 0, nearby_terms(body, F.col("entities_"), reach))
    found = written(base.withColumn("near_", near).withColumn("row_", F.monotonically_increasing_id()), "pii")
    words = found.select("row_", F.explode(F.array_distinct(F.split("text_", BETWEEN))).alias("word"))
    words = words.where(F.length("word") > 1).withColumn("term", F.lower("word"))
    risky = written(revealing_terms(found, share, chance), "pii-terms")
    hit = words.join(risky, "term").groupBy("row_").agg(F.array_join(F.collect_set("word"), "|").alias("words_"))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), "words_", F.lit(r")(?![\p{L}\p{N}])"))
    free = bound(ranges(F.col("entities_")), lambda groups: outside(spans(body, "term", pattern), groups))
    places = F.transform(free, lambda w: w.withField("value", F.lower(w["value"])))
    terms = F.when(F.col("words_").isNotNull(), places)
    return found.join(hit, "row_", "left").select(
        *[F.col("text_" if c == text else f"c{i}_").alias(c) for i, c in enumerate(columns)],
        F.col("entities_").alias("entities"),
        F.coalesce(terms, F.array().cast(SPAN)).alias("terms"),
    )


def masked(text: Column, found: Column) -> Column:
    """The text with each span generalised to its kind, as [EMAIL]; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def place(s: Column, at: Column) -> tuple[Column, Column]:
        span = F.struct(at.alias("after"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
        free = s["start"] >= at
        return F.when(free, s["end"]).otherwise(at), F.when(free, F.array(span)).otherwise(F.array().cast(CUT))

    def label(cut: Column, text_: Column, begin: Column) -> Column:
        gap = F.substr(text_, cut["after"] - begin + 1, cut["start"] - cut["after"])
        return F.concat(gap, F.lit("["), F.upper(cut["kind"]), F.lit("]"))

    def replaced(group: Column) -> Column:
        """The text of a group of spans, cut from the whole text once."""
        begin, end = group[0]["after"], F.element_at(group, -1)["end"]
        own = F.struct(begin.alias("at"), F.substr(text, begin + 1, end - begin).alias("text"))
        return bound(own, lambda o: F.array_join(F.transform(group, lambda c: label(c, o["text"], o["at"])), ""))

    def whole(cuts: Column) -> Column:
        rest = F.substr(text, F.element_at(cuts, -1)["end"] + 1, F.lit(2**31 - 1))
        return F.concat(F.array_join(F.transform(grouped(cuts), replaced), ""), rest)

    cuts = collected(ordered, F.lit(0).cast("bigint"), lambda at, s: place(s, at), CUT)
    return F.when(F.size(found) > 0, bound(cuts, whole)).otherwise(text)
