"""Finding licence notices by comparing passages with templates.

Windows as long as a template slide over the words of a text, so line breaks and
what stands around a notice don't matter. A window is compared with the template by the
Dice coefficient of their word bigrams, and must hold the words that tell the
licence from its other versions and variants. All of it is SQL functions on one row at a time.

A coefficient of t needs at least t / (2 - t) of the template's bigrams. Most texts
lack the telling words or that many bigrams, and no window is cut from them. In the others,
each bigram they share with a template says where the notice would begin.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.licence_templates import TEXT_FOLLOWS, all_templates

MIN_DICE = 0.8
MARKS = 64

# Points between digits stay, so that versions 2.0 and 20 differ.
WORD = r"[\p{L}\p{N}]++(?:(?<=\p{N})\.(?=\p{N})[\p{L}\p{N}]++)*+"
GAP = r"[^\p{L}\p{N}]"


def words_of(template: str) -> list[str]:
    return re.findall(r"[^\W_]+(?:(?<=\d)\.(?=\d)[^\W_]+)*", template.lower())


def template_row(licence: str, template: str, min_dice: float) -> tuple[tuple[str, ...], dict]:
    """The words that the template can't do without, and what windows are compared with."""
    head, _, text = template.rpartition(TEXT_FOLLOWS)
    words = words_of(text)
    telling = tuple(f" {' '.join(words_of(x))} " for x in re.findall(r"\{([^}]+)\}", head or text))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    counts = Counter(pairs)
    first = {x: i for i, x in reversed(list(enumerate(pairs)))}
    least = math.ceil(min_dice / (2 - min_dice) * len(counts) - 1e-9)
    # Any window that fits holds one of these at least. Long bigrams are rare elsewhere.
    marks = sorted(counts, key=lambda x: (counts[x] > 1, -len(x), x))[:max(MARKS, len(counts) - least + 1)]
    return telling, {"licence": licence, "words": len(words), "least": least, "pairs": list(counts), "marks": marks,
                     "places": [first[x] for x in marks]}


TABLE = ("array<struct<telling:array<string>,forms:array<struct<licence:string,words:int,least:int,pairs:array<string>,"
         "marks:array<string>,places:array<int>>>>>")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once for each row."""
    return F.transform(F.array(value), use)[0]


def spaced(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def has_all(text: Column, telling: Column) -> Column:
    return F.forall(telling, lambda x: F.contains(text, x))


def fitting_windows(t: Column, telling: Column, words: Column, pairs: Column, min_dice: float) -> Column:
    """The windows of a text that fit template ``t``, those with most bigrams in common first in order."""
    begins = F.transform(pairs, lambda p, i: i - F.get(t["places"], F.array_position(t["marks"], p).cast("int") - 1))
    begins = F.array_distinct(F.filter(begins, lambda b: b.isNotNull()))

    def window(b: Column) -> Column:
        begin, end = F.greatest(b, F.lit(0)), F.least(b + t["words"], F.size(words))
        own = F.array_distinct(F.slice(pairs, begin + 1, end - begin - 1))
        return let(own, lambda own: let(F.size(F.array_intersect(own, t["pairs"])), lambda shared: F.struct(
            (-shared).alias("shared"), (-2.0 * shared / (F.size(own) + F.size(t["pairs"]))).alias("dice"),
            t["licence"].alias("licence"), begin.alias("begin"), end.alias("end"))))

    return F.filter(F.transform(begins, window), lambda w: (-w["dice"] >= min_dice) & has_all(
        spaced(F.slice(words, w["begin"] + 1, w["end"] - w["begin"])), telling))


def without_overlaps(windows: Column) -> Column:
    """The best windows, none of which lies by more than half in a better one."""
    def covered(kept: Column, w: Column) -> Column:
        return F.exists(kept, lambda k: (F.least(k["end"], w["end"]) - F.greatest(k["begin"], w["begin"])) * 2
                        > w["end"] - w["begin"])

    return let(F.array_sort(windows), lambda ws: F.aggregate(
        ws, F.slice(ws, 1, 0), lambda kept, w: F.when(covered(kept, w), kept).otherwise(F.concat(kept, F.array(w)))))


def may_hold(text: Column, groups: list[tuple[str, ...]]) -> Column:
    """Whether a lower-case text has a rare word or two of any group of phrases: a cheap test that rules out most texts."""
    uses = Counter(word for group in groups for word in set(" ".join(group).split()))
    words, phrases = set(), set()
    for group in groups:
        own = set(" ".join(group).split())
        longest = max(own, key=lambda w: (len(w), uses[w], w), default="")
        if len(longest) > 4 or not group:
            if not own & words:
                words.add(longest)
        else:
            phrases.add((GAP + "+").join(map(re.escape, group[0].split()[:2])))
    tests = [F.contains(text, F.lit(w)) for w in sorted(words)]
    if phrases:
        tests.append(text.rlike("|".join(sorted(phrases))))
    return reduce(Column.__or__, tests)


def find_licences(docs: DataFrame, text: str = "text", templates: dict[str, list[str]] | None = None,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """``docs`` with ``licences``: an array of ``licence``, ``dice`` and ``passage``, one for
    each different passage that fits a template, in the order of the text. Of templates that fit the
    same passage, the one with most bigrams in common counts (then the higher coefficient, then the first
    name in the alphabet). Empty for a null text and for a text without notices. A column of
    that name is replaced. ``templates`` has texts by licence, by default those of ``all_templates``.
    """
    groups = defaultdict(list)
    for name, texts in (templates or all_templates()).items():
        for template in dict.fromkeys(texts):
            telling, row = template_row(name, template, min_dice)
            groups[telling].append(row)
    table = F.from_json(F.lit(json.dumps([{"telling": k, "forms": v} for k, v in groups.items()])), TABLE)
    value = F.col(text)
    possible = let(F.lower(value), lambda lower: may_hold(lower, list(groups)))

    def search(words: Column, pairs: Column, pieces: Column) -> Column:
        named = let(spaced(words), lambda plain: F.filter(table, lambda g: has_all(plain, g["telling"])))
        best = without_overlaps(F.flatten(F.flatten(F.transform(named, lambda g: F.transform(
            F.filter(g["forms"], lambda t: F.size(F.array_intersect(pairs, t["pairs"])) >= t["least"]),
            lambda t: fitting_windows(t, g["telling"], words, pairs, min_dice))))))
        in_order = F.array_sort(F.transform(best, lambda w: F.struct(
            w["begin"].alias("begin"), w["end"].alias("end"), w["licence"].alias("licence"), w["dice"].alias("dice"))))
        return F.array_distinct(F.transform(in_order, lambda w: F.struct(
            w["licence"].alias("licence"), (-w["dice"]).alias("dice"),
            F.regexp_replace(F.array_join(F.slice(pieces, w["begin"] + 1, w["end"] - w["begin"]), ""), r"\s+$", "")
            .alias("passage"))))

    def parts(group: int) -> Column:
        return F.regexp_extract_all(value, F.lit(f"({WORD})({GAP}*+)"), F.lit(group))

    found = let(F.transform(parts(1), F.lower), lambda words: let(
        F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                   lambda a, b: F.concat_ws(" ", a, b)),
        lambda pairs: let(parts(0), lambda pieces: search(words, pairs, pieces))))
    return docs.withColumn("licences", F.coalesce(F.when(possible, found), F.array().cast(
        "array<struct<licence:string,dice:double,passage:string>>")))
