"""Finds secrets in texts: by their form, and by the entropy of strings that have none.

Three patterns find assignments to names such as ``password``, access keys and
long hexadecimal numbers. Other secrets show by their randomness: a window of
``WINDOW`` characters slides over every long string of letters and digits, and a
string is reported if the Shannon entropy of some window is high for the class of
its characters. A step of the window changes the counts of two characters, the one
that enters and the one that leaves, and only their terms of the entropy.

Urls, mail addresses, identifiers made of words and UUIDs look random by this
measure too and are on an allow-list. All of it is SQL functions within the row:
nothing is shuffled, and a text is judged where it is read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of spans in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_NUMBER = "[0-9a-f]{24,}"
ASSIGNED_CHARS = 6

WINDOW = 20
# Bits a character needs: random hexadecimal digits reach about 3.4, random letters and digits about 4.
HEX_BITS = 3.0
MIXED_BITS = 3.7
# Urls and mail addresses are matched whole, so that no part of them is a candidate.
CANDIDATE = (r"(?<![A-Za-z0-9+/=_-])(?:[A-Za-z]{2,10}://[^\x20\x09-\x0D]++|[A-Za-z0-9_.+-]{1,64}+@[A-Za-z0-9.-]++"
             rf"|[A-Za-z0-9+/=_-]{{{WINDOW},}}+)")
ALLOWED = (
    "[:@]",  # urls and mail addresses
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    "^(?:[A-Z]?[a-z]{2,}+|[A-Z][a-z]|[A-Z]{2,}+|[0-9]{1,4}+|[_-])++$",  # words and short numbers, as in identifiers
    "(?i)example|placeholder|x{8}",  # stand-ins
)
HITS_A_LIST = 1024


def located(text: Column, pattern: str, keep=lambda value: F.lit(True)) -> Column:
    """The pattern's matches in ``text`` that pass ``keep``, in order: ``start`` and ``end`` (exclusive) in
    characters, and ``value``.

    Positions are running sums over the pieces between matches. Hits are gathered in
    lists of ``HITS_A_LIST``, because appending copies a list.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.when(F.size(values) > 0, F.split(text, pattern, -1))
    pairs = F.zip_with(values, F.slice(pieces, F.lit(1), F.size(values)),
                       lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))
    hit = "struct<start:int,end:int,value:string>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{hit}>>").alias("full"),
                     F.array().cast(f"array<{hit}>").alias("open"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        found = F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))
        full = F.size(state["open"]) >= HITS_A_LIST
        return F.struct(
            end.alias("at"),
            F.when(full, F.concat(state["full"], F.array(state["open"]))).otherwise(state["full"]).alias("full"),
            F.when(~keep(pair["value"]), state["open"]).when(full, found)
            .otherwise(F.concat(state["open"], found)).alias("open"))

    def close(state: Column) -> Column:
        return F.flatten(F.concat(state["full"], F.array(state["open"])))

    return F.coalesce(F.aggregate(pairs, begin, step, close), F.array().cast(f"array<{hit}>"))


def looks_random(value: Column, window: int = WINDOW) -> Column:
    """Whether some window of ``value`` has the entropy of a random string.

    A window counts if it has both letters and digits, and no separator (``-``,
    ``_``, ``/``). Hexadecimal ones need ``HEX_BITS``, others ``MIXED_BITS``.
    """
    # For a count c the entropy holds c * log2(c); these are the steps from c - 1 to c.
    terms = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    gains = F.array(*[F.lit(b - a) for a, b in zip([0.0, *terms], terms)])
    chars = F.split(value, "")

    def classes(char: Column) -> dict[str, Column]:
        """1 for each class that the character is in."""
        return {"digits": char.rlike("[0-9]").cast("int"), "letters": char.rlike("[A-Za-z]").cast("int"),
                "beyond_hex": char.rlike("[^0-9A-Fa-f]").cast("int"), "separators": char.rlike("[/_-]").cast("int")}

    names = ("digits", "letters", "beyond_hex", "separators")
    begin = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("sum"), *[F.lit(0).alias(n) for n in names],
                     F.lit(False).alias("random"))

    def step(state: Column, char: Column) -> Column:
        at = state["at"]
        before = F.slice(chars, F.greatest(at - window, F.lit(0)) + 1, F.least(at, F.lit(window)))
        leaves = F.when(at >= window, F.get(chars, at - window))
        lost = F.when(leaves.isNotNull(), F.size(F.filter(before, lambda c: c == leaves))).otherwise(0)
        count = F.size(F.filter(before, lambda c: c == char)) + F.when(leaves == char, 0).otherwise(1)
        total = state["sum"] - F.get(gains, lost) + F.get(gains, count)
        enters, left = classes(char), classes(leaves)
        now = {n: state[n] + enters[n] - F.coalesce(left[n], F.lit(0)) for n in names}
        bits = math.log2(window) - total / window
        high = bits >= F.when(now["beyond_hex"] == 0, HEX_BITS).otherwise(MIXED_BITS)
        random = (at >= window - 1) & (now["digits"] > 0) & (now["letters"] > 0) & (now["separators"] == 0) & high
        return F.struct((at + 1).alias("at"), total.alias("sum"), *[now[n].alias(n) for n in names],
                        (state["random"] | random).alias("random"))

    return F.aggregate(chars, begin, step, lambda state: state["random"])


def find_secrets(docs: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: ``kind``, ``start`` and ``end`` (exclusive, in characters) of every secret,
    by start and then in the order of ``KINDS``.

    * ``assign``: a name for secrets, a colon or equals sign, and a value of six characters or more;
    * ``access``: an access key id of 20 characters or more;
    * ``hex``: 24 lower-case hexadecimal digits or more;
    * ``entropy``: a string that looks random and matches no pattern of ``allowed``.

    Matches of one kind don't overlap, those of different kinds may. A null or empty
    text has none. A column of ``docs`` named ``secrets`` is replaced; rows and
    other columns stay as they are.
    """
    value = F.coalesce(F.col(text), F.lit(""))

    def assigned(found: Column) -> Column:
        return F.length(F.regexp_extract(found, ASSIGNMENT, 2)) >= ASSIGNED_CHARS

    def random(found: Column) -> Column:
        listed = F.lit(False)
        for pattern in allowed:
            listed = listed | found.rlike(pattern)
        return F.when(listed, False).otherwise(looks_random(found))

    spans = [located(value, ASSIGNMENT, assigned), located(value, ACCESS_KEY), located(value, HEX_NUMBER),
             located(value, CANDIDATE, random)]

    def ranked(rank: int):
        return lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"))

    found = F.concat(*[F.transform(hits, ranked(rank)) for rank, hits in enumerate(spans)])
    kinds = F.array(*map(F.lit, KINDS))
    return docs.withColumn("secrets", F.transform(F.sort_array(found), lambda x: F.struct(
        F.get(kinds, x["rank"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))))
