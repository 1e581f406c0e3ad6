"""Secrets in texts: known credential forms and strings that look random.

Everything runs as column expressions.  Known forms are regular expressions.  Beyond
them, every long unbroken string is a candidate: a window slides over it and keeps the
Shannon entropy of its characters, for hexadecimal strings, for letters of one case with
digits and for mixed ones against a bound of their own.  Each step updates the counts of the one character that enters
and the one that leaves.  Strings on the allow-list, and those that a known form
already covers, aren't reported again.  URLs, paths and names are long strings too, so one
with separators must hold an unbroken part that mixes letters of both cases with digits and
doesn't read as words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posmart.llm.tables import once

WINDOW = 20


@dataclass(frozen=True)
class Form:
    """A known form: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Form("access", r"AKIA[A-Z0-9]+", 0, 16),
    Form("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Character classes of candidate strings with the entropy, in bits, that one window must
# reach, and the bound for strings with digits and letters of both cases.  Of random strings
# of 20 characters about 1 % stay below the bounds for letters with digits (3 % for
# hexadecimal ones).  Letters of one case need a digit before a letter, so that long words,
# also with a number at their end, are none.
CLASSES = (
    (r"[0-9A-Fa-f]{20,}", 3.0, 3.0),
    (r"(?<![A-Za-z0-9])(?:(?=[a-z]*+[0-9]++[a-z])[a-z0-9]{20,}+|(?=[A-Z]*+[0-9]++[A-Z])[A-Z0-9]{20,}+)(?![A-Za-z0-9])", 3.4, 3.4),
    (r"[A-Za-z0-9+/_=-]{20,}", 3.85, 3.64),
)
# What a string of mixed characters must hold: a part of 12 or more letters and digits with
# both cases and a digit, which isn't made of words (three letters or more, with short ones,
# capitals and numbers between them).  In the descriptions of 113 public packages, all that
# passed this and the bound were real tokens.
MIXED_PART = (r"(?<![A-Za-z0-9])(?=[a-z0-9]*+[A-Z])(?=[A-Z0-9]*+[a-z])(?=[A-Za-z]*+[0-9])"
              r"(?!(?:[A-Z]*[a-z]{3,}+|[A-Z][a-z]{2}|[A-Z][a-z](?=[A-Z][a-z]{2})|[A-Z]++(?![a-z])|"
              r"[0-9]++(?:(?:st|nd|rd|th|x|d|v)(?![a-z]))?+)++(?![A-Za-z0-9]))[A-Za-z0-9]{12}")
# Strings that look random but are public: placeholders, alphabets and digits in order.
ALLOWED = r"(?i)example|placeholder|changeme|x{6}|0123456789|abcdefghij|qwertyuiop"

_SPAN = "struct<start:int,end:int,value:string>"


def spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern from left to right, with code-point positions."""
    # Matches and the text between them alternate, so positions are running lengths.
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        return once(start, lambda s: once(s + F.length(pair["found"]), lambda e: F.struct(
            e.alias("at"), F.concat(state["out"], F.array(F.struct(
                s.alias("start"), e.alias("end"), pair["found"].alias("value")))).alias("out"))))

    none = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{_SPAN}>)").alias("out"))
    pairs = once(found, lambda f: F.arrays_zip(f.alias("found"), F.slice(between, 1, F.size(f)).alias("between")))
    return F.when(text.rlike(pattern), F.aggregate(pairs, none, add)["out"]).otherwise(none["out"])


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, of any ``window`` characters in a row of an
    ASCII string; 0 if it is shorter."""
    # A count c is held as the character with code 65 + c at its character's place.
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])

    def count(state: Column, at: Column, by: int) -> Column:
        place = F.ascii(F.substring(value, at, F.lit(1))) + 1
        return once(place, lambda p: once(F.ascii(F.substring(state["counts"], p, F.lit(1))) - 65, lambda c: F.struct(
            F.overlay(state["counts"], F.char(c + 65 + by), p, F.lit(1)).alias("counts"),
            (state["sum"] + F.get(weight, c + by) - F.get(weight, c)).alias("sum"), state["least"].alias("least"))))

    def step(state: Column, at: Column) -> Column:
        left = F.when(at > window, count(state, at - window, -1)).otherwise(state)
        return once(once(left, lambda s: count(s, at, 1)), lambda s: F.struct(
            s["counts"].alias("counts"), s["sum"].alias("sum"),
            F.when(at >= window, F.least(s["least"], s["sum"])).otherwise(s["least"]).alias("least")))

    # Entropy is log2(window) less the sum of c * log2(c) over the window's counts, by window.
    full = window * math.log2(window)
    start = F.struct(F.lit("A" * 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(full).alias("least"))
    return (full - F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(value), F.lit(1))), start, step)["least"]) / window


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """``id`` and ``spans`` for every document: an array of ``start``, ``rank``, ``kind``
    and ``end`` in order of position, then of ``FORMS``.

    Positions count code points and ``end`` is exclusive.  Matches of a form are the
    leftmost ones that don't overlap; kind ``random`` marks strings found by their entropy.
    NULL and empty texts have no spans.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def named(found: Column, rank: int, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     F.lit(kind).alias("kind"), s["end"].alias("end")))

    def known_form(rank: int, form: Form) -> Column:
        return named(F.filter(spans(text, form.pattern), lambda s: F.length(
            F.regexp_extract(s["value"], form.pattern, form.group)) >= form.least), rank, form.kind)

    def random_strings(pattern: str, bound: float, varied: float) -> Column:
        part = MIXED_PART if pattern == CLASSES[-1][0] else "."

        def least(value: Column) -> Column:
            return F.when(value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]"), varied).otherwise(bound)

        return F.filter(spans(text, pattern), lambda s: ~s["value"].rlike(allowed) & s["value"].rlike(part) & (window_entropy(s["value"]) >= least(s["value"])))

    known = [known_form(rank, form) for rank, form in enumerate(FORMS)]
    random = [random_strings(*c) for c in CLASSES]

    def apart(found: Column, others: Column) -> Column:
        return F.filter(found, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))

    names = ("hex", "single", "mixed")
    rows = docs.select(F.col(id_column).alias("id"), F.concat(*known).alias("known"), *[r.alias(n) for r, n in zip(random, names, strict=True)])
    others = []
    for k, name in enumerate(names):
        left = apart(F.col(name), F.col("known"))
        for before in names[:k]:
            left = apart(left, F.col(before))
        others.append(named(left, len(FORMS), "random"))
    return rows.select("id", F.array_sort(F.concat("known", *others)).alias("spans"))


def digest(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_column: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """``docs`` with every secret in its text replaced by ``[secret]``; other text, NULLs
    and all other columns stay as they are."""
    columns = docs.columns
    held = docs.select(F.struct(*columns).alias("row"), F.col(text_column).alias("text"))
    found = find_secrets(held, "row", "text", allowed)
    text = F.col("id")[text_column]

    def cut(state: Column, span: Column) -> Column:
        # Overlapping spans are one gap.
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.lit("[secret]")).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], before, mark).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = once(F.aggregate("spans", start, cut), lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.select(*[(F.when(F.size("spans") > 0, clean).otherwise(text) if c == text_column else F.col("id")[c]).alias(c)
                          for c in columns])
