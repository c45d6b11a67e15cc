"""Find and mask personal data and secrets in texts.

Four kinds are found by their format alone: email addresses, IPv4 addresses, payment card
numbers and phone numbers.  Beyond these, generous patterns propose further spans, long numbers
and long tokens, which may overlap the others.  Boosted trees judge each proposal by its format
and by the words before it, and a threshold set over all proposals selects those to mask.
Proposals that begin like an access key, or follow a word such as "password" and an equals sign
or colon, are always masked, however rare they are.

The trees learn from the corpus itself.  These proposals and those that overlap one of the four
kinds are examples of private data, others are not; the trees see only shape and context, and so also find secrets that
lack these signs.  Every text is searched twice: first for examples, of which only the number of
each format is kept, then for the spans.

The search is a Spark expression over one row: no shuffle, no Python.  Positions count
characters from 0 and ends are exclusive.  Null texts count as empty.  All columns of the input
are kept; ``spans`` replaces a column of this name.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.groups import staged
from sitepulse.llm.words import whole

# Possessive quantifiers and the checks before a match keep the search linear on long runs.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

NUMBER = r"(?<![0-9])[0-9][0-9 ().,/-]{5,}[0-9]"
RUN = "[A-Za-z0-9_+/-]"
TOKEN = rf"(?<!{RUN})(?:(?=[A-Za-z_+/-]*+[0-9]){RUN}{{12,}}+|{RUN}{{24,}}+)"

#: The order of kinds that begin at the same place.
KINDS = ["email", "ip", "card", "phone", "number", "secret"]
NAMED = r"""(?i)(?:pass(?:word|wd)?|pwd|secret|token|key)["' ]*[=:]["' ]*$"""
KNOWN = "^(?:AKIA|ASIA|ghp_|sk-|xox)"

TREES, DEPTH, PRECISION = 8, 3, 0.99
SPAN = "struct<start:int,end:int,text:string,before:string>"
SPANS = f"array<{SPAN}>"
BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often, or in whatever loop, it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def scan(items: Column, first: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a value that is carried along: ``step`` takes it and an item, and
    gives the next value and an output of type ``kind``.  Returns all outputs.

    Appending copies an array, so outputs gather in blocks, which keeps the time in proportion.
    """

    def cut(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(found) - 1, F.lit(0)), F.lit(BLOCK))
        return F.transform(starts, lambda i: F.slice(found, i + 1, BLOCK))

    def add(state: Column, item: Column) -> Column:
        value, output = step(state["value"], item)
        return F.struct(value.alias("value"), F.array_append(state["out"], output).alias("out"))

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["value"].alias("value"), F.array().cast(f"array<{kind}>").alias("out"))
        return once(F.aggregate(block, start, add), lambda d: F.struct(d["value"].alias("value"), F.array_append(state["out"], d["out"]).alias("out")))

    start = F.struct(first.alias("value"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return F.aggregate(once(items, cut), start, add_block, lambda state: F.flatten(state["out"]))


def matches(text: str, pattern: str) -> Column:
    """The matches of ``pattern`` in column ``text``: start, end, text and up to 24 characters before it."""
    gaps, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def place(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        return end, F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("text"), F.right(pair["gap"], F.lit(24)).alias("before"))

    placed = F.when(F.size(found) > 0, scan(pairs, F.lit(0), place, SPAN)).otherwise(F.array().cast(SPANS))
    return F.filter(placed, lambda s: s["text"].isNotNull())  # no match follows the last gap


def beside(base: Column, proposed: Column) -> Column:
    """Each proposed ``span`` with whether a base span covers it (``covered``) or has a part in common with it (``overlaps``)."""

    def events(spans: Column, new: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(new).alias("new"), s["end"].alias("end"), s.alias("span")))

    def reach(furthest: Column, e: Column) -> tuple[Column, Column]:
        return F.when(e["new"], furthest).otherwise(F.greatest(furthest, e["end"])), F.struct(e.alias("e"), furthest.alias("reach"))

    def judge(nearest: Column, x: Column) -> tuple[Column, Column]:
        e = x["e"]
        overlaps = (x["reach"] > e["start"]) | (nearest < e["end"])
        out = F.struct(e["span"].alias("span"), (x["reach"] >= e["end"]).alias("covered"), overlaps.alias("overlaps"), e["new"].alias("new"))
        return F.when(e["new"], nearest).otherwise(e["start"]), out

    event = f"struct<start:int,new:boolean,end:int,span:{SPAN}>"
    judged = f"struct<span:{SPAN},covered:boolean,overlaps:boolean,new:boolean>"
    in_order = F.sort_array(F.concat(events(base, False), events(proposed, True)))
    reached = scan(in_order, F.lit(0), reach, f"struct<e:{event},reach:int>")
    found = F.filter(scan(F.reverse(reached), F.lit(2**31 - 1), judge, judged), lambda j: j["new"])
    return F.when(F.size(proposed) > 0, found).otherwise(F.array().cast(f"array<{judged}>"))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def with_matches(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the four kinds in ``__email`` to ``__phone`` and proposals in ``__number`` and ``__secret``."""
    none = F.array().cast(SPANS)
    docs = docs.withColumn("__text", whole(text)).withColumn("__digits", F.col("__text").rlike("[0-9]"))

    def when(test: Column, pattern: str) -> Column:
        return F.when(test, matches("__text", pattern)).otherwise(none)

    def all_digits(low: int, high: int):
        return lambda s: F.length(digits(s["text"])).between(low, high)

    dotted = F.col("__text").rlike(r"[0-9]\.[0-9]")
    return docs.withColumns(
        {
            "__email": when(F.contains("__text", F.lit("@")), EMAIL),
            "__ip": F.filter(when(dotted, IP), lambda s: s["text"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
            "__card": F.filter(F.filter(when(F.col("__digits"), CARD), all_digits(12, 19)), lambda s: F.call_function("luhn_check", digits(s["text"]))),
            "__phone": F.filter(when(F.contains("__text", F.lit("+")), PHONE), all_digits(9, 15)),
            "__number": when(F.col("__digits"), NUMBER),
            "__secret": when(F.lit(True), TOKEN),
        }
    ).drop("__digits")


def plain_secret(span: Column) -> Column:
    """Whether a proposal begins like an access key or is named as a secret by the words before it."""
    return span["before"].rlike(NAMED) | span["text"].rlike(KNOWN)


def features(span: Column, secret: bool) -> list[Column]:
    """Numbers that tell a proposal's format and context."""
    text, before = span["text"], span["before"]
    size = F.length(text)

    def share(others: str) -> Column:
        return F.length(F.regexp_replace(text, others, "")) / size

    named = before.rlike(r"""[=:]["' ]*$""").cast("double")
    return [F.lit(float(secret)), size.cast("double"), share("[^0-9]+"), share("[^A-Z]+"), share("[^a-z]+"), share("[^ ().,/_+-]+"), named]


def examples(found: DataFrame) -> DataFrame:
    """The proposals of all texts: how many (``weight``) have the same ``features`` and ``label``."""
    base = F.concat("__email", "__ip", "__card", "__phone")
    rows = found.select(F.explode(F.concat(tagged(beside(base, F.col("__number")), 0), tagged(beside(base, F.col("__secret")), 1))).alias("p"))
    span = F.col("p.span")
    label = F.col("p.overlaps") | plain_secret(span)
    both = F.when(F.col("p.secret") == 1, F.array(*features(span, True))).otherwise(F.array(*features(span, False)))
    return rows.groupBy(both.alias("features"), label.cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))


def tagged(judged: Column, secret: int) -> Column:
    return F.transform(judged, lambda j: F.struct(F.lit(secret).alias("secret"), j["span"].alias("span"), j["overlaps"].alias("overlaps")))


def tree_value(node, x: Column) -> Column:
    if not node.subtreeDepth():
        return F.lit(float(node.prediction()))
    test = F.get(x, F.lit(node.split().featureIndex())) <= float(node.split().threshold())
    return F.when(test, tree_value(node.leftChild(), x)).otherwise(tree_value(node.rightChild(), x))


def fit(found: DataFrame):
    """A function from a column of features to whether the span is private data."""
    known = staged(examples(found), "examples")
    rows, labels = known.agg(F.count("*"), F.count_distinct("label")).first()
    if labels < 2:
        return lambda x: F.lit(False)
    # With fewer bins than the root of the number of rows, places to split at would come from a part of the rows.
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=max(32, math.isqrt(rows) + 1), stepSize=0.3, seed=1, weightCol="weight", checkpointInterval=-1)
    model = trees.fit(known.withColumn("features", array_to_vector("features")))
    roots = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]

    def value(x: Column) -> Column:
        return sum((tree_value(root, x) * float(w) for w, root in roots), F.lit(0.0))

    # The lowest value from which on nearly all proposals are private data.
    sums = F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")
    steps = known.groupBy(F.round(value(F.col("features")), 3).alias("v")).agg(*sums).orderBy(F.desc("v")).collect()
    threshold, right, total = float("inf"), 0.0, 0
    for row in steps:  # a few hundred: one for each combination of leaves
        right, total = right + row["right"], total + row["n"]
        if right >= PRECISION * total:
            threshold = row["v"] - 0.0005
    return lambda x: value(x) >= threshold


def find(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: kind, start and end of all that was found, by start and then kind."""
    private = fit(with_matches(docs.select(text), text))
    found = with_matches(docs.drop("spans") if text != "spans" else docs, text)

    def kept(column: str, secret: bool) -> Column:
        base = F.concat("__email", "__ip", "__card", "__phone")
        judged = F.transform(column, lambda s: F.struct(s.alias("s"), F.array(*features(s, secret)).alias("x")))
        new = F.filter(judged, lambda j: plain_secret(j["s"]) | private(j["x"]))
        # A proposal that a base span covers adds nothing.
        return F.transform(F.filter(beside(base, F.transform(new, lambda j: j["s"])), lambda j: ~j["covered"]), lambda j: j["span"])

    columns = {"__number": kept("__number", False), "__secret": kept("__secret", True)}
    ordered = [numbered(kind, n) for n, kind in enumerate(KINDS)]
    result = found.withColumns(columns).withColumn("__spans", F.sort_array(F.concat(*ordered)))
    named = F.transform("__spans", lambda s: F.struct(F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return result.withColumn("spans", named).drop("__text", "__spans", *(f"__{k}" for k in KINDS))


def numbered(kind: str, n: int) -> Column:
    return F.transform(f"__{kind}", lambda s: F.struct(s["start"].alias("start"), F.lit(n).alias("kind"), s["end"].alias("end")))


def mask(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind in angle brackets; overlapping spans become one."""

    def merge(at: Column, span: Column) -> tuple[Column, Column]:
        piece = F.struct(at.alias("from"), span["start"].alias("to"), F.concat(F.lit("<"), span["kind"], F.lit(">")).alias("tag"))
        return F.greatest(at, span["end"]), piece

    # What stands between the spans.  A span that begins within another one is part of it.
    pieces = F.filter(scan(F.col("spans"), F.lit(0), merge, "struct<from:int,to:int,tag:string>"), lambda p: p["to"] >= p["from"])

    def join(block: Column) -> Column:
        """The text up to the block's last span; it is cut out first, since finding a place in a text takes time by its length."""
        first = F.get(block, F.lit(0))["from"]
        passage = F.substring(F.col(text), first + 1, F.element_at(block, -1)["to"] - first)
        return once(passage, lambda t: F.array_join(F.transform(block, lambda p: F.concat(F.substring(t, p["from"] - first + 1, p["to"] - p["from"]), p["tag"])), ""))

    found = find(docs, text=text).withColumn("__pieces", F.when(F.size("spans") > 0, pieces))
    blocks = F.transform(F.sequence(F.lit(0), F.size("__pieces") - 1, F.lit(BLOCK)), lambda i: F.slice("__pieces", i + 1, BLOCK))
    rest = F.substring(F.col(text), F.array_max(F.transform("spans", lambda s: s["end"])) + 1, F.length(text))
    masked = F.concat(F.array_join(F.transform(blocks, join), ""), rest)
    return found.withColumn(text, F.when(F.size("spans") > 0, masked).otherwise(F.col(text))).select(*docs.columns)
