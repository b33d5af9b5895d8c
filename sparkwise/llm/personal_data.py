"""Personal data in texts: patterns, weak labelers and a span classifier.

Everything that touches documents is a column expression. The driver only
handles counts of vote patterns, of which there is a fixed number.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwise.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

# What a kind must look like. A match starts where a run of its characters
# starts or the match before it ended, which is where a search from the left
# would find it, and gives nothing back, so long runs cost one pass.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What it may look like besides; the labelers decide on these.
LOOSE = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9._%+-]{1,64}+\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}+(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]{1,63}+){1,4}+",
    "card": r"(?<![A-Za-z0-9.+-])3[0-9]{3}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![A-Za-z0-9-])",
    "phone": r"(?<![A-Za-z0-9.+-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![A-Za-z0-9-])",
}
HINT = {"email": r"@|\(at\)|\[at\]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]", "phone": r"[0-9]"}

# Gazetteers: how values of a kind usually begin or end, and words that announce them.
KNOWN_VALUES = {
    "email": r"(?i)(?:\.|dot\)\x20?|dot\]\x20?)(?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|us|ca|nl|ch|at|pl|jp|cn|in|br|ru)$",
    "ip": r"^(?!0|127\.|22[4-9]\.|23[0-9]\.|24[0-9]\.|25[0-5]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
}
ANNOUNCED = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|address|reach)\b",
    "ip": r"(?i)\b(?:ip|server|host|address|client|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|contact)\b",
}
BEFORE = 32
CHUNK = 256
SPAN = "struct<kind:int,start:int,end:int,pattern:int,value:int,context:int,shape:int>"
LEAST_PROBABILITY = 0.8
LABELERS = ("pattern", "value", "context")


def _scanned(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], made: str) -> Column:
    """What ``step`` makes of each item, given the state that the items before it left.

    ``step`` returns the next state and a value of type ``made``. Adding to an
    array copies it, so values are gathered in chunks of ``CHUNK``; time grows
    with the number of items and not with its square.
    """
    none = F.array().cast(f"array<{made}>")

    def one(done: Column, item: Column) -> Column:
        after, value = step(done["state"], item)
        return F.struct(after.alias("state"), F.concat(done["made"], F.array(value)).alias("made"))

    def chunk(done: Column, some: Column) -> Column:
        begun = F.struct(done["state"].alias("state"), none.alias("made"))
        return F.aggregate(some, begun, one, lambda ended: F.struct(ended["state"].alias("state"), F.concat(done["chunks"], F.array(ended["made"])).alias("chunks")))

    def chunks(of: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(of), F.lit(1)), F.lit(CHUNK))
        start = F.struct(state.alias("state"), F.array().cast(f"array<array<{made}>>").alias("chunks"))
        return F.aggregate(F.transform(starts, lambda at: F.slice(of, at, CHUNK)), start, chunk, lambda done: F.flatten(done["chunks"]))

    # As the element of an array, the list of items is made once and not once for each chunk.
    return F.element_at(F.transform(F.array(items), chunks), 1)


def _found(text: Column, pattern: str, hint: str) -> Column:
    """``(start, end, value, before)`` of every match, in code points; ``before`` is the text that leads to it."""
    made = "struct<start:int,end:int,value:string,before:string>"
    pairs = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda b, m: F.struct(b.alias("between"), m.alias("match"))
    )

    def step(done: Column, pair: Column) -> tuple[Column, Column]:
        start = done["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        before = F.right(F.concat(done["tail"], pair["between"]), F.lit(BEFORE))
        after = F.struct(end.alias("at"), F.right(F.concat(before, pair["match"]), F.lit(BEFORE)).alias("tail"))
        return after, F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("value"), before.alias("before"))

    # What follows the last match has no match beside it.
    matched = F.filter(pairs, lambda pair: pair["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"))
    return F.when(text.rlike(hint), _scanned(matched, start, step, made)).otherwise(F.array().cast(f"array<{made}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, its own digits added; the sum ends in zero."""
    each = F.split(F.reverse(digits), "")
    valued = F.transform(each, lambda d, at: F.when(at % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(valued, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Checks that a pattern cannot express."""
    digits = _digits(value)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``certain`` and ``added`` spans of every row of ``docs``: arrays of ``(kind, start, end)``.

    ``certain`` are matches of the strict patterns that pass their checks.
    Looser matches beside them are candidates. Three labelers vote on every
    span: its pattern, a gazetteer of values, and the words before it.
    Expectation maximisation estimates how reliable each labeler is for each
    kind; its probabilities train a classifier on votes and shape, which
    picks the candidates to add. Kinds are numbers, in the order of ``KINDS``;
    positions are code points, ends exclusive. Null and empty texts have no
    spans. Repeated rows are judged each on its own. Time grows about in
    proportion to the length of a text, also if it holds many thousands of matches.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    found = rows.select("id", "text", *(_found(F.col("text"), STRICT[k], HINT[k]).alias(f"strict_{k}") for k in KINDS),
                        *(_found(F.col("text"), LOOSE[k], HINT[k]).alias(f"loose_{k}") for k in LOOSE))
    found = found.withColumn("certain", F.concat(*(_certain(k) for k in KINDS)))
    found = stored(found.select("id", "certain", _candidates().alias("candidates")), "spans")
    spans = found.select(F.explode(F.concat("certain", "candidates")).alias("span"))
    counts = spans.groupBy("span.kind", "span.pattern", "span.value", "span.context", "span.shape").count().collect()
    accepted = _accepted([((r["kind"], r["pattern"], r["value"], r["context"], r["shape"]), r["count"]) for r in counts])

    def likely(span: Column) -> Column:
        votes = F.concat_ws("/", *(span[c].cast("string") for c in ("kind", "pattern", "value", "context", "shape")))
        return votes.isin(accepted) if accepted else F.lit(False)

    return found.select("id", F.transform("certain", _place).alias("certain"), F.transform(F.filter("candidates", likely), _place).alias("added"))


def _place(span: Column) -> Column:
    return F.struct(*(span[c].alias(c) for c in ("kind", "start", "end")))


def _certain(kind: str) -> Column:
    return F.transform(F.filter(f"strict_{kind}", lambda s: _holds(kind, s["value"])), lambda s: _judged(kind, s, True))


def _candidates() -> Column:
    """Looser matches that touch no certain span."""
    loose = F.concat(*(F.transform(f"loose_{kind}", lambda s: _judged(kind, s, False)) for kind in LOOSE))
    # By start, certain spans first; then no certain span before may reach into a candidate, and none after may start in it.
    ordered = F.array_sort(F.transform(F.concat(loose, "certain"), lambda s: F.struct(s["start"].alias("start"), (-s["pattern"]).alias("order"), s.alias("span"))))

    def reached(reach: Column, item: Column) -> tuple[Column, Column]:
        span = item["span"]
        free = (span["pattern"] == 0) & (reach <= span["start"])
        return F.when(span["pattern"] == 1, F.greatest(reach, span["end"])).otherwise(reach), F.struct(span.alias("span"), free.alias("free"))

    def entered(following: Column, item: Column) -> tuple[Column, Column]:
        span = item["span"]
        return F.when(span["pattern"] == 1, span["start"]).otherwise(following), F.struct(span.alias("span"), (item["free"] & (following >= span["end"])).alias("free"))

    made = f"struct<span:{SPAN},free:boolean>"
    forward = _scanned(ordered, F.lit(0), reached, made)
    both = _scanned(F.reverse(forward), F.lit(2**31 - 1), entered, made)
    free = F.transform(F.filter(both, lambda s: s["free"]), lambda s: s["span"])
    some = reduce(or_, (F.size(f"loose_{kind}") > 0 for kind in LOOSE))
    return F.when(some, free).otherwise(F.array().cast(f"array<{SPAN}>"))


def _judged(kind: str, span: Column, strict: bool) -> Column:
    """A span with the labelers' votes (1 for, 0 none, -1 against) and its shape."""
    value = F.when(span["value"].rlike(KNOWN_VALUES[kind]), 1).otherwise(-1)
    if kind == "card" and not strict:
        value = F.when(passes_luhn(_digits(span["value"])), value).otherwise(-1)
    return F.struct(
        F.lit(KINDS.index(kind)).alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        F.lit(1 if strict else 0).alias("pattern"),
        value.alias("value"),
        F.when(span["before"].rlike(ANNOUNCED[kind]), 1).otherwise(0).alias("context"),
        F.least(F.floor((span["end"] - span["start"]) / 8), F.lit(4)).cast("int").alias("shape"),
    )


Pattern = tuple[int, int, int, int, int]


def estimate_reliability(counts: list[tuple[Pattern, int]], rounds: int = 50) -> dict[Pattern, float]:
    """Probability that spans with given votes are personal data, by expectation maximisation.

    Labelers are taken as independent given the truth, and one that casts no
    vote says nothing. The start is the share of votes in favour.
    """
    truth = {p: (2 + sum(p[1:4])) / 5 for p, _ in counts}
    for _ in range(rounds):
        total: dict[tuple, float] = defaultdict(lambda: 1.0)
        for pattern, n in counts:
            for real, weight in ((True, truth[pattern]), (False, 1 - truth[pattern])):
                total[pattern[0], real] += n * weight
                for labeler, vote in enumerate(pattern[1:4]):
                    total[pattern[0], real, labeler, vote] += n * weight
        for pattern, _ in counts:
            kind = pattern[0]
            odds = math.log(total[kind, True] / total[kind, False])
            for labeler, vote in enumerate(pattern[1:4]):
                if vote:
                    voted = [total[kind, real, labeler, 1] + total[kind, real, labeler, -1] for real in (True, False)]
                    odds += math.log(total[kind, True, labeler, vote] / voted[0]) - math.log(total[kind, False, labeler, vote] / voted[1])
            truth[pattern] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def _accepted(counts: list[tuple[Pattern, int]]) -> list[str]:
    """Vote and shape patterns that the classifier takes for personal data.

    Naive Bayes over the votes of value and context and the shape, trained on
    the estimated probabilities; the pattern's own vote is left out, so that
    looser matches are judged by what they share with certain ones.
    """
    truth = estimate_reliability(counts)
    features = {2: 3, 3: 3, 4: 5}  # position in the pattern: number of values
    total: dict[tuple, float] = defaultdict(float)
    for pattern, n in counts:
        for real, weight in ((True, truth[pattern]), (False, 1 - truth[pattern])):
            total[real, pattern[0]] += n * weight
            for at in features:
                total[real, pattern[0], at, pattern[at]] += n * weight
    accepted = []
    for pattern, _ in counts:
        kind = pattern[0]
        odds = math.log((total[True, kind] + 1) / (total[False, kind] + 1))
        for at, values in features.items():
            for real, sign in ((True, 1), (False, -1)):
                odds += sign * math.log((total[real, kind, at, pattern[at]] + 1) / (total[real, kind] + values))
        if odds > 0 and truth[pattern] >= LEAST_PROBABILITY:
            accepted.append("/".join(map(str, pattern)))
    return sorted(accepted)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, by kind, start and end, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
