"""Personal data in texts: fixed patterns first, then identifiers found by their context."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.llm.staging import slices, staged

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# What could be an identifier: a token with a digit or an at sign, of some length ...
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
# ... or a number written in parts with spaces between them.
_PART = r"\(?[0-9]++(?:[()./-]{1,2}[0-9]++)*+\)?(?!\w)"
_SPACED = re.compile(rf"(?<![\w()./+@-])\+?{_PART}(?:[ \u00a0](?:[/-][ \u00a0])?{_PART})++")
_WORD = re.compile(r"[^\W\d_]+")
_AT = re.compile(r"@|\bat\b", re.IGNORECASE)
_QUAD = re.compile(r"[0-9]{1,3}([._,-])[0-9]{1,3}\1[0-9]{1,3}\1[0-9]{1,3}")
_COLONS = re.compile(r"[0-9A-Fa-f:.]+")
_EDGES = ".,;:!?\"'()[]<>"
# How many characters around a value are searched for its context.
_REACH = 64


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses that do not overlap: found from each at sign, in linear time."""
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL_END.match(text, start - 1):
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            out.append((start, end))
        else:
            end = max(end, at + 1)  # nothing before this sign can be part of a later address
        at = text.find("@", max(at + 1, end))
    return out


def addresses(text: str) -> list[tuple[int, int]]:
    """Groups of four dotted numbers, each at most 255."""
    out = []
    for run in _DOTTED.finditer(text):
        if run.group().count(".") < 3:
            continue
        at, parts = run.start(), run.group().split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            size = sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                out.append((at, at + size))
            at += size + 1
    return out


def cards(text: str) -> list[tuple[int, int]]:
    out = []
    for m in _DIGITS.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(m.span())
    return out


def phones(text: str) -> list[tuple[int, int]]:
    if "+" not in text:
        return []
    return [m.span() for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m.group())) <= 15]


_FINDERS = dict(zip(KINDS, (emails, addresses, cards, phones)))


def possible_kinds(value: str) -> list[str]:
    """The kinds that a value may be of, however it is written: a coarse check of its digits."""
    digits = "".join(_DIGIT.findall(value))
    mostly = 2 * len(digits) >= len(value)
    quad = _QUAD.fullmatch(value)
    fits = {
        "email": _AT.search(value) and _WORD.search(value),
        "ip": (all(int(p) <= 255 for p in value.split(quad.group(1))) if quad
               else ("::" in value or value.count(":") == 7) and _COLONS.fullmatch(value)),
        "card": mostly and 12 <= len(digits) <= 19 and luhn(digits),
        "phone": mostly and 5 <= len(digits) <= 15,
    }
    return [kind for kind in KINDS if fits[kind]]


def _contexts(text: str, start: int, end: int) -> list[str]:
    """The word before a value, the two words before it, and the word after it."""
    before = ["^", "^", *_WORD.findall(text[max(0, start - _REACH):start].lower())]
    after = _WORD.search(text, end, end + _REACH)
    return [f"{before[-1]} _", f"{before[-2]} {before[-1]} _", f"_ {after.group().lower() if after else '$'}"]


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A token without the punctuation around it; brackets that belong to it stay."""
    raw = text[start:end]
    a, b = start + len(raw) - len(raw.lstrip(_EDGES)), start + len(raw.rstrip(_EDGES))
    value = text[a:b]
    if a > start and text[a - 1] == "(" and value.count(")") > value.count("("):
        a -= 1
    if b < end and text[b] == ")" and value.count("(") > value.count(")"):
        b += 1
    return a, b


def _apart(found: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans of `found` that touch none of `taken`; both are sorted."""
    out, at = [], 0
    for a, b in found:
        while at < len(taken) and taken[at][1] <= a:
            at += 1
        if at == len(taken) or taken[at][0] >= b:
            out.append((a, b))
    return out


def scan(text: str) -> tuple[list[tuple], list[tuple]]:
    """Base spans (kind, start, end), and instances (kind or None, value, start, end, contexts, kinds).

    `value` is a digest, so values of any length stay apart.  An instance is a base span, or another token or spaced number that could be
    an identifier of one of `kinds`.
    """
    if not _DIGIT.search(text) and "@" not in text:
        return [], []
    spans = [(kind, a, b) for kind, find in _FINDERS.items() for a, b in find(text)]
    taken = sorted((a, b) for _, a, b in spans)
    numbers = [(a, b) for a, b in _apart([m.span() for m in _SPACED.finditer(text)], taken)
               if possible_kinds(text[a:b])]
    tokens = [_trimmed(text, a, b) for a, b in _apart([m.span() for m in _TOKEN.finditer(text)],
                                                      sorted(taken + numbers))]
    found = []
    for kind, a, b in [*spans, *((None, a, b) for a, b in numbers + tokens if b - a >= 5)]:
        value = text[a:b]
        kinds = possible_kinds(value)
        if kind and kind not in kinds:
            kinds.append(kind)
        if kinds:
            found.append((kind, blake2b(value.encode(), digest_size=16).hexdigest(), a, b, _contexts(text, a, b), kinds))
    return spans, found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3,
                       min_seeds: int = 5, min_confidence: float = 0.8) -> DataFrame:
    """Spans of personal data: (id, base, found), arrays of (kind, start, end) in code points.

    `base` holds e-mail and IP addresses, card and phone numbers by fixed
    patterns.  They are the seeds for `found`: further identifiers of these kinds
    that no pattern describes, such as phone numbers without a country code.

    The words around a value are its contexts, whatever its form; only a coarse
    check, mostly of the number of digits, says which kinds it can be of.
    Contexts and values form a graph that is scored in `rounds`: a context's
    confidence for a kind is the mean score of the different values in it that
    can be of that kind, discounted when they are few.  A value's score is that
    of its best context; seeds stay at 1 for their kind and at 0 for others.
    Contexts need `min_seeds` different values with a score and `min_confidence`
    to count, so one in which most values have an unknown form names none.

    Null and empty texts have no spans; one row comes out per row.
    """
    span = "array<struct<kind:string,start:int,end:int>>"
    seen = ("array<struct<kind:string,value:string,start:int,end:int,"
            "contexts:array<string>,kinds:array<string>>>")
    chosen = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                         F.col(text_col).alias("text"))
    kind_of_id = chosen.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"start": pa.int32(), "end": pa.int32(), "contexts": pa.list_(pa.string()), "kinds": pa.list_(pa.string())}
        struct = lambda *names: pa.list_(pa.struct([(n, types.get(n, pa.string())) for n in names]))
        for part in slices(batches, "text"):
            both = [scan(t) if t else ([], []) for t in part.column("text").to_pylist()]
            base = [[dict(zip(("kind", "start", "end"), s)) for s in b] for b, _ in both]
            names = ("kind", "value", "start", "end", "contexts", "kinds")
            found = [[dict(zip(names, i)) for i in f] for _, f in both]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("id"), pa.array(base, struct("kind", "start", "end")),
                 pa.array(found, struct(*names))], ["row", "id", "base", "seen"])

    scanned = staged(chosen.mapInArrow(run, f"row long, id {kind_of_id}, base {span}, seen {seen}"),
                     "identifier-scan")

    # One row per context, value and kind, however often they meet.
    edges = staged(scanned.select(F.explode("seen").alias("s"))
                   .select("s.value", F.col("s.kind").alias("seed"), "s.contexts", F.explode("s.kinds").alias("kind"))
                   .select("value", "kind", (F.col("seed") == F.col("kind")).cast("double").alias("seed"),
                           F.explode("contexts").alias("context"))
                   .groupBy("context", "kind", "value").agg(F.max("seed").alias("seed")), "context-values")
    scored = edges.withColumn("score", F.coalesce("seed", F.lit(0.0)))
    for left in reversed(range(rounds)):
        contexts = staged(scored.groupBy("context", "kind")
                          .agg((F.sum("score") / (F.count("*") + 1)).alias("confidence"),
                               F.count_if(F.col("score") > 0).alias("scored"))
                          .filter((F.col("scored") >= min_seeds) & (F.col("confidence") >= min_confidence))
                          .drop("scored"), "context-scores")
        if left:
            reached = (edges.filter("seed IS NULL").join(contexts, ["context", "kind"])
                       .groupBy("value", "kind").agg(F.max("confidence").alias("reached")))
            scored = (edges.join(reached, ["value", "kind"], "left")
                      .withColumn("score", F.coalesce("seed", "reached", F.lit(0.0))))

    found = (scanned.select("row", F.explode("seen").alias("s")).filter("s.kind IS NULL")
             .select("row", "s.start", "s.end", "s.contexts", F.explode("s.kinds").alias("kind"))
             .select("row", "start", "end", "kind", F.explode("contexts").alias("context"))
             .join(contexts, ["context", "kind"])
             .groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("found")))
    return (scanned.select("row", "id", "base").join(found, "row", "left")
            .select(F.col("id").alias(id_col), "base",
                    F.coalesce("found", F.expr(f"cast(array() as {span})")).alias("found")))
