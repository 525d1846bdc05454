"""Benchmark questions inside documents, also when their numbers and names were changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.llm.staging import staged

# Measures that may follow a number; a question keeps its meaning when they change.
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "miles",
    "mg", "g", "kg", "tons", "grams", "pounds", "ounces", "ml", "l", "liters", "litres", "gallons",
    "seconds", "minutes", "hours", "days", "weeks", "months", "years",
    "cents", "dollars", "euros", "percent", "degrees",
)
_APART = "(?![^ ])"      # a word ends here
_BEGIN = "(?<![^ ])"     # a word begins here


_NAME = r"\p{Lu}+\p{Ll}\p{L}*+"
_INSIDE = r"(?<=\p{N})[.,:/'\u2019\u00A0\u202F](?=\p{N})"   # a separator within a number


def _plain(text: Column, names: bool = True) -> Column:
    """Words apart by one space: letters and digits, numbers with their separators, runs of names joined by `_`.

    Separators of thousands are left out, so 1,200 reads like 1200.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"_+", " ")
    text = F.regexp_replace(text, r"(?<=\p{N})[,'\u2019\u00A0\u202F](?=\p{N}{3}(?!\p{N}))", "")
    if names:
        text = F.regexp_replace(text, rf"(?<![\p{{L}}\p{{N}}])({_NAME}) (?=\p{{Lu}}+\p{{Ll}})", "$1_")
    return F.trim(F.regexp_replace(text, rf"(?:(?!{_INSIDE})[^\p{{L}}\p{{N}}_])+", " "))


def _template(plain: Column, names: bool = True) -> Column:
    """Numbers, runs of names and units as typed placeholders, all else in lower case.

    A name is any word with a capital first letter, wherever it stands, so a
    passage reads the same in the middle of another text.  Words all in capitals
    are not names: a text may be written that way.
    """
    text = F.regexp_replace(plain, rf"{_BEGIN}\p{{N}}[^ \p{{L}}]*+{_APART}", "#")
    if names:
        text = F.regexp_replace(text, rf"{_BEGIN}{_NAME}(?:_{_NAME})*+{_APART}", "@")
    text = F.regexp_replace(text, rf"(?<=# )(?i:{'|'.join(UNITS)}){_APART}", "~")
    return F.lower(text)


def _windows(words: Column, length: int) -> Column:
    """A hash of each run of `length` words; none for shorter texts."""
    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) >= length, F.sequence(F.lit(1), F.size(w) - length + 1)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, length)))
    # Bound as a lambda's argument, the words are cut once per text, not once per window.
    return F.get(F.transform(F.array(words), hashes), F.lit(0))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", length: int = 5,
                 min_share: float = 0.8, max_broadcast_windows: int = 1_000_000) -> DataFrame:
    """Documents that contain benchmark items: (id, items, share), one row per such document.

    `items` lists the items found, `share` is the largest part of an item's words
    that the document has.  Texts are compared as templates, in which numbers,
    names and units are placeholders.  Windows of `length` template words are
    hash-joined; each one shared lays the item alongside the document, and
    `min_share` of the item's words must be found there.  Words count that are
    equal along one such alignment, or that stand in a shared window of another
    (words may have been put in or left out between).
    The values in the placeholders must fit too: along one alignment of item and
    document, equal values of the item stand for equal values in the document.
    So an item is found with other numbers or names, while chance meetings of
    common words are not.

    Null and empty texts match nothing, nor do items with fewer than `length`
    words or rows without an id.  Repeated rows count once.  Benchmark windows
    are broadcast only up to `max_broadcast_windows` (16 bytes each and their
    keys); a larger benchmark is joined by shuffling.
    """
    # Each item in two forms: as it reads with names as placeholders, and as it
    # reads in a text all in capitals, where names cannot be told.
    forms = [_plain(F.col(item_text_col), names) for names in (True, False)]
    items = benchmark.select(F.col(item_col).alias("item"), F.posexplode(F.array(*(
        F.struct(F.split(plain, " ").alias("words"), F.split(_template(plain, names), " ").alias("template"))
        for plain, names in zip(forms, (True, False))))).alias("form", "read")) \
        .select("item", "form", "read.words", "read.template").dropna().distinct()
    places = (items.select("item", "form", "template", F.posexplode(_windows(F.col("template"), length)).alias("place", "h"))
              # A window without two words of its own could stand for anything.
              .filter(F.size(F.filter(F.slice("template", F.col("place") + 1, length),
                                      lambda w: ~w.isin("#", "@", "~"))) >= 2)
              .select("item", "form", "place", "h"))
    places = staged(places, "benchmark-windows")
    few = places.count() <= max_broadcast_windows
    bounded = F.broadcast if few else (lambda df: df)

    texts = docs.select(F.col(id_col).alias("id"), _plain(F.col(text_col)).alias("plain")).filter("id IS NOT NULL")
    hits = (texts.select("id", F.posexplode(_windows(F.split(_template(F.col("plain")), " "), length)).alias("at", "h"))
            .join(bounded(places), "h")
            .groupBy("id", "item", "form", (F.col("at") - F.col("place")).alias("shift"))
            .agg(F.collect_set("place").alias("places")))
    likely = staged(hits.groupBy("id", "item", "form").agg(F.collect_list(F.struct("shift", "places")).alias("runs")),
                    "benchmark-candidates")

    def equal_places(run: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size("template") - 1),
                        lambda p: F.get("template", p) == F.get("doc_template", p + run["shift"]))

    def fits(run: Column) -> Column:
        """Whether equal values of the item stand for equal ones, or for names with a word in common."""
        slots = F.filter(run["equal"], lambda p: F.get("template", p).isin("#", "@", "~"))
        pairs = F.array_distinct(F.transform(slots, lambda p: F.struct(
            F.get("words", p).alias("item"),
            F.split(F.get("doc_words", p + run["shift"]), "_").alias("doc"))))
        return F.forall(pairs, lambda x: F.forall(pairs, lambda y: (x["item"] != y["item"])
                                                  | F.arrays_overlap(x["doc"], y["doc"])))

    def readable(run: Column) -> Column:
        """The form without names is for texts in which none can be told."""
        return (F.col("form") == 0) | ~F.exists(F.sequence(F.lit(0), F.size("template") - 1), lambda p: F.get(
            "doc_template", p + run["shift"]).eqNullSafe("@"))

    in_windows = F.array_distinct(F.flatten(F.transform("runs", lambda run: F.flatten(F.transform(
        run["places"], lambda p: F.sequence(p, p + length - 1))))))
    laid = F.transform("runs", lambda run: F.struct(run["shift"].alias("shift"), run["places"].alias("places"),
                                                    equal_places(run).alias("equal")))
    found = F.array_max(F.transform("runs", lambda run: F.size(F.array_union(run["equal"], "covered"))))
    words = F.size("template")
    fitting = (texts.join(likely.select("id").distinct(), "id", "left_semi")
               .select("id", F.split("plain", " ").alias("doc_words"), F.split(_template(F.col("plain")), " ").alias("doc_template"))
               .join(likely, "id").join(bounded(items), ["item", "form"])
               .withColumn("runs", F.filter("runs", readable))
               .select("id", "item", "words", "template", "doc_words", laid.alias("runs"))
               .withColumn("covered", in_windows).filter(found >= min_share * words)
               .withColumn("runs", F.filter("runs", fits))
               .withColumn("covered", in_windows).filter(found >= min_share * words)
               .select("id", "item", (found / words).alias("share")))
    return fitting.groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items"),
                                     F.max("share").alias("share")) \
        .withColumnRenamed("id", id_col)
