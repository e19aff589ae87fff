"""Benchmark decontamination by question templates, which also finds questions with other numbers or names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.llm.tables import stored

WINDOW = 8
# Units of measure that count as a slot when they follow a number.
UNITS = (
    "km|cm|mm|m|miles?|feet|ft|inch(?:es)?|kg|mg|g|lbs?|pounds?|tons?|litres?|liters?|ml|l|hours?|hrs?|h|minutes?|min|"
    "seconds?|sec|s|days?|weeks?|months?|years?|dollars?|euros?|cents?|usd|eur|percent|%|degrees?|mph|kmh|watts?|kw|w"
)

# Written forms of one unit; those of other units differ in nothing but letter case.
SAME_UNITS = (
    "mile miles", "foot feet ft", "inch inches", "pound pounds lb lbs", "ton tons", "litre litres liter liters l",
    "hour hours hr hrs h", "minute minutes min", "second seconds sec s", "day days", "week weeks", "month months",
    "year years", "dollar dollars usd", "euro euros eur", "cent cents", "percent %", "degree degrees", "watt watts w",
)
SLOTS = "#@¤"


def filled_template(text: Column) -> Column:
    """Words of a text, lower-cased and without punctuation, with slots marked and their values kept.

    ``#`` marks a number, ``¤`` a unit after a number, and ``@`` a name: a capitalised word within a sentence.
    """
    named = F.regexp_replace(text, r"(?<=[\p{Ll}\p{Nd},;] )\p{Lu}[\p{L}'’-]*+", "@$0")
    joined = F.regexp_replace(named, r"(?<=[0-9])[.,:/](?=[0-9])", "_")
    counted = F.regexp_replace(joined, r"(?<![\p{L}_0-9@])[0-9][0-9_]*+", " #$0 ")
    measured = F.regexp_replace(counted, rf"(?i)(?<=[0-9]  ?)(?:{UNITS})(?!\p{{L}})", "¤$0")
    return F.split(F.lower(F.trim(F.regexp_replace(measured, r"[^\p{L}\p{Nd}_#@¤%]+", " "))), " ")


def _is(word: Column, marks: str = SLOTS) -> Column:
    return F.left(word, F.lit(1)).isin(*marks)


def template(filled: Column, marks: str = SLOTS) -> Column:
    """The words with slots reduced to their marks. Slots of other kinds than ``marks`` become plain words."""
    reduced = F.regexp_replace(F.array_join(filled, " "), f"(?<![^ ])([{marks}])[^ ]*+", "$1")
    others = "".join(set(SLOTS) - set(marks))
    return F.split(F.translate(reduced, others, "") if others else reduced, " ")


def _one_unit_form(filled: Column) -> Column:
    forms = [F.lit(x) for same in SAME_UNITS for form in same.split() for x in (f"¤{form}", f"¤{same.split()[0]}")]
    return F.transform(filled, lambda w: F.when(_is(w, "¤"), F.coalesce(F.try_element_at(F.create_map(*forms), w), w)).otherwise(w))


def _windows(of: DataFrame, step: int, *keys: str) -> DataFrame:
    """Hashes (``window``) of ``WINDOW`` words at every ``step``-th place (``at``) of column ``filled``.

    Each place has up to three: of the template, of the template with names as plain words, and of plain words only.
    """
    forms = of.select(
        *keys, template(F.col("filled")).alias("f0"), template(F.col("filled"), "#¤").alias("f1"),
        F.split(F.translate(F.array_join("filled", " "), SLOTS, ""), " ").alias("f2"),
    )
    starts = F.when(F.size("f0") >= WINDOW, F.sequence(F.lit(0), F.size("f0") - WINDOW, F.lit(step)))
    hashes = lambda i: F.array_distinct(F.array(*[F.xxhash64(F.slice(form, i + 1, WINDOW)) for form in ("f0", "f1", "f2")]))
    made = F.transform(starts, lambda i: F.struct(i.alias("at"), hashes(i).alias("windows")))
    return forms.select(*keys, F.explode(made).alias("w")).select(*keys, "w.at", F.explode("w.windows").alias("window"))


def _passages(pairs: Column, passage: int) -> Column:
    """Runs of at least ``passage`` aligned words (``item``, ``doc``) that are equal or slots of one kind."""
    agree = lambda p: (F.translate(p["item"], SLOTS, "") == F.translate(p["doc"], SLOTS, "")) | (
        _is(p["item"]) & (F.left(p["item"], F.lit(1)) == F.left(p["doc"], F.lit(1)))
    )
    marked = F.transform(pairs, lambda p, i: F.when(~agree(p), i))
    breaks = F.concat(F.array(F.lit(-1)), F.array_compact(marked), F.array(F.size(pairs)))
    runs = F.zip_with(
        F.slice(breaks, 1, F.size(breaks) - 1), F.slice(breaks, 2, F.size(breaks) - 1),
        lambda a, b: F.struct((a + 2).alias("begin"), (b - a - 1).alias("n")),
    )
    return F.transform(F.filter(runs, lambda r: r["n"] >= passage), lambda r: F.slice(pairs, r["begin"], r["n"]))


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, passage: int = 12, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, words, share, changed``.

    Both texts become templates, in which numbers, units and names are typed slots. A document holds an item if at
    least ``passage`` words in a row are the item's, in any letter case, or fill the item's slots with other values:
    equal values of the item then stay equal in the document, and at least half of the words, not counting numbers, are the item's own.
    Each such run is judged by itself. ``share`` is the found part of the item's windows of 8 words; ``changed`` says
    that slot values differ, as in a question asked again with other numbers.

    The items are indexed by each of their windows, as plain words and as templates. Documents look up each
    ``passage - 7``-th window, of which any such passage holds one; where one is found, item and document are compared word
    by word. An instruction that many items share is found for each of them; its ``share`` of an item tells it apart.
    Items or texts below ``passage`` words, null ones included, match nothing. Null ids are kept; repeated items and
    documents each count; either table may be empty.
    """
    items = benchmark.select("item_id", filled_template(F.col("text")).alias("filled"))
    items = stored(items.where("filled is not null").withColumn("item", F.monotonically_increasing_id()), "benchmark_templates")
    index = _windows(items.withColumn("length", F.size("filled")), 1, "item", "length")
    index = stored(index.withColumnRenamed("at", "item_at"), "benchmark_windows")

    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    printed = read.withColumn("print", F.xxhash64("text"))
    filled = printed.select("doc_id", "print", filled_template(F.col("text")).alias("filled"))
    looked_up = _windows(filled, passage - WINDOW + 1, "doc_id", "print").join(index, "window")
    places = looked_up.select("doc_id", "print", "item", "length", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    hits = places.groupBy(F.col("doc_id").alias("hit_id"), F.col("print").alias("hit_print")).agg(
        F.collect_list(F.struct("item", "length", "shift")).alias("places")
    )
    hits = stored(hits, "hits")

    same = printed["doc_id"].eqNullSafe(hits["hit_id"]) & (printed["print"] == hits["hit_print"])
    suspects = printed.join(hits, same).select("doc_id", "places", filled_template(F.col("text")).alias("filled"))
    beside = lambda p: F.struct(
        p["item"].alias("item"), F.greatest(-p["shift"], F.lit(0)).alias("skipped"),
        F.slice("filled", F.greatest(p["shift"], F.lit(0)) + 1, p["length"] + F.least(p["shift"], F.lit(0))).alias("doc"),
    )
    aligned = stored(suspects.select("doc_id", F.explode(F.transform("places", beside)).alias("p")).select("doc_id", "p.*"), "aligned")
    item_words = F.slice("filled", F.col("skipped") + 1, F.size("doc"))
    pairs = F.arrays_zip(_one_unit_form(item_words).alias("item"), _one_unit_form(F.col("doc")).alias("doc"))
    compared = aligned.join(items, "item").select("doc_id", "item_id", F.size("filled").alias("length"), pairs.alias("pairs"))
    found = compared.select("doc_id", "item_id", "length", F.explode(_passages(F.col("pairs"), passage)).alias("run"))

    bare = lambda w: F.translate(w, SLOTS, "")
    values = F.array_distinct(F.transform("run", lambda p: F.struct(p["item"].alias("item"), bare(p["doc"]).alias("doc"))))
    steady = F.size(F.array_distinct(F.transform("run", lambda p: p["item"]))) == F.size(values)
    changed = F.exists("run", lambda p: bare(p["item"]) != bare(p["doc"]))
    own = F.size(F.filter("run", lambda p: ~_is(p["item"], "#") & (bare(p["item"]) == bare(p["doc"]))))
    matched = found.select(
        "doc_id", "item_id", "length", F.size("run").alias("n"), changed.alias("changed"), steady.alias("steady"), own.alias("own")
    )
    return matched.where("steady and (not changed or own * 2 >= n)").groupBy("doc_id", "item_id").agg(
        F.max("n").alias("words"), F.max((F.col("n") - WINDOW + 1) / (F.col("length") - WINDOW + 1)).alias("share"),
        F.min("changed").alias("changed"),
    )
