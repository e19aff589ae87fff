"""Personal data in texts: generous span generators, boosted trees over format and context, calibrated thresholds."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhead.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
# The first four find the plain forms; look-behinds and possessive repeats only keep long runs linear. The last finds
# written-out, bracketed and local forms.
GENERATORS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++"
    r"|(?<![0-9])[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}(?![0-9])"
    r"|(?<![0-9])[0-9]{4}([._/])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
    r"|(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
)
CLUES = r"(?i)(?:mail|contact|tel|phone|call|fax|mobile|card|visa|account|pay|host|server|address|\bip)\W*$"
FEATURES = ["kind", "length", "digits", "marks", "lead", "before", "after", "clue"]


def candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For documents (``doc_id, text``), their numbered rows and the spans of every generator.

    Returns (``doc_id, row``) and (``row, generator, start, end, found, left, right``). Splitting a text at the matches
    gives the gaps between them; running sums of both give the places, in code points.
    """

    def spans(generator: int, pattern: str) -> Column:
        pairs = F.arrays_zip(
            F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found")
        )
        return F.transform(
            pairs,
            lambda p, i: F.struct(
                F.lit(generator).alias("generator"), i.alias("i"), F.length(p["gap"]).alias("skip"), p["found"].alias("found"),
                F.right(p["gap"], F.lit(24)).alias("left"), F.left(p["gap"], F.lit(1)).alias("first"),
            ),
        )

    every = F.concat(*[spans(g, p) for g, p in enumerate(GENERATORS)]).alias("s")
    gaps = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), every), "gaps")
    rows = gaps.select("row", F.explode(F.filter("s", lambda x: (x["i"] > 0) | x["found"].isNotNull())).alias("s")).select("row", "s.*")
    order = Window.partitionBy("row", "generator").orderBy("i")
    before = F.coalesce(
        F.sum(F.col("skip") + F.length("found")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    placed = rows.withColumn("start", before + F.col("skip")).withColumn("right", F.lead("first").over(order))
    return gaps.select("doc_id", "row"), placed.where("found is not null").select(
        "row", "generator", "start", (F.col("start") + F.length("found")).alias("end"), "found", "left", "right"
    )


def _char_class(char: Column) -> Column:
    return (
        F.when(F.coalesce(char, F.lit("")).rlike(r"^\s*$"), 0).when(char.rlike(r"\p{L}"), 1).when(char.rlike("[0-9]"), 2)
        .otherwise(3)
    )


def described(spans: DataFrame) -> DataFrame:
    """Add each span's kind, the model's features, and ``valid``: whether its digits pass the kind's own check."""
    found, digits = F.col("found"), F.regexp_replace("found", "[^0-9]", "")
    loose_kind = F.when(found.rlike("[A-Za-z]"), 0).when(found.contains("["), 1).when(F.length(digits) == 16, 2).otherwise(3)
    kind = F.when(F.col("generator") < len(KINDS), F.col("generator")).otherwise(loose_kind)
    parts = F.split(F.translate(found, "[]", ""), r"\.")
    small = F.forall(parts, lambda p: p.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    size = F.length(digits)
    valid = (
        F.when(F.col("kind") == 0, True).when(F.col("kind") == 1, small)
        .when(F.col("kind") == 2, F.when(size.between(13, 19), F.call_function("luhn_check", digits)).otherwise(False))
        .otherwise(size.between(9, 15))
    )
    marks = F.length(F.regexp_replace("found", "[A-Za-z0-9]", ""))
    lead = F.when(digits == "", -1).otherwise(F.left(digits, F.lit(1)).cast("int"))
    return spans.withColumn("kind", kind).withColumns(
        {
            "valid": valid, "length": F.length("found"), "digits": size, "marks": marks, "lead": lead,
            "before": _char_class(F.right("left", F.lit(1))), "after": _char_class(F.col("right")),
            "clue": F.col("left").rlike(CLUES).cast("int"),
        }
    )


def added_spans(spans: DataFrame, precision: float) -> DataFrame:
    """Spans of the last generator that pass their kind's check and that the model accepts (same columns).

    Spans of the plain generators, grouped by equal features, teach the trees what valid ones look like; a fifth of
    the documents is held out. Each kind's threshold is the lowest score from which held-out spans are valid with the
    given precision. A kind without held-out spans, or a corpus where all or none are valid, adds nothing.
    """
    plain = spans.where(F.col("generator") < len(KINDS))
    held_out = F.pmod(F.xxhash64("row"), F.lit(5)) == 0
    examples = stored(
        plain.groupBy(*FEATURES, F.col("valid").cast("double").alias("label"), held_out.alias("held_out"))
        .agg(F.count("*").cast("double").alias("n")),
        "pii_examples",
    )
    learned = examples.where("not held_out")
    if learned.select("label").distinct().count() < 2:
        return spans.limit(0)
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=10, maxDepth=3, weightCol="n", seed=7).fit(vector.transform(learned))
    scored = lambda t: trees.transform(vector.transform(t)).withColumn("score", vector_to_array("probability")[1])
    steps = (
        scored(examples.where("held_out")).groupBy("kind", F.floor(F.col("score") * 100).alias("step"))
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("good"))
    )
    upward = Window.partitionBy("kind").orderBy(F.desc("step"))
    exact = steps.withColumn("precision", F.sum("good").over(upward) / F.sum("n").over(upward))
    thresholds = exact.where(F.col("precision") >= precision).groupBy("kind").agg((F.min("step") / 100).alias("least"))
    other = scored(spans.where((F.col("generator") == len(KINDS)) & F.col("valid")))
    return other.join(thresholds, "kind").where("score >= least").select(*spans.columns)


def find_personal_data(
    docs: DataFrame, precision: float = 0.98, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Personal data in every whole text: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by kind and start. Plain e-mail addresses, IPv4
    addresses, card numbers with a right check digit and international phone numbers are always in it; the counts and
    the SHA-256 digest are theirs. Other written forms are added where the model of :func:`added_spans` accepts them
    and no plain span overlaps. A null text counts as empty: no spans, and the digest of nothing. Null and repeated
    ids keep their rows; no rows give none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows, spans = candidates(docs.select(F.col(id_col).alias("doc_id"), text.alias("text")))
    spans = stored(described(spans), "spans")
    plain = spans.where((F.col("generator") < len(KINDS)) & F.col("valid")).withColumn("base", F.lit(True))
    every = plain.unionByName(added_spans(spans, precision).withColumn("base", F.lit(False)))

    by_start = Window.partitionBy("row").orderBy("start", F.desc("base"))
    earlier = F.max(F.when(F.col("base"), F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(F.col("base"), F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    clear = every.withColumns({"earlier": earlier, "later": later}).where(
        F.col("base") | ((F.coalesce("earlier", F.lit(0)) <= F.col("start")) & (F.coalesce("later", "end") >= F.col("end")))
    )
    span = F.struct("kind", "start", "end", "base")
    listed = lambda spans: F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"]),
        ),
        ",",
    )
    by_row = clear.groupBy("row").agg(
        F.sort_array(F.collect_list(span)).alias("s"),
        *[F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{name}") for k, name in enumerate(KINDS)],
    )
    counts = [F.coalesce(f"n_{name}", F.lit(0)).cast("long").alias(f"n_{name}") for name in KINDS]
    return rows.join(by_row, "row", "left").select(
        "doc_id", *counts,
        F.sha2(F.coalesce(listed(F.filter("s", lambda s: s["base"])), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(listed(F.col("s")), F.lit("")).alias("spans"),
    )
