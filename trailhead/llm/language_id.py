"""Language identification by fusing text likelihoods with declared languages, address suffixes and host priors."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.tables import limit_batches, stored

GRAMS = 1 << 16
NO_LANGUAGE = "und"
# Text in a language that the model has no documents of.
OTHER_LANGUAGE = "mis"
# Overlapping trigrams repeat evidence: each character counts in three of them.
TEMPER = 1 / 3
# Prior of text in no known language, and how many documents a parent's prior is worth to a host or suffix.
NO_LANGUAGE_PRIOR = 1e-4
PRIOR_ROWS = 10.0
# Log-odds up to which a text that no known language explains counts as random.
RANDOM_ODDS = 0.0
# Rounded shares, in percent, of a to z in the Latin-script languages of Europe taken together.
LETTER_SHARES = (9, 1.5, 3, 4, 13, 1, 2, 2.5, 8, 1, 2.5, 5, 3, 7.5, 6.5, 2.5, 0.5, 6.5, 6.5, 6.5, 4, 1.5, 1, 0.3, 1.2, 1.2)
LETTER_ODDS = {chr(97 + k): float(np.log(0.5 + 0.5 * x * 26 / 100)) for k, x in enumerate(LETTER_SHARES)}

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


def trigrams(text: bytes) -> np.ndarray:
    """Hashes, below ``GRAMS``, of the byte trigrams around each letter; all but letters counts as space."""
    b = _LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)].astype(np.uint32)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(16)
    return codes[b[1:-1] != 32]


def writing_odds(text: str) -> float:
    """Log-odds that a text is written in some language, whichever, rather than made of random characters.

    Letters common in many languages, and letters and vowel signs of other scripts, speak for a language. Rare
    letters, symbols, letters after digits and capitals after small letters speak against one.
    """
    odds = 0.0
    for char, n in Counter(text.lower()).items():
        if char in LETTER_ODDS:
            odds += n * LETTER_ODDS[char]
        elif char > "\x7f":
            odds += n * (0.5 if unicodedata.category(char)[0] in "LM" else -0.5 if unicodedata.category(char)[0] in "SC" else 0)
    return odds - len(re.findall(r"(?<=[0-9])[A-Za-z]|(?<=[a-z])[A-Z]", text))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            total = counts.setdefault(language, np.zeros(GRAMS, np.int64))
            total += np.bincount(trigrams(text.as_py() or b""), minlength=GRAMS)
    for language, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
            ["declared", "gram", "n"],
        )


def fit_text_model(read: DataFrame, fit_rows: int) -> tuple[list[str], np.ndarray]:
    """Trigram log-likelihoods relative to uniform text, for every language that a row declares.

    Each language is fitted to about ``fit_rows`` of its rows, chosen by a hash of the row, or to all if it has fewer.
    """
    labelled = read.where(F.col("declared").isNotNull())
    rows = stored(labelled.groupBy("declared").agg(F.count("*").alias("rows")), "declared_rows")
    languages = sorted(r["declared"] for r in rows.select("declared").collect())
    chosen = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 20)) * F.col("rows") < fit_rows * (1 << 20)
    sample = labelled.join(rows, "declared").where(chosen).select("declared", "text")
    counts = sample.mapInArrow(_count, "declared string, gram int, n long")
    found = counts.groupBy("declared", "gram").agg(F.sum("n").alias("n")).toPandas()
    model = np.zeros((GRAMS, len(languages)), np.float32)
    model[found["gram"].to_numpy(), pd.Index(languages).get_indexer(found["declared"])] = found["n"]
    share = model / np.maximum(model.sum(0), 1)
    return languages, np.log(0.9 * share * GRAMS + 0.1).astype(np.float32)


def language_code(declared: Column, spark: SparkSession) -> Column:
    """The two-letter ISO 639 code that a declared language begins with, such as ``en`` of ``en-GB``; null for any other
    text. There are under 200 codes, which bounds the model, whatever pages declare."""
    code = F.regexp_extract(F.lower(F.trim(declared.cast("string"))), r"^([a-z]{2})(?:$|[-_])", 1)
    return F.when(code.isin(*spark._jvm.java.util.Locale.getISOLanguages()), code)


def _fold(values: list[Column]) -> Column:
    return F.array(*values) if values else F.array().cast("array<double>")


def identify_languages(
    docs: DataFrame, declared: Column, host: Column, suffix: Column, fit_rows: int = 5_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The likeliest language of every document: ``doc_id, language, probability, text_language, declared``.

    Four kinds of evidence are fused by Bayes' rule. The text gives a likelihood by trigrams of letters. ``declared``,
    a language stated in markup or metadata, counts by how often documents of each language declare it. ``host``
    gives a prior: the languages of its other documents, smoothed by those of its address ``suffix``, and these by
    the whole corpus; the sums are grouped aggregates over all documents. ``language`` is "und", and the document
    fit to be rejected, if it has no letters, or if no declared language explains it and it looks random. It is "mis"
    if none explains it but it is written in some language. Evidence that is null or empty, or
    declares no ISO 639 code, counts for nothing. Null
    and repeated ids keep their rows; no rows give none.
    """
    limit_batches(docs.sparkSession)
    read = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        language_code(declared, docs.sparkSession).alias("declared"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(suffix, F.lit("")).alias("suffix"),
    )
    languages, model = fit_text_model(read, fit_rows)
    many = range(len(languages))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, letters, written = [], [], []
            for text in batch.column("text"):
                grams = trigrams(text.as_py())
                parts = [model[grams[k : k + 65536]].sum(0, dtype=np.float64) for k in range(0, len(grams), 65536)]
                sums.append(sum(parts, np.zeros(len(languages))) * TEMPER)
                letters.append(len(grams))
                # Text that a language of the model explains is written in one.
                explained = max(sums[-1], default=0) > 0
                written.append(explained or len(grams) > 0 and writing_odds(text.as_py().decode(errors="replace")) > RANDOM_ODDS)
            kept = [batch.column(n) for n in ("doc_id", "declared", "host", "suffix")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(letters, pa.int64()), pa.array(sums, pa.list_(pa.float64())), pa.array(written, pa.bool_())],
                ["doc_id", "declared", "host", "suffix", "letters", "fit", "written"],
            )

    schema = "doc_id long, declared string, host string, suffix string, letters long, fit array<double>, written boolean"
    scored = stored(read.mapInArrow(score, schema), "text_evidence")
    unexplained = F.when(F.col("written"), OTHER_LANGUAGE).otherwise(NO_LANGUAGE)
    if not languages:
        none = F.lit(None).cast("string")
        return scored.select(
            "doc_id", unexplained.alias("language"), F.lit(1.0).alias("probability"),
            none.alias("text_language"), "declared",
        )

    # Share of each language by text alone; documents without letters give no share.
    weights = F.transform("fit", lambda x: F.exp(x - F.array_max("fit")))
    shares = F.transform("w", lambda x: F.when(F.col("letters") > 0, x / F.aggregate("w", F.lit(0.0), lambda a, y: a + y)).otherwise(0.0))
    shared = scored.withColumn("w", weights).withColumn("share", shares).drop("w")
    sums = lambda name: _fold([F.sum(F.col("share")[k]) for k in many]).alias(name)
    total = shared.agg(sums("total")).first()["total"] or [0.0 for _ in many]
    rows = sum(total)
    overall = F.array(*[F.lit((n + 1) / (rows + len(languages))) for n in total])

    def smoothed(counts: Column, parent: Column) -> Column:
        held = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, parent, lambda n, p: (n + PRIOR_ROWS * p) / (held + PRIOR_ROWS))

    by_suffix = shared.groupBy("suffix").agg(sums("n")).select("suffix", smoothed(F.col("n"), overall).alias("above"))
    by_host = stored(
        shared.where("host != ''").groupBy("host", "suffix").agg(sums("near")).join(by_suffix, "suffix"), "host_priors"
    )
    by_suffix = stored(by_suffix, "suffix_priors").withColumnRenamed("above", "suffix_prior")
    stated = shared.where("declared is not null").groupBy("declared").agg(sums("n"), F.count("*").alias("times"))
    states = stored(
        stated.select(
            "declared", (F.col("times") / F.lit(max(rows, 1.0))).alias("any"),
            F.zip_with("n", F.array(*map(F.lit, total)), lambda n, t: (n + 0.01) / (t + 1)).alias("states"),
        ),
        "declared_languages",
    )
    joined = shared.join(by_host, ["host", "suffix"], "left").join(by_suffix, "suffix").join(states, "declared", "left")
    others = F.zip_with("near", "share", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    prior = F.coalesce(smoothed(others, F.col("above")), F.col("suffix_prior"))
    certain = F.coalesce("states", F.array(*[F.lit(1.0) for _ in many]))
    fused = F.zip_with(F.zip_with("fit", prior, lambda x, p: x + F.log(p)), certain, lambda x, s: x + F.log(s))
    neither = F.log(F.lit(NO_LANGUAGE_PRIOR)) + F.log(F.coalesce(F.least("any", F.lit(1.0)), F.lit(1.0)))
    names = F.array(*map(F.lit, languages), unexplained)
    best = F.array_max("fused")
    at = lambda values: F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))
    known = F.col("letters") > 0
    return joined.withColumn("fused", F.concat(fused, F.array(neither))).select(
        "doc_id", F.when(known, at(F.col("fused"))).otherwise(NO_LANGUAGE).alias("language"),
        F.when(known, 1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - best))).otherwise(1.0)
        .alias("probability"),
        F.when(known, at(F.col("fit"))).alias("text_language"), "declared",
    )


def identify_document_languages(docs: DataFrame) -> DataFrame:
    """Languages of corpus documents, which declare a language in ``lang`` and name their host in ``source``."""
    suffix = F.regexp_extract(F.col("source").cast("string"), r"\.([A-Za-z]+)$", 1)
    return identify_languages(docs, F.col("lang"), F.col("source"), suffix)


def identify_page_languages(pages: DataFrame) -> DataFrame:
    """Languages of web pages, by their visible text, the markup's ``lang`` attribute, and the host in their address.

    ``doc_id`` is the page's id.
    """
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z_-]+)""", 1)
    read = pages.select("page_id", F.regexp_replace("html", hidden, " ").alias("text"), declared.alias("lang"), host.alias("host"))
    suffix = F.regexp_extract("host", r"\.([a-z]+)$", 1)
    return identify_languages(read, F.col("lang"), F.col("host"), suffix, id_col="page_id")
