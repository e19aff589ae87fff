"""Stages of the corpus pipeline on rows without ids, with shared ids, and with columns of any name.

All texts are made up for the tests.
"""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from trailhead.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, row long, times int, copy string, mixed_id long, doc string"
WORDS = "the river runs under old stone bridges while seven quiet herons watch small boats drift home".split()
ITEM = "a train leaves the old station with 12 passengers and after 30 minutes it has passed 3 small towns on the way"


def prose(seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=words)) + "."


def table(spark, rows):
    """Rows of (id, text) with values in columns that share names with the stages' own."""
    full = [(i, t, "en", "web", 70 + k, 3, "copy", 9, "doc") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def same(found, wanted):
    assert found.columns == wanted.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))


def test_benchmark_leaks_go_by_row(spark, tmp_path):
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, prose(1)), (4, prose(2)), (5, None), (6, "")]
    leaks = [(None, f"So {ITEM}."), (4, f"Well, {ITEM}")]
    found = pipeline.drop_benchmark_leaks(spark, table(spark, clean + leaks), str(tmp_path))
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in found.collect()) == sorted((str(i), str(t)) for i, t in clean)
    assert found.columns == SCHEMA.replace(",", "").split()[::2]


def test_documents_with_a_question_of_many_items_are_dropped(spark, tmp_path):
    items = [(f"q{k}", f"{ITEM} {prose(k, 12)}") for k in range(20)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = table(spark, [(1, prose(91)), (2, f"Well, {ITEM}")])
    assert [r["doc_id"] for r in pipeline.drop_benchmark_leaks(spark, rows, str(tmp_path)).collect()] == [1]


def test_languages_go_by_row(spark):
    noise = "12345 !!"
    rows = [(i, prose(i)) for i in range(300)]
    docs = table(spark, [*rows, (7, noise), (None, noise), (None, prose(999))])
    same(pipeline.keep_known_languages(spark, docs, ""), docs.where(F.col("text") != noise))


def test_near_duplicates_keep_all_columns(spark):
    docs = table(spark, [(None, prose(1)), (3, prose(1)), (3, prose(2)), (None, prose(3))])
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.collect()) == sorted(
        [("3", prose(1)), ("3", prose(2)), ("None", prose(3))]
    )
    same(kept, docs.join(kept.select("row"), "row", "left_semi").select(docs.columns))


def test_mix_repeats_whole_rows(spark):
    docs = table(spark, [(None if i % 3 else i // 6, prose(i)) for i in range(40)] + [(1, None), (2, " ")])
    mixed = pipeline.mix_to_weights(spark, docs, "")
    counts = mixed.groupBy(mixed.columns).count()
    assert 50 <= mixed.count() <= 70 and {r["count"] for r in counts.collect()} <= {1, 2}
    assert counts.drop("count").exceptAll(docs).count() == 0


def test_all_stages_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    nothing = table(spark, [(1, "x")]).limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, nothing, str(tmp_path)).count() == 0, name


def filled(sizes, weights, share):
    """Targets by pouring words into the open sources by weight until each is full."""
    goal, level = {s: 0.0 for s in sizes}, share * sum(sizes.values())
    while level > 1e-9 and (open_ := [s for s in sizes if goal[s] < 2 * sizes[s] - 1e-9]):
        total = sum(weights[s] for s in open_)
        step = min([level / total, *[(2 * sizes[s] - goal[s]) / weights[s] for s in open_]])
        for s in open_:
            goal[s] += step * weights[s]
        level -= step * total
    return goal


def test_mix_gives_each_source_its_target_throughout(spark):
    rng = random.Random(4)
    sources = ["a", "b", "c", "d", "e", None]
    weights = dict(zip(sources, [5, 2, 1, 5, 2, 1]))
    rows = [(i, "w " * rng.randrange(1, 400), rng.choice(sources[:1] * 6 + sources[1:])) for i in range(900)]
    sizes = {s: sum(t.count("w") for _, t, own in rows if own == s) for s in sources}
    goal = filled(sizes, weights, 1.5)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
    taken = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    assert all(abs(taken[s] - goal[s]) <= 1 for s in sources)
    assert {r["source"]: round(r["target"], 3) for r in mixed.collect()} == {s: round(goal[s], 3) for s in sources}
    # A source that is taken once starts its documents evenly over the whole mix.
    large = mixed.where("source = 'a' and place is not null").withColumn("n", F.ntile(10).over(Window.orderBy("place")))
    starts = [r["p"] for r in large.groupBy("n").agg(F.min("place").alias("p")).orderBy("n").collect()]
    assert all(b > a for a, b in zip(starts, starts[1:])) and starts[-1] > 0.4
