"""Corpus operators against brute force on small tables that hold nulls, repeats, ties, empty and long texts.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates, keep_known_languages
from trailhead.llm.components import component_roots
from trailhead.llm.decontamination import benchmark_passages
from trailhead.llm.exact_dedup import exact_duplicates
from trailhead.llm.huffman import Codebook, code_lengths
from trailhead.llm.language_id import identify_document_languages
from trailhead.llm.lm_scoring import PRIOR_WORDS, is_held_out, score_documents
from trailhead.llm.mixing import mix_sources
from trailhead.llm.ngram_trie import EliasFano
from trailhead.llm.pii import find_personal_data
from trailhead.llm.queries import tokenizer_definition
from trailhead.llm.sharding import shard_documents
from trailhead.llm.simhash import near_duplicates
from trailhead.llm.token_counts import WordTrie, count_tokens
from trailhead.llm.token_files import WordEncoder, read_token_files, write_token_files
from trailhead.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, size long, shard string, row long, print long"
WORDS = "the river runs under old stone bridges while seven quiet herons watch small boats drift home".split()


def texts():
    rng = random.Random(5)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(40)]
    return [None, "", "  \n", made[0], made[0], made[0].upper(), "é ÀB ß " * 5, " ".join(WORDS * 900), *made]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1, "x", 2, 3) for i, t in enumerate(texts())]
    rows += [(None, "a null id", None, None, None, None, None, None), rows[5]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_the_smallest_possible_and_keep_equal_texts_together(docs, nothing):
    rows = shard_documents(docs, 4).collect()
    assert len(rows) == docs.count() and shard_documents(nothing).count() == 0
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r)
    for held in by_shard.values():
        assert sorted(r["slot"] for r in held) == list(range(len(held)))
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert len({(text[r["doc_id"]], r["shard"]) for r in rows}) == len(set(text.values()))
    groups = Counter()
    for r in rows:
        groups[text[r["doc_id"]]] += r["size"]
    largest = max(sum(r["size"] for r in held) for held in by_shard.values())
    assert largest == max(groups.values())  # one text outweighs the rest here, so no cut can do better


def test_exact_duplicates_match_a_dictionary(docs, nothing):
    rows = docs.collect()
    norm = lambda t: (t or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    groups = {}
    for r in rows:
        groups.setdefault(norm(r["text"]), []).append(r["doc_id"])
    found = exact_duplicates(docs, counters=3).collect()
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(groups)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_hash[r["text_sha256"]]
        assert r["group_size"] == len(ids) and r["keep_id"] == max((i for i in ids if i is not None), default=None)
    assert exact_duplicates(nothing).count() == 0


def test_mix_comes_near_its_targets(docs, nothing):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and mix_sources(nothing).count() == 0
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["target"]] += r["taken"]
        target[r["target"]] = r["source_size"]
    assert abs(sum(taken.values()) - 1.5 * sum(target.values())) <= 10
    assert all(abs(n - t) <= 5 for t, n in taken.items())


def test_small_sources_beside_a_large_one_reach_their_targets(spark):
    big = spark.range(4000).selectExpr("id AS doc_id", "repeat('word ', 5000) AS text", "'big' AS source")
    small = spark.range(60).selectExpr("id + 9000 AS doc_id", "repeat('word ', 3) AS text", "concat('s', id % 30) AS source")
    rows = mix_sources(big.union(small)).where("doc_id >= 9000").groupBy("source_size", "target").agg({"taken": "sum"}).collect()
    assert [tuple(r) for r in rows] == [(180 // 30, 12.0, 30 * 12)]


def test_token_files_round_trip(spark, docs, nothing):
    definition = tokenizer_definition("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    for table in (docs, nothing):
        path = f"{new_run_dir(spark, 'test_tokens')}/files"
        write_token_files(table, path, definition)
        found = read_token_files(spark, path).orderBy("start").collect()
        wanted = sorted(((-1 if r["doc_id"] is None else r["doc_id"]), r["text"] or "") for r in table.collect())
        at = 0
        assert len(found) == len(wanted)
        for r, (doc_id, text) in zip(found, wanted):
            ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
            assert (r["doc_id"] if r["doc_id"] is not None else -1, r["start"], r["n_tokens"]) == (doc_id, at, len(ids))
            assert np.frombuffer(r["ids"], "<u4").tolist() == ids
            at += len(ids)


def test_letters_that_normalize_to_a_letter_and_a_mark_are_encoded_as_by_the_tokenizer():
    definition = tokenizer_definition("word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_str(definition), WordEncoder(definition)
    text = "İstanbul ve İzmir, \u09dfab \u0958\u0915 \u095f. straße Élan ÀB"
    assert np.frombuffer(encoder.encode(text.encode()), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_huffman_codes_are_optimal_limited_and_reversible():
    rng = np.random.default_rng(1)
    lengths = code_lengths(np.array([1, 1, 2, 4, 8, 16, 32]), 4)
    assert lengths.max() <= 4 and (0.5 ** lengths.astype(float)).sum() <= 1
    assert code_lengths(np.array([1, 1, 2, 4]), 8).tolist() == [3, 3, 2, 1]
    for n in (1, 2, 70_000):
        codes = Codebook.of_counts(np.arange(n) * 3, rng.integers(1, 9999, n))
        ids = rng.integers(0, n, 5000) * 3
        assert (codes.unpack(*codes.pack(ids), len(ids)) == ids).all()


def test_near_duplicates_match_all_pairs(docs, nothing):
    def bits(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    rows = [(r["doc_id"], bits(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    wanted = sorted((str(i), f"{b:016x}", str(least.get(g))) for (i, b), g in zip(rows, group))
    found = near_duplicates(docs).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"], str(r["component_id"])) for r in found) == wanted
    assert near_duplicates(nothing).count() == 0


def test_one_row_of_each_group_of_near_copies_stays_whatever_its_id(spark):
    a, b, c = (" ".join(random.Random(k).choices(WORDS, k=50)) for k in range(3))
    rows = [(None, a), (None, a), (1, b), (1, b), (2, b), (2, c), (None, c)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([(None, a), (1, b), (2, c)], "doc_id long, text string").collect()))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    roots = component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in roots} == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}


def test_personal_data_places(spark, nothing):
    text = "é mail a.b@mail.example.com, card 4111 1111 1111 1111 or 4111 1111 1111 1112; ip 10.0.0.256 10.0.0.25 +1 (555) 010-9999."
    rows = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "9" * 50_000)], "doc_id long, text string")).collect()}
    wanted = [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25 "), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    spans = [f"{kind}:{text.index(x)}:{text.index(x) + len(x.strip())}" for kind, x in wanted]
    assert rows[1]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert [rows[1][k] for k in ("n_email", "n_ip", "n_card", "n_phone")] == [1, 1, 1, 1]
    assert rows[2]["spans"] == rows[3]["spans"] == "" and find_personal_data(nothing).count() == 0


def test_added_personal_data_passes_the_digit_checks(spark):
    """All numbers are made up. Enough plain spans, right and wrong, let the model learn what right ones look like."""
    right = ["host 10.1.2.3 up", "card 4111 1111 1111 1111 ok", "call +1 555 010 9999 now", "mail a.b@mail.example.com today"]
    wrong = ["sum 300.1.2.999 off", "code 4111 1111 1111 1112 no"]
    rows = [(i, (right * 3 + wrong)[i % 14]) for i in range(700)]
    rows += [(900, "host 10[.]20[.]30[.]40 up"), (901, "host 999[.]999[.]999[.]999 up"), (902, "card 4111.1111.1111.1112 ok"),
             (903, "card 4111.1111.1111.1111 ok")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), precision=0.5)
    spans = {r["doc_id"]: r["spans"] for r in found.where("doc_id >= 900").collect()}
    assert spans == {900: "ip:5:22", 901: "", 902: "", 903: "card:5:24"}


def test_a_shared_instruction_is_no_leak(spark):
    """It is no leak of a whole item, but found for each item that has it, with its small share of the item."""
    opening = "read the following question with care and then give one short answer to it"
    body = lambda k, n=5: " ".join(f"{random.Random(k).choice(WORDS)}{k}x{j}" if j % 2 else random.Random(k + j).choice(WORDS) for j in range(12)) + f" {n} times"
    items = spark.createDataFrame([(k, f"{opening} {body(k)}") for k in range(300)], "item_id long, text string")
    rows = [(k, f"Please {opening} thanks") for k in range(50)] + [(900, f"Please {opening} {body(7, 9)}")]
    found = benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    told = [(r["doc_id"], r["item_id"], r["changed"], r["share"] > 0.5) for r in found]
    everywhere = [(d, k, False, False) for d in [*range(50), 900] for k in range(300) if (d, k) != (900, 7)]
    assert sorted(told) == sorted([*everywhere, (900, 7, True, True)])


def test_a_question_that_many_items_share_is_found_without_their_answers(spark):
    question = "which of the rivers that cross the old border valley reaches the northern sea before the others do"
    answers = lambda k: " ".join(f"{random.Random(k).choice(WORDS)}{k}x{j}" for j in range(12))
    items = spark.createDataFrame([(k, f"{question} {answers(k)}") for k in range(20)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"They asked {question} today")], "doc_id long, text string")
    found = benchmark_passages(docs, items).collect()
    assert sorted((r["item_id"], r["words"], r["changed"]) for r in found) == [(k, 18, False) for k in range(20)]


def test_items_are_found_where_only_names_and_numbers_fall_into_a_window(spark):
    item = "we know that all 1 2 3 4 5 6 7 8 are in the box"
    docs = spark.createDataFrame([(1, "So " + item.replace("1 2 3 4 5 6 7 8", "11 12 13 14 15 16 17 18"))], "doc_id long, text string")
    found = benchmark_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r["item_id"], r["changed"]) for r in found] == [(1, True)]


def test_benchmark_items_are_found_with_other_numbers_only_if_slots_agree(spark, nothing):
    item = "a train leaves the old station with 12 passengers and after 12 minutes it has passed 3 small towns on the way"
    other = item.replace("12", "40").replace(" 3 ", " 7 ")
    broken = item.replace("12", "40", 1)
    docs = spark.createDataFrame(
        [(1, f"So {item}. Fine."), (2, f"well, {other}"), (3, broken), (4, " ".join(WORDS * 3)), (5, None)], "doc_id long, text string"
    )
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["changed"]) for r in benchmark_passages(docs, bench).collect()}
    assert found == {1: (7, False), 2: (7, True)}
    assert benchmark_passages(nothing, bench).count() == 0


def test_benchmark_items_dense_in_numbers_in_lower_case_or_with_merged_values_are_found(spark):
    car = "A car drives 60 km in 2 hours and 90 km in 3 hours. How far in 5 hours?"
    names = "On the first day of the fair, Maria and Peter sold Anna a basket of apples from Kent, and Oscar paid Maria"
    apples = "every child in the class gets 3 red and 5 green apples and walks for 4 hours before the bell rings"
    bench = spark.createDataFrame([(1, car), (2, names), (3, apples)], "item_id long, text string")
    again = apples.replace("3", "4").replace("5", "4").replace("4 hours", "1 hour")
    texts = [car, car.replace("60", "70").replace("90", "80"), names.lower(), names.upper(), again, "rows of 60 km in 2 hours and 90 km in 3 days"]
    docs = spark.createDataFrame([(i, f"we ask {t} and more") for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["changed"]) for r in benchmark_passages(docs, bench).collect()}
    assert found == {(0, 1, False), (1, 1, True), (2, 2, False), (3, 2, False), (4, 3, True)}


def test_token_counts_match_every_segmentation(spark, docs, nothing):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.1, "ab": -2.5, "ba": -2.6, "▁a": -2.2, "aba": -4.0, "▁ab": -3.1}

    def best(text):
        if not text:
            return 0.0, 0
        ways = [(pieces[text[:k]] + s, n + 1) for k in range(1, len(text) + 1) if text[:k] in pieces for s, n in [best(text[k:])]]
        return max(ways)

    trie = WordTrie(pieces)
    for word in ("a", "ab", "abab", "babab", "aabbaab", "abaaba"):
        assert trie.count(word.encode()) == (1, best("▁" + word)[1])
    assert trie.count("é".encode())[1] == 3
    assert count_tokens(docs, pieces).count() == docs.count() and count_tokens(nothing, pieces).count() == 0


def test_language_model_matches_plain_counts(docs, nothing):
    rows = [(r["doc_id"], [*(r["text"] or "").encode().lower().split(), b"\n"]) for r in docs.collect()]
    one, two = Counter(), Counter()
    for doc_id, words in rows:
        if not is_held_out(doc_id):
            one.update(words)
            two.update(zip([b"\n", *words], words))
    total, kinds = sum(one.values()), len(one)
    single = lambda w: (one[w] + 1) / (total + kinds + 1)
    wanted = sorted(
        (str(i), len(w), sum(math.log10(single(x)) for x in w),
         sum(math.log10((two[a, b] + PRIOR_WORDS * single(b)) / (one[a] + PRIOR_WORDS)) for a, b in zip([b"\n", *w], w)))
        for i, w in rows
    )
    found = sorted((str(r["doc_id"]), r["n_tokens"], r["base_score"], r["score"]) for r in score_documents(docs).collect())
    for got, want in zip(found, wanted, strict=True):
        assert got[:2] == want[:2] and got[2] == pytest.approx(want[2]) and got[3] == pytest.approx(want[3], rel=1e-3)
    assert score_documents(nothing).count() == 0
    assert is_held_out(3) == (zlib.crc32(b"3") % 7 == 2)


def test_elias_fano_gives_back_any_rising_sequence():
    rng = np.random.default_rng(2)
    for top in (3, 1000, 1 << 40):
        values = np.sort(rng.integers(0, top, 3000))
        assert (EliasFano(values)[np.arange(3000)] == values).all()


def test_languages_by_text_declaration_and_host(spark, nothing):
    en, de = "the cat and the dog went to the house", "der hund und die katze gingen in das haus"
    rows = [(i, (en if i % 2 else de) + f" {'x' * (i % 5)}", "en" if i % 2 else "de", "h") for i in range(200)]
    rows += [(900, de, "en", "h"), (901, "12345 !!", "en", "h"), (902, None, None, None)]
    found = {r["doc_id"]: r["language"] for r in identify_document_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[i] == ("en" if i % 2 else "de") for i in range(200))
    assert (found[900], found[901], found[902]) == ("de", "und", "und")
    assert identify_document_languages(nothing).count() == 0


def test_junk_languages_count_as_undeclared(spark):
    en = "the cat and the dog went to the house"
    rows = [(i, en, ["en", "en-GB", "EN_us", f"junk{i}", "xx", "e"][i % 6], "h") for i in range(600)]
    found = identify_document_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {(r["language"], r["declared"]) for r in found.collect()} == {("en", "en"), ("en", None)}


def test_rare_and_unknown_languages_are_not_taken_for_random_text(spark):
    en, el = "the cat and the dog went to the house", "η γάτα και ο σκύλος πήγαν στο σπίτι"
    pl, noise = "wszyscy ludzie rodzą się wolni i równi pod względem swej godności", "xq7Zk vJw0q zXkQ9 wvqJx kZ3xq jjQwx 8vKzq " * 3
    rows = [(i, en, "en", "h") for i in range(400)] + [(i, el, "el", "g") for i in range(500, 502)]
    rows += [(600, pl, None, "p"), (601, noise, None, "p")]
    schema = "doc_id long, text string, lang string, source string"
    docs = spark.createDataFrame(rows, schema)
    found = {r["doc_id"]: r["language"] for r in identify_document_languages(docs).collect()}
    assert [found[i] for i in (0, 500, 501, 600, 601)] == ["en", "el", "el", "mis", "und"]
    unlabelled = spark.createDataFrame([(i, t, None, s) for i, t, _, s in rows[-4:]], schema)
    assert {r["doc_id"] for r in keep_known_languages(spark, unlabelled, "").collect()} == {500, 501, 600}
