"""Corpus operators against brute-force versions on small rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from valuecast.llm import (
    class_lm, components, decontamination, language, mixing, sharding, simhash, suffixes, toxicity, vectors, word_windows,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def rows(df):
    return [r.asDict() for r in df.collect()]


def corpus(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    say = lambda k: " ".join(rng.choices(vocabulary, k=k))
    passage, line = say(60), say(6)
    texts = [say(rng.randint(1, 150)) for _ in range(n)]
    for i in range(5, n, 6):
        texts[i] = f"{say(rng.randint(0, 40))} {passage}\n{line} {say(rng.randint(0, 40))}"
    texts[7] = texts[3]
    texts[8] = texts[3].upper()
    texts += [None, "", " \t\n", "word", "the " * 300, "é" * 150, "ab" * 200, "x" * 5000, passage]
    return [(i * 3, t, "en", f"src{i % 4}" if i % 9 else None, len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_windows_match_brute_force(docs, empty):
    words = {d: (t or "").encode().split() for d, t, *_ in corpus()}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    for row in rows(word_windows.remove_repeated_windows(docs, 35)):
        w = words[row["doc_id"]]
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        assert row["removal"]["size"] == len(w) and row["removal"]["removed"] == len(gone)
        assert row["removal"]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert word_windows.remove_repeated_windows(empty).count() == 0


@pytest.mark.parametrize("piece", [20_000, 2])
def test_repeated_substrings_match_brute_force(docs, empty, monkeypatch, piece):
    monkeypatch.setattr(suffixes, "PIECE", piece)
    got = {r["doc_id"]: r["removal"] for r in rows(suffixes.remove_repeated_substrings(docs, 100))}
    seen = set()
    for doc, text, *_ in sorted(corpus(), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        found = got[doc]
        assert (found["size"], found["removed"], found["spans"]) == (len(data), len(gone), spans)
        assert found["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert suffixes.remove_repeated_substrings(empty).count() == 0


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    rng = random.Random(13)
    say = lambda k: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(k))
    passage = say(50)
    made = [(None, f"{passage} {say(60)}"), (None, say(110)), (7, passage), (7, passage), (7, say(110))]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    words = rows(word_windows.remove_repeated_windows(docs, 35))
    assert sorted((r["doc_id"] or 0, r["removal"]["removed"]) for r in words) == [(0, 0), (0, 50), (7, 0), (7, 50), (7, 50)]
    found = rows(suffixes.remove_repeated_substrings(docs, 100))
    assert sorted((r["doc_id"] or 0, r["removal"]["removed"]) for r in found) == [
        (0, 0), (0, 0), (7, 0), (7, len(passage)), (7, len(passage))]


def test_suffix_sort_orders_and_verifies():
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 30))).encode() for _ in range(200)]
    group = np.sort(np.array([rng.randint(0, 9) for _ in texts]))
    order, common = suffixes._sorted(texts, group)
    expected = sorted(range(200), key=lambda i: (group[i], texts[i], i))
    assert order.tolist() == expected
    for at in range(1, 200):
        a, b = texts[order[at - 1]], texts[order[at]]
        shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert common[at] == (shared if group[at] == group[at - 1] else 0)


def test_simhash_groups_match_brute_force(docs, empty):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))

    codes = {d: fingerprint(t) for d, t, *_ in corpus()}
    root = {d: d for d in codes}
    for _ in codes:
        for a in codes:
            root[a] = min(root[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 3)
    got = rows(simhash.near_duplicates(docs))
    assert {r["id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in got} == {d: (codes[d], root[d]) for d in codes}
    assert simhash.near_duplicates(empty).count() == 0


def test_gray_index_finds_components_of_dense_and_sparse_codes():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, np.uint64)
    codes = np.unique(np.concatenate([centres, *[
        centres ^ (np.uint64(1) << rng.integers(0, 64, 40, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 40, np.uint64))
        for _ in range(60)
    ]]))
    index = simhash.GrayIndex(codes)
    near = np.bitwise_count(index.codes[:, None] ^ index.codes) <= 3
    expected = np.arange(len(codes))
    while True:
        new = np.where(near, expected, len(codes)).min(axis=1)
        if np.array_equal(new, expected):
            break
        expected = new
    assert np.array_equal(index.groups(3), expected)


def test_buckets_in_pieces_give_the_same_groups(spark):
    codes = spark.createDataFrame([(i ^ (i >> 1),) for i in range(500)], "fingerprint long")
    found = simhash.fingerprint_groups(codes, bucket_rows=50)
    assert found.count() == 499 and {r["root"] for r in found.collect()} == {0}


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 105), (105, 103), (7, 7), (200, 201), (201, 200)]
    got = {r["vertex"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 103: 100, 105: 100, 201: 200}


def test_shards_move_only_to_the_new_one_and_slots_have_no_gaps(spark, docs, empty):
    keys = spark.range(3000).withColumnRenamed("id", "doc_id")
    got = rows(sharding.assign_shards(keys, "doc_id", [1, 1, 2, 0]))
    slots, sizes = defaultdict(list), Counter(r["shard"] for r in got)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == {0, 1, 2} and 0.4 < sizes[2] / 3000 < 0.6
    clash = docs.selectExpr("doc_id", "'old' AS shard").unionAll(docs.selectExpr("CAST(NULL AS long)", "'old'"))
    placed = rows(sharding.assign_shards(clash, "doc_id", [1] * 4))
    assert len(placed) == 2 * len(corpus()) and all(isinstance(r["shard"], int) for r in placed)
    assert sharding.assign_shards(empty, "doc_id", [1] * 4).count() == 0


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    made = [(i, rng.choice(["a", "b", "B", None, "c"]), rng.randint(0, 30), rng.choice([None, 2.0, 0.5])) for i in range(3000)]
    docs = spark.createDataFrame(made, "doc_id long, source string, size long, quality double")
    got = rows(mixing.mix_sources(docs))
    sizes = Counter()
    for _, source, size, _ in made:
        sizes[source] += size
    weights = dict(zip(["B", "a", "b", "c", None], [3, 1, 2, 3, 1]))
    target, left, open_ = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_:
        share = left / sum(weights[s] for s in open_)
        left = 0
        for source in list(open_):
            target[source] += share * weights[source]
            if target[source] >= 2 * sizes[source]:
                left += target[source] - 2 * sizes[source]
                target[source] = 2 * sizes[source]
                open_.discard(source)
    taken = Counter()
    for r in got:
        assert r["target"] == pytest.approx(target[r["source"]]) and r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert len(got) == 3000 and all(abs(taken[s] - target[s]) <= 15.5 for s in sizes)
    assert {r["doc_id"]: r["taken"] for r in rows(mixing.mix_sources(docs.repartition(7)))} == {r["doc_id"]: r["taken"] for r in got}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert {r["taken"] for r in rows(mixing.mix_sources(docs.where("size = 0")))} == {0}


def test_leaks_are_found_and_clean_texts_left_alone(spark, empty):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("klmnopqrst", k=rng.randint(2, 6))) for _ in range(400)]
    say = lambda k: " ".join(rng.choices(vocabulary, k=k))
    items = [(i, say(rng.randint(20, 50))) for i in range(150)] + [(900, None), (901, ""), (902, "too short"), (None, say(30))]
    index = decontamination.index_items(spark.createDataFrame(items, "item_id long, text string"))
    texts = {i: say(rng.randint(0, 400)) for i in range(100)}
    truth = {}
    for i in range(0, 100, 7):
        truth[i] = i
        texts[i] += " " + (items[i][1].upper().replace(" ", ",  ") if i % 2 else items[i][1]) + " " + texts[i + 1]
    docs = spark.createDataFrame([*texts.items(), (1000, None), (1001, "")], "doc_id long, text string")
    got = rows(docs.select("doc_id", decontamination.leaked_items(index, "text").alias("leaks")))
    assert {r["doc_id"]: [m["item_id"] for m in r["leaks"]] for r in got} == {
        **{i: [truth[i]] if i in truth else [] for i in texts}, 1000: [], 1001: []}
    assert decontamination.index_items(empty.selectExpr("doc_id AS item_id", "text")) == []


def test_short_and_unanswered_items_are_found_whole(spark):
    long = "which of these seven rivers runs through the old town of the northern province"
    items = [(1, "Who wrote Emma?", "Jane Austen"), (2, long, None), (3, "Capital of Peru?", " ?"), (4, None, "forty two"),
             (5, "Why?", "the light bends as it enters the water at an angle of thirty degrees"), (6, None, "..")]
    index = decontamination.index_items(spark.createDataFrame(items, "item_id long, question string, answer string"))
    cases = {
        "Quiz. Who wrote Emma? Answer: Jane Austen. Next": [1], "Jane Austen, who wrote Emma, was born here": [],
        f"so {long.upper()}?": [2], "the capital of Peru": [3], "Peru has a capital of note": [], "it is forty-two": [4],
        f"Why? {items[4][2]}": [5], "": [], "who wrote emma " + "and " * 40 + "jane austen": [],
        "and " * 17 + "who wrote emma jane austen": [1],
    }
    docs = spark.createDataFrame([(t,) for t in cases], "text string")
    got = rows(docs.select("text", decontamination.leaked_items(index, "text").alias("leaks")))
    assert {r["text"]: [m["item_id"] for m in r["leaks"]] for r in got} == cases
    plain = decontamination.index_items(spark.createDataFrame([(1, "alpha beta gamma"), (2, "omega")], "item_id long, text string"))
    texts = spark.createDataFrame([("an alpha beta gamma ray",), ("alpha beta or gamma",), ("the omega",)], "text string")
    got = rows(texts.select(decontamination.leaked_items(plain, "text").alias("leaks")))
    assert [[m["item_id"] for m in r["leaks"]] for r in got] == [[1], [], [2]]


def test_wand_finds_every_item_above_the_threshold():
    rng = random.Random(6)
    items = [(i, [rng.randint(1, 80) for _ in range(12)], [rng.randint(1, 80) for _ in range(3)]) for i in range(300)]
    index = decontamination.ItemIndex(items)
    for _ in range(60):
        query = np.array(sorted(rng.sample(range(len(index.terms)), 30)))
        scores = [sum(index.postings[t].get(i, 0.0) for t in query) for i in range(300)]
        got = dict(index.search(query, 0.5))
        assert sorted(got) == [i for i, s in enumerate(scores) if s >= 0.5]
        assert all(got[i] == pytest.approx(scores[i]) for i in got)


def test_toxic_words_are_learned_and_disguises_seen_through(spark, empty):
    rng = random.Random(7)
    plain = ["".join(rng.choices("bcdfgnoru", k=5)) for _ in range(200)]
    made, labels = [], []
    for i in range(400):
        words = rng.choices(plain, k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = "zorvak" + rng.choice(["", "en", "ul"])  # an invented insult
        made.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(made, "doc_id long, text string")
    lexicon = toxicity.fit_lexicon(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    cases = {"you zorvakov": 1, "you 1D10T": 1, "an іdiоt": 1, "the trash can": 0, "the trash": 1, "": 0, None: 0, "bcdfg": 0}
    frame = spark.createDataFrame([(t, y) for t, y in cases.items()], "text string, toxic int")
    for r in rows(frame.withColumn("score", toxicity.toxicity(lexicon, "text"))):
        assert 0 <= r["score"] <= 1 and (r["score"] >= 0.5) == bool(r["toxic"]), r
    unlearned = toxicity.fit_lexicon(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert frame.where(toxicity.toxicity(unlearned, "text") >= 0.5).count() == 3


def test_short_toxic_words_are_learned_as_whole_words(spark):
    rng = random.Random(12)
    plain = ["".join(rng.choices("bcdfgnoru", k=5)) for _ in range(200)]
    made = [(i, " ".join(rng.choices(plain, k=30) + ["zok"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]  # an invented insult
    sample = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit_lexicon(sample.select("doc_id", "text"), sample.select("doc_id", "toxic"))
    cases = spark.createDataFrame([("you zok", 1), ("Z0K!", 1), ("you zokar", 0), ("bcdfg", 0)], "text string, toxic int")
    for r in rows(cases.withColumn("score", toxicity.toxicity(lexicon, "text"))):
        assert (r["score"] >= 0.5) == bool(r["toxic"]), r


def test_languages_held_out(spark, empty):
    rng = random.Random(8)
    parts = {"xa": ["the", "ing", "sh", "tion", "ea"], "xb": ["ung", "sch", "ei", "zu", "ä"], "xc": ["ción", "que", "os", "ll", "ñ"]}
    speak = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(25))
    made = [(i, speak(lang), lang) for i, lang in enumerate(rng.choices(list(parts), k=300))]
    model = language.fit_languages(spark.createDataFrame(made[:200], "doc_id long, text string, lang string"))
    test = spark.createDataFrame([*made[200:], (900, None, "und"), (901, "12 .. 7", "und"), (902, "", "und")],
                                 "doc_id long, text string, lang string")
    got = rows(test.withColumn("found", language.identify_language(model, "text")))
    assert all(r["found"]["lang"] == r["lang"] and 0 <= r["found"]["score"] <= 1 for r in got)
    nothing = language.fit_languages(empty)
    assert {r["found"]["lang"] for r in rows(test.withColumn("found", language.identify_language(nothing, "text")))} == {"und"}


@pytest.mark.parametrize("frequent", [0, 40, 250_000])
def test_class_model_scores(docs, frequent):
    tokens = {d: (t or "").encode().lower().split() + [None] for d, t, *_ in corpus()}
    train = Counter(w for d, t in tokens.items() if d % 2 for w in t)
    total, distinct = sum(train.values()), len(train)
    model = class_lm.fit_class_model(docs.where("doc_id % 2 = 1"), frequent=frequent, leading=20, classes=4)
    hashes = {w: next(class_lm.tokens([pa.array([w.decode()])]))[0][0] for t in tokens.values() for w in t if w}
    rank = dict(zip(model.words.tolist(), model.order.tolist()))
    # All frequent words have one of the four classes; rare words and the end have their own.
    assert set(model.word_class[:-2]) <= set(range(4)) and model.word_class[-2:].tolist() == [5, 6]
    of = lambda w: int(model.word_class[-1 if w is None else rank.get(int(hashes[w]), -2)])

    pairs = np.zeros((7, 7))
    for d, t in tokens.items():
        for before, after in zip([None, *t], t) if d % 2 else ():
            pairs[of(before), of(after)] += 1
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + 7)
    follows = (pairs + 5 * share) / (pairs.sum(axis=1, keepdims=True) + 5)
    in_class = Counter()
    for w, n in train.items():
        in_class[of(w)] += n
    unseen = in_class[5] + sum(of(w) == 5 for w in train if w) + 1

    for r in rows(class_lm.score_texts(model, docs.select("doc_id", "text"))):
        words = tokens[r["doc_id"]]
        base = sum(math.log10((train[w] + 1) / (total + distinct + 1)) for w in words)
        assert r["n_tokens"] == len(words) and r["n_known"] == sum(w in train for w in words)
        assert r["base_score"] == pytest.approx(base)
        score = sum(math.log10(follows[of(b), of(w)]) for b, w in zip([None, *words], words))
        score += sum(math.log10((train[w] + 1) / unseen if of(w) == 5 else train[w] / in_class[of(w)]) for w in words if w)
        assert r["score"] == pytest.approx(score)
    assert model.n_tokens == total


def test_neighbours_of_each_word_are_summed_in_a_row_of_their_own(spark):
    rng, of, total = np.random.default_rng(6), np.r_[np.arange(3000) % 4, 5, 6], 7
    texts = [np.r_[rng.integers(0, 3001, 400), 3001].astype(np.int32) for _ in range(30)]
    lines = spark.createDataFrame([(bytearray(t.tobytes()),) for t in texts], "line binary").repartition(5)
    around, between = class_lm.neighbour_counts(lines, of, total)
    after, before = np.zeros((3002, total), int), np.zeros((3002, total), int)
    for t in texts:
        line = np.r_[3001, t]
        np.add.at(after, (line[:-1], of[line[1:]]), 1)
        np.add.at(before, (line[1:], of[line[:-1]]), 1)
    met = rows(around)
    assert sorted(r["word"] for r in met) == np.flatnonzero(after[:3000].any(axis=1)).tolist()
    for r in met:
        assert np.frombuffer(r["counts"], np.int64).tolist() == [*after[r["word"]], *before[r["word"]]]
    assert between.tolist() == [after[of == c].sum(axis=0).tolist() for c in range(total)]


def test_exchange_stops_where_no_single_move_helps():
    pairs = np.random.default_rng(11).poisson(3, (16, 16)).astype(float)

    def likelihood(of):
        member = np.eye(6)[of]
        between = member.T @ pairs @ member
        f = lambda x: (x[x > 0] * np.log(x[x > 0])).sum()
        return f(between) - f(between.sum(axis=0)) - f(between.sum(axis=1))

    of = class_lm.exchange_classes(pairs, 4, fixed=2, rounds=100)
    assert of[14:].tolist() == [4, 5] and likelihood(of) > likelihood(np.r_[np.arange(14) % 4, 4, 5])
    for word in range(14):
        for other in range(4):
            assert likelihood(np.where(np.arange(16) == word, other, of)) <= likelihood(of) + 1e-6


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    x[100:130] = x[100]  # a group of copies
    made = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15), (None, [1.0] * 16)]
    df = vectors.usable_vectors(spark.createDataFrame(made + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    found = defaultdict(list)
    for r in sorted(rows(vectors.nearest_neighbours(df, df.where("vec_id % 20 = 0"), sample_rows=1000, piece_rows=40)),
                    key=lambda r: r["rank"]):
        found[r["query_id"]].append(r["vec_id"])
    hits = 0
    for q in range(0, 3000, 20):
        score = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:20]
        hits += len(set(best) & set(found[q]))
        assert len(found[q]) == 20
    assert hits / (150 * 20) >= 0.9
    few = rows(vectors.nearest_neighbours(df.where("vec_id < 5"), df.where("vec_id = 0")))
    assert [r["rank"] for r in few] == [1, 2, 3, 4]
    assert vectors.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_neighbours_among_many_copies(spark):
    # Every other row, made up for the test, is a copy of the vector that scores highest with all.
    x = np.random.default_rng(10).uniform(0, 1, (600, 8))
    x[::2] = 3.0
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    found = defaultdict(list)
    for r in sorted(rows(vectors.nearest_neighbours(df, df.where("vec_id % 5 = 0"), piece_rows=10)), key=lambda r: r["rank"]):
        found[r["query_id"]].append(r["vec_id"])
    assert len(found) == 120
    for query, near in found.items():
        assert near == [i for i in range(0, 44, 2) if i != query][:20]


def test_neighbours_of_unlike_queries(spark):
    # Made up for the test: tight groups, every twentieth row far from all of them, and a few very long vectors.
    rng = np.random.default_rng(12)
    x = 3 * rng.normal(size=(40, 24))[rng.integers(0, 40, 6000)] + 0.1 * rng.normal(size=(6000, 24))
    x[::20] = rng.normal(size=(300, 24))
    x[7:6000:400] *= 30
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    found = defaultdict(set)
    for r in rows(vectors.nearest_neighbours(df, df.where("vec_id % 20 = 0"), sample_rows=1000, leaf_rows=20)):
        found[r["query_id"]].add(r["vec_id"])
    hits = 0
    for q in range(0, 6000, 20):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-score)[:20].tolist()))
    assert hits / (300 * 20) >= 0.9
