"""Text-corpus operators against brute-force versions on small rows, odd ones included.

All texts, credentials and personal data below are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import decontamination, katz, line_dedup, mixing, pii, quality_forest, secret_scan, sharding, simhash, toxicity
from mercato.llm.automata import compile_rules
from mercato.llm.components import connected_components
from mercato.llm.spans import joined

ODD = [(1, None), (2, ""), (3, "  \n\t"), (4, "a b c"), (4, "a b c"), (None, "a b c"), (5, "é ß 😀 " * 300)]
DOCS = "doc_id long, text string"


def docs_of(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def random_texts(parts, count, longest, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, longest))) for _ in range(count)]


def test_automaton_equals_regular_expressions():
    rules = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("(AKIA[A-Z0-9]+)", 1, 20),
        "hex": ("([0-9a-f]+)", 1, 24),
    }
    parts = ["password", "SeCret", "token", "api_key", '"', "'", " ", ":", "=", "abcdef", "0123456789", "AKIA", "ABCDEFGH", "é", "\n"]
    automaton = compile_rules(secret_scan.RULES)
    for text in random_texts(parts, 3000, 14):
        expected = sorted(
            (m.start(), k, m.end())
            for k, (pattern, group, least) in enumerate(rules.values())
            for m in re.finditer(pattern, text)
            if len(m[group]) >= least
        )
        found = [s for s in automaton.spans(text) if s[0] in rules]
        assert found == [(list(rules)[k], start, end) for start, k, end in expected]


def test_secrets_of_odd_rows(spark):
    rows = secret_scan.find_secrets(docs_of(spark, ODD).withColumn("secrets", F.lit(1))).collect()
    assert len(rows) == len(ODD) and all(r["secrets"] == [] for r in rows)


def test_personal_data_equals_regular_expressions(spark):
    def luhn(digits):
        return sum(v - 9 if v > 9 else v for v in (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))) % 10 == 0

    def digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    parts = ["a@b.c", "x_", "@", ".", "1.2.3.4", "256", "4111 1111 1111 1111", "-", " ", "+1", "(555)", "555-1234", "0", "é", "😀"]
    texts = [*random_texts(parts, 1500, 12), None, "", "a" * 50000]
    found = pii.find_personal_data(docs_of(spark, list(enumerate(texts))))
    spans = dict(found.select("doc_id", joined("base", pii.BASE_KINDS, by_start=False)).collect())
    for i, text in enumerate(texts[:-1]):
        expected = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, (pattern, valid) in rules.items()
            for m in re.finditer(pattern, text or "")
            if valid(m[0])
        ]
        assert spans[i] == ",".join(expected)


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abcdefghij") * 3 for _ in range(120)) for _ in range(20)]
    texts += [t.replace("aaa", "zzz", k) for t in texts for k in (1, 2, 3)] + [None, "", "one", "one"]
    rows = simhash.duplicate_groups(docs_of(spark, list(enumerate(texts)))).collect()
    prints = {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    assert len(set(group.values())) < len(texts)


def test_one_document_of_each_group_stays(spark):
    kept = [r["doc_id"] for r in simhash.one_per_group(docs_of(spark, ODD)).collect()]
    assert sorted(kept) == [1, 4, 5]


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges.union(spark.createDataFrame([(900, 901)], "a long, b long")))
    sizes = sorted(r["count"] for r in found.groupBy("component").count().collect())
    assert sizes == [2, 201]
    assert connected_components(edges.limit(0)).count() == 0


def test_repeated_passages_go_and_first_lines_stay(spark):
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\nb\n c\nd\ny"), (3, "a\nb\nc\nd\ne"), (4, "a"), (5, "b\nq\nd"), (6, None), (7, "")]
    texts = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs_of(spark, rows)).collect()}
    assert texts == {1: rows[0][1], 2: "x\ny", 3: "", 4: "a", 5: "b\nq\nd", 6: None, 7: ""}


def test_long_passages_on_one_or_two_lines_go(spark):
    long, half, short = (" ".join(f"{w}{i}" for i in range(n)) for w, n in (("a", 60), ("b", 30), ("c", 20)))
    rows = [(i, f"x{i}\n{long}\ny{i}\n{half}\n\n {half}\nz{i}\n{short}\nw{i}") for i in range(3)] + [(3, long)]
    texts = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs_of(spark, rows)).collect()}
    assert texts == {0: rows[0][1], 3: ""} | {i: f"x{i}\ny{i}\n\nz{i}\n{short}\nw{i}" for i in (1, 2)}


def test_reordered_items_are_found(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    turned = "So: seven eight nine ten eleven twelve, then ONE two three four five six!"
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    rows = [(1, item), (2, turned), (3, "one two three four five and more"), *ODD[:3]]
    found = decontamination.find_benchmark_items(docs_of(spark, rows), benchmark).collect()
    tiles = [(r["doc_id"], [(x["item_id"], x["coverage"], x["tiles"]) for x in r["benchmark_items"]]) for r in found]
    assert tiles == [(1, [(7, 1.0, 1)]), (2, [(7, 1.0, 2)]), (3, []), (1, []), (2, []), (3, [])]


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "x" * (i % 50)) for i in range(3000)] + ODD
    placed = sharding.shard_documents(docs_of(spark, rows), 4).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and sizes.max() - sizes.min() <= 50
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_rebalancing_edits_few_slots():
    loads = {slot: 100 + slot % 7 for slot in range(64)}
    before = sharding.rebalance(sharding.first_assignment(4, 64), loads, 4)
    after = sharding.rebalance(before, loads, 5)
    moved = [s for s in after if after[s] != before[s]]
    assert all(after[s] == 4 for s in moved) and 10 <= len(moved) <= 15


def test_weights_reach_their_targets(spark):
    cells = spark.createDataFrame(
        [("a", "en", "prose", 900), ("a", "de", "prose", 50), ("b", "en", "prose", 30), (None, "de", "table", 20)],
        "source string, lang string, topic string, tokens long",
    )
    wanted = spark.createDataFrame([("en", 0.5), ("de", 0.5)], "lang string, share double")
    fitted = mixing.fitted_weights(cells, axes=("lang",), targets={"lang": wanted}).toPandas()
    assert fitted.groupby("lang")["weight"].sum().round(6).to_dict() == {"en": 0.5, "de": 0.5}


def test_a_rare_language_does_not_shrink_the_sample(spark):
    common = [(i, "word " * 100, f"s{i % 3}", "en" if i % 4 else "de") for i in range(3000)]
    docs = spark.createDataFrame([*common, (3000, "mot " * 100, "s0", "fr")], f"{DOCS}, source string, lang string")
    found = mixing.sampling_probabilities(docs).select("mix.*").toPandas()
    assert found["probability"].mean() == pytest.approx(mixing.KEPT, abs=0.001)
    by_lang = found.groupby("lang")["probability"].mean()
    assert by_lang["fr"] == pytest.approx(1) and by_lang["en"] < by_lang["de"] < 1


def test_contradicting_targets_empty_no_cell(spark, caplog):
    cells = [(f"s{i}", "en", "prose", 1000) for i in range(5)] + [("s5", "en", "prose", 100), ("s5", "fr", "prose", 900)]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    found = mixing.fitted_weights(cells, kept=0.7).toPandas()
    share = found["weight"] * 0.7 * found["tokens"].sum() / found["tokens"]
    assert share.min() > 0.1 and share.max() <= 1 + 1e-9
    assert "cannot all be met" in caplog.text


def test_mixing_keeps_columns_and_odd_rows(spark):
    docs = docs_of(spark, ODD).withColumns({"source": F.lit(None).cast("string"), "lang": F.lit("en"), "weight": F.lit(1)})
    assert mixing.sampling_probabilities(docs).count() == len(ODD)
    assert mixing.sample_to_targets(docs).columns == docs.columns


def test_mixing_leaves_the_documents_columns_alone(spark):
    mine = {"source": "a", "lang": "en", "topic": "sport", "n_tokens": "x", "probability": "y", "mix": "z", "_source": "q", "_cell": "r"}
    docs = docs_of(spark, [(k, f"some words {k}") for k in range(40)]).withColumns({n: F.lit(v) for n, v in mine.items()})
    kept = mixing.sample_to_targets(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert 10 < len(rows) < 40 and all({n: r[n] for n in mine} == mine for r in rows)
    topics = mixing.sampling_probabilities(docs.drop("mix")).select("mix.topic").distinct().collect()
    assert [r.topic for r in topics] == ["sport"]


def test_mixing_shuffles_no_texts_and_also_works_beyond_the_broadcast(spark, monkeypatch):
    docs = docs_of(spark, [(k, f"some words {k}") for k in range(200)])
    docs = docs.withColumns({"source": F.concat(F.lit("s"), F.col("doc_id") % 7), "lang": F.lit("en")})
    plain = mixing.sampling_probabilities(docs)
    assert "BroadcastHashJoin" in plain._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(mixing, "BROADCAST_CELLS", 0)
    spread = mixing.sampling_probabilities(docs)
    key = ["doc_id"]
    assert plain.orderBy(*key).collect() == spread.orderBy(*key).collect()


def test_an_edit_of_the_shard_map_can_be_repeated(spark, tmp_path):
    docs, path = docs_of(spark, [(k, "x" * (k % 50)) for k in range(500)]), str(tmp_path / "map")
    sharding.shard_documents(docs, 3, map_path=path)
    assert sharding.read_assignment(spark, path).count() == sharding.SLOTS
    first = sharding.read_assignment(spark, path, 1).collect()
    for _ in range(2):
        placed = sharding.shard_documents(docs, 5, map_path=path, version=1)
        assert placed.count() == 500 and placed.select("shard").distinct().count() == 5
    assert sharding.read_assignment(spark, path, 1).collect() == first
    assert sharding.read_assignment(spark, path).count() == sharding.SLOTS


def test_texts_go_to_the_shards_of_their_documents(spark):
    docs = docs_of(spark, [*ODD, *[(k, "y" * k) for k in range(100, 300)]]).withColumns({"size": F.lit("mine"), "shard": F.lit(99)})
    texts = sharding.with_shards(docs, 4)
    assert texts.columns == docs.columns and texts.count() == docs.count()
    placed = sharding.shard_documents(docs, 4).select("doc_id", "shard")
    key = ["doc_id", "shard"]
    assert texts.select(*key).orderBy(*key).collect() == placed.orderBy(*key).collect()


def test_positions_in_a_text_full_of_addresses(spark):
    text = " ".join(f"user{k}@mail{k}.example" for k in range(3 * pii.BLOCK + 5))
    found = pii.find_personal_data(docs_of(spark, [(1, text)])).first()["personal_data"]
    assert [text[s["start"] : s["end"]] for s in found if s["kind"] == "email"] == text.split()


def test_verdicts_do_not_depend_on_row_order(spark):
    rng = random.Random(9)
    words = ["sun", "moon", "river", "stone", "cloud", "#", "UP"]
    texts = [" ".join(rng.choice(words[: 5 + (k % 10 == 0) * 2]) for _ in range(rng.randint(15, 60))) for k in range(400)]
    texts = [f"{t} grumbled" if k % 8 == 1 else t for k, t in enumerate(texts)]
    labels = spark.createDataFrame([(k, int(k % 10 > 0), int(k % 8 == 1)) for k in range(400)], "doc_id long, quality int, toxic int")
    results = []
    for parts in (1, 7):
        docs = docs_of(spark, list(enumerate(texts))).repartition(parts, F.col("text"))
        judged = quality_forest.judge_quality(docs, labels).select("doc_id", "score", "kept").orderBy("doc_id").collect()
        scored = toxicity.score_toxicity(docs, toxicity.tagger_from_labels(docs, labels)).select("doc_id", "score")
        results.append((judged, scored.orderBy("doc_id").collect()))
    assert results[0] == results[1]


def test_text_counts():
    passage = " ".join(f"w{i}" for i in range(8))
    counts = dict(zip(quality_forest.COUNTS, quality_forest.text_counts(f"{passage}\n#x |\n{passage}\nend")))
    assert counts == {"n_words": 19, "word_chars": 38, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 16, "n_upper": 0}
    assert quality_forest.text_counts(None) == quality_forest.text_counts("") == (0,) * 6


def test_forest_finds_the_odd_one():
    rows = np.random.default_rng(0).normal(size=(500, 3))
    rows[7] = 12
    assert quality_forest.IsolationForest.fit(rows, 20).score(rows).argmax() == 7


def test_marginals_equal_enumeration():
    emission, change = np.array([[0.5, -1.0, 2.0]]), np.array([[0.3, -0.2], [0.1, 0.7]])
    paths = [(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    weight = [math.exp(sum(e * s for e, s in zip(emission[0], p)) + change[p[0], p[1]] + change[p[1], p[2]]) for p in paths]
    expected = [sum(w for p, w in zip(paths, weight) if p[k]) / sum(weight) for k in range(3)]
    toxic, steps = toxicity.marginals(emission, np.ones((1, 3), dtype=bool), change)
    assert toxic[0] == pytest.approx(expected) and steps.sum() == pytest.approx(2)


def test_tagger_finds_inflected_words():
    rng = random.Random(4)

    def plain():
        return " ".join(rng.choice(["sun", "moon", "river", "stone", "cloud"]) for _ in range(20))

    sample = [(plain(), 0) for _ in range(150)] + [(f"{plain()} grumbl{e} {plain()}", 1) for e in ("ed", "ing", "er") for _ in range(20)]
    tagger = toxicity.fit_tagger(sample)
    text = "The river grumbles. All calm"
    assert [text[a:b] for a, b, _ in tagger.spans(text)] == ["grumbles"]
    low, high = tagger.score(np.array([tagger.amount(t) for t in (None, text)]))
    assert low < 0.3 < high


def test_tagger_learns_from_the_end_of_long_sentences():
    calm = " ".join(f"word{i}" for i in range(40))
    tagger = toxicity.fit_tagger([(f"{calm} grobnik {i}", 1) for i in range(60)] + [(f"{calm} {i}", 0) for i in range(60)])
    assert tagger.weights["grobnik"] > 0


def test_backoff_equals_a_recursive_version_and_sums_to_one():
    texts = ["abra cadabra abra", "bar cab", "é abra"] * 3
    seen = Counter(int(g) for t in texts for piece in katz.gram_keys(t) for g in piece)
    factors = {k: [(r - 0.5) / r for r in range(1, 6)] for k in range(1, katz.ORDER + 1)}
    counts = {k: Counter() for k in factors}
    for gram, n in seen.items():
        for k in factors:
            counts[k][gram % 256**k] += n

    def probability(gram, order):
        if order == 0:
            return 1 / 256
        here = {g: n for g, n in counts[order].items() if g >> 8 == gram >> 8}
        if not here:
            return probability(gram % 256 ** (order - 1), order - 1)
        kept = {g: n * factors[order][n - 1] if n <= 5 else n for g, n in here.items()}
        freed = sum(here.values()) - sum(kept.values()) or 1
        if gram in here:
            return kept[gram] / (sum(kept.values()) + freed)
        unseen = 1 - sum(probability(g % 256 ** (order - 1), order - 1) for g in here)
        return freed / (sum(kept.values()) + freed) / unseen * probability(gram % 256 ** (order - 1), order - 1)

    context = int(next(katz.gram_keys("abra"))[3]) % 256 ** (katz.ORDER - 1)
    grams = np.array(sorted({*seen, *(context * 256 + b for b in range(256))}))
    p = katz.letter_probabilities(grams, np.array([float(seen[int(g)]) for g in grams]), katz.ORDER, factors)
    assert p == pytest.approx([probability(int(g), katz.ORDER) for g in grams])
    assert p[grams >> 8 == context].sum() == pytest.approx(1)


def test_long_texts_come_in_pieces(monkeypatch):
    text = "a long text é with  many\nwords"
    whole = np.concatenate([*katz.gram_keys(text)])
    monkeypatch.setattr(katz, "CHUNK_KEYS", 7)
    assert np.concatenate([*katz.gram_keys(text)]).tolist() == whole.tolist()


def test_language_model_equals_counting_words(spark):
    texts = random_texts(["sun ", "Moon ", "river\n", "é "], 40, 30)
    rows = katz.score_texts(docs_of(spark, list(enumerate(texts))), F.col("doc_id") % 4 == 0).collect()
    words = [[*t.lower().split(), None] for t in texts]
    known = Counter(w for k, ws in enumerate(words) if k % 4 for w in ws)
    total = sum(known.values())
    for r in rows:
        own = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(known[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in own))
        assert r["score"] < 0


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_and_empty_tables_give_defined_results(spark, rows):
    docs = docs_of(spark, rows).withColumn("score", F.lit("mine"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert katz.score_texts(docs, F.lit(False)).count() == len(rows)
    assert quality_forest.judge_quality(docs, labels).count() == len(rows)
    assert toxicity.score_toxicity(docs, toxicity.tagger_from_labels(docs, labels)).count() == len(rows)
    assert simhash.duplicate_groups(docs).count() == len(rows)
    assert line_dedup.drop_repeated_lines(docs).count() == len(rows)
    assert pii.find_personal_data(docs).count() == len(rows)
    assert sharding.shard_documents(docs, 3).count() == len(rows)
