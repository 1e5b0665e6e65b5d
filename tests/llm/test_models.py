"""Vector searches, address filter, tokens and toxicity."""

import base64
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.llm import byte_pairs, exact_search, permutation_index, toxicity, url_filter
from clickpath.llm import vectors as vectors_module


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[7][1]) for i in range(40)] + [rows[20]]
    odd = [(3000, None), (3020, [None] * 16), (3040, [float("nan")] * 16), (3060, [float("inf")] * 16), (None, rows[0][1]),
           (3080, [0.0] * 16), (3100, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, rank int")
    return table, dict(rows)


def test_exact_search(vectors):
    table, known = vectors
    known = known | {3080: [0.0] * 16}
    ids = np.array(sorted(known))
    whole = np.floor(np.array([known[i] for i in ids]) * 1024).astype(np.int64)
    expected = [(3100, 0)][:0]
    for at in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[at]
        order = [j for j in np.lexsort((ids, -scores)) if j != at][:10]
        expected += [(int(ids[at]), rank + 1, int(ids[j]), int(scores[j])) for rank, j in enumerate(order)]
    found = exact_search.exact_top_k(table, F.col("vec_id") % 100 == 0).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_exact_search_returns_few_candidates_from_many_blocks(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 9, 3 if i % 4 else 2).astype(float).tolist()) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = vectors_module.search_blocks(table, F.col("vec_id") % 10 == 0, 20, exact_search.search_cells(20), "long", 8)
    ranked = {}
    for r in found.orderBy("query_id", "rank").collect():
        ranked.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    for query in range(0, 60, 10):
        scores = sorted((-int(np.dot(v, rows[query][1])), i) for i, v in rows if i != query and len(v) == len(rows[query][1]))
        assert ranked[query] == scores[:20]


def test_queries_are_not_broadcast_with_their_copies(vectors, capsys):
    table, _ = vectors
    few = F.col("vec_id") % 100 == 0
    found = vectors_module.search_blocks(
        vectors_module.usable_vectors(table), few, 10, exact_search.search_cells(10), "long", 20)
    assert found.count() > 0
    found.collect()
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_approximate_search_recall(vectors):
    table, known = vectors
    ids = np.array(sorted(known))
    data = np.array([known[i] for i in ids])
    found = {}
    for r in permutation_index.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    queries = np.flatnonzero(ids % 20 == 0)
    assert set(found) == {int(ids[q]) for q in queries}
    for at in queries:
        order = [int(ids[j]) for j in np.argsort(-(data @ data[at]), kind="stable") if j != at][:20]
        hits += len(set(order) & {v for v, _ in found[ids[at]]})
        assert all(abs(s - float(np.dot(known[v], data[at]))) < 1e-12 for v, s in found[ids[at]])
    assert hits / (20 * len(queries)) >= 0.9


def test_url_rules_and_classifier(spark):
    rules = [url_filter.Rule("allow", "org"), url_filter.Rule("block", "bad.org", "/x/")]
    urls = ["http://A.Bad.org/x/1?q#f", "https://bad.org/y", "https://bad.org", "bad.org/x/", None, "s://notbad.org/x/?", "x://h?p/"]
    urls += [f"http://spam{i}.net/win/{i}" for i in range(30)] + [f"http://news{i}.net/story/{i}" for i in range(30)]
    pages = spark.createDataFrame([(u, "r") for u in urls], "url string, rule string")
    known = spark.createDataFrame(
        [("spam.net", f"/win/{i}", "block") for i in range(20)] + [("news.net", f"/story/{i}", "allow") for i in range(20)],
        "host string, path string, verdict string",
    )
    rows = {r.page.url: r for r in url_filter.filter_urls(pages, rules, known).collect()}
    assert [(rows[u].host, rows[u].path, rows[u].rule) for u in urls[:7]] == [
        ("a.bad.org", "/x/1", "bad.org/x/"), ("bad.org", "/y", "org/"), ("bad.org", "", None), ("", "", None), ("", "", None),
        ("notbad.org", "/x/", "org/"), ("h", "", None),
    ]
    assert rows[urls[0]].verdict == "block"
    assert {rows[u].verdict for u in urls[7:37]} == {"block"}
    assert {rows[u].verdict for u in urls[37:]} == {"allow"}
    unlabelled = url_filter.filter_urls(pages, [], None)
    assert {r.verdict for r in unlabelled.collect()} == {"allow"}


def test_tokens_equal_the_library(spark):
    import tiktoken

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary = (Path(folder) / "byte_bpe_50k.tiktoken").read_bytes()
    machine = byte_pairs.transducer(vocabulary)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=machine.ranks, special_tokens={})
    rng = np.random.default_rng(1)
    alphabets = ["ab", "etaoin shrdlu", "éàü漢字 \n\t\x1c\x85\u2003'st12🙂", "aaaaab  "]
    texts = ["".join(rng.choice(list(alphabets[i % 4]), rng.integers(0, 40))) for i in range(2000)]
    texts += ["", "<|endoftext|>", "a" * 50_000, "don't   stop\n\n now ", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    ids = docs.select("id", byte_pairs.encode_column("text", vocabulary).alias("ids"))
    for row in ids.select("*", byte_pairs.decode_column("ids", vocabulary).alias("back")).collect():
        text = texts[row.id] or ""
        assert row.back == text
        if len(text) < 50_000:
            assert row.ids == library.encode_ordinary(text)


def test_encoder_forgets_rare_words(monkeypatch):
    tokens = [bytes([b]) for b in range(256)] + [b"12", b"34", b"123", b" 1"]
    vocabulary = b"\n".join(base64.b64encode(t) + b" %d" % rank for rank, t in enumerate(tokens))
    text = " ".join(f"{n}, {n}a" for n in range(5000))
    ids = byte_pairs.Transducer(vocabulary).encode(text)
    monkeypatch.setattr(byte_pairs, "WORDS_REMEMBERED", 50)
    monkeypatch.setattr(byte_pairs, "MOVES_REMEMBERED", 20)
    machine = byte_pairs.Transducer(vocabulary)
    assert machine.encode(text) == ids
    assert len(machine.words) + len(machine.words.older) <= 100
    assert len(machine.moves) + len(machine.moves.older) <= 40
    assert len(machine.glances) <= 40


def test_equal_neighbours_are_computed_once():
    asked = []
    assert byte_pairs.each_once(lambda v: asked.append(v) or v, [1, 1, 2, None, None, 1]) == [1, 1, 2, None, None, 1]
    assert asked == [1, 2, None, 1]


def test_toxicity_learns_terms_and_pairs(spark):
    # made-up insults; "zorp" is only an insult beside "blen"
    rng = np.random.default_rng(4)
    plain = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(1600):
        extra = [["grumf"], ["zorp", "blen"], ["zorp"], ["blen"], []][i % 5]
        rows.append((i, " ".join([*rng.choice(plain, 12), *extra]), int(i % 5 < 2)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(table, table.where("doc_id < 1200").select("doc_id", "toxic"))
    right = [(machine.score(text) >= 0.5) == bool(toxic) for _, text, toxic in rows[1200:]]
    assert np.mean(right) > 0.95
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "grumf"), (2, "grumf")], "doc_id long, text string")
    assert sorted(map(str, (r.doc_id for r in toxicity.drop_toxic(odd, machine).collect()))) in (["1", "None"], [])
    one_label = toxicity.train(table, table.where("toxic = 0").select("doc_id", "toxic"))
    assert one_label.score("grumf") < 0.01
    assert toxicity.train(table, table.limit(0)).score(None) < 0.01


def test_toxicity_learns_rare_insults_beside_many_common_ones(spark):
    # made-up insults: 200 common ones, five to a text, and 40 rare ones, each alone in ten texts
    rng = np.random.default_rng(6)
    insults = ["".join(rng.choice(list("bdfgklmnprstuvz"), 9)) for _ in range(240)]
    common, rare = insults[:200], insults[200:]
    toxic = [common[i % 40 * 5 : i % 40 * 5 + 5] for i in range(600)] + [[word] for word in rare * 10]
    texts = [" ".join([*(f"w{n}" for n in rng.integers(0, 300, 6)), *words]) for words in toxic + [[]] * 4000]
    rows = [(i, text, int(i < len(toxic))) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(table, table.select("doc_id", "toxic"))
    assert np.mean([machine.score(f"w1 w2 {word}") >= toxicity.THRESHOLD for word in rare]) > 0.9
    assert machine.score("w1 w2 w3") < 0.5


def test_a_few_labelled_texts_are_enough_for_toxicity():
    labels = np.arange(60) % 3 == 0
    positions = [np.arange(3 if toxic else 0) for toxic in labels]
    machine = toxicity.fit(np.arange(3), positions, labels.astype(float))
    scores = machine.logits(np.arange(3), np.array([0]), np.array([3]))[0]
    assert 1 / (1 + np.exp(-scores[0])) >= toxicity.THRESHOLD
