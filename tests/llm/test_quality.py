"""Quality scores on held-out texts; all texts are made up for the tests."""

import random

import numpy as np

from clickpath.llm import quality


def some_texts(n):
    """(text, is good): prose, and menus, shouting and repeated words."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9)))
    for i in range(n):
        words = [word() for _ in range(rng.randrange(20, 200))]
        if i % 5:
            yield " ".join(w + rng.choice(["", "", "", ",", ".\n"]) for w in words), 1
        else:
            yield rng.choice([" | ".join(words), " ".join(words).upper(), " ".join(w for w in words for _ in range(9))]), 0


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, text, good, "x") for i, (text, good) in enumerate(some_texts(1500))]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    model = quality.train(table, table.where("doc_id < 1000").select("doc_id", "quality"))
    scores = model.scores([text for _, text, *_ in rows[1000:]])
    good = np.array([row[2] == 1 for row in rows[1000:]])
    assert np.mean((scores >= quality.THRESHOLD) == good) > 0.97
    asked = table.select("doc_id", quality.quality_column("text", model).alias("score")).where("doc_id >= 1000")
    assert np.allclose([r.score for r in asked.orderBy("doc_id").collect()], scores)


def test_line_is_a_quantile(spark):
    line = lambda values, below: quality.quantile_line(spark.createDataFrame([(v,) for v in values], "value double"), below)
    assert line([5.0, 6.0, 7.0, 1.0, 0.0, 2.0], 2) == 1.5
    assert line([3.0] * 900 + [1.0] * 100, 100) == 2.0
    assert line([3.0] * 900 + [1.0] * 100, 101) == 3.0
    values = np.random.default_rng(4).lognormal(0, 4, 5000)
    assert line(values.tolist(), 1234) == np.sort(values)[1233:1235].mean()


def test_all_labelled_documents_count(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["ab", "Cde", "f|", "gh.", "9", "ijklm"]) for _ in range(rng.randrange(3, 30))) for _ in range(9000)]
    rows = [(i, text, int(text.count("|") < 4 or i % 7 == 0)) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table, table.select("doc_id", "quality"), rows_per_block=1000)
    assert (model.scores(texts) < quality.THRESHOLD).sum() == sum(not good for *_, good in rows)


def test_a_rare_label_is_in_every_block(spark):
    rows = [(i, int(i >= 5), [float(i)]) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, quality int, measures array<double>")
    blocks = quality.deal_blocks(table, 995, 5, 100).collect()
    assert len(blocks) == 10 and all(sorted(b.bad) == [0, 1, 2, 3, 4] for b in blocks)
    assert sorted(v for b in blocks for v in b.good) == list(range(5, 1000))


def test_odd_labels_and_texts(spark):
    table = spark.createDataFrame([(1, "a b", 1), (1, "a b", 0), (2, None, 0), (None, "c", 1), (3, "", None)],
                                  "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality")
    odd = [None, "", " \n", "|", "a" * 100_000, "\ud83d"]
    assert (quality.train(table, labels).scores(odd) < 0.01).all()
    assert (quality.train(table, labels.where("quality = 1")).scores(odd) > 0.99).all()
    assert (quality.train(table.limit(0), labels.limit(0)).scores(odd) > 0.99).all()
    assert len(quality.train(table, labels).scores([])) == 0
