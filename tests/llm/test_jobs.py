"""The runnable corpus jobs and the pipeline, on a small folder of tables with odd rows and on an empty one.

All texts, insults and credentials are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import brute
import pytest

import corpus_pipeline
from clickpath.llm import jobs

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
}
COLUMNS = {
    "source_mix": ["doc_id", "source", "size", "source_size", "target", "taken"],
    "near_duplicate_groups": ["doc_id", "fingerprint", "component_id"],
    "repeated_passages": ["doc_id", "n_words", "n_removed", "kept_sha256"],
    "exact_neighbours": ["query_id", "rank", "vec_id", "score"],
    "judged_urls": ["page_id", "host", "path", "rule", "verdict", "block_score"],
    "approximate_neighbours": ["query_id", "rank", "vec_id", "score"],
    "repeated_lines": ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
    "found_secrets": ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    "toxicity_scores": ["doc_id", "held_out", "score", "predicted"],
    "phrase_table": ["lang", "rank", "phrase", "a", "l", "r", "n", "score"],
    "quality_scores": ["doc_id", "held_out", "score", "predicted"],
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = ["some", "word", "or", "Other", "ñu", "token=abcdef12", "deadbeef" * 4]
    found = [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(80)]
    line = "a line that is found in many documents"
    found += [f"{t}\n{line}\nend {i}" for i, t in enumerate(found[:9])] + [found[0]] * 3 + [None, "", " \n"]
    return [t if t is None or i % 3 else f"{t} zorgh" for i, t in enumerate(found)]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory, texts):
    rng = random.Random(2)
    rows = {
        "documents": [(i, t, ["en", None][i % 2], f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)],
        "labels": [(i, i % 2, int("zorgh" in (t or ""))) for i, t in enumerate(texts)] + [(None, 1, 1), (3, None, None)],
        "embeddings": [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(120)] + [(200, None)],
        "pages": [(1, "http://A.org/x", ""), (2, None, None), (3, "http://b.example.org/es/1?q", "")],
    }
    made = {}
    for name, wanted in (("full", rows), ("empty", dict.fromkeys(rows, []))):
        made[name] = str(tmp_path_factory.mktemp(name))
        for table, own in wanted.items():
            spark.createDataFrame(own, SCHEMAS[table]).write.parquet(f"{made[name]}/{table}.parquet")
    return made


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_columns_and_empty_tables(spark, folders, name):
    found = getattr(jobs, name)(spark, folders["empty"])
    assert found.columns == COLUMNS[name]
    assert found.count() == 0


def test_text_jobs_equal_plain_versions(spark, folders, texts):
    run = lambda name: {r[0]: tuple(r)[1:] for r in getattr(jobs, name)(spark, folders["full"]).collect()}
    docs = list(enumerate(texts))
    passages = {i: (n, n - len(kept), sha256(" ".join(kept))) for i, kept, n in brute.dedup_substrings(docs)}
    assert run("repeated_passages") == passages
    assert run("repeated_lines") == {i: (n, dropped, sha256(kept)) for i, kept, n, dropped in brute.dedup_lines(docs)}
    prints = [(i, brute.fingerprint(t)) for i, t in docs]
    group = brute.components(prints)
    assert run("near_duplicate_groups") == {i: (f"{p:016x}", group[p]) for i, p in prints}
    secrets = run("found_secrets")
    for i, text in docs:
        found = brute.secrets(text)
        counts = [sum(kind == k for kind, *_ in found) for k in ("assign", "access", "hex")]
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
        assert secrets[i] == (*counts, sha256(joined), joined)


def test_scores_and_verdicts(spark, folders, texts):
    for name, parts, part, threshold in (("toxicity_scores", 3, 1, 0.7), ("quality_scores", 5, 0, 0.3)):
        rows = getattr(jobs, name)(spark, folders["full"]).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
        for r in rows:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == part)
            assert 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.judged_urls(spark, folders["full"]).collect()}
    assert verdicts[1] == ("a.org", "/x", "org/", "allow")
    assert verdicts[3] == ("b.example.org", "/es/1", "example.org/es/", "block")
    assert verdicts[2][:3] == ("", "", None)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline(spark, folders, texts):
    for name in ("full", "empty"):
        docs = jobs.read(spark, folders[name], "documents")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folders[name])
            assert kept.columns == docs.columns
        tokens = corpus_pipeline.run(spark, folders[name])
        assert tokens.columns == ["doc_id", "source", "n_tokens", "ids", "intact"]
        assert tokens.where("not intact").count() == 0
        assert (tokens.count() > 0) == (name == "full")
    toxic = {i for i, t in enumerate(texts) if "zorgh" in (t or "")}
    clean = corpus_pipeline.drop_toxic_documents(spark, jobs.read(spark, folders["full"], "documents"), folders["full"])
    assert len(toxic & {r.doc_id for r in clean.collect()}) < len(toxic) / 4
