"""The corpus operators against the libraries and brute force, on small tables with odd rows."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from creditflow.llm import (
    components, cotraining, host_rules, jaccard_join, mixing, pieces, shards, suffix_tree, token_files, toxicity, vector_links,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, __words string, node string"
# Made-up texts: the words of a small random vocabulary.
RANDOM = np.random.default_rng(5)
VOCABULARY = np.array(["".join(RANDOM.choice(list("abcdeéß"), RANDOM.integers(2, 8))) for _ in range(400)])


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY, n))


def odd_texts() -> list:
    """NULL, empty and blank texts, odd white space, one very long word, copies and near copies."""
    base = prose(120)
    words = base.split()
    near = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in (0, 3, 119)]
    odd = [None, "", " ", "\n\n", "a", "A  b   c\t\td \n e", " lead and trail ", "x" * 5000, "▁a ▁ b", "<|endoftext|> # #", "one\ntwo\none\n\ntwo", "日本語 テキスト"]
    return [*odd, base, base, base.upper(), *near, "spam " * 300, *[prose(int(n)) for n in RANDOM.integers(1, 400, 40)], prose(20_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "fr", None][i % 3], f"host{i % 4}" if i % 5 else None, None, "clash", "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, (i // 2) % 2) for i in range(50)] + [(None, 1, 1), (3000, None, None)], "doc_id long, toxic int, quality int")


def test_pieces_equal_those_of_the_whole_text(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for r in pieces.encode_decode(docs, pieces.default_model()).collect():
        ids = model.encode(texts[r.doc_id] or "")
        assert (r.ids, r.decoded) == (ids, model.decode(ids))


def test_token_files_round_trip(docs, texts, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_files.write_token_files(docs, f"file://{tmp_path}", file, 2, sequence=64)
    start, tokenizer = 0, tokenizers.Tokenizer.from_file(file)
    rows = sorted(token_files.read_token_files(manifest, f"file://{tmp_path}").collect())
    assert [r.doc for r in rows] == sorted(texts)
    for r in rows:
        ids = [*tokenizer.encode(texts[r.doc] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_text_metrics(docs, texts):
    for r in host_rules.text_metrics(docs.select("doc_id", "text")).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert r[1:] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


def test_a_bad_host_is_rejected_with_its_good_documents(spark):
    rows = [(i, "short" if i < 60 and i % 10 else prose(50), "bad" if i < 60 else f"host{i % 9}") for i in range(300)]
    out = host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.kept == (r.source != "bad") for r in out)


def test_shards_are_balanced_and_gapless(spark):
    rows = [(i, int(s)) for i, s in enumerate(RANDOM.integers(1, 100, 3000))]
    out = shards.balanced_shards(spark.createDataFrame(rows, "id long, size long"), "size", [F.col("id")], 7).collect()
    sums, total = Counter(), sum(s for _, s in rows)
    for r in out:
        sums[r.shard] += r.size
    assert all(abs(s - total / 7) <= 100 for s in sums.values()) and len(sums) == 7
    for k in range(7):
        part = sorted((r.id, r.slot) for r in out if r.shard == k)
        assert [s for _, s in part] == list(range(len(part)))


def brute_components(sets: dict, percent: int) -> dict:
    low = {i: i for i in sets}
    for _ in sets:
        before = dict(low)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    low[i] = min(low[i], low[j])
        if low == before:
            return low
    return low


@pytest.mark.parametrize("chunk", [500_000, 300])
def test_near_duplicates_match_brute_force(docs, texts, chunk, monkeypatch):
    """With small chunks, groups are split and visited."""
    monkeypatch.setattr(jaccard_join, "CHUNK", chunk)
    sets = {}
    for i, t in texts.items():
        w = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[j : j + 5]) for j in range(len(w) - 4)} or ({tuple(w)} if w else set())
    want = brute_components(sets, 80)
    got = jaccard_join.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_one_of_equal_rows_is_kept(spark):
    text = prose(30)
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None), (2, None)], "doc_id long, text string")
    assert sorted(jaccard_join.keep_one(df).collect(), key=str) == [(1, text), (2, None), (2, None)]


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 101), (7, 7)], "a long, b long"))
    assert {tuple(r) for r in components.connected_components(edges).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def suffix_tree_scores(tokens: dict, depth: int, least: int, prior: float) -> dict:
    """Per text its log10 probabilities without and with contexts, from plain dictionaries of word sequences."""
    n = Counter(tuple(x[i - k : i]) for x in tokens.values() for k in range(1, depth + 2) for i in range(k, len(x) + 1))
    n = {run: c for run, c in n.items() if len(run) == 1 or c >= least}
    words = [c for run, c in n.items() if len(run) == 1]
    total = sum(words) + 0.5 * (len(words) + 1)
    after, rests = {}, {}
    for run in n:
        if len(run) > 1:
            after.setdefault(run[:-1], []).append(run[-1])

    def chance(context: tuple, word: str | None) -> float:
        if not context:
            return (n.get((word,), 0) + 0.5) / total
        below = chance(context[1:], word)
        if context not in rests:
            return below
        return n.get((*context, word), 0) / (n[context] + prior) + rests[context] * below

    for context in sorted(after, key=len):
        counts = {w: n[*context, w] for w in after[context]}
        unlisted = n[context] - sum(counts.values())
        gain = unlisted * math.log((unlisted + prior) / (n[context] + prior))
        for w, c in counts.items():
            p = chance(context[1:], w)
            gain += c * math.log((c - 1 + (unlisted + prior) * p) / (n[context] - 1 + prior) / p)
        if gain > 0:
            rests[context] = (unlisted + prior) / (n[context] + prior)
    assert rests and len(rests) < len(after)
    score = lambda x, d: sum(math.log10(chance(tuple(x[max(i - d, 0) : i]), w)) for i, w in enumerate(x))
    return {i: (len(x), sum((w,) in n for w in x), score(x, 0), score(x, depth)) for i, x in tokens.items()}


@pytest.mark.parametrize("shared_runs", [1_000_000, 30, 0])
def test_suffix_tree_matches_brute_force(docs, texts, shared_runs, monkeypatch):
    """Whether runs are sent to the tasks or joined. In one text each letter is drawn without regard to those before it."""
    monkeypatch.setattr(suffix_tree, "SHARED_RUNS", shared_runs)
    drawn = " ".join(np.random.default_rng(1).choice(list("uvwxyz"), 4000))
    docs, texts = docs.union(docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(drawn)})), {**texts, -1: drawn}
    tokens = {i: [*WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")), None] for i, t in texts.items()}
    want = suffix_tree_scores(tokens, suffix_tree.DEPTH, suffix_tree.LEAST, suffix_tree.PRIOR)
    clashing = docs.withColumn("score", docs.doc_id).withColumn("n_tokens", docs.text).withColumn("run", docs.text).withColumn("n", docs.text)
    out = suffix_tree.score(clashing, suffix_tree.fit(docs)).collect()
    assert len(out) == len(want)
    for r in out:
        assert np.allclose((r.n_tokens, r.n_known, r.base_score, r.score), want[r.doc_id], rtol=1e-9)


def test_suffix_tree_scores_unknown_words(spark):
    ordered = spark.createDataFrame([("the first word leads to the second " * 20,)] * 30, "text string")
    tree = suffix_tree.fit(ordered)
    row = suffix_tree.score(spark.createDataFrame([("the unseen Word leads",)], "text string"), tree).first()
    assert (row.n_tokens, row.n_known) == (5, 4) and math.isfinite(row.score)
    row = suffix_tree.score(ordered, tree).first()
    assert row.base_score < row.score < 0


def test_toxicity_finds_marked_words(spark):
    # Made-up texts; the marked ones hold words that the others don't.
    rows = [(i, prose(60) + (" zzgrumblezz qqsnarlqq zzgrumblezz" if i % 4 == 0 else ""), i % 4 == 0) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    model = toxicity.fit(df, df.filter("doc_id < 600"))
    out = model.score(df.filter("doc_id >= 600")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in out]) > 0.97


def test_toxicity_finds_words_that_only_toxic_texts_repeat(spark):
    # Made-up texts; every fourth holds one word five times that the others of its kind hold once at most.
    rows = [(i, prose(60) + " grumblig" * (5 if i % 4 == 0 else i % 4 == 1 and i % 5 == 0), i % 4 == 0) for i in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    out = toxicity.fit(df, df.filter("doc_id < 900")).score(df.filter("doc_id >= 900")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in out]) > 0.97


def test_cotraining_separates_by_text(spark):
    rows = [(i, prose(60) if i % 3 else "same word " * 30, "h", "en") for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    out = cotraining.quality(df, df.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) as quality").filter("doc_id < 400")).collect()
    assert np.mean([r.kept == bool(r.doc_id % 3) for r in out if r.doc_id >= 400]) > 0.98


def test_cotraining_learns_about_sources_without_labels(spark):
    # Made-up texts; each source has texts of one kind, and those of a and c have no labels.
    rows = [(i, prose(60) if i % 2 else "same word " * 30, "bdac"[i % 2 + 2 * (i % 4 > 1)], "en") for i in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = df.filter("source in ('b', 'd')").selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    out = cotraining.quality(df, labels).join(df, "doc_id").groupBy("source").avg("meta_score").collect()
    scores = dict(map(tuple, out))
    assert scores["d"] > 0.9 and scores["c"] > 0.9 and scores["a"] < 0.1 and scores["b"] < 0.1


def test_rare_domains_are_learnt(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LABELLED", 20)
    rows = [(prose(20), f"rare{i % 10}" if i < 30 else "common") for i in range(1500)]
    model = mixing.fit_domains(spark.createDataFrame(rows, "text string, lang string"), "lang", "text")
    assert model.domains == ["common", *[f"rare{i}" for i in range(10)]]


def test_rates_meet_targets(spark):
    rows = [(100, [0.9, 0.1])] * 30 + [(50, [0.2, 0.8])] * 20 + [(0, [0.5, 0.5])]
    members = spark.createDataFrame(rows, "__tokens long, __p array<double>")
    steps = mixing.fit_rates(members, ["a", "b"], {"a": 1, "b": 1})
    out = members.select("__tokens", "__p", mixing._rate(steps, members["__p"]).alias("rate")).collect()
    sums = [sum(r["__tokens"] * r["__p"][k] * r.rate for r in out) for k in (0, 1)]
    assert all(r.rate >= 0 for r in out) and np.allclose(sums, [2000, 2000], atol=10)


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL", 40)
    base = RANDOM.normal(size=(150, 24))
    near = base[:40] + RANDOM.normal(size=(40, 24)) * 0.15
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0]]
    rows = [(i, v) for i, v in enumerate([*base.tolist(), *near.tolist(), *base[:5].tolist(), *odd])]
    unit = np.array([v for _, v in rows[:195]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    low = np.arange(195)
    for _ in range(20):
        low = np.array([low[c].min() for c in close])
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.cosine_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {i: (int(close[i].sum()) - 1, int(low[i])) if i < 195 else (0, i) for i, _ in rows}


def test_vectors_are_copied_to_few_cells(spark, monkeypatch):
    """No component tells these vectors apart, so every cell meets every other one."""
    monkeypatch.setattr(vector_links, "CELL", 10)
    copied, compare = [], vector_links._compare
    monkeypatch.setattr(vector_links, "_compare", lambda tasks, threshold: copied.append(tasks.count()) or compare(tasks, threshold))
    rows = [(i, v) for i, v in enumerate(RANDOM.normal(size=(640, 24)).tolist())]
    assert vector_links.cosine_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 640
    assert copied[0] < 20 * 640


@pytest.mark.parametrize("empty", [False, True])
def test_stages_take_odd_and_empty_tables(spark, docs, labels, empty, tmp_path):
    labels.limit(0 if empty else 100).write.parquet(f"{tmp_path}/labels.parquet")
    given = docs.limit(0) if empty else docs.union(docs.limit(3))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, given, str(tmp_path))
        assert set(given.columns) <= set(out.columns), name
        assert out.count() == 0 or not empty


def test_operators_take_an_empty_table(spark, docs, labels):
    none = docs.limit(0)
    assert suffix_tree.score(none, suffix_tree.fit(none)).count() == 0
    assert cotraining.quality(none, labels.limit(0)).count() == 0
    assert vector_links.cosine_links(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
