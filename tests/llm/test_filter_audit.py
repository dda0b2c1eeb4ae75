"""The filter audit against applying the filters one after another, in every order."""

from __future__ import annotations

import re
from itertools import permutations

from creditflow.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(text: str, repeated: bool) -> set:
    words = WORD.findall(text)
    checks = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": repeated,
    }
    return {name for name, failed in checks.items() if failed}


def brute_force(docs: list, labels: list) -> dict:
    good, toxic = ({d for d, *marks in labels if marks[k] == 1} for k in (0, 1))
    failed = []
    for i, text, lang in docs:
        repeated = i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t, _ in docs)
        failed.append((lang or "", i, failures(text or "", repeated)))
    out = {}
    for part in {p for p, _, _ in failed}:
        rows = [(i, f) for p, i, f in failed if p == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                fail = [r for r in rows if name in r[1]]
                shapley[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), len(fail) - len(removed), sum(r[1] == {name} for r in fail),
                    sum(r[0] in good for r in removed), sum(r[0] in toxic for r in removed), name,
                ]
        for (p, *_), values in out.items():
            if p == part:
                values[-1] = shapley[values[-1]]
    return out


def tables(spark, folder, docs: list, labels: list) -> str:
    rows = [(i, t, lang, "clash", 1) for i, t, lang in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, failed int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_step_of_every_order(spark, tmp_path):
    """NULL, empty, repeated and very long texts, repeated rows and labels, and columns with the operator's own names."""
    long, dull = " ".join(f"w{i}" for i in range(300)), "same words " * 150
    texts = [None, "", long, long, long.upper(), dull, dull + "#", "A B", "short | text", long + " &", "x" * 100_000, long + "\x1cB\x85c d"]
    docs = [(i, t, ["en", "fr", None, ""][i % 4]) for i, t in enumerate(texts * 3)]
    docs += [docs[2], docs[2], (None, long, "en"), (-5, long + " &", "fr")]
    labels = [(i, i % 2, i % 3 % 2) for i in range(20)] + [(3, 1, 1), (None, 1, 1), (7, None, None)]
    got = filter_audit.document_filter_audit(spark, tables(spark, tmp_path, docs, labels)).collect()
    want = brute_force(docs, labels)
    assert len(got) == len(want) == 3 * 600
    for r in got:
        assert list(r[3:]) == want[r.part, r.filter_order, r.step], r


def test_no_documents(spark, tmp_path):
    assert filter_audit.document_filter_audit(spark, tables(spark, tmp_path, [], [])).count() == 0


def test_orders_through_the_lattice():
    reaching, leaving = filter_audit.path_counts(3)
    assert reaching == [1, 1, 1, 2, 1, 2, 2, 6] and leaving == [6, 2, 2, 1, 2, 1, 1, 1]
