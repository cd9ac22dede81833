"""The filter audit against a loop over all orders, on documents made up for the test."""

from __future__ import annotations

import itertools
import random
import re

from ledgerline.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string, n long, part string, good boolean"
LABELS = "doc_id long, quality int, toxic int, n string"


def _failed(text, earlier):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": earlier}


def _expected(rows, labels):
    quality = {i: (q == 1, t == 1) for i, q, t, _ in labels}
    parts = {}
    for i, text, lang, *_ in rows:
        earlier = any(j < i and (other or "") == (text or "") for j, other, *_ in rows)
        parts.setdefault(lang or "", []).append((_failed(text or "", earlier), *quality.get(i, (False, False))))
    out, total = {}, {}
    for part, docs in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                total[part, name] = total.get((part, name), 0) + len(gone)
                out[part, order, step] = (
                    len(left), len(gone), sum(d[0][name] for d in docs) - len(gone),
                    sum(d[0][name] and sum(d[0].values()) == 1 for d in docs), sum(d[1] for d in gone),
                    sum(d[2] for d in gone))
    return {(part, order, step, *counts, total[part, order[step - 1]])
            for (part, order, step), counts in out.items()}


def test_audit_matches_applying_every_order(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "one", "ONE", "é" * 300]
    for _ in range(70):
        words = [f"w{rng.randrange(rng.choice([60, 5000]))}" for _ in range(rng.choice([150, 199, 200, 230]))]
        texts.append(" ".join(words) + rng.choice(["", "", " #", " " + "CAPITALS" * 9]))
    texts += rng.choices(texts, k=60) + ["long text of words " * 30_000]
    rows = [(i, text, rng.choice(["en", "de", "", None]), 1, "clash", None) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "clash") for i in range(0, 200, 2)]
    found = audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                             "good_lost", "toxic_lost", "shapley"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == 3 * 600 and set(got) == _expected(rows, labels)


def test_repeated_and_unnamed_rows_and_no_rows(spark):
    rows = [(4, "same", "en"), (4, "same", "en"), (None, "same", "en"), (5, "same", "en"), (None, "other", "en")]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame([], LABELS)
    first = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed) == (3, 2)
    assert audit_filters(docs.limit(0), labels).collect() == []
