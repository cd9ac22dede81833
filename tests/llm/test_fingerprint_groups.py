"""Fingerprint groups against all pairs, on texts and fingerprints made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from ledgerline.llm import fingerprint_groups as groups
from ledgerline.llm import fingerprint_kernels as kernels

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(points):
    """The smallest key reachable from each key over fingerprints that differ in four bits or fewer."""
    label = dict.fromkeys(points)
    for start in sorted(points):
        open_keys = [start] if label[start] is None else []
        while open_keys:
            key = open_keys.pop()
            label[key] = start
            open_keys += [k for k in points if label[k] is None and (points[k] ^ points[key]).bit_count() <= 4]
            for k in open_keys:
                label[k] = start
    return label


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = [f"word{rng.randrange(900)}" for _ in range(400)]
    texts = [None, "", " \t\x0b\n", "One two", "one  TWO", "É one\x85two three four five", "x" * 5000, "a b c d " * 9000]
    for _ in range(60):
        copy = list(base)
        for place in rng.sample(range(400), rng.randrange(12)):
            copy[place] = "other"
        texts.append(" ".join(copy))
    rows = [(i * 7 % 101, text, "clash", 1) for i, text in enumerate(texts)]
    points = {i: _fingerprint(text) for i, text, *_ in rows}
    want = {(i, points[i], label) for i, label in _components(points).items()}
    docs = spark.createDataFrame(rows + rows[:3] + [(None, texts[9], None, 2)],
                                 "doc_id long, text string, fingerprint string, component_id int")
    found = groups.fingerprint_groups(docs).collect()
    assert len(found) == len(rows) + 4
    assert {(r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in found if r.doc_id is not None} == want
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert groups.fingerprint_groups(docs.limit(0)).collect() == []


@pytest.mark.parametrize("most_members", [200_000, 20])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, most_members):
    """A dense family, chains of steps of four bits and strangers; with few members a cell is divided often."""
    rng = random.Random(most_members)
    center, points = rng.getrandbits(64), {0}
    for _ in range(150):
        points.add(center ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
        points.add(rng.getrandbits(64))
    step = rng.getrandbits(64)
    for _ in range(30):
        step ^= sum(1 << b for b in rng.sample(range(64), 4))
        points.add(step)
    points = {p - (p >> 63 << 64): p for p in points}
    monkeypatch.setattr(groups, "MOST_MEMBERS", most_members)
    links = groups.near_links(spark.createDataFrame([(p,) for p in points], "fingerprint long")).collect()
    assert all((points[r.a] ^ points[r.b]).bit_count() <= 4 for r in links)
    label = {p: p for p in points}
    for _ in points:
        before = dict(label)
        for r in links:
            label[r.a] = label[r.b] = min(label[r.a], label[r.b])
        if label == before:
            break
    assert label == _components(points)


def test_cells_divided_inside_a_task_give_the_same_links(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(5)
    points = rng.integers(0, 2 ** 63, 60).astype(np.uint64)
    near = points[:20].repeat(3) ^ (np.uint64(1) << rng.integers(0, 60, 60).astype(np.uint64))
    points = np.unique(np.concatenate([points, near]))

    def labels():
        forest = kernels.Forest(len(points))
        kernels.join_cell(forest, points, np.arange(len(points)), np.uint64(0), 0)
        return forest.label.tolist()

    whole = labels()
    monkeypatch.setattr(kernels, "MOST_VARIANTS", 1000)
    assert labels() == whole and len(set(whole)) < len(points)
