"""Operators with exact results against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from ledgerline.llm.contamination import contamination, drop_contaminated
from ledgerline.llm.near_duplicates import drop_near_duplicates, near_duplicates
from ledgerline.llm.packing import best_fit_plan
from ledgerline.llm.quality_rules import judge_documents, keep_good_documents
from ledgerline.llm.repeated_passages import repeated_passages
from ledgerline.llm.secret_scan import find_secrets, mask_secrets

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def _words(rng, count):
    return [rng.choice("alpha Beta gamma, délta eps zeta. eta THETA iota kappa lambda mu".split()) + str(rng.randrange(40))
            for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, repeated ids, nulls, empty and long texts."""
    rng = random.Random(4)
    base = _words(rng, 120)
    shared = " ".join(_words(rng, 30))
    texts = [" ".join(base)] * 3
    for _ in range(30):
        copy = list(base)
        for place in rng.sample(range(len(copy)), rng.randrange(4)):
            copy[place] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(_words(rng, 60)) + "\n" + shared + "\n" + " ".join(_words(rng, 20)) for _ in range(5)]
    texts += [None, "", " \t\n", "one two", "ONE two", "é", "a" * 350, "# $ % & line\n# $ % & line\n\n", "x" * 99,
              " ".join(_words(rng, 9000)), "loop of six words again and " * 30]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    made = [(i, t, "en", f"site{i % 3}", len(t or ""), "clash") for i, t in zip(ids, texts)]
    return made + [made[0], made[4], (None, texts[0], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = [(i, _shingles(t)) for i, t, *_ in rows if i is not None]
    label = {i: i for i, _ in sets}
    links = [(a, b) for n, (a, x) in enumerate(sets) for b, y in sets[:n]
             if x & y and 100 * len(x & y) >= 85 * len(x | y)]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    want = sorted((i, len(s), label[i], label[i] == i) for i, s in sets)
    got = sorted(tuple(r) for r in near_duplicates(docs).where("doc_id is not null").collect())
    assert got == want
    left = [r.doc_id for r in drop_near_duplicates(docs).where("doc_id is not null").collect()]
    assert sorted(left) == sorted({i for i, c in label.items() if i == c})


def test_near_duplicates_inside_a_large_family(spark):
    """Made-up texts that all share most of their words; only the two of each pair are near copies."""
    rng, made = random.Random(8), []
    for number in range(300):
        # Two families change at most one of four places alike, which keeps them under the threshold.
        own = [4 + 5 * (19 * i + (number // 19 + number % 19 * i) % 19) for i in range(4)]
        first = [f"own{number}" if place in own else f"shared{place}" for place in range(400)]
        second = list(first)
        for place in rng.sample(sorted(set(range(4, 400, 5)) - set(own)), 6):
            second[place] = f"other{number}"
        made += [(2 * number, " ".join(first)), (2 * number + 1, " ".join(second))]
    sets = [_shingles(text) for _, text in made]
    assert all(100 * len(x & y) >= 85 * len(x | y) for x, y in zip(sets[::2], sets[1::2]))
    assert not any(100 * len(x & y) >= 85 * len(x | y) for n, x in enumerate(sets[::2]) for y in sets[:2 * n:2])
    found = near_duplicates(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(600)}


@pytest.mark.parametrize("large_group", [0, 100_000])
def test_repeated_passages_match_all_strings(docs, rows, large_group, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.repeated_passages.LARGE_GROUP", large_group)
    place = [(float("inf") if i is None else i, (t or "").encode()) for i, t, *_ in rows]
    first = {}
    for i, body in place:
        for p in range(len(body) - 99):
            key = body[p:p + 100]
            first[key] = min(first.get(key, (i, p)), (i, p))
    want = []
    for i, body in place:
        gone = [False] * len(body)
        for p in range(len(body) - 99):
            if first[body[p:p + 100]] < (i, p):
                gone[p:p + 100] = [True] * 100
        left = bytes(b for b, g in zip(body, gone) if not g)
        want.append((i, len(body), sum(gone), hashlib.sha256(left).hexdigest()))
    got = [(float("inf") if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256)
           for r in repeated_passages(docs).collect()]
    assert sorted(got) == sorted(want)


def test_contamination_matches_search_by_window(spark, docs, rows):
    some = next(t for _, t, *_ in rows if t and "\n" in t and len(t) > 300).split("\n")[1]
    items = [(1, some), (10, "one TWO"), (2, None), (3, ""), (10, "one TWO"), (None, "é")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = collections.defaultdict(set)
    for i, text in items:
        words = pattern.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for k in range(len(words) - size + 1) if size else ():
            windows[tuple(words[k:k + size])].add(i)
    want = []
    for i, text, *_ in rows:
        words, hit, found = pattern.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(words[k:k + size])]
        want.append((str(i), len(words), len(hit), sorted(str(f) for f in found if f is not None)))
    got = [(str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in contamination(docs, frame).collect()]
    assert sorted(got) == sorted(want)
    assert drop_contaminated(docs, frame).count() == sum(w[2] == 0 for w in want)
    assert {r.n_hit for r in contamination(docs, frame.limit(0)).collect()} == {0}


def test_quality_measures(docs, rows):
    want = []
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        count = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + n for k in range(len(words) - 4) if count[tuple(words[k:k + 5])] > 1 for n in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        want.append((str(i), len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), len(repeated),
                     len(words) < 10 or 100 * len(repeated) > 20 * len(words)))
    judged = judge_documents(docs)
    got = [(str(r[0]), *r[1:-1]) for r in judged.collect()]
    assert sorted(got) == sorted(want)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == judged.where("kept").count()


def test_hosts_with_mostly_bad_documents_are_rejected(spark):
    good = " ".join(f"word{i}" for i in range(40))
    made = [(i, good if i % 10 == 0 else "too short", "bad") for i in range(60)]
    made += [(100 + i, good, f"host{i % 8}") for i in range(80)]
    judged = judge_documents(spark.createDataFrame(made, "doc_id long, text string, source string"))
    assert judged.where("kept").count() == 80


def test_secrets_of_known_forms_and_random_strings(spark):
    rng = random.Random(2)
    # Invented credentials, random and structured.
    key = "AKIA" + "".join(rng.choice("ABCDEFGH23456") for _ in range(16))
    word = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(48))
    made = [(1, f"é {key} and Password: 'abcdef1' or token=abc"), (2, f"see {word}."), (3, None), (4, ""),
            (5, "AAAA1111bbbb2222" * 3), (6, "0123456789abcdef0123456789")]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(frame).collect()}
    assert found == {1: [("access", 2, 22), ("assign", 27, 45)], 2: [("random", 4, 52)], 3: [], 4: [], 5: [],
                     6: [("hex", 0, 26)]}
    masked = {r.doc_id: r.text for r in mask_secrets(frame).collect()}
    assert masked[1] == "é [secret] and [secret]' or token=abc" and masked[2] == "see [secret]."
    assert masked[3] is None and masked[5] == made[4][1]


def test_secrets_of_one_case_and_values_beside_their_names(spark):
    rng = random.Random(5)
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    # Invented keys: letters of one case with digits, and values right after their names.
    keys = ["".join(rng.choice(letters) for _ in range(40)) for letters in (
        upper.lower() + digits, upper + digits, upper + upper.lower() + digits + "+/", upper + upper.lower() + digits)]
    names = ["", "", "AWS_SECRET_ACCESS_KEY=", "sig="]
    made = [(i, f"see {name}{key} there") for i, (name, key) in enumerate(zip(names, keys))]
    found = find_secrets(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found} == {
        i: [("random", 4 + len(name), 44 + len(name))] for i, name in enumerate(names)}


def test_best_fit_plan_places_every_piece_once_without_gaps():
    rng = random.Random(6)
    counts = collections.Counter(rng.randrange(1, 101) for _ in range(3000))
    filled, ranks = collections.defaultdict(list), collections.Counter()
    for length, first, end, sequence, each, base in best_fit_plan(counts, 100):
        for rank in range(first, end):
            step = rank - first
            filled[sequence + step // each].append((base + step % each * length, length))
            ranks[length] += 1
    assert ranks == counts
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    assert len(filled) <= 1.01 * sum(k * v for k, v in counts.items()) / 100 + 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (near_duplicates(none), repeated_passages(none), judge_documents(none), find_secrets(none)):
        assert result.collect() == []


def test_different_texts_of_one_document_stay(spark):
    """Made-up rows: a null, a copy and other texts under one doc_id."""
    text, other = "one two three four five six seven", "a text of its own that no other row has"
    made = [(1, text, "x"), (1, None, "x"), (1, other, "x"), (1, text, "x"), (2, text, "y"), (2, None, "y"), (3, other, "z")]
    left = drop_near_duplicates(spark.createDataFrame(made, "doc_id long, text string, row string")).collect()
    assert sorted(r.text for r in left if r.text) == sorted([text, other])
    assert sorted(r.doc_id for r in left if r.text is None) == [1, 2] and left[0].row in "xyz"


def test_many_secrets_in_one_text_match_regular_expressions(spark):
    rng = random.Random(8)
    # Invented credentials between ordinary words, some side by side or too short.
    forms = [lambda: "Token = '" + "".join(rng.choices("abcXYZ019+/", k=rng.randrange(4, 9))) + "'",
             lambda: "AKIA" + "".join(rng.choices("ABC123", k=rng.randrange(14, 20))),
             lambda: "".join(rng.choices("0123456789abcdef", k=rng.randrange(20, 40))), lambda: "é word"]
    text = " ".join(rng.choice(forms)() for _ in range(3000))
    name = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
    want = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(
                [("assign", name, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)])
            for m in re.finditer(pattern, text, re.ASCII) if len(m.group(group)) >= least]
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_secrets(frame).first()
    assert [(s.start, s.kind, s.end) for s in found.base] == [(a, kind, b) for a, _, kind, b in sorted(want)]
    masked, at = [], 0
    for start, end in sorted((s.start, s.end) for s in found.spans):
        if start >= at:
            masked += [text[at:start], "[secret]"]
        at = max(at, end)
    assert mask_secrets(frame).first().text == "".join(masked) + text[at:]
