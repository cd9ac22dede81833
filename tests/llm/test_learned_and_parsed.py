"""Trained models by held-out accuracy, and tokens, pages and chats by round trips, on rows made up for the tests."""

from __future__ import annotations

import json
import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from ledgerline.llm import token_kernels
from ledgerline.llm.html_extraction import extract_text
from ledgerline.llm.language_id import identify_languages
from ledgerline.llm.packing import pack
from ledgerline.llm.queries import read_vocabulary
from ledgerline.llm.tool_chats import format_tool_chats
from ledgerline.llm.toxicity import score_toxicity

SOUNDS = {"xa": "ka to mi ru ne so ha".split(), "xb": "str öl gra pf eck ung ble".split()}


def _text(rng, sounds, count):
    return " ".join("".join(rng.choices(sounds, k=rng.randrange(2, 4))) for _ in range(count))


def test_languages_on_texts_not_learned(spark):
    rng = random.Random(1)
    made = [(i, _text(rng, SOUNDS[lang], rng.randrange(2, 60)), lang) for i in range(400) for lang in SOUNDS]
    learned = spark.createDataFrame(made[:400], "doc_id long, text string, lang string")
    rest = made[400:] + [(9001, None, None), (9002, "12 + 3", None), (9003, "", None)]
    found = identify_languages(spark.createDataFrame(rest, learned.schema).select("doc_id", "text"), learned).collect()
    right = sum(r.lang_pred == lang for r, (_, _, lang) in zip(found[:400], rest))
    assert right >= 396
    assert [(r.lang_pred, r.score) for r in found[400:]] == [("und", 0.0)] * 3


def test_toxicity_on_texts_not_learned(spark):
    rng = random.Random(1)
    made = []
    for i in range(900):
        words, label = _text(rng, SOUNDS["xa"], rng.randrange(10, 200)).split(), i % 3 == 0
        for _ in range(3 * label):
            words.insert(rng.randrange(len(words)), rng.choice(["vilething", "vileword", "badperson"]))
        made.append((i, " ".join(words), int(label)))
    frame = spark.createDataFrame(made, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in score_toxicity(
        frame.union(spark.createDataFrame([(9001, None, None), (9002, "", None)], frame.schema)),
        frame.where("doc_id < 600")).collect()}
    assert sum((scores[i] >= 0.5) == bool(label) for i, _, label in made[600:]) >= 285
    assert scores[9001] == scores[9002] == 0.0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_packed_pieces_are_the_tokens_of_the_documents(spark):
    from tokenizers import Tokenizer

    vocabulary = read_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = True
    rng = random.Random(3)
    texts = [None, "", " ", "it's  two\n\n spaces \t", "　wide space", "<|endoftext|> 'll", _text(rng, SOUNDS["xb"], 3000)]
    texts += [_text(rng, SOUNDS["xa"], rng.randrange(1, 300)) for _ in range(60)]
    rows = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in mine) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in mine)
        assert all(r.length == 2048 for r in mine[1:])
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_a_word_is_encoded_once_whatever_sign_follows():
    from tokenizers import Tokenizer

    vocabulary = read_vocabulary()
    plain, encoder = Tokenizer.from_str(vocabulary), token_kernels.ChunkEncoder(vocabulary)
    plain.encode_special_tokens = True
    words = [f" w{a}{b}" for a in "abcdeéж" for b in "abcdeéж"]
    texts = ["".join(w + sign for w in words) for sign in ".,;:!?)"]
    # Made-up signs that could be mistaken for the text between joined chunks, and odd ends of words.
    texts += ["\0 \0\0 \0 ", " \0", "we'll''s it's'", "a\u0301b, x² x½. Ⅷ- ×a÷", "word\xa0\u3000 word\x1c.", ""]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(encoder.known) < 2 * len(words)


def test_long_texts_are_tokenized_in_small_blocks(monkeypatch):
    sizes = []

    class Encoder:
        def __init__(self, vocabulary):
            pass

        def encode(self, texts):
            sizes.append(sum(map(len, texts)))
            return [b""] * len(texts)

    monkeypatch.setattr(token_kernels, "ChunkEncoder", Encoder)
    monkeypatch.setattr(TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "text": ["a" * 100_000] * 40})
    made = list(token_kernels.piece_batches(SimpleNamespace(value=""), 2048, 0)([batch]))
    assert sum(b.num_rows for b in made) == 40 and max(sizes) <= 1 << 20


def test_main_text_of_pages(spark):
    article = "<h1>Title &amp; more</h1><p>First  <b>bold</b>\n text<p>Second<script>var p='</p>';</script></p>"
    made = [(1, "http://a.example/1", f"<nav>Menu</nav><article>{article}<div class='comments'>Nice</div></article><p>After"),
            (2, None, None), (3, "no url", ""), (4, "http://a.example/4", "plain &lt; text")]
    # Pages of one site without an article element: a repeated line goes, what differs stays.
    made += [(10 + i, "http://b.example/x", f"<div class=note>Same on all pages</div><p>Story number {i}</p>") for i in range(12)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(
        made, "page_id long, url string, html string")).collect()}
    assert found[1] == "Title & more\nFirst bold text\nSecond"
    assert (found[2], found[3], found[4]) == ("", "", "plain < text")
    assert [found[10 + i] for i in range(12)] == [f"Story number {i}" for i in range(12)]


def test_classes_that_describe_the_page_do_not_hide_it(spark):
    made = ["<body class='has-sidebar'><p>Text</p><div class=sidebar>Side</div>", "<body class='post search-enabled'><p>Text",
            "<article class='related-post'><p>Text</p></article><article class='comment'>Nice</article>",
            "<form id=page><nav>Menu</nav><article>Text</article><p>Field</form>", "<form><p>Text</p><button>Go</button></form>",
            "<div class='widget'><main>Text</main></div>", "<nav><article>Menu</article></nav><p>Text", "x<p>y" * 3000]
    rows = [(i, None, html) for i, html in enumerate(made)] + [(0, None, made[0])]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r.page_id, r.text) for r in extract_text(frame).collect())
    assert [text for _, text in found[:8]] == ["Text"] * 8 and found[8][1].count("y") == 3000
    assert extract_text(frame.limit(0)).collect() == []


def test_notice_on_few_pages_of_a_large_site_goes(spark):
    notice = "<section class=box>Sale ends soon</section>"
    made = [(i, "http://c.example/x", f"<div>Story number {i}</div>{notice if i % 20 == 0 else ''}") for i in range(400)]
    found = extract_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Story number {r.page_id}" for r in found)


def test_unreadable_calls_stay_in_the_chat(spark):
    # An invented chat whose first call list is cut off.
    made = [(1, 0, "assistant", None, '[{"id": "a", "na', None), (1, 1, "assistant", "fine", "[]", None)]
    row = format_tool_chats(spark.createDataFrame(
        made, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"), {}).first()
    assert (row.n_unreadable, row.n_calls) == (1, 0)
    assert '[{\\"id\\": \\"a\\", \\"na' in row.chat and "fine" in row.chat


def test_tool_chats(spark):
    # An invented chat: the call b uses the result of a, whose message comes late.
    schemas = {"find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}}}
    calls = json.dumps([{"id": "b", "name": "find", "arguments": "{\"q\":\"$a\"}"},
                        {"id": "a", "name": "find", "arguments": "{\"q\": 5}"}])
    made = [(7, 0, "user", "hi", None, None), (7, 1, "assistant", None, calls, None), (7, 2, "tool", "B", None, "b"),
            (7, 3, "tool", "A", None, "a"), (7, 3, "tool", "A", None, "a"), (7, 4, "tool", "lost", None, "z"),
            (8, None, None, None, None, None), (None, 1, "user", "x", None, None)]
    found = {r.conv_id: r for r in format_tool_chats(spark.createDataFrame(
        made, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"), schemas).collect()}
    assert sorted(found) == [7, 8]
    row, chat = found[7], json.loads(found[7].chat)
    assert (row.n_calls, row.n_linked, row.n_invalid, row.n_orphans) == (2, 2, 1, 1)
    assert [m.get("tool_call", {}).get("id") or m.get("tool_call_id") or m["role"] for m in chat] == ["user", "a", "a", "b", "b"]
    assert row.chat == json.dumps(chat, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
