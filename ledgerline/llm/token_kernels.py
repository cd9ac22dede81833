"""Tokenization and cutting of documents inside Spark tasks."""

from __future__ import annotations

import re
import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from ledgerline.llm import text_kernels as tk

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Unicode white space, as byte-level BPE splits on it.
SPACE = "\t-\r \x85\xa0  -     　"
#: Alphabets without other signs between their letters.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ"
#: White space always starts a token or follows other white space, and a token of
#: letters ends at any other ASCII sign, so a text cut before each run of white
#: space and after such letters has the same tokens as the whole.
CHUNK = re.compile(f"[{SPACE}]*+[{LETTERS}]++(?![^\\x00-\\x7f])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Stands between chunks that are encoded together.  White space only starts a
#: chunk, so none holds this text.
BETWEEN = "\0 \0"
#: Chunks encoded together; one by one, most of the time goes into the calls.
TOGETHER = 64
#: Chunks after which a task sets those it remembers aside, and forgets the ones set aside before.
REMEMBERED = 150_000


class ChunkEncoder:
    """Token ids of texts as little-endian 32-bit bytes; repeated chunks are encoded once."""

    def __init__(self, vocabulary):
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.add_tokens([AddedToken(BETWEEN, special=False, normalized=False)])
        self.between = self.tokenizer.token_to_id(BETWEEN)
        self.known, self.aside = {}, {}

    def encode(self, texts):
        chunks = [CHUNK.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known, self.aside = {}, self.known
        new = set().union(*chunks).difference(self.known)
        for chunk in new & self.aside.keys():
            self.known[chunk] = self.aside[chunk]
        self._learn(list(new.difference(self.aside)))
        return [b"".join(map(self.known.__getitem__, c)) for c in chunks]

    def _learn(self, new):
        for lo in range(0, len(new), TOGETHER):
            part = new[lo:lo + TOGETHER]
            joined = self.tokenizer.encode_batch_fast([BETWEEN.join(part)], add_special_tokens=False)[0]
            ids = np.array(joined.ids, dtype="<u4")
            ends = [*(4 * np.flatnonzero(ids == self.between)).tolist(), 4 * len(ids)]
            ids, start = ids.tobytes(), 0
            for chunk, end in zip(part, ends, strict=True):
                self.known[chunk] = ids[start:end]
                start = end + 4


def piece_batches(vocabulary, capacity, end_id):
    """mapInArrow function: doc_id, text -> pieces of at most ``capacity`` tokens.

    ``vocabulary`` is a broadcast tokenizer file.  ``part`` is the partition
    and ``place`` counts the pieces of the same length in it.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        import os

        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = ChunkEncoder(vocabulary.value)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for lo, hi in tk.row_blocks(batch.column("text"), tk.BLOCK_BYTES):
                rows = batch.slice(lo, hi - lo)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                owner, piece, start, length, crc, place = [], [], [], [], [], []
                for row, ids in enumerate(encoder.encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    first = total % capacity or capacity
                    for number, to in enumerate(range(first, total + 1, capacity)):
                        since = max(0, to - capacity) if number else 0
                        owner.append(row)
                        piece.append(number)
                        start.append(since)
                        length.append(to - since)
                        crc.append(zlib.crc32(ids[4 * since:4 * to]))
                        place.append(seen[to - since])
                        seen[to - since] += 1
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                     pa.array([part] * len(owner), pa.int32()), pa.array(place, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])
    return run
