"""Byte-pair encoding of a corpus with reuse of content-defined chunks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeward.llm.textblocks import content_cuts, text_blocks, text_bytes

CHUNK_BYTES = 1024
#: Bytes of text, and new pieces of it, that a task encodes at once.
ENCODED_BYTES, ENCODED_PIECES = 1 << 20, 1 << 15
#: Bounds of what a task remembers; beyond them it forgets all and goes on.
WORDS_KEPT, CHUNKS_KEPT = 250_000, 4_000

#: Unicode white space.  The tokenizer never joins a character that is none with one that follows and is.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


class ChunkEncoder:
    """Encodes texts chunk by chunk, each distinct chunk once.

    A chunk may begin and end inside a word.  Its inner part, between the
    first and the last place where a word is followed by white space, has
    the same tokens in every text.  What is left on both sides of a cut is
    put together and encoded again; where a chunk has no such place, the
    join grows over the next chunks until one is reached.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = _tokenizer(tokenizer)
        self.words: dict[str, tuple[str, str]] = {}
        self.chunks: dict[str, tuple[str, str, str, str]] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Encode and decode pieces not met before."""
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        new = [p for p in pieces if p not in self.words]
        for at in range(0, len(new), ENCODED_PIECES):  # an encoding takes far more memory than its ids
            some = new[at : at + ENCODED_PIECES]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
            self.words.update(zip(some, zip((",".join(map(str, i)) for i in ids), back)))

    def _coded(self, pieces: list[str]) -> tuple[str, str]:
        known = [self.words[p] for p in pieces]
        return ",".join([i for i, _ in known]), "".join([t for _, t in known])

    def encode(self, texts: list[list[str]]) -> Iterator[tuple[str, str]]:
        """Ids (comma-joined) and decoded text of each text, given as its chunks."""
        if len(self.chunks) > CHUNKS_KEPT:
            self.chunks.clear()
        split = {c: _PIECE.findall(c) for c in {c for chunks in texts for c in chunks} if c not in self.chunks}
        ends = {c: (p[0], p[-1]) if len(p) > 2 else None for c, p in split.items()}
        ends |= {c: known[2:] if (known := self.chunks.get(c)) else ends[c] for chunks in texts for c in chunks}
        joins = []
        for chunks in texts:
            open_end, own = "", []
            for c in chunks:
                if ends[c]:
                    own.append(_PIECE.findall(open_end + ends[c][0]))
                    open_end = ends[c][1]
                else:
                    open_end += c
            joins.append([*own, _PIECE.findall(open_end)])
        self._learn({p for own in joins for join in own for p in join}.union(*(p[1:-1] for p in split.values())))
        self.chunks.update({c: (*self._coded(p[1:-1]), *ends[c]) for c, p in split.items() if ends[c]})
        for chunks, own in zip(texts, joins):
            parts = [self._coded(own[0])]
            for chunk, join in zip((c for c in chunks if ends[c]), own[1:]):
                parts += [self.chunks[chunk][:2], self._coded(join)]
            yield ",".join([i for i, _ in parts if i]), "".join([t for _, t in parts])


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def chunk_texts(column: pa.Array, mean: int = CHUNK_BYTES) -> list[list[str]]:
    """The chunks of each text, cut at content-defined places between characters."""
    data, offsets = text_bytes(column)
    edges = content_cuts(data, offsets, mean, 8 * mean)
    inner = edges[:-1]
    for _ in range(3):  # a character has at most three bytes after its first
        inner = np.where((inner < len(data)) & (data[np.minimum(inner, len(data) - 1)] & 0xC0 == 0x80), inner + 1, inner) if len(data) else inner
    edges = np.union1d(inner, offsets)
    first = np.searchsorted(edges, offsets).tolist()
    whole, at = data.tobytes(), edges.tolist()
    return [[whole[at[i] : at[i + 1]].decode() for i in range(a, b)] for a, b in zip(first, first[1:])]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode whole texts with a byte-level BPE tokenizer and decode them again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_file`` is a ``tokenizers`` JSON file whose pre-tokenizer
    never joins a word with white space after it; it is read once and sent to the tasks.
    The ids are those of encoding the whole text at once, without added
    special tokens; a special token spelled out in a text is recognised.
    Tasks keep the ids of a bounded number of chunks and words.

    Returns per input row ``doc_id``, ``n_tokens``, ``ids`` (decimal, joined
    by commas) and ``decoded``.  A null or empty text has no tokens; an empty
    table gives no rows.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer.value)  # its memory ends with the task
        for batch in text_blocks(batches, "text", ENCODED_BYTES):
            ids, decoded = zip(*encoder.encode(chunk_texts(batch.column("text"))))
            counts = [i.count(",") + 1 if i else 0 for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return plain.mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids string, decoded string")
