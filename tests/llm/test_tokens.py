import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakeward.llm.tokens import ChunkEncoder, chunk_texts, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole(texts):
    tokenizer = Tokenizer.from_file(FILE)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    return [(",".join(map(str, i)), tokenizer.decode(i, skip_special_tokens=False)) for i in ids]


def odd_texts():
    rng = random.Random(5)
    parts = ["it's", "we'll", " ", "  ", "\n", "\n\n ", "\t", "\t  x", "é", "ß", "日本", " ", "　 ", "\x1c", "!?", "12", "🙂", "<|endoftext|>", "a", "Hello", " world", "\x85", "\r\n", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 300))) for _ in range(200)]
    return [*texts, "", " ", "x" * 20_000, " " * 9000, texts[0] * 30, "the same words " * 2000]


@pytest.mark.parametrize("mean", [8, 64, 1024])
def test_chunks_give_the_ids_of_the_whole_text(mean):
    encoder, texts = ChunkEncoder(open(FILE, encoding="utf-8").read()), odd_texts()
    for _ in range(2):  # the second time, chunks are known
        assert list(encoder.encode(chunk_texts(pa.array(texts), mean))) == whole(texts)


def test_encode_texts(spark):
    texts = [None, "", "Hello world", "Hello world", "naïve café " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: (r.ids, r.decoded, r.n_tokens) for r in encode_texts(docs, FILE).collect()}
    assert got == {i: (ids, text, len(ids.split(",")) if ids else 0) for i, (ids, text) in enumerate(whole(texts))}
    assert encode_texts(docs.limit(0), FILE).count() == 0
