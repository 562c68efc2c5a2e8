import random

import numpy as np
import pyarrow as pa
import pytest

from lakeward.llm.repeated_spans import _runs, anchored_runs, remove_repeats


def brute(docs, length):
    seen, out = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            part = data[at : at + length]
            if part in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(part)
        out[i] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("length", [40, 100])
def test_removal_matches_brute_force(spark, length):
    rng = random.Random(length)
    say = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage, base = say(260), say(1500)
    docs = [say(rng.randint(0, 400)) + passage[: rng.randint(80, 260)] + say(rng.randint(0, 300)) for _ in range(40)]
    for _ in range(20):
        at = rng.randrange(1400)
        docs.append(base[:at] + say(rng.randint(0, 3)) + base[at + 1 :])
    docs += [base, base, "a" * 700, "ab" * 300 + "c", "a" * length, "a" * (length - 1), passage * 4, "", None, say(length) * 2]
    ids = rng.sample(range(10**12, 10**12 + 500), len(docs))
    data = list(zip(ids, docs))
    df = spark.createDataFrame([(i, t, 1) for i, t in data], "doc_id long, text string, start int")
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in remove_repeats(df, length).collect()}
    assert got == brute(data, length)


def test_equal_strings_have_equal_anchors_beyond_16_mib():
    data = np.random.default_rng(2).integers(97, 123, (1 << 24) + 5000, dtype=np.uint8)
    for at in ((1 << 24) - 300, (1 << 24) + 2000):
        part = data[at : at + 600]
        _, start, n, _, anchor = anchored_runs(data, np.array([0, len(data)]), 100)
        _, own_start, own_n, _, own_anchor = anchored_runs(part, np.array([0, len(part)]), 100)
        assert n.sum() == len(data) - 99 and (start[1:] == start[:-1] + n[:-1]).all()
        whole = anchor[np.searchsorted(start, np.arange(at, at + 501), side="right") - 1]
        assert (whole == np.repeat(own_anchor, own_n)).all()


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(80))
    got = remove_repeats(spark.createDataFrame([(None, text), (1, text), (1, text), (2, text), (3, None)], schema)).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, len(text)), (1, len(text)), (1, len(text)), (2, 0), (3, 0)]
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0


def test_different_texts_under_one_id(spark):
    passage = "".join(chr(97 + i * i % 26) + str(i) for i in range(60))
    rows = [(1, passage), (1, "another text " + passage), (1, "x" * 30), (2, passage), (2, passage)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == 5
    kept = sorted((r.doc_id, len(r.kept)) for r in got)
    whole = len(passage)
    assert kept in ([(1, 13), (1, 30), (1, whole), (2, 0), (2, 0)], [(1, 0), (1, 30), (1, whole + 13), (2, 0), (2, 0)])


def test_a_task_sends_one_place_of_each_passage_to_be_compared():
    passage = "".join(chr(97 + i * i % 26) + str(i) for i in range(300))
    ids = pa.array(range(50, 0, -1), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, pa.array([0] * 50, pa.int64()), pa.array([passage] * 50)], ["doc_id", "tag", "text"])
    rows = pa.Table.from_batches(_runs(100)(iter([batch]))).to_pandas()
    compared = rows[~rows.seen]
    assert set(compared.doc_id) == {1} and len(rows) == 50 * len(compared)
    assert rows.anchor.nunique() == len(rows)
