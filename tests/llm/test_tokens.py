"""Simple-8b round trips, and token files against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from provtypes.llm import simple8b, tokens
from tests.llm.data import documents, odd_rows

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 50000), st.integers(0, 2**64 - 1)), max_size=300), st.integers(1, 40))
def test_round_trip(numbers, times):
    array = np.array(numbers * times, np.uint64)
    words, blocks, exceptions = simple8b.encode(array)
    assert (simple8b.decode(words, exceptions) == array).all()
    for n, (a, b) in enumerate(zip(blocks, blocks[1:])):
        own = array[n * simple8b.BLOCK : (n + 1) * simple8b.BLOCK]
        assert (simple8b.decode(words[a:b], exceptions) == own).all()


def test_files_hold_what_the_tokenizer_says(spark, scratch_dir):
    rng = random.Random(6)
    odd = ["It's HE'LL, don't... (well) 3.14 x_y", "a<|endoftext|>b <|startoftext|>", "Ünḯcode é ﬁ ǅ İstanbul ΑΣ ΑΣ.", "tab\tand\x0bfeed hard space", "日本語 テスト, 🙂🙂.", "word., ,,word ..", "ß ẞ"]
    rows = odd_rows(rng) + [(20 + i, t, None, None) for i, t in enumerate(odd)]
    docs = documents(spark, rows)
    files = tokens.write_tokens(docs, f"{scratch_dir}/ids", PATH, 2).collect()
    got = sorted((r["start"], r["key"], r["n_tokens"], r["ids_crc32"], r["ids"]) for r in tokens.read_tokens(spark, f"{scratch_dir}/ids").collect())
    plain, start = Tokenizer.from_file(PATH), 0
    want = []
    for k, text in sorted(((-(2**63) if r[0] is None else r[0]), r[1] or "") for r in rows):
        ids = plain.encode(text, add_special_tokens=False).ids + [2]
        want.append((start, k, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    assert got == want
    assert sum(f["documents"] for f in files) == len(rows) and sum(f["ids"] for f in files) == start


def test_no_documents(spark, scratch_dir):
    docs = documents(spark, odd_rows(random.Random(1))).where(F.lit(False))
    assert tokens.write_tokens(docs, f"{scratch_dir}/ids", PATH, 2).collect() == []
