"""Token files give back exactly what the tokenizer says, also by key."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from martkit.llm import token_files
from martkit.llm.token_files import KeyIndex, Shard, read_tokens, token_positions, write_tokens

# Made-up texts with empty, blank and very long ones, odd white space, joined characters and a special token's name.
TEXTS = [None, "", " \n ", "Hello, World 12!", "a\tb\x1cc d\r\ne", "é ́x İstanbul ΑΣ ΟΔΟΣ", "x<|endoftext|>y <|endoftext|>", "it's we're don't", "\U0001f600 \x01\x00 nul", "word " * 60_000, "z" * 30_000]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("separators", ["", " \n"])
def test_round_trip(spark, tmp_path, vocabulary, monkeypatch, separators):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 100_000)
    tokenizer = Tokenizer.from_str(vocabulary)
    rows = [(7 * i - 20, t, "x", i) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame([*rows, rows[3], (None, "lost", "x", 0)], "doc_id long, text string, ids string, key long").repartition(4)
    write_tokens(df, f"{tmp_path}/ids", vocabulary, 1, separators=separators)
    wanted = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _, _ in rows}

    documents = read_tokens(spark, f"{tmp_path}/ids")
    assert {r.key: np.frombuffer(r.ids, "<u4").tolist() for r in documents.collect()} == wanted
    start = 0
    for r in token_positions(spark, f"{tmp_path}/ids").orderBy("key").collect():
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(wanted[r.key]), zlib.crc32(np.array(wanted[r.key], "<u4").tobytes()))
        start += r.n_tokens

    shards = [Shard(np.memmap(p, np.uint8, "r")) for p in sorted(glob.glob(f"{tmp_path}/ids/part-*")) if os.path.getsize(p)]
    assert len(shards) > 1
    for key, ids in wanted.items():
        assert [s.ids(key).tolist() for s in shards if len(s.ids(key))] == [ids]
    assert not any(len(s.ids(123456)) for s in shards)


@pytest.mark.parametrize("n", [0, 1, 5, 20_000])
def test_index_gives_each_key_its_own_slot(n):
    keys = np.arange(n) * 977 - 5_000
    assert sorted(KeyIndex.build(keys).find(keys)) == list(range(n))


def test_empty_table(spark, tmp_path, vocabulary):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/ids", vocabulary, 1)
    assert token_positions(spark, f"{tmp_path}/ids").count() == 0


def test_end_id_must_fit_the_separator(spark, tmp_path, vocabulary):
    with pytest.raises(ValueError, match="below 128"):
        write_tokens(spark.createDataFrame([(1, "a")], "doc_id long, text string"), f"{tmp_path}/ids", vocabulary, 50256)


def test_new_words_are_encoded_together(vocabulary):
    encoder = token_files._Encoder(vocabulary, " \n", 2)
    words = ["", "\x01", "́x", "don't", *(f"word{i}" for i in range(1_000))]
    wanted = encoder._encode(words)
    sizes = []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Counted()
    assert encoder.encode([" ".join(words)]) == [b"".join(wanted)]
    assert encoder._encode_words(words) == wanted
    assert sum(sizes) < len(words)


def test_a_recurring_word_is_looked_up_once(vocabulary, monkeypatch):
    encoder, lookups = token_files._Encoder(vocabulary, " \n", 2), []

    class Counted(dict):
        def get(self, word):
            lookups.append(word)
            return super().get(word)

        def __getitem__(self, word):
            lookups.append(word)
            return super().__getitem__(word)

    encoder.known = Counted()
    texts = ["one two\none  three " * 500, "", "two"]
    assert encoder.encode(texts) == encoder._encode(texts)
    assert len(lookups) <= 4
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 5)  # most words have to be forgotten
    for texts in (["two four five"], ["two six seven", "one two"], ["five one"]):
        assert encoder.encode(texts) == encoder._encode(texts)
