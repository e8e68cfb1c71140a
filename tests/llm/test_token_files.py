"""Token files give back the ids that the tokenizer gives for each whole text."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketcast.llm.queries import tokenized_documents
from basketcast.llm.token_files import WORD_CHUNK_CHARACTERS, TextEncoder, _serialized, read_tokens, write_tokens


def tokenizer_json(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def plain_ids(tokenizer: str, text: str | None, end_id: int) -> list[int]:
    return Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids + [end_id]


@pytest.mark.parametrize("name, words_apart", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_round_trip(spark, texts, tmp_path, name, words_apart):
    # Made up: no id, a repeated id, texts that hold the encoder's own mark or a control string.
    odd = [(None, "no id"), (None, None), (3, "again"), (-5, "a \x01 b\x01"), (90, "it's <|endoftext|> x y\x1cz!\x1c!")]
    rows = list(enumerate(texts)) + odd
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS ids").repartition(3)
    tokenizer = tokenizer_json(name)
    write_tokens(docs, str(tmp_path / "t"), tokenizer, 7, words_apart, file_text_bytes=20_000)
    found = read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found]
    want = [(key, plain_ids(tokenizer, text, 7)) for key, text in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    keys = [key for key, _ in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    ends = np.cumsum([0] + [len(ids) for _, ids in got])
    assert [r["start"] for r in found] == ends[:-1].tolist() and [r["n_tokens"] for r in found] == np.diff(ends).tolist()
    assert spark.read.format("binaryFile").load(str(tmp_path / "t" / "tokens")).count() > 1


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_tokens(docs, str(tmp_path / "t"), tokenizer_json("word_bpe_49k.json"), 1, words_apart=True)
    assert read_tokens(spark, str(tmp_path / "t")).count() == 0


def test_other_dictionary_is_refused(spark, docs, tmp_path):
    tokenizer = tokenizer_json("word_bpe_49k.json")
    write_tokens(docs, str(tmp_path / "t"), tokenizer, 1, words_apart=True)
    other = spark.createDataFrame([(b"", b"another dictionary")], "sha256 binary, dictionary binary")
    other.write.mode("overwrite").parquet(str(tmp_path / "t" / "dictionary"))
    with pytest.raises(Exception, match="another dictionary"):
        read_tokens(spark, str(tmp_path / "t")).count()


def test_words_are_still_right_when_memory_is_full(monkeypatch, texts):
    monkeypatch.setattr("basketcast.llm.token_files.REMEMBERED_WORDS", 5)
    encoder = TextEncoder(tokenizer_json("word_bpe_49k.json"), words_apart=True)
    given = [t or "" for t in texts if t is None or len(t) < 5000]
    ids, ends = encoder.encode(given)
    want = [plain_ids(tokenizer_json("word_bpe_49k.json"), t, 0)[:-1] for t in given]
    assert [p.tolist() for p in np.split(ids, ends)[:-1]] == want


def test_remembered_words_take_little_memory():
    words = [f"w{i:06d}" for i in range(50_000)]
    encoder = TextEncoder(tokenizer_json("word_bpe_49k.json"), words_apart=True)
    first, _ = encoder.encode([" ".join(words)])
    again, _ = encoder.encode([" ".join(words)])
    assert first.tolist() == again.tolist() and len(encoder.known) == len(words)
    assert encoder.known.nbytes + encoder.known_ids.nbytes + encoder.known_lengths.nbytes < 60 * len(words)


def test_few_passes_over_remembered_words():
    encoder, sizes = TextEncoder(tokenizer_json("word_bpe_49k.json"), words_apart=True), []
    encode = encoder.encode
    encoder.encode = lambda texts: sizes.append(len(texts)) or encode(texts)
    text = "some words again " * 40_000
    n = 2 * WORD_CHUNK_CHARACTERS // len(text)
    docs = pa.record_batch({"doc_id": list(range(n)), "has_id": [True] * n, "text": [text] * n})
    got = list(_serialized(docs, encoder, 7))
    ids = np.array(plain_ids(tokenizer_json("word_bpe_49k.json"), text, 7), "<u4").tobytes()
    assert got == [(key, ids) for key in range(n)]
    assert len(sizes) == 2 and sum(sizes) == n


def test_registered_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tokenizer, start = tokenizer_json("word_bpe_49k.json"), 0
    got = tokenized_documents(spark, folder).orderBy("doc_id").collect()
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    assert len(got) == len(rows)
    for row, (doc_id, text) in zip(got, rows):
        ids = np.array(plain_ids(tokenizer, text, 1), "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
