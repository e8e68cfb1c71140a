"""Token ids of documents in compressed binary files with an index, and back.

Each document's ids (unsigned 32-bit, little-endian, closed by an end id) are
compressed on their own with one Zstandard dictionary shared by the corpus. A
reader can thus fetch a single short document cheaply, and short documents still
compress well. Documents are stored in ascending order of their id.

A file is a valid Zstandard stream:

    frame of document 1 | gap | frame of document 2 | gap | ... | index | gap

A gap is an empty skippable frame. The index is a skippable frame too. It holds,
for every document, a flag (1: it has an id), its id, number of ids and frame length,
then the SHA-256 of the dictionary, the number of documents, the ids of the
whole file and the file's number in the order (big-endian, fixed length, so it can be
found from the file's end). The dictionary is a table beside the files.

Executors write the files with Spark's own writer, so a lost task is repeated
and its half-written file is never seen, on any storage that Spark can use.

Odd rows: a null or empty text has the end id alone. Documents without an id
come first, with a null id when read back. Repeated ids stay separate documents.
An empty table gives no documents. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketcast.operators.joins import bounded_broadcast

# Skippable frames: magic number, length of the content, content.
GAP = b"P*M\x18\0\0\0\0"
INDEX_MAGIC = b"Q*M\x18"
FOOTER = ">32sqqq"  # dictionary hash, documents, ids, file number

# Text bytes that go into one file on average.
FILE_TEXT_BYTES = 32 << 20
# Characters turned into ids at a time, as whole texts (the tokenizer needs about 100 bytes for each) or by word (about
# 15 bytes), where every chunk costs one pass over all remembered words. Then id bytes returned at a time.
CHUNK_CHARACTERS = 2 << 20
WORD_CHUNK_CHARACTERS = 4 << 20
CHUNK_BYTES = 4 << 20
# The dictionary is trained on the first ids of this many documents.
SAMPLE_DOCUMENTS = 1000
SAMPLE_BYTES = 8 << 10
DICTIONARY_BYTES = 64 << 10
# Words whose ids a Python worker remembers, about 40 bytes each, and new words that it tokenizes at a time.
REMEMBERED_WORDS = 500_000
WORDS_A_CALL = 10_000

WORD_MARK = "\x01"


class TextEncoder:
    """Turns texts into ids.

    With words_apart, the tokenizer must drop white space and never look beyond
    it. Each different word is then tokenized once and remembered, which gives the same ids
    in a fraction of the time.
    """

    def __init__(self, tokenizer_json: str, words_apart: bool):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words_apart = words_apart
        self.known = pa.array([], pa.large_string())
        self.known_ids, self.known_lengths = np.zeros(0, "<u4"), np.zeros(0, np.int32)
        mark = self._ids([WORD_MARK])[0]
        self.mark = int(mark[0]) if len(mark) == 1 else None

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.asarray(e.ids, dtype="<u4") for e in encoded]

    def encode(self, texts: list[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ends): the ids of all texts in a row, and where each text's ids end."""
        texts = pa.array(texts, pa.large_string())
        if self.words_apart:
            return self._encode_by_word(texts)
        ids = self._ids(texts.to_pylist())
        return np.concatenate([*ids, np.zeros(0, "<u4")]), np.cumsum([len(i) for i in ids])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        text_ends = words.offsets.to_numpy()[1:]
        coded = words.flatten().dictionary_encode()
        flat, starts, lengths = self._look_up(coded.dictionary)
        at = coded.indices.to_numpy()
        taken = lengths[at]
        word_ends = np.cumsum(taken, dtype=np.int32)
        # Position of each id in flat: its word's start there plus its place in the word.
        source = np.repeat(starts[at] - (word_ends - taken), taken)
        source += np.arange(len(source), dtype=np.int32)
        return flat[source], np.concatenate([[0], word_ends])[text_ends]

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, lengths): where the ids of each word are among those of all known and new words."""
        at = pc.index_in(words, value_set=self.known)
        new = words.filter(at.is_null())
        parts = [self._encode_words(new[i : i + WORDS_A_CALL].to_pylist()) for i in range(0, len(new), WORDS_A_CALL)]
        ids = np.concatenate([self.known_ids, *(part for part, _ in parts)])
        lengths = np.concatenate([self.known_lengths, *(part for _, part in parts)])
        place = at.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        place[place < 0] = len(self.known) + np.arange(len(new))
        ends = np.cumsum(lengths, dtype=np.int32)
        kept = min(len(lengths), REMEMBERED_WORDS)
        if kept > len(self.known):
            self.known = pa.concat_arrays([self.known, new[: kept - len(self.known)]])
            self.known_ids, self.known_lengths = ids[: ends[kept - 1]].copy(), lengths[:kept].copy()
        return ids, (ends - lengths)[place], lengths[place]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, lengths) of words, from one call over all of them with marks between (a call a word costs twice as much)."""
        if self.mark is None or any(WORD_MARK in w for w in words):
            ids = self._ids(words)
            return np.concatenate(ids), np.array([len(i) for i in ids], np.int32)
        ids = self._ids([f" {WORD_MARK} ".join([*words, ""])])[0]
        marked = ids == self.mark
        return ids[~marked], (np.diff(np.flatnonzero(marked), prepend=-1) - 1).astype(np.int32)


_encoders: dict[tuple[str, bool], TextEncoder] = {}


def _encoder(tokenizer_json: str, words_apart: bool) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task with the words it knows."""
    key = (hashlib.sha256(tokenizer_json.encode()).hexdigest(), words_apart)
    if key not in _encoders:
        _encoders[key] = TextEncoder(tokenizer_json, words_apart)
    return _encoders[key]


def _serialized(docs: pa.RecordBatch, encoder: TextEncoder, end_id: int) -> Iterator[tuple[int | None, bytes]]:
    """(id, serialized ids) of each document, tokenizing a bounded part of the texts at a time."""
    end = struct.pack("<I", end_id)
    sizes = pc.utf8_length(docs["text"]).to_numpy().astype(np.int64)
    chunk = np.cumsum(sizes) // (WORD_CHUNK_CHARACTERS if encoder.words_apart else CHUNK_CHARACTERS)
    starts = np.flatnonzero(np.diff(chunk, prepend=-1))
    for first, last in zip(starts, [*starts[1:], len(docs)]):
        part = docs.slice(first, last - first)
        ids, ends = encoder.encode(part["text"])
        begin = 0
        for key, has_id, stop in zip(part["doc_id"].to_pylist(), part["has_id"].to_pylist(), ends):
            yield (key if has_id else None), ids[begin:stop].tobytes() + end
            begin = stop
        pa.default_memory_pool().release_unused()


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        F.col("doc_id").isNotNull().alias("has_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _compression_dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int, words_apart: bool = False) -> bytes:
    """A dictionary trained on the serialized ids of a bounded sample of documents.

    The sample is the documents with the lowest hashes of their id. A corpus too
    small to train on gives one made of the samples themselves.
    """

    def first_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json, words_apart)
        for batch in batches:
            ids = [ids[:SAMPLE_BYTES] for _, ids in _serialized(batch, encoder, end_id)]
            yield pa.record_batch({"ids": pa.array(ids, pa.binary())})

    rank = F.xxhash64("doc_id")
    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(rank, "doc_id").limit(SAMPLE_DOCUMENTS)
    sample = _documents(docs.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")).mapInArrow(first_ids, "ids binary")
    samples = sorted(bytes(r["ids"]) for r in sample.limit(SAMPLE_DOCUMENTS).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_tokens(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, words_apart: bool = False,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Tokenizes the documents (doc_id, text) and writes their ids under path, which must be new."""
    dictionary = train_dictionary(docs, tokenizer_json, end_id, words_apart)
    digest = hashlib.sha256(dictionary).digest()
    docs.sparkSession.createDataFrame([(digest, dictionary)], "sha256 binary, dictionary binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json, words_apart)
        compressor = zstandard.ZstdCompressor(dict_data=_compression_dictionary(dictionary))
        keys, has_id, counts, lengths, number = [], [], [], [], 0
        for batch in batches:
            number = batch["file"][0].as_py() if len(batch) else number
            out = []
            for key, ids in _serialized(batch, encoder, end_id):
                out.append(compressor.compress(ids))
                keys.append(key or 0)
                has_id.append(key is not None)
                counts.append(len(ids) // 4)
                lengths.append(len(out[-1]))
            yield pa.record_batch({"frame": pa.array(out, pa.binary())})
        if keys:
            columns = [np.array(has_id, "u1"), *(np.array(c, "<i8") for c in (keys, counts, lengths))]
            index = b"".join(c.tobytes() for c in columns) + struct.pack(FOOTER, digest, len(keys), sum(counts), number)
            yield pa.record_batch({"frame": [INDEX_MAGIC + struct.pack("<I", len(index)) + index]})

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The hash deals rows without an id to several files.
    order = ["has_id", "doc_id", F.xxhash64("text")]
    ordered = _documents(docs).repartitionByRange(1 + size // file_text_bytes, *order).sortWithinPartitions(*order)
    written = ordered.withColumn("file", F.spark_partition_id()).mapInArrow(frames, "frame binary")
    written.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", GAP.decode()).text(f"{path}/tokens")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files under path: doc_id, start, n_tokens and ids.

    start is the number of ids of all documents before it. ids are the serialized ids. Fails if the
    files were written with another dictionary than the one beside them.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])
    digest = hashlib.sha256(dictionary).digest()
    files = spark.read.format("binaryFile").load(f"{path}/tokens").where(F.col("length") > 0)

    def footer_number(from_end: int) -> F.Column:
        return F.conv(F.hex(F.substring("content", -(from_end + len(GAP)), 8)), 16, 10).cast("long")

    # One row a file.
    totals = files.select("path", footer_number(16).alias("total"), footer_number(8).alias("number"))
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("path", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_compression_dictionary(dictionary))
        for pdf in batches:
            for content, base in zip(pdf["content"], pdf["base"]):
                yield from _file_documents(memoryview(content), int(base), digest, decompressor)

    columns = files.select("path", "content").join(bounded_broadcast(bases), "path").select("content", "base")
    return columns.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")


def _file_documents(
    content: memoryview, base: int, digest: bytes, decompressor: zstandard.ZstdDecompressor
) -> Iterator[pd.DataFrame]:
    footer_at = len(content) - len(GAP) - struct.calcsize(FOOTER)
    written_with, n, _, _ = struct.unpack_from(FOOTER, content, footer_at)
    if written_with != digest:
        raise ValueError("the files were written with another dictionary")
    numbers = np.frombuffer(content[footer_at - 24 * n : footer_at], "<i8").reshape(3, n)
    has_id = np.frombuffer(content[footer_at - 25 * n : footer_at - 24 * n], "u1").astype(bool)
    keys, counts, lengths = numbers
    starts = base + np.cumsum(counts) - counts
    offsets = np.cumsum(lengths + len(GAP)) - lengths - len(GAP)
    chunk = np.cumsum(counts * 4) // CHUNK_BYTES
    for first, last in zip(*(np.searchsorted(chunk, np.unique(chunk), side) for side in ("left", "right"))):
        part = slice(first, last)
        yield pd.DataFrame({
            "doc_id": pd.array(keys[part], "Int64").copy() if has_id[part].all() else pd.Series(keys[part], dtype="Int64").where(has_id[part]),
            "start": starts[part],
            "n_tokens": counts[part],
            "ids": [decompressor.decompress(content[o : o + k]) for o, k in zip(offsets[part], lengths[part])],
        })
