"""Byte-level BPE encoding and decoding with every distinct word encoded once.

A split pattern cuts texts into pre-tokens, and BPE merges never cross them.
So the rare pre-tokens of all documents are exploded with their positions and
shuffled by word, each distinct word is encoded once, and its ids are joined
back and put in their places. The most frequent pre-tokens would make up most
of that shuffle and its hottest keys. A table of them, of a bounded size, is
encoded beforehand and sent to all tasks instead. Which words are in it decides
only the way their ids take, not the ids. Texts travel as compressed word
numbers, which take half the room of the texts.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqintake.llm.frames import table
from seqintake.llm.words import portions

# (?U) gives \s its Unicode meaning in Java.
PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FREQUENT_WORDS = 400_000
SAMPLED_ROWS = 20_000


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _token_bytes(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@functools.lru_cache(1)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    """Encodes what it is given as one pre-token."""
    return tiktoken.Encoding("ranks", pat_str=r"(?s).+", mergeable_ranks=_token_bytes(ranks), special_tokens={})


def pre_tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PATTERN), 0)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))


def _encode_words(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks).encode_ordinary
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "word": batch["word"], "ids": pa.array([encode(word) for word in batch["word"].to_pylist()], pa.list_(pa.int32()))})
    return run


def frequent_words(texts: DataFrame, ranks: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The most frequent pre-tokens among a hashed sample of about ``SAMPLED_ROWS`` rows of ``text``, all their ids, and the words' offsets among them.

    Tasks encode them, so that the calling process holds no more than the table.
    """
    every = -(-texts.count() // SAMPLED_ROWS) or 1
    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(every)) == 0)
    counts = sample.select(F.explode(pre_tokens(F.col("text"))).alias("word")).groupBy("word").count()
    words = counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).select("word")
    found = words.mapInArrow(_encode_words(ranks), "word string, ids array<int>").toArrow()
    sizes = pc.list_value_length(found["ids"]).to_numpy()
    return found["word"].combine_chunks(), pc.list_flatten(found["ids"]).to_numpy(), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _numbered(tokens: pa.Array, frequent: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All pre-tokens of a batch, the rows' offsets among them, and each one's number in ``frequent`` or -1."""
    offsets = np.asarray(tokens.offsets)
    words = tokens.flatten()
    distinct = words.dictionary_encode()
    known = pc.index_in(distinct.dictionary, value_set=frequent).fill_null(-1).to_numpy()
    return words, offsets - offsets[0], known[distinct.indices.to_numpy()] if len(words) else np.empty(0, np.int32)


def _rare(frequent: pa.Array):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words, offsets, known = _numbered(batch["tokens"], frequent)
            at = np.flatnonzero(known < 0)
            row = np.searchsorted(offsets, at, side="right") - 1
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"].take(row), "text_key": batch["text_key"].take(row),
                "place": pa.array((at - offsets[row]).astype(np.int32)), "word": words.take(pa.array(at))})
    return run


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers from -1 up with their low bytes first, then the next ones, which compresses better."""
    return (numbers + 1).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<i4").ravel() - 1


def _word_numbers(frequent: pa.Array):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=6).compress
        for batch in portions(batches):
            _, offsets, known = _numbered(batch["tokens"], frequent)
            columns = {name: batch[name] for name in ("doc_id", "key", "text_key")}
            yield pa.RecordBatch.from_pydict(columns | {"numbers": pa.array(
                [compress(_planes(known[a:b])) for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())})
    return run


def _encode_sorted(ranks: bytes):
    """Encodes words that arrive in order, so that equal ones are neighbours; ids follow the word's place in four bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last, ids = _encoder(ranks).encode_ordinary, None, b""
        for batch in batches:
            out = []
            for word, place in zip(batch["word"].to_pylist(), batch["place"].to_pylist()):
                if word != last:
                    last, ids = word, np.array(encode(word), "<i4").tobytes()
                out.append(place.to_bytes(4, "big") + ids)
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "text_key": batch["text_key"], "placed": pa.array(out, pa.binary())})
    return run


def _assemble(ids: np.ndarray, offsets: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in portions(batches):
            known = [_from_planes(decompress(numbers)) for numbers in batch["numbers"].to_pylist()]
            rows = np.concatenate([[0], np.cumsum([len(k) for k in known])])
            word = np.concatenate([*known, np.empty(0, np.int32)]).astype(np.int64)
            unknown = np.flatnonzero(word < 0)
            own = [placed[4:] for placed in batch["rare"].flatten().to_pylist()]  # by row and place, as the unknown words are
            if len(own) != len(unknown):
                raise ValueError("some words have no ids")
            values = np.concatenate([ids, np.frombuffer(b"".join(own), "<i4")])
            sizes = np.concatenate([np.diff(offsets), np.array([len(o) // 4 for o in own], np.int64)])
            starts = np.cumsum(sizes) - sizes
            word[unknown] = len(offsets) - 1 + np.arange(len(unknown))
            before = np.concatenate([[0], np.cumsum(sizes[word])]).astype(np.int64)
            where = np.repeat(starts[word] - before[:-1], sizes[word]) + np.arange(before[-1])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "ids": _lists(values[where], before[rows])})
    return run


def encode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids`` for every row of ``documents`` (``doc_id, text``).

    ``ranks`` is the content of a rank file. Null and empty texts have no ids;
    strings of special tokens are ordinary text. Repeated rows are encoded
    alike. Letters and digits are those of the Unicode version of the Java
    runtime.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("key"))
    # Where ids repeat, rows are told apart by their texts too.
    unique = texts.groupBy("key").count().filter("count > 1").isEmpty()
    texts = texts.withColumn("text_key", F.lit(0).cast("long") if unique else F.xxhash64("text"))
    frequent, ids, offsets = frequent_words(texts.select("text"), ranks)
    tokens = pre_tokens(F.col("text")).alias("tokens")
    rare = (texts.select("key", "text_key", tokens)
            .mapInArrow(_rare(frequent), "key long, text_key long, place int, word string")
            .repartition("word").sortWithinPartitions("word")
            .mapInArrow(_encode_sorted(ranks), "key long, text_key long, placed binary")
            .groupBy("key", "text_key").agg(F.array_sort(F.collect_set("placed")).alias("rare")))
    none = F.array().cast("array<binary>")
    return (texts.select("doc_id", "key", "text_key", tokens)
            .mapInArrow(_word_numbers(frequent), f"doc_id {kind}, key long, text_key long, numbers binary")
            .join(rare, ["key", "text_key"], "left")
            .select("doc_id", "numbers", F.coalesce("rare", none).alias("rare"))
            .mapInArrow(_assemble(ids, offsets), f"doc_id {kind}, ids array<int>"))


def _byte_table(ranks: bytes) -> pa.Array:
    by_rank = {rank: token for token, rank in _token_bytes(ranks).items()}
    return pa.array([by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary())


def _decoded(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes of each row of ids."""
    parts = tokens.take(ids.flatten())
    ends = np.frombuffer(parts.buffers()[1], np.int64) if len(parts) else np.zeros(1, np.int64)
    offsets = np.asarray(ids.offsets).astype(np.int64)
    bounds = ends[offsets - offsets[0]]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), parts.buffers()[2] or pa.py_buffer(b"")])


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, decoded`` with the bytes that each row's ``ids`` stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _byte_table(ranks)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "decoded": _decoded(batch["ids"], tokens).cast(pa.binary())})
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, decoded binary")


def digests(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of encoded rows, to compare with other encoders."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _byte_table(ranks)
        for batch in portions(batches):
            ids, offsets = batch["ids"].flatten().to_numpy().astype("<u4"), np.asarray(batch["ids"].offsets)
            offsets = offsets - offsets[0]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(offsets).astype(np.int64)),
                "ids_sha256": [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])],
                "decoded_sha256": [hashlib.sha256(text.as_buffer()).hexdigest() for text in _decoded(batch["ids"], tokens)]})
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document of ``documents`` by a rank file, by default the multilingual one of ``TOKENIZER_DIR``."""
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return digests(encode(table(spark, tables_dir, "documents"), ranks), ranks)
