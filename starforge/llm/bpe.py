"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is cut into chunks that overlap, and every chunk is split into
pre-tokens on its own, so one very long text keeps many tasks busy. A chunk
starts at an arbitrary character, so its first pre-tokens may be wrong; but a
pre-token depends only on the characters after its start, so from the first
boundary on which two overlapping chunks agree, they agree for good. White space
is split by what follows it, so no piece ends in white space. The pieces between
those boundaries are merged into tokens separately and joined in order.
A text up to one chunk long is a single piece and never leaves its partition.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.arrow import changed_schema, map_batches, replace_columns

#: splits text into pre-tokens: English contractions, letters, digits, other signs, white space
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
#: a boundary this close to a chunk's end may change with the characters that follow
_LOOKAHEAD = 4


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file's content; by default that of ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _encode(shared, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            ids = [encoding.encode_to_numpy(value.as_py() or "", disallowed_special=()).astype(np.int32)
                   for value in batch.column(text)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            values = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32))
            yield replace_columns(batch, text, {"token_ids": pa.ListArray.from_arrays(pa.array(offsets), values)})
    return run


def _boundaries(chunk: int, overlap: int):
    """Pre-token starts behind a visible character, inside a chunk's first and last overlap, from the overlap's start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            heads, tails = [], []
            for value in batch.column("piece"):
                piece = value.as_py()
                ends = np.fromiter((m.end() for m in pattern.finditer(piece) if not piece[m.end() - 1].isspace()), np.int64)
                ends = ends[ends <= len(piece) - _LOOKAHEAD]
                heads.append(ends[ends < overlap].tolist())
                tails.append((ends[ends >= chunk] - chunk).tolist())
            kind = pa.list_(pa.int32())
            yield replace_columns(batch, None, {"heads": pa.array(heads, kind), "tails": pa.array(tails, kind)})
    return run


def _pieces(long: DataFrame, text: str, chunk: int, overlap: int) -> DataFrame:
    """Cut long texts where overlapping chunks resynchronise: row_id, row, part, piece."""
    parts = F.greatest(F.lit(1), F.ceil((F.length(text) - overlap) / chunk)).cast("int")
    chunks = long.select("row_id", "row", F.posexplode(F.transform(
        F.sequence(F.lit(0), parts - 1), lambda i: F.substring(text, i * chunk + 1, F.lit(chunk + overlap))
    )).alias("part", "piece")).repartition("row_id", "part")
    marked = map_batches(chunks, _boundaries(chunk, overlap), changed_schema(
        chunks.schema, None, heads=T.ArrayType(T.IntegerType()), tails=T.ArrayType(T.IntegerType())))
    of_text = Window.partitionBy("row_id").orderBy("part")
    whole = Window.partitionBy("row_id")
    begin = F.array_min(F.array_intersect(F.lag("tails").over(of_text), "heads"))
    finish = F.array_min(F.array_intersect("tails", F.lead("heads").over(of_text))) + chunk
    cut = (marked.withColumn("last", F.max("part").over(whole) == F.col("part"))
           .withColumn("begin", F.when(F.col("part") == 0, 0).otherwise(begin))
           .withColumn("finish", F.when(F.col("last"), F.length("piece")).otherwise(finish))
           .withColumn("agreed", F.min(F.col("begin").isNotNull() & F.col("finish").isNotNull()).over(whole)))
    stitched = cut.where("agreed").select("row_id", "row", "part", F.substring(
        "piece", F.col("begin") + 1, F.col("finish") - F.col("begin")).alias("piece"))
    # one pre-token may fill a whole overlap; such a text is put together again and split as one piece
    own = F.when(F.col("last"), F.col("piece")).otherwise(F.substring("piece", 1, chunk))
    joined = cut.where(~F.col("agreed")).groupBy("row_id").agg(
        F.first("row").alias("row"), F.array_sort(F.collect_list(F.struct("part", own.alias("own")))).alias("all"))
    return stitched.unionByName(joined.select(
        "row_id", "row", F.lit(0).alias("part"), F.array_join("all.own", "").alias("piece")))


def encode_texts(docs: DataFrame, vocabulary: bytes, text: str = "text",
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Replace each text by ``token_ids``, the ids of its byte-level BPE tokens.

    NULL and empty texts give an empty list. Strings of special tokens are
    ordinary text. Every row is encoded, repeated ones too; other columns stay,
    except one already named ``token_ids``.
    """
    docs = docs.drop("token_ids")
    others = [c for c in docs.columns if c != text]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    ids = T.ArrayType(T.IntegerType())
    is_long = F.coalesce(F.length(text) > chunk_chars + overlap_chars, F.lit(False))
    short = map_batches(docs.where(~is_long), _encode(shared, text), changed_schema(docs.schema, text, token_ids=ids))
    long = docs.where(is_long).select(
        F.monotonically_increasing_id().alias("row_id"), F.struct(F.lit(0).alias("_"), *others).alias("row"), text)
    pieces = _pieces(long, text, chunk_chars, overlap_chars)
    encoded = map_batches(pieces, _encode(shared, "piece"), changed_schema(pieces.schema, "piece", token_ids=ids))
    joined = encoded.groupBy("row_id").agg(
        F.first("row").alias("row"), F.array_sort(F.collect_list(F.struct("part", "token_ids"))).alias("all"))
    return short.unionByName(joined.select(
        *(F.col("row")[c].alias(c) for c in others), F.flatten("all.token_ids").alias("token_ids")))


def decode_tokens(docs: DataFrame, vocabulary: bytes, token_ids: str = "token_ids") -> DataFrame:
    """Replace token ids by ``decoded``, their bytes joined in order; a NULL list gives no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            raw = [encoding.decode_bytes(value.values.to_numpy(zero_copy_only=False).tolist()) if value.is_valid else b""
                   for value in batch.column(token_ids)]
            yield replace_columns(batch, token_ids, {"decoded": pa.array(raw, pa.binary())})
    docs = docs.drop("decoded")
    return map_batches(docs, run, changed_schema(docs.schema, token_ids, decoded=T.BinaryType()))


def token_digests(docs: DataFrame, vocabulary: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token count, digest of the ids and digest of the text decoded from them, per document."""
    encoded = encode_texts(docs.select(key, text), vocabulary, text)
    described = encoded.select(
        key, F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        "token_ids")
    return decode_tokens(described, vocabulary).select(
        key, "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
