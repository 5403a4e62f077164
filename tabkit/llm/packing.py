"""Pack tokenised documents into training sequences of several context sizes.

Long documents fill whole windows of the largest context. What is left of each
document is routed to the smallest context that holds it. The contexts are then
packed from the largest to the smallest: gaps in long windows are filled with
pieces from the shorter contexts, the best fitting first, and a document is cut
only where nothing fits. The last few tokens of a shard are cut into sequences
whose lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.session import table

CONTEXTS = (1024, 512, 256, 128)
END_ID = 0
#: Tokens of a step group, the sequences that are trained on together.
STEP_TOKENS = 65_536
#: Characters of the documents that are packed together.
SHARD_CHARS = 8_000_000
#: How the vocabulary's texts are cut before pairs of bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space from this length on are encoded apart: the search for their end would take the encoder too many steps.
LONG_RUN = 100_000
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)

Piece = tuple[int, int, int]  # document, first token, number of tokens
_PIECES = "doc_id long, start long, token_ids binary, doc_tokens long, sequence_id long, offset long, context long, step_group long"


@lru_cache(maxsize=2)
def encoder(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file's content. Names of special tokens in a text are ordinary text."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens={})


def encode(text: str, ranks: bytes) -> list[int]:
    """The token ids of a text, however long its runs of white space are."""
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
        end = run.end() - (run.end() < len(text))  # the last space goes with the word after it
        ids += encoder(ranks).encode_ordinary(text[at : run.start()])
        ids += encoder(ranks, r"\s+").encode_ordinary(text[run.start() : end])
        at = end
    return ids + encoder(ranks).encode_ordinary(text[at:])


def pack_lengths(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS) -> list[tuple[int, list[Piece]]]:
    """Sequences, as context size and pieces, that hold all tokens of documents with these lengths without a gap."""
    longest = contexts[0]
    full, pools, present = [], {}, 0

    def put(piece: Piece) -> None:
        nonlocal present
        pools.setdefault(piece[2], []).append(piece)
        present |= 1 << piece[2]

    def take(length: int) -> Piece:
        nonlocal present
        piece = pools[length].pop()
        if not pools[length]:
            present ^= 1 << length
        return piece

    for doc, length in enumerate(lengths):
        for start in range(0, length - longest + 1, longest):
            full.append((longest, [(doc, start, longest)]))
        if length % longest:
            put((doc, length - length % longest, length % longest))

    for context in contexts:
        while present.bit_length() - 1 > (context // 2 if context != contexts[-1] else 0):
            window, gap = [take(present.bit_length() - 1)], context
            gap -= window[0][2]
            while gap and present:
                if fitting := present & ((1 << gap + 1) - 1):
                    window.append(take(fitting.bit_length() - 1))
                else:
                    doc, start, length = take((present & -present).bit_length() - 1)
                    window.append((doc, start, gap))
                    put((doc, start + gap, length - gap))
                gap -= window[-1][2]
            full += [(context, window)] if not gap else _powers_of_two(window)
    return full


def _powers_of_two(pieces: list[Piece]) -> list[tuple[int, list[Piece]]]:
    """Cut the pieces' tokens into sequences whose lengths are the powers of two in their sum."""
    total, sequences, pieces = sum(p[2] for p in pieces), [], pieces[::-1]
    for size in (1 << b for b in reversed(range(total.bit_length())) if total >> b & 1):
        window, gap = [], size
        while gap:
            doc, start, length = pieces.pop()
            window.append((doc, start, min(length, gap)))
            if length > gap:
                pieces.append((doc, start + gap, length - gap))
            gap -= window[-1][2]
        sequences.append((size, window))
    return sequences


def pack(docs: DataFrame, ranks: bytes, contexts: tuple[int, ...] = CONTEXTS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents and the sequence that each lies in.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. ``ranks``
    is the content of a rank file; ``contexts`` are powers of two, the largest
    first. Every document is followed by ``end_id``; null and empty texts are that
    token alone. Returns one row per piece: ``doc_id``, ``start`` (the document's
    tokens before it), ``token_ids`` (unsigned 32-bit, little-endian),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``context`` (the
    sequence's length) and ``step_group``: sequences of one group have
    STEP_TOKENS tokens together, except in the last group of a shard.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def pack_shard(ids: list, texts: list[str | None], first: int) -> tuple[pa.RecordBatch, int]:
        tokens = [np.array([*encode(t or "", shared.value), end_id], "<u4") for t in texts]
        sequences = sorted(pack_lengths([len(t) for t in tokens], contexts), key=lambda s: -s[0])
        steps = (np.cumsum([size for size, _ in sequences]) - 1) // STEP_TOKENS
        rows = []
        for number, ((size, pieces), step) in enumerate(zip(sequences, steps.tolist())):
            offset = 0
            for doc, start, length in pieces:
                part = tokens[doc][start : start + length].tobytes()
                rows.append((ids[doc], start, part, len(tokens[doc]), first + number, offset, size, first + step))
                offset += length
        kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
        names = [c.split()[0] for c in _PIECES.split(", ")]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names), first + len(sequences)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, texts, chars = [], [], 0
            for doc, text in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                ids.append(doc)
                texts.append(text)
                chars += len(text or "")
                if chars >= SHARD_CHARS:
                    packed, first = pack_shard(ids, texts, first)
                    yield packed
                    ids, texts, chars = [], [], 0
            packed, first = pack_shard(ids, texts, first)
            yield packed

    return docs.select("doc_id", "text").mapInArrow(pack_partition, _PIECES)


def rank_file(folder: str | None = None) -> bytes:
    """The content of the byte-level vocabulary's rank file in ``folder``, by default that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pack all documents and describe each piece by a checksum of its tokens."""
    pieces = pack(table(spark, table_dir, "documents"), rank_file())
    length = F.octet_length("token_ids") / 4
    return pieces.select(
        "doc_id", "start", length.cast("long").alias("length"), F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "context", "step_group",
    )
