"""Packing tokenised documents into training sequences of a fixed length.

Each task packs its own documents with a fixed number of open windows: a piece
goes where it leaves the least room; when it fits nowhere, the fullest window
is topped up with the start of the piece and emitted. What is still open at
the end of the tasks is packed once more.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.bytehash import text_buffers
from tastemap.session import cut_lineage

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, open boolean"
OUT_ROWS = 4096


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


def byte_ranks(spec: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of tokens and of special tokens in a byte-level BPE tokenizer file, given as its JSON text.

    Ids rank the merges in such files, so a rank-based encoder gives the same
    ids several times faster than the library the file was written for.
    """
    model, alphabet = json.loads(spec), byte_alphabet()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return ranks, special


class ByteEncoder:
    """The ids of whole texts, also of those with very long runs of blanks.

    Splitting such a run by the pattern would need a stack as deep as the run
    is long. The pattern makes one piece of it, but for the last blank if more
    text follows, so that piece is cut out and merged by itself.
    """

    def __init__(self, spec: str):
        ranks, special = byte_ranks(spec)
        self.special = tuple(special)
        self.pieces = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.whole = tiktoken.Encoding("blanks", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in BLANKS.finditer(text):
            end = run.end() if run.end() == len(text) or text.startswith(self.special, run.end()) else run.end() - 1
            parts += [self.pieces.encode_to_numpy(text[at:run.start()], allowed_special="all"), self.whole.encode_to_numpy(text[run.start():end])]
            at = end
        return np.concatenate([*parts, self.pieces.encode_to_numpy(text[at:], allowed_special="all")]).astype(np.uint32)


class Packer:
    """Bounded-space best-fit packing; gives back finished sequences as lists of pieces."""

    def __init__(self, size: int, windows: int, first_id: int, least_cut: int = 16):
        self.size, self.windows, self.next_id, self.least_cut = size, windows, first_id, least_cut
        self.room: list[tuple[int, int]] = []  # free tokens and id of each open window, fewest first
        self.pieces: dict[int, list[tuple]] = {}

    def _put(self, at: int, doc: int, start: int, ids: np.ndarray, total: int) -> int:
        """Add a piece to the open window at position ``at``; its free tokens afterwards."""
        free, window = self.room.pop(at)
        self.pieces[window].append((doc, start, len(ids), ids.tobytes(), total, window, self.size - free))
        insort(self.room, (free - len(ids), window))
        return free - len(ids)

    def add(self, doc: int, start: int, ids: np.ndarray, total: int) -> Iterator[list[tuple]]:
        """Place a run of tokens; yields every sequence that is finished by it."""
        while len(ids):
            fit = bisect_left(self.room, (min(len(ids), self.size), -1))
            if fit == len(self.room) and len(self.room) < self.windows:
                self.pieces[self.next_id] = []
                insort(self.room, (self.size, self.next_id))
                self.next_id += 1
                fit = bisect_left(self.room, (self.size, -1))
            if fit == len(self.room):  # fits nowhere: finish the fullest window
                fit = 0
            take = min(len(ids), self.room[fit][0])
            if take == len(ids) or take >= self.least_cut:
                self._put(fit, doc, start, ids[:take], total)
                ids, start = ids[take:], start + take
            if len(ids) or not self.room[0][0]:
                yield self.pieces.pop(self.room.pop(0)[1])

    def rest(self) -> Iterator[list[tuple]]:
        """The windows that are still open."""
        yield from self.pieces.values()


def _batches(rows: Iterator[tuple[list[tuple], bool]]) -> Iterator[pa.RecordBatch]:
    names = [f.strip().split()[0] for f in PIECES.split(",")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    held: list[tuple] = []
    for pieces, open_ in rows:
        held += [(*p, open_) for p in pieces]
        if len(held) >= OUT_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names=names)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, windows: int = 32, text: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens, one row per piece.

    A document's tokens are those of the tokenizer file ``tokenizer`` and then
    ``end_id``; null texts count as empty, so they give ``end_id`` alone.
    Columns: ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteEncoder(spec)
        packer = Packer(size, windows, TaskContext.get().partitionId() << 32)

        def rows() -> Iterator[tuple[list[tuple], bool]]:
            for batch in batches:
                data, at = text_buffers(batch.column(text))
                for doc, i, j in zip(batch.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                    ids = np.append(encode(data[i:j].tobytes().decode("utf-8", "replace")), np.uint32(end_id))
                    for done in packer.add(doc, 0, ids, len(ids)):
                        yield done, False
            for left in packer.rest():
                yield left, True

        yield from _batches(rows())

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, 1, (TaskContext.get().partitionId() << 32) + (1 << 62), least_cut=1)

        def rows() -> Iterator[tuple[list[tuple], bool]]:
            for batch in batches:
                for p in batch.to_pylist():
                    for done in packer.add(p["doc_id"], p["start"], np.frombuffer(p["ids"], np.uint32), p["doc_tokens"]):
                        yield done, False
            for left in packer.rest():
                yield left, False

        yield from _batches(rows())

    packed = cut_lineage(docs.select("doc_id", text).mapInArrow(pack, PIECES))
    left = packed.where("open")
    tasks = 1 + int(left.agg(F.sum("length")).first()[0] or 0) // (1 << 23)
    merged = left.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(repack, PIECES)
    return packed.where("not open").unionByName(merged).drop("open")


def pack_documents_job(spark: SparkSession, folder: str, tokenizers: str | None = None, size: int = 2048) -> DataFrame:
    """Pack all documents of ``folder``; each piece with a checksum of its ids.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path, end_id=1, size=size)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
