"""Encoding and decoding with a word-end BPE tokenizer and a compiled lexicon.

The frequent words of the corpus are compiled, with their ids, into a minimal
acyclic transducer: words share prefixes and suffixes, and the numbers on a
word's path add up to its row in the id table. Spark ships the file to every
executor, where all tasks map the same pages. Words outside the lexicon are
merged exactly, many at a time.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.batches import add_columns
from tastemap.llm.bytehash import ByteHasher, chunks, text_buffers
from tastemap.llm.cached_encoder import CachedEncoder, gather
from tastemap.llm.packing import byte_alphabet

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
LONG_WORD = 1 << 10  # bytes; longer words are merged one at a time


class Transducer:
    """A read-only map from words to id lists, held in one array that can be a mapped file."""

    def __init__(self, image: np.ndarray):
        sizes = image[:5]
        self.root = int(image[5])
        self.keys, self.targets, self.skips, self.final, self.starts, self.ids = np.split(
            image[6:], np.cumsum([sizes[0], sizes[0], sizes[0], sizes[1], sizes[2]]))

    @staticmethod
    def image(lexicon: dict[bytes, list[int]]) -> np.ndarray:
        """Compile ``lexicon``; equal endings become one state."""
        words = sorted(lexicon)
        known: dict[tuple, int] = {}
        below: list[int] = []  # words from each state on
        states: list[tuple] = []

        def settle(final: bool, edges: list[tuple[int, int]]) -> int:
            state = (final, tuple(edges))
            if state not in known:
                known[state] = len(states)
                states.append(state)
                below.append(final + sum(below[t] for _, t in edges))
            return known[state]

        path: list[tuple[list, bool]] = [([], False)]  # edges so far and finality along the last word
        last = b""
        for word in [*words, b""]:
            same = len(os.path.commonprefix([last, word]))
            while len(path) - 1 > same:
                edges, final = path.pop()
                path[-1][0].append((last[len(path) - 1], settle(final, edges)))
            path += [([], i == len(word)) for i in range(same + 1, len(word) + 1)]
            last = word
        root = settle(False, path[0][0])
        keys, targets, skips = [], [], []
        for number, (final, edges) in enumerate(states):
            skip = int(final)
            for label, target in edges:
                keys.append(number * 256 + label)
                targets.append(target)
                skips.append(skip)
                skip += below[target]
        lengths = [len(lexicon[w]) for w in words]
        starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        ids = [i for w in words for i in lexicon[w]]
        head = [len(keys), len(states), len(starts), len(ids), 0, root]
        return np.concatenate([np.array(x, np.int64) for x in (head, keys, targets, skips, [f for f, _ in states], starts, ids)])

    def rows(self, words: list[bytes]) -> np.ndarray:
        """The id-table row of each word, -1 for words that are not in the lexicon; all words step together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text, first = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
        state, row, alive = np.full(len(words), self.root), np.zeros(len(words), np.int64), np.flatnonzero(lengths)
        for step in range(int(lengths.max(initial=0)) if len(self.keys) else 0):
            alive = alive[lengths[alive] > step]
            if not len(alive):
                break
            key = state[alive] * 256 + text[first[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            state[alive[~found]] = -1
            alive, at = alive[found], at[found]
            state[alive], row[alive] = self.targets[at], row[alive] + self.skips[at]
        good = (state >= 0) & (lengths > 0)
        good[good] = self.final[state[good]] == 1 if len(self.keys) else False
        return np.where(good, row, -1)


class WordBpe:
    """The merges and vocabulary of a tokenizer file, given as its JSON text.

    Covers lower-casing BPE tokenizers whose words end in a suffix and whose
    white space is dropped. Texts decode to their tokens joined by single spaces.
    """

    def __init__(self, spec: str):
        model = json.loads(spec)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        vocab, suffix = model["model"]["vocab"], model["model"]["end_of_word_suffix"] or ""
        alphabet = sorted((b, c) for c, b in byte_alphabet().items())
        self.inner = np.array([vocab[c] for _, c in alphabet])
        self.last = np.array([vocab[c + suffix] for _, c in alphabet])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        key = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(key)
        self.keys, self.ranks = key[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]
        self.table: dict[int, tuple[int, int]] = {}  # rank and result of each merge, filled for the first long word
        self.tokens = dict(zip(vocab.values(), (t.encode() for t in vocab), strict=True)) | {i: t.encode() for t, i in self.special.items()}

    def words(self, text: str) -> list[bytes | int]:
        """The words of a text, normalised; special tokens as their ids."""
        out: list[bytes | int] = []
        for part in self.split.split(text) if self.split and any(s in text for s in self.special) else [text]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                if not part.isascii():
                    part = unicodedata.normalize("NFC", part)
                part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()  # sigma has a context form
                out += [part.encode()] if part.isalpha() else map(str.encode, WORDS.findall(part))
        return out

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Positions of the pairs in the merge table by key; a pair without a merge gets -1."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (b >= 0), at, -1)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Exact ids of distinct words: every word takes its lowest-ranked merge, leftmost first, until none is left."""
        out: list[list[int]] = [[]] * len(words)
        by_length = sorted(range(len(words)), key=lambda i: len(words[i]))
        while by_length and len(words[by_length[-1]]) > LONG_WORD:
            i = by_length.pop()
            out[i] = self._merge_long(words[i])
        at = 0
        while at < len(by_length):
            width = len(words[by_length[min(at + 4095, len(by_length) - 1)]])
            rows = max(1, min(4096, (1 << 22) // max(1, width)))
            self._merge_block(words, by_length[at:at + rows], out)
            at += rows
        return out

    def _merge_long(self, word: bytes) -> list[int]:
        """The ids of one long word: possible merges wait in a heap, so that no merge reads the whole word."""
        text = np.frombuffer(word, np.uint8)
        ids = np.append(self.inner[text[:-1]], self.last[text[-1]]).tolist()
        if not self.table:
            self.table.update(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist(), strict=True), strict=True))
        table, size = self.table, len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(found[0], i, pair) for i, pair in enumerate(a << 32 | b for a, b in pairwise(ids)) if (found := table.get(pair))]
        heapify(waiting)
        while waiting:
            _, i, pair = heappop(waiting)
            j = after[i]
            if ids[i] < 0 or j >= size or ids[i] << 32 | ids[j] != pair:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = table[pair][1], -1, after[j]
            if after[i] < size:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < size:
                    pair = ids[left] << 32 | ids[after[left]]
                    if found := table.get(pair):
                        heappush(waiting, (found[0], left, pair))
        return [i for i in ids if i >= 0]

    def _merge_block(self, words: list[bytes], chosen: list[int], out: list[list[int]]) -> None:
        lengths = np.array([len(words[i]) for i in chosen])
        width, none = int(lengths.max()), len(self.keys)
        text = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in chosen), np.uint8).reshape(len(chosen), width)
        ids = np.where(np.arange(width) < lengths[:, None] - 1, self.inner[text], self.last[text])
        ids = np.concatenate([np.where(np.arange(width) < lengths[:, None], ids, -1), np.full((len(chosen), 1), -1)], axis=1)
        rank = np.append(self.ranks, none)  # -1 finds the last entry: no merge
        order = rank[self._ranks(ids[:, :-1], ids[:, 1:])]
        word = np.array(chosen)
        while len(word):
            best = order.argmin(axis=1)
            each = np.arange(len(word))
            going = order[each, best] < none
            for i, row in zip(word[~going].tolist(), ids[~going].tolist(), strict=True):
                out[i] = [t for t in row if t >= 0]
            word, ids, order, best = word[going], ids[going], order[going], best[going]
            if not len(word):
                break
            each = np.arange(len(word))
            joined = self.merged[self._ranks(ids[each, best], ids[each, best + 1])]
            keep = np.arange(ids.shape[1])[None, :] != best[:, None] + 1  # each word loses one token, so a column goes
            ids = ids[keep].reshape(len(word), -1)
            ids[each, best] = joined
            order = order[keep[:, 1:]].reshape(len(word), -1)
            for side in (best - 1, best):
                ok = np.flatnonzero((side >= 0) & (side < order.shape[1]))
                order[ok, side[ok]] = rank[self._ranks(ids[ok, side[ok]], ids[ok, side[ok] + 1])]

    def encode_all(self, texts: list[str], lexicon: Transducer) -> list[list[int]]:
        """The ids of many short texts: from the lexicon where it has the word, merged where not."""
        words = [self.words(t) for t in texts]
        distinct = list(dict.fromkeys(w for ws in words for w in ws if isinstance(w, bytes)))
        row = lexicon.rows(distinct)
        known = np.flatnonzero(row >= 0)
        sizes = lexicon.starts[row[known] + 1] - lexicon.starts[row[known]]
        flat, ends = gather(lexicon.ids, lexicon.starts[row[known]], sizes).tolist(), np.cumsum(sizes)
        ids = {distinct[w]: flat[e - s:e] for w, s, e in zip(known.tolist(), sizes.tolist(), ends.tolist(), strict=True)}
        unseen = [distinct[i] for i in np.flatnonzero(row < 0)]
        ids.update(zip(unseen, self.merge(unseen), strict=True))
        return [[i for w in ws for i in (ids[w] if isinstance(w, bytes) else (w,))] for ws in words]

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens of ``ids``, special ones too, joined by spaces, in UTF-8."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


def frequent_words(docs: DataFrame, text: str, most: int) -> dict[str, int]:
    """The ``most`` commonest blank-separated words of the corpus, with counts.

    Every text is counted. Words rarer than four in two megabytes of text are
    not passed on, as they could not be among the commonest.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher(fold_case=False)
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for i, j in chunks(offsets):
                piece = data[offsets[i]:offsets[j]]
                hasher.load(piece)
                start, end = hasher.words(offsets[i:j + 1] - offsets[i])
                _, first, counts = np.unique(hasher.ranges(start, end), return_index=True, return_counts=True)
                raw, often = piece.tobytes(), counts >= 4
                words = [raw[start[k]:end[k]].decode("utf-8", "replace") for k in first[often]]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts[often].astype(np.int64))], names=["word", "n"])

    counts = docs.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counts.orderBy(F.desc("n"), "word").limit(most).toLocalIterator()}


def ship_lexicon(docs: DataFrame, bpe: WordBpe, text: str, most: int) -> str:
    """Compile the corpus's frequent words and give the file to Spark; returns the name tasks find it by.

    Spark serves it from the driver to every executor, also to one that joins later.
    """
    counts: Counter[bytes] = Counter()
    for unit, n in frequent_words(docs, text, most).items():
        for word in bpe.words(unit):
            if isinstance(word, bytes):
                counts[word] += n
    words = [w for w, _ in counts.most_common(most)]
    path = os.path.join(os.path.realpath(tempfile.mkdtemp()), f"lexicon-{uuid.uuid4().hex}.npy")
    np.save(path, Transducer.image(dict(zip(words, bpe.merge(words), strict=True))))
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", most_words: int = 1 << 15) -> DataFrame:
    """``docs`` with ``ids`` (little-endian unsigned 32-bit) and ``decoded``, the text that the ids decode to.

    ``tokenizer`` is the path of a tokenizer file that :class:`WordBpe` covers.
    The ids equal the tokenizer's own, without added special tokens; the size of
    the lexicon, ``most_words``, changes the speed only. Null and empty texts
    have no ids. Existing columns stay, but ones named ``ids`` or ``decoded``
    are replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    name, tools = ship_lexicon(docs, WordBpe(spec), text, most_words), []

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not tools:
            bpe, lexicon = WordBpe(spec), Transducer(np.load(SparkFiles.get(name), mmap_mode="r"))
            tools.extend([bpe, CachedEncoder(lambda texts: bpe.encode_all(texts, lexicon), ByteHasher.words)])
        bpe, encoder = tools
        data, offsets = text_buffers(batch.column(text))
        ids, decoded = [], []
        for i, j in chunks(offsets):
            flat, at = encoder(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                ids.append(flat[a:b].tobytes())
                decoded.append(bpe.decode(flat[a:b]))
        return [pa.array(ids, pa.binary()), pa.array(decoded, pa.binary()).cast(pa.string())]

    return add_columns(docs, "ids binary, decoded string", compute)


def encode_documents_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all documents of ``folder``; token counts and digests of ids and decoded texts.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
