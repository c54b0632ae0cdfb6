"""Mining phrases of two and three words that occur together more often than their parts suggest.

Every task turns its texts into count transducers over sorted n-grams, cut by
prefix range. The transducers of a range are united and their counts summed.
Frequent phrases are then split into parts, whose counts come from composing
the parts with transducers of all frequent phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.llm.bytehash import ByteHasher, chunks, mix, text_buffers
from tastemap.llm.count_transducer import END, CountTransducer, union
from tastemap.llm.written import settle
from tastemap.operators.ranking import key_rank
from tastemap.session import cut_lineage

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WINDOW = 1 << 20  # bytes of text hashed at once
HELD = 1 << 19  # words a task holds, of all languages, before it passes n-grams on
RANGE_BYTES = 1 << 23  # text behind the n-grams of one prefix range
SAMPLE = 64  # one document in so many tells where prefix ranges begin
ASKED = 1 << 17  # phrases, or questions about phrases, that one task looks up
CODE = np.uint64(21)  # bits of each word's hash in a sort key


class WordStream:
    """The words of texts that arrive one after another, as hashes, with the piece that each lies in."""

    def __init__(self):
        self.hasher = ByteHasher()
        self.hasher.space[:] = False
        self.hasher.space[np.frombuffer(b" \t" + SEPARATORS, np.uint8)] = True
        self.ends = np.zeros(256, bool)
        self.ends[np.frombuffer(SEPARATORS, np.uint8)] = True
        self.hashes, self.pieces = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        self.names: dict[int, bytes] = {}
        self.size = self.piece = 0

    def read(self, text: bytes) -> Iterator[None]:
        """Take in ``text``; pauses after each window, so that the caller can empty the stream."""
        data = np.frombuffer(text, np.uint8)
        start = 0
        while start < len(data):
            end = min(start + WINDOW, len(data))
            if end < len(data):  # end at a blank, however far it is
                blank = np.flatnonzero(self.hasher.space[data[start:end]])
                while not len(blank) and end < len(data):
                    blank = np.flatnonzero(self.hasher.space[data[end:end + WINDOW]]) + (end - start)
                    end += WINDOW
                end = start + int(blank[-1]) + 1 if len(blank) else len(data)
            self._take(data[start:end], text[start:end].translate(FOLD))
            start = end
            yield
        self.piece += 1

    def _take(self, data: np.ndarray, folded: bytes) -> None:
        self.hasher.load(data)
        start, end = self.hasher.words(np.zeros(1, np.int64))
        hashes = mix(self.hasher.ranges(start, end))
        piece = np.cumsum(self.ends[data]) + self.piece
        self.hashes.append(hashes)
        self.pieces.append(piece[start])
        self.piece, self.size = int(piece[-1]), self.size + len(hashes)
        unique, at = np.unique(hashes, return_index=True)
        for h, i, j in zip(unique.tolist(), start[at].tolist(), end[at].tolist(), strict=True):
            if h not in self.names:
                self.names[h] = folded[i:j]

    def empty(self, last: bool) -> tuple[np.ndarray, np.ndarray, dict[int, bytes], int]:
        """Hashes and pieces of the words so far, their names, and how many of them may begin an n-gram.

        The last two words stay for the next call, as their n-grams may go on.
        """
        hashes, pieces, names = np.concatenate(self.hashes), np.concatenate(self.pieces), self.names
        stay = 0 if last else min(2, len(hashes))
        self.hashes, self.pieces, self.size = [hashes[len(hashes) - stay:]], [pieces[len(pieces) - stay:]], stay
        self.names = {h: names[h] for h in self.hashes[0].tolist()}
        return hashes, pieces, names, len(hashes) - stay


def _following(values: np.ndarray, same: np.ndarray, step: int) -> np.ndarray:
    """For each word the one ``step`` places on, or END where the piece is over."""
    out = np.full(len(values), END, values.dtype)
    out[:len(values) - step] = np.where(same, values[step:], END)
    return out


def _sort_key(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Where n-grams with these word hashes lie in the order that ranges are cut from."""
    top = np.uint64(64) - CODE
    return (((a >> top) << (CODE + CODE)) | ((b >> top) << CODE) | (c >> top)).astype(np.int64)


def _sorted_ngrams(hashes: np.ndarray, pieces: np.ndarray, begin: int):
    """The distinct n-grams that begin at the first ``begin`` words: word hashes in order, numbers and counts."""
    distinct, number = np.unique(hashes, return_inverse=True)
    number = number.astype(np.int64) + 1
    b = _following(number, pieces[1:] == pieces[:-1], 1) if len(number) > 1 else np.zeros(len(number), np.int64)
    c = _following(number, pieces[2:] == pieces[:-2], 2) if len(number) > 2 else np.zeros(len(number), np.int64)
    width = len(distinct) + 1
    if width ** 3 < 1 << 63:
        keys, count = np.unique(((number * width + b) * width + c)[:begin], return_counts=True)
        pair, c = np.divmod(keys, width)
    else:
        pairs, pair = np.unique((number * width + b)[:begin], return_inverse=True)
        keys, count = np.unique(pair * width + c[:begin], return_counts=True)
        pair, c = np.divmod(keys, width)
        pair = pairs[pair]
    a, b = np.divmod(pair, width)
    return distinct, a, b, c, count


COLUMNS = ["words", "first", "first_size", "second", "second_size", "third", "weight"]
PACKED = "lang string, range int, words binary, " + ", ".join(f"{c} binary" for c in COLUMNS[1:])


def _pack(t: CountTransducer) -> list[bytes]:
    return [b"\n".join(t.words), *(getattr(t, c).astype(np.uint32).tobytes() for c in COLUMNS[1:])]


def _unpack(row: dict) -> CountTransducer:
    return CountTransducer(row["words"].split(b"\n"), *(np.frombuffer(row[c], np.uint32).astype(np.int64) for c in COLUMNS[1:]))


def _by_language(batch: pa.RecordBatch, streams: dict[str, WordStream]) -> Iterator[tuple[str, WordStream]]:
    """Feed the texts to the stream of their language; yields that stream after every window."""
    data, offsets = text_buffers(batch.column(1))
    langs = batch.column(0).to_pylist()
    for first, last in chunks(offsets, WINDOW):
        texts = defaultdict(list)
        for row in range(first, last):
            texts[langs[row]].append(data[offsets[row]:offsets[row + 1]].tobytes())
        for lang, found in texts.items():
            stream = streams.setdefault(lang, WordStream())
            for _ in stream.read(b"\n".join(found)):
                yield lang, stream


def _splitters(texts: DataFrame) -> np.ndarray:
    """Sort keys at which prefix ranges begin, so that each holds about the same number of n-grams.

    One number per 8 MB of text; only the balance of the ranges rests on the sample.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams: dict[str, WordStream] = {}

        def sampled(stream: WordStream, last: bool) -> pa.RecordBatch:
            hashes, pieces, _, begin = stream.empty(last)
            distinct, a, b, c, _ = _sorted_ngrams(hashes, pieces, begin)
            code = np.concatenate([np.zeros(1, np.uint64), distinct])
            return pa.RecordBatch.from_arrays([pa.array(_sort_key(code[a], code[b], code[c])[::SAMPLE])], names=["key"])

        for batch in batches:
            for _, stream in _by_language(batch, streams):
                if sum(s.size for s in streams.values()) > HELD:
                    yield sampled(stream, False)
        for stream in streams.values():
            yield sampled(stream, True)

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = -(-size // RANGE_BYTES)
    if ranges < 2:
        return np.zeros(0, np.int64)
    some = cut_lineage(texts.sample(1 / SAMPLE, seed=1).mapInArrow(keys, "key bigint"))
    step = max(1, some.count() // ranges)
    found = key_rank(some, "key", "place").where((F.col("place") % step == 0) & (F.col("place") > 0)).select("key").toPandas()
    return np.unique(found["key"].to_numpy(np.int64))


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of all phrases of one to three words that occur at least ``least`` times.

    A row without a phrase holds the number of words of the language. Copies of a
    phrase are counted inside each task first, and ranges are cut by whole
    phrases, so neither a frequent word nor a frequent pair fills a range.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    splitters = _splitters(texts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams: dict[str, WordStream] = {}

        def packed(language: str, stream: WordStream, last: bool) -> pa.RecordBatch:
            hashes, pieces, names, begin = stream.empty(last)
            distinct, a, b, c, count = _sorted_ngrams(hashes, pieces, begin)
            code = np.concatenate([np.zeros(1, np.uint64), distinct])
            part = np.searchsorted(splitters, _sort_key(code[a], code[b], code[c]), side="right")
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            rows = []
            for at in np.split(order, cuts) if len(order) else []:
                used, number = np.unique(np.concatenate([a[at], b[at], c[at]]), return_inverse=True)
                if used[0] != END:
                    used, number = np.concatenate([[END], used]), number + 1
                words = [names[h] for h in distinct[used[1:] - 1].tolist()]
                rows.append([int(part[at[0]]), *_pack(CountTransducer.from_sorted(words, *np.split(number, 3), count[at]))])
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 8
            return pa.RecordBatch.from_arrays(
                [pa.array([language] * len(rows), pa.string()), pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                names=["lang", "range", *COLUMNS])

        for batch in batches:
            for language, stream in _by_language(batch, streams):
                if sum(s.size for s in streams.values()) > HELD:
                    yield packed(language, stream, False)
        for language, stream in streams.items():
            yield packed(language, stream, True)

    top = np.uint64(64) - CODE
    edges = [np.unique(splitters >> int(shift)) for shift in (CODE + CODE, CODE)]  # prefixes that may go on in another range

    def count(key, table):
        t = union([_unpack(row) for row in table.drop_columns(["lang", "range"]).to_pylist()])
        hasher = WordStream().hasher
        hasher.load(np.frombuffer(b"\n".join(t.words), np.uint8))
        code = np.concatenate([np.zeros(1, np.uint64), mix(hasher.ranges(*hasher.words(np.zeros(1, np.int64)))) >> top]).astype(np.int64)
        one, two = t.prefix_counts()
        owner = np.repeat(t.first, t.first_size)
        a, b, c = t.ngrams()
        ones = np.flatnonzero((one >= least) | np.isin(code[t.first], edges[0]))
        twos = np.flatnonzero((t.second != END) & ((two >= least) | np.isin(code[owner] << int(CODE) | code[t.second], edges[1])))
        threes = np.flatnonzero((c != END) & (t.weight >= least))
        names = [b"", *t.words]
        phrases = [names[i] for i in t.first[ones].tolist()]
        phrases += [names[i] + b" " + names[j] for i, j in zip(owner[twos].tolist(), t.second[twos].tolist(), strict=True)]
        phrases += [b" ".join((names[i], names[j], names[k])) for i, j, k in zip(a[threes].tolist(), b[threes].tolist(), c[threes].tolist(), strict=True)]
        f = np.concatenate([one[ones], two[twos], t.weight[threes], [t.weight.sum()]])
        return pa.table({"lang": pa.array([key[0].as_py()] * len(f), pa.string()), "phrase": pa.array([*phrases, None], pa.binary()).cast(pa.string()), "f": f})

    sent = texts.mapInArrow(send, PACKED)
    found = sent.groupBy("lang", "range").applyInArrow(count, "lang string, phrase string, f bigint")
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | F.col("phrase").isNull())


def _look_up(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """``asked`` with ``f``, the count of its ``part``.

    Phrases are dealt into buckets by hash, a transducer each. The questions to a
    bucket are cut into chunks, so a part that very many phrases share is looked up by many tasks.
    """
    buckets = 1 + counts.count() // ASKED
    bucket = lambda c: F.pmod(F.xxhash64("lang", c), F.lit(buckets)).cast("int").alias("bucket")
    asked = asked.select("*", bucket("part"))
    chunks = (1 + F.floor(F.count("*") / ASKED)).cast("int").alias("chunks")
    sizes = F.broadcast(asked.groupBy("lang", "bucket").agg(chunks))  # one short row for 131072 phrases
    chunk = F.pmod(F.xxhash64("phrase"), F.col("chunks")).cast("int").alias("chunk")
    asked = asked.join(sizes, ["lang", "bucket"]).select("lang", "phrase", "a", "cut", "side", "part", "bucket", chunk)
    each = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    known = counts.select("lang", F.col("phrase").alias("part"), "f", bucket("phrase")).join(sizes, ["lang", "bucket"])
    known = known.select(*(F.col(c).alias(c) for c in ("lang", "part", "f", "bucket")), each)  # both sides come from one table

    def answer(questions: pa.Table, known: pa.Table) -> pa.Table:
        phrases = [part.encode().split(b" ") for part in known["part"].to_pylist()]
        number: dict[bytes, int] = {}
        rows = np.array([[number.setdefault(w, len(number) + 1) for w in p] + [END] * (3 - len(p)) for p in phrases], np.int64).reshape(-1, 3)
        order = np.lexsort(rows.T[::-1])
        counted = CountTransducer.from_sorted(list(number), *rows[order].T, known["f"].to_numpy()[order])
        f = counted.compose([part.encode() for part in questions["part"].to_pylist()])
        return questions.select(["lang", "phrase", "a", "cut", "side"]).append_column("f", pa.array(f, pa.int64()))

    keys = ["lang", "bucket", "chunk"]
    return asked.groupBy(*keys).cogroup(known.groupBy(*keys)).applyInArrow(
        answer, "lang string, phrase string, a bigint, cut int, side string, f bigint")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r``
    times, scores ``floor(1000000 * a * a / (l * r))``; its weakest cut counts.
    ``n`` is the number of words of the language. Phrases lie within pieces
    between punctuation marks and line ends. A phrase that is part of a longer
    one with at least ``covered`` percent of its count is left out. Upper and
    lower case of A-Z count as equal, null texts as empty and a null language as
    ``und``. Other columns are not read.
    """
    counts = settle(phrase_counts(docs, text, lang, least))
    phrases = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    long_ = phrases.withColumn("w", words).where("size(w) > 1")
    part = lambda cut, side, start, length: F.struct(
        F.lit(cut).alias("cut"), F.lit(side).alias("side"), F.array_join(F.slice("w", start, length), " ").alias("part"))
    rest = F.size("w") - 1
    parts = F.array(part(1, "l", 1, 1), part(1, "r", 2, rest), part(2, "l", 1, 2), part(2, "r", 3, 1))
    parts = F.explode(F.slice(parts, 1, 2 * rest)).alias("p")
    asked = long_.select("lang", "phrase", F.col("f").alias("a"), parts).select("lang", "phrase", "a", "p.*")
    cuts = _look_up(asked, phrases).groupBy("lang", "phrase", "a", "cut").agg(
        F.max(F.when(F.col("side") == "l", F.col("f"))).alias("l"), F.max(F.when(F.col("side") == "r", F.col("f"))).alias("r"))
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}  # products may pass 64 bits
    cuts = cuts.withColumns({f"{c}_": x for c, x in exact.items()})
    score = F.expr("a_ * a_ * cast(1000000 as decimal(7,0)) div (l_ * r_)")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    inside = asked.where(F.instr("part", " ") > 0).groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = best.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = F.broadcast(counts.where("phrase is null").select("lang", F.col("f").alias("n")))  # one short row a language
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents of ``folder``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
