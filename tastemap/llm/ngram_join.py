"""Exact near-duplicate groups by Jaccard similarity of word n-grams.

Two texts whose n-gram sets have a Jaccard similarity of at least 0.8 share a
token in the first fifth of their sets, whatever global order the tokens are
put in. The join uses several such orders, each with common tokens last.
First, tokens found in one text only lead the order: a text with more than a
fifth of them has a prefix that nobody shares, and is done. Texts left over that
share a prefix token under a second order, perhaps through others, form groups.
Groups are compared in bounded tiles, where a pair must also share prefix
tokens under two more orders before its sets are compared. Only links that join
two groups matter, so pairs already known to be connected are skipped and no
list of pairs is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.bytehash import ByteHasher, chunks, mix, text_buffers
from tastemap.llm.cached_encoder import gather
from tastemap.llm.components import components, forest
from tastemap.llm.written import settle

WIDTH = 5
HELD = 1 << 20  # tokens a task holds before it passes them on
HELD_TEXTS = (1 << 16) - 1  # most texts they may come from, so that two bytes tell them apart
COMMON = 1 << 20  # most tokens that are told to be common; more would only save work, not change results
TILE_TOKENS, TILE_TEXTS = 1 << 20, 1 << 12
STEP = np.uint64(0x9FB21C651E98DF25)


def shingle_sets(column: pa.Array, hasher: ByteHasher) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-gram hashes of every text, after lower-casing A-Z.

    Words are runs of anything but ASCII blanks. A text of fewer words than
    ``WIDTH`` has its whole word sequence as one n-gram; one without words has none.
    """
    data, offsets = text_buffers(column)
    for i, j in chunks(offsets):
        piece, bounds = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        hasher.load(piece)
        start, end = hasher.words(bounds)
        words = mix(hasher.ranges(start, end))
        first = np.searchsorted(start, bounds)
        count = max(0, len(words) - WIDTH + 1)
        grams = np.zeros(count, np.uint64)
        for k in range(WIDTH):
            grams = grams * STEP + words[k:k + count]
        grams = mix(grams)
        for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True), i):
            if b - a >= WIDTH:
                yield row, np.unique(grams[a:b - WIDTH + 1])
            elif a == b:
                yield row, np.zeros(0, np.uint64)
            else:
                whole = np.full(1, b - a, np.uint64)
                for word in words[a:b]:
                    whole = whole * STEP + word
                yield row, mix(whole)


def set_id(tokens: np.ndarray) -> np.int64:
    """One number for a set; texts with equal sets are one node of the graph."""
    return mix(np.array([mix(tokens * STEP).sum(dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0]


def prefix_length(n: int) -> int:
    """How many tokens of a set of ``n`` must hold one of any partner's prefix: all but the needed overlap, plus one."""
    return n - -(-4 * n // 5) + 1


def _describe(docs: DataFrame, text: str) -> DataFrame:
    """One row per text with its node and set size, and rows for tokens seen repeatedly in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = ByteHasher(), [], 0

        def common() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            tokens, counts = tokens[counts > 1].view(np.int64), counts[counts > 1]
            none = pa.nulls(len(tokens), pa.int64())
            return pa.RecordBatch.from_arrays([none, pa.array(tokens), pa.array(counts.astype(np.int64))], names=names)

        names = ["doc_id", "node", "n"]
        for batch in batches:
            nodes, sizes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, tokens in shingle_sets(batch.column(text), hasher):
                nodes[row], sizes[row] = set_id(tokens), len(tokens)
                held.append(tokens)
                size += len(tokens)
                if size > HELD:
                    yield common()
                    held, size = [], 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(nodes), pa.array(sizes)], names=names)
        if held:
            yield common()

    return docs.select("doc_id", text).mapInArrow(run, "doc_id bigint, node bigint, n bigint")


def _tokens_by_bucket(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """The tokens of all texts in ``buckets`` by value, each with its text's place among the texts its task held.

    So a token takes six bytes, however many buckets there are. A token that a
    task sees twice is settled there and sent on once, so a token of a third of
    all texts costs one entry per task.
    """
    names = ["bucket", "chunk", "token", "owner", "node", "known"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen, sets, nodes, size = ByteHasher(), set(), [], [], 0
        chunk = TaskContext.get().partitionId() << 32

        def packed() -> pa.RecordBatch:
            flat, sizes = np.concatenate(sets), np.array(list(map(len, sets)))
            owner = np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(flat)
            fresh = np.ones(len(flat) + 1, bool)
            fresh[1:-1] = flat[order][1:] != flat[order][:-1]
            alone = np.zeros(len(flat), bool)
            alone[order] = fresh[:-1] & fresh[1:]
            known = np.bincount(owner[~alone], minlength=len(sets)).astype(np.uint32)
            repeated = flat[order][fresh[:-1] & ~fresh[1:]]
            token = np.concatenate([flat[alone], repeated, repeated])  # twice: seen by two texts at least
            owner = np.concatenate([owner[alone], np.full(2 * len(repeated), len(sets))])
            bucket = ((token >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            by = np.lexsort((owner, bucket))
            cut = np.searchsorted(bucket[by], np.arange(1, buckets).astype(np.uint64))
            texts = [[b""] * buckets, [b""] * buckets]  # the texts themselves go with one of the buckets
            texts[0][chunk % buckets], texts[1][chunk % buckets] = np.array(nodes, np.int64).tobytes(), known.tobytes()
            columns = [[x.tobytes() for x in np.split(c[by], cut)] for c in (token.astype(np.uint32), owner.astype(np.uint16))]
            return pa.RecordBatch.from_arrays(
                [pa.array(range(buckets), pa.int64()), pa.array([chunk] * buckets, pa.int64()), *(pa.array(c, pa.binary()) for c in columns + texts)], names=names)

        for batch in batches:
            for _, grams in shingle_sets(batch.column(text), hasher):
                if len(grams) and (node := int(set_id(grams))) not in seen:
                    seen.add(node)
                    sets.append(grams)
                    nodes.append(node)
                    size += len(grams)
                if size > HELD or len(sets) == HELD_TEXTS:
                    yield packed()
                    sets, nodes, size, chunk = [], [], 0, chunk + 1
        if sets:
            yield packed()

    return docs.select(text).mapInArrow(send, "bucket bigint, chunk bigint, token binary, owner binary, node binary, known binary")


def _shared_tokens(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """``node`` and ``shared``, the number of its tokens that other texts have too; not for texts without any.

    Tokens are compared by 32 bits within a bucket, and exact copies count as
    other texts; both can only make the number too large.
    """

    def count(table: pa.Table) -> pa.Table:
        sent = table["token"].to_pylist()
        token = np.frombuffer(b"".join(sent), np.uint32)
        order = np.argsort(token)
        fresh = np.ones(len(token) + 1, bool)
        fresh[1:-1] = token[order][1:] != token[order][:-1]
        shared = np.zeros(len(token), bool)
        shared[order] = ~(fresh[:-1] & fresh[1:])
        owners, counts = [], []
        for owner, hit in zip(table["owner"].to_pylist(), np.split(shared, np.cumsum([len(x) // 4 for x in sent])[:-1]), strict=True):
            who, found = np.unique(np.frombuffer(owner, np.uint16)[hit], return_counts=True)
            owners.append(who.tobytes())
            counts.append(found.astype(np.uint32).tobytes())
        return pa.table({"chunk": table["chunk"], "owner": pa.array(owners, pa.binary()), "found": pa.array(counts, pa.binary()), "node": table["node"], "known": table["known"]})

    def total(table: pa.Table) -> pa.Table:
        owner, found, node, known = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in
                                     (("owner", np.uint16), ("found", np.uint32), ("node", np.int64), ("known", np.uint32)))
        return pa.table({"node": node, "shared": np.bincount(owner, found, len(node) + 1)[:len(node)].astype(np.int64) + known})

    counted = _tokens_by_bucket(docs, text, buckets).groupBy("bucket").applyInArrow(count, "chunk bigint, owner binary, found binary, node binary, known binary")
    return counted.groupBy("chunk").applyInArrow(total, "node bigint, shared bigint").groupBy("node").agg(F.max("shared").alias("shared"))


def _rarity_order(tokens: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sort keys that put tokens known to be common last, by how common they are."""
    keys = mix(tokens) >> np.uint64(8)
    if len(common):
        at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
        known = common[at] == tokens
        keys[known] |= counts[at[known]] << np.uint64(56)
    return keys


def _runs(tokens: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct tokens, a node for each, and edges from that node to the others that have the token."""
    order = np.argsort(tokens, kind="stable")
    tokens, nodes = tokens[order], nodes[order]
    fresh = np.ones(len(tokens), bool)
    fresh[1:] = tokens[1:] != tokens[:-1]
    owner = nodes[fresh][np.cumsum(fresh) - 1]
    return tokens[fresh], nodes[fresh], nodes[~fresh], owner[~fresh]


def _links_by_prefix(docs: DataFrame, text: str, common: np.ndarray, counts: np.ndarray, buckets: int) -> DataFrame:
    """Edges that connect all texts which share a prefix token, with common tokens last.

    A task sends each token once, with one of the texts that have it, and what
    it already knows to be connected as edges, so a token of a third of all
    texts costs one entry per task.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = ByteHasher(), set()
        tokens, nodes, size = [], [], 0

        def packed() -> pa.RecordBatch:
            token, node, a, b = _runs(np.concatenate(tokens), np.concatenate(nodes))
            a, b = forest(a, b)
            cut = np.searchsorted(token, (np.arange(1, buckets) * ((1 << 64) // buckets)).astype(np.uint64)) if buckets > 1 else []
            spread = np.array_split(np.arange(len(a)), buckets)
            columns = [np.split(token, cut), np.split(node, cut), [a[i] for i in spread], [b[i] for i in spread]]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.arange(buckets), pa.int64()), *(pa.array([x.tobytes() for x in c], pa.binary()) for c in columns)],
                names=["bucket", "token", "node", "a", "b"])

        for batch in batches:
            for _, grams in shingle_sets(batch.column(text), hasher):
                if not len(grams) or (node := set_id(grams)) in seen:
                    continue
                seen.add(node)
                length = prefix_length(len(grams))
                keys = _rarity_order(grams, common, counts)
                best = np.argpartition(keys, length - 1)[:length] if length < len(keys) else np.arange(len(keys))
                tokens.append(grams[best])
                nodes.append(np.full(length, node))
                size += length
                if size > HELD:
                    yield packed()
                    tokens, nodes, size = [], [], 0
        if tokens:
            yield packed()

    def link(table: pa.Table) -> pa.Table:
        token, node, a, b = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in
                             (("token", np.uint64), ("node", np.int64), ("a", np.int64), ("b", np.int64)))
        _, _, c, d = _runs(token, node)
        a, b = forest(np.concatenate([a, c]), np.concatenate([b, d]))
        return pa.table({"a": a, "b": b})

    sent = docs.select(text).mapInArrow(send, "bucket bigint, token binary, node binary, a binary, b binary")
    return sent.groupBy("bucket").applyInArrow(link, "a bigint, b bigint")


def _prefix_hits(order: np.ndarray, token: np.ndarray, owner: np.ndarray, sizes: np.ndarray, distinct: int):
    """Each text's prefix tokens under an order, and for each token the texts that have it in their prefix."""
    by = np.lexsort((order, owner))
    first = np.cumsum(sizes) - sizes
    inside = np.arange(len(token)) - np.repeat(first, sizes) < np.repeat(sizes - -(-4 * sizes // 5) + 1, sizes)
    token, owner = token[by][inside], owner[by][inside]
    starts = np.searchsorted(owner, np.arange(len(sizes) + 1))
    by = np.argsort(token, kind="stable")
    at = np.searchsorted(token[by], np.arange(distinct + 1))
    return token, starts, owner[by], at


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """A label per non-empty set; sets that links of at least 0.8 connect, directly or not, share it.

    Candidates of a set share prefix tokens with it under both orders, have a
    fitting size and another label; their overlap is then counted exactly.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    distinct, token, count = np.unique(flat, return_inverse=True, return_counts=True)
    first, label = np.cumsum(sizes) - sizes, np.arange(len(sets))
    rarity = count.astype(np.uint64) << np.uint64(40)
    orders = [(rarity | (mix(distinct * STEP + np.uint64(k)) >> np.uint64(24)))[token] for k in (1, 2)]
    hits = [_prefix_hits(o, token, owner, sizes, len(distinct)) for o in orders]
    mine = np.zeros(len(distinct), bool)
    for x in range(len(sets)):
        near = (label != label[x]) & (5 * np.minimum(sizes, sizes[x]) >= 4 * np.maximum(sizes, sizes[x]))
        near[:x] = False
        for prefix, starts, owners, at in hits:
            if not near.any():
                break
            wanted = prefix[starts[x]:starts[x + 1]]
            shares = np.zeros(len(sets), bool)
            shares[gather(owners, at[wanted], at[wanted + 1] - at[wanted])] = True
            near &= shares
        near = np.flatnonzero(near)
        if not len(near):
            continue
        own = token[first[x]:first[x] + sizes[x]]
        mine[own] = True
        hit = np.concatenate([[0], np.cumsum(mine[gather(token, first[near], sizes[near])])])
        mine[own] = False
        ends = np.cumsum(sizes[near])
        overlap = hit[ends] - hit[ends - sizes[near]]
        linked = near[100 * overlap >= 80 * (sizes[near] + sizes[x] - overlap)]
        if len(linked):
            joined = np.zeros(len(sets), bool)
            joined[label[linked]] = joined[label[x]] = True
            label[joined[label]] = label[x]
    return label


def _verified(docs: DataFrame, groups: DataFrame, text: str) -> DataFrame:
    """Edges between texts that are truly linked, from exact comparison within each group.

    Small groups share tiles. A group beyond the size of a tile is cut into
    blocks, and each pair of blocks is a tile of its own.
    """
    size = groups.groupBy("root").agg(F.sum("n").alias("tokens"), F.count("*").alias("texts"))
    blocks = F.ceil(F.greatest(F.col("tokens") / TILE_TOKENS, F.col("texts") / TILE_TEXTS)).cast("int")
    shared = 8 + int(size.agg(F.sum("tokens")).first()[0] or 0) * 4 // TILE_TOKENS
    size = size.select("root", blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = groups.join(size, "root").withColumn("block", block).select("doc_id", "root", "blocks", "block", other.alias("other"))
    alone = F.col("blocks") == 1
    tiles = tiles.select(
        "doc_id", F.when(alone, F.pmod(F.xxhash64("root"), F.lit(shared))).otherwise(F.col("root")).alias("tile"),
        F.when(alone, -1).otherwise(F.least("block", "other")).alias("i"), F.greatest("block", "other").alias("j"))

    def verify(table: pa.Table) -> pa.Table:
        hasher, sets = ByteHasher(), {}
        for chunk in table[text].chunks:
            for _, grams in shingle_sets(chunk, hasher):
                if len(grams):
                    sets[int(set_id(grams))] = grams
        nodes, label = np.array(list(sets), np.int64), linked_sets(list(sets.values())) if sets else np.zeros(0, np.int64)
        return pa.table(dict(zip("ab", forest(nodes, nodes[label]), strict=True)))

    return docs.select("doc_id", text).join(tiles, "doc_id").groupBy("tile", "i", "j").applyInArrow(verify, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links, for every row.

    Two texts are linked when the Jaccard similarity of their sets of five-word
    n-grams is at least 0.8. Null, empty and blank texts have no n-gram and are
    linked with nothing. Other columns are not read.
    """
    rows = settle(_describe(docs, text).where("doc_id is not null"))
    total = int(rows.agg(F.sum("n")).first()[0] or 0)
    shared = _shared_tokens(docs, text, 8 + total // HELD)
    nodes = settle(rows.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n")))
    able = nodes.join(shared, "node").where("5 * shared >= 4 * n").select("doc_id")
    # A merge join at every size: how many documents share enough tokens has no bound, so their ids are not broadcast.
    docs = settle(docs.select("doc_id", text).join(able.hint("merge"), "doc_id"))

    common = _describe(docs, text).where("doc_id is null").groupBy("node").agg(F.sum("n").alias("n"))
    common = common.orderBy(F.desc("n"), "node").limit(COMMON).toPandas()
    order = np.argsort(common["node"].to_numpy(np.int64).view(np.uint64))
    tokens = common["node"].to_numpy(np.int64).view(np.uint64)[order]
    counts = np.minimum(255, 8 * np.log2(np.maximum(1, common["n"].to_numpy(np.float64)[order]))).astype(np.uint64)
    candidates = components(_links_by_prefix(docs, text, tokens, counts, 8 + total // 20 // HELD))
    members = candidates.unionByName(candidates.select(F.col("root").alias("node"), "root").distinct())
    linked = components(_verified(docs, nodes.join(members, "node"), text))
    named = nodes.join(linked, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "root").select("node", "component_id")
    return rows.join(named, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near duplicates among the documents of ``folder``."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
