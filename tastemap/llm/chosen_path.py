"""Near-duplicate groups by a chosen-path set similarity join.

Every document follows a path through several independent trees: in each, its
minwise tokens are picked one after another, so that similar documents tend to
take the same branches. A node with many documents branches on the next token;
the documents of a small node are compared exhaustively, on their full sets. A
pair that one tree separates meets in another. Documents already known to be
connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.bytehash import ByteHasher
from tastemap.llm.components import components
from tastemap.llm.ngram_join import set_id, shingle_sets
from tastemap.llm.written import settle

PERCENT = 85  # two documents are linked when their sets are at least so similar
TREES = 12  # a pair of 85 % stays apart in all of them with a chance of about 1 in 100,000
FIRST, DEPTH = 3, 6  # a document starts on the branch of its first three tokens; the deepest branches have six
LEAST = 6  # a smaller set is linked with equal sets alone
NODE_TEXTS, NODE_TOKENS = 1 << 10, 1 << 20  # beyond either, a node branches
KEYS = 1 << 20  # tokens times trees looked at together


def paths(tokens: np.ndarray) -> np.ndarray:
    """The first ``DEPTH`` minwise tokens of a set in every tree, by 32 bits each."""
    steps = np.random.default_rng(13).integers(1, 1 << 63, TREES, np.uint64) * np.uint64(2) + np.uint64(1)
    out = []
    for some in np.array_split(steps, min(TREES, -(-TREES * len(tokens) // KEYS))):
        keys = np.partition(some[:, None] * tokens, DEPTH - 1, axis=1)[:, :DEPTH]
        out.append(np.sort(keys, axis=1) >> np.uint64(32))
    return np.concatenate(out).astype(np.uint32).view(np.int32)


def _describe(docs: DataFrame, text: str) -> DataFrame:
    """``doc_id``, ``node`` (equal for equal sets), ``n``, the size of the set, and its ``paths``, null for small sets."""
    names, kind = ["doc_id", "node", "n", "paths"], pa.list_(pa.list_(pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            nodes, sizes, found = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows
            for row, tokens in shingle_sets(batch.column(text), hasher):
                nodes[row], sizes[row] = set_id(tokens), len(tokens)
                if len(tokens) >= LEAST:
                    found[row] = paths(tokens).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(nodes), pa.array(sizes), pa.array(found, kind)], names=names)

    return docs.select("doc_id", text).mapInArrow(run, "doc_id bigint, node bigint, n bigint, paths array<array<int>>")


def _parts(texts: Column, tokens: Column) -> Column:
    """Into how many parts so many documents with so many tokens are cut."""
    return F.ceil(F.greatest(texts / NODE_TEXTS, tokens / NODE_TOKENS)).cast("int")


def small_nodes(sets: DataFrame) -> DataFrame:
    """``leaf`` and ``doc`` for every tree node of at least two documents that is small enough to be compared.

    ``sets`` has ``doc``, ``n`` and ``paths``. A node that is still large at the
    deepest branch is dealt into parts by hash, differently in every tree, each
    with the node's first document, so that its members stay connected. Its rows
    name it as ``whole``, by which :func:`across_parts` finds the pairs left out.
    """
    open_ = sets.select("doc", "n", F.posexplode("paths").alias("tree", "path"))
    leaves = None
    for depth in range(FIRST, DEPTH + 1):
        keyed = open_.withColumn("leaf", F.xxhash64("tree", F.slice("path", 1, depth)))
        parts = _parts(F.count("*"), F.sum("n"))
        sizes = keyed.groupBy("leaf").agg(F.count("*").alias("texts"), parts.alias("parts"), F.min("doc").alias("first")).where("texts > 1")
        keyed = settle(keyed.join(sizes, "leaf"))
        done = (F.col("parts") == 1) | (F.col("texts") == 2) | F.lit(depth == DEPTH)
        own = F.array(F.pmod(F.xxhash64("doc", "tree"), F.col("parts")).cast("int"))
        part = F.when(F.col("doc") == F.col("first"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own)
        found = keyed.where(done).select("doc", "n", "tree", "leaf", F.when((F.col("parts") > 1) & (F.col("texts") > 2), F.col("leaf")).alias("whole"), F.explode(part).alias("part"))
        found = found.select("doc", "n", "tree", F.xxhash64("leaf", "part").alias("leaf"), "whole")
        leaves = found if leaves is None else leaves.unionByName(found)
        open_ = keyed.where(~done).select("doc", "n", "tree", "path")
        if depth == DEPTH or open_.isEmpty():
            return leaves


def across_parts(leaves: DataFrame, known: DataFrame) -> DataFrame:
    """Leaves in which all documents of a dealt node meet that are not ``known`` to be connected.

    Most of a large node is one group by then. Its other documents are compared
    with the whole node: both are cut into parts, and each two parts are a leaf.
    """
    members = leaves.where("whole is not null").select("doc", "n", "whole").distinct().join(known, "doc", "left").withColumn("root", F.coalesce("root", "doc"))
    groups = members.groupBy("whole", "root").agg(F.count("*").alias("texts"), F.sum("n").alias("tokens"))
    nodes = groups.groupBy("whole").agg(F.max(F.struct("texts", "tokens", "root")).alias("main"), F.sum("texts").alias("texts"), F.sum("tokens").alias("tokens"))
    nodes = nodes.where(F.col("texts") > F.col("main.texts")).select(
        "whole", F.col("main.root").alias("main"), _parts(F.col("texts"), F.col("tokens")).alias("ps"),
        _parts(F.col("texts") - F.col("main.texts"), F.col("tokens") - F.col("main.tokens")).alias("qs"))
    members = settle(members.join(nodes, "whole").withColumns({"p": F.pmod(F.xxhash64("doc"), "ps"), "q": F.pmod(F.xxhash64("doc"), "qs")}))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - F.lit(1).cast("long")))
    met = members.select("doc", "n", "root", "whole", "p", every("qs").alias("q")).unionByName(
        members.where("root != main").select("doc", "n", "root", "whole", every("ps").alias("p"), "q"))
    return met.distinct().select("doc", "n", "root", F.xxhash64("whole", "p", "q").alias("leaf"))


def new_links(docs: np.ndarray, sets: list[np.ndarray], group: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect different groups; enough of them to connect all that similar sets can."""
    sizes = np.array([len(s) for s in sets], np.int64)
    group = np.unique(group, return_inverse=True)[1]
    distinct, token = np.unique(np.concatenate(sets), return_inverse=True)
    starts, mine, links = np.cumsum(sizes) - sizes, np.zeros(len(distinct), bool), []
    for x in range(len(sets) - 1):
        fits = (group != group[x]) & (100 * np.minimum(sizes, sizes[x]) >= PERCENT * np.maximum(sizes, sizes[x]))
        fits[:x] = False
        others = np.flatnonzero(fits)
        if not len(others):
            continue
        own = token[starts[x]:starts[x] + sizes[x]]
        mine[own] = True
        shared = np.array([np.count_nonzero(mine[token[starts[y]:starts[y] + sizes[y]]]) for y in others])
        mine[own] = False
        similar = others[100 * shared >= PERCENT * (sizes[others] + sizes[x] - shared)]
        joined, first = np.unique(group[similar], return_index=True)
        links += [(int(docs[x]), int(docs[y])) for y in similar[first]]
        group[np.isin(group, joined)] = group[x]
    return links


def _compare(texts: DataFrame, leaves: DataFrame) -> DataFrame:
    """Links found by comparing the documents of each leaf; small leaves share tasks."""
    tasks = 8 + int(leaves.agg(F.sum("n")).first()[0] or 0) // NODE_TOKENS

    def run(table: pa.Table) -> pa.Table:
        hasher, sets = ByteHasher(), []
        for chunk in table["text"].chunks:
            sets += [tokens for _, tokens in shingle_sets(chunk, hasher)]
        leaf, doc, root = (table[c].to_numpy() for c in ("leaf", "doc", "root"))
        order, links = np.lexsort((doc, leaf)), []
        for rows in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
            links += new_links(doc[rows], [sets[i] for i in rows], root[rows])
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    dealt = leaves.withColumn("task", F.pmod(F.xxhash64("leaf"), F.lit(tasks)))
    return dealt.join(texts, "doc").select("task", "leaf", "doc", "root", "text").groupBy("task").applyInArrow(run, "a bigint, b bigint")


def chosen_path_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, the smallest ``doc_id`` reachable by links, and ``kept``, for every row.

    Documents are sets of five-word n-grams after lower-casing A-Z, linked from a
    Jaccard similarity of 0.85; a text of fewer words is one n-gram. Null, empty
    and blank texts are linked with nothing. Every link is confirmed on full sets;
    with a chance set by ``TREES`` a link is overlooked. Other columns are not read.
    """
    rows = settle(_describe(docs, text))
    sets = settle(rows.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc"), F.first("n").alias("n"), F.first("paths").alias("paths")))
    leaves = settle(small_nodes(sets.where("paths is not null")))
    met = leaves.select("doc").distinct()
    # A merge join at every size: how many documents have possible partners has no bound, so their ids are not broadcast.
    texts = settle(docs.select(F.col("doc_id").alias("doc"), F.col(text).alias("text")).join(met.hint("merge"), "doc"))

    links = None
    for trees in ("tree = 0", "tree > 0"):  # the first tree connects most, which leaves little to compare in the others
        here = leaves.where(trees)
        if links is None:
            here = here.withColumn("root", F.col("doc"))
        else:
            known = components(links).select(F.col("node").alias("doc"), "root")
            here = here.join(known, "doc", "left").withColumn("root", F.coalesce("root", "doc"))
            apart = here.groupBy("leaf").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("leaf")
            here = settle(here.join(apart, "leaf"))
        found = settle(_compare(texts, here))
        links = found if links is None else links.unionByName(found)
    if not leaves.where("whole is not null").isEmpty():
        rest = settle(across_parts(leaves, components(links).select(F.col("node").alias("doc"), "root")))
        links = links.unionByName(settle(_compare(texts, rest)))
    roots = components(links).select(F.col("node").alias("doc"), "root")
    named = sets.select("node", "doc").join(roots, "doc", "left").select("node", F.coalesce("root", "doc").alias("component_id"))
    return rows.select("doc_id", "node", "n").join(named, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def chosen_path_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near copies among the documents of ``folder``."""
    return chosen_path_groups(spark.read.parquet(f"{folder}/documents.parquet"))
