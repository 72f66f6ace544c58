"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's set holds the hashes of its distinct word shingles. Its signature has 12 chunks of 4
minima of 16 bits. Two signatures that differ in at most 23 of the 48 minima have a chunk with at
most one difference, by the pigeonhole principle; so each chunk is indexed under its four keys that
leave one minimum out, and equal keys find every such pair. A pair of similarity 0.8 differs in 9.6
minima on average and shares no key with a probability of about 1e-9.

Documents that share keys form clusters, and links are confirmed on full shingle sets within
clusters. A large cluster is first cut into overlapping ranges of set sizes, as linked sets differ by a
fifth at most, then dealt out in blocks that share some anchor documents. Afterwards only documents
outside the largest component need more comparisons, and only with those that hold one of their rarest shingles.
Copies of a set count once throughout, so groups of copies cost one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.llm.components import connected_components
from chronofeat.llm.store import sendable, without, written
from chronofeat.llm.words import hash_words, mix, text_blocks, windows

CHUNKS, CHUNK_LENGTH = 12, 4
# Texts compared at once, in texts of up to SHINGLES shingles; longer ones count as several.
BLOCK, ANCHORS, SHINGLES = 1024, 64, 4096
_MINIMA = CHUNKS * CHUNK_LENGTH
_SEEDS = mix(np.arange(1, 2 * _MINIMA + 1, dtype=np.uint64))
_XOR = (_SEEDS[:_MINIMA] >> np.uint64(32)).astype(np.uint32)[:, None]
_TIMES = (_SEEDS[_MINIMA:] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The sorted distinct shingle hashes of each text, for blocks of a column: first row, sets."""
    for first, data, offsets in text_blocks(column):
        hashes, ptr = windows(hash_words(data, offsets), size)
        yield first, [np.unique(hashes[a:b]) for a, b in zip(ptr[:-1], ptr[1:], strict=True)]


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit name of each shingle set that isn't empty; equal sets have equal names."""
    counts = np.array([len(s) for s in sets], np.int64)
    if not len(counts):
        return np.zeros(0, np.int64)
    sums = np.add.reduceat(mix(np.concatenate(sets)), np.cumsum(counts) - counts)
    return mix(sums + counts.astype(np.uint64)).view(np.int64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 48 minima of a shingle set, 16 bits each."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(high), 1 << 14):
        np.minimum(least, ((high[at:at + (1 << 14)] ^ _XOR) * _TIMES).min(axis=1), out=least)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint64)


def index_keys(minima: np.ndarray) -> np.ndarray:
    """For each signature, chunk and position in it, a key of the chunk's number, that position and the other minima."""
    chunks = minima.reshape(-1, CHUNKS, CHUNK_LENGTH)
    keys = np.empty(chunks.shape, np.uint64)
    for out in range(CHUNK_LENGTH):
        x, y, z = (chunks[:, :, k] for k in range(CHUNK_LENGTH) if k != out)
        tag = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_LENGTH) + np.uint64(out)
        keys[:, :, out] = tag << np.uint64(48) | x << np.uint64(32) | y << np.uint64(16) | z
    return keys.reshape(-1, _MINIMA).view(np.int64)


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in shingle_sets(batch.column(1), size):
                full = [s for s in block if len(s)]
                filled = np.array([len(s) > 0 for s in block])
                keys = index_keys(np.array([signature(s) for s in full], np.uint64).reshape(-1, _MINIMA))
                names = np.zeros(len(block), np.int64)
                names[filled] = set_ids(full)
                ends = np.concatenate([[0], np.cumsum(filled * _MINIMA)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(block)), pa.array([len(s) for s in block], pa.int64()),
                     pa.array(names, mask=~filled), pa.ListArray.from_arrays(ends, keys.ravel())],
                    ["doc_id", "n_shingles", "set_id", "keys"])
    return run


def shared_counts(sets: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """How many shingles each of the sets ``rows`` shares with every set.

    Counted by products of incidence matrices over the shingles that at least two sets hold.
    """
    n = len(sets)
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])[rows]
    owner = np.repeat(np.arange(n, dtype=np.int32), [len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.argsort(every)
    every, owner = every[order], owner[order]
    same = every[1:] == every[:-1]
    often = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    every, owner = every[often], owner[often]
    term = np.cumsum(np.concatenate([[False], every[1:] != every[:-1]])) if len(every) else np.zeros(0, int)
    shared, width = np.zeros((len(rows), n), np.float32), 2048
    cuts = np.searchsorted(term, np.arange(0, (int(term[-1]) + 1 if len(term) else 0) + width, width))
    for k, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        held = np.zeros((n, width), np.float32)
        held[owner[start:end], term[start:end] - k * width] = 1
        shared += held[rows] @ held.T
    return np.rint(shared).astype(np.int64)


def links_within(sets: list[np.ndarray], rows: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links of the sets ``rows`` with any others that join what wasn't joined: 100 * shared >= percent * united."""
    sizes = np.array([len(s) for s in sets], np.int64)
    shared = shared_counts(sets, rows)
    linked = 100 * shared >= percent * (sizes[rows][:, None] + sizes[None, :] - shared)
    group, out = np.arange(len(sets)), []
    for row, found in zip(rows.tolist(), linked, strict=True):
        near = np.flatnonzero(found & (group != group[row]))
        for other in near[np.unique(group[near], return_index=True)[1]].tolist():
            out.append((row, other))
            group[group == group[other]] = group[row]
    return out


def _confirmed(docs: DataFrame, cells: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links within each ``cell`` that have an end marked ``first``.

    ``cells``: set_id, doc_id of a document that has the set, cell and first.
    """
    def run(table: pa.Table) -> pa.Table:
        found = [s for chunk in table["text"].chunks for _, block in shingle_sets(chunk, size) for s in block if len(s)]
        wanted = dict(zip(table["set_id"].to_pylist(), table["first"].to_pylist(), strict=True))
        # A repeated id may bring another text along, whose set isn't wanted here.
        sets = {name: s for name, s in zip(set_ids(found).tolist(), found, strict=True) if name in wanted}
        names = sorted(sets)
        rows = np.flatnonzero([wanted[name] for name in names])
        links = links_within([sets[k] for k in names], rows, percent) if len(names) > 1 else []
        return pa.table({"a": pa.array([names[a] for a, _ in links], pa.int64()),
                         "b": pa.array([names[b] for _, b in links], pa.int64())})

    texts = docs.select("doc_id", "text").join(sendable(cells, "cells"), "doc_id")
    return written(texts.groupBy("cell").applyInArrow(run, "a long, b long"), "links")


def _load() -> Column:
    """Size of a group of sets: their number, or more if they are long."""
    return F.greatest(F.count("*"), F.ceil(F.sum("n_shingles") / SHINGLES))


def _ranges(members: DataFrame) -> DataFrame:
    """Members with the size ``n`` of their group; large clusters are cut by set size into new groups.

    Sizes fall into classes that grow by the factor of linked sets. Links lie within a class or between
    neighbouring ones, so each pair of neighbouring classes is a group, and so is a class without neighbours.
    """
    counts = members.groupBy("root").agg(_load().alias("n"))
    members = members.join(counts, "root")
    small = members.where(F.col("n") <= BLOCK).select("set_id", "doc_id", "n_shingles", F.col("root").alias("group"), "n")
    large = members.where(F.col("n") > BLOCK).select("set_id", "doc_id", "n_shingles", "root", "class")
    classes = large.groupBy("root", "class").agg(_load().alias("n"))
    order = Window.partitionBy("root").orderBy("class")  # a cluster has few classes
    classes = classes.select("root", "class", "n", F.lead("class").over(order).alias("up"), F.lead("n").over(order).alias("up_n"),
                             F.lag("class").over(order).alias("down"))
    paired, alone = F.col("up") == F.col("class") + 1, F.coalesce(F.col("down") != F.col("class") - 1, F.lit(True))
    groups = classes.withColumn("paired", F.coalesce(paired, F.lit(False))).where(F.col("paired") | alone).select(
        "root", F.col("class").alias("low"), F.when(F.col("paired"), F.col("n") + F.col("up_n")).otherwise(F.col("n")).alias("n"),
        F.explode(F.when(F.col("paired"), F.array("class", "up")).otherwise(F.array("class"))).alias("class"))
    return small.union(large.join(groups, ["root", "class"]).select(
        "set_id", "doc_id", "n_shingles", F.xxhash64("root", "low").alias("group"), "n"))


def _near_outsiders(docs: DataFrame, large: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of ``large`` that may take part in a link between an outsider and another part of its group.

    A set linked with an outsider lacks at most 100 - ``percent`` % of the outsider's shingles. So it holds one of
    any larger selection of them; taking the rarest of the group leaves out what only shares common passages.
    ``large``: set_id, doc_id, n_shingles, group, part (joined so far) and outside.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in shingle_sets(batch.column(1), size):
                full = [s for s in block if len(s)]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in full])]).astype(np.int32)
                values = np.concatenate([*full, np.zeros(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(full)), pa.ListArray.from_arrays(ends, values)],
                                                 ["set_id", "shingles"])

    texts = docs.select("doc_id", "text").join(sendable(large.select("doc_id").distinct(), "large-ids"), "doc_id", "left_semi")
    held = texts.mapInArrow(run, "set_id long, shingles array<long>").join(sendable(large, "large-sets"), "set_id").select(
        "set_id", "group", "part", "outside", "n_shingles", F.explode("shingles").alias("shingle"))
    asked = written(held.where("outside").select("set_id", "group", "n_shingles", "shingle").distinct(), "outsiders")
    counts = held.join(sendable(asked.select("group", "shingle").distinct(), "asked"), ["group", "shingle"]).groupBy("group", "shingle").agg(
        F.count("*").alias("n"), (F.min("part") < F.max("part")).alias("shared"))
    order = Window.partitionBy("group", "set_id").orderBy("n", "shingle")  # the shingles of one document
    rarest = asked.join(counts, ["group", "shingle"]).withColumn("place", F.row_number().over(order)).where(
        f"place <= {100 - percent} * n_shingles div 100 + 1 and shared")
    near = held.join(sendable(rarest.select("group", "shingle").distinct(), "rarest"), ["group", "shingle"]).select("set_id", "group").distinct()
    return written(large.join(near, ["set_id", "group"], "left_semi"), "near-outsiders")


def _links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """All confirmed links, as far as they join anything, between the sets of each cluster.

    ``members``: set_id, doc_id of a document that has the set, root of the cluster and n_shingles.
    """
    width = math.log(100 / percent)
    members = members.withColumn("class", F.floor(F.log(F.col("n_shingles").cast("double")) / width).cast("int"))
    members = written(_ranges(members).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")), "clusters")
    deal = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    # About ANCHORS members of a large group go to each of its blocks and tie the blocks together.
    anchor = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("n")) < ANCHORS
    cells = members.select("set_id", "doc_id", "group", F.explode(
        F.when((F.col("blocks") > 1) & anchor, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(deal))).alias("block"))
    links = _confirmed(docs, cells.select("set_id", "doc_id", F.xxhash64("group", "block").alias("cell"),
                                          F.lit(True).alias("first")), size, percent)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    parts = connected_components(links)
    large = large.join(parts.select(F.col("id").alias("set_id"), F.col("root").alias("part")), "set_id", "left").withColumn(
        "part", F.coalesce("part", "set_id"))
    tally = large.groupBy("group", "part").agg(_load().alias("held"))
    main = tally.groupBy("group").agg(F.max_by("part", F.struct("held", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    large = written(large.join(main, "group").withColumn("outside", F.col("part") != F.col("main")).select(
        "set_id", "doc_id", "n_shingles", "group", "part", "outside"), "large-clusters")
    if large.isEmpty():
        return links
    near = _near_outsiders(docs, large, size, percent)
    counts = near.groupBy("group").agg(
        F.ceil(_load() / BLOCK).cast("int").alias("blocks"),
        F.ceil(F.greatest(F.count_if("outside"), F.sum(F.when(F.col("outside"), F.col("n_shingles"))) / SHINGLES) / BLOCK)
        .cast("int").alias("rests"))
    near = near.join(counts, "group")
    # Each block of the documents left meets each block of the outsiders among them.
    any_block = near.select("set_id", "doc_id", "group", deal.alias("block"),
                            F.explode(F.sequence(F.lit(0), F.col("rests") - 1)).alias("rest"), F.lit(False).alias("first"))
    own = F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("rests")).cast("int")
    rest_block = near.where("outside").select(
        "set_id", "doc_id", "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), own.alias("rest"),
        F.lit(True).alias("first"))
    cells = any_block.union(rest_block).groupBy(
        "set_id", "doc_id", F.xxhash64("group", "block", "rest").alias("cell")).agg(F.max("first").alias("first"))
    return links.union(_confirmed(docs, cells, size, percent))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``size``-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer words than ``size``
    has its whole sequence as its one shingle. Reads ``doc_id`` and ``text``; other columns are ignored.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id that links lead to. A document without words (null, empty, white space) has 0 shingles
    and is linked with nothing. Repeated rows count once; an id with several different texts has a
    row for each. Rows without an id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = written(docs.mapInArrow(_sign(size), "doc_id long, n_shingles long, set_id long, keys array<long>"),
                     "signatures")
    full = signed.where("set_id is not null")
    sets = written(full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"),
                                              F.any_value("keys").alias("keys")), "sets")
    keys = sets.select("set_id", F.explode("keys").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    shared = keys.join(buckets.select("key", "low"), "key").where("set_id <> low").select("set_id", "low").distinct()
    clusters = connected_components(shared, "set_id", "low")
    members = sets.select("set_id", "doc_id", "n_shingles").join(clusters.withColumnRenamed("id", "set_id"), "set_id")
    linked = connected_components(_links(docs, members, size, percent)).withColumnRenamed("id", "set_id")
    owned = written(sets.select("set_id", "doc_id").join(linked, "set_id", "left")
                    .withColumn("root", F.coalesce("root", "set_id")), "roots")
    least = owned.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = owned.join(least, "root").select("set_id", "component_id")
    rows = full.select("doc_id", "n_shingles", "set_id").distinct().join(named, "set_id")
    empty = signed.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")).distinct()
    return rows.select("doc_id", "n_shingles", "component_id").union(empty)


def deduplicated(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` less near-duplicates: of each linked group the smallest doc_id stays.

    Of rows that repeat an id one stays. Rows without an id stay.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = written(repeated, "repeated-ids")
    if not repeated.isEmpty():
        docs = without(docs, lambda: repeated).unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return without(docs, lambda: near_duplicates(docs, size, percent).where("doc_id <> component_id"))
