"""Near-duplicate documents: an exact self-join on the Jaccard similarity of word shingles.

A document is its set of distinct five-word shingles. Hashing the shingles into groups turns it into a point:
the vector of group counts. Two sets share no more shingles than the sum of the smaller counts, coordinate by
coordinate, which bounds the overlap of two points, and of all points in two boxes at once.

In as many dimensions as long texts need, boxes of unrelated documents overlap, and a tree of boxes alone would
compare nearly all pairs. So boxes only meet if they share a whole group: of documents as similar as is asked
for, few shingles differ, and fewer groups than there are. This loses no pair. The join then runs in two rounds:

1. Every document is compared with the few central ones that share most groups with it. What is similar becomes a
   leaf, a box around the points of near copies.
2. Leaves that share a group are compared by their boxes, then the documents in them by their points. Pairs that
   survive are verified with all shingles, which are hashed again from the texts: kept for every document that
   shares a group, they would take more room than the texts themselves.

Texts that resemble each other, but not enough, share many groups and stay in leaves of their own. So that they make
no rows by the pair, the joins themselves compare the parities of the counts, a few machine words for each side.

Copies of one text are one point throughout, and pairs within a leaf are never made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.text_bytes import TextBlock, hash_spans, mix, signed, text_blocks
from tillroll.operators.joins import checked_broadcast
from tillroll.session import new_work_dir

SHINGLE_WORDS = 5
#: Documents link when 100 * intersection >= 80 * union; all bounds below follow from this.
SIMILARITY = 80
COORDINATES = 256
#: Machine words that hold the parities of finer groups, one bit for each group.
PARITY_WORDS = 8
#: A shingle this frequent among a task's documents (one in so many) goes into groups of its own, used last.
FREQUENT_SHARE = 500
#: In the first round, texts of each group that others are compared with, and how many of them each text tries.
HUBS = 12
TRIED_HUBS = 3
#: Ids of documents that a broadcast may hold, some 70 bytes each. With more, the texts themselves are shuffled.
MOST_HOLDERS = 3_000_000
_COUNTED_SHINGLES = 1 << 22

_WORD_WEIGHTS = mix(np.arange(11, 11 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
_CLASS_SALT, _GROUP_SALT, _SIZE_SALT = mix(np.arange(31, 34, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each text's distinct shingles, sorted; a text of one to four words is one shingle."""
    starts, ends, row = block.words()
    if not len(starts):
        return row, np.zeros(0, np.uint64)
    word = hash_spans(block.lowered, starts, ends)
    padded, same = np.append(word, np.zeros(SHINGLE_WORDS, np.uint64)), np.append(row, np.full(SHINGLE_WORDS, -1))
    total, length = np.zeros(len(word), np.uint64), np.zeros(len(word), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = same[k:k + len(word)] == row
        total += np.where(inside, padded[k:k + len(word)] * _WORD_WEIGHTS[k], np.uint64(0))
        length += inside
    first = np.append(True, row[1:] != row[:-1])
    keep = (length == SHINGLE_WORDS) | first
    row, shingle = row[keep], mix(total[keep] + length[keep])
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.append(True, (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1]))
    return row[new], shingle[new]


def _sums(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Sum of the 64-bit values of each row, modulo 2**64."""
    totals = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=totals[1:])
    edges = np.searchsorted(row, np.arange(rows + 1))
    return totals[edges[1:]] - totals[edges[:-1]]


def set_digests(row: np.ndarray, shingle: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit name for each set of shingles."""
    return mix(_sums(mix(shingle), row, len(sizes)) + sizes.astype(np.uint64) * _SIZE_SALT)


def group_keys(row: np.ndarray, shingle: np.ndarray, sizes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of the groups under which each set is listed.

    Of sets with a and b shingles that link, at most (a + b) / 9 shingles lie in only one. They touch as many
    groups at most. So if each set lists one group more than that, in a common order and without empty groups,
    some listed group is the same in both. How many groups there are depends on the size class (a power of two)
    of the smaller set; a set that could be the larger one of a pair is listed under the class below its own,
    too. Sets with too few groups share one more key.
    """
    own = np.frexp(np.maximum(sizes, 1).astype(float))[1] - 1
    common = np.isin(shingle, frequent, assume_unique=False) if len(frequent) else np.zeros(len(shingle), bool)
    rows_out, keys_out = [], []
    for below, share in ((0, 1 / 4), (1, 2 / 9)):
        size_class = own - below
        listed = (sizes > 0) & ((below == 0) | ((own > 0) & (sizes * 0.8 < 2.0 ** own)))
        wanted = np.where(listed, np.floor(sizes * share + 1e-9).astype(np.int64) + 1, 0)
        groups = np.maximum(64, 3 * 2 ** np.maximum(size_class, 2) // 4)
        use = listed[row]
        r, s = row[use], shingle[use]
        group = (s % groups[r].astype(np.uint64)).astype(np.int64) + np.where(common[use], groups[r], 0)
        order = np.lexsort((group, r))
        r, s, group = r[order], s[order], group[order]
        if len(r):
            first = np.flatnonzero(np.append(True, (r[1:] != r[:-1]) | (group[1:] != group[:-1])))
            digest = np.add.reduceat(mix(s), first)
            r, group = r[first], group[first]
            rank = np.arange(len(r)) - np.searchsorted(r, r)
            keep = rank < wanted[r]
            salt = size_class.astype(np.uint64) * _CLASS_SALT
            rows_out.append(r[keep])
            keys_out.append(mix(digest[keep] + salt[r[keep]] + group[keep].astype(np.uint64) * _GROUP_SALT))
            few = np.flatnonzero(listed & (np.bincount(r, minlength=len(sizes)) < wanted))
            rows_out.append(few)
            keys_out.append(mix(salt[few]))
    if not rows_out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(rows_out), np.concatenate(keys_out)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, documents = [], 0

    def counted() -> pa.RecordBatch:
        shingle, count = np.unique(np.concatenate(held), return_counts=True)
        many = count >= max(8, documents / FREQUENT_SHARE)
        return pa.record_batch([signed(shingle[many]), pa.array(count[many])], ["shingle", "count"])

    for batch in batches:
        for block in text_blocks(batch.column(0)):
            held.append(shingle_sets(block)[1])
            documents += block.rows
            if sum(map(len, held)) >= _COUNTED_SHINGLES:
                yield counted()
                held, documents = [], 0
    if held:
        yield counted()


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles that at least one in ``FREQUENT_SHARE`` documents holds, as far as tasks agree.

    There are at most ``FREQUENT_SHARE`` times as many as an average document has shingles. They only decide
    which groups are listed first, so that a passage in many documents does not bring all of these together.
    """
    rows = texts.mapInArrow(_frequent, "shingle long, count long")
    found = rows.groupBy("shingle").agg(F.sum("count").alias("count"))
    least = max(8, texts.count() / FREQUENT_SHARE)
    chosen = found.where(F.col("count") >= least).select("shingle").toPandas()["shingle"]
    return np.sort(chosen.to_numpy(np.int64)).view(np.uint64)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            row, shingle = shingle_sets(block)
            sizes = np.bincount(row, minlength=block.rows)
            node = pa.array(set_digests(row, shingle, sizes).view(np.int64), mask=sizes == 0)
            yield pa.record_batch([batch.column(0).slice(block.first_row, block.rows), pa.array(sizes), node],
                                  ["doc_id", "n_shingles", "node"])


def _keys(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    listed: set[int] = set()
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            row, shingle = shingle_sets(block)
            sizes = np.bincount(row, minlength=block.rows)
            node = set_digests(row, shingle, sizes)
            new = np.array([n not in listed and not listed.add(n) for n in node.tolist()], bool)
            key_row, key = group_keys(row, shingle, np.where(new, sizes, 0), frequent)
            yield pa.record_batch([signed(node[key_row]), signed(key)], ["node", "key"])


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            row, shingle = shingle_sets(block)
            sizes = np.bincount(row, minlength=block.rows)
            counts = np.bincount(row * COORDINATES + (shingle >> np.uint64(56)).astype(np.int64), minlength=block.rows * COORDINATES)
            bits = 64 * PARITY_WORDS
            odd = np.bincount(row * bits + (shingle % np.uint64(bits)).astype(np.int64), minlength=block.rows * bits) % 2
            parity = np.packbits(odd.astype(bool)).view(np.int64)
            yield pa.record_batch(
                [signed(set_digests(row, shingle, sizes)), pa.array(sizes),
                 pa.FixedSizeListArray.from_arrays(pa.array(counts.astype(np.int32)), COORDINATES).cast(pa.list_(pa.int32())),
                 pa.FixedSizeListArray.from_arrays(pa.array(parity), PARITY_WORDS).cast(pa.list_(pa.int64()))],
                ["node", "size", "point", "parity"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            row, shingle = shingle_sets(block)
            edges = np.searchsorted(row, np.arange(block.rows + 1))
            yield pa.record_batch([signed(set_digests(row, shingle, np.diff(edges))),
                                   pa.array([shingle[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())], ["node", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(s.as_py(), np.uint64) for s in (one, other))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= SIMILARITY * (len(x) + len(y) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _may_link(size_a: Column, point_a: Column, size_b: Column, point_b: Column) -> Column:
    """Can the overlap, at most the sum of the coordinates' minima, be large enough for sets of these sizes?"""
    overlap = F.aggregate(F.zip_with(point_a, point_b, lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    return overlap * (100 + SIMILARITY) >= (size_a + size_b) * SIMILARITY


def _few_differences(one: str, other: str) -> Column:
    """Can two sets, or any two of two leaves, differ in as few shingles as similar sets of these sizes do?

    A group whose parity differs holds a shingle that only one of the sets has. ``odd`` and ``even`` mark the groups
    that are so in all sets of a leaf.
    """
    column = lambda side, name, word: F.col(f"{side}{name}")[word]
    differences = sum((F.bit_count(column(one, "odd", i).bitwiseAND(column(other, "even", i)))
                       + F.bit_count(column(one, "even", i).bitwiseAND(column(other, "odd", i))) for i in range(PARITY_WORDS)), F.lit(0))
    return differences * (100 + SIMILARITY) <= (F.col(f"{one}most") + F.col(f"{other}most")) * (100 - SIMILARITY)


def _texts_with(nodes: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of one document for each of these sets, and of all that share its id."""
    first = members.join(nodes, "node", "left_semi").groupBy("node").agg(F.coalesce(F.min("doc_id"), F.lit(0)).alias("holder"))
    holders = checked_broadcast(first.select("holder").distinct(), MOST_HOLDERS)
    return texts.join(holders, F.coalesce(texts["doc_id"], F.lit(0)) == holders["holder"], "left_semi").select("text")


def _verified(pairs: DataFrame, points: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that are similar: first by their points, then by all shingles."""
    side = lambda name, *columns: points.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])
    near = _stored(pairs.join(side("a", "size", "point"), "a").join(side("b", "size", "point"), "b")
                   .where(_may_link(F.col("size_a"), F.col("point_a"), F.col("size_b"), F.col("point_b"))).select("a", "b"), "near-pairs")
    sides = near.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    sets = _texts_with(sides.select("node"), members, texts).mapInArrow(_sets, "node long, shingles binary")
    set_of = lambda name: F.max(F.when(F.col("node") == F.col(name), F.col("shingles")))
    both = sets.join(checked_broadcast(sides), "node").groupBy("a", "b").agg(set_of("a").alias("shingles_a"), set_of("b").alias("shingles_b"))
    return both.mapInArrow(_similar, "a long, b long")


def _stored(frame: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id reachable by links).

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of bytes other than
    ASCII white space, with A-Z in lower case. Null and blank texts have no shingles and link with nothing;
    their component is their own id. Repeated rows each have a row. A row without an id takes part; if its whole
    component has none, ``component_id`` is null.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    members = _stored(texts.mapInArrow(_members, "doc_id long, n_shingles long, node long"), "shingle-sets")
    keys = texts.select("text").mapInArrow(partial(_keys, frequent=frequent_shingles(texts.select("text"))), "node long, key long")
    same = Window.partitionBy("key")
    shared = keys.select("key", "node", F.min("node").over(same).alias("first"), F.max("node").over(same).alias("last"))
    listed = _stored(shared.where("first < last").select("key", "node").distinct(), "shared-groups")

    named = listed.select("node").distinct()
    points = _stored(_texts_with(named, members, texts).mapInArrow(_points, "node long, size long, point array<int>, parity array<long>")
                     .dropDuplicates(["node"]), "points")

    # The text that copies were made from shares more groups than any copy, so it comes first here.
    central = listed.join(listed.groupBy("node").agg(F.count("*").alias("groups")), "node")
    rank = F.row_number().over(same.orderBy(F.desc("groups"), "node"))
    hubs = central.select("key", F.col("node").alias("hub"), rank.alias("rank")).where(F.col("rank") <= HUBS).drop("rank")
    common = listed.join(hubs, "key").where("node <> hub").groupBy("node", "hub").count()
    nearest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("count"), "hub"))
    closest = common.withColumn("rank", nearest).where(F.col("rank") <= TRIED_HUBS)
    links = _stored(_verified(closest.select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct(), points, members, texts), "first-links")
    leaves = connected_components(links)

    leaf = F.coalesce("component", "node").alias("leaf")
    placed = listed.join(leaves, "node", "left").select("key", "node", leaf)
    placed = placed.select("*", F.min("leaf").over(same).alias("first"), F.max("leaf").over(same).alias("last"))
    placed = _stored(placed.where("first < last").select("key", "node", "leaf"), "groups-of-several-leaves")
    words = range(PARITY_WORDS)
    inverse = lambda word: F.bitwise_not(F.col("parity")[word])
    boxes = _stored(
        points.join(leaves, "node", "left").groupBy(leaf)
        .agg(F.count("*").alias("nodes"), F.min("size").alias("size"), F.max("size").alias("most"),
             F.array(*[F.max(F.col("point")[i]) for i in range(COORDINATES)]).alias("point"),
             F.array(*[F.bit_and(F.col("parity")[i]) for i in words]).alias("odd"),
             F.array(*[F.bit_and(inverse(i)) for i in words]).alias("even")), "leaves")
    other = lambda frame, *same_name: frame.select(*same_name, *[F.col(c).alias(f"other_{c}") for c in frame.columns if c not in same_name])

    met = placed.select("key", "leaf").distinct().join(boxes.select("leaf", "most", "odd", "even"), "leaf")
    pairs_of_leaves = (met.join(other(met, "key"), "key").where((F.col("leaf") < F.col("other_leaf")) & _few_differences("", "other_"))
                       .select("leaf", "other_leaf").distinct())
    bounds = boxes.select("leaf", "nodes", "size", "point")
    smaller = F.col("nodes") <= F.col("other_nodes")  # Its nodes are the ones to be listed for each partner.
    near_leaves = pairs_of_leaves.join(bounds, "leaf").join(other(bounds), "other_leaf").where(
        _may_link(F.col("size"), F.col("point"), F.col("other_size"), F.col("other_point"))).select(
        F.when(smaller, F.col("leaf")).otherwise(F.col("other_leaf")).alias("leaf"),
        F.when(smaller, F.col("other_leaf")).otherwise(F.col("leaf")).alias("other_leaf"))
    marked = placed.join(points.select("node", F.col("size").alias("most"), F.col("parity").alias("odd"),
                                       F.array(*[inverse(i) for i in words]).alias("even")), "node")
    pairs = (marked.join(near_leaves, "leaf").join(other(marked, "key"), ["key", "other_leaf"]).where(_few_differences("", "other_"))
             .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct())
    components = connected_components(links.union(_verified(pairs, points, members, texts)))

    classed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = classed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return classed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each class of near duplicates, with all its columns: that with the smallest id.

    A row without an id stays only if its whole class has none. Texts that share an id are judged one by one, and
    rows that repeat both id and text count once. Null and blank texts are no copies of others.
    """
    version = F.xxhash64(documents["doc_id"], documents["text"])
    rows = documents.select(version.alias("version"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    classes = _stored(group_near_duplicates(rows.select(F.col("version").alias("doc_id"), "text"))
                      .select(F.col("doc_id").alias("version"), "component_id").distinct(), "classes")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "version"))["version"]
    kept = classes.join(rows.select("version", "doc_id").distinct(), "version").groupBy("component_id").agg(first.alias("kept"))
    copies = classes.join(kept, "component_id").where("version <> kept").select(F.col("version").alias("copy"))
    return documents.join(copies, version == copies["copy"], "left_anti").dropDuplicates(["doc_id", "text"])


def run_group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all ``documents`` into classes of near duplicates."""
    return group_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
