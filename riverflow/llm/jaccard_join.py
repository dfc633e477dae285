"""Near duplicates: a similarity join of documents on sets of five-word shingles.

The join follows chosen paths. At each node of a tree a set moves to the children named by a few of its
shingles, sampled so that sets as similar as the threshold expect to share a child. Small buckets are
compared by brute force. Larger ones are split by their next shared shingles. What is still large on the last
level is mostly one group of near copies. Their members are dealt into blocks, and blocks that meet in a bucket are
compared member by member inside one task, first by sketches and then by their whole sets, which gives the number of links of each member and few enough of the
links themselves to hold the classes together.

The whole tree is repeated RUNS times with new samples, and a split samples more shingles than the first level does,
as each level can part a pair again. A pair at the threshold shares a bucket of the last level in 0.58 of the runs,
so it stays unseen in all of them about once in 30,000.

Documents with equal sets are joined as one, and every reported link is verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm.words import Spans, mix, slices, split
from riverflow.session import materialize, prepare

SHINGLE, THRESHOLD = 5, 0.8
RUNS, BUCKET = 12, 32
#: How many children two sets at the threshold share at a node of each level, on average.
SHARED = (1.0, 2.0)
#: Members and shingles that a block holds on average at most.
BLOCK, BLOCK_SHINGLES = 512, 1 << 19
#: Sketches of two similar sets differ in more bits about once in 100,000 pairs; small sets are not judged by them.
SKETCH_DIFFERS, SKETCH_FROM = 60, 200
#: The same for sets from SHORT_FROM shingles, whose sketches repeat more bits.
SHORT_DIFFERS, SHORT_FROM = 100, 60
_ROOTS = mix(np.arange(1, RUNS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_ODD = np.uint64(1)
_PROFILE = ("doc_id long, size int, digest long, sketch array<long>, "
            "nodes array<struct<level:int,parent:long,children:array<long>>>")


def shingle_sets(text: pa.Array, width: int = SHINGLE) -> list[np.ndarray]:
    """Sorted hashes of the distinct word runs of each text; a shorter text is one run, an empty one none."""
    words = split(text)
    spans, out = Spans(words.hashes), []
    for start, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        at = np.arange(start, max(start + 1, stop - width + 1)) if stop > start else np.zeros(0, np.int64)
        out.append(np.unique(spans.hash(at, np.minimum(at + width, stop))))
    return out


def sketch(shingles: np.ndarray) -> np.ndarray:
    """256 bits, each of the least shingle that falls to its place; an empty place takes the next one's."""
    codes = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    places = (codes >> np.uint64(56)).astype(np.int64)
    bits = np.full(256, 2, np.uint8)
    bits[places[::-1]] = (codes[::-1] & _ODD).astype(np.uint8)
    filled = np.flatnonzero(bits < 2)
    bits = bits[filled[np.searchsorted(filled, np.arange(256)) % len(filled)]]
    return np.packbits(bits).view(np.int64)


def paths(shingles: np.ndarray, threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where a set stands in the trees: level, parent and number of children of each split, and all children."""
    parents, levels = _ROOTS, []
    for level, shared in enumerate(SHARED, 1):
        limit = np.uint64(min(2 ** 64 - 1, int(shared * 2 ** 64 / (threshold * len(shingles)))))
        at, chosen = np.nonzero(parents[:, None] * shingles[None, :] <= limit)
        nodes = mix(parents[at] ^ (shingles[chosen] * np.uint64(0xA0761D6478BD642F))) | _ODD
        split_at, children = np.unique(at, return_counts=True)
        levels.append((np.full(len(split_at), level, np.int32), parents[split_at], children, nodes))
        parents = np.unique(nodes)
    level, parent, children, node = map(np.concatenate, zip(*levels))
    return level, parent.view(np.int64), children, node.view(np.int64)


def _profiles(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part["text"])
                some = [i for i, s in enumerate(sets) if len(s)]
                if not some:
                    continue
                trees = [paths(sets[i]) for i in some]
                ends = np.cumsum([0, *(len(t[0]) for t in trees)]).astype(np.int32)
                level, parent, children, node = map(np.concatenate, zip(*trees))
                children = pa.ListArray.from_arrays(np.cumsum([0, *children]).astype(np.int32), pa.array(node))
                nodes = pa.StructArray.from_arrays([pa.array(level), pa.array(parent), children], ["level", "parent", "children"])
                sketches = np.concatenate([sketch(sets[i]) for i in some])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(some)), pa.array([len(sets[i]) for i in some], pa.int32()),
                     pa.array(np.array([mix(sets[i]).sum() for i in some], np.uint64).view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(0, 4 * len(some) + 1, 4, dtype=np.int32), pa.array(sketches)),
                     pa.ListArray.from_arrays(pa.array(ends), nodes)],
                    ["doc_id", "size", "digest", "sketch", "nodes"])

    return docs.mapInArrow(run, _PROFILE)


def _differing(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(4)), F.lit(0))


def _alike(a: Column, b: Column, threshold: float) -> Column:
    """Whether sizes and sketches leave room for the similarity."""
    smaller, larger = F.least(a["size"], b["size"]), F.greatest(a["size"], b["size"])
    return (smaller >= threshold * larger) & ((smaller < SKETCH_FROM) | (_differing(a["sketch"], b["sketch"]) <= SKETCH_DIFFERS))


def member_blocks(members: DataFrame) -> DataFrame:
    """(doc_id, size, sketch, nodes, block): each member of large buckets in one block, next to others of its largest bucket.

    ``members``: node, members (their number in the node), doc_id, size and sketch.
    """
    homes = materialize(members.groupBy("doc_id").agg(
        F.max(F.struct("members", "node"))["node"].alias("home"), F.first("size").alias("size"),
        F.first("sketch").alias("sketch"), F.collect_list("node").alias("nodes")), "home-buckets")
    parts = homes.groupBy("home").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES)).alias("parts"))
    return materialize(homes.join(parts, "home").select(
        "doc_id", "size", "sketch", "nodes", F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), "parts")).alias("block")), "member-blocks")


def meeting_blocks(blocks: DataFrame) -> DataFrame:
    """Distinct (block, other), block <= other, that have members in a common bucket."""
    at = materialize(blocks.select(F.explode("nodes").alias("node"), "block").distinct(), "blocks-of-buckets")
    return materialize(at.join(at.withColumnRenamed("block", "other"), "node").where("block <= other").select(
        "block", "other").distinct(), "meeting-blocks")


def members_to_compare(blocks: DataFrame, meetings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(block, other, side, doc_id) of the members for which sizes and sketches leave room for a link between two
    meeting blocks. Only their sets have to travel."""
    def near(group: pa.Table) -> pa.Table:
        lists = pa.concat_arrays(group["members"].chunks)
        sides = []
        for i in range(len(lists)):
            inside = lists[i].values
            bits = np.unpackbits(np.array(inside.field("sketch").to_pylist(), np.int64).view(np.uint8), axis=1)
            sides.append((inside.field("doc_id").to_numpy(), inside.field("size").to_numpy(), bits * np.float32(2) - 1))
        (ids, size, bits), (other_ids, other_size, other_bits) = sides[0], sides[-1]
        smaller, larger = np.minimum.outer(size, other_size), np.maximum.outer(size, other_size)
        limit = np.select([smaller >= SKETCH_FROM, smaller >= SHORT_FROM], [SKETCH_DIFFERS, SHORT_DIFFERS], 256)
        alike = (smaller >= threshold * larger) & (128 - bits @ other_bits.T / 2 <= limit)
        if len(sides) == 1:
            np.fill_diagonal(alike, False)
        found = [ids[alike.any(1)], other_ids[alike.any(0)]][:len(sides)]
        side, doc_id = np.repeat(np.arange(len(found)), list(map(len, found))), np.concatenate(found)
        return pa.table({"block": np.full(len(side), group["block"][0].as_py()), "other": np.full(len(side), group["other"][0].as_py()),
                         "side": side, "doc_id": doc_id})

    packed = blocks.groupBy(F.col("block").alias("at")).agg(F.collect_list(F.struct("doc_id", "size", "sketch")).alias("members"))
    places = meetings.withColumn("at", F.explode(F.array_distinct(F.array("block", "other"))))
    return packed.join(places, "at").groupBy("block", "other").applyInArrow(near, "block long, other long, side long, doc_id long")


def common_shingles(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` has in common with each set of ``b``."""
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Place in ``shared`` and number of the set, by place."""
        row, value = np.repeat(np.arange(len(sets)), list(map(len, sets))), np.concatenate(sets)
        held = np.isin(value, shared, assume_unique=False)
        place, row = np.searchsorted(shared, value[held]), row[held]
        order = np.argsort(place, kind="stable")
        return place[order], row[order]

    sides, common = [(places(s), len(s)) for s in (a, b)], np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(shared), 4096):
        tables = []
        for (place, row), n in sides:
            first, last = np.searchsorted(place, [start, start + 4096])
            table = np.zeros((n, 4096), np.float32)
            table[row[first:last], place[first:last] - start] = 1
            tables.append(table)
        common += tables[0] @ tables[1].T
    return common.astype(np.int64)


def spanning_links(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table the row that it is reached from, or -1 for the first of each class."""
    reached_from, left = np.full(len(alike), -1), np.ones(len(alike), bool)
    for first in range(len(alike)):
        if not left[first]:
            continue
        left[first] = False
        ahead = [first]
        while ahead:
            at = ahead.pop()
            new = np.flatnonzero(alike[at] & left)
            left[new], reached_from[new] = False, at
            ahead.extend(new.tolist())
    return reached_from


def block_links(docs: DataFrame, blocks: DataFrame, meetings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, linked, other) of members with links, for each two blocks that meet.

    ``linked`` is the number of documents at the threshold or above, counted with their copies. The links to
    ``other``, which is null for one member of each class, connect what all links connect. ``docs``: doc_id, text
    and copies.
    """
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part["text"])
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                flat = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["copies"], pa.ListArray.from_arrays(ends, pa.array(flat))],
                    ["doc_id", "copies", "shingles"])

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("side")
        ids, copies, side = (group[c].to_numpy() for c in ("doc_id", "copies", "side"))
        sets = [one.values.to_numpy().view(np.uint64) for one in group["shingles"]]
        sizes, first = np.array(list(map(len, sets)), np.int64), int((side == 0).sum())
        rows, columns = slice(0, first), slice(first if first < len(ids) else 0, len(ids))
        common = common_shingles(sets[rows], sets[columns])
        alike = np.zeros((len(ids), len(ids)), bool)
        alike[rows, columns] = common >= threshold * (sizes[rows][:, None] + sizes[columns][None, :] - common)
        alike |= alike.T
        np.fill_diagonal(alike, False)
        linked, reached_from = alike @ copies, spanning_links(alike)
        some = np.flatnonzero(linked)
        return pa.table({"doc_id": ids[some], "linked": linked[some],
                         "other": pa.array(ids[reached_from[some]], mask=reached_from[some] < 0)})

    places = materialize(members_to_compare(blocks, meetings, threshold), "members-to-compare")
    texts = docs.join(places.select("doc_id").distinct(), "doc_id").select("doc_id", "copies", "text")
    sets = materialize(texts.mapInArrow(shingle, "doc_id long, copies long, shingles array<long>"), "block-sets")
    return sets.join(places, "doc_id").groupBy("block", "other").applyInArrow(compare, "doc_id long, linked long, other long")


def candidate_pairs(sets: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b), a < b, of ids that share a small bucket and may be similar, and the members of large buckets.

    ``sets``: columns of _PROFILE. The members are those of the last level, with the columns for member_blocks.
    """
    member = F.struct("doc_id", "size", "sketch").alias("m")
    splits = sets.select(member, F.explode("nodes").alias("at")).select("m", "at.*")
    pairs, large = None, None
    for level in range(1, len(SHARED) + 1):
        here = splits.where(F.col("level") == level)
        if large is not None:  # written, as the counts, the small buckets and the last level all read it
            here = materialize(here.join(large.select(F.col("node").alias("parent")), "parent", "left_semi"), "split-buckets")
        here = here.select(F.explode("children").alias("node"), "m")
        buckets = materialize(here.groupBy("node").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "buckets")
        large = buckets.where(F.col("members") > BUCKET)
        few = materialize(here.join(buckets.where(F.col("members") <= BUCKET).select("node"), "node"), "small-buckets")
        found = few.select("node", F.col("m").alias("x")).join(few.select("node", F.col("m").alias("y")), "node").where(
            F.col("x.doc_id") < F.col("y.doc_id")).where(_alike(F.col("x"), F.col("y"), threshold)).select(
            F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        pairs = found if pairs is None else pairs.unionByName(found)
    members = here.join(large, "node").select("node", "members", "m.*")
    return pairs.distinct(), materialize(members, "large-buckets")


def apart(pairs: DataFrame, blocks: DataFrame, meetings: DataFrame) -> DataFrame:
    """The pairs (a, b) that no two meeting blocks hold."""
    placed = pairs.join(blocks.select(F.col("doc_id").alias("a"), F.col("block").alias("p")), "a", "left").join(
        blocks.select(F.col("doc_id").alias("b"), F.col("block").alias("q")), "b", "left")
    return placed.join(meetings, (F.least("p", "q") == F.col("block")) & (F.greatest("p", "q") == F.col("other"))
                       & F.col("p").isNotNull() & F.col("q").isNotNull(), "left_anti").select("a", "b")


def verified_links(docs: DataFrame, pairs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The pairs (a, b) whose exact similarity reaches the threshold. ``docs``: doc_id and text."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = materialize(docs.join(ids, "doc_id"), "texts-to-compare")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                kept = []
                for x, y in zip(shingle_sets(part["text_a"]), shingle_sets(part["text_b"])):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    kept.append(common >= threshold * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def connected_classes(links: DataFrame) -> DataFrame:
    """(doc_id, class_id) of every linked document; the class is the smallest id that links lead to.

    Each round takes the smallest label among the neighbours, and then the label of that label, so the
    number of rounds grows with the logarithm of the longest chain in most graphs.
    """
    ends = materialize(links.select(F.col("a").alias("doc_id"), F.col("b").alias("other")).union(links.select("b", "a")), "link-ends")
    labels = materialize(ends.groupBy("doc_id").agg(F.least(F.min("other"), "doc_id").alias("class_id")), "labels")
    while True:
        near = ends.join(labels.withColumnRenamed("doc_id", "other"), "other").groupBy("doc_id").agg(F.min("class_id").alias("near"))
        step = labels.join(near, "doc_id").select("doc_id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("next"))
        up = labels.select(F.col("doc_id").alias("next"), F.col("class_id").alias("up"))
        new = materialize(step.join(up, "next").select("doc_id", "old", F.least("next", "up").alias("class_id")), "labels")
        labels = new.select("doc_id", "class_id")
        if new.where("class_id != old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, class_id and n_links of every row of ``docs`` (doc_id, text).

    Documents joined by links, directly or over others, have one class_id, the smallest doc_id of them.
    ``n_links`` counts the other documents at the threshold or above. Texts of under five words are one shingle; null and empty texts have none, and are a class of their own. Rows without an id have a
    null class. Rows that repeat an id count as copies. Other columns are not read.
    """
    plain = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    profiles = materialize(_profiles(plain), "shingle-profiles")
    holders = materialize(
        profiles.groupBy("size", "digest").agg(F.min("doc_id").alias("holder"), F.count(F.lit(1)).alias("copies")), "set-holders")
    sets = profiles.join(holders.select(F.col("holder").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    pairs, members = candidate_pairs(sets, threshold)
    blocks = member_blocks(members)
    meetings = meeting_blocks(blocks)
    texts, counts = plain.dropDuplicates(["doc_id"]), holders.select("holder", "copies")
    links = materialize(
        verified_links(texts, materialize(apart(pairs, blocks, meetings), "candidate-pairs"), threshold), "near-links")
    within = materialize(
        block_links(texts.join(counts.withColumnRenamed("holder", "doc_id"), "doc_id"), blocks, meetings, threshold), "block-links")
    classes = connected_classes(links.union(within.where("other is not null").select("doc_id", "other")))
    ends = links.select(F.col("a").alias("holder"), F.col("b").alias("other")).union(links.select("b", "a"))
    linked = ends.join(counts.select(F.col("holder").alias("other"), "copies"), "other").select("holder", "copies").union(
        within.select("doc_id", "linked")).groupBy("holder").agg(F.sum("copies").alias("linked"))
    groups = materialize(
        holders.join(classes.withColumnRenamed("doc_id", "holder"), "holder", "left").join(linked, "holder", "left").select(
            "size", "digest", F.coalesce("class_id", "holder").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")), "near-classes")
    found = profiles.select("doc_id", "size", "digest").join(groups, ["size", "digest"]).select("doc_id", "class_id", "n_links")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(found.dropDuplicates(["doc_id"]), "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id of each class; all columns stay."""
    dropped = near_duplicates(docs).where("class_id != doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(dropped, F.col("row.doc_id") == F.col("dropped_id"), "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    prepare(spark)
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
