"""Link all documents whose sets of word n-grams have a given Jaccard similarity, exactly.

A document's n-grams are hashed into a few groups. The numbers of n-grams in
each group are its coordinates, and the sum of the smaller coordinates of two
documents bounds their overlap. Points are searched by an R-tree: its upper
level holds blocks of documents that agree in a finer group of n-grams, its
leaves are runs of a block in order of size with a bounding box each. Pairs of
boxes whose bound is too low are left out. The points of the others are compared
by their profiles, which are counts of many more groups, and the surviving pairs
are verified with the n-grams themselves.

No link is lost: a document is cut into more fine groups than n-grams by which
a similar one can differ, so similar documents have a whole group in common.
(One with too many empty groups is entered under single n-grams as well.)

Large groups of copies don't multiply. Equal sets are joined as one. Each set is
first compared with one other of its blocks, then with the first member of those
blocks that this has left in different components, then, in large blocks, with a
few chance neighbours; the tree is searched for pairs that are still apart. Blocks
that a common passage has made large are parted by rarer n-grams. Similar sets
share many groups, not only one, so a set is left out where it has too few in common
with others, and isn't looked up in its largest blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitscope.llm.components import connected_components, join_components
from splitscope.llm.shingles import distinct_per_text, list_column, mix, shingle_hashes, text_slices, word_hashes
from splitscope.session import discard, release_finished, reliable_checkpoint, work_path

COORDINATES = 16
PROFILE = 1024
LEAF = 32
NEIGHBOURS = 2
PAIR_ROWS = 256
HOT_BLOCK = 8 * LEAF
FILTER_BITS = 1 << 24  # of a hash filter in front of joins with texts, held by every executor
GRAM_SLOTS = 1 << 26  # of hashed n-grams, marked by how many sets hold them: 16 MB for every executor
_KEY_BITS = 40  # a chance agreement of keys only costs a comparison


def group_keys(grams: np.ndarray, mixed: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys of a document's fine groups, given its distinct n-grams in order and their mixed values.

    Two documents of a similarity of ``percent`` or more have a key in common. The number
    returned, 1 at least, is how many keys this one shares with any such document: each
    differing n-gram changes one group, and all others that aren't empty agree.
    """
    n = len(grams)
    differing = (100 - percent) * n // percent  # at most, from any similar document that isn't smaller
    smaller = (100 - percent) * -(-percent * n // 100) // percent
    keys, sparse, shared = [], False, n
    for bits in {int(differing).bit_length(), int(smaller).bit_length()}:
        groups = grams >> np.uint64(64 - bits) if bits else np.zeros(n, np.uint64)
        starts = np.concatenate([[0], np.flatnonzero(groups[1:] != groups[:-1]) + 1])
        keys.append(mix(np.add.reduceat(mixed, starts)))
        shared = min(shared, len(starts) - min(2**bits - 1, differing))
        sparse |= shared <= 0
    if sparse:
        keys.append(mixed[:n - -(-percent * n // 100) + 1])
    return np.unique(np.concatenate(keys) >> np.uint64(64 - _KEY_BITS)), max(int(shared), 1)


def document_points(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, set_hash, counts, keys, shared`` of every document, in one pass over the texts."""
    source = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a set's keys are needed once
        for batch in batches:
            for at, texts in text_slices(batch.column(2)):
                grams, offsets = distinct_per_text(*shingle_hashes(*word_hashes(texts), size))
                mixed = mix(grams)
                hashes = np.zeros(len(texts), np.uint64)
                counts = np.zeros((len(texts), COORDINATES), np.int32)
                keys, shared = [], np.zeros(len(texts), np.int32)
                for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    own = np.zeros(0, np.uint64)
                    if b > a:
                        hashes[row] = mix(np.sum(mixed[a:b] * (mixed[a:b] | np.uint64(1)), keepdims=True))[0]
                        counts[row] = np.bincount((grams[a:b] % np.uint64(COORDINATES)).astype(np.int64), minlength=COORDINATES)
                        if (found := int(hashes[row])) not in seen:
                            seen.add(found)
                            own, shared[row] = group_keys(grams[a:b], mixed[a:b], percent)
                    keys.append(own)
                key_offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(at, len(texts)) for c in batch.columns[:2]], pa.array(np.diff(offsets), pa.int64()),
                     pa.array(hashes.view(np.int64)),
                     list_column(counts.ravel(), np.arange(len(texts) + 1) * COORDINATES, pa.int32()),
                     list_column(np.concatenate(keys), key_offsets, pa.int64()), pa.array(shared)],
                    names=["doc_id", "text_hash", "n_shingles", "set_hash", "counts", "keys", "shared"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(points, f"doc_id {kind}, text_hash long, n_shingles long, set_hash long, counts array<int>, "
                                     "keys array<long>, shared int")


def maybe_wanted(rows: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    """The rows without most of those whose ``column`` has a hash that ``hashes`` (column ``hash``) lacks.

    Used before rows with texts are shuffled. The filter has ``FILTER_BITS`` bits, at
    most ``FILTER_BITS / 64`` rows, however many hashes there are.
    """
    slot = f"pmod({{}}, {FILTER_BITS}L)"
    word, bit = (f"{slot} div 64", f"cast({slot} % 64 as int)")
    words = hashes.groupBy(F.expr(word.format("hash")).alias("_word")).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit.format('hash')}))").alias("_bits"))
    own = f"xxhash64({column})"
    found = rows.join(F.broadcast(words), F.expr(word.format(own)) == F.col("_word"))
    return found.where(F.expr(f"getbit(_bits, {bit.format(own)}) = 1")).drop("_word", "_bits")


def pack_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, packed``: every text compressed, which more than halves what the joins have to move."""
    source = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            packed = pa.array([packer.compress(text or b"") for text in batch.column(2).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], packed], names=["doc_id", "text_hash", "packed"])

    return source.mapInArrow(pack, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text_hash long, packed binary")


def gram_sets(packed: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct n-grams of each compressed text."""
    packer = zstandard.ZstdDecompressor()
    texts = pa.array([packer.decompress(t).decode() for t in packed.to_pylist()], pa.string())
    return [grams[a:b] for _, part in text_slices(texts)
            for grams, offsets in [distinct_per_text(*shingle_hashes(*word_hashes(part), size))]
            for a, b in zip(offsets[:-1], offsets[1:])]


def add_profiles(texts: DataFrame, size: int) -> DataFrame:
    """Add to rows ``node, text`` (packed) the compressed counts of ``PROFILE`` groups of n-grams."""
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for whole in batches:
            for at in range(0, len(whole), PAIR_ROWS):
                batch = whole.slice(at, PAIR_ROWS)
                counts = [np.bincount((grams % np.uint64(PROFILE)).astype(np.int64), minlength=PROFILE)
                          for grams in gram_sets(batch.column(1), size)]
                packed = [packer.compress(c.astype(np.min_scalar_type(c.max())).tobytes()) for c in counts]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(packed, pa.binary())],
                                                 names=["node", "text", "profile"])

    return texts.select("node", "text").mapInArrow(profiles, "node long, text binary, profile binary")


def read_profile(packed: bytes, packer: zstandard.ZstdDecompressor) -> np.ndarray:
    """The counts of a compressed profile, which is stored in the narrowest type that holds them."""
    raw = packer.decompress(packed)
    return np.frombuffer(raw, f"u{len(raw) // PROFILE}").astype(np.uint32)


def pairs_in_reach(leaves: DataFrame, percent: int) -> DataFrame:
    """``a, b``: pairs of sets in different components whose profiles allow the similarity.

    Each row of ``leaves`` holds two short lists ``a, b`` of ``node, component, size, profile``.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdDecompressor()
        for batch in batches:
            found = []
            for at in range(0, len(batch), LEAF):
                for row in batch.slice(at, LEAF).to_pylist():
                    (a, a_counts), (b, b_counts) = (
                        (np.array([[s["node"], s["component"], s["size"]] for s in row[side]]),
                         np.stack([read_profile(s["profile"], packer) for s in row[side]])) for side in "ab")
                    for one, counts in zip(a, a_counts):
                        bound = np.minimum(counts, b_counts).sum(axis=1, dtype=np.int64)
                        near = (one[1] != b[:, 1]) & ((100 + percent) * bound >= percent * (one[2] + b[:, 2]))
                        found.append(np.stack([np.minimum(one[0], b[near, 0]), np.maximum(one[0], b[near, 0])]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], names=["a", "b"])

    return leaves.select("a", "b").mapInArrow(compare, "a long, b long")


def similar_pairs(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b`` of those rows ``a, b, a_text, b_text`` (packed) whose n-grams are similar enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), PAIR_ROWS):
                batch = whole.slice(at, PAIR_ROWS)
                linked = [(100 + percent) * len(np.intersect1d(x, y, assume_unique=True)) >= percent * (len(x) + len(y))
                          for x, y in zip(gram_sets(batch.column(2), size), gram_sets(batch.column(3), size))]
                yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(similar, "a long, b long")


def _may_overlap(a: str, b: str, a_size: str, b_size: str, percent: int) -> Column:
    """Whether summed coordinate minima of two points, or boxes with their smallest sizes, allow the similarity."""
    bound = reduce(lambda x, y: x + y, [F.least(F.col(a)[i], F.col(b)[i]) for i in range(COORDINATES)])
    return (100 + percent) * bound >= percent * (F.col(a_size) + F.col(b_size))


class SimilarityJoin:
    """Finds and verifies links between the distinct n-gram sets of ``docs``, each named by one row number."""

    def __init__(self, docs: DataFrame, size: int, percent: int):
        self.docs, self.size, self.percent = docs, size, percent
        points = document_points(docs, size, percent).withColumn("row", F.monotonically_increasing_id())
        path = work_path(docs.sparkSession, "similar-points")
        points.write.option("compression", "zstd").parquet(path)
        self.points = docs.sparkSession.read.parquet(path)
        sets = self.points.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(
            F.min("row").alias("node"), F.min_by("counts", "row").alias("counts"),
            F.min_by(F.struct("doc_id", "text_hash"), "row").alias("source"), F.max("shared").alias("shared"))
        self.sets = reliable_checkpoint(sets)
        self.members = self.points.join(self.sets.select("set_hash", "n_shingles", "node"), ["set_hash", "n_shingles"],
                                        "left").select("row", "doc_id", "n_shingles", "node")

    def blocks(self) -> DataFrame:
        """``key, first, node``: for each key of several sets, its first set and each of the others."""
        keys = self.points.select("row", F.explode("keys").alias("key"))
        # One pass over the keys moves half as much as an aggregate that is joined back.
        first = F.first("row").over(Window.partitionBy("key").orderBy("row"))
        rows = keys.select("key", "row", first.alias("first")).where("row <> first")
        nodes = self.members.where("node IS NOT NULL").select("row", "node")
        return (rows.join(nodes, "row").select("key", "node", F.col("first").alias("row"))
                .join(nodes.withColumnRenamed("node", "first"), "row").where("node <> first").select("key", "first", "node"))

    def texts_of(self, nodes: DataFrame) -> DataFrame:
        """``node, text, profile`` of some sets, stored so that the documents are searched for them once."""
        wanted = nodes.distinct().join(self.sets, "node").select("node", "source.doc_id", "source.text_hash")
        wanted = reliable_checkpoint(wanted)
        packed = pack_texts(maybe_wanted(self.docs.select("doc_id", "text"), "text", wanted.select(F.col("text_hash").alias("hash"))))
        found = packed.join(wanted, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])
        self.texts_path = work_path(self.docs.sparkSession, "similar-texts")
        add_profiles(found.withColumnRenamed("packed", "text"), self.size).write.parquet(self.texts_path)
        return self.docs.sparkSession.read.parquet(self.texts_path)

    def compare(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Of distinct pairs ``a, b`` of sets, those that are similar enough: by coordinates, profiles, then n-grams."""
        sizes = self.sets.select(F.col("node"), F.col("n_shingles").alias("size"), "counts")
        pairs = (pairs.join(sizes.toDF("a", "a_size", "a_counts"), "a").join(sizes.toDF("b", "b_size", "b_counts"), "b")
                 .where(_may_overlap("a_counts", "b_counts", "a_size", "b_size", self.percent)))
        for side in "ab":
            pairs = pairs.drop(f"{side}_counts").join(texts.select(F.col("node").alias(side), F.col("profile").alias(f"{side}_profile")), side)
        single = [F.array(F.struct(F.col(side).alias("node"), F.col(side).alias("component"), F.col(f"{side}_size").alias("size"),
                                   F.col(f"{side}_profile").alias("profile"))).alias(side) for side in "ab"]
        return self.verify(pairs_in_reach(pairs.select(*single), self.percent), texts)

    def verify(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Of distinct pairs ``a, b`` of sets, those whose n-grams are similar enough."""
        pairs = reliable_checkpoint(pairs)
        release_finished(pairs.sparkSession)
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).select(F.xxhash64("node").alias("hash"))
        texts = maybe_wanted(texts.select("node", "text"), "node", wanted)
        both = pairs.join(texts.toDF("b", "b_text"), "b").join(texts.toDF("a", "a_text"), "a")
        return reliable_checkpoint(similar_pairs(both, self.size, self.percent))

    def search_leaves(self, blocks: DataFrame, texts: DataFrame) -> DataFrame:
        """Pairs of a block's sets in different components that the R-tree's bounds let through.

        ``blocks`` hold ``key, node, component``.
        """
        sizes = self.sets.select("node", F.col("n_shingles").alias("size"), "counts")
        # Sets of one level differ in size by less than similar ones may, so levels further apart than one can't match.
        level = F.floor(F.log(F.col("size").cast("double")) / math.log(100 / self.percent)) if self.percent < 100 else F.col("size")
        part = F.pmod(F.xxhash64("node"), F.ceil(F.col("sets") / LEAF))
        points = reliable_checkpoint(blocks.join(sizes, "node").withColumn("leaf", level * 2**32 + part).drop("sets"))
        boxes = points.groupBy("key", "leaf").agg(
            F.min("size").alias("size"), F.max("size").alias("largest"), F.min("component").alias("low"),
            F.max("component").alias("high"), F.array(*[F.max(F.col("counts")[i]) for i in range(COORDINATES)]).alias("counts"))
        a, b = (boxes.select("key", *[F.col(c).alias(f"{side}_{c}") for c in boxes.columns if c != "key"]) for side in "ab")
        near = a.join(b, "key").where(
            (F.col("a_leaf") <= F.col("b_leaf")) & (100 * F.col("a_largest") >= self.percent * F.col("b_size"))
            & ~((F.col("a_low") == F.col("b_high")) & (F.col("a_high") == F.col("b_low")))
            & _may_overlap("a_counts", "b_counts", "a_size", "b_size", self.percent)).select("key", "a_leaf", "b_leaf")
        leaves = points.join(texts.select("node", "profile"), "node").groupBy("key", "leaf").agg(
            F.collect_list(F.struct("node", "component", "size", "profile")).alias("sets"))  # at most LEAF of them
        first, second = leaves.toDF("key", "a_leaf", "a"), leaves.toDF("key", "b_leaf", "b")
        within = near.where("a_leaf = b_leaf").join(first, ["key", "a_leaf"]).select("a", F.col("a").alias("b"))
        across = near.where("a_leaf < b_leaf").join(first, ["key", "a_leaf"]).join(second, ["key", "b_leaf"]).select("a", "b")
        return pairs_in_reach(within.unionAll(across), self.percent).distinct()

    def rare_grams(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """``key, node``: for sets of large blocks, n-grams by which similar ones still meet, but others rarely do.

        Large blocks come from passages that unrelated documents share. In any order
        of n-grams that is the same for all sets, similar sets agree in one of the
        first few. The order used here has n-grams of many sets last, and those of a
        single set first, which make no key as no other set has them.
        """
        texts = maybe_wanted(texts.select("node", "text"), "node", nodes.select(F.xxhash64("node").alias("hash")))
        texts = reliable_checkpoint(texts.join(nodes, "node", "left_semi"))
        size, percent, slots = self.size, self.percent, np.uint64(GRAM_SLOTS)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, len(whole), PAIR_ROWS):
                    grams = gram_sets(whole.column(0).slice(at, PAIR_ROWS), size)
                    found, sets = np.unique(np.concatenate(grams) % slots, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(sets, pa.int64())], names=["slot", "sets"])

        held = texts.select("text").mapInArrow(count, "slot long, sets long").groupBy("slot").agg(F.sum("sets").alias("sets"))
        bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
        words = held.where("sets > 1").groupBy(F.expr("slot div 64").alias("word")).agg(
            F.bit_or(bit).alias("several"), F.coalesce(F.bit_or(F.when(F.col("sets") > LEAF, bit)), F.lit(0).cast("long")).alias("many")).toArrow()
        marks = np.zeros((2, GRAM_SLOTS // 64), np.int64)
        marks[:, words["word"].to_numpy()] = [words["several"].to_numpy(), words["many"].to_numpy()]
        marks = texts.sparkSession.sparkContext.broadcast(marks.view(np.uint8))

        def rarest_of(grams: np.ndarray) -> np.ndarray:
            slot = (grams % slots).astype(np.int64)
            holders = (marks.value[:, slot >> 3] >> (slot & 7).astype(np.uint8) & 1).sum(axis=0)  # 0: one set, 1: several, 2: many
            first = np.argsort(holders, kind="stable")[:len(grams) - -(-percent * len(grams) // 100) + 1]
            return grams[first[holders[first] > 0]]

        def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, len(whole), PAIR_ROWS):
                    batch = whole.slice(at, PAIR_ROWS)
                    keys = [rarest_of(grams) for grams in gram_sets(batch.column(1), size)]
                    owners = np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(owners)], names=["key", "node"])

        return reliable_checkpoint(texts.mapInArrow(rarest, "key long, node long"))

    def able_to_match(self, members: DataFrame) -> DataFrame:
        """``key, node`` of sets that are in as many blocks as they share with any similar set; others have none."""
        held = members.groupBy("node").agg(F.count(F.lit(1)).alias("held"))
        return members.join(held.join(self.sets.select("node", "shared"), "node").where("held >= shared").select("node"), "node", "left_semi")

    def smallest_blocks(self, blocks: DataFrame) -> DataFrame:
        """``key, node``: each set's blocks, without the largest that it needn't be compared in.

        Similar sets share a stated number of blocks, so they still meet if each leaves
        out one less than that, in an order that is the same for all.
        """
        own = Window.partitionBy("node")
        ranked = blocks.select("key", "node", F.row_number().over(own.orderBy("sets", "key")).alias("place"), F.count(F.lit(1)).over(own).alias("held"))
        return ranked.join(self.sets.select("node", "shared"), "node").where("place <= held - shared + 1").select("key", "node")

    def neighbours(self, blocks: DataFrame) -> DataFrame:
        """Pairs in different components from small chance groups of a block: the first and the last of each group."""
        rounds = F.explode(F.array(*map(F.lit, range(NEIGHBOURS))))
        rows = blocks.select("key", rounds.alias("round"), F.struct("node", "component").alias("set"), "sets")
        group = F.pmod(F.xxhash64("round", "set.node"), F.ceil(F.col("sets") / 3))
        ends = rows.groupBy("key", "round", group.alias("group")).agg(F.min("set").alias("a"), F.max("set").alias("b"))
        return ends.where("a.component <> b.component").select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()

    def components(self) -> DataFrame:
        """``node, component`` of all sets that have links."""
        blocks = reliable_checkpoint(self.blocks())
        members = blocks.select("key", "node").unionAll(blocks.select("key", F.col("first").alias("node"))).distinct()
        members = reliable_checkpoint(self.able_to_match(members))
        release_finished(blocks.sparkSession)
        del blocks
        texts = self.texts_of(members.select("node"))
        release_finished(members.sparkSession)

        first = F.min("node").over(Window.partitionBy("key"))
        pairs = reliable_checkpoint(members.select(first.alias("a"), F.col("node").alias("b")).where("a <> b").distinct())
        nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
        found = connected_components(self.compare(nearest, texts))

        apart = (pairs.join(nearest, ["a", "b"], "left_anti").join(found.toDF("a", "a_component"), "a", "left")
                 .join(found.toDF("b", "b_component"), "b", "left")
                 .where(F.coalesce("a_component", "a") != F.coalesce("b_component", "b")))
        found = join_components(found, self.compare(apart.select("a", "b"), texts))

        large = self.split_blocks(members, found, LEAF)
        found = join_components(found, self.compare(self.neighbours(large).join(pairs, ["a", "b"], "left_anti"), texts))

        split = self.smallest_blocks(self.split_blocks(members, found, 2))
        split = reliable_checkpoint(self.split_blocks(split, found, 1))
        hot = reliable_checkpoint(split.where(F.col("sets") > HOT_BLOCK).select("node").distinct())
        split = split.where(F.col("sets") <= HOT_BLOCK)
        if not hot.isEmpty():
            split = split.unionByName(self.split_blocks(self.rare_grams(hot, texts), found, 1))
        others = self.search_leaves(split, texts).join(pairs, ["a", "b"], "left_anti")
        found = join_components(found, self.verify(others, texts))
        discard(self.docs.sparkSession, self.texts_path)
        return found

    @staticmethod
    def split_blocks(members: DataFrame, found: DataFrame, above: int) -> DataFrame:
        """``key, node, component, sets`` of blocks of ``sets`` > ``above`` sets that lie in several components."""
        members = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        split = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.count(F.lit(1)).alias("sets")).where(f"low <> high AND sets > {above}").select("key", "sets")
        return members.join(split, "key")


def link_similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents are linked if their sets of distinct runs of ``size`` words (A-Z
    folded) have a Jaccard similarity of ``percent`` or more; a component is named by
    its smallest ``doc_id``. A text with fewer words is one run. Texts without words
    have size 0 and link with nothing; neither do rows without an id, whose
    ``component_id`` is null. Repeated rows stay.
    """
    join = SimilarityJoin(docs.where("doc_id IS NOT NULL"), size, percent)
    members = join.members.join(join.components(), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = members.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = members.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    nameless = document_points(docs.where("doc_id IS NULL"), size, percent)
    return linked.unionByName(nameless.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def keep_one_of_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those similar to one with a smaller id; columns stay as they are.

    Of rows that share an id, none or all stay.
    """
    firsts = (link_similar_documents(docs, size, percent).where("doc_id <=> component_id")
              .select(F.col("doc_id").alias("_kept")).distinct())
    return docs.join(firsts, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
