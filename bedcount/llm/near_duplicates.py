"""Near-duplicate documents by MinHash.

Every document becomes the set of its word shingles.  Many universal hash
functions each keep the smallest value over the set; equal minima estimate how
much two sets overlap.  The work then narrows step by step:

1. Documents with equal sets collapse to one.
2. Minima are hashed in bands.  Only sets that agree in a whole band meet, and
   they meet as sketches, two bits of each minimum: first each with one set of
   its band, then those still apart with the others.  Sets whose sketches agree
   enough form clusters.
3. Inside a cluster, links are confirmed on the full sets: first within blocks
   and with one common block, then between what is still apart and the others.
4. Connected components of the confirmed links are the groups.

A group of copies thus costs work in proportion to its size, and texts that
merely share a template never reach the full comparison.  Sets are compared
block by block, so a task's memory is bounded, and only links that connect
something new leave a task.  No bucket or cluster is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.llm.tables import RunFolder, connected_components, read_table, sorted_groups
from bedcount.llm.textblocks import WordTable, blocks, mix, window_hashes

EVEN_BITS = 0x5555555555555555


@dataclass(frozen=True)
class MinHash:
    """Shingle size, similarity and banding.

    With 40 bands of 8 minima, two sets of similarity 0.85 share no band with a
    probability of 3 in a million; at 0.8, 6 in 10,000.  ``block`` is how many
    full sets of a cluster are compared at once.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 8
    block: int = 1024

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash functions ``factor * x + offset`` modulo 2**32; odd factors make them one-to-one."""
        rng = np.random.default_rng(20_11)
        return (rng.integers(0, 1 << 31, self.size, np.uint32) * np.uint32(2) + np.uint32(1),
                rng.integers(0, 1 << 32, self.size, np.uint32))

    def least_agreement(self) -> int:
        """Equal minima that a pair at the threshold has but once in 100,000 cases."""
        share = self.percent / 100
        return int(self.size * share - 4.3 * (self.size * share * (1 - share)) ** 0.5)

    def most_differences(self) -> int:
        """Minima whose two bits differ: a pair at the threshold has more but once in three million cases."""
        share = (1 - self.percent / 100) * 3 / 4
        return int(self.size * share + 5 * (self.size * share * (1 - share)) ** 0.5)


class ShingleSets:
    """Distinct shingle hashes of each text of a block, sorted, one text after the other.

    A text with fewer words than a shingle has one shingle, its whole sequence
    of words; a text without words has none.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = WordTable(texts, lower=True)
        hashes, count = words.hashes(), words.count
        each = np.where(count >= size, count - size + 1, np.minimum(count, 1))
        end = np.cumsum(each)
        start = end - each
        position = np.arange(each.sum()) + np.repeat(words.first[:-1] - start, each)
        windows = np.concatenate([window_hashes(hashes, size), np.zeros(size, np.uint64)])
        values = windows[np.minimum(position, len(windows) - 1)]
        for row in np.flatnonzero((count > 0) & (count < size)):
            whole = hashes[words.first[row]:words.first[row + 1]]
            values[start[row]] = window_hashes(whole, len(whole))[0] ^ np.uint64(len(whole))
        for a, b in zip(start.tolist(), end.tolist()):
            values[a:b].sort()
        fresh = np.ones(len(values), bool)
        fresh[1:] = values[1:] != values[:-1]
        fresh[start[each > 0]] = True
        self.values = values[fresh]
        self.edges = np.concatenate([[0], np.cumsum(fresh)])[np.concatenate([start, end[-1:]])]
        self.count = np.diff(self.edges)
        self.filled = np.flatnonzero(self.count)

    def fingerprints(self) -> np.ndarray:
        """One 64-bit number per set that has members: equal sets, equal numbers."""
        if not len(self.filled):
            return np.zeros(0, np.int64)
        return mix(np.add.reduceat(mix(self.values), self.edges[self.filled])).view(np.int64)

    def minima(self, settings: MinHash) -> np.ndarray:
        """The minima of each set that has members, a row per hash function."""
        out = np.empty((settings.size, len(self.filled)), np.uint32)
        if len(self.filled):
            keys = (self.values >> np.uint64(32)).astype(np.uint32)
            for k, (factor, offset) in enumerate(zip(*settings.factors())):
                out[k] = np.minimum.reduceat(keys * factor + offset, self.edges[self.filled])
        return out


def _lists(flat: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(flat))


def sketches(minima: np.ndarray) -> np.ndarray:
    """The two lowest bits of each minimum, 32 minima to a number; a row per set."""
    size, n = minima.shape
    words = -(-size // 32)
    bits = np.zeros((words * 32, n), np.uint64)
    bits[:size] = minima & 3
    places = np.arange(0, 64, 2, dtype=np.uint64)[None, :, None]
    return np.bitwise_or.reduce(bits.reshape(words, 32, n) << places, axis=1).T


def _signatures(settings: MinHash):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = ShingleSets(block.column("text"), settings.shingle_words)
            minima = sets.minima(settings).astype(np.uint64)
            bands = np.empty((len(sets.filled), settings.bands), np.uint64)
            for b in range(settings.bands):
                h = np.full(len(sets.filled), b + 1, np.uint64)
                for row in minima[b * settings.rows:(b + 1) * settings.rows]:
                    h = mix(h * np.uint64(0x9E3779B97F4A7C15) + row)
                bands[:, b] = h
            fingerprint = np.zeros(block.num_rows, np.int64)
            fingerprint[sets.filled] = sets.fingerprints()
            sketch = sketches(minima)
            edges, parts = (np.concatenate([[0], np.cumsum((sets.count > 0) * each)])
                            for each in (settings.bands, sketch.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sets.count), pa.array(fingerprint, mask=sets.count == 0),
                 _lists(bands.view(np.int64).ravel(), edges), _lists(sketch.ravel().view(np.int64), parts)],
                ["doc_id", "n_shingles", "set_id", "bands", "sketch"])
    return run


def _full_sets(settings: MinHash):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = ShingleSets(block.column("text"), settings.shingle_words)
            found = np.zeros(block.num_rows, np.int64)
            found[sets.filled] = sets.fingerprints()
            # Rows that repeat a doc_id meet each other's members; each keeps its own.
            own = np.flatnonzero((found == block.column("set_id").to_numpy()) & (sets.count > 0))
            signature = sets.minima(settings).astype(np.uint8).T[np.searchsorted(sets.filled, own)]
            members = [sets.values[sets.edges[i]:sets.edges[i + 1]].tobytes() for i in own]
            chosen = block.select(["cluster", "meetings", "set_id"]).take(pa.array(own))
            yield pa.RecordBatch.from_arrays(
                [*chosen.columns, pa.array([s.tobytes() for s in signature], pa.binary()), pa.array(members, pa.binary())],
                ["cluster", "meetings", "set_id", "signature", "members"])
    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two of the sets share."""
    n = len(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.zeros((n, n), np.float32)
    common = np.flatnonzero(count > 32)
    place = np.full(len(count), -1)
    place[common] = np.arange(len(common))
    at = place[column]
    for low in range(0, len(common), 2048):
        part = (at >= low) & (at < low + 2048)
        dense = np.zeros((n, min(2048, len(common) - low)), np.float32)
        dense[row[part], at[part] - low] = 1
        shared += dense @ dense.T
    # Rarer members: the rows that hold one, paired at each distance in its list.
    rare = np.flatnonzero((count[column] > 1) & (at < 0))
    rare = rare[np.argsort(column[rare], kind="stable")]
    for gap in range(1, 32):
        a, b = rare[:-gap], rare[gap:]
        same = column[a] == column[b]
        if not same.any():
            break
        pairs = np.bincount(row[a[same]] * n + row[b[same]], minlength=n * n).reshape(n, n)
        shared += pairs + pairs.T
    return shared


def linked(sets: list[np.ndarray], signatures: np.ndarray, settings: MinHash) -> np.ndarray:
    """For each set, the number of the first set in its group of links within this block."""
    n = len(sets)
    agree = np.zeros((n, n), np.uint16)
    for column in signatures.T:
        agree += column[:, None] == column[None, :]
    likely = agree >= settings.least_agreement()
    np.fill_diagonal(likely, False)
    label, rows = np.arange(n), np.flatnonzero(likely.any(1))
    if not len(rows):
        return label
    size = np.array([len(sets[i]) for i in rows], np.float64)
    both = overlaps([sets[i] for i in rows]).astype(np.float64)
    link = likely[np.ix_(rows, rows)] & (100 * both >= settings.percent * (size[:, None] + size[None, :] - both))
    np.fill_diagonal(link, True)
    own, before = np.arange(len(rows)), None
    while before is None or (own != before).any():
        before = own
        own = np.where(link, own[None, :], len(rows)).min(1)
        own = own[own]
    label[rows] = rows[own]
    return label


def _links(settings: MinHash):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["cluster", "meeting"]):
            ids, first = np.unique(group.column("set_id").to_numpy(), return_index=True)
            if len(ids) < 2:
                continue
            group = group.take(pa.array(first))
            sets = [np.frombuffer(s, np.uint64) for s in group.column("members").to_pylist()]
            signatures = np.array([np.frombuffer(s, np.uint8) for s in group.column("signature").to_pylist()])
            label = linked(sets, signatures, settings)
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], ["a", "b"])
    return run


def joining(sketch: np.ndarray, label: np.ndarray, apart: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Pairs of labels that near sketches join, no more than connect them; each ``apart`` row meets every row."""
    own, found = label.copy(), []
    for low in range(0, len(apart), 256):
        rows = apart[low:low + 256]
        differ = np.zeros((len(rows), len(label)), np.uint16)
        for word in sketch.T:
            x = word[rows, None] ^ word[None, :]
            differ += np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(EVEN_BITS))
        near = differ <= most
        for i in np.flatnonzero((near & (own[rows, None] != own[None, :])).any(1)):
            row = rows[i]
            for other in np.unique(own[near[i]]):
                if other != own[row]:
                    found.append((int(own[row]), int(other)))
                    own[own == other] = own[row]
    return found


def _near_sketches(settings: MinHash):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["cluster", "meeting"]):
            sketch = np.array(group.column("sketch").to_pylist(), np.int64).view(np.uint64)
            apart = np.flatnonzero(group.column("apart").to_pylist())
            found = joining(sketch, group.column("label").to_numpy(), apart, settings.most_differences())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])
    return run


def _differences(a: str, b: str, settings: MinHash) -> Column:
    """How many minima differ between two sketches."""
    total = F.lit(0)
    for k in range(-(-settings.size // 32)):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        total += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(EVEN_BITS)))
    return total


def _meet_the_rest(run: RunFolder, members: DataFrame, name: str, block: int) -> DataFrame:
    """Add ``meetings``: numbers such that each member ``apart`` shares one with every member of its cluster.

    A meeting has at most about ``2 * block`` members.  Clusters with nobody apart, or one member, are left out.
    """
    counts = run.store(members.groupBy("cluster").agg(
        F.count("*").alias("n"), F.ceil(F.count("*") / block).alias("blocks"),
        F.ceil(F.count_if("apart") / block).alias("blocks_apart")).where("n > 1 and blocks_apart > 0"), name)
    return members.join(counts, "cluster").withColumn("meetings", F.expr("""array_distinct(concat(
        transform(sequence(0L, blocks_apart - 1), i -> i * blocks + pmod(xxhash64(set_id), blocks)),
        if(apart, transform(sequence(0L, blocks - 1), j -> pmod(xxhash64(set_id, 1), blocks_apart) * blocks + j),
           cast(array() as array<bigint>))))""")).drop("n", "blocks", "blocks_apart")


def likely_clusters(run: RunFolder, sets: DataFrame, settings: MinHash) -> DataFrame:
    """Clusters of sets that share a band and have near sketches: ``node`` and ``component``, as connected components."""
    buckets = sets.select("set_id", F.explode("bands").alias("band"))
    centres = run.store(buckets.groupBy("band").agg(F.min("set_id").alias("centre"), F.max("set_id").alias("last"))
                        .where("centre <> last").drop("last"), "centres")
    met = run.store(buckets.join(centres, "band"), "buckets")
    sketch = sets.select("set_id", "sketch")
    stars = met.where("set_id <> centre").select("set_id", "centre").distinct().join(sketch, "set_id").join(
        sketch.toDF("centre", "centre_sketch"), "centre")
    near = connected_components(stars.where(
        _differences("sketch", "centre_sketch", settings) <= settings.most_differences()).select(
        F.col("set_id").alias("a"), F.col("centre").alias("b")))

    labelled = met.join(near.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        F.col("band").alias("cluster"), "set_id", "centre", F.coalesce("component", "set_id").alias("label"))
    mixed = run.store(labelled.groupBy("cluster").agg(
        F.min_by("label", "set_id").alias("main"), F.min("label").alias("low"), F.max("label").alias("high"),
        F.count("*").alias("n")).where("low <> high and n > 2").select("cluster", "main"), "mixed")
    rest = run.store(labelled.where("set_id <> centre").join(mixed, "cluster").select(
        "cluster", "set_id", "label", (F.col("label") != F.col("main")).alias("apart")), "mixed_buckets")
    meetings = _meet_the_rest(run, rest, "mixed_sizes", 4 * settings.block).join(sketch, "set_id").select(
        "cluster", F.explode("meetings").alias("meeting"), "label", "apart", "sketch")
    more = meetings.repartition("cluster", "meeting").sortWithinPartitions("cluster", "meeting").mapInArrow(
        _near_sketches(settings), "a long, b long")
    return connected_components(near.toDF("a", "b").union(more))


def _likely_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The documents of ``members`` and few others, so that a join with ``members`` need not shuffle all texts.

    Each member_id sets one of 2**25 bits, which is at most 4 MB to broadcast, whatever the number of members.
    """
    def place(name: str) -> list[Column]:
        h = F.xxhash64(name)
        return [F.pmod(h, F.lit(1024)).alias("part"), F.pmod(F.shiftright(h, 10), F.lit(1 << 15)).alias("bit")]

    bits = members.select(*place("member_id")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.expr("cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int)")
    return docs.select("*", *place("doc_id")).join(F.broadcast(bits), "part").where(
        F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(docs.columns)


def _confirmed(docs: DataFrame, members: DataFrame, settings: MinHash) -> DataFrame:
    """Links between members that share a meeting, from the full sets of their texts."""
    full = _likely_members(docs, members).join(members, F.col("doc_id").eqNullSafe(F.col("member_id"))).select(
        "text", "cluster", "meetings", "set_id").mapInArrow(
        _full_sets(settings), "cluster long, meetings array<long>, set_id long, signature binary, members binary")
    return full.select("cluster", F.explode("meetings").alias("meeting"), "set_id", "signature", "members").repartition(
        "cluster", "meeting").sortWithinPartitions("cluster", "meeting").mapInArrow(_links(settings), "a long, b long")


def confirmed_groups(run: RunFolder, docs: DataFrame, sets: DataFrame, clusters: DataFrame, settings: MinHash) -> DataFrame:
    """Connected components of the links inside ``clusters``: ``node`` and ``component``."""
    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("set_id", "cluster")
    sizes = run.store(clusters.groupBy("cluster").agg(F.ceil(F.count("*") / settings.block).alias("blocks")), "sizes")
    members = run.store(clusters.join(sizes, "cluster").join(sets.select("set_id", "member_id"), "set_id").withColumn(
        "block", F.expr("pmod(xxhash64(set_id), blocks)")), "members")
    # Block 0 meets each other block, whose members also meet each other.
    groups = connected_components(_confirmed(docs, members.withColumn("meetings", F.expr(
        "if(block = 0, sequence(1L, greatest(blocks - 1, 1L)), array(block))")), settings))

    large = members.where("blocks > 2").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "label", F.coalesce("component", "set_id"))
    main = run.store(large.groupBy("cluster", "label").count().groupBy("cluster").agg(
        F.max_by("label", F.struct("count", "label")).alias("main")), "main_groups")
    rest = large.where("block > 0").join(main, "cluster").select(
        "cluster", "set_id", "member_id", (F.col("label") != F.col("main")).alias("apart"))
    rest = run.store(_meet_the_rest(run, rest, "rest_sizes", settings.block), "rest")
    if rest.isEmpty():
        return groups
    return connected_components(groups.toDF("a", "b").union(_confirmed(docs, rest, settings)))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Group the documents whose shingle sets overlap by ``settings.percent`` per cent or more.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns a row per
    input row: ``doc_id``, ``n_shingles`` (size of the set), ``component_id``
    (the smallest doc_id that links reach, its own included) and ``kept``
    (whether that is its own).  A null or blank text has an empty set and links
    to nothing.  A row without a doc_id takes part like any other; alone, its
    component is null and it is kept.  Rows that repeat a doc_id are separate
    texts under one id.  An empty table gives an empty result.
    """
    run = RunFolder(spark, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = run.store(docs.mapInArrow(
        _signatures(settings), "doc_id long, n_shingles long, set_id long, bands array<long>, sketch array<long>"),
        "signatures")
    sets = run.store(signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("member_id"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")), "sets")
    groups = confirmed_groups(run, docs, sets, likely_clusters(run, sets, settings), settings).withColumnRenamed("node", "set_id")
    labelled = signed.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    labelled = run.store(labelled, "labelled")
    # Stored, so that Spark can split a large group when it joins them.
    smallest = run.store(labelled.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("component_id")), "smallest")
    component = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word shingles."""
    return near_duplicate_groups(spark, read_table(spark, data_dir, "documents"),
                                 MinHash(shingle_words=3, percent=85))
