"""Near-duplicate groups of documents by circulant MinHash.

Every document becomes the set of its word shingles. Its signature comes
from two permutations of the 64-bit numbers only: the first scatters the
shingles, the second is shifted by one place more for each coordinate, and
a coordinate is the smallest image of the set. Coordinates are joined to
bands; documents that share a band are candidates, and a link counts only
if the full sets are similar enough.

A bucket of a band may hold any share of all documents, so its pairs are
never listed as a whole. Equal sets are one node from the start. A node is
first compared with the bucket head that it meets most often. Buckets that
still hold several components then draw new heads, round after round as long
as these link enough, and only nodes of other components are compared with
them. Where several are left after that, all pairs between components are
compared, block by block inside the tasks. Pairs that are connected already
can't change a component, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from boundshift.llm.shingles import WORD, mix, shingle_fingerprints, text_slices
from boundshift.session import written

# 32 bands of 5 coordinates: two documents at a similarity of 0.8 share a
# band with a chance of 1 - (1 - 0.8^5)^32 = 0.999997, at 0.1 with 0.0003.
BANDS, ROWS = 32, 5

# The members compared with one head, or of one bucket, are dealt out in parts of about so many.
PART_ROWS = 256

# A bucket with several components draws so many heads in a round.
HEADS = 4

# Rounds go on while more than this share of the comparisons with heads are links.
WORTHWHILE = 0.01

# Shingles of one numpy step, so that its arrays stay in the CPU's cache.
STEP = 1 << 15


def signature(shingles: np.ndarray, begins: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of MinHash coordinates for each (non-empty) run of ``shingles``."""
    scattered = mix(shingles)
    out = np.empty((len(begins), coordinates), np.uint64)
    for k in range(coordinates):
        out[:, k] = np.minimum.reduceat(mix(scattered + np.uint64(k)), begins)
    return out


def band_keys(coordinates: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band, different between bands."""
    parts = coordinates.reshape(len(coordinates), bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for r in range(rows):
        keys = mix(keys + parts[:, :, r])
    return keys.view(np.int64)


def _sign(texts: pa.Array, size: int, bands: int, rows: int) -> Iterator[tuple[list, list, np.ndarray]]:
    """(set sizes, set keys, band keys) for a slice of texts at a time; empty sets have no key."""
    for _, part in text_slices(texts):
        shingles, begins = shingle_fingerprints(part, size)
        sets = [np.unique(shingles[a:b]) for a, b in zip(begins, begins[1:])]
        sizes = np.array([len(s) for s in sets])
        keys = np.zeros((len(sets), bands), np.int64)
        full = np.flatnonzero(sizes)
        ends = np.cumsum(sizes[full])
        for step in np.split(np.arange(len(full)), np.flatnonzero(np.diff(ends // STEP)) + 1):
            if len(step):
                own = [sets[i] for i in full[step]]
                at = np.concatenate(([0], np.cumsum([len(s) for s in own])[:-1]))
                keys[full[step]] = band_keys(signature(np.concatenate(own), at, bands * rows), bands, rows)
        yield sizes.tolist(), [set_key(s) if len(s) else None for s in sets], keys


def set_key(shingles: np.ndarray) -> bytes:
    """A 128-bit key of a sorted set."""
    low, high = mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(WORD // 3)).sum(dtype=np.uint64)
    return int(low).to_bytes(8, "big") + int(high).to_bytes(8, "big")


def signatures(docs: DataFrame, shingle_words: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``docs`` (doc, text) as (doc, n_shingles, set_key, bands)."""
    kind = docs.select("doc").schema

    def run(batches):
        for batch in batches:
            ids, texts, begin = batch.column(0), batch.column(1), 0
            for sizes, keys, of_bands in _sign(texts, shingle_words, bands, rows):
                n = len(sizes)
                lists = pa.ListArray.from_arrays(np.arange(0, n * bands + 1, bands, dtype=np.int32), of_bands.ravel())
                yield pa.record_batch([ids.slice(begin, n), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists], ["doc", "n_shingles", "set_key", "bands"])
                begin += n

    return docs.select("doc", "text").mapInArrow(run, kind.add("n_shingles", "long").add("set_key", "binary").add("bands", ArrayType(LongType())))


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps until the edges are stars around the smallest nodes:
    larger neighbours move to the smallest neighbour, then smaller ones do.
    """
    edges, before = written(edges.distinct(), "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = edges.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")).distinct()
        edges = written(edges, "edges")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def verified(pairs: DataFrame, docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The ``pairs`` (head, node) whose full shingle sets reach ``similarity``.

    Each text moves to the heads it is compared with. A head with many nodes
    gets several parts, so that no task has to take all of them.
    """
    parts = pairs.groupBy("head").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    dealt = pairs.join(parts, "head").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    routes = dealt.select(F.col("node").alias("doc"), "head", "part", F.lit(1).alias("rank")).union(
        dealt.select("head", "head", "part", F.lit(0)).distinct()
    )
    kind = docs.select(F.col("doc").alias("head"), F.col("doc").alias("node")).schema
    share = round(similarity * 100)

    def run(batches):
        own, heads = None, []
        for batch in batches:
            head, part, rank = (c.to_pylist() for c in batch.columns[:3])
            found = []
            for span, texts in text_slices(batch.columns[-1]):
                shingles, begins = shingle_fingerprints(texts, shingle_words)
                for i, a, b in zip(range(span.start, span.stop), begins, begins[1:]):
                    if own != (head[i], part[i]):
                        own, heads = (head[i], part[i]), []
                    one = np.unique(shingles[a:b])
                    if rank[i] == 0:
                        heads.append(one)
                    elif any(similar(one, other, share) for other in heads):
                        found.append(i)
            yield pa.record_batch([batch.column(0).take(pa.array(found, pa.int64())), batch.column(3).take(pa.array(found, pa.int64()))], ["head", "node"])

    return (
        docs.join(routes, "doc").select("head", "part", "rank", "doc", "text")
        .repartition("head", "part").sortWithinPartitions("head", "part", "rank").mapInArrow(run, kind)
    )


def merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts`` (node, component) after ``links`` (head, node) join some of them; a node without a row is its own component."""
    ends = links.select(F.col("head").alias("a"), F.col("node").alias("b"))
    for end in ("a", "b"):
        ends = ends.join(parts.select(F.col("node").alias(end), "component"), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    joined = connected(ends.select("a", "b").where("a <> b"))
    moved = parts.join(joined.select(F.col("node").alias("component"), F.col("component").alias("into")), "component", "left")
    fresh = joined.join(parts, "node", "left_anti")
    return written(moved.select("node", F.coalesce("into", "component").alias("component")).union(fresh.select("node", "component")), "parts")


def mixed_buckets(buckets: DataFrame, parts: DataFrame, turn: int = 0) -> DataFrame:
    """Members of the buckets that hold several components: (bucket, node, component, heads).

    The heads are members of the bucket's largest component, each with this
    component as top, drawn by hashes that differ from ``turn`` to ``turn``.
    """
    of = buckets.select("bucket", "node").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    member = F.struct(F.col("node").alias("head"), F.col("component").alias("top"))
    heads = F.array(*[F.min_by(member, F.xxhash64("node", F.lit(HEADS * turn + k))) for k in range(HEADS)])
    shares = of.groupBy("bucket", "component").agg(F.count("*").alias("members"), heads.alias("heads"))
    largest = F.max_by("heads", F.struct("members", "component"))
    mixed = shares.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), largest.alias("heads"))
    return written(of.join(mixed.where("low < high").select("bucket", "heads"), "bucket"), "buckets")


def size_class(size: Column | str) -> Column:
    """A number that never falls as ``size`` grows, one more about every two percent."""
    return F.floor(F.log(size) / float(np.log(1.02))).cast("int")


def partner_sizes(texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """(node, own, low, high): the size class of each text's set, and those of all sets that can be similar to it.

    Shingles that no other text has can't be shared, so a text with many of
    them is similar to smaller sets at most, or to none (low over high).
    """
    kind = texts.select(F.col("doc").alias("node")).schema.add("shingles", ArrayType(LongType()))

    def run(batches):
        for batch in batches:
            for span, part in text_slices(batch.column(1)):
                shingles, begins = shingle_fingerprints(part, shingle_words)
                sets = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(begins, begins[1:])]
                yield pa.record_batch([batch.column(0).slice(span.start, len(sets)), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    spread = texts.select("doc", "text").mapInArrow(run, kind).select("node", F.explode("shingles").alias("shingle"))
    used = spread.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("node").alias("node"))
    alone = used.where("texts = 1").groupBy("node").agg(F.count("*").alias("alone"))
    sizes = spread.groupBy("node").agg(F.count("*").alias("size")).join(alone, "node", "left").withColumn("alone", F.coalesce("alone", F.lit(0)))
    most = F.floor((F.col("size") - F.col("alone")) / similarity - F.col("alone") + 1e-6)
    least = F.ceil(F.col("size") * similarity - 1e-6)
    return sizes.where(most >= least).select("node", size_class("size").alias("own"), size_class(least).alias("low"), size_class(most).alias("high"))


def crossing_links(buckets: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """All links between different components of a bucket, as (a, b).

    Members outside the head's component meet the members whose size allows
    a link. Both are cut into parts of PART_ROWS, and each task compares one
    part with one other, so a pair is never a row unless it is a link. A pair
    that shares several buckets is compared in the first of its bands only.
    """
    sized = buckets.withColumn("top", F.col("heads")[0]["top"]).join(partner_sizes(texts, shingle_words, similarity), "node").withColumn("draw", F.xxhash64("node"))
    members = sized.withColumn("class", F.col("own"))
    outside = sized.where("component <> top").withColumn("class", F.explode(F.sequence("low", "high")))
    keys = ["bucket", "class"]
    parts, blocks = (rows.groupBy(*keys).agg(F.ceil(F.count("*") / PART_ROWS).alias(n), F.min("component").alias(f"low {n}"), F.max("component").alias(f"high {n}"))
                     for rows, n in ((outside, "parts"), (members, "blocks")))
    several = F.least("low parts", "low blocks") < F.greatest("high parts", "high blocks")
    counts = written(parts.join(blocks, keys).where(several).select(*keys, "parts", "blocks"), "counts")

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    place = [F.col("node").alias("doc"), *keys, "component"]
    routes = outside.join(counts, keys).select(*place, F.pmod("draw", "parts").alias("part"), every("blocks").alias("block"), F.lit(0).alias("rank")).union(
        members.join(counts, keys).select(*place, every("parts"), F.pmod("draw", "blocks"), F.lit(1)))
    keys = [*keys, "part", "block"]
    rows = texts.join(routes, "doc").select(*keys, "rank", "doc", "component", "bands", "text").repartition(*keys).sortWithinPartitions(*keys, "rank")
    kind, share = rows.select(F.col("doc").alias("a"), F.col("doc").alias("b")).schema, round(similarity * 100)

    def run(batches):
        own, docs, parts, sets, bands = None, [], [], [], []
        for batch in batches:
            bucket, size, part, block, rank, doc, component, band = (c.to_pylist() for c in batch.columns[:-1])
            found = []
            for span, texts in text_slices(batch.columns[-1]):
                shingles, begins = shingle_fingerprints(texts, shingle_words)
                for i, a, b in zip(range(span.start, span.stop), begins, begins[1:]):
                    if own != (bucket[i], size[i], part[i], block[i]):
                        own, docs, parts, sets, bands = (bucket[i], size[i], part[i], block[i]), [], [], [], []
                    one = np.unique(shingles[a:b])
                    if rank[i] == 0:
                        docs.append(doc[i]), parts.append(component[i]), sets.append(one), bands.append(band[i])
                        continue
                    if isinstance(bands, list):
                        bands = np.array(bands)
                    first = (bands == np.array(band[i])).argmax(axis=1)
                    for j in np.flatnonzero(bands[np.arange(len(bands)), first] == bucket[i]):
                        if parts[j] != component[i] and similar(one, sets[j], share):
                            found.append((docs[j], doc[i]))
            yield pa.record_batch([pa.array(c, batch.schema.field("doc").type) for c in (zip(*found) if found else ([], []))], ["a", "b"])

    return rows.mapInArrow(run, kind)


def similar(one: np.ndarray, other: np.ndarray, share: int) -> bool:
    """Whether two sorted sets reach a Jaccard similarity of ``share`` percent."""
    small, large = sorted((one, other), key=len)
    if 100 * len(small) < share * len(large):
        return False
    at = np.searchsorted(large, small)
    both = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * both >= share * (len(small) + len(large) - both)


def duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                         similarity: float = 0.8) -> DataFrame:
    """(``id_col``, n_shingles, component_id) for every row of ``docs``.

    component_id is the smallest id that links reach, the row's own included.
    Null, empty and blank texts have no shingles and no links. Rows with the
    same id are one document: what one of them links with, all do. A row
    without an id has a null component and links nothing. Other columns of
    ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    signed = written(signatures(docs, shingle_words), "signatures")
    named = signed.where("doc is not null and n_shingles > 0")
    classes = written(named.groupBy("set_key").agg(F.min("doc").alias("node"), F.first("bands").alias("bands")), "classes")
    links = named.select("doc", "set_key").join(classes.select("set_key", "node"), "set_key").where("doc <> node").select(F.col("doc").alias("a"), F.col("node").alias("b"))

    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last").drop("last")
    crowded = written(buckets.join(heads, "bucket"), "buckets")
    # Of all texts, only those that share a bucket move, and only once.
    needed = written(crowded.select(F.col("node").alias("doc")).distinct(), "needed")
    docs = written(docs.join(needed, "doc", "left_semi"), "texts")
    met = crowded.where("node <> head").groupBy("node", "head").count()
    tried = written(met.groupBy("node").agg(F.max_by("head", F.struct("count", "head")).alias("head")).select("head", "node"), "pairs")
    links = written(links.union(verified(tried, docs, shingle_words, similarity)), "links")
    parts = connected(links)

    crowded = mixed_buckets(crowded, parts)
    texts = written(docs.join(classes.select(F.col("node").alias("doc"), "bands"), "doc").join(crowded.select(F.col("node").alias("doc")).distinct(), "doc", "left_semi"), "texts")
    turn = 0
    while True:
        apart = crowded.select("node", "component", F.explode("heads").alias("of")).where("of.top <> component")
        apart = apart.select(F.least("of.head", "node").alias("head"), F.greatest("of.head", "node").alias("node")).distinct()
        fresh = written(apart.join(tried, ["head", "node"], "left_anti"), "pairs")
        found = written(verified(fresh, texts, shingle_words, similarity), "links")
        linked = found.count()
        if linked:
            turn, parts, tried = turn + 1, merged(parts, found), tried.union(fresh)
            crowded = mixed_buckets(crowded, parts, turn)
        if linked <= fresh.count() * WORTHWHILE:
            break

    parts = merged(parts, crossing_links(crowded, texts, shingle_words, similarity).toDF("head", "node"))
    return signed.select("doc", "n_shingles").join(parts.withColumnRenamed("node", "doc"), "doc", "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("component", "doc").alias("component_id")
    )
