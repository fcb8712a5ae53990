"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures.

1. Each document's distinct word shingles are hashed; equal sets form one class, so exact
   copies cost one row from here on.
2. A class gets a signature of ``chunks * width`` b-bit minimum hashes.  Two signatures that
   differ in fewer than ``2 * chunks`` places agree, by the pigeonhole principle, in all but
   one place of some chunk.  So each chunk yields one key per place left out, and classes that
   share a key land in the same family.
3. Families only bound the search.  Inside them full shingle sets are compared, block against
   block, so that no task holds a whole family, and a block pair returns a spanning forest of
   its links instead of all pairs.  Its connected components are exactly those of all links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_dwh.llm.components import connected_components
from spark_dwh.llm.marks import flagged, likely
from spark_dwh.llm.tables import stored
from spark_dwh.llm.words import hashed_words, mix, shingles
from spark_dwh.session import ship_package

WIDTH = 5  # minimum hashes per chunk
MISS_RATE = 1e-4  # chance that a pair just at the threshold shares no key
BLOCK_SHINGLES = 400_000  # shingles per block of a family, a few megabytes


def chunks_for(threshold: float) -> int:
    """Chunks needed so that a pair at ``threshold`` is missed with a chance below MISS_RATE."""
    hit = threshold ** WIDTH + WIDTH * (1 - threshold) * threshold ** (WIDTH - 1)
    return max(2, math.ceil(math.log(MISS_RATE) / math.log(max(1e-9, 1 - hit))))


def signature(items: np.ndarray, size: int) -> np.ndarray:
    """``size`` minimum hashes of a shingle set, cut to 16 bits."""
    low = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    turns = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for at in range(0, len(items), 16384):
        low = np.minimum(low, (items[at:at + 16384, None] * turns).min(axis=0))
    return (mix(low) >> np.uint64(48)).astype(np.uint16)


def _set_hash(items: np.ndarray) -> int:
    return int(np.add.reduce(mix(items ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64).astype(np.int64))


def _describe(size: int, places: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, counts, signatures = [], [], []
            for part in hashed_words(batch.column("text"), lower=True):
                for i in range(len(part.bounds) - 1):
                    items = shingles(part.hashes[part.bounds[i]:part.bounds[i + 1]], size)
                    classes.append(_set_hash(items) if len(items) else None)
                    counts.append(len(items))
                    signatures.append(signature(items, places).tobytes() if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("hash"), pa.array(counts, pa.int64()), pa.array(classes, pa.int64()),
                 pa.array(signatures, pa.binary())], ["doc_id", "hash", "n_shingles", "class", "signature"])
    return run


def _keys(chunks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
            places = raw.reshape(len(batch), chunks, WIDTH).astype(np.uint64)
            keys = np.empty((len(batch), chunks, WIDTH), np.uint64)
            for out in range(WIDTH):
                key = np.full((len(batch), chunks), out, np.uint64) + np.arange(chunks, dtype=np.uint64) * np.uint64(64)
                for place in range(WIDTH):
                    if place != out:
                        key = mix(key * np.uint64(65537) + places[:, :, place])
                keys[:, :, out] = key
            classes = np.repeat(batch.column("class").to_numpy(), chunks * WIDTH)
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).astype(np.int64)), pa.array(classes)],
                                             ["key", "class"])
    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashed_words(batch.column("text"), lower=True):
                sets = [shingles(part.hashes[a:b], size) for a, b in zip(part.bounds, part.bounds[1:])]
                rows = batch.slice(part.row, len(sets))
                wanted = rows.column("class").to_pylist()
                own = [i for i, s in enumerate(sets) if len(s) and _set_hash(s) == wanted[i]]  # ids may repeat
                columns = [rows.column(c).take(pa.array(own, pa.int64())) for c in ("class", "family", "blocks")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([sets[i].tobytes() for i in own], pa.binary())],
                                                 ["class", "family", "blocks", "items"])
    return run


def linked_forest(left: list[tuple[int, np.ndarray]], right: list[tuple[int, np.ndarray]],
                  percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever pairs with ``100 * shared >= percent * union`` connect.

    Takes (name, distinct items) rows and compares each of ``left`` with all rows after it.
    Shared items are counted against all rows at once; of the links found, only those that
    join two groups are returned.
    """
    rows = left + right
    sizes = np.array([len(s) for _, s in rows])
    starts = np.cumsum(sizes) - sizes
    _, items = np.unique(np.concatenate([s for _, s in rows]), return_inverse=True)
    marked = np.zeros(items.max() + 1, np.int32)
    group, links = np.arange(len(rows)), []
    for i in range(len(left)):
        if (group[i + 1:] == group[i]).all():
            continue
        own = items[starts[i]:starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[items], starts)
        marked[own] = 0
        linked = (100 * shared >= percent * (sizes + sizes[i] - shared)) & (group != group[i])
        for j in np.flatnonzero(linked):
            if group[j] != group[i]:
                links.append((rows[i][0], rows[j][0]))
                group[group == group[j]] = group[i]
    return links


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sides: tuple[list, list] = ([], [])
        for cls, side, items in zip(table["class"].to_pylist(), table["side"].to_pylist(), table["items"].to_pylist()):
            sides[side].append((cls, np.frombuffer(items, np.uint64)))
        links = linked_forest(*(sorted(side, key=lambda row: row[0]) for side in sides), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})
    return run


def grouped(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, hash of the text, n_shingles, component_id and group.

    The group is null for a text without words.  Groups may share a component_id if ids repeat.
    """
    ship_package(docs.sparkSession)
    chunks = chunks_for(percent / 100)
    docs = docs.select("doc_id", "text")
    found = stored(docs.withColumn("hash", F.xxhash64("text")).mapInArrow(_describe(shingle, chunks * WIDTH),
                                   "doc_id long, hash long, n_shingles long, class long, signature binary"), "signatures")
    classes = stored(found.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"),
        F.first("n_shingles").alias("n_shingles")), "classes")

    keys = stored(classes.select("class", "signature").mapInArrow(_keys(chunks), "key long, class long"), "keys")
    shared = keys.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    families = connected_components(keys.join(shared, "key").select(F.col("class").alias("a"), F.col("low").alias("b")))
    families = families.select(F.col("node").alias("class"), F.col("component").alias("family")).join(classes, "class")
    blocks = families.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = stored(families.join(blocks, "family").select("class", "family", "blocks", "first_id"), "members")

    partnered = likely(docs, "doc_id", "partnered", members.select("first_id")).where("partnered")  # the join moves only these texts
    sets = (partnered.join(members, F.col("doc_id").eqNullSafe(F.col("first_id")))
            .select("text", "class", "family", "blocks")
            .mapInArrow(_shingle_sets(shingle), "class long, family long, blocks int, items binary")
            .withColumn("own", F.expr("cast(pmod(xxhash64(class), blocks) as int)"))
            .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
            .select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    F.expr("if(own > other, 1, 0)").alias("side"), "class", "items"))
    links = sets.groupBy("family", "i", "j").applyInArrow(_compare(percent), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "class")

    roots = classes.select("class", "first_id").join(groups, "class", "left").select(
        "class", "first_id", F.coalesce("component", "class").alias("root"))
    ids = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = roots.join(ids, "root").select("class", "component_id", F.col("root").alias("group"))
    return found.join(labels, "class", "left").select("doc_id", "hash", "n_shingles", F.expr(
        "if(class is null, doc_id, component_id)").alias("component_id"), "group")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Words are lower-cased (A-Z only) runs of other than white space.  Two documents are linked
    if their sets of ``shingle``-word runs have ``100 * shared >= percent * union``; with fewer
    words the whole text is the one run.  component_id is the smallest doc_id that links lead
    to, and kept marks its rows.  A text without words, or a null text, has no set and is linked
    with nothing.  Repeated rows get equal results.  A null doc_id stands for a group only if
    the group has no other.  Other columns are ignored; an empty table gives an empty one.
    """
    return grouped(docs, shingle, percent).select("doc_id", "n_shingles", "component_id",
                                                  F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_first(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, without those whose text is a near duplicate of a kept row's.

    Of each group one row with the smallest doc_id stays; a null id comes last.  Different texts
    may share an id, so rows are judged by id and text.  Documents without words are linked with
    nothing, so they stay.
    """
    rows = stored(grouped(docs, shingle, percent).groupBy(F.col("doc_id").alias("id"), "hash", "group")
                  .agg(F.count("*").alias("rows")), "rows")
    alone, linked = rows.where("group is null").withColumn("kept", F.lit(True)), rows.where("group is not null")
    first = linked.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "hash")).alias("first"))
    linked = linked.join(first, "group").withColumn(
        "kept", F.col("id").eqNullSafe(F.col("first.id")) & (F.col("hash") == F.col("first.hash"))).drop("first")
    judged = stored(linked.unionByName(alone).select(
        F.xxhash64("id", "hash").alias("row"), "kept", (F.col("kept") & F.col("group").isNotNull() & (F.col("rows") > 1)).alias("repeated")), "judged")

    def told(table: DataFrame, name: str, chosen: str) -> DataFrame:
        return flagged(table, "_row", name, judged.where(chosen).select("row"), judged.where(f"not ({chosen})").select("row"))
    found = told(docs.withColumn("_row", F.xxhash64("doc_id", F.xxhash64("text"))), "_dropped", "not kept").where("not _dropped")
    if not judged.where("repeated").isEmpty():
        found = told(found, "_repeated", "repeated")
        found = found.where("not _repeated").union(found.where("_repeated").dropDuplicates(["doc_id", "text"]))
    return found.drop("_row", "_dropped", "_repeated")
