"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows of a group (a language, a partition) are the leaves of one tree, in a stated order; the
roots of these trees are the leaves of the last tree.  Every ``FANOUT`` consecutive nodes form a
run, and their digests together make their parent's.  To build a level, the node in slot zero of
a run looks up its siblings by their computed positions (its own plus 1, 2, ...), one equijoin
per slot, and emits the parent.  Each node joins once per level, whatever the size of its group.

Proofs are handed down from the root: a run knows the way from its parent up, and every member
adds what stands before and after it.  Each level is a table in the shared folder, an eighth of
the one below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_dwh.llm.tables import stored
from spark_dwh.operators.keys import assign_keys

FANOUT = 8
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the joined parts; child digests go in as hex text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column | str) -> Column:
    """A value as ``-`` if null, else its UTF-8 length, a colon and the value, so that no two rows read alike."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*columns: Column | str) -> Column:
    return digest(*map(field, columns))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Runs of each level, lowest first: ``tree, place, digest, members, open``.

    ``nodes`` has ``tree, place`` (0, 1, ... in each tree), ``width`` (nodes of the tree) and
    ``digest``.  A tree that is down to one node is closed: it passes that node on unhashed
    until all trees are.
    """
    levels = []
    while True:
        runs = nodes.where(F.col("place") % FANOUT == 0).withColumnRenamed("digest", "slot0")
        for slot in range(1, FANOUT):
            sibling = nodes.where(F.col("place") % FANOUT == slot).select(
                "tree", (F.col("place") - slot).alias("place"), F.col("digest").alias(f"slot{slot}"))
            runs = runs.join(sibling, ["tree", "place"], "left")
        members = F.array_compact(F.array(*[f"slot{slot}" for slot in range(FANOUT)]))
        runs = stored(runs.select(
            "tree", (F.col("place") / FANOUT).cast("long").alias("place"), F.ceil(F.col("width") / FANOUT).alias("width"),
            members.alias("members"), (F.col("width") > 1).alias("open"))
            .withColumn("digest", F.when(F.col("open"), digest(F.array_join("members", ""))).otherwise(F.col("members")[0])),
            "manifest-level")
        levels.append(runs)
        if not runs.where("width > 1").limit(1).count():
            return levels
        nodes = runs.select("tree", "place", "width", "digest")


def _member_path(slot: Column) -> Column:
    """The way up from the member in ``slot`` of a run that has ``members``, ``open`` and its own ``path``."""
    step = F.struct(F.array_join(F.slice("members", F.lit(1), slot), "").alias("before"),
                    F.array_join(F.slice("members", slot + 2, F.lit(FANOUT)), "").alias("after"))
    return F.when(F.col("open"), F.concat(F.array(step), "path")).otherwise(F.col("path"))


def _runs_with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest runs with the way up from each; ``tops`` has the way up from each tree's root."""
    runs = levels[-1].join(tops, "tree")
    for lower in reversed(levels[:-1]):
        members = runs.select("*", F.posexplode("members").alias("slot", "member")).select(
            "tree", (F.col("place") * FANOUT + F.col("slot")).alias("place"), _member_path(F.col("slot")).alias("path"),
            *[c for c in tops.columns if c not in ("tree", "path")])
        runs = stored(lower.join(members, ["tree", "place"]), "manifest-paths")
    return runs


def manifest(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of the row's group), ``root`` and ``path`` (siblings up to the root).

    ``leaf`` holds each row's digest, see ``leaf_digest``.  Leaves of a group stand in ``order``,
    equal ones by digest; groups stand in ascending order, null first.  Rows with equal order and
    digest may swap their paths, which prove the same.  Columns named like the new ones are
    replaced, all others kept.  An empty table gives an empty one.
    """
    made = ["subroot", "root", "path"]
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in made])
    leaves = stored(rows.select(kept.alias("row")), "manifest-leaves")
    numbered = assign_keys(leaves, "number", [F.col(f"row.`{group}`").asc_nulls_first(),
                                              *[F.col(f"row.`{c}`").asc_nulls_first() for c in [*order, leaf]]])
    # A tree is named by the number of its first leaf, so that trees are ordered as their groups are.
    trees = stored(numbered.groupBy(F.col(f"row.`{group}`").alias("name")).agg(
        F.min("number").alias("tree"), F.count("*").alias("width")), "manifest-trees")
    placed = stored(numbered.join(trees, F.col(f"row.`{group}`").eqNullSafe(F.col("name"))).select(
        "row", "tree", (F.col("number") - F.col("tree")).alias("place"), "width"), "manifest-places")
    levels = _levels(placed.select("tree", "place", "width", F.col(f"row.`{leaf}`").alias("digest")))

    subroots = assign_keys(levels[-1].select(F.col("tree").alias("group_tree"), F.col("digest").alias("subroot")),
                           "place", ["group_tree"], start=0)
    upper = stored(subroots.withColumn("tree", F.lit(0).cast("long")).withColumn("width", F.lit(subroots.count())),
                   "manifest-subroots")
    above = _levels(upper.select("tree", "place", "width", F.col("subroot").alias("digest")))
    root = above[-1].select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    tops = stored(_members(upper, _runs_with_paths(above, root)).select(
        F.col("group_tree").alias("tree"), "subroot", "root", "path"), "manifest-tops")
    return _members(placed, _runs_with_paths(levels, tops)).select("row.*", *made)


def _members(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Each of ``nodes`` with the way up from it, and what its run knows of the levels above."""
    runs = runs.select("tree", F.col("place").alias("run"), "members", "open", "path",
                       *[c for c in ("subroot", "root") if c in runs.columns and c not in nodes.columns])
    slot = (F.col("place") % FANOUT).cast("int")
    return nodes.withColumn("run", (F.col("place") / FANOUT).cast("long")).join(runs, ["tree", "run"]).withColumn(
        "path", _member_path(slot))


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf's digest leads to along its path; it differs from the manifest's if the row was changed."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda below, step: digest(step["before"], below, step["after"]))


def proof_digest(path: Column | str = "path") -> Column:
    """One digest over all siblings of a path, in order."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))
