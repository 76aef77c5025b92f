"""A manifest of digests that lets anyone prove a row belongs to a dataset.

Rows are the leaves of one tree per source, and the sources' roots are the leaves
of a tree above them.  A node is the SHA-256 of up to ``FANOUT`` children.  Each
level is one aggregate: every child has a slot under its parent, a conditional
aggregate per slot spreads the children into columns, and those columns joined
together are what the parent hashes.  Leaving out a child's own column gives its
siblings, so proofs come from the same rows on the way down.

Levels shrink by the fanout, so beyond the leaves little is moved, and no task
ever holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import stored
from hearth.llm.positions import numbered

FANOUT = 16
_NO_STEPS = "CAST(array() AS array<struct<before:string,after:string>>)"


def field_text(value: Column | str) -> Column:
    """A value as it enters a leaf: ``-`` if null, else its UTF-8 byte count, a colon and the value."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column | str) -> Column:
    """The leaf of a row with these values, as lowercase hex."""
    return F.sha2(F.concat(*[field_text(v) for v in values]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to: hash it among its siblings, level by level."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _slots(fanout: int) -> list[str]:
    return [f"slot_{i}" for i in range(fanout)]


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of parents above ``nodes``, each parent with its children in columns, and every tree's root.

    ``nodes`` holds ``tree``, the node's place ``at``, the tree's ``size``, ``digest`` and ``load``.
    """
    most = nodes.agg(F.max("size")).first()[0] or 0
    roots, levels, below = nodes.where("size = 1").select("tree", "digest"), [], nodes
    while most > 1:
        spread = [F.first(F.when(F.pmod("at", F.lit(fanout)) == i, F.struct("digest", "load")), ignorenulls=True).alias(name)
                  for i, name in enumerate(_slots(fanout))]
        parents = below.where("size > 1").groupBy("tree", F.floor(F.col("at") / fanout).alias("at")).agg(
            F.ceil(F.max("size") / fanout).alias("size"), *spread)
        together = F.concat_ws("", *[f"{name}.digest" for name in _slots(fanout)])
        parents = stored(parents.withColumn("digest", F.sha2(together, 256)))
        levels.append(parents)
        roots = roots.union(parents.where("size = 1").select("tree", "digest"))
        below = parents.select("tree", "at", "size", "digest", F.lit(None).cast("int").alias("load"))
        most = -(-most // fanout)
    return levels, roots


def _descend(nodes: DataFrame, levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """``digest``, ``load`` and ``proof`` of every node, with what ``above`` says of its tree.

    ``above`` holds ``tree``, ``about`` and the ``rest`` of the proof from the tree's root on.
    """
    steps = None
    tops = above.withColumn("size", F.lit(1).cast("long"))
    for parents in reversed(levels):
        # The root of a tree is the only parent on its level.
        parents = parents.join(tops, ["tree", "size"], "left")
        if steps is not None:
            parents = parents.join(steps.select("tree", "at", F.col("about").alias("known"), "proof"), ["tree", "at"], "left")
            parents = parents.withColumns({"about": F.coalesce("about", "known"), "rest": F.coalesce("rest", "proof")})
        # A child's siblings are the columns of digests without its own.
        beside = F.array(*[f"{name}.digest" for name in _slots(fanout)])
        spread = parents.select("tree", "at", "about", "rest", beside.alias("beside"), F.posexplode(F.array(*_slots(fanout))).alias("slot", "child"))
        step = F.struct(F.array_join(F.slice("beside", 1, F.col("slot")), "").alias("before"),
                        F.array_join(F.slice("beside", F.col("slot") + 2, fanout), "").alias("after"))
        steps = spread.where("child IS NOT NULL").select(
            "tree", (F.col("at") * fanout + F.col("slot")).alias("at"), "child.digest", "child.load", "about",
            F.concat(F.array(step), "rest").alias("proof"))
    lone = nodes.where("size = 1").join(above, "tree").select("digest", "load", "about", F.col("rest").alias("proof"))
    return lone if steps is None else lone.union(steps.select("digest", "load", "about", "proof"))


def merkle_manifest(
    documents: DataFrame,
    columns: Sequence[str],
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    carry: Sequence[str] = (),
    fanout: int = FANOUT,
) -> DataFrame:
    """The leaf of every row, the roots above it, and the proof that it belongs there.

    A leaf hashes the named ``columns`` in order.  Leaves of a source are ordered by
    id (null first, ties by leaf), sources by name (null first).  While more than one
    node remains, ``fanout`` consecutive ones become their digest; a lone leaf is its
    source's root.

    Returns one row per row: id, ``leaf``, ``subroot`` (the source's), ``root`` (the
    dataset's) and ``proof``, the texts of digests ``before`` and ``after`` the row's
    own at every level.  ``folded_root`` leads a leaf along a proof.  Columns named in
    ``carry`` come along in a struct ``carried``.  Null and empty values are told
    apart, repeated rows are leaves of their own, and an empty table gives no rows.
    """
    carried = F.struct(F.lit(0).alias("_none"), *[F.col(f"`{c}`") for c in carry])
    leaves = stored(documents.select(
        field_text(F.col(f"`{source_column}`")).alias("tree"), F.col(f"`{source_column}`").cast("string").alias("source"),
        leaf_digest(*[F.col(f"`{c}`") for c in columns]).alias("digest"),
        F.struct(F.col(f"`{id_column}`").alias("id"), carried.alias("carried")).alias("load")))
    leaves = numbered(leaves, "tree", [F.col("load.id").asc_nulls_first(), F.col("digest")], ["source", "digest", "load"])
    levels, subroots = _climb(leaves, fanout)

    # The sources' roots are the leaves of one more tree.
    names = leaves.where("at = 0").select("tree", "source")
    sources = names.join(subroots, "tree").select(F.lit("").alias("tree"), "source", "digest", F.struct("tree").alias("load"))
    sources = numbered(sources, "tree", [F.col("source").asc_nulls_first()], ["digest", "load"])
    upper, root = _climb(sources, fanout)
    ends = root.select("tree", F.col("digest").alias("about"), F.expr(_NO_STEPS).alias("rest"))
    above = stored(_descend(sources, upper, ends, fanout).select(
        "load.tree", F.struct(F.col("digest").alias("subroot"), F.col("about").alias("root")).alias("about"), F.col("proof").alias("rest")))

    found = _descend(leaves, levels, above, fanout)
    outer = [F.struct(*[F.col("load.carried").getField(c).alias(c) for c in carry]).alias("carried")] if carry else []
    return found.select(F.col("load.id").alias(id_column), F.col("digest").alias("leaf"), "about.subroot", "about.root", "proof", *outer)
