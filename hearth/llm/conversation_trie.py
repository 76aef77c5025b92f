"""The tree of shared beginnings of many conversations.

Conversations are often rebuilt: the first turns of one, then the later turns of
another.  Rebuilt texts are never written out.  A run of turns has a fingerprint
``(sum, length)`` that multiplies like the run itself grows: the product of two
runs is ``(sum1 + base ** length1 * sum2, length1 + length2)`` modulo a prime.  One
running sum per original conversation therefore gives the fingerprint of every
beginning of every rebuilt one, as head times suffix.

Beginnings of equal depth and fingerprint are one node.  Each keeps a reference to
its last turn, a digest of role and text, and the fingerprint of its parent; where
all members of every node agree on both, equal fingerprints mean equal turns.  If
any node's members do not, the fingerprints are taken anew with other numbers.
"""

from __future__ import annotations

import hashlib
import random
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import stored
from hearth.llm.positions import numbered, running_sums

PRIME = 2**31 - 1
# Two sums with bases of their own make up one 62-bit fingerprint.
LANES = 2
# Ids whose text one task writes at once.
IDS_PER_TEXT = 4096


def _power(base: int, exponent: Column) -> Column:
    """``base`` to a power below 2**31, modulo the prime."""
    found = F.lit(1).cast("long")
    for bit in range(31):
        found = found * (F.getbit(exponent, F.lit(bit)) * (pow(base, 1 << bit, PRIME) - 1) + 1) % PRIME
    return found


def _print(lanes: list[Column]) -> Column:
    first, *others = lanes
    for lane in others:
        first = first * PRIME + lane
    return first


@dataclass(frozen=True)
class Trie:
    """``nodes`` and the conversations below each: ``members`` has ``depth``, ``print``, ``conv`` and whether it ends there."""

    nodes: DataFrame
    members: DataFrame


def _members(turns: DataFrame, plans: DataFrame, seed: int) -> DataFrame:
    """Every beginning of every rebuilt conversation, with the fingerprint of the turns it holds.

    ``turns`` has ``conv``, ``at``, ``size``, ``ref`` and ``chars``; ``plans`` has ``conv``,
    ``own`` (its turns), ``base``, ``head`` and ``taken`` (turns that the base gives).
    """
    rng, lanes = random.Random(seed), range(LANES)
    bases = [rng.randrange(PRIME // 2, PRIME) for _ in lanes]
    terms = {f"upto{i}": F.pmod(F.xxhash64("ref", F.lit(seed * LANES + i)), F.lit(PRIME)) * _power(bases[i], F.col("at")) % PRIME for i in lanes}
    summed = running_sums(turns, "conv", "at", terms)
    # The fingerprint up to a turn, and up to the one before it.
    summed = stored(summed.withColumns({f"upto{i}": F.col(f"upto{i}") % PRIME for i in lanes})
                    .withColumns({f"before{i}": F.pmod(F.col(f"upto{i}") - terms[f"upto{i}"], F.lit(PRIME)) for i in lanes}))

    longest = plans.agg(F.max("head")).first()[0] or 0
    early = summed.where(F.col("at") < longest)
    given = early.select(F.col("conv").alias("base"), (F.col("at") + 1).alias("taken"), *[F.col(f"upto{i}").alias(f"given{i}") for i in lanes])
    skipped = early.select("conv", (F.col("at") + 1).alias("head"), *[F.col(f"upto{i}").alias(f"skipped{i}") for i in lanes])
    # Where the base is shorter than the head, the suffix moves up by the missing turns.
    moves = {f"by{i}": _power(pow(bases[i], -1, PRIME), F.col("head") - F.col("taken")) for i in lanes}
    joined = plans.join(given, ["base", "taken"], "left").join(skipped, ["conv", "head"], "left").withColumns(moves)
    joined = joined.withColumns({f"add{i}": F.pmod(
        F.coalesce(f"given{i}", F.lit(0)) - F.col(f"by{i}") * F.coalesce(f"skipped{i}", F.lit(0)) % PRIME, F.lit(PRIME)) for i in lanes})
    joined = joined.withColumn("length", F.col("taken") + F.greatest(F.col("own") - F.col("head"), F.lit(0)))
    joined = stored(joined.select("conv", "base", "head", "taken", "length", *[f"{c}{i}" for c in ("by", "add") for i in lanes]))

    def combined(side: str) -> Column:
        return _print([(F.col(f"add{i}") + F.col(f"by{i}") * F.col(f"{side}{i}") % PRIME) % PRIME for i in lanes])

    own = summed.join(joined, "conv").where("at >= head").select(
        "conv", (F.col("at") - F.col("head") + F.col("taken") + 1).alias("depth"), combined("upto").alias("print"),
        combined("before").alias("parent"), "ref", "chars", "length")
    heads = early.withColumnRenamed("conv", "base").join(joined.select("conv", "base", "taken", "length"), "base").where("at < taken").select(
        "conv", (F.col("at") + 1).alias("depth"), _print([F.col(f"upto{i}") for i in lanes]).alias("print"),
        _print([F.col(f"before{i}") for i in lanes]).alias("parent"), "ref", "chars", "length")
    roots = joined.selectExpr("conv", "0L AS depth", "0L AS print", "0L AS parent", "X'' AS ref", "0 AS chars", "length")
    return own.union(heads).union(roots).withColumn("ends", F.col("depth") == F.col("length")).drop("length")


def conversation_trie(
    conversations: DataFrame,
    *,
    base: Column,
    head: Column,
    conv_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> Trie:
    """The prefix tree of conversations rebuilt from a base's first turns and their own later ones.

    ``base`` and ``head`` are expressions over the column ``conv``: the conversation
    that gives the beginning, and how many turns.  A shorter base gives all it has, an
    absent one none; as many of the conversation's own turns are left out in any case.

    Turns are ordered by ``turn_column`` (null first), then role, then text.  Null roles
    and texts count as empty.  Rows without a conversation id are left out.  A turn
    that occurs twice is there twice.

    Each node has ``conv`` (its smallest member), ``depth``, ``parent_conv`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below it or
    itself) and ``saved``, the characters of last turns that sharing saves in its
    subtree.  An empty table has no nodes.
    """
    text, role = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (text_column, role_column))
    rows = conversations.select(F.col(f"`{conv_column}`").cast("long").alias("conv"), F.col(f"`{turn_column}`").alias("turn"),
                                role.alias("role"), text.alias("text")).where("conv IS NOT NULL")
    reference = F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    turns = stored(numbered(rows, "conv", [F.col("turn").asc_nulls_first(), F.col("role")], [reference.alias("ref"), F.length("text").alias("chars")], ["text"]))

    plans = turns.where("at = 0").select("conv", F.col("size").alias("own")).withColumns({"base": base.cast("long"), "head": head.cast("long")})
    sizes = plans.select(F.col("conv").alias("base"), F.col("own").alias("held"))
    plans = stored(plans.join(sizes, "base", "left").withColumn("taken", F.least("head", F.coalesce("held", F.lit(0)))))

    for seed in range(1, 100):
        members = stored(_members(turns, plans, seed))
        nodes = stored(members.groupBy("depth", "print").agg(
            F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.min("parent").alias("parent"), F.min("chars").alias("chars"),
            ((F.min("ref") != F.max("ref")) | (F.min("parent") != F.max("parent"))).alias("mixed")))
        if nodes.where("mixed").isEmpty():
            return Trie(_with_subtrees(nodes, members), members)
    raise RuntimeError("no fingerprints tell these conversations apart")


def _with_subtrees(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Parents, children and sums over subtrees, without a step per level.

    Nodes with the same smallest member are a chain: they follow each other on that
    conversation down to its end.  So a subtree is the rest of its top's own chain and
    all chains that begin below it, whose conversations are members of the top.
    """
    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(below, ["depth", "print"], "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "saving": (F.col("n_convs") - 1) * F.col("chars")})
    nodes = stored(running_sums(nodes, "conv", "depth", {"upto": F.col("saving")}))
    chains = stored(nodes.groupBy("conv").agg(
        F.min("depth").alias("top"), F.sum("saving").alias("all_saved"), F.count_if(F.col("n_children") == 0).alias("leaves")))
    hung = members.select("conv", "depth", "print").join(chains, "conv").where("depth < top").groupBy("depth", "print").agg(
        F.sum("all_saved").alias("hung_saved"), F.sum("leaves").alias("hung_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("conv").alias("parent_conv"))
    found = nodes.join(chains, "conv").join(hung, ["depth", "print"], "left").join(parents, ["depth", "parent"], "left")
    return found.select(
        "conv", "depth", "print", "parent_conv", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("hung_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("all_saved") - F.col("upto") + F.col("saving") + F.coalesce("hung_saved", F.lit(0))).alias("saved"))


def ending_digests(trie: Trie) -> DataFrame:
    """Per node where conversations end (``depth``, ``print``), the SHA-256 of their ids in order, joined by commas.

    Ids are written as text in pieces by many tasks, and one task per node reads the
    pieces in turn, so it holds none of them for long.
    """
    ends = trie.members.where("ends").select(F.struct("depth", "print").alias("node"), "conv")
    placed = numbered(ends, "node", [F.col("conv")], ["conv"])
    pieces = placed.groupBy("node", F.floor(F.col("at") / IDS_PER_TEXT).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))
    pieces = pieces.select("node.depth", "node.print", "piece", "ids").repartition("depth", "print").sortWithinPartitions("depth", "print", "piece")

    def digest(batches):
        node, running = None, None
        for batch in batches:
            done = []
            for depth, mark, ids in zip(*[batch.column(c).to_pylist() for c in ("depth", "print", "ids")], strict=True):
                if (depth, mark) == node:
                    running.update(b",")
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (depth, mark), hashlib.sha256()
                running.update(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, running.hexdigest())])

    return pieces.mapInArrow(digest, "depth long, print long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    depths, prints, digests = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(depths, pa.int64()), pa.array(prints, pa.int64()), pa.array(digests, pa.string())],
                                      ["depth", "print", "ends_sha256"])
