"""The prefix tree of a set of conversations.

Conversations that begin with the same turns share the nodes of those turns, so
the tree tells how much a trainer saves by computing shared beginnings once.

A turn is reduced to a hash of fixed width before anything moves.  A prefix is
identified by the exclusive or of its turns' hashes, each taken together with
the turn's position: running values of that kind can be computed piece by
piece, so a very long conversation is spread over many tasks.  Identical
conversations are collapsed to one weighted sequence, sequences that others
continue are told from leaves by an anti-join, and each sequence then adds its
weight to all its prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolake.llm.tables import settle

# Long conversations are ordered in pieces of 2 ** 10 turn numbers, and lists of
# conversations are joined in pieces of 2 ** 12 ids.
TURN_BITS, ID_BITS = 10, 12
NODE = ["depth", "a", "b"]


def two_hashes(*parts: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of ``parts``: 128 bits tell turns and prefixes apart."""
    return F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *parts)


def digest_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, x, y, text_bytes) of rows (conv_id, turn, role, text).

    ``x`` and ``y`` stand for role and text; null ones are empty.  Rows without
    ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    x, y = two_hashes(role, text)
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), x.alias("x"), y.alias("y"), F.octet_length(text).alias("text_bytes")
    )


def running(rows: DataFrame, group: str, order: list[Column], fold: Callable[[Column], Column], values: list[str]) -> DataFrame:
    """``rows`` with each of ``values`` folded over the rows of its ``group`` up
    to this one.

    Column ``piece`` cuts long groups: each piece is folded by itself, and what
    the pieces before it amount to is added from a row per piece.  ``fold`` is a
    sum or an exclusive or, so it also joins the two parts.
    """
    inside = Window.partitionBy(group, "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(group, "piece").agg(*(fold(F.col(v)).alias(v) for v in values))
    before = pieces.select(group, "piece", *(fold(F.col(v)).over(earlier).alias(f"{v}_before") for v in values))
    joined = rows.select(*(fold(F.col(v)).over(inside).alias(v) if v in values else v for v in rows.columns)).join(
        before.where(F.col(f"{values[0]}_before").isNotNull()), [group, "piece"], "left"
    )
    added = lambda v: F.coalesce(f"{v}_before", F.lit(0))
    both = (lambda v: F.col(v) + added(v)) if fold is F.sum else (lambda v: F.col(v).bitwiseXOR(added(v)))
    return joined.select(*(both(v).alias(v) if v in values else v for v in rows.columns))


def number_turns(digests: DataFrame) -> DataFrame:
    """``digests`` with ``position`` from 1: by ``turn`` (null first), equal
    turns in the fixed order of their hashes."""
    piece = F.coalesce(F.shiftright("turn", TURN_BITS), F.lit(-(2**60))).alias("piece")
    rows = digests.select("*", piece, F.lit(1).cast("long").alias("position"))
    order = [F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")]
    return running(rows, "conv_id", order, F.sum, ["position"]).drop("piece")


def prefix_rows(numbered: DataFrame) -> DataFrame:
    """The prefix that ends at each turn (``depth``, ``a``, ``b``) and the one
    before it (``up_a``, ``up_b``, one less deep)."""
    own = two_hashes(F.col("position"), F.col("x"), F.col("y"))
    rows = numbered.select(
        "conv_id",
        F.col("position").alias("depth"),
        F.shiftright("position", TURN_BITS).alias("piece"),
        *(column.alias(name) for column, name in zip(own * 2, ["a", "b", "own_a", "own_b"])),
        "text_bytes",
    )
    running_rows = running(rows, "conv_id", [F.col("depth")], F.bit_xor, ["a", "b"])
    up = [F.col(v).bitwiseXOR(F.col(f"own_{v}")).alias(f"up_{v}") for v in "ab"]
    return running_rows.select("conv_id", *NODE, *up, "text_bytes")


def hash_id_lists(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids of the conversations that end there,
    ascending and joined by commas.

    Tasks receive sorted pieces of the lists and hash them one after the other,
    so no list is ever held whole.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))
    pieces = ends.groupBy(*NODE, F.shiftright("conv_id", ID_BITS).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, digest = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*(batch.column(name).to_pylist() for name in [*NODE, "ids"])):
                if node == open_node:
                    digest.update(b",")
                else:
                    done += [(*open_node, digest.hexdigest())] if open_node else []
                    open_node, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield found(done)
        yield found([(*open_node, digest.hexdigest())] if open_node else [])

    def found(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[*NODE, "ends_sha256"])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return ordered.select(*NODE, "ids").mapInArrow(work, "depth long, a long, b long, ends_sha256 string")


def prefix_tree(digests: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes of the prefix tree of ``digests`` (from ``digest_turns``).

    ``conversations`` has every ``conv_id``, also of conversations without
    turns, which end at the root.  A node is a distinct beginning of ``depth``
    turns, named by ``conv_id``, the smallest conversation that has it:

    - ``parent_conv_id``: name of the node one turn shorter (null for the root);
    - ``n_convs``, ``n_children``: conversations that begin so, and next nodes;
    - ``n_leaves``: nodes without children at or below this one;
    - ``saved_tokens``: bytes of turns at or below this node that need not be
      computed again, once for each further conversation that shares them;
    - ``ends_sha256``: hash of the ids of the conversations that end here.

    Repeated turns count each time.  An empty input has no nodes.
    """
    prefixes = settle(prefix_rows(settle(number_turns(digests), "numbered-turns")), "conversation-prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last"))
    zero = F.lit(0).cast("long")
    ends = settle(
        conversations.where(F.col("conv_id").isNotNull())
        .select("conv_id")
        .distinct()
        .join(last, "conv_id", "left")
        .select("conv_id", *(F.coalesce(f"last.{v}", zero).alias(v) for v in NODE)),
        "conversation-ends",
    )

    # Identical conversations become one sequence; leaves are those that none continues.
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    continued = prefixes.select((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"))
    leaves = sequences.join(continued, NODE, "left_anti").select(*NODE, F.lit(1).alias("leaf"))
    sequences = settle(
        sequences.join(leaves, NODE, "left").select("conv_id", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf")),
        "weighted-sequences",
    )

    # Each sequence passes all nodes of its path, the root included.
    roots = sequences.select("conv_id", *(zero.alias(v) for v in [*NODE, "up_a", "up_b"]), F.lit(0).alias("text_bytes"), "weight", "leaf")
    paths = settle(prefixes.join(sequences, "conv_id").unionByName(roots), "conversation-paths")
    nodes = paths.groupBy(*NODE).agg(
        F.sum("weight").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.sum("leaf").alias("n_leaves"),
        F.min(F.when(F.col("leaf") == 1, F.col("conv_id"))).alias("owner"),
        *(F.max(v).alias(v) for v in ["up_a", "up_b", "text_bytes"]),
    )
    nodes = settle(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("text_bytes")), "conversation-nodes")

    # A node belongs to the smallest leaf below it, so each leaf owns the lower
    # end of its path.  What is saved below a node is the rest of its own leaf's
    # end and the whole ends of all other leaves below.
    piece = (-F.shiftright("depth", TURN_BITS)).alias("piece")
    below = running(nodes.select(*NODE, "owner", "saved", piece), "owner", [F.col("depth").desc()], F.sum, ["saved"])
    owned = nodes.groupBy("owner").agg(F.sum("saved").alias("owned"))
    leaf_paths = paths.where("leaf = 1").join(owned.withColumnRenamed("owner", "conv_id"), "conv_id")
    children = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"))
    sums = (
        leaf_paths.select(*NODE, "owned", zero.alias("children"))
        .unionByName(children.select(*NODE, zero.alias("owned"), F.lit(1).cast("long").alias("children")))
        .unionByName(
            below.join(owned, "owner").select(*NODE, (F.col("saved") - F.col("owned")).alias("owned"), zero.alias("children"))
        )
        .groupBy(*NODE)
        .agg(F.sum("owned").alias("saved_tokens"), F.sum("children").alias("n_children"))
    )

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop("saved")
        .join(sums, NODE)
        .join(hash_id_lists(ends), NODE, "left")
        .join(parents, ["depth", "up_a", "up_b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
