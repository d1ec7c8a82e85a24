"""The trie of conversation prefixes: which openings conversations share, and what caching them saves.

A node is a distinct sequence of first turns.  Conversations are cut into blocks
of ``BLOCK`` turns, whose ids lie in columns side by side, and one SQL ``ROLLUP``
over these columns aggregates all prefixes of a block together;
``grouping_id`` tells their lengths.  A block is keyed by the node that the
blocks before it lead to, so conversations of any length are aggregated at once.

A turn's id is a 96-bit hash of its position, role and text, and a node's name is
the sum of the ids on its path.  So a node names its parent, and a long
conversation is summed in many tasks.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.operators.sequence import running_totals
from chainlens.session import scratch_path

BLOCK = 8
IDS_PER_TEXT = 4096
WORD = r"[^\x20\x09-\x0D]+"

ROLLUP = """
SELECT block, start, {columns}, {size} - bit_count(grouping_id()) AS level, {aggregates}
FROM {{blocks}}
GROUP BY block, start, ROLLUP ({columns})
"""


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _turn_id(position: Column, said: Column) -> Column:
    digits = F.sha2(F.concat_ws(" ", position, said), 256)
    high, low = (F.conv(F.substring(digits, at, 12), 16, 10).cast("decimal(20,0)") for at in (1, 13))
    return (high * F.lit(1 << 48) + low).cast("decimal(38,0)")


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and ``BLOCK`` positions: turn ids ``t0`` on, words ``w0`` on, and the names before and after.

    Position 0 is a turn without text that all conversations share: the root.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"),
        F.sha2(F.concat(F.length(role), F.lit(" "), role, text), 256).alias("said"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.lit(1).alias("one"),
    )
    said = _stored(said, "turns")
    placed = running_totals(said, ["conv_id"], ["turn", "said"], {"one": "position"})
    members = said.select("conv_id")
    if conversations is not None:
        members = members.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    roots = members.distinct().select("conv_id", F.lit(0).alias("position"), F.lit(0).cast("decimal(38,0)").alias("id"), F.lit(0).alias("words"))
    rows = placed.select("conv_id", "position", _turn_id(F.col("position"), F.col("said")).alias("id"), "words").unionByName(roots)
    slot = F.col("position") % BLOCK
    blocks = rows.groupBy("conv_id", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        *(F.max(F.when(slot == i, F.col("id"))).alias(f"t{i}") for i in range(BLOCK)),
        *(F.max(F.when(slot == i, F.col("words"))).alias(f"w{i}") for i in range(BLOCK)),
        F.sum("id").cast("decimal(38,0)").alias("length"),
    )
    summed = running_totals(_stored(blocks, "turn-blocks"), ["conv_id"], ["block"], {"length": "end"})
    return _stored(summed.withColumn("start", (F.col("end") - F.col("length")).cast("decimal(38,0)")).drop("length"), "turn-blocks")


def _prefixes(blocks: DataFrame, aggregates: str) -> DataFrame:
    """One row per node: its ``name``, ``depth``, the id of its last turn, and ``aggregates`` over its conversations."""
    columns = [f"t{i}" for i in range(BLOCK)]
    rolled = blocks.sparkSession.sql(ROLLUP.format(columns=", ".join(columns), size=BLOCK, aggregates=aggregates), blocks=blocks)
    # Conversations that ended before a level, and the block's start itself, have fewer ids than the level or none.
    filled = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    path = sum((F.coalesce(F.col(c), F.lit(0)) for c in columns), F.col("start")).cast("decimal(38,0)")
    nodes = rolled.where((F.col("level") > 0) & (filled == F.col("level")))
    return nodes.select(
        path.alias("name"),
        (F.col("block") * BLOCK + F.col("level") - 1).alias("depth"),
        F.coalesce(*reversed(columns)).alias("last"),
        *(c for c in rolled.columns if c not in (*columns, "block", "start")),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns``: ``conv_id``, ``turn`` (its order), ``role``, ``text``.
    ``conversations`` (``conv_id``) may name further ones, without turns.

    Nodes: ``name`` and ``parent`` (decimal; null for the root), ``depth``,
    ``conv_id`` (the smallest member), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes of the subtree, itself included)
    and ``saved_tokens``: the words that need no second reading if every prefix is
    read once, summed over the subtree.  Ends: ``conv_id``, ``name``.

    A null turn comes first; a null role or text is empty; rows with equal turns are
    ordered by a hash of what they say, and repeated rows are turns of their own.
    Rows without ``conv_id`` are left out.  Other columns are ignored.  Without
    conversations there are no nodes.
    """
    blocks = _blocks(turns, conversations)
    words = ", ".join(f"max(w{i})" for i in range(BLOCK))
    found = _prefixes(blocks, f"min(conv_id) AS conv_id, count(*) AS n_convs, array({words}) AS words")
    nodes = _stored(
        found.select(
            "name",
            F.when(F.col("depth") > 0, (F.col("name") - F.col("last")).cast("decimal(38,0)")).alias("parent"),
            "depth",
            "conv_id",
            "n_convs",
            ((F.col("n_convs") - 1) * F.get("words", F.col("level") - 1)).alias("saved"),
        ),
        "trie-nodes",
    )
    parents = nodes.join(nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    # What a conversation brings to every node that it belongs to: the savings of the nodes in which it is the
    # smallest member, and the leaf among these.  Those above a node are taken off again for its smallest member.
    known = _stored(parents.join(children, "name", "left").fillna(0, "n_children"), "trie-nodes")
    shares = known.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    shared = blocks.join(shares, "conv_id", "left").fillna(0, ["saved", "leaf"])
    subtrees = _prefixes(shared, "sum(saved) AS below, sum(leaf) AS n_leaves").select("name", "below", "n_leaves")
    above = running_totals(known, ["conv_id"], ["depth"], {"saved": "upto"})
    trie = above.join(subtrees, "name").select(
        "name", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("below") - F.col("upto") + F.col("saved")).alias("saved_tokens"),
    )
    ends = blocks.groupBy("conv_id").agg(F.max_by("end", "block").alias("name"))
    return trie, ends


def member_digests(members: DataFrame, group: str) -> DataFrame:
    """SHA-256 of each group's ``conv_id`` values, ascending and joined by commas.

    ``members``: the group's column and ``conv_id``, each id once.  Ids are joined
    in ranges, and a group's ranges are hashed one after another, so a group of any
    size needs little memory.
    """
    ranges = members.groupBy(F.col(group).cast("string").alias("name"), F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("range"))
    texts = ranges.agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == current:
                    state.update(b",")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield _digest_rows(done)
        yield _digest_rows([(current, state.hexdigest())] if state else [])

    ordered = texts.repartition("name").sortWithinPartitions("name", "range").select("name", "ids")
    found = ordered.mapInArrow(digest, "name string, sha256 string")
    return found.select(F.col("name").cast(members.schema[group].dataType).alias(group), "sha256")


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["name", "sha256"])


def prefix_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, each named by its smallest member and depth, with a digest of the conversations that end there."""
    trie, ends = prefix_trie(turns, conversations)
    return trie.join(member_digests(ends, "name"), "name", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
