"""The trie of all conversations: which beginnings they share, and what a prefix cache would save.

Each distinct beginning of a conversation is a node. Conversations are dealt into
shards by their first turns, and every shard packs its part of the trie into a
double array over its own dense turn numbers. Beginnings with too many turns
below them for one shard are split by later turns; the few nodes above such a
split exist in several shards, and Spark merges their counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.llm.double_array import DoubleArray
from claimsight.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"
#: Beginnings with more turns below them than this are split over shards.
SHARD_TURNS = 500_000
#: Conversation ids that are hashed in one piece.
IDS_PER_PIECE = 1000

NODES = pa.schema([
    ("key", pa.binary()), ("parent_key", pa.binary()), ("above", pa.list_(pa.binary())), ("depth", pa.int64()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("words", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
NODE_COLUMNS = ("key binary, parent_key binary, above array<binary>, depth long, conv_id long, parent_conv_id long, "
                "n_convs long, n_children long, n_leaves long, words long, saved_tokens long, ends_sha256 string")


def conversation_paths(conversations: DataFrame, group: int = 20, heads: int = 4) -> DataFrame:
    """``conv_id, path, words``: every conversation after it borrowed the start of its group's first one.

    Conversation c takes its first h turns from conversation ``c - c % group``
    and goes on with its own turns after the first h; h is the CRC-32 of c
    modulo ``heads``. ``path`` joins 16-byte digests of the turns' role and
    text, ``words`` counts the words of each. Null roles and texts are empty, a
    null turn number comes first, and equal turn numbers follow their digests.
    Rows without a ``conv_id`` are left out. A conversation is one row of about
    50 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), (F.col("conv_id") - F.col("conv_id") % group).cast("long").alias("lender"),
        F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORDS)).alias("words")).alias("turn"))
    # Dealt out by lender once: its group's conversations are then put together and lent to without another shuffle.
    own = turns.repartition("lender").groupBy("lender", "conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    lent = F.max(F.when(F.col("conv_id") == F.col("lender"), F.slice("turns", 1, heads - 1))).over(Window.partitionBy("lender"))
    h = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % heads).cast("int")
    start = F.slice(F.coalesce("lent", F.array().cast(own.schema["turns"].dataType)), F.lit(1), h)
    rebuilt = own.withColumn("lent", lent).select("conv_id", F.concat(start, F.slice("turns", h + 1, F.size("turns"))).alias("turns"))
    return rebuilt.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


def id_digests(members: DataFrame) -> DataFrame:
    """``path_id, ends_sha256`` of ``path_id, conv_id``: SHA-256 of each path's ids, ascending and joined by commas.

    Ids are joined in bounded pieces first, and the pieces of a path are hashed
    one after another, so that no path's ids are ever held together.
    """
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")
    pieces = members.groupBy("path_id", piece).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state = None, None
        for batch in batches:
            paths, digests = [], []
            for path_id, ids in zip(batch.column("path_id").to_pylist(), batch.column("ids").to_pylist()):
                if path_id == path:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    paths.append(path)
                    digests.append(state.hexdigest())
                path, state = path_id, hashlib.sha256(ids.encode())
            yield pa.record_batch([pa.array(paths, pa.string()), pa.array(digests, pa.string())], ["path_id", "ends_sha256"])
        if state:
            yield pa.record_batch([[path], [state.hexdigest()]], ["path_id", "ends_sha256"])

    ordered = pieces.repartition("path_id").sortWithinPartitions("path_id", "piece")
    return ordered.mapInArrow(digest, "path_id string, ends_sha256 string")


def with_shards(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """``paths`` with ``whole_from``, the depth from which on a node lies in one shard only, and its ``shard``.

    A beginning of 1, 2, 4, ... turns is split further while the distinct
    paths through it have more than ``shard_turns`` turns together.
    """
    turns = F.size("words")
    begins = lambda depth: F.xxhash64(F.substring("path", F.lit(1), depth * 16))
    depths = F.filter(F.lit([1 << e for e in range(30)]), lambda d: d <= turns)
    beginnings = paths.select("path_id", turns.alias("turns"), F.explode(depths).alias("depth"), "path").select(
        "path_id", "turns", "depth", begins(F.col("depth")).alias("begins"))
    large = beginnings.groupBy("depth", "begins").agg(F.sum("turns").alias("below")).where(F.col("below") > shard_turns)
    split = beginnings.join(large, ["depth", "begins"]).groupBy("path_id").agg((F.max("depth") * 2).alias("split_at"))
    total = paths.agg(F.coalesce(F.sum(turns), F.lit(0))).first()[0]
    shards = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_turns))
    return paths.join(split, "path_id", "left").withColumn("whole_from", F.coalesce("split_at", F.lit(1))).withColumn(
        "shard", F.pmod(begins(F.col("whole_from")), F.lit(shards))).drop("split_at")


def shard_nodes(paths: pa.Table) -> pa.Table:
    """All nodes of one shard, from its distinct ``path, words, n, conv_id, ends_sha256, whole_from``.

    Nodes from ``whole_from`` on are complete. Those above it have a ``key``, the
    keys of their ancestors 1, 2, 4, ... steps up in ``above``, and counts of
    their complete children's subtrees only.
    """
    paths = paths.combine_chunks()
    texts = paths["path"].to_pylist()
    lengths = np.array([len(t) // 16 for t in texts], np.int64)
    digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), int(lengths.sum()), [None, pa.py_buffer(b"".join(texts))])
    turn_ids = digests.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    turn_words = pa.concat_arrays([c.flatten() for c in paths["words"].chunks]).to_numpy(zero_copy_only=False).astype(np.int64)
    members, smallest, whole_from = (paths[c].to_numpy() for c in ("n", "conv_id", "whole_from"))
    trie = DoubleArray(turn_ids, lengths)

    size = len(trie.check)
    n_convs, depths, words, leaves, saved, children = np.zeros((6, size), np.int64)
    conv_id, end, shared = np.full(size, np.iinfo(np.int64).max), np.full(size, -1), np.zeros(size, bool)
    n_convs[0], conv_id[0], shared[0] = members.sum(), smallest.min(), True
    end[0] = np.flatnonzero(lengths == 0)[0] if (lengths == 0).any() else -1
    starts = np.cumsum(lengths) - lengths
    split = np.flatnonzero(whole_from > 1)
    trail = {int(p): [0] for p in split}
    levels = [np.zeros(1, np.int64)]
    for depth, which, slots in trie.walk():
        np.add.at(n_convs, slots, members[which])
        np.minimum.at(conv_id, slots, smallest[which])
        depths[slots], words[slots] = depth, turn_words[starts[which] + depth - 1]
        above = depth < whole_from[which]
        shared[slots[above]] = True
        for path, slot in zip(which[above].tolist(), slots[above].tolist()):
            trail[path].append(slot)
        last = lengths[which] == depth
        end[slots[last]] = which[last]
        levels.append(np.unique(slots))

    nodes = np.concatenate(levels)
    whole = nodes[~shared[nodes]]
    np.add.at(children, trie.check[whole], 1)
    leaves[whole] = children[whole] == 0
    saved[whole] = (n_convs[whole] - 1) * words[whole]
    for level in reversed(levels[1:]):
        level = level[~shared[level]]
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])

    keys = {0: hashlib.blake2b(digest_size=16).digest()}
    ancestors = {0: []}
    for path, slots in trail.items():
        state = hashlib.blake2b(digest_size=16)
        for depth, slot in enumerate(slots[1:], 1):
            state.update(texts[path][16 * depth - 16:16 * depth])
            if slot not in keys:
                keys[slot] = state.digest()
                ancestors[slot] = [keys[slots[depth - (1 << e)]] for e in range(depth.bit_length())]
    parents = trie.check[nodes]
    below_shared = shared[parents] & (nodes > 0)
    ends = paths["ends_sha256"].combine_chunks()
    return pa.table([
        pa.array([keys.get(s) for s in nodes.tolist()], pa.binary()),
        pa.array([keys[p] if b else None for p, b in zip(parents.tolist(), below_shared.tolist())], pa.binary()),
        pa.array([ancestors.get(s) for s in nodes.tolist()], pa.list_(pa.binary())),
        depths[nodes], conv_id[nodes], pa.array(conv_id[parents], mask=shared[parents]), n_convs[nodes], children[nodes],
        leaves[nodes], words[nodes], saved[nodes], ends.take(pa.array(end[nodes], mask=end[nodes] < 0))], schema=NODES)


def merge_shared(nodes: DataFrame) -> DataFrame:
    """The nodes above the shards' own parts, once each, with the counts of all shards and of each other.

    Subtree totals reach twice as far down with every step: a node adds the
    totals of the nodes 1, 2, 4, ... steps below it.
    """
    merged = nodes.where("key is not null").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("above").alias("above"), F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("whole_children"),
        F.sum("n_leaves").alias("n_leaves"), F.first("words").alias("words"), F.sum("saved_tokens").alias("saved_tokens"),
        F.max("ends_sha256").alias("ends_sha256"))
    merged = materialize(merged, "shared-nodes")
    inner = merged.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("inner"))
    children = F.col("whole_children") + F.coalesce("inner", F.lit(0))
    totals = merged.join(inner, "key", "left").withColumn("n_children", children).withColumns({
        "n_leaves": F.col("n_leaves") + F.when(children == 0, 1).otherwise(0),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")})
    for step in range(merged.agg(F.coalesce(F.max(F.size("above")), F.lit(0))).first()[0]):
        totals = materialize(totals, "shared-totals")
        below = totals.where(F.size("above") > step).groupBy(F.get("above", F.lit(step)).alias("key")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        totals = totals.join(below, "key", "left").withColumns({
            "n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
            "saved_tokens": F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))}).drop("more_leaves", "more_saved")
    return totals


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie of :func:`conversation_paths`, the root included; none without conversations.

    ``conv_id`` (smallest member), ``depth, parent_conv_id, n_convs, n_children,
    n_leaves``, ``saved_tokens`` (words that a cache of shared beginnings would
    not read again) and ``ends_sha256`` (of the ids that end there).
    """
    members = materialize(conversation_paths(conversations).withColumn("path_id", F.md5("path")), "conversation-paths")
    # Copies are counted before the shuffle, so a conversation that is repeated very often stays one row a task.
    distinct = members.groupBy("path_id", "path", "words").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    paths = materialize(distinct.join(id_digests(members.select("path_id", "conv_id")), "path_id"), "distinct-paths")
    shards = with_shards(paths, shard_turns).groupBy("shard")
    nodes = materialize(shards.applyInArrow(shard_nodes, NODE_COLUMNS), "trie-nodes")
    shared = materialize(merge_shared(nodes), "shared-nodes")
    parent = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    columns = ["depth", "conv_id", "parent_key", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.where("key is null").select(*columns, "parent_conv_id").unionByName(
        shared.select(*columns, F.lit(None).cast("long").alias("parent_conv_id")))
    return every.join(parent, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
