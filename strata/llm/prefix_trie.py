"""Counts what conversations have in common from their beginnings on.

Conversations are read as sequences of turns (role and text).  Every distinct
sequence of first turns is a node of a trie; the root has none.  For each node
the operator tells how many conversations begin that way, how they go on, and
how many words a model server would save by processing shared turns once.

1. Every conversation becomes a path: the digests of its turns, one behind the
   other.  Its texts don't travel any further.
2. Paths are sorted over the cluster.  Each task takes them in order and cuts
   them into shards of bounded size, so a beginning that very many conversations
   share is simply spread over many shards.
3. A shard numbers its turns and packs its paths into a double array: the child
   of a node by turn ``t`` lies at ``base[node] + t``, where ``check`` names
   the node.  Walking all paths through it at once gives the nodes and counts.
4. Only nodes on the first and the last path of a shard can go on in another.
   These few are merged over all shards, and what they hold themselves is
   added to the nodes above them.

Null roles and texts are empty.  Turns are taken by their number, null first;
turns of equal number, repeated rows too, in an order that role and text
decide.  A conversation listed without turns belongs to the root alone.  Rows
without a ``conv_id`` belong to no conversation.  Without any conversation there
are no nodes.  Texts may have any length.  The merge in step 4 grows with the
square of the turns of the few conversations at the ends of shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.sizing import broadcast_if_small
from strata.workdir import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
# Characters that stand for one turn in a path.
KEY = 32
# Turns after which a shard ends.
SHARD_TURNS = 200_000
# Ids that travel in one row.
ID_RANGE = 100_000


class DoubleArray:
    """A trie over sequences of small numbers, packed into two arrays."""

    def __init__(self):
        self.base, self.check = np.zeros(1, np.int64), np.zeros(1, np.int64)
        # Places from ``end`` on are free (-1), and so may be some from ``free`` on.
        self.free = self.end = 1

    def _room(self, size: int) -> None:
        more = max(size, 2 * len(self.check)) - len(self.check)
        if size > len(self.check):
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])

    def _place(self, parents: np.ndarray, symbols: np.ndarray, places: np.ndarray) -> None:
        self.base[parents] = places - symbols
        self.check[places] = parents
        self.end = max(self.end, int(places.max(initial=0)) + 1)
        while self.free < self.end and self.check[self.free] >= 0:
            self.free += 1

    def add(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Gives nodes that have none yet their children.

        Children of one parent stand together, in the order of their symbols.
        """
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            family = slice(start, start + size)
            shift = symbols[family] - symbols[start]
            self._room(self.end + int(shift[-1]) + 1)
            free = self.free + np.flatnonzero(self.check[self.free : self.end + 1] < 0)
            at, step, fits = 0, max(1, 65536 // size), []
            while not len(fits):  # all fit at the end
                some = free[at : at + step]
                fits = some[(self.check[some[:, None] + shift] < 0).all(axis=1)]
                at += step
            self._place(parents[family], symbols[family], fits[0] + shift)
        only = starts[sizes == 1]  # fits anywhere
        self._room(self.end + len(only))
        free = self.free + np.flatnonzero(self.check[self.free : self.end + len(only)] < 0)
        self._place(parents[only], symbols[only], free[: len(only)])

    def walk(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The child of each node by its symbol, or -1."""
        places = self.base[nodes] + symbols
        places[(places < 1) | (places >= self.end)] = 0
        return np.where((places > 0) & (self.check[places] == nodes), places, -1)


NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, path string, parent_path string, words long"
)


def shard_nodes(paths: list[str], convs: np.ndarray, least: np.ndarray, ends: list[str], words: np.ndarray) -> pa.RecordBatch:
    """The nodes of ascending distinct ``paths``, with their numbers of conversations,
    least ids and digests of ids; ``words`` are those of all turns in order.

    Nodes that other shards may share have a ``path``.  They lack what they hold
    themselves in ``n_leaves`` and ``saved_tokens``, and each other as children.
    """
    turns = np.array([len(p) // KEY for p in paths])
    first = np.cumsum(turns) - turns
    keys = pa.Array.from_buffers(pa.binary(KEY), int(turns.sum()), [None, pa.py_buffer("".join(paths).encode())])
    codes = keys.dictionary_encode().indices.to_numpy()
    trie, number, numbers = DoubleArray(), np.full(codes.max(initial=-1) + 1, -1), 0
    node, live = np.zeros(len(paths), np.int64), np.arange(len(paths))
    # Of each level: node, parent, first path, conversations, least id, words, whether shared.
    levels = [[np.zeros(1, np.int64)] * 3 + [convs.sum(keepdims=True), least.min(keepdims=True), np.zeros(1, np.int64), np.ones(1, bool)]]
    for depth in range(turns.max()):
        live = live[turns[live] > depth]
        turn, parent = codes[first[live] + depth], node[live]
        heads = np.flatnonzero((np.diff(parent, prepend=-1) != 0) | (np.diff(turn, prepend=-1) != 0))
        # Turns are numbered as they come up, so that new siblings fit side by side.
        fresh, at = np.unique(turn[heads][number[turn[heads]] < 0], return_index=True)
        number[fresh[np.argsort(at)]] = numbers + np.arange(len(fresh))
        numbers += len(fresh)
        symbol = number[turn]
        families = np.cumsum(np.diff(parent[heads], prepend=-1) != 0)
        order = heads[np.lexsort((symbol[heads], families))]
        trie.add(parent[order], symbol[order])
        node[live] = trie.walk(parent, symbol)
        lasts = np.append(heads[1:], len(live)) - 1
        levels.append([
            node[live[heads]], parent[heads], live[heads], np.add.reduceat(convs[live], heads), np.minimum.reduceat(least[live], heads),
            words[first[live[heads]] + depth], (live[heads] == 0) | (live[lasts] == len(paths) - 1),
        ])
    children, leaves, saved, names = (np.zeros(trie.end, np.int64) for _ in range(4))
    shared = np.zeros(trie.end, bool)
    for nodes, parents, _, n, ids, length, open_ in reversed(levels):
        leaves[nodes] += (children[nodes] == 0) & ~open_
        saved[nodes] += (n - 1) * length * ~open_
        names[nodes], shared[nodes] = ids, open_
        if nodes[0]:
            for total, part in ((children, ~open_), (leaves, leaves[nodes]), (saved, saved[nodes])):
                np.add.at(total, parents, part)
    depth = np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])
    nodes, parents, path, n, ids, length, open_ = map(np.concatenate, zip(*levels))
    cut = lambda which, up: [paths[p][: KEY * (d - up)] if w else None for p, d, w in zip(path.tolist(), depth.tolist(), which.tolist())]
    columns = [
        ids, depth, pa.array(names[parents], mask=shared[parents]), n, children[nodes], leaves[nodes], saved[nodes],
        pa.array([ends[p] if t == d else None for p, t, d in zip(path.tolist(), turns[path].tolist(), depth.tolist())], pa.string()),
        pa.array(cut(open_, 0), pa.string()), pa.array(cut(shared[parents] & (depth > 0), 1), pa.string()), length,
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [field.split()[0] for field in NODE.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of rows (path, words, ids) that come by path and then ascending ids."""
    paths, convs, least, ends, words, size = [], [], [], [], [], 0

    def nodes() -> pa.RecordBatch:
        digests = [e.hexdigest() for e in ends]
        return shard_nodes(paths, np.array(convs), np.array(least), digests, np.array(list(chain.from_iterable(words)), np.int64))

    for batch in batches:
        for path, length, ids in zip(*(batch[c].to_pylist() for c in ("path", "words", "ids"))):
            listed = ",".join(map(str, ids)).encode()
            if paths and path == paths[-1]:
                convs[-1] += len(ids)
                ends[-1].update(b"," + listed)
                continue
            if size > shard_turns:
                yield nodes()
                paths, convs, least, ends, words, size = [], [], [], [], [], 0
            for column, value in zip((paths, convs, least, ends, words), (path, len(ids), ids[0], hashlib.sha256(listed), length)):
                column.append(value)
            size += 1 + len(length)
    if paths:
        yield nodes()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, ``path`` and the ``words`` of each turn, for every conversation of
    ``turns`` (conv_id, turn, role, text) or of ``conversations`` (conv_id)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", key.alias("key"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    # Nulls, which stand for no turn, are not collected.
    listed = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return listed.select(F.col("conv_id").cast("long").alias("conv_id"), F.array_join("t.key", "").alias("path"), F.col("t.words").alias("words"))


def shared_beginnings(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS
) -> DataFrame:
    """The nodes of all conversations' trie.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) may
    list further ones without turns.  A node is told by its least ``conv_id`` and
    ``depth``, its parent by ``parent_conv_id``.  ``n_convs`` conversations begin
    with it; ``n_children`` nodes follow it; ``n_leaves`` nodes of its subtree,
    itself included, have none; ``saved_tokens`` sums over that subtree the words
    of each node's last turn for every conversation but one.  ``ends_sha256`` is
    the digest of the ids, ascending and joined by commas, that end with it.
    """
    shared_dir(turns.sparkSession)
    # Equal conversations travel as lists of ids, so no path is repeated for each of them.
    copies = conversation_paths(turns, conversations).groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.first("words").alias("words"), F.sort_array(F.collect_list("conv_id")).alias("ids")
    )
    parts = copies.repartitionByRange("path").sortWithinPartitions("path", "range").select("path", "words", "ids")
    nodes = parts.mapInArrow(lambda batches: _shards(batches, shard_turns), NODE).checkpoint(eager=True)

    above = F.substring("path", F.lit(1), F.col("depth").cast("int") * KEY - KEY)
    upper = nodes.where(F.col("path").isNotNull()).groupBy("path", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.max("words").alias("words"),
    ).withColumn("parent_path", F.when(F.col("depth") > 0, above))
    children = upper.groupBy(F.col("parent_path").alias("path")).agg(F.count(F.lit(1)).alias("more"))
    upper = upper.join(children, "path", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    upper = upper.drop("more").checkpoint(eager=True)
    own = upper.select(
        F.explode(F.sequence(F.lit(0), F.col("depth").cast("int"))).alias("up"), F.col("path").alias("whole"),
        (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    ).groupBy(F.substring("whole", F.lit(1), F.col("up") * KEY).alias("path")).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    upper = upper.join(own, "path").select(
        *[c for c in upper.columns if c not in ("n_leaves", "saved_tokens")],
        (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"), (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"),
    )
    inner = nodes.where(F.col("path").isNull())
    names = broadcast_if_small(upper.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("named")), materialize=True)
    return inner.unionByName(upper, allowMissingColumns=True).join(names, "parent_path", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "named").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
