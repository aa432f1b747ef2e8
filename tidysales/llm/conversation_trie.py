"""A trie of conversation openings: which turns conversations share, and what sharing them saves.

Only branching points and ends of conversations are stored as nodes; a node stands for
the whole run of turns since the one above it. It is found under its handle, the depth
in that run that is divisible by the highest power of two. A conversation therefore
finds the node where it leaves the trie by binary search over its own length, one
equality join per step. Conversations come in batches: the runs that a batch leaves are
opened and cut anew together with the new turns, all at once. At the end every run is
expanded into one row per depth.

Turns are known by 128-bit digests of role and text, and openings by combined digests of
their turns, so that neither long texts nor long conversations are ever put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidysales.llm.ordering import numbered
from tidysales.workspace import stored

BATCHES = 2
#: Turns that are combined in one run before the results of runs are combined.
RUN = 4096
KEY = ["depth", "a", "b"]
_EMPTY = hashlib.sha256(b"").hexdigest()


def turns_in_order(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv``, ``position`` (from 1), ``size`` (turns of the conversation) and a digest of every turn (``role``, ``text``, ``bytes``).

    A null turn number comes first; turns that share a number are ordered by role, then by
    the digest of their text. Null roles and texts count as empty, repeated rows are
    turns of their own, and rows without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digests = [F.xxhash64(role, text).alias("role"), F.xxhash64(F.lit(1), text, role).alias("text"), F.octet_length(text).cast("long").alias("bytes")]
    rows = conversations.select(F.col(id_col).alias("conv"), F.col(turn_col).alias("_turn"), role.alias("_role"), *digests).dropna(subset=["conv"])
    placed = numbered(rows.checkpoint(), "conv", ["_turn", "_role", "role"])
    return placed.select("conv", (F.col("position") + 1).alias("position"), "size", "role", "text", "bytes")


def _paths(turns: DataFrame) -> DataFrame:
    """Each opening of each conversation: ``a`` and ``b`` identify it, ``up_a`` and ``up_b`` the one before; ``total`` counts its bytes."""
    mixed = [F.xxhash64(F.col(c), F.col("position"), F.lit(k)).alias(n) for k, (c, n) in enumerate([("role", "own_a"), ("text", "own_b")])]
    own = turns.filter("position > 0").select("conv", F.col("position").alias("depth"), "bytes", *mixed, F.floor(F.col("position") / RUN).alias("run"))
    within = Window.partitionBy("conv", "run").orderBy("depth")
    sums = lambda window=None: [
        (f if window is None else f.over(window)) for f in (F.bit_xor("own_a"), F.bit_xor("own_b"), F.sum("bytes"))
    ]
    a, b, total = sums(within)
    running = own.withColumns({"a": a, "b": b, "total": total})
    runs = own.groupBy("conv", "run").agg(*(c.alias(n) for c, n in zip(sums(), ("own_a", "own_b", "bytes"))))
    a, b, total = sums(Window.partitionBy("conv").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    earlier = runs.select("conv", "run", a.alias("e_a"), b.alias("e_b"), total.alias("e_total")).dropna(subset=["e_a"])
    added = lambda name: F.col(name).bitwiseXOR(F.coalesce(f"e_{name}", F.lit(0)))
    joined = running.join(earlier, ["conv", "run"], "left").select(
        "conv", "depth", added("a").alias("a"), added("b").alias("b"), (F.col("total") + F.coalesce("e_total", F.lit(0))).alias("total"), "bytes", "own_a", "own_b"
    )
    return joined.withColumns({"up_a": F.col("a").bitwiseXOR(F.col("own_a")), "up_b": F.col("b").bitwiseXOR(F.col("own_b"))}).drop("own_a", "own_b")


def _handle(above: Column, depth: Column) -> Column:
    """The number in (above, depth] that the highest power of two divides."""
    zeros = F.length(F.bin(above.bitwiseXOR(depth))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", depth, zeros), zeros)


def _leave(strings: DataFrame, paths: DataFrame, trie: DataFrame) -> DataFrame:
    """For each of ``strings(conv, depth)``: ``start``, the depth of the last node it passes, and ``exit``, the node in whose run it ends or leaves, if any."""
    at = paths.select("conv", F.col("depth").alias("probe"), "a", "b")
    node = F.struct(*KEY, "conv", "above").alias("found")
    handles = trie.select(F.col("handle").alias("probe"), F.col("handle_a").alias("a"), F.col("handle_b").alias("b"), node)
    none = F.lit(None).cast(handles.schema["found"].dataType)
    state = strings.select("conv", F.lit(0).cast("long").alias("low"), F.col("depth").alias("high"), none.alias("node"))
    settled = []
    while not state.isEmpty():
        probed = state.withColumn("probe", _handle(F.col("low"), F.col("high"))).join(at, ["conv", "probe"]).join(handles, ["probe", "a", "b"], "left")
        moved = probed.select(
            "conv",
            F.coalesce("found.depth", "low").alias("low"),
            F.when(F.col("found").isNull(), F.col("probe") - 1).otherwise(F.col("high")).alias("high"),
            F.coalesce("found", "node").alias("node"),
        ).checkpoint()
        settled.append(moved.filter("low >= high").select("conv", "low", "node"))
        state = moved.filter("low < high")
    reached = reduce(DataFrame.union, settled)
    # Of the last node, only the handle was compared; past it, the conversation may go another way.
    opening = at.select("conv", F.col("probe").alias("low"), "a", "b")
    passed = reached.join(opening, ["conv", "low"], "left").withColumn(
        "whole", F.col("node").isNull() | F.coalesce((F.col("a") == F.col("node.a")) & (F.col("b") == F.col("node.b")), F.lit(False))
    ).select("conv", "low", "node", "whole")
    inside = passed.filter("not whole").select("conv", F.col("node.above").alias("start"), F.col("node").alias("exit"))
    runs = trie.select(F.col("above").alias("low"), F.col("first_a").alias("a"), F.col("first_b").alias("b"), node.alias("exit"))
    following = at.select("conv", (F.col("probe") - 1).alias("low"), "a", "b")
    after = passed.filter("whole").join(following, ["conv", "low"], "left").join(runs, ["low", "a", "b"], "left")
    return inside.union(after.select("conv", F.col("low").alias("start"), "exit")).checkpoint()


def _cut(pieces: DataFrame) -> DataFrame:
    """The nodes of the trie over ``pieces(conv, start, depth, a, b, up_a, up_b, ends)``, openings below the depth ``start`` of a known node.

    Each opening is left to the first conversation that has it. Where such a chain of
    openings begins, another conversation goes on in another way, so a node is above it.
    """
    openings = pieces.groupBy(*KEY, "up_a", "up_b").agg(F.min(F.struct("conv", "start")).alias("chain"), F.max("ends").alias("ends"))
    following = openings.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("ways"))
    marked = openings.join(following, KEY, "left").withColumn("node", F.when(F.col("ends") | (F.col("ways") > 1), F.col("depth")))
    down, up = Window.partitionBy("chain").orderBy("depth"), Window.partitionBy("chain").orderBy(F.desc("depth"))
    before = F.last("node", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, -1))
    runs = marked.withColumn("above", F.coalesce(before, F.first("depth").over(down) - 1)).withColumn("below", F.last("node", ignorenulls=True).over(up))
    one = lambda depth, a="a", b="b": F.max(F.when(F.col("depth") == depth, F.struct(a, b)))
    handle = _handle(F.col("above"), F.col("below"))
    first = F.col("above") + 1
    cut = runs.groupBy("chain", "above", "below").agg(
        one(F.col("below")).alias("last"), one(handle).alias("held"), one(first).alias("first"), one(first, "up_a", "up_b").alias("up")
    )
    return cut.select(
        F.col("below").alias("depth"), "last.a", "last.b", F.col("chain.conv").alias("conv"), "above", F.col("up.up_a").alias("above_a"), F.col("up.up_b").alias("above_b"),
        F.col("first.a").alias("first_a"), F.col("first.b").alias("first_b"), handle.alias("handle"), F.col("held.a").alias("handle_a"), F.col("held.b").alias("handle_b"),
    )


def insert(strings: DataFrame, paths: DataFrame, trie: DataFrame | None = None) -> DataFrame:
    """``trie`` with the conversations ``strings(conv, depth)`` added, whose openings are among ``paths``, as are those of earlier batches."""
    own = paths.join(strings.select("conv", F.col("depth").alias("length")), "conv")
    if trie is None:
        pieces = own.withColumn("start", F.lit(0).cast("long"))
        return _cut(_piece(pieces)).checkpoint()
    if strings.isEmpty():
        return trie
    left = _leave(strings, paths, trie)
    added = own.join(left.select("conv", "start"), "conv").filter("depth > start")
    opened = left.filter("exit is not null").select("exit.*").distinct().checkpoint()
    reopened = paths.join(opened.select("conv", F.col("above").alias("start"), F.col("depth").alias("length")), "conv").filter("depth > start and depth <= length")
    return trie.join(opened, KEY, "left_anti").unionByName(_cut(_piece(added).union(_piece(reopened)))).checkpoint()


def _piece(rows: DataFrame) -> DataFrame:
    return rows.select("conv", "start", *KEY, "up_a", "up_b", (F.col("depth") == F.col("length")).alias("ends"))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ascending ids, joined by commas, of the conversations that end at each of ``ends(conv, depth, a, b)``.

    The sorted ids pass through one after another, so that any number may end at one place.
    """
    kind = ends.schema["conv"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, count, running = None, None, 0, None
        for batch in batches:
            done = []
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)])
            ids = batch.column(3)
            starts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1, [len(ids)]]) if len(ids) else np.zeros(1, int)
            for low, high in zip(starts.tolist(), starts[1:].tolist()):
                own, part = tuple(keys[:, low].tolist()), ids[low:high].to_pylist()
                if own != key:
                    if key is not None:
                        done.append((*key, first, count, running.hexdigest()))
                    key, first, count, running = own, part[0], 0, hashlib.sha256()
                running.update(("," * (count > 0) + ",".join(map(str, part))).encode())
                count += len(part)
            yield _batch(done, ids.type)
        if key is not None:
            yield _batch([(*key, first, count, running.hexdigest())], ids.type)

    ordered = ends.select(*KEY, "conv").repartition(*KEY).sortWithinPartitions(*KEY, "conv")
    return ordered.mapInArrow(digest, f"depth long, a long, b long, first {kind}, members long, ends_sha256 string")


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), id_type, pa.int64(), pa.string()]
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["depth", "a", "b", "first", "members", "ends_sha256"])


def _totals(nodes: DataFrame) -> DataFrame:
    """Each node's ``convs``, ``conv_id``, ``leaves``, ``through`` and ``within`` summed over its subtree.

    Each round adds what lies up to twice as far below, so rounds follow the logarithm of the height.
    """
    values = ["convs", "conv_id", "leaves", "through", "within"]
    summed = [F.sum("convs").alias("d_convs"), F.min("conv_id").alias("d_conv_id"), F.sum("leaves").alias("d_leaves"), F.sum("through").alias("d_through"), F.sum("within").alias("d_within")]
    reach = stored(nodes.select("node", F.when(F.col("above.depth") > 0, F.col("above")).alias("far"), *values))
    while not reach.filter("far is not null").isEmpty():
        below = reach.filter("far is not null").groupBy(F.col("far").alias("node")).agg(*summed)
        further = reach.select(F.col("node").alias("far"), F.col("far").alias("next"))
        plus = lambda c: F.least(c, f"d_{c}") if c == "conv_id" else F.col(c) + F.coalesce(f"d_{c}", F.lit(0))
        reach = stored(reach.join(further, "far", "left").join(below, "node", "left").select("node", F.col("next").alias("far"), *(plus(c).alias(c) for c in values)))
    return reach.drop("far")


def openings(turns: DataFrame, batches: int = BATCHES) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns(conv, position, role, text, bytes)``.

    ``position`` counts from 1 without gaps; a row at position 0 stands for the beginning,
    which only conversations without turns need. Returned are ``conv_id`` (the smallest
    conversation with this opening), ``depth`` (its turns), ``parent_conv_id`` (the same of
    the opening one turn shorter), ``n_convs`` (conversations with it), ``n_children``
    (ways in which they go on), ``n_leaves`` (of its continuations, those that none
    continues), ``saved_tokens`` (bytes of text that are stored once instead of once per
    conversation, from here on) and ``ends_sha256`` (of the ids of conversations that end
    here). The opening of no turns is a row, too. An empty table gives no rows.
    """
    paths = _paths(turns).checkpoint()
    last = turns.groupBy("conv").agg(F.max("position").alias("depth"))
    zero = F.lit(0).cast("long")
    ends = last.join(paths, ["conv", "depth"], "left").select("conv", "depth", *(F.coalesce(c, zero).alias(c) for c in ("a", "b", "total"))).checkpoint()
    # Conversations that are equal throughout are inserted once.
    strings = ends.filter("depth > 0").groupBy(KEY).agg(F.min("conv").alias("conv")).checkpoint()
    known = paths.join(strings.select("conv"), "conv", "left_semi").checkpoint()
    trie = None
    for batch in range(batches):
        trie = insert(strings.filter(F.pmod(F.xxhash64("conv"), F.lit(batches)) == batch), known, trie)

    key, above = F.struct(*KEY), F.struct(F.col("above").alias("depth"), F.col("above_a").alias("a"), F.col("above_b").alias("b"))
    ended = _digests(ends).select(F.struct(*KEY).alias("node"), "first", "members", "ends_sha256").checkpoint()
    sizes = known.select("conv", "depth", "total")
    lengths = trie.select(key.alias("node"), above.alias("above"), "conv", "depth", F.col("above").alias("up"))
    lengths = lengths.join(sizes, ["conv", "depth"]).join(sizes.select("conv", F.col("depth").alias("up"), F.col("total").alias("before")), ["conv", "up"], "left")
    ways = trie.groupBy(above.alias("node")).agg(F.count("*").alias("n_children")).checkpoint()
    nodes = lengths.join(ended, "node", "left").join(ways, "node", "left").select(
        "node", "above", "conv", "total", F.coalesce("n_children", zero).alias("n_children"), "ends_sha256",
        F.coalesce("members", zero).alias("convs"), F.col("first").alias("conv_id"), F.col("n_children").isNull().cast("long").alias("leaves"),
        # Bytes of the conversations that end here, and bytes of this node's own turns.
        (F.coalesce("members", zero) * F.col("total")).alias("through"), (F.col("total") - F.coalesce("before", zero)).alias("within"),
    ).checkpoint()
    totals = _totals(nodes).checkpoint()
    shared = nodes.select("node", "above", "conv", "total", "n_children", "ends_sha256", F.col("within").alias("own")).join(totals, "node")
    upper = totals.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv_id"))
    shared = shared.join(upper, "above", "left")
    smallest, count, through = ends.agg(F.min("conv"), F.count("*"), F.sum("total")).first()

    runs = shared.select("conv", F.col("above.depth").alias("up"), F.col("node.depth").alias("low"), *(c for c in shared.columns if c not in ("conv", "node", "above")), F.col("total").alias("end"))
    each = runs.drop("total").join(known, "conv").filter("depth > up and depth <= low")
    at_node = F.col("depth") == F.col("low")
    before = F.col("total") - F.col("bytes")
    expanded = each.select(
        "conv_id", "depth",
        F.when(F.col("depth") > F.col("up") + 1, F.col("conv_id")).otherwise(F.coalesce("above_conv_id", F.lit(smallest))).alias("parent_conv_id"),
        F.col("convs").alias("n_convs"),
        F.when(at_node, F.col("n_children")).otherwise(F.lit(1)).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        # All bytes from here on, once per conversation, less the same once per opening.
        (F.col("through") - F.col("convs") * before - (F.col("within") - F.col("own") + F.col("end") - before)).alias("saved_tokens"),
        F.when(at_node, F.col("ends_sha256")).alias("ends_sha256"),
    )
    expanded = expanded.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_EMPTY)))
    if not count:
        return expanded
    kept, leaves = nodes.agg(F.sum("within"), F.sum("leaves")).first()
    ended_at_once = ended.filter("node.depth = 0").select("ends_sha256").first()
    ways_on = ways.filter("node.depth = 0").select("n_children").first()
    root = (smallest, 0, None, count, ways_on[0] if ways_on else 0, leaves or 1, through - (kept or 0), ended_at_once[0] if ended_at_once else _EMPTY)
    return expanded.union(turns.sparkSession.createDataFrame([root], expanded.schema))
