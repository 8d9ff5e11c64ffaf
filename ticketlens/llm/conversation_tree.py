"""The tree of shared beginnings of conversations, with totals over its subtrees.

Conversations that start with the same turns share the nodes of those turns, so
a model needs to read them once.  A node stands for a sequence of turns, and its
parent for the sequence without the last one.

Totals over subtrees are gathered by centroid decomposition.  The centroid of a
component is the deepest node that most of its conversations pass: as many as
the largest power of two that its top has.  The path from the centroid to the
top is taken out, which leaves components with half the conversations at most.
They are summed first, and their totals are then added along that path.  So the
number of rounds grows with the logarithm of the number of conversations,
however deep the tree is, and each node takes part in one round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.sources.store import scratch_dir, written

#: Node of the empty sequence.
ROOT = bytes(16)
#: Identifiers that are joined before a digest takes them.
IDS_AT_ONCE = 50_000


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node, its parent and its depth for each turn, and whether it is the last; turns come in order."""
    last, node, depth, held = None, ROOT, 0, None
    for batch in batches:
        keys = batch.column(0).to_pylist()
        nodes, parents, depths, words, ends = [], [], [], [], []
        for key, role, text in zip(keys, batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if key != last:
                ends.append(True)
                last, node, depth = key, ROOT, 0
            else:
                ends.append(False)
            parents.append(node)
            role, text = role.encode(), text.encode()
            node = hashlib.blake2b(b"%b%d:%b%b" % (node, len(role), role, text), digest_size=16).digest()
            depth += 1
            nodes.append(node)
            depths.append(depth)
            words.append(len(text.split()))
        if not keys:
            continue
        columns = [batch.column(0), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), pa.array(depths, pa.int64()),
                   pa.array(words, pa.int64())]
        if held:  # a turn is the last if the next one begins a conversation
            yield _with_ends(*held, ends[0])
        held = columns, ends[1:]
    if held:
        yield _with_ends(*held, True)


def _with_ends(columns: list[pa.Array], ends: list[bool], final: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*columns, pa.array([*ends, final])], ["id", "node", "parent", "depth", "words", "ends"])


def prefixes(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """Return ``id``, ``node``, ``parent``, ``depth``, ``words`` and ``ends`` for each turn of each conversation.

    Turns are ordered by ``turn``, null first, then by role and text.  Null
    roles and texts count as empty.  Rows without a conversation are left out.
    A repeated row is a turn of its own.
    """
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("id"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(turn).alias("turn"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text").mapInArrow(
        _prefixes, f"id {kind}, node binary, parent binary, depth long, words long, ends boolean")


def id_digests(ends: DataFrame) -> DataFrame:
    """Return ``node`` and ``sha256``, the digest of the integers ``id`` of each node, ascending and joined by commas.

    An ``id`` occurs once in a node.  Identifiers are joined range by range, so
    the last step has few rows even for a node with very many of them.
    """
    ranges = ends.groupBy("node", F.expr(f"id div {IDS_AT_ONCE}").alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            nodes, digests = [], []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if node == last:
                    digest.update(b",")
                else:
                    if digest:
                        nodes.append(last)
                        digests.append(digest.hexdigest())
                    last, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], ["node", "sha256"])

    return ranges.repartition("node").sortWithinPartitions("node", "range").mapInArrow(run, "node binary, sha256 string")


def _components(nodes: DataFrame, passed: DataFrame, n_conversations: int) -> DataFrame:
    """Add ``level`` and ``top``, the top of the component whose centroid path holds the node.

    The nodes of one level are paths, as no node has two children with so many
    conversations.  A conversation that passes the node passes the top as well.
    """
    level = F.length(F.bin("n_convs")) - 1
    highest = n_conversations.bit_length() - 1
    tops = (passed.join(nodes.select("node", level.alias("level")).where(F.col("level") < highest), "node")
            .groupBy("id", "level").agg(F.min_by("node", "depth").alias("top")))
    return nodes.withColumn("level", level).join(tops, ["id", "level"], "left").withColumn(
        "top", F.coalesce("top", F.lit(ROOT)))


def subtree_totals(nodes: DataFrame, *values: str) -> DataFrame:
    """Replace the ``values`` of each node by their sums over its subtree.

    ``nodes`` has ``node``, ``depth``, ``parent`` and ``parent_level`` besides
    what ``_components`` adds.  A component's path is as long as a conversation
    at most.
    """
    spark, schema = nodes.sparkSession, nodes.schema
    folder, results = scratch_dir(spark, "levels"), scratch_dir(spark, "totals")
    hanging = T.StructType([*schema, T.StructField("hangs_from", T.IntegerType())])
    nodes.write.partitionBy("level").parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)
    levels = sorted(r[0] for r in stored.select("level").distinct().collect())
    for level in levels:
        part = stored.where(F.col("level") == level)
        if level > levels[0]:  # totals of finished components hang from their parents
            below = (spark.read.schema(hanging).parquet(results)
                     .where(F.col("hangs_from") == level).groupBy(F.col("parent").alias("node"))
                     .agg(*[F.sum(v).alias(f"_{v}") for v in values]))
            part = part.join(below, "node", "left").withColumns(
                {v: F.col(v) + F.coalesce(f"_{v}", F.lit(0)) for v in values}).select(*nodes.columns)
        path = Window.partitionBy("top").orderBy(F.desc("depth"))
        part.withColumns({v: F.sum(v).over(path) for v in values}).withColumn(
            "hangs_from", F.when(F.col("node") == F.col("top"), F.col("parent_level"))).write.mode("append").partitionBy(
            "hangs_from").parquet(results)
    return spark.read.schema(schema).parquet(results) if levels else nodes


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                      turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Return the nodes of the tree, and the conversations that end at each.

    A node has ``node``, its identifier; ``conv_id``, the least conversation
    that passes it; ``depth``, so that turn number ``depth`` of that conversation
    holds its text; ``parent_conv_id``; ``n_convs``, the conversations that pass
    it; ``n_children``; ``n_leaves``, the nodes without children in its subtree;
    and ``saved_words``, the words that need no second reading in its subtree:
    those of each node's last turn, once for every conversation but the first.

    The second table has ``node`` and ``id``.  ``conversations`` lists all
    conversations, with those that have no turn; by default, those of ``turns``.
    Order, nulls and repeated rows are treated as ``prefixes`` says.  Without
    conversations there is no node.
    """
    passed = written(prefixes(turns, conversation, turn, role, text), "prefixes")
    ids = passed.select("id").distinct()
    if conversations is not None:
        ids = written(conversations.select(F.col(conversation).alias("id")).where("id IS NOT NULL").distinct(), "ids")
    n, least = ids.agg(F.count("*"), F.min("id")).first()
    ends = passed.where("ends").select("node", "id").union(
        ids.join(passed.where("depth = 1"), "id", "left_anti").select(F.lit(ROOT), "id"))

    kind = passed.schema["id"].dataType.simpleString()
    root = turns.sparkSession.createDataFrame(
        [(ROOT, None, 0, 0, n, least)] if n else [], f"node binary, parent binary, depth long, words long, n_convs long, id {kind}")
    nodes = written(passed.groupBy("node", "parent", "depth", "words").agg(
        F.count("*").alias("n_convs"), F.min("id").alias("id")).union(root), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("id").alias("parent_id"),
                           (F.length(F.bin("n_convs")) - 1).alias("parent_level"))
    placed = (_components(nodes, passed, n).join(parents, "parent", "left").join(children, "node", "left")
              .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
              .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
              .withColumn("saved_words", (F.col("n_convs") - 1) * F.col("words")))
    totals = subtree_totals(placed, "n_leaves", "saved_words")
    return totals.select("node", F.col("id").alias("conv_id"), "depth", F.col("parent_id").alias("parent_conv_id"),
                         "n_convs", "n_children", "n_leaves", "saved_words"), ends
