"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

Rows are leaves.  In each source they are put in order, and while more than one
node is left, every ``FAN`` neighbours become one node, the digest of theirs.  The
digests that are left, one per source, are joined in the same way to the root.
Whoever holds a row and the digests beside its way up can work out the root
again, and so tell whether the row was changed.

Nodes lie in order, so the others of a run are found by looking a fixed number
of rows back and ahead.  Windows span ``SPAN`` neighbouring leaves, never a
whole source, and two levels are climbed in each; the nodes left over, one in
256, go on to the next window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions.ordering import with_position
from ticketlake.llm.frames import unpacked
from ticketlake.sources.storage import checkpoint_dir

FAN = 16
LEVELS = 2
SPAN = FAN**LEVELS


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column | str) -> Column:
    """Digest of one row: for each value its length in bytes, a colon and the value, or a dash if it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes(tree, at, node, ...)`` plus ``span``, ``top`` and ``steps``.

    ``steps`` has, for each level that the row climbs inside its span, the
    digests to the left and right of its node.  ``top`` is the node that the span
    ends in; only the first row of a span has it.
    """
    span = Window.partitionBy("tree", "span")
    order = span.orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = nodes.withColumn("span", F.floor(F.col("at") / SPAN).cast("long")).withColumn("top", F.col("node"))
    rows = rows.withColumn("_rows", F.count(F.lit(1)).over(span))
    for level in range(LEVELS):
        step = FAN**level
        slot = F.floor(F.col("at") / step) % FAN
        # The first row below a node stands for it.
        stands = F.col("at") % step == 0
        before = [F.when(slot >= k, F.lag("top", k * step).over(order)) for k in range(FAN - 1, 0, -1)]
        after = [F.when(slot + k < FAN, F.lead("top", k * step).over(order)) for k in range(1, FAN)]
        rows = rows.withColumns({"_left": F.concat_ws("", *before), "_right": F.concat_ws("", *after)})
        # A node without others in its whole tree is the tree's digest already.
        ends = (F.col("span") == 0) & (F.col("_rows") <= step)
        beside = F.when(~ends, F.struct(F.col("_left").alias("left"), F.col("_right").alias("right")))
        parent = F.when(ends, F.col("top")).otherwise(digest("_left", "top", "_right"))
        rows = rows.withColumns(
            {
                f"_step{level}": F.last(F.when(stands, beside), ignorenulls=True).over(so_far) if level else beside,
                "top": F.when(F.col("at") % (step * FAN) == 0, parent),
            }
        )
    steps = F.array_compact(F.array(*[f"_step{level}" for level in range(LEVELS)]))
    return rows.select(*nodes.columns, "span", "top", steps.alias("steps"))


def _ascended(leaves: DataFrame) -> list[DataFrame]:
    """``leaves``, the nodes left over from their spans, and so on, until each tree has one node."""
    levels = [leaves]
    while True:
        tops = _climbed(levels[-1]).filter(F.col("at") % SPAN == 0)
        tops = tops.select("tree", F.col("span").alias("at"), F.col("top").alias("node")).checkpoint()
        levels.append(tops)
        if not tops.agg(F.max("at")).first()[0]:
            return levels


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves plus ``path``, all steps up to the root, and ``subroot`` and ``root``.

    ``above`` has the path from each tree's last node on.
    """
    paths = above
    for nodes in reversed(levels[:-1]):
        up = paths.select("tree", F.col("at").alias("span"), F.col("path").alias("_path"), "subroot", "root")
        paths = _climbed(nodes).join(up, ["tree", "span"]).withColumn("path", F.concat("steps", "_path"))
        paths = paths.select(*nodes.columns, "path", "subroot", "root")
    return paths


def merkle_proofs(leaves: DataFrame, source: str, order: str, leaf: str = "leaf") -> DataFrame:
    """All columns of ``leaves`` plus ``path``, ``subroot`` and ``root``.

    ``path`` lists, from the leaf up, the joined digests to the left and to the
    right of the row's node at each level.  Leaves of a source go by ``order``,
    equal ones by their digest; a null comes first, also among sources.  The
    root is the same however the rows are spread.  Repeated rows are leaves of
    their own.  An empty table has no root.  Columns of the new names are replaced.
    """
    checkpoint_dir(leaves.sparkSession)
    # A leading mark lets the null source take part in joins and come first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in leaves.columns])
    rows = leaves.select(tree.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("node"), row.alias("row"))
    placed = with_position(rows, ["order", "node"], ["tree"], [], "at", "long").withColumn("at", F.col("at") - 1)
    levels = _ascended(placed.select("tree", "at", "node", "row"))
    subroots = levels[-1].select(F.col("tree").alias("source"), "node")
    subroots = with_position(subroots, "source", [], [], "at", "long")
    subroots = subroots.select(F.lit("").alias("tree"), (F.col("at") - 1).alias("at"), "node", "source")
    joined = _ascended(subroots)
    steps = _climbed(subroots).schema["steps"].dataType
    top = joined[-1].select(
        "tree", "at", F.array().cast(steps).alias("path"), F.lit("").alias("subroot"), F.col("node").alias("root")
    )
    above = _with_paths(joined, top).select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("node").alias("subroot"), "root"
    )
    return unpacked(_with_paths(levels, above), {c: F.col(c) for c in ("path", "subroot", "root")})


def proof_digest(path: str) -> Column:
    """One digest of all digests beside a row's way up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: str, path: str) -> Column:
    """The root as it follows from a leaf and the digests beside its way up."""
    return F.aggregate(path, F.col(leaf), lambda node, s: digest(s["left"], node, s["right"]))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents, and whether each one's proof finds a change.

    For the test of the proofs, one document in five is checked with the capitals
    A-Z of its text made small; only those without capitals still pass.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select(
        "doc_id",
        "source",
        leaf_digest(*fields, F.col("text")).alias("leaf"),
        F.when(changed, leaf_digest(*fields, small)).alias("changed"),
    )
    proofs = merkle_proofs(leaves, "source", "doc_id").withColumn("given", F.coalesce("changed", "leaf"))
    proofs = proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"), folded_root("given", "path").alias("folded_root")
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
