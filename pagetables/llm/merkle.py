"""A Merkle tree over a table, with a proof for every row.

Each row's digest is a leaf.  Leaves are numbered within their group, and the octal digits
of that number say which run of eight a leaf, its parent and so on belong to.  Grouping the
lowest digit away turns each run into its parent, with the run nested inside it.  Four digits
make a block of 4,096 nodes, the largest thing any task holds; the blocks are the leaves of
the next round.  Going down again, each block's nested runs are exploded together with their
neighbours' digests, which are the proof.

A node is H(children), H being the SHA-256 of all digests as lowercase hex text.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.session import scratch_dir

RUN = 8
DIGITS = 4
BLOCK = RUN**DIGITS
_SIDES = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns as text: each is its UTF-8 length, a colon and the value, or '-' if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda done, x: F.sha2(F.concat(x["left"], done, x["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's neighbours up to the root's children."""
    return F.array_join(F.transform(proof, lambda x: F.concat(x["left"], x["right"])), "")


def _numbered(nodes: DataFrame, group: Sequence[str], order: Sequence[str], path: str) -> DataFrame:
    """``nodes`` with ``place`` (from 0, in order) within their group and the group's ``size``.

    Rows are sorted by ranges and written once with their position in the file; a small table
    of one row for each group and file says where each group's part of a file begins.
    """
    by = [*group, *order]
    nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    nodes = nodes.sparkSession.read.parquet(path).withColumn("_file", F.shiftright("_at", 33))
    keys = ", ".join([*group, "1"])
    starts = nodes.groupBy(*group, "_file").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        *[F.col(g).alias(f"_{g}") for g in group], F.col("_file").alias("_f"), "_first",
        F.expr(f"sum(_n) over (partition by {keys} order by _file) - _n").alias("_before"),
        F.expr(f"sum(_n) over (partition by {keys})").alias("size"))
    same = F.col("_file") == F.col("_f")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    return nodes.join(starts, same).withColumn("place", F.expr("_at - _first + _before")).drop(
        "_at", "_file", "_f", "_first", "_before", *[f"_{g}" for g in group])


def _blocks(nodes: DataFrame, group: Sequence[str]) -> DataFrame:
    """One row for each block of nodes: its ``place``, its ``digest`` and its nodes, nested run by run."""
    digits = {f"_{i}": F.expr(f"place div {RUN**i}") for i in range(1, DIGITS + 1)}
    rows = nodes.withColumns(digits).repartition(*group, f"_{DIGITS}")
    inner, below = "place", "row"
    for i in range(1, DIGITS + 1):
        run = F.array_sort(F.collect_list(F.struct(F.col(inner).alias("place"), "digest", F.col(below).alias("below"))))
        rows = rows.groupBy(*group, "size", *[f"_{j}" for j in range(DIGITS, i - 1, -1)]).agg(run.alias("run"))
        parent = F.sha2(F.array_join(F.col("run.digest"), ""), 256)
        # A node without neighbours in its whole group is the top of its tree and stays as it is.
        rows = rows.withColumn("digest", F.when(F.col("size") > RUN**(i - 1), parent).otherwise(F.col("run")[0]["digest"]))
        inner, below = f"_{i}", "run"
    return rows.withColumnRenamed(inner, "place")


def _rounds(nodes: DataFrame, group: Sequence[str], path: str) -> tuple[list[DataFrame], DataFrame]:
    """The tables of blocks from the leaves up, and one top node for each group."""
    tables = []
    while True:
        _blocks(nodes, group).write.parquet(f"{path}/{len(tables)}")
        tables.append(nodes.sparkSession.read.parquet(f"{path}/{len(tables)}"))
        nodes = tables[-1].select(*group, "place", "digest", F.ceil(F.col("size") / BLOCK).cast("long").alias("size"),
                                  F.lit(0).alias("row"))
        if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
            return tables, nodes


def _unfolded(tables: list[DataFrame], tops: DataFrame, group: Sequence[str]) -> DataFrame:
    """Every leaf's ``row`` and digest with what its group's top carries: ``above``, whose proof it completes."""
    nodes = tops
    for table in reversed(tables):
        # A block and what stands above it are two rows with one key, so grouping brings them together.
        rows = table.drop("digest").unionByName(nodes.select(*group, "place", "above"), allowMissingColumns=True).groupBy(
            *group, "place").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("size", "run", "above")])
        rows = rows.withColumn("proof", F.col("above.proof"))
        for i in range(DIGITS, 0, -1):
            run = F.col("run")
            text = lambda part: F.array_join(F.transform(part, lambda x: x["digest"]), "")
            sides = F.transform(run, lambda x, at: F.struct(x.alias("node"), F.struct(
                text(F.slice(run, F.lit(1), at)).alias("left"), text(F.slice(run, at + 2, F.lit(RUN))).alias("right")).alias("sides")))
            rows = rows.select(*group, "size", "above", "proof", F.explode(sides).alias("x"))
            longer = F.concat(F.array("x.sides"), F.col("proof"))
            rows = rows.select(*group, "size", "above", F.when(F.col("size") > RUN**(i - 1), longer).otherwise(F.col("proof")).alias("proof"),
                               F.col("x.node.place").alias("place"), F.col("x.node.digest").alias("digest"), F.col("x.node.below").alias("run"))
        nodes = rows.select(*group, "place", "digest", F.col("run").alias("row"), F.col("above").withField("proof", F.col("proof")).alias("above"))
    return nodes


def manifest(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "lang",
             carry: dict[str, Column] | None = None) -> DataFrame:
    """One row for each row of ``docs``: key, leaf, subroot, root, proof and the columns of ``carry``.

    A leaf is the :func:`row_digest` of ``columns``.  Within each value of ``group``, leaves
    ascend by key; every eight in a row become their parent until one node, the subroot, is
    left.  Subroots in order of their group, null first, lead to the root in the same way.
    ``proof`` lists, from the leaf up, the digests left and right of its branch;
    ``folded(leaf, proof)`` gives the root.

    A null key comes first in its group; rows with one key go by leaf.  Repeated rows are
    leaves of their own.  An empty table gives no rows.  ``carry`` holds expressions over
    ``docs`` whose values come along; other columns are not read, so their names don't matter.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "manifest")
    carried = F.struct(*[c.alias(name) for name, c in (carry or {}).items()], F.lit(0).alias("_"))
    docs.select(F.col(group).alias("grp"), F.col(key).alias("key"), row_digest(*[F.col(c) for c in columns]).alias("digest"),
                carried.alias("carried")).write.parquet(f"{path}/leaves")
    leaves = _numbered(spark.read.parquet(f"{path}/leaves"), ["grp"], ["key", "digest", "carried"], f"{path}/sorted")
    leaves = leaves.select("grp", "place", "size", "digest", F.struct("key", "carried").alias("row"))
    tables, subroots = _rounds(leaves, ["grp"], f"{path}/groups")
    tops = _numbered(subroots.select("grp", "digest"), [], ["grp"], f"{path}/tops")
    upper, root = _rounds(tops.select("place", "size", "digest", F.struct("grp").alias("row")), [], f"{path}/root")
    root = root.select("place", F.struct(F.array().cast(_SIDES).alias("proof"), F.col("digest").alias("root")).alias("above"))
    subroots = _unfolded(upper, root, []).select(
        F.col("row.grp").alias("grp"), F.lit(0).cast("long").alias("place"), F.col("above").withField("subroot", F.col("digest")).alias("above"))
    rows = _unfolded(tables, subroots, ["grp"])
    return rows.select(F.col("row.key").alias(key), F.col("digest").alias("leaf"), "above.subroot", "above.root", "above.proof",
                       *[F.col("row.carried")[name].alias(name) for name in carry or {}])
