"""A content-addressed manifest of documents, and proofs that a copy is what the manifest recorded.

Each document is a leaf. Leaves of a source, and then the sources, are hashed together in runs
of ``RUN`` until one digest is left. The manifest stores a record for every ``SPAN`` nodes,
under the digest that they come to. A request for a leaf descends from the root: in each record
the digits of its rank choose a child, and the children beside it are collected. These segments
of the path, reversed, lead from the leaf back to the root.

Leaves are requested together, so a record is read once for all requests below it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.ids import ordered_index, rank_within
from caseflow.session import lineage_cut

#: Nodes that are hashed together.
RUN = 3
#: Levels of a record, and the nodes at its bottom.
LEVELS = 5
SPAN = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass
class Manifest:
    """Stored digests of a table: ``root``, the records of the tree over its sources, and those of each source's tree.

    Records have ``tree`` (the source), ``at`` (their place in it), ``digest`` and ``levels``, the
    digests below from the bottom up. Each list starts with the lowest records. ``names`` has the
    place ``at`` of each source.
    """

    root: str
    names: DataFrame
    above: list[DataFrame]
    sources: list[DataFrame]


def digest(*columns: Column | str) -> Column:
    """SHA-256 of the values in hexadecimal. Each has its length before it, so that no two rows read alike."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def ranked_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``rank``, from 0 in each source by ``doc_id``. ``leaves`` has ``doc_id``, ``source`` and ``leaf``."""
    return rank_within(leaves, ["source"], ["doc_id", "leaf"], "rank").withColumn("rank", F.col("rank") - 1)


def store_manifest(leaves: DataFrame) -> Manifest:
    """Hash ``source``, ``rank`` and ``leaf`` up to one root. Sources are in order of their names, a null source first."""
    sources = _grow(leaves.select(F.col("source").alias("tree"), F.col("rank").alias("at"), F.col("leaf").alias("digest")))
    names = ordered_index(sources[-1].select(F.col("tree").alias("name"), "digest"), ["name"], "at")
    names = lineage_cut(names.withColumn("at", F.col("at") - 1))
    above = _grow(names.select(F.lit("").alias("tree"), "at", "digest"))
    root = above[-1].select("digest").first()
    return Manifest(root[0] if root else "", names, above, sources)


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Records over ``nodes`` (``tree``, ``at``, ``digest``), height by height until each tree is down to one node."""
    grown = []
    while not grown or not grown[-1].where("at > 0").isEmpty():
        sizes = nodes.groupBy(F.col("tree").alias("_tree")).agg(F.count("*").alias("_size"))
        page = F.floor(F.col("at") / SPAN).alias("page")
        runs = nodes.groupBy("tree", page).agg(F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("nodes"))
        levels = F.expr(
            f"""aggregate(
                filter(array({", ".join(str(RUN**k) for k in range(LEVELS))}), width -> width < _size),
                array(nodes.digest),
                (levels, _) -> concat(levels, array(transform(
                    sequence(0, (size(element_at(levels, -1)) - 1) div {RUN}),
                    k -> sha2(array_join(slice(element_at(levels, -1), k * {RUN} + 1, {RUN}), ''), 256)))))"""
        )
        records = runs.join(sizes, F.expr("tree <=> _tree")).select("tree", F.col("page").alias("at"), levels.alias("levels"))
        grown.append(lineage_cut(records.withColumn("digest", F.expr("element_at(levels, -1)[0]"))))
        nodes = grown[-1].select("tree", "at", "digest")
    return grown


def _beside(place: str) -> str:
    """SQL for the digests left and right of the way from the node at ``place`` up to the top of ``levels``."""
    node = f"({place} div cast(pow({RUN}, height) as bigint))"
    left = f"slice(level, cast({node} - {node} % {RUN} + 1 as int), cast({node} % {RUN} as int))"
    right = f"slice(level, cast({node} + 2 as int), cast({RUN - 1} - {node} % {RUN} as int))"
    return f"transform(slice(levels, 1, size(levels) - 1), (level, height) -> struct(array_join({left}, '') as left, array_join({right}, '') as right))"


def _open(found: DataFrame, records: DataFrame) -> DataFrame:
    """Look up the record of each node in ``found`` by its digest. Equal records are stored for several places."""
    return found.join(records.groupBy("digest").agg(F.first("levels").alias("levels")), "digest")


def _below(found: DataFrame, records: DataFrame) -> DataFrame:
    """The nodes at the bottom of the records of ``found``, each with one more segment of its path."""
    nodes = _open(found, records).select("*", F.posexplode(F.col("levels")[0]).alias("_place", "_child"))
    path = F.concat("segments", F.array(F.expr(_beside("_place"))))
    kept = [c for c in found.columns if c not in ("at", "digest", "segments")]
    return nodes.select(*kept, (F.col("at") * SPAN + F.col("_place")).alias("at"), F.col("_child").alias("digest"), path.alias("segments"))


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add ``subroot`` and ``proof`` to ``requests``, which have the ``source`` and ``rank`` of leaves.

    ``proof`` lists, from the leaf up, the digests ``left`` and ``right`` of it that are hashed
    with it at each level. Requests for leaves that the manifest lacks are left out.
    """
    spark = requests.sparkSession
    no_path = F.expr("array(array(struct('' as left, '' as right)))")
    found = spark.range(1).select(F.lit(0).cast("long").alias("at"), F.lit(manifest.root).alias("digest"), F.slice(no_path, 1, 0).alias("segments"))
    for records in reversed(manifest.above):
        found = _below(found, records)
    found = found.join(manifest.names.select("name", "at"), "at").select("name", F.lit(0).cast("long").alias("at"), "digest", F.col("digest").alias("subroot"), "segments")
    for records in reversed(manifest.sources[1:]):
        found = _below(found, records)
    found = _open(found, manifest.sources[0])

    page = F.floor(F.col("rank") / SPAN).alias("_page")
    asked = requests.groupBy(F.col("source").alias("_source"), page).agg(F.collect_list(F.struct(*requests.columns)).alias("asked"))
    met = asked.join(found, F.expr("_source <=> name and _page = at"))
    own = F.expr(f"transform(asked, request -> struct(request, {_beside(f'(request.rank % {SPAN})')} as own))")
    each = met.select("subroot", "segments", F.inline(own).alias("request", "own"))
    return each.select("request.*", "subroot", F.flatten(F.reverse(F.concat("segments", F.array("own")))).alias("proof"))


def fold(leaf: str, proof: str) -> Column:
    """The root that the digest in column ``leaf`` comes to along ``proof``."""
    return F.expr(f"aggregate({proof}, {leaf}, (digest, beside) -> sha2(concat(beside.left, digest, beside.right), 256))")


def check_copies(docs: DataFrame) -> DataFrame:
    """Record ``docs`` in a manifest, and check for each document whether its ``copy`` still is its ``text``.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars``, ``text`` and ``copy``; others are ignored.
    Null and empty values differ. Rows that share an id are leaves of their own, repeated rows too.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``proof_sha256`` (all
    digests of the proof), ``folded_root`` (what the copy comes to) and ``verified``. An empty
    table gives an empty one.
    """
    of_copy = digest(*(c if c != "text" else "copy" for c in FIELDS))
    leaves = lineage_cut(docs.select("doc_id", F.col("source").cast("string").alias("source"), digest(*FIELDS).alias("leaf"), of_copy.alias("copied")))
    leaves = lineage_cut(ranked_leaves(leaves))
    manifest = store_manifest(leaves)
    proven = prove(manifest, leaves).withColumn("folded_root", fold("copied", "proof"))
    beside = F.sha2(F.array_join(F.transform("proof", lambda step: F.concat(step.left, step.right)), ""), 256)
    root = F.lit(manifest.root)
    return proven.select("doc_id", "leaf", "subroot", root.alias("root"), beside.alias("proof_sha256"), "folded_root", (F.col("folded_root") == root).alias("verified"))
