"""Near-duplicate documents through an LSH forest of MinHash signatures.

Each document's shingles give several MinHash labels. Every label is a tree: all
documents are sorted by it, and those next to each other with a common prefix are
candidates. How deep the prefix reaches follows from how crowded a region is, so
no region is too large to compare. Candidates are confirmed on their full shingle
sets and joined into components.

In a crowded region the few neighbours can miss a link. So a second search takes the
documents that were not compared with all of their region, and looks for links between
different components through the rarest shingles of each set: two similar sets always
share one of them. The most central texts of any two groups come first, which joins most
near copies of one text; only then are all texts of groups still apart compared. What can be missed is a link between sets that share no region in any tree:
at a similarity of 0.85 this happens to 1 link in 4 million, at 0.8 to 1 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import stored
from .text import (WHITE_SPACE, WORD_BASE, RollingHash, lower_ascii, map_texts, mix, text_pieces,
                   with_results, word_bounds, word_hashes)

TREES, DEPTH, LEAST_DEPTH, NEIGHBOURS = 16, 6, 3, 4
# Bytes of a MinHash value in a label.
VALUE_BYTES = 2
# Shingles are counted in 2**COUNT_BITS bins to tell common ones from rare ones. More
# bins make the second search faster on very large tables, never its result different.
COUNT_BITS, BLOCK = 20, 4096
_SIGNATURE_FIELDS = pa.schema([
    ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("labels", pa.list_(pa.binary()))])
_RARE_FIELDS = pa.schema([
    ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("rare", pa.list_(pa.int64()))])
# Ids are looked up in a table of at most 2**ID_BITS bits, 16 MB, before texts move. More
# bits spare moving texts in very large tables; the result is the same.
ID_BITS = 27
_MULTIPLIERS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_hashes(column: pa.Array, size: int
                   ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all word shingles of whole texts: (hashes, each row's first).

    A text of fewer words is one shingle, an empty one has none. A-Z count as a-z.
    """
    for _, data, offsets in text_pieces(column):
        data = lower_ascii(data)
        starts, ends, first = word_bounds(data, offsets, WHITE_SPACE)
        rolling = RollingHash(word_hashes(data, starts, ends), WORD_BASE)
        words = np.diff(first)
        counts = np.where(words == 0, 0, np.maximum(1, words - size + 1))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
        yield rolling.of(at, np.minimum(at + size, np.repeat(first[1:], counts))), bounds


def set_digest(hashes: np.ndarray) -> int:
    """One signed 64-bit hash of a set of distinct hashes."""
    return int(mix(hashes).sum(dtype=np.uint64).view(np.int64))


def signatures(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: distinct shingles, a hash of the set, and a label for each tree."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for hashes, bounds in shingle_hashes(batch.column("text"), size):
                filled = np.flatnonzero(np.diff(bounds))
                least = np.zeros((len(bounds) - 1, TREES * DEPTH), np.uint64)
                if len(filled):
                    for k, factor in enumerate(_MULTIPLIERS):
                        least[filled, k] = np.minimum.reduceat(
                            hashes * factor, bounds[filled]) >> np.uint64(32)
                # A minimum has few leading bits of its own, so the values are mixed first.
                raw = (mix(least) >> np.uint64(64 - 8 * VALUE_BYTES)).astype(f">u{VALUE_BYTES}").tobytes()
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = np.unique(hashes[a:b])
                    row, width = i * TREES * DEPTH * VALUE_BYTES, DEPTH * VALUE_BYTES
                    out.append((len(own), set_digest(own),
                                [raw[row + k * width:row + (k + 1) * width] for k in range(TREES)]
                                if len(own) else None))
            columns = list(zip(*out)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, f.type)
                                           for c, f in zip(columns, _SIGNATURE_FIELDS))],
                names=["doc_id", *_SIGNATURE_FIELDS.names])

    return map_texts(docs, id_col, text_col, sign, _SIGNATURE_FIELDS)


def forest_candidates(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of node ids that stand near each other in some tree.

    Rows are range-partitioned over whole labels, so a crowded region spreads over
    many tasks. The first few rows that share a prefix are compared with each other, all
    further ones with the row before them only. A node that was not compared with all
    others of its prefix, or perhaps not with rows of the next task, is also paired with
    itself.
    """
    ordered = (nodes.select("node", F.posexplode("labels").alias("tree", "label"))
               .repartitionByRange("tree", "label", "node")
               .sortWithinPartitions("tree", "label", "node"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, recent, crowded = None, [], False
        for batch in batches:
            a, b = [], []
            for node, tree, label in zip(*(batch.column(c).to_pylist()
                                           for c in ("node", "tree", "label"))):
                prefix = (tree, label[:VALUE_BYTES * LEAST_DEPTH])
                if prefix != region:
                    # A task's first region may have begun in the task before.
                    crowded, region, recent = region is None, prefix, []
                elif len(recent) > NEIGHBOURS and not crowded:
                    crowded = True
                    a, b = a + recent, b + recent
                others = recent[-1:] if len(recent) > NEIGHBOURS else recent
                beyond = [node] * crowded
                a += [min(node, other) for other in others] + beyond
                b += [max(node, other) for other in others] + beyond
                recent = recent[-NEIGHBOURS:] + [node]
            yield _pairs(a, b)
        yield _pairs(recent, recent)

    return ordered.mapInArrow(pair, "a long, b long").distinct()


def _pairs(a: list[int], b: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                      names=["a", "b"])


def likely_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, agreeing) whose labels do not rule out enough similarity.

    MinHash values agree as often as the sets are similar. A pair is left out if it
    agrees in 7 standard deviations fewer values than the least similarity lets expect.
    """
    share, values = percent / 100, TREES * DEPTH
    least = values * share - 7 * (values * share * (1 - share)) ** 0.5

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).flatten().to_pylist()), f">u{VALUE_BYTES}")
                    .reshape(-1, values) for c in ("labels_a", "labels_b"))
            same = (a == b).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(same, pa.int64())],
                names=["a", "b", "agreeing"]).filter(pa.array(same >= least))

    a, b = (nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"),
                         F.col("labels").alias(f"labels_{x}")) for x in "ab")
    return (pairs.join(a, "a").join(b, "b")
            .where(f"least(n_a, n_b) * 100 >= greatest(n_a, n_b) * {percent}")
            .select("a", "b", "labels_a", "labels_b").mapInArrow(agree, "a long, b long, agreeing long"))


def id_table(ids: DataFrame) -> tuple[str, DataFrame]:
    """A table of bits that are set for hashed ids, and the expression for an id's slot.

    It has 64 bits or more for each id, up to its limit, so few ids need little memory.
    """
    slots = 1 << min(ID_BITS, max(15, (64 * ids.count()).bit_length()))
    slot = f"pmod(xxhash64({{}}), {slots})"
    return slot, (ids.select(F.expr(slot.format(ids.columns[0])).alias("slot"))
                  .groupBy(F.expr("slot div 32768").alias("part"))
                  .agg(F.expr("bitmap_construct_agg(slot % 32768)").alias("bits")))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids``, and perhaps a few more, without a shuffle.

    Every task gets the table of bits; a join drops the few documents that share a bit
    by chance.
    """
    slot, bits = id_table(ids)
    byte = "cast(conv(hex(substring(bits, cast(slot % 32768 div 8 + 1 AS int), 1)), 16, 10) AS int)"
    return (docs.withColumn("slot", F.expr(slot.format("doc_id")))
            .join(F.broadcast(bits), F.expr("slot div 32768 = part"))
            .where(f"shiftright({byte}, cast(slot % 8 AS int)) & 1 = 1").select(docs.columns))


def confirmed_links(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    docs = texts_of(docs, pairs.select(F.explode(F.array("a", "b"))))
    joined = (pairs.join(docs.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
              .join(docs.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few rows at a time, as both sets of each are held.
        for batch in (b.slice(i, 100) for b in batches for i in range(0, len(b), 100)):
            sets = [[np.unique(h[i:j]) for h, bounds in shingle_hashes(batch.column(c), size)
                     for i, j in zip(bounds[:-1], bounds[1:])] for c in ("text_a", "text_b")]
            same = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)]
            near = [100 * n >= percent * (len(x) + len(y) - n) and n > 0
                    for n, x, y in zip(same, *sets)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return joined.mapInArrow(confirm, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: node, component.

    Alternates large and small stars: each node hands its neighbours the smallest
    node it knows, until every component is a star around its smallest node.
    """
    edges, before = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                                        F.least("a", "b").alias("v")).distinct()), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u AND v <> m").select(F.col("v").alias("u"),
                                                                      F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = stored(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(least).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now


def shingle_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each bin are: 0 up to the mean, then 32 steps a doubling.

    Counts travel as blocks of bins, so their volume depends on the number of tasks
    and bins only.
    """

    def blocks(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
            names=["block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for hashes, _ in shingle_hashes(batch.column("text"), size):
                totals += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64),
                                      minlength=len(totals))
        yield blocks({i: t for i, t in enumerate(totals.reshape(-1, BLOCK)) if t.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.int64)
        yield blocks(totals)

    fields = "block int, counts binary"
    totals = np.ones((1 << COUNT_BITS) // BLOCK * BLOCK).reshape(-1, BLOCK)
    for row in docs.select("text").mapInArrow(count, fields).repartition("block").mapInArrow(add, fields).collect():
        totals[row.block] += np.frombuffer(row.counts, np.int64)
    return np.clip(32 * np.log2(totals.ravel() / totals.mean()), 0, 255).astype(np.uint8)


def rare_shingles(docs: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """The rarest shingles of each document's set, rarest first.

    Sets of a similarity of ``percent`` or more have at least that share of each set in
    common. So all but that share, and one more, always hold a common shingle.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for hashes, bounds in shingle_hashes(batch.column("text"), size):
                level = levels[(hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                ordered = (level.astype(np.uint64) << np.uint64(56)) | (hashes & np.uint64((1 << 56) - 1))
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = np.unique(hashes[a:b])
                    least = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                    out.append((len(own), set_digest(own),
                                np.unique(ordered[a:b])[:least].view(np.int64)))
            yield with_results(batch, out, _RARE_FIELDS)

    return map_texts(docs, "doc_id", "text", choose, _RARE_FIELDS)


def rare_sets(nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The size n and the rarest shingles of nodes (set_id, node): node, n, rare."""
    rare = rare_shingles(texts_of(docs, nodes.select("node")), size, percent,
                         shingle_levels(docs, size))
    return (rare.withColumnsRenamed({"doc_id": "node", "n_shingles": "n"})
            .join(nodes.select("node", "set_id"), ["node", "set_id"]).select("node", "n", "rare"))


def rare_keys(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The rare shingles that stand in several components, with each node that has them.

    ``at`` is how many rarer ones the node has, ``left`` how many shingles are not rarer.
    """
    keys = (sets.join(groups.select("node", "component"), "node")
            .select("node", "component", "n", F.posexplode("rare").alias("at", "key"))
            .withColumn("left", F.col("n") - F.col("at")))
    # Most shingles stand in one component only, those of large groups of copies included.
    shared = (keys.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low < high").select("key"))
    return keys.join(shared, "key", "left_semi")


def paired_groups(keys: DataFrame, percent: int) -> DataFrame:
    """Pairs p, q of components with a rare shingle in common that leaves room for a link.

    Each comes with its node that has the fewest rarer shingles, the one nearest to what
    the texts around it have in common.
    """
    groups = keys.groupBy("key", "component").agg(
        F.max("left").alias("left"), F.min("n").alias("n"), F.min(F.struct("at", "node")).alias("central"))
    return groups.alias("p").join(groups.alias("q"), F.expr(
        "p.key = q.key AND p.component < q.component AND " + _room("p", "q", percent)))


def _room(a: str, b: str, percent: int) -> str:
    # What follows the first common shingle bounds how much two sets can share.
    return (f"least({a}.left, {b}.left) * {100 + percent} >= ({a}.n + {b}.n) * {percent}")


def central_pairs(keys: DataFrame, percent: int) -> DataFrame:
    """For any two components that may be linked, the pair (a, b) of their most central nodes."""
    return (paired_groups(keys, percent).groupBy("p.component", "q.component")
            .agg(F.min(F.struct(F.expr("p.central.at + q.central.at"), F.col("p.central.node").alias("a"),
                                F.col("q.central.node").alias("b"))).alias("pair")).select("pair.a", "pair.b"))


def rare_pairs(sets: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """Candidates (a, b) for all links between nodes of different components."""
    # Components are paired before their members, so members of one never meet.
    pairs = (paired_groups(keys, percent)
             .join(keys.alias("a"), F.expr(
                 "a.key = p.key AND a.component = p.component AND " + _room("a", "q", percent)))
             .join(keys.alias("b"), F.expr(
                 "b.key = q.key AND b.component = q.component AND " + _room("a", "b", percent)))
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    # Rare shingles in common, and all the others of a set, bound it more closely. This
    # spares moving the texts of most pairs.
    a, b = (sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("rare").alias(f"rare_{x}"))
            for x in "ab")
    return pairs.join(a, "a").join(b, "b").where(
        "(size(array_intersect(rare_a, rare_b)) + greatest(n_a - size(rare_a), n_b - size(rare_b)))"
        f" * {100 + percent} >= (n_a + n_b) * {percent}").select("a", "b")


def grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Every node's component; ``links`` lead from nodes to the smallest of their component."""
    return (nodes.select("set_id", "node").join(links.toDF("node", "component"), "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b, agreeing) of different components, with these as of_a < of_b."""
    a, b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"c_{x}")) for x in "ab")
    return (pairs.join(a, "a").join(b, "b").where("c_a <> c_b")
            .select("a", "b", "agreeing", F.least("c_a", "c_b").alias("of_a"),
                    F.greatest("c_a", "c_b").alias("of_b")))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose word shingle sets reach a Jaccard similarity of ``percent``.

    Returns, for each input row, the id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id reachable over links, its own included) and
    ``kept`` (whether it is that id). Ids must be 64-bit integers. Texts without
    words, or NULL, have an empty set and no links. Rows with the same id count as
    one document in links and are all returned; a NULL id links nothing further.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    signed = stored(signatures(rows, shingle, "doc_id", "text"))
    # Equal sets are one node, so a group of copies costs no more than one text.
    nodes = stored(signed.where("n_shingles > 0").groupBy("set_id")
                   .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"),
                        F.first("labels").alias("labels"))
                   .where("node IS NOT NULL"))
    pairs = stored(forest_candidates(nodes))
    likely = stored(likely_pairs(pairs.where("a < b"), nodes, percent))
    # The best partner of each node joins most of every group, the best pair of any two
    # groups most of what is left. All other pairs matter only where they join groups still.
    best = stored(likely.groupBy("b").agg(F.max_by("a", F.struct("agreeing", "a")).alias("a")).select("a", "b"))
    links = components(confirmed_links(best, rows, shingle, percent)).toDF("a", "b")
    others = stored(between_groups(likely, grouped(nodes, links)))
    best = stored(others.groupBy("of_a", "of_b").agg(
        F.max_by(F.struct("a", "b"), F.struct("agreeing", "a", "b")).alias("pair")).select("pair.*"))
    links = components(confirmed_links(best, rows, shingle, percent).union(links)).toDF("a", "b")
    groups = stored(grouped(nodes, links))
    crowded = stored(groups.join(pairs.where("a = b").select(F.col("a").alias("node")), "node", "left_semi"))
    # Around a text with many near copies, most groups are joined by their most central texts.
    # Labels are far shorter than texts, so they are compared here too before texts move.
    sets = stored(rare_sets(crowded, rows, shingle, percent))
    central = stored(likely_pairs(central_pairs(stored(rare_keys(sets, groups)), percent), nodes, percent)
                     .select("a", "b"))
    links = components(confirmed_links(central, rows, shingle, percent).union(links)).toDF("a", "b")
    groups = stored(grouped(nodes, links))
    rare = likely_pairs(rare_pairs(sets, stored(rare_keys(sets, groups)), percent), nodes, percent)
    more = stored(between_groups(others.select("a", "b", "agreeing"), groups).select("a", "b")
                  .join(best, ["a", "b"], "left_anti").union(rare.select("a", "b")).distinct())
    found = components(confirmed_links(more, rows, shingle, percent).union(links))
    return (signed.select("doc_id", "n_shingles", "set_id")
            .join(nodes.select("set_id", "node"), "set_id", "left")
            .withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")))
            .join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
