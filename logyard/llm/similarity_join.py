"""Exact similarity join of documents on their word n-grams.

Two documents link when their sets of distinct word runs have a Jaccard
similarity of at least three quarters. The result is each document's connected
component. Every qualifying link between different sets is either found or
joins two documents that other links have joined already.

1. Documents with equal sets become one node.
2. The runs have one global order: those seen often last, the others by hash.
   Two linked sets share one of their first runs in that order (a quarter of
   each set), so only those are shuffled.
3. The nodes of each first run are put in one of a few random orders, and every
   node is compared with the first one and the one before it. That joins a group of
   near copies in a few comparisons per member, even if many pairs are too far apart.
4. Where a run still has nodes of several components, the nodes are compared
   across components: once per pair, at the first run that both have, and only if
   that run stands early enough in both sets.

A comparison cuts the order into fragments, counts each fragment's overlap by
itself, and sums the counts per pair. Pairs that cannot link are left out before:
every set has a row of parity bits, one per group of runs, and two sets differ in
at least as many runs as their bits differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logyard.llm.shingles import shingle_set
from logyard.llm.tables import bounded_batches, read_table
from logyard.operators.components import connected_components
from logyard.sources.interim import release, stored, stored_in_turn

SHINGLE_WORDS = 5
#: Fragments into which the global order is cut when overlaps are counted, as a
#: number of leading bits. Within a fragment the next 32 bits stand for a run at first: for
#: texts of 500 words, one count in about 10**5 is off by one. Counts so close to the limit
#: that ``UNSURE`` runs more or less would decide are made again with all 64 bits.
FRAGMENT_BITS, UNSURE = 3, 2
#: Runs counted together when looking for frequent ones, and how often one must occur there.
COUNTED_RUNS, FREQUENT = 6_000_000, 3
#: Frequent runs known to every worker (16 bytes each). Further ones take the
#: order of all others, which changes the work but not the result.
KNOWN_FREQUENT = 500_000
#: 64-bit words of parity bits per set.
PARITY_WORDS = 16
#: Random orders of nodes, dealt to runs by hash.
ORDERS = 4
#: Shared runs before a run at which a pair is looked for, to tell whether it was found there already.
EARLIER_RUNS = 4
#: Parts in which runs are brought together one after the other, so that only one part's
#: shuffle takes disk space at a time. The texts are read once for each part.
PARTS = 3
#: Document ids sent to every worker rather than joined.
BROADCAST_IDS = 3_000_000


def _node(runs: np.ndarray) -> int:
    """The 64-bit name of a set of runs."""
    salt = np.arange(len(runs), dtype=np.uint64) * np.uint64(2) + np.uint64(0x9E3779B97F4A7C15)
    return int(np.bitwise_xor.reduce((runs * salt) ^ (runs >> np.uint64(17)))
               .astype(np.uint64).view(np.int64))


def _parity(runs: np.ndarray) -> bytes:
    """For each group of runs with equal last bits, whether the set holds an odd number of them."""
    groups = 64 * PARITY_WORDS
    counts = np.bincount((runs % np.uint64(groups)).astype(np.int64), minlength=groups)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _may_link(x: str, y: str) -> Column:
    """Whether two sets, given as prefixes of ``size`` and ``parity``, differ in few
    enough runs to link, as far as their parity bits tell. Linked sets differ in a
    seventh of their sizes' sum at most."""
    differing = " + ".join(f"bit_count({x}parity[{i}] ^ {y}parity[{i}])" for i in range(PARITY_WORDS))
    return F.expr(f"7 * ({differing}) <= {x}size + {y}size")


def _text_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in bounded_batches(batches, "text"):
        for doc_id, text in zip(batch["doc_id"].to_pylist(),
                                batch["text"].cast(pa.binary()).to_pylist()):
            yield doc_id, shingle_set(text, SHINGLE_WORDS)


def _nodes_and_frequent(docs: DataFrame) -> DataFrame:
    """One pass over the texts: a row per document with its node and set size,
    and rows marked ``is_run`` for runs that are frequent in a stretch of texts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids, nodes, sizes, bits=None):
            words = None if bits is None else pa.FixedSizeListArray.from_arrays(
                pa.array(np.frombuffer(b"".join(bits), np.int64)), PARITY_WORDS).cast(pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.nulls(len(ids), pa.list_(pa.int64())) if words is None else words,
                 pa.array([bits is None] * len(ids), pa.bool_())],
                names=["doc_id", "node", "size", "parity", "is_run"])

        ids, nodes, sizes, bits, held, seen = [], [], [], [], [], set()

        def counted():
            runs, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= FREQUENT
            return rows([None] * int(often.sum()), runs[often].view(np.int64), counts[often])

        for doc_id, runs in _text_sets(batches):
            node = _node(runs)
            ids.append(doc_id)
            nodes.append(node)
            sizes.append(len(runs))
            bits.append(_parity(runs))
            if node not in seen:
                seen.add(node)
                held.append(runs)
            if sum(sizes) >= COUNTED_RUNS:
                yield rows(ids, nodes, sizes, bits)
                yield counted()
                ids, nodes, sizes, bits, held, seen = [], [], [], [], [], set()
        if ids:
            yield rows(ids, nodes, sizes, bits)
            yield counted()

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, node bigint, size bigint, parity array<bigint>, is_run boolean")


def _frequent_runs(counted: DataFrame) -> Broadcast:
    """The most frequent runs, sorted by hash, with their counts."""
    top = counted.where("is_run").groupBy("node").agg(F.sum("size").alias("size")) \
        .orderBy(F.desc("size"), "node").limit(KNOWN_FREQUENT).toArrow()
    runs = top["node"].to_numpy().view(np.uint64)
    order = np.argsort(runs)
    return counted.sparkSession.sparkContext.broadcast((runs[order], top["size"].to_numpy()[order]))


def _first_runs(docs: DataFrame, frequent: Broadcast, part: int) -> DataFrame:
    """Each node's first runs in the global order, a quarter of them and one more:
    those of them that belong to a part."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        seen: set[int] = set()
        for batch in bounded_batches(batches, "text"):
            found = []
            for _, runs in _text_sets(iter([batch])):
                size, node = len(runs), _node(runs)
                if not size or node in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(node)
                if len(known):
                    at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
                    runs = runs[np.argsort(np.where(known[at] == runs, counts[at], 0), kind="stable")]
                first = runs[:size - (3 * size + 3) // 4 + 1]
                places = np.flatnonzero(first % np.uint64(PARTS) == part)
                found.append((first[places], node, size, places))
            if found:
                runs, nodes, sizes, places = zip(*found)
                lengths = [len(x) for x in runs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(runs).view(np.int64)),
                     pa.array(np.repeat(np.array(nodes, np.int64), lengths)),
                     pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                     pa.array(np.concatenate(places).astype(np.int32))], names=["run", "node", "size", "place"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "run bigint, node bigint, size int, place int")


def _shared_runs(first: DataFrame) -> DataFrame:
    """The first runs that several nodes have. Each has its nodes in one of a few
    random orders; a row names the first of them (``lead``) and the one ``before``."""
    order = F.xxhash64("node", F.pmod("run", F.lit(ORDERS)))
    run = Window.partitionBy("run").orderBy(order, "node")
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return first.select(
        "*", F.first("node").over(whole).alias("lead"), F.first("size").over(whole).alias("lead_size"),
        F.last("node").over(whole).alias("last"), F.lag("node").over(run).alias("before"),
        F.lag("size").over(run).alias("before_size")) \
        .where("lead <> last and (before is null or before <> node)").drop("last")


def _fragments(docs: DataFrame, wanted: DataFrame, whole: bool) -> DataFrame:
    """The full sets of the wanted documents (``doc_id``), cut into fragments, with all
    bits of each run or 32 of them."""
    chosen = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 2 ** FRAGMENT_BITS
        borders = np.arange(1, count, dtype=np.uint64) * np.uint64(2 ** 64 // count)
        for batch in bounded_batches(batches, "text", 2_000_000):
            nodes, parts = [], []
            for _, runs in _text_sets(iter([batch])):
                nodes.append(_node(runs))
                kept = runs.view(np.int64) if whole else (
                    (runs << np.uint64(FRAGMENT_BITS)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                parts.extend(np.split(kept, np.searchsorted(runs, borders)))
            offsets = np.cumsum([0] + [len(part) for part in parts], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(nodes, np.int64), count)),
                 pa.array(np.tile(np.arange(count, dtype=np.int32), len(nodes))),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))],
                names=["node", "fragment", "runs"])

    return docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi").mapInArrow(
        scan, f"node bigint, fragment int, runs array<{'bigint' if whole else 'int'}>")


def _overlaps(docs: DataFrame, pairs: DataFrame, names: DataFrame, whole: bool) -> DataFrame:
    """The pairs of nodes with the number of runs they share, summed over the fragments."""
    ends = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    wanted = stored(names.join(ends, "node", "left_semi").select("doc_id"), "compared-documents")
    sets = stored(_fragments(docs, wanted, whole), "compared-sets")

    def counted(part: int) -> DataFrame:
        cut = sets.where(F.col("fragment") % PARTS == part)
        return pairs.join(cut.withColumnsRenamed({"node": "a", "runs": "a_runs"}), "a") \
            .join(cut.withColumnsRenamed({"node": "b", "runs": "b_runs"}), ["b", "fragment"]) \
            .select("a", "b", "a_size", "b_size", F.size(F.array_intersect("a_runs", "b_runs")).alias("shared"))

    counts = stored_in_turn(map(counted, range(PARTS)), "fragment-overlaps")
    release(wanted, sets)
    summed = stored(counts.groupBy("a", "b", "a_size", "b_size").agg(F.sum("shared").alias("shared")), "overlaps")
    release(counts)
    return summed


def _links(docs: DataFrame, pairs: DataFrame, names: DataFrame) -> DataFrame:
    """The pairs of nodes (``a``, ``b``, with the sizes of their sets) that are
    similar enough. ``names`` gives a document of each node."""
    def similar(shared: str) -> Column:
        return F.expr(f"100 * ({shared}) >= 75 * (a_size + b_size - ({shared}))")

    counted = _overlaps(docs, pairs, names, whole=False)
    sure = similar(f"shared - {UNSURE}")
    unsure = counted.where(similar(f"shared + {UNSURE}") & ~sure).drop("shared")
    links = counted.where(sure).select("a", "b")
    if unsure.isEmpty():
        return links
    return links.union(_overlaps(docs, unsure, names, whole=True).where(similar("shared")).select("a", "b"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``) its ``n_shingles`` and ``component_id``,
    the smallest document it reaches over links, itself included.

    Words are separated by ASCII white space, with A-Z lower-cased; fewer than
    five make one run. Null texts and texts without words have no runs and stay
    alone. ``doc_id`` names a document once; documents without one stay in the result.
    """
    counted = stored(_nodes_and_frequent(docs), "document-sets")
    sized = counted.where("not is_run")
    names = stored(sized.where("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("parity").alias("parity")), "distinct-sets")
    bits = names.select("node", "parity")
    frequent = _frequent_runs(counted)
    shared = stored_in_turn((_shared_runs(_first_runs(docs, frequent, part)) for part in range(PARTS)), "shared-runs")

    near_sizes = "4 * least({0}, {1}) >= 3 * greatest({0}, {1})"
    partners = [shared.where(near_sizes.format("size", f"{partner}_size")).select(
        F.col(partner).alias("a"), F.col("node").alias("b"),
        F.col(f"{partner}_size").alias("a_size"), F.col("size").alias("b_size")) for partner in ("lead", "before")]
    near = partners[0].union(partners[1]).where("a <> b").distinct()
    near = stored(near.join(bits.withColumnsRenamed({"node": "a", "parity": "a_parity"}), "a")
                  .join(bits.withColumnsRenamed({"node": "b", "parity": "b_parity"}), "b")
                  .where(_may_link("a_", "b_")).select("a", "b", "a_size", "b_size"), "candidate-pairs")
    links = stored(_links(docs, near, names), "links")
    joined = connected_components(links)

    placed = stored(shared.join(joined, "node", "left").select(
        "run", "node", "size", "place", F.coalesce("component", "node").alias("component")), "placed-runs")
    release(shared)
    # Where a run has two nodes only, they have been compared.
    mixed_runs = placed.groupBy("run").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.count("*").alias("n")).where("low <> high and n > 2").select("run")
    earlier = Window.partitionBy("node").orderBy("place").rowsBetween(-EARLIER_RUNS, -1)
    left = stored(placed.join(mixed_runs, "run", "left_semi").withColumn(
        "earlier", F.collect_list("run").over(earlier)).join(bits, "node"), "mixed-runs")
    release(placed)

    def met(part: int) -> DataFrame:
        some = left.where(F.pmod("run", F.lit(PARTS)) == part)
        x, y = some.alias("x"), some.alias("y")
        # At the first run that two sets share, they can have no more in common than what follows.
        at_most = F.expr("least(x.size - x.place, y.size - y.place)")
        return x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.node") < F.col("y.node"))
                      & (F.col("x.component") != F.col("y.component"))
                      & F.expr(near_sizes.format("x.size", "y.size"))
                      & (7 * at_most >= 3 * (F.col("x.size") + F.col("y.size")))
                      & ~F.arrays_overlap("x.earlier", "y.earlier") & _may_link("x.", "y.")) \
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"),
                    F.col("x.size").alias("a_size"), F.col("y.size").alias("b_size")).distinct()

    pairs = stored_in_turn(map(met, range(PARTS)), "pairs-met")
    release(left)
    across = stored(pairs.distinct().join(near, ["a", "b"], "left_anti"), "candidate-pairs")
    release(pairs, near)
    joined = connected_components(links.union(_links(docs, across, names)))

    labelled = stored(sized.join(joined, "node", "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.coalesce("component", "node")).alias("label")),
        "labelled-documents")
    lowest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    return labelled.join(lowest, "label", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.coalesce("lowest", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document (smallest ``doc_id``) of each group."""
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of distinct five-word runs and its group of similar documents."""
    return similar_documents(read_table(spark, folder, "documents"))
