"""Near-duplicate documents by MinHash signatures, and their connected groups.

A document's set holds its distinct five-word shingles.  Documents with the
same set form one class, of which one member goes on.  Signatures of many
universal hash minima are cut into bands; classes that agree on a band are
candidates.  Candidates whose signatures agree well enough become links when
the similarity of their full sets reaches the threshold.

Large bands are searched without listing all pairs.  Every member is compared
with the most typical one, the band's centre, which joins most of them in one
group.  What is left of a member is its difference from the centre: shingles
that only one of the two holds.  Two sets differ by as much as their
differences do, so a link between members in different groups means that these
have much in common, down to their rarest shingles.  Only members that meet
there are compared, so no link that could still join two groups is left out.
Groups are found by alternating large-star and small-star steps.

A band joins several of the minima, drawn at random, so texts that are only
half alike seldom meet: as many as leave two sets right at the threshold a
chance below 1 in 10,000 to miss each other in all bands (8 minima at 85
percent, 6 at 80).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesales.llm import text
from telesales.llm.stored import Stored

SHINGLE_WORDS = 5
MINIMA = 160
BANDS = 48
MOST_MISSED = 1e-4  # of the pairs right at the threshold

# Signatures may agree this much less than the threshold before a pair is
# given up: over five standard deviations of the estimate.
SIGNATURE_SLACK = 17

# Bands up to this size have all their members compared at once.
SMALL_BAND = 6

# Bits that a shingle keeps when sets are ordered by rarity; the others count its holders.
CODE_BITS = 48


def shingle_sets(block: text.Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of every text, one after the other, and where each text's begin."""
    starts, ends, words = text.word_spans(block)
    hashes = text.span_hashes(block.data, starts, ends, fold_case=True)
    windows = text.window_hashes(hashes, width)
    sets = []
    for first, last in zip(words[:-1].tolist(), words[1:].tolist()):
        if last - first >= width:
            sets.append(np.unique(windows[first : last - width + 1]))
        elif last > first:
            sets.append(text.window_hashes(hashes[first:last], last - first))
        else:
            sets.append(np.zeros(0, np.uint64))
    sizes = np.array([len(s) for s in sets], np.int64)
    return np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])


def missed(percent: int, band_rows: int) -> float:
    """The chance that two sets sharing ``percent`` of their union agree on no band of ``band_rows`` minima."""
    share, total = percent / 100, 0.0
    for equal in range(MINIMA + 1):
        apart = 1 - comb(equal, band_rows) / comb(MINIMA, band_rows)
        total += comb(MINIMA, equal) * share**equal * (1 - share) ** (MINIMA - equal) * apart**BANDS
    return total


def band_rows(percent: int) -> int:
    """The most minima a band can join (up to 16) while hardly any pair at the threshold is missed."""
    return max((n for n in range(2, 17) if missed(percent, n) <= MOST_MISSED), default=1)


def _signatures(documents: DataFrame, width: int, joined: int) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, bands, minima)``; set_a and set_b stand for the whole set."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = text.mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
        factors, shifts = seeds[:MINIMA] | np.uint64(1), seeds[MINIMA:]
        drawn = np.argsort(text.mix(np.arange(1, BANDS * MINIMA + 1, dtype=np.uint64)).reshape(BANDS, MINIMA), axis=1)[:, :joined]
        for block in text.blocks(batches):
            shingles, begins = shingle_sets(block, width)
            sizes = np.diff(begins)
            filled = np.flatnonzero(sizes)
            minima = np.zeros((len(sizes), MINIMA), np.uint64)
            for i in range(0, len(filled), 64):  # few texts at a time stay in the cache
                own = filled[i : i + 64]
                part = shingles[begins[own[0]] : begins[own[-1] + 1]]
                at = begins[own] - begins[own[0]]
                for h in range(MINIMA):
                    minima[own, h] = np.minimum.reduceat(part * factors[h] + shifts[h], at)
            keys = np.zeros((len(sizes), BANDS), np.uint64)
            for place in range(joined):
                keys = text.mix(keys ^ minima[:, drawn[:, place]])
            sums = np.zeros((2, len(sizes)), np.uint64)
            if len(filled):
                sums[0, filled] = np.add.reduceat(shingles, begins[filled])
                sums[1, filled] = np.add.reduceat(text.mix(shingles), begins[filled])
            short = pa.array((minima >> np.uint64(48)).astype(np.uint16).view(np.int16).ravel())

            def lists(flat: pa.Array, each: int) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, each, dtype=np.int32)), flat)

            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column(0),
                    pa.array(sizes),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    lists(pa.array(keys.view(np.int64).ravel()), BANDS),
                    lists(short, MINIMA),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "minima"],
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, minima array<short>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _sets(documents: DataFrame, width: int) -> DataFrame:
    """``(node, shingles)`` for ``documents`` (node, text), with the whole set as an array."""

    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text.blocks(batches):
            shingles, begins = shingle_sets(block, width)
            out = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([block.rows.column(0), out], ["node", "shingles"])

    return documents.select("node", "text").mapInArrow(shingle, "node long, shingles array<long>")


def _by_rarity(sets: DataFrame) -> DataFrame:
    """``(node, codes, usual)``: each set's shingles, rarest first, and how many of the ``sets`` hold one of them on average."""
    most = (1 << (63 - CODE_BITS)) - 1
    held = sets.select("node", F.explode("shingles").alias("shingle"))
    holders = held.groupBy("shingle").agg(F.least(F.count("*"), F.lit(most)).alias("holders"))
    short = F.col("shingle").bitwiseAND(F.lit((1 << CODE_BITS) - 1))
    coded = held.join(holders, "shingle").select("node", "holders", F.shiftleft("holders", CODE_BITS).bitwiseOR(short).alias("code"))
    return coded.groupBy("node").agg(F.array_sort(F.collect_list("code")).alias("codes"), F.avg("holders").alias("usual"))


def _differences(members: DataFrame, ranked: DataFrame, percent: int) -> DataFrame:
    """``(centre, node, n, apart, linked, codes)`` for ``members`` (centre, node).

    ``apart`` counts the shingles that only one of the two sets holds, and
    ``codes`` begins with the rarest of them, as many as ``_meeting`` needs.
    """
    both = members.join(ranked.select("node", F.col("codes").alias("own")), "node")
    both = both.join(ranked.select(F.col("node").alias("centre"), F.col("codes").alias("central")), "centre")
    # Around one centre all differences have the same order: what is added by rarity, then what is missing, by rarity too.
    both = both.select(
        "centre",
        "node",
        F.size("own").alias("n"),
        F.size("central").alias("n_centre"),
        F.array_except("own", "central").alias("added"),
        F.reverse(F.array_except("central", "own")).alias("missing"),
    )
    linked = (F.col("n") - F.size("added")) * 100 >= (F.col("n_centre") + F.size("added")) * percent
    reach = F.floor(F.col("n") * (100 - percent) / percent).cast("int") + 1
    apart = (F.size("added") + F.size("missing")).alias("apart")
    return both.select("centre", "node", "n", apart, linked.alias("linked"), F.slice(F.concat("added", "missing"), F.lit(1), reach).alias("codes"))


def _meeting(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components around one centre whose differences have enough in common for a link.

    Sets with x and y shingles can differ by (x + y) * (100 - percent) / (100 + percent)
    of them; the rest of their two differences must be common.  The first common
    one then lies early in both: a difference that shares c of its d shingles
    has at most d - c before it.  In the smaller difference that is half as far.
    """
    placed = differences.select("centre", "node", "n", "apart", "component", F.posexplode("codes").alias("place", "code"))
    early = placed.where(F.col("place") * 2 * percent <= F.col("n") * (100 - percent))
    early = early.select("centre", "code", *(F.col(c).alias(f"_{c}") for c in ("node", "n", "apart", "component", "place")))
    # Twice what must be common, and what can be after the first common one, in units of 1 / (100 + percent).
    common = (F.col("apart") + F.col("_apart")) * (100 + percent) - (F.col("n") + F.col("_n")) * (100 - percent)
    after, _after = ((F.col(d) - F.col(p)) * 2 * (100 + percent) for d, p in (("apart", "place"), ("_apart", "_place")))
    met = placed.join(early, ["centre", "code"]).where("component != _component and (apart, node) > (_apart, _node)")
    met = met.where((after >= common) & (_after >= common))
    return met.select(F.least("node", "_node").alias("a"), F.greatest("node", "_node").alias("b")).distinct()


def connected_components(links: DataFrame, stored: Stored) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b); component is the smallest node reachable.

    Large-star ties the larger neighbours of a node to its smallest one,
    small-star the smaller ones and the node itself; taken in turns they leave
    one star per component.  Both are grouped minima and joins, so that no
    neighbourhood is gathered in one place.
    """

    def large_star(edges: DataFrame) -> DataFrame:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()

    def small_star(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.union(least.select("a", F.col("least").alias("b"))).distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    while True:
        edges = stored.keep(small_star(large_star(edges)))
        # Done when only stars are left: each node has one link down, or only links from above.
        ends = edges.select("a", F.lit(1).alias("down"), F.lit(0).alias("up")).union(edges.select("b", F.lit(0), F.lit(1)))
        ends = ends.groupBy("a").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
        if ends.where("down + up > 1").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _alike(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose signatures agree nearly as much as ``percent`` asks."""
    both = pairs.join(signatures.select(F.col("node").alias("a"), F.col("minima").alias("of_a")), "a")
    both = both.join(signatures.select(F.col("node").alias("b"), F.col("minima").alias("of_b")), "b")
    equal = F.aggregate(F.zip_with("of_a", "of_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return both.where(equal * 100 >= (percent - SIGNATURE_SLACK) * F.size("of_a")).select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets share at least ``percent`` of their union."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = both.select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("both"))
    return both.where(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * percent).select("a", "b")


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents`` (doc_id, text).

    Documents are linked when their shared shingles make up at least
    ``percent`` of the union; component_id is the smallest doc_id reachable.
    Words are lower-cased (A-Z).  A text with fewer words than ``width`` has
    them all as its one shingle; null texts and texts without words have none
    and are linked with nothing.  Rows without a doc_id are linked with
    nothing and have no component_id.  Rows that repeat a doc_id should be
    copies of each other.
    """
    stored = Stored(documents.sparkSession, "near-duplicates")
    signed = stored.keep(_signatures(documents, width, band_rows(percent)))
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = filled.groupBy(*same_set).agg(F.min_by(F.struct("bands", "minima"), "doc_id").alias("own"), F.min("doc_id").alias("node"))
    classes = stored.keep(classes.select("node", *same_set, "own.bands", "own.minima"))

    members = classes.select("node", F.col("n_shingles").alias("n"), F.posexplode("bands").alias("band", "key"))
    members = members.select("node", "n", F.xxhash64("band", "key").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    banded = stored.keep(members.join(shared, "key"))
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(banded.select("node").distinct(), "node")
    sets = stored.keep(_sets(texts, width).dropDuplicates(["node"]))

    small = banded.where(F.col("size") <= SMALL_BAND).select("key", "node", "n")
    met = small.join(small.select("key", F.col("node").alias("_node"), F.col("n").alias("_n")), "key").where("node < _node")
    # Two sets share no more than the smaller one holds.
    met = met.where(F.least("n", "_n") * (100 + percent) >= (F.col("n") + F.col("_n")) * percent)
    pairs = stored.keep(met.select(F.col("node").alias("a"), F.col("_node").alias("b")).distinct())
    links = _linked(_alike(pairs, classes.select("node", "minima"), percent), sets, percent)

    large = banded.where(F.col("size") > SMALL_BAND).select("key", "node")
    ranked = stored.keep(_by_rarity(sets.join(large.select("node").distinct(), "node")))
    centres = large.join(ranked.select("node", "usual"), "node").groupBy("key").agg(F.max_by("node", F.struct("usual", "node")).alias("centre"))
    around = large.join(centres, "key").select("centre", "node").distinct()
    differences = stored.keep(_differences(around, ranked, percent))
    links = stored.keep(links.union(differences.where("linked and node != centre").select("centre", "node")))

    components = None if links.isEmpty() else connected_components(links, stored)
    grouped = differences.withColumn("component", F.col("node"))
    if components is not None:
        grouped = differences.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    unsettled = grouped.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    pairs = stored.keep(_meeting(grouped.join(unsettled.select("centre"), "centre", "left_semi"), percent))
    late = stored.keep(_linked(pairs, sets, percent))
    if not late.isEmpty():
        # The links found before are in the stars already.
        components = connected_components(late if components is None else late.union(components.where("node != component")), stored)

    if components is not None:
        classes = classes.join(components, "node", "left")
    group = F.col("node") if components is None else F.coalesce("component", "node")
    grouped = filled.join(classes.select(*same_set, group.alias("component_id")), same_set)
    alone = signed.where("n_shingles = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", "component_id").union(alone.select("doc_id", "n_shingles", "component_id"))
