"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Plain banding needs one run of hashes per table. Here a document gets only
`halves` short runs on each of two sides, and every pair of one run from each
side forms a table key: halves * halves tables for 2 * halves runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peloton.llm.tokens import free_worker_memory
from peloton.operators.components import connected_components
from peloton.session import ship_with_tasks, stored

ship_with_tasks(__name__)

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SEGMENT = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Hashes of the distinct word shingles of texts.

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return, with A-Z in lower case. A text with fewer
    words than the width has its whole sequence as one shingle.
    """

    def __init__(self, width: int):
        self.width = width
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)
        self.places = _mix(np.arange(1, width + 2, dtype=np.uint64)) | np.uint64(1)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))

    def _words(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hash and start of each word."""
        chars = np.frombuffer(data, np.uint8)
        self._grow(len(chars) + 1)
        solid = np.zeros(len(chars) + 2, np.int8)
        solid[1:-1] = (chars != 32) & ((chars < 9) | (chars > 13))
        turns = np.diff(solid)
        starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * self.powers[: len(chars)], out=sums[1:])
        return _mix((sums[ends] - sums[starts]) * self.inverses[starts]), starts

    def _long(self, data: bytes) -> np.ndarray:
        """Word hashes of a text of any length, a segment at a time."""
        found, at = [], 0
        while at < len(data):
            end = at + SEGMENT
            while end < len(data) and data[end] not in b" \t\n\v\f\r":
                end += 1
            found.append(self._words(data[at:end])[0])
            at = end
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    def _shingles(self, words: np.ndarray) -> np.ndarray:
        n = min(len(words), self.width)
        if not n:
            return words
        total = np.full(len(words) - n + 1, self.places[self.width] * np.uint64(n), np.uint64)
        for k in range(n):
            total += words[k : len(words) - n + 1 + k] * self.places[k]
        return np.unique(_mix(total))

    def sets(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The sorted distinct shingle hashes of each text."""
        with np.errstate(over="ignore"):
            held: list[bytes] = []
            size = 0
            for text in texts:
                data = (text or "").encode("utf-8", "replace").lower()
                if held and size + len(data) > SEGMENT:
                    yield from self._flush(held)
                    held, size = [], 0
                held.append(data)
                size += len(data) + 1
            yield from self._flush(held)

    def _flush(self, held: list[bytes]) -> Iterator[np.ndarray]:
        if len(held) == 1:
            yield self._shingles(self._long(held[0]))
            return
        words, starts = self._words(b" ".join(held))
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(d) + 1 for d in held]))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield self._shingles(words[a:b])


@dataclass(frozen=True)
class NearDuplicates:
    """Settings of the search.

    Two documents of similarity s share a table with probability
    (1 - (1 - s ** rows) ** halves) ** 2: 99.99 % at 0.8 with the defaults.
    """

    width: int = 5
    percent: int = 80
    rows: int = 3
    halves: int = 14

    def sketches(self, docs: DataFrame) -> DataFrame:
        """Per document: doc_id, n_shingles, a digest of the shingle set, and the half keys of both sides."""
        width, rows, halves = self.width, self.rows, self.halves

        def sketch(batches: Iterable) -> Iterator:
            import pyarrow as pa

            free_worker_memory()
            shingler = Shingler(width)
            factors = _mix(np.arange(1, 2 * halves * rows + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
            within = factors[:rows]
            for batch in batches:
                for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                    sizes, digests, keys = [], [], []
                    for hashes in shingler.sets(part.column(1).to_pylist()):
                        sizes.append(len(hashes))
                        if not len(hashes):
                            digests.append(None)
                            keys.append([])
                            continue
                        least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
                        for i in range(0, len(hashes), 4096):
                            np.minimum(least, (hashes[i : i + 4096, None] * factors).min(0), out=least)
                        digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                        half = _mix((_mix(least).reshape(-1, rows) * within).sum(1, dtype=np.uint64) + np.arange(2 * halves, dtype=np.uint64))
                        keys.append(half.view(np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                        ["doc_id", "n_shingles", "digest", "half_keys"],
                    )

        return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, half_keys array<long>")

    def shingle_sets(self, docs: DataFrame) -> DataFrame:
        """Per document: doc_id and its full set of shingle hashes."""
        width = self.width

        def sets(batches: Iterable) -> Iterator:
            import pyarrow as pa

            free_worker_memory()
            shingler = Shingler(width)
            for batch in batches:
                for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                    found = [s.view(np.int64) for s in shingler.sets(part.column(1).to_pylist())]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

        return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")

    def tables(self, sets: DataFrame) -> DataFrame:
        """Table keys that at least two documents share: key, doc_id, members.

        Most half keys belong to one document alone; they cannot be part of a
        shared table key and are dropped before the pairs are formed.
        """
        halves = self.halves
        each = sets.select("doc_id", F.posexplode("half_keys").alias("place", "half"))
        shared = each.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
        sides = each.join(shared, "half").groupBy("doc_id").agg(
            F.collect_list(F.when(F.col("place") < halves, F.col("half"))).alias("first"),
            F.collect_list(F.when(F.col("place") >= halves, F.col("half"))).alias("second"),
        )
        sides = stored(sides, "half-keys")
        keys = sides.select("doc_id", F.explode("first").alias("one"), "second").select("doc_id", "one", F.explode("second").alias("two"))
        keys = stored(keys.select(F.xxhash64("one", "two").alias("key"), "doc_id"), "table-keys")
        shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        return keys.join(shared, "key")

    def confirmed(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full shingle sets are similar enough."""
        one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
        two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
        common = F.size(F.array_intersect("of_a", "of_b"))
        return pairs.join(one, "a").join(two, "b").where(self._similar(common, F.size("of_a"), F.size("of_b"))).select("a", "b")

    def _similar(self, common: Column, size_a: Column, size_b: Column) -> Column:
        return 100 * common >= self.percent * (size_a + size_b - common)

    def find(self, docs: DataFrame) -> DataFrame:
        """Link all documents whose shingle sets reach the similarity, and give each its component.

        Documents with equal sets stand behind one of them. In every table
        bucket the most central member is compared with all others; where that
        leaves a bucket in several components, members are compared that deviate
        alike from what is usual there, which finds every link that is left.

        Null and empty texts have no shingles and are linked with nothing. Rows
        repeated with one doc_id are returned each, with the same values. A row
        without a doc_id is linked with nothing. An empty table gives an empty result. Columns other than doc_id and text
        are not read.

        Returns per row: doc_id, n_shingles, component_id (the smallest doc_id
        reachable), kept (doc_id = component_id).
        """
        sketches = stored(self.sketches(docs), "sketches")
        groups = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        alone = sketches.join(groups.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        buckets = stored(self.tables(alone), "buckets")

        central = buckets.groupBy("doc_id").agg(F.sum("members").alias("weight"))
        candidates = docs.select("doc_id", "text").join(central, "doc_id", "left_semi")
        sets = stored(self.shingle_sets(candidates).dropDuplicates(["doc_id"]), "shingle-sets")
        ranked = buckets.join(central, "doc_id")
        pivots = ranked.groupBy("key").agg(F.max(F.struct("weight", "doc_id")).alias("top")).select("key", F.col("top.doc_id").alias("pivot"))
        members = stored(buckets.select("key", "doc_id").join(pivots, "key"), "members")
        stars = members.where("doc_id <> pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
        stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        links = stored(self.confirmed(stars, sets), "confirmed-links")

        rest = self._unresolved(members, sets, connected_components(links, "a", "b"))
        links = links.unionAll(stored(self.confirmed(rest, sets), "confirmed-links"))
        components = connected_components(links, "a", "b").select(F.col("node").alias("stand_in"), "component")
        result = sketches.join(groups.withColumnRenamed("doc_id", "stand_in"), "digest", "left").join(components, "stand_in", "left")
        component = F.coalesce("component", "stand_in", "doc_id")
        return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))

    def _unresolved(self, members: DataFrame, sets: DataFrame, components: DataFrame) -> DataFrame:
        """Pairs (a, b) that may be similar although they lie in different components and one bucket.

        Buckets with one main component form a neighbourhood. Its usual text is the
        set of shingles that most of its members have, and a member is described by
        its deviations: shingles that only one of the two sets has. Two sets x and y
        with deviations X and Y differ in |X| + |Y| - 2 |X & Y| shingles, and are
        similar if that is at most a fixed share of |x| + |y| (one ninth for 80 %).
        So members near the usual text are all similar to the most usual one, and
        any other member can only be similar to one with which it shares many
        deviations. The rarest deviations find those: copies of one text that were
        changed in different places meet nowhere, however many they are.
        """
        named = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
        )
        parts = named.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
        split = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("all"))
        # The pivot has been compared with everyone, so two members in two components leave nothing to do.
        split = split.where("top.n < all and all > 2").select("key", F.col("top.component").alias("hood"))
        hoods = stored(named.join(split, "key").select("hood", "doc_id", "component").distinct(), "neighbourhoods")

        texts = hoods.join(sets, "doc_id")
        sizes = hoods.groupBy("hood").agg(F.count(F.lit(1)).alias("members"))
        shingles = texts.select("hood", F.explode("shingles").alias("shingle")).groupBy("hood", "shingle").agg(F.count(F.lit(1)).alias("n"))
        usual = shingles.join(sizes, "hood").where("2 * n > members").groupBy("hood").agg(F.collect_list("shingle").alias("usual"))
        usual_set = F.coalesce("usual", F.array().cast("array<long>"))
        away = F.concat(F.array_except("shingles", usual_set), F.array_except(usual_set, "shingles"))
        # Two members can be similar only if twice their common deviations make up for what their excesses add up to.
        unit, share = 100 + self.percent, 100 - self.percent
        excess = unit * F.size("away").cast("long") - share * F.size("shingles")
        described = texts.join(usual, "hood", "left").withColumn("away", away).select("hood", "doc_id", "component", "away", excess.alias("excess"))
        described = stored(described, "deviations")

        centres = described.groupBy("hood").agg(F.min(F.struct("excess", "doc_id", "component")).alias("centre"))
        placed = described.join(centres, "hood").withColumn("far", F.col("excess") + F.col("centre.excess") > 0)
        near = placed.where("not far and doc_id <> centre.doc_id and component <> centre.component").select(
            F.col("centre.doc_id").alias("a"), F.col("doc_id").alias("b")
        )
        nearest_far = placed.where("far").groupBy("hood").agg(F.min("excess").alias("least_far"))

        def rarest(partner: str) -> Column:
            """How many of the rarest deviations hold one that any similar partner of at least this excess shares."""
            common = F.greatest(F.ceil((F.col("excess") + F.col(partner)) / (2 * unit)), F.lit(1))
            return F.size("away") - common + 1

        wanted = placed.withColumn("least", F.col("centre.excess")).join(nearest_far, "hood").select(
            "hood", "doc_id", "component", "far", rarest("least_far").alias("few"), F.when(F.col("far"), rarest("least")).alias("many"),
            F.explode("away").alias("shingle"),
        )
        counts = wanted.groupBy("hood", "shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        order = Window.partitionBy("hood", "doc_id").orderBy("n", "shingle")
        ranked = wanted.join(counts, ["hood", "shingle"], "left").withColumn("n", F.coalesce("n", F.lit(1))).withColumn("rank", F.row_number().over(order))
        ranked = stored(ranked.where("n > 1 and rank <= coalesce(many, few)").drop("n"), "rare-deviations")
        one = ranked.where("far").select("hood", "shingle", *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "component", "few", "rank")))
        two = ranked.where("rank <= few").select("hood", "shingle", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "component", "far")))
        once = ~F.col("far_b") | ((F.col("rank_a") <= F.col("few_a")) & (F.col("doc_id_a") < F.col("doc_id_b")))
        pairs = one.join(two, ["hood", "shingle"]).where(once & (F.col("component_a") != F.col("component_b")))
        both = pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).unionAll(near)
        return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def drop_near_duplicates(docs: DataFrame, settings: NearDuplicates | None = None) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, with all its columns."""
    dropped = (settings or NearDuplicates()).find(docs).where("not kept").select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped_id"], "left_anti")
