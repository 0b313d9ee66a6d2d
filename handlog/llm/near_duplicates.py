"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Documents whose MinHash bands collide are candidates. Their signatures are
compared a batch of hashes at a time, and a pair is given up as soon as the
posterior probability that it is similar enough falls below a chosen miss
probability. Pairs that survive are decided exactly on their full shingle sets.

Copies are collapsed first, and no group is ever expanded into all its pairs:

* Every member of a bucket is compared with the bucket's first member; buckets
  of at most 32 members are compared in full.
* What that leaves open in larger buckets are pairs of members that no chain of
  links joins yet. Those members are compared in blocks, first by signature, then
  exactly, and a block sends on no more links than it takes to join its members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handlog.llm.arrow import as_bytes, binary_rows, fixed_rows, map_texts
from handlog.llm.components import components
from handlog.llm.hashing import WHITE_SPACE, TextBatch, distinct, mix, window_hashes
from handlog.plans.staging import stored

SHINGLE = 5
HASHES, STEP = 256, 32
#: 25 bands of 5 hashes miss a pair of similarity 0.85 about once in 2 million, one of 0.8 about 5 times in 100,000.
BANDS, BAND = 25, 5
#: A block holds about so many members, and shingles.
SMALL_BUCKET, BLOCK, BLOCK_SHINGLES = 32, 1024, 4_000_000

_MULTIPLIERS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85, miss: float = 1e-5
) -> DataFrame:
    """One row per document row: its shingle count and the group of near-duplicates it belongs to.

    Words are runs of anything but ASCII white space; A-Z count as a-z. A
    document's set holds its distinct runs of five words, or the whole text if
    it has fewer. Documents are linked when their sets overlap by at least
    `percent` of their union. Columns: the document's id, n_shingles,
    component_id (the smallest id reachable over links, its own included) and
    kept (true for the document that has that id).

    NULL and empty texts have no shingles and are linked with nothing. Rows
    that repeat an id count as one document and get the same component. Rows
    without an id are compared with nothing and kept. Other columns are ignored.

    `miss` is the chance, at each of eight steps, that a candidate pair is given
    up although it is similar enough.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    prints = stored(_prints(rows), "minhash")
    groups = _copies(prints)
    nodes = stored(
        prints.join(groups.select(F.col("node").alias("id"), "low", "high"), ["id", "low", "high"])
        .dropDuplicates(["id"]).select(F.col("id").alias("node"), "n_shingles", "bands", "signature"),
        "minhash-nodes",
    )
    members = stored(_members(nodes), "minhash-buckets")
    likely = stored(_likely(_first_pairs(members), nodes, percent, miss), "minhash-pairs")
    large = members.where(F.col("size") > SMALL_BUCKET)
    needed = likely.select(F.explode(F.array("a", "b")).alias("id")).unionByName(large.select(F.col("node").alias("id")))
    # Stored first, so that Spark knows how short the list is before it deals out the texts.
    sets = stored(_sets(rows.join(stored(needed.distinct(), "minhash-needed"), "id")), "shingles")
    links = stored(_confirmed(likely, sets, percent), "minhash-links")
    labels = components(links)
    more = stored(_rest(large, labels, nodes, sets, percent, miss), "minhash-links")
    if not more.isEmpty():
        labels = components(links.unionByName(more))
    found = groups.join(labels, "node", "left").select("low", "high", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return prints.join(found, ["low", "high"], "left").select(
        F.col("id").alias(doc_id), "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("id")).alias("kept")
    )


def _shingles(texts: TextBatch, i: int) -> np.ndarray:
    words = texts.of(i)
    return distinct(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def _prints(rows: DataFrame) -> DataFrame:
    """The shingle count, set hash, band hashes and signature of every text."""
    kind = dict(rows.dtypes)["id"]
    band_seeds = mix(np.arange(BANDS, dtype=np.uint64))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = TextBatch(as_bytes(batch.column("text")), WHITE_SPACE)
        n = len(texts)
        sizes = np.zeros(n, dtype=np.int64)
        low, high = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.uint64)
        least = np.zeros((n, HASHES), dtype=np.uint32)
        for i in range(n):
            own = _shingles(texts, i)
            sizes[i] = len(own)
            if len(own):
                low[i], high[i] = np.bitwise_xor.reduce(mix(own)), np.sum(mix(own ^ np.uint64(1)), dtype=np.uint64)
                least[i] = _minima((own >> np.uint64(32)).astype(np.uint32))
        bands = np.zeros((n, BANDS), dtype=np.uint64)
        for k in range(BAND):
            bands = mix(bands ^ least[:, k : BANDS * BAND : BAND]) + band_seeds
        blank = sizes == 0
        return pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(sizes),
                pa.array(low.view(np.int64), mask=blank),
                pa.array(high.view(np.int64), mask=blank),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel())
                ),
                binary_rows((mix(least.astype(np.uint64)) & np.uint64(255)).astype(np.uint8)),
            ],
            names=["id", "n_shingles", "low", "high", "bands", "signature"],
        )

    schema = f"id {kind}, n_shingles long, low long, high long, bands array<long>, signature binary"
    return map_texts(rows, "text", run, schema)


def _minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of the hashes under each multiplication, a few thousand hashes at a time."""
    out = np.full(HASHES, ~np.uint32(0))
    for i in range(0, len(hashes), 4096):
        out = np.minimum(out, (_MULTIPLIERS[:, None] * hashes[None, i : i + 4096]).min(axis=1))
    return out


def _copies(prints: DataFrame) -> DataFrame:
    """low, high, node: the smallest id of each group of documents with the same set."""
    named = prints.where("low is not null and id is not null")
    return stored(named.groupBy("low", "high").agg(F.min("id").alias("node")), "copies")


def _members(nodes: DataFrame) -> DataFrame:
    """bucket, node, size, pivot, blocks: the members of every bucket that holds more than one."""
    rows = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES))
    buckets = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("pivot"), blocks.alias("blocks"))
    rows = rows.drop("n_shingles")
    return rows.join(buckets.where("size > 1"), "bucket")


def _first_pairs(members: DataFrame) -> DataFrame:
    """Each member with its bucket's first, and all pairs of small buckets."""
    others = members.where("node != pivot")
    small = others.where((F.col("size") > 2) & (F.col("size") <= SMALL_BUCKET))
    pairs = small.select("bucket", F.col("node").alias("a")).join(small.select("bucket", F.col("node").alias("b")), "bucket")
    return others.select(F.col("pivot").alias("a"), F.col("node").alias("b")).unionByName(
        pairs.where("a < b").select("a", "b")
    ).distinct()


def fewest_matches(percent: int, miss: float) -> list[int]:
    """For 32, 64, ... compared hashes, the fewest matches with which a pair stays.

    With a uniform prior, the posterior probability of a similarity of at least
    t after m matches of n is that of at most m successes in n + 1 draws of
    chance t.
    """
    t, out = percent / 100, []
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def _survivors(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, fewest: list[int]) -> np.ndarray:
    """Which of the pairs (left[a], right[b]) survive the comparison, batch by batch of hashes."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int32)
    for step, least in enumerate(fewest):
        part = slice(step * STEP, (step + 1) * STEP)
        matches = matches + (left[a[alive], part] == right[b[alive], part]).sum(axis=1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int, miss: float) -> DataFrame:
    """The pairs whose signatures leave a chance that they are similar enough."""
    kind, fewest = dict(pairs.dtypes)["a"], fewest_matches(percent, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (fixed_rows(batch.column(c), np.uint8, HASHES) for c in ("left", "right"))
            every = np.arange(len(left))
            yield batch.select(["a", "b"]).take(pa.array(_survivors(left, right, every, every, fewest)))

    one = nodes.select(F.col("node").alias("a"), F.col("signature").alias("left"))
    two = nodes.select(F.col("node").alias("b"), F.col("signature").alias("right"))
    return pairs.join(two, "b").join(one, "a").select("a", "b", "left", "right").mapInArrow(run, f"a {kind}, b {kind}")


def _sets(rows: DataFrame) -> DataFrame:
    """id, shingles: the full shingle set of each text, as sorted 64-bit hashes."""
    kind = dict(rows.dtypes)["id"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = TextBatch(as_bytes(batch.column("text")), WHITE_SPACE)
        sets = pa.array([_shingles(texts, i).tobytes() for i in range(len(texts))], type=pa.binary())
        return pa.RecordBatch.from_arrays([batch.column("id"), sets], names=["id", "shingles"])

    return map_texts(rows, "text", run, f"id {kind}, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    kind = dict(pairs.dtypes)["a"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in batch.column(c)] for c in ("left", "right"))
            kept = [i for i, (x, y) in enumerate(zip(left, right)) if len(x) and len(y) and _similar(x, [y], percent)[0]]
            yield batch.select(["a", "b"]).take(pa.array(kept, type=pa.int64()))

    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(two, "b").join(one, "a").select("a", "b", "left", "right").mapInArrow(run, f"a {kind}, b {kind}")


def _rest(large: DataFrame, labels: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links within large buckets between members that no chain of links joins yet; of several that join the same groups, one."""
    kind, fewest = dict(nodes.dtypes)["node"], fewest_matches(percent, miss)
    labelled = stored(
        large.join(labels, "node", "left").select("bucket", "blocks", "node", F.coalesce("component", "node").alias("label")),
        "minhash-open",
    )
    # Members of a bucket's largest group need no comparison with each other, so only the others visit every block.
    counts = labelled.groupBy("bucket", "blocks", "label").agg(F.count(F.lit(1)).alias("n"))
    others = 1 - F.max("n") / F.sum("n")
    split = counts.groupBy("bucket", "blocks").agg(
        F.max(F.struct("n", "label"))["label"].alias("most"), F.ceil(others * F.col("blocks")).alias("chunks")
    )
    rare = F.col("label") != F.col("most")
    block, chunk = (F.pmod(F.xxhash64("node"), F.col(c)) for c in ("blocks", "chunks"))
    place = lambda x, y, visits: F.struct(x.alias("x"), y.alias("y"), F.lit(visits).alias("visits"))
    home = F.transform(_range(F.col("chunks")), lambda y: place(block, y, False))
    visits = F.transform(_range(F.col("blocks")), lambda x: place(x, chunk, True))
    members = (
        labelled.join(split.where("chunks > 0").drop("blocks"), "bucket")
        .join(nodes, "node")
        .join(sets.withColumnRenamed("id", "node"), "node")
        .withColumn("place", F.explode(F.when(rare, F.concat(home, visits)).otherwise(home)))
        .select("bucket", "node", "label", rare.alias("rare"), "bands", "signature", "shingles", "place.*")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        bucket = table.column("bucket")[0].as_py()
        rare, visits = (table.column(c).to_numpy() for c in ("rare", "visits"))
        order = np.unique(table.column("node").to_numpy(), return_inverse=True)[1]
        group = np.unique(table.column("label").to_numpy(), return_inverse=True)[1]
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        signature = fixed_rows(table.column("signature"), np.uint8, HASHES)
        shingles = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table.column("shingles")]
        band = int(np.argmax(bands[0] == bucket))
        links = []
        for i in np.flatnonzero(visits):
            # Two visitors meet twice, once at each one's home.
            others = np.flatnonzero(~visits & (group != group[i]) & (~rare | (order > order[i])))
            # A pair that meets in several buckets is compared in the first of them.
            others = others[~(bands[others, :band] == bands[i, :band]).any(axis=1)]
            alive = others[_survivors(signature, signature, np.full(len(others), i), others, fewest)]
            for j in alive[_similar(shingles[i], [shingles[j] for j in alive], percent)]:
                if group[j] != group[i]:
                    links.append((i, j))
                    group[group == group[j]] = group[i]
        node = table.column("node").combine_chunks()
        pick = lambda side: node.take(pa.array([link[side] for link in links], type=pa.int64()))
        return pa.table({"a": pick(0), "b": pick(1)})

    return members.groupBy("bucket", "x", "y").applyInArrow(compare, f"a {kind}, b {kind}")


def _similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sets overlap enough with this one; all are sorted and none is empty."""
    if not others:
        return np.zeros(0, dtype=bool)
    sizes = np.array([len(o) for o in others])
    flat = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, flat), len(one) - 1)] == flat
    shared = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * shared >= percent * (len(one) + sizes - shared)


def _range(n: Column) -> Column:
    return F.sequence(F.lit(0), n - 1)
