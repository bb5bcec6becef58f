"""Near-duplicate detection with MinHash and tensored banding.

A document is the set of its word shingles. Locality-sensitive hashing finds
pairs of similar sets through many hash tables, whose keys join several
minimum hashes. Independent keys for t tables would cost t times the hashes of
one key. Here the keys come from two small collections of half keys instead:
every pair of a left and a right half is the key of one table, so 2 * 8 halves
serve 64 tables.

Equal sets share one representative, so exact copies never meet in a table.
In a small bucket every pair is a candidate. In a large bucket, members are
first compared with a few pivots: the members whose other buckets are largest,
which are those closest to everything else in their group (of equals, the
smallest id: originals tend to come before their copies). Each set is then
confirmed against its most promising candidate alone, which already joins most
groups. In large buckets, blocks of members then look for what would join their
components, with one candidate for each pair of components. Only what is still
apart is looked at again: other candidates, and in large buckets all members
against those outside the bucket's main component, in blocks of bounded size. A candidate is left out only if it can't be a link:
each set has a bit map holding the parity of its shingles by hash range, and two
sets differ in at least as many shingles as their maps differ in bits. Every
link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from edustar.llm.components import components
from edustar.llm.filters import anti_join, may_be_in
from edustar.llm.storage import materialize
from edustar.llm.workers import returns_memory
from edustar.llm.words import WordHasher, mix, row_slices, windows

HALVES = 8  # half keys in each of the two collections
HALF_HASHES = 2  # minimum hashes in a half key
SMALL_BUCKET = 16
PIVOTS = 4
PARITY_WORDS = 16  # 64-bit words in a set's parity map; a power of two
BLOCK_ROWS = 1024  # members of a large bucket that one task compares at a time
FIRST_TRIES = 32  # candidates of a member in one block that are confirmed first; eight times as many in each later round
NO_ID = -(1 << 63) + 1  # stands for a null id

SKETCH = "n_shingles long, set_hash binary, left array<long>, right array<long>, parity binary"


def shingle_sets(texts: pa.Array, hasher: WordHasher, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after another, and the offsets between texts."""
    words = hasher(texts)
    hashes, begins = windows(words, width)
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(texts)), counts)[begins] if len(begins) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < width))  # all words of a short text are its only shingle
    whole = np.zeros(len(short), np.uint64)
    for n, text in enumerate(short):
        for word in words.hashes[words.first[text] : words.first[text + 1]]:
            whole[n] = mix(np.array([whole[n] ^ word]))[0]
    hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[fresh], owner[fresh]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def _parity(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of bits for each text: whether an odd number of its shingles falls into each hash range."""
    out = np.zeros(len(counts) * PARITY_WORDS, np.uint64)
    if len(hashes):
        shift = 65 - PARITY_WORDS.bit_length()
        word = np.repeat(np.arange(len(counts)), counts) * PARITY_WORDS + (hashes >> np.uint64(shift)).astype(np.int64)
        begins = np.flatnonzero(np.diff(word, prepend=-1))  # hashes are sorted within a text
        bits = np.uint64(1) << ((hashes >> np.uint64(shift - 6)) & np.uint64(63))
        out[word[begins]] = np.bitwise_xor.reduceat(bits, begins)
    return out.reshape(-1, PARITY_WORDS)


def _sketch_rows(texts: pa.Array, hasher: WordHasher, width: int) -> pa.StructArray:
    hashes, first = shingle_sets(texts, hasher, width)
    counts = np.diff(first)
    full = np.flatnonzero(counts)
    n = 2 * HALVES * HALF_HASHES
    least = np.zeros((len(texts), n), np.uint64)
    digest = np.zeros((len(texts), 2), np.uint64)
    if len(full):
        seeds = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
        for k, seed in enumerate(seeds):
            least[full, k] = np.minimum.reduceat(mix(hashes * seed), first[full])
        for k in range(2):
            digest[full, k] = np.add.reduceat(mix(hashes + np.uint64(k + 1)), first[full])
    halves = np.zeros((len(texts), 2 * HALVES), np.uint64)
    for k in range(HALF_HASHES):
        halves = mix(halves * np.uint64(31) + least[:, k::HALF_HASHES])
    halves = halves.view(np.int64)
    offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * HALVES)

    def lists(part: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(offsets, pa.array(part.reshape(-1)))

    def blobs(part: np.ndarray) -> pa.Array:
        return pa.array([row.tobytes() for row in part], pa.binary())

    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), blobs(digest), lists(halves[:, :HALVES]), lists(halves[:, HALVES:]), blobs(_parity(hashes, counts))],
        names=["n_shingles", "set_hash", "left", "right", "parity"],
    )


def _sketcher(width: int):
    @returns_memory
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for texts in batches:
            parts = [_sketch_rows(texts.slice(a, b - a), hasher, width) for a, b in row_slices(texts)]
            yield pa.concat_arrays(parts) if parts else _sketch_rows(texts, hasher, width)

    return arrow_udf(run, SKETCH)


def _similar(width: int, percent: int):
    @returns_memory
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for a, b in batches:
            out = []
            for start, stop in row_slices(a):
                x, fx = shingle_sets(a.slice(start, stop - start), hasher, width)
                y, fy = shingle_sets(b.slice(start, stop - start), hasher, width)
                for n in range(stop - start):
                    left, right = x[fx[n] : fx[n + 1]], y[fy[n] : fy[n + 1]]
                    common = len(np.intersect1d(left, right, assume_unique=True))
                    out.append(100 * common >= percent * (len(left) + len(right) - common) and common > 0)
            yield pa.array(out, pa.bool_())

    return arrow_udf(run, "boolean")


def _maps(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, PARITY_WORDS)


def _distance(a: pa.Array, b: pa.Array) -> pa.Array:
    """In how many bits two parity maps differ."""
    return pa.array(np.bitwise_count(_maps(a) ^ _maps(b)).sum(1, dtype=np.int32), pa.int32())


def shared_keys(sets: DataFrame) -> DataFrame:
    """The table keys that more than one set has: ``key``, ``id`` and the ``size`` of the bucket."""
    keys = F.expr("flatten(transform(left, (l, i) -> transform(right, (r, j) -> xxhash64(l, r, i, j))))")
    rows = sets.select("id", F.explode(keys).alias("key"))
    sizes = materialize(rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"))
    return rows.where(may_be_in(F.col("key"), sizes.select("key"))).join(sizes, "key")


def candidate_pairs(sets: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` that may be similar enough, and the ``distance`` of their parity maps.

    Holds every such pair of a small bucket, and those with a pivot of a large one.
    ``sets`` has one row for each distinct set: ``id``, ``n_shingles`` and ``parity``.
    """
    weight = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    part = F.when(F.col("size") <= SMALL_BUCKET, F.col("id")).otherwise(F.pmod(F.xxhash64("id"), F.lit(PIVOTS)))
    pivots = (
        shared.join(weight, "id").groupBy("key", part.alias("part")).agg(F.max(F.struct("weight", (-F.col("id")).alias("order"), "id")).alias("best")).select("key", F.col("best.id").alias("pivot"))
    )
    pairs = (
        shared.join(pivots, "key").where("id != pivot").select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    )
    sides = sets.select("id", "n_shingles", "parity")
    for side in ("a", "b"):
        pairs = pairs.join(sides.select(*(F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in sides.columns)), side)
    distance = arrow_udf(_distance, "int")("parity_a", "parity_b")
    pairs = pairs.select("a", "b", distance.alias("distance"), (F.col("n_shingles_a") + F.col("n_shingles_b")).alias("total"))
    return pairs.where(F.col("distance") * (100 + percent) <= F.col("total") * (100 - percent)).select("a", "b", "distance")


def _labelled(rows: DataFrame, labels: DataFrame, column: str, label: str) -> DataFrame:
    """Add the component of the id in ``column``."""
    known = labels.select(F.col("u").alias(column), F.col("v").alias(label))
    return rows.join(known, column, "left").withColumn(label, F.coalesce(label, column))


def _columns(table: pa.Table) -> list[np.ndarray]:
    return [*(table.column(c).to_numpy() for c in ("id", "component", "n_shingles")), _maps(table.column("parity"))]


def _joining(percent: int):
    """Candidates that would join the components in one block, each pair of components at most once."""

    def run(members: pa.Table) -> pa.Table:
        ids, component, size, maps = _columns(members)
        component = component.copy()
        out = []
        for n in range(len(ids)):
            other = np.flatnonzero(component != component[n])
            distance = np.bitwise_count(maps[other] ^ maps[n]).sum(1, dtype=np.int64)
            near = distance * (100 + percent) <= (size[other] + size[n]) * (100 - percent)
            other, distance = other[near], distance[near]
            other = other[np.lexsort((ids[other], distance))]
            parts, nearest = np.unique(component[other], return_index=True)
            out.extend((min(ids[n], one), max(ids[n], one)) for one in ids[other[nearest]])
            component[np.isin(component, parts)] = component[n]
        a, b = zip(*out) if out else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _apart(percent: int, tries: int):
    """Candidates among the members of one block, for rows outside the bucket's main component."""

    def run(outside: pa.Table, members: pa.Table) -> pa.Table:
        ids, component, size, maps = _columns(members)
        out = []
        for one, its, n, bits in zip(*_columns(outside)) if len(ids) else ():
            distance = np.bitwise_count(maps ^ bits).sum(1, dtype=np.int64)
            found = np.flatnonzero((distance * (100 + percent) <= (size + n) * (100 - percent)) & (component != its))
            best = found[np.lexsort((ids[found], distance[found]))[:tries]]
            out.extend((min(one, other), max(one, other), len(found) > tries) for other in ids[best])
        a, b, more = zip(*out) if out else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "more": pa.array(more, pa.bool_())})

    return run


def _own(count: str) -> Column:
    """The block of a member, of as many as the column ``count`` says."""
    return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")


def mixed_buckets(large: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of large buckets that hold several components, with the bucket's ``main`` one and its numbers of blocks.

    ``large`` has the ``keys`` of all large buckets that each set is in, so its component is looked up once.
    """
    rows = _labelled(large, labels, "id", "component").select("id", "component", F.explode("keys").alias("key"))
    parts = rows.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("members"), F.count("*").alias("parts")
    ).where("parts > 1")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    groups = F.ceil((F.col("members") - F.col("main.n")) / BLOCK_ROWS).cast("int")
    mixed = mixed.select("key", "members", F.col("main.component").alias("main"), blocks.alias("blocks"), groups.alias("groups"))
    return rows.select("key", "id", "component").join(mixed, "key")


def joining_pairs(sets: DataFrame, large: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Candidates ``a`` < ``b`` that would join the components of large buckets, fewer than there are members.

    Each set outside a main component counts on its largest bucket, and is compared within one block of it.
    """
    rows = materialize(mixed_buckets(large, labels))
    largest = rows.where("component != main").groupBy("id").agg(F.max(F.struct("members", "key")).alias("largest"))
    rows = rows.join(largest.select("largest.key").distinct(), "key").join(sets.select("id", "n_shingles", "parity"), "id")
    members = rows.select("key", _own("blocks").alias("m"), "id", "component", "n_shingles", "parity")
    return members.groupBy("key", "m").applyInArrow(_joining(percent), "a long, b long").distinct()


def pairs_apart(sets: DataFrame, large: DataFrame, labels: DataFrame, percent: int, tries: int) -> DataFrame:
    """Candidates that share a large bucket but no component yet: ``a`` < ``b``, and whether there are ``more`` than ``tries``."""
    rows = materialize(mixed_buckets(large, labels).join(sets.select("id", "n_shingles", "parity"), "id"))

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    columns = ["key", "id", "component", "n_shingles", "parity"]
    outside = rows.where("component != main").select(*columns, _own("groups").alias("g"), every("blocks").alias("m"))
    members = rows.select(*columns, every("groups").alias("g"), _own("blocks").alias("m"))
    found = outside.groupBy("key", "g", "m").cogroup(members.groupBy("key", "g", "m")).applyInArrow(
        _apart(percent, tries), "a long, b long, more boolean"
    )
    return found.groupBy("a", "b").agg(F.max("more").alias("more"))


def confirmed_links(texts: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    wanted = texts.where("text is not null").where(may_be_in(F.col("id"), ids))
    full = pairs.select("a", "b")
    for side in ("b", "a"):
        full = full.join(wanted.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return full.where(_similar(shingle_words, percent)("text_a", "text_b")).select("a", "b")


def similar_components(texts: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``u`` and ``v``: the smallest set of the component, for every set that isn't the smallest itself."""
    shared = materialize(shared_keys(sets))
    pairs = materialize(candidate_pairs(sets, shared, percent))
    best = pairs.groupBy("b").agg(F.min(F.struct("distance", "a")).alias("best"))
    tested = materialize(best.select("best.a", "b"))
    labels = components(confirmed_links(texts, tested, shingle_words, percent))
    large = materialize(shared.where(F.col("size") > SMALL_BUCKET).groupBy("id").agg(F.collect_list("key").alias("keys")))  # HALVES ** 2 keys at most
    joining = materialize(joining_pairs(sets, large, labels, percent).join(tested, ["a", "b"], "left_anti"))
    tested = tested.unionByName(joining)
    labels = components(labels.union(confirmed_links(texts, joining, shingle_words, percent)))
    tries, more = FIRST_TRIES, True
    while more:
        rest = _labelled(_labelled(pairs, labels, "a", "label_a"), labels, "b", "label_b").where("label_a != label_b")
        found = rest.select("a", "b", F.lit(False).alias("more")).unionByName(pairs_apart(sets, large, labels, percent, tries))
        found = materialize(found.groupBy("a", "b").agg(F.max("more").alias("more")))
        more = found.where("more").limit(1).count() > 0
        fresh = materialize(found.select("a", "b").join(tested, ["a", "b"], "left_anti"))
        tested = tested.unionByName(fresh)
        new = materialize(confirmed_links(texts, fresh, shingle_words, percent))
        if not new.isEmpty():
            labels = components(labels.union(new))  # known components are stars already, so this takes few rounds
        tries *= 8
    return labels


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` hundredths.

    Returns one row for each document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether that is the document itself). A-Z is lower-cased first. A text
    with fewer words than a shingle is one shingle; a text without words, or
    null, is an empty set and linked with nothing. Rows that share an id count
    as one document. A null id counts as smaller than any other. An empty
    table gives an empty result. Columns other than the two named ones are not read.
    """
    texts = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    sketches = materialize(texts.select("id", _sketcher(shingle_words)("text").alias("s")).select("id", "s.*"))
    sets = sketches.where("n_shingles > 0").groupBy("set_hash").agg(
        F.min(F.struct("id", "n_shingles", "left", "right", "parity")).alias("s")
    )
    sets = materialize(sets.select("set_hash", "s.*"))
    labels = similar_components(texts, sets, shingle_words, percent)
    groups = sets.join(labels, sets["id"] == labels["u"], "left").select("set_hash", F.coalesce("v", "id").alias("component"))
    out = sketches.select("id", "n_shingles", "set_hash").join(groups, "set_hash", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component"))
    return out.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(component, F.lit(NO_ID)).alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the smallest id.

    Documents without words all stay. The rules are those of ``near_duplicates``.
    """
    groups = near_duplicates(documents, id_column, text_column, shingle_words, percent)
    gone = groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select(F.col("doc_id").alias("gone_id"))
    return anti_join(documents, F.col(id_column).cast("long"), materialize(gone))
