"""Exact similarity join on word shingles: texts whose shingle sets have a Jaccard index of 0.8 or more.

Texts with equal sets are one *class*.  Classes are compared only within tiles that hold every
link:

* Sets are banded by size, from one power of two to the next; a set near the top of its band also
  enters the next one.  In a band, hash values are cut into a fixed number of ranges.  Linked sets
  of sizes a and b differ in at most (a + b) / 9 shingles, so among the first a / 4 + 1 ranges in
  which a set has shingles, one holds exactly the same shingles in both.  Such a range is a
  *signature*, and classes that share one form a tile.
* This holds for any order of the ranges that all sets keep to.  Contents that many texts have in
  common, such as those of a widespread passage, come last, so texts do not meet for these alone.
* In each tile, all classes are first compared with one of them, which settles most groups of
  copies.  In tiles that still hold several components, each class is then compared with the
  likeliest member of another component.  What is left is compared in full, in chunks.
* Hashed bitmaps bound the overlap of two sets from above by counting bits, and only pairs that
  pass are decided by intersecting the sorted sets.

Components come from the links found; two classes already in one component need no comparison.  No
step writes more rows than its tiles have members, however many of those are alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.shingles import mix, shingle_sets
from marketframe.llm.tables import load, text_chunks
from marketframe.operators.density import connected_components
from marketframe.session import checkpoint_root, work_dir

PERCENT = 80
# Bounds of a chunk of a tile: classes, and shingles of their sets.
CHUNK_CLASSES = 256
CHUNK_SHINGLES = 1 << 17
FIRST_TILES = 8
CLASSES_KEPT = 1_000_000
MARKS = 1 << 20
# Widespread ranges: counted in one of so many texts, from so many texts on, and the most that are kept.
LOOK_AT = 16
WIDESPREAD = 4
COMMON_KEPT = 100_000
# Four orders of the classes, so that a large group is compared with several of its members.
ORDERS = np.array([0, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0x369DEA0F31A53F85], np.int64)


def class_key(shingles: np.ndarray) -> int:
    """A 64-bit name for a set, the same for equal sets."""
    return int(mix(np.sum(mix(shingles ^ np.uint64(0x9E3779B97F4A7C15)), keepdims=True) + np.uint64(len(shingles)))
               .view(np.int64)[0])


def signatures(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray] | None = None, every: bool = False) -> np.ndarray:
    """Names of the hash ranges that a set enters tiles with; with ``every``, of all that hold shingles.

    ``common`` holds ascending names of widespread ranges and how often each was met; these come last.
    """
    n = len(shingles)
    band = n.bit_length()
    bands = [band, band + 1] if 100 * n >= PERCENT << band else [band]
    found = []
    for b in bands:
        ranges = (2 << b) // 5 + 8
        at = ((shingles >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)  # ascends with the shingles
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        content = np.add.reduceat(mix(shingles), first)
        if len(first) <= n // 4 and not every:  # too few ranges are filled to promise an equal one; empty ones count too
            empty = np.setdiff1d(np.arange(ranges, dtype=np.uint64), at[first])
            content = np.append(content, mix(empty + np.uint64(1)))
        names = mix(content + np.uint64(b)).view(np.int64)
        if len(first) > n // 4 and not every:
            if common is not None and len(common[0]):
                place = np.minimum(np.searchsorted(common[0], names), len(common[0]) - 1)
                met = np.where(common[0][place] == names, common[1][place], 0)
                names = names[np.argsort(met, kind="stable")]
            names = names[:n // 4 + 1]
        found.append(names)
    return np.concatenate(found)


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two ascending sets reach the Jaccard index, by intersecting them."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def bitmap(shingles: np.ndarray) -> bytes:
    """For each hash value, whether an odd number of shingles has it; one to two bits a shingle."""
    bits = 64 << max(0, len(shingles).bit_length() - 6)
    counts = np.bincount((shingles & np.uint64(bits - 1)).view(np.int64), minlength=bits)
    return np.packbits(counts & 1).tobytes()


def alike(maps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps folded to the length of the shortest, one a row."""
    width = min(len(m) for m in maps)
    return np.stack([np.bitwise_xor.reduce(m.reshape(-1, width), axis=0) for m in maps])


def may_overlap(size: int, own: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The most that one set can have in common with each of the others, as a share of their union.

    A bit that differs stands for at least one shingle that only one of the two sets has.
    """
    common = np.minimum(np.minimum(size, sizes), (size + sizes - np.bitwise_count(own ^ others).sum(axis=1, dtype=np.int64)) // 2)
    return common / (size + sizes - common)


def links_of(sets: list[np.ndarray], component: np.ndarray, split: int | None = None) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that join all components which similar sets connect, and no more.

    With ``split``, only sets before it are compared with those from it on.
    """
    sizes, maps = np.array([len(s) for s in sets]), alike([np.frombuffer(bitmap(s), np.uint64) for s in sets])
    component = component.copy()
    for i in range(len(sets) if split is None else split):
        start = i + 1 if split is None else split
        near = may_overlap(sizes[i], maps[i], sizes[start:], maps[start:]) >= PERCENT / 100 - 1e-9
        for j in start + np.flatnonzero(near):
            if component[i] != component[j] and similar(sets[i], sets[j]):
                yield i, int(j)
                component[component == component[j]] = component[i]


def _text_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, number of shingles, class and bitmap of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            sets = list(shingle_sets(batch.column("text")))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": np.array([len(s) for s in sets], np.int64),
                                   "class": np.array([class_key(s) for s in sets], np.int64),
                                   "bits": pa.array([bitmap(s) for s in sets], pa.binary())})

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, class long, bits binary")


def _common_ranges(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Names of widespread hash ranges, ascending, and how often each was met in one of ``LOOK_AT`` texts.

    They only order the ranges of every set, so links do not depend on which texts are looked at.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = [signatures(s, every=True) for s in shingle_sets(batch.column("text")) if len(s)]
            yield pa.record_batch({"name": np.concatenate([np.empty(0, np.int64), *found])})

    some = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(LOOK_AT)) == 0).select("text")
    met = some.mapInArrow(name, "name long").groupBy("name").count().filter(F.col("count") >= WIDESPREAD)
    table = met.orderBy(F.desc("count"), "name").limit(COMMON_KEPT).toArrow().sort_by("name")
    return table["name"].to_numpy(), table["count"].to_numpy()


def _shared_signatures(docs: DataFrame) -> DataFrame:
    """``tile``, ``class`` and ``centre`` for every signature that at least two classes have."""
    common = docs.sparkSession.sparkContext.broadcast(_common_ranges(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are signed once
        for batch in text_chunks(batches):
            tiles, classes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for s in shingle_sets(batch.column("text")):
                key = class_key(s)
                if not len(s) or key in seen:
                    continue
                if len(seen) < CLASSES_KEPT:
                    seen.add(key)
                tiles.append(signatures(s, common.value))
                classes.append(key ^ ORDERS[tiles[-1] & 3])
            yield pa.record_batch({"tile": np.concatenate(tiles), "place": np.concatenate(classes)})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = first = None  # the row before this batch, and the first row of its tile
        alone = True  # that first row is still to be written
        for batch in batches:
            tile, place = (batch.column(c).to_numpy() for c in ("tile", "place"))
            if last is not None:
                tile, place = np.append(last[0], tile), np.append(last[1], place)
            starts = np.append(True, tile[1:] != tile[:-1])
            centre = place[np.maximum.accumulate(np.where(starts, np.arange(len(tile)), 0))]
            if last is not None:
                centre[tile == last[0]] = first
            new = np.append(last is None, (tile[1:] != tile[:-1]) | (place[1:] != place[:-1]))
            joins = new & (place != centre)
            rows = np.flatnonzero(joins)
            # A tile's first class is written with the first class that joins it.
            opening = rows[np.append(True, tile[rows[1:]] != tile[rows[:-1]])] if len(rows) else rows
            if last is not None and not alone:
                opening = opening[tile[opening] != last[0]]
            out = np.append(tile[rows], tile[opening]), np.append(place[rows], centre[opening]), np.append(centre[rows], centre[opening])
            order = ORDERS[out[0] & 3]
            yield pa.record_batch({"tile": out[0], "class": out[1] ^ order, "centre": out[2] ^ order})
            same = last is not None and tile[-1] == last[0]
            alone = (alone or not same) and not (tile[rows] == tile[-1]).any()
            last, first = (tile[-1], place[-1]), centre[-1]

    signed = docs.select("text").mapInArrow(sign, "tile long, place long")
    return (signed.repartition("tile").sortWithinPartitions("tile", "place")
            .mapInArrow(shared, "tile long, class long, centre long"))


def _read_sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``class``, ``size`` and ``content`` of the shingle sets of ``classes(class, doc_id)``, from their texts.

    Texts are not shuffled: a table of ``MARKS`` bits, set for the ids asked for, leaves out most
    other rows where they are read, and an exact join drops the rest.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).cast("int").alias("mark")
    wanted = np.zeros(MARKS, bool)
    wanted[classes.select(mark).distinct().toArrow()["mark"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.unpackbits(shared.value).view(bool)
        for batch in text_chunks(batches):
            batch = batch.filter(pa.array(asked[batch.column("mark")]))
            sets = list(shingle_sets(batch.column("text")))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "class": np.array([class_key(s) for s in sets], np.int64),
                "size": np.array([len(s) for s in sets], np.int64), "content": pa.array([s.tobytes() for s in sets], pa.binary())})

    found = docs.select("doc_id", "text", mark).mapInArrow(read, "doc_id long, class long, size long, content binary")
    return found.join(classes, ["doc_id", "class"], "left_semi").select("class", "size", "content")


def _filter_pairs(pairs: DataFrame, contents: DataFrame, keep: Callable[[int, bytes, int, bytes], bool]) -> DataFrame:
    """The ``pairs(src, dst)`` of classes whose sizes and contents pass."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("size_a", "a", "size_b", "b")))
            yield batch.select(["src", "dst"]).filter(pa.array([keep(*row) for row in rows], pa.bool_()))

    left = contents.select(F.col("class").alias("src"), F.col("size").alias("size_a"), F.col("content").alias("a"))
    right = contents.select(F.col("class").alias("dst"), F.col("size").alias("size_b"), F.col("content").alias("b"))
    near = 100 * F.least("size_a", "size_b") >= PERCENT * F.greatest("size_a", "size_b")
    return (pairs.join(left, "src").join(right, "dst").filter(near)
            .select("src", "dst", "size_a", "a", "size_b", "b").mapInArrow(decide, "src long, dst long"))


def _bitmaps_pass(size_a: int, a: bytes, size_b: int, b: bytes) -> bool:
    maps = alike([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
    return bool(may_overlap(size_a, maps[0], np.array([size_b]), maps[1:])[0] >= PERCENT / 100 - 1e-9)


def _sets_pass(size_a: int, a: bytes, size_b: int, b: bytes) -> bool:
    return similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))


def _write_sets(docs: DataFrame, classes: DataFrame, named: DataFrame) -> DataFrame:
    """The sets of the classes in ``named(class)``, read once from their texts."""
    path = work_dir(docs.sparkSession, "shingles")
    _read_sets(docs, classes.join(named.select("class").distinct(), "class")).write.option("compression", "uncompressed").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _links(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs that are similar; only the sets of classes in them are read."""
    pairs = pairs.checkpoint()
    sets = _write_sets(docs, classes, pairs.select(F.explode(F.array("src", "dst")).alias("class")))
    return _filter_pairs(pairs, sets, _sets_pass).checkpoint()


def _open_tiles(shared: DataFrame, maps: DataFrame, links: DataFrame) -> DataFrame:
    """``tile``, ``class``, ``component`` and ``chunks`` of tiles of three classes or more in several components."""
    roots = connected_components(links).withColumnRenamed("node", "class")
    members = maps.select("class", "size").join(roots, "class", "left").select("class", "size", F.coalesce("root", "class").alias("component"))
    rows = shared.select("tile", "class").join(members, "class")
    name = F.xxhash64("class")
    tiles = (rows.groupBy("tile").agg(F.count(F.lit(1)).alias("members"), F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.sum("size").alias("shingles"), F.min("class").alias("first"), F.max("class").alias("last"),
                                      F.sum(name % (1 << 40)).alias("who"), F.bit_xor(name).alias("mixed"))
             .filter("members > 2 and low < high"))
    # Of tiles with equal members, one is enough.
    tiles = tiles.groupBy("members", "shingles", "first", "last", "who", "mixed").agg(F.min("tile").alias("tile"))
    chunks = F.greatest(F.ceil(F.col("members") / CHUNK_CLASSES), F.ceil(F.col("shingles") / CHUNK_SHINGLES))
    return rows.drop("size").join(tiles.select("tile", chunks.alias("chunks")), "tile").checkpoint()


def _chunk_pairs(tiles: DataFrame) -> DataFrame:
    """The members of open tiles, once for each chunk that their own one meets.

    Members of a tile's largest component have chunks of their own, which only meet those of the other
    members.  ``tile``, ``low`` and ``high`` name the pair of chunks, and ``upper`` tells members of the second.
    """
    columns = ["tile", "low", "high", "upper", "class", "component"]
    single = tiles.filter("chunks = 1").withColumns({"low": F.lit(0).cast("long"), "high": F.lit(0).cast("long"), "upper": F.lit(False)})
    several = tiles.filter("chunks > 1")
    groups = several.groupBy("tile", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = groups.groupBy("tile").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("members"))
    rows = several.join(largest, "tile")
    settled = F.col("component") == F.col("largest.component")
    share = F.col("chunks") * F.col("largest.n") / F.col("members")
    rows = rows.withColumns({"ours": F.ceil(share), "others": F.ceil(F.col("chunks") - share), "name": F.xxhash64("class")})
    chunk = F.when(settled, F.col("others") + F.pmod("name", "ours")).otherwise(F.pmod("name", "others"))
    met = F.when(settled, F.col("others")).otherwise(F.col("others") + F.col("ours"))
    rows = (rows.withColumn("chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), met - 1)))
            .withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))
            .withColumn("upper", (F.col("low") < F.col("high")) & (F.col("chunk") == F.col("high"))))
    return single.select(columns).union(rows.select(columns))


def _compare_tiles(rows: DataFrame, contents: DataFrame, schema: str,
                   compare: Callable[[np.ndarray, np.ndarray, np.ndarray, list[bytes], int | None, pa.Array, int], Iterator[dict]]) -> DataFrame:
    """Apply ``compare`` to each pair of chunks.

    It gets the members' names, components, sizes and contents, where those of the second chunk start,
    the first open tiles of each member and the tile at hand.
    """
    members = F.array_sort(F.collect_list(F.struct("upper", "class", "component", "size", "content", "tiles")))
    if "tiles" not in contents.columns:
        contents = contents.withColumn("tiles", F.lit(None).cast("array<long>"))
    groups = rows.join(contents, "class").groupBy("tile", "low", "high").agg(members.alias("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, low, high, group in zip(*(batch.column(c) for c in ("tile", "low", "high", "members"))):
                values = group.values
                names, component, sizes = (values.field(c).to_numpy() for c in ("class", "component", "size"))
                split = None if low == high else int(np.count_nonzero(~values.field("upper").to_numpy(zero_copy_only=False)))
                for found in compare(names, component, sizes, values.field("content").to_pylist(), split, values.field("tiles"), tile.as_py()):
                    place = {"tile": tile.as_py(), "low": low.as_py(), "high": high.as_py()}
                    size = len(next(iter(found.values())))
                    yield pa.record_batch(found if "src" in found else {**{k: np.full(size, v) for k, v in place.items()}, **found})

    return groups.select("tile", "low", "high", "members").mapInArrow(run, schema)


def _near_components(names: np.ndarray, component: np.ndarray, sizes: np.ndarray, contents: list[bytes],
                     split: int | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each set, those of other components that its bitmap may link it with, and how well they may overlap."""
    maps = alike([np.frombuffer(m, np.uint64) for m in contents])
    for i in range(len(names) if split is None else split):
        start = i + 1 if split is None else split
        share = may_overlap(sizes[i], maps[i], sizes[start:], maps[start:])
        near = np.flatnonzero((share >= PERCENT / 100 - 1e-9) & (component[start:] != component[i]))
        if len(near):
            yield i, start + near, share[near]


def _likeliest(names: np.ndarray, component: np.ndarray, sizes: np.ndarray, contents: list[bytes], split: int | None, *_: object) -> Iterator[dict]:
    """One pair for each class that may link: with the member of another component it may overlap most."""
    best = np.zeros(len(names))
    partner = np.zeros(len(names), np.int64)
    for i, near, share in _near_components(names, component, sizes, contents, split):
        better = share > best[near]
        best[near[better]], partner[near[better]] = share[better], i
        if share.max() > best[i]:
            best[i], partner[i] = share.max(), near[share.argmax()]
    found = np.flatnonzero(best)
    if len(found):
        a, b = names[found], names[partner[found]]
        yield {"src": np.minimum(a, b), "dst": np.maximum(a, b)}


def _undecided(names: np.ndarray, component: np.ndarray, sizes: np.ndarray, contents: list[bytes], split: int | None,
               tiles: pa.Array, tile: int) -> Iterator[dict]:
    """The classes that may link with another component and share no earlier tile with that partner.

    Near copies share many tiles, and the first one among the ``FIRST_TILES`` of both answers for the
    pair.  Where these have none in common, every shared tile does.
    """
    marked = np.zeros(len(names), bool)
    owner, every = tiles.value_parent_indices().to_numpy(), tiles.flatten().to_numpy()
    owner, every = owner[every < tile], every[every < tile]
    for i, near, _ in _near_components(names, component, sizes, contents, split):
        met = np.zeros(len(names), bool)
        met[owner[np.isin(every, every[owner == i])]] = True
        first = near[~met[near]]
        if len(first):
            marked[i] = marked[first] = True
    if marked.any():
        upper = np.arange(len(names)) >= (len(names) if split is None else split)
        yield {"upper": upper[marked], "class": names[marked], "component": component[marked]}


def _decide(names: np.ndarray, component: np.ndarray, sizes: np.ndarray, contents: list[bytes], split: int | None, *_: object) -> Iterator[dict]:
    """The links that join the components of a pair of chunks, from the sets themselves."""
    pairs = np.array(list(links_of([np.frombuffer(s, np.uint64) for s in contents], component, split)), np.int64).reshape(-1, 2)
    if len(pairs):
        a, b = names[pairs[:, 0]], names[pairs[:, 1]]
        yield {"src": np.minimum(a, b), "dst": np.maximum(a, b)}


def similar_documents(docs: DataFrame) -> DataFrame:
    """The group of near copies that each row of ``docs(doc_id, text)`` belongs to.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles of the whole text) and ``component_id``,
    the smallest ``doc_id`` that links lead to, its own included.  Texts without words, null ones
    included, link with nothing.  Repeated rows are in one group.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = _text_classes(source).checkpoint()
    classes = described.filter("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    shared = _shared_signatures(source).checkpoint()
    maps = (described.filter("n_shingles > 0").select("class", F.col("n_shingles").alias("size"), F.col("bits").alias("content"))
            .join(shared.select("class").distinct(), "class", "left_semi").dropDuplicates(["class"]).checkpoint())
    stars = shared.filter(F.col("class") != F.col("centre")).select(
        F.least("class", "centre").alias("src"), F.greatest("class", "centre").alias("dst")).distinct()
    links = _links(source, classes, _filter_pairs(stars, maps, _bitmaps_pass))
    tiles = _open_tiles(shared, maps, links)
    # A quarter of the tiles settles most large groups; the full comparison then takes those still open.
    some = _chunk_pairs(tiles.filter("tile & 3 = 0"))
    links = links.union(_links(source, classes, _compare_tiles(some, maps, "src long, dst long", _likeliest).distinct()))
    tiles = _open_tiles(tiles, maps, links)
    listed = maps.join(tiles.groupBy("class").agg(F.slice(F.sort_array(F.collect_list("tile")), 1, FIRST_TILES).alias("tiles")), "class")
    rest = _compare_tiles(_chunk_pairs(tiles), listed, "tile long, low long, high long, upper boolean, class long, component long",
                          _undecided).checkpoint()
    links = links.union(_compare_tiles(rest, _write_sets(source, classes, rest), "src long, dst long", _decide))
    roots = connected_components(links).select(F.col("node").alias("class"), "root")
    # Components are named by a class; their smallest document names them in the result.
    grouped = classes.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("class", "component_id")
    return (described.withColumn("class", F.when(F.col("n_shingles") > 0, F.col("class"))).join(named, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def join_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents of the ``documents`` table."""
    return similar_documents(load(spark, data_dir, "documents"))
