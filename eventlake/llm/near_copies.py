"""Near-copies of documents by SimHash fingerprints.

A fingerprint has one bit per position of the shingle hashes, set where most
hashes have it set, so texts that share most shingles differ in few bits.
Fingerprints within a few bits of each other are found exactly: the 64 bits are
cut into more pieces than bits may differ, so two close fingerprints agree in
some of the pieces, and only fingerprints that agree there are compared. The
comparison is bit-sliced: one machine word holds the same bit of 64
fingerprints, and a few bitwise operations count differences for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventlake.llm.linked_groups import linked_groups
from eventlake.llm.work_tables import written
from eventlake.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
#: Fingerprints compared with each other at once; larger buckets are cut up.
BLOCK = 2048
#: Small buckets are compared together until they hold so many fingerprints.
POOLED = 256
#: A tile of comparisons is so many machine words wide, and has a row for each of their bits.
TILE_LANES = 8
_HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text's lower-cased (A-Z) word shingles.

    Words are separated by ASCII white space. A text with fewer words than a
    shingle has one shingle of all of them; one without words gets 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for begin in range(0, total, _HASHES_AT_ONCE):
        part = words[begin:begin + _HASHES_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint_of`` as a column; the 64 bits as a signed long."""

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle_words) for t in texts),
                            dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return simhash(text)


def _far_apart(planes: np.ndarray, flip: np.ndarray, max_bits: int) -> tuple[np.ndarray, int]:
    """Which of a tile's pairs differ in more than ``max_bits`` bits, and how many
    planes it took to tell: the tile is abandoned once all of them do."""
    shape = (flip.shape[1], planes.shape[1])
    n_counters = max_bits.bit_length()
    bias = (1 << n_counters) - 1 - max_bits
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    # Counters start at a bias, so that they overflow just beyond max_bits.
    counters = [np.full(shape, ones if bias >> i & 1 else np.uint64(0)) for i in range(n_counters)]
    far = np.zeros(shape, dtype=np.uint64)
    for b in range(BITS):
        carry = planes[b][None, :] ^ flip[b][:, None]
        for i in range(n_counters):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        far |= carry
        if b % 8 == 7 and (far == ones).all():
            break
    return far, b + 1


def close_pairs(fingerprints: np.ndarray, max_bits: int) -> np.ndarray:
    """Packed matrix of which fingerprints differ in at most ``max_bits`` bits.

    Row i, bit j (little-endian) is set if i and j are close. ``planes`` holds
    the fingerprints vertically: word k of plane b has bit b of fingerprints
    64k to 64k+63. For every row, each plane is compared with that row's bit and
    the result added to counters that are themselves bit-sliced (carry-save
    addition); a full counter overflows into ``far``. Rows and columns are cut
    into tiles, so that those off the diagonal, where no fingerprint meets
    itself, can be abandoned early.
    """
    n = len(fingerprints)
    lanes = -(-n // 64)
    bits = np.zeros((BITS, lanes * 64), dtype=np.uint8)
    bits[:, :n] = (fingerprints[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    out = np.zeros((n, lanes), dtype=np.uint64)
    for begin in range(0, n, 64 * TILE_LANES):
        rows = slice(begin, min(begin + 64 * TILE_LANES, n))
        flip = bits[:, rows].astype(np.uint64) * np.uint64(0xFFFFFFFFFFFFFFFF)
        for lane in range(0, lanes, TILE_LANES):
            columns = slice(lane, lane + TILE_LANES)
            out[rows, columns] = ~_far_apart(planes[:, columns], flip, max_bits)[0]
    if n % 64:
        out[:, -1] &= np.uint64((1 << n % 64) - 1)
    return out


def spanning_links(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """(member, first member) index pairs that connect exactly what is close.

    A group of n fingerprints gives n - 1 links rather than all of its pairs.
    """
    close = close_pairs(fingerprints, max_bits)
    linked = np.flatnonzero(np.bitwise_count(close).sum(axis=1) > 1)
    seen = np.zeros(len(fingerprints), dtype=bool)
    links = []
    for root in linked:
        if seen[root]:
            continue
        seen[root] = True
        frontier = np.array([root])
        while len(frontier):
            reached = np.bitwise_or.reduce(close[frontier], axis=0)
            near = np.unpackbits(reached.view(np.uint8), bitorder="little")[:len(seen)].astype(bool)
            frontier = np.flatnonzero(near & ~seen)
            seen[frontier] = True
            links += [(int(i), int(root)) for i in frontier]
    return links


def _bit_pieces(pieces: int) -> list[int]:
    """Masks that cut the 64 bits into ``pieces`` runs of near-equal length."""
    edges = [BITS * i // pieces for i in range(pieces + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]


def agreement_masks(n_fingerprints: int, max_bits: int) -> list[int]:
    """Bit masks of which two close fingerprints agree in at least one.

    ``max_bits`` differing bits touch at most so many pieces, so with more
    pieces the others all agree. More pieces give longer, rarer keys but more of
    them; their number follows the number of fingerprints, so that a key is
    shared by few fingerprints at any size. Every choice finds all close pairs.
    """
    for extra in range(1, 5):
        pieces = _bit_pieces(max_bits + extra)
        masks = [sum(chosen) for chosen in combinations(pieces, extra)]
        if min(m.bit_count() for m in masks) >= n_fingerprints.bit_length() - 3:
            break
    return masks


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compares sorted (bucket, fp) rows; whole buckets stay together."""

    def links_of(parts: list[np.ndarray]) -> pa.RecordBatch:
        found = np.unique(np.concatenate(parts))
        pairs = np.array(spanning_links(found, max_bits), dtype=np.int64).reshape(-1, 2)
        ids = found.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["u", "v"])

    pool: list[np.ndarray] = []    # of whole buckets
    bucket: list[np.ndarray] = []  # the last one, which may go on
    key = None
    for batch in batches:
        keys = batch.column("bucket").to_numpy(zero_copy_only=False)
        fps = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
        starts = np.flatnonzero(np.diff(keys)) + 1 if len(keys) else []
        edges = [0, *starts, len(keys)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if keys[a] != key:
                pool += bucket
                bucket, key = [], keys[a]
                if sum(map(len, pool)) >= POOLED:
                    yield links_of(pool)
                    pool = []
            bucket.append(fps[a:b])
    if pool or bucket:
        yield links_of(pool + bucket)


def close_links(fingerprints: DataFrame, max_bits: int = MAX_DIFFERING_BITS) -> DataFrame:
    """Links (``u``, ``v``) that connect all fingerprints within ``max_bits``.

    ``fingerprints`` has one distinct long column ``fp``. A bucket with more
    than ``BLOCK`` fingerprints is cut into chunks, and each pair of chunks
    becomes a bucket of its own, so no task gathers a large bucket.
    """
    masks = agreement_masks(fingerprints.count(), max_bits)
    keyed = fingerprints.select("fp", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(masks)
    ])).alias("bucket"))
    sizes = keyed.groupBy("bucket").count().where("count > 1")
    chunks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    paired = (keyed.join(sizes, "bucket").select("fp", "bucket", chunks.alias("chunks"))
              .select("*", own.alias("own")).select("*", other.alias("other"))
              .select("fp", F.xxhash64("bucket", F.least("own", "other"),
                                       F.greatest("own", "other")).alias("bucket")))
    return (paired.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: _compare(batches, max_bits), "u long, v long"))


def near_copy_groups(fingerprints: DataFrame, max_bits: int = MAX_DIFFERING_BITS) -> DataFrame:
    """Each fingerprint (``fp``) of documents, and its group (``root``).

    The group is the lowest fingerprint that is reachable over links of at most
    ``max_bits`` differing bits. Repeated rows are reduced before they shuffle.
    """
    distinct = written(fingerprints.select("fp").distinct(), "fingerprints")
    members = linked_groups(close_links(distinct, max_bits)).select(
        F.col("u").alias("fp"), F.col("v").alias("root"))
    return distinct.join(members, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"))


def with_near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_DIFFERING_BITS) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id of every document.

    ``component_id`` is the smallest doc_id of the group, NULL if all of them
    are NULL. Rows keep their number: repeated rows get equal results. A NULL
    text counts as empty; all texts without words form one group. Columns other
    than ``doc_id`` and ``text`` are not read.
    """
    marked = written(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "marked")
    groups = written(near_copy_groups(marked, max_bits), "groups")
    lowest = marked.groupBy("fp").agg(F.min("doc_id").alias("doc_id"))
    component = (groups.join(lowest, "fp").groupBy("root")
                 .agg(F.min("doc_id").alias("component_id")))
    named = written(groups.join(component, "root").select("fp", "component_id"), "components")
    return marked.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                        max_bits: int = MAX_DIFFERING_BITS) -> DataFrame:
    """The documents with one row left of each group of near-copies.

    The row with the smallest doc_id stays (a NULL id only if there is no
    other), ties broken by a hash of the text. All columns of ``docs`` are kept
    as they are, whatever their names. Repeated rows with equal id and text are
    one document: any one of them stays.
    """
    columns = docs.columns
    held = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       F.xxhash64("text").alias("digest"))
    marked = written(docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"),
                                 fingerprint(F.col("text"), shingle_words).alias("fp")), "marked")
    groups = written(near_copy_groups(marked, max_bits), "groups")
    first = F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("first")
    per_fingerprint = marked.groupBy("fp").agg(first)
    kept = (groups.join(per_fingerprint, "fp").groupBy("root").agg(F.min("first").alias("first"))
            .select("first.id", "first.digest"))
    kept = written(kept.withColumnsRenamed({"id": "kept_id", "digest": "kept_digest"}), "kept")
    once = held.dropDuplicates(["digest", "id"])
    return (once.join(kept, (once.digest == kept.kept_digest) & once.id.eqNullSafe(kept.kept_id), "left_semi")
            .select(*[F.col("row").getField(c).alias(c) for c in columns]))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy group of every document: 3-word shingles, 3 differing bits."""
    return with_near_copy_groups(read_table(spark, tables_dir, "documents"))
