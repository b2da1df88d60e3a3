import random

import numpy as np
import pytest
import xxhash

from eventlake.llm import near_copies as nc
from eventlake.llm.linked_groups import linked_groups
from rows import ODD, documents


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints, max_bits=3):
    """Lowest reachable member for each distinct fingerprint, over all pairs."""
    root = {f: f for f in fingerprints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ordered = sorted(root)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            if (a ^ b).bit_count() <= max_bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {f: find(f) for f in root}


def check(df, rows):
    got = sorted((str(r["doc_id"]), r["fingerprint"], str(r["component_id"])) for r in df.collect())
    prints = [(i, plain_fingerprint(text)) for i, text, *_ in rows]
    groups = plain_groups({f for _, f in prints})
    lowest = {}
    for i, f in prints:
        if i is not None:
            lowest[groups[f]] = min(i, lowest.get(groups[f], i))
    assert got == sorted((str(i), f"{f:016x}", str(lowest.get(groups[f]))) for i, f in prints)


def test_odd_documents_match_a_plain_version(spark):
    check(nc.with_near_copy_groups(documents(spark, ODD)), ODD)


def test_documents_table_matches_all_pairs(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    check(nc.document_near_copies(spark, sf001), rows)


def test_empty_table(spark):
    assert nc.with_near_copy_groups(documents(spark, [])).count() == 0
    assert nc.without_near_copies(documents(spark, [])).count() == 0


def test_one_document_of_each_group_stays_whole(spark):
    docs = documents(spark, ODD)
    kept = nc.without_near_copies(docs)
    assert kept.columns == docs.columns
    rows = {(r["doc_id"], r["text"]) for r in kept.collect()}
    assert len(rows) == kept.count()
    prints = {plain_fingerprint(text) for _, text, *_ in ODD}
    assert len(rows) == len(set(plain_groups(prints).values()))
    assert (5, "same text in rows") in rows and (None, "no id") in rows and (1, None) in rows


@pytest.mark.parametrize("n", [1, 63, 64, 65, 700, 1100])
@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 7])
def test_bit_sliced_distances(n, max_bits):
    draw = np.random.default_rng(n)
    base = draw.integers(0, 1 << 63, size=n, dtype=np.uint64)
    for i in range(1, n, 2):
        base[i] = base[i - 1] ^ np.uint64(sum(1 << int(b) for b in draw.choice(64, size=i % 9, replace=False)))
    close = np.unpackbits(nc.close_pairs(base, max_bits).view(np.uint8), axis=1, bitorder="little")[:, :n]
    expected = np.bitwise_count(base[:, None] ^ base[None, :]) <= max_bits
    assert (close.astype(bool) == expected).all()


def test_tiles_off_the_diagonal_are_abandoned(monkeypatch):
    taken, plain = [], nc._far_apart

    def counted(*args):
        far, planes = plain(*args)
        taken.append(planes)
        return far, planes

    monkeypatch.setattr(nc, "_far_apart", counted)
    draw = np.random.default_rng(1)
    found = np.unique(draw.integers(0, 1 << 64, size=2048, dtype=np.uint64))
    close = np.unpackbits(nc.close_pairs(found, 3).view(np.uint8), axis=1, bitorder="little")[:, :len(found)]
    assert (close == (np.bitwise_count(found[:, None] ^ found[None, :]) <= 3)).all()
    assert sum(n == nc.BITS for n in taken) == 4 and len(taken) == 16


def test_every_close_pair_agrees_in_a_mask():
    draw = random.Random(3)
    for n in (10, 1 << 20, 1 << 30, 1 << 40):
        masks = nc.agreement_masks(n, 3)
        for _ in range(500):
            flipped = sum(1 << b for b in draw.sample(range(64), 3))
            assert any(flipped & m == 0 for m in masks)


def test_large_bucket_is_cut_up_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(nc, "BLOCK", 50)
    chain, value = [], 0
    for i in range(300):                 # each differs from the last in one bit
        chain.append(value - (1 << 64) if value >> 63 else value)
        value ^= 1 << (i * 7 % 40)
    fps = spark.createDataFrame([(f,) for f in set(chain)], "fp long")
    links = nc.close_links(fps, 3)
    groups = {r["u"]: r["v"] for r in linked_groups(links).collect()}
    assert set(groups.values()) == {min(chain)} and len(groups) == len(set(chain)) - 1


def test_linked_groups_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5), (None, 7), (2000, 2001)] * 2
    groups = {r["u"]: r["v"] for r in linked_groups(spark.createDataFrame(links, "u long, v long")).collect()}
    assert groups == {i: 0 for i in range(1, 201)} | {i: 1000 for i in range(1001, 1100)} | {2001: 2000}
