"""Both ways of packing tokens, against the tokenizer's own library."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlake.llm import full_sequences as fs
from eventlake.llm.token_ids import TOKENIZER_FILE, tokenizer
from rows import ODD, documents


@pytest.fixture(scope="module")
def encode():
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


TEXTS = ["", " ", "  a  b ", "a\n b \n\n c", "don't WE'RE", "<|endoftext|> a<|endoftext|>", "é è  ü 😀😀", "\x1c\x85　x", "1 23", "a" * 3000]


def test_ids_equal_the_tokenizer_file(encode):
    for text in TEXTS + [t for _, t, *_ in ODD]:
        assert tokenizer().ids(text, 7).tolist() == encode(text) + [7]


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 4), min_size=1, max_size=6))
def test_combination_leaves_the_least_slack(counts):
    lengths = sorted(Counter(counts).elements(), reverse=True)
    chosen = fs.fullest_combination(Counter(counts), 30)
    rest = lengths[1:]
    best = max(sum(c) for k in range(min(len(rest), 30) + 1) for c in combinations(rest[:12], k) if sum(c) <= 30 - lengths[0])
    assert not Counter(chosen) - Counter(counts)
    assert lengths[0] + best <= sum(chosen) <= 30


def check_pieces(rows, texts, encode, capacity):
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    in_sequence, found = defaultdict(list), Counter()
    for r in rows:
        in_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        found[r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]] += 1
    for parts in in_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= capacity
    expected, total = Counter(), 0
    for i, text in texts:
        ids = np.array(encode(text) + [fs.END_ID], dtype="<u4")
        cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        total += len(ids)
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[i, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    assert found == expected
    return len(in_sequence), -(-total // capacity)


def test_sequences_of_odd_documents(spark, encode):
    texts = [(i, t) for i, t, *_ in ODD] + list(enumerate(TEXTS))
    placed = fs.packed(documents(spark, texts), capacity=64, keep_ids=True).collect()
    check_pieces(placed, texts, encode, 64)
    assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in placed)
    assert fs.packed(documents(spark, [])).count() == 0


def test_documents_table_is_packed_tightly(spark, sf001, encode):
    texts = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    used, least = check_pieces(fs.document_sequences(spark, sf001).collect(), texts, encode, 1024)
    assert used <= 1.01 * least


@pytest.mark.parametrize("text", [" " * 3_000_000, "\n" * 1_000_000 + "x", " \t\r\n" * 400_000 + " end"])
def test_long_white_space(spark, encode, text):
    placed = fs.packed(documents(spark, [(1, text)]), capacity=1024, keep_ids=True).collect()
    ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in sorted(placed, key=lambda r: r["start"])])
    assert ids.tolist() == encode(text) + [fs.END_ID]
