"""Token ids of texts by a public byte-level tokenizer."""

from __future__ import annotations

import json
import os
from functools import cache, cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens are merged within these pieces of a text.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """How vocabulary files of byte-level tokenizers write the 256 bytes:
    printable Latin-1 characters as they are, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class DocumentTokenizer:
    """Encodes texts as the byte-level tokenizer file at ``path`` says, with an
    encoder that is several times faster than the file's own library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        as_byte = _byte_of_character()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(as_byte[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._path = path
        self._encoding = tiktoken.Encoding("documents", pat_str=PIECE, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)

    def ids(self, text: str | None, end_id: int) -> np.ndarray:
        """Ids of a text (NULL counts as empty), then ``end_id``."""
        try:
            ids = self._encoding.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:
            # Its pattern search gives up on very long runs of white space.
            ids = np.array(self._library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)


@cache
def tokenizer(folder: str | None = None) -> DocumentTokenizer:
    """The process's tokenizer; its folder defaults to ``TOKENIZER_DIR``."""
    return DocumentTokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
