"""Byte-level BPE encoding and decoding, with texts split at forced boundaries.

Two neighbouring bytes that stand together in no token of the vocabulary can never be merged.
A text may be cut between them and the fragments encoded on their own, as long as the
tokenizer's pre-splitting also starts afresh there.  It does wherever the second byte is white
space: the splitting pattern looks ahead only, never takes white space after other characters
into one piece, and of a run of white space it treats every part alike.  So the cuts used are
the byte pairs absent from the vocabulary whose second byte is ASCII white space.

Of the cuts of a long text, the first in every stretch of ``FRAGMENT_BYTES`` is used.  Fragments
then stay short enough for quick merging, and long enough that handling them costs little.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

FRAGMENT_BYTES = 2048

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WHITE_SPACE = b" \t\n\v\f\r"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes with the byte-level BPE tokenizer in the file ``path``."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        alphabet = byte_alphabet()
        special = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.pieces: list[bytes] = [b""] * self.tokenizer.get_vocab_size()
        inside = np.zeros((256, 256), bool)
        for token, i in self.tokenizer.get_vocab().items():
            piece = special[i] if i in special else bytes(map(alphabet.__getitem__, token))
            self.pieces[i] = piece
            pairs = np.frombuffer(piece, np.uint8)
            inside[pairs[:-1], pairs[1:]] = True
        self.cuts = np.zeros((256, 256), bool)
        self.cuts[:, list(WHITE_SPACE)] = ~inside[:, list(WHITE_SPACE)]
        self.special = list(special.values())
        # Ids of a byte-level vocabulary are in the order of its merges, so they serve as ranks.
        ranks = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        self.merger = tiktoken.Encoding("fragments", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def fragments(self, text: bytes, apart: int = FRAGMENT_BYTES) -> list[bytes]:
        """``text`` cut at forced boundaries, one in every ``apart`` bytes; joined, they give it back."""
        data = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero(self.cuts[data[:-1], data[1:]]) + 1
        ends = ends[np.unique(ends // apart, return_index=True)[1]].tolist()
        return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)])]

    def encode_fragment(self, fragment: bytes) -> list[int]:
        """The ids of one fragment.  The text of a special token stands for that token."""
        if any(s in fragment for s in self.special):
            return self.tokenizer.encode(fragment.decode(), add_special_tokens=False).ids
        return self.merger.encode_ordinary(fragment.decode())

    def encode(self, text: str, apart: int = FRAGMENT_BYTES) -> array:
        """The token ids of ``text``, as unsigned 32-bit integers."""
        ids = array("I")
        for fragment in self.fragments(text.encode(), apart):
            ids.extend(self.encode_fragment(fragment))
        return ids

    def decode(self, ids: array) -> str:
        """The text that ``ids`` stand for; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(path: str) -> BytePairCodec:
    """One codec for each Python worker, whatever the number of its tasks."""
    return BytePairCodec(path)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(text: Column, path: str) -> Column:
    """Token ids of ``text`` as little-endian unsigned 32-bit integers; none for NULL or ''."""

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        own = codec(path)
        return texts.map(lambda t: own.encode(t or "").tobytes())

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text of token ids in the form that ``encode`` gives; '' for NULL."""

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        own = codec(path)
        return rows.map(lambda b: own.decode(array("I", b or b"")))

    return text(ids)
