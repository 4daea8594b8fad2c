"""A byte-level BPE tokenizer that can travel to the executors."""

import base64
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# The pattern by which the public 50k byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging is slow on endless words, so texts are encoded in slices. A slice ends before the space
# that leads a word, where the pattern cuts anyway, unless it has no such space at all.
_CHUNK_PATTERN = re.compile(r".{1,16384}(?= \S|\Z)|.{1,16384}", re.DOTALL)


class Tokenizer:
    """The vocabulary of a tiktoken rank file, with one more id that ends a document.

    The file is read where the job starts, by default from the folder named by ``TOKENIZER_DIR``.
    """

    def __init__(self, rank_file: str | Path | None = None) -> None:
        if rank_file is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError("Name a rank file or set TOKENIZER_DIR")
            rank_file = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        self._rank_lines = Path(rank_file).read_bytes()
        self.end_id = 1 + max(map(int, self._rank_lines.split()[1::2]))
        self.id_type = np.uint16 if self.end_id < 2**16 else np.uint32

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "encoding"}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        fields = self._rank_lines.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={"<|endoftext|>": self.end_id},
        )

    def encode_document(self, text: str) -> np.ndarray:
        """The ids of ``text`` and then ``end_id``, which nothing in a text can produce."""
        encode = self.encoding.encode_to_numpy
        slices = [
            encode(part, disallowed_special=()) for part in _CHUNK_PATTERN.findall(text)
        ]
        return np.concatenate(
            [*slices, [self.end_id]], dtype=self.id_type, casting="unsafe"
        )
