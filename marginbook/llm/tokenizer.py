"""Tokenise text with a pretrained byte-level BPE vocabulary."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenisation regex that byte-level vocabularies apply before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a `.tiktoken` rank file. Serialised with the tasks, so executors do not need the file."""

    name: str
    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load the vocabulary at `path`, or the default one from `TOKENIZER_DIR` if no path is given."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass the path of a .tiktoken file, or set TOKENIZER_DIR")
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        return cls(file.name, file.read_bytes())

    @property
    def end_of_text(self) -> int:
        """End-of-text token id: one more than the highest rank in the file."""
        return 1 + max(map(int, self.content.split()[1::2]))

    def encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self.content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        # With no special tokens defined, the special-token search would match at every character.
        special_tokens = {"<|endoftext|>": self.end_of_text}
        return tiktoken.Encoding(
            self.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode the full text as token ids, treating special tokens as plain text."""
    try:
        return encoding.encode_to_numpy(text, disallowed_special=())
    except ValueError:
        # The regex overflows its stack on a million consecutive whitespace characters.
        # Encode each half separately; the result decodes to the same text.
        if len(text) < 2:
            raise
        return np.append(
            encode(encoding, text[: len(text) // 2]),
            encode(encoding, text[len(text) // 2 :]),
        )
