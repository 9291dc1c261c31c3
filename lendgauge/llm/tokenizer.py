"""Byte-level BPE with a published vocabulary."""

import base64
import os
import re
from itertools import chain
from pathlib import Path

import tiktoken

from lendgauge.errors import LendgaugeError

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern for these vocabularies: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"

# The encoder's regex overflows its stack on a run of a million spaces, so text is encoded in chunks. Chunks end before
# a space that follows a word, which is always a token boundary, or at 100,000 characters if there is no such boundary.
_CHUNK_PATTERN = re.compile(r".{1,100000}(?:\Z|(?<=\S)(?= ))|.{1,100000}", re.DOTALL)


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a BPE rank file, by default `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.

    Supports any published byte-level vocabulary in tiktoken format: one Base64 token and its rank per line. Only the
    machine that submits the job needs the file. The end-of-text token gets the id after the highest rank.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise LendgaugeError(
            f"Name a vocabulary file, or set TOKENIZER_DIR to the folder with {DEFAULT_VOCABULARY}"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }
    special_tokens = {END_OF_TEXT: max(ranks.values()) + 1}
    return tiktoken.Encoding(
        file.stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def encode_document(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Encode the full text and append an end-of-text token. Special tokens in the text are encoded as plain text."""
    return [
        *chain.from_iterable(
            map(tokenizer.encode_ordinary, _CHUNK_PATTERN.findall(text))
        ),
        tokenizer.eot_token,
    ]
