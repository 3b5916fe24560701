"""Token ids of whole texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import cache

import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE cuts a text before merging, and the same for texts without two white
#: spaces in a row, where the look-ahead has nothing to decide and matching is faster.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPLIT = PARTS + r"|\s+(?!\S)|\s+"
SPLIT_SINGLE_SPACES = PARTS + r"|\s"
#: White space other than space and line feed, as the split patterns see it.
RARE_SPACE = re.compile(r"[\t\x0b\x0c\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
DOUBLE_SPACES = ("  ", "\n\n", " \n", "\n ")


def byte_of_symbol() -> dict[str, int]:
    """The byte that each printable stand-in of a byte-level vocabulary means."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@cache
def plain_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(file)


@cache
def encoder(file: str) -> Callable[[str], array]:
    """A function from a text to its token ids, without special tokens added.

    The vocabulary comes from a ``tokenizers`` JSON file. Ordinary texts go through
    ``tiktoken`` with the same merges, several times as fast; texts in which a special
    token is spelt out go through ``tokenizers`` itself, which is loaded only for these and
    takes more memory than all else here.
    """
    tokenizer = Tokenizer.from_file(file)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    byte = byte_of_symbol()
    ranks = {bytes(byte[c] for c in token): i
             for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
    del tokenizer
    fast, careful = (
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for name, pattern in (("single", SPLIT_SINGLE_SPACES), ("any", SPLIT)))

    def encode(text: str) -> array:
        if any(t in text for t in special):
            ids = plain_tokenizer(file).encode(text, add_special_tokens=False).ids
        elif any(s in text for s in DOUBLE_SPACES) or RARE_SPACE.search(text):
            ids = careful.encode_ordinary(text)
        else:
            ids = fast.encode_ordinary(text)
        return array("I", ids)

    return encode
