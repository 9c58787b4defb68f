"""Byte-pair token ids of texts, from a public rank file."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from pathlib import Path

# How the vocabulary splits a text before merging.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
         r"""|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content, which jobs send to their tasks (under a megabyte).

    ``path`` defaults to the 50k vocabulary in the folder that TOKENIZER_DIR names.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)).read_bytes()


@lru_cache(maxsize=2)
def encoding(ranks: bytes):
    """The tokenizer of a rank file; its first free id marks the end of a document."""
    import tiktoken

    merges = {base64.b64decode(piece): int(rank)
              for piece, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def end_of_text(ranks: bytes) -> int:
    return encoding(ranks).max_token_value + 1


#: Characters that are encoded at a time, at least.
PIECE_CHARS = 100_000
#: The vocabulary's split never joins white space to what stands before it, so a text may be cut there.
CUT = re.compile(r"(?<=\S)[ \t\r\n]")
WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: The split pattern runs out of stack on longer white space.
LONGEST_SPACE = 20_000


def encode(text: bytes, ranks: bytes) -> list[int]:
    """The ids of a whole text of any length; bytes that are not UTF-8 become replacement characters."""
    whole, encoder = text.decode("utf-8", "replace"), encoding(ranks)
    if len(whole) <= LONGEST_SPACE:
        return encoder.encode_ordinary(whole)
    ids, done = [], 0
    for space in re.finditer(f"{WHITE_SPACE}{{{LONGEST_SPACE},}}", whole):
        # White space is one unit, but its last character stays with what follows.
        end = space.end() - (space.end() < len(whole))
        ids += encode_pieces(whole[done:space.start()], encoder)
        ids += encoder._encode_single_piece(whole[space.start():end])
        done = end
    return ids + encode_pieces(whole[done:], encoder)


def encode_pieces(text: str, encoder) -> list[int]:
    ids, start = [], 0
    while start < len(text):
        cut = CUT.search(text, start + PIECE_CHARS)
        stop = cut.start() if cut else len(text)
        ids += encoder.encode_ordinary(text[start:stop])
        start = stop
    return ids
