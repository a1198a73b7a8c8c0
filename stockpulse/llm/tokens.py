"""Token ids of texts, equal to those of a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np

#: The split pattern of byte-level BPE vocabularies: English contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern's \s has it, in runs so long that the pattern must not look ahead over them.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


def byte_level_ranks(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of a byte-level BPE tokenizer file: by byte string, where they are also merge ranks, and of added tokens.

    Raises ValueError if the file is another kind of tokenizer, its ids do not
    follow the order of its merges or its added tokens depend on the text
    around them.
    """
    spec = json.loads(tokenizer_json)
    # Longest first, as of two added tokens that begin at one place the longer counts.
    added = sorted(spec["added_tokens"], key=lambda x: -len(x["content"]))
    model, special = spec["model"], {x["content"]: x["id"] for x in added}
    if any(x[k] for x in added for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens depend on the text around them")
    if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
        raise ValueError("not a plain byte-level BPE tokenizer")
    # Byte-level vocabularies write printable bytes as themselves and the rest from code point 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if sorted(ids) != ids or any(len(t) == 1 and i >= 256 for t, i in ranks.items()):
        raise ValueError("token ids do not follow the merge order")
    return ranks, special


def text_encoder(ranks: dict[bytes, int], special: dict[str, int]) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its ids (unsigned 32-bit); null counts as empty.

    The string of an added token, such as <|endoftext|>, gives that token's id.
    """
    import tiktoken

    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    whole = tiktoken.Encoding("white space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
    names = tuple(special)

    def encode(text: str | None) -> np.ndarray:
        text, parts, at = text or "", [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(names, end):
                end -= 1  # the last space belongs to the word after it
            parts += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                      whole.encode_to_numpy(text[run.start():end])]
            at = end
        return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all")])

    return encode
