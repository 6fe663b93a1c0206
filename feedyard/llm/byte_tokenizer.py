"""Token ids of whole texts for byte-level tokenizers of the ``tokenizers`` library."""

from __future__ import annotations

import json

import numpy as np

#: Where such tokenizers cut a text before they merge bytes: English endings, words, numbers and signs
#: with the blank before them, and white space. The library has this pattern built in.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary by the bytes of its entries.

    Such vocabularies write every byte as one character: a printable one as itself, the others
    in their order from character 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}


class ByteTokenizer:
    """Encodes texts as the tokenizer in ``data`` (the JSON of its file) does, in a third of the time.

    The merges run in a faster library on the same vocabulary. Texts that contain one of the
    tokenizer's special tokens go through the tokenizer itself.
    """

    def __init__(self, data: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(data)
        parsed = json.loads(data)
        self.special = [t["content"] for t in parsed["added_tokens"]]
        merged = {t: i for t, i in parsed["model"]["vocab"].items() if t not in self.special}
        self.merges = Encoding("merges", pat_str=CUTS, mergeable_ranks=token_bytes(merged), special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; a null or empty one has none."""
        if not text:
            return np.zeros(0, np.uint32)
        if any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.merges.encode_to_numpy(text, disallowed_special=())
