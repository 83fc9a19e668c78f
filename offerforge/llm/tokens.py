"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable

#: How byte-level tokenizers split a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Letters of Latin-1, and texts of nothing but these, digits, common punctuation and white space.
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
is_plain = re.compile(f"[\t\n\r -~{LATIN}¡-©«-±´¶-¸»¿‐-‧‰-⁞€]*").fullmatch

# Control characters that Python counts as white space and tokenizers do not.
ODD_SPACE = re.compile("[\x1c-\x1f]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, read once on the driver and sent along with the tasks (1-2 MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def plain_splitter(pattern: str) -> Callable[[str], list[str]]:
    """``findall`` of a split pattern for plain texts, whose letters and digits can be listed.

    Python's own ``re`` then suffices, which is about twice as fast as ``regex``.
    """
    listed = re.sub(r"\[[^\]]*\]|\\p\{[LN]\}", lambda m: m[0] if m[0][0] == "[" else f"[{m[0]}]", pattern)
    return re.compile(listed.replace(r"\p{L}", LATIN).replace(r"\p{N}", "0-9")).findall


class Memo(dict):
    """Results by key, computed on first use; cleared when it holds ``most`` entries."""

    def __init__(self, compute: Callable, most: int = 100_000):
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class TextEncoder:
    """Encodes texts piece by piece, remembering each piece's ids.

    Plain texts are split by the tokenizer's own pattern and each piece goes to its BPE model.
    Other texts are split where a white-space run starts, which no token reaches across, and
    each part goes through the whole tokenizer.  Special tokens' strings in a text count as
    ordinary text.  A result is the ids as little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        settings = json.loads(tokenizer_json)
        steps = settings["pre_tokenizer"].get("pretokenizers", [settings["pre_tokenizer"]])
        self.lower = "Lowercase" in str(settings["normalizer"])
        self.split = plain_splitter(steps[0]["pattern"]["Regex"] if steps[0]["type"] == "Split" else PATTERN)
        self.words = str.split if self.lower else re.compile(r"\s*\S+|\s+").findall
        self.pieces, self.parts = Memo(self.piece_ids), Memo(self.text_ids)

    def piece_ids(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(self.as_bytes(piece)[0][0])]).tobytes()

    def text_ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if is_plain(text):
            return b"".join(map(self.pieces.__getitem__, self.split(text.lower() if self.lower else text)))
        if ODD_SPACE.search(text):
            return self.text_ids(text)
        return b"".join(map(self.parts.__getitem__, self.words(text)))


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder that all tasks of a Python worker share."""
    return TextEncoder(tokenizer_json)
