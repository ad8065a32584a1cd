"""Byte-pair encoding and decoding of whole texts, with tree concatenation for long words.

The vocabulary is a ``tokenizers`` JSON file whose model is a byte-level BPE with
word ends: text is composed (NFC), lower-cased and cut into words, white space is
dropped, and merges never cross a word.  A word's ids therefore depend on the word
alone, so each distinct word is encoded once per Python worker and then looked up.

A word too long to merge in one go (a pasted blob, a line without spaces) is encoded
as a tree: both halves are encoded on their own, then a window around the join is
encoded again and widened until its first and last tokens are exactly those the
halves already had.  A token sequence is the encoding of its text if each
neighbouring pair is, so agreement at both rims settles the pairs outside the window.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolens.llm.heap_merge import merge_pairs

# A short run is merged by scanning it once per merge; longer words are split in two.
LEAF_SYMBOLS = 96
# Bounds a worker's memory: past this many distinct words the lookup starts afresh.
CACHED_WORDS = 800_000
_NO_MERGE = 1 << 31

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# How a vocabulary file must say that text is prepared and merged for this encoder to be right.
_PREPARED = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
_MERGED = {"type": "BPE", "dropout": None, "continuing_subword_prefix": None, "ignore_merges": False}
# str.split() also splits at these separators, which the vocabulary treats as symbols.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_NON_SPACE = regex.compile(r"[^\s\x1c-\x1f]*(?:[\x1c-\x1f]+[^\s\x1c-\x1f]*)+|[^\s]+")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class _Cache(dict):
    """Looks a word up, encoding it on first sight."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= LEAF_SYMBOLS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class WordBpe:
    """Encoder and decoder for one vocabulary, given the content of its JSON file.

    A vocabulary whose file asks for other preparation of text or another model is refused.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        wrong = [part for part, expected in _PREPARED.items() if spec.get(part) != expected]
        wrong += [f"model.{name}" for name, expected in _MERGED.items() if spec["model"].get(name) != expected]
        if wrong or not spec["model"].get("end_of_word_suffix"):
            raise ValueError(f"not a vocabulary of lower-case words that this encoder reproduces: {', '.join(wrong) or 'no word ends'}")
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = _byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + suffix] for c in letters]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        self.ranks = {(vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [vocab[left + right] for left, right in pairs]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {content: np.uint32(i).tobytes() for content, i in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.tokens = {i: token for token, i in [*vocab.items(), *special.items()]}
        self.widths = {i: len(token.removesuffix(suffix)) for i, token in self.tokens.items()}
        self.known = _Cache(self._encode_chunk)

    def _find(self, left: int, right: int) -> tuple[int, int] | None:
        rank = self.ranks.get((left, right))
        return None if rank is None else (rank, self.merged[rank])

    def _merge(self, ids: list[int]) -> list[int]:
        """Merge the lowest-ranked neighbours, leftmost first, until no pair merges."""
        if len(ids) > 2 * LEAF_SYMBOLS:
            merge_pairs(ids, self._find)
            return [i for i in ids if i is not None]
        find = self.ranks.get
        ranks = list(map(find, zip(ids, ids[1:]), repeat(_NO_MERGE)))
        while ranks and (rank := min(ranks)) < _NO_MERGE:
            i = ranks.index(rank)
            ids[i : i + 2] = (merged,) = (self.merged[rank],)
            del ranks[i]
            if i:
                ranks[i - 1] = find((ids[i - 1], merged), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = find((merged, ids[i + 1]), _NO_MERGE)
        return ids

    def _join(self, symbols: list[int], left: list[int], right: list[int]) -> list[int]:
        """The encoding of ``symbols``, given the encodings of its two parts."""
        begin = end = sum(self.widths[t] for t in left)
        keep, take, step = len(left), 0, 4
        while True:
            widened = left[max(0, keep - step) : keep]
            keep, begin = keep - len(widened), begin - sum(self.widths[t] for t in widened)
            widened = right[take : take + step]
            take, end = take + len(widened), end + sum(self.widths[t] for t in widened)
            window = self._merge(symbols[begin:end])
            if (keep == 0 or window[0] == left[keep]) and (take == len(right) or window[-1] == right[take - 1]):
                return left[:keep] + window + right[take:]
            step *= 2

    def encode_symbols(self, symbols: list[int]) -> list[int]:
        """Encode one word given as the ids of its bytes; long words as a tree of halves."""
        if len(symbols) <= LEAF_SYMBOLS:
            return self._merge(symbols)
        middle = len(symbols) // 2
        return self._join(symbols, self.encode_symbols(symbols[:middle]), self.encode_symbols(symbols[middle:]))

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a run without white space, which may hold several words."""
        words = [chunk] if chunk.isalpha() else _WORDS.findall(chunk)
        if len(words) > 1:
            return b"".join(map(self.known.__getitem__, words))
        data = chunk.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        return array("I", self.encode_symbols(symbols)).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.special_pattern.split(text) if "<|" in text else (text,):
            if part in self.special:
                out.append(self.special[part])
                continue
            # Lower-casing goes letter by letter: a closing sigma is no exception.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            chunks = _NON_SPACE.findall(part) if _SEPARATORS.search(part) else part.split()
            out.extend(map(self.known.__getitem__, chunks))
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as text, one space between any two, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def word_bpe(vocabulary: str) -> WordBpe:
    """One encoder per Python worker and vocabulary, so its known words carry over between tasks."""
    return WordBpe(vocabulary)


def encode_and_decode(text: Column, vocabulary: str) -> Column:
    """Token ids of each text and the text they decode to.

    ``vocabulary`` is the content of the tokenizer's JSON file.  Returns a struct of
    ``token_ids array<int>`` and ``decoded string``.  A null text counts as empty and
    has no tokens; texts are never cut, whatever their length.
    """

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = word_bpe(vocabulary)
        encoded = [np.frombuffer(bpe.encode(t.as_py() or ""), np.int32) for t in texts]
        offsets = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *encoded]))
        return pa.StructArray.from_arrays([ids, pa.array(map(bpe.decode, encoded), pa.string())], ["token_ids", "decoded"])

    return encode(text)
