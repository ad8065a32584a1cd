"""Token counts of whole texts under a sentencepiece byte-pair model, without producing tokens.

Symbols of a text are merged over a heap and a linked list; the count is the number of
symbols at the start minus the number of merges.  No piece of the model holds a space
after another character, so merges never cross a word and each distinct word (with the
spaces before it) is counted once per Python worker.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolens.llm.heap_merge import merge_pairs

SPACE = "▁"
# Longer words are counted each time; past the second bound the lookup starts afresh.
CACHED_LENGTH = 96
CACHED_WORDS = 600_000

# The model has no piece with a line feed, so a line's first word stands alone too.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_ACROSS = re.compile(f"[^{SPACE}]{SPACE}|\n")

# Shows whether a model changes text before it splits it, or isn't made of merges.
PROBE = "Ａ ﬁ  Ⅳ e\u0301 tokenization\tunbelievably\n x"


class PieceCounter(dict):
    """Number of tokens by word; counts a word on first sight.

    A model that these counts would not reproduce is refused.
    """

    def __init__(self, model: bytes):
        super().__init__()
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Control, unknown and byte pieces never arise from merging text.
        ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        self.ranks = {sp.id_to_piece(i): -sp.get_score(i) for i in ids}
        across = next((piece for piece in self.ranks if _ACROSS.search(piece)), None)
        if across is not None or self.count(PROBE) != len(sp.encode(PROBE)):
            raise ValueError(f"not a byte-pair model of single words that keeps text as it is: {across or PROBE!r}")

    def _find(self, left: str, right: str) -> tuple[float, str] | None:
        merged = left + right
        rank = self.ranks.get(merged)
        return None if rank is None else (rank, merged)

    def __missing__(self, word: str) -> int:
        # A character outside the vocabulary is spelled in bytes, one token each.
        symbols = sum(1 if c in self.ranks else len(c.encode()) for c in word)
        n = symbols - merge_pairs(list(word), self._find)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, _WORDS.findall(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    """One counter per Python worker and model, so its known words carry over between tasks."""
    return PieceCounter(model)


def count_tokens(text: Column, model: bytes) -> Column:
    """Number of tokens of each whole text, as a long.

    ``model`` is the content of the sentencepiece model file.  Begin and end tokens
    are not counted, and strings that look like special tokens are ordinary text.  A
    null text counts as empty: no tokens.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = piece_counter(model)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return count(text)
