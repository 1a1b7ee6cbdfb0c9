"""Token counts of texts under a byte-pair vocabulary, without producing the tokens.

Byte-pair encoding starts from single symbols and joins two neighbours at a time, always the pair
of lowest rank, so a word has as many tokens as it has symbols less the joins made. The pairs of a
word wait in a heap by rank, and its symbols form a linked list, so each join touches only its
two neighbours and a word of n symbols takes n log n steps.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.units import split_units
from quarry.llm.words import slices

#: Different words and units whose counts a task remembers; beyond it, the memory starts anew.
REMEMBERED = 600_000
#: Longer ones are counted each time they occur.
LONGEST_REMEMBERED = 64
SLICE_BYTES = 4_000_000


class PairMerges:
    """Counts the tokens of single words by merging ranked pairs of symbols."""

    def __init__(self, merges: list, suffix: str):
        """``merges`` are pairs of symbols, best first; ``suffix`` marks the last symbol of a word."""
        self.suffix, self.numbers = suffix, {}
        self.ranks: dict[int, int] = {}
        self.joined: list[int] = []
        number = lambda symbol: self.numbers.setdefault(symbol, len(self.numbers))
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(number(left) << 32 | number(right), rank)
            self.joined.append(number(left + right))

    def count(self, word: str) -> int:
        """Number of tokens of a word; symbols that no pair holds stay as they are."""
        size = len(word)
        if size < 2:
            return size
        ranks, numbers = self.ranks, self.numbers
        symbols = [numbers.get(c, -1) for c in word[:-1]]
        symbols.append(numbers.get(word[-1] + self.suffix, -1))
        heap = [
            rank << 32 | at for at in range(size - 1) if (rank := ranks.get(symbols[at] << 32 | symbols[at + 1])) is not None
        ]
        heapify(heap)
        following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
        tokens = size
        while heap:
            entry = heappop(heap)
            at, rank = entry & 0xFFFFFFFF, entry >> 32
            right = following[at]
            # Pairs whose symbols have changed since are no longer there.
            if right == size or ranks.get(symbols[at] << 32 | symbols[right]) != rank:
                continue
            symbols[at], symbols[right] = self.joined[rank], -1
            tokens -= 1
            after, before = following[right], previous[at]
            following[at] = after
            if after < size:
                previous[after] = at
                if (rank := ranks.get(symbols[at] << 32 | symbols[after])) is not None:
                    heappush(heap, rank << 32 | at)
            if before >= 0 and (rank := ranks.get(symbols[before] << 32 | symbols[at])) is not None:
                heappush(heap, rank << 32 | before)
        return tokens


class Counter:
    """Token counts of text parts under one tokenizer file, remembered for those seen before."""

    def __init__(self, file: str):
        """``file`` is the content of a tokenizer file: a byte-level BPE model of the tokenizers library."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        described, library = json.loads(file), Tokenizer.from_str(file)
        model = described["model"]
        if model["type"] != "BPE" or model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError("token counts need a BPE model that merges every word and has no prefix for continued words")
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.merges = PairMerges(model["merges"], model.get("end_of_word_suffix") or "")
        special = sorted((t["content"] for t in described["added_tokens"]), key=len, reverse=True)
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] or " " in t["content"] for t in described["added_tokens"]):
            raise ValueError("added tokens must stand for their exact text, without spaces")
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.units: dict[bytes, int] = {}
        self.words: dict[str, int] = {}

    def count(self, unit: bytes) -> int:
        known = self.units.get(unit)
        if known is None:
            # Added tokens are found in the text as it is and count one each.
            parts = self.special.split(unit.decode())
            known = len(parts) - 1
            for part in parts:
                if part:
                    part = self.normalizer.normalize_str(part) if self.normalizer else part
                    known += sum(self.word(w) for w, _ in self.splitter.pre_tokenize_str(part))
            if len(unit) <= LONGEST_REMEMBERED:
                self.units[unit] = known
        return known

    def word(self, word: str) -> int:
        known = self.words.get(word)
        if known is None:
            known = self.merges.count(word)
            if len(word) <= LONGEST_REMEMBERED:
                self.words[word] = known
        return known

    def trim(self) -> None:
        for remembered in (self.units, self.words):
            if len(remembered) > REMEMBERED:
                remembered.clear()


@lru_cache(maxsize=1)
def _counter(file: str) -> Counter:
    return Counter(file)


def count_tokens(
    docs: DataFrame, model_file: str | None = None, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Columns ``id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), one row per document.

    ``model_file`` is a BPE file of the tokenizers library; by default word_bpe_49k.json in the folder
    that TOKENIZER_DIR names. It is sent to the tasks, which need no access to the file. No begin or end
    tokens are counted; added tokens written out in a text are. Null and empty texts have none.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(sent.value)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                units, codes, counts = split_units(part.column("text"))
                counter.trim()
                tokens = np.fromiter(map(counter.count, units), np.int64, len(units))
                total = np.concatenate([[0], np.cumsum(tokens[codes])])[np.concatenate([[0], np.cumsum(counts)])]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("n_bytes"), pa.array(np.diff(total))], names=["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), size.alias("n_bytes"))
    counted = thin.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
