"""Token counts of whole texts for a sentencepiece BPE model, by merging many words at once.

No piece holds a space after another character, so each run of spaces with the
word after it is merged alone. The words that a task has not met yet are laid end
to end in one array; every step applies the best pair of each word, in all words at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ringtally.session import ship_package

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Words whose counts a task keeps; it starts again with none when there are more.
KEPT_WORDS = 400_000
#: Characters of text that are split into words at once.
TEXT_CHARS = 1 << 20
#: Symbols of a word beyond which its lowest pair is merged at all its places at once; shorter words gain nothing by it.
LONG_PART = 64
#: Above every rank; a rank and a position fit one 64-bit number.
NO_PAIR = np.int64(1) << 30


class PieceMerger:
    """Merge tables of a BPE vocabulary: {piece: rank}, lowest rank first."""

    def __init__(self, ranks: dict[str, float]):
        order = {rank: i for i, rank in enumerate(sorted(set(ranks.values())))}
        symbols = {c: i for i, c in enumerate(sorted({c for piece in ranks for c in piece} | set(ranks)))}
        self.n = len(symbols) + 1
        self.char_id = np.full(0x110000, self.n - 1, np.int64)
        for c, i in symbols.items():
            if len(c) == 1:
                self.char_id[ord(c)] = i
        self.single = np.zeros(self.n, bool)
        self.single[[symbols[c] for c in ranks if len(c) == 1]] = True
        pairs, beside = [], set()
        for piece, rank in ranks.items():
            for i in range(1, len(piece)):
                a, b = symbols.get(piece[:i]), symbols.get(piece[i:])
                beside.add(symbols[piece[i - 1]] * self.n + symbols[piece[i]])
                if a is not None and b is not None:
                    pairs.append((a * self.n + b, order[rank], symbols[piece]))
        self.code, self.rank, self.merged = np.array(sorted(pairs), np.int64).reshape(-1, 3).T.copy()
        self.beside = np.array(sorted(beside), np.int64)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the merge table of each pair, and whether it is there."""
        code = left * self.n + right
        at = np.minimum(np.searchsorted(self.code, code), len(self.code) - 1)
        return at, self.code[at] == code

    def _lowest_pairs(self, symbol: np.ndarray, part: np.ndarray, best: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Where each part's lowest pair starts: all its places from the left that do not overlap.

        Merging one place can make a pair of even lower rank, which would come before the next place. Parts where
        that can happen get their leftmost place only.
        """
        place = np.arange(len(symbol))
        hit = (best == lowest) & (lowest != NO_PAIR)
        opens = hit & ~np.concatenate([[False], hit[:-1]])
        pick = np.flatnonzero(hit & ((place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0))
        if not len(pick):
            return pick
        merged = self.merged[self._pairs(symbol[pick], symbol[pick + 1])[0]]
        before, after = np.maximum(pick - 1, 0), np.minimum(pick + 2, len(symbol) - 1)
        lower = np.zeros(len(pick), bool)
        for a, b in ((symbol[before], merged), (merged, symbol[after]), (merged, merged)):
            at, there = self._pairs(a, b)
            lower |= there & (self.rank[at] < lowest[pick])
        leftmost = np.concatenate([[True], part[pick[1:]] != part[pick[:-1]]])
        return pick[leftmost | ~np.isin(part[pick], part[pick[lower]])]

    def count(self, words: list[str]) -> np.ndarray:
        """Number of pieces of each word; a character that is no piece counts its UTF-8 bytes."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbol = self.char_id[points]
        # A word falls apart where two characters stand side by side in no piece.
        code = symbol[:-1] * self.n + symbol[1:]
        at = np.minimum(np.searchsorted(self.beside, code), len(self.beside) - 1)
        part = np.concatenate([[0], np.cumsum((self.beside[at] != code) | (word[1:] != word[:-1]))])[:len(symbol)]
        cost = np.where(self.single[symbol], 1, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
        total = np.zeros(len(words), np.int64)
        best = np.full(len(symbol), NO_PAIR)  # rank of the pair that starts here

        def rate(i: np.ndarray) -> None:
            i = i[(i >= 0) & (i < len(symbol))]
            last = i == len(symbol) - 1
            after = np.where(last, i, i + 1)
            at, there = self._pairs(symbol[i], symbol[after])
            best[i] = np.where(there & ~last & (part[i] == part[after]), self.rank[at], NO_PAIR)

        rate(np.arange(len(symbol)))
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            sizes = np.diff(np.append(first, len(symbol)))
            leftmost = np.minimum.reduceat(best * (1 << 31) + np.arange(len(best)), first)
            lowest = leftmost >> 31
            stay = np.repeat(lowest != NO_PAIR, sizes)
            np.add.at(total, word[~stay], cost[~stay])
            if sizes.max() > LONG_PART:
                pick = self._lowest_pairs(symbol, part, best, np.repeat(lowest, sizes))
            else:
                pick = (leftmost & ((1 << 31) - 1))[lowest != NO_PAIR]
            if not len(pick):
                break
            at, _ = self._pairs(symbol[pick], symbol[pick + 1])
            symbol[pick], cost[pick] = self.merged[at], 1
            stay[pick + 1] = False
            new = (np.cumsum(stay) - 1)[pick]
            symbol, cost, word, part, best = (x[stay] for x in (symbol, cost, word, part, best))
            rate(np.concatenate([new - 1, new]))
        return total


@lru_cache(1)
def merger_of(model: bytes) -> tuple[PieceMerger, dict[str, int]]:
    """Merge tables and known words, one for all tasks of a worker."""
    return PieceMerger(load_ranks(model)), {}


def _count(model: bytes, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, known = merger_of(model)
        for batch in batches:
            sizes, totals = [], []
            texts = batch.column(1)
            i = 0
            while i < len(texts):
                group, chars = [], 0
                while i < len(texts) and chars < TEXT_CHARS:
                    text = texts[i].as_py() or ""
                    sizes.append(len(text.encode("utf-8", "surrogatepass")))
                    group.append(WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [])
                    chars += len(text)
                    i += 1
                new = list(set().union(*group).difference(known))
                if len(known) + len(new) > KEPT_WORDS:
                    known.clear()
                    new = list(set().union(*group))
                known.update(zip(new, merger.count(new).tolist(), strict=True))
                totals += [sum(map(known.__getitem__, words)) for words in group]
            n = np.array(totals, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(n), pa.array(n > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return run


def load_ranks(data: bytes) -> dict[str, float]:
    """{piece: rank} of the ordinary pieces of a sentencepiece BPE model, from its file's bytes."""
    model = SentencePieceProcessor(model_proto=data)
    return {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


def count_tokens(spark: SparkSession, docs: DataFrame, model_file: str | None = None, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    Counts equal sentencepiece's own for models that neither normalise nor trim
    spaces, put a space before each text and fall back to bytes. Nulls and empty texts
    have no tokens. Repeated rows each get a row. ``model_file`` defaults to
    piece_bpe_32k.model in $TOKENIZER_DIR.
    """
    ship_package(spark)
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        _count(model, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
