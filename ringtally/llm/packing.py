"""Pack token sequences into as few fixed-size training sequences as possible (minimum bin slack).

A sequence starts with the longest piece left. A bitset of the totals that the
other lengths can make finds the fullest way to fill the rest, and what it uses is
taken out. Only lengths matter, and there are no more of them than a sequence has
tokens. So one small plan over counts per length packs a corpus of any size.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringtally.llm.common import written
from ringtally.session import ship_package

#: Words whose ids a task keeps; it starts again with none when there are more.
KEPT_WORDS = 1_500_000
#: Pieces of one length that one task numbers.
RANKED_ROWS = 50_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Ids of texts as little-endian 32-bit bytes, with the ids of known words looked up.

    For tokenizers that drop white space and case and take runs of letters,
    single digits and runs of punctuation alone: they end each with a token that says so.
    Other tokenizers, and texts with other characters, go through the library whole.
    """

    #: Latin letters, digits, white space and ASCII punctuation but for the apostrophe, which binds to letters.
    PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ0-9\\s!-&(-/:-@[-`{-~]*", re.ASCII)
    WORD = re.compile("[a-zß-öø-ÿ]+|[0-9]|[!-/:-@[-`{-~]+")

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation(), self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        settings = json.loads(tokenizer_json)
        self.added = [x["content"] for x in settings["added_tokens"]]
        suffix = settings["model"].get("end_of_word_suffix")
        self.ends = np.array([bool(suffix) and (self.tokenizer.id_to_token(i) or "").endswith(suffix)
                              for i in range(self.tokenizer.get_vocab_size())])
        probe = ["Été", " a\n\n(B)12 c_d", "été", "a", "(", "b", ")", "1", "2", "c", "_", "d"]
        ids = self._encode(probe)
        self.by_word = bool(suffix) and ids[0] == ids[2] and ids[1] == b"".join(ids[3:])

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Many words in one call, told apart by the tokens that end a word."""
        for i in range(0, len(words), 256):
            own = words[i:i + 256]
            data = self._encode([" ".join(own)])[0]
            cuts = [0, *(4 * (np.flatnonzero(self.ends[np.frombuffer(data, "<u4")]) + 1)).tolist()]
            self.known.update(zip(own, [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], strict=True))

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        words = [self.WORD.findall(t.lower()) if self.by_word and self.PLAIN.fullmatch(t) and not any(x in t for x in self.added)
                 else None for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        found = [own and list(map(self.known.get, own)) for own in words]
        self._learn(list({w for own, ids in zip(words, found, strict=True) if ids and None in ids
                          for w, x in zip(own, ids, strict=True) if x is None}))
        for text, own, ids in zip(texts, words, found, strict=True):
            if own is None:
                yield self._encode([text])[0]
            else:
                yield b"".join(map(self.known.__getitem__, own) if None in ids else ids)


@lru_cache(1)
def word_ids(tokenizer_json: str) -> WordIds:
    """One for all tasks of a worker, so that later tasks start with the words of earlier ones."""
    return WordIds(tokenizer_json)


def _pieces(tokenizer_json: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_json)
        last = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), known.ids(texts), strict=True):
                    ids += last
                    rows += [(doc_id, n, at // 4, len(own) // 4, crc32(own)) for n, at in
                             enumerate(range(0, len(ids), 4 * capacity)) for own in [ids[at:at + 4 * capacity]]]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def tokenized_pieces(spark: SparkSession, docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and the end id, cut into pieces of ``capacity``; a null text counts as empty."""
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        _pieces(tokenizer_json, capacity, end_id), PIECE_SCHEMA)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths with the greatest sum up to ``room``."""
    full, mask, sums, steps = 1 << room, (2 << room) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = (sums | sums << length) & mask
            if grown == sums:
                break
            steps.append((length, sums))
            sums = grown
            if sums & full:
                break
        if sums & full:
            break
    at, used = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> at & 1:
            used[length] = used.get(length, 0) + 1
            at -= length
    return used


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """(lengths of one bin, number of such bins) until no piece is left.

    A combination is repeated while all its lengths last, so nearly every entry uses
    up a length, and the plan is short however many pieces there are.
    """
    counts, plan = dict(counts), []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        used = fullest({k: n for k, n in counts.items() if n}, capacity - longest)
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in used.items())
        plan.append((used, times))
        for k, n in used.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
    return plan


def _slots(plan: list[tuple[dict[int, int], int]]) -> tuple[np.ndarray, ...]:
    """Sorted by (length, first rank): where runs of pieces of one length go."""
    taken, rows, sequence = {}, [], 0
    for used, times in plan:
        offset = 0
        for length in sorted(used, reverse=True):
            for _ in range(used[length]):
                first = taken.get(length, 0)
                rows.append((length, first, sequence, offset))
                taken[length] = first + times
                offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return tuple(table.T)


def _place(slots: tuple[np.ndarray, ...]):
    lengths, firsts, sequences, offsets = slots
    starts = (lengths << 48) + firsts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = np.searchsorted(starts, (own << 48) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[slot] + rank - firsts[slot]), pa.array(offsets[slot])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Documents longer than ``capacity`` tokens with their end id are cut; all others stay
    whole. A null or empty text is a lone end id. Repeated rows are packed each on
    its own. ``tokenizer_file`` defaults to word_bpe_49k.json in $TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = written(spark, tokenized_pieces(spark, docs, tokenizer_file, capacity, end_id, id_col, text_col), "pack-pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(plan_bins(counts, capacity) or [({1: 1}, 1)])
    # Ranks within a length: common lengths are numbered in shards, each from where the ones before end.
    shards = F.lit(",".join(str(counts.get(n, 0) // RANKED_ROWS + 1) for n in range(capacity + 1)))
    shards = F.get(F.split(shards, ",").cast("array<int>"), F.col("length").cast("int"))
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), shards))
    sizes = pieces.groupBy("length", "shard").count()
    before = sizes.select("length", "shard", (F.sum("count").over(Window.partitionBy("length").orderBy("shard")) - F.col("count")).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = pieces.withColumn("number", number).join(before, ["length", "shard"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number") - 1).alias("rank"))
    return ranked.mapInArrow(_place(slots), PIECE_SCHEMA + ", sequence_id long, offset long")
