"""Pack tokenized documents into as few training sequences of bounded length as possible.

Best-two-fit: fill a sequence greedily with the longest piece that still fits,
then take out its smallest piece if two unpacked pieces fill the widened gap more
tightly. Pieces of one length are interchangeable, so the driver packs the
histogram of lengths (at most one entry per token count) and repeats each
filling as often as its lengths last. The plan's size depends on the sequence
length and not on the corpus; pieces find their place in it by number.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.llm import words
from shopsignals.llm.tables import documents, keep, number

SEQUENCE_TOKENS = 4096
END_ID = 1
#: So many distinct parts of words are remembered before the encoder starts afresh (about 100 bytes each).
KNOWN_WORDS = 1_000_000
#: Rows that are packed together where sequences must follow an order.
STRETCH_ROWS = 16_384
PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: ASCII letters (1) and other visible ASCII (2); the apostrophe and the bar can join what is on both sides of them (0).
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 2
_KIND[65:91] = _KIND[97:123] = 1
_KIND[[ord("'"), ord("|")]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class WordEncoder:
    """Token ids of whole texts, encoding each distinct part of a word once.

    Only for tokenizers that drop white space, ignore case and part letters from other characters: there a text's
    ids are those of its parts in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(KNOWN_WORDS * 2, np.int64)
        self.used = 0

    def ids_of(self, part: bytes) -> list[int]:
        # Lower-case letters pass the tokenizer's normalizer and splitter unchanged.
        if part.isalpha() and part.islower():
            return [t.id for t in self.model.tokenize(part.decode())]
        return self.tokenizer.encode(part.decode(), add_special_tokens=False).ids

    def learn(self, keys: list[int], parts: list[bytes]) -> None:
        encoded = [self.ids_of(part) for part in parts]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        new = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
        at = len(self.known)
        if self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(new)), np.uint32)])
        if at + len(keys) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(max(len(self.ends), len(keys) + 1), np.int64)])
        self.ids[self.used : self.used + len(new)] = new
        self.ends[at + 1 : at + 1 + len(keys)] = self.used + np.cumsum(lengths)
        self.used += len(new)
        self.known.update(zip(keys, range(at, at + len(keys)), strict=True))

    def encode(self, texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and, for each text, where its ids begin (one more at the end)."""
        # Names of special tokens stand between these signs and are told apart by case.
        if b"<|" not in texts.data.tobytes():
            texts = texts._replace(data=_LOWER[texts.data])
        starts, ends, _ = words.spans(texts)
        kind = _KIND[texts.data]
        cuts = np.flatnonzero(kind[:-1] + kind[1:] == 3) + 1
        cuts = cuts[~np.isin(cuts, texts.bounds, kind="table")]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        firsts = np.searchsorted(starts, texts.bounds)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        distinct, where, which = np.unique(words.hashes(texts, starts, ends, fold=False), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        if new:
            data, w = texts.data.tobytes(), where[new]
            self.learn([keys[i] for i in new], [data[a:b] for a, b in zip(starts[w].tolist(), ends[w].tolist(), strict=True)])
        rows = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which]
        heads, lengths = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.repeat(heads - upto[:-1], lengths) + np.arange(upto[-1])], upto[firsts]


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process; later tasks find the words of earlier ones in it."""
    return WordEncoder(path)


def pieces(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids and the end id, cut into pieces of at most ``limit`` tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for texts in words.slices(batch.column("text")):
                ids, bounds = encoder.encode(texts)
                out = []
                for i, doc in enumerate(batch.column("doc_id").slice(texts.first, len(bounds) - 1).to_pylist()):
                    own = np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(END_ID)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), limit)):
                        part = own[start : start + limit]
                        out.append((doc, piece, start, len(part), zlib.crc32(part)))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], PIECE_NAMES)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def fillings(counts: dict[int, int], limit: int) -> Iterator[tuple[list[int], int]]:
    """Lengths that share a sequence, and how many sequences are filled so, until nothing is left."""
    left = np.zeros(limit + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    while left.any():
        there = np.flatnonzero(left)
        #: fits[x]: the longest length of at most x that is left, or 0.
        fits = np.maximum.accumulate(np.where(left > 0, np.arange(limit + 1), 0))
        own = Counter()
        gap = limit

        def longest(room: int) -> int:
            at = int(fits[room])
            while at and own[at] >= left[at]:
                at = int(fits[at - 1])
            return at

        while gap and (best := longest(gap)):
            own[best] += 1
            gap -= best
        smallest = min(own)
        if gap and sum(own.values()) > 1:
            room = gap + smallest
            own[smallest] -= 1
            firsts = there[there < room]
            firsts = firsts[[own[int(a)] < left[a] for a in firsts]]
            seconds = fits[room - firsts]
            for k in np.argsort(-(firsts + seconds), kind="stable"):
                a, b = int(firsts[k]), int(seconds[k])
                if a + b <= smallest or not b:
                    own[smallest] += 1
                    break
                if own[b] + 1 + (a == b) <= left[b]:
                    own[a] += 1
                    own[b] += 1
                    break
            else:
                own[smallest] += 1
        own = +own
        times = min(int(left[x]) // n for x, n in own.items())
        for x, n in own.items():
            left[x] -= n * times
        yield sorted(own.elements(), reverse=True), times


def places(counts: dict[int, int], limit: int) -> np.ndarray:
    """Runs of pieces as rows (length, number of the first, first sequence, offset), ordered by the first two."""
    taken, sequence, runs = Counter(), 0, []
    for lengths, times in fillings(counts, limit):
        offset = 0
        for length in lengths:
            runs.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each row of ``docs`` (columns doc_id and text; others are ignored).

    A null text counts as empty and holds the end id alone; repeated rows are packed each. Returns doc_id,
    piece, start, length, ids_crc32, sequence_id and offset. An empty table gives an empty result.
    """
    cut = keep(pieces(docs, tokenizer, limit))
    counts = dict(map(tuple, cut.groupBy("length").count().collect()))
    plan = docs.sparkSession.sparkContext.broadcast(places(counts, limit))
    names = cut.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = plan.value.T
        key = (length << 40) + first
        for batch in batches:
            number_in = batch.column("number").to_numpy()
            run = np.searchsorted(key, (batch.column("length").to_numpy() << 40) + number_in, "right") - 1
            own = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*own, pa.array(sequence[run] + number_in - first[run]), pa.array(offset[run])], [*names, "sequence_id", "offset"])

    return number(cut, ["length"], ["doc_id", "piece", "ids_crc32"], "number").mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def in_order(docs: DataFrame) -> DataFrame:
    """Add ``_part`` and ``_row``: where each row stands in the files it is read from, or else in the table's partitions."""
    try:
        placed = docs.select("*", F.col("_metadata.file_name").alias("_part"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:  # not read from files
        return docs.select("*", F.spark_partition_id().cast("long").alias("_part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"))
    return placed.withColumn("_part", F.regexp_extract("_part", r"part-(\d+)", 1).cast("long"))


def pack_in_order(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS, stretch: int = STRETCH_ROWS) -> DataFrame:
    """Like :func:`pack`, but sequences follow the order of ``docs``: each holds pieces of one stretch of at most ``stretch`` rows.

    So what holds for the order, such as the share of each source, also holds along rising sequence_id. Every
    stretch is packed by itself, which leaves at most a few sequences of it partly filled.
    """
    # A document's place (part, stretch and row in 24 bits) travels in the column of its id, which is put back at the end.
    placed = in_order(docs.select("doc_id", "text"))
    block = F.shiftleft("_part", 16) + F.floor(F.col("_row") / stretch)
    keyed = keep(placed.select("doc_id", "text", F.shiftleft(block, 24).alias("_block"), (F.col("_row") % stretch).alias("_row")))
    cut = pieces(keyed.select((F.col("_block") + F.col("_row")).alias("doc_id"), "text"), tokenizer, limit)

    def place(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["doc_id", "piece"], ignore_index=True)
        length, first, sequence, offset = places(own["length"].value_counts().to_dict(), limit).T
        number_in = own.groupby("length").cumcount().to_numpy()
        run = np.searchsorted((length << 40) + first, (own["length"].to_numpy() << 40) + number_in, "right") - 1
        base = own["doc_id"].iloc[0] >> 24 << 24
        return own.assign(sequence_id=base + sequence[run] + number_in - first[run], offset=offset[run])[[*PIECE_NAMES, "sequence_id", "offset"]]

    packed = cut.groupBy(F.shiftright("doc_id", 24)).applyInPandas(place, f"{PIECES}, sequence_id long, offset long")
    ids = keyed.select((F.col("_block") + F.col("_row")).alias("place"), F.col("doc_id").alias("id"))
    return packed.withColumnRenamed("doc_id", "place").join(ids, "place").select(F.col("id").alias("doc_id"), *PIECE_NAMES[1:], "sequence_id", "offset")


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder``, by default that of the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def corpus_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their sequence and their place in it."""
    return pack(documents(spark, data_dir), tokenizer_file())
