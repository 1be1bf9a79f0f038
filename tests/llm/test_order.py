"""Sharding, mixing and packing: nothing is lost, and the laws of each hold."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from shopsignals.llm import mixing, packing, sharding, words


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    rows = sharding.assign_shards(docs, 4).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    slots, sizes, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        homes[r.size, r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    own = {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts}
    assert all((r.size, r.text_crc32) == own[r.doc_id] for r in rows)
    # Two equal long texts form the largest group, which no shard can share.
    largest = max(Counter({k: sum(r.size for r in rows if (r.size, r.text_crc32) == k) for k in homes}).values())
    assert max(sizes.values()) <= max(largest, sum(sizes.values()) / 4 * 1.34)


def test_mixing_stays_within_a_block_of_each_weight(spark):
    rows = [(i, f"t{i}", "big" if i % 3 else None) for i in range(900)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"big": 2, "": 1}, 10).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(900))
    blocks = {r.mix_slot: r.source for r in mixed}
    assert sorted(blocks) == list(range(90))
    for upto in range(1, 91):
        assert abs(sum(blocks[s] == "big" for s in range(upto)) - upto * 2 / 3) <= 1.01


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_packing_is_an_exact_round_trip(docs, texts):
    from tokenizers import Tokenizer

    rows = packing.pack(docs, packing.tokenizer_file(), 512).collect()
    encode = Tokenizer.from_file(packing.tokenizer_file()).encode
    wanted: Counter = Counter()
    for i, t in texts:
        ids = [*encode(t or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 512)):
            part = ids[start : start + 512]
            wanted[i, piece, start, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == wanted
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        upto = 0
        for offset, length in sorted(own):
            assert offset == upto
            upto += length
        assert upto <= 512
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) * 1.02 + 1


def test_empty_tables(no_docs):
    assert sharding.assign_shards(no_docs, 4).count() == 0
    assert mixing.mix(no_docs).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_encoding_by_parts_equals_whole_texts():
    # Made-up texts in which letters, signs, marks and names of special tokens touch.
    texts = ["It's DON'T x'!s a!'s 'tis rock'n'roll ''s S9's", "", None, "1a2b—,x,—! a|b x_y-z's", "é É é ,́a ≮ İstanbul ΟΔΟΣ.", "\x01\x1c a\x1cb \x7f\x00c 漢字abc漢"]
    encoder = packing.WordEncoder(packing.tokenizer_file())
    for own in (texts, [*texts, "a<|endoftext|>b <|ENDOFTEXT|> A"]):
        for part in words.slices(pa.array(own, pa.string())):
            ids, bounds = encoder.encode(part)
            for i, text in enumerate(own):
                assert ids[bounds[i] : bounds[i + 1]].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
