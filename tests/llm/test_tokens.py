"""Token encoding, token files and packing: exact round trips on made-up texts."""

from __future__ import annotations

import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarry.llm import encoding
from quarry.llm.encoding import TextEncoder, tokenizer_path
from quarry.llm.packing import best_fit, pack_documents, plan_sequences, reduce_by_dominance
from quarry.llm.token_planes import read_token_files, write_token_files

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = ["", None, "One two.", "a  b \n c\n\nd\t e ", "été ΑΣ 漢字 naïve", "<|endoftext|> x", "long " * 3000, "One two."]
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@lru_cache
def tokenizer(name):
    found = Tokenizer.from_file(tokenizer_path(name))
    found.encode_special_tokens = True
    return found


def direct(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_remembered_words_give_the_tokenizers_ids(name):
    with open(tokenizer_path(name), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    rng = random.Random(1)
    pieces = ["a", "The", "é", "É", "'s", "'", " ", " ", "\n", "\t", "1", ".", ",", "　", "é", "ß"]
    texts = TEXTS + ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(2000)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [direct(name, t) for t in texts]


@pytest.mark.parametrize("name", FILES)
def test_columns_are_encoded_part_by_part(name, monkeypatch):
    monkeypatch.setattr(encoding, "TOGETHER", 40)
    with open(tokenizer_path(name), encoding="utf-8") as file:
        found = TextEncoder(file.read()).encode(pa.array([None, *TEXTS, "'tis (one), \x01 two!\n'three'"]).slice(1))
    assert next(found) == b""
    want = [direct(name, t) for t in [*TEXTS[1:], "'tis (one), \x01 two!\n'three'"]]
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == want


def test_token_files_give_back_what_was_written(spark, tmp_out):
    rows = [(10 * i, t, i) for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    files = write_token_files(table, tokenizer_path(FILES[1]), 1, f"{tmp_out}/ids")
    got = [tuple(r) for r in read_token_files(files).orderBy("doc_id").collect()]
    want, start = [], 0
    for doc_id, text, _ in rows:
        ids = np.array([*direct(FILES[1], text), 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    empty = write_token_files(table.limit(0), tokenizer_path(FILES[1]), 1, f"{tmp_out}/none")
    assert read_token_files(empty).count() == 0


def test_sequences_hold_every_piece_once_without_gaps(spark):
    rows = [(i % 7, t, i) for i, t in enumerate(TEXTS)] + [(None, "null id", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = pack_documents(table, tokenizer_path(FILES[0]), 2, capacity=16).collect()
    assert sum(r.length for r in got) == sum(len(direct(FILES[0], t)) + 1 for _, t, _ in rows)
    for r in got:
        assert r.length == 16 or r.piece == 0
    places = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 16
    assert pack_documents(table.limit(0), tokenizer_path(FILES[0]), 2).count() == 0


def fewest(pieces, capacity):
    """Exact number of sequences for a few pieces, by trying all placements."""

    def fits(left, rooms):
        if not left:
            return True
        return any(
            r >= left[0] and fits(left[1:], rooms[:i] + (r - left[0],) + rooms[i + 1 :])
            for i, r in enumerate(rooms)
            if r not in rooms[:i]
        )

    return next(n for n in range(len(pieces) + 1) if fits(sorted(pieces, reverse=True), (capacity,) * n))


def test_dominance_never_costs_a_sequence():
    rng = random.Random(2)
    for _ in range(300):
        pieces = [rng.randrange(1, 21) for _ in range(rng.randrange(9))]
        counts = {x: pieces.count(x) for x in pieces}
        fixed = sum(times for _, times in reduce_by_dominance(counts, 20))
        rest = [x for x, n in counts.items() for _ in range(n)]
        assert fixed + fewest(rest, 20) == fewest(pieces, 20)


def test_plan_is_near_the_lower_bound():
    rng = random.Random(4)
    counts = {x: rng.randrange(200_000 // x) for x in range(1, 1025)}  # short pieces abound
    total = sum(x * n for x, n in counts.items())
    runs = plan_sequences(dict(counts), 1024)
    used = max(first + -(-(end - start) // each) for _, start, end, first, each, _ in runs)
    assert used <= 1.001 * total / 1024 + 1
    assert sum(end - start for _, start, end, *_ in runs) == sum(counts.values())
    assert best_fit({}, 8) == []
