"""Token records: exact round trip against the tokenizer, order, index and checksums."""

from __future__ import annotations

import io
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from captionprep.config import fresh_dir
from captionprep.llm import tokens
from captionprep.llm.binary_records import fetch_record, frame, read_record, read_records, write_records
from captionprep.llm.checksums import crc32c
from captionprep.llm.tokens import word_encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "  ", " a", "a  b ", "\n a  b\t\tq", "it's  'll ve", "x\0 y", "é漢 <|endoftext|> z", "a b\n\nc  ",
       "Well, this: is it? (No.) it's I'm end.. word.x U.S.A. <|endoftext|>, wörter. a1, so!",
       "a<|endoftext|>", "b.\nC## d\ne_f g-2\n", "x\n12% ß² ŀŉ µ×a\xad", "a'\ns 'll"]


def test_word_by_word_ids_equal_whole_text_ids():
    tokenizer = Tokenizer.from_file(FILE)
    encode = word_encoder(open(FILE, encoding="utf-8").read(), "<u2")
    for text, ids in zip(ODD * 2, encode(iter(ODD * 2))):
        assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_later_words_are_remembered_when_there_is_no_more_room(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 4)
    monkeypatch.setattr(tokens, "LATEST_WORDS", 3)
    tokenizer = Tokenizer.from_file(FILE)
    known = tokens._Known(tokenizer, "H")
    for word in [" a", " b.", "x\ny", " it's", " wörter,", " 漢", " the", "z" * 100] * 2:
        ids = known[word]
        assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(word, add_special_tokens=False).ids
        assert (known[word] is ids) == (len(word) < 100)
        assert len(known) <= 4 and len(known._latest) <= 3


def test_round_trip_in_order(spark):
    rows = [(i, text, i) for i, text in enumerate(ODD)] + [(None, "no id", 0), (3, "again", 0), (7, None, 0)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, start int").repartition(3)
    json = open(FILE, encoding="utf-8").read()
    manifest = write_records(docs, fresh_dir(spark, "records"), json, 2)
    found = read_records(manifest).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]
    tokenizer = Tokenizer.from_file(FILE)
    expected = sorted((i or 0, *tokenizer.encode(t or "", add_special_tokens=False).ids, 2) for i, t, _ in rows)
    assert sorted((r.doc_id or 0, *np.frombuffer(r.ids, "<u2").tolist()) for r in found) == expected
    first = manifest.where("n_documents > 0").orderBy("shard").first()
    assert fetch_record(first.path, 0).tobytes() == bytes(found[0].ids)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    manifest = write_records(docs, fresh_dir(spark, "records"), open(FILE, encoding="utf-8").read(), 2)
    assert read_records(manifest).count() == 0


def test_damaged_records_are_refused():
    good = frame(b"payload")
    assert read_record(io.BytesIO(good)) == b"payload"
    for at in (0, 9, 13, len(good) - 1):
        bad = bytearray(good)
        bad[at] ^= 1
        with pytest.raises(ValueError):
            read_record(io.BytesIO(bytes(bad)))


def test_checksums_are_the_standard_ones():
    assert crc32c(b"123456789") == 0xE3069283 and crc32c(b"") == 0 and crc32c(bytes(32)) == 0x8A9136AA
    data = np.random.default_rng(1).bytes(9000)

    def bit_by_bit(data):
        crc = 0xFFFFFFFF
        for byte in data:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
        return crc ^ 0xFFFFFFFF

    for n in (1, 2, 3, 4, 5, 4095, 4096, 4097, 4099, 8193, 9000):
        assert crc32c(data[:n]) == bit_by_bit(data[:n]), n
