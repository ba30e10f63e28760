import random

import pytest
from sentencepiece import SentencePieceProcessor

from lakeshore.llm import pieces


def as_unigram(model):
    """The same vocabulary marked as a unigram model: field 3 of the trainer settings, which are field 2 of the file."""

    def number(data, at):
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    def fields(data):
        at = 0
        while at < len(data):
            start = at
            tag, at = number(data, at)
            if tag & 7 == 2:
                size, body = number(data, at)
                at = body + size
            else:
                body = at
                at = number(data, at)[1] if tag & 7 == 0 else at + (4 if tag & 7 == 5 else 8)
            yield tag >> 3, data[start:at], data[body:at]

    def size(n):
        return bytes([n & 127 | 128]) + size(n >> 7) if n > 127 else bytes([n])

    out = b""
    for field, whole, body in fields(model):
        if field == 2:
            body = b"".join(w for f, w, _ in fields(body) if f != 3) + b"\x18\x01"
            whole = b"\x12" + size(len(body)) + body
        out += whole
    return out


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


def make_texts():
    rng = random.Random(1)
    texts = ["", "a", "Warm linen, soft pillows.\nA bed  for   two", " leading and trailing ", "日本語 \U0001f6cf é́ <0x41> </s>", "tab\tx\x0by", "▁x▁ y", "x" * 300]
    letters = "abcdefghij ethnosi  \n.,é日"
    return texts + ["".join(rng.choices(letters, k=rng.randrange(1, 120))) for _ in range(400)]


def test_ids_match_the_library_in_unigram_mode(model):
    library, own = SentencePieceProcessor(model_proto=as_unigram(model)), pieces.PieceCodec(as_unigram(model))
    for text in make_texts():
        normalized = own.normalize(text)
        assert own.encode(normalized).tolist() == library.encode(text), text
        assert own.decode(own.encode(normalized)) == normalized


def test_ids_match_the_library_for_the_model_as_it_is(model):
    library, own = SentencePieceProcessor(model_proto=model), pieces.PieceCodec(model)
    for text in make_texts():
        normalized = own.normalize(text)
        assert own.encode(normalized).tolist() == library.encode(text), text
        assert own.decode(own.encode(normalized)) == normalized


def test_round_trip_over_rows(spark, model):
    rows = [(1, t, "clash") for t in make_texts()[:40]] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = docs.select("text", pieces.encode(docs["text"], model).alias("ids"))
    for r in encoded.select("text", "ids", pieces.decode(encoded["ids"], model).alias("back")).collect():
        assert r.back == (r.text or "").replace(pieces.SPACE, " ") or pieces.SPACE in (r.text or "")
        assert len(r.ids) > 0 or not r.text
