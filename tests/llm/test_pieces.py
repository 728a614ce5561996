import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from shelfcast.llm import pieces

TEXTS = ["", " ", "a b", " a  b ", "x\0y\n\t z", "▁x ▁▁", "<s>a</s><0x41><unk>", "日本語 🙂🙂 \U0010ffff", "é é ﬁ ① ｶﾞ Å",
         "1234567 10.000", "a" * 5000, "  　x​ y", "ÀÀÀ", "  ", "\r\n  end  　"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def random_texts(count):
    draw = random.Random(3)
    letters = " " * 6 + "abcdefgthe▁\n0" + "éﬁ①ｶﾞ̀́ 　日本🙂Å​­ºΩẛ̣"
    return ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(count)]


def with_character_map(model_file):
    """The model with the library's own map for compatibility characters, which also merges spaces."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    rules = sentencepiece_model_pb2.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    model.normalizer_spec.CopyFrom(rules.normalizer_spec)
    return model.SerializeToString()


@pytest.mark.parametrize("mapped", [False, True])
def test_ids_and_texts_equal_the_library(model_file, mapped):
    with open(model_file, "rb") as file:
        model = with_character_map(model_file) if mapped else file.read()
    ours, theirs = pieces.PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in TEXTS + random_texts(2000):
        ids = ours.encode(text.encode()).tolist()
        assert ids == theirs.encode(text, add_bos=True, add_eos=True), repr(text)
        assert ours.decode(ids) == theirs.decode(ids), repr(text)


def test_any_ids_decode_as_in_the_library(model_file):
    ours, theirs, draw = pieces.load_encoder(), sentencepiece.SentencePieceProcessor(model_file=model_file), random.Random(5)
    for _ in range(500):
        ids = [draw.choice([draw.randrange(260), draw.randrange(32_000)]) for _ in range(draw.randrange(12))]
        assert ours.decode(ids) == theirs.decode(ids), ids


def test_offsets_equal_the_library_s(model_file):
    model = with_character_map(model_file)
    ours, theirs = pieces.PieceEncoder(model), sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    for text in [t for t in TEXTS + random_texts(1000) if t]:
        plain, source = ours.normalise(text.encode())
        expected, offsets = theirs.normalize(text, with_offsets=True)
        assert plain.decode() == expected.replace("▁", " ")
        if source is not None and plain:
            # The library counts characters of the result and of the text.
            first_bytes = np.flatnonzero((np.frombuffer(plain, np.uint8) & 0xC0) != 0x80)
            assert [len(text.encode()[:source[i]].decode()) for i in [*first_bytes, len(plain)]] == offsets, repr(text)


def test_spans_cover_the_source(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(99, None), (None, "a b"), (None, "a b")], "doc_id long, text string")
    found = pieces.encode_documents(docs.withColumn("starts", F.lit(0)), pieces.load_encoder()).collect()
    assert len(found) == len(TEXTS) + 3
    encoder = pieces.load_encoder()
    for row in found:
        text = TEXTS[row["doc_id"]] if row["doc_id"] in range(len(TEXTS)) else "" if row["doc_id"] else "a b"
        covered = [text.encode()[a:b] for a, b in zip(row["starts"], row["stops"])]
        assert len(covered) == row["n_tokens"] == len(row["piece_ids"]) and b"".join(covered).decode() == text
        assert row["decoded_sha256"] == hashlib.sha256(text.replace("▁", " ").encode()).hexdigest()
        for i, part in list(zip(row["piece_ids"], covered))[2:]:
            if i in encoder.ids.values():
                assert part.replace("▁".encode(), b" ") == encoder.written[i]


def test_long_and_short_parts_merge_alike():
    encoder = pieces.load_encoder()
    for text in random_texts(500):
        assert encoder._merge_short(text) == encoder._merge_long(text)
