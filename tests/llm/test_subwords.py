"""Sentence-piece encoding and decoding against the library, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from ledgerline.llm import queries, subwords


@pytest.fixture(scope="module")
def model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def test_same_ids_and_texts_as_the_library(model):
    encoder, library = subwords.Encoder(subwords.Vocabulary(model)), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    texts = ["", " ", "the quick brown fox", "日本語" * 300, "a" * 999, "x\x00y\x7f"] + [" " * k + "word" + " " * k for k in range(70)]
    texts += ["".join(rng.choices("aabcdeehtinor    ▁\n\t.,'é世日̀ж😀0123ＡABT", k=rng.randint(0, 60))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids, text
        assert subwords.decode(packed, encoder.vocabulary) == library.decode(ids), text


def test_any_ids_decode_as_in_the_library(model):
    """Ids in no sensible order: control pieces, parts of letters and unknown pieces."""
    vocabulary, library = subwords.Vocabulary(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(262), rng.randrange(5)]) for _ in range(rng.randint(0, 12))]
        assert subwords.decode(np.array(ids, "<u4").tobytes(), vocabulary) == library.decode(ids), ids


def test_vocabularies_with_other_rules_are_refused(model):
    spec = subwords.model_file.ModelProto.FromString(model)
    spec.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        subwords.Vocabulary(spec.SerializeToString())


def test_job_on_odd_rows(spark, tmp_path, model):
    rows = [(1, None), (2, ""), (None, "no key"), (4, "x" * 50_000), (4, "x" * 50_000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.piece_round_trip(spark, str(tmp_path)).collect()}
    assert found[1] == (1, *found[2][1:]) and found[2].n_tokens == 2
    assert found[4].decoded_sha256 == hashlib.sha256(b"x" * 50_000).hexdigest()
    assert found[None].decoded_sha256 == hashlib.sha256(b"no key").hexdigest()
