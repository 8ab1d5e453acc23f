"""Token counts, ids and token files against the tokenizer libraries."""

import os

import numpy as np
import pytest
from pyarrow import fs

from tests.llm.corpus import documents, ids_and_texts, invented_texts
from vitrine.llm import piece_codec, token_files
from vitrine.llm.piece_codec import encode_documents
from vitrine.llm.sentence_pieces import default_model, model_bytes
from vitrine.llm.token_counts import count_tokens

TEXTS = invented_texts()


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=default_model())


def test_counts_equal_the_library(spark, library):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(documents(spark, TEXTS), default_model(), 100).collect()}
    for i, text in ids_and_texts(TEXTS):
        n = len(library.encode(text))
        assert got[i] == (len(text.encode()), n, n > 100)


def test_ids_equal_the_library_and_decode(spark, library):
    got = {r.doc_id: r for r in encode_documents(documents(spark, TEXTS), default_model()).collect()}
    for i, text in ids_and_texts(TEXTS):
        ids = library.encode(text) + [library.eos_id()]
        assert got[i].ids == ids and got[i].decoded == library.decode(ids)


def test_new_words_are_joined_together(library, monkeypatch):
    # Made-up words: long ones, ones with rare characters, and ones that no piece holds.
    words = ["the", "x" * 200, "漢字𝄞", "inter-national,", "\x00é\u0301", "a", "aaaaaaa", "nation\nal", "ﬁ…", "straße" * 20]
    joined_alone = []
    monkeypatch.setattr(piece_codec, "join_symbols", lambda part, costs, join=piece_codec.join_symbols: joined_alone.append(part) or join(part, costs))
    ids = piece_codec.PieceCodec(model_bytes(default_model())).words_ids(words)
    assert [np.frombuffer(own, "<i4").tolist() for own in ids] == library.encode(words)
    assert all(len(part) > piece_codec.LONG_PART for part in joined_alone)


def test_words_in_use_are_not_asked_for_again(monkeypatch):
    from tokenizers import Tokenizer

    path, asked = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), []
    library, encoder = Tokenizer.from_file(path), token_files.WordTokenizer(open(path, encoding="utf-8").read())
    ask = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: asked.extend(texts) or ask(texts))
    monkeypatch.setattr(token_files, "REMEMBERED", 3)
    for text in ["Usual é1 don't, x'S!?", "usual ÉTÉ### क़a new", "Usual again\n\n12 'll", "usual other"]:
        (ids,) = encoder.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum("usual" in text for text in asked) == 1


def test_token_files_give_back_single_documents(spark, tmp_path):
    from tokenizers import Tokenizer

    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "ids")
    token_files.write_token_files(documents(spark, TEXTS), path, 2, folder, file_bytes=4000)
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    library, start = Tokenizer.from_file(path), 0
    assert [r.doc_id for r in rows] == [i for i, _ in ids_and_texts(TEXTS)]
    for row, (_, text) in zip(rows, ids_and_texts(TEXTS)):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    name = sorted(n for n in os.listdir(folder) if n.endswith(".zst"))[0]
    data = bytearray(open(f"{folder}/{name}", "rb").read())
    data[12] ^= 255  # damage the first frame on purpose
    (tmp_path / "bad").write_bytes(data)
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "bad")) as opened:
        held = token_files.TokenFile(opened)
        assert held.tokens(1)
        with pytest.raises(Exception):
            held.tokens(0)


def test_empty_table(spark, tmp_path):
    empty = documents(spark, TEXTS).limit(0)
    assert count_tokens(empty, default_model(), 1).count() == encode_documents(empty, default_model()).count() == 0
