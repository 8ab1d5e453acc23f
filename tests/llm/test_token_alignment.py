"""Aligned tokens against a byte-by-byte version over whole texts, straight from both libraries."""

import os
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import documents, ids_and_texts, invented_texts
from vitrine.llm.sentence_pieces import default_model
from vitrine.llm.token_alignment import align_tokens, byte_values

ODD = ["🎉🎉 é漢字 \n\n x", "don't  stop\t\tnow ", "  two  before", "<|endoftext|> </s> <s>", "a b   c  d \x1c e", "\x00 nul \x85 x", "नमस्ते दुनिया", "é " * 3]


def plain_tokenizers():
    """A function that gives the ids and bytes of both tokenizers' tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second, values = SentencePieceProcessor(model_file=default_model()), byte_values()

    def of(text: str):
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        parts = [second.id_to_piece(i) for i in b]
        return (
            [(i, bytes(values[c] for c in token)) for i, token in zip(a.ids, a.tokens)],
            [(i, bytes([int(part[3:5], 16)]) if second.is_byte(i) else part.replace("▁", " ").encode()) for i, part in zip(b, parts)],
        )

    return of


def plain_links(a: list, b: list) -> tuple[list, str]:
    owners = [[k for k, (_, own) in enumerate(tokens) for _ in own] for tokens in (a, b)]
    links = [(a[i][0], b[j][0]) for i, j in sorted(set(zip(*owners)))]
    groups, i, j = [], 0, 0
    for at in range(1, len(owners[0]) + 1):
        ends = [at == len(own) or own[at] != own[at - 1] for own in owners]
        if all(ends):
            x, y = owners[0][at - 1] + 1, owners[1][at - 1] + 1
            groups.append(",".join(str(t[0]) for t in a[i:x]) + "|" + ",".join(str(t[0]) for t in b[j:y]))
            i, j = x, y
    return links, ";".join(groups)


@pytest.mark.parametrize("texts", [invented_texts() + ODD, ODD])
def test_equals_plain_alignment(spark, tmp_path, texts):
    tokens, expected, docs_with = plain_tokenizers(), {}, Counter()
    for i, text in ids_and_texts(texts):
        a, b = tokens(text) if text else ([], [])
        if not b"".join(own for _, own in a) == b"".join(own for _, own in b) == (" " + text).encode():
            a, b = [], []
        links, groups = plain_links(a, b)
        expected[i] = (len(a), len(b), links, groups)
        docs_with.update(set(links))
    highest = defaultdict(int)
    for (a, _), n in docs_with.items():
        highest[a] = max(highest[a], n)
    files = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), default_model()
    got = align_tokens(documents(spark, texts), *files, str(tmp_path / "links")).collect()
    assert len(got) == len(texts)
    for row in got:
        n_a, n_b, links, groups = expected[row.doc_id]
        assert row.groups == groups
        best = sum(docs_with[link] == highest[link[0]] for link in links)
        assert tuple(row)[1:7] == (n_a, n_b, groups.count("|"), len(links), best, sum(map(docs_with.__getitem__, links)))


def test_empty_table_and_texts_without_tokens(spark, tmp_path):
    files = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), default_model()
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "a▁b")], "doc_id long, text string")
    assert [tuple(row)[1:] for row in align_tokens(docs, *files, str(tmp_path / "a")).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 3
    assert align_tokens(docs.limit(0), *files, str(tmp_path / "b")).count() == 0
