"""Periodic runs of words against a version that tries every start and period."""

import random

import pyarrow as pa

from tests.llm.corpus import SCHEMA, WORD, documents, ids_and_texts, invented_texts
from vitrine.llm.word_runs import SHORTEST, collapse_runs, collapse_texts


def plain_runs(words: list) -> list:
    spans = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(SHORTEST, 2 * period):
                spans.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in spans.items())


def plain_collapsed(words: list) -> str:
    dropped = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def assert_equal(texts: list) -> None:
    n_words, runs, collapsed = (column.to_pylist() for column in collapse_texts(pa.array(texts, pa.string())))
    for text, n, own, left in zip(texts, n_words, runs, collapsed):
        words = WORD.findall(text or "")
        assert n == len(words)
        assert [(r["start"], r["length"], r["period"]) for r in own] == plain_runs(words), text
        assert left == plain_collapsed(words)


def test_few_letters_and_nested_periods():
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab" if k % 2 else "abc", k=rng.randint(0, 90))) for k in range(1500)]
    for _ in range(700):  # blocks repeated in repeated blocks, some cut short or with a word changed
        block = rng.choices("abcd", k=rng.randint(1, 6))
        for _ in range(rng.randint(1, 3)):
            block = block * rng.randint(1, 5) + rng.choices("abcd", k=rng.randint(0, 4))
        block = block[: rng.randint(1, 260)]
        block[rng.randrange(len(block))] = rng.choice("abx")
        texts.append(" ".join(block))
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 13:
        fibonacci.append(fibonacci[-1] + " " + fibonacci[-2])
    assert_equal(texts + fibonacci)


def test_whole_table(spark):
    texts = invented_texts() + ["x\v\fy\r" * 30, "\x1c a b " * 12, "w " * 11, "w " * 12]
    got = {r.doc_id: r for r in collapse_runs(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in ids_and_texts(texts):
        words = WORD.findall(text)
        assert [tuple(run) for run in got[i].runs] == plain_runs(words) and got[i].collapsed == plain_collapsed(words)


def test_long_text_of_one_word_ends_quickly():
    n_words, runs, collapsed = (column.to_pylist() for column in collapse_texts(pa.array(["to " * 300_000, None])))
    assert n_words == [300_000, 0] and collapsed == ["to", ""] and runs == [[{"start": 0, "length": 300_000, "period": 1}], []]


def test_null_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b " * 6, None, None, None, "own"), (1, None, None, None, None, None), (1, None, None, None, None, None)], SCHEMA)
    assert sorted((r.doc_id or 0, r.n_words, r.collapsed) for r in collapse_runs(docs).collect()) == [(0, 12, "a b"), (1, 0, ""), (1, 0, "")]
    assert collapse_runs(docs.limit(0)).count() == 0
