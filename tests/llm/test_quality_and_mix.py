"""Quality rules and source mixing on invented documents."""

import math
import random

import pytest

from tests.llm.corpus import WORD, documents, ids_and_texts, invented_texts
from vitrine.llm import quality
from vitrine.llm.source_mix import mix_sources

TEXTS = invented_texts()


def test_binomial_tail_is_exact():
    for k, n, rate in [(0, 100, 0.05), (3, 50, 0.1), (49, 50, 0.9), (30, 40, 0.5), (5, 5, 0.2)]:
        plain = sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
        assert quality.at_most(k, n, rate) == pytest.approx(plain, rel=1e-9)


def test_cutoffs_reject_bad_and_spare_good_documents(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))
    texts = [prose() if i % 4 else prose().replace(" ", " ### ") for i in range(4000)]
    labels = spark.createDataFrame([(i * 3 + 1, int(i % 4 > 0)) for i in range(3600)], "doc_id long, quality int")
    judged = quality.judge_documents(documents(spark, texts), labels, str(tmp_path / "q")).collect()
    assert {(r.doc_id // 3 % 4 > 0) == r.kept for r in judged} == {True}
    few = quality.judge_documents(documents(spark, texts), labels.limit(20), str(tmp_path / "few"))
    assert few.where("kept = base_failed").count() == 0


def test_mix_meets_targets(spark, tmp_path):
    docs = documents(spark, TEXTS)
    rows = mix_sources(docs, str(tmp_path / "m"), block_words=64).collect()
    sizes = {i: len(WORD.findall(text)) for i, text in ids_and_texts(TEXTS)}
    sources = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(r.taken <= 3 * r["size"] for r in rows)
    totals = {}
    for r in rows:
        taken, _ = totals.get(sources[r.doc_id], (0, 0))
        totals[sources[r.doc_id]] = (taken + r.taken, r.target)
    assert all(abs(taken - target) <= 1 for taken, target in totals.values())
    assert sum(target for _, target in totals.values()) == pytest.approx(sum(sizes.values()))
    assert sorted(mix_sources(docs, str(tmp_path / "again"), block_words=64).collect()) == sorted(rows)
