"""Quality rules whose cutoffs are certified on labelled documents.

Each rule looks at one rate, such as the share of symbols, and rejects
documents above a cutoff. In every stratum one half of the labelled documents
proposes the cutoff that tells good from bad best, and the other half certifies
it: an exact binomial test must show that the rule rejects no more than its
share of good documents. All tests together hold with the stated confidence
(Bonferroni). Where labels are too few to show it, the rule rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.word_arrays import find_words, mix, runs_hash, slices, span_hashes
from vitrine.session import ship_package, spread

# The fixed rules: fewer words, or a larger share of words in repeated runs of three, and a document is rejected.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Good documents that the certified rules may reject in a stratum, all together, and how sure that is.
MAX_FALSE_REJECTIONS = 0.05
CONFIDENCE = 0.95

# A cutoff is proposed as if losing a share of the good documents cost so many times that share of the bad ones.
GOOD_WEIGHT = 10

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
RATES = {
    "symbol_rate": ("n_symbols", "word_chars"),
    "capital_rate": ("n_capitals", "word_chars"),
    "repeated_line_rate": ("n_dup_lines", "n_lines"),
    "repeated_word_rate": ("n_repeat_words", "n_words"),
}
# Cutoffs that may be proposed.
CUTOFFS = np.round(np.concatenate([np.arange(0.005, 0.1, 0.005), np.arange(0.1, 1.0, 0.02)]), 3)

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _seen_twice(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text; see ``measure``."""
    words = find_words(texts)
    data, bounds, n = words.data, words.bounds, len(texts)
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    text_of_word = words.text_of_word

    length = 3
    windows = runs_hash(words.hashes(), length)
    own = text_of_word[: len(windows)] == text_of_word[length - 1 :]
    keys = mix(windows ^ (text_of_word[: len(windows)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    repeated = np.zeros(len(text_of_word), bool)
    twice = np.flatnonzero(own)[_seen_twice(keys[own])]
    for k in range(length):
        repeated[twice + k] = True

    breaks = np.flatnonzero(data == 0x0A)
    start = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    text_of_line = np.repeat(np.arange(n), _per_text(data == 0x0A, bounds) + 1)
    end = np.sort(np.concatenate([bounds[1:], breaks]))
    with_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text_of_line = start[with_word], end[with_word], text_of_line[with_word]
    lines = mix(span_hashes(data, start, end) ^ (text_of_line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    _, firsts = np.unique(lines, return_index=True)
    n_lines = np.bincount(text_of_line, minlength=n)
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(~blank & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _per_text(_SYMBOL[data], bounds),
        "n_dup_lines": n_lines - np.bincount(text_of_line[firsts], minlength=n),
        "n_repeat_words": _per_text(repeated, words.first),
        "n_lines": n_lines,
        "n_capitals": _per_text((data >= 65) & (data <= 90), bounds),
    }


def measure(docs: DataFrame, stratum: str = "lang", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What the rules look at, one row per input row: ``doc_id``, ``stratum`` and counts.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in runs of three that the text has twice or more;
    ``n_lines`` with a word; ``n_capitals``. A null text has none of them.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = text_counts(batch.column("text"))
            arrays = [pa.array(counts[name], pa.int64()) for name in COUNTS]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("stratum"), *arrays], ["doc_id", "stratum", *COUNTS])

    columns = docs.select(docs[doc_id].alias("doc_id"), docs[stratum].cast("string").alias("stratum"), docs[text].alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    return spread(columns).mapInArrow(count, f"doc_id {kind}, stratum string, " + ", ".join(f"{name} long" for name in COUNTS))


def _base_failed():
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _rate(rule: str):
    part, whole = RATES[rule]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def _cutoffs_below(rate):
    return F.size(F.filter(F.array(*[F.lit(float(cutoff)) for cutoff in CUTOFFS]), lambda cutoff: cutoff < rate))


def at_most(k: int, n: int, rate: float) -> float:
    """The chance of ``k`` hits or fewer in ``n`` tries with the given rate each."""
    if k >= n:
        return 1.0
    log_term = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log1p(-rate)
    if k >= n * rate:  # the terms above k fall; sum those
        term, total, i = math.exp(log_term), 0.0, k
        while i < n:
            term *= (n - i) / (i + 1) * rate / (1 - rate)
            i += 1
            total += term
            if term < total * 1e-17 or term == 0.0:
                break
        return 1.0 - total
    term = total = math.exp(log_term)
    while k > 0 and term > total * 1e-17:
        term *= k / (n - k + 1) * (1 - rate) / rate
        k -= 1
        total += term
    return total


def propose_cutoff(good: np.ndarray, bad: np.ndarray) -> int | None:
    """Which of the ``CUTOFFS`` tells good from bad best; the middle one of several that do so equally well.

    ``good`` and ``bad`` count documents by how many cutoffs they exceed.
    """
    if not good.sum() or not bad.sum():
        return None
    above = [1 - np.cumsum(counts)[:-1] / counts.sum() for counts in (good, bad)]
    gain = np.round(above[1] - GOOD_WEIGHT * above[0], 9)
    best = np.flatnonzero(gain == gain.max())
    return int(best[len(best) // 2]) if gain.max() > 0 else None


def certified_cutoffs(
    measured: DataFrame, labels: DataFrame, max_false_rejections: float = MAX_FALSE_REJECTIONS, confidence: float = CONFIDENCE
) -> DataFrame:
    """The cutoff of each rule by stratum: ``stratum``, ``rule``, ``cutoff``; only those that are certified.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good documents and 0 for
    bad ones; other rows are not used, and of several labels of a document the
    lowest counts. Documents that the fixed rules reject are left out. A hash of
    the id says to which half a document belongs.
    """
    strata = max(1, measured.select("stratum").distinct().count())
    allowed, doubt = max_false_rejections / len(RATES), (1 - confidence) / (strata * len(RATES))
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = measured.where(~_base_failed()).join(known, "doc_id")
    levels = [F.struct(F.lit(rule).alias("rule"), _cutoffs_below(_rate(rule)).alias("level")) for rule in RATES]
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")
    counted = rows.select("stratum", "quality", half, F.inline(F.array(*levels))).groupBy("stratum", "rule", "half", "quality", "level").count()

    def certify(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((2, 2, len(CUTOFFS) + 1), np.int64)
        counts[group["half"], group["quality"], group["level"]] = group["count"]
        best = propose_cutoff(counts[0, 1], counts[0, 0])
        good = counts[1, 1]
        held = best is not None and at_most(int(good[best + 1 :].sum()), int(good.sum()), allowed) <= doubt
        out = group[["stratum", "rule"]].head(int(held))
        return out.assign(cutoff=float(CUTOFFS[best]) if held else 0.0)

    return counted.groupBy("stratum", "rule").applyInPandas(certify, "stratum string, rule string, cutoff double")


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` (by the fixed rules) and ``kept`` (by those and the certified ones) to measured documents."""
    by_rule = [F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"{rule}_cutoff") for rule in RATES]
    wide = cutoffs.groupBy(F.col("stratum").alias("its_stratum")).agg(*by_rule)
    passed = ~_base_failed()
    for rule in RATES:
        passed = passed & F.coalesce(_rate(rule) <= F.col(f"{rule}_cutoff"), F.lit(True))
    judged = measured.join(wide, measured["stratum"].eqNullSafe(wide["its_stratum"]), "left")
    return judged.withColumns({"base_failed": _base_failed(), "kept": passed}).select(*measured.columns, "base_failed", "kept")


def judge_documents(docs: DataFrame, labels: DataFrame, folder: str, stratum: str = "lang", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure all documents, certify cutoffs on the labelled ones and judge every document.

    One row per input row, as ``measure`` and ``judge`` describe; repeated rows
    are judged alike and a null stratum is one of its own. What is measured is
    stored in ``folder``.
    """
    measure(docs, stratum, doc_id, text).write.parquet(f"{folder}/measured")
    measured = docs.sparkSession.read.parquet(f"{folder}/measured")
    certified_cutoffs(measured, labels).write.parquet(f"{folder}/cutoffs")
    return judge(measured, docs.sparkSession.read.parquet(f"{folder}/cutoffs"))
