"""Repeated strings, passages and lines, similar documents and fingerprints against plain versions."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from tests.llm.corpus import WORD, documents, ids_and_texts, invented_texts
from vitrine.llm import fingerprints, shingle_join
from vitrine.llm.byte_repeats import remove_repeated_bytes
from vitrine.llm.cuckoo import CuckooFilter
from vitrine.llm.line_dedup import LineIndex, drop_repeated_lines
from vitrine.llm.passages import remove_repeated_passages
from vitrine.llm.shingle_join import link_similar

TEXTS = invented_texts()


def without_covered(items, starts, length):
    gone = {k + j for k in starts for j in range(length)}
    return [item for k, item in enumerate(items) if k not in gone]


def test_byte_strings(spark, tmp_path):
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_bytes(documents(spark, TEXTS), str(tmp_path / "f")).collect()}
    seen = set()
    for i, text in ids_and_texts(TEXTS):
        data = text.encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        assert got[i] == bytes(without_covered(data, [k for k, w in enumerate(windows) if w in seen], 50))
        seen.update(windows)


def test_passages(spark, tmp_path):
    got = {r.doc_id: r.kept for r in remove_repeated_passages(documents(spark, TEXTS), str(tmp_path / "f")).collect()}
    seen = set()
    for i, text in ids_and_texts(TEXTS):
        words, starts = WORD.findall(text), []
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                starts.append(k)
            seen.add(window)
        assert got[i] == " ".join(without_covered(words, starts, 20))


def test_similar_documents_by_components(spark, tmp_path):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(documents(spark, TEXTS), str(tmp_path / "f")).collect()}
    sets = {}
    for i, text in ids_and_texts(TEXTS):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    assert got == {i: (len(s), component[i]) for i, s in sets.items()}
    assert len(set(component.values())) < len(component) - 5


def test_short_texts_with_a_shared_opening_link_with_all_their_copies(spark, tmp_path, monkeypatch):
    # In a large corpus all these shingles are rare, so counts do not order them.
    monkeypatch.setattr(shingle_join, "shingle_counts", lambda docs, length: np.zeros(1 << 20, np.int64))
    rng, rows, component = random.Random(5), [], {}
    for group in range(300):
        opening = [f"g{group}w{k}" for k in range(12)]
        ids = rng.sample(range(group * 5, group * 5 + 5), 5)
        for name, lengths in (("a", (15, 16, 17)), ("x", (16, 17))):
            words = opening + [f"g{group}{name}{k}" for k in range(5)]
            own = [ids.pop() for _ in lengths]
            rows += [(i, " ".join(words[:length])) for i, length in zip(own, lengths)]
            component |= dict.fromkeys(own, min(own))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in link_similar(docs, str(tmp_path / "f")).collect()} == component


def test_many_versions_of_a_text_are_compared_few_times(spark, tmp_path):
    # Versions of one text with four of its 300 words changed are not similar enough; a few have a near copy.
    rng, original, rows = random.Random(3), [f"w{k}" for k in range(300)], []
    for i in range(120):
        words, changes = (rows[-1][1].split(), 1) if i % 40 == 39 else (list(original), 4)
        for k in range(changes):
            words[rng.randrange(300)] = f"v{i}x{k}"
        rows.append((i, " ".join(words)))
    docs, folder = spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "f")
    sets = [{tuple(text.split()[k : k + 4]) for k in range(297)} for _, text in rows]
    component = list(range(120))
    for a in range(120):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert {r.doc_id: r.component_id for r in link_similar(docs, folder).collect()} == dict(enumerate(component))
    compared = sum(spark.read.parquet(f"{folder}/verified-{n}/pairs").count() for n in (1, 2))
    assert compared < 5 * len(rows)


def test_sketches_never_differ_in_more_than_the_sets():
    rng = np.random.default_rng(1)
    for n, other_n, common in ((40, 45, 30), (300, 260, 250), (1000, 1000, 1000), (500, 70, 60)):
        values = rng.integers(0, 1 << 63, n + other_n - common, dtype=np.uint64)
        one, other = values[:n], values[n - common :]
        sketches = shingle_join.set_sketches(np.concatenate([one, other]), np.array([0, n, n + other_n])).to_pylist()
        differ = n + other_n - 2 * common
        assert (differ > 0) <= shingle_join.sketch_difference(*sketches) <= differ


def lines_left(texts):
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    held = defaultdict(set)
    for i, text in texts:
        for line in text.split("\n"):
            held[key(line)].add(i)
    drop = lambda i, line: len(key(line)) >= 20 and len(held[key(line)]) >= 3 and max(held[key(line)]) != i
    return {i: "\n".join(line for line in text.split("\n") if not drop(i, line)) for i, text in texts}


def test_lines_and_their_return(spark, tmp_path):
    texts = [(i, t) for i, t in ids_and_texts(TEXTS) if "SHARED" in t][:4] + [(900, "only here\nand nowhere else at all")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    index = LineIndex(spark, str(tmp_path / "index"))
    index.insert(docs.where("doc_id = 900"))
    index.insert(docs.where("doc_id <> 900"))
    assert dict(drop_repeated_lines(docs, index).select("doc_id", "text").collect()) == lines_left(texts) != dict(texts)
    index.delete(docs.where(docs.doc_id.isin([i for i, _ in texts[2:4]])))
    left = texts[:2] + texts[4:]
    rest = docs.where(docs.doc_id.isin([i for i, _ in left]))
    assert dict(drop_repeated_lines(rest, index).select("doc_id", "text").collect()) == dict(left)


def test_cuckoo_filter_misses_nothing_and_forgets():
    keys = [np.random.default_rng(k).bytes(16) for k in range(3000)]
    held = CuckooFilter.sized_for(2000)
    assert held.insert(keys[:2000]) and held.may_hold(keys[:2000]).all()
    held.delete(keys[:1000])
    assert held.may_hold(keys[1000:2000]).all() and held.may_hold(keys[:1000]).mean() < 0.02


def test_fingerprints_of_edits(spark):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(documents(spark, TEXTS), block_bytes=5000).collect()}
    texts = ids_and_texts(TEXTS)
    for k, (i, text) in enumerate(texts):
        half, following = len(text) // 2, texts[(k + 1) % len(texts)][1]
        assert rows[i].edited == text[: len(text) - half] + following[:half]
        assert rows[i].n_chars == len(text) and (rows[i].fingerprint == rows[i].edited_fingerprint) <= (rows[i].near_edited == 1)
    words = [f"w{k}" for k in range(400)]
    signed = fingerprints.signatures(pa.array([" ".join(words[:300]), " ".join(words[100:])]))
    assert abs(fingerprints.likeness(signed[:1], signed[1:])[0] - 196 / 396) < 0.15


def test_similar_documents_by_fingerprints(spark):
    words = [f"w{k}" for k in range(200)]
    docs = spark.createDataFrame([(5, " ".join(words)), (7, " ".join(words[:198])), (9, "other words than those"), (None, " ".join(words))], "doc_id long, text string")
    assert [(r.doc_id, r.first_id) for r in fingerprints.similar_documents(docs).collect()] == [(7, 5)]


def test_copy_is_found_behind_unrelated_texts_of_its_template(spark):
    template, rows = [f"t{k}" for k in range(300)], []
    for i in range(100):
        rows.append((i, " ".join(template + [f"d{i}w{k}" for k in range(42)])))
    copies = {i + 100: " ".join(text.split()[: 5 * i - 250] + text.split()[5 * i - 210 :]) for i, text in rows[50:]}
    docs = spark.createDataFrame(rows + list(copies.items()), "doc_id long, text string")
    found = {(r.doc_id, r.first_id) for r in fingerprints.similar_documents(docs).collect()}
    signed = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(docs).collect()}
    bands = {i: {(k, value[k : k + 32]) for k in range(0, 512, 32)} for i, value in signed.items()}
    assert found == {(i, i - 100) for i in copies if bands[i] & bands[i - 100]} and len(found) > 40
