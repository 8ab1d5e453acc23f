"""Small invented documents with the odd rows that corpora have, and plain versions of what is computed on them."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def invented_texts(n: int = 60, seed: int = 7) -> list:
    """Random texts, copies of them with a few words changed, shared lines and passages, nulls and blanks."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé ñ漢", k=rng.randint(2, 7))).replace(" ", "") or "x" for _ in range(400)]
    prose = lambda k: " ".join(rng.choices(words, k=k))
    passage, line = prose(30), "  A line that is Shared by many documents\t"
    texts = [None, "", " ", "\n\n", "one two", "ONE two", "to " * 60, "a  b   c ", "▁x▁ y", "x" * 3000, "tail \n"]
    while len(texts) < n:
        text = prose(rng.randint(1, 200))
        if rng.random() < 0.3:
            text += "\n" + line.upper() + "\n" + prose(5)
        if rng.random() < 0.2:
            text += " " + passage + " " + prose(10)
        texts.append(text)
        for _ in range(rng.choice([0, 0, 1, 6])):  # a chain of copies, each changed a little more
            changed = text.split(" ")
            changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append(text := " ".join(changed))
    return texts


def documents(spark, texts: list):
    """The texts as a table in shuffled order; its ``n_words`` clashes with a column that operators add."""
    rows = [(i * 3 + 1, text, "en", f"s{i % 4}" if i % 5 else None, None, "own") for i, text in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ids_and_texts(texts: list) -> list[tuple[int, str]]:
    return [(i * 3 + 1, text or "") for i, text in enumerate(texts)]
