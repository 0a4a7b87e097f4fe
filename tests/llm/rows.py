"""Made-up texts for the tests."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, lang string, source string, n_shingles string, _text int"


def words(text):
    return WORDS.findall(text or "")


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}{'.' if rng.random() < 0.1 else ''}" for _ in range(n))


def odd_documents(seed=1, n=60):
    """Random texts with near copies, repeated rows, nulls, empty and blank texts and one long text."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randrange(1, 120)) for _ in range(n)]
    for i in range(0, n, 3):
        changed = texts[i].split()
        for _ in range(rng.randrange(0, 3)):
            changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    texts += [None, "", " \t\n", "One", "one", "ONE two", texts[0], texts[0], prose(rng, 5000), "é　ß\x0bx"]
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[1], None, "s1", None, None)]
