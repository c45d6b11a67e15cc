"""The word-pair model against a plain version that holds all counts in memory."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.llm import backoff

SCHEMA = "doc_id long, text string, score string"


def made_up(n: int, seed: int = 5) -> list[tuple]:
    rng = np.random.default_rng(seed)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.4, rng.integers(1, 60)) if x < 500) for _ in range(n)]
    odd = [None, "", " \t\n", "The THE the", "é É x", "w1 " * 3000, texts[0]]
    return [(i, t, "clash") for i, t in enumerate(texts + odd)] + [(3, texts[3], "clash"), (None, "w1 w2", "clash")]


class Plain:
    """The model's definition, word by word."""

    def __init__(self, texts: list[list[str]]):
        self.words = Counter(w for t in texts for w in t)
        self.pairs = Counter(p for t in texts for p in zip(["</s>", *t], t))
        self.after = defaultdict(dict)
        for (v, w), n in self.pairs.items():
            self.after[v][w] = n
        self.total = sum(self.words.values())
        self.mass = self.total + 0.5 * (len(self.words) + 1)
        often = Counter(self.pairs.values())
        self.keep = {}
        for r in range(1, 6):
            kept = None
            if often[1] and often[r] and 6 * often[6] != often[1]:
                beyond = 6 * often[6] / often[1]
                kept = ((r + 1) * often[r + 1] / (r * often[r]) - beyond) / (1 - beyond)
            self.keep[r] = kept if kept is not None and 0 < kept < 1 else (r - 0.5) / r

    def alone(self, w: str) -> float:
        return (self.words[w] + 0.5) / self.mass

    def chance(self, v: str, w: str) -> float:
        if v not in self.after:
            return self.alone(w)
        kept = {x: self.keep.get(n, 0.999) * n / self.words[v] for x, n in self.after[v].items()}
        return kept[w] if w in kept else (1 - sum(kept.values())) / (1 - sum(map(self.alone, kept))) * self.alone(w)


def tokens(text: str | None) -> list[str]:
    folded = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return [*(w.decode() for w in folded.encode().split()), "</s>"]


@pytest.mark.parametrize("block", [12_000_000, 3_000])
def test_scores_equal_the_definition(spark, block):
    docs = made_up(400)
    model = Plain([tokens(t) for i, t, _ in docs if i is not None and i % 3])
    found = backoff.score(spark.createDataFrame(docs, SCHEMA), F.col("doc_id") % 3 != 0, block=block).collect()
    assert len(found) == len(docs)
    known = {i: t for i, t, _ in docs}
    for r in found:
        text = tokens(known[r.key])
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (bool((r.key or 0) % 3), len(text), sum(w in model.words for w in text), model.total)
        assert r.base_score == pytest.approx(sum(math.log10(model.alone(w)) for w in text), rel=1e-9)
        assert r.score == pytest.approx(sum(math.log10(model.chance(v, w)) for v, w in zip(["</s>", *text], text)), rel=1e-9)


def test_chances_after_each_word_sum_to_one():
    model = Plain([tokens(t) for _, t, _ in made_up(60)])
    for v in [*list(model.words)[:40], "never"]:
        assert sum(model.chance(v, w) for w in [*model.words, "unknown"]) == pytest.approx(1)


def test_held_out_text_is_likelier_by_pairs_than_by_words(spark):
    rng = np.random.default_rng(1)
    docs = []
    for i in range(300):  # each word mostly calls for a certain next one
        word, text = 1, []
        for _ in range(50):
            word = (word * 7 + int(rng.integers(3))) % 101
            text.append(f"w{word}")
        docs.append((i, " ".join(text), ""))
    found = backoff.score(spark.createDataFrame(docs, SCHEMA), F.col("doc_id") % 5 != 1).where("NOT learned").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.5 * found[1]


def test_nothing_to_learn_from_or_to_score(spark):
    docs = spark.createDataFrame([(1, "a b", "")], SCHEMA)
    [row] = backoff.score(docs, F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score, row.base_score) == (3, 0, 0, 0, 0)
    assert backoff.score(docs.where("false"), F.lit(True)).count() == 0
