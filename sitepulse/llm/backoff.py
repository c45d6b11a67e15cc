"""Score texts with a Katz backoff model of word pairs, learned from part of the same documents.

Tokens are the words, with A-Z lower-cased, and an end mark after the last.  The end mark also stands
before the first word.  A pair seen in learning has a Good-Turing discounted chance; the
rest of a word's mass goes to the words never seen after it, by their own frequency:

    P(w | v) = d(c(v w)) * c(v w) / c(v)           if the pair was seen
             = backoff(v) * P(w)                   if not, P(w) alone after an unknown word
    P(w)     = (c(w) + 0.5) / (N + 0.5 * (V + 1))  unknown words together count as one

``backoff`` makes the chances after each word sum to exactly 1.  Counts of more than ``SMALL`` are
trusted but for one part in a thousand, so that every word leaves something to unseen pairs.  If
so few pairs are known that a Good-Turing discount is not between 0 and 1, half an occurrence is taken off.

Neither the vocabulary nor the pairs fit in one task, so both are tables partitioned by hash.
Documents are dealt into blocks.  Each block asks each partition once for all it needs, first
word counts, then pair counts, and is answered in the order of its questions.  The pairs after a
very common word are spread over several partitions, in proportion to its share; each gives the
sums over its pairs, and the block adds them up.  There are about as many partitions as blocks, so
messages grow with the square of the input at a given block size.

Null and empty texts have one token, the end mark.  Without any text to learn from, every
token is unknown.  Repeated rows are scored, and learned from, like others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.folded import Splitter, as_bytes, slices

#: Counts up to this are discounted by Good-Turing.
SMALL = 5
LARGE = 0.999
#: Bytes of text in a block.
BLOCK = 12_000_000
#: Stands for the end mark among the words' hashes.
END = np.uint64(1)
FOLD = Splitter(b"\t\n\r\v\f").table


def pack(values: np.ndarray) -> bytes:
    narrow = values.astype(np.int32) if values.dtype == np.int64 and (not values.size or values.max() < 1 << 31) else values
    return narrow.dtype.char.encode() + zstandard.compress(narrow.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    values = np.frombuffer(zstandard.decompress(packed[1:]), packed[:1].decode())
    return values.astype(np.int64) if values.dtype == np.int32 else values


def message(**columns: list) -> pa.Table:
    return pa.table({k: pa.array(v, pa.binary() if k in "abcde" else pa.int32()) for k, v in columns.items()})


MESSAGE = "block int, part int, kind int, a binary, b binary, c binary, d binary, e binary"


def mixed(x: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit number for each number."""
    x = x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: The numbers of each byte at the first 64 places of a word.
BYTES = mixed(np.arange(1, 64 * 256 + 1))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each text has, and the 64-bit hashes of all: for a word, the sum of its bytes' numbers."""
    joined = np.frombuffer(b" ".join([*texts, b""]).translate(FOLD), np.uint8)
    within = joined != 32
    edges = np.flatnonzero(np.diff(within, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    firsts = np.cumsum(sizes) - sizes
    letters = joined[within].astype(np.int64)
    letters += 256 * (np.arange(len(letters)) - np.repeat(firsts, sizes))
    numbers = BYTES[np.minimum(letters, len(BYTES) - 1)]
    late = np.flatnonzero(letters >= len(BYTES))
    numbers[late] = mixed(letters[late] + 1)
    words = np.add.reduceat(numbers, firsts) if len(firsts) else np.zeros(0, np.uint64)
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return np.diff(ends, prepend=0) + 1, np.insert(words, ends, END)


class Block:
    """The documents of a block, each token and the one before it as places in ``words``, sorted hashes."""

    def __init__(self, docs: pa.Table):
        found = [hashed_words(texts) for _, texts in slices(docs)]
        self.sizes = np.concatenate([sizes for sizes, _ in found])
        self.words, self.tokens = np.unique(np.concatenate([words for _, words in found]), return_inverse=True)
        # The token before a text's first is the end mark of the text before it.
        self.before = np.roll(self.tokens, 1)
        self.doc = np.repeat(np.arange(len(docs)), self.sizes)
        self.learn = docs["learn"].to_numpy(zero_copy_only=False).astype(bool)[self.doc]

    def dealt(self, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """The words in the order of their partitions, and where each partition begins."""
        part = (self.words % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        return order, np.searchsorted(part[order], np.arange(parts + 1))

    def hear_words(self, answers: pa.Table, parts: int) -> None:
        """Take in each word's number and count, the count of all, and how many words there are."""
        order, _ = self.dealt(parts)
        self.number, self.count = np.zeros((2, len(order)), np.int64)
        rows = answers.sort_by("part").to_pylist()
        self.number[order] = np.concatenate([unpack(r["a"]) for r in rows])
        self.count[order] = np.concatenate([unpack(r["b"]) for r in rows])
        self.total, self.kinds = sum(unpack(r["c"]) for r in rows).tolist()

        # Pairs, and the words before them, in the order of the partitions that count them.
        n = len(order)
        pairs, self.pair_of = np.unique(self.before * n + self.tokens, return_inverse=True)
        first, self.second = np.divmod(pairs, n)
        spread = np.clip(-(-self.count * parts // max(1, self.total)), 1, parts)
        self.asked = np.repeat(np.arange(n), spread)
        turn = np.arange(len(self.asked)) - np.repeat(np.cumsum(spread) - spread, spread)
        where = (self.number[self.asked] + turn) % parts
        pair_where = (self.number[first] + self.number[self.second] % spread[first]) % parts
        by = np.lexsort((self.asked, where))
        self.asked, where = self.asked[by], where[by]
        self.pair_order = np.lexsort((self.second, first, pair_where))
        self.asked_from = np.searchsorted(where, np.arange(parts + 1))
        self.pairs_from = np.searchsorted(pair_where[self.pair_order], np.arange(parts + 1))
        self.runs = np.bincount(np.searchsorted(where * n + self.asked, pair_where * n + first), minlength=len(where))
        self.first = first


def ask_words(docs: pa.Table, parts: int) -> pa.Table:
    block = Block(docs)
    learned = np.bincount(block.tokens[block.learn], minlength=len(block.words))
    order, begins = block.dealt(parts)
    cuts = [order[a:b] for a, b in zip(begins, begins[1:])]
    none = [None] * parts
    return message(
        block=[docs["block"][0].as_py()] * parts, part=range(parts), kind=[0] * parts,
        a=[pack(block.words[c]) for c in cuts], b=[pack(learned[c]) for c in cuts], c=none, d=none, e=none,
    )


def answer_words(asked: pa.Table, parts: int) -> pa.Table:
    rows = asked.select(["block", "part", "a", "b"]).to_pylist()
    words = [unpack(r["a"]) for r in rows]
    distinct, at = np.unique(np.concatenate(words), return_inverse=True)
    counts = np.zeros(len(distinct), np.int64)
    np.add.at(counts, at, np.concatenate([unpack(r["b"]) for r in rows]))
    # Frequent words get low numbers, which take less room.
    rank = np.empty(len(distinct), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(distinct))
    cuts = np.split(at, np.cumsum([len(w) for w in words])[:-1])
    none, sums = [None] * len(rows), pack(np.array([counts.sum(), np.count_nonzero(counts)]))
    return message(
        block=[r["block"] for r in rows], part=[r["part"] for r in rows], kind=[1] * len(rows),
        a=[pack(rank[c] * parts + rows[0]["part"]) for c in cuts], b=[pack(counts[c]) for c in cuts], c=[sums] * len(rows), d=none, e=none,
    )


def ask_pairs(docs: pa.Table, answers: pa.Table, parts: int) -> pa.Table:
    block = Block(docs)
    block.hear_words(answers, parts)
    learned = np.bincount(block.pair_of[block.learn], minlength=len(block.first))[block.pair_order]
    second = block.second[block.pair_order]
    # Only texts that are not learned from hold unseen pairs, so only their words need a backoff weight.
    open_words = np.bincount(block.before[~block.learn], minlength=len(block.words)) > 0
    asked = [slice(a, b) for a, b in zip(block.asked_from, block.asked_from[1:])]
    pairs = [slice(a, b) for a, b in zip(block.pairs_from, block.pairs_from[1:])]
    numbers = block.number[block.asked] * 2 + open_words[block.asked]
    return message(
        block=[docs["block"][0].as_py()] * parts, part=range(parts), kind=[2] * parts,
        a=[pack(numbers[s]) for s in asked], b=[pack(block.runs[s]) for s in asked],
        c=[pack(block.number[second[s]]) for s in pairs], d=[pack(block.count[second[s]]) for s in pairs], e=[pack(learned[s]) for s in pairs],
    )


def answer_pairs(asked: pa.Table) -> pa.Table:
    rows = asked.to_pylist()
    first, runs, second, count, learned = ([unpack(r[c]) for r in rows] for c in "abcde")
    asked_cuts, pair_cuts = (np.cumsum([len(x) for x in some])[:-1] for some in (first, second))
    first, runs, second, count, learned = map(np.concatenate, (first, runs, second, count, learned))
    words, at = np.unique(first // 2, return_inverse=True)
    seconds, second_at = np.unique(second, return_inverse=True)
    distinct, place, pair_at = np.unique(np.repeat(at, runs) * len(seconds) + second_at, return_index=True, return_inverse=True)
    found = np.zeros(len(distinct), np.int64)
    np.add.at(found, pair_at, learned)

    # For each first word: how many pairs were seen once, twice, ..., the sum of larger counts, all
    # pairs seen, and the sum of their second words' own counts.
    seen = found > 0
    word, n, own = distinct[seen] // max(1, len(seconds)), found[seen], count[place][seen]
    sums = np.zeros((len(words), SMALL + 3), np.int64)
    np.add.at(sums, (word, np.minimum(n, SMALL + 1) - 1), np.where(n > SMALL, n, 1))
    np.add.at(sums, (word, SMALL + 1), 1)
    np.add.at(sums, (word, SMALL + 2), own)
    often = pack(np.bincount(np.minimum(n, SMALL + 2), minlength=SMALL + 3)[1 : SMALL + 2])
    none = [None] * len(rows)
    return message(
        block=[r["block"] for r in rows], part=[r["part"] for r in rows], kind=[3] * len(rows),
        a=[pack(x) for x in np.split(found[pair_at], pair_cuts)],
        b=[pack(x.ravel()) for x in np.split(sums[at] * (first % 2)[:, None], asked_cuts)], c=[often] * len(rows), d=none, e=none,
    )


def discounts(often: np.ndarray) -> np.ndarray:
    """The share that counts of 1 to SMALL keep, by how many pairs were seen once, twice, and so on."""
    r = np.arange(1, SMALL + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        turing = (r + 1) * often[1:] / (r * often[:-1])
        beyond = (SMALL + 1) * often[-1] / often[0]
        kept = (turing - beyond) / (1 - beyond)
    return np.where((kept > 0) & (kept < 1), kept, (r - 0.5) / r)


def evaluate(docs: pa.Table, answers: pa.Table, parts: int) -> pa.Table:
    block, kinds = Block(docs), answers["kind"].to_numpy()
    block.hear_words(answers.filter(pa.array(kinds == 1)), parts)
    rows = answers.filter(pa.array(kinds == 3)).sort_by("part").to_pylist()
    pair = np.zeros(len(block.first), np.int64)
    pair[block.pair_order] = np.concatenate([unpack(r["a"]) for r in rows])
    sums = np.zeros((len(block.words), SMALL + 3), np.int64)
    np.add.at(sums, block.asked, np.concatenate([unpack(r["b"]) for r in rows]).reshape(-1, SMALL + 3))

    keep = np.append(discounts(sum(unpack(r["c"]) for r in rows)), LARGE)
    mass = block.total + 0.5 * (block.kinds + 1)
    alone = (block.count + 0.5) / mass
    left = sums[:, : SMALL + 1] @ ((1 - keep) * np.append(np.arange(1, SMALL + 1), 1)) / np.maximum(block.count, 1)
    unseen = 1 - (sums[:, -1] + 0.5 * sums[:, -2]) / mass
    backoff = np.where(block.count > 0, left / unseen, 1.0)
    chance = np.where(
        pair > 0,
        keep[np.clip(pair, 1, SMALL + 1) - 1] * pair / np.maximum(block.count[block.first], 1),
        backoff[block.first] * alone[block.second],
    )
    return pa.table(
        {
            "key": docs["key"], "learned": docs["learn"], "n_tokens": block.sizes,
            "n_known": np.bincount(block.doc, block.count[block.tokens] > 0).astype(np.int64),
            "train_tokens": np.full(len(block.sizes), block.total, np.int64),
            "base_score": np.bincount(block.doc, np.log10(alone)[block.tokens]), "score": np.bincount(block.doc, np.log10(chance)[block.pair_of]),
        }
    )


def score(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", block: int = BLOCK) -> DataFrame:
    """For each document ``key``, ``learned``, ``n_tokens``, ``n_known`` (tokens met in learning),
    ``train_tokens`` (all tokens learned from), and the log10 chances of the text by word
    frequency alone (``base_score``) and by the model (``score``).

    ``learn`` says which documents to learn from.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), as_bytes(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    parts = max(1, -(-size // block))
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(parts)).cast("int")).repartition("block")
    words = dealt.groupBy("block").applyInArrow(lambda t: ask_words(t, parts), MESSAGE)
    words = words.groupBy("part").applyInArrow(lambda t: answer_words(t, parts), MESSAGE)
    pairs = dealt.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(lambda t, a: ask_pairs(t, a, parts), MESSAGE)
    pairs = pairs.groupBy("part").applyInArrow(answer_pairs, MESSAGE)
    result = "key long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(words.union(pairs).groupBy("block")).applyInArrow(lambda t, a: evaluate(t, a, parts), result)
