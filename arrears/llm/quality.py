"""Keep the documents whose lines are mostly content.

A conditional random field reads a document line by line and marks each line as
content or boilerplate; a document stays if enough of its words are in content
lines. Two plain rules come first: a document with too few words, or that mostly repeats
itself, is rejected whatever its lines look like.

The field is trained on documents labelled good or bad. A label holds for all
lines of its document; what lines of both kinds have in common then counts for
neither, and transitions learn that lines of a kind come together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.crf import best_path, marginals
from arrears.llm.tables import with_text_columns

#: Documents with fewer words are rejected.
LEAST_WORDS = 50
#: Percent of words in repeated windows of three words above which a document is rejected.
MOST_REPEATED = 50
#: Share of words in content lines from which a document is kept.
LEAST_CONTENT = 0.5
#: Labelled documents that the field is trained on, chosen by a hash of their id.
TRAINED_ON = 3000
#: Lines of a training sequence; longer documents give several.
SEQUENCE = 64

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_MARKS = np.isin(np.arange(256), list(b"!?{}[]()=;:/\\_~^@+\""))
_DIGITS = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
_LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")) | (np.arange(256) >= 128)
_SPACE = b" \t\n\v\f\r"


def _repeated(words: np.ndarray) -> np.ndarray:
    """Which words of a text lie in a window of three words that it has twice or more."""
    hit = np.zeros(len(words), bool)
    if len(words) > 3:
        with np.errstate(over="ignore"):
            odd = np.uint64(0x9E3779B97F4A7C15)
            windows = (words[:-2] * odd + words[1:-1]) * odd + words[2:]
        order = np.argsort(windows, kind="stable")
        same = np.diff(windows[order]) == 0
        twice = order[np.append(same, False) | np.insert(same, 0, False)]
        for k in range(3):
            hit[twice + k] = True
    return hit


def measure(texts: list[str]) -> tuple[dict[str, list[int]], np.ndarray, np.ndarray, np.ndarray]:
    """Counts for each text; and for each line with a word its features, number of words and text."""
    counts = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    features, sizes, owner = [], [], []
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass")
        lines = raw.split(b"\n")
        per_line = [len(line.split()) for line in lines]  # of bytes: split at ASCII white space
        used = np.array([k for k, n in enumerate(per_line) if n], np.int64)
        n = np.array(per_line, np.int64)[used]
        seen, copies = set(), np.zeros(len(used))
        for k, at in enumerate(used.tolist()):
            copies[k] = lines[at] in seen
            seen.add(lines[at])
        repeated = _repeated(_words_as_numbers(raw))
        counts["n_words"].append(int(n.sum()))
        counts["word_chars"].append(len(text) - sum(map(raw.count, (bytes([c]) for c in _SPACE))))
        counts["n_symbols"].append(len(raw) - len(raw.translate(None, b"#*$%&|<>")))
        counts["n_dup_lines"].append(int(copies.sum()))
        counts["n_repeat_words"].append(int(repeated.sum()))
        if len(used):
            data = np.frombuffer(raw + b"\n", np.uint8)
            starts = np.cumsum([0, *[len(line) + 1 for line in lines[:-1]]])
            length = np.diff(np.append(starts, len(data)))[used]
            share = lambda table: np.add.reduceat(table[data].astype(np.int64), starts)[used] / length
            first = np.cumsum(n) - n
            features.append(np.column_stack([
                np.ones(len(n)), 4 * share(_SYMBOLS), 2 * share(_UPPER), 4 * share(_MARKS), 4 * share(_DIGITS), share(_LETTERS),
                np.add.reduceat(repeated.astype(float), first) / n, copies, np.log1p(n) / 4, length / n / 20]))
            sizes.append(n)
            owner.append(np.full(len(n), i))
    return (counts, np.concatenate([np.zeros((0, 10)), *features]), np.concatenate([np.zeros(0, np.int64), *sizes]),
            np.concatenate([np.zeros(0, np.int64), *owner]))


def _words_as_numbers(raw: bytes) -> np.ndarray:
    """A number for each word of a text, the same for equal words only."""
    number: dict[bytes, int] = {}
    return np.array([number.setdefault(w, len(number)) for w in raw.split()], np.uint64)


class LineField:
    """Weights of the features for boilerplate (0) and content (1), and of the transitions."""

    def __init__(self, features: int = 10):
        self.weights, self.moves = np.zeros((features, 2)), np.zeros((2, 2))

    def fit(self, documents: list[np.ndarray], labels: list[np.ndarray], rounds: int = 150, rate: float = 0.1, penalty: float = 1e-3):
        """Raise the likelihood of labelled lines by gradient steps (Adam). Documents weigh the same, as do those that are mostly of one label and of the other."""
        kind = np.array([int(y.mean() >= 0.5) for y in labels])
        weight = 0.5 / np.maximum(np.bincount(kind, minlength=2), 1)[kind] / [len(d) for d in documents]
        cuts = [(i, at) for i, d in enumerate(documents) for at in range(0, len(d), SEQUENCE)]
        sizes, weight = np.array([len(documents[i][at:at + SEQUENCE]) for i, at in cuts]), weight[[i for i, _ in cuts]]
        x, true = np.zeros((len(cuts), sizes.max(), self.weights.shape[0])), np.zeros((len(cuts), sizes.max(), 2))
        for k, (i, at) in enumerate(cuts):
            x[k, :sizes[k]] = documents[i][at:at + SEQUENCE]
            true[k, np.arange(sizes[k]), labels[i][at:at + SEQUENCE]] = 1
        stays = np.einsum("nta,ntb,n->ab", true[:, :-1], true[:, 1:], weight)  # padding has no label
        flat, state = np.concatenate([self.weights.ravel(), self.moves.ravel()]), np.zeros((2, self.weights.size + 4))
        for step in range(1, rounds + 1):
            weights, moves = flat[:-4].reshape(-1, 2), flat[-4:].reshape(2, 2)
            single, expected, _ = marginals(x @ weights, moves, sizes, weight)
            slope = np.tensordot(x * weight[:, None, None], true - single, ((0, 1), (0, 1)))
            up = np.concatenate([slope.ravel(), (stays - expected).ravel()]) - penalty * flat
            state[0] = 0.9 * state[0] + 0.1 * up
            state[1] = 0.99 * state[1] + 0.01 * up ** 2
            flat = flat + rate * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
        self.weights, self.moves = flat[:-4].reshape(-1, 2), flat[-4:].reshape(2, 2)
        return self

    def content(self, features: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Which lines are content; ``owner`` tells the lines of one document from those of the next."""
        return best_path(features @ self.weights, self.moves, np.flatnonzero(np.diff(owner, prepend=-1))) == 1


def train_line_field(docs: DataFrame, labels: DataFrame, most: int = TRAINED_ON) -> LineField | None:
    """Train on the whole texts of at most ``most`` documents of ``labels`` (``doc_id``, ``quality`` 0 or 1), half of each label if there are enough.

    All lines of a document have its label. So that the field learns that both kinds stand side by side,
    each good text comes again with lines of a bad one before or behind it.
    None if there is no document with words for each of the two labels.
    """
    chosen = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    pick = lambda q: chosen.filter(F.col("quality") == q).orderBy(F.xxhash64(F.lit(3), "doc_id"), "doc_id").limit(most // 2)
    # Both sides of the join are bounded by the sample; its ids are few enough to broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(pick(0).union(pick(1))), "doc_id").orderBy("doc_id").collect())
    rows = [r for r in rows if r.text and r.text.strip(_SPACE.decode())]
    if len({r.quality for r in rows}) < 2:
        return None
    _, features, _, owner = measure([r.text for r in rows])
    documents = np.split(features, np.flatnonzero(np.diff(owner)) + 1)
    lines = [np.full(len(d), r.quality) for d, r in zip(documents, rows)]
    bad, draw = [d for d, r in zip(documents, rows) if r.quality == 0], np.random.default_rng(4)
    for good in [d for d, r in zip(documents, rows) if r.quality == 1]:
        other = bad[draw.integers(len(bad))][:max(1, len(good) // 2)]
        parts = [(other, np.zeros(len(other), np.int64)), (good, np.ones(len(good), np.int64))][::draw.choice([-1, 1])]
        documents.append(np.concatenate([p for p, _ in parts]))
        lines.append(np.concatenate([y for _, y in parts]))
    return LineField(features.shape[1]).fit(documents, lines)


def judge_quality(docs: DataFrame, field: LineField | None) -> DataFrame:
    """``docs`` with its word, symbol and repetition counts, ``base_failed``, ``content_share`` and ``kept``.

    A null text counts as empty; a text without words is rejected and has a content share of 0. Without a
    field all lines count as content.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)  # a few weights

    def start():
        def judge(texts: list[str]) -> dict:
            counts, features, sizes, owner = measure(texts)
            content = shared.value.content(features, owner) if shared.value else np.ones(len(sizes), bool)
            words = np.array(counts["n_words"], np.int64)
            share = np.bincount(owner, weights=sizes * content, minlength=len(texts)) / np.maximum(words, 1)
            failed = (words < LEAST_WORDS) | (100 * np.array(counts["n_repeat_words"]) > MOST_REPEATED * words)
            return counts | {"base_failed": failed, "content_share": share, "kept": ~failed & (share >= LEAST_CONTENT)}
        return judge

    return with_text_columns(docs, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                   "base_failed boolean, content_share double, kept boolean", start)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    field = train_line_field(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_quality(docs, field).drop("text")
