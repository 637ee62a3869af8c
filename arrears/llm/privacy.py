"""Find personal data in texts: patterns first, then a character model.

Patterns find mail addresses, IP addresses, card and phone numbers. They miss
what stands next to other digits or signs, because a match that fails its check is not
tried again, and what people write so that programs do not find it: "jo at example dot com",
"10[.]0[.]0[.]1", a phone number without its plus. A bidirectional LSTM reads the characters around, a conditional
random field on top decodes them to spans, and spans that pass the same checks
once they are written plainly are added. It is trained in numpy on the spans that the patterns find, on
the same spans rewritten in such ways, and with other numbers put next to them.

Every kind of personal data here holds a digit, an @, "dot" or a bracketed "at". Windows are laid over
all such places of a text with their surroundings, half overlapping; text without them
is not decoded. Spans from all windows of a text are then
reconciled: of those that overlap, the set with the highest total weight stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.crf import best_path, marginals
from arrears.llm.tables import with_text_columns

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96
HIDDEN = 16
#: Documents with a digit or @ that the model is trained on, chosen by a hash of their id.
TRAINED_ON = 400
#: Windows and gradient steps of the training.
TRAINED_WINDOWS, STEPS = 1500, 300

_NAME_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]+").match
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+").match


def _emails(text: str) -> Iterator[_Span]:
    """Leftmost addresses that do not overlap. Each @ is read to both sides, so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        name, domain = _NAME_BACKWARDS(text[free:at][::-1]), _DOMAIN(text, at)
        free = at + 1
        if name and domain:
            yield _Span(text, at - name.end(), domain.end())
            free = domain.end()
        at = text.find("@", free)


class _Span:
    """Start, end and text of a match."""

    def __init__(self, text: str, start: int, end: int):
        self.start, self.end, self._text = lambda: start, lambda: end, text[start:end]

    def __getitem__(self, group: int) -> str:
        return self._text


_PATTERNS = {
    "email": _emails,
    # A match never starts inside a number.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)").finditer,
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+").finditer,
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]").finditer}
_FULL = {"email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+").fullmatch,
         "ip": re.compile(r"[0-9]{1,3}(\.[0-9]{1,3}){3}").fullmatch,
         "card": re.compile(r"[0-9]([\x20.-]?[0-9])+").fullmatch,
         "phone": re.compile(r"\+?[(0-9][\x20().0-9-]+[0-9]").fullmatch}
_TELLING = re.compile(r"[0-9@]|\b[Dd][Oo][Tt]\b|[\[({][Aa][Tt][\])}]").finditer
_AT = re.compile(r"\x20*(?:@|[\[({]at[\])}]|\bat\b)\x20*", re.I)
_DOT = re.compile(r"\x20*(?:[\[({](?:\.|dot)[\])}]|\.|\bdot\b)\x20*", re.I)


def plainly(kind: str, span: str) -> str:
    """A span without disguise: "jo (at) example dot com" is jo@example.com."""
    if kind in ("email", "ip"):
        span = _DOT.sub(".", span)
    return _AT.sub("@", span) if kind == "email" else span


def disguised(text: str, spans: list[tuple[int, int, int]], draw: np.random.Generator) -> tuple[str, list[tuple[int, int, int]]]:
    """A text with its spans written in ways that the patterns miss, and where they are now."""
    out, found, at = "", [], 0
    for start, kind, end in spans:
        words = text[start:end]
        if KINDS[kind] in ("email", "ip"):
            dot = str(draw.choice([" dot ", "[.]", " . ", "(dot)", " [dot] "] if kind == 0 else ["[.]", " . ", "(.)"]))
            words = words.replace(".", dot) if kind else re.sub(r"\.(?=[^@]*$)", lambda _: dot, words)
            words = words.replace("@", str(draw.choice([" at ", "(at)", " [at] ", " @ "])))
        elif KINDS[kind] == "card":
            digits = re.sub("[^0-9]", "", words)
            words = str(draw.choice([".", "-", " "])).join(digits[i:i + 4] for i in range(0, len(digits), 4))
        else:
            words = words.lstrip("+")
        out += text[at:start] + words
        found.append((len(out) - len(words), kind, len(out)))
        at = end
    return out + text[at:], found


def valid(kind: str, span: str) -> bool:
    digits = [int(c) for c in span if "0" <= c <= "9"]
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in span.split("."))
    if kind == "card":
        odd = sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])
        return 14 <= len(digits) <= 19 and odd % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def by_pattern(text: str) -> list[tuple[int, int, int]]:
    """``start``, number of the kind and ``end`` of all matches that pass their check, sorted."""
    if not re.search(r"[0-9@]", text):
        return []
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) if kind != "email" or "@" in text
                  for m in _PATTERNS[kind](text) if valid(kind, m[0]))


def _characters(texts: list[str]) -> np.ndarray:
    """A class for each character, padded with 0: digits, letters and signs of ASCII, white space, others."""
    out = np.zeros((len(texts), WINDOW), np.int64)
    for i, text in enumerate(texts):
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        out[i, :len(code)] = np.where(code < 128, np.where(code < 33, 32, code), 127)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class CharacterModel:
    """LSTMs in both directions, a score for each label, and transitions. Labels: outside, then begin and inside of each kind."""

    LABELS = 1 + 2 * len(KINDS)

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed).normal
        self.weights = {f"{way}{part}": draw(0, scale, shape) for way in ("forward", "backward")
                        for part, scale, shape in (("_in", 0.3, (128, 4 * HIDDEN)), ("_own", 0.25, (HIDDEN, 4 * HIDDEN)))}
        self.weights |= {"out": draw(0, 0.2, (2 * HIDDEN, self.LABELS)), "base": np.zeros(self.LABELS),
                         "moves": np.zeros((self.LABELS, self.LABELS))}

    def _read(self, way: str, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        table, own = self.weights[way + "_in"], self.weights[way + "_own"]
        h = c = np.zeros((len(x), HIDDEN))
        states = np.zeros((*x.shape, HIDDEN))
        for t in range(x.shape[1]) if way == "forward" else range(x.shape[1] - 1, -1, -1):
            z = table[x[:, t]] + h @ own
            gates = _sigmoid(z[:, :3 * HIDDEN])
            new = np.tanh(z[:, 3 * HIDDEN:])
            before, c = c, gates[:, HIDDEN:2 * HIDDEN] * c + gates[:, :HIDDEN] * new
            if keep is not None:
                keep.append((t, h, before, c, gates, new))
            h = gates[:, 2 * HIDDEN:] * np.tanh(c)
            states[:, t] = h
        return states

    def scores(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        both = [self._read(way, x, None if keep is None else keep.setdefault(way, [])) for way in ("forward", "backward")]
        states = np.concatenate(both, 2)
        if keep is not None:
            keep["states"] = states
        return states @ self.weights["out"] + self.weights["base"]

    def slopes(self, x: np.ndarray, labels: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log likelihood of ``labels``, by backpropagation through time."""
        keep: dict = {}
        scores, n = self.scores(x, keep), len(x)
        single, expected, _ = marginals(scores, self.weights["moves"], sizes)
        on = np.arange(x.shape[1]) < sizes[:, None]
        error = (np.eye(self.LABELS)[labels] * on[..., None] - single) / n
        seen = np.zeros_like(expected)
        np.add.at(seen, (labels[:, :-1][on[:, 1:]], labels[:, 1:][on[:, 1:]]), 1)
        out = {"out": np.einsum("nth,ntl->hl", keep["states"], error), "base": error.sum((0, 1)), "moves": (seen - expected) / n}
        to_states = error @ self.weights["out"].T
        for k, way in enumerate(("forward", "backward")):
            own, table = self.weights[way + "_own"], np.zeros((128, 4 * HIDDEN))
            slope, dh, dc = np.zeros_like(own), 0.0, 0.0
            for t, h, before, c, gates, new in reversed(keep[way]):
                i, f, o = np.split(gates, 3, 1)
                dh = dh + to_states[:, t, k * HIDDEN:(k + 1) * HIDDEN]
                dc = dc + dh * o * (1 - np.tanh(c) ** 2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f),
                                     dh * np.tanh(c) * o * (1 - o), dc * i * (1 - new ** 2)], 1)
                slope += h.T @ dz
                np.add.at(table, x[:, t], dz)
                dh, dc = dz @ own.T, dc * f
            out |= {way + "_own": slope, way + "_in": table}
        return out

    def fit(self, texts: list[str], spans: list[list[tuple[int, int, int]]], steps: int = STEPS, batch: int = 64) -> CharacterModel:
        """Train on windows with labelled spans (start, kind, end) by gradient steps (Adam)."""
        x, sizes = _characters(texts), np.array([len(t) for t in texts])
        labels = np.zeros(x.shape, np.int64)
        for i, found in enumerate(spans):
            for start, kind, end in found:
                labels[i, start:end] = 2 + 2 * kind
                labels[i, start] = 1 + 2 * kind
        choose = np.random.default_rng(2)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            some = choose.integers(0, len(x), batch)
            for k, up in self.slopes(x[some], labels[some], sizes[some]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * up
                square[k] = 0.99 * square[k] + 0.01 * up ** 2
                self.weights[k] += 0.02 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        return self

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Decoded spans of each window."""
        if not texts:
            return []
        x, sizes = _characters(texts), np.array([len(t) for t in texts])
        flat = self.scores(x)[np.arange(WINDOW) < sizes[:, None]]
        starts = np.cumsum(sizes) - sizes
        path = best_path(flat, self.weights["moves"], starts)
        out = []
        for start, size in zip(starts, sizes):
            own, found = path[start:start + size], []
            for at in np.flatnonzero((own > 0) & (own % 2 == 1)).tolist():
                inside, end = own[at] + 1, at + 1
                while end < size and own[end] == inside:
                    end += 1
                found.append((at, int(own[at] - 1) // 2, end))
            out.append(found)
        return out


def windows(text: str) -> list[int]:
    """Starts of half overlapping windows that cover every place that may belong to a span, with what surrounds it."""
    half, cells = WINDOW // 2, set()
    for m in _TELLING(text):
        cells |= {m.start() // half - 1, m.start() // half}
    return sorted(max(0, c * half) for c in cells if c >= 0 or len(cells) == 1)


def reconcile(spans: dict[tuple[int, int, int], float]) -> list[tuple[int, int, int]]:
    """Of weighted spans, those that do not overlap and weigh most together."""
    ordered = sorted(spans, key=lambda s: s[2])
    ends, best = [0], [(0.0, None, 0)]
    for span in ordered:
        before = int(np.searchsorted(ends, span[0], side="right")) - 1
        total = best[before][0] + spans[span]
        best.append((total, span, before) if total > best[-1][0] else (best[-1][0], None, len(best) - 1))
        ends.append(span[2])
    out, at = [], len(best) - 1
    while at:
        _, span, at = best[at]
        out += [span] if span else []
    return out[::-1]


def find_personal_data(texts: list[str], model: CharacterModel | None) -> list[tuple[list, list]]:
    """For each text the spans that patterns find, and these with what the model adds."""
    base = [by_pattern(t) for t in texts]
    if model is None:
        return [(b, b) for b in base]
    places = [(i, start) for i, t in enumerate(texts) for start in windows(t)]
    weights: list[dict] = [{} for _ in texts]
    for a in range(0, len(places), 4096):
        part = places[a:a + 4096]
        for (i, at), found in zip(part, model.spans([texts[i][at:at + WINDOW] for i, at in part])):
            for start, kind, end in found:
                cut = (start == 0 and at > 0) or (end == WINDOW and at + WINDOW < len(texts[i]))
                span, words = (at + start, kind, at + end), plainly(KINDS[kind], texts[i][at + start:at + end])
                if not cut and _FULL[KINDS[kind]](words) and valid(KINDS[kind], words):
                    weights[i][span] = weights[i].get(span, 0) + end - start
    out = []
    for known, new in zip(base, weights):
        free = {s: w for s, w in new.items() if all(s[2] <= a or s[0] >= b for a, _, b in known)} if new else {}
        out.append((known, sorted(known + reconcile(free)) if free else known))
    return out


def _examples(text: str) -> list[str]:
    """Windows of a text to learn from: around each span, with changed surroundings, and others that hold a digit or @."""
    draw, texts = np.random.default_rng(len(text)), []
    for start, _, end in by_pattern(text):
        left = max(0, start - int(draw.integers(0, 20)))
        near = str(draw.integers(1, 2000))  # a number that has nothing to do with the span
        texts += [text[left:left + WINDOW], f"{text[left:start]}{text[start:end]}{text[end:end + 20]}"[:WINDOW],
                  f"{text[max(0, start - 9):start]}{near} , {text[start:end]} ; {near} {text[end:end + 9]}"[:WINDOW]]
    return texts + [text[at:at + WINDOW] for at in windows(text)]


def train_character_model(docs: DataFrame, most: int = TRAINED_ON) -> CharacterModel | None:
    """Train on ``TRAINED_WINDOWS`` windows of at most ``most`` documents, with the spans that patterns find in them, as they are and disguised. None if they hold no span."""
    ids = (docs.filter(F.col("text").rlike("[0-9@]") & F.col("doc_id").isNotNull()).select("doc_id")
           .orderBy(F.xxhash64(F.lit(7), "doc_id"), "doc_id").limit(most))
    chosen = docs.select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id")
    start = lambda: lambda texts: {"examples": [_examples(t) for t in texts]}
    texts = [r.example for r in with_text_columns(chosen, "examples array<string>", start).select(F.explode("examples").alias("example"))
             .orderBy(F.xxhash64(F.lit(3), "example"), "example").limit(TRAINED_WINDOWS).collect()]
    spans = [by_pattern(t) for t in texts]
    if not any(spans):
        return None
    draw = np.random.default_rng(5)
    rewritten = [disguised(t, s, draw) for t, s in zip(texts, spans) if s]
    whole = [(t, s) for t, s in rewritten if len(t) <= WINDOW]
    return CharacterModel().fit(texts + [t for t, _ in whole], spans + [s for _, s in whole])


def mark_personal_data(docs: DataFrame, model: CharacterModel | None) -> DataFrame:
    """``docs`` with ``base`` and ``found``: spans as text, kind:start:end and comma-joined, that
    patterns find, and all. Offsets are in code points, end exclusive. A null or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed size
    listed = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)

    def start():
        def mark(texts: list[str]) -> dict:
            found = find_personal_data(texts, shared.value)
            return {"base": [listed(b) for b, _ in found], "found": [listed(f) for _, f in found]}
        return mark

    return with_text_columns(docs, "base string, found string", start)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return mark_personal_data(docs, train_character_model(docs)).select(
        "doc_id", *[F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), F.col("found").alias("spans"))
