"""Secret scan: fixed patterns, and a character network for what they miss.

Three patterns find passwords that are assigned to a name, access keys and
long hexadecimal strings.  Every other unbroken run of ``LEAST`` or more
key-like characters with letters and digits is a candidate: a small
convolutional network reads it together with the characters on both sides of
it and decides.

Corpora have no marked secrets to learn from.  So the network is trained on
keys of many forms that are made up and set into the corpus' own texts, and
against what only looks like them: harmless ids, paths and hashes set in the
same way, and the long runs that the texts hold already.  A part of these is
kept aside to turn the network's output into probabilities and to choose a
threshold that finds the wanted share of the secrets.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "network")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
DIGIT = re.compile(r"[0-9]")
KEY_LIKE = re.compile(r"[A-Za-z0-9+/_=.-]*")
KEY_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=.-")
LETTERS = re.compile(r"[A-Za-z]")

BEFORE, VIEW, AFTER, LEAST = 16, 32, 16, 12
SAMPLE_DOCUMENTS = 20_000
SAMPLE_FINDINGS = 4000

# What made-up keys and harmless strings consist of: fixed text, and random characters of a set with their least and greatest number.
DIGITS, SMALL, LARGE, HEXES = string.digits, string.ascii_lowercase, string.ascii_uppercase, "0123456789abcdef"
ANY, URL_SAFE = string.ascii_letters + DIGITS, string.ascii_letters + DIGITS + "-_"
Form = Sequence[str | tuple[str, int, int]]
SECRET_FORMS: dict[str, Form] = {
    "random": [(ANY, 20, 48)],
    "base64": [(ANY + "+/", 39, 63), "="],
    "prefixed": [(SMALL, 2, 4), "_", (ANY, 24, 40)],
    "service": [(SMALL, 2, 3), "_live_", (ANY, 20, 32)],
    "dashed": [(SMALL, 3, 4), "-", (DIGITS, 10, 12), "-", (ANY, 20, 28)],
    "signed": ["eyJ", (URL_SAFE, 20, 40), ".eyJ", (URL_SAFE, 30, 60), ".", (URL_SAFE, 30, 43)],
    "capitals": [(LARGE + DIGITS, 20, 40)],
}
HARMLESS_FORMS: dict[str, Form] = {
    "uuid": [(HEXES, 8, 8), "-", (HEXES, 4, 4), "-", (HEXES, 4, 4), "-", (HEXES, 4, 4), "-", (HEXES, 12, 12)],
    "short hash": [(HEXES, 12, 23)],
    "order": [(LARGE, 2, 4), "-", (DIGITS, 4, 4), "-", (DIGITS, 5, 9)],
    "time": ["20", (DIGITS, 2, 2), "-0", (DIGITS, 1, 1), "-1", (DIGITS, 1, 1), "T1", (DIGITS, 1, 1)],
    "path": ["/", (SMALL, 3, 8), "/", (SMALL, 3, 9), (DIGITS, 1, 2), "/", (SMALL, 4, 10), ".", (SMALL, 2, 4)],
    "file": [(LARGE, 3, 3), "_", (DIGITS, 8, 8), "_", (DIGITS, 6, 6), ".", (SMALL, 3, 4)],
    "name": [(SMALL, 3, 9), "_", (SMALL, 3, 9), "_", (SMALL, 3, 9), (DIGITS, 1, 3)],
    "version": [(SMALL, 4, 9), "-", (DIGITS, 1, 2), ".", (DIGITS, 1, 2), ".", (DIGITS, 1, 2), "-", (SMALL, 3, 6)],
}
SURROUNDINGS = (" {} ", " {}, ", " {}.\n", '"{}"', " '{}' ", ": {}\n", " ({}) ", " Bearer {}\n", "\n{}\n")

Span = tuple[int, int, int]  # start, position in KINDS, end


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, leftmost and without overlap within a kind."""
    small = text.lower()
    found = []
    if any(name in small for name in NAMES):
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Runs of ``LEAST`` or more key-like characters with a letter and a digit that overlap no known span."""
    found, at = [], 0
    while digit := DIGIT.search(text, at):
        start = digit.start()
        while start > at and text[start - 1] in KEY_CHARS:
            start -= 1
        at = KEY_LIKE.match(text, digit.start()).end()
        if at - start >= LEAST and LETTERS.search(text, start, at):
            found.append((start, at))
    apart, reach, n = [], 0, 0
    for start, end in found:
        while n < len(known) and known[n][0] < end:
            reach = max(reach, known[n][2])
            n += 1
        if reach <= start:
            apart.append((start, end))
    return apart


def views(text: str, start: int, end: int) -> list[str]:
    """The candidate with what stands on both sides; a long one is seen in several views, to its end."""
    return [
        text[max(0, at - BEFORE) : at].rjust(BEFORE)
        + text[at : min(end, at + VIEW)].ljust(VIEW, "\n")
        + text[min(end, at + VIEW) : min(end, at + VIEW) + AFTER].ljust(AFTER)
        for at in range(start, end, VIEW)
    ]


@dataclass
class Network:
    """Characters to vectors, one convolution, the maximum over all positions, one output."""

    letters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0  # nothing passes before training
    width: int = field(default=5)

    @staticmethod
    def fresh(rng: np.random.Generator, size: int = 12, filters: int = 24, width: int = 5) -> Network:
        first = rng.normal(0, 1 / np.sqrt(width * size), (width * size, filters))
        last = rng.normal(0, 1 / np.sqrt(filters), filters)
        return Network(rng.normal(0, 0.5, (192, size)), first, np.zeros(filters), np.append(last, 0.0), width=width)

    @staticmethod
    def codes(texts: list[str]) -> np.ndarray:
        """Printable ASCII of a candidate as 1 to 95, everything else as 0, and 96 more for what stands beside the candidate."""
        x = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), "<u4").astype(np.int64) - 31
        x = np.where((x > 0) & (x < 96), x, 0).reshape(len(texts), BEFORE + VIEW + AFTER)
        x[:, :BEFORE] += 96
        x[:, BEFORE + VIEW :] += 96
        return x

    def _hidden(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen = np.lib.stride_tricks.sliding_window_view(codes, self.width, axis=1)
        patches = self.letters[seen].reshape(*seen.shape[:2], -1)
        each = patches @ self.filters + self.bias
        return seen, patches, each

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [codes[i : i + 2048] for i in range(0, len(codes), 2048)]
        return np.concatenate([np.maximum(self._hidden(p)[2].max(1), 0) @ self.out[:-1] + self.out[-1] for p in parts] or [np.zeros(0)])

    def probability(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(self.codes(texts)) + self.shift, -30, 30)))

    def gradients(self, codes: np.ndarray, secret: np.ndarray) -> list[np.ndarray]:
        """Of the logistic loss, for ``letters``, ``filters``, ``bias`` and ``out``."""
        seen, patches, each = self._hidden(codes)
        top = each.argmax(1)
        high = np.take_along_axis(each, top[:, None], 1)[:, 0]
        hidden = np.maximum(high, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ self.out[:-1] + self.out[-1], -30, 30))) - secret) / len(codes)
        back = error[:, None] * self.out[:-1] * (high > 0)
        row = np.arange(len(codes))[:, None]
        letters = np.zeros_like(self.letters)
        spread = (back[:, :, None] * self.filters.T).reshape(*top.shape, self.width, -1)
        np.add.at(letters, seen[row, top], spread)
        filters = np.einsum("nf,nfk->kf", back, patches[row, top])
        return [letters, filters, back.sum(0), np.append(error @ hidden, error.sum())]


def train(texts: list[str], secret: np.ndarray, recall: float = 0.98, rounds: int = 600, seed: int = 0) -> Network:
    """Fit on views labelled as secret (1) or not (0); a fifth of them sets probabilities and threshold.

    With too few of either kind the network stays untrained and adds nothing.
    """
    rng = np.random.default_rng(seed)
    net = Network.fresh(rng)
    secret = np.asarray(secret, float)
    if min(secret.sum(), (1 - secret).sum()) < 20:
        return net
    codes = net.codes(texts)
    aside = np.zeros(len(codes), bool)
    for kind in (0, 1):
        own = rng.permutation(np.flatnonzero(secret == kind))
        aside[own[: max(4, len(own) // 5)]] = True
    pools = [np.flatnonzero(~aside & (secret == kind)) for kind in (0, 1)]
    weights = [net.letters, net.filters, net.bias, net.out]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, rounds + 1):
        batch = np.concatenate([rng.choice(pool, 64) for pool in pools])
        for w, g, m, s in zip(weights, net.gradients(codes[batch], secret[batch]), mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    z, y = net.logits(codes[aside]), secret[aside]
    a, b = 1.0, 0.0
    for _ in range(200):
        error = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30))) - y
        a, b = a - 0.05 * ((error * z).mean() + 0.01 * (a - 1)), b - 0.05 * error.mean()
    net.slope, net.shift = float(a), float(b)
    # As low as it can be without letting in more of what is harmless.
    found = np.sort(z[y == 1])
    least = found[int((1 - recall) * len(found))]
    below = z[(y == 0) & (z < least)]
    middle = (least + below.max()) / 2 if len(below) else least
    net.threshold = float(1 / (1 + np.exp(-np.clip(a * middle + b, -30, 30))))
    return net


def find_spans(text: str | None, net: Network) -> list[Span]:
    """All spans of a text in order: those of the patterns, and the candidates that the network accepts."""
    text = text or ""
    known = pattern_spans(text)
    others = candidates(text, known)
    if not others:
        return known
    seen = [views(text, a, b) for a, b in others]
    scores = iter(net.probability([v for own in seen for v in own]))
    best = [max(next(scores) for _ in own) for own in seen]
    return sorted(known + [(a, 3, b) for (a, b), p in zip(others, best, strict=True) if p >= net.threshold])


def made_up(form: Form, rng: np.random.Generator) -> str:
    """A random string of a form."""
    return "".join(p if isinstance(p, str) else "".join(rng.choice(list(p[0]), rng.integers(p[1], p[2] + 1))) for p in form)


def planted(text: str, forms: Sequence[Form], rng: np.random.Generator) -> list[str]:
    """The views of a random string of one of the forms, set between two words of the text."""
    value = made_up(forms[rng.integers(len(forms))], rng)
    at = text.find(" ", rng.integers(len(text) + 1))
    before, after = SURROUNDINGS[rng.integers(len(SURROUNDINGS))].split("{}")
    left = text[max(0, at - 2 * BEFORE) : max(0, at)] + before
    around = left + value + after + text[max(0, at) : max(0, at) + 2 * AFTER]
    inside = [(a, b) for a, b in candidates(around, pattern_spans(around)) if a < len(left) + len(value) and len(left) < b]
    return [view for a, b in inside for view in views(around, a, b)[:1]]


FOUND, HARMLESS, SECRET = range(3)


def examples(text: str | None, secret_forms: Sequence[Form] = tuple(SECRET_FORMS.values())) -> list[tuple[str, int]]:
    """Views for training from one text: a secret and a harmless string set into it, and the long runs that it holds.

    Both are drawn by a checksum of the text, so that they are the same on every run.
    """
    text = text or ""
    rng = np.random.default_rng(zlib.crc32(text.encode("utf-8", "replace")))
    found = [(view, FOUND) for a, b in candidates(text, pattern_spans(text)) for view in views(text, a, b)[:1]]
    found += [(view, HARMLESS) for view in planted(text, tuple(HARMLESS_FORMS.values()), rng)]
    return found + [(view, SECRET) for view in planted(text, secret_forms, rng)]


def learn(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, findings: int = SAMPLE_FINDINGS) -> Network:
    """Train on the examples of ``documents`` documents, ``findings`` views of each kind at most."""
    drawn = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left_semi")

    @F.pandas_udf("array<struct<view: string, kind: int>>")
    def seen(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda t: [{"view": v, "kind": k} for v, k in examples(t)], na_action=None)

    every = texts.select(F.explode(seen("text")).alias("f")).select("f.*").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("view"), "view"))
    sample = every.withColumn("place", place).filter(F.col("place") <= findings).toPandas().sort_values(["kind", "place"])
    return train(sample["view"].tolist(), (sample["kind"] == SECRET).to_numpy())


def secret_spans(text: Column | str, net: Network) -> Column:
    """An array of ``(start, end, kind)`` in order for each whole text, in code points, the end exclusive."""

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: [{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in find_spans(t, net)], na_action=None)

    return spans(text)
