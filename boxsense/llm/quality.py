"""Document quality from a conditional random field over lines.

Each line is good or bad. A line's evidence is how it is written (symbols, capitals,
repeated words, separators and so on) and how the lines before and after it are; a
linear chain ties neighbouring labels. Training knows only documents' labels: lines of
bad documents start as bad, and each round keeps those that the field still finds bad,
at least one a document. A document's score comes from the forward-backward
probabilities of its lines, weighted by their lengths.

Null and empty texts are one empty line and get the score that this deserves. Labels
that are null are left out. Fitting reads at most ``SAMPLE`` labelled documents, chosen
by a hash of their ids; scoring reads every line of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 2000
GOOD = 0.3
ROUNDS = 2
STEPS = 80
CHAIN = 16
SYMBOLS = b"|#$%&*!<>{}[]\\^~=_@"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
MARKS = b".,;:!?'\"()-"


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Evidence of each line, with that of its neighbours, and the lines' lengths in bytes."""
    rows, sizes = [], []
    for line in text.encode().split(b"\n"):
        n, words = len(line), line.split()
        count, full = len(words), max(len(line), 1)
        symbols, capitals = n - len(line.translate(None, SYMBOLS)), n - len(line.translate(None, CAPITALS))
        repeated = 1 - len(set(words)) / count if count else 0.0
        rows.append((
            1.0,
            min(6 * symbols / full, 1.0),
            min(2 * capitals / full, 1.0),
            repeated,
            float(repeated > 0.6 and count > 8),
            min(4 * (n - len(line.translate(None, DIGITS))) / full, 1.0),
            min(5 * (n - len(line.translate(None, MARKS))) / full, 1.0),
            min(n / max(count, 1) / 20, 2.0),
            float(n < 20),
            min(count / 200, 1.0),
        ))
        sizes.append(n + 1)
    own = np.array(rows)
    empty = np.zeros((1, own.shape[1]))
    return np.hstack([own, np.vstack([empty, own[:-1]]), np.vstack([own[1:], empty])]), np.array(sizes, float)


@dataclass
class LineField:
    """Weights of the field (bad against good) and the map from the share of bad text to quality."""

    weights: np.ndarray
    links: np.ndarray
    slope: float = -8.0
    level: float = 2.0

    def bad_lines(self, features: np.ndarray) -> np.ndarray:
        """Forward-backward probability that each line is bad."""
        up = np.exp(np.clip(features @ self.weights, -30, 30)).tolist()
        (gg, gb), (bg, bb) = np.exp(self.links).tolist()
        ahead, good, bad = [], 1.0, up[0]
        for i, e in enumerate(up):
            if i:
                good, bad = good * gg + bad * bg, (good * gb + bad * bb) * e
            total = good + bad
            good, bad = good / total, bad / total
            ahead.append((good, bad))
        out, good, bad = [0.0] * len(up), 1.0, 1.0
        for i in range(len(up) - 1, -1, -1):
            g, b = ahead[i][0] * good, ahead[i][1] * bad
            out[i] = b / (g + b)
            good, bad = gg * good + gb * up[i] * bad, bg * good + bb * up[i] * bad
            total = good + bad
            good, bad = good / total, bad / total
        return np.array(out)

    def evidence(self, text: str) -> float:
        """Length-weighted share of bad lines, on a scale where small shares still tell."""
        features, sizes = line_features(text)
        return float(np.sqrt(self.bad_lines(features) @ sizes / sizes.sum()))

    def score(self, text: str) -> float:
        """Quality of a text from 0 to 1."""
        return float(1 / (1 + np.exp(-(self.level + self.slope * self.evidence(text)))))


def _expected(x: np.ndarray, mask: np.ndarray, weights: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of bad lines and expected counts of neighbouring labels, for padded chains."""
    n, steps = mask.shape
    emit = np.ones((n, steps, 2))
    emit[:, :, 1] = np.exp(np.clip(x @ weights, -30, 30))
    move = np.exp(links)
    ahead, back = np.empty((n, steps, 2)), np.ones((n, steps, 2))
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, steps):
        a = ahead[:, t - 1] @ move * emit[:, t]
        ahead[:, t] = np.where(mask[:, t, None], a / a.sum(1, keepdims=True), ahead[:, t - 1])
    for t in range(steps - 2, -1, -1):
        b = (emit[:, t + 1] * back[:, t + 1]) @ move.T
        back[:, t] = np.where(mask[:, t + 1, None], b / b.sum(1, keepdims=True), 1.0)
    both = ahead * back
    both /= both.sum(2, keepdims=True)
    pair = ahead[:, :-1, :, None] * move * (emit[:, 1:] * back[:, 1:])[:, :, None, :]
    pair /= pair.sum((2, 3), keepdims=True)
    return both[:, :, 1] * mask, (pair * mask[:, 1:, None, None]).sum((0, 1))


def fit_field(docs: list[tuple[np.ndarray, np.ndarray, int]]) -> LineField:
    """Fits the field to (line features, line lengths, label) of documents; label 1 is good."""
    width = docs[0][0].shape[1] if docs else line_features("")[0].shape[1]
    field = LineField(np.zeros(width), np.zeros((2, 2)))
    if len({label for _, _, label in docs}) < 2:
        return field
    guess = [np.full(len(f), 1.0 - label) for f, _, label in docs]
    chains = [(d, at) for d, (f, _, _) in enumerate(docs) for at in range(0, len(f), CHAIN)]
    x = np.zeros((len(chains), CHAIN, width))
    mask = np.zeros((len(chains), CHAIN), bool)
    for row, (d, at) in enumerate(chains):
        part = docs[d][0][at : at + CHAIN]
        x[row, : len(part)], mask[row, : len(part)] = part, True
    lines = mask.sum()
    for _ in range(ROUNDS):
        y = np.zeros(mask.shape)
        for row, (d, at) in enumerate(chains):
            part = guess[d][at : at + CHAIN]
            y[row, : len(part)] = part
        both = np.stack([1 - y, y], 2)
        seen = np.einsum("nti,ntj,nt->ij", both[:, :-1], both[:, 1:], mask[:, 1:].astype(float))
        params = np.concatenate([field.weights, field.links.ravel()])
        speed, power = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, STEPS + 1):
            bad, pairs = _expected(x, mask, params[:width], params[width:].reshape(2, 2))
            grad = np.concatenate([np.einsum("nt,ntd->d", y - bad, x), (seen - pairs).ravel()]) / lines - 1e-4 * params
            speed, power = 0.9 * speed + 0.1 * grad, 0.99 * power + 0.01 * grad**2
            params = params + 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
        field = LineField(params[:width], params[width:].reshape(2, 2))
        for d, (features, _, label) in enumerate(docs):
            if not label:
                bad = field.bad_lines(features)
                guess[d] = ((bad > 0.5) | (bad == bad.max())).astype(float)
    share = np.array([np.sqrt(field.bad_lines(f) @ s / s.sum()) for f, s, _ in docs])
    good = np.array([label for _, _, label in docs], float)
    design, beta = np.stack([np.ones_like(share), share], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(curve, design.T @ (good - p) - 1e-3 * beta)
    field.level, field.slope = float(beta[0]), float(beta[1])
    return field


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = SAMPLE) -> LineField:
    """Fits a field to at most ``most`` labelled documents; only their line features reach the Spark driver."""
    chosen = labels.where(F.col(label_col).isNotNull()).select(id_col, label_col).orderBy(F.xxhash64(id_col), id_col).limit(most)
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(label_col, text_col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int32()), pa.array([f.tobytes() for f, _ in found], pa.binary()), pa.array([s.tobytes() for _, s in found], pa.binary())],
                names=["label", "features", "sizes"],
            )

    width = line_features("")[0].shape[1]
    found = rows.mapInArrow(read, "label int, features binary, sizes binary").toArrow().to_pylist()
    found.sort(key=lambda r: (r["label"], r["features"]))
    return fit_field([(np.frombuffer(r["features"]).reshape(-1, width), np.frombuffer(r["sizes"]), r["label"]) for r in found])


def quality_score(field: LineField) -> Column:
    """A column function from text to quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([field.score(t.as_py() or "") for t in texts], pa.float64())

    return score
