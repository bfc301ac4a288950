"""Personal data in texts: fixed forms, and spans that weakly supervised labelers agree on.

Emails, IP addresses, payment cards and international phone numbers have fixed forms
and always count. Other candidates are numbers, in groups or unbroken, identifiers of
letters and digits, and spelled-out addresses. A handful of labelers vote on each: forms (regular expressions), a gazetteer of words that
announce personal data, and the surrounding text. Expectation-maximisation over the
counts of vote patterns estimates how reliable each labeler is, and its verdicts train a
logistic classifier on what the candidates look like, which decides about each span.

Votes and looks take few values, so the corpus sends one small table of counts to the
Spark driver whatever its size. Null and empty texts have no spans. Positions are code
points, the end exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order of their names in results; the last is what the classifier adds.
KINDS = ("email", "ip", "card", "phone", "personal")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Candidates beyond the fixed forms: account numbers as banks print them, identifiers of letters and
# digits, numbers in groups or unbroken, and addresses with words for signs.
BANK = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
LETTERED = r"[A-Z]{1,3}[0-9][A-Z0-9]{4,12}"
GROUPED = r"\(?[0-9]{2,}+\)?(?:[\x20./-]{1,2}\(?[0-9]{2,}+\)?){0,5}"
NUMBER = re.compile(rf"(?<![\w.,+-])(?:{BANK}(?![\w-])|{LETTERED}(?![\w-])|{GROUPED}(?![\w-]))")
FEWEST_DIGITS = 7
SPELLED = re.compile(r"(?<!\w)[\w.+-]{2,40}\x20?[\[(]at[\])]\x20?[\w-]{2,40}\x20?(?:\.|[\[(]dot[\])])\x20?[a-z]{2,10}(?:\.[a-z]{2,10}){0,2}(?!\w)", re.I)

# Words that announce numbers to dial, words that announce other personal data, and words that announce other numbers, in four languages.
DIALS = {"phone", "tel", "telephone", "mobile", "cell", "call", "fax", "contact", "telefon", "handy", "appel", "portable", "móvil", "teléfono"}
ANNOUNCES = DIALS | {"ssn", "passport", "account", "iban", "card", "email", "mail", "born", "konto", "ausweis", "compte", "courriel", "correo", "cuenta"}
COUNTS = {"page", "pages", "chapter", "section", "version", "figure", "table", "isbn", "vol", "no", "total", "price", "sum", "seite", "kapitel", "preis", "prix", "chapitre", "página", "precio", "usd", "eur", "in", "on", "since"}
DATE = re.compile(r"(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)?[0-9]{2}")
DIALLED = re.compile(r"\(?0?[0-9]{2,4}\)?[\x20./-]{1,2}[0-9]{3,4}[\x20./-]?[0-9]{3,4}")
NUMBERED = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
LABELERS = 8


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place, end) of the fixed forms, in order."""
    out, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            out.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    out += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def checks_out(account: str) -> bool:
    """Whether a bank account number's check digits are right."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def candidates(text: str, fixed: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, tuple[int, ...], tuple[int, ...]]]:
    """(start, end, votes, looks) of further spans outside the fixed ones; votes are 1 for, 0 against, -1 abstaining."""
    starts, reach = [a for a, _, _ in fixed], list(accumulate((b for _, _, b in fixed), max))
    for m in [*NUMBER.finditer(text), *(SPELLED.finditer(text) if "at" in text and ("[" in text or "(" in text) else ())]:
        start, end, found = m.start(), m.end(), m[0]
        if (i := bisect_left(starts, end)) and reach[i - 1] > start:
            continue
        digits, groups, spelled = sum(c.isdigit() for c in found), len(re.findall("[0-9]+", found)), "at" in found.lower() and not found[0].isdigit()
        lettered = not spelled and "A" <= found[0] <= "Z"
        bare = not spelled and (lettered or groups == 1)
        if bare and not lettered and digits < FEWEST_DIGITS:
            continue
        before = set(re.findall(r"[^\W\d_]+", text[max(0, start - 24) : start].lower())[-2:])
        announced, counted = bool(ANNOUNCES & before), bool(COUNTS & before)
        fits = announced and (spelled or digits >= FEWEST_DIGITS - 2 if not DIALS & before else not lettered and FEWEST_DIGITS <= digits <= 15)
        dated = bool(DATE.fullmatch(found))
        checked = lettered and len(account := found.replace(" ", "")) >= 15 and checks_out(account)
        dialled = not bare and not dated and bool(DIALLED.fullmatch(found))
        votes = (
            1 if spelled or checked or dialled else -1,
            1 if spelled or checked or NUMBERED.fullmatch(found) else -1,
            0 if dated else -1,
            1 if announced else -1,
            0 if counted else -1,
            -1 if spelled or bare else 1 if 9 <= digits <= 16 else 0,
            1 if fits else 0 if bare and not checked else -1,
            0 if bare and not announced and not checked else -1,
        )
        looks = (min(digits, 16), min(groups, 6), int("(" in found), int("-" in found), int("/" in found or "." in found), int(counted), int(dated), int(spelled), int(bare), int(announced), int(dialled), int(fits), int(checked))
        yield start, end, votes, looks


LOOK_SIZES = (17, 7, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2)
# What the classifier holds true until the corpus says otherwise, as the weight of a look that is 1.
BELIEFS = np.zeros(1 + sum(LOOK_SIZES))
BELIEFS[0] = -1.0
BELIEFS[-11], BELIEFS[-5], BELIEFS[-3], BELIEFS[-1] = 5.0, 3.0, 5.0, 5.0  # spelled out, dialled, announced and fitting, right check digits


def one_hot(looks: np.ndarray) -> np.ndarray:
    """Looks as indicator columns behind a constant."""
    return np.hstack([np.ones((len(looks), 1)), *(np.eye(n)[looks[:, i]] for i, n in enumerate(LOOK_SIZES))])


def labeler_verdicts(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: the probability of each pattern being personal, and each labeler's reliability."""
    right = np.full(votes.shape[1], 0.8)
    share = 0.5
    cast = votes >= 0
    for _ in range(rounds):
        yes = np.where(cast, np.where(votes == 1, right, 1 - right), 1.0).prod(1) * share
        no = np.where(cast, np.where(votes == 0, right, 1 - right), 1.0).prod(1) * (1 - share)
        p = yes / (yes + no)
        agree = np.where(votes == 1, p[:, None], 1 - p[:, None]) * cast * counts[:, None]
        right = np.clip((agree.sum(0) + 8) / ((cast * counts[:, None]).sum(0) + 10), 0.55, 0.99)
        share = float(np.clip((p @ counts + 1) / (counts.sum() + 2), 0.1, 0.9))
    return p, right


@dataclass
class SpanClassifier:
    """Decides about candidates by their looks."""

    weights: np.ndarray
    reliabilities: np.ndarray

    def accepts(self, looks: tuple[int, ...]) -> bool:
        return bool((one_hot(np.array([looks])) @ self.weights)[0] > 0)

    def spans(self, text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
        """The fixed spans, and all spans."""
        fixed = fixed_spans(text)
        added = [(start, 4, end) for start, end, _, looks in candidates(text, fixed) if self.accepts(looks)]
        return fixed, sorted(fixed + added)


def fit_spans(rows: list[tuple[tuple[int, ...], tuple[int, ...], int]]) -> SpanClassifier:
    """Trains the classifier on (votes, looks, count) of all candidates."""
    if not rows:
        return SpanClassifier(BELIEFS, np.full(LABELERS, 0.8))
    votes, looks = (np.array(x) for x in list(zip(*rows))[:2])
    counts = np.array([n for _, _, n in rows], float)
    p, right = labeler_verdicts(votes, counts)
    x, w = one_hot(looks), BELIEFS
    for _ in range(25):
        q = 1 / (1 + np.exp(-x @ w))
        curve = (x * (counts * q * (1 - q))[:, None]).T @ x + np.eye(len(w))
        w = w + np.linalg.solve(curve, x.T @ (counts * (p - q)) - (w - BELIEFS))
    return SpanClassifier(w, right)


def fit_personal(df: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Trains the classifier on the candidates of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for t in batch.column(0):
                text = t.as_py() or ""
                seen.update((votes, looks) for _, _, votes, looks in candidates(text, fixed_spans(text)))
        yield pa.RecordBatch.from_pylist([{"votes": v, "looks": k, "n": n} for (v, k), n in seen.items()], schema=schema)

    schema = pa.schema({"votes": pa.list_(pa.int32()), "looks": pa.list_(pa.int32()), "n": pa.int64()})
    found = df.select(text_col).mapInArrow(count, "votes array<int>, looks array<int>, n long")
    rows = found.groupBy("votes", "looks").agg(F.sum("n").alias("n")).orderBy("votes", "looks").collect()
    return fit_spans([(tuple(r.votes), tuple(r.looks), r.n) for r in rows])


def span_finder(model: SpanClassifier) -> Column:
    """A column function from text to struct(fixed, spans), each a list of (start, kind, end)."""
    kind = "array<struct<start:long,rank:int,end:long>>"
    span = pa.struct({"start": pa.int64(), "rank": pa.int32(), "end": pa.int64()})

    @F.arrow_udf(f"struct<fixed:{kind},spans:{kind}>")
    def find(texts: pa.Array) -> pa.Array:
        found = [model.spans(t.as_py() or "") for t in texts]
        columns = [pa.array([[dict(zip(("start", "rank", "end"), s)) for s in row] for row in side], pa.list_(span)) for side in (zip(*found) if found else ((), ()))]
        return pa.StructArray.from_arrays(columns, ["fixed", "spans"])

    return find
