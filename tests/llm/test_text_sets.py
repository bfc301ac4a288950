"""Collocations, fill-in-middle texts and quality rules against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boxsense.llm import infill, phrases, rules

WORDS = [f"w{i}" for i in range(40)]


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS).title() + rng.choice([" ", " ", " ", "\t", ", ", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", " \n\t\n", "one", "\n", "a\n\nb", "é ö\nz", "<P> in it\n", "x" * 5000, "New York is New York.\n" * 40, made_up(1, 20_000)]
    texts += [made_up(s, 90) for s in range(2, 40)] + ["Same line here\n" * 3] * 2
    return [(i, t, [None, "en", "de"][i % 3], f"s{i % 2}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n", F.lit("clashes"))


def brute_collocations(rows, longest, least, top):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        seen = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            seen.update(tuple(words[i : i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    out = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and a >= frequent[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * totals[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p), seen[p[:k]], seen[p[k:]]))
        out += [(lang, n, p, -a, l, r, totals[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("longest", "least", "top"), [(5, 5, 2000), (5, 20, 7), (2, 3, 50)])
def test_collocations_equal_brute_force(docs, rows, tmp_path, longest, least, top):
    counts = phrases.count_phrases(docs, str(tmp_path / "c"), longest=longest, least=least)
    found = sorted(map(tuple, phrases.collocations(counts, top).collect()))
    assert found == brute_collocations(rows, longest, least, top) and found


def test_no_texts_give_no_phrases(docs, tmp_path):
    assert phrases.collocations(phrases.count_phrases(docs.limit(0), str(tmp_path / "c"))).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [(3, 5, 7, 11), (10**13 + 1, 10**13 + 7, 10**13 + 3, 9 * 10**13 + 1), (10**12 - 1, 10**12, 10**12 + 1, 99_999_999_999_999)]
    found = spark.createDataFrame(cases, "a long, l long, r long, n long").select(phrases.score(*map(F.col, "alrn"))).collect()
    assert [s for (s,) in found] == [1000 * a * n // (l * r) for a, l, r, n in cases]


def test_infill_texts_follow_the_seed_and_restore(docs, rows):
    found = {r.doc_id: r for r in infill.fill_in_middle(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    forms = Counter()
    for i, text, _, _ in rows:
        text, r = text or "", found[i]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(sha(f"7:{i}")[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if not text or "<P>" in text:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 50:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected
        assert (r.n, r.output_sha256, r.restored_sha256) == (len(lines), sha(r.output), sha(text))
        forms[r.form] += 1
    assert set(forms) == {"plain", "psm", "spm"}


def test_infill_rate_and_odd_tables(spark, docs):
    assert {r.form for r in infill.fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert infill.fill_in_middle(docs.limit(0), texts=False).count() == 0
    ids = spark.createDataFrame([(None, "a\nb"), ("x", "a\nb"), ("x", "a\nb")], "id string, text string")
    found = infill.fill_in_middle(ids, "id").collect()
    assert len(found) == 3 and found[1] == found[2]


def brute_counts(text):
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_rules_count_as_brute_force(docs, rows, tmp_path):
    found = {r.doc_id: r for r in rules.apply_rules(docs, str(tmp_path / "r")).collect()}
    for i, text, _, _ in rows:
        counts = brute_counts(text)
        assert tuple(found[i][c] for c in rules.MEASURES) == counts
        assert found[i].base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (found[i].base_failed and found[i].kept) and found[i].n == "clashes"
    assert rules.apply_rules(docs.limit(0), str(tmp_path / "none")).count() == 0


def test_limits_follow_the_group(spark, tmp_path):
    """Short words are usual in one language and odd in another; a small source is judged by its language."""
    plain = lambda seed, size: " ".join("".join(random.Random(seed * 999 + i).choices("abcdefgh", k=size + i % 3)) for i in range(60))
    made = [(plain(i, 4), "short", "big") for i in range(150)] + [(plain(i, 11), "long", "big") for i in range(150)]
    made += [(plain(500, 4), "long", "big"), (plain(501, 11), "long", "small"), (plain(502, 4), "long", "small"), (plain(503, 4), "short", None)]
    made += [(plain(504, 4).replace(" ", " # "), "short", "big"), (plain(505, 4), "tiny", "big")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(made)], "doc_id long, text string, lang string, source string")
    kept = [r.kept for r in rules.apply_rules(docs, str(tmp_path / "r")).orderBy("doc_id").collect()]
    assert all(kept[:300]) and kept[300:] == [False, True, False, True, False, True]
