"""Phrases against a plain count of all phrases in one dictionary."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fundlens.llm import phrases


def plain_version(rows, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if any(100 * b >= covered * a and phrase in (p[:2], p[1:]) for p, b in f.items() if b >= least and len(p) == 3 > len(phrase)):
                continue
            cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def talk():
    """Made-up texts of few words, so that phrases repeat, with odd blanks and marks between them."""
    draw = random.Random(8)
    words = "The the red Fox runs ruNs home é ß 漢 \x00 a-b".split(" ")
    blanks = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\x0b", " ", "\x1c"]
    texts = ["".join(w + draw.choice(blanks) for w in draw.choices(words, k=draw.randint(0, 60))) for _ in range(400)]
    return [(draw.choice(["en", "en", "de", "und", None]), t) for t in texts] + [("en", None), (None, ""), ("fr", "one")]


def test_phrases_against_a_plain_version(spark, talk):
    docs = spark.createDataFrame(talk, "lang string, text string").repartition(3)
    found = sorted(map(tuple, phrases.collocations(docs, least=4, top=60).collect()))
    assert found == plain_version(talk, 4, 50, 60)
    assert len({lang for lang, *_ in found}) == 3


def test_containers_burst_and_runs_merge(talk, monkeypatch):
    monkeypatch.setattr(phrases, "CONTAINER_PHRASES", 40)
    monkeypatch.setattr(phrases, "HELD_PHRASES", 100)
    merged, want, most = defaultdict(phrases.PrefixCounts), Counter(), 0
    for part in range(0, len(talk), 50):
        trie, ids = phrases.PhraseTrie(), phrases.WordIds()
        for _, text in talk[part : part + 50]:
            keys = phrases.phrase_keys(ids.of([*phrases.words_of([text or ""]), b"\n"]))
            trie.add(keys)
            want["all"] += len(keys)
        most = max(most, len(trie.containers))
        assert sorted(trie.lows) == trie.lows
        for batch in phrases.spilled_runs({"en": trie}, ids, 7):
            for run in batch.to_pylist():
                merged[run["prefix"]].add(run["n"], run["words"], run["keys"], run["counts"])
    assert most > 5
    found = [row for prefix in merged.values() for row in prefix.frequent(1).itertuples(index=False)]
    assert sum(r.count for r in found if r.n_words == 0) == want["all"]
    plain = Counter()
    for _, text in talk:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            plain.update(" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    assert {r.phrase: r.count for r in found if r.n_words} == plain


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    rows = [(r.lang, r.text) for r in odd_docs.select("lang", "text").collect()]
    found = sorted(map(tuple, phrases.collocations(odd_docs, top=30).collect()))
    assert found == plain_version(rows, 10, 50, 30)
    assert phrases.collocations(no_docs).collect() == []
