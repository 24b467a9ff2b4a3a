"""The rule ledger against plain Python, and policies and ablations over it."""

import re
from collections import Counter

from fundlens.llm import quality_rules
from tests.llm.conftest import WORDS

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = BLANKS.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = {place + k for place, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if BLANKS.search(line)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_of_odd_documents(spark, odd_docs):
    texts = ["a b c a b c", "a a a a", "x\nx\n \n\nx\ny", "<a> # *$%&|   b", "one two three four one two three", "é\x0bü\x0cñ\r\n1"]
    texts += [" ".join(WORDS * 200), "\n".join(["the same line"] * 500)]
    more = spark.createDataFrame([(5000 + k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more)
    want = Counter((r.doc_id, *plain_measures(r.text)) for r in docs.collect())
    found = quality_rules.quality_ledger(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == want


def test_policies_and_ablation(spark):
    good = " ".join(f"{a}{b}" for a in WORDS for b in WORDS[:6])
    rows = [(1, good), (2, good + " ###" * 30), (3, "short"), (4, None), (5, good.upper())]
    ledger = quality_rules.quality_ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = {policy: {r.doc_id for r in quality_rules.apply_policy(ledger, policy).collect() if r.kept} for policy in ("base", "strict-1")}
    assert kept == {"base": {1, 2, 5}, "strict-1": {1}}
    counts = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(ledger, "strict-1").collect()}
    assert counts["few_words"] == (2, 2) and counts["symbols"][0] == 1 and counts["capitals"] == (1, 1)


def test_no_documents_give_an_empty_ledger(no_docs):
    assert quality_rules.quality_ledger(no_docs).collect() == []
