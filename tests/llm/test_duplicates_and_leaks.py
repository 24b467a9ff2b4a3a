"""SimHash components and benchmark overlaps against brute force."""

import random
import re

from xxhash import xxh64_intdigest

from fundlens.llm import decontamination, simhash
from fundlens.operators.graph import connected_components
from tests.llm.conftest import prose

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = BLANKS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(marks, most):
    """Smallest reachable id of each (id, fingerprint), by comparing all pairs."""
    component = list(range(len(marks)))
    for _ in marks:
        for a, (_, x) in enumerate(marks):
            for b, (_, y) in enumerate(marks):
                if (x ^ y).bit_count() <= most:
                    component[a] = component[b] = min(component[a], component[b])
    least = {}
    for own, (doc, _) in zip(component, marks):
        if doc is not None:
            least[own] = min(least.get(own, doc), doc)
    return [least.get(own) for own in component]


def test_components_of_odd_documents(odd_docs):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in odd_docs.select("doc_id", "text").collect()]
    want = sorted((str(d), f, str(c)) for (d, f), c in zip(rows, plain_components(rows, 2)))
    found = simhash.near_duplicates(odd_docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in found) == want


def test_chains_of_close_fingerprints_are_one_component(spark):
    draw = random.Random(2)
    marks, value = [], 0
    for k in range(40):  # each two bits from the last; ends far apart
        marks.append((k, value))
        value ^= 3 << (2 * k % 62)
    marks += [(100 + k, draw.getrandbits(64)) for k in range(40)] + [(500, 1 << 63), (501, 7 << 61)]
    signed = [(m - 2**64 if m >= 2**63 else m,) for _, m in marks]
    for most in (0, 2, 4):
        links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long").distinct(), most)
        parts = {r.node % 2**64: r.component for r in connected_components(links).collect()}
        groups = {}
        for (_, mark), own in zip(marks, plain_components(marks, most)):
            groups.setdefault(own, set()).add(parts.get(mark, mark))
        assert all(len(g) == 1 for g in groups.values()) and len(set().union(*groups.values())) == len(groups)


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert not {100 + k for k in range(30)} & set(ids) and 7 in ids
    assert ids.count(None) == 2  # rows without an id can't be told apart, so they stay
    assert ids.count(3) == 3
    assert simhash.without_near_duplicates(no_docs).count() == 0


def test_leaks_with_changed_words_are_found_and_clean_texts_are_not(spark):
    draw = random.Random(4)
    items = [(k, " ".join(f"item{k}w{draw.randint(0, 10**6)}" for _ in range(25))) for k in range(6)]
    items += [(90, None), (91, ""), (92, "too short"), (93, items[0][1])]
    docs = [(k, prose(draw, 100)) for k in range(20)] + [(20, None), (21, ""), (None, "x " + items[1][1])]
    changed = items[2][1].split()
    changed[4] = changed[11] = changed[19] = "other"
    docs += [
        (30, prose(draw, 3000) + " " + items[0][1].upper().replace(" ", ", ") + " " + prose(draw, 10)),
        (31, " ".join(changed)),
        (32, " ".join(items[3][1].split()[5:18])),
        (33, " ".join(items[4][1].split()[:6])),  # six words are no passage
    ]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(30, 0), (30, 93), (31, 2), (32, 3), (None, 1)}
    place = next(r for r in found if (r.doc_id, r.item_id) == (30, 0))
    assert (place.first_word, place.n_words, place.n_equal) == (3000, 25, 25)
    assert next(r for r in found if r.doc_id == 31).n_equal == 22


def test_leaks_agree_with_laying_every_item_over_every_place(spark):
    """Texts of few words in random order, so that partial overlaps at many places abound."""
    draw = random.Random(6)
    items = [(k, [draw.choice("abcdefghijklmnop") for _ in range(draw.randint(5, 25))]) for k in range(12)]
    docs = []
    for k in range(60):
        words = [draw.choice("abcdefghijklmnop") for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 2)):
            passage = [w if draw.random() > 0.1 else "other" for w in draw.choice(items)[1]]
            at = draw.randint(0, len(words))
            words[at:at] = passage[draw.randint(0, 5) :]
        docs.append((k, words))

    def most_equal(item, words):
        """Equal words of the best run that any seed hits."""
        best = 0
        for shift in range(-len(item) + 1, len(words)):
            low, high = max(0, -shift), min(len(item), len(words) - shift)
            same = [item[i] == words[i + shift] for i in range(low, high)]
            hit = any(
                all(same[i + j] for j, c in enumerate(seed) if c == "1")
                for seed in decontamination.SEEDS
                for i in range(len(same) - len(seed) + 1)
            )
            runs = (sum(same[i:j]) for i in range(len(same)) for j in range(i + 1, len(same) + 1) if 5 * sum(same[i:j]) >= 4 * (j - i))
            best = max(best, max(runs, default=0)) if hit else best
        return best if best >= min(10, len(item)) else 0

    want = {(d, k): n for d, words in docs for k, item in items if (n := most_equal(item, words))}
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame([(k, " ".join(w)) for k, w in docs], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(w)) for k, w in items], "item_id long, text string"),
    ).collect()
    assert len(want) > 20 and {(r.doc_id, r.item_id): r.n_equal for r in found} == want and len(found) == len(want)


def test_no_items_or_documents_give_no_leaks(odd_docs, no_docs):
    items = odd_docs.selectExpr("doc_id AS item_id", "text")
    assert decontamination.benchmark_overlaps(odd_docs, items.where("false")).count() == 0
    assert decontamination.benchmark_overlaps(no_docs, items).count() == 0
