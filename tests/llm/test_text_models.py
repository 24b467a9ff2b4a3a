"""Toxicity, document quality and secret scans: held-out accuracy and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from fundlens.llm import secret_scan, site_quality, toxicity
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def judged_docs(spark):
    """Made-up documents with labels: one in four insults its reader, one in three is full of symbols."""
    draw = random.Random(8)
    rows = []
    for k in range(900):
        text = prose(draw, draw.randint(20, 120))
        if toxic := k % 4 == 0:
            text += " you are a stupid idiot and a pathetic loser" * draw.randint(1, 3)
        if bad := k % 3 == 0:
            text = text.replace(" ", " ## ", 40)
        rows.append((k, text, f"site{k % 3 if draw.random() < 0.9 else 3}", int(toxic), int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, toxic int, quality int")


def test_toxic_texts_that_were_not_learned_from_are_found(judged_docs):
    labels = judged_docs.select("doc_id", "toxic")
    scored = toxicity.score_toxicity(judged_docs.select("doc_id", "text"), labels).join(labels, "doc_id")
    rows = scored.where(toxicity.held_out("doc_id")).collect()
    assert len(rows) > 200
    right = sum((r.toxicity >= toxicity.TOXIC_SCORE) == bool(r.toxic) for r in rows)
    assert right >= 0.97 * len(rows) and all(0 <= r.toxicity <= 1 for r in rows)


def test_toxicity_of_odd_documents(odd_docs, odd_labels, no_docs):
    scored = toxicity.score_toxicity(odd_docs, odd_labels)
    assert scored.columns == [*odd_docs.columns, "toxicity"]
    assert scored.where(F.col("toxicity").between(0, 1)).count() == odd_docs.count()
    unlabelled = toxicity.without_toxic(odd_docs, odd_labels.where("false"))
    assert unlabelled.columns == odd_docs.columns and unlabelled.count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, odd_labels).count() == 0


def test_disguised_and_addressed_insults_are_measured():
    found = dict(zip(toxicity.FEATURES, toxicity.text_features("You 1diot! A st*pid IDIOT, you.")))
    assert found["insults"] == 1 and found["addressed"] == 1 and found["exclamation_share"] > 0
    assert not any(toxicity.text_features(None)) and not any(toxicity.text_features(""))


def test_quality_combines_text_and_site(judged_docs):
    labels = judged_docs.select("doc_id", "quality").where("doc_id % 2 = 0")
    found = site_quality.classify_quality(judged_docs, labels, F.col("source"), F.lit("en")).join(judged_docs, "doc_id")
    rows = found.where("doc_id % 2 = 1").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) >= 0.95 * len(rows)


def test_sparse_sites_shrink_towards_the_prior(spark):
    rows = [("big", "a", 0.9)] * 500 + [("big", "b", 0.8)] * 300 + [("low", "a", 0.1)] * 800 + [("new", "a", 1.0), (None, None, 0.0)]
    sites = site_quality.site_posteriors(spark.createDataFrame(rows, "host string, path string, evidence double"))
    rate = {(r.host, r.path): r.path_rate for r in sites.collect()}
    assert rate["big", "a"] == pytest.approx(0.9, abs=0.02) and rate["low", "a"] == pytest.approx(0.1, abs=0.02)
    assert 0.45 < rate["new", "a"] < 0.95 and 0.05 < rate[None, None] < 0.5


def test_own_evidence_counts_once(judged_docs):
    labels = judged_docs.select("doc_id", "quality")
    path = F.when(F.col("doc_id") == 7, "alone").otherwise((F.col("doc_id") % 2).cast("string"))
    host = F.when(F.col("doc_id") == 7, "alone").otherwise(F.col("source"))
    sited = judged_docs.withColumns({"host": host, "path": path})
    found = site_quality.classify_quality(judged_docs, labels, host, path).join(sited.select("doc_id", "host", "path"), "doc_id")
    rows = found.collect()
    site = site_quality.site_posteriors(found.select("host", "path", "evidence")).first()

    def rate(chosen, prior, weight):
        return (sum(r.evidence for r in chosen) + prior * weight) / (len(chosen) + weight)

    for row in rows[::50] + [r for r in rows if r.doc_id == 7]:
        others = [r for r in rows if r.host == row.host and r.doc_id != row.doc_id]
        host_rate = rate(others, site.prior, site.host_weight)
        assert row.path_rate == pytest.approx(rate([r for r in others if r.path == row.path], host_rate, site.path_weight))
    assert next(r.path_rate for r in rows if r.doc_id == 7) == pytest.approx(site.prior)


def test_quality_of_odd_documents(odd_docs, odd_labels, no_docs):
    for labels in (odd_labels, odd_labels.where("false")):
        found = site_quality.classify_quality(odd_docs, labels, F.col("source"), F.col("lang"))
        assert found.where(F.col("posterior").between(0, 1)).count() == odd_docs.count()
    assert site_quality.classify_quality(no_docs, odd_labels, F.col("source"), F.col("lang")).count() == 0


@pytest.fixture(scope="module")
def forest(spark):
    return secret_scan.fit_false_positive_filter(spark, secret_scan.starter_findings())


def test_false_positives_are_told_from_secrets(spark, forest):
    from pyspark.ml.functions import array_to_vector

    fresh = secret_scan.starter_findings(1000, seed=77)
    rows = [(secret_scan.finding_features(value, before, path), float(label)) for value, before, path, label in fresh]
    judged = forest.transform(
        spark.createDataFrame(rows, "features array<double>, label double").withColumn("features", array_to_vector("features"))
    )
    assert judged.where("prediction = label").count() >= 950


def test_secrets_are_found_and_redacted_wherever_they_stand(spark, forest, odd_docs):
    # The credentials are random characters made up for this test.
    key = "AK" + "IAQ7ZK2MXW9RT4LPJ8"
    token = "9f3b7c1e5a2d8064bf17ce93a05d628b41e7fa3c"
    rows = [
        (1, f'aß漢 token = "{token}" and access key {key}', "src"),
        (1, "another text under the same id, long enough to be cut by mistake" * 2, "src"),
        (None, f'token = "{token}"', None),
        (2, f"see commit {token} for this", "src"),
        (3, None, None),
        (4, "x " * 50_000 + f'token = "{token}"', "web"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("places", F.lit(1))
    found = secret_scan.find_secrets(docs, forest)
    assert sorted((str(r.doc_id), r.length) for r in found.collect()) == [("1", 20), ("1", 40), ("4", 40), ("None", 40)]
    texts = [r.text for r in secret_scan.redact_secrets(docs, found).orderBy("doc_id", "text").collect()]
    want = [t and t.replace(f'"{token}"', '"[secret]"').replace(key, "[secret]") for _, t, _ in rows]
    assert sorted(map(str, texts)) == sorted(map(str, want))
    clean = secret_scan.redact_secrets(odd_docs, secret_scan.find_secrets(odd_docs, forest))
    assert clean.columns == odd_docs.columns and clean.exceptAll(odd_docs).count() == 0


def test_passwords_url_logins_and_dotted_tokens_are_redacted_whole(spark, forest):
    # All credentials are made up for this test.
    jwt = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.SflKxwRJ5MeKKF2QT4fwpMeJf36POk6yJV_adQssw5c"
    secrets = {
        "DB_PASSWORD={} in the settings": "hunter2!x",
        "DATABASE_PASSWORD={}": "hunter2!x",
        'then client_secret: "{}" was set': "q7#Lw,9z!pT",
        '{{"dbPassword": "{}", "port": 1}}': "Tr0ub4dor&3",
        "connect to postgres://app:{}@host/db": "s3cr#tPw9",
        "Authorization: Bearer {}": jwt,
        "the cookie {} was sent": jwt,
    }
    harmless = [
        "DB_PASSWORD=${DB_PASSWORD}",
        'password = "placeholder"',
        "see com.example.service.UserAccountFactory2 for this",
        "write to some.body-or-other2@example.com today",
    ]
    rows = [(k, text.format(value), "src") for k, (text, value) in enumerate(secrets.items())]
    rows += [(100 + k, text, "src") for k, text in enumerate(harmless)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = secret_scan.redact_secrets(docs, secret_scan.find_secrets(docs, forest)).orderBy("doc_id")
    assert [r.text for r in clean.collect()] == [text.format("[secret]") for text in secrets] + harmless
