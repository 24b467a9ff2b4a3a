"""Secrets in documents: candidates by pattern, false positives removed by a random forest.

Patterns find runs of characters that could be a key or token, values assigned
to names such as DB_PASSWORD, and passwords in URLs.
Most are not: checksums, identifiers and placeholders look alike. The forest
tells them apart by length, character transitions, how much of a candidate is
made of dictionary words, the path and the words before it.
"""

from __future__ import annotations

import math
import random
import re
import string
from bisect import bisect
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import read_corpus_table
from fundlens.operators.groups import materialize

CREDENTIAL_WORDS = frozenset("token secret password passwd pwd key apikey auth bearer credential credentials access private client".split())
HARMLESS_WORDS = frozenset(
    "commit sha sha1 sha256 md5 hash checksum digest uuid guid id etag revision integrity version file path url build".split()
)
EXAMPLE_WORDS = frozenset("test tests example examples sample fixture fixtures mock dummy docs spec demo".split())
DICTIONARY = frozenset(
    "the and for get set user name account email address service manager factory controller request response handler "
    "config value data list item index file path image page view test example sample your here change place holder "
    "placeholder insert secret token password key api client server message event type state update create delete "
    "component container button default local host http https www com org net content text string number object class "
    "function return import export module package version build release main home admin login session cookie "
    "redacted xxxx abcd 1234".split()
)

#: The password of a URL, or a key in place of its user.
_URL_LOGIN = re.compile(r"://(?:[^\s:/@\"]*:([^\s/\"]+)|([\w\-]{16,}))@")
#: What assigns a value, the end of a name that a secret is assigned to (as in DB_PASSWORD or clientSecret), and the value.
_ASSIGNMENT = re.compile(r"[:=]+>?")
_CREDENTIAL_NAME = re.compile(
    r"(?i:password|passwd|passphrase|pwd|(?<![a-z])pass|(?-i:(?<=[a-z])Pass)|secret|token|credentials?|authorization"
    r"|(?:api|access|private|secret|account|auth|client|encryption|master|service|shared|signing)[_-]?key)[\\\"'\]]*\s*\Z"
)
_VALUE = re.compile(
    r"\s*(?:[\\\"']*(?i:bearer|basic)\s+)?"
    r"(?:\\?\"([^\s\"]{5,}[^\s\"\\])\\?\"|'([^\s']{6,})'|[\\\"']*([^\s\"',;]{5,}[^\s\"',;\\]))"
)
#: A run of at least 16 key characters near a digit, with the parts that dots join to it.
_KEY = re.compile(
    r"(?<![\w+/\-.@])(?=[A-Za-z0-9_+/\-.]{16})(?=[^\s\d]{0,80}\d)"
    r"(?:[A-Za-z0-9_+/\-]{16,}={0,2}|(?:[A-Za-z0-9_\-]{2,}\.)+[A-Za-z0-9_\-]{16,})(?:\.[A-Za-z0-9_\-]{6,})*(?![\w@])"
)
_WORDS = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
FEATURES = ("length", "entropy", "transitions", "digits", "capitals", "dictionary", "credential", "harmless", "example", "assigned")


def _kind(char: str) -> int:
    return 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3


def finding_features(candidate: str, before: str, path: str | None) -> list[float]:
    """The values of ``FEATURES`` for a candidate, the text before it and the path it was found in."""
    n = len(candidate)
    kinds = [_kind(c) for c in candidate]
    lower, at, covered = candidate.lower(), 0, 0
    while at < n:
        size = next((k for k in range(11, 2, -1) if lower[at : at + k] in DICTIONARY), 0)
        covered += size
        at += size or 1
    words = [w.lower() for w in _WORDS.findall(before)[-4:]]
    places = {w.lower() for w in _WORDS.findall(path or "")}
    return [
        float(n),
        -sum(c / n * math.log2(c / n) for c in Counter(candidate).values()),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        kinds.count(2) / n,
        kinds.count(1) / n,
        covered / n,
        float(not CREDENTIAL_WORDS.isdisjoint(words)),
        float(not HARMLESS_WORDS.isdisjoint(words)),
        float(not EXAMPLE_WORDS.isdisjoint(places)),
        float(bool(re.search(r"[:=]\s*[\"']?$", before))),
    ]


def _assigned_values(text: str) -> Iterator[tuple[int, int, int]]:
    """``(start of the name, start, end)`` of the values assigned to names of credentials."""
    last = 0
    for sign in _ASSIGNMENT.finditer(text):
        before = max(0, sign.start() - 30)
        if sign.start() >= last and (name := _CREDENTIAL_NAME.search(text[before : sign.start()])):
            if value := _VALUE.match(text, sign.end()):
                last = value.end()
                yield before + name.start(), *value.span(value.lastindex)


def candidates(text: str | None) -> Iterator[tuple[int, str, str]]:
    """``(start, candidate, text before it)`` for everything in a whole text that could be a secret.

    Candidates don't overlap: passwords of URLs come before assigned values, and these before other keys.
    """
    text = text or ""
    found: list[tuple[int, int, int]] = []
    logins = ((m.start(m.lastindex), *m.span(m.lastindex)) for m in _URL_LOGIN.finditer(text))
    keys = ((m.start(), *m.span()) for m in _KEY.finditer(text))
    for places in (logins, _assigned_values(text), keys):
        for place in places:
            at = bisect(found, place)
            if (at == 0 or found[at - 1][2] <= place[0]) and (at == len(found) or place[2] <= found[at][0]):
                found.insert(at, place)
    for _, start, end in found:
        yield start, text[start:end], text[max(0, start - 60) : start]


def starter_findings(n: int = 4000, seed: int = 5) -> list[tuple[str, str, str, int]]:
    """Labelled findings ``(candidate, before, path, is secret)`` to train on where a project has none yet.

    All values are random or made up; half are secrets in the usual formats,
    half the things that scanners mistake for them.
    """
    draw = random.Random(seed)

    def some(chars: str, size: int) -> str:
        return "".join(draw.choices(chars, k=size))

    def login() -> str:
        """A password as people or generators choose them."""
        if draw.random() < 0.5:
            return some(mixed + "!#$%&*_-", draw.randint(8, 24))
        return some(string.ascii_lowercase, draw.randint(4, 8)) + some(string.digits, draw.randint(1, 4)) + some("!#$%&*x", draw.randint(0, 2))

    def variable() -> str:
        """The name of a setting that holds a password."""
        name = draw.choice(("", "db_", "my_", "app_")) + draw.choice(("_", "-", "")).join(draw.choices(words, k=draw.randint(1, 2)))
        return name.upper() if draw.random() < 0.5 else name

    hexes, mixed = "0123456789abcdef", string.ascii_letters + string.digits
    filler = "the of and was in with value here see for this new from".split()
    words = sorted(DICTIONARY - {"xxxx", "abcd", "1234"})
    secrets = [
        lambda: (some(hexes, draw.choice((32, 40, 64))), draw.choice(('token = "', "api_key: ", "secret=", 'auth token "'))),
        lambda: (some(mixed + "/+", 40), draw.choice(("secret access key = ", 'client_secret: "', "AWS_SECRET="))),
        lambda: ("AK" + "IA" + some(string.ascii_uppercase + string.digits, 16), draw.choice(("access key ", "key=", ""))),
        lambda: (draw.choice(("ghp_", "glpat-", "xoxb-", "sk_live_")) + some(mixed, 36), draw.choice(("token ", "bearer ", "= "))),
        lambda: (some(mixed + "!#%_-", draw.randint(8, 20)), draw.choice(('password = "', "passwd: ", "pwd="))),
        lambda: (login(), draw.choice(("DB_PASSWORD=", "dbPassword: '", 'client_secret: "', "SMTP_PASS=", "api-key: "))),
        lambda: (login(), draw.choice(("postgres", "mysql", "redis", "https", "amqp")) + "://" + draw.choice(("app:", "admin:", ":", "user:"))),
        lambda: (
            f"eyJ{some(mixed, draw.randint(17, 40))}.eyJ{some(mixed + '_-', draw.randint(20, 200))}.{some(mixed + '_-', 43)}",
            draw.choice(("Authorization: Bearer ", "bearer ", "token=", "", "cookie ")),
        ),
        lambda: (f"{some(mixed, draw.choice((2, 4, 24)))}.{some(mixed + '_-', draw.randint(22, 60))}", draw.choice(("key ", "token: ", ""))),
    ]
    harmless = [
        lambda: (some(hexes, 40), draw.choice(("commit ", "revision ", "build "))),
        lambda: (some(hexes, draw.choice((32, 64))), draw.choice(("sha256 ", "md5: ", "checksum = ", 'etag "', "digest "))),
        lambda: ("-".join(some(hexes, k) for k in (8, 4, 4, 4, 12)), draw.choice(("request id ", "uuid=", "guid: ", ""))),
        lambda: ("".join(w.title() for w in draw.choices(words, k=4)) + str(draw.randint(1, 99)), draw.choice(("", "class ", "see "))),
        lambda: ("_".join(draw.choices(words, k=4)) + "_" + some(string.digits, 2), draw.choice(("file ", "", "key = "))),
        lambda: (draw.choice(("your_api_key_here_1234", "xxxxxxxxxxxxxxxx1234", "changeme", "placeholder123")), 'token = "'),
        lambda: (some(string.digits, draw.randint(16, 20)), draw.choice(("card ", "id ", "number ", 'old token" ', ""))),
        lambda: ("/".join(draw.choices(words, k=4)) + "/" + some(string.digits, 3), draw.choice(("path ", "url ", "see "))),
        lambda: (".".join(draw.choices(words, k=3)) + "." + "".join(w.title() for w in draw.choices(words, k=3)), draw.choice(("", "class ", "see "))),
        lambda: (
            draw.choice(("${%s}", "<%s>", "{{%s}}", "%s()", "os.environ[%s]", "process.env.%s", "self.%s", "%s")) % variable(),
            draw.choice(("DB_PASSWORD=", "clientSecret: ", 'password = "', "token: ", "postgres://user:", "https://admin:")),
        ),
    ]
    found = []
    for k in range(n):
        value, before = draw.choice(secrets if k % 2 else harmless)()
        path = draw.choice(("src", "web", "notes", "tests")) if k % 2 else draw.choice(("src", "web", "notes", "tests", "docs"))
        found.append((value, " ".join(draw.choices(filler, k=3)) + " " + before, path, k % 2))
    return found


def fit_false_positive_filter(spark: SparkSession, findings: list[tuple[str, str, str, int]]) -> Model:
    """A random forest from labelled findings (see ``starter_findings``); some thousand are enough."""
    rows = [(finding_features(value, before, path), float(label)) for value, before, path, label in findings]
    rows = spark.createDataFrame(rows, "features array<double>, label double").coalesce(2)
    forest = RandomForestClassifier(numTrees=20, maxDepth=7, seed=3)
    return forest.fit(rows.withColumn("features", array_to_vector("features")))


def find_secrets(
    docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source"
) -> DataFrame:
    """``id_col, start, length, secret_sha256, score, text_hash``: one row per secret, places in characters from 0.

    Secrets themselves are not returned, so that the report can be shared.
    text_hash is the XXH64 of the whole text, by which ``redact_secrets`` finds
    it again. Null texts have none; repeated rows report theirs again.
    """

    kept = {"id": pa.int64(), "text_hash": pa.int64(), "start": pa.int64(), "length": pa.int64(), "value": pa.string()}
    kept["features"] = pa.list_(pa.float64())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc.as_py(), text_hash.as_py(), start, len(value), value, finding_features(value, before, path.as_py()))
                for doc, text_hash, text, path in zip(*(batch[c] for c in ("id", "text_hash", "text", "path")))
                for start, value, before in candidates(text.as_py())
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kept.values())], names=list(kept))

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.col(text_col).alias("text"),
        F.col(path_col).cast("string").alias("path"),
    )
    found = texts.mapInArrow(
        scan, "id long, text_hash long, start long, length long, value string, features array<double>"
    )
    scored = model.transform(found.withColumn("features", array_to_vector("features")))
    score = F.element_at(vector_to_array("probability"), 2)
    return scored.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        F.sha2("value", 256).alias("secret_sha256"),
        score.alias("score"),
        "text_hash",
    ).where(F.col("score") >= 0.5)


def redact_secrets(docs: DataFrame, secrets: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each secret of ``find_secrets`` in the text replaced by ``[secret]``.

    Texts are matched by their hash, so rows with a null or repeated id are
    redacted like any other, and all copies of a text alike.
    """
    places = secrets.select("text_hash", F.struct("start", "length").alias("place")).distinct()
    # Written first, so that the planner knows its size: few documents have secrets.
    places = materialize(
        places.groupBy("text_hash").agg(F.sort_array(F.collect_list("place"), asc=False).alias("places"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(text_col).alias("text_hash"))
    whole = F.col("row")[text_col]
    cut = F.aggregate(
        "places",
        whole,
        lambda text, place: F.concat(
            F.substring(text, F.lit(1), place["start"].cast("int")),
            F.lit("[secret]"),
            F.substring(text, (place["start"] + place["length"] + 1).cast("int"), F.length(text)),
        ),
    )
    redacted = F.when(F.col("places").isNull(), whole).otherwise(cut)
    return rows.join(places, "text_hash", "left").select(
        *[redacted.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in every document, by place and checksum."""
    model = fit_false_positive_filter(spark, starter_findings())
    return find_secrets(read_corpus_table(spark, data_dir, "documents"), model).drop("text_hash")
