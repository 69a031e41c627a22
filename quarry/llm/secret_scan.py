"""Secret scanning by known forms and by a battery of randomness tests.

Known forms are assignments to secret-sounding names, cloud access keys and long
hexadecimal strings. Any other token of 20 characters or more is tested for being
drawn at random; in shorter ones the tests can't tell chance from order. Its
encoding (hexadecimal, base 32 or base 64) is inferred, and three tests ask how
likely ordinary text is to look as random as the token does: chi-squared for an
even use of the alphabet, runs of one character class, and correlation between
neighbours. What ordinary text does is stated per character, so the tests grow
sharper with length. Over all tokens of the corpus, the Benjamini-Hochberg rule
then holds the share of false discoveries down.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import one_by_one
from quarry.runtime import read_table, ship_package

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
BASE_KINDS = ("assign", "access", "hex")

#: Encodings in order of inference: pattern, alphabet in classes, and ordinary text's excess
#: of repeated characters (alphabet size times the chance that two are equal, less one).
ENCODINGS = {
    "hex": (re.compile(r"[0-9a-f]+|[0-9A-F]+"), ("0123456789", "abcdef"), 0.6),
    "base32": (re.compile(r"[A-Z2-7]+"), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "234567"), 1.1),
    "base64": (re.compile(r"."), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", "+/-_"), 3.2),
}
#: Ordinary text's chance that a character's class differs from its neighbour's, and its serial correlation.
CLASS_CHANGE, CORRELATION = 0.12, 0.5
FALSE_DISCOVERIES = 0.01
#: Steps per power of ten in which p-values are counted.
STEPS = 20


def _above(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(token: str) -> float:
    """Chance that ordinary text of this length looks as random as ``token``."""
    token = token.rstrip("=")
    name = next(k for k, (pattern, _, _) in ENCODINGS.items() if pattern.fullmatch(token) or k == "base64")
    classes, excess = ENCODINGS[name][1:]
    alphabet = "".join(classes)
    codes = np.array([alphabet.index(c) for c in (token.lower() if name == "hex" else token)])
    n, size = len(codes), len(alphabet)
    counts = np.bincount(codes, minlength=size)
    chi = float(((counts - n / size) ** 2).sum()) * size / n
    expected = size - 1 + (n - 1) * excess
    even = (expected - chi) / math.sqrt(2 * (size - 1) + 4 * (n - 1) * excess)
    group = np.repeat(np.arange(len(classes)), [len(c) for c in classes])[codes]
    changes = int((group[1:] != group[:-1]).sum())
    runs = (changes - (n - 1) * CLASS_CHANGE) / math.sqrt((n - 1) * CLASS_CHANGE * (1 - CLASS_CHANGE))
    spread = codes.std()
    serial = abs(float(np.corrcoef(codes[1:], codes[:-1])[0, 1])) if spread and codes[1:].std() and codes[:-1].std() else 1.0
    free = (CORRELATION - serial) * math.sqrt(n)
    return _above((even + min(runs, 2 * abs(even) + 1) + free) / math.sqrt(3))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Known forms as start, number of the kind, end; leftmost matches of each kind, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), k, m.end()) for k, p in ((1, ACCESS_KEY), (2, HEXADECIMAL)) for m in p.finditer(text)]
    return sorted(found)


def random_tokens(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, float]]:
    """Long tokens outside the known forms, which are in order: start, end and how likely ordinary text looks so random."""
    found, at, reached = [], 0, 0
    for m in TOKEN.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reached = max(reached, known[at][2])
            at += 1
        if reached <= m.start():
            found.append((m.start(), m.end(), randomness(m[0])))
    return found


def _step(chance: float) -> int:
    return int(-STEPS * math.log10(max(chance, 1e-300)))


def _steps(texts: pa.Array) -> pa.Array:
    rows = ([_step(p) for _, _, p in random_tokens(t, base_spans(t))] if t else [] for t in one_by_one(texts))
    return pa.array(list(rows), pa.list_(pa.int32()))


def discovery_threshold(documents: DataFrame) -> int:
    """The p-value step from which a token counts as random, by the Benjamini-Hochberg rule over the corpus."""
    ship_package(documents.sparkSession)
    steps = F.arrow_udf(_steps, "array<int>").asNondeterministic()(F.col("text").cast("string"))
    # One row per step: at most 300 * STEPS.
    counts = documents.select(F.explode(steps).alias("step")).groupBy("step").count().collect()
    total = sum(r["count"] for r in counts)
    best, found = 300 * STEPS + 1, 0
    for step, count in sorted(map(tuple, counts), reverse=True):
        found += count
        if total * 10 ** (-step / STEPS) <= FALSE_DISCOVERIES * found:
            best = step
    return best


def all_spans(text: str, threshold: int) -> list[tuple[int, int, int]]:
    """Known forms and random tokens (kind 3), in order."""
    known = base_spans(text)
    return sorted(known + [(a, 3, b) for a, b, p in random_tokens(text, known) if _step(p) >= threshold])


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{(*BASE_KINDS, 'random')[kind]}:{start}:{end}" for start, kind, end in spans)


FOUND = "struct<n_assign: bigint, n_access: bigint, n_hex: bigint, base_sha256: string, spans: string>"


def secret_finder(threshold: int) -> Column:
    """Column expression over ``text``: counts of the known forms, a digest of their spans, and all spans."""

    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in one_by_one(texts):
            spans = all_spans(text or "", threshold)
            base = [s for s in spans if s[1] < 3]
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, FOUND).asNondeterministic()(F.col("text").cast("string"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Find secrets in each text of ``documents``.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the known forms'
    spans) and spans: kind:start:end, in code points, comma-joined. Null texts
    count as empty and have no spans; repeated rows are scanned each.
    """
    return documents.select("doc_id", secret_finder(discovery_threshold(documents)).alias("found")).select("doc_id", "found.*")


def _redacted(text: str | None, threshold: int, mark: str) -> str | None:
    """The text with ``mark`` for its secrets; None if it has none."""
    parts, at = [], 0
    for start, _, end in all_spans(text or "", threshold):
        if end > at:
            parts += [text[at:start], mark] if start >= at else []
            at = end
    return "".join([*parts, text[at:]]) if parts else None


def redact_texts(texts: pa.Array, threshold: int, mark: str) -> pa.Array:
    """Replace secrets in a batch; one without any is returned as it is, not copied."""
    changed, new = np.zeros(len(texts), bool), []
    for i, text in enumerate(one_by_one(texts)):
        redacted = _redacted(text, threshold, mark)
        if redacted is not None:
            changed[i] = True
            new.append(redacted)
    return pc.replace_with_mask(texts, pa.array(changed), pa.array(new, texts.type)) if new else texts


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; other columns, and null texts, stay as they are."""
    threshold = discovery_threshold(documents)

    def redact(texts: pa.Array) -> pa.Array:
        return redact_texts(texts, threshold, mark)

    redact.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return documents.withColumn("text", F.arrow_udf(redact, "string")(F.col("text").cast("string")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return find_secrets(read_table(spark, data_dir, "documents"))
