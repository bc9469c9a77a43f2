"""Detect and redact credentials using known patterns and assignments to sensitive variable names.

Each text is scanned independently, so there is no shuffle or key skew.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from staylens.llm.arrays import as_strings
from staylens.llm.assignments import extract_constants

# Secrets with a recognizable format. Maps each kind to a regex whose last group captures the
# secret, and the minimum length of that group.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
LITERAL = "literal"

# How strongly the words in a variable name indicate a secret. The first matching pattern is used.
_NAME_WEIGHTS = [
    (
        re.compile(
            r" (count|env|field|file|hint|id|label|length|name|path|prompt|type|url)$"
        ),
        0.0,
    ),
    (re.compile(r"passw(or)?d|passphrase|\bpwd\b|secret\b|token\b|credential"), 1.0),
    (re.compile(r"(access|api|encryption|master|private|signing) ?keys?\b"), 1.0),
    (
        re.compile(r"\b(auth|authorization|bearer|keys?|pass|salt|secrets|tokens)\b"),
        0.6,
    ),
]
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INDENTED_BREAK = re.compile(r"\n +")
_PLACEHOLDER = re.compile(
    r"change.?me|dummy|example|placeholder|redacted|xxxx|^your|^[<\[].*[>\]]$|^password$",
    re.IGNORECASE,
)

# Total entropy, in bits, at which a value is considered 50% likely to be a secret.
_EVEN_ODDS_BITS = 16

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("name", pa.string()),
            ("score", pa.float64()),
            ("value_start", pa.int64()),
        ]
    )
)

Finding = tuple[str, int, int, str | None, float, int]


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Scan the full `text` and add a `secrets` column of findings, ordered by start and then kind.

    Each finding has a `kind`, a `start` and exclusive `end` in code points, a `name` and a `score`.
    Findings from `PATTERNS` are leftmost matches, non-overlapping within each kind, with score 1.
    Kind `literal` marks each literal assigned to a sensitive `name`, directly or through other
    constants. Its score combines the name's weight with the entropy of the constant-folded value.

    A span covers the entire match, so an `assign` span starts at the keyword. The secret itself
    runs from `value_start` to `end`.

    All rows are preserved. Null text has no findings, and an existing `secrets` column is replaced.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan_text(text, min_score) for text in as_strings(texts)], _FINDINGS_TYPE
        )

    return docs.withColumn("secrets", find_secrets_udf("text"))


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", min_score: float = 0.5
) -> DataFrame:
    """Replace each secret detected by `find_secrets` with `marker`, merging overlapping spans.

    All rows and columns are preserved. Null text and text without findings are unchanged.
    """

    @F.arrow_udf("string")
    def redact_secrets_udf(texts: pa.Array) -> pa.Array:
        results = [
            _redact_text(text, _scan_text(text, min_score), marker)
            for text in as_strings(texts)
        ]
        return pa.array(results, pa.string())

    return docs.withColumn("text", F.coalesce(redact_secrets_udf("text"), "text"))


def _scan_text(text: str, min_score: float) -> list[Finding]:
    findings = [
        (kind, *match.span(), None, 1.0, match.start(pattern.groups))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    return sorted(
        [*findings, *_find_sensitive_literals(text, min_score)],
        key=lambda finding: finding[1],
    )


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Yield each sensitive literal once, attributed to the first sensitive name it flows into."""
    visited, reported_spans = set(), set()
    for target in extract_constants(text):
        score = _name_weight(target.name)
        score = score and score * _value_weight(target.value)
        stack = [target] if score >= min_score else []
        while stack:
            constant = stack.pop()
            if constant not in visited:
                visited.add(constant)
                stack += constant.sources
                spans = sorted(set(constant.spans) - reported_spans)
                reported_spans.update(spans)
                yield from (
                    (LITERAL, *span, target.name, score, span[0]) for span in spans
                )


def _name_weight(name: str) -> float:
    words = " ".join(_NAME_WORD.findall(name)).lower()
    return next(
        (weight for pattern, weight in _NAME_WEIGHTS if pattern.search(words)), 0.0
    )


def _value_weight(value: str) -> float:
    """Return a weight in [0, 1) that grows with entropy. It is 0 for placeholders and halved for sentences."""
    if _PLACEHOLDER.search(value):
        return 0.0
    value = _INDENTED_BREAK.sub("\n", value)
    entropy_bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    is_sentence = value.count(" ") >= 2 and all(
        len(word) < 20 for word in value.split()
    )
    return entropy_bits / (entropy_bits + _EVEN_ODDS_BITS) / (2 if is_sentence else 1)


def _redact_text(text: str, findings: list[Finding], marker: str) -> str | None:
    if not findings:
        return None
    parts, position = [], 0
    for start, end in sorted(
        (value_start, end) for _, _, end, _, _, value_start in findings
    ):
        if start >= position:
            parts += [text[position:start], marker]
        position = max(position, end)
    return "".join([*parts, text[position:]])
