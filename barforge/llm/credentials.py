"""Secret scans: all credential rules in one byte pass over each text.

The rules are compiled into one minimal automaton (see ``automaton``) that reads a text
backwards and reports where matches start. From a start the rule's own expression gives
the end; a private key ends with its END line, or with its last line of base64 if the text
breaks off before that. Per rule, matches are leftmost and do not overlap; a match that is too short to
be a secret is dropped. A credential that starts inside such a dropped match is reported
too, marked as not ``leftmost``.

Defined results: a null or empty text has no secrets; offsets count characters, the end
is exclusive; secrets are ordered by start, then by the order of the rules.
"""

import re
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.automaton import Automaton, compile_patterns
from barforge.llm.batches import text_function
from barforge.sources.tables import read_table

DIGESTS = {32, 40, 56, 64, 96, 128}
"""Hex digits of MD5, SHA-1 (and so of commits) and the SHA-2 digests."""


def _either_case(words: str) -> str:
    return re.sub("[a-z]", lambda m: f"[{m[0].upper()}{m[0]}]", words)


@dataclass(frozen=True)
class Rule:
    """A match counts as a secret if ``group`` has at least ``shortest`` characters.

    ``rest`` matches what belongs to the secret after ``pattern``, possibly nothing. It
    doesn't decide where a match starts, so the automaton leaves it out.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    rest: str = ""


#: What may stand between the lines of a key that is indented, quoted, escaped or numbered.
_BETWEEN = r"""(?:\\[nrt]|[\s"'+,>#*|\\]|\d{1,7}[:.)]?(?=\s))"""
_RUN, _END = "[A-Za-z0-9+/]++={0,2}", "-{5}END [A-Z ]*PRIVATE KEY-{5}"
#: The lines after a key's header: long runs of base64, one shorter last run and the END line, if
#: there is one. Anything else ends the key, so prose between two mentions of such lines is none.
_KEY_BODY = (
    rf"(?:(?:{_BETWEEN}*+(?:(?:Proc-Type|DEK-Info): ?[^\s\\]+|(?=[A-Za-z0-9+/]{{16}}){_RUN}))++"
    rf"""(?:{_BETWEEN}*+(?:{_RUN}{_BETWEEN}*+)?{_END}|{_BETWEEN}++{_RUN}(?=[ \t"',]*(?:[\r\n\\]|\Z)))?"""
    rf"|{_BETWEEN}*+{_END})?"
)

RULES = (
    Rule(
        "assign",
        f"({_either_case('password|passwd|secret|token|api_?key')})"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=\-]+)""",
        group=2, shortest=6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("code_host", "gh[opsu]_[A-Za-z0-9]+", shortest=40),
    Rule("chat", "xox[abprs]\\-[A-Za-z0-9\\-]+", shortest=25),
    Rule("private_key", "\\-{5}BEGIN [A-Z ]*PRIVATE KEY\\-{5}", rest=_KEY_BODY),
)


@cache
def automaton(rules: tuple[Rule, ...]) -> Automaton:
    return compile_patterns([r.pattern for r in rules])


@cache
def _scanner(rules: tuple[Rule, ...]):
    """Transition rows and expressions, built once in each worker process."""
    return automaton(rules).rows(), [re.compile(r.pattern + r.rest) for r in rules]


def starts(text: str, rules: tuple[Rule, ...]) -> list[list[int]]:
    """Per rule, every position at which a match starts, ascending.

    One byte stands for one character: the rules hold ASCII only, and characters beyond
    the byte range become a question mark, which no rule contains.
    """
    rows, _ = _scanner(rules)
    hits = []
    row, at = rows[0], len(text)
    for byte in text.encode("latin-1", "replace")[::-1]:
        row = row[byte]
        at -= 1
        if row[256]:
            hits.append((at, row[256]))
    return [[at for at, bits in reversed(hits) if bits >> r & 1] for r in range(len(rules))]


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """Secrets of one text as ``kind, start, end, leftmost``."""
    _, expressions = _scanner(rules)
    found = []
    for r, (rule, own) in enumerate(zip(rules, starts(text, rules))):
        end, dropped = 0, False
        for start in own:
            if start < end and not dropped:
                continue
            match = expressions[r].match(text, start)
            valid = len(match[rule.group]) >= rule.shortest
            if valid:
                found.append((start, r, match.end(), start >= end))
            if start >= end:
                end, dropped = match.end(), not valid
    return [{"kind": rules[r].kind, "start": s, "end": e, "leftmost": first} for s, r, e, first in sorted(found)]


def _to_redact(text: str, secret: dict, rules: tuple[Rule, ...]) -> tuple[int, int] | None:
    """The part of a found secret that gives access; None if it looks like ordinary text.

    Of an assignment that is the value, if it mixes letters and figures: ``token = next_token``
    and ``password: required`` are no credentials. A bare run of hex digits as long as a common
    digest is a commit or checksum.
    """
    start, end = secret["start"], secret["end"]
    if secret["kind"] == "hex" and end - start in DIGESTS:
        return None
    if secret["kind"] == "assign":
        rule = next(k for k, r in enumerate(rules) if r.kind == "assign")
        start, end = _scanner(rules)[1][rule].match(text, start).span(rules[rule].group)
        value = text[start:end]
        if len(value) < 8 or not re.search("[0-9]", value) or not re.search("[A-Za-z]", value):
            return None
    return start, end


def redact(text: str, secrets: list[dict], rules: tuple[Rule, ...] = RULES) -> str:
    """The text with every credential replaced by its kind in angle brackets; overlaps merge.

    What names a credential stays, and so does what only looks like one, see :func:`_to_redact`.
    """
    parts, at = [], 0
    spans = [(span, s["kind"]) for s in secrets if (span := _to_redact(text, s, rules))]
    for (start, end), kind in sorted(spans, key=lambda found: found[0][0]):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


_SECRET = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("leftmost", pa.bool_())])


def secrets_column(spark: SparkSession, rules: tuple[Rule, ...] = RULES):
    """Column function: text to ``struct<secrets array<struct<kind, start, end, leftmost>>>``."""
    return text_function(
        spark, lambda texts: {"secrets": [find_secrets(t, rules) for t in texts]},
        "secrets array<struct<kind string, start long, end long, leftmost boolean>>", {"secrets": pa.list_(_SECRET)},
    )


def redacted_column(spark: SparkSession, rules: tuple[Rule, ...] = RULES):
    """Column function: text to the text without its secrets (null: null)."""
    mask = text_function(
        spark, lambda texts: {"text": [redact(t, find_secrets(t, rules), rules) for t in texts]},
        "text string", {"text": pa.string()},
    )
    return lambda text: F.when(F.col(text).isNotNull(), mask(text)["text"])


def _listed(secrets: Column) -> Column:
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(secrets, one))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document.

    Columns: ``doc_id``, the numbers of leftmost secrets of the first three kinds,
    ``base_sha256`` (digest of their list) and ``spans`` (the list of all secrets).
    """
    base = [r.kind for r in RULES[:3]]
    docs = read_table(spark, data_dir, "documents").select("doc_id", secrets_column(spark)("text").alias("found"))
    kept = F.filter("found.secrets", lambda s: s["leftmost"] & s["kind"].isin(base))
    docs = docs.select("doc_id", "found", kept.alias("kept"))
    counted = lambda kind: F.size(F.filter("kept", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select(
        "doc_id", *map(counted, base), F.sha2(_listed(F.col("kept")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found.secrets")).alias("spans"),
    )
