"""Secrets in texts, found through a trigram index.

A rule is a regular expression with the trigrams that each of its matches must hold,
as a Boolean query: every clause needs one of its alternatives, and an alternative
needs all its trigrams. The index lists, for each trigram of any query, the documents
that hold it. Intersecting its postings gives the candidates of a rule, which the
expression then verifies. A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches; those with a ``group`` shorter than ``least`` characters are dropped.

    Patterns hold no quote marks. ``literals`` are strings in lower case of which every match holds one; leave them
    empty when no such strings of three letters or more exist.
    """

    kind: str
    pattern: str
    literals: tuple[str, ...] = ()
    group: int = 0
    least: int = 1

    @property
    def trigrams(self) -> list[list[str]]:
        """For each literal, the trigrams that a text with it must hold."""
        return [sorted({x[i : i + 3] for i in range(len(x) - 2)}) for x in self.literals]


ASSIGN = Rule(
    "assign",
    r"((?i:password|passwd|secret|token|api_?key))[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9+/_.=-]+)",
    ("password", "passwd", "secret", "token", "apikey", "api_key"),
    group=2,
    least=8,
)
ACCESS = Rule("access", "AKIA[A-Z0-9]+", ("akia",), least=16)
HEX = Rule("hex", "[0-9a-f]{32,}")
# Formats that their issuers publish, beyond the three general kinds.
PRIVATE_KEY = Rule(
    "private_key",
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ("private key-----",),
)
CODE_HOST = Rule("code_host", r"\bgh[pousr]_[A-Za-z0-9]{36,}", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"))
CHAT = Rule("chat", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", ("xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-"))
WEB_TOKEN = Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", (".eyj",))

RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY, CODE_HOST, CHAT, WEB_TOKEN)

SPAN = "array<struct<start:int,kind:string,end:int>>"


def postings(docs: DataFrame, rules: Sequence[Rule], key: str, text: str) -> DataFrame:
    """The index: one row for each document and trigram of a rule that it holds."""
    wanted = sorted({t for r in rules for literal in r.trigrams for t in literal})
    held = ", ".join(f"if(contains(lower, '{t}'), '{t}', null)" for t in wanted)
    lower = docs.select(key, F.lower(text).alias("lower"))
    return lower.select(key, F.expr(f"explode(array_compact(array({held})))").alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[Rule], key: str, text: str) -> DataFrame:
    """For each document that may match, the kinds of the rules whose trigram query it meets.

    Postings meet by document, so a trigram that most documents hold is spread like
    the documents are.
    """
    held = postings(docs, rules, key, text).groupBy(key).agg(F.collect_set("trigram").alias("held"))

    def query(rule: Rule) -> str:
        return " or ".join("(" + " and ".join(f"array_contains(held, '{t}')" for t in x) + ")" for x in rule.trigrams)

    kinds = ", ".join(f"if({query(r)}, '{r.kind}', null)" for r in rules if r.literals)
    return held.selectExpr(f"`{key}` as _key", f"array_compact(array({kinds})) as _kinds").filter("size(_kinds) > 0")


def spans_of(rule: Rule, text: str) -> str:
    """SQL for start, kind and end of the rule's matches: leftmost, non-overlapping, in code points.

    The pieces between matches and the matches take turns, so their lengths add up to
    the positions.
    """
    pattern = f"r'{rule.pattern}'"
    matches = f"regexp_extract_all({text}, {pattern}, 0)"
    tested = f"regexp_extract_all({text}, {pattern}, {rule.group})"
    span = f"named_struct('start', done.at + part.`0`, 'kind', '{rule.kind}', 'end', done.at + part.`0` + part.`1`)"
    return f"""
        aggregate(
            arrays_zip(
                transform(split({text}, {pattern}, -1), x -> length(x)),
                transform({matches}, x -> length(x)),
                transform({tested}, x -> length(x))
            ),
            named_struct('at', 0, 'spans', cast(array() as {SPAN})),
            (done, part) -> named_struct(
                'at', done.at + part.`0` + coalesce(part.`1`, 0),
                'spans', if(part.`2` >= {rule.least}, concat(done.spans, array({span})), done.spans)
            ),
            done -> done.spans
        )"""


def find(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``secret_spans``: start, kind and end of every match, by start, then by rule.

    A null or empty text has none. Rows with the same key share their candidates, so
    repeated keys change nothing. A column of that name is replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() == "secret_spans"])
    found = candidates(docs, rules, key, text)
    joined = docs.join(found, F.col(key).eqNullSafe(F.col("_key")), "left")

    def asked(rule: Rule) -> str:
        indexed = f"array_contains(_kinds, '{rule.kind}') and " if rule.literals else ""
        return f"if({indexed}rlike(`{text}`, r'{rule.pattern}'), {spans_of(rule, f'`{text}`')}, null)"

    every = ", ".join(f"coalesce({asked(r)}, cast(array() as {SPAN}))" for r in rules)
    place = ", ".join(f"'{r.kind}', {i}" for i, r in enumerate(rules))
    ordered = f"""
        if(size(secret_spans) < 2, secret_spans, transform(
            array_sort(transform(secret_spans, x -> struct(x.start, map({place})[x.kind], x.kind, x.end))),
            x -> named_struct('start', x.start, 'kind', x.kind, 'end', x.end)
        ))"""
    spans = joined.select(*[F.col(c) for c in docs.columns], F.expr(f"concat({every})").alias("secret_spans"))
    return spans.withColumn("secret_spans", F.expr(ordered))


def redact(docs: DataFrame, spans: str = "secret_spans", text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of each span of ``text``; spans that overlap become one mark."""
    marked = f"""
        if(size({spans}) > 0, aggregate(
            {spans},
            named_struct('at', 0, 'parts', cast(array() as array<string>)),
            (done, x) -> named_struct(
                'at', greatest(done.at, x.end),
                'parts', if(x.start < done.at, done.parts,
                            concat(done.parts, array(substring(`{text}`, done.at + 1, x.start - done.at), '{mark}')))
            ),
            done -> concat(array_join(done.parts, ''), substring(`{text}`, done.at + 1))
        ), `{text}`)"""
    return docs.withColumn(text, F.expr(marked))
