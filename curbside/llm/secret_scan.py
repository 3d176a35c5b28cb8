"""Find and remove secrets in texts with one automaton for all rules.

A first pass over a text's bytes tells whether any rule applies; most texts end
there. In the others a second automaton, reading backwards, marks where matches
begin, and each match is then followed to its longest end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.automaton import Automaton

SPANS = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are taken from the left without overlap, each as
    long as can be; those that ``keep`` doesn't match as a whole are dropped. The
    first pass looks for ``sign``, which every kept match holds, or for ``pattern``.
    ``head`` matches by itself and begins every match; it is enough to find those."""
    kind: str
    pattern: str
    keep: str
    sign: str = ""
    head: str = ""


def _assigned(length: str) -> str:
    return (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]""" + length + ")")


_KEY_LINE = r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
#: What stands between the lines of a key, also in quoted or escaped text.
_BREAK = r"""(?:[\s"'\\,>]|\\[nrt])+"""
#: A key ends with its END line. Where that is missing, it ends with its last line of
#: base64: the lines are long but for the last one.
_KEY = (_KEY_LINE + r"(?:(?:-{0,4}[^-])*-----END [A-Z ]*PRIVATE KEY-----"
        r"|(?:\s+[A-Za-z-]+:\x20[^\n]*)*(?:" + _BREAK + "[A-Za-z0-9+/=]{16,})+(?:" + _BREAK + "[A-Za-z0-9+/=]+)?)?")

RULES = (
    Rule("assign", _assigned("+"), _assigned("{8,}")),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{32,}", "[0-9a-f]{32}"),
    Rule("private_key", _KEY, _KEY, _KEY_LINE, _KEY_LINE),
    Rule("hub_token", r"(gh[oprsu]|github_pat)_[A-Za-z0-9_]+", r"(gh[oprsu]|github_pat)_[A-Za-z0-9_]{20,}"),
    Rule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]+", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]+", r"AIza[A-Za-z0-9_-]{30,}"),
    Rule("pay_key", r"[rs]k_(live|test)_[A-Za-z0-9]+", r"[rs]k_(live|test)_[A-Za-z0-9]{16,}"),
    # A signed web token: header, claims and signature in base64; the first two begin with {".
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*"),
)


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.any = Automaton([r.sign or r.pattern for r in rules], anywhere=True)
        self.starts = Automaton([r.head or r.pattern for r in rules], anywhere=True, back=True)
        self.each = [(Automaton([r.pattern], anywhere=False), Automaton([r.keep], anywhere=False)) for r in rules]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """``kind, start, end`` in characters, by start and then by rule."""
        data = text.encode("utf-8", "surrogatepass")
        if not self.any.hits(data):
            return []
        found = []
        marks = self.starts.marks(data[::-1])[::-1]
        for k, (match, keep) in enumerate(self.each):
            at = 0
            for start, kinds in enumerate(marks):
                if k in kinds and start >= at:
                    at = match.longest(data, start)
                    if keep.longest(data[start:at], 0) == at - start:
                        found.append((start, k, at))
        chars, last = {0: 0}, 0  # of each place, counted once from one to the next
        for at in sorted({i for a, _, b in found for i in (a, b)}):
            chars[at] = chars[last] + len(data[last:at].decode("utf-8", "surrogatepass"))
            last = at
        return [(self.rules[k].kind, chars[a], chars[b]) for a, k, b in sorted(found)]


@lru_cache(4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text as ``kind, start, end`` in characters (end
    exclusive), by start and then in the order of ``rules``; none for NULL."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        scan = scanner(rules)
        return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in scan.spans(t)] if t else []
                          for t in texts], dtype=object)
    return spans(text.cast("string"))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; secrets
    that overlap become one mark. All rows and other columns stay as they are,
    NULL texts too."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        scan, out = scanner(rules), []
        for t in texts:
            parts, at = [], 0
            for _, start, end in scan.spans(t) if t else []:
                if start >= at:
                    parts += [t[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, t[at:]]) if parts else t)
        return pd.Series(out, dtype=object)
    return docs.withColumn(text_col, redacted(F.col(text_col).cast("string")))
