"""URL filter: a weighted vocabulary matched by Aho-Corasick, overruled by host and path rules.

Terms are strict or soft. A term counts only where no letter or digit touches it,
so ``win`` does not fire inside ``window``. One strict term, or several distinct soft
terms, block a url; everything else is allowed. Rules like ``example.net/en/``
decide before the vocabulary does.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from spendlake.llm.tables import read
from spendlake.session import ship_by_value

#: Terms that block a url alone: adult content, gambling, piracy and malware.
STRICT_TERMS = (
    "casino", "jackpot", "keygen", "malware", "phishing", "poker", "porn", "porno", "roulette", "sex",
    "slots", "torrent", "viagra", "warez", "xxx",
)
#: Terms that are common on spam hosts but harmless alone.
SOFT_TERMS = (
    "adult", "bet", "bets", "betting", "bonus", "cheap", "coupon", "crack", "deal", "discount", "free", "hot",
    "loan", "lucky", "pills", "prize", "promo", "sale", "win", "winner",
)
#: Host and path prefixes with a fixed verdict; the longest that fits a url wins.
HOST_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_SCHEMA = (
    "page_id long, host string, path string, rule string, verdict string, "
    "strict_terms array<string>, soft_terms array<string>"
)
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(_UPPER), slash + path


def longest_rule(host: str, path: str, rules: Mapping[str, tuple[tuple[str, str], ...]]) -> str | None:
    """The longest rule whose host is ``host`` or a parent domain and whose path begins ``path``."""
    best = None
    while host:
        for rule, prefix in rules.get(host, ()):
            if path.startswith(prefix) and (best is None or len(rule) > len(best)):
                best = rule
        host = host.partition(".")[2]
    return best


def vocabulary_hits(text: str, automaton) -> tuple[list[str], list[str]]:
    """Distinct strict and soft terms that stand in ``text`` with no letter or digit beside them."""
    strict, soft = set(), set()
    for last, (term, is_strict) in automaton.iter(text):
        first = last - len(term) + 1
        if (first == 0 or not text[first - 1].isalnum()) and not text[last + 1 : last + 2].isalnum():
            (strict if is_strict else soft).add(term)
    return sorted(strict), sorted(soft)


def judge_urls(
    pages: DataFrame,
    strict_terms: Iterable[str] = STRICT_TERMS,
    soft_terms: Iterable[str] = SOFT_TERMS,
    soft_limit: int = 2,
    rules: Mapping[str, str] = HOST_RULES,
) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url); other columns are ignored.

    A url is blocked by one strict term or by ``soft_limit`` distinct soft terms,
    unless a rule fits it. A NULL or malformed url has an empty host and path, fits no
    rule, and is judged on its text alone. Repeated rows give repeated results.
    """
    words = {**{t.lower(): False for t in soft_terms}, **{t.lower(): True for t in strict_terms}}
    by_host: dict[str, tuple[tuple[str, str], ...]] = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        by_host[host] = (*by_host.get(host, ()), (rule, slash + path))
    verdicts = dict(rules)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term, is_strict in words.items():
            automaton.add_word(term, (term, is_strict))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for page_id, url in zip(batch["page_id"], batch["url"]):
                host, path = split_url(url)
                strict, soft = vocabulary_hits((url or "").lower(), automaton) if words else ([], [])
                rule = longest_rule(host, path, by_host)
                blocked = bool(strict) or len(soft) >= soft_limit
                verdict = verdicts[rule] if rule else "block" if blocked else "allow"
                rows.append((page_id, host, path, rule, verdict, strict, soft))
            out = pd.DataFrame(rows, columns=_COLUMNS)
            out["page_id"] = out["page_id"].astype("Int64")
            yield out

    return pages.select("page_id", "url").mapInPandas(judge, _SCHEMA)


_COLUMNS = [field.split()[0] for field in _SCHEMA.split(", ")]


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block the url of every crawled page, so that spam hosts are never fetched or kept."""
    return judge_urls(read(spark, tables_dir, "pages"))


ship_by_value(sys.modules[__name__])
