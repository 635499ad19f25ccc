"""URL filter: site rules, then a weighted vocabulary.

One Aho-Corasick pass finds all terms in a URL.  A term counts where no letter or
digit adjoins it.  One strict term blocks; soft terms block when the weights of the
distinct ones reach ``SOFT_LIMIT``.  Rules for hosts and paths take precedence over
terms: the longest rule that fits decides.

URLs that are null or have no ``://`` have an empty host and path; no rule fits
them, and null ones hold no terms.  Upper case is folded for A-Z only.  Rows are
judged one by one; other columns of the input are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Terms that block a URL on their own.
STRICT_TERMS = (
    "bestiality", "camgirls", "camsex", "hardcore-sex", "hentai", "livesex", "porn", "porno",
    "pornhub", "pornstar", "sexcam", "sexcams", "sextube", "xhamster", "xnxx", "xvideos", "xxx",
)
#: Terms that block a URL together, with their weights.
SOFT_TERMS = {
    "adult": 1, "bet": 1, "betting": 1, "bonus": 1, "cam": 1, "casino": 2, "dating": 1, "erotic": 2,
    "escort": 2, "gamble": 2, "hot": 1, "jackpot": 2, "milf": 2, "naked": 2, "nude": 2, "poker": 1,
    "sex": 2, "sexy": 2, "slots": 1, "torrent": 1, "viagra": 2, "warez": 2,
}
SOFT_LIMIT = 3
_FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with its subdomains, below a path."""

    verdict: str  # "allow" or "block"
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[SiteRule]) -> Column:
    """(name, verdict) of the longest rule that fits, or null."""
    longest = sorted(rules, key=lambda rule: (len(rule.host), len(rule.path)), reverse=True)
    found = [
        F.when(
            ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path)),
            F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in longest
    ]
    return F.coalesce(*found, F.lit(None).cast("struct<name:string,verdict:string>"))


def url_terms(strict: tuple[str, ...] = STRICT_TERMS, soft: dict[str, int] = SOFT_TERMS):
    """A column function: (n_strict, soft_weight) of a URL column."""
    weights = {**soft, **dict.fromkeys(strict, 0)}  # 0 marks strict terms

    @F.arrow_udf("n_strict int, soft_weight int")
    def terms(urls: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()
        strict_counts, soft_weights = [], []
        for url in urls.to_pylist():
            text, n, found = (url or "").translate(_FOLD), 0, {}
            for end, (term, weight) in automaton.iter(text):
                start = end + 1 - len(term)
                if not text[max(start - 1, 0) : start].isalnum() and not text[end + 1 : end + 2].isalnum():
                    n += not weight
                    found[term] = weight
            strict_counts.append(n)
            soft_weights.append(sum(found.values()))
        return pa.StructArray.from_arrays([pa.array(strict_counts, pa.int32()), pa.array(soft_weights, pa.int32())], ["n_strict", "soft_weight"])

    return terms


def term_verdict(terms: Column) -> Column:
    return F.when((terms["n_strict"] > 0) | (terms["soft_weight"] >= SOFT_LIMIT), "block").otherwise("allow")
