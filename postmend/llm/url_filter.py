"""Judging page addresses by host rules and a weighted vocabulary.

A rule for the page's host and path decides when there is one.  Otherwise the
words in the address do: one strict term, or soft terms of several kinds,
block the page.  The vocabulary is a text file beside this module.  An
Aho-Corasick automaton finds all terms in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Host and path prefix -> verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

SOFT_HITS = 2


class Term(NamedTuple):
    """A term of the vocabulary; ``family`` numbers the line that it shares with its other forms."""

    text: str
    weight: str
    place: str
    family: int


def read_terms(text: str) -> list[Term]:
    """The terms of a vocabulary file: on each line a weight, a place and the forms of a term.

    ``url_terms.txt`` says what weights and places mean.
    """
    terms = []
    for number, line in enumerate(text.splitlines()):
        weight, place, *forms = line.partition("#")[0].split() or ("", "")
        if forms and (weight not in ("strict", "soft", "harmless") or place not in ("word", "edge")):
            raise ValueError(f"line {number + 1} has no known weight and place: {line}")
        terms += [Term(form.lower(), weight, place, number) for form in forms]
    return terms


TERMS = read_terms(files(__package__).joinpath("url_terms.txt").read_text("utf-8"))

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, in lower case, and the path."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return _ascii_lower(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits the host or a parent domain of it and starts the path, else null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def unwanted_terms(terms: Sequence[Term], soft_hits: int):
    """A column function: whether an address holds a strict term or soft ones of ``soft_hits`` families.

    Case does not matter, and terms inside a harmless one do not count.
    """
    terms = [tuple(term) for term in terms]

    @F.pandas_udf("boolean")
    def blocked(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term[0], term)
        automaton.make_automaton()

        def judge(url: str | None) -> bool:
            text = f" {(url or '').lower()} "
            found = []
            for last, (term, weight, place, family) in automaton.iter(text):
                first = last + 1 - len(term)
                edges = (not text[first - 1].isalnum()) + (not text[last + 1].isalnum())
                if edges == 2 or (edges and place == "edge"):
                    found.append((-last, weight != "harmless", first, weight, family))
            counted = set()
            harmless_from = len(text)  # where the longest harmless term reaching this far begins
            for _, counts, first, weight, family in sorted(found):
                if not counts:
                    harmless_from = min(harmless_from, first)
                elif first < harmless_from:
                    counted.add((weight, family))
            return any(weight == "strict" for weight, _ in counted) or len(counted) >= soft_hits

        for batch in urls:
            yield batch.map(judge).astype(bool)

    return blocked


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str] = RULES,
    terms: Sequence[Term] = TERMS,
    soft_hits: int = SOFT_HITS,
) -> DataFrame:
    """Every page with its host, path, deciding rule and verdict (``allow`` or ``block``).

    A null address, or one without ``://``, has an empty host and path and fits no
    rule; its words still count.  Repeated rows are judged alike, an empty table
    gives no rows, and other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_words = F.when(unwanted_terms(terms, soft_hits)(F.col("url")), "block").otherwise("allow")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    return ruled.withColumn("verdict", F.coalesce(by_rule, by_words)).select("page_id", "host", "path", "rule", "verdict")
