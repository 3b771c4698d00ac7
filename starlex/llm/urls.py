"""Classify web pages by URL, using explicit allow/block rules first and then a weighted term blocklist.

Rules are matched in the JVM with one join per distinct domain depth, so millions of rules cost no more per row
than a handful. An Aho-Corasick automaton then finds all terms in a single pass over each batch of URLs. A URL is
blocked if it contains one strict term, or several distinct soft terms whose total weight reaches the
threshold.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from importlib.resources import files
from urllib.parse import unquote

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlex.llm import frames
from starlex.llm.arrays import distinct
from starlex.llm.frames import quoted_col, make_text_udf, with_struct_fields
from starlex.runtime import create_small_df, stored

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_SCHEMA = "verdict string, host string, path string"
_TERMS_SCHEMA = (
    "strict_terms array<string>, soft_terms array<string>, soft_weight double"
)
_OUTPUT_COLUMNS = (
    "host",
    "path",
    "rule",
    "strict_terms",
    "soft_terms",
    "soft_weight",
    "verdict",
)
_BYTES_PER_RULE = 96


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError("A rule's verdict is 'allow' or 'block'.")


@dataclass(frozen=True)
class TermBlocklist:
    """Lowercase terms. Soft terms block a URL at ``soft_count`` distinct matches totalling at least ``soft_weight``."""

    strict: Sequence[str]
    soft: Mapping[str, float]
    soft_count: int = 2
    soft_weight: float = 1.0

    @classmethod
    def standard(cls) -> TermBlocklist:
        """Load the bundled blocklist, which covers adult, gambling, drug-selling, piracy and fraud sites."""
        rows = csv.DictReader(
            files(__package__).joinpath("url_terms.tsv").read_text().splitlines(),
            delimiter="\t",
        )
        return cls._of(
            (row["term"], row["strict"] == "true", float(row["weight"])) for row in rows
        )

    @classmethod
    def from_table(cls, terms: DataFrame) -> TermBlocklist:
        """Build a blocklist from a DataFrame of ``term``, ``strict`` and ``weight`` that is small enough to broadcast.

        Terms are lowercased and trimmed, and null or empty terms are skipped. A duplicated term is strict if any
        of its rows is, and takes the maximum weight; a missing weight defaults to 0.
        """
        term = F.lower(F.trim(F.regexp_replace("term", r"\s", " "))).alias("term")
        deduplicated_df = (
            terms.groupBy(term)
            .agg(F.bool_or("strict"), F.max(F.col("weight").cast("double")))
            .filter("term != ''")
        )
        if (
            deduplicated_df.agg(F.sum(F.octet_length("term") + 8)).first()[0] or 0
        ) > frames.MAX_BROADCAST_BYTES:
            raise ValueError(
                "These terms are too many to send to every task; give whole hosts as rules instead."
            )
        return cls._of(deduplicated_df.collect())

    @classmethod
    def _of(
        cls, rows: Iterable[tuple[str, bool | None, float | None]]
    ) -> TermBlocklist:
        rows = sorted(rows)
        soft_weights = {
            term: weight or 0.0 for term, strict, weight in rows if not strict
        }
        return cls([term for term, strict, _ in rows if strict], soft_weights)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    blocklist: TermBlocklist | None = None,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the matched terms, their ``soft_weight`` and a ``verdict``.

    ``rules`` may be a DataFrame of ``verdict``, ``host`` and ``path``; incomplete rows are ignored. The longest
    matching rule takes precedence, with ties broken by longer host and then in favour of blocking. If no rule
    matches, ``blocklist`` applies (the standard one by default). Terms are matched against the full
    percent-decoded URL, and only when not adjacent to a letter, so ``essex`` does not match ``sex``. The weight
    threshold is inclusive.

    A URL that is null, empty or lacks ``://`` has an empty host and path, so it matches no rule. Null URLs are
    allowed, and long URLs are not truncated. Rows are classified independently: duplicates are kept, and empty
    input gives empty output. Other columns pass through unless their names collide with an output column.
    """
    blocklist = blocklist or TermBlocklist.standard()
    rules = (
        rules
        if isinstance(rules, DataFrame)
        else create_small_df(pages.sparkSession, map(astuple, rules), _RULES_SCHEMA)
    )
    parsed_df = pages.select(
        F.struct(*map(quoted_col, pages.columns)).alias("row"),
        extract_host(quoted_col(url)).alias("host"),
        extract_path(quoted_col(url)).alias("path"),
    )
    classified_df = with_struct_fields(
        _with_best_rule(parsed_df, rules), _terms(F.col("row")[url], blocklist)
    )
    meets_soft_threshold = (F.size("soft_terms") >= blocklist.soft_count) & (
        F.col("soft_weight") >= blocklist.soft_weight
    )
    term_verdict = F.when(
        (F.size("strict_terms") > 0) | meets_soft_threshold, "block"
    ).otherwise("allow")
    classified_df = classified_df.withColumns(
        {
            "rule": F.col("best.name"),
            "verdict": F.coalesce("best.verdict", term_verdict),
        }
    )
    passthrough_columns = (
        name for name in pages.columns if name.lower() not in _OUTPUT_COLUMNS
    )
    return classified_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *_OUTPUT_COLUMNS,
    )


def _with_best_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``best`` matching rule. Rules too large to broadcast are materialised so a skewed join can be split."""
    rules = rules.filter(
        "verdict in ('allow', 'block') and host != '' and path is not null"
    )
    rule_name = F.concat("host", "path")
    host_depth = F.size(F.split("host", r"\."))
    depths, estimated_bytes = rules.agg(
        F.collect_set(host_depth),
        F.sum(2 * F.octet_length(rule_name) + _BYTES_PER_RULE),
    ).first()
    precedence_key = F.struct(
        F.length(rule_name),
        F.length("host"),
        "verdict",
        "path",
        rule_name.alias("name"),
    )
    domain_rules_df = rules.groupBy(F.col("host").alias("domain")).agg(
        F.collect_set(precedence_key).alias("rules")
    )
    domain_rules_df = (
        F.broadcast(domain_rules_df)
        if (estimated_bytes or 0) <= frames.MAX_BROADCAST_BYTES
        else stored(domain_rules_df, "url-rules")
    )

    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    pages = pages.withColumn("best", F.lit(None))
    for depth in depths or [1]:
        joined_df = pages.withColumn(
            "domain", F.substring_index("host", ".", -depth)
        ).join(domain_rules_df, "domain", "left")
        pages = joined_df.withColumn("best", F.greatest("best", best_match)).drop(
            "domain", "rules"
        )
    return pages


def _terms(url_col: Column, blocklist: TermBlocklist) -> Column:
    """Return a struct of the URL's distinct strict and soft terms, sorted alphabetically, and the total soft weight."""
    terms = sorted({*blocklist.strict, *blocklist.soft})
    term_array = pa.array(terms, pa.string())
    term_lengths = np.array(list(map(len, terms)), np.int64)
    is_strict = np.isin(terms, list(blocklist.strict))
    weights = np.array([blocklist.soft.get(t, 0.0) for t in terms])
    automaton = ahocorasick.Automaton()
    for term_id, term in enumerate(terms):
        automaton.add_word(term, term_id)
    automaton.make_automaton()

    def match_terms(urls: pa.Array) -> dict:
        # The batch is joined into one newline-delimited string, so replace newlines inside a URL with spaces.
        lines = pc.replace_substring_regex(urls.fill_null(""), r"\n|%0[Aa]", " ")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[
            0
        ].as_py()
        text = unquote(f"\n{joined}\n").lower()
        characters = np.frombuffer(text.encode("utf-32-le"), "<U1")
        match_ends, term_ids = np.fromiter(
            automaton.iter(text) if terms else (), (np.int64, 2)
        ).T
        is_whole_word = ~np.char.isalpha(
            characters[match_ends - term_lengths[term_ids]]
        ) & ~np.char.isalpha(characters[match_ends + 1])
        matches = distinct(
            (
                np.searchsorted(
                    np.flatnonzero(characters == "\n"), match_ends[is_whole_word]
                )
                - 1
                << 32
            )
            + term_ids[is_whole_word]
        )
        rows, term_ids = matches >> 32, matches & 0xFFFFFFFF

        def build_term_lists(mask: np.ndarray) -> pa.Array:
            bounds = np.searchsorted(rows[mask], np.arange(len(lines) + 1)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(bounds, term_array.take(term_ids[mask]))

        is_soft = ~is_strict[term_ids]
        soft_weight = np.bincount(rows[is_soft], weights[term_ids[is_soft]], len(lines))
        return {
            "strict_terms": build_term_lists(~is_soft),
            "soft_terms": build_term_lists(is_soft),
            "soft_weight": soft_weight,
        }

    return make_text_udf(match_terms, _TERMS_SCHEMA)(F.make_valid_utf8(url_col))
