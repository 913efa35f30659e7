"""Match findings and raw bytes against investigators' watchlists of addresses, domains and keywords."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, decode, levenshtein

from sectorsift.common.joins import Lookup, lookup_join
from sectorsift.functions import columns as C
from sectorsift.functions.descent import CONTAINERS_ONLY
from sectorsift.operators.archive import email_occurrences
from sectorsift.operators.images import scan_images
from sectorsift.operators.tiles import Tiling

AUTOMATON_BYTES = 2 << 20

_SEARCH_SLICE_BYTES = 1 << 20


def normalize_terms(watch_terms: DataFrame, *kinds: str) -> DataFrame:
    """Normalize terms of the given kinds for matching and drop blank ones."""
    terms = watch_terms.filter(col("term_kind").isin(*kinds)).withColumn(
        "term", C.normalize_term("term")
    )
    return terms.filter("term != ''")


def match_watchlist(findings: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Return one row per email finding and matching `term_id`, for batch or streaming input.

    An address term matches that address; a domain term matches the domain and its subdomains. Each
    finding is exploded into its few candidate terms, which turns suffix matching into an equi-join.
    """
    domain = "substring_index(lower(artifact), '@', -1)"
    candidate_terms = f"""inline(array_prepend(
        transform(split({domain}, '[.]'),
                  (label, n) -> named_struct('term_kind', 'domain', 'term', substring_index({domain}, '.', -n - 1))),
        named_struct('term_kind', 'address', 'term', lower(artifact))))"""
    probes = findings.filter(C.is_email()).selectExpr("*", candidate_terms)
    hits = lookup_join(
        probes, normalize_terms(watch_terms, "address", "domain"), ["term", "term_kind"]
    )
    return hits.select("term_id", *findings.columns)


def find_lookalike_domains(
    archive: DataFrame, watch_terms: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find archived domains at edit distance 1 to `max_edits` from a watchlist domain, with address and image counts.

    Each distinct domain is compared once, and only against terms of similar length.
    """
    occurrences = email_occurrences(archive).withColumn(
        "domain", C.extract_domain("address")
    )
    domains = (
        occurrences.select("domain").distinct().withColumn("length", F.length("domain"))
    )
    terms = normalize_terms(watch_terms, "domain").selectExpr(
        "term_id",
        "term",
        f"explode(sequence(length(term) - {max_edits:d}, length(term) + {max_edits:d})) AS length",
    )
    fuzzy_matches = Lookup(
        lookup_join(domains, terms, ["length"])
        .select(
            "term_id",
            "domain",
            levenshtein("domain", "term", max_edits).alias("edit_distance"),
        )
        .filter("edit_distance > 0")
    )
    counts = (
        fuzzy_matches.join_to(occurrences, ["domain"], "left_semi")
        .groupBy("domain")
        .agg(
            count_distinct("address").alias("n_addresses"),
            count_distinct("path").alias("n_images"),
        )
    )
    return fuzzy_matches.join_to(counts, ["domain"]).select(
        *fuzzy_matches.table.columns, "n_addresses", "n_images"
    )


def scan_keywords(
    reads: DataFrame,
    watch_terms: DataFrame,
    tiling: Tiling = Tiling(),
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Find all keyword occurrences in one scan of the images, including across range boundaries and in containers.

    Matching is literal and ASCII case-insensitive. Tasks search for keyword prefixes, shortened as needed to
    fit in `automaton_bytes`, and a join against the full keywords verifies the candidate matches.
    """
    keywords = normalize_terms(watch_terms, "keyword")
    terms = Lookup(
        keywords.select(
            "term_id",
            decode(col("term").cast("binary"), "ISO-8859-1").alias("artifact"),
        )
    )
    prefix_len = max_len = (
        terms.table.select(F.max(F.length("artifact"))).first()[0] or 1
    )
    while True:
        prefixes = terms.table.selectExpr(
            f"left(artifact, {prefix_len}) AS opening", "length(artifact)"
        ).distinct()
        if (
            prefix_len == 1
            or (prefixes.select(F.sum(F.length("opening"))).first()[0] or 0)
            <= automaton_bytes
        ):
            break
        prefix_len //= 2
    rules = replace(
        CONTAINERS_ONLY,
        find_keywords=(
            None if terms.is_empty else _build_keyword_matcher(prefixes.collect())
        ),
    )
    tiling = replace(
        tiling,
        after=max(tiling.after, max_len),
        edge=tiling.edge and max(tiling.edge, max_len),
    )
    hits = scan_images(
        reads.limit(0) if terms.is_empty else reads, rules, tiling
    ).filter("artifact_class = 'keyword'")
    return terms.join_to(hits, ["artifact"]).select(
        "term_id", "path", "recursion_prefix", "byte_offset", "depth"
    )


def _build_keyword_matcher(
    prefixes: Iterable[tuple[str, int]],
) -> Callable[[bytes], Iterator[tuple[int, str]]]:
    """Build an Aho-Corasick matcher from (prefix, keyword length) pairs.

    Input is searched in slices to bound memory use, because the automaton converts it to wide characters.
    """
    automaton, overlap = ahocorasick.Automaton(), 0
    for prefix, length in prefixes:
        automaton.add_word(
            prefix, (len(prefix), [*automaton.get(prefix, (0, []))[1], length])
        )
        overlap = max(overlap, length)
    automaton.make_automaton()

    def find_matches(data: bytes) -> Iterator[tuple[int, str]]:
        for base in range(0, len(data), _SEARCH_SLICE_BYTES):
            text = (
                data[base : base + _SEARCH_SLICE_BYTES + overlap]
                .lower()
                .decode("latin-1")
            )
            for end_index, (prefix_len, lengths) in automaton.iter(text):
                if (start := end_index + 1 - prefix_len) < _SEARCH_SLICE_BYTES:
                    yield from (
                        (base + start, text[start : start + n])
                        for n in lengths
                        if start + n <= len(text)
                    )

    return find_matches
