"""Detect credentials in a corpus and classify them by owner and repository counts.

A tutorial key appears under many unrelated owners, whereas a leaked key appears under a single
owner, however often it was copied. Scan tasks emit candidate values only as SHA-256 hashes.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from math import log2
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, when

from marketscreen.llm.batches import map_chunks
from marketscreen.operators.joins import salted_join
from marketscreen.workspace import materialize


class Detector(NamedTuple):
    """A regex detector for one kind of secret.

    The last capture group of ``pattern`` is a candidate if ``accepts`` matches at its start.
    Matches are leftmost and non-overlapping. ``pattern`` must be valid in both RE2 and Python.
    """

    kind: str
    pattern: str
    accepts: str = ""


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        accepts=r".{6}",
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", r"([0-9a-f]{24,})"),
    Detector(
        "opaque", r"([A-Za-z0-9+_-]{24,})", accepts=r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"
    ),
)
# Substrings that indicate a placeholder rather than a real secret.
PLACEHOLDERS = (
    "changeme",
    "dummy",
    "example",
    "password",
    "redacted",
    "sample",
    "xxxx",
    "your",
)

_CANDIDATES_SCHEMA = (
    "array<struct<kind string, start int, end int, match_start int, match_end int, "
    "hash binary, looks_live boolean>>"
)


@dataclass(frozen=True)
class OwnershipRule:
    """Thresholds for classifying a candidate as a likely secret or a widely copied example.

    A value is an example if it appears under at least ``example_owners`` owners, or under multiple
    owners in at least ``example_repositories`` repositories. ``min_entropy`` is in bits per
    character.
    """

    example_owners: int = 3
    example_repositories: int = 20
    min_length: int = 8
    min_entropy: float = 2.5
    detectors: tuple[Detector, ...] = DETECTORS


def scan_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    rule: OwnershipRule = OwnershipRule(),
) -> DataFrame:
    """Return one row per candidate occurrence, with corpus-wide counts and a ``verdict``.

    ``start`` and ``end`` delimit the value. ``match_start`` and ``match_end`` delimit the full
    match, including e.g. the variable name in an assignment. Offsets are in code points and
    end-exclusive. ``verdict`` is, in order of precedence, ``example`` (widely copied),
    ``placeholder`` (unlikely to be a real secret), ``shared`` (multiple owners) or ``live``.
    Repositories are identified by the composite key of owner and name.

    Null texts, empty texts and empty input produce no rows; long texts are not truncated. A null
    owner or repository counts as a distinct value, and a null ``doc_id`` is passed through.
    Duplicate rows produce duplicate findings but do not affect counts. Other columns are ignored.
    """
    candidates = materialize(
        docs.select(
            "doc_id",
            col(repository).alias("repository"),
            col(owner).alias("owner"),
            inline(
                map_chunks("text", partial(_scan_batch, rule=rule), _CANDIDATES_SCHEMA)
            ),
        )
    )
    by_owner = (
        candidates.select("hash", "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
    )
    hash_counts = (
        by_owner.count()
        .groupBy("hash")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    is_shared = col("n_owners") > 1
    is_example = (col("n_owners") >= rule.example_owners) | (
        is_shared & (col("n_repositories") >= rule.example_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(~col("looks_live"), "placeholder")
        .when(is_shared, "shared")
        .otherwise("live")
    )
    return salted_join(candidates, hash_counts, ["hash"], spread_by="doc_id").select(
        *candidates.columns, "n_owners", "n_repositories", verdict.alias("verdict")
    )


def _scan_batch(texts: pa.Array, rule: OwnershipRule) -> list[list[tuple]]:
    """Prefilter texts in one linear regex pass, then decode and scan only the few that match."""
    combined_pattern = "|".join(detector.pattern for detector in rule.detectors)
    match_mask = pc.match_substring_regex(texts, combined_pattern).to_pylist()
    return [
        _find_candidates(texts[i].as_py().decode(), rule) if has_match else []
        for i, has_match in enumerate(match_mask)
    ]


def _find_candidates(text: str, rule: OwnershipRule) -> list[tuple]:
    candidates = []
    for kind, pattern, accept_pattern in rule.detectors:
        for match in re.finditer(pattern, text, re.ASCII):
            value = match[match.lastindex]
            if re.match(accept_pattern, value):
                digest = sha256(value.encode()).digest()
                spans = *match.span(match.lastindex), *match.span()
                candidates.append(
                    (kind, *spans, digest, _is_likely_secret(value, rule))
                )
    return candidates


def _is_likely_secret(value: str, rule: OwnershipRule) -> bool:
    entropy = sum(n * log2(len(value) / n) for n in Counter(value).values()) / len(
        value
    )
    is_placeholder = any(placeholder in value.lower() for placeholder in PLACEHOLDERS)
    return (
        len(value) >= rule.min_length
        and entropy >= rule.min_entropy
        and not is_placeholder
    )
