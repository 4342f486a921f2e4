"""Fingerprint documents as three-level Merkle trees: root, sections and paragraphs.

Equal roots mean equal texts. When roots differ, only sections with differing digests are
traversed, and their unmatched paragraphs are reported as edits. Trees are a fraction of the size
of their texts, so two versions of a corpus can be compared without shuffling the text.

A paragraph is a line including its line break. A section ends at a blank line, or at a paragraph
selected by its digest (one in eight on average). These boundaries are content-defined, so an
insertion does not affect later sections.
"""

from collections import Counter
from hashlib import sha256
from io import BytesIO
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marketscreen.llm.batches import map_texts

DIGEST_BYTES = 16
SECTION_PARAGRAPHS = 8

# ``sections`` and ``paragraphs`` each hold one level's concatenated digests. Offsets are measured
# in paragraphs for ``section_ends`` and in code points for ``paragraph_ends``.
TREE = (
    "struct<root string, sections binary, section_ends array<int>,"
    " paragraphs binary, paragraph_ends array<int>>"
)
_SPANS = "array<struct<start int, end int>>"
COMPARISON = f"struct<likeness double, removed {_SPANS}, added {_SPANS}>"


def merkle_tree(text: Column | str = "text") -> Column:
    """Build a text's ``TREE`` struct, with a hex SHA-256 ``root``. Null is treated as empty."""
    return map_texts(text, _build_tree, TREE)


def diff_trees(old: Column | str, new: Column | str) -> Column:
    """Compute the diff between two Merkle trees.

    ``removed`` holds spans of the old text and ``added`` spans of the new one, as end-exclusive
    code point offsets. Moved paragraphs appear in neither; for duplicate paragraphs, only the extra
    copies do. ``likeness`` is the fraction of both texts outside those spans, or 1 if both are empty.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(COMPARISON))

    @arrow_udf(COMPARISON)
    def diff_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_diff(a.as_py(), b.as_py()) for a, b in zip(old_trees, new_trees)],
            arrow_type,
        )

    return diff_batch(old, new)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and Merkle ``tree`` of each row.

    Null and empty texts have the same root, and long texts are not truncated. Duplicate rows and
    null ``doc_id`` values are preserved, other columns are ignored, and empty input yields no
    rows.
    """
    return docs.select("doc_id", merkle_tree().alias("tree"))


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two ``fingerprint_documents`` results, returning a row per ``doc_id`` whose root changed.

    Null IDs and IDs present on only one side are skipped. If an ID has several trees, the one with
    the smallest root is used. See ``diff_trees`` for the output columns.
    """

    def deduplicate_trees(trees: DataFrame, alias: str) -> DataFrame:
        return trees.groupBy("doc_id").agg(F.min("tree").alias(alias))

    pairs = deduplicate_trees(old, "old").join(deduplicate_trees(new, "new"), "doc_id")
    changed = pairs.where(col("old.root") != col("new.root"))
    edits = changed.select("doc_id", diff_trees("old", "new").alias("edits"))
    return edits.select("doc_id", "edits.*")


def _build_tree(text: bytes) -> tuple:
    """Build a Merkle tree. A per-level hash prefix provides domain separation between levels."""
    paragraphs = BytesIO(text).readlines()
    leaves = [
        sha256(b"\0" + paragraph).digest()[:DIGEST_BYTES] for paragraph in paragraphs
    ]
    section_ends = [
        end
        for end, (paragraph, leaf) in enumerate(zip(paragraphs, leaves), 1)
        if paragraph.isspace()
        or leaf[0] % SECTION_PARAGRAPHS == 0
        or end == len(leaves)
    ]
    sections = b"".join(
        sha256(b"\1" + b"".join(leaves[start:end])).digest()[:DIGEST_BYTES]
        for start, end in pairwise([0, *section_ends])
    )
    paragraph_ends = list(
        accumulate(len(paragraph.decode()) for paragraph in paragraphs)
    )
    root = sha256(b"\2" + sections).hexdigest()
    return root, sections, section_ends, b"".join(leaves), paragraph_ends


def _compute_diff(old: dict, new: dict) -> tuple:
    if old["root"] == new["root"]:
        return 1.0, [], []
    sections = [
        _get_node_digests(tree["sections"], range(len(tree["section_ends"])))
        for tree in (old, new)
    ]
    old_leaves = _get_leaf_digests(old, _find_unmatched_nodes(*sections))
    new_leaves = _get_leaf_digests(new, _find_unmatched_nodes(*reversed(sections)))
    removed = _merge_paragraph_spans(old, _find_unmatched_nodes(old_leaves, new_leaves))
    added = _merge_paragraph_spans(new, _find_unmatched_nodes(new_leaves, old_leaves))
    total_length = sum(old["paragraph_ends"][-1:] + new["paragraph_ends"][-1:])
    return (
        1 - sum(end - start for start, end in removed + added) / total_length,
        removed,
        added,
    )


def _get_node_digests(level: bytes, indices: range | list[int]) -> dict[int, bytes]:
    return {
        index: level[index * DIGEST_BYTES : (index + 1) * DIGEST_BYTES]
        for index in indices
    }


def _get_leaf_digests(tree: dict, section_indices: list[int]) -> dict[int, bytes]:
    bounds = [0, *tree["section_ends"]]
    leaf_indices = [
        leaf
        for section in section_indices
        for leaf in range(*bounds[section : section + 2])
    ]
    return _get_node_digests(tree["paragraphs"], leaf_indices)


def _find_unmatched_nodes(
    nodes: dict[int, bytes], other: dict[int, bytes]
) -> list[int]:
    """Return the indices of nodes left after matching digests one-to-one against ``other``."""
    remaining_counts = Counter(other.values())
    unmatched = []
    for index, digest in nodes.items():
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        else:
            unmatched.append(index)
    return unmatched


def _merge_paragraph_spans(
    tree: dict, paragraph_indices: list[int]
) -> list[tuple[int, int]]:
    """Convert paragraph indices to text spans, merging adjacent spans."""
    bounds = [0, *tree["paragraph_ends"]]
    spans: list[tuple[int, int]] = []
    for index in paragraph_indices:
        start = (
            spans.pop()[0] if spans and spans[-1][1] == bounds[index] else bounds[index]
        )
        spans.append((start, bounds[index + 1]))
    return spans
