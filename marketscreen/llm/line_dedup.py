"""Remove near-duplicate lines across a corpus using MinHash LSH.

Each line gets a MinHash signature of its character shingles, and distinct lines that match in a
band share a bucket. Lines in a bucket are linked if the exact Jaccard similarity of their
shingles meets the threshold. Only the first occurrence in each connected component is kept.

Buckets are never expanded into all pairs. Each line (a follower) is compared with the bucket's most
frequent line (the leader), which connects a cluster of near-duplicates in linear time. Only lines
dissimilar to the leader are then compared with the rest of the bucket in a tiled join, so the
components match those of an all-pairs comparison.

Every step is a built-in Spark operation, so the executors run no Python.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, log
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    bit_count,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    explode,
    explode_outer,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ltrim,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from marketscreen.functions.columns import evaluate_once, with_pushdown_barrier
from marketscreen.llm.corpus import (
    ROW_KEY_SCHEMA,
    to_keyed_rows,
    row_key,
    text_or_empty,
)
from marketscreen.operators.components import connected_components
from marketscreen.workspace import materialize_and_clean_up, materialize

# Shingles batched into each update of the min aggregates. Doubling this is slower.
_SHINGLES_PER_ROW = 32
_LONGEST_SHIFT = 44
_FOLLOWERS_PER_GROUP = 32
_LINES_PER_TILE = 1024
_PARITIES = [f"parity_{index}" for index in range(16)]
_PLACE = ("doc_id", "digest", "number")

_Permutation = Callable[[Column], Column]


@dataclass(frozen=True)
class LineRule:
    """MinHash LSH settings: a Jaccard ``similarity`` threshold over ``shingle_chars``-long shingles.

    Each band has ``band_rows`` hashes. The band count is chosen so that a pair at the threshold
    shares a bucket with probability ``recall``; more similar pairs are more likely to. More rows
    per band produce fewer false-positive candidates.
    """

    shingle_chars: int = 9
    similarity: float = 0.8
    band_rows: int = 4
    recall: float = 0.99

    def __post_init__(self) -> None:
        ratios_valid = 0 < self.similarity < 1 and 0 < self.recall < 1
        if not ratios_valid or min(self.shingle_chars, self.band_rows) < 1:
            raise ValueError(
                f"shares must lie between 0 and 1, and sizes be positive: {self}"
            )

    @property
    def bands(self) -> int:
        return ceil(log(1 - self.recall) / log(1 - self.similarity**self.band_rows))


def dedup_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and list their 0-based numbers in ``removed_lines``.

    Lines are split on line feeds. Occurrences are ordered by ``doc_id`` (nulls last), row digest
    and line number, and the first is kept. Lines shorter than a shingle match only exact
    duplicates, and long lines are not truncated. Lines and shingles are compared by 64-bit hash.

    Blank lines are always kept, so null and empty texts are unchanged. Duplicate rows count as one
    document and are each returned with the same result. Other columns are preserved, except that an
    existing ``removed_lines`` is overwritten. Empty input yields no rows.
    """
    first_occurrences = materialize_and_clean_up(
        lambda: find_first_occurrences(docs, rule)
    )
    joined = to_keyed_rows(docs).join(
        first_occurrences.hint("shuffle_hash"), "key", "left"
    )
    with_lines = joined.select(
        "document",
        "numbers",
        with_pushdown_barrier(_split_lines("document.text")).alias("lines"),
    )
    non_blank_numbers = transform(
        "lines", lambda line, number: when(_is_non_blank(line), number)
    )
    removed_numbers = array_except(
        array_compact(non_blank_numbers), coalesce("numbers", array())
    )
    retained_numbers = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduped_text = array_join(
        transform(retained_numbers, lambda number: get("lines", number)), "\n"
    )
    text = when(size("removed") > 0, deduped_text).otherwise(col("document.text"))
    deduped_doc = (
        col("document")
        .withField("text", text)
        .withField("removed_lines", col("removed"))
    )
    with_removed = with_lines.withColumn("removed", removed_numbers)
    return with_removed.select(deduped_doc.alias("document")).select("document.*")


def find_first_occurrences(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return, per row ``key``, the ``numbers`` of the lines that occur first in their component."""
    keyed_docs = docs.select(row_key().alias("key"), "text")
    signatures = materialize(compute_band_keys(_distinct_lines(keyed_docs), rule))
    members = materialize(_find_candidate_buckets(signatures))
    candidates = materialize(
        signatures.select("id", *_PLACE).join(
            members.hint("shuffle_hash"), "id", "left_semi"
        )
    )
    components = connected_components(
        _build_similarity_edges(
            members, _lookup_line_texts(candidates, keyed_docs), rule
        )
    )

    positions = signatures.select(*_PLACE).unionByName(
        _find_duplicate_lines(candidates, components), True
    )
    retained_numbers = array_except(collect_list("number"), collect_list("lost"))
    return (
        positions.repartition("doc_id", "digest")
        .groupBy("doc_id", "digest")
        .agg(retained_numbers.alias("numbers"))
        .select(_occurrence_row_key(), "numbers")
    )


def compute_band_keys(lines: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Replace ``line`` with its LSH ``buckets``, one per band. Other columns must form a unique key."""
    key_columns = lines.drop("line").columns
    batches = (
        lines.select(*key_columns, _last_byte_per_char(col("line")).alias("chars"))
        .withColumn("last", _last_shingle_start(col("chars"), rule.shingle_chars))
        .withColumn("run", explode(sequence(lit(1), "last", lit(_SHINGLES_PER_ROW))))
    )
    hashes = {
        f"hash_{n}": _hash_shingle(
            col("chars"), least(col("run") + n, "last"), rule.shingle_chars
        )
        for n in range(_SHINGLES_PER_ROW)
    }
    shingles = list(map(col, hashes))
    buckets = _compute_lsh_buckets(
        lambda permute: F.min(least(*map(permute, shingles))), rule
    )
    return (
        batches.withColumns(hashes).groupBy(*key_columns).agg(buckets.alias("buckets"))
    )


def compute_line_signatures(text: Column | str, rule: LineRule = LineRule()) -> Column:
    """Return the ``number``, hash ``id`` and LSH ``buckets`` (one per band) of each non-blank line.

    The buckets match those from ``compute_band_keys``, which is much faster for a whole corpus.
    """

    def compute_buckets(hashes: Column) -> Column:
        return _compute_lsh_buckets(
            lambda permute: array_min(transform(hashes, permute)), rule
        )

    def build_signature(line: Column, number: Column) -> Column:
        band_keys = evaluate_once(
            _hash_shingles(_last_byte_per_char(line), 1, rule), compute_buckets
        ).alias("buckets")
        signature = struct(
            number.alias("number"), xxhash64(line).alias("id"), band_keys
        )
        return when(_is_non_blank(line), signature)

    return array_compact(transform(_split_lines(text), build_signature))


def _split_lines(text: Column | str) -> Column:
    return split(text_or_empty(text), "\n")


def _is_non_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\r")) != ""


def _first_occurrence(*payload: str) -> Column:
    """Aggregate to a struct holding the first occurrence's position and ``payload`` columns."""
    return F.min(struct(col("doc_id").isNull(), *_PLACE, *payload))


def _occurrence_row_key() -> Column:
    return struct("doc_id", "digest").cast(ROW_KEY_SCHEMA).alias("key")


def _distinct_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with its hash ``id``, count (``copies``) and first position."""
    return (
        keyed_docs.select("key.*", "text")
        .select(
            "doc_id", "digest", posexplode(_split_lines("text")).alias("number", "line")
        )
        .filter(_is_non_blank(col("line")))
        .groupBy(xxhash64("line").alias("id"))
        .agg(count("*").alias("copies"), _first_occurrence("line").alias("first"))
        .select("id", "copies", *(f"first.{name}" for name in (*_PLACE, "line")))
    )


def _last_byte_per_char(line: Column) -> Column:
    """Keep each character's last UTF-8 byte, which is enough for a signature and fast to hash."""
    utf8_bytes = line.cast("binary")
    prefix_pattern = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"
    last_bytes = encode(
        regexp_replace(decode(utf8_bytes, "ISO-8859-1"), prefix_pattern, ""),
        "ISO-8859-1",
    )
    return coalesce(
        when(length(line) < octet_length(line), last_bytes), utf8_bytes, lit(b"")
    )


def _last_shingle_start(chars: Column, shingle_bytes: int) -> Column:
    return greatest(length(chars) - shingle_bytes, lit(0)) + 1


def _hash_shingle(chars: Column, start: Column, shingle_bytes: int) -> Column:
    return xxhash64(substring(chars, start, shingle_bytes))


def _hash_shingles(encoded: Column, char_bytes: int, rule: LineRule) -> Column:
    """Hash a line's shingles. A fixed-width encoding avoids scanning for each start offset."""
    shingle_bytes = char_bytes * rule.shingle_chars

    def compute_hashes(chars: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_start(chars, shingle_bytes), lit(char_bytes)
        )
        return transform(
            starts, lambda start: _hash_shingle(chars, start, shingle_bytes)
        )

    return evaluate_once(encoded, compute_hashes)


def _exact_shingles(line_column: str, rule: LineRule) -> Column:
    return _hash_shingles(encode(col(line_column).cast("string"), "UTF-32"), 4, rule)


def _compute_lsh_buckets(
    min_over_shingles: Callable[[_Permutation], Column], rule: LineRule
) -> Column:
    """Return one key per band. ``min_over_shingles`` gives a line's minimum under a permutation.

    Each shingle is hashed once. Each permutation applies its own bit shift and XOR mask to the hash.
    """

    def min_hash(band: int, row: int) -> Column:
        hash_index = band * rule.band_rows + row
        shift = _LONGEST_SHIFT * hash_index // (rule.bands * rule.band_rows)
        xor_mask = lit(Random(hash_index).getrandbits(64) - (1 << 63))
        return min_over_shingles(
            lambda shingle: shiftleft(shingle, shift).bitwiseXOR(xor_mask)
        )

    def hash_band(band: int) -> Column:
        return xxhash64(
            lit(band), *(min_hash(band, row) for row in range(rule.band_rows))
        )

    return array(*map(hash_band, range(rule.bands)))


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return each line ``id`` in a multi-line ``bucket``, with the bucket's ``size`` and ``leader``."""
    members = signatures.select("id", "copies", explode("buckets").alias("bucket"))
    candidate_buckets = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    members = materialize(
        members.join(materialize(candidate_buckets).hint("shuffle_hash"), "bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("copies", "id"))["id"].alias("leader")
    )
    return members.drop("copies").join(materialize(leaders), "bucket")


def _lookup_line_texts(lines: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Look up the ``line`` text for each ``id`` in the document where it first occurs."""
    lines_by_doc = lines.groupBy(_occurrence_row_key()).agg(
        collect_list(struct("id", "number")).alias("wanted")
    )
    source_docs = keyed_docs.join(lines_by_doc.hint("shuffle_hash"), "key")
    with_lines = source_docs.withColumn(
        "lines", with_pushdown_barrier(_split_lines("text"))
    )
    line_texts = with_lines.select("lines", inline("wanted")).select(
        "id", get("lines", "number")
    )
    return materialize(line_texts.toDF("id", "line").distinct())


def _find_duplicate_lines(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Return the row key fields and line number (``lost``) of all but each component's first line."""
    joined = lines.join(components, col("id") == col("node"), "left")
    first_ids = joined.groupBy(coalesce("parent", "id")).agg(
        _first_occurrence("id")["id"].alias("id")
    )
    duplicates = lines.join(first_ids, "id", "left_anti")
    return duplicates.select("doc_id", "digest", col("number").alias("lost"))


def _build_similarity_edges(
    members: DataFrame, texts: DataFrame, rule: LineRule
) -> DataFrame:
    """Build follower-leader edges, then add the edges needed to match all-pairs connectivity."""
    followers = members.filter(col("id") != col("leader"))
    leader_diffs = materialize(_diff_against_leaders(followers, texts, rule))
    missing_edges = _find_missing_edges(
        materialize(_find_disconnected_buckets(leader_diffs)), rule
    )
    edges = leader_diffs.filter("is_close").select("id", "leader").union(missing_edges)
    return edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "node", "parent"
    )


def _meets_jaccard_threshold(
    total_size: Column, diff_size: Column, rule: LineRule
) -> Column:
    """Check the Jaccard threshold from two sets' summed sizes and symmetric difference size."""
    return (total_size - diff_size) / (total_size + diff_size) >= rule.similarity


def _diff_against_leaders(
    followers: DataFrame, texts: DataFrame, rule: LineRule
) -> DataFrame:
    """Compare each follower-leader pair once, regardless of how many ``buckets`` they share.

    ``edits`` is the symmetric difference of their shingles, kept only if they share a bucket with
    more than two lines. A leader is shingled once per small group of followers.
    """
    groups = (
        followers.join(texts.toDF("id", "own"), "id")
        .groupBy("id", "leader")
        .agg(
            first("own").alias("own"),
            collect_list(struct("bucket", "size")).alias("buckets"),
            pmod("id", F.ceil(F.max("size") / _FOLLOWERS_PER_GROUP)).alias("group"),
        )
        .groupBy("leader", "group")
        .agg(collect_list(struct("id", "own", "buckets")).alias("followers"))
        .join(texts.toDF("leader", "theirs"), "leader")
        .repartition("leader", "group")
    )
    pairs = (
        groups.withColumn(
            "theirs",
            with_pushdown_barrier(array_distinct(_exact_shingles("theirs", rule))),
        )
        .select("leader", "theirs", inline("followers"))
        .withColumn("own", with_pushdown_barrier(_exact_shingles("own", rule)))
        .withColumn("added", with_pushdown_barrier(array_except("own", "theirs")))
        .withColumn("lost", with_pushdown_barrier(array_except("theirs", "own")))
    )
    n_added = size("added")
    n_removed = size("lost")
    n_shingles = size("theirs") + n_added - n_removed
    has_other_followers = array_max("buckets.size") > 2
    return pairs.select(
        "id",
        "leader",
        "buckets",
        _meets_jaccard_threshold(
            n_shingles + size("theirs"), n_added + n_removed, rule
        ).alias("is_close"),
        n_shingles.alias("shingles"),
        when(has_other_followers, concat("added", "lost")).alias("edits"),
    )


def _find_disconnected_buckets(leader_diffs: DataFrame) -> DataFrame:
    """Return the followers of buckets that are not yet known to be connected.

    ``family`` is a follower's cluster, identified by a linked leader's ID or else its own.
    ``largest`` is the largest cluster in the bucket.
    """
    anchors = leader_diffs.filter("is_close").groupBy("id")
    anchors = anchors.agg(
        F.max(struct(array_max("buckets.size"), "leader")).alias("anchor")
    )
    cluster_id = when(col("is_close"), col("leader")).otherwise(
        coalesce("anchor.leader", "id")
    )
    followers = materialize(
        leader_diffs.join(anchors, "id", "left")
        .select("id", "leader", cluster_id.alias("family"), inline("buckets"))
        .filter(col("size") > 2)
    )
    cluster_stats = followers.groupBy("bucket", "family").count().groupBy("bucket")
    cluster_stats = cluster_stats.agg(
        F.max(struct("count", "family"))["family"].alias("largest"),
        count("*").alias("parts"),
    )
    disconnected = materialize(cluster_stats.filter(col("parts") > 1).drop("parts"))
    with_edits = leader_diffs.filter(col("edits").isNotNull())
    join_keys = ["id", "leader"]
    with_parity = with_edits.select(*join_keys, "shingles", "edits").join(
        _compute_parity_bits(with_edits), join_keys
    )
    return followers.join(disconnected, "bucket").join(with_parity, join_keys)


def _compute_parity_bits(leader_diffs: DataFrame) -> DataFrame:
    """XOR edits into bitmaps whose Hamming distance lower-bounds two lines' shingle difference."""
    edits = leader_diffs.select("id", "leader", explode_outer("edits").alias("edit"))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), col("edit").bitwiseAND(63)
    )
    word_index = shiftrightunsigned("edit", 6) % len(_PARITIES)
    parity_columns = (
        bit_xor(when(word_index == index, bit_mask).otherwise(0)).alias(name)
        for index, name in enumerate(_PARITIES)
    )
    return edits.groupBy("id", "leader").agg(*parity_columns)


def _find_missing_edges(followers: DataFrame, rule: LineRule) -> DataFrame:
    """Find pairs of clusters in a bucket that are linked by at least one pair of similar lines.

    Two lines with the same leader have the same symmetric difference as their edits. A semi join
    against the largest cluster stops at each line's first match; only clusters with no match are
    then compared with the smaller ones.
    """
    total_size = col("visitor.shingles") + col("host.shingles")
    diff_lower_bound = sum(
        bit_count(col(f"visitor.{name}").bitwiseXOR(col(f"host.{name}")))
        for name in _PARITIES
    )
    approx_max_diff = floor(
        total_size * ((1 - rule.similarity) / (1 + rule.similarity)) + 0.5
    )
    max_diff = when(
        _meets_jaccard_threshold(total_size, approx_max_diff, rule), approx_max_diff
    ).otherwise(approx_max_diff - 1)
    n_shared_edits = size(array_intersect("visitor.edits", "host.edits"))
    exact_diff = size("visitor.edits") + size("host.edits") - 2 * n_shared_edits
    is_cross_cluster = col("visitor.family") != col("host.family")
    is_match = when(
        is_cross_cluster & (diff_lower_bound <= approx_max_diff), exact_diff <= max_diff
    )

    largest_cluster = followers.filter(col("family") == col("largest"))
    other_clusters = followers.filter(col("family") != col("largest"))
    edges_to_largest = _join_tiles(
        other_clusters, largest_cluster, is_match, "left_semi"
    )
    edges_to_largest = materialize(
        edges_to_largest.select("family", "largest").distinct()
    )
    unmatched = other_clusters.join(
        edges_to_largest, ["family", "largest"], "left_anti"
    )
    other_matches = _join_tiles(unmatched, other_clusters, is_match, "inner")
    return edges_to_largest.union(other_matches.select("visitor.family", "host.family"))


def _join_tiles(
    left: DataFrame, right: DataFrame, condition: Column, how: str
) -> DataFrame:
    """Join on bucket, salting ``right`` into bounded-size tiles and replicating ``left`` to each."""
    n_tiles = F.ceil(col("size") / _LINES_PER_TILE)
    left = left.withColumn("tile", explode(sequence(lit(0).cast("long"), n_tiles - 1)))
    right = right.withColumn("tile", pmod("id", n_tiles))
    key_conditions = [
        col(f"visitor.{name}") == col(f"host.{name}") for name in ("bucket", "tile")
    ]
    return left.alias("visitor").join(
        right.alias("host"), [*key_conditions, condition], how
    )
