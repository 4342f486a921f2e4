"""Positional inverted index with phrase and proximity search.

The index is a table of segments, each holding the postings for about a megabyte of whole
documents. Even the most frequent term's posting list is therefore distributed across tasks, and
searching requires no shuffle. Phrases are sent to the segments in bounded-size blocks. Matching
starts from the postings of each phrase's rarest term in the corpus and intersects them with those
of the remaining terms, rarest first, shifted by their offsets in the phrase.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    explode,
    inline,
    lit,
    pmod,
    size,
    xxhash64,
)

from marketscreen.llm.batches import (
    CHUNK_BYTES,
    split_by_weight,
    split_words,
    chunk_texts,
    utf8,
)
from marketscreen.llm.corpus import ROW_KEY_SCHEMA, row_key
from marketscreen.workspace import materialize

# Word positions are relative to the segment; ``keys`` and ``lengths`` describe its documents.
# ``positions`` is little-endian uint32, grouped by term, with ``counts`` entries per term.
SEGMENT_SCHEMA = (
    f"keys array<{ROW_KEY_SCHEMA}>, lengths array<long>,"
    " terms array<string>, counts array<int>, positions binary"
)
# Segments are large rows, so use small row groups and pages to limit reader and writer memory.
# Disable dictionaries and statistics: they would hold extra copies, and searches use neither.
SEGMENT_WRITE_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size": str(128 << 10),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
MATCH_SCHEMA = (
    f"key {ROW_KEY_SCHEMA}, item_id string, start long, end long, exact boolean"
)

_CANDIDATE_BATCH_SIZE = 1 << 20
# Postings are packed as ``term_id * _TERM_STRIDE + position`` so a segment sorts as one array.
_TERM_STRIDE = 1 << 36


def build_index(docs: DataFrame, segment_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Index every word of every document and materialize the result as ``SEGMENT_SCHEMA`` rows.

    The index is independent of any benchmark, so it can be saved and reused.
    """
    texts = docs.select(row_key().alias("key"), utf8().alias("text"))
    segments = texts.mapInArrow(
        partial(_build_segments, limit=segment_bytes), SEGMENT_SCHEMA
    )
    return materialize(segments, SEGMENT_WRITE_OPTIONS)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return the ``key`` and ``n_words`` of every indexed document."""
    return index.select(inline(arrays_zip("keys", "lengths"))).toDF("key", "n_words")


def search_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    phrases_per_block: int = 200_000,
) -> DataFrame:
    """Search for each phrase's ``words`` and return ``MATCH_SCHEMA`` rows with its ``item_id``.

    A match is a minimal span of one document containing the words in order, with at most ``slop``
    intervening words; it is ``exact`` if there are none. ``start`` and the exclusive ``end`` are
    word offsets. Overlapping matches with the same item, ``exact`` flag and block are merged.
    """
    if slop < 0:
        raise ValueError(f"slop must not be negative: {slop}")
    item_id = col("item_id").cast("string").alias("item_id")
    phrases = materialize(
        phrases.select(item_id, "words").filter(size("words") > 0).distinct()
    )
    num_blocks = ceil(phrases.count() / phrases_per_block)
    block_id = pmod(xxhash64("item_id", "words"), lit(num_blocks))
    matches = [
        _search_block(index, phrases.filter(block_id == n), slop)
        for n in range(num_blocks)
    ]
    return reduce(
        DataFrame.union,
        matches or [index.sparkSession.createDataFrame([], MATCH_SCHEMA)],
    )


def _build_segments(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    def to_list_array(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    for batch in batches:
        for chunk in chunk_texts(batch["text"], limit):
            words = split_words(batch["text"][chunk])
            postings = np.sort(
                words.codes * np.int64(_TERM_STRIDE) + np.arange(len(words.codes))
            )
            yield pa.record_batch(
                {
                    "keys": to_list_array(batch["key"][chunk]),
                    "lengths": to_list_array(words.counts()),
                    "terms": to_list_array(words.vocabulary),
                    "counts": to_list_array(np.bincount(words.codes).astype(np.int32)),
                    "positions": pa.array([postings.astype("<u4").tobytes()]),
                }
            )


class _PhraseBlock(NamedTuple):
    """Dictionary-encoded phrases, one per row, padded by repeating the last word."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: np.ndarray  # Each phrase's index into ``item_ids``
    lengths: np.ndarray
    words: np.ndarray  # Indices into ``vocabulary``
    rarest_first: (
        np.ndarray
    )  # Each phrase's word offsets, by ascending corpus frequency


def _search_block(index: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    query_terms = phrases.select(explode("words").alias("terms")).distinct()
    frequencies = (
        index.select(inline(arrays_zip("terms", "counts")))
        .join(broadcast(query_terms), "terms", "left_semi")
        .groupBy("terms")
        .agg(F.sum("counts").alias("counts"))
    )
    block = _encode_phrases(phrases.toArrow(), frequencies.toArrow())
    return index.mapInArrow(
        partial(_search_segments, block=block, slop=slop), MATCH_SCHEMA
    )


def _encode_phrases(phrases: pa.Table, frequencies: pa.Table) -> _PhraseBlock:
    items = (
        phrases["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    word_lists = phrases["words"].combine_chunks()
    terms = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().to_numpy()
    offsets = np.minimum(
        np.arange(lengths.max(initial=1), dtype=np.int32), lengths[:, None] - 1
    )
    term_ids = terms.indices.to_numpy()[(lengths.cumsum() - lengths)[:, None] + offsets]
    frequency_idx = pc.index_in(terms.dictionary, frequencies["terms"].combine_chunks())
    term_counts = frequencies["counts"].take(frequency_idx).fill_null(0).to_numpy()
    order = np.take_along_axis(
        offsets, np.argsort(term_counts[term_ids], kind="stable"), axis=1
    )
    return _PhraseBlock(
        items.dictionary,
        terms.dictionary,
        items.indices.to_numpy(),
        lengths,
        term_ids,
        order,
    )


class _Postings:
    """A segment's posting lists, prepared for searching one block of phrases."""

    def __init__(self, segment: pa.RecordBatch, block: _PhraseBlock) -> None:
        counts = segment["counts"][0].values.to_numpy()
        positions = np.frombuffer(segment["positions"][0].as_buffer(), "<u4")
        term_ids = pc.index_in(block.vocabulary, segment["terms"][0].values)
        self.block = block
        self.bases = term_ids.fill_null(-1).to_numpy() * np.int64(_TERM_STRIDE)
        postings = np.repeat(np.arange(len(counts)) * _TERM_STRIDE, counts) + positions
        self.sorted = np.concatenate(
            [[-2 * _TERM_STRIDE], postings, [len(counts) * _TERM_STRIDE]]
        )

    def matches(self, slop: int) -> Iterator[np.ndarray]:
        """Yield bounded batches of stacked phrase indices, first positions and last positions."""
        block = self.block
        starts, ends = np.searchsorted(
            self.sorted, [self.bases, self.bases + _TERM_STRIDE]
        )
        anchors = block.words[np.arange(len(block.words)), block.rarest_first[:, 0]]
        counts = (ends - starts)[anchors]
        for chunk in split_by_weight(counts, _CANDIDATE_BATCH_SIZE):
            phrase_idx = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            offsets = np.repeat(
                ends[anchors[chunk]] - counts[chunk].cumsum(), counts[chunk]
            )
            positions = self.sorted[np.arange(len(phrase_idx)) + offsets] % _TERM_STRIDE
            yield self._tighten(*self._intersect(phrase_idx, positions, slop), slop)

    def _nearest(
        self,
        phrase_idx: np.ndarray,
        offset: np.ndarray,
        positions: np.ndarray,
        step: int,
    ):
        """Find each word's nearest occurrence from ``positions``, inclusive, in direction ``step``.

        Words with no such occurrence get a position far out of range.
        """
        base = self.bases[self.block.words[phrase_idx, offset]]
        if step > 0:
            posting_idx = np.searchsorted(self.sorted, base + positions)
        else:
            posting_idx = np.searchsorted(self.sorted, base + positions, "right") - 1
        return self.sorted.take(posting_idx, mode="clip") - base

    def _intersect(
        self, phrase_idx: np.ndarray, positions: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Keep the rarest term's postings where all other terms are near their expected positions."""
        order = self.block.rarest_first
        for rank in range(1, order.shape[1]):
            offset = order[phrase_idx, rank]
            expected = positions + offset - order[phrase_idx, 0]
            within_slop = (
                self._nearest(phrase_idx, offset, expected - slop, 1) <= expected + slop
            )
            phrase_idx = phrase_idx[within_slop]
            positions = positions[within_slop]
        return phrase_idx, positions

    def _tighten(
        self, phrase_idx: np.ndarray, positions: np.ndarray, slop: int
    ) -> np.ndarray:
        """Find minimal in-order spans by scanning backward, forward and backward again."""
        last_offsets = self.block.lengths - 1
        phrase_idx, _, first = self._follow(
            phrase_idx, positions, self.block.rarest_first[:, 0], -1, slop
        )
        phrase_idx, _, last = self._follow(
            phrase_idx, first, np.zeros_like(last_offsets), 1, slop
        )
        phrase_idx, last, first = self._follow(phrase_idx, last, last_offsets, -1, slop)
        return np.stack([phrase_idx, first, last])

    def _follow(
        self,
        phrase_idx: np.ndarray,
        origin: np.ndarray,
        offsets: np.ndarray,
        step: int,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Match from ``origin`` to one end of each phrase, skipping at most ``slop`` words."""
        positions = origin.copy()
        for distance in range(1, self.block.words.shape[1]):
            offset = offsets[phrase_idx] + step * distance
            active = (offset >= 0) & (offset < self.block.lengths[phrase_idx])
            positions[active] = self._nearest(
                phrase_idx[active], offset[active], positions[active] + step, step
            )
            within_slop = np.abs(positions - origin) <= distance + slop
            phrase_idx = phrase_idx[within_slop]
            origin = origin[within_slop]
            positions = positions[within_slop]
        return phrase_idx, origin, positions


def _search_segments(
    batches: Iterator[pa.RecordBatch], block: _PhraseBlock, slop: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            segment = batch.slice(row_idx, 1)
            for matches in _Postings(segment, block).matches(slop):
                yield _merge_matches(segment, block, matches)


def _merge_matches(
    segment: pa.RecordBatch, block: _PhraseBlock, matches: np.ndarray
) -> pa.RecordBatch:
    """Drop matches that cross document boundaries and merge overlapping matches."""
    doc_offsets = np.cumulative_sum(
        segment["lengths"][0].values.to_numpy(), include_initial=True
    )
    start_doc, end_doc = np.searchsorted(doc_offsets, matches[1:], "right")
    phrase_idx, first, last = matches[:, start_doc == end_doc]
    group_key = (
        2 * block.items[phrase_idx] + (last - first < block.lengths[phrase_idx])
    ) * np.int64(_TERM_STRIDE)
    starts = np.sort(group_key + first)
    ends = np.sort(group_key + last)
    is_new_span = starts > np.append(-1, ends)[:-1]
    group_key, first = np.divmod(starts[is_new_span], _TERM_STRIDE)
    doc_idx = np.searchsorted(doc_offsets, first, "right") - 1
    return pa.record_batch(
        {
            "key": segment["keys"][0].values.take(doc_idx),
            "item_id": block.item_ids.take(group_key // 2),
            "start": first - doc_offsets[doc_idx],
            "end": ends[np.roll(is_new_span, -1)] % _TERM_STRIDE
            + 1
            - doc_offsets[doc_idx],
            "exact": group_key % 2 == 1,
        }
    )
