"""Working on Arrow batches of texts inside a task, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marketscreen.llm.corpus import text_or_empty

CHUNK_BYTES = 1 << 20

# Words are runs of ASCII letters, ASCII digits and any characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in ascii_letters + digits
)
_IS_WORD_BYTE = bytes(byte not in _SEPARATORS for byte in range(256))


def utf8(text: Column | str = "text") -> Column:
    """A text as valid UTF-8 bytes, none for null."""
    return make_valid_utf8(text_or_empty(text)).cast("binary")


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs that weigh at most ``limit`` plus their first element."""
    if len(weights):
        cuts = np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
        yield from (
            slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(weights)])
        )


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``limit`` bytes."""
    return split_by_weight(pc.binary_length(texts).to_numpy() + 1, limit)


def map_chunks(
    text: Column | str,
    work: Callable[[pa.Array], Sequence],
    returns: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """A column of type ``returns``, from ``work`` that gives one value per UTF-8 text."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    @arrow_udf(returns)
    def over_texts(texts: pa.Array) -> pa.Array:
        parts = [
            pa.array(work(texts[chunk]), arrow_type)
            for chunk in chunk_texts(texts, limit)
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    return over_texts(utf8(text))


def map_texts(
    text: Column | str, work: Callable[[bytes], object], returns: str
) -> Column:
    """Like ``map_chunks``, for ``work`` that takes one text at a time."""
    return map_chunks(
        text, lambda texts: [work(one) for one in texts.to_pylist()], returns
    )


class TokenizedBatch(NamedTuple):
    """The words of some texts, in order, with A-Z in lower case."""

    joined: bytes  # the texts, each followed by a line break
    text_starts: (
        np.ndarray
    )  # where each text starts in ``joined``, and where the last one ends
    starts: np.ndarray  # where each word starts in ``joined``
    ends: np.ndarray
    codes: np.ndarray  # each word's place in ``vocabulary``
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(np.searchsorted(self.starts, self.text_starts))


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Find all words of ``texts`` at once, without making a Python object of any."""
    joined = b"\n".join([*texts.to_pylist(), b""])
    text_starts = np.cumulative_sum(
        pc.binary_length(texts).to_numpy() + 1, include_initial=True
    )
    in_word = np.frombuffer(joined.translate(_IS_WORD_BYTE), np.bool_)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    offsets = np.cumulative_sum(ends - starts, include_initial=True, dtype=np.int32)
    letters = joined.translate(None, _SEPARATORS).lower()
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)
    )
    encoded = words.dictionary_encode()
    return TokenizedBatch(
        joined,
        text_starts,
        starts,
        ends,
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
