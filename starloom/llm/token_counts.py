"""Exact tokenization of texts of any length, by encoding overlapping chunks and splicing them where they match.

A tokenizer needs on the order of a hundred bytes of memory per character, so very long texts are encoded in
chunks. Tokenizers pre-tokenize a text into *words* from left to right, and no token crosses a word boundary. A
chunk that starts aligned with the full text's encoding therefore stays aligned until shortly before its truncated
end, and the next chunk is aligned from any such word boundary that it shares. Two chunks are spliced at a word that
has the same offsets and token ids in both and ends a safe distance from the truncation point. If the overlap
contains no such word, it is doubled until it does.

A text that fits into one chunk needs neither offsets nor splicing.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    get_bytes_and_offsets,
    slice_batches,
)
from starloom.llm.corpus import select_id_and_text

MAX_MODEL_BYTES = 256 << 20
# Texts are encoded in slices of this many bytes. Word encodings are reused within a slice.
SLICE_BYTES = 16 << 20

# Maximum pre-tokenizer lookahead, in characters.
_LOOKAHEAD = 4


@dataclass(frozen=True)
class Chunking:
    """The chunk ``size`` and the initial extra ``overlap`` with the next chunk, both in characters."""

    size: int = 32_768
    overlap: int = 128

    def __post_init__(self) -> None:
        if min(self.size, self.overlap) < 1:
            raise ValueError("chunks and overlaps need at least one character")


class _EncodedChunk(NamedTuple):
    """A chunk's token ids, with lookups by index for a token's start offset and whether it starts a word."""

    ids: list[int]
    offset: Callable[[int], int]
    starts_word: Callable[[int], bool]


def _id_lists(encodings: Iterable[Iterable[int]]) -> pa.ListArray:
    ids, offsets = array("i"), [0]
    for encoding in encodings:
        ids.extend(encoding)
        offsets.append(len(ids))
    return to_list_array(np.frombuffer(ids, np.int32), offsets)


class _JsonModel:
    """Adapter for a Hugging Face ``tokenizers`` JSON file."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.guard = _LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        pre_tokenizer = self._tokenizer.pre_tokenizer
        # The byte-level pre-tokenizer ends a word wherever a space follows a visible character, regardless of context.
        self._splits_at_spaces = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and self._tokenizer.normalizer is None
            and not any(" " in token.content or token.rstrip for token in added_tokens)
        )

    def _each(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return _id_lists(
            encoding.ids
            for batch in batched(texts.to_pylist(), 64)
            for encoding in encode(batch)
        )

    def encode_short(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts without chunking. Where safe, each distinct space-delimited segment is encoded only once."""
        if not self._splits_at_spaces:
            return self._each(texts)
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._each(segments.dictionary.cast(pa.string())).take(segments.indices)
        return to_list_array(
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[
                np.searchsorted(boundaries, offsets)
            ],
        )

    def encode(self, text: str) -> _EncodedChunk:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_id = encoding.token_to_word
        return _EncodedChunk(
            encoding.ids,
            lambda i: encoding.token_to_chars(i)[0],
            lambda i: word_id(i) != word_id(i - 1),
        )


class _SentencePieceModel:
    """Adapter for a SentencePiece model file. A word starts at the first space in a run of spaces."""

    guard = _LOOKAHEAD

    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)

    def encode_short(self, texts: pa.Array) -> pa.ListArray:
        return _id_lists(map(self._processor.encode, texts.to_pylist()))

    def encode(self, text: str) -> _EncodedChunk:
        encoding = self._processor.encode(text, out_type="offset_mapping")
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]
        return _EncodedChunk(
            encoding["ids"],
            lambda i: offsets[i][0],
            lambda i: pieces[i][0] == "▁" != pieces[i - 1][-1],
        )


_MODELS = {".json": _JsonModel, ".model": _SentencePieceModel}


def _index_words(
    chunk: _EncodedChunk, chunk_start: int, token_indices: range, start: int, stop: int
) -> dict[tuple, int]:
    """Map each complete word between two text offsets, keyed by (start, end, *ids), to its first token's index.

    Tokens are visited in the order of ``token_indices``, which run from the chunk's edge through the overlap.
    """
    word_starts = []
    for index in token_indices:
        offset = chunk_start + chunk.offset(index)
        if offset > stop if token_indices.step > 0 else offset <= start:
            break
        if start < offset <= stop and chunk.starts_word(index):
            word_starts.append((index, offset))
    return {
        (offset, end, *chunk.ids[first:last]): first
        for (first, offset), (last, end) in pairwise(sorted(word_starts))
    }


def _encode_in_chunks(
    model: _JsonModel | _SentencePieceModel, text: str, chunking: Chunking
) -> Iterator[list[int]]:
    """Yield the full text's token ids in order, one chunk at a time."""
    left_start = 0
    end = chunking.size + chunking.overlap
    overlap = chunking.overlap
    left, num_consumed = model.encode(text[:end]), 0
    while end < len(text):
        right_start = end - overlap
        right = model.encode(text[right_start : end + chunking.size])
        left_words = _index_words(
            left,
            left_start,
            range(len(left.ids) - 1, num_consumed, -1),
            right_start,
            end - model.guard,
        )
        right_words = _index_words(
            right, right_start, range(1, len(right.ids)), right_start, end - model.guard
        )
        if common_words := left_words.keys() & right_words.keys():
            word = max(common_words)
            yield left.ids[num_consumed : left_words[word]]
            left = right
            num_consumed = right_words[word]
            left_start = right_start
            end = end + chunking.size
            overlap = chunking.overlap
        else:
            end, overlap = end + overlap, 2 * overlap
            left = model.encode(text[left_start:end])
    yield left.ids[num_consumed:]


def _tokenize_batches(
    batches: Batches,
    suffix: str,
    content: Broadcast,
    chunking: Chunking,
    with_ids: bool,
) -> Batches:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = _MODELS[suffix](content.value)

    def encode_long(texts: pa.Array) -> pa.ListArray:
        return _id_lists(
            chain.from_iterable(_encode_in_chunks(model, text.as_py(), chunking))
            for text in texts
        )

    for batch in slice_batches(batches, size=SLICE_BYTES, rows=SLICE_BYTES):
        is_long = (
            pc.utf8_length(batch["text"]).to_numpy() > chunking.size + chunking.overlap
        )
        for rows, encode in (
            (batch.filter(is_long), encode_long),
            (batch.filter(~is_long), model.encode_short),
        ):
            if rows.num_rows:
                ids = encode(rows["text"])
                output_column = (
                    ("ids", ids)
                    if with_ids
                    else ("n_tokens", ids.value_lengths().cast(pa.int64()))
                )
                yield rows.drop_columns("text").append_column(*output_column)


def _tokenize(
    docs: DataFrame, tokenizer: str | Path, chunking: Chunking, with_ids: bool
) -> DataFrame:
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    if path.suffix not in _MODELS or path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is not a {' or '.join(_MODELS)} file of at most {MAX_MODEL_BYTES >> 20} MB"
        )
    content = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    tokenize_partition = partial(
        _tokenize_batches,
        suffix=path.suffix,
        content=content,
        chunking=chunking,
        with_ids=with_ids,
    )
    texts = select_id_and_text(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )
    output_field = "ids array<int>" if with_ids else "n_tokens bigint"
    return texts.mapInArrow(
        tokenize_partition, f"doc_id bigint, n_bytes bigint, {output_field}"
    )


def count_tokens(
    docs: DataFrame, tokenizer: str | Path, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size (``n_bytes``) and full-text token count (``n_tokens``).

    ``tokenizer`` is the path of a tokenizers ``.json`` or SentencePiece ``.model`` file, absolute or relative to
    ``$TOKENIZER_DIR``; it only needs to exist on the driver. No tokens are added, truncated or padded, and special
    tokens in a text get the library's default handling. Null and empty texts have no tokens. Rows are processed
    independently, regardless of their ids, and without a shuffle.
    """
    return _tokenize(docs, tokenizer, chunking, with_ids=False)


def encode_texts(
    docs: DataFrame, tokenizer: str | Path, chunking: Chunking = Chunking()
) -> DataFrame:
    """Like ``count_tokens``, but return the token ``ids`` instead of their count."""
    return _tokenize(docs, tokenizer, chunking, with_ids=True)
