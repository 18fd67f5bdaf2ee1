"""Tokenization with a ``tokenizers`` file, cached so that each distinct word is encoded only once per worker."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from threadloom.llm.batches import run_boundaries
from threadloom.sources.files import read_first_existing

# Per-worker word cache limit. Above it, the cache shrinks to half this size, keeping the earliest (most common) words.
REMEMBERED_WORDS = 1_000_000

# Encoding takes about ten times as much memory as the input text.
_BYTES_PER_STEP = 3 << 20
_TEXTS_PER_CALL = 64
_WORDS_PER_TEXT = 128
_SEPARATOR = " ~"
_PROBE_TEXT = (
    "It's one,  two\tand 3.5 (Été).\nNext line;\n\n    indented   text...\nend!\n"
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


class DocumentEncoder:
    """Encodes texts on executors. The tokenizer file is read on the driver and broadcast, so they need no copy."""

    def __init__(self, spark: SparkSession, path: str, eos_id: int) -> None:
        folder, name = os.path.split(path)
        self._shared = spark.sparkContext.broadcast(
            {"definition": read_first_existing(folder or ".", name).decode()}
        )
        self._end_id = eos_id

    def encode(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending EOS to each. Return the concatenated token ids and the text offsets."""
        # Workers reuse broadcast values across tasks, so a word cache stored there is reused too.
        state = self._shared.value
        if "words" not in state:
            state["words"] = WordCache(state["definition"])
        byte_lengths = pc.binary_length(texts).to_numpy()
        token_chunks, token_counts = [], [[0]]
        for start, stop in run_boundaries(
            (np.cumsum(byte_lengths) - byte_lengths) // _BYTES_PER_STEP
        ):
            token_ids, offsets = state["words"].encode(
                texts[start:stop].combine_chunks()
            )
            token_chunks.append(np.insert(token_ids, offsets[1:], self._end_id))
            token_counts.append(np.diff(offsets) + 1)
        pa.default_memory_pool().release_unused()
        return np.concatenate(token_chunks), np.cumsum(np.concatenate(token_counts))


class WordCache:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Texts are split only where the pre-tokenizer would split them. A probe text detects tokenizers that merge tokens
    across these boundaries or mark the start of a text; those fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = self._ask(self._words)
        self._separator = self._ask(pa.array([_SEPARATOR])).flatten().to_pylist()
        probe = pa.array([_PROBE_TEXT])
        self._by_word = (
            self._ask_words(_split_words(probe)[0]).flatten()
            == self._ask(probe).flatten()
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            words, text_offsets = _split_words(texts)
            id_lists = self._look_up(words)
        else:
            id_lists = self._ask(texts)
            text_offsets = np.arange(len(texts) + 1)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._words, self._ids = (
                self._words[: REMEMBERED_WORDS // 2],
                self._ids[: REMEMBERED_WORDS // 2],
            )
        # Keep the hash table small: build it from the batch's distinct words and probe it with the much larger cache.
        batch_words = words.dictionary_encode()
        matches = pc.index_in(self._words, batch_words.dictionary)
        cache_indices = np.full(len(batch_words.dictionary), -1, np.int32)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._ask_words(batch_words.dictionary.take(cache_misses))]
        )
        self._words = pa.concat_arrays(
            [self._words, batch_words.dictionary.take(cache_misses)]
        )
        return self._ids.take(cache_indices).take(batch_words.indices)

    def _ask_words(self, words: pa.StringArray) -> pa.ListArray:
        """Tokenize words, batching those with a leading space into separator-delimited texts to halve their cost."""
        is_batchable = pc.starts_with(words, " ").to_numpy(zero_copy_only=False)
        is_batchable &= ~pc.match_substring(words, _SEPARATOR.strip()).to_numpy(
            zero_copy_only=False
        )
        delimited = pc.binary_join_element_wise(
            words.filter(is_batchable), "", _SEPARATOR
        )
        groups = pa.ListArray.from_arrays(
            [*range(0, len(delimited), _WORDS_PER_TEXT), len(delimited)], delimited
        )
        ids = self._ask(pc.binary_join(groups, "")).flatten().to_numpy()
        word_ends = np.flatnonzero(np.isin(ids, self._separator))
        if len(word_ends) != len(delimited):
            return self._ask(words)
        batched_ids = pa.ListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )
        order = np.concatenate(
            [np.flatnonzero(is_batchable), np.flatnonzero(~is_batchable)]
        )
        return pa.concat_arrays(
            [batched_ids, self._ask(words.filter(~is_batchable))]
        ).take(np.argsort(order))

    def _ask(self, texts: pa.StringArray) -> pa.ListArray:
        list_type, chunks = pa.list_(pa.uint32()), []
        for offset in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[offset : offset + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], list_type))
        return pa.chunked_array(chunks, list_type).combine_chunks()


def _build_byte_mask(byte_values: bytes) -> bytes:
    return bytes(value in byte_values for value in range(256))


_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode())
# Lead bytes of visible characters. In UTF-8, all non-ASCII whitespace starts with C2, E1, E2 or E3.
_VISIBLE_LEAD_BYTE_MASK = _build_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def _split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words without per-word copies. Return the words and the word offsets that delimit each text.

    Splits occur before a word's leading space, before a period or comma that ends a word, and around a lone newline.
    """
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    raw = data_buffer[text_offsets[0] : text_offsets[-1]].to_pybytes()
    text_offsets = text_offsets - text_offsets[0]
    data = np.frombuffer(raw, np.uint8)
    is_letter, is_visible = (
        np.frombuffer(raw.translate(mask), bool)
        for mask in (_LETTER_MASK, _VISIBLE_LEAD_BYTE_MASK)
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    newlines = (
        np.flatnonzero(is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]) + 1
    )
    is_boundary[newlines] = is_boundary[newlines + 1] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(raw)],
    )
    return words, np.searchsorted(boundaries, text_offsets)
