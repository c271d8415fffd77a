"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tripmart.llm.arrays import binary_array, binary_values
from tripmart.llm.tasks import Batches
from tripmart.llm.texts import Texts, slices

SLICE_BYTES = 4 << 20
MAX_CACHED_WORDS = 1 << 20
MAX_CACHED_BYTES = 32 << 20
WORDS_PER_CALL = 2000

LETTERS = string.ascii_letters.encode()
PUNCTUATION = b".,;:!?#$%&*"
# UTF-8 lead bytes that never start whitespace. C2, E1, E2 and E3 are excluded because they can.
VISIBLE_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])

PROBE_TEXT = (
    "It's one of the words, isn't it?  Yes!\nNo.\n\n\nOf course; e.g. 12,345.6 of the U.S.A.\r\n"
    "\tÉté à\u00a0 l'eau: ΟΔΟΣ. 中文 e\u0301 \u0301x #tag$$$ a&b\n    return x*y \n"
)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition, its end-of-document id and the smallest dtype that fits all ids."""

    definition: str = field(repr=False)
    end_id: int
    id_type: str

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Encoder:
        """Load a local tokenizer file. Its contents are serialized with tasks sent to executors."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, "<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets. Each text gets ``end_id`` appended and no other token."""
        ids, offsets = _word_tokenizer(self.definition, self.id_type).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def encode_batches(self, batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``doc_id`` values, token ids and offsets for each slice of a task's batches."""
        for batch in batches:
            for rows in slices(batch["text"], SLICE_BYTES):
                yield batch["doc_id"][rows].to_numpy(), *self.encode(
                    Texts.of(batch["text"][rows])
                )


class WordTokenizer:
    """Tokenizer wrapper that caches the token ids of each distinct word.

    This is several times faster than encoding whole texts, and equivalent for tokenizers that
    pre-tokenize on whitespace and punctuation. It falls back to whole-text encoding if the two
    approaches disagree on a probe text.
    """

    def __init__(self, definition: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        # Added tokens are extracted first, so the whitespace before one must remain a single run.
        lead_bytes = b"".join(token.content.encode()[:1] for token in added_tokens)
        self._word_cuts = partial(
            _word_cuts, word_starts=VISIBLE_BYTES.translate(None, lead_bytes)
        )

        probe = Texts.of(
            pa.array(
                [PROBE_TEXT + "".join(f"a {token.content} b" for token in added_tokens)]
            )
        )
        expected_ids, _ = self._encode_parts(probe, probe.offsets)
        self.by_words = np.array_equal(
            expected_ids, self._encode_parts(probe, self._word_cuts(probe))[0]
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        return self._encode_parts(
            texts, self._word_cuts(texts) if self.by_words else texts.offsets
        )

    def _encode_parts(
        self, texts: Texts, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > MAX_CACHED_WORDS or self._known_bytes > MAX_CACHED_BYTES:
            self._known, self._known_bytes = {}, 0
        parts = binary_array(texts.data, boundaries).dictionary_encode()
        distinct_parts = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = [part for part in distinct_parts if part not in self._known]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            self._learn(cache_misses[start : start + WORDS_PER_CALL])
        encoded = pa.array(list(map(self._known.get, distinct_parts)), pa.binary())
        ids, offsets = binary_values(encoded.take(parts.indices), self._id_type)
        return ids, offsets[np.searchsorted(boundaries, texts.offsets)]

    def _learn(self, parts: list[bytes]) -> None:
        words = list(map(bytes.decode, parts))
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids), np.arange(len(parts) + 1)
        )
        ids = binary_array(np.array(encoding.ids, self._id_type), offsets)
        self._known.update(zip(parts, ids.to_numpy(zero_copy_only=False).tolist()))
        self._known_bytes += sum(map(len, parts))


_word_tokenizer = lru_cache(maxsize=1)(WordTokenizer)


def _word_cuts(texts: Texts, word_starts: bytes) -> np.ndarray:
    """Return split offsets: before a word's leading space, around newlines, before punctuation."""
    can_start_word = np.append(texts.among(word_starts), False)
    can_start_word[texts.offsets] = False
    precedes_word = can_start_word[1:-1]
    is_newline = (texts.data[:-1] == ord("\n")) & precedes_word
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[:-2] = is_newline | (texts.data[:-1] == ord(" ")) & precedes_word
    is_boundary[1:-1] |= (
        is_newline | texts.among(LETTERS)[:-1] & texts.among(PUNCTUATION)[1:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
